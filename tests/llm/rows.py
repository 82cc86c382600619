"""Small made-up documents shared by the operator tests, odd rows included."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, n_words string, items int"


def documents(spark, texts, ids=None, langs=None):
    """Documents with the given texts and two extra columns whose names also occur in results."""
    ids = list(range(len(texts))) if ids is None else ids
    langs = ["en"] * len(texts) if langs is None else langs
    rows = [(i, t, lang, "made-up", len(t or ""), "extra", 7) for i, t, lang in zip(ids, texts, langs)]
    return spark.createDataFrame(rows, DOCUMENTS)


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Invented prose from a small vocabulary."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(words))


#: Empty, blank, non-ASCII, very long and repeated texts, and a null.
ODD_TEXTS = [None, "", " \n\t ", "é", "ÀÉ word word", "x" * 70_000, "a b " * 40_000, "same text", "same text"]

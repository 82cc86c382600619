from __future__ import annotations

import random
import re

import numpy as np
import pytest

from rollbook.llm.language_id import LanguageParser, document_languages, fit_languages, identify_languages
from rollbook.llm.quality_classifier import document_quality, fit_quality, score_quality
from rollbook.llm.toxicity import document_toxicity, drop_toxic, fit_toxicity, score_toxicity
from tests.llm.rows import ODD_TEXTS, documents, prose


def invented(seed: int, letters: str, words: int = 60) -> str:
    """Text of an invented language with its own letters."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randrange(2, 7))) for _ in range(words))


def held_out(spark, rows, tables_dir, label, table="labels"):
    truth = spark.read.parquet(f"{tables_dir}/{table}.parquet").select("doc_id", label)
    return [(r[label], r) for r in rows.where("held_out").join(truth, "doc_id").collect() if r[label] is not None]


def test_languages_of_held_out_documents(spark, sf001):
    found = held_out(spark, document_languages(spark, sf001), sf001, "lang", "documents")
    assert sum(lang == r.lang_pred for lang, r in found) > 0.97 * len(found) > 100


def test_language_of_odd_texts(spark):
    texts = [invented(i, "abcde" if i % 2 else "vwxyz") for i in range(20)]
    parser = fit_languages(documents(spark, texts, langs=["low" if i % 2 else "high" for i in range(20)]))
    odd = [*ODD_TEXTS, "½ ² 7", "12 % 3", "ABBA CAB", "wxyz wy" * 50]
    rows = identify_languages(documents(spark, odd, langs=[None] * len(odd)), parser).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows][-4:] == ["und", "und", "low", "high"]
    assert [r.lang_pred == "und" for r in rows[:3]] == [True] * 3 and rows[3].lang_pred != "und"
    assert all(0 <= r.score <= 1 for r in rows)
    assert rows[7][1:] == rows[8][1:]


def plain_phrases(text: str, known: str) -> int:
    """Phrases of ``text`` by searching the longest string that occurs in ``known``, again and again."""
    count = at = 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in known:
            end += 1
        count, at = count + 1, end
    return count


def test_phrase_counts_equal_a_plain_search():
    known = " ".join(invented(i, "abcd", 40) for i in range(4))
    parser = LanguageParser([("one", known), ("two", invented(9, "abxy", 200))])
    texts = [known[300:], known[:700] + "ccc" + known[10:900], invented(5, "abcd", 300), "a", "", known * 3]
    data = "".join(texts).encode()
    offsets = np.cumsum([0, *(len(t) for t in texts)])
    counts = parser.phrases(np.frombuffer(data, np.uint8), offsets)
    assert re.fullmatch("[a-d ]*", known)
    assert counts[:, 0].tolist() == [plain_phrases(t, " " + known) for t in texts]
    assert counts[0, 0] == 1


@pytest.mark.parametrize("make", [document_languages, document_quality, document_toxicity])
def test_empty_table_gives_no_rows(spark, tmp_path, make):
    docs = documents(spark, ["a"])
    docs.where("false").write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "1 AS quality", "1 AS toxic").where("false").write.parquet(f"{tmp_path}/labels.parquet")
    assert make(spark, str(tmp_path)).count() == 0


def test_quality_of_held_out_documents(spark, sf001):
    found = held_out(spark, document_quality(spark, sf001), sf001, "quality")
    assert sum(label == r.predicted for label, r in found) > 0.93 * len(found) > 70


def test_toxicity_of_held_out_documents(spark):
    # Insults invented for the test, in one text of five.
    rng = random.Random(3)
    texts = [prose(i, 150) + " " + " ".join(rng.choices(["grumbleface", "snotwit"], k=5) if i % 5 == 0 else []) for i in range(600)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    rows = score_toxicity(docs, model).where("doc_id >= 400").collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 5 == 0) for r in rows) > 0.95 * len(rows)
    kept = drop_toxic(docs, model)
    assert kept.schema == docs.schema
    assert 460 <= kept.count() <= 500


@pytest.mark.parametrize("block_terms", [10**6, 40])
def test_toxic_words_count_wherever_they_stand(spark, block_terms):
    # Insults invented for the test, at the end of long texts.
    texts = [prose(i, 3000) + (" grumbleface snotwit" * 5 if i % 3 == 0 else "") for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(180)], "doc_id long, toxic int")
    docs = documents(spark, texts)
    rows = score_toxicity(docs, fit_toxicity(docs, labels, block_terms)).where("doc_id >= 180").collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 3 == 0) for r in rows) > 0.95 * len(rows)


def test_toxicity_folds(spark, sf001):
    rows = document_toxicity(spark, sf001).collect()
    assert len(rows) == 1000
    assert 100 < sum(r.held_out for r in rows) < 300
    assert all(r.predicted == int(r.score >= 0.5) for r in rows)


@pytest.mark.parametrize("labelled", [True, False])
def test_classifiers_score_odd_texts(spark, labelled):
    odd = documents(spark, ODD_TEXTS)
    docs = documents(spark, [prose(i, 30) for i in range(30)] if labelled else [None])
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS quality", "CAST(doc_id % 2 AS int) AS toxic")
    for scored in (score_quality(odd, fit_quality(docs, labels)), score_toxicity(odd, fit_toxicity(docs, labels))):
        rows = scored.orderBy("doc_id").collect()
        assert len(rows) == len(ODD_TEXTS)
        assert all(0 <= r.score <= 1 for r in rows)
        assert rows[0].score == rows[1].score and rows[7].score == rows[8].score

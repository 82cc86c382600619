from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from rollbook.llm.collocations import collocations
from rollbook.sources.store import TableStore
from tests.llm.rows import ODD_TEXTS, documents


def expected(rows, min_count, top):
    """The same report by counting every phrase of every text."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for i in range(len(words)):
                for n in range(1, min(5, len(words) - i) + 1):
                    counts[lang, tuple(words[i : i + n])] += 1
    often = {k: n for k, n in counts.items() if n >= min_count and len(k[1]) > 1}
    out = []
    for (lang, phrase), a in often.items():
        if any(
            other == lang and n >= a and len(longer) > len(phrase) and any(longer[i : i + len(phrase)] == phrase for i in range(len(longer)))
            for (other, longer), n in often.items()
        ):
            continue
        cuts = []
        for k in range(1, len(phrase)):
            left, right = counts[lang, phrase[:k]], counts[lang, phrase[k:]]
            cuts.append((1000 * a * totals[lang] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        out.append((lang, score, a, " ".join(phrase), left, right, totals[lang]))
    report = []
    for lang in sorted({row[0] for row in out}):
        best = sorted((row for row in out if row[0] == lang), key=lambda r: (-r[1], -r[2], r[3].encode()))[:top]
        report += [(lang, i, phrase, a, left, right, n, score) for i, (_, score, a, phrase, left, right, n) in enumerate(best, start=1)]
    return report


@pytest.mark.parametrize("shard_words", [50, 1 << 20])
def test_report_equals_counting_every_phrase(spark, shard_words):
    rng = random.Random(5)
    fixed = ["as a matter of fact", "New York city", "à la carte", "one two three four five six"]
    rows = [("en", t) for t in ODD_TEXTS if len(t or "") < 1000] + [("en", "b a " * 400), (None, "und und und. und"), ("xx", None), ("yy", "")]
    for i in range(150):
        words = [f"w{int(rng.paretovariate(0.7)) % 40}" for _ in range(rng.randrange(30))]
        words.insert(rng.randrange(len(words) + 1), rng.choice(fixed))
        rows.append((rng.choice(["en", "de", None]), rng.choice([" ", "\t", ", ", "\n"]).join(words)))
    docs = documents(spark, [t for _, t in rows], langs=[lang for lang, _ in rows]).repartition(5)
    found = collocations(docs, min_count=4, top=60, shard_words=shard_words).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in found] == expected(rows, 4, 60)


def test_without_rows_or_frequent_phrases(spark):
    docs = documents(spark, ["a b c", None])
    assert collocations(docs).count() == 0
    assert collocations(docs.where("false")).count() == 0


def test_longer_phrases_are_mined_only_where_all_pairs_are_frequent(spark, monkeypatch):
    stored = {}
    write = TableStore.write
    monkeypatch.setattr(TableStore, "write", lambda self, name, df: (write(self, name, df), stored.update({name: self.read(name).count()})))
    words = [f"w{i}" for i in range(40)]
    # Every word is frequent, but no pair is: each text has the words in another order.
    texts = [" ".join(random.Random(seed).sample(words, 40)) for seed in range(90)]
    assert collocations(documents(spark, texts).repartition(45), min_count=20, shard_words=50).count() == 0
    pairs = len({pair for t in texts for pair in zip(t.split(), t.split()[1:])})
    # One row more has what the shards kept back.
    assert sum(n for name, n in stored.items() if name not in ("words", "phrases", "scored")) <= pairs + 2

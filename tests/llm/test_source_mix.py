from __future__ import annotations

import random
from fractions import Fraction

import numpy as np

from rollbook.llm.source_mix import cube_flight, mix_sources, source_targets
from tests.llm.rows import DOCUMENTS, ODD_TEXTS


def test_targets_share_what_full_sources_leave():
    # 150 % of 1000 words by weights 3, 1, 2: b is full at 20, and its excess goes to a and the nameless one.
    found = source_targets({"b": 10, None: 290, "a": 700})
    assert found == {"a": Fraction(900), "b": Fraction(20), None: Fraction(580)}
    assert source_targets({"a": 0, "b": 0}) == {"a": 0, "b": 0}
    assert source_targets({}) == {}


def test_flight_keeps_words_and_documents():
    rng = np.random.default_rng(1)
    sizes = np.sort(rng.integers(1, 5000, 3000))[::-1].astype(float)
    chances = np.full(3000, 0.37)
    after = cube_flight(sizes, chances, rng)
    assert ((after > 0) & (after < 1)).sum() < 24
    assert abs(after.sum() - chances.sum()) < 1e-5
    assert abs((after * sizes).sum() - (chances * sizes).sum()) < 1e-2


def test_each_document_has_its_chance():
    sizes = np.array([50.0, 20, 10, 9, 8, 5, 3, 1])
    chances = np.array([0.3, 0.5, 0.2, 0.7, 0.4, 0.6, 0.5, 0.1])
    runs = np.mean([cube_flight(sizes, chances, np.random.default_rng(i), pool=4) for i in range(4000)], axis=0)
    assert np.abs(runs - chances).max() < 0.04


def made_up(spark):
    rng = random.Random(3)
    rows = [(i, t, "en", "odd", 0, "x", 1) for i, t in enumerate(ODD_TEXTS)]
    for i in range(3000):
        source = rng.choice(["hot"] * 6 + ["a", "b", None, "tiny" if i % 40 == 0 else "c"])
        rows.append((i % 2900 + 100, "w " * int(rng.paretovariate(1.1) * 5), "en", source, 0, "x", 1))
    return spark.createDataFrame(rows, DOCUMENTS)


def test_mix_meets_targets_and_reruns_agree(spark):
    docs = made_up(spark)
    first = mix_sources(docs.repartition(3), block_rows=200).collect()
    again = mix_sources(docs.repartition(7), block_rows=200).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    assert len(first) == docs.count()
    for source in {r.source for r in first}:
        rows = [r for r in first if r.source == source]
        assert sum(r.size for r in rows) == rows[0].source_size
        assert all(0 <= r.copies <= 2 for r in rows)
        if source != "odd":
            assert abs(sum(r.size * r.copies for r in rows) - rows[0].target) <= 10
    assert abs(sum({r.source: r.target for r in first}.values()) - 1.5 * sum(r.size for r in first)) < 1


def test_without_rows_or_words(spark):
    docs = made_up(spark)
    assert mix_sources(docs.where("false")).count() == 0
    assert [r.copies for r in mix_sources(docs.where("text IS NULL OR text = ''")).collect()] == [0, 0]

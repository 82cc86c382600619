from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.llm.hard_negatives import AnchorBlock, _rotation, hard_negatives, one_bit_codes

VECTORS = "vec_id long, embedding array<float>, label int, anchor string"


def expected(rows, every, positives=5, negatives=5):
    """The same search by scoring all pairs."""
    usable = []
    for vec_id, vector, label, _ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable.append((vec_id, label, [math.floor(256 * float(np.float32(x))) for x in vector]))
    out = []
    for anchor_id, anchor_label, anchor in usable:
        if anchor_id % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(anchor, v)), i, label) for i, label, v in usable if i != anchor_id)
        for p, positive_id, _ in [s for s in scored if s[2] == anchor_label][:positives]:
            hard = [s for s in scored if s[2] != anchor_label and 80 * -p <= 100 * -s[0] <= 100 * -p]
            out += [(anchor_id, positive_id, r, i, -p, -n) for r, (n, i, _) in enumerate(hard[:negatives], start=1)]
    return sorted(out)


def made_up(dimensions, count=400):
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(5, dimensions))
    rows = []
    for i in range(count):
        vector = centres[rng.integers(5)] * rng.choice([0.2, 1]) + rng.normal(size=dimensions)
        rows.append((i, (vector / np.linalg.norm(vector)).tolist(), int(rng.integers(4)), "x"))
    # Equal vectors, zeros, a short vector, and rows that take no part.
    rows += [(i, rows[7][1], i % 3, "x") for i in range(400, 420)]
    rows += [(420, [0.0] * dimensions, 1, "x"), (421, [0.0] * dimensions, 2, "x"), (422, [0.5], 1, "x")]
    rows += [(423, None, 1, "x"), (424, rows[0][1], None, "x"), (425, [None] * dimensions, 1, "x")]
    rows += [(430, [float("nan")] * dimensions, 1, "x"), (440, [float("inf")] * dimensions, 1, "x")]
    return rows


@pytest.mark.parametrize("dimensions", [8, 70])
def test_result_equals_scoring_all_pairs(spark, dimensions):
    rows = made_up(dimensions)
    vectors = spark.createDataFrame(rows, VECTORS).repartition(3)
    found = hard_negatives(vectors, F.col("vec_id") % 10 == 0, block_anchors=15).collect()
    assert sorted(map(tuple, found)) == expected(rows, 10)


def test_intervals_hold_every_score():
    rng = np.random.default_rng(2)
    values = rng.integers(-90, 90, size=(300, 70)).astype(float)
    block = AnchorBlock(np.arange(40), np.zeros(40), values[:40])
    low, high = block.intervals(*one_bit_codes(values @ _rotation(70)))
    scores = values @ values[:40].T
    assert ((low <= scores) & (scores <= high)).all()
    # Narrow enough to tell most unrelated rows from near ones.
    assert np.median(high - low) < 0.8 * np.median(np.diag(scores[:40]))


def test_without_rows_or_anchors(spark):
    vectors = spark.createDataFrame(made_up(8), VECTORS)
    assert hard_negatives(vectors.where("false"), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives(vectors, F.lit(False)).count() == 0

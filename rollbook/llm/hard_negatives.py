"""Hard negatives of labelled vectors, found with rotated one-bit codes.

A hard negative of an anchor and one of its nearest rows of the same label (a
positive) is a row of another label that scores nearly as high as the positive.
Scores are exact integer inner products.

1. Codes. Vectors are turned by one random rotation and described by the signs of
   their components. What the signs leave over, the residual, gets a code of its
   own, ``LEVELS`` times. Each code is stored with its alignment, the inner product of
   code and vector, and the length of the last residual.
2. Intervals. The anchor is kept in bit planes, so its inner product with a code
   takes one popcount a plane. By Cauchy-Schwarz the residual adds at most its
   length times that of the anchor: the score lies in a known interval.
3. Scores. Only rows whose interval can still change a result are scored with the
   integers. Intervals are never too narrow, so results equal a full search.

Anchors are taken in blocks of ``ANCHORS``; every row meets each block once and each
task keeps only the best rows of an anchor.

Rows with a null id, label or vector, or a null or non-finite component, take no part.
Shorter vectors end in zeros. A row never pairs with rows of its own id. Of anchors
that share an id, the one with the smallest label and values counts; other rows
that share an id are separate. Scores are exact while they stay below 2^53.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.llm.sampling import batch_of
from rollbook.session import new_run_dir
from rollbook.sources.store import TableStore

SCALE = 256
LEVELS = 3
PLANES = 8
ANCHORS = 4096
#: Pairs of rows and anchors that a task compares at a time.
PAIRS = 1 << 19


def _integers(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows that take part, with components floor(scale * x) and zeros up to the longest vector."""
    usable = "vec_id IS NOT NULL AND label IS NOT NULL AND forall(embedding, x -> coalesce(abs(double(x)) < double('infinity'), false))"
    # NaN is greater than infinity, so the comparison drops it too.
    found = vectors.where(usable).select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("values"))
    width = max(found.agg(F.max(F.size("values"))).first()[0] or 0, 1)
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("values"))
    return found.withColumn("values", F.concat("values", zeros))


def _matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1).astype(float)


def _rotation(width: int) -> np.ndarray:
    """The same random rotation everywhere, onto a multiple of 64 dimensions."""
    size = -(-width // 64) * 64
    return np.linalg.qr(np.random.default_rng(64).normal(size=(size, size)))[0][:width]


def _packed(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1, bitorder="little").view(np.uint64)


def one_bit_codes(turned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (rows, levels, words of 64 bits), their alignments and the length of the last residual."""
    rest, codes, alignments = turned.copy(), [], []
    for _ in range(LEVELS):
        positive = rest > 0
        signs = np.where(positive, 1.0, -1.0) / np.sqrt(rest.shape[1])
        along = (rest * signs).sum(axis=1)
        rest -= along[:, None] * signs
        codes.append(_packed(positive))
        alignments.append(along)
    return np.stack(codes, axis=1), np.stack(alignments, axis=1), np.sqrt((rest * rest).sum(axis=1))


class AnchorBlock:
    """Some anchors with their bit planes, and the scores that still matter for each."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray):
        self.ids, self.labels, self.values = ids, labels, values
        turned = values @ _rotation(values.shape[1])
        self.low = turned.min(axis=1)
        self.step = np.maximum(turned.max(axis=1) - self.low, 1e-9) / (2**PLANES - 1)
        levels = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        rounded = self.low[:, None] + levels * self.step[:, None]
        self.width = turned.shape[1]
        self.sums = rounded.sum(axis=1)
        self.length = np.sqrt((turned * turned).sum(axis=1))
        self.error = np.sqrt(((turned - rounded) ** 2).sum(axis=1))
        self.planes = [_packed((levels >> p & 1).astype(bool)) for p in range(PLANES)]

    def intervals(self, codes: np.ndarray, alignments: np.ndarray, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of each row (first axis) with each anchor."""
        middle = np.zeros((len(codes), len(self.ids)))
        for level in range(LEVELS):
            inside = np.zeros(middle.shape, dtype=np.int32)
            ones = np.zeros(len(codes), dtype=np.int32)
            for word in range(codes.shape[2]):
                code = codes[:, level, word]
                ones += np.bitwise_count(code)
                for p, plane in enumerate(self.planes):
                    inside += np.bitwise_count(code[:, None] & plane[None, :, word]).astype(np.int32) << p
            # Sum of the anchor's components where the code has a one, less that where it has none.
            signed = 2 * (ones[:, None] * self.low + inside * self.step) - self.sums
            middle += alignments[:, level, None] / np.sqrt(self.width) * signed
        # The codes' part of a row is at most as long as all alignments together.
        coded = np.abs(alignments).sum(axis=1)
        slack = residuals[:, None] * self.length + coded[:, None] * self.error
        slack += 1e-9 * (coded + residuals)[:, None] * self.length + 1e-6
        return middle - slack, middle + slack


def _best(target: np.ndarray, score: np.ndarray, row: np.ndarray, keep: int) -> np.ndarray:
    """Positions of the ``keep`` best of each target: highest score, then smallest id."""
    order = np.lexsort((row, -score, target))
    ordered = target[order]
    first = np.searchsorted(ordered, ordered)
    return order[np.arange(len(order)) - first < keep]


def _search(codes: DataFrame, block: AnchorBlock, same_label: bool, least: np.ndarray, most: np.ndarray, keep: int) -> DataFrame:
    """The best rows of each anchor and slot in each task: anchor and slot numbers, row id and score.

    A slot of an anchor takes scores from ``least`` to ``most``; both have one row per anchor.
    """
    shared = codes.sparkSession.sparkContext.broadcast((block, least, most))
    slots = least.shape[1]

    def scan(batches):
        block, least, most = shared.value
        held = [np.zeros(0, dtype=np.int64), np.zeros(0), np.zeros(0, dtype=np.int64)]
        floor = least.copy()
        for batch in batches:
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
            values = _matrix(batch.column("values"), len(ids))
            code = np.frombuffer(b"".join(batch.column("code").to_pylist()), dtype=np.uint64).reshape(len(ids), LEVELS, -1)
            alignments, residuals = _matrix(batch.column("alignments"), len(ids)), batch.column("residual").to_numpy()
            size = max(PAIRS // max(len(block.ids), 1), 1)
            for a in range(0, len(ids), size):
                part = slice(a, a + size)
                low, high = block.intervals(code[part], alignments[part], residuals[part])
                fits = (labels[part, None] == block.labels) == same_label
                fits &= (high >= floor.min(axis=1)) & (low <= most.max(axis=1)) & (ids[part, None] != block.ids)
                rows = np.flatnonzero(fits.any(axis=1))
                if not len(rows):
                    continue
                scores = values[part][rows] @ block.values.T
                row, anchor = np.nonzero(fits[rows])
                score, row = scores[row, anchor], ids[part][rows][row]
                for slot in range(slots):
                    inside = (score >= floor[anchor, slot]) & (score <= most[anchor, slot])
                    for i, found in enumerate((anchor[inside] * slots + slot, score[inside], row[inside])):
                        held[i] = np.concatenate([held[i], found])
                kept = _best(*held, keep)
                held = [column[kept] for column in held]
                # A full slot only takes scores that reach its last one.
                full = np.flatnonzero(np.bincount(held[0], minlength=floor.size) == keep)
                last = np.searchsorted(held[0], full, side="right") - 1
                floor.ravel()[full] = held[1][last]
        yield batch_of(anchor=held[0] // slots, slot=held[0] % slots, row_id=held[2].astype(np.int64), score=held[1].astype(np.int64))

    found = codes.mapInArrow(scan, "anchor long, slot long, row_id long, score long")
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    scale: int = SCALE,
    block_anchors: int = ANCHORS,
) -> DataFrame:
    """The best ``negatives`` of each anchor and each of its ``positives`` nearest rows of the same label.

    A negative scores from ``percent`` % of the positive's score up to that score itself.
    """
    spark = vectors.sparkSession
    store = TableStore(spark, new_run_dir(spark, "hard-negatives"))

    def encode(batches):
        for batch in batches:
            if batch.num_rows:
                values = _matrix(batch.column("values"), batch.num_rows)
                codes, alignments, residuals = one_bit_codes(values @ _rotation(values.shape[1]))
                yield pa.RecordBatch.from_arrays(
                    [
                        *batch.columns,
                        pa.array([c.tobytes() for c in codes], pa.binary()),
                        pa.array(list(alignments)),
                        pa.array(residuals),
                    ],
                    names=["vec_id", "label", "values", "code", "alignments", "residual"],
                )

    whole = _integers(vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding"), scale)
    schema = "vec_id long, label long, values array<long>, code binary, alignments array<double>, residual double"
    store.write("codes", whole.mapInArrow(encode, schema))
    codes = store.read("codes")
    chosen = codes.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "values")).alias("first")).select("vec_id", "first.*")
    store.write("anchors", chosen)
    anchors = store.read("anchors")

    blocks = -(-anchors.count() // block_anchors)
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    for k in range(blocks):
        some = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == k).toArrow()
        if not some.num_rows:
            continue
        ids, labels = (some.column(c).to_numpy() for c in ("vec_id", "label"))
        block = AnchorBlock(ids, labels, _matrix(some.column("values"), len(ids)))
        anywhere = np.full((len(ids), 1), np.inf)
        near = _search(codes, block, True, -anywhere, anywhere, positives).toPandas()

        # One slot for each positive; an unused slot takes no score.
        least, most = np.full((len(ids), positives), np.inf), np.full((len(ids), positives), -np.inf)
        at = near["anchor"].to_numpy(), near["rank"].to_numpy() - 1
        most[at] = near["score"]
        least[at] = -(-percent * near["score"].to_numpy() // 100)
        known = spark.createDataFrame(
            [(int(a), int(r) - 1, int(ids[a]), int(p), int(s)) for a, r, p, s in near[["anchor", "rank", "row_id", "score"]].itertuples(index=False)],
            "anchor long, slot long, anchor_id long, positive_id long, positive_score long",
        )
        found = _search(codes, block, False, least, most, negatives).join(known, ["anchor", "slot"])
        found = found.select("anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        store.write(f"found/block={k}", found)
    return store.read("found").drop("block") if blocks else spark.createDataFrame([], result)

"""Bounded samples of labelled documents for fitting classifiers, and per-text row mapping."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(doc_id: str, folds: int) -> Column:
    """Fold number from the CRC-32 of the id as text; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(0)).cast("int")


def sample_per_label(docs: DataFrame, label: str, rows: int) -> list[tuple[object, str]]:
    """About ``rows`` texts for each value of ``label``; repeated texts count once.

    Rows are chosen by a hash of their text, so a sample stays the same however
    the table is partitioned. The result is sorted and at most ``2 * rows`` long
    per label; it serves to fit a model, never to score documents.
    """
    docs = docs.select(F.col(label).alias("label"), "text").where("label IS NOT NULL AND text IS NOT NULL")
    docs = docs.withColumn("code", F.pmod(F.xxhash64("text"), F.lit(1 << 30)))
    counts = {r.label: r.n for r in docs.groupBy("label").agg(F.count_distinct("code").alias("n")).collect()}
    if not counts:
        return []
    shares = F.create_map(*[F.lit(x) for label, n in counts.items() for x in (label, min(1.0, 1.25 * rows / n))])
    chosen = docs.where(F.col("code") < shares[F.col("label")] * float(1 << 30)).dropDuplicates(["label", "code"])
    found: dict[object, list] = {label: [] for label in sorted(counts)}
    for row in chosen.toLocalIterator():
        found[row.label].append((row.code, row.text))
    return [(label, text) for label, texts in found.items() for _, text in sorted(texts)[: 2 * rows]]


def sample_with_labels(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> list[tuple[int, str]]:
    """About ``rows`` texts for each of the labels 0 and 1.

    Rows of ``labels`` are chosen by a hash of their id before the join, so the
    side that is broadcast stays near ``2 * rows`` rows whatever the table's size.
    """
    labels = labels.select("doc_id", F.col(label).alias("label")).where("doc_id IS NOT NULL AND label IN (0, 1)")
    counts = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, min(1.0, rows / counts.get(1, 1))).otherwise(min(1.0, rows / counts.get(0, 1)))
    few = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * float(1 << 30))
    texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(few), "doc_id")
    return sorted((r.label, r.text) for r in texts.select("label", "text").toLocalIterator())


def batch_of(**columns) -> pa.RecordBatch:
    """An Arrow batch of the given columns, in order."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, (pa.Array, pa.ChunkedArray)) else pa.array(c) for c in columns.values()], names=list(columns)
    )


def pieces(batch: pa.RecordBatch, most_bytes: int = 4 << 20):
    """``batch`` in pieces of about ``most_bytes``, so that neither side of the pipe to the JVM holds it twice."""
    rows = max(batch.num_rows * most_bytes // max(batch.nbytes, 1), 1)
    for first in range(0, batch.num_rows, rows):
        yield batch.slice(first, rows)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until ``docs`` has no such column; case does not count."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def one_pass(*steps):
    """``steps``, each from batches to batches, as one function: one Python worker a task serves them all."""

    def run(batches):
        for step in steps:
            batches = step(batches)
        yield from batches

    return run

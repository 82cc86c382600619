"""Span tables folded from a stream of stored snapshots.

Snapshot files are read as they land, oldest arrival first. Each micro-batch
is folded into the span tables with the same idempotent aggregate as the
batch build, so

* a late, older snapshot still moves ``first_instance`` back - nothing is
  dropped as late, and no watermark is set;
* a replayed micro-batch (after a restart) or a re-delivered file changes
  nothing, because folding the same rows twice is a no-op.

The stream's checkpoint records which files were read, so a restart resumes
where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import spans as ops
from rollbook.sources.store import TableStore

SPAN_TABLES = list(ops.SPAN_KINDS)


def fold_batch(store: TableStore):
    """A ``foreachBatch`` function folding each micro-batch into ``store``'s span tables."""

    def fold(batch: DataFrame, batch_id: int) -> None:
        # The batch is not cached: a trigger may take every landed snapshot,
        # and each span kind reads only its own Parquet columns of the batch.
        if batch.limit(1).count() == 0:
            return
        for kind in SPAN_TABLES:
            store.write_version(kind, ops.fold_spans(kind, batch, store.current(kind)))

    return fold


def incremental_spans(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str | None = None,
    schema=None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Fold every snapshot file under ``source`` into span tables under ``out_dir``.

    Runs the stream until all available files are folded, then returns the
    person span table. Calling it again after new files land folds only them.
    Each micro-batch rewrites the span tables, so by default a trigger takes
    every file that has landed; ``files_per_trigger`` caps it.
    """
    store = TableStore(spark, out_dir)
    schema = schema or spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source)
    query = (
        stream.writeStream.foreachBatch(fold_batch(store))
        .option("checkpointLocation", checkpoint or f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return store.current("person_spans")

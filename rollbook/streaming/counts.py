"""Running row and voter counts per snapshot file and county, from a stream of snapshots.

Each micro-batch counts its own rows per ``(snapshot_file, county_code,
voter_id)``, combined map-side, and writes those counts under its batch id.
A replayed batch id (after a restart) rewrites the same files' counts and
replaces its own output, so no row is counted twice; nothing is dropped as
late, since no watermark is set.

The stream keeps no state: a key's running total is the sum of its
per-batch counts, and distinct voters per file and county are counted over
those summed keys. State therefore does not grow with the roll's history;
the per-batch counts live in the shared folder like any other table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = ["snapshot_file", "county_code", "voter_id"]


def write_counts(out_dir: str):
    """A ``foreachBatch`` function writing each batch's row counts per key under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{out_dir}/voter_counts")
        )

    return write


def snapshot_counts(batch_counts: DataFrame) -> DataFrame:
    """Rows and distinct voters per snapshot file and county from the per-batch counts."""
    totals = batch_counts.groupBy(*KEY).agg(F.sum("rows").alias("rows"))
    return totals.groupBy("snapshot_file", "county_code").agg(
        F.sum("rows").alias("rows"), F.count("voter_id").alias("voters")
    )


def streaming_snapshot_counts(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str | None = None,
    schema=None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Count rows and voters per file and county of every snapshot landed under ``source``."""
    schema = schema or spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source)
    query = (
        stream.select(*KEY)
        .writeStream.foreachBatch(write_counts(out_dir))
        .option("checkpointLocation", checkpoint or f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return snapshot_counts(spark.read.parquet(f"{out_dir}/voter_counts"))


# --- Expected results as SQL (DuckDB) -------------------------------------

SNAPSHOT_COUNTS_SQL = """SELECT snapshot_file, county_code, count(*) AS rows, count(DISTINCT voter_id) AS voters
FROM roll_snapshots GROUP BY ALL"""

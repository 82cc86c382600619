"""Importing raw delivery lines read as a stream.

Each micro-batch is parsed with the strict rules, stamped with its
delivery's date (from the ``delivery_files`` listing) and
split three ways: registration rows, history rows and rejects. Every output
is written under the micro-batch id with dynamic partition overwrite, so a
batch replayed after a restart replaces its own output instead of adding it
again: each line counts exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import label_date
from rollbook.layouts import HISTORY_FIELDS, REGISTRATION_FIELDS
from rollbook.sources import parse
from rollbook.sources.store import path_exists

OUTPUTS = {"registration": "voter_snapshot", "history": "history_snapshot"}
FIELDS = {"registration": REGISTRATION_FIELDS, "history": HISTORY_FIELDS}


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def import_batch(files: DataFrame, out_dir: str):
    """A ``foreachBatch`` function importing one micro-batch of raw lines."""
    dates = files.select("file_id", label_date(F.col("delivery")).alias("extract_date"))

    def run(batch: DataFrame, batch_id: int) -> None:
        lines = batch.withColumn("_kind", parse.member_kind(F.col("member"))).filter(F.col("_kind").isNotNull())
        expected = F.when(F.col("_kind") == "registration", F.lit(len(REGISTRATION_FIELDS))).otherwise(
            F.lit(len(HISTORY_FIELDS))
        )
        # The listing has one row per delivered file; adaptive execution
        # broadcasts it while it stays under the broadcast threshold.
        checked = parse.strict_checks(lines, expected).join(dates, "file_id", "left")
        checked = checked.withColumn("batch_id", F.lit(batch_id))
        checked.persist()
        try:
            for kind, table in OUTPUTS.items():
                parts = F.split(F.col("_text"), "\t", -1)
                rows = checked.filter(F.col("accepted") & (F.col("_kind") == kind)).select(
                    "line_id",
                    *[F.get(parts, i).alias(name) for i, name in enumerate(FIELDS[kind])],
                    "extract_date",
                    "batch_id",
                )
                _write(rows, f"{out_dir}/{table}")
            rejects = checked.filter(~F.col("accepted")).select(
                "line_id", "file_id", "member", "reason", "fields", "batch_id"
            )
            _write(rejects, f"{out_dir}/rejects")
        finally:
            checked.unpersist()

    return run


def streaming_delivery_import(
    spark: SparkSession,
    source: str,
    files: DataFrame,
    out_dir: str,
    checkpoint: str | None = None,
    schema=None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Import every line file landed under ``source``; return the registration rows.

    ``files`` is the ``delivery_files`` listing used to date each line.
    """
    schema = schema or spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source)
    query = (
        stream.writeStream.foreachBatch(import_batch(files, out_dir))
        .option("checkpointLocation", checkpoint or f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return registration_rows(spark, out_dir)


def registration_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Imported registration rows: the 38 fields and ``extract_date``; none while only history has arrived."""
    schema = ", ".join([*(f"{name} string" for name in REGISTRATION_FIELDS), "extract_date date"])
    if not path_exists(spark, f"{out_dir}/{OUTPUTS['registration']}"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out_dir}/{OUTPUTS['registration']}").select(*REGISTRATION_FIELDS, "extract_date")


# --- Expected results as SQL (DuckDB) -------------------------------------

STREAMING_DELIVERY_IMPORT_SQL = f"""WITH {parse.checked_lines_sql(parse.REGISTRATION_MEMBER)}
SELECT {parse.field_list_sql(parse.REGISTRATION_LAYOUT, "string_split(s, chr(9))", pad=False)},
  CAST(try_strptime(f.delivery, '%b_%d_%Y') AS DATE) AS extract_date
FROM c JOIN delivery_files f USING (file_id)
WHERE kept_bytes > 0 AND t IS NOT NULL AND fields = 38"""

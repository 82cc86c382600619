"""Code tables and decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import lookups as ops
from rollbook.plans.context import Job


def load_code_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the six code tables; returns one row per ``(lookup, code)``."""
    job = Job(spark, tables_dir, "load_code_tables", out_dir)
    lookups = job.table("code_lookups")
    for lookup, (table, _) in ops.CODE_TABLES.items():
        job.store.write(table, ops.code_table(lookups, lookup))
    return ops.code_rows(lookups)


def decode_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest snapshot's coded columns with their definitions."""
    job = Job(spark, tables_dir, "decode_codes")
    return ops.decode_codes(job.newest_roll, job.table("code_lookups"))

"""Quality reports over stored snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import quality as ops
from rollbook.plans.context import Job


def duplicate_voter_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voter ids repeated within a stored snapshot."""
    return ops.duplicate_voter_ids(Job(spark, tables_dir, "duplicate_voter_ids").roll)


def history_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History whose voter has no roll row in the same snapshot."""
    job = Job(spark, tables_dir, "history_orphans")
    return ops.history_orphans(job.history, job.roll)


def duplicate_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Possible double registrations in the newest snapshot."""
    return ops.duplicate_identities(Job(spark, tables_dir, "duplicate_identities").newest_roll)


def snapshot_quality_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate every stored snapshot and write the report table."""
    job = Job(spark, tables_dir, "snapshot_quality_report", out_dir)
    job.store.write("snapshot_quality", ops.snapshot_quality(job.roll, job.table("code_lookups"), job.catalog))
    return job.store.read("snapshot_quality")

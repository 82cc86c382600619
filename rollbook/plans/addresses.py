"""Address reports over the newest snapshot: occupancy, ZIP roll-up, pages, mailing lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import addresses as ops
from rollbook.operators.quality import duplicate_keys
from rollbook.operators.subset import county_voters
from rollbook.plans.context import Job
from rollbook.sources.store import export_csv


def address_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residential and mailing addresses of the newest snapshot in one shape."""
    return ops.address_rows(Job(spark, tables_dir, "address_rows").newest_roll)


def residential_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations per residential address of the newest snapshot."""
    return ops.residential_counts(Job(spark, tables_dir, "residential_counts").newest_roll)


def mailing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations per mailing address of the newest snapshot."""
    return ops.mailing_counts(Job(spark, tables_dir, "mailing_counts").newest_roll)


def address_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Occupancy table of the newest snapshot, written as ``address_counts``."""
    job = Job(spark, tables_dir, "address_counts", out_dir)
    job.store.write("address_counts", ops.address_counts(job.newest_roll))
    return job.store.read("address_counts")


def address_counts_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupancy counts with spaces tidied before grouping."""
    return ops.address_counts(Job(spark, tables_dir, "address_counts_normalized").newest_roll, normalize_first=True)


def zip_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupancy counts of the newest snapshot rolled up to city, state, ZIP5 and country."""
    return ops.zip_rollup(ops.address_counts(Job(spark, tables_dir, "zip_rollup").newest_roll))


def zip_page(spark: SparkSession, tables_dir: str, above: int = 4, limit: int = 50, offset: int = 200) -> DataFrame:
    """One page of the ZIP roll-up: ZIPs used more than ``above`` times."""
    job = Job(spark, tables_dir, "zip_page")
    return ops.zip_page(ops.zip_rollup(ops.address_counts(job.newest_roll)), above, limit, offset)


def shared_address_page(
    spark: SparkSession, tables_dir: str, above: int = 2, limit: int = 50, offset: int = 5000
) -> DataFrame:
    """One page of addresses shared by more than ``above`` registrations."""
    job = Job(spark, tables_dir, "shared_address_page")
    return ops.shared_address_page(ops.address_counts(job.newest_roll), above, limit, offset)


def address_report(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    zip_above: int = 4,
    zip_limit: int = 50,
    zip_offset: int = 200,
    shared_above: int = 2,
    shared_limit: int = 50,
    shared_offset: int = 5000,
) -> DataFrame:
    """The address report of the newest snapshot.

    Writes the repeated voter ids (reported, not fatal), the occupancy table
    ``address_counts``, the ZIP roll-up ``voter_zipcode`` and the two sample
    pages; returns the ZIP roll-up. The occupancy table is written once and
    read back, so the roll-up and the pages reuse it instead of recomputing.
    """
    job = Job(spark, tables_dir, "address_report", out_dir)
    newest = job.newest_roll
    job.store.write("duplicate_voter_ids", duplicate_keys(newest, ["voter_id"]))
    job.store.write("address_counts", ops.address_counts(newest))
    counts = job.store.read("address_counts")
    job.store.write("voter_zipcode", ops.zip_rollup(counts))
    rollup = job.store.read("voter_zipcode")
    job.store.write("zip_page", ops.zip_page(rollup, zip_above, zip_limit, zip_offset))
    job.store.write("shared_address_page", ops.shared_address_page(counts, shared_above, shared_limit, shared_offset))
    return rollup


def address_list(spark: SparkSession, tables_dir: str, county: str | None = None) -> DataFrame:
    """Distinct residential lines of one county in the newest snapshot."""
    job = Job(spark, tables_dir, "address_list")
    return ops.address_list(county_voters(job.newest_roll, job.county(county)))


def address_list_clean(spark: SparkSession, tables_dir: str, county: str | None = None) -> DataFrame:
    """As :func:`address_list`, with a leading ``'0 '`` house number removed first."""
    job = Job(spark, tables_dir, "address_list_clean")
    return ops.address_list(county_voters(job.newest_roll, job.county(county)), strip_zero=True)


def sorted_address_list(spark: SparkSession, tables_dir: str, county: str | None = None) -> DataFrame:
    """The cleaned list of one county in print order."""
    return ops.sorted_address_list(address_list_clean(spark, tables_dir, county))


def mailing_list_export(
    spark: SparkSession, tables_dir: str, county: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Export one county's cleaned, ordered mailing list as CSV with a header.

    Also writes the uncleaned list (``address_list``). Returns the exported
    rows read back from the CSV folder's Parquet twin, in print order.
    """
    job = Job(spark, tables_dir, "mailing_list_export", out_dir)
    rows = county_voters(job.newest_roll, job.county(county))
    job.store.write("address_list", ops.address_list(rows))
    clean = ops.sorted_address_list(ops.address_list(rows, strip_zero=True))
    job.store.write("mailing_list", clean)
    ordered = ops.sorted_address_list(job.store.read("mailing_list"))
    export_csv(ordered, job.store.path("mailing_list_csv"))
    return ordered

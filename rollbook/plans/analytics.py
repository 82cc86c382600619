"""Snapshot comparisons, turnout, approximate summaries and households."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import changes, households, turnout
from rollbook.operators.snapshots import scan_snapshots as select_snapshots
from rollbook.plans.context import Job


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest snapshot against the previous one: new voters and county changes."""
    job = Job(spark, tables_dir, "snapshot_diff")
    return changes.snapshot_diff(job.newest_roll, job.previous_roll)


def snapshot_diff_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every consecutive pair of snapshots compared; one diff written per pair (by file)."""
    job = Job(spark, tables_dir, "snapshot_diff_report", out_dir)
    diffs = changes.snapshot_diffs(job.roll, job.catalog, spark)
    job.store.write_partitions("snapshot_diffs", diffs, ["snapshot_file"])
    stored = job.store.read_partitioned("snapshot_diffs")
    if stored is None:
        return diffs.limit(0)
    return stored.select("snapshot_file", *changes.DIFF_COLUMNS)


def mover_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County-to-county moves between consecutive snapshots."""
    job = Job(spark, tables_dir, "mover_flows")
    return changes.mover_flows(job.roll, job.catalog, spark)


def party_switches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Party changes between consecutive snapshots."""
    job = Job(spark, tables_dir, "party_switches")
    return changes.party_switches(job.roll, job.catalog, spark)


def registration_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot: voters, new, returning and dropped."""
    job = Job(spark, tables_dir, "registration_churn")
    return changes.registration_churn(job.roll, job.catalog, spark)


def voter_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per voter: first and last seen, snapshots present and skipped."""
    job = Job(spark, tables_dir, "voter_presence")
    return changes.voter_presence(job.roll, job.catalog, spark)


def scan_snapshots(spark: SparkSession, tables_dir: str, dates=None) -> DataFrame:
    """Stored snapshots of the chosen dates as one table (default: the two latest)."""
    job = Job(spark, tables_dir, "scan_snapshots")
    return select_snapshots(job.roll, dates, job.catalog)


def turnout_by_election(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participation per election and code in the newest history snapshot."""
    return turnout.turnout_by_election(Job(spark, tables_dir, "turnout_by_election").newest_history_own)


def precinct_turnout(spark: SparkSession, tables_dir: str, election: str | None = None) -> DataFrame:
    """Registered voters and turnout per county and precinct for one election."""
    job = Job(spark, tables_dir, "precinct_turnout")
    history = job.newest_history_own
    chosen = election if election is not None else turnout.busiest_election(history)
    return turnout.precinct_turnout(job.newest_roll, history, job.table("code_lookups"), chosen)


def approx_distinct_voters_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct voters per five-digit ZIP of the newest snapshot."""
    return turnout.approx_distinct_voters_by_zip(Job(spark, tables_dir, "approx_distinct_voters_by_zip").newest_roll)


def approx_votes_per_voter_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per county, approximate quantiles of history rows per voter in the newest history."""
    job = Job(spark, tables_dir, "approx_votes_per_voter_quantiles")
    return turnout.approx_votes_per_voter_quantiles(job.newest_history_own)


def household_groups(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Households over all snapshots: connected voters by shared residential address."""
    job = Job(spark, tables_dir, "household_groups", out_dir)
    return households.household_groups(job.roll, job.store)


def history_code_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History codes of an election that changed between consecutive history snapshots."""
    job = Job(spark, tables_dir, "history_code_changes")
    return changes.history_code_changes(job.history, job.history_catalog, spark)


def late_election_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counties whose history of an election first appeared after other counties'."""
    job = Job(spark, tables_dir, "late_election_reports")
    return changes.late_election_reports(job.history, job.history_catalog, spark)


def redistricted_precincts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precinct district numbers that changed between consecutive snapshots."""
    job = Job(spark, tables_dir, "redistricted_precincts")
    return changes.redistricted_precincts(job.roll, job.catalog, spark)


def surname_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voters whose last name changed between consecutive snapshots, with the old and new name."""
    job = Job(spark, tables_dir, "surname_changes")
    return changes.surname_changes(job.roll, job.catalog, spark)

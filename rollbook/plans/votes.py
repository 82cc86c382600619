"""Votes with the registrations behind them, who votes, and the dated history of registrations and persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import electorate, persons, versions, votes
from rollbook.operators.snapshots import with_snapshot_index
from rollbook.plans.context import Job


def votes_as_registered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded vote with the voter's county, precinct and party at that election, or as first known afterwards."""
    job = Job(spark, tables_dir, "votes_as_registered")
    return votes.votes_as_registered(job.newest_history_own, with_snapshot_index(job.roll, job.catalog, spark))


def voting_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per registered voter with the election days voted on, for turnout scores and contact lists."""
    job = Job(spark, tables_dir, "voting_records")
    return votes.voting_records(job.newest_roll, job.newest_history_own, job.table("code_lookups"))


def build_voter_versions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The monthly snapshots as one table of dated record versions, written as ``voter_versions``."""
    job = Job(spark, tables_dir, "build_voter_versions", out_dir)
    job.store.write_version("voter_versions", versions.voter_versions(with_snapshot_index(job.roll, job.catalog, spark), job.catalog.dates))
    return job.store.current("voter_versions")


def electorate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who took part in each election, for every combination of county, party, gender, race and age."""
    job = Job(spark, tables_dir, "electorate_profile")
    return electorate.electorate_profile(job.newest_roll, job.newest_history_own, job.table("code_lookups"))


def turnout_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each registered voter is to vote in the latest general election, learned from those before it."""
    job = Job(spark, tables_dir, "turnout_scores")
    return electorate.turnout_scores(job.newest_roll, job.newest_history_own, job.table("code_lookups"))


def build_person_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """A common person id for voter ids that likely belong to one person, written as ``person_index``."""
    job = Job(spark, tables_dir, "build_person_index", out_dir)
    job.store.write_version("person_index", persons.person_index(job.roll, job.store))
    return job.store.current("person_index")

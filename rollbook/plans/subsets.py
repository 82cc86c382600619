"""County subsets of the newest snapshot and its history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbook.operators import subset as ops
from rollbook.plans.context import Job


def county_voters(spark: SparkSession, tables_dir: str, county: str | None = None) -> DataFrame:
    """Every newest-snapshot row of one county (default: the largest county)."""
    job = Job(spark, tables_dir, "county_voters")
    return ops.county_voters(job.newest_roll, job.county(county))


def prune_to_county(
    spark: SparkSession, tables_dir: str, county: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Keep one county's rows of the newest snapshot plus rows with no county.

    The result is published as a new version of the snapshot.
    """
    job = Job(spark, tables_dir, "prune_to_county", out_dir)
    job.store.write_version("roll_snapshot", ops.prune_to_county(job.newest_roll, job.county(county)))
    return job.store.current("roll_snapshot")


def county_history(spark: SparkSession, tables_dir: str, county: str | None = None) -> DataFrame:
    """Newest-snapshot history of the county's registered voters, wherever they voted."""
    job = Job(spark, tables_dir, "county_history")
    return ops.county_history(job.newest_history, job.newest_roll, job.county(county))


def prune_history(spark: SparkSession, tables_dir: str, county: str | None = None) -> DataFrame:
    """Newest-snapshot history rows removed by a prune to one county's voters."""
    job = Job(spark, tables_dir, "prune_history")
    return ops.prune_history(job.newest_history, job.newest_roll, job.county(county))


def county_extract(
    spark: SparkSession, tables_dir: str, county: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Cut one county's voters and all their history from the newest snapshot.

    Writes ``county_voters`` and ``county_history``; returns the voters.
    """
    job = Job(spark, tables_dir, "county_extract", out_dir)
    c = job.county(county)
    job.store.write("county_voters", ops.county_voters(job.newest_roll, c))
    voters = job.store.read("county_voters")
    ids = voters.select("voter_id")
    history = job.newest_history
    job.store.write("county_history", history.join(ids, "voter_id", "left_semi").select(*history.columns))
    return voters


def county_prune(
    spark: SparkSession, tables_dir: str, county: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Shrink the newest snapshot and its history to one county, as new versions.

    Returns kept and removed row counts per table. Voter counts are observed
    while the kept rows are written; the history total is a one-column count.
    """
    job = Job(spark, tables_dir, "county_prune", out_dir)
    c = job.county(county)
    keep_voter = (F.col("county_code") == F.lit(c)) | F.col("county_code").isNull()
    voters = job.newest_roll.withColumn("_kept", F.coalesce(keep_voter, F.lit(False)))
    voter_obs = Observation("voter_prune")
    voters = voters.observe(
        voter_obs,
        F.count_if(F.col("_kept")).alias("kept"),
        F.count_if(~F.col("_kept")).alias("removed"),
    )
    job.store.write_version("roll_snapshot", voters.filter("_kept").drop("_kept"))

    # Kept history comes from a semi join (splittable when one voter is hot);
    # removed rows are the file's total minus the kept ones.
    history_obs = Observation("history_prune")
    kept = ops.county_history(job.newest_history, job.newest_roll, c).observe(
        history_obs, F.count(F.lit(1)).alias("kept")
    )
    job.store.write_version("history_snapshot", kept)
    history_total = job.newest_history.count()
    history_kept = history_obs.get["kept"]

    rows = [
        ("roll_snapshots", voter_obs.get["kept"], voter_obs.get["removed"]),
        ("history_snapshots", history_kept, history_total - history_kept),
    ]
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("kept", T.LongType()),
            T.StructField("removed", T.LongType()),
        ]
    )
    return spark.createDataFrame(rows, schema)

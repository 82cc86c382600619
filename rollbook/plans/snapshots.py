"""Maintenance of stored snapshots: repairing load stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import filename_date
from rollbook.operators import ledger
from rollbook.operators.snapshots import in_files
from rollbook.plans.context import Job

STORED_TABLES = ("roll_snapshots", "history_snapshots")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def restamp_flag(file_date: F.Column | None = None) -> F.Column:
    """True where a non-NULL ``extract_date`` differs from the snapshot file's date."""
    fd = file_date if file_date is not None else filename_date(F.col("snapshot_file"))
    return F.col("extract_date").isNotNull() & (F.col("extract_date") != fd)


def restamp(df: DataFrame, file_date: F.Column | None = None) -> DataFrame:
    """Set ``extract_date`` to the file date where it is wrong; NULL stays NULL."""
    fd = file_date if file_date is not None else filename_date(F.col("snapshot_file"))
    return df.withColumn("extract_date", F.when(restamp_flag(fd), fd).otherwise(F.col("extract_date")))


def restamp_counts(df: DataFrame, table_name: str, file_date: F.Column | None = None) -> DataFrame:
    """Rows restamping would change, per snapshot file (0 for files already right)."""
    # File names are parsed once for each file and stamp, not for each row.
    stamps = df.groupBy("snapshot_file", "extract_date").count()
    wrong = F.sum(F.when(restamp_flag(file_date), F.col("count")).otherwise(0))
    return stamps.groupBy("snapshot_file").agg(wrong.alias("restamped")).select(
        F.lit(table_name).alias("table_name"), "snapshot_file", F.col("restamped").cast("long")
    )


def stored_snapshots(job: Job, name: str) -> DataFrame:
    """The snapshot table ``name`` with its repaired files in place of the delivered ones."""
    table, repaired = job.table(name), job.store.read_partitioned(f"repaired_{name}")
    if repaired is None:
        return table
    files = [r[0] for r in repaired.select("snapshot_file").distinct().collect()]
    return table.filter(~F.col("snapshot_file").isin(files)).unionByName(repaired)


def _actions(job: Job) -> DataFrame:
    actions = job.store.current("action_log")
    return actions if actions is not None else job.table("action_log").select(*ledger.ACTION_LOG_COLUMNS)


def _unlogged(counts: DataFrame, actions: DataFrame) -> DataFrame:
    """The RESTAMP actions of changed files that ``actions`` lacks. The time of counting tells runs apart."""
    changed = counts.filter(F.col("restamped") > 0).select(
        F.col("counted_at").alias("action_date"),
        F.lit("RESTAMP").alias("action"),
        F.lit(None).cast("string").alias("result"),
        F.col("snapshot_file").alias("info"),
    )
    return changed.distinct().join(actions.select("action_date", "action", "info"), ["action_date", "action", "info"], "left_anti").select(*ledger.ACTION_LOG_COLUMNS)


def restamp_snapshot_dates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair wrong ``extract_date`` stamps in both stored tables and count the repairs.

    Only files with a wrong stamp are written again, as partitions of
    ``repaired_<table>``, and one RESTAMP action is appended per changed file. The
    counts are written first: a run that finds counts without their actions finishes
    that repair instead of starting another, so a stop loses no action. A run
    after a finished one finds nothing to change.
    """
    job = Job(spark, tables_dir, "restamp_snapshot_dates", out_dir)
    counts = job.store.current("restamp_counts")
    if counts is None or _unlogged(counts, _actions(job)).isEmpty():
        counted = [restamp_counts(stored_snapshots(job, name), name) for name in STORED_TABLES]
        job.store.write_version("restamp_counts", counted[0].unionByName(counted[1]).withColumn("counted_at", F.lit(_now()).cast("timestamp")))
        counts = job.store.current("restamp_counts")
    wrong = counts.filter(F.col("restamped") > 0).select("table_name", "snapshot_file").collect()
    for name in STORED_TABLES:
        files = [r.snapshot_file for r in wrong if r.table_name == name]
        if files:
            job.store.write_partitions(f"repaired_{name}", restamp(in_files(job.table(name), files)), ["snapshot_file"])
    if wrong:
        job.store.write_version("action_log", _actions(job).unionByName(_unlogged(counts, _actions(job))))
    return counts.drop("counted_at")


# --- Expected results as SQL (DuckDB) -------------------------------------

_RESTAMP_COUNT = """SELECT '{t}' AS table_name, snapshot_file,
  count(*) FILTER (WHERE extract_date IS NOT NULL
    AND extract_date <> strptime(regexp_extract(snapshot_file, '([0-9]{{8}})', 1), '%Y%m%d')::DATE) AS restamped
FROM {t} GROUP BY snapshot_file"""

RESTAMP_SNAPSHOT_DATES_SQL = (
    _RESTAMP_COUNT.format(t="roll_snapshots") + "\nUNION ALL\n" + _RESTAMP_COUNT.format(t="history_snapshots")
)

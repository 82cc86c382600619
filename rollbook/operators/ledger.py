"""Ledgers of merged files: the flat-master merge log, the span-master action log, voter stats.

Ledgers are small (one row per snapshot file or action), so their updates
are plain joins and unions; numbering new entries uses a global window over
that small set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.dates import elapsed_minutes
from rollbook.operators.sql_common import FILE_DATE_SQL

MERGE_LOG_COLUMNS = ["fid", "extract_date", "filename", "merge_date", "merge_status"]
ACTION_LOG_COLUMNS = ["action_date", "action", "result", "info"]


def merge_log_update(log: DataFrame, merged: DataFrame, merged_at) -> DataFrame:
    """The merge log after the files in ``merged`` (column ``snapshot_file``) were merged.

    Existing entries keep their ``fid`` and ``extract_date``; merged ones
    become ``ok`` with ``merged_at`` as merge date, others stay as they were.
    Files not in the log are appended with the next ``fid`` values in
    ascending name order, their file date and status ``ok``.
    """
    files = merged.select(F.col("snapshot_file").alias("filename"), "file_date").distinct()
    flagged = files.withColumn("_merged", F.lit(True))
    existing = (
        log.select(*MERGE_LOG_COLUMNS)
        .join(flagged.select("filename", "_merged"), "filename", "left")
        .select(
            "fid",
            "extract_date",
            "filename",
            F.when(F.col("_merged"), F.lit(merged_at).cast("timestamp")).otherwise(F.col("merge_date")).alias(
                "merge_date"
            ),
            F.when(F.col("_merged"), F.lit("ok")).otherwise(F.col("merge_status")).alias("merge_status"),
        )
    )
    top = log.agg(F.coalesce(F.max("fid"), F.lit(0)).alias("_top"))
    added = (
        files.join(log.select("filename"), "filename", "left_anti")
        .crossJoin(F.broadcast(top))
        .withColumn("_pos", F.row_number().over(Window.orderBy("filename")))
        .select(
            (F.col("_top") + F.col("_pos")).cast("long").alias("fid"),
            F.col("file_date").alias("extract_date"),
            "filename",
            F.lit(merged_at).cast("timestamp").alias("merge_date"),
            F.lit("ok").alias("merge_status"),
        )
    )
    return existing.unionByName(added)


def merge_queue(log: DataFrame) -> DataFrame:
    """Files waiting to be merged (NULL status), newest name first."""
    return (
        log.filter(F.col("merge_status").isNull())
        .orderBy(F.col("filename").desc())
        .select("fid", "extract_date", "filename")
    )


def merge_ledger(log: DataFrame, runs: DataFrame) -> DataFrame:
    """The whole merge log in snapshot-date order, with the minutes each merge run of a file took.

    A file without runs has one row with nulls; a run that was stopped has no minutes.
    """
    timed = runs.select("filename", "run_id", "started_at", elapsed_minutes("started_at", "finished_at").alias("run_minutes"))
    return (
        log.select(*MERGE_LOG_COLUMNS)
        .join(timed, "filename", "left")
        .select(*MERGE_LOG_COLUMNS, "run_id", "started_at", "run_minutes")
        .orderBy(F.col("extract_date").asc_nulls_first(), "fid", "run_id")
    )


def merged_files(actions: DataFrame) -> DataFrame:
    """Files that already have a ``MERGE`` action."""
    return actions.filter(F.col("action") == "MERGE").select(F.col("info").alias("snapshot_file")).distinct()


def new_merge_actions(actions: DataFrame, files: DataFrame, acted_at) -> DataFrame:
    """One ``MERGE`` action per file of ``files`` that has none yet."""
    return (
        files.select("snapshot_file")
        .distinct()
        .join(merged_files(actions), "snapshot_file", "left_anti")
        .select(
            F.lit(acted_at).cast("timestamp").alias("action_date"),
            F.lit("MERGE").alias("action"),
            F.lit(None).cast("string").alias("result"),
            F.col("snapshot_file").alias("info"),
        )
    )


def voter_stats(snapshots: DataFrame, counted_at) -> DataFrame:
    """Rows per snapshot file and voter status; a file's groups sum to its rows."""
    return (
        snapshots.groupBy("snapshot_file", "voter_status")
        .agg(F.count(F.lit(1)).alias("voters"))
        .select(
            F.lit(counted_at).cast("timestamp").alias("action_date"),
            F.col("snapshot_file").alias("extract_file"),
            "voters",
            "voter_status",
        )
    )


# --- Expected results as SQL (DuckDB) -------------------------------------

MERGE_QUEUE_SQL = """SELECT fid, extract_date, filename FROM merge_log
WHERE merge_status IS NULL ORDER BY filename DESC"""

MERGE_LEDGER_SQL = """SELECT l.fid, l.extract_date, l.filename, l.merge_date, l.merge_status, r.run_id, r.started_at,
  date_diff('second', date_trunc('second', r.started_at), date_trunc('second', r.finished_at)) / 60 AS run_minutes
FROM merge_log l LEFT JOIN merge_runs r USING (filename)
ORDER BY l.extract_date NULLS FIRST, l.fid, r.run_id"""

# merge_date of merged entries is the run time, so this SQL leaves it out.
MERGE_LOG_UPDATE_SQL = f"""WITH files AS (
  SELECT DISTINCT snapshot_file AS filename, strptime({FILE_DATE_SQL}, '%Y%m%d')::DATE AS file_date
  FROM roll_snapshots),
top AS (SELECT coalesce(max(fid), 0) AS t FROM merge_log)
SELECT fid, extract_date, filename,
  CASE WHEN filename IN (SELECT filename FROM files) THEN 'ok' ELSE merge_status END AS merge_status
FROM merge_log
UNION ALL
SELECT (SELECT t FROM top) + row_number() OVER (ORDER BY filename), file_date, filename, 'ok'
FROM files WHERE filename NOT IN (SELECT filename FROM merge_log)"""

MERGE_ONCE_SQL = """SELECT 'MERGE' AS action, CAST(NULL AS VARCHAR) AS result, snapshot_file AS info
FROM (SELECT DISTINCT snapshot_file FROM roll_snapshots)
WHERE snapshot_file NOT IN (SELECT info FROM action_log WHERE action = 'MERGE' AND info IS NOT NULL)"""

VOTER_STATS_SQL = """SELECT snapshot_file AS extract_file, count(*) AS voters, voter_status
FROM roll_snapshots GROUP BY snapshot_file, voter_status"""

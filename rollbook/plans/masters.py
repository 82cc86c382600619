"""Flat masters: voter and history tables consolidated from all stored snapshots.

Each rebuild is deterministic, is written as a new version of its master and
only then is the ledger brought up to date, so a stop between the two never
marks a file as merged that is not in a published master, and a rerun
produces the same master again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.layouts import HISTORY_MASTER_COLUMNS, VOTER_MASTER_COLUMNS
from rollbook.operators import ledger
from rollbook.operators import merge as ops
from rollbook.operators.snapshots import in_files
from rollbook.plans.context import Job

HISTORY_KEY = ["voter_id", "election_date"]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def _merge_log(job: Job) -> DataFrame:
    """The job's ledger: its latest version, else the stored ``merge_log`` table."""
    current = job.store.current("merge_log")
    return current if current is not None else job.table("merge_log")


def _files(catalog, spark: SparkSession) -> DataFrame:
    """The catalogue's snapshot files with their dates, without scanning the table again."""
    return catalog.to_frame(spark).select("snapshot_file", F.col("snapshot_date").alias("file_date"))


def build_flat_voter_master(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the voter master (newest snapshot per voter) and update the merge log."""
    job = Job(spark, tables_dir, "build_flat_voter_master", out_dir)
    job.store.write_version("voter_master", ops.flat_master(job.roll, ["voter_id"], VOTER_MASTER_COLUMNS, catalog=job.catalog))
    log = ledger.merge_log_update(_merge_log(job), _files(job.catalog, spark), _now())
    job.store.write_version("merge_log", log)
    return job.store.current("voter_master")


def merge_pending_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add the snapshots still pending in the merge ledger to the stored masters, newest first.

    The masters ``voter_master_parts`` and ``history_master_parts`` grow by one part a
    run: rows of voters they lack, from the newest pending file that has the voter.
    Stored rows are never read in full nor rewritten. A first run stores what the
    ledger calls merged. The ledger follows last: after a stop, a rerun finds the
    voters it has added and adds none twice. ``merge_runs`` has start and end of each run.
    """
    job = Job(spark, tables_dir, "merge_pending_snapshots", out_dir)
    log = _merge_log(job)
    entries = [(r.filename, r.merge_status) for r in log.select("filename", "merge_status").collect()]
    started, now_merged = _now(), {}
    for name, table, catalog, columns in (
        ("voter_master_parts", job.roll, job.catalog, VOTER_MASTER_COLUMNS),
        ("history_master_parts", job.history, job.history_catalog, HISTORY_MASTER_COLUMNS),
    ):
        merged, pending = ops.pending_files([f for f, _ in catalog.files], entries)
        now_merged |= {f: day for f, day in catalog.files if f in pending}
        if not job.store.has(name):
            job.store.write_version(name, ops.newest_file_rows(table, merged, ["voter_id"]).select(*columns))
        if pending:
            if name == "voter_master_parts":
                _log_runs(job, pending, started, None)
            added = ops.newest_file_rows(table, pending, ["voter_id"], known=job.store.all_versions(name))
            job.store.write_version(name, added.select(*columns))
    if now_merged:
        files = spark.createDataFrame(sorted(now_merged.items()), "snapshot_file string, file_date date")
        job.store.write_version("merge_log", ledger.merge_log_update(log, files, _now()))
        _log_runs(job, sorted(now_merged), started, _now())
    return job.store.all_versions("voter_master_parts")


def _log_runs(job: Job, files: list[str], started: dt.datetime, finished: dt.datetime | None) -> None:
    """Write one run per file to ``merge_runs``; a run written before gets its end."""
    schema = "run_id long, filename string, started_at timestamp, finished_at timestamp"
    known = job.store.current("merge_runs")
    rows = [] if known is None else [tuple(r) for r in known.select("run_id", "filename", "started_at", "finished_at").collect()]
    rows = [r for r in rows if not (r[3] is None and r[1] in files and r[2].timestamp() == started.timestamp())]
    first = max([r[0] for r in rows], default=0) + 1
    rows += [(first + i, name, started, finished) for i, name in enumerate(files)]
    job.store.write_version("merge_runs", job.spark.createDataFrame(rows, schema))


def merge_log_update(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge every stored snapshot file into the voter master and return the updated ledger."""
    job = Job(spark, tables_dir, "merge_log_update", out_dir)
    build_flat_voter_master(spark, tables_dir, job.out_dir)
    return job.store.current("merge_log")


def merge_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole merge ledger by snapshot date, with how long each merge run took."""
    job = Job(spark, tables_dir, "merge_ledger")
    return ledger.merge_ledger(job.table("merge_log"), job.table("merge_runs"))


def merge_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot files waiting for the flat merge, newest name first."""
    return ledger.merge_queue(Job(spark, tables_dir, "merge_queue").table("merge_log"))


def build_flat_history_master(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the history master: per voter and election, the newest snapshot's rows.

    NULL key parts match each other. Every merged file is logged in
    ``history_merge_log``; a rerun rebuilds the same rows, never adding twice.
    """
    job = Job(spark, tables_dir, "build_flat_history_master", out_dir)
    master = ops.flat_master(job.history, HISTORY_KEY, HISTORY_MASTER_COLUMNS, null_safe=True, catalog=job.history_catalog)
    job.store.write_version("history_master", master)
    previous = job.store.current("history_merge_log")
    files = _files(job.history_catalog, spark)
    empty_log = files.select(
        F.lit(None).cast("long").alias("fid"),
        F.lit(None).cast("date").alias("extract_date"),
        F.lit(None).cast("string").alias("filename"),
        F.lit(None).cast("timestamp").alias("merge_date"),
        F.lit(None).cast("string").alias("merge_status"),
    ).limit(0)
    job.store.write_version("history_merge_log", ledger.merge_log_update(previous if previous is not None else empty_log, files, _now()))
    return job.store.current("history_master")


def merge_voters(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Voter master seeded from the oldest snapshot; then newer snapshots before older ones.

    Writes the master as a new version and marks each merged file ``ok``.
    """
    job = Job(spark, tables_dir, "merge_voters", out_dir)
    seed = job.catalog.oldest_files()
    job.store.write_version("voter_master", ops.seeded_master(job.roll, seed, ["voter_id"], VOTER_MASTER_COLUMNS, catalog=job.catalog))
    log = ledger.merge_log_update(_merge_log(job), _files(job.catalog, spark), _now())
    job.store.write_version("merge_log", log)
    return job.store.current("voter_master")


def merge_history_by_voter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per voter, the whole history from the newest snapshot with any history for the voter."""
    job = Job(spark, tables_dir, "merge_history_by_voter")
    return ops.flat_master(job.history, ["voter_id"], HISTORY_MASTER_COLUMNS, catalog=job.history_catalog)


def merge_history_by_election(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """History master seeded from the oldest snapshot, then per unseen election pair, newest first."""
    job = Job(spark, tables_dir, "merge_history_by_election", out_dir)
    seed = job.history_catalog.oldest_files()
    master = ops.seeded_master(
        job.history, seed, HISTORY_KEY, HISTORY_MASTER_COLUMNS, null_safe=True, catalog=job.history_catalog
    )
    job.store.write_version("history_master", master)
    return job.store.current("history_master")


def mark_purged(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mark master voters absent from the newest snapshot as ``PURGED <date>``.

    The marked master is written as a new version.
    """
    job = Job(spark, tables_dir, "mark_purged", out_dir)
    master = ops.flat_master(job.roll, ["voter_id"], VOTER_MASTER_COLUMNS, catalog=job.catalog)
    marked = ops.mark_purged(master, job.newest_roll, job.catalog.newest_date(), job.catalog.newest_files())
    job.store.write_version("voter_master", marked)
    return job.store.current("voter_master").select("voter_id", "snapshot_file", "voter_status")


def change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each snapshot file contributes to the rebuilt voter and history masters."""
    job = Job(spark, tables_dir, "change_counts")
    voters = ops.flat_master(job.roll, ["voter_id"], ["snapshot_file"], catalog=job.catalog)
    history = ops.flat_master(job.history, HISTORY_KEY, ["snapshot_file"], null_safe=True, catalog=job.history_catalog)
    voter_files = _files(job.catalog, spark).select("snapshot_file")
    history_files = _files(job.history_catalog, spark).select("snapshot_file")
    return ops.rows_per_file(voters, voter_files, "voter").unionByName(
        ops.rows_per_file(history, history_files, "voter_history")
    )


def new_voters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest-snapshot rows whose voter id occurs in no other snapshot."""
    job = Job(spark, tables_dir, "new_voters")
    newest = job.catalog.newest_files()
    others = job.roll.filter(~F.col("snapshot_file").isin(newest))
    return ops.new_voters(in_files(job.roll, newest), others)


def existing_voters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest-snapshot rows whose voter id is known from another snapshot."""
    job = Job(spark, tables_dir, "existing_voters")
    newest = job.catalog.newest_files()
    others = job.roll.filter(~F.col("snapshot_file").isin(newest))
    return ops.existing_voters(in_files(job.roll, newest), others)


def new_history_by_voter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous-snapshot history of voters with no history in the newest snapshot."""
    job = Job(spark, tables_dir, "new_history_by_voter")
    return ops.new_history_by_voter(job.previous_history_own, job.newest_history_own)


def new_history_by_election(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous-snapshot history whose voter and election pair is not in the newest snapshot."""
    job = Job(spark, tables_dir, "new_history_by_election")
    return ops.new_history_by_election(job.previous_history_own, job.newest_history_own)

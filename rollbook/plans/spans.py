"""The span master: person, address and district span tables with their ledgers.

The store keeps the three span tables as versions, the list of files folded
into them (``span_files``), the action log and the voter counts per file.
Folding is idempotent, so a stop anywhere is recovered by running again:
files already folded are skipped, and a file folded twice changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators import ledger
from rollbook.operators import spans as ops
from rollbook.operators.snapshots import in_files, late_file
from rollbook.plans.context import Job
from rollbook.sources.store import TableStore

SPAN_TABLES = list(ops.SPAN_KINDS)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


class SpanMaster:
    """Span tables and ledgers kept in one :class:`TableStore`."""

    def __init__(self, store: TableStore, seed_actions: DataFrame | None = None):
        self.store = store
        self.spark = store.spark
        self.seed_actions = seed_actions

    def actions(self) -> DataFrame:
        current = self.store.current("action_log")
        if current is not None:
            return current
        if self.seed_actions is not None:
            return self.seed_actions.select(*ledger.ACTION_LOG_COLUMNS)
        schema = "action_date timestamp, action string, result string, info string"
        return self.spark.createDataFrame([], schema)

    def folded_files(self) -> list[str]:
        files = self.store.current("span_files")
        return [] if files is None else [r[0] for r in files.select("snapshot_file").collect()]

    def counted_files(self) -> list[str]:
        stats = self.store.current("voter_stats")
        return [] if stats is None else [r[0] for r in stats.select("extract_file").distinct().collect()]

    def spans(self, kind: str) -> DataFrame | None:
        return self.store.current(kind)

    def fold(self, roll: DataFrame, files, catalog=None) -> None:
        """Fold the rows of ``files`` into every span table and record the files."""
        files = sorted(set(files))
        if not files:
            return
        rows = in_files(roll, files)
        for kind in SPAN_TABLES:
            self.store.write_version(kind, ops.fold_spans(kind, rows, self.spans(kind), catalog))
        done = sorted(set(self.folded_files()) | set(files))
        self.store.write_version(
            "span_files", self.spark.createDataFrame([(f,) for f in done], "snapshot_file string")
        )

    def log_merges(self, files, acted_at) -> DataFrame:
        """Append one MERGE action per file without one; return the appended rows."""
        files_df = self.spark.createDataFrame([(f,) for f in sorted(set(files))], "snapshot_file string")
        actions = self.actions()
        added = ledger.new_merge_actions(actions, files_df, acted_at)
        self.store.write("_pending_actions", added)
        added = self.store.read("_pending_actions")
        if added.limit(1).count():
            self.store.write_version("action_log", actions.unionByName(added))
        return added

    def record_stats(self, roll: DataFrame, files, counted_at) -> None:
        """Append voter counts per file and status for ``files``."""
        if not files:
            return
        stats = ledger.voter_stats(in_files(roll, files), counted_at)
        current = self.store.current("voter_stats")
        self.store.write_version("voter_stats", stats if current is None else current.unionByName(stats))


def build_span_master(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fold every stored snapshot into the span tables; return the person spans.

    Files not yet in the store's spans are folded, files without voter counts
    are counted, and files without a MERGE action get one. Each step looks at
    its own table, so a run after a stop adds exactly what is missing.
    """
    job = Job(spark, tables_dir, "build_span_master", out_dir)
    master = SpanMaster(job.store, job.table("action_log"))
    all_files = [f for f, _ in job.catalog.files]
    now = _now()
    master.fold(job.roll, set(all_files) - set(master.folded_files()), job.catalog)
    master.record_stats(job.roll, sorted(set(all_files) - set(master.counted_files())), now)
    master.log_merges(all_files, now)
    return master.spans("person_spans")


def merge_once(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge each snapshot file at most once: fold files without a MERGE action and log them.

    Returns the action rows appended by this run (none on a second run).
    """
    job = Job(spark, tables_dir, "merge_once", out_dir)
    master = SpanMaster(job.store, job.table("action_log"))
    merged = {r[0] for r in ledger.merged_files(master.actions()).collect()}
    todo = sorted({f for f, _ in job.catalog.files} - merged)
    now = _now()
    master.fold(job.roll, todo, job.catalog)
    return master.log_merges(todo, now)


def voter_stats(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Voter counts per snapshot file and status, appended to the ``voter_stats`` table.

    Only this run's counts are returned; the table keeps those of all runs.
    """
    job = Job(spark, tables_dir, "voter_stats", out_dir)
    counted_at = _now()
    SpanMaster(job.store).record_stats(job.roll, [f for f, _ in job.catalog.files], counted_at)
    return ledger.voter_stats(job.roll, counted_at)


def person_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person spans over all stored snapshots."""
    job = Job(spark, tables_dir, "person_spans")
    return ops.person_spans(ops.person_observations(job.roll, job.catalog))


def address_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address spans over all stored snapshots."""
    job = Job(spark, tables_dir, "address_spans")
    return ops.address_spans(ops.address_observations(job.roll, job.catalog))


def district_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District spans over all stored snapshots."""
    job = Job(spark, tables_dir, "district_spans")
    return ops.district_spans(ops.district_observations(job.roll, job.catalog))


def _late_split(job: Job):
    late = late_file(job.roll)
    observed = ops.key_observations(in_files(job.roll, [late]), job.catalog)
    others = job.roll.filter(F.col("snapshot_file") != F.lit(late))
    spans = ops.person_spans(ops.person_observations(others, job.catalog))
    return observed, spans


def span_extensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations of the last-loaded snapshot that widen a known person span."""
    observed, spans = _late_split(Job(spark, tables_dir, "span_extensions"))
    return ops.span_extensions(observed, spans)


def uncovered_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations of the last-loaded snapshot that no person span covers."""
    observed, spans = _late_split(Job(spark, tables_dir, "uncovered_observations"))
    return ops.uncovered_observations(observed, spans)


"""The job that hides protected voters in every stored snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import protection as ops
from rollbook.operators import spans
from rollbook.operators.snapshots import in_files, with_snapshot_date
from rollbook.plans.context import Job
from rollbook.plans.snapshots import stored_snapshots


def protect_suppressed_voters(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All stored snapshots, with the personal fields of voters who are now protected blank in each of them.

    Only snapshot files that still show such data are written again, in place of
    their earlier copy in the store; the delivered tables are read only. Span tables
    that the store holds are built anew from the protected snapshots. Versions of them
    that earlier runs wrote are not removed: expire those with the store. Flat masters are
    not changed: merge them again from the snapshots returned here. A stopped run is
    finished by the next one; a run after a finished one changes no snapshot.
    """
    job = Job(spark, tables_dir, "protect_suppressed_voters", out_dir)
    roll = stored_snapshots(job, "roll_snapshots")
    job.store.write_version("protected_voters", ops.protected_voters(with_snapshot_date(roll)))
    protected = job.store.current("protected_voters")
    shown = roll.join(protected, "voter_id", "left_semi").filter(ops.shows_personal_data())
    # One name for each snapshot file at most.
    files = [r[0] for r in shown.select("snapshot_file").distinct().collect()]
    # The span tables go first: a run stopped in between still finds the files to protect.
    safe = ops.blank_protected(roll, protected)
    for kind in spans.SPAN_KINDS if files else ():
        if job.store.has(kind):
            job.store.write_version(kind, spans.fold_spans(kind, safe, None, job.catalog))
    if files:
        job.store.write_partitions("repaired_roll_snapshots", ops.blank_protected(in_files(roll, files), protected), ["snapshot_file"])
    return stored_snapshots(job, "roll_snapshots")

"""Incremental merges into stored masters, and repairs of load stamps that were stopped half-way."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from rollbook.operators import merge as ops
from rollbook.operators.snapshots import snapshot_catalog, with_snapshot_index
from rollbook.plans import masters, snapshots
from rollbook.plans.context import Job
from rollbook.sources.store import TableStore
from tests.conftest import assert_same_rows, rows_of, sort_rows


def test_pending_files():
    log = [("a", "ok"), ("b", "failed"), ("c", None), ("d", "failed"), ("d", None), ("e", None), ("e", "ok")]
    assert ops.pending_files(list("abcdef"), log) == (["a", "e"], ["c", "d", "f"])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_only_missing_voters_are_added(spark, request, folder, out_dir):
    tables_dir = request.getfixturevalue(folder)
    found = masters.merge_pending_snapshots(spark, tables_dir, out_dir)
    assert_same_rows(found, tables_dir, ops.MERGE_PENDING_SNAPSHOTS_SQL)
    store = TableStore(spark, out_dir)
    log = store.current("merge_log")
    assert log.where("merge_status IS NULL").isEmpty() and not log.where("merge_status = 'failed'").isEmpty()
    runs = store.current("merge_runs").collect()
    assert len(runs) == 2 and all(r.finished_at >= r.started_at for r in runs)
    parts = store.versions("voter_master_parts")
    again = masters.merge_pending_snapshots(spark, tables_dir, out_dir)
    assert store.versions("voter_master_parts") == parts
    assert again.count() == found.count()


def test_stopped_merge_adds_no_voter_twice(spark, sf0001, out_dir, monkeypatch):
    whole = sort_rows(rows_of(masters.merge_pending_snapshots(spark, sf0001)))

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(masters.ledger, "merge_log_update", stop)
        with pytest.raises(KeyboardInterrupt):
            masters.merge_pending_snapshots(spark, sf0001, out_dir)
    assert TableStore(spark, out_dir).current("merge_runs").where("finished_at IS NULL").count() == 2
    assert sort_rows(rows_of(masters.merge_pending_snapshots(spark, sf0001, out_dir))) == whole


def test_newest_rows_pass_without_a_shuffle(spark, sf001):
    job = Job(spark, sf001, "plan")
    master = ops.flat_master(job.roll, ["voter_id"], ["voter_id", "email", "snapshot_file"], catalog=job.catalog)
    newest = master._jdf.queryExecution().optimizedPlan().children().head().toString()
    assert "Join" not in newest and "Aggregate" not in newest and "roll_20250610" in newest


@pytest.mark.parametrize("stopped_at", [None, "write_partitions", "write_version"])
def test_restamping_logs_every_repair_once(spark, sf001, out_dir, monkeypatch, stopped_at):
    job = Job(spark, sf001, "restamp", out_dir)
    before = job.table("action_log").where("action = 'RESTAMP'").count()
    if stopped_at:
        original = getattr(TableStore, stopped_at)

        def stop(self, name, *args, **kwargs):
            if name in ("repaired_roll_snapshots", "action_log"):
                raise KeyboardInterrupt
            return original(self, name, *args, **kwargs)

        with monkeypatch.context() as m:
            m.setattr(TableStore, stopped_at, stop)
            with pytest.raises(KeyboardInterrupt):
                snapshots.restamp_snapshot_dates(spark, sf001, out_dir)
    assert_same_rows(snapshots.restamp_snapshot_dates(spark, sf001, out_dir), sf001, snapshots.RESTAMP_SNAPSHOT_DATES_SQL)
    changed = job.store.current("restamp_counts").where("restamped > 0").select("snapshot_file").distinct().count()
    assert changed > 0
    for name in snapshots.STORED_TABLES:
        held = snapshots.stored_snapshots(job, name)
        assert held.where(snapshots.restamp_flag()).isEmpty()
        assert held.count() == job.table(name).count()
        assert held.where("extract_date IS NULL").count() == job.table(name).where("extract_date IS NULL").count()
    again = snapshots.restamp_snapshot_dates(spark, sf001, out_dir)
    assert again.agg(F.sum("restamped")).first()[0] == 0
    assert job.store.current("action_log").where("action = 'RESTAMP'").count() == before + changed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _two_snapshots(spark):
    rows = [("1", "roll_20250114.db"), ("2", "roll_20250114.db"), ("2", "roll_20250211.db"), ("3", "roll_20250211.db")]
    return spark.createDataFrame(rows, "voter_id string, snapshot_file string")


def test_snapshot_dates_are_attached_without_a_shuffle_by_file(spark):
    roll = _two_snapshots(spark)
    dated = with_snapshot_index(roll, snapshot_catalog(roll), spark)
    assert "Exchange hashpartitioning" not in _plan(dated)
    assert sorted((r.voter_id, r.snapshot_index) for r in dated.collect()) == [("1", 0), ("2", 0), ("2", 1), ("3", 1)]


def test_merges_drop_unwanted_rows_before_the_shuffle(spark):
    roll = _two_snapshots(spark)
    files = ["roll_20250114.db", "roll_20250211.db"]
    seeded = ops.seeded_master(roll, files[:1], ["voter_id"], roll.columns)
    newest = ops.newest_file_rows(roll, files, ["voter_id"])
    for merged in (seeded, newest):
        assert re.search(r"BroadcastHashJoin.*LeftSemi", _plan(merged))
    assert sorted(map(tuple, seeded.collect())) == [("1", files[0]), ("2", files[0]), ("3", files[1])]
    assert sorted(map(tuple, newest.collect())) == [("1", files[0]), ("2", files[1]), ("3", files[1])]

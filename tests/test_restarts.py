"""Runs into a store that an earlier run has filled in full or in part."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rollbook.operators.ledger import MERGE_LEDGER_SQL
from rollbook.plans import deliveries, masters, spans
from rollbook.plans.context import Job
from rollbook.sources.store import TableStore
from tests.conftest import assert_same_rows


def test_span_master_adds_what_a_stopped_run_left_out(spark, sf0001, out_dir):
    job = Job(spark, sf0001, "spans", out_dir)
    files = [f for f, _ in job.catalog.files]
    # A run that stopped after folding: neither counts nor actions are written.
    spans.SpanMaster(job.store, job.table("action_log")).fold(job.roll, files, job.catalog)
    for _ in range(2):
        spans.build_span_master(spark, sf0001, out_dir=out_dir)
        stats = job.store.current("voter_stats")
        assert stats.agg(F.sum("voters")).first()[0] == job.roll.count()
        merged = [r.info for r in job.store.current("action_log").where("action = 'MERGE'").collect()]
        assert set(files) <= set(merged)
        seeded = job.table("action_log").where("action = 'MERGE'").count()
        assert len(merged) == seeded + len(set(files) - {r.info for r in job.table("action_log").collect()})


def test_clean_redelivery_clears_old_rejects(spark, sf001, out_dir):
    job = Job(spark, sf001, "deliveries", out_dir)
    label = deliveries._default_delivery(job)
    lines, files = job.table("delivery_lines"), job.table("delivery_files")
    deliveries.DeliveryImport(job.store, lines, files).run([label], force=True)
    refused = job.store.read_partitioned("rejects_registration").select("line_id")
    assert not refused.isEmpty()
    again = lines.join(spark.createDataFrame(refused.toPandas()), "line_id", "left_anti")
    deliveries.DeliveryImport(job.store, again, files).run([label], force=True)
    assert job.store.read_partitioned("rejects_registration").isEmpty()
    assert not job.store.read_partitioned("rejects_history").isEmpty()


def test_strict_parsers_write_refused_lines(spark, sf0001, out_dir):
    rejects = sorted(map(tuple, deliveries.delivery_rejects(spark, sf0001).collect()))
    deliveries.parse_strict_registration(spark, sf0001, out_dir)
    deliveries.parse_strict_history(spark, sf0001, out_dir)
    store = TableStore(spark, out_dir)
    written = store.read("refused_registration_lines").unionAll(store.read("refused_history_lines"))
    assert sorted(map(tuple, written.collect())) == rejects != []


def test_merge_ledger(spark, sf0001):
    assert_same_rows(masters.merge_ledger(spark, sf0001), sf0001, MERGE_LEDGER_SQL, ordered=True)
    stopped = masters.merge_ledger(spark, sf0001).where("run_id IS NOT NULL AND run_minutes IS NULL").first()
    assert isinstance(stopped.started_at, dt.datetime)

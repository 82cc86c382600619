"""Hiding protected voters in every stored snapshot."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rollbook.operators import protection as ops
from rollbook.operators.snapshots import with_snapshot_date
from rollbook.plans import protection, spans
from rollbook.plans.context import Job
from rollbook.plans.snapshots import restamp_snapshot_dates
from tests.conftest import assert_same_rows, rows_of, sort_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(protection.protect_suppressed_voters(spark, tables_dir), tables_dir, ops.PROTECT_SUPPRESSED_VOTERS_SQL)


def test_newest_snapshot_decides(spark):
    # Made-up voters: a is protected now, b no longer, c in one of two rows, d left the roll protected.
    rows = [("a", 1, None), ("a", 2, "Y"), ("b", 1, "Y"), ("b", 2, "N"), ("c", 2, "Y"), ("c", 2, None), ("d", 1, "Y"), ("e", 2, "y")]
    roll = spark.createDataFrame([(v, f"roll_2025010{d}.db", s) for v, d, s in rows], "voter_id string, snapshot_file string, is_suppressed string")
    assert sorted(r[0] for r in ops.protected_voters(with_snapshot_date(roll)).collect()) == ["a", "c", "d"]


def test_second_run_changes_nothing(spark, sf0001, out_dir):
    restamp_snapshot_dates(spark, sf0001, out_dir)
    spans.build_span_master(spark, sf0001, out_dir)
    first = protection.protect_suppressed_voters(spark, sf0001, out_dir)
    rows = sort_rows(rows_of(first))
    files = sorted(first.inputFiles())
    second = protection.protect_suppressed_voters(spark, sf0001, out_dir)
    assert sort_rows(rows_of(second)) == rows
    assert sorted(second.inputFiles()) == files
    # Repaired stamps stay repaired.
    dated = with_snapshot_date(second).filter("extract_date IS NOT NULL")
    assert dated.filter("extract_date != snapshot_date").isEmpty()


def test_spans_forget_protected_voters(spark, sf0001, out_dir):
    spans.build_span_master(spark, sf0001, out_dir)
    protection.protect_suppressed_voters(spark, sf0001, out_dir)
    hidden = spark.read.parquet(f"{out_dir}/protected_voters")
    persons = Job(spark, sf0001, "spans", out_dir).store.current("person_spans")
    found = persons.join(hidden, "voter_id", "left_semi")
    assert not found.isEmpty()
    assert found.filter(F.concat_ws("", "name_first", "name_last", "birth_date") != "").isEmpty()

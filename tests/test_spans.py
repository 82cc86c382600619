"""Span tables: expected-result SQL, order independence, idempotence and the span master ledgers."""

from __future__ import annotations

import pytest

from rollbook.operators import ledger as ledger_sql
from rollbook.operators import spans as ops
from rollbook.plans import spans as plans
from rollbook.sources.store import TableStore
from tests.conftest import assert_same_rows, rows_of, sort_rows

CASES = [
    (plans.person_spans, ops.PERSON_SPANS_SQL),
    (plans.address_spans, ops.ADDRESS_SPANS_SQL),
    (plans.district_spans, ops.DISTRICT_SPANS_SQL),
    (plans.span_extensions, ops.SPAN_EXTENSIONS_SQL),
    (plans.uncovered_observations, ops.UNCOVERED_OBSERVATIONS_SQL),
]


@pytest.mark.parametrize("fn,expected_sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder, fn, expected_sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(fn(spark, tables_dir), tables_dir, expected_sql)


def test_fold_order_and_replay_do_not_matter(spark, odd, tmp_path):
    roll = spark.read.parquet(f"{odd}/roll_snapshots.parquet")
    files = sorted(r[0] for r in roll.select("snapshot_file").distinct().collect())
    store = TableStore(spark, str(tmp_path / "spans"))
    master = plans.SpanMaster(store)
    # Newest first, one at a time, then an older file again.
    for f in reversed(files):
        master.fold(roll, [f])
    master.fold(roll, [files[0]])
    for kind, sql in [
        ("person_spans", ops.PERSON_SPANS_SQL),
        ("address_spans", ops.ADDRESS_SPANS_SQL),
        ("district_spans", ops.DISTRICT_SPANS_SQL),
    ]:
        assert_same_rows(master.spans(kind), odd, sql)


def test_build_span_master_is_restartable(spark, odd, out_dir):
    first = plans.build_span_master(spark, odd, out_dir=out_dir)
    assert_same_rows(first, odd, ops.PERSON_SPANS_SQL)
    again = plans.build_span_master(spark, odd, out_dir=out_dir)
    assert sort_rows(rows_of(again)) == sort_rows(rows_of(first))
    store = TableStore(spark, out_dir)
    assert_same_rows(store.current("address_spans"), odd, ops.ADDRESS_SPANS_SQL)
    assert_same_rows(store.current("district_spans"), odd, ops.DISTRICT_SPANS_SQL)
    actions = store.current("action_log")
    merges = [r["info"] for r in actions.filter("action = 'MERGE'").collect()]
    assert len(set(merges)) == 6
    stats = store.current("voter_stats")
    assert_same_rows(stats.drop("action_date"), odd, ledger_sql.VOTER_STATS_SQL)


def test_merge_once(spark, odd, out_dir):
    added = plans.merge_once(spark, odd, out_dir=out_dir)
    assert_same_rows(added.drop("action_date"), odd, ledger_sql.MERGE_ONCE_SQL)
    assert plans.merge_once(spark, odd, out_dir=out_dir).count() == 0


def test_voter_stats_returns_only_its_own_run(spark, sf0001, out_dir):
    from rollbook.plans.spans import voter_stats

    first = voter_stats(spark, sf0001, out_dir).count()
    assert voter_stats(spark, sf0001, out_dir).count() == first > 0

"""County subsets, decoding, quality checks and flat merges against their expected-result SQL."""

from __future__ import annotations

import pytest

from rollbook.operators import ledger as ledger_sql
from rollbook.operators import lookups as lookup_sql
from rollbook.operators import merge as merge_sql
from rollbook.operators import quality as quality_sql
from rollbook.operators import subset as subset_sql
from rollbook.plans import lookups, masters, quality, subsets
from tests.conftest import assert_same_rows, rows_of

READ_ONLY = [
    (subsets.county_voters, subset_sql.COUNTY_VOTERS_SQL),
    (subsets.county_history, subset_sql.COUNTY_HISTORY_SQL),
    (subsets.prune_history, subset_sql.PRUNE_HISTORY_SQL),
    (lookups.decode_codes, lookup_sql.DECODE_CODES_SQL),
    (quality.duplicate_voter_ids, quality_sql.DUPLICATE_VOTER_IDS_SQL),
    (quality.history_orphans, quality_sql.HISTORY_ORPHANS_SQL),
    (quality.duplicate_identities, quality_sql.DUPLICATE_IDENTITIES_SQL),
    (masters.merge_history_by_voter, merge_sql.MERGE_HISTORY_BY_VOTER_SQL),
    (masters.change_counts, merge_sql.CHANGE_COUNTS_SQL),
    (masters.new_voters, merge_sql.NEW_VOTERS_SQL),
    (masters.existing_voters, merge_sql.EXISTING_VOTERS_SQL),
    (masters.new_history_by_voter, merge_sql.NEW_HISTORY_BY_VOTER_SQL),
    (masters.new_history_by_election, merge_sql.NEW_HISTORY_BY_ELECTION_SQL),
    (masters.merge_queue, ledger_sql.MERGE_QUEUE_SQL),
]


@pytest.mark.parametrize("fn,expected_sql", READ_ONLY, ids=[f.__name__ for f, _ in READ_ONLY])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_read_only_queries(spark, request, folder, fn, expected_sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(fn(spark, tables_dir), tables_dir, expected_sql)


WRITING = [
    (subsets.prune_to_county, subset_sql.PRUNE_TO_COUNTY_SQL),
    (subsets.county_extract, subset_sql.COUNTY_EXTRACT_SQL),
    (subsets.county_prune, subset_sql.COUNTY_PRUNE_SQL),
    (lookups.load_code_tables, lookup_sql.LOAD_CODE_TABLES_SQL),
    (quality.snapshot_quality_report, quality_sql.SNAPSHOT_QUALITY_REPORT_SQL),
    (masters.build_flat_voter_master, merge_sql.BUILD_FLAT_VOTER_MASTER_SQL),
    (masters.build_flat_history_master, merge_sql.BUILD_FLAT_HISTORY_MASTER_SQL),
    (masters.merge_voters, merge_sql.MERGE_VOTERS_SQL),
    (masters.merge_history_by_election, merge_sql.MERGE_HISTORY_BY_ELECTION_SQL),
    (masters.mark_purged, merge_sql.MARK_PURGED_SQL),
]


@pytest.mark.parametrize("fn,expected_sql", WRITING, ids=[f.__name__ for f, _ in WRITING])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_writing_jobs(spark, request, folder, out_dir, fn, expected_sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(fn(spark, tables_dir, out_dir=out_dir), tables_dir, expected_sql)


def test_county_prune_writes_versions(spark, odd, out_dir):
    counts = {r["table_name"]: r for r in subsets.county_prune(spark, odd, out_dir=out_dir).collect()}
    kept = spark.read.parquet(f"{out_dir}/roll_snapshot/v=000001").count()
    assert kept == counts["roll_snapshots"]["kept"]
    kept_history = spark.read.parquet(f"{out_dir}/history_snapshot/v=000001").count()
    assert kept_history == counts["history_snapshots"]["kept"]


def test_merge_log_update(spark, odd, out_dir):
    log = masters.merge_log_update(spark, odd, out_dir=out_dir)
    assert_same_rows(log.drop("merge_date"), odd, ledger_sql.MERGE_LOG_UPDATE_SQL)
    failed = [r for r in log.collect() if r["merge_status"] == "failed"]
    assert failed and all(r["merge_date"] is not None for r in failed)


def test_flat_master_rerun_is_stable(spark, odd, out_dir):
    first = rows_of(masters.build_flat_voter_master(spark, odd, out_dir=out_dir))
    second = rows_of(masters.build_flat_voter_master(spark, odd, out_dir=out_dir))
    assert sorted(map(repr, first)) == sorted(map(repr, second))
    log = spark.read.parquet(f"{out_dir}/merge_log/v=000002")
    assert log.filter("merge_status = 'ok'").count() == log.filter("filename like 'roll_2025%'").count()

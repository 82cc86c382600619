"""Address occupancy, roll-up, pages and mailing lists against their expected-result SQL."""

from __future__ import annotations

import pytest

from rollbook.operators import addresses as sql
from rollbook.plans import addresses as plans
from tests.conftest import assert_same_rows, rows_of

CASES = [
    ("address_rows", sql.ADDRESS_ROWS_SQL),
    ("residential_counts", sql.RESIDENTIAL_COUNTS_SQL),
    ("mailing_counts", sql.MAILING_COUNTS_SQL),
    ("address_counts_normalized", sql.ADDRESS_COUNTS_NORMALIZED_SQL),
    ("zip_rollup", sql.ZIP_ROLLUP_SQL),
    ("address_list", sql.ADDRESS_LIST_SQL),
    ("address_list_clean", sql.ADDRESS_LIST_CLEAN_SQL),
]


@pytest.mark.parametrize("name,expected_sql", CASES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder, name, expected_sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(plans, name)(spark, tables_dir), tables_dir, expected_sql)


def test_address_counts_written(spark, sf001, out_dir):
    df = plans.address_counts(spark, sf001, out_dir=out_dir)
    assert_same_rows(df, sf001, sql.ADDRESS_COUNTS_SQL)


def test_pages_in_order(spark, odd):
    assert_same_rows(plans.zip_page(spark, odd, offset=3), odd, sql.ZIP_PAGE_SQL.replace("OFFSET 200", "OFFSET 3"), ordered=True)
    assert_same_rows(
        plans.shared_address_page(spark, odd, offset=7),
        odd,
        sql.SHARED_ADDRESS_PAGE_SQL.replace("OFFSET 5000", "OFFSET 7"),
        ordered=True,
    )


def test_sorted_list_and_export(spark, sf001, out_dir):
    assert_same_rows(plans.sorted_address_list(spark, sf001), sf001, sql.SORTED_ADDRESS_LIST_SQL, ordered=True)
    exported = plans.mailing_list_export(spark, sf001, out_dir=out_dir)
    assert_same_rows(exported, sf001, sql.SORTED_ADDRESS_LIST_SQL, ordered=True)
    csv = spark.read.option("header", True).csv(f"{out_dir}/mailing_list_csv")
    assert csv.columns == ["res_address", "res_address1", "res_city", "res_state", "res_zipcode"]
    assert csv.count() == exported.count()


def test_address_report_returns_rollup(spark, odd, out_dir):
    rollup = plans.address_report(spark, odd, out_dir=out_dir)
    assert_same_rows(rollup, odd, sql.ZIP_ROLLUP_SQL)
    dups = spark.read.parquet(f"{out_dir}/duplicate_voter_ids")
    assert all(r["rows"] > 1 for r in dups.collect())
    total = sum(r[0] for r in rows_of(spark.read.parquet(f"{out_dir}/address_counts").select("instances")))
    assert total == sum(r[0] for r in rows_of(rollup.select("instances")))

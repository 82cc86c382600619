"""Hand-written cases for the merge, span and address rules, and plan checks.

All voter rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbook.layouts import HISTORY_MASTER_COLUMNS, PERSON_KEY, REGISTRATION_FIELDS, VOTER_MASTER_COLUMNS
from rollbook.operators import addresses, merge, spans
from rollbook.operators.skew import spread_join
from rollbook.operators.snapshots import snapshot_catalog
from rollbook.plans import addresses as address_plans
from rollbook.plans import analytics, masters, quality, subsets
from rollbook.plans import spans as span_plans

ROLL_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in REGISTRATION_FIELDS]
    + [
        T.StructField("extract_date", T.DateType()),
        T.StructField("snapshot_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
HISTORY_SCHEMA = (
    "county_code string, voter_id string, election_date string, election_type string, history_code string, "
    "extract_date date, snapshot_file string, loaded_at timestamp"
)


def roll_row(voter_id: str, day: str, **fields):
    values = {c: "" for c in REGISTRATION_FIELDS}
    values.update(county_code="AAA", voter_id=voter_id, name_first="ANA", name_last="ROE", birth_date="01/01/1970")
    values.update(fields)
    d = dt.date(int(day[:4]), int(day[4:6]), int(day[6:]))
    return tuple(values[c] for c in REGISTRATION_FIELDS) + (d, f"roll_{day}.db", dt.datetime(2025, 1, 1))


def history_row(voter_id: str, election: str, day: str, code: str = "Y"):
    d = dt.date(int(day[:4]), int(day[4:6]), int(day[6:]))
    return ("AAA", voter_id, election, "GEN", code, d, f"roll_{day}.db", dt.datetime(2025, 1, 1))


def test_span_widens_both_ways_and_freezes_attributes(spark):
    rows = [
        roll_row("1", "20250708", party_affiliation="REP", res_address1="B ST", cong_dist="9"),
        roll_row("1", "20250610", party_affiliation="DEM", res_address1="A ST", cong_dist="7"),
        roll_row("1", "20250812", party_affiliation="NPA", res_address1="A ST", cong_dist="8"),
    ]
    roll = spark.createDataFrame(rows, ROLL_SCHEMA)
    person = spans.person_spans(spans.person_observations(roll)).collect()
    assert len(person) == 1
    assert (person[0]["first_instance"], person[0]["last_instance"]) == (dt.date(2025, 6, 10), dt.date(2025, 8, 12))
    assert person[0]["party_affiliation"] == "DEM"
    addr = {r["address1"]: r for r in spans.address_spans(spans.address_observations(roll)).collect()}
    assert addr["A ST"]["first_instance"] == dt.date(2025, 6, 10) and addr["A ST"]["last_instance"] == dt.date(2025, 8, 12)
    assert addr["B ST"]["first_instance"] == addr["B ST"]["last_instance"] == dt.date(2025, 7, 8)
    district = spans.district_spans(spans.district_observations(roll)).collect()
    assert len(district) == 1 and district[0]["cong_dist"] == "7"


def test_mailing_equal_to_residence_is_one_res_row(spark):
    rows = [
        roll_row("1", "20250610", res_address1="1 A ST", res_zipcode="32000", mail_address1="1 A ST", mail_zipcode="32000"),
        roll_row("1", "20250708", res_address1="1 A ST", res_zipcode="32001"),
    ]
    got = spans.address_spans(spans.address_observations(spark.createDataFrame(rows, ROLL_SCHEMA))).collect()
    assert sorted((r["address_type"], r["zipcode"]) for r in got) == [("RES", "32000"), ("RES", "32001")]


def test_newest_source_keeps_repeats_and_master_rows_win(spark):
    rows = [
        roll_row("1", "20250610", name_last="OLD"),
        roll_row("1", "20250708", name_last="NEW"),
        roll_row("2", "20250708", name_last="A"),
        roll_row("2", "20250708", name_last="B"),
        roll_row("3", "20250610", name_last="ONLY"),
    ]
    roll = spark.createDataFrame(rows, ROLL_SCHEMA)
    flat = {(r["voter_id"], r["name_last"]) for r in merge.flat_master(roll, ["voter_id"], VOTER_MASTER_COLUMNS).collect()}
    assert flat == {("1", "NEW"), ("2", "A"), ("2", "B"), ("3", "ONLY")}
    seeded = merge.seeded_master(roll, ["roll_20250610.db"], ["voter_id"], VOTER_MASTER_COLUMNS).collect()
    assert sorted((r["voter_id"], r["name_last"]) for r in seeded) == [("1", "OLD"), ("2", "A"), ("2", "B"), ("3", "ONLY")]


def test_history_merge_rules(spark):
    rows = [
        history_row("1", "E1", "20250610"),
        history_row("1", "E2", "20250610", "P"),
        history_row("1", "E2", "20250708", "Y"),
    ]
    history = spark.createDataFrame(rows, HISTORY_SCHEMA)
    by_voter = merge.flat_master(history, ["voter_id"], HISTORY_MASTER_COLUMNS).collect()
    assert [(r["election_date"], r["history_code"]) for r in by_voter] == [("E2", "Y")]
    by_election = merge.flat_master(history, ["voter_id", "election_date"], HISTORY_MASTER_COLUMNS, null_safe=True)
    assert sorted((r["election_date"], r["history_code"]) for r in by_election.collect()) == [("E1", "Y"), ("E2", "Y")]


def test_purge_label(spark):
    rows = [roll_row("1", "20250708"), roll_row("2", "20250813")]
    roll = spark.createDataFrame(rows, ROLL_SCHEMA)
    master = merge.flat_master(roll, ["voter_id"], VOTER_MASTER_COLUMNS)
    newest = roll.filter(F.col("snapshot_file") == "roll_20250813.db")
    marked = {r["voter_id"]: r["voter_status"] for r in merge.mark_purged(master, newest, dt.date(2025, 8, 13)).collect()}
    assert marked == {"1": "PURGED 2025-08-13", "2": ""}


def test_space_squeeze_keeps_zeros_and_union_merges_equal_rows(spark):
    rows = [
        roll_row("1", "20250708", res_address1="  100  MAIN   ST ", res_city="X", res_state="FL", res_zipcode="32000"),
        roll_row(
            "2",
            "20250708",
            res_address1="",
            mail_address1="  100  MAIN   ST ",
            mail_city="X",
            mail_state="FL",
            mail_zipcode="32000",
            mail_country="USA",
        ),
    ]
    roll = spark.createDataFrame(rows, ROLL_SCHEMA)
    counts = addresses.address_counts(roll).collect()
    assert sorted(r["address1"] for r in counts) == ["100 MAIN ST", "100 MAIN ST"]
    # Same address, but different voter ids: the groups are not equal in all ten columns.
    assert len(counts) == 2
    same = [roll_row("1", "20250708", res_address1="9 B ST", mail_address1="9 B ST", mail_country="USA")]
    merged = addresses.address_counts(spark.createDataFrame(same, ROLL_SCHEMA)).collect()
    assert len(merged) == 1 and merged[0]["instances"] == 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_new_and_existing_voters_split_the_newest_snapshot(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    new = masters.new_voters(spark, tables_dir)
    old = masters.existing_voters(spark, tables_dir)
    roll = spark.read.parquet(f"{tables_dir}/roll_snapshots.parquet")
    newest_rows = roll.filter(F.col("snapshot_file").isin(snapshot_catalog(roll).newest_files()))
    assert new.count() + old.count() == newest_rows.count()
    assert new.select("voter_id").intersect(old.select("voter_id")).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_span_keys_are_unique(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    person = span_plans.person_spans(spark, tables_dir)
    assert person.count() == person.select(*PERSON_KEY).distinct().count()
    from rollbook.layouts import ADDRESS_KEY, DISTRICT_KEY

    addr = span_plans.address_spans(spark, tables_dir)
    assert addr.count() == addr.select(*ADDRESS_KEY).distinct().count()
    district = span_plans.district_spans(spark, tables_dir)
    assert district.count() == district.select(*DISTRICT_KEY).distinct().count()


PLANNED = [
    address_plans.address_report,
    address_plans.address_list,
    masters.new_voters,
    masters.change_counts,
    quality.snapshot_quality_report,
    subsets.county_history,
    analytics.mover_flows,
    analytics.registration_churn,
    analytics.precinct_turnout,
    span_plans.span_extensions,
]


@pytest.mark.parametrize("fn", PLANNED, ids=[f.__name__ for f in PLANNED])
def test_plans_stay_in_the_jvm_without_pair_joins(spark, sf001, fn):
    df = fn(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_newest_and_county_filters_reach_the_scan(spark, sf001):
    df = address_plans.address_list(spark, sf001)
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "EqualTo(snapshot_file" in pushed[0] and "EqualTo(county_code" in pushed[0]
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert "email" not in read[0] and "name_last" not in read[0]


SPLIT_SMALL_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture()
def small_splits(spark):
    """Adaptive execution that already splits partitions of a kilobyte."""
    before = {k: spark.conf.get(k, None) for k in SPLIT_SMALL_PARTITIONS}
    for k, v in SPLIT_SMALL_PARTITIONS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_join_with_an_aggregate_splits_a_hot_key(spark, small_splits):
    # One made-up key holds a third of the rows.
    key = F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.col("id").cast("string"))
    rows = spark.range(30000).select(key.alias("k"), F.col("id").alias("v"))
    out = spread_join(rows, rows.groupBy("k").agg(F.min("v").alias("m")), ["k"])
    got = {(r.k, r.v): r.m for r in out.collect()}
    assert got == {("HOT" if v % 3 == 0 else str(v), v): 0 if v % 3 == 0 else v for v in range(30000)}
    assert "SortMergeJoin(skew=true)" in out._jdf.queryExecution().executedPlan().toString()


def test_hot_voter_partition_is_split(spark, small_splits):
    # One made-up voter id holds a third of the rows.
    df = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.col("id").cast("string")).alias("voter_id"),
        F.date_add(F.lit(dt.date(2025, 1, 1)), (F.col("id") % 5).cast("int")).alias("snapshot_date"),
        F.col("id"),
    )
    out = merge.newest_source(df, ["voter_id"])
    rows = out.collect()
    hot = [r for r in rows if r["voter_id"] == "HOT"]
    assert len(hot) == 2000 and all(r["snapshot_date"] == dt.date(2025, 1, 5) for r in hot)
    assert len(rows) == 22000
    assert "SortMergeJoin(skew=true)" in out._jdf.queryExecution().executedPlan().toString()


def test_import_report_reads_only_the_reported_partitions(spark, sf001, out_dir):
    from rollbook.plans import deliveries

    df = deliveries.import_pending_deliveries(spark, sf001, out_dir=out_dir)
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    scans = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    assert any("extract_date" in line and " IN (" in line for line in scans)
    assert any("delivery" in line and " IN (" in line for line in scans)
    assert all(" IN (" in line for line in scans), scans

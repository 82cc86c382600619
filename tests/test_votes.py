"""Votes as registered, voting records and record versions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rollbook.layouts import REGISTRATION_FIELDS
from rollbook.operators import versions as version_ops
from rollbook.operators import votes as vote_ops
from rollbook.plans import votes
from rollbook.plans.context import Job
from tests.conftest import assert_same_rows, rows_of, sort_rows

CASES = [
    (votes.votes_as_registered, vote_ops.VOTES_AS_REGISTERED_SQL),
    (votes.voting_records, vote_ops.VOTING_RECORDS_SQL),
    (votes.build_voter_versions, version_ops.BUILD_VOTER_VERSIONS_SQL),
]


@pytest.mark.parametrize("fn,expected_sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder, fn, expected_sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(fn(spark, tables_dir), tables_dir, expected_sql)


def day(month: int) -> dt.date:
    return dt.date(2024, month, 10)


def test_registration_is_the_one_at_the_election(spark):
    # Made-up voters: a moves between snapshots, b is known late, c twice in one snapshot.
    roll = spark.createDataFrame(
        [
            ("a", day(1), "ORA", "1", "X"),
            ("a", day(3), "DAD", "2", "X"),
            ("b", day(5), "ORA", "7", "Y"),
            ("b", day(6), "ORA", "8", "Y"),
            ("c", day(1), "ORA", "5", "Z"),
            ("c", day(1), "ORA", None, "Z"),
        ],
        "voter_id string, snapshot_date date, county_code string, precinct string, party_affiliation string",
    )
    ballots = [
        ("a", "01/10/2024"),  # on the day of a snapshot
        ("a", "03/09/2024"),  # the day before the next one
        ("a", "12/31/2024"),
        ("b", "01/01/2020"),  # before anything is known of b
        ("c", "02/01/2024"),
        ("a", "02/30/2024"),  # no such day
        ("a", "2/1/2024"),
        ("a", None),
        ("nobody", "02/01/2024"),
        ("nobody", "02/01/2024"),
    ]
    history = spark.createDataFrame(
        [("LEE", v, d, "GEN", "Y") for v, d in ballots],
        "county_code string, voter_id string, election_date string, election_type string, history_code string",
    )
    found = [(r[0], r[1], *r[5:]) for r in rows_of(vote_ops.votes_as_registered(history, roll))]
    none = (None, None, None, None)
    assert sort_rows(found) == sort_rows(
        [
            ("a", "01/10/2024", day(1), "ORA", "1", "X"),
            ("a", "03/09/2024", day(1), "ORA", "1", "X"),
            ("a", "12/31/2024", day(3), "DAD", "2", "X"),
            ("b", "01/01/2020", day(5), "ORA", "7", "Y"),
            ("c", "02/01/2024", day(1), "ORA", None, "Z"),
            ("a", "02/30/2024", *none),
            ("a", "2/1/2024", *none),
            ("a", None, *none),
            ("nobody", "02/01/2024", *none),
            ("nobody", "02/01/2024", *none),
        ]
    )


def test_voting_record_counts_a_day_once(spark):
    roll = spark.createDataFrame([("a",), ("a",), ("b",)], "voter_id string")
    lookups = spark.createDataFrame(
        [("history", "Y", "Voted at the polls"), ("history", "Y", "Voted at the polls"), ("history", "N", "Ballot not counted"), ("party", "E", "Voted")],
        "lookup string, code string, definition string",
    )
    rows = [
        ("a", "11/05/2024", "PRI", "Y"),
        ("a", "11/05/2024", "GEN ", "Y"),
        ("a", "11/05/2024", "GEN", "Y"),
        ("a", "08/20/2024", None, "Y"),
        ("a", "01/02/2024", "GEN", "N"),
        ("a", "01/02/2024", "GEN", "E"),
        ("a", "13/02/2024", "GEN", "Y"),
        ("gone", "11/05/2024", "GEN", "Y"),
    ]
    history = spark.createDataFrame(rows, "voter_id string, election_date string, election_type string, history_code string")
    august, november = dt.date(2024, 8, 20), dt.date(2024, 11, 5)
    found = sorted(map(tuple, vote_ops.voting_records(roll, history, lookups).collect()))
    assert found == [("a", 2, 1, november, [august, november]), ("b", 0, 0, None, [])]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_versions_restore_every_snapshot(spark, request, folder, out_dir):
    tables_dir = request.getfixturevalue(folder)
    job = Job(spark, tables_dir, "versions", out_dir)
    found = votes.build_voter_versions(spark, tables_dir, out_dir)
    for date in job.catalog.dates:
        held = job.roll.where(F.col("snapshot_file").isin(job.catalog.files_on(date))).select(*REGISTRATION_FIELDS).distinct()
        restored = version_ops.roll_on(found, date)
        assert restored.count() == held.count()
        assert restored.exceptAll(held).isEmpty()


def test_returning_record_has_two_versions(spark):
    blank = {c: "" for c in REGISTRATION_FIELDS}
    rows = [{**blank, "voter_id": v, "snapshot_index": i} for v, i in [("a", 0), ("a", 0), ("a", 1), ("a", 3), ("b", 2)]]
    roll = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in REGISTRATION_FIELDS) + ", snapshot_index int")
    found = version_ops.voter_versions(roll, [day(1), day(2), day(3), day(4)]).select("voter_id", "valid_from", "valid_to").collect()
    assert sort_rows(map(tuple, found)) == sort_rows([("a", day(1), day(3)), ("a", day(4), None), ("b", day(3), day(4))])

"""Snapshot comparisons, turnout, approximate summaries and households."""

from __future__ import annotations

import random

import pytest

from rollbook.operators import changes as changes_sql
from rollbook.operators import turnout as turnout_sql
from rollbook.operators.households import connected_components
from rollbook.plans import analytics as plans
from rollbook.sources.store import TableStore
from tests.conftest import assert_same_rows, sql_rows

READ_ONLY = [
    (plans.snapshot_diff, changes_sql.SNAPSHOT_DIFF_SQL),
    (plans.mover_flows, changes_sql.MOVER_FLOWS_SQL),
    (plans.party_switches, changes_sql.PARTY_SWITCHES_SQL),
    (plans.registration_churn, changes_sql.REGISTRATION_CHURN_SQL),
    (plans.voter_presence, changes_sql.VOTER_PRESENCE_SQL),
    (plans.scan_snapshots, changes_sql.SCAN_SNAPSHOTS_SQL),
    (plans.turnout_by_election, turnout_sql.TURNOUT_BY_ELECTION_SQL),
    (plans.precinct_turnout, turnout_sql.PRECINCT_TURNOUT_SQL),
    (plans.history_code_changes, changes_sql.HISTORY_CODE_CHANGES_SQL),
    (plans.late_election_reports, changes_sql.LATE_ELECTION_REPORTS_SQL),
    (plans.redistricted_precincts, changes_sql.REDISTRICTED_PRECINCTS_SQL),
    (plans.surname_changes, changes_sql.SURNAME_CHANGES_SQL),
]


@pytest.mark.parametrize("fn,expected_sql", READ_ONLY, ids=[f.__name__ for f, _ in READ_ONLY])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_read_only(spark, request, folder, fn, expected_sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(fn(spark, tables_dir), tables_dir, expected_sql)


def test_snapshot_diff_report(spark, odd, out_dir):
    assert_same_rows(plans.snapshot_diff_report(spark, odd, out_dir=out_dir), odd, changes_sql.SNAPSHOT_DIFF_REPORT_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_within_bound(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = {r["zip5"]: r["voters"] for r in plans.approx_distinct_voters_by_zip(spark, tables_dir).collect()}
    want = dict(sql_rows(tables_dir, turnout_sql.EXACT_DISTINCT_VOTERS_BY_ZIP_SQL))
    assert set(got) == set(want)
    for k, exact in want.items():
        assert abs(got[k] - exact) <= 0.05 * exact, (k, got[k], exact)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_quantiles_within_rank_bound(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    per_county: dict = {}
    for county, _, n in sql_rows(tables_dir, turnout_sql.VOTES_PER_VOTER_SQL):
        per_county.setdefault(county, []).append(n)
    got = {r["county_code"]: r for r in plans.approx_votes_per_voter_quantiles(spark, tables_dir).collect()}
    assert set(got) == set(per_county)
    for county, values in per_county.items():
        values.sort()
        size = len(values)
        for p, name in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            v = got[county][name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (county, name, v)
            target = p * size
            assert min(abs(r - target) for r in ranks) <= 0.01 * size + 1, (county, name, v)


def _union_find_groups(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_address: dict = {}
    for voter, address in pairs:
        find(voter)
        by_address.setdefault(address, []).append(voter)
    for voters in by_address.values():
        for v in voters[1:]:
            a, b = find(voters[0]), find(v)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members: dict = {}
    for v in parent:
        members.setdefault(find(v), []).append(v)
    out = {}
    for vs in members.values():
        gid = min(vs)
        for v in vs:
            out[v] = (gid, len(vs))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_household_groups_match_union_find(spark, request, folder, out_dir):
    tables_dir = request.getfixturevalue(folder)
    roll = spark.read.parquet(f"{tables_dir}/roll_snapshots.parquet")
    rows = roll.select("voter_id", "res_address1", "res_address2", "res_city", "res_state", "res_zipcode").collect()
    pairs = [
        (r[0], tuple(r[1:]))
        for r in rows
        if r[0] is not None and all(x is not None for x in r[1:]) and not (r[1] == "" and r[2] == "")
    ]
    want = _union_find_groups(pairs)
    result = plans.household_groups(spark, tables_dir, out_dir=out_dir)
    got = {r["voter_id"]: (r["group_id"], r["group_size"]) for r in result.collect()}
    assert got == want


def test_households_without_shared_addresses_are_groups_of_one(spark, out_dir):
    from rollbook.operators.households import household_groups

    # Made-up voters at different addresses; v3 has no usable one.
    rows = [("v1", "1 Elm St", "", "Ocala", "FL", "34470"), ("v2", "2 Elm St", "", "Ocala", "FL", "34470"), ("v3", "", "", "Ocala", "FL", "34470")]
    roll = spark.createDataFrame(rows, "voter_id string, res_address1 string, res_address2 string, res_city string, res_state string, res_zipcode string")
    got = sorted(map(tuple, household_groups(roll, TableStore(spark, out_dir)).collect()))
    assert got == [("v1", "v1", 1), ("v2", "v2", 1)]


def test_components_on_a_chain(spark, tmp_path):
    # A path 9-8-7-...-0 plus a separate pair: worst case for label propagation.
    edges = [(str(i), str(i + 1)) for i in range(9)] + [("x", "y")]
    df = spark.createDataFrame(edges, "a string, b string")
    comps = connected_components(df, TableStore(spark, str(tmp_path / "cc")))
    got = {r["node"]: r["component"] for r in comps.collect()}
    assert got == {**{str(i): "0" for i in range(10)}, "x": "x", "y": "x"}


def test_components_stop_only_on_stars(spark, tmp_path):
    # Two roots sharing one leaf (1-3, 2-3) is not yet a star: every node
    # with a larger neighbour has no smaller one, but leaf 3 has two.
    df = spark.createDataFrame([("1", "3"), ("2", "3"), ("4", "5")], "a string, b string")
    comps = connected_components(df, TableStore(spark, str(tmp_path / "cc")))
    got = {r["node"]: r["component"] for r in comps.collect()}
    assert got == {"1": "1", "2": "1", "3": "1", "4": "4", "5": "4"}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_union_find_on_random_graphs(spark, tmp_path, seed):
    rng = random.Random(seed)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {}
    for a, b in edges:
        if a != b:
            want[a] = find(a)
            want[b] = find(b)
    df = spark.createDataFrame(edges, "a string, b string")
    comps = connected_components(df, TableStore(spark, str(tmp_path / "cc")))
    got = {r["node"]: r["component"] for r in comps.collect()}
    assert got == want


def test_surname_changes_pair_only_gained_and_lost_names(spark):
    from rollbook.operators.changes import surname_changes
    from rollbook.operators.snapshots import snapshot_catalog

    # Made-up rows: v1 marries (A -> B), v2 appears under two names in both
    # snapshots (no change), v3 keeps one of two names and gains C, v4 has a
    # NULL name first, v5 is new in the second snapshot.
    rows = [
        ("roll_20240101.txt", "v1", "A"),
        ("roll_20240101.txt", "v1", "A"),
        ("roll_20240101.txt", "v2", "X"),
        ("roll_20240101.txt", "v2", "Y"),
        ("roll_20240101.txt", "v3", "A"),
        ("roll_20240101.txt", "v3", "B"),
        ("roll_20240101.txt", "v4", None),
        ("roll_20240201.txt", "v1", "B"),
        ("roll_20240201.txt", "v2", "Y"),
        ("roll_20240201.txt", "v2", "X"),
        ("roll_20240201.txt", "v3", "A"),
        ("roll_20240201.txt", "v3", "C"),
        ("roll_20240201.txt", "v4", "D"),
        ("roll_20240201.txt", "v5", "E"),
    ]
    roll = spark.createDataFrame(rows, "snapshot_file string, voter_id string, name_last string")
    got = {
        (r["voter_id"], r["from_name"], r["to_name"], str(r["snapshot_date"]))
        for r in surname_changes(roll, snapshot_catalog(roll), spark).collect()
    }
    assert got == {("v1", "A", "B", "2024-02-01"), ("v3", "B", "C", "2024-02-01")}


"""Participation profiles, turnout scores and the person index."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rollbook.functions.dates import us_date
from rollbook.operators import electorate as ops
from rollbook.operators.persons import identities, person_index, plain_letters
from rollbook.plans import votes
from rollbook.plans.context import Job
from rollbook.sources.store import TableStore
from tests.conftest import assert_same_rows, data_root, rows_of

LOOKUPS = [("history", "Y", "Voted at the polls"), ("history", "N", "Ballot not counted")]


def lookups(spark):
    return spark.createDataFrame(LOOKUPS, "lookup string, code string, definition string")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profile_matches_expected_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(votes.electorate_profile(spark, tables_dir), tables_dir, ops.ELECTORATE_PROFILE_SQL)


def test_profile_counts_missing_values_apart_from_subtotals(spark):
    # Made-up voters: a turns 30 the day after the election, b has no party, c left the roll.
    roll = spark.createDataFrame(
        [("a", "ORA", "X", "F", "5", "11/06/1994"), ("b", "ORA", None, "F", "5", "02/30/1990")],
        "voter_id string, county_code string, party_affiliation string, gender string, race string, birth_date string",
    )
    ballots = [("a", "Y"), ("a", "Y"), ("b", "Y"), ("c", "Y"), ("d", "N")]
    history = spark.createDataFrame([(v, "11/05/2024", c) for v, c in ballots], "voter_id string, election_date string, history_code string")
    found = ops.electorate_profile(roll, history, lookups(spark))
    assert found.select("breakdown").distinct().count() == 32
    by = {k: sorted(map(tuple, found.filter(F.col("breakdown") == k).select(*c, "voters").collect()), key=str) for k, c in {
        "": [], "party_affiliation": ["party_affiliation"], "age_group": ["age_group"], "county_code,age_group": ["county_code", "age_group"]
    }.items()}
    assert by[""] == [(3,)]
    assert by["party_affiliation"] == [("X", 1), (None, 2)]
    assert by["age_group"] == [(20, 1), (None, 2)]
    assert by["county_code,age_group"] == [("ORA", 20, 1), ("ORA", None, 1), (None, None, 1)]


def test_scores_rank_voters(spark):
    tables_dir = f"{data_root()}/sf0.1"
    job = Job(spark, tables_dir, "scores")
    scores = {r.voter_id: r.score for r in votes.turnout_scores(spark, tables_dir).collect()}
    assert len(scores) == job.newest_roll.select("voter_id").distinct().count()
    assert all(0 <= s <= 1 for s in scores.values())
    general = job.newest_history_own.filter("trim(election_type) = 'GEN' AND history_code IN ('A', 'E', 'Y')")
    day = general.select(F.max(us_date("election_date"))).first()[0]
    voted = {r.voter_id for r in general.filter(us_date("election_date") == F.lit(day)).select("voter_id").collect()}
    ranked = sorted(scores, key=scores.get)
    places: dict[float, list[int]] = {}
    for place, voter in enumerate(ranked, 1):
        places.setdefault(scores[voter], []).append(place)
    went = [sum(places[scores[v]]) / len(places[scores[v]]) for v in ranked if v in voted]
    above = sum(went) - len(went) * (len(went) + 1) / 2
    assert above / (len(went) * (len(ranked) - len(went))) >= 0.54


def test_later_elections_do_not_bear_on_scores(spark, sf001):
    job = Job(spark, sf001, "scores")
    election = dt.date(2022, 11, 10)
    known = job.newest_history_own.filter(us_date("election_date") < F.lit(election))
    args = (job.table("code_lookups"), election)
    assert sorted(rows_of(ops.turnout_scores(job.newest_roll, job.newest_history_own, *args))) == sorted(
        rows_of(ops.turnout_scores(job.newest_roll, known, *args))
    )


@pytest.mark.parametrize("elections", [[], ["11/05/2024"], ["11/08/2022", "11/05/2024"]])
def test_scores_without_elections_to_learn_from(spark, elections):
    roll = spark.createDataFrame([("a",), ("a",), ("b",)], "voter_id string")
    history = spark.createDataFrame([("a", d, "GEN", "Y") for d in elections], "voter_id string, election_date string, election_type string, history_code string")
    scores = dict(map(tuple, ops.turnout_scores(roll, history, lookups(spark)).collect()))
    assert set(scores) == {"a", "b"}
    assert scores["a"] > scores["b"] if len(elections) > 1 else scores["a"] == scores["b"]


def at_most_one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) < 2 and (a[at:] == b[at + 1 :] or a[at + 1 :] == b[at + 1 :])


def persons_by_comparing_all(people, voters) -> dict[str, str]:
    person = {v: v for v in voters}
    by_birth: dict[str, list] = {}
    for row in people:
        by_birth.setdefault(row.birth_date, []).append(row)
    for rows in by_birth.values():
        for i, x in enumerate(rows):
            for y in rows[:i]:
                if (x.first == y.first and at_most_one_edit(x.last, y.last)) or (x.last == y.last and at_most_one_edit(x.first, y.first)):
                    old, new = sorted((person[x.voter_id], person[y.voter_id]), reverse=True)
                    person = {v: new if p == old else p for v, p in person.items()} if old != new else person
    return person


def check_index(roll, store):
    voters = [r[0] for r in roll.select("voter_id").distinct().collect()]
    expected = persons_by_comparing_all(identities(roll).collect(), voters)
    found = person_index(roll, store).collect()
    assert {r.voter_id: r.person_id for r in found} == expected and len(found) == len(voters)
    sizes = list(expected.values())
    assert all(r.voter_ids == sizes.count(r.person_id) for r in found)
    return expected


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_persons_equal_comparing_all_names(spark, request, folder, out_dir):
    job = Job(spark, request.getfixturevalue(folder), "persons", out_dir)
    check_index(job.roll, job.store)


def test_persons_of_similar_names(spark, out_dir):
    # Made-up registrations.
    rows = [
        ("01", "ANNA", "MÜLLER", "01/02/1990"),
        ("02", "Anna", "Muller-", "01/02/1990"),  # accents, case and hyphens do not count
        ("03", "ANA", "MULLER", "01/02/1990"),  # a letter less
        ("04", "AXA", "MULLER", "01/02/1990"),  # linked through 03 only
        ("05", "ANNA", "MULLER", "01/03/1990"),
        ("06", "ABCD", "LEE", "05/05/1950"),
        ("07", "ABDC", "LEE", "05/05/1950"),  # two letters swapped are two changes
        ("08", "AB", "ROE", "05/05/1950"),
        ("09", "BA", "ROE", "05/05/1950"),  # both shorten to A, which nobody is called
        ("10", "JO", "POE", ""),
        ("11", "JO", "POE", ""),
        ("12", "JO", None, "05/05/1950"),
        ("13", "--", "POE", "05/05/1950"),
        ("14", "B", "ROE", "06/06/1950"),
        ("15", "C", "ROE", "06/06/1950"),
        ("15", "C", "ROE", "06/06/1950"),
    ]
    roll = spark.createDataFrame(rows, "voter_id string, name_first string, name_last string, birth_date string")
    person = check_index(roll, TableStore(spark, out_dir))
    assert {v for v, p in person.items() if v != p} == {"02", "03", "04", "15"}


def test_plain_letters():
    assert plain_letters("d'Événo-ß 2") == "DEVENOSS"


def test_nobody_on_the_roll(spark, out_dir):
    roll = spark.createDataFrame([], "voter_id string, name_first string, name_last string, birth_date string")
    assert person_index(roll, TableStore(spark, out_dir)).count() == 0

"""Who takes part in elections: participation by every mix of attributes, and the likelihood to vote."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.dates import completed_years, us_date
from rollbook.operators.sql_common import NEWEST_HISTORY_CTE, NEWEST_ROLL_CTE
from rollbook.operators.votes import US_DATE_SQL, voting_codes

TRAITS = ["county_code", "party_affiliation", "gender", "race", "birth_date"]
BREAKDOWNS = ["county_code", "party_affiliation", "gender", "race", "age_group"]
#: General elections before the scored one whose outcome the scores are learned from.
LEARNED_ELECTIONS = 2


def electorate_profile(roll: DataFrame, history: DataFrame, lookups: DataFrame) -> DataFrame:
    """Participants of each election by county, party, gender, race and age, with all subtotals.

    Voters are counted once for each full mix of attributes; the subtotals add up those
    counts, so their work does not grow with the number of voters.
    """
    people = roll.groupBy("voter_id").agg(F.min(F.struct(*TRAITS)).alias("t"))
    counted = history.join(voting_codes(lookups), "history_code", "left_semi").filter(us_date("election_date").isNotNull())
    voters = counted.select("election_date", "voter_id").distinct().join(people, "voter_id", "left")
    age = completed_years(us_date("t.birth_date"), us_date("election_date"))
    mixes = (
        voters.select("election_date", *[f"t.{c}" for c in BREAKDOWNS[:-1]], (F.floor(age / 10) * 10).cast("int").alias("age_group"))
        .groupBy("election_date", *BREAKDOWNS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    subsets = [["election_date", *kept] for size in range(len(BREAKDOWNS) + 1) for kept in combinations(BREAKDOWNS, size)]
    breakdown = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in BREAKDOWNS])
    rows = mixes.groupingSets(subsets, "election_date", *BREAKDOWNS).agg(breakdown.alias("breakdown"), F.sum("n").alias("voters"))
    # The greatest count of an election is its total.
    total = F.max("voters").over(Window.partitionBy("election_date"))
    return rows.select("election_date", "breakdown", *BREAKDOWNS, "voters", (F.col("voters") / total).alias("share"))


def _shares(before: dt.date, calendar: dict[dt.date, bool]) -> list[Column]:
    """The shares of general and of other election days before a date that a voter took part in."""
    shares = []
    for general in (True, False):
        held = [F.lit(day) for day, is_general in sorted(calendar.items()) if day < before and is_general == general]
        shares.append(F.size(F.array_intersect("days", F.array(*held))) / F.lit(len(held)) if held else F.lit(0.0))
    return shares


def turnout_scores(roll: DataFrame, history: DataFrame, lookups: DataFrame, election: dt.date | None = None) -> DataFrame:
    """How likely each registered voter is to vote in a general election, from 0 to 1.

    ``election`` defaults to the latest general election. A logistic regression learns from
    the general elections before it how earlier participation tells who votes; nothing dated
    on or after ``election`` is used. It learns from counts of equal records, of which there
    are no more than the elections allow. Without an earlier general election to learn from,
    all participation counts alike.
    """
    general = F.coalesce(F.btrim(F.col("election_type"), F.lit(" ")) == "GEN", F.lit(False))
    votes = (
        history.join(voting_codes(lookups), "history_code", "left_semi")
        .select("voter_id", us_date("election_date").alias("day"), general.alias("general"))
        .filter(F.col("day").isNotNull())
    )
    # One entry for each election day.
    calendar = {r.day: r.general for r in votes.groupBy("day").agg(F.max("general").alias("general")).collect()}
    election = election or max((day for day, is_general in calendar.items() if is_general), default=None)
    calendar = {day: is_general for day, is_general in calendar.items() if election and day < election}

    days = votes.filter(F.col("day") < F.lit(election)).groupBy("voter_id").agg(F.collect_set("day").alias("days"))
    voters = roll.select("voter_id").distinct().join(days, "voter_id", "left")
    voters = voters.withColumn("days", F.coalesce("days", F.array().cast("array<date>")))

    learned = sorted(day for day, is_general in calendar.items() if is_general and day > min(calendar))[-LEARNED_ELECTIONS:]
    weights, start = [1.0, 1.0], 0.0
    if learned:
        records = [
            F.struct(*[s.alias(n) for s, n in zip(_shares(day, calendar), ("generals", "others"))], F.array_contains("days", F.lit(day)).cast("double").alias("voted"))
            for day in learned
        ]
        counts = voters.select(F.inline(F.array(*records))).groupBy("generals", "others", "voted").agg(F.count(F.lit(1)).cast("double").alias("n"))
        examples = VectorAssembler(inputCols=["generals", "others"], outputCol="shares").transform(counts)
        if not examples.isEmpty():
            model = LogisticRegression(featuresCol="shares", labelCol="voted", weightCol="n").fit(examples)
            weights, start = [float(w) for w in model.coefficients], float(model.intercept)
    odds = sum((F.lit(w) * s for w, s in zip(weights, _shares(election, calendar))), F.lit(start))
    return voters.select("voter_id", (1 / (1 + F.exp(-odds))).alias("score"))


# --- Expected results as SQL (DuckDB) -------------------------------------

_BIRTH_SQL, _DAY_SQL = US_DATE_SQL.format(c="birth_date"), US_DATE_SQL.format(c="election_date")

ELECTORATE_PROFILE_SQL = f"""WITH {NEWEST_ROLL_CTE}, {NEWEST_HISTORY_CTE},
people AS (
  SELECT voter_id, {", ".join(TRAITS)} FROM newest
  QUALIFY row_number() OVER (PARTITION BY voter_id ORDER BY {", ".join(f"{c} NULLS FIRST" for c in TRAITS)}) = 1),
voters AS (
  SELECT DISTINCT election_date, voter_id FROM newest_history
  WHERE {_DAY_SQL} IS NOT NULL
    AND history_code IN (SELECT code FROM code_lookups WHERE lookup = 'history' AND starts_with(definition, 'Voted'))),
aged AS (
  SELECT v.election_date, p.* EXCLUDE (voter_id), {_DAY_SQL} AS day, {_BIRTH_SQL} AS born
  FROM voters v LEFT JOIN people p USING (voter_id)),
grouped AS (
  SELECT *, CAST(floor((year(day) - year(born) - CAST(strftime(day, '%m%d') < strftime(born, '%m%d') AS INT)) / 10) * 10 AS INT) AS age_group
  FROM aged)
SELECT election_date, concat_ws(',', {", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in BREAKDOWNS)}) AS breakdown,
  {", ".join(BREAKDOWNS)}, count(*) AS voters, count(*) / max(count(*)) OVER (PARTITION BY election_date) AS share
FROM grouped GROUP BY election_date, CUBE ({", ".join(BREAKDOWNS)})"""

"""Votes joined with registrations: the roll as it stood at an election, and voting records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import us_date
from rollbook.operators.skew import spread_join
from rollbook.operators.sql_common import FILE_DATE_SQL, NEWEST_HISTORY_CTE, NEWEST_ROLL_CTE

REGISTRATION = ["county_code", "precinct", "party_affiliation"]


def registration_timeline(roll: DataFrame) -> DataFrame:
    """Per voter, one entry for each snapshot date: the date and the least registration of that day.

    ``roll`` has a ``snapshot_date``. Rows are reduced to one per voter and date
    before they meet, so an entry list is as long as the list of snapshots, never longer.
    """
    days = roll.groupBy("voter_id", "snapshot_date").agg(F.min(F.struct(*REGISTRATION)).alias("r"))
    entry = F.struct(F.col("snapshot_date").alias("roll_date"), *[F.col(f"r.{c}").alias(c) for c in REGISTRATION])
    return days.groupBy("voter_id").agg(F.collect_list(entry).alias("timeline"))


def votes_as_registered(votes: DataFrame, roll: DataFrame) -> DataFrame:
    """Every vote with the voter's registration at the election, else as first known afterwards.

    An as-of join: each vote meets its voter's timeline once and picks the newest
    entry on or before election day, or the oldest entry when all are later. Votes
    of unknown voters, or without a valid election date, keep NULLs.
    """
    day = us_date("election_date")
    before = F.array_max(F.filter("timeline", lambda e: e["roll_date"] <= day))
    found = F.when(day.isNotNull(), F.coalesce(before, F.array_min("timeline")))
    joined = spread_join(votes.withColumnRenamed("county_code", "vote_county"), registration_timeline(roll), ["voter_id"], "left")
    return joined.withColumn("found", found).select(
        "voter_id", "election_date", "election_type", "history_code", "vote_county", "found.roll_date", *[f"found.{c}" for c in REGISTRATION]
    )


def voting_codes(lookups: DataFrame) -> DataFrame:
    """History codes that stand for a vote that counted."""
    return lookups.filter((F.col("lookup") == "history") & F.col("definition").startswith("Voted")).select(F.col("code").alias("history_code"))


def voting_records(roll: DataFrame, history: DataFrame, lookups: DataFrame) -> DataFrame:
    """One row per registered voter: the different election days voted on, and their counts.

    Days are made distinct per voter before they are collected, so repeated rows and
    several codes for a day count once and a list is as long as the list of elections.
    """
    general: Column = F.btrim(F.col("election_type"), F.lit(" ")) == "GEN"
    days = (
        history.join(voting_codes(lookups), "history_code", "left_semi")
        .select("voter_id", us_date("election_date").alias("day"), F.coalesce(general, F.lit(False)).alias("general"))
        .filter(F.col("day").isNotNull())
        .groupBy("voter_id", "day")
        .agg(F.max("general").alias("general"))
    )
    records = days.groupBy("voter_id").agg(F.sort_array(F.collect_list("day")).alias("elections"), F.count_if("general").alias("general_votes"))
    votes = F.coalesce(F.size("elections"), F.lit(0))
    return (
        roll.select("voter_id")
        .distinct()
        .join(records, "voter_id", "left")
        .select(
            "voter_id",
            F.when(F.col("elections").isNull(), 0).otherwise(votes).cast("long").alias("votes"),
            F.coalesce("general_votes", F.lit(0)).cast("long").alias("general_votes"),
            F.array_max("elections").alias("last_vote"),
            F.coalesce("elections", F.array().cast("array<date>")).alias("elections"),
        )
    )


# --- Expected results as SQL (DuckDB) -------------------------------------

US_DATE_SQL = r"CASE WHEN regexp_matches({c}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"

VOTES_AS_REGISTERED_SQL = f"""WITH {NEWEST_HISTORY_CTE},
roll AS (
  SELECT DISTINCT voter_id, CAST(strptime({FILE_DATE_SQL}, '%Y%m%d') AS DATE) AS roll_date, county_code, precinct, party_affiliation
  FROM roll_snapshots),
least AS (
  SELECT * FROM roll QUALIFY row_number() OVER (PARTITION BY voter_id, roll_date
    ORDER BY county_code NULLS FIRST, precinct NULLS FIRST, party_affiliation NULLS FIRST) = 1),
votes AS (
  SELECT *, row_number() OVER () AS n, {US_DATE_SQL.format(c="election_date")} AS day FROM newest_history),
matched AS (
  SELECT n, l.* EXCLUDE (voter_id) FROM votes v JOIN least l ON v.voter_id = l.voter_id AND v.day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY n ORDER BY l.roll_date <= v.day DESC,
    CASE WHEN l.roll_date <= v.day THEN v.day - l.roll_date ELSE l.roll_date - v.day END) = 1)
SELECT v.voter_id, v.election_date, v.election_type, v.history_code, v.county_code AS vote_county,
  m.roll_date, m.county_code, m.precinct, m.party_affiliation
FROM votes v LEFT JOIN matched m USING (n)"""

VOTING_RECORDS_SQL = f"""WITH {NEWEST_ROLL_CTE}, {NEWEST_HISTORY_CTE},
votes AS (
  SELECT voter_id, {US_DATE_SQL.format(c="election_date")} AS day, bool_or(coalesce(trim(election_type, ' ') = 'GEN', false)) AS general
  FROM newest_history
  WHERE history_code IN (SELECT code FROM code_lookups WHERE lookup = 'history' AND starts_with(definition, 'Voted'))
  GROUP BY ALL)
SELECT r.voter_id, count(day) AS votes, count(day) FILTER (WHERE general) AS general_votes, max(day) AS last_vote,
  coalesce(list(day ORDER BY day) FILTER (WHERE day IS NOT NULL), []) AS elections
FROM (SELECT DISTINCT voter_id FROM newest) r LEFT JOIN votes v ON r.voter_id = v.voter_id AND v.day IS NOT NULL
GROUP BY r.voter_id"""

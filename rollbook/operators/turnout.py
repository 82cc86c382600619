"""Participation summaries over the voting history, exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.sql_common import NEWEST_HISTORY_CTE, NEWEST_ROLL_CTE

# Relative standard deviation of the distinct-count sketch: about 1 %, so
# estimates stay well inside a 5 % error bound.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def turnout_by_election(history: DataFrame) -> DataFrame:
    """Per election date, type and code: distinct voters and rows (orphans included)."""
    key = ["election_date", "election_type", "history_code"]
    per_voter = history.groupBy(*key, "voter_id").agg(F.count(F.lit(1)).alias("n"))
    return per_voter.groupBy(*key).agg(F.count("voter_id").alias("voters"), F.sum("n").alias("rows"))


def busiest_election(history: DataFrame) -> str | None:
    """The election date with most rows (ties: the smallest)."""
    row = (
        history.groupBy("election_date")
        .count()
        .orderBy(F.col("count").desc(), F.col("election_date").asc_nulls_first())
        .first()
    )
    return row["election_date"] if row else None


def voting_codes(lookups: DataFrame) -> DataFrame:
    """History codes whose definition starts with ``Voted``."""
    return (
        lookups.filter((F.col("lookup") == "history") & F.col("definition").startswith("Voted"))
        .select(F.col("code").alias("history_code"))
        .distinct()
    )


def precinct_turnout(roll: DataFrame, history: DataFrame, lookups: DataFrame, election: str) -> DataFrame:
    """Registered voters per county and precinct, and the share who voted in ``election``."""
    voted = (
        history.filter(F.col("election_date") == F.lit(election))
        .join(voting_codes(lookups), "history_code", "left_semi")
        .select("voter_id")
        .distinct()
        .withColumn("_voted", F.lit(True))
    )
    registered = roll.select("county_code", "precinct", "voter_id").distinct()
    return (
        registered.join(voted, "voter_id", "left")
        .groupBy("county_code", "precinct")
        .agg(
            F.count("voter_id").alias("registered"),
            F.count_if(F.col("_voted").isNotNull() & F.col("voter_id").isNotNull()).alias("voted"),
        )
        .withColumn("turnout", (F.col("voted") / F.col("registered")).cast("double"))
    )


def approx_distinct_voters_by_zip(roll: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct voters per five-digit residential ZIP (HyperLogLog++ sketch)."""
    return roll.groupBy(F.substring("res_zipcode", 1, 5).alias("zip5")).agg(
        F.approx_count_distinct("voter_id", rsd).cast("double").alias("voters")
    )


def approx_votes_per_voter_quantiles(history: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per county: approximate 0.5, 0.9 and 0.99 quantiles of history rows per voter."""
    per_voter = history.groupBy("county_code", "voter_id").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return per_voter.groupBy("county_code").agg(q.alias("_q")).select(
        "county_code",
        F.col("_q")[0].cast("double").alias("q50"),
        F.col("_q")[1].cast("double").alias("q90"),
        F.col("_q")[2].cast("double").alias("q99"),
    )


# --- Expected results as SQL (DuckDB) -------------------------------------

TURNOUT_BY_ELECTION_SQL = f"""WITH {NEWEST_HISTORY_CTE}
SELECT election_date, election_type, history_code, count(DISTINCT voter_id) AS voters, count(*) AS rows
FROM newest_history GROUP BY ALL"""

PRECINCT_TURNOUT_SQL = f"""WITH {NEWEST_ROLL_CTE}, {NEWEST_HISTORY_CTE},
e AS (SELECT election_date FROM newest_history GROUP BY election_date
  ORDER BY count(*) DESC, election_date NULLS FIRST LIMIT 1),
voted AS (SELECT DISTINCT voter_id FROM newest_history
  WHERE election_date = (SELECT election_date FROM e)
    AND history_code IN (SELECT code FROM code_lookups WHERE lookup = 'history' AND starts_with(definition, 'Voted'))),
g AS (SELECT DISTINCT county_code, precinct, voter_id FROM newest)
SELECT county_code, precinct, count(voter_id) AS registered,
  count(voter_id) FILTER (WHERE voter_id IN (SELECT voter_id FROM voted)) AS voted,
  CAST(count(voter_id) FILTER (WHERE voter_id IN (SELECT voter_id FROM voted)) AS DOUBLE) / count(voter_id) AS turnout
FROM g GROUP BY ALL"""

# Exact counterparts of the approximate queries; tests check the error bounds against them.
EXACT_DISTINCT_VOTERS_BY_ZIP_SQL = f"""WITH {NEWEST_ROLL_CTE}
SELECT substr(res_zipcode, 1, 5) AS zip5, count(DISTINCT voter_id) AS voters FROM newest GROUP BY ALL"""

VOTES_PER_VOTER_SQL = f"""WITH {NEWEST_HISTORY_CTE}
SELECT county_code, voter_id, count(*) AS n FROM newest_history GROUP BY ALL"""

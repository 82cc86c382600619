"""County subsets of a snapshot and of its voting history.

History rows are kept or removed by the voter's registered county, never by
the county recorded on the history row, so votes cast elsewhere follow the
voter. The voter side is reduced to distinct ids before the semi or anti
join, which keeps the shuffle small and makes each history row appear once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.sql_common import DEFAULT_COUNTY_CTE, NEWEST_ROLL_CTE


def default_county(roll: DataFrame) -> str | None:
    """The non-NULL county with most rows (ties: the smallest code)."""
    row = (
        roll.filter(F.col("county_code").isNotNull())
        .groupBy("county_code")
        .count()
        .orderBy(F.col("count").desc(), F.col("county_code").asc())
        .first()
    )
    return row["county_code"] if row else None


def county_voters(roll: DataFrame, county: str) -> DataFrame:
    """Rows whose county equals ``county`` exactly; a NULL county never matches."""
    return roll.filter(F.col("county_code") == F.lit(county))


def prune_to_county(roll: DataFrame, county: str) -> DataFrame:
    """Rows an in-place delete of other counties keeps: ``county`` or NULL."""
    return roll.filter((F.col("county_code") == F.lit(county)) | F.col("county_code").isNull())


def _county_ids(roll: DataFrame, county: str) -> DataFrame:
    # Semi and anti joins keep only the first match, so the ids are not
    # deduplicated: both join inputs then come straight from shuffles and
    # adaptive execution can split a hot voter's history partition.
    return county_voters(roll, county).select("voter_id")


def county_history(history: DataFrame, roll: DataFrame, county: str) -> DataFrame:
    """History of the county's registered voters, wherever the vote was recorded."""
    return history.join(_county_ids(roll, county), "voter_id", "left_semi").select(*history.columns)


def prune_history(history: DataFrame, roll: DataFrame, county: str) -> DataFrame:
    """History rows a prune to the county removes: other voters, NULL-county voters, orphans."""
    return history.join(_county_ids(roll, county), "voter_id", "left_anti").select(*history.columns)


# --- Expected results as SQL (DuckDB) -------------------------------------

_ROLL_COLUMNS_OF_HISTORY = (
    "county_code, voter_id, election_date, election_type, history_code, extract_date, snapshot_file, loaded_at"
)

COUNTY_VOTERS_SQL = f"""WITH {NEWEST_ROLL_CTE}, {DEFAULT_COUNTY_CTE}
SELECT * FROM newest WHERE county_code = (SELECT county_code FROM chosen_county)"""

PRUNE_TO_COUNTY_SQL = f"""WITH {NEWEST_ROLL_CTE}, {DEFAULT_COUNTY_CTE}
SELECT * FROM newest
WHERE county_code = (SELECT county_code FROM chosen_county) OR county_code IS NULL"""

COUNTY_HISTORY_SQL = f"""WITH {NEWEST_ROLL_CTE}, {DEFAULT_COUNTY_CTE},
newest_history AS (SELECT * FROM history_snapshots
  WHERE snapshot_file IN (SELECT DISTINCT snapshot_file FROM newest))
SELECT {_ROLL_COLUMNS_OF_HISTORY} FROM newest_history h
WHERE EXISTS (SELECT 1 FROM newest r WHERE r.voter_id = h.voter_id
  AND r.county_code = (SELECT county_code FROM chosen_county))"""

PRUNE_HISTORY_SQL = f"""WITH {NEWEST_ROLL_CTE}, {DEFAULT_COUNTY_CTE},
newest_history AS (SELECT * FROM history_snapshots
  WHERE snapshot_file IN (SELECT DISTINCT snapshot_file FROM newest))
SELECT {_ROLL_COLUMNS_OF_HISTORY} FROM newest_history h
WHERE NOT EXISTS (SELECT 1 FROM newest r WHERE r.voter_id = h.voter_id
  AND r.county_code = (SELECT county_code FROM chosen_county))"""

COUNTY_EXTRACT_SQL = COUNTY_VOTERS_SQL

COUNTY_PRUNE_SQL = f"""WITH {NEWEST_ROLL_CTE}, {DEFAULT_COUNTY_CTE},
newest_history AS (SELECT * FROM history_snapshots
  WHERE snapshot_file IN (SELECT DISTINCT snapshot_file FROM newest)),
c AS (SELECT county_code FROM chosen_county)
SELECT 'roll_snapshots' AS table_name,
  CAST(count(*) FILTER (WHERE county_code = (SELECT county_code FROM c) OR county_code IS NULL) AS BIGINT) AS kept,
  CAST(count(*) FILTER (WHERE NOT (county_code = (SELECT county_code FROM c) OR county_code IS NULL)) AS BIGINT) AS removed
FROM newest
UNION ALL
SELECT 'history_snapshots',
  CAST(count(*) FILTER (WHERE voter_id IN (SELECT voter_id FROM newest WHERE county_code = (SELECT county_code FROM c))) AS BIGINT),
  CAST(count(*) FILTER (WHERE voter_id NOT IN (SELECT voter_id FROM newest WHERE county_code = (SELECT county_code FROM c))) AS BIGINT)
FROM newest_history"""

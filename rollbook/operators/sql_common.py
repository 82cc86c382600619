"""Shared pieces of the DuckDB expected-result SQL kept beside each query.

The expected-result SQL states a query's result declaratively over the stored
tables; the tests run it with DuckDB and compare it with the Spark result.
"""

# The date of a snapshot is the YYYYMMDD in its file name; as text it sorts
# like the date, so the newest file has the greatest value.
FILE_DATE_SQL = "regexp_extract(snapshot_file, '([0-9]{8})', 1)"

# Rows of the newest roll snapshot.
NEWEST_ROLL_CTE = f"""newest AS (
  SELECT * FROM roll_snapshots
  WHERE {FILE_DATE_SQL} = (SELECT max({FILE_DATE_SQL}) FROM roll_snapshots)
)"""

# Rows of the newest history snapshot.
NEWEST_HISTORY_CTE = f"""newest_history AS (
  SELECT * FROM history_snapshots
  WHERE {FILE_DATE_SQL} = (SELECT max({FILE_DATE_SQL}) FROM history_snapshots)
)"""

# The default county: the non-NULL county with most rows in the newest
# roll snapshot, ties broken by the smallest code.
DEFAULT_COUNTY_CTE = """chosen_county AS (
  SELECT county_code FROM newest WHERE county_code IS NOT NULL
  GROUP BY county_code ORDER BY count(*) DESC, county_code LIMIT 1
)"""

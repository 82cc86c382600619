"""Data-quality checks: repeated keys, orphan history, per-snapshot validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import filename_date
from rollbook.operators.sql_common import FILE_DATE_SQL, NEWEST_ROLL_CTE

# Coded roll columns and the lookup that decodes each.
CODED_COLUMNS = {
    "county_code": "county",
    "voter_status": "voter_status",
    "gender": "gender",
    "race": "race",
    "party_affiliation": "party",
}


def duplicate_keys(df: DataFrame, key, count_name: str = "rows") -> DataFrame:
    """Keys that occur more than once, with their row count (what a unique index refuses)."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) > 1)


def duplicate_voter_ids(roll: DataFrame) -> DataFrame:
    """``(snapshot_file, voter_id)`` pairs with more than one roll row."""
    return duplicate_keys(roll, ["snapshot_file", "voter_id"])


def history_orphans(history: DataFrame, roll: DataFrame) -> DataFrame:
    """History per file and voter whose voter has no roll row in the same file.

    History is pre-counted per ``(file, voter)`` before the anti join, so the
    join moves one row per voter and file rather than every history row.
    """
    counts = history.groupBy("snapshot_file", "voter_id").agg(F.count(F.lit(1)).alias("rows"))
    registered = roll.select("snapshot_file", "voter_id").distinct()
    return counts.join(registered, ["snapshot_file", "voter_id"], "left_anti")


def known_codes(lookups: DataFrame, lookup: str, flag: str) -> DataFrame:
    """Distinct codes of one lookup, with a marker column for left joins."""
    return (
        lookups.filter(F.col("lookup") == lookup)
        .select(F.col("code"))
        .distinct()
        .withColumn(flag, F.lit(True))
    )


def flag_unknown_codes(roll: DataFrame, lookups: DataFrame, flag: str = "unknown_code") -> DataFrame:
    """Add a flag: some coded column is non-NULL and has no lookup row.

    The lookups are a fixed, small table, so each join is a broadcast.
    """
    out = roll
    checks = []
    for i, (column, lookup) in enumerate(CODED_COLUMNS.items()):
        marker = f"_known_{i}"
        codes = known_codes(lookups, lookup, marker).withColumnRenamed("code", f"_code_{i}")
        out = out.join(codes, out[column] == codes[f"_code_{i}"], "left").drop(f"_code_{i}")
        checks.append(F.col(column).isNotNull() & F.col(marker).isNull())
    any_unknown = checks[0]
    for c in checks[1:]:
        any_unknown = any_unknown | c
    markers = [f"_known_{i}" for i in range(len(CODED_COLUMNS))]
    return out.withColumn(flag, any_unknown).drop(*markers)


def snapshot_quality(roll: DataFrame, lookups: DataFrame, catalog=None) -> DataFrame:
    """Per snapshot file: rows, voters, repeated ids, missing counties and stamps, unknown codes.

    Two aggregation levels: per ``(file, voter)`` and then per file, both
    with partial aggregation; the lookups are broadcast.
    """
    file_date = catalog.date_of() if catalog is not None else filename_date(F.col("snapshot_file"))
    flagged = flag_unknown_codes(
        roll.select("snapshot_file", "voter_id", "extract_date", *CODED_COLUMNS), lookups
    )
    per_voter = flagged.groupBy("snapshot_file", "voter_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("county_code").isNull()).alias("null_county"),
        F.count_if(F.col("extract_date").isNull()).alias("null_extract_date"),
        F.count_if(F.col("extract_date").isNotNull() & (F.col("extract_date") != file_date)).alias(
            "wrong_extract_date"
        ),
        F.count_if(F.col("unknown_code")).alias("unknown_codes"),
    )
    return per_voter.groupBy("snapshot_file").agg(
        F.sum("n").alias("rows"),
        F.count("voter_id").alias("voters"),
        F.count_if(F.col("voter_id").isNotNull() & (F.col("n") > 1)).alias("repeated_ids"),
        F.sum("null_county").alias("null_county"),
        F.sum("null_extract_date").alias("null_extract_date"),
        F.sum("wrong_extract_date").alias("wrong_extract_date"),
        F.sum("unknown_codes").alias("unknown_codes"),
    )


def duplicate_identities(roll: DataFrame) -> DataFrame:
    """Different voter ids sharing first name, last name and birth date, exactly as stored."""
    key = ["name_first", "name_last", "birth_date"]
    present = None
    for c in key:
        cond = F.col(c).isNotNull() & (F.col(c) != "")
        present = cond if present is None else present & cond
    ids = roll.filter(present).select(*key, "voter_id").distinct()
    return (
        ids.groupBy(*key)
        .agg(
            F.count("voter_id").alias("voter_ids"),
            F.min("voter_id").alias("min_voter_id"),
            F.max("voter_id").alias("max_voter_id"),
        )
        .filter(F.col("voter_ids") >= 2)
    )


# --- Expected results as SQL (DuckDB) -------------------------------------

DUPLICATE_VOTER_IDS_SQL = """SELECT snapshot_file, voter_id, count(*) AS rows
FROM roll_snapshots GROUP BY snapshot_file, voter_id HAVING count(*) > 1"""

HISTORY_ORPHANS_SQL = """SELECT snapshot_file, voter_id, count(*) AS rows
FROM history_snapshots h
WHERE NOT EXISTS (SELECT 1 FROM roll_snapshots r
  WHERE r.snapshot_file = h.snapshot_file AND r.voter_id = h.voter_id)
GROUP BY snapshot_file, voter_id"""

SNAPSHOT_QUALITY_REPORT_SQL = f"""WITH r AS (
  SELECT *, strptime({FILE_DATE_SQL}, '%Y%m%d')::DATE AS file_date,
    (county_code IS NOT NULL AND county_code NOT IN (SELECT code FROM code_lookups WHERE lookup = 'county'))
    OR (voter_status IS NOT NULL AND voter_status NOT IN (SELECT code FROM code_lookups WHERE lookup = 'voter_status'))
    OR (gender IS NOT NULL AND gender NOT IN (SELECT code FROM code_lookups WHERE lookup = 'gender'))
    OR (race IS NOT NULL AND race NOT IN (SELECT code FROM code_lookups WHERE lookup = 'race'))
    OR (party_affiliation IS NOT NULL AND party_affiliation NOT IN (SELECT code FROM code_lookups WHERE lookup = 'party'))
    AS unknown
  FROM roll_snapshots
), rep AS (
  SELECT snapshot_file, count(*) AS repeated_ids FROM (
    SELECT snapshot_file, voter_id FROM roll_snapshots GROUP BY ALL HAVING count(*) > 1) GROUP BY ALL
)
SELECT r.snapshot_file, count(*) AS rows, count(DISTINCT voter_id) AS voters,
  CAST(coalesce(any_value(rep.repeated_ids), 0) AS BIGINT) AS repeated_ids,
  count(*) FILTER (WHERE county_code IS NULL) AS null_county,
  count(*) FILTER (WHERE extract_date IS NULL) AS null_extract_date,
  count(*) FILTER (WHERE extract_date IS NOT NULL AND extract_date <> file_date) AS wrong_extract_date,
  count(*) FILTER (WHERE unknown) AS unknown_codes
FROM r LEFT JOIN rep USING (snapshot_file)
GROUP BY r.snapshot_file"""

DUPLICATE_IDENTITIES_SQL = f"""WITH {NEWEST_ROLL_CTE}
SELECT name_first, name_last, birth_date, count(DISTINCT voter_id) AS voter_ids,
  min(voter_id) AS min_voter_id, max(voter_id) AS max_voter_id
FROM newest
WHERE name_first <> '' AND name_last <> '' AND birth_date <> ''
GROUP BY ALL HAVING count(DISTINCT voter_id) >= 2"""

"""Code definitions: publishing the code tables and decoding coded columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.sql_common import NEWEST_ROLL_CTE

# Published code tables: lookup name -> (table name, code column name).
CODE_TABLES = {
    "county": ("county_code_lu", "county_code"),
    "voter_status": ("voter_status_lu", "status_code"),
    "gender": ("gender_code_lu", "gender_code"),
    "race": ("race_code_lu", "race_code"),
    "party": ("party_affiliation_lu", "party_code"),
    "history": ("history_code_lu", "history_code"),
}

# Roll columns decoded by decode_codes: column -> (lookup, definition column).
DECODED_COLUMNS = {
    "county_code": ("county", "county_name"),
    "party_affiliation": ("party", "party_name"),
    "gender": ("gender", "gender_name"),
    "race": ("race", "race_name"),
    "voter_status": ("voter_status", "status_name"),
}


def code_rows(lookups: DataFrame) -> DataFrame:
    """One row per ``(lookup, code)`` with its definition."""
    return (
        lookups.groupBy("lookup", "code")
        .agg(F.min("definition").alias("definition"))
        .select("lookup", "code", "definition")
    )


def code_table(lookups: DataFrame, lookup: str) -> DataFrame:
    """One lookup's table: its code column and the definition."""
    _, code_column = CODE_TABLES[lookup]
    return (
        code_rows(lookups)
        .filter(F.col("lookup") == lookup)
        .select(F.col("code").alias(code_column), "definition")
    )


def decode_codes(roll: DataFrame, lookups: DataFrame) -> DataFrame:
    """Attach the definition of each coded column; unknown or NULL codes give NULL.

    Codes match exactly (no trimming or case folding). Each lookup holds one
    row per code, so the left joins never multiply rows, and the lookups are
    small fixed tables that are broadcast.
    """
    out = roll.select("voter_id", *DECODED_COLUMNS)
    defs = code_rows(lookups)
    for column, (lookup, name) in DECODED_COLUMNS.items():
        table = defs.filter(F.col("lookup") == lookup).select(
            F.col("code").alias(f"_{name}_code"), F.col("definition").alias(name)
        )
        out = out.join(table, out[column] == table[f"_{name}_code"], "left").drop(f"_{name}_code")
    cols = ["voter_id"]
    for column, (_, name) in DECODED_COLUMNS.items():
        cols += [column, name]
    return out.select(*cols)


# --- Expected results as SQL (DuckDB) -------------------------------------

LOAD_CODE_TABLES_SQL = """SELECT lookup, code, min(definition) AS definition
FROM code_lookups GROUP BY lookup, code"""

DECODE_CODES_SQL = f"""WITH {NEWEST_ROLL_CTE},
d AS (SELECT lookup, code, min(definition) AS definition FROM code_lookups GROUP BY ALL)
SELECT n.voter_id, n.county_code, c.definition AS county_name,
  n.party_affiliation, p.definition AS party_name, n.gender, g.definition AS gender_name,
  n.race, r.definition AS race_name, n.voter_status, s.definition AS status_name
FROM newest n
LEFT JOIN d c ON c.lookup = 'county' AND c.code = n.county_code
LEFT JOIN d p ON p.lookup = 'party' AND p.code = n.party_affiliation
LEFT JOIN d g ON g.lookup = 'gender' AND g.code = n.gender
LEFT JOIN d r ON r.lookup = 'race' AND r.code = n.race
LEFT JOIN d s ON s.lookup = 'voter_status' AND s.code = n.voter_status"""

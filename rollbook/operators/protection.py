"""Protection from disclosure: voters whose personal data no stored copy may show."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.layouts import REGISTRATION_FIELDS
from rollbook.operators.sql_common import FILE_DATE_SQL

#: Fields that tell who a voter is, where the voter lives or how to reach the voter.
PERSONAL_FIELDS = [
    c for c in REGISTRATION_FIELDS if c.startswith(("name_", "res_", "mail_", "day_phone_")) or c in ("birth_date", "email")
]


def protected_voters(roll: DataFrame) -> DataFrame:
    """Voter ids that the newest snapshot holding them marks as suppressed in any row.

    ``roll`` has a ``snapshot_date``. What older snapshots say does not matter.
    """
    marked = F.coalesce(F.col("is_suppressed") == "Y", F.lit(False))
    newest = roll.groupBy("voter_id").agg(F.max(F.struct("snapshot_date", marked.alias("marked"))).alias("last"))
    return newest.filter("last.marked").select("voter_id")


def shows_personal_data() -> Column:
    """True for a row of a protected voter that is not blanked yet."""
    return reduce(or_, [~F.col(c).eqNullSafe("") for c in PERSONAL_FIELDS], ~F.col("is_suppressed").eqNullSafe("Y"))


def blank_protected(roll: DataFrame, protected: DataFrame) -> DataFrame:
    """``roll`` with the personal fields of protected voters empty and their rows marked as suppressed."""
    found = roll.join(protected.select("voter_id", F.lit(True).alias("_protected")), "voter_id", "left")
    blanks = {c: F.when(F.col("_protected"), F.lit("")).otherwise(F.col(c)) for c in PERSONAL_FIELDS}
    blanks["is_suppressed"] = F.when(F.col("_protected"), F.lit("Y")).otherwise(F.col("is_suppressed"))
    return found.withColumns(blanks).select(*roll.columns)


# --- Expected results as SQL (DuckDB) -------------------------------------

PROTECT_SUPPRESSED_VOTERS_SQL = f"""WITH dated AS (
  SELECT voter_id, is_suppressed, {FILE_DATE_SQL} AS day FROM roll_snapshots),
protected AS (
  SELECT d.voter_id FROM dated d JOIN (SELECT voter_id, max(day) AS day FROM dated GROUP BY voter_id) n USING (voter_id, day)
  GROUP BY d.voter_id HAVING bool_or(coalesce(is_suppressed = 'Y', false)))
SELECT r.* REPLACE (
  CASE WHEN p.voter_id IS NULL THEN is_suppressed ELSE 'Y' END AS is_suppressed,
  {", ".join(f"CASE WHEN p.voter_id IS NULL THEN {c} ELSE '' END AS {c}" for c in PERSONAL_FIELDS)})
FROM roll_snapshots r LEFT JOIN protected p ON r.voter_id = p.voter_id"""

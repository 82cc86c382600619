"""Record versions: monthly full snapshots as one table of dated rows.

A version is one distinct registration record over an unbroken run of
snapshots. Unlike the span tables it covers the whole record, so the roll of any
snapshot date can be restored from it, and a record that leaves and comes
back unchanged has two versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.layouts import REGISTRATION_FIELDS
from rollbook.operators.sql_common import FILE_DATE_SQL


def voter_versions(roll: DataFrame, dates) -> DataFrame:
    """Versions with ``valid_from`` and ``valid_to``, the first snapshot without the record (NULL: none yet).

    ``roll`` has a ``snapshot_index`` into ``dates``, the snapshot dates in order. Equal
    records are combined before the shuffle, each with the short list of its
    snapshots; runs are cut out of that list without another shuffle.
    """
    records = roll.groupBy(*REGISTRATION_FIELDS).agg(F.array_sort(F.collect_set("snapshot_index")).alias("seen"))
    first = F.filter("seen", lambda i: ~F.array_contains("seen", i - 1))
    last = F.filter("seen", lambda i: ~F.array_contains("seen", i + 1))
    days = F.array(*[F.lit(d) for d in dates]).cast("array<date>")
    runs = F.transform(F.arrays_zip(first.alias("first"), last.alias("last")), lambda r: F.struct(r["first"].alias("first"), r["last"].alias("last")))
    return records.select(*REGISTRATION_FIELDS, F.inline(runs)).select(
        *REGISTRATION_FIELDS, F.get(days, F.col("first")).alias("valid_from"), F.get(days, F.col("last") + 1).alias("valid_to")
    )


def roll_on(versions: DataFrame, day) -> DataFrame:
    """The distinct registration records of the snapshot of ``day``, restored from their versions."""
    day = F.lit(day).cast("date")
    held = (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))
    return versions.filter(held).select(*REGISTRATION_FIELDS)


# --- Expected results as SQL (DuckDB) -------------------------------------

_FIELDS = ", ".join(REGISTRATION_FIELDS)

BUILD_VOTER_VERSIONS_SQL = f"""WITH dated AS (
  SELECT DISTINCT {_FIELDS}, CAST(strptime({FILE_DATE_SQL}, '%Y%m%d') AS DATE) AS d FROM roll_snapshots),
calendar AS (SELECT d, row_number() OVER (ORDER BY d) AS i, lead(d) OVER (ORDER BY d) AS following FROM (SELECT DISTINCT d FROM dated)),
numbered AS (
  SELECT dated.*, i, following, i - row_number() OVER (PARTITION BY {_FIELDS} ORDER BY i) AS run
  FROM dated JOIN calendar USING (d))
SELECT {_FIELDS}, min(d) AS valid_from, arg_max(coalesce(following, DATE '9999-12-31'), i) AS valid_to_or_end
FROM numbered GROUP BY {_FIELDS}, run"""
BUILD_VOTER_VERSIONS_SQL = f"""SELECT {_FIELDS}, valid_from, nullif(valid_to_or_end, DATE '9999-12-31') AS valid_to
FROM ({BUILD_VOTER_VERSIONS_SQL})"""

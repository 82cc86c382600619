"""Changes between consecutive snapshots: diffs, county moves, party switches, surnames, churn, presence.

Consecutive snapshots are paired by a dense snapshot index taken from the
(small, broadcast) snapshot catalogue, so every comparison is an equi-join on
``(voter_id, snapshot_index)`` - never a cross join. Flows and churn work on
distinct ``(voter, snapshot, value)`` rows, so repeated rows of a voter
never multiply into pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.operators.snapshots import SnapshotCatalog, with_snapshot_index
from rollbook.operators.sql_common import FILE_DATE_SQL

DIFF_COLUMNS = ["voter_id", "county_code", "name_last", "prev_name_last", "prev_county_code"]


def _keep_change():
    prev, cur = F.col("prev_county_code"), F.col("county_code")
    return prev.isNull() | (cur.isNotNull() & (cur != prev))


def snapshot_diff(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Current rows that are new or changed county, each paired with every previous row of the voter."""
    prev = previous.select(
        F.col("voter_id").alias("_pid"),
        F.col("name_last").alias("prev_name_last"),
        F.col("county_code").alias("prev_county_code"),
    )
    joined = current.join(prev, current["voter_id"] == prev["_pid"], "left")
    return joined.filter(_keep_change()).select(*DIFF_COLUMNS)


def snapshot_diffs(roll: DataFrame, catalog: SnapshotCatalog, spark: SparkSession) -> DataFrame:
    """:func:`snapshot_diff` for every snapshot after the first against the one before it."""
    indexed = with_snapshot_index(roll.select("snapshot_file", "voter_id", "county_code", "name_last"), catalog, spark)
    current = indexed.filter(F.col("snapshot_index") >= 1)
    prev = indexed.select(
        (F.col("snapshot_index") + 1).alias("_next"),
        F.col("voter_id").alias("_pid"),
        F.col("name_last").alias("prev_name_last"),
        F.col("county_code").alias("prev_county_code"),
    )
    cond = (current["voter_id"] == prev["_pid"]) & (current["snapshot_index"] == prev["_next"])
    return current.join(prev, cond, "left").filter(_keep_change()).select("snapshot_file", *DIFF_COLUMNS)


def value_flows(
    roll: DataFrame, catalog: SnapshotCatalog, spark: SparkSession, column: str, names=("from", "to"), count_name="n"
) -> DataFrame:
    """Distinct voters whose non-NULL ``column`` changed between consecutive snapshots.

    One row per ``(snapshot_date of the later snapshot, old value, new value)``.
    """
    values = with_snapshot_index(
        roll.filter(F.col(column).isNotNull()).select("snapshot_file", "voter_id", column), catalog, spark
    ).select("voter_id", "snapshot_index", "snapshot_date", F.col(column).alias(names[1])).distinct()
    before = values.select(
        "voter_id", (F.col("snapshot_index") + 1).alias("snapshot_index"), F.col(names[1]).alias(names[0])
    ).distinct()
    moves = values.join(before, ["voter_id", "snapshot_index"]).filter(F.col(names[0]) != F.col(names[1]))
    return (
        moves.select("snapshot_date", names[0], names[1], "voter_id")
        .distinct()
        .groupBy("snapshot_date", names[0], names[1])
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def mover_flows(roll: DataFrame, catalog: SnapshotCatalog, spark: SparkSession) -> DataFrame:
    """County-to-county moves between consecutive snapshots, as distinct voters."""
    return value_flows(roll, catalog, spark, "county_code", ("from_county", "to_county"), "movers")


def party_switches(roll: DataFrame, catalog: SnapshotCatalog, spark: SparkSession) -> DataFrame:
    """Party changes between consecutive snapshots, as distinct voters."""
    return value_flows(roll, catalog, spark, "party_affiliation", ("from_party", "to_party"), "voters")


def _presence(roll: DataFrame, catalog: SnapshotCatalog, spark: SparkSession) -> DataFrame:
    return with_snapshot_index(roll.select("snapshot_file", "voter_id"), catalog, spark).select(
        "voter_id", "snapshot_index", "snapshot_date"
    ).distinct()


def registration_churn(roll: DataFrame, catalog: SnapshotCatalog, spark: SparkSession) -> DataFrame:
    """Per snapshot: voters, first-time, returning and dropped-off voter counts.

    The window is per voter over at most one row per snapshot, so no window
    partition grows with the data.
    """
    present = _presence(roll, catalog, spark)
    w = Window.partitionBy("voter_id").orderBy("snapshot_index")
    present = present.withColumn("_prev", F.lag("snapshot_index").over(w)).withColumn(
        "_next", F.lead("snapshot_index").over(w)
    )
    per_snapshot = present.groupBy("snapshot_index").agg(
        F.count(F.lit(1)).alias("voters"),
        F.count_if(F.col("_prev").isNull()).alias("new_voters"),
        F.count_if(F.col("_prev").isNotNull() & (F.col("_prev") < F.col("snapshot_index") - 1)).alias(
            "returning_voters"
        ),
    )
    dropped = (
        present.filter(F.col("_next").isNull() | (F.col("_next") > F.col("snapshot_index") + 1))
        .groupBy((F.col("snapshot_index") + 1).alias("snapshot_index"))
        .agg(F.count(F.lit(1)).alias("dropped_voters"))
    )
    cat = catalog.to_frame(spark)
    return (
        cat.join(per_snapshot, "snapshot_index", "left")
        .join(dropped, "snapshot_index", "left")
        .select(
            "snapshot_file",
            "snapshot_date",
            *[
                F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                for c in ("voters", "new_voters", "returning_voters", "dropped_voters")
            ],
        )
    )


def voter_presence(roll: DataFrame, catalog: SnapshotCatalog, spark: SparkSession) -> DataFrame:
    """Per voter: first and last snapshot seen, snapshots present and snapshots skipped between."""
    return (
        _presence(roll, catalog, spark)
        .groupBy("voter_id")
        .agg(
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
            F.count(F.lit(1)).cast("int").alias("snapshots_present"),
            F.min("snapshot_index").alias("_first"),
            F.max("snapshot_index").alias("_last"),
        )
        .select(
            "voter_id",
            "first_seen",
            "last_seen",
            "snapshots_present",
            (F.col("_last") - F.col("_first") + 1 - F.col("snapshots_present")).cast("int").alias("missing_between"),
        )
    )


def history_code_changes(history: DataFrame, catalog: SnapshotCatalog, spark: SparkSession) -> DataFrame:
    """Voters whose history code for an election changed between consecutive snapshots.

    One row per ``(snapshot_date of the later snapshot, election_date,
    from_code, to_code)``: distinct voters. Codes are compared on distinct
    values, so repeated history rows never multiply into pairs.
    """
    key = ["voter_id", "election_date"]
    values = with_snapshot_index(
        history.filter(F.col("history_code").isNotNull()).select("snapshot_file", *key, "history_code"), catalog, spark
    ).select(*key, "snapshot_index", "snapshot_date", F.col("history_code").alias("to_code")).distinct()
    before = values.select(
        *key, (F.col("snapshot_index") + 1).alias("snapshot_index"), F.col("to_code").alias("from_code")
    ).distinct()
    changed = values.join(before, [*key, "snapshot_index"]).filter(F.col("from_code") != F.col("to_code"))
    return (
        changed.select("snapshot_date", "election_date", "from_code", "to_code", "voter_id")
        .distinct()
        .groupBy("snapshot_date", "election_date", "from_code", "to_code")
        .agg(F.count(F.lit(1)).alias("voters"))
    )


def late_election_reports(history: DataFrame, catalog: SnapshotCatalog, spark: SparkSession) -> DataFrame:
    """Counties where an election's history first appears after it appeared elsewhere.

    One row per ``(election_date, county_code)`` whose first snapshot comes
    ``snapshots_late`` snapshots after the election's first snapshot anywhere.
    """
    firsts = (
        with_snapshot_index(history.select("snapshot_file", "election_date", "county_code"), catalog, spark)
        .groupBy("election_date", "county_code")
        .agg(F.min("snapshot_index").alias("_first"), F.min("snapshot_date").alias("first_seen"))
    )
    election = firsts.groupBy("election_date").agg(
        F.min("_first").alias("_election_first"), F.min("first_seen").alias("election_first_seen")
    )
    return (
        firsts.join(election, "election_date")
        .withColumn("snapshots_late", (F.col("_first") - F.col("_election_first")).cast("int"))
        .filter(F.col("snapshots_late") > 0)
        .select("election_date", "county_code", "first_seen", "election_first_seen", "snapshots_late")
    )


DISTRICT_NUMBERS = ["cong_dist", "house_dist", "senate_dist", "county_comm_dist", "school_brd_dist"]


def redistricted_precincts(roll: DataFrame, catalog: SnapshotCatalog, spark: SparkSession) -> DataFrame:
    """District numbers of a county's precinct that changed between consecutive snapshots.

    One row per ``(snapshot_date, county_code, precinct, district, from_value,
    to_value)``; values are compared as distinct per precinct and snapshot.
    """
    stacked = F.inline(
        F.array(*[F.struct(F.lit(c).alias("district"), F.col(c).alias("to_value")) for c in DISTRICT_NUMBERS])
    )
    key = ["county_code", "precinct", "district"]
    values = (
        with_snapshot_index(
            roll.select("snapshot_file", "county_code", "precinct", *DISTRICT_NUMBERS), catalog, spark
        )
        .select("county_code", "precinct", "snapshot_index", "snapshot_date", stacked)
        .filter(F.col("to_value").isNotNull())
        .distinct()
    )
    before = values.select(
        *key, (F.col("snapshot_index") + 1).alias("snapshot_index"), F.col("to_value").alias("from_value")
    ).distinct()
    joined = values.join(before, [*key, "snapshot_index"], "left")
    # A value that is new to the precinct, while the precinct existed before with other values.
    new_value = values.join(
        before.select(*key, "snapshot_index", F.col("from_value").alias("to_value")),
        [*key, "snapshot_index", "to_value"],
        "left_anti",
    )
    return (
        joined.join(new_value.select(*key, "snapshot_index", "to_value"), [*key, "snapshot_index", "to_value"], "left_semi")
        .filter(F.col("from_value").isNotNull())
        .join(
            values.select(*key, "snapshot_index", F.col("to_value").alias("from_value")),
            [*key, "snapshot_index", "from_value"],
            "left_anti",
        )
        .select("snapshot_date", "county_code", "precinct", "district", "from_value", "to_value")
        .distinct()
    )


def surname_changes(roll: DataFrame, catalog: SnapshotCatalog, spark: SparkSession) -> DataFrame:
    """Voters whose last name changed between consecutive snapshots, with both names.

    One row per ``(snapshot_date of the later snapshot, voter_id, from_name,
    to_name)``: ``to_name`` is a name the voter did not have in the snapshot
    before, ``from_name`` a name the voter had there but no longer has.
    Names are compared as distinct values per voter and snapshot, so repeated
    rows never pair a name with itself and a voter seen under two names in
    both snapshots has no change.
    """
    key = ["voter_id", "snapshot_index"]
    values = with_snapshot_index(
        roll.filter(F.col("voter_id").isNotNull() & F.col("name_last").isNotNull()).select(
            "snapshot_file", "voter_id", "name_last"
        ),
        catalog,
        spark,
    ).select("voter_id", "snapshot_index", "snapshot_date", F.col("name_last").alias("name")).distinct()
    # Names of each snapshot, keyed to the snapshot after it.
    before = values.select("voter_id", (F.col("snapshot_index") + 1).alias("snapshot_index"), "name")
    gained = values.join(before, [*key, "name"], "left_anti")
    lost = before.join(values.select(*key, "name"), [*key, "name"], "left_anti")
    return gained.join(lost.select(*key, F.col("name").alias("from_name")), key).select(
        "snapshot_date", "voter_id", "from_name", F.col("name").alias("to_name")
    )


# --- Expected results as SQL (DuckDB) -------------------------------------

_INDEXED = f"""d AS (SELECT *, strptime({FILE_DATE_SQL}, '%Y%m%d')::DATE AS sd FROM roll_snapshots),
idx AS (SELECT sd, CAST(row_number() OVER (ORDER BY sd) - 1 AS INTEGER) AS si FROM (SELECT DISTINCT sd FROM d)),
r AS (SELECT d.*, idx.si FROM d JOIN idx USING (sd))"""

SNAPSHOT_DIFF_SQL = f"""WITH {_INDEXED}
SELECT c.voter_id, c.county_code, c.name_last, p.name_last AS prev_name_last, p.county_code AS prev_county_code
FROM r c LEFT JOIN r p ON p.voter_id = c.voter_id AND p.si = c.si - 1
WHERE c.si = (SELECT max(si) FROM idx)
  AND (p.county_code IS NULL OR (c.county_code IS NOT NULL AND c.county_code <> p.county_code))"""

SNAPSHOT_DIFF_REPORT_SQL = f"""WITH {_INDEXED}
SELECT c.snapshot_file, c.voter_id, c.county_code, c.name_last, p.name_last AS prev_name_last,
  p.county_code AS prev_county_code
FROM r c LEFT JOIN r p ON p.voter_id = c.voter_id AND p.si = c.si - 1
WHERE c.si >= 1
  AND (p.county_code IS NULL OR (c.county_code IS NOT NULL AND c.county_code <> p.county_code))"""


def _flows_sql(column: str, names, count_name: str) -> str:
    return f"""WITH {_INDEXED}
SELECT c.sd AS snapshot_date, p.{column} AS {names[0]}, c.{column} AS {names[1]},
  count(DISTINCT c.voter_id) AS {count_name}
FROM r c JOIN r p ON p.voter_id = c.voter_id AND p.si = c.si - 1
WHERE c.{column} IS NOT NULL AND p.{column} IS NOT NULL AND c.{column} <> p.{column}
GROUP BY ALL"""


MOVER_FLOWS_SQL = _flows_sql("county_code", ("from_county", "to_county"), "movers")
PARTY_SWITCHES_SQL = _flows_sql("party_affiliation", ("from_party", "to_party"), "voters")

REGISTRATION_CHURN_SQL = f"""WITH {_INDEXED},
p AS (SELECT DISTINCT voter_id, si FROM r),
files AS (SELECT DISTINCT snapshot_file, sd, si FROM r)
SELECT f.snapshot_file, f.sd AS snapshot_date,
  (SELECT count(*) FROM p WHERE p.si = f.si) AS voters,
  (SELECT count(*) FROM p WHERE p.si = f.si AND NOT EXISTS (SELECT 1 FROM p q WHERE q.voter_id = p.voter_id AND q.si < f.si)) AS new_voters,
  (SELECT count(*) FROM p WHERE p.si = f.si
     AND NOT EXISTS (SELECT 1 FROM p q WHERE q.voter_id = p.voter_id AND q.si = f.si - 1)
     AND EXISTS (SELECT 1 FROM p q WHERE q.voter_id = p.voter_id AND q.si < f.si - 1)) AS returning_voters,
  (SELECT count(*) FROM p WHERE p.si = f.si - 1
     AND NOT EXISTS (SELECT 1 FROM p q WHERE q.voter_id = p.voter_id AND q.si = f.si)) AS dropped_voters
FROM files f"""

VOTER_PRESENCE_SQL = f"""WITH {_INDEXED},
p AS (SELECT DISTINCT voter_id, si, sd FROM r),
agg AS (SELECT voter_id, min(sd) AS fs, max(sd) AS ls, count(*) AS n, min(si) AS a, max(si) AS b
  FROM p GROUP BY voter_id)
SELECT voter_id, fs AS first_seen, ls AS last_seen, CAST(n AS INTEGER) AS snapshots_present,
  CAST((SELECT count(*) FROM idx WHERE idx.si > agg.a AND idx.si < agg.b) - greatest(n - 2, 0) AS INTEGER)
    AS missing_between
FROM agg"""

SCAN_SNAPSHOTS_SQL = f"""WITH {_INDEXED}
SELECT * EXCLUDE (sd, si) FROM r WHERE si >= (SELECT max(si) - 1 FROM idx)"""


HISTORY_CODE_CHANGES_SQL = f"""WITH d AS (SELECT *, strptime({FILE_DATE_SQL}, '%Y%m%d')::DATE AS sd FROM history_snapshots),
idx AS (SELECT sd, row_number() OVER (ORDER BY sd) - 1 AS si FROM (SELECT DISTINCT sd FROM d)),
r AS (SELECT d.*, idx.si FROM d JOIN idx USING (sd) WHERE history_code IS NOT NULL)
SELECT c.sd AS snapshot_date, c.election_date, p.history_code AS from_code, c.history_code AS to_code,
  count(DISTINCT c.voter_id) AS voters
FROM r c JOIN r p ON p.voter_id = c.voter_id AND p.election_date = c.election_date AND p.si = c.si - 1
WHERE p.history_code <> c.history_code
GROUP BY ALL"""

LATE_ELECTION_REPORTS_SQL = f"""WITH d AS (SELECT *, strptime({FILE_DATE_SQL}, '%Y%m%d')::DATE AS sd FROM history_snapshots),
idx AS (SELECT sd, row_number() OVER (ORDER BY sd) - 1 AS si FROM (SELECT DISTINCT sd FROM d)),
f AS (SELECT election_date, county_code, min(si) AS fi, min(sd) AS first_seen FROM d JOIN idx USING (sd) GROUP BY ALL),
e AS (SELECT election_date, min(fi) AS efi, min(first_seen) AS election_first_seen FROM f GROUP BY ALL)
SELECT f.election_date, f.county_code, f.first_seen, e.election_first_seen, CAST(f.fi - e.efi AS INTEGER) AS snapshots_late
FROM f JOIN e ON f.election_date = e.election_date
WHERE f.fi > e.efi"""

REDISTRICTED_PRECINCTS_SQL = f"""WITH {_INDEXED},
v AS (
  SELECT DISTINCT county_code, precinct, si, sd, district, v FROM (
    SELECT county_code, precinct, si, sd, 'cong_dist' AS district, cong_dist AS v FROM r
    UNION ALL SELECT county_code, precinct, si, sd, 'house_dist', house_dist FROM r
    UNION ALL SELECT county_code, precinct, si, sd, 'senate_dist', senate_dist FROM r
    UNION ALL SELECT county_code, precinct, si, sd, 'county_comm_dist', county_comm_dist FROM r
    UNION ALL SELECT county_code, precinct, si, sd, 'school_brd_dist', school_brd_dist FROM r)
  WHERE v IS NOT NULL)
SELECT DISTINCT c.sd AS snapshot_date, c.county_code, c.precinct, c.district, p.v AS from_value, c.v AS to_value
FROM v c JOIN v p ON p.county_code = c.county_code AND p.precinct = c.precinct
  AND p.district = c.district AND p.si = c.si - 1
WHERE NOT EXISTS (SELECT 1 FROM v q WHERE q.county_code = c.county_code AND q.precinct = c.precinct
    AND q.district = c.district AND q.si = c.si - 1 AND q.v = c.v)
  AND NOT EXISTS (SELECT 1 FROM v q WHERE q.county_code = c.county_code AND q.precinct = c.precinct
    AND q.district = c.district AND q.si = c.si AND q.v = p.v)"""

SURNAME_CHANGES_SQL = f"""WITH {_INDEXED},
v AS (SELECT DISTINCT voter_id, si, sd, name_last AS n FROM r WHERE voter_id IS NOT NULL AND name_last IS NOT NULL)
SELECT c.sd AS snapshot_date, c.voter_id, p.n AS from_name, c.n AS to_name
FROM v c JOIN v p ON p.voter_id = c.voter_id AND p.si = c.si - 1
WHERE NOT EXISTS (SELECT 1 FROM v q WHERE q.voter_id = c.voter_id AND q.si = c.si - 1 AND q.n = c.n)
  AND NOT EXISTS (SELECT 1 FROM v q WHERE q.voter_id = c.voter_id AND q.si = c.si AND q.n = p.n)"""

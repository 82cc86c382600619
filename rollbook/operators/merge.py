"""Precedence merges of snapshots into flat master tables.

The core operator is :func:`newest_source`: for each key keep *every* row of
that key from the newest snapshot that has it (repeats and conflicting rows
of that snapshot included). It replaces a newest-first loop of anti-joins
with one aggregate and one semi join. The aggregate is pre-combined map-side
and the semi join is eligible for adaptive skew splitting, so a key holding
a large share of the rows does not pin one task (a window partitioned by the
key could not be split).

Where most keys are settled by one snapshot, :func:`_rows_at` fetches the few rows
still wanted from the others, so that whole snapshots need not be shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.sql_common import FILE_DATE_SQL
from rollbook.operators.skew import spread_join
from rollbook.operators.snapshots import in_files, with_snapshot_date, with_snapshot_index

#: Keys are hashed to this many numbers to sort out rows before a shuffle; a task holds them all at most.
KEY_NUMBERS = 1 << 21


def _key_condition(left: DataFrame, right: DataFrame, key, null_safe: bool, right_prefix: str):
    conds = []
    for k in key:
        r = right[f"{right_prefix}{k}"]
        conds.append(left[k].eqNullSafe(r) if null_safe else left[k] == r)
    return reduce(lambda a, b: a & b, conds)


def newest_source(df: DataFrame, key, date_col: str = "snapshot_date", null_safe: bool = False) -> DataFrame:
    """Rows whose ``date_col`` is the greatest among the rows of their key.

    With ``null_safe`` a NULL key part matches another NULL, as grouping
    does; otherwise rows with a NULL key part are dropped.
    """
    latest = df.groupBy(*key).agg(F.max(date_col).alias("_latest"))
    latest = latest.select(*[F.col(k).alias(f"_k_{k}") for k in key], "_latest")
    # Key and date are both join keys, so each join input comes straight
    # from a shuffle stage and adaptive execution can split a hot key's
    # partition (it cannot when the aggregate sits between shuffle and join).
    cond = _key_condition(df, latest, key, null_safe, "_k_") & (df[date_col] == latest["_latest"])
    return df.join(latest, cond, "left_semi")


def _rows_at(df: DataFrame, wanted: DataFrame, key, date_col: str, null_safe: bool = False) -> DataFrame:
    """Rows of ``df`` whose key and ``date_col`` are a key and its ``_latest`` in ``wanted``.

    Most other rows are dropped by a hash of both before they are shuffled; the join then decides exactly.
    """
    number = F.pmod(F.xxhash64(*key, "_latest"), F.lit(KEY_NUMBERS))
    numbers = wanted.select(number.alias("_number")).distinct()
    near = df.withColumn("_latest", F.col(date_col)).withColumn("_number", number).join(F.broadcast(numbers), "_number", "left_semi").select(*df.columns)
    wanted = wanted.select(*[F.col(k).alias(f"_k_{k}") for k in key], "_latest")
    return near.join(wanted, _key_condition(near, wanted, key, null_safe, "_k_") & (near[date_col] == wanted["_latest"]), "left_semi")


def _known_keys(known: DataFrame, key) -> DataFrame:
    # Not deduplicated on purpose: a semi or anti join keeps only the first
    # match, and with both inputs coming straight from shuffles adaptive
    # execution can split a hot key's partition.
    return known.select(*[F.col(k).alias(f"_k_{k}") for k in key])


def absent_keys(df: DataFrame, known: DataFrame, key, null_safe: bool = False) -> DataFrame:
    """Rows of ``df`` whose key occurs in no row of ``known`` (NOT EXISTS)."""
    keys = _known_keys(known, key)
    return df.join(keys, _key_condition(df, keys, key, null_safe, "_k_"), "left_anti")


def present_keys(df: DataFrame, known: DataFrame, key, null_safe: bool = False) -> DataFrame:
    """Rows of ``df`` whose key occurs in some row of ``known`` (EXISTS)."""
    keys = _known_keys(known, key)
    return df.join(keys, _key_condition(df, keys, key, null_safe, "_k_"), "left_semi")


def new_voters(snapshot: DataFrame, known: DataFrame) -> DataFrame:
    """Rows whose ``voter_id`` is not yet known."""
    return absent_keys(snapshot, known, ["voter_id"])


def existing_voters(snapshot: DataFrame, known: DataFrame) -> DataFrame:
    """Rows whose ``voter_id`` is already known; the complement of :func:`new_voters`."""
    return present_keys(snapshot, known, ["voter_id"])


def new_history_by_voter(incoming: DataFrame, master: DataFrame) -> DataFrame:
    """Incoming history of voters with no history at all in the master."""
    return absent_keys(incoming, master, ["voter_id"])


def new_history_by_election(incoming: DataFrame, master: DataFrame) -> DataFrame:
    """Incoming history whose ``(voter_id, election_date)`` is not in the master.

    Election type and code are not compared; a NULL in the pair never matches.
    """
    return absent_keys(incoming, master, ["voter_id", "election_date"])


def flat_master(snapshots: DataFrame, key, columns, null_safe: bool = False, catalog=None) -> DataFrame:
    """Rebuild a master: per key, all rows from the newest snapshot that has the key.

    With a ``catalog`` the newest snapshot's rows, which always win, pass without a
    shuffle. Only keys missing from it are looked up in older snapshots; they
    are found on the key columns alone.
    """
    if catalog is None:
        return newest_source(with_snapshot_date(snapshots), key, "snapshot_date", null_safe).select(*columns)
    files = catalog.newest_files()
    newest = in_files(snapshots, files)
    if not null_safe:
        newest = newest.dropna(subset=list(key))
    dated = with_snapshot_index(snapshots, catalog, snapshots.sparkSession).filter(F.col("snapshot_index").isNotNull())
    last = len(catalog.dates) - 1
    gone = dated.groupBy(*key).agg(F.max("snapshot_index").alias("_latest")).filter(F.col("_latest") < last)
    older = _rows_at(dated.filter(F.col("snapshot_index") < last), gone, key, "snapshot_index", null_safe)
    return newest.select(*columns).unionByName(older.select(*columns))


def pending_files(files, log) -> tuple[list[str], list[str]]:
    """Split snapshot ``files`` into merged and pending ones by the entries (file name, status) of a merge log.

    A file is merged when an entry says ``ok``. It is pending when no entry names
    it, or one without a status does; a file that only failed is neither.
    """
    status: dict[str, set] = {}
    for name, entry in log:
        status.setdefault(name, set()).add(entry)
    merged = [f for f in files if "ok" in status.get(f, ())]
    return merged, [f for f in files if f not in merged and None in status.get(f, {None})]


def newest_file_rows(snapshots: DataFrame, files, key, known: DataFrame | None = None) -> DataFrame:
    """Per key, all rows of the key from the greatest of ``files``, by name, that has it.

    Keys that occur in ``known`` are left out.
    """
    chosen = in_files(snapshots, files)
    latest = chosen.groupBy(*key).agg(F.max("snapshot_file").alias("_latest"))
    if known is not None:
        return _rows_at(chosen, absent_keys(latest, known, key), key, "snapshot_file")
    last = max((f for f in files if f is not None), default="")
    older = _rows_at(chosen.filter(F.col("snapshot_file") < last), latest.filter(F.col("_latest") < last), key, "snapshot_file")
    return chosen.filter(F.col("snapshot_file") == last).dropna(subset=list(key)).unionByName(older)


def seeded_master(
    snapshots: DataFrame, seed_files, key, columns, null_safe: bool = False, catalog=None
) -> DataFrame:
    """A master seeded from ``seed_files``: seed rows win, then newer snapshots first.

    For keys absent from the seed, every row of the key from the newest
    snapshot that has it is added. Rows already in the master are never
    replaced.
    """
    seed_files = list(seed_files)
    seed = in_files(snapshots, seed_files)
    dated = with_snapshot_date(snapshots, catalog=catalog)
    seeded = F.col("snapshot_file").isin(seed_files)
    latest = dated.groupBy(*key).agg(F.max("snapshot_date").alias("_latest"), F.max(seeded).alias("_seeded"))
    added = _rows_at(dated, latest.filter(~F.col("_seeded")).drop("_seeded"), key, "snapshot_date", null_safe)
    return seed.select(*columns).unionByName(added.select(*columns))


def mark_purged(master: DataFrame, newest: DataFrame, newest_date, newest_files=()) -> DataFrame:
    """Master rows with ``voter_status`` set to ``PURGED <date>`` when absent from ``newest``.

    ``newest_files`` are snapshot files that ``newest`` holds in full: master rows taken from
    them need no look-up.
    """
    label = F.concat(F.lit("PURGED "), F.date_format(F.lit(newest_date).cast("date"), "yyyy-MM-dd"))
    present = F.lit(False)
    if newest_files:
        present = F.col("voter_id").isNotNull() & F.coalesce(F.col("snapshot_file").isin(list(newest_files)), F.lit(False))
    known = newest.select("voter_id").dropna().distinct().withColumn("_known", F.lit(True))
    others = spread_join(master.filter(~present), known, ["voter_id"], "left")
    others = others.withColumn("voter_status", F.when(F.col("_known"), F.col("voter_status")).otherwise(label)).drop("_known")
    return master.filter(present).unionByName(others)


def rows_per_file(master: DataFrame, files: DataFrame, table_name: str) -> DataFrame:
    """Rows a master took from each snapshot file; files that gave nothing get 0."""
    counts = master.groupBy("snapshot_file").agg(F.count(F.lit(1)).alias("inserted"))
    return (
        files.join(counts, "snapshot_file", "left")
        .select(
            F.lit(table_name).alias("table_name"),
            "snapshot_file",
            F.coalesce(F.col("inserted"), F.lit(0)).cast("long").alias("inserted"),
        )
    )


# --- Expected results as SQL (DuckDB) -------------------------------------

_VOTER_COLS = (
    "county_code, voter_id, name_last, name_suffix, name_first, name_middle, is_suppressed, "
    "res_address1, res_address2, res_city, res_state, res_zipcode, mail_address1, mail_address2, "
    "mail_address3, mail_city, mail_state, mail_zipcode, mail_country, gender, race, birth_date, "
    "registration_date, party_affiliation, precinct, precinct_group, precinct_split, precinct_suffix, "
    "voter_status, cong_dist, house_dist, senate_dist, county_comm_dist, school_brd_dist, "
    "day_phone_area_code, day_phone_number, day_phone_ext, email, extract_date, snapshot_file"
)
_HISTORY_COLS = "county_code, voter_id, election_date, election_type, history_code, extract_date, snapshot_file"

_DATED_ROLL = f"d AS (SELECT *, {FILE_DATE_SQL} AS fd FROM roll_snapshots)"
_DATED_HISTORY = f"d AS (SELECT *, {FILE_DATE_SQL} AS fd FROM history_snapshots)"

BUILD_FLAT_VOTER_MASTER_SQL = f"""WITH {_DATED_ROLL}
SELECT {_VOTER_COLS} FROM (SELECT *, max(fd) OVER (PARTITION BY voter_id) AS m FROM d) WHERE fd = m"""

BUILD_FLAT_HISTORY_MASTER_SQL = f"""WITH {_DATED_HISTORY}
SELECT {_HISTORY_COLS} FROM (
  SELECT *, max(fd) OVER (PARTITION BY voter_id, election_date) AS m FROM d) WHERE fd = m"""

MERGE_HISTORY_BY_VOTER_SQL = f"""WITH {_DATED_HISTORY}
SELECT {_HISTORY_COLS} FROM (SELECT *, max(fd) OVER (PARTITION BY voter_id) AS m FROM d) WHERE fd = m"""

MERGE_VOTERS_SQL = f"""WITH {_DATED_ROLL},
seed AS (SELECT * FROM d WHERE fd = (SELECT min(fd) FROM d)),
rest AS (SELECT * FROM d WHERE fd <> (SELECT min(fd) FROM d)
  AND NOT EXISTS (SELECT 1 FROM seed s WHERE s.voter_id = d.voter_id))
SELECT {_VOTER_COLS} FROM seed
UNION ALL
SELECT {_VOTER_COLS} FROM (SELECT *, max(fd) OVER (PARTITION BY voter_id) AS m FROM rest) WHERE fd = m"""

MERGE_HISTORY_BY_ELECTION_SQL = f"""WITH {_DATED_HISTORY},
seed AS (SELECT * FROM d WHERE fd = (SELECT min(fd) FROM d)),
rest AS (SELECT * FROM d WHERE fd <> (SELECT min(fd) FROM d)
  AND NOT EXISTS (SELECT 1 FROM seed s WHERE s.voter_id IS NOT DISTINCT FROM d.voter_id
    AND s.election_date IS NOT DISTINCT FROM d.election_date))
SELECT {_HISTORY_COLS} FROM seed
UNION ALL
SELECT {_HISTORY_COLS} FROM (
  SELECT *, max(fd) OVER (PARTITION BY voter_id, election_date) AS m FROM rest) WHERE fd = m"""

MERGE_PENDING_SNAPSHOTS_SQL = f"""WITH merged AS (SELECT filename FROM merge_log WHERE merge_status = 'ok'),
pending AS (
  SELECT DISTINCT snapshot_file FROM roll_snapshots
  WHERE snapshot_file NOT IN (SELECT filename FROM merged)
    AND (snapshot_file NOT IN (SELECT filename FROM merge_log)
      OR snapshot_file IN (SELECT filename FROM merge_log WHERE merge_status IS NULL))),
held AS (SELECT * FROM roll_snapshots WHERE snapshot_file IN (SELECT filename FROM merged)),
added AS (SELECT * FROM roll_snapshots WHERE snapshot_file IN (SELECT snapshot_file FROM pending)
  AND voter_id NOT IN (SELECT voter_id FROM held))
SELECT {_VOTER_COLS} FROM (SELECT *, max(snapshot_file) OVER (PARTITION BY voter_id) AS m FROM held) WHERE snapshot_file = m
UNION ALL
SELECT {_VOTER_COLS} FROM (SELECT *, max(snapshot_file) OVER (PARTITION BY voter_id) AS m FROM added) WHERE snapshot_file = m"""

_NEWEST_AND_OTHERS = f"""{_DATED_ROLL},
newest AS (SELECT * FROM d WHERE fd = (SELECT max(fd) FROM d)),
others AS (SELECT * FROM d WHERE fd <> (SELECT max(fd) FROM d))"""

_ROLL_COLS = _VOTER_COLS + ", loaded_at"

NEW_VOTERS_SQL = f"""WITH {_NEWEST_AND_OTHERS}
SELECT {_ROLL_COLS} FROM newest n WHERE NOT EXISTS (SELECT 1 FROM others o WHERE o.voter_id = n.voter_id)"""

EXISTING_VOTERS_SQL = f"""WITH {_NEWEST_AND_OTHERS}
SELECT {_ROLL_COLS} FROM newest n WHERE EXISTS (SELECT 1 FROM others o WHERE o.voter_id = n.voter_id)"""

_HISTORY_PAIR = f"""{_DATED_HISTORY},
ranked AS (SELECT DISTINCT fd FROM d),
master AS (SELECT * FROM d WHERE fd = (SELECT max(fd) FROM ranked)),
incoming AS (SELECT * FROM d WHERE fd = (SELECT max(fd) FROM ranked WHERE fd < (SELECT max(fd) FROM ranked)))"""

_HISTORY_ROW_COLS = _HISTORY_COLS + ", loaded_at"

NEW_HISTORY_BY_VOTER_SQL = f"""WITH {_HISTORY_PAIR}
SELECT {_HISTORY_ROW_COLS} FROM incoming i
WHERE NOT EXISTS (SELECT 1 FROM master m WHERE m.voter_id = i.voter_id)"""

NEW_HISTORY_BY_ELECTION_SQL = f"""WITH {_HISTORY_PAIR}
SELECT {_HISTORY_ROW_COLS} FROM incoming i
WHERE NOT EXISTS (SELECT 1 FROM master m WHERE m.voter_id = i.voter_id AND m.election_date = i.election_date)"""

MARK_PURGED_SQL = f"""WITH master AS ({BUILD_FLAT_VOTER_MASTER_SQL}),
{_DATED_ROLL},
newest AS (SELECT * FROM d WHERE fd = (SELECT max(fd) FROM d))
SELECT voter_id, snapshot_file,
  CASE WHEN voter_id IN (SELECT voter_id FROM newest) THEN voter_status
       ELSE 'PURGED ' || strftime(strptime((SELECT max(fd) FROM d), '%Y%m%d'), '%Y-%m-%d') END AS voter_status
FROM master"""

CHANGE_COUNTS_SQL = f"""WITH vm AS ({BUILD_FLAT_VOTER_MASTER_SQL}),
hm AS ({BUILD_FLAT_HISTORY_MASTER_SQL})
SELECT 'voter' AS table_name, f.snapshot_file,
  CAST((SELECT count(*) FROM vm WHERE vm.snapshot_file = f.snapshot_file) AS BIGINT) AS inserted
FROM (SELECT DISTINCT snapshot_file FROM roll_snapshots) f
UNION ALL
SELECT 'voter_history', f.snapshot_file,
  CAST((SELECT count(*) FROM hm WHERE hm.snapshot_file = f.snapshot_file) AS BIGINT)
FROM (SELECT DISTINCT snapshot_file FROM history_snapshots) f"""

"""Span tables: when each identity, address and precinct assignment was first and last seen.

A span row is keyed by its value (not by time): A, B, A gives one A row
whose span contains B's, and absence never closes a span. Every span
aggregate is a min, a max and a ``min(struct(first_seen, attributes...))``,
all associative, commutative and idempotent, so

* folding a snapshot into stored spans equals rebuilding from scratch,
* the order snapshots arrive in does not matter (late snapshots move
  ``first_instance`` back), and
* folding the same snapshot twice changes nothing.

Attributes outside the key come from the key's earliest rows; among those,
the smallest values in column order win, NULL smallest, which makes the
result independent of row order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.layouts import (
    ADDRESS_KEY,
    DISTRICT_ATTRS,
    DISTRICT_KEY,
    PERSON_ATTRS,
    PERSON_COLUMNS,
    PERSON_KEY,
)
from rollbook.operators.snapshots import with_snapshot_date
from rollbook.operators.sql_common import FILE_DATE_SQL

SPAN_BOUNDS = ["first_instance", "last_instance"]
PERSON_SPAN_COLUMNS = PERSON_COLUMNS + SPAN_BOUNDS
ADDRESS_SPAN_COLUMNS = ["voter_id", "address_type", "address1", "address2", "city", "state", "zipcode"] + SPAN_BOUNDS
DISTRICT_SPAN_COLUMNS = DISTRICT_KEY + DISTRICT_ATTRS + SPAN_BOUNDS

# Address types in tie-break order: a residential observation wins a tie.
ADDRESS_TYPE_RANK = {"RES": 0, "MAIL": 1}


def _observed(roll: DataFrame, catalog=None) -> DataFrame:
    dated = with_snapshot_date(roll, "_obs_date", catalog)
    return dated.withColumn("first_instance", F.col("_obs_date")).withColumn("last_instance", F.col("_obs_date"))


def span_aggregate(observations: DataFrame, key, attrs) -> DataFrame:
    """Fold observations (or stored spans) into one span per key.

    Inputs carry ``first_instance``/``last_instance`` (equal for a raw
    observation) and the attribute columns of that first date.
    """
    earliest = F.min(F.struct(F.col("first_instance").alias("_d"), *[F.col(a) for a in attrs]))
    return observations.groupBy(*key).agg(
        F.min("first_instance").alias("first_instance"),
        F.max("last_instance").alias("last_instance"),
        earliest.alias("_earliest"),
    ).select(*key, *[F.col(f"_earliest.{a}").alias(a) for a in attrs], *SPAN_BOUNDS)


def person_observations(roll: DataFrame, catalog=None) -> DataFrame:
    return _observed(roll, catalog).select(*PERSON_COLUMNS, *SPAN_BOUNDS)


def address_observations(roll: DataFrame, catalog=None) -> DataFrame:
    """Both addresses of each row, skipping those whose two street lines are empty."""

    def one(kind: str, prefix: str):
        return F.struct(
            F.lit(ADDRESS_TYPE_RANK[kind]).alias("type_rank"),
            F.col(f"{prefix}_address1").alias("address1"),
            F.col(f"{prefix}_address2").alias("address2"),
            F.col(f"{prefix}_city").alias("city"),
            F.col(f"{prefix}_state").alias("state"),
            F.col(f"{prefix}_zipcode").alias("zipcode"),
        )

    def blank(c):
        return F.col(c).isNull() | (F.col(c) == "")

    return (
        _observed(roll, catalog)
        .select("voter_id", *SPAN_BOUNDS, F.inline(F.array(one("RES", "res"), one("MAIL", "mail"))))
        .filter(~(blank("address1") & blank("address2")))
        .select(*ADDRESS_KEY, "type_rank", *SPAN_BOUNDS)
    )


def district_observations(roll: DataFrame, catalog=None) -> DataFrame:
    return _observed(roll, catalog).select(*DISTRICT_KEY, *DISTRICT_ATTRS, *SPAN_BOUNDS)


def person_spans(observations: DataFrame) -> DataFrame:
    """One row per ``(voter_id, name_first, name_last, birth_date)``."""
    return span_aggregate(observations, PERSON_KEY, PERSON_ATTRS).select(*PERSON_SPAN_COLUMNS)


def address_spans(observations: DataFrame) -> DataFrame:
    """One row per ``(voter_id, address1, address2, city, state, zipcode)`` with its earliest type."""
    spans = span_aggregate(observations, ADDRESS_KEY, ["type_rank"])
    kind = F.when(F.col("type_rank") == 0, F.lit("RES")).otherwise(F.lit("MAIL"))
    return spans.withColumn("address_type", kind).select(*ADDRESS_SPAN_COLUMNS)


def district_spans(observations: DataFrame) -> DataFrame:
    """One row per ``(voter_id, precinct, precinct_group, precinct_split)``."""
    return span_aggregate(observations, DISTRICT_KEY, DISTRICT_ATTRS).select(*DISTRICT_SPAN_COLUMNS)


def stored_address_observations(spans: DataFrame) -> DataFrame:
    """Stored address spans in observation shape, ready to fold again."""
    rank = F.when(F.col("address_type") == "RES", F.lit(0)).otherwise(F.lit(1))
    return spans.select(*ADDRESS_KEY, rank.alias("type_rank"), *SPAN_BOUNDS)


# Span kinds: observation builder, aggregate, stored-span-to-observation shape.
SPAN_KINDS = {
    "person_spans": (person_observations, person_spans, lambda s: s.select(*PERSON_COLUMNS, *SPAN_BOUNDS)),
    "address_spans": (address_observations, address_spans, stored_address_observations),
    "district_spans": (
        district_observations,
        district_spans,
        lambda s: s.select(*DISTRICT_KEY, *DISTRICT_ATTRS, *SPAN_BOUNDS),
    ),
}


def fold_spans(kind: str, roll: DataFrame, stored: DataFrame | None, catalog=None) -> DataFrame:
    """Stored spans of ``kind`` with the rows of ``roll`` folded in."""
    observe, aggregate, as_observations = SPAN_KINDS[kind]
    obs = observe(roll, catalog)
    if stored is not None:
        obs = obs.unionByName(as_observations(stored))
    return aggregate(obs)


def key_observations(roll: DataFrame, catalog=None) -> DataFrame:
    """Distinct ``(person key, obs_date)`` observations of some roll rows."""
    return with_snapshot_date(roll, "obs_date", catalog).select(*PERSON_KEY, "obs_date").distinct()


def _key_match(obs: DataFrame, spans: DataFrame):
    return reduce(lambda a, b: a & b, [obs[k] == spans[f"_s_{k}"] for k in PERSON_KEY])


def _span_bounds(spans: DataFrame) -> DataFrame:
    return spans.select(*[F.col(k).alias(f"_s_{k}") for k in PERSON_KEY], *SPAN_BOUNDS)


def span_extensions(observations: DataFrame, spans: DataFrame) -> DataFrame:
    """Observations matching a span's key (NULL never matches) but dated outside it."""
    s = _span_bounds(spans)
    outside = (observations["obs_date"] < s["first_instance"]) | (observations["obs_date"] > s["last_instance"])
    return observations.join(s, _key_match(observations, s) & outside, "inner").select(
        *PERSON_KEY, "obs_date", *SPAN_BOUNDS
    )


def uncovered_observations(observations: DataFrame, spans: DataFrame) -> DataFrame:
    """Observations that no same-key span covers (bounds inclusive); new keys included."""
    s = _span_bounds(spans)
    inside = observations["obs_date"].between(s["first_instance"], s["last_instance"])
    return observations.join(s, _key_match(observations, s) & inside, "left_anti").select(*PERSON_KEY, "obs_date")


# --- Expected results as SQL (DuckDB) -------------------------------------

_DATED = f"d AS (SELECT *, strptime({FILE_DATE_SQL}, '%Y%m%d')::DATE AS obs FROM roll_snapshots)"

PERSON_SPANS_SQL = f"""WITH {_DATED},
first_rows AS (
  SELECT *, row_number() OVER (PARTITION BY voter_id, name_first, name_last, birth_date
    ORDER BY obs, name_suffix NULLS FIRST, name_middle NULLS FIRST, gender NULLS FIRST, race NULLS FIRST,
      registration_date NULLS FIRST, party_affiliation NULLS FIRST, day_phone_area_code NULLS FIRST,
      day_phone_number NULLS FIRST, day_phone_ext NULLS FIRST, voter_status NULLS FIRST) AS rn,
    min(obs) OVER (PARTITION BY voter_id, name_first, name_last, birth_date) AS fi,
    max(obs) OVER (PARTITION BY voter_id, name_first, name_last, birth_date) AS li
  FROM d)
SELECT voter_id, name_last, name_suffix, name_first, name_middle, gender, race, birth_date,
  registration_date, party_affiliation, day_phone_area_code, day_phone_number, day_phone_ext,
  voter_status, fi AS first_instance, li AS last_instance
FROM first_rows WHERE rn = 1"""

ADDRESS_SPANS_SQL = f"""WITH {_DATED},
o AS (
  SELECT voter_id, 0 AS r, res_address1 AS a1, res_address2 AS a2, res_city AS city, res_state AS state,
    res_zipcode AS zipcode, obs FROM d
  WHERE NOT (coalesce(res_address1, '') = '' AND coalesce(res_address2, '') = '')
  UNION ALL
  SELECT voter_id, 1, mail_address1, mail_address2, mail_city, mail_state, mail_zipcode, obs FROM d
  WHERE NOT (coalesce(mail_address1, '') = '' AND coalesce(mail_address2, '') = ''))
SELECT voter_id,
  CASE WHEN min(CASE WHEN r = 0 THEN obs END) = min(obs) THEN 'RES' ELSE 'MAIL' END AS address_type,
  a1 AS address1, a2 AS address2, city, state, zipcode, min(obs) AS first_instance, max(obs) AS last_instance
FROM o GROUP BY voter_id, a1, a2, city, state, zipcode"""

DISTRICT_SPANS_SQL = f"""WITH {_DATED},
first_rows AS (
  SELECT *, row_number() OVER (PARTITION BY voter_id, precinct, precinct_group, precinct_split
    ORDER BY obs, precinct_suffix NULLS FIRST, cong_dist NULLS FIRST, house_dist NULLS FIRST,
      senate_dist NULLS FIRST, county_comm_dist NULLS FIRST, school_brd_dist NULLS FIRST) AS rn,
    min(obs) OVER (PARTITION BY voter_id, precinct, precinct_group, precinct_split) AS fi,
    max(obs) OVER (PARTITION BY voter_id, precinct, precinct_group, precinct_split) AS li
  FROM d)
SELECT voter_id, precinct, precinct_group, precinct_split, precinct_suffix, cong_dist, house_dist,
  senate_dist, county_comm_dist, school_brd_dist, fi AS first_instance, li AS last_instance
FROM first_rows WHERE rn = 1"""

_LATE = f"""{_DATED},
late AS (SELECT snapshot_file FROM d GROUP BY snapshot_file
  ORDER BY max(loaded_at) DESC NULLS LAST, snapshot_file DESC LIMIT 1),
spans AS (SELECT voter_id, name_first, name_last, birth_date, min(obs) AS first_instance, max(obs) AS last_instance
  FROM d WHERE snapshot_file <> (SELECT snapshot_file FROM late) GROUP BY ALL),
lo AS (SELECT DISTINCT voter_id, name_first, name_last, birth_date, obs AS obs_date FROM d
  WHERE snapshot_file = (SELECT snapshot_file FROM late))"""

SPAN_EXTENSIONS_SQL = f"""WITH {_LATE}
SELECT lo.voter_id, lo.name_first, lo.name_last, lo.birth_date, lo.obs_date, s.first_instance, s.last_instance
FROM lo JOIN spans s ON lo.voter_id = s.voter_id AND lo.name_first = s.name_first
  AND lo.name_last = s.name_last AND lo.birth_date = s.birth_date
WHERE lo.obs_date < s.first_instance OR lo.obs_date > s.last_instance"""

UNCOVERED_OBSERVATIONS_SQL = f"""WITH {_LATE}
SELECT * FROM lo WHERE NOT EXISTS (SELECT 1 FROM spans s WHERE lo.voter_id = s.voter_id
  AND lo.name_first = s.name_first AND lo.name_last = s.name_last AND lo.birth_date = s.birth_date
  AND lo.obs_date BETWEEN s.first_instance AND s.last_instance)"""

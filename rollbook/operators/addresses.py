"""Address occupancy: counts per address, ZIP roll-ups, pages and mailing lists.

Residential and mailing addresses of a snapshot are put in one shape by a
single generator over each row (one scan, no self-union), grouped with
partial aggregation, and combined. Hot addresses (a campus holding many
voters) are harmless here: every aggregate is pre-combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import (
    default_state,
    full_address,
    squeeze_spaces,
    strip_zero_number,
    total_length,
    zip5,
)
from rollbook.layouts import ADDRESS_COUNT_COLUMNS, ADDRESS_LIST_COLUMNS, ZIP_ROLLUP_COLUMNS
from rollbook.operators.sql_common import DEFAULT_COUNTY_CTE, NEWEST_ROLL_CTE

ADDRESS_FIELDS = ["address1", "address2", "address3", "city", "state", "zipcode", "country"]
TIDY_FIELDS = ["address1", "address2", "address3", "city"]


def _residential(tidy: bool = False):
    lines = [F.col("res_address1"), F.col("res_address2"), F.lit(""), F.col("res_city")]
    if tidy:
        lines = [squeeze_spaces(c) for c in lines]
    return F.struct(
        F.lit("RES").alias("address_type"),
        lines[0].alias("address1"),
        lines[1].alias("address2"),
        lines[2].alias("address3"),
        lines[3].alias("city"),
        F.col("res_state").alias("state"),
        F.col("res_zipcode").alias("zipcode"),
        F.lit("USA").alias("country"),
        (total_length("res_address1", "res_address2") > 0).alias("keep"),
    )


def _mailing(tidy: bool = False):
    lines = [F.col("mail_address1"), F.col("mail_address2"), F.col("mail_address3"), F.col("mail_city")]
    if tidy:
        lines = [squeeze_spaces(c) for c in lines]
    return F.struct(
        F.lit("MAIL").alias("address_type"),
        lines[0].alias("address1"),
        lines[1].alias("address2"),
        lines[2].alias("address3"),
        lines[3].alias("city"),
        F.col("mail_state").alias("state"),
        F.col("mail_zipcode").alias("zipcode"),
        F.col("mail_country").alias("country"),
        (total_length("mail_address1", "mail_address2", "mail_address3") > 0).alias("keep"),
    )


def address_rows(roll: DataFrame, tidy: bool = False) -> DataFrame:
    """One row per non-empty residential or mailing address of each roll row.

    Residential addresses get ``address3 = ''`` and ``country = 'USA'``. An
    address is kept when its street lines have total length above 0 (a
    single space passes; a NULL line drops it). With ``tidy`` the lines and
    city are space-squeezed, while the keep test uses the raw lengths.
    """
    return (
        roll.select("voter_id", F.inline(F.array(_residential(tidy), _mailing(tidy))))
        .filter(F.col("keep"))
        .select("voter_id", "address_type", *ADDRESS_FIELDS)
    )


def _count_addresses(rows: DataFrame, by) -> DataFrame:
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("instances"),
        F.min("voter_id").alias("minvoterid"),
        F.max("voter_id").alias("maxvoterid"),
    )


def _one_kind(roll: DataFrame, address) -> DataFrame:
    return roll.select("voter_id", address.alias("_a")).filter(F.col("_a.keep")).select(
        "voter_id", *[F.col(f"_a.{c}").alias(c) for c in ADDRESS_FIELDS]
    )


def residential_counts(roll: DataFrame) -> DataFrame:
    """Registrations per residential address with the least and greatest voter id."""
    return _count_addresses(_one_kind(roll, _residential()), ADDRESS_FIELDS).select(*ADDRESS_COUNT_COLUMNS)


def mailing_counts(roll: DataFrame) -> DataFrame:
    """Registrations per mailing address with the least and greatest voter id."""
    return _count_addresses(_one_kind(roll, _mailing()), ADDRESS_FIELDS).select(*ADDRESS_COUNT_COLUMNS)


def address_counts(roll: DataFrame, normalize_first: bool = False) -> DataFrame:
    """Residential and mailing counts combined into one occupancy table.

    Both kinds are counted in one aggregation keyed by address type, their
    union merges rows equal in all ten columns, and the address lines and
    city are then space-squeezed without regrouping, so one address may show
    twice. With ``normalize_first`` the squeeze happens before grouping, so
    spelling variants count together.
    """
    rows = address_rows(roll, tidy=normalize_first)
    counts = _count_addresses(rows, ["address_type", *ADDRESS_FIELDS])
    merged = counts.select(*ADDRESS_COUNT_COLUMNS).distinct()
    if normalize_first:
        return merged
    return merged.select(
        *[squeeze_spaces(c).alias(c) if c in TIDY_FIELDS else F.col(c) for c in ADDRESS_COUNT_COLUMNS]
    )


def zip_rollup(counts: DataFrame) -> DataFrame:
    """Occupancy counts rolled up to city, state, five-digit ZIP and country.

    A voter counts once per address use, so one voter may count twice.
    ``USA`` and ``UNITED STATES`` stay separate groups.
    """
    return (
        counts.groupBy("city", "state", zip5("zipcode", "country").alias("zipcode"), "country")
        .agg(
            F.sum("instances").alias("instances"),
            F.min("minvoterid").alias("minvoterid"),
            F.max("maxvoterid").alias("maxvoterid"),
        )
        .select(*ZIP_ROLLUP_COLUMNS)
    )


def zip_page(rollup: DataFrame, above: int = 4, limit: int = 50, offset: int = 200) -> DataFrame:
    """One page of non-empty ZIPs used more than ``above`` times, in ZIP order.

    The remaining columns break ties, so a page's content is well defined.
    """
    order = ["zipcode", "city", "state", "country", "instances", "minvoterid", "maxvoterid"]
    return (
        rollup.filter((F.col("zipcode") > F.lit("")) & (F.col("instances") > above))
        .orderBy(*[F.col(c).asc_nulls_first() for c in order])
        .offset(offset)
        .limit(limit)
    )


def shared_address_page(counts: DataFrame, above: int = 2, limit: int = 50, offset: int = 5000) -> DataFrame:
    """One page of addresses used by more than ``above`` registrations.

    Ordered by city, ZIP and first street line, then the other columns as
    tie-breakers; the voter id columns are dropped.
    """
    order = ["city", "zipcode", "address1", "address2", "address3", "state", "country", "instances"]
    return (
        counts.filter(F.col("instances") > above)
        .orderBy(*[F.col(c).asc_nulls_first() for c in order])
        .offset(offset)
        .limit(limit)
        .select("instances", *ADDRESS_FIELDS)
    )


def address_list(county_rows: DataFrame, strip_zero: bool = False) -> DataFrame:
    """Distinct residential mailing-list lines of the given roll rows.

    ``res_address`` joins the street lines when the second is above ``' '``;
    a blank or NULL state becomes ``FL``. With ``strip_zero`` a leading
    ``'0 '`` house number is removed first, so more rows collapse.
    """
    a1 = strip_zero_number("res_address1") if strip_zero else F.col("res_address1")
    return (
        county_rows.select(
            full_address(a1, F.col("res_address2")).alias("res_address"),
            a1.alias("res_address1"),
            F.col("res_city"),
            default_state("res_state").alias("res_state"),
            F.col("res_zipcode"),
        )
        .distinct()
        .select(*ADDRESS_LIST_COLUMNS)
    )


def sorted_address_list(addresses: DataFrame) -> DataFrame:
    """The whole list in print order: ZIP, city, full address, then the rest."""
    order = ["res_zipcode", "res_city", "res_address", "res_address1", "res_state"]
    return addresses.orderBy(*[F.col(c).asc_nulls_first() for c in order])


# --- Expected results as SQL (DuckDB) -------------------------------------

_RES_COUNTS = """SELECT count(*) AS instances, res_address1 AS address1, res_address2 AS address2,
    '' AS address3, res_city AS city, res_state AS state, res_zipcode AS zipcode,
    'USA' AS country, min(voter_id) AS minvoterid, max(voter_id) AS maxvoterid
  FROM newest WHERE length(res_address1) + length(res_address2) > 0
  GROUP BY ALL"""

_MAIL_COUNTS = """SELECT count(*) AS instances, mail_address1 AS address1, mail_address2 AS address2,
    mail_address3 AS address3, mail_city AS city, mail_state AS state, mail_zipcode AS zipcode,
    mail_country AS country, min(voter_id) AS minvoterid, max(voter_id) AS maxvoterid
  FROM newest WHERE length(mail_address1) + length(mail_address2) + length(mail_address3) > 0
  GROUP BY ALL"""

RESIDENTIAL_COUNTS_SQL = f"WITH {NEWEST_ROLL_CTE}\n{_RES_COUNTS}"

MAILING_COUNTS_SQL = f"WITH {NEWEST_ROLL_CTE}\n{_MAIL_COUNTS}"

ADDRESS_ROWS_SQL = f"""WITH {NEWEST_ROLL_CTE}
SELECT voter_id, 'RES' AS address_type, res_address1 AS address1, res_address2 AS address2,
  '' AS address3, res_city AS city, res_state AS state, res_zipcode AS zipcode, 'USA' AS country
FROM newest WHERE length(res_address1) + length(res_address2) > 0
UNION ALL
SELECT voter_id, 'MAIL', mail_address1, mail_address2, mail_address3, mail_city, mail_state,
  mail_zipcode, mail_country
FROM newest WHERE length(mail_address1) + length(mail_address2) + length(mail_address3) > 0"""

_SQUEEZE = "regexp_replace(trim({c}, ' '), ' {{2,}}', ' ', 'g')"

ADDRESS_COUNTS_SQL = f"""WITH {NEWEST_ROLL_CTE},
u AS ({_RES_COUNTS}
  UNION
  {_MAIL_COUNTS})
SELECT instances, {_SQUEEZE.format(c='address1')} AS address1, {_SQUEEZE.format(c='address2')} AS address2,
  {_SQUEEZE.format(c='address3')} AS address3, {_SQUEEZE.format(c='city')} AS city,
  state, zipcode, country, minvoterid, maxvoterid
FROM u"""

ADDRESS_COUNTS_NORMALIZED_SQL = f"""WITH {NEWEST_ROLL_CTE}
SELECT count(*) AS instances, {_SQUEEZE.format(c='res_address1')} AS address1,
  {_SQUEEZE.format(c='res_address2')} AS address2, '' AS address3,
  {_SQUEEZE.format(c='res_city')} AS city, res_state AS state, res_zipcode AS zipcode,
  'USA' AS country, min(voter_id) AS minvoterid, max(voter_id) AS maxvoterid
FROM newest WHERE length(res_address1) + length(res_address2) > 0
GROUP BY ALL
UNION
SELECT count(*), {_SQUEEZE.format(c='mail_address1')}, {_SQUEEZE.format(c='mail_address2')},
  {_SQUEEZE.format(c='mail_address3')}, {_SQUEEZE.format(c='mail_city')}, mail_state,
  mail_zipcode, mail_country, min(voter_id), max(voter_id)
FROM newest WHERE length(mail_address1) + length(mail_address2) + length(mail_address3) > 0
GROUP BY ALL"""

ZIP_ROLLUP_SQL = f"""WITH counts AS ({ADDRESS_COUNTS_SQL})
SELECT CAST(sum(instances) AS BIGINT) AS instances, city, state,
  CASE WHEN country IN ('USA', 'UNITED STATES') THEN substr(zipcode, 1, 5) ELSE zipcode END AS zipcode,
  country, min(minvoterid) AS minvoterid, max(maxvoterid) AS maxvoterid
FROM counts GROUP BY ALL"""

ZIP_PAGE_SQL = f"""WITH z AS ({ZIP_ROLLUP_SQL})
SELECT * FROM z WHERE zipcode > '' AND instances > 4
ORDER BY zipcode NULLS FIRST, city NULLS FIRST, state NULLS FIRST, country NULLS FIRST,
  instances, minvoterid NULLS FIRST, maxvoterid NULLS FIRST
LIMIT 50 OFFSET 200"""

SHARED_ADDRESS_PAGE_SQL = f"""WITH c AS ({ADDRESS_COUNTS_SQL})
SELECT instances, address1, address2, address3, city, state, zipcode, country FROM c
WHERE instances > 2
ORDER BY city NULLS FIRST, zipcode NULLS FIRST, address1 NULLS FIRST, address2 NULLS FIRST,
  address3 NULLS FIRST, state NULLS FIRST, country NULLS FIRST, instances
LIMIT 50 OFFSET 5000"""

_LIST_SELECT = """SELECT DISTINCT
  CASE WHEN res_address2 > ' ' THEN {a1} || ', ' || res_address2 ELSE {a1} END AS res_address,
  {a1} AS res_address1, res_city,
  CASE WHEN res_state > ' ' THEN res_state ELSE 'FL' END AS res_state, res_zipcode
FROM newest WHERE county_code = (SELECT county_code FROM chosen_county)"""

_STRIPPED = "(CASE WHEN starts_with(res_address1, '0 ') THEN substr(res_address1, 3, 80) ELSE res_address1 END)"

ADDRESS_LIST_SQL = f"WITH {NEWEST_ROLL_CTE}, {DEFAULT_COUNTY_CTE}\n" + _LIST_SELECT.format(a1="res_address1")

ADDRESS_LIST_CLEAN_SQL = f"WITH {NEWEST_ROLL_CTE}, {DEFAULT_COUNTY_CTE}\n" + _LIST_SELECT.format(a1=_STRIPPED)

SORTED_ADDRESS_LIST_SQL = f"""WITH l AS ({ADDRESS_LIST_CLEAN_SQL})
SELECT * FROM l ORDER BY res_zipcode NULLS FIRST, res_city NULLS FIRST, res_address NULLS FIRST,
  res_address1 NULLS FIRST, res_state NULLS FIRST"""

"""Parsers for delivered tab-separated and fixed-width lines.

Lines arrive as raw bytes. Every parser is a projection over built-in
expressions (``split``, ``get``, ``is_valid_utf8``), so parsing runs inside
whole-stage code generation with no Python on the executors. Quotes are
data, never delimiters.

* **strict** - remove every CR, skip lines then empty, accept a line only
  when it is valid UTF-8 and has exactly the layout's field count; every
  other line is a reject with a reason.
* **lenient** - skip invalid UTF-8, trim spaces and CRs at both ends only
  (tabs stay, so an empty first field keeps its place), skip lines then
  empty, refuse over-long lines and pad short ones with ``''``.
* **fixed width** - slice at cumulative offsets of the declared widths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.layouts import HISTORY_LAYOUT, REGISTRATION_LAYOUT

# Member names of per-county registration and history files.
REGISTRATION_MEMBER = r"^[A-Z]{3}_[0-9]{8}\.txt$"
HISTORY_MEMBER = r"^[A-Z]{3}_H_[0-9]{8}\.txt$"

LAYOUTS = {"registration": REGISTRATION_LAYOUT, "history": HISTORY_LAYOUT}

REJECT_INVALID_UTF8 = "invalid_utf8"
REJECT_FIELD_COUNT = "field_count"


def member_kind(member: Column) -> Column:
    """``'registration'`` or ``'history'`` by the member's file name, else NULL."""
    return F.when(member.rlike(REGISTRATION_MEMBER), F.lit("registration")).when(
        member.rlike(HISTORY_MEMBER), F.lit("history")
    )


def _text(line: Column) -> Column:
    return line.cast("string")


def field_count(text: Column) -> Column:
    """Tab-separated field count, counted on bytes so invalid UTF-8 is fine."""
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\t"), F.lit(""))) + 1).cast("int")


def strict_checks(lines: DataFrame, expected: Column | int) -> DataFrame:
    """Add ``_text`` (CRs removed), ``fields``, ``accepted`` and ``reason``; drop empty lines."""
    text = F.replace(_text(F.col("line")), F.lit("\r"), F.lit(""))
    expected = F.lit(expected) if isinstance(expected, int) else expected
    out = lines.withColumn("_text", text).filter(F.col("_text") != "")
    valid = F.is_valid_utf8(F.col("_text"))
    out = out.withColumn("fields", field_count(F.col("_text")))
    reason = F.when(~valid, F.lit(REJECT_INVALID_UTF8)).when(F.col("fields") != expected, F.lit(REJECT_FIELD_COUNT))
    return out.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def _fields(text: Column, layout) -> list[Column]:
    parts = F.split(text, "\t", -1)
    return [F.get(parts, i).alias(name) for i, (name, _, _) in enumerate(layout)]


def _padded_fields(text: Column, layout) -> list[Column]:
    parts = F.split(text, "\t", -1)
    return [F.coalesce(F.get(parts, i), F.lit("")).alias(name) for i, (name, _, _) in enumerate(layout)]


def parse_strict(lines: DataFrame, kind: str, keep=("line_id",)) -> DataFrame:
    """Accepted lines of ``kind`` split into the layout's fields, unchanged."""
    layout = LAYOUTS[kind]
    checked = strict_checks(lines, len(layout)).filter(F.col("accepted"))
    return checked.select(*keep, *_fields(F.col("_text"), layout))


def strict_rejects(lines: DataFrame, kind: str, keep=("line_id", "member")) -> DataFrame:
    """Lines of ``kind`` the strict parser refuses, with reason and field count."""
    layout = LAYOUTS[kind]
    return strict_checks(lines, len(layout)).filter(~F.col("accepted")).select(*keep, "reason", "fields")


def parse_lenient(lines: DataFrame, kind: str, keep=("line_id",)) -> DataFrame:
    """Lenient parse: trim line ends, pad short rows, refuse over-long rows."""
    layout = LAYOUTS[kind]
    text = F.btrim(_text(F.col("line")), F.lit(" \r"))
    parts = F.split(F.col("_text"), "\t", -1)
    return (
        lines.filter(F.is_valid_utf8(_text(F.col("line"))))
        .withColumn("_text", text)
        .filter(F.col("_text") != "")
        .filter(F.size(parts) <= len(layout))
        .select(*keep, *_padded_fields(F.col("_text"), layout))
    )


def render_fixed_width(df: DataFrame, layout=HISTORY_LAYOUT) -> Column:
    """One fixed-width line per row: each field cut to its width and right-padded."""
    return F.concat(*[F.rpad(F.coalesce(F.col(name), F.lit("")), width, " ") for name, width, _ in layout])


def parse_fixed_width(lines: DataFrame, layout=HISTORY_LAYOUT, column: str = "line") -> DataFrame:
    """Slice each line at cumulative offsets of the declared widths; trailing spaces removed."""
    fields, offset = [], 1
    for name, width, _ in layout:
        fields.append(F.rtrim(F.substring(F.col(column), offset, width)).alias(name))
        offset += width
    return lines.select(*fields)


# --- Expected results as SQL (DuckDB) -------------------------------------
# Bytes are inspected through their hex pairs so invalid UTF-8 lines can
# still be counted; TRY(decode(...)) is NULL exactly for invalid UTF-8.


def checked_lines_sql(member_regex: str) -> str:
    return f"""l AS (
  SELECT line_id, file_id, member, regexp_extract_all(hex(line), '..') AS b, TRY(decode(line)) AS t
  FROM delivery_lines WHERE regexp_matches(member, '{member_regex}')),
c AS (
  SELECT *, len(list_filter(b, lambda x: x <> '0D')) AS kept_bytes,
    len(list_filter(b, lambda x: x = '09')) + 1 AS fields,
    replace(t, chr(13), '') AS s
  FROM l)"""


def field_list_sql(layout, parts: str, pad: bool) -> str:
    cols = []
    for i, (name, _, _) in enumerate(layout, start=1):
        v = f"{parts}[{i}]"
        cols.append(f"coalesce({v}, '') AS {name}" if pad else f"{v} AS {name}")
    return ", ".join(cols)


def strict_sql(layout, member_regex: str) -> str:
    return f"""WITH {checked_lines_sql(member_regex)}
SELECT line_id, {field_list_sql(layout, "string_split(s, chr(9))", pad=False)}
FROM c WHERE kept_bytes > 0 AND t IS NOT NULL AND fields = {len(layout)}"""


def lenient_sql(layout, member_regex: str) -> str:
    return f"""WITH v AS (
  SELECT line_id, trim(TRY(decode(line)), ' ' || chr(13)) AS s FROM delivery_lines
  WHERE regexp_matches(member, '{member_regex}') AND TRY(decode(line)) IS NOT NULL),
p AS (SELECT line_id, string_split(s, chr(9)) AS parts FROM v WHERE s <> '')
SELECT line_id, {field_list_sql(layout, "parts", pad=True)}
FROM p WHERE len(parts) <= {len(layout)}"""


PARSE_STRICT_REGISTRATION_SQL = strict_sql(REGISTRATION_LAYOUT, REGISTRATION_MEMBER)
PARSE_STRICT_HISTORY_SQL = strict_sql(HISTORY_LAYOUT, HISTORY_MEMBER)
PARSE_LENIENT_REGISTRATION_SQL = lenient_sql(REGISTRATION_LAYOUT, REGISTRATION_MEMBER)
PARSE_LENIENT_HISTORY_SQL = lenient_sql(HISTORY_LAYOUT, HISTORY_MEMBER)

DELIVERY_REJECTS_SQL = f"""WITH {checked_lines_sql('^[A-Z]{3}_(H_)?[0-9]{8}\\.txt$')}
SELECT line_id, member, CASE WHEN t IS NULL THEN 'invalid_utf8' ELSE 'field_count' END AS reason,
  CAST(fields AS INTEGER) AS fields
FROM c
WHERE kept_bytes > 0 AND (t IS NULL OR fields <> CASE WHEN regexp_matches(member, '{HISTORY_MEMBER}') THEN 5 ELSE 38 END)"""

STAMP_EXTRACT_DATE_SQL = f"""WITH {checked_lines_sql(REGISTRATION_MEMBER)}
SELECT line_id, string_split(s, chr(9))[1] AS county_code, string_split(s, chr(9))[2] AS voter_id,
  CAST(try_strptime(f.delivery, '%b_%d_%Y') AS DATE) AS extract_date
FROM c JOIN delivery_files f USING (file_id)
WHERE kept_bytes > 0 AND t IS NOT NULL AND fields = 38"""

PARSE_FIXED_WIDTH_HISTORY_SQL = """WITH h AS (SELECT * FROM history_snapshots
  WHERE regexp_extract(snapshot_file, '([0-9]{8})', 1) =
    (SELECT max(regexp_extract(snapshot_file, '([0-9]{8})', 1)) FROM history_snapshots))
SELECT rtrim(substr(coalesce(county_code, ''), 1, 3), ' ') AS county_code,
  rtrim(substr(coalesce(voter_id, ''), 1, 10), ' ') AS voter_id,
  rtrim(substr(coalesce(election_date, ''), 1, 10), ' ') AS election_date,
  rtrim(substr(coalesce(election_type, ''), 1, 10), ' ') AS election_type,
  rtrim(substr(coalesce(history_code, ''), 1, 1), ' ') AS history_code
FROM h"""

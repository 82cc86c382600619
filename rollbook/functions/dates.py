"""Date expressions for delivery labels, snapshot file names and spans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delivery folders are labelled like ``Nov_13_2018``: English month
# abbreviation, day and year.
LABEL_PATTERN = "MMM_d_yyyy"
COMPACT_PATTERN = "yyyyMMdd"
ISO_PATTERN = "yyyy-MM-dd"

# A label is Mon_DD_YYYY; the regex keeps the parser from accepting
# other shapes that the datetime parser would tolerate.
LABEL_REGEX = r"^[A-Za-z]{3}_[0-9]{1,2}_[0-9]{4}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_date(c) -> Column:
    """Read a delivery label ``Mon_DD_YYYY`` as a date; NULL when it does not parse."""
    v = _col(c)
    return F.when(v.rlike(LABEL_REGEX), F.try_to_date(v, LABEL_PATTERN))


def date_label(c) -> Column:
    """Inverse of :func:`label_date`: a date as ``Mon_DD_YYYY``."""
    return F.date_format(_col(c), "MMM_dd_yyyy")


def compact_date(c) -> Column:
    """A date as ``YYYYMMDD``."""
    return F.date_format(_col(c), COMPACT_PATTERN)


def iso_date(c) -> Column:
    """A date as ``YYYY-MM-DD``."""
    return F.date_format(_col(c), ISO_PATTERN)


def us_date(c) -> Column:
    """Read ``MM/DD/YYYY`` as a date; NULL for any other text."""
    v = _col(c)
    return F.when(v.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(v, "MM/dd/yyyy"))


def filename_date(c) -> Column:
    """The ``YYYYMMDD`` date in a snapshot or member file name.

    The first run of eight digits is read; a name with none, or an
    impossible date, gives NULL.
    """
    digits = F.regexp_extract(_col(c), r"([0-9]{8})", 1)
    return F.when(digits != "", F.try_to_date(digits, COMPACT_PATTERN))


def completed_years(start, end) -> Column:
    """Full years from one date to another; who was born on 29 February turns a year older on 1 March."""
    first, last = _col(start), _col(end)
    return F.year(last) - F.year(first) - (F.date_format(last, "MMdd") < F.date_format(first, "MMdd")).cast("int")


def elapsed_minutes(start, end) -> Column:
    """Minutes between two timestamps, as a double."""
    return (F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))) / 60.0


def widen_span(first, last, d) -> tuple[Column, Column]:
    """Bounds of a span moved outward so that they include date ``d``."""
    return F.least(_col(first), _col(d)), F.greatest(_col(last), _col(d))

"""Text expressions for addresses.

Every function maps columns to a column with built-in Spark expressions, so
they stay inside whole-stage code generation. Comparisons are bytewise, as in
Spark's default ``UTF8_BINARY`` collation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Countries whose ZIP codes are cut to five digits in the ZIP roll-up.
US_COUNTRIES = ("USA", "UNITED STATES")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squeeze_spaces(c) -> Column:
    """Trim spaces at both ends and collapse each run of spaces to one.

    Only the space character is touched; tabs, digits and every other
    character stay as they are. NULL stays NULL.
    """
    return F.regexp_replace(F.trim(_col(c)), " {2,}", " ")


def zip5(zipcode, country) -> Column:
    """The first five characters of a ZIP for US addresses, else the ZIP whole.

    A country counts as US only when it is exactly ``USA`` or
    ``UNITED STATES``; blank, NULL and other spellings keep the whole value.
    """
    z = _col(zipcode)
    return F.when(_col(country).isin(*US_COUNTRIES), F.substring(z, 1, 5)).otherwise(z)


def strip_zero_number(c, keep: int = 80) -> Column:
    """Drop one leading ``'0 '`` house number, keeping ``keep`` characters after it."""
    v = _col(c)
    return F.when(v.startswith("0 "), F.substring(v, 3, keep)).otherwise(v)


def full_address(line1, line2) -> Column:
    """Join the street lines with ``', '`` when the second line is above ``' '``.

    The test is bytewise: one space fails, two spaces pass, NULL fails.
    """
    a1, a2 = _col(line1), _col(line2)
    return F.when(a2 > F.lit(" "), F.concat(a1, F.lit(", "), a2)).otherwise(a1)


def default_state(c, default: str = "FL") -> Column:
    """Keep a state above ``' '`` bytewise; blank and NULL get ``default``."""
    v = _col(c)
    return F.when(v > F.lit(" "), v).otherwise(F.lit(default))


def total_length(*cols) -> Column:
    """Sum of character lengths; NULL when any input is NULL."""
    expr = None
    for c in cols:
        term = F.length(_col(c))
        expr = term if expr is None else expr + term
    return expr

"""Column expressions used across the package."""

from rollbook.functions.dates import (
    compact_date,
    date_label,
    elapsed_minutes,
    filename_date,
    iso_date,
    label_date,
    widen_span,
)
from rollbook.functions.text import (
    default_state,
    full_address,
    squeeze_spaces,
    strip_zero_number,
    total_length,
    zip5,
)

__all__ = [
    "compact_date",
    "date_label",
    "default_state",
    "elapsed_minutes",
    "filename_date",
    "full_address",
    "iso_date",
    "label_date",
    "squeeze_spaces",
    "strip_zero_number",
    "total_length",
    "widen_span",
    "zip5",
]

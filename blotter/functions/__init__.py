"""Column expressions shared by the operators: text, numbers and calendar."""

from blotter.functions.calendar import iso_week_label, parse_timestamp, week_start
from blotter.functions.numeric import exact_zscore, round_half_even
from blotter.functions.text import (
    normalize_header,
    null_tokens,
    strip_unicode,
    title_word,
    to_number,
)

__all__ = [
    "exact_zscore",
    "iso_week_label",
    "normalize_header",
    "null_tokens",
    "parse_timestamp",
    "round_half_even",
    "strip_unicode",
    "title_word",
    "to_number",
    "week_start",
]

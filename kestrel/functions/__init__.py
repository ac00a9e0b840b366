"""Column functions: strict parsing, rounding and text keys."""

from kestrel.functions.dates import exact_iso_date, exact_iso_timestamp, parse_date
from kestrel.functions.numbers import (
    parse_decimal,
    round_half_up,
    text_difference,
    trim_space,
)
from kestrel.functions.text import normalized_key

__all__ = [
    "exact_iso_date",
    "exact_iso_timestamp",
    "parse_date",
    "parse_decimal",
    "round_half_up",
    "text_difference",
    "trim_space",
    "normalized_key",
]

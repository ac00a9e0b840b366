"""Numeric parsing and rounding on columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction.
# 'NaN', 'Infinity', '12,5', '1.2.3', '-', '' and exponents do not match.
DECIMAL_REGEX = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed around numbers: blank, tab, line feed, carriage return,
# vertical tab and form feed.
WHITE_SPACE = " \t\n\r\x0b\x0c"


def trim_space(c: Column | str) -> Column:
    """Remove surrounding white space of any kind, not only blanks."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def parse_decimal(c: Column | str) -> Column:
    """Text read as a finite decimal number (DOUBLE) after trimming, else NULL, also for numbers too large to hold."""
    t = trim_space(c)
    # A double holds no number of over 309 digits, so only longer texts need a second look.
    finite = (F.length(t) < 309) | (F.abs(t.try_cast("double")) < float("inf"))
    return F.when(t.rlike(DECIMAL_REGEX) & finite, t.try_cast("double"))


def round_half_up(c: Column | str, scale: int = 0) -> Column:
    """Round to ``scale`` decimals, halves away from zero (Spark's ``round``)."""
    return F.round(_col(c), scale)


def text_difference(later: Column | str, earlier: Column | str) -> Column:
    """Difference of two numeric text columns as doubles; NULL if either is not a number."""
    return parse_decimal(later) - parse_decimal(earlier)

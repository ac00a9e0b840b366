"""Date parsing that never throws and accepts one exact layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of a valid sale day: four-digit year, two-digit month and day.
ISO_DAY_PATTERN = "yyyy-MM-dd"
ISO_DAY_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_iso_timestamp(c: Column | str) -> Column:
    """Midnight (session time zone) of a ``yyyy-MM-dd`` day, else NULL.

    Text with other layouts, surrounding spaces, impossible days such as
    2023-02-30, junk, empty text and NULL all give NULL, whatever the ANSI
    setting, because ``try_to_timestamp`` returns NULL instead of failing.
    """
    c = _col(c)
    return F.when(
        c.rlike(ISO_DAY_REGEX), F.try_to_timestamp(c, F.lit(ISO_DAY_PATTERN))
    )


def exact_iso_date(c: Column | str) -> Column:
    """The DATE of a valid ``yyyy-MM-dd`` text, else NULL."""
    return F.to_date(exact_iso_timestamp(c))


def parse_date(c: Column | str, pattern: str = ISO_DAY_PATTERN) -> Column:
    """Text to timestamp with a caller's layout; unparseable text is NULL."""
    return F.try_to_timestamp(_col(c), F.lit(pattern))


def in_calendar(seconds: Column | str, origin: int) -> Column:
    """Whether ``seconds`` after ``origin`` (seconds since 1970, UTC) lie in the years 1 to 9999, which dates can hold."""
    return _col(seconds).between(-62_135_596_800 - origin, 253_402_300_799 - origin)

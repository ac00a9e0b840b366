"""Document fingerprints that keep a fixed share of a text's shingle hashes.

A sketch holds every shingle hash below one threshold, so its size follows the
length of the text. Sketches made at one threshold can be merged, and the share
of the smaller sketch found in the larger estimates how much of the shorter
text is contained in the longer, however unequal they are. Everything here is a
column expression that runs inside Spark's own engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FRACTION = 0.25
SHINGLE_WORDS = 5


def _below(hashes: Column, fraction: float) -> Column:
    """The distinct hashes in the lowest ``fraction`` of all 64-bit values in order, or else the smallest one."""
    kept = F.filter(hashes, lambda h: h <= int(fraction * 2**64) - 2**63 - 1)
    return F.sort_array(F.array_distinct(F.when((F.size(kept) > 0) | (F.size(hashes) == 0), kept).otherwise(F.array(F.array_min(hashes)))))


def sketch(text: Column, fraction: float = FRACTION, width: int = SHINGLE_WORDS) -> Column:
    """The sketch (sorted array of longs) of a text's shingles of ``width`` words in lower case.

    A text of fewer words is one shingle. A text with words always keeps its
    smallest hash, so only texts without words, and null, have an empty sketch.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")

    def shingles(hashed: Column) -> Column:
        each = F.transform(
            F.sequence(F.lit(0), F.size(hashed) - width), lambda i: F.xxhash64(*(F.get(hashed, i + k) for k in range(width)))
        )
        return F.when(F.size(hashed) >= width, each).when(F.size(hashed) > 0, F.array(F.xxhash64(hashed))).otherwise(F.array().cast("array<bigint>"))

    # Each inner array is bound to a variable, so that it is computed once and not once per element.
    hashed = F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), shingles)
    return F.get(F.transform(hashed, lambda h: _below(h, fraction)), F.lit(0))


def merge(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """The sketch of two texts' shingles together, from their sketches."""
    return F.get(F.transform(F.array(F.array_union(a, b)), lambda h: _below(h, fraction)), F.lit(0))


def containment(a: Column, b: Column) -> Column:
    """The estimated share, 0 to 1, of the smaller text's shingles that the other text holds too.

    Two empty sketches are alike (1); an empty and another one are not (0).
    """
    least = F.least(F.size(a), F.size(b))
    return F.when(least > 0, F.size(F.array_intersect(a, b)) / least).otherwise((F.size(a) == F.size(b)).cast("double"))


def as_text(found: Column) -> Column:
    """A sketch as text: 16 hex digits for each hash."""
    return F.array_join(F.transform(found, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")

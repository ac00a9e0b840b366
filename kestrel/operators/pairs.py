"""Pairs of events of one group, joined on an inequality of their times.

The pairs of a group grow with the square of its events, so a large group is cut
into blocks. Each block of earlier events meets each block of later events
in a task group of its own, which bounds what any task holds. Equal rows are joined
once and counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Different events of one group that one task holds on either side of the join.
BLOCK_ROWS = 5000


def ordered_pairs(
    events: DataFrame, keys: Sequence[str], time: str, columns: Sequence[str], within: float | None = None, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Every pair of ``events`` with equal ``keys`` in which one ``time`` is later than the other.

    With ``within``, which is above 0, only pairs at most that far apart are returned, and others are never
    formed: a group is cut into slices of that length, and the earlier event looks for later
    ones in its own slice and the next. Returns the keys, the times and ``columns`` of both events with the
    prefixes ``earlier_`` and ``later_``. Repeated rows are events of their own.
    Rows with a NULL key or time form no pair; NULL in other columns stays.
    """
    rows = events.select(*keys, time, *columns).dropna(subset=[*keys, time]).groupBy(*keys, time, *columns).agg(F.count("*").alias("__copies"))
    # Slices are a little longer than ``within``, so that rounding puts no pair two slices apart.
    slot = F.lit(0).cast("double") if within is None else F.floor(F.col(time) / (within * (1 + 1e-6))).cast("double")
    later = rows.withColumn("__slot", slot)
    earlier = later if within is None else later.withColumn("__slot", F.explode(F.array(F.col("__slot"), F.col("__slot") + 1)))
    cells = [*keys, "__slot"]
    # Slices with more events than a block are few, at most one for each block of rows.
    large = earlier.groupBy(*cells).count().where(F.col("count") > block_rows)
    blocks = F.coalesce(F.ceil(F.col("count") / block_rows), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64(time, *columns), F.col("__blocks")).cast("int")

    def dealt(side: DataFrame, name: str, mine: str, others: str) -> DataFrame:
        """Put each row into its block, once for every block of the other side."""
        cut = side.join(large, cells, "left").withColumn("__blocks", blocks)
        placed = cut.withColumn(mine, own).withColumn(others, F.explode(F.sequence(F.lit(0), F.col("__blocks") - 1)))
        renamed = {c: f"{name}_{c}" for c in [time, *columns, "__copies"]}
        return placed.drop("count", "__blocks").withColumnsRenamed(renamed)

    pairs = dealt(earlier, "earlier", "__row", "__column").join(dealt(later, "later", "__column", "__row"), [*cells, "__row", "__column"])
    apart = F.col(f"later_{time}") - F.col(f"earlier_{time}")
    pairs = pairs.where(F.col(f"later_{time}") > F.col(f"earlier_{time}"))
    if within is not None:
        pairs = pairs.where(apart <= within)
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("earlier___copies") * F.col("later___copies")))
    sides = [f"{side}_{c}" for side in ("earlier", "later") for c in [time, *columns]]
    return pairs.withColumn("__copy", copies).select(*keys, *sides)

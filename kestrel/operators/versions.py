"""Latest version per key, for tables that receive corrections and repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns that decide which version of a sale line wins: the latest load,
# then the greatest quantity, price, sales_date text and product_id.
SALES_VERSION_ORDER = ("loaded_at", "quantity", "price", "sales_date", "product_id")


def latest_by_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row whose ``order`` columns are greatest.

    Compared field by field with NULL lowest (Spark's struct ordering).
    Identical repeats collapse. This is one aggregation with a map-side
    partial step, so a key with many copies is reduced before the shuffle.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    fields = [*order, *rest]
    best = df.groupBy(key).agg(F.max(F.struct(*fields)).alias("__best"))
    return best.select(key, *[F.col(f"__best.{c}").alias(c) for c in fields]).select(*df.columns)


def latest_sales(df: DataFrame) -> DataFrame:
    """Current state of each sale line."""
    return latest_by_key(df, "id", SALES_VERSION_ORDER)

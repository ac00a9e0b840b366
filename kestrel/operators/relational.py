"""Relational building blocks beyond a single DataFrame call."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.windows import null_safe_join


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it has at most ``max_rows`` rows.

    Above the bound the frame is returned as it is, and Spark plans a
    shuffle join instead, so what gets copied to every executor has a
    checked size.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def cogroup(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_values: Column,
    right_values: Column,
    left_name: str,
    right_name: str,
) -> DataFrame:
    """Per key on either side, each side's sorted values; an empty list where a side has none.

    ``left_values`` and ``right_values`` are aggregate expressions (for
    instance ``array_sort(collect_list(c))``), so both sides are reduced per
    key before the null-safe full outer join, where NULL is one key.
    """
    lg = left.groupBy(key).agg(left_values.alias(left_name))
    rg = right.groupBy(key).agg(right_values.alias(right_name)).withColumnRenamed(key, "__rk")
    joined = lg.join(rg, lg[key].eqNullSafe(rg["__rk"]), "full")
    empty = F.array().cast("array<string>")
    return joined.select(
        F.coalesce(lg[key], rg["__rk"]).alias(key),
        F.coalesce(F.col(left_name), empty).alias(left_name),
        F.coalesce(F.col(right_name), empty).alias(right_name),
    )


def subtract_keeping_duplicates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left rows with no equal row on the right, left duplicates kept (NULL equals NULL)."""
    return null_safe_join(left, right.distinct(), left.columns, "left_anti")


def anti_join_by_key(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left rows whose key occurs nowhere on the right, NULL matching NULL.

    Keys are reduced before the shuffle, so a key with a large share of the rows arrives once per task.
    """
    return null_safe_join(left, right.select(*keys).distinct(), list(keys), "left_anti")


def reduced_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], right_filter: Column
) -> DataFrame:
    """Left rows whose key has a right row passing ``right_filter``, each left row once.

    The right side is filtered and cut to distinct keys before the join, so
    only the keys cross the shuffle; this changes multiplicity, which is the
    point: a left row appears once however many right rows match.
    """
    reduced = right.filter(right_filter).select(*keys).distinct()
    return left.join(reduced, list(keys), "inner")


def distinct_pairs(df: DataFrame, a: str, b: str) -> DataFrame:
    """Every combination of a distinct value of ``a`` with a distinct value of ``b``."""
    return df.select(a).distinct().crossJoin(df.select(b).distinct())

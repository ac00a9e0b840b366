"""Pairs of events against nested loops, on events made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kestrel.operators.pairs import ordered_pairs


@pytest.mark.parametrize("within", [None, 3.0, 0.5])
@pytest.mark.parametrize("block_rows", [7, 5000])
def test_equals_nested_loops(spark, within, block_rows):
    rng = random.Random(2)
    rows = [(1, rng.randrange(-40, 400) / 10, rng.choice(["a", "b", None])) for _ in range(120)]  # one run holds most events
    rows += [(rng.choice([2, 3, None]), rng.choice([0.0, 1.5, 2.0, None]), "c") for _ in range(60)] + rows[:15]
    events = spark.createDataFrame(rows, "run int, t double, kind string")
    got = ordered_pairs(events, ["run"], "t", ["kind"], within=within, block_rows=block_rows)
    want = Counter(
        (a[0], a[1], a[2], b[1], b[2])
        for a in rows for b in rows
        if None not in (a[0], b[0], a[1], b[1]) and a[0] == b[0] and a[1] < b[1] and (within is None or b[1] - a[1] <= within)
    )
    assert Counter(map(tuple, got.collect())) == want


def test_a_hot_run_is_spread_over_tasks(spark):
    events = spark.range(3000).select(F.when(F.col("id") < 1500, 1).otherwise(F.col("id")).alias("run"), F.col("id").cast("double").alias("t"))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        sizes = [r["count"] for r in ordered_pairs(events, ["run"], "t", [], block_rows=200).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(sizes) == 1500 * 1499 // 2 and len(sizes) == 8 and max(sizes) < 0.4 * sum(sizes)

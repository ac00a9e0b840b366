"""Operators on small inputs built here, including odd rows, against plain Spark or hand results."""

from __future__ import annotations

import os
import tempfile

import pytest
from compare import assert_rows_match, rows_of
from pyspark.sql import Window
from pyspark.sql import functions as F

from kestrel.functions import exact_iso_date, normalized_key, parse_decimal
from kestrel.operators.relational import cogroup, subtract_keeping_duplicates
from kestrel.operators.versions import latest_sales
from kestrel.operators.windows import (
    global_row_index,
    group_row_number,
    rolling_mean,
    running_count_before,
    top_n_per_group,
    weighted_count_below,
)
from kestrel.plans.ingest import CITY_SCHEMA

# Sample cities of the original ranking job and its stated result.
CITIES = [("Москва", "Россия", 10), ("Питер", "Россия", 7), ("Воронеж", "Россия", 1), ("Минск", "Беларусь", 5)]

# Sample machine log of the original duration job: (machine, process, start, end).
RUNS = [(0, 0, "0.712", "1.520"), (0, 1, "3.140", "4.120"), (1, 0, "0.550", "1.550"),
        (1, 1, "0.430", "1.420"), (2, 0, "4.100", "4.512"), (2, 1, "2.500", "5.000")]


def city_order():
    return [F.col("population").desc_nulls_last(), F.col("city").asc_nulls_last()]


def test_top_two_cities_sample(spark):
    df = spark.createDataFrame(CITIES, CITY_SCHEMA)
    got = top_n_per_group(df, ["country"], city_order(), n=2)
    assert_rows_match(rows_of(got), [CITIES[0], CITIES[1], CITIES[3]])


def test_top_two_cities_odd_groups(spark):
    rows = [("a", "X", 5), ("b", "X", 5), ("c", "X", 5), ("d", "X", None), ("e", None, 1), ("f", None, None),
            (None, "Y", None), ("g", "Y", None)]
    df = spark.createDataFrame(rows, CITY_SCHEMA)
    got = top_n_per_group(df, ["country"], city_order(), n=2)
    assert_rows_match(rows_of(got), [("a", "X", 5), ("b", "X", 5), ("e", None, 1), ("f", None, None),
                                      ("g", "Y", None), (None, "Y", None)])
    empty = spark.createDataFrame([], CITY_SCHEMA)
    assert top_n_per_group(empty, ["country"], city_order(), n=2).count() == 0


def events_frame(spark, rows):
    return spark.createDataFrame(rows, "machine_id bigint, process_id bigint, event_time string")


def skewed(spark):
    """Made-up table where group 1 holds most rows, with ties, NULL values and a NULL key."""
    rows = []
    for i in range(400):
        rows.append((1, i // 3, float(i % 7) if i % 11 else None))
    for g in range(2, 30):
        for i in range(g % 5 + 1):
            rows.append((g, i, float(g + i)))
    rows += [(None, 1, 2.0), (None, 2, None), (None, 3, 5.0)]
    rows += rows[:20]
    return spark.createDataFrame(rows, "g bigint, o bigint, v double")


@pytest.mark.parametrize("hot_rows", [0, 50, None])
@pytest.mark.parametrize("parts", [1, 3, 16])
def test_group_row_number_matches_window(spark, parts, hot_rows):
    df = skewed(spark)
    order = [F.col("o").asc(), F.col("v").asc_nulls_first()]
    got = group_row_number(df, ["g"], order, "rn", parts=parts, hot_rows=hot_rows)
    w = Window.partitionBy("g").orderBy(F.col("o").asc(), F.col("v").asc_nulls_first())
    want = df.withColumn("rn", F.row_number().over(w))
    assert_rows_match(rows_of(got.select("g", "o", "v", "rn")), rows_of(want.select("g", "o", "v", "rn")))


@pytest.mark.parametrize("hot_rows", [0, 50])
@pytest.mark.parametrize("parts", [1, 4, 16])
@pytest.mark.parametrize("frame", [(-2, 0), (-1, 0), (-5, -1), (0, 0), (-1, 2), (1, 3), (0, 40)])
def test_rolling_mean_matches_window(spark, parts, frame, hot_rows):
    df = skewed(spark)
    order = [F.col("o").asc(), F.col("v").asc_nulls_first()]
    got = rolling_mean(df, ["g"], order, "v", "m", frame=frame, parts=parts, hot_rows=hot_rows)
    w = Window.partitionBy("g").orderBy(*order).rowsBetween(*frame)
    want = df.withColumn("m", F.avg("v").over(w))
    assert_rows_match(rows_of(got.select("g", "o", "v", "m")), rows_of(want.select("g", "o", "v", "m")))


def test_rolling_mean_empty_frame_is_null(spark):
    got = rolling_mean(skewed(spark), ["g"], ["o"], "v", "m", frame=(2, 0))
    assert got.filter(F.col("m").isNotNull()).count() == 0


@pytest.mark.parametrize("parts", [1, 5])
def test_global_row_index_is_dense(spark, parts):
    df = skewed(spark)
    got = global_row_index(df, [F.col("o").asc(), F.col("g").asc_nulls_first()], "ix", parts=parts)
    ix = sorted(r["ix"] for r in got.collect())
    assert ix == list(range(1, df.count() + 1))
    ordered = [(r["o"], r["g"]) for r in got.orderBy("ix").collect()]
    assert ordered == sorted(ordered, key=lambda t: (t[0], -1 if t[1] is None else t[1]))


def test_moving_average_sample(spark):
    # Sample sales of the original moving-average job, with the expected rounded means.
    rows = [(1, 1, "2022-12-31", 10, 10.0), (2, 1, "2023-01-01", 10, 10.0), (3, 1, "2023-01-02", 12, 12.0),
            (4, 1, "2023-01-03", 15, 15.0), (5, 2, "2023-01-01", 8, 8.0), (6, 2, "2023-01-02", 10, 10.0),
            (7, 2, "2023-01-03", 12, 12.0)]
    df = spark.createDataFrame(rows, "id int, product_id int, sales_date string, quantity int, price float")
    df = df.withColumn("ts", F.try_to_timestamp("sales_date", F.lit("yyyy-MM-dd")))
    got = rolling_mean(df, ["product_id"], ["ts", "id"], "price", "m").select("id", F.round("m", 2))
    assert_rows_match(rows_of(got), [(1, 10.0), (2, 10.0), (3, 10.67), (4, 12.33), (5, 8.0), (6, 9.0), (7, 10.0)])


def test_strict_day_parse(spark):
    vals = ["2023-01-05", "2023-02-30", "2022-13-01", " 2023-01-05", "05.06.2023", "2024/06/06", "", None, "unknown"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(exact_iso_date("s")).collect()]
    assert [g is not None for g in got] == [True] + [False] * 8


def test_decimal_parse(spark):
    vals = ["0.712", " 2591999.004", "12,5", "NaN", "1.2.3", "-", "", None, "-3", "1e5", "Infinity", ".5"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse_decimal("s")).collect()]
    assert got == [0.712, 2591999.004, None, None, None, None, None, None, -3.0, None, None, 0.5]


def test_normalized_key_merges_variants(spark):
    # Made-up spellings of one country name: composed and decomposed й, case and spaces.
    composed = "Крайний"
    decomposed = "Крайни\u0438\u0306".replace("Крайни\u0438", "Кра\u0438\u0306ни\u0438")
    vals = [composed, decomposed, "КРАЙНИЙ ", " крайний", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    keys = [r[0] for r in df.select(normalized_key("s")).collect()]
    assert decomposed != composed
    assert keys[:4] == ["крайний"] * 4 and keys[4] is None


def test_cogroup_null_key_and_empty_sides(spark):
    left = spark.createDataFrame([(1, "m1"), (None, "m0"), (2, "m2")], "k bigint, v string")
    right = spark.createDataFrame([(1, "b"), (1, "a"), (1, "a"), (None, "z"), (3, "c")], "k bigint, w string")
    got = cogroup(left, right, "k", F.array_sort(F.collect_list("v")), F.array_sort(F.collect_set("w")), "vs", "ws")
    assert_rows_match(rows_of(got), [(1, ("m1",), ("a", "b")), (None, ("m0",), ("z",)), (2, ("m2",), ()),
                                      (3, (), ("c",))])


def test_subtract_keeps_left_duplicates(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (2,), (3,), (None,), (None,)], "k bigint")
    b = spark.createDataFrame([(2,), (None,)], "k bigint")
    assert sorted(r[0] for r in subtract_keeping_duplicates(a, b).collect()) == [1, 1, 3]


def test_latest_version_rules(spark):
    rows = [(1, 10, "2023-01-01", 2, 1.0, "2023-01-02 00:00:00"), (1, 10, "2023-01-01", 3, 1.0, "2023-01-05 00:00:00"),
            (1, 10, "2023-01-01", 3, 1.0, "2023-01-05 00:00:00"), (2, 11, "x", None, 2.0, "2023-01-01 00:00:00"),
            (2, 11, "x", 1, None, "2023-01-01 00:00:00"), (3, 12, None, None, None, "2023-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "id bigint, product_id bigint, sales_date string, quantity int, price float, t string")
    df = df.withColumn("loaded_at", F.to_timestamp("t")).drop("t")
    got = {r["id"]: (r["quantity"], r["price"]) for r in latest_sales(df).collect()}
    assert got == {1: (3, 1.0), 2: (1, None), 3: (None, None)}


@pytest.mark.parametrize("hot_rows", [0, 20, None])
def test_weighted_count_below_matches_brute_force(spark, hot_rows):
    # Events (weight 1) and probes (weight 0) in groups, one group large enough to cross range segments.
    rows = [("a", float(v), 1) for v in (1, 1, 2, 3, 3, 3, 7)] + [("a", float(v), 0) for v in (0, 1, 2.5, 3, 9)]
    rows += [("b", float(i % 11), 1) for i in range(200)] + [("b", float(v), 0) for v in (-1, 0, 5, 5.5, 10, 11)]
    rows += [(None, 1.0, 1), (None, 2.0, 0), ("c", 4.0, 0)]
    df = spark.createDataFrame(rows, "g string, x double, w int")
    got = weighted_count_below(df, ["g"], "x", "w", "lt", "le", parts=6, hot_rows=hot_rows)
    expect = []
    for g, x, w in rows:
        same = [(x2, w2) for g2, x2, w2 in rows if g2 == g]
        lt = sum(w2 for x2, w2 in same if x2 < x)
        le = sum(w2 for x2, w2 in same if x2 <= x)
        expect.append((g, x, w, lt, le))
    assert_rows_match(rows_of(got.select("g", "x", "w", "lt", "le")), expect)


@pytest.mark.parametrize("hot_rows", [0, 50, None])
def test_running_count_before_matches_rank(spark, hot_rows):
    df = skewed(spark).filter(F.col("v").isNotNull())
    got, ties = running_count_before(df, ["g"], "v", "lo", parts=5, position="pos", hot_rows=hot_rows)
    w = Window.partitionBy("g").orderBy("v")
    want = df.withColumn("lo", F.rank().over(w) - 1).withColumn(
        "eq", F.count(F.lit(1)).over(Window.partitionBy("g", "v"))
    )
    assert_rows_match(rows_of(got.select("g", "o", "v", "lo", ties)), rows_of(want.select("g", "o", "v", "lo", "eq")))
    # Positions number each group 1..n, and tied rows sit after all strictly earlier ones.
    for r in got.groupBy("g").agg(F.sort_array(F.collect_list("pos")).alias("ps"), F.count("*").alias("n")).collect():
        assert r["ps"] == list(range(1, r["n"] + 1))
    assert got.filter((F.col("pos") <= F.col("lo")) | (F.col("pos") > F.col("lo") + F.col(ties))).count() == 0

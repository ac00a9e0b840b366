"""Demand forecasts on made-up sales and against the plain yearly mean."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kestrel.plans import demand
from kestrel.plans.sales import current_valid_sales, sales
from kestrel.session import scratch_path

MONTH = dt.date(2024, 12, 1)
LINES = "product_id bigint, sale_date date, quantity int"


def forecast(spark, lines):
    catalogue = spark.createDataFrame([(p,) for p in range(1, 6)], "product_id bigint")
    found = demand.forecast_units(spark.createDataFrame(lines, LINES), catalogue, MONTH, scratch_path(spark, "demand-test"))
    return {r["product_id"]: r["forecast_units"] for r in found.collect()}


def steady_sales():
    """Products 1 to 4 sell ten times their number each month for three years, product 5 never."""
    return [(p, dt.date(year, month, 3), 10 * p) for p in range(1, 5) for year in (2022, 2023, 2024) for month in range(1, 12 if year == 2024 else 13)]


def test_steady_sales_go_on(spark):
    assert forecast(spark, steady_sales()) == pytest.approx({1: 10, 2: 20, 3: 30, 4: 40, 5: 0}, abs=1)


def test_later_sales_and_unknown_quantities_change_nothing(spark):
    more = [(1, MONTH, 900), (5, dt.date(2025, 3, 1), 70), (2, dt.date(2024, 11, 30), None)]
    assert forecast(spark, steady_sales() + more) == pytest.approx(forecast(spark, steady_sales()), abs=1e-6)


def test_no_earlier_sales(spark):
    assert forecast(spark, [(1, MONTH, 5)]) == {p: 0.0 for p in range(1, 6)}


def test_examples_look_back_only(spark):
    lines = spark.createDataFrame([(1, dt.date(2024, 11, 5), 6), (1, dt.date(2024, 9, 5), 12)], LINES)
    rows = demand.month_examples(lines, spark.createDataFrame([(1,)], "product_id bigint"), MONTH).collect()
    found = {r["months_before"]: (r["units"], r["mean_3"], r["mean_12"]) for r in rows}
    assert len(found) == demand.MONTHS_LEARNED + 1
    assert found[0] == (0, 6, 1.5) and found[1] == (6, 4, 1) and found[3] == (12, 0, 0) and found[4] == (0, 0, 0)


def test_error_is_near_that_of_the_yearly_mean(spark, sf001):
    units = F.coalesce(F.sum("quantity"), F.lit(0))
    lines = current_valid_sales(sales(spark, sf001))
    year = lines.filter("sale_date >= '2023-12-01' AND sale_date < '2024-12-01'").groupBy("product_id").agg((units / 12).alias("mean"))
    actual = lines.filter("sale_date >= '2024-12-01' AND sale_date < '2025-01-01'").groupBy("product_id").agg(units.alias("sold"))
    both = demand.forecast_product_demand(spark, sf001).join(year, "product_id", "left").join(actual, "product_id", "left").fillna(0)
    ours, plain = both.agg(F.sum(F.abs(F.col("forecast_units") - F.col("sold"))), F.sum(F.abs(F.col("mean") - F.col("sold")))).first()
    assert ours <= 1.1 * plain

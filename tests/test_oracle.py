"""Every job with a SQL statement of its result, checked against DuckDB on the sf0.01 tables."""

from __future__ import annotations

import pytest
from compare import assert_matches_sql

from kestrel.plans import cities, points, sales

# Moving averages may differ by one cent where the exact mean sits on a rounding boundary.
ROUNDED = {
    "clean_price_moving_average": (sales.clean_price_moving_average, sales.CLEAN_PRICE_MOVING_AVERAGE_SQL),
    "product_price_moving_average": (
        sales.product_price_moving_average,
        sales.PRODUCT_PRICE_MOVING_AVERAGE_SQL,
    ),
}


@pytest.mark.parametrize("name", sorted(ROUNDED))
def test_rounded_average_matches_sql(spark, sf001, duck001, name):
    job, sql = ROUNDED[name]
    assert_matches_sql(job(spark, sf001), duck001, sql, rel=0, abs_tol=0.0100001, label=name)


def test_sort_by_key_order(spark, sf001, duck001):
    assert_matches_sql(
        cities.sort_by_key(spark, sf001), duck001, cities.SORT_BY_KEY_SQL, ordered=True, label="sort_by_key"
    )

"""Approximate jobs against exact answers computed here, within the error they promise."""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right

import duckdb
import pytest
from kestrel.plans import machines, sales


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_products_per_day_within_five_percent(spark, folder):
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, folder)
    got = {r["sale_date"]: r["products"] for r in sales.approx_distinct_products_per_day(spark, path).collect()}
    con = duckdb.connect()
    exact = dict(
        con.execute(
            f"""SELECT CAST(try_strptime(sales_date, '%Y-%m-%d') AS DATE) d, count(DISTINCT product_id)
                FROM read_parquet('{path}/product_sales.parquet')
                WHERE {sales.VALID_DAY_SQL} GROUP BY 1"""
        ).fetchall()
    )
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_median_rank_within_one_percent(spark, folder):
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, folder)
    got = {r["product_id"]: (r["priced_lines"], r["median_price"])
           for r in sales.approx_price_median_per_product(spark, path).collect()}
    con = duckdb.connect()
    prices = {}
    for pid, price in con.execute(
        f"SELECT product_id, price FROM read_parquet('{path}/product_sales.parquet') WHERE price IS NOT NULL"
    ).fetchall():
        prices.setdefault(pid, []).append(price)
    assert set(got) == set(prices)
    for pid, vals in prices.items():
        vals.sort()
        n = len(vals)
        lines, med = got[pid]
        assert lines == n
        ranks = [i + 1 for i, v in enumerate(vals) if v == med]
        assert ranks, (pid, med)
        lo, hi = min(ranks), max(ranks)
        target, slack = 0.5 * n, 0.01 * n
        assert lo - slack <= target <= hi + slack, (pid, lo, hi, n)


def _rank_range(sorted_vals, v):
    """First and last rank of the values equal to ``v`` but for rounding."""
    return bisect_left(sorted_vals, v - 1e-6) + 1, bisect_right(sorted_vals, v + 1e-6)


def _check_quantile(vals, v, q, err=0.01):
    """``v`` is one of ``vals`` and one of its ranks is within ``err * n`` of ``q * n``;
    where that window holds no whole rank, a rank next to ``q * n``."""
    n = len(vals)
    lo, hi = _rank_range(vals, v)
    assert lo <= hi, ("not a contribution", v)
    target, slack = q * n, err * n
    window = [r for r in range(lo, hi + 1) if abs(r - target) <= slack]
    if any(abs(r - target) <= slack for r in range(1, n + 1)):
        assert window, (lo, hi, n, q)
    else:
        assert any(abs(r - target) < 1 for r in range(lo, hi + 1)), (lo, hi, n, q)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_process_time_quantiles_rank_window(spark, folder):
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, folder)
    got = {r["machine_id"]: (r["pairs"], r["p50"], r["p90"])
           for r in machines.approx_process_time_quantiles(spark, path).collect()}
    con = duckdb.connect()
    usable = machines.USABLE_SQL.replace("FROM machine_events", f"FROM read_parquet('{path}/machine_events.parquet')")
    per = {}
    for m, d in con.execute(
        f"""WITH u AS ({usable})
            SELECT a.machine_id, b.event_seconds - a.event_seconds FROM u a JOIN u b
            ON a.machine_id = b.machine_id AND a.process_id = b.process_id AND b.event_seconds > a.event_seconds"""
    ).fetchall():
        per.setdefault(m, []).append(d)
    assert set(got) == set(per)
    for m, vals in per.items():
        vals.sort()
        pairs, p50, p90 = got[m]
        assert pairs == len(vals)
        _check_quantile(vals, p50, 0.5)
        _check_quantile(vals, p90, 0.9)

"""Distances to the k-th nearest other point against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from kestrel.operators.neighbours import candidate_blocks, kth_neighbour_distance, search_blocks

DIMS = ("x", "y", "z")


def canberra(a, b) -> float:
    return sum(abs(p - q) / (abs(p) + abs(q)) if p or q else 0.0 for p, q in zip(a, b, strict=True))


def by_all_pairs(rows, k):
    known = [r for r in rows if None not in r[1:]]
    out = {}
    for row in rows:
        found = sorted(canberra(row[1:], other[1:]) for other in known if other[0] != row[0]) if row in known else []
        out[row[0]] = found[k - 1] if len(found) >= k else None
    return out


def made_points():
    """Two groups, points on the axes, lone points of other signs and sizes, copies, and rows without a coordinate."""
    rng = random.Random(3)
    at = [tuple(rng.gauss(centre, 4) for centre in (20, 30, -40)) for _ in range(150)]
    at += [tuple(rng.randint(-3, 3) for _ in DIMS) for _ in range(150)]
    at += [(1e-5, 1e9, 3.0), (-1e9, -1e-5, 2.0), (0.0, 0.0, -700.0), (5e4, -5e4, 5e4)]
    at += [(7, 7, 7)] * 40 + [(None, 1, 1), (None, None, None)]
    return [(i, *(None if v is None else float(v) for v in place)) for i, place in enumerate(at)]


@pytest.mark.parametrize("block_points", [7, 128])
def test_equals_all_pairs(spark, block_points):
    rows = made_points()
    table = spark.createDataFrame(rows, "point_id bigint, x double, y double, z double")
    got = {r["point_id"]: r["score"] for r in kth_neighbour_distance(table, 5, DIMS, block_points=block_points).collect()}
    assert got == pytest.approx(by_all_pairs(rows, 5), abs=1e-12)


@pytest.mark.parametrize("count", [0, 1, 5, 6])
def test_few_points(spark, count):
    rows = [(i, i, -i, 2 * i) for i in range(count)]
    got = kth_neighbour_distance(spark.createDataFrame(rows, "point_id bigint, x int, y int, z int"), 5, DIMS).collect()
    assert {r["point_id"]: r["score"] for r in got} == pytest.approx(by_all_pairs(rows, 5), abs=1e-12)


def test_most_blocks_are_never_read(spark, sf001):
    blocks = search_blocks(spark.read.parquet(f"{sf001}/points.parquet"), 5, DIMS, 32)
    count = blocks.select("block").distinct().count()
    reads = blocks.join(candidate_blocks(blocks, DIMS), ["block", "reach"]).count()
    assert count > 200
    assert reads < 0.25 * blocks.count() * count

"""Neighbour clustering against a brute-force NumPy version of the same algorithm."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from compare import assert_rows_match, rows_of

from kestrel.operators.clustering import LITERAL, STANDARD, Params, neighbour_clustering, stride_seeds
from kestrel.plans import points as point_jobs

# The 30 sample points of the original clustering job, in row order.
SAMPLE_POINTS = [
    (16, 1, 11), (9, 13, 8), (-9, -2, 1), (17, 12, 14), (8, 16, -19),
    (-2, 7, -29), (19, 7, 10), (4, 12, 5), (-10, -4, 3), (16, 15, 16),
    (6, 16, -17), (-4, 6, -32), (12, 7, 10), (4, 20, 7), (13, 6, 14),
    (1, 12, 6), (-9, -3, 0), (19, 11, 10), (4, 5, 10), (-5, 8, -28),
    (12, 5, 12), (3, 17, 7), (-10, 0, 4), (15, 16, 17), (7, 20, -14),
    (0, 0, -34), (19, 19, -19), (-1, 10, -25), (0, 8, 3), (7, 2, 0),
]


def brute_force(ids, xyz, k=5, m=5, tol=5.0, max_steps=10, mode=STANDARD):
    """Reference loop over NumPy arrays; returns {seed: (steps, converged, [(rank, id, dist)], centre)}."""
    order = np.argsort(ids, kind="stable")
    ids, xyz = np.asarray(ids)[order], np.asarray(xyz, dtype=np.int64)[order]
    n = len(ids)
    if mode == STANDARD:
        seed_pos = [p for p in range(0, k * k, k) if p < n]
    else:
        seed_pos = [num - 1 for num in range(0, k * k, k) if 1 <= num < n]
    seed_set = set(seed_pos)
    cand = np.array([i for i in range(n) if i not in seed_set], dtype=np.int64)
    out = {}
    for sp in seed_pos:
        centre = xyz[sp].astype(np.float64)
        for step in range(1, max_steps + 1):
            p = xyz[cand].astype(np.float64)
            num = np.abs(centre - p)
            den = np.abs(centre) + np.abs(p)
            with np.errstate(divide="ignore", invalid="ignore"):
                q = np.where(den == 0, 0.0, num / np.where(den == 0, 1, den))
            if mode == LITERAL:
                q = np.floor(q)
            d = (q[:, 0] + q[:, 1]) + q[:, 2]
            pick = sorted(range(len(cand)), key=lambda i: (d[i], ids[cand[i]]))[:m]
            nb = xyz[cand[pick]]
            if mode == STANDARD:
                new = nb.astype(np.float64).mean(axis=0)
                shift = float(np.abs(centre - new).sum())
            else:
                sums = nb.sum(axis=0)
                new = np.array([int(s / 3) for s in sums], dtype=np.float64)
                shift = float(abs((np.abs(centre) - np.abs(new)).sum()))
            done = shift <= tol or step == max_steps
            if done:
                found = [(r + 1, int(ids[cand[i]]), float(d[i])) for r, i in enumerate(pick)]
                out[int(ids[sp])] = (step, shift <= tol, found, new)
                break
            centre = new
    return out


def expected_rows(result):
    return [
        (seed, rank, pid, dist, steps, conv)
        for seed, (steps, conv, found, _) in result.items()
        for rank, pid, dist in found
    ]


@pytest.fixture(scope="module")
def sample_points(spark):
    rows = [(i + 1, x, y, z) for i, (x, y, z) in enumerate(SAMPLE_POINTS)]
    return spark.createDataFrame(rows, "point_id bigint, x int, y int, z int")


def test_literal_sample_matches_hand_trace(spark, sample_points):
    run = neighbour_clustering(sample_points, tempfile.mkdtemp(), Params(mode=LITERAL))
    got = {r["seed_id"]: (r["steps"], r["converged"]) for r in run.summary.collect()}
    assert got == {5: (2, True), 10: (1, True), 15: (2, True), 20: (3, True)}
    nb = {}
    for r in run.neighbours.collect():
        nb.setdefault(r["seed_id"], []).append((r["neighbour_rank"], r["point_id"]))
    assert [p for _, p in sorted(nb[5])] == [11, 25, 27, 1, 2]
    assert [p for _, p in sorted(nb[10])] == [1, 2, 4, 7, 8]
    assert [p for _, p in sorted(nb[20])] == [11, 25, 27, 1, 2]
    centres = {r["seed_id"]: (r["cx"], r["cy"], r["cz"]) for r in run.summary.collect()}
    assert centres[5] == (19.0, 23.0, -10.0)


@pytest.mark.parametrize("mode", [STANDARD, LITERAL])
def test_sample_matches_brute_force(spark, sample_points, mode):
    ids = [i + 1 for i in range(len(SAMPLE_POINTS))]
    want = brute_force(ids, SAMPLE_POINTS, mode=mode)
    run = neighbour_clustering(sample_points, tempfile.mkdtemp(), Params(mode=mode))
    assert_rows_match(rows_of(run.neighbours), expected_rows(want), label=mode)


def test_zero_terms_few_rows_and_step_limit(spark):
    # Made-up points: coordinates zero on both sides and fewer candidates than m.
    rows = [(10, 0, 0, 0), (11, 0, 1, 0), (12, 0, -1, 2), (13, 5, 0, 0)]
    df = spark.createDataFrame(rows, "point_id bigint, x int, y int, z int")
    ids = [r[0] for r in rows]
    xyz = [r[1:] for r in rows]
    for params in (Params(), Params(max_steps=1), Params(k=2, m=2)):
        want = brute_force(ids, xyz, params.k, params.m, params.tol, params.max_steps, params.mode)
        run = neighbour_clustering(df, tempfile.mkdtemp(), params)
        assert_rows_match(rows_of(run.neighbours), expected_rows(want), label=str(params))


def test_resume_after_stop_gives_same_result(spark, sample_points):
    state = tempfile.mkdtemp()
    params = Params(mode=LITERAL)
    first = neighbour_clustering(sample_points, state, params, stop_after=1)
    assert first.final_step == 1
    resumed = neighbour_clustering(sample_points, state, params)
    fresh = neighbour_clustering(sample_points, tempfile.mkdtemp(), params)
    assert resumed.final_step == 3
    assert_rows_match(rows_of(resumed.neighbours), rows_of(fresh.neighbours), label="resume")


def test_points_table_matches_brute_force(spark, sf001):
    pts = spark.read.parquet(os.path.join(sf001, "points.parquet")).toPandas()
    for mode, job in ((STANDARD, point_jobs.neighbour_clustering), (LITERAL, point_jobs.neighbour_clustering_literal)):
        want = brute_force(pts.point_id.to_numpy(), pts[["x", "y", "z"]].to_numpy(), mode=mode)
        assert_rows_match(rows_of(job(spark, sf001)), expected_rows(want), label=mode)
    want = brute_force(pts.point_id.to_numpy(), pts[["x", "y", "z"]].to_numpy(), mode=STANDARD)
    summary = [(s, st, c, *map(float, centre)) for s, (st, c, _, centre) in want.items()]
    assert_rows_match(rows_of(point_jobs.cluster_summary(spark, sf001)), summary, label="summary")


def test_stride_seeds_positions(spark, sample_points):
    got = {r["point_id"]: (r["position"], r["is_seed"]) for r in stride_seeds(sample_points, 5).collect()}
    assert [p for p, (_, s) in sorted(got.items()) if s] == [1, 6, 11, 16, 21]
    assert sorted(pos for pos, _ in got.values()) == list(range(30))


def test_kmeans_costs_no_more_than_plain_lloyd(spark, sf001):
    """The trained labelling against ten plain steps from every fifth point."""
    rows = point_jobs.points(spark, sf001).orderBy("point_id").toPandas()
    labels = point_jobs.kmeans_clusters(spark, sf001).toPandas()
    assert sorted(labels["point_id"]) == list(rows["point_id"])
    xyz = rows[["x", "y", "z"]].to_numpy(float)

    def cost(label):
        return sum(((xyz[label == k] - xyz[label == k].mean(axis=0)) ** 2).sum() for k in np.unique(label))

    centres = xyz[0:25:5].copy()
    for _ in range(10):
        label = ((xyz[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        for k in np.unique(label):
            centres[k] = xyz[label == k].mean(axis=0)
    found = rows.merge(labels, on="point_id")["cluster"].to_numpy()
    assert cost(found) <= 1.1 * cost(label)

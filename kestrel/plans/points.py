"""Jobs over the integer point cloud: filters, layout and neighbour clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.clustering import (
    DIMS,
    LITERAL,
    STANDARD,
    Params,
    candidate_points,
    centroid_update,
    centroid_update_long,
    distances_to_centres,
    nearest,
    neighbour_clustering as run_clustering,
    seed_points,
    shift_column,
    stride_seeds as mark_seeds,
)
from kestrel.operators.clustering import ClusteringRun
from kestrel.operators.neighbours import kth_neighbour_distance
from kestrel.session import read_table, scratch_path

# Parameters of the clustering jobs: seeds, neighbours, tolerance, step limit.
CLUSTER_K = 5
CLUSTER_M = 5
CLUSTER_TOL = 5.0
CLUSTER_MAX_STEPS = 10

# x values kept by the membership filter.
X_VALUES = (-1, 0, 1, 2)

# Parts of the repartitioned point table.
POINT_PARTS = 64


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "points")


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return points(spark, data_dir).filter(F.col("x").isin(*X_VALUES))


FILTER_IN_SQL = "SELECT point_id, x, y, z FROM points WHERE x IN (-1, 0, 1, 2)"


def repartition_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The points hash-redistributed into 64 parts by x, so each x value lies in one part."""
    return points(spark, data_dir).repartition(POINT_PARTS, "x")


REPARTITION_TABLE_SQL = "SELECT point_id, x, y, z FROM points"


def stride_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point's position in id order, every fifth of the first 25 marked as a seed."""
    return mark_seeds(points(spark, data_dir), CLUSTER_K, "point_id", STANDARD)


STRIDE_SEEDS_SQL = """
SELECT point_id, CAST(row_number() OVER (ORDER BY point_id) - 1 AS BIGINT) AS position,
       ((row_number() OVER (ORDER BY point_id) - 1) % 5 = 0
        AND row_number() OVER (ORDER BY point_id) - 1 < 25) AS is_seed
FROM points
"""


def _seed_centres(spark: SparkSession, data_dir: str, mode: str = STANDARD):
    seeds = seed_points(points(spark, data_dir), CLUSTER_K, "point_id", DIMS, mode)
    rows = seeds.orderBy("seed_id").collect()
    return seeds, [(int(r["seed_id"]), [float(r[d]) for d in DIMS]) for r in rows]


def canberra_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from every point, seeds included, to each of the at most five seeds."""
    _, centres = _seed_centres(spark, data_dir)
    return distances_to_centres(points(spark, data_dir), centres, "point_id", DIMS, STANDARD)


# Seeds in SQL: positions 0, 5, .., 20 in point_id order.
SEEDS_SQL = """
SELECT point_id AS seed_id, x AS sx, y AS sy, z AS sz FROM (
  SELECT *, row_number() OVER (ORDER BY point_id) - 1 AS pos FROM points)
WHERE pos % 5 = 0 AND pos < 25
"""


def _canberra_sql(a: str, b: str) -> str:
    terms = [
        f"CASE WHEN abs(CAST({a}{d} AS DOUBLE)) + abs(CAST({b}{d} AS DOUBLE)) = 0 THEN 0.0 "
        f"ELSE abs(CAST({a}{d} AS DOUBLE) - CAST({b}{d} AS DOUBLE)) / "
        f"(abs(CAST({a}{d} AS DOUBLE)) + abs(CAST({b}{d} AS DOUBLE))) END"
        for d in ("x", "y", "z")
    ]
    return "((" + terms[0] + ") + (" + terms[1] + ")) + (" + terms[2] + ")"


CANBERRA_DISTANCES_SQL = f"""
WITH s AS ({SEEDS_SQL})
SELECT s.seed_id, p.point_id, {_canberra_sql("s.s", "p.")} AS distance FROM s, points p
"""

KNN_JOIN_SQL = f"""
WITH s AS ({SEEDS_SQL}),
c AS (SELECT * FROM points WHERE point_id NOT IN (SELECT seed_id FROM s)),
d AS (SELECT s.seed_id, c.point_id, c.x, c.y, c.z, {_canberra_sql("s.s", "c.")} AS distance FROM s, c)
SELECT seed_id, neighbour_rank, point_id, distance FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY seed_id ORDER BY distance, point_id) AS BIGINT)
         AS neighbour_rank FROM d)
WHERE neighbour_rank <= 5
"""


def _first_step(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list]:
    seeds, centres = _seed_centres(spark, data_dir)
    cands = candidate_points(points(spark, data_dir), seeds, "point_id", DIMS)
    return nearest(cands, centres, CLUSTER_M, "point_id", DIMS, STANDARD), centres


def knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five candidates nearest each seed's own coordinates, ties by point_id."""
    found, _ = _first_step(spark, data_dir)
    return found.select("seed_id", "neighbour_rank", "point_id", "distance")


def centroid_update_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seed's new centre after one step, one row per dimension."""
    found, _ = _first_step(spark, data_dir)
    return centroid_update_long(found, DIMS, STANDARD)


CENTROID_UPDATE_SQL = f"""
WITH n AS ({KNN_JOIN_SQL.replace("SELECT seed_id, neighbour_rank, point_id, distance FROM (",
                                 "SELECT seed_id, neighbour_rank, point_id, distance, x, y, z FROM (")})
SELECT seed_id, 0 AS dim, avg(CAST(x AS DOUBLE)) AS value FROM n GROUP BY seed_id
UNION ALL SELECT seed_id, 1, avg(CAST(y AS DOUBLE)) FROM n GROUP BY seed_id
UNION ALL SELECT seed_id, 2, avg(CAST(z AS DOUBLE)) FROM n GROUP BY seed_id
"""


def centroid_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each seed's centre moves in the first step, and whether that is within tolerance."""
    found, _ = _first_step(spark, data_dir)
    seeds = seed_points(points(spark, data_dir), CLUSTER_K, "point_id", DIMS, STANDARD)
    moved = centroid_update(found, DIMS, STANDARD).join(seeds, "seed_id", "inner")
    shift = shift_column([F.col(d) for d in DIMS], [F.col(f"new_{d}") for d in DIMS], STANDARD)
    return moved.select("seed_id", shift.alias("shift"), (shift <= CLUSTER_TOL).alias("within_tol"))


CENTROID_SHIFT_SQL = f"""
WITH n AS ({KNN_JOIN_SQL.replace("SELECT seed_id, neighbour_rank, point_id, distance FROM (",
                                 "SELECT seed_id, neighbour_rank, point_id, distance, x, y, z FROM (")}),
c AS (SELECT seed_id, avg(CAST(x AS DOUBLE)) AS cx, avg(CAST(y AS DOUBLE)) AS cy,
             avg(CAST(z AS DOUBLE)) AS cz FROM n GROUP BY seed_id),
s AS ({SEEDS_SQL})
SELECT c.seed_id, abs(s.sx - c.cx) + abs(s.sy - c.cy) + abs(s.sz - c.cz) AS shift,
       abs(s.sx - c.cx) + abs(s.sy - c.cy) + abs(s.sz - c.cz) <= 5 AS within_tol
FROM c JOIN s ON s.seed_id = c.seed_id
"""


def _run(spark: SparkSession, data_dir: str, mode: str) -> ClusteringRun:
    params = Params(CLUSTER_K, CLUSTER_M, CLUSTER_TOL, CLUSTER_MAX_STEPS, mode)
    return run_clustering(points(spark, data_dir), scratch_path(spark, f"clustering-{mode}"), params)


def neighbour_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seed's final neighbours after moving it to their mean until it settles."""
    return _run(spark, data_dir, STANDARD).neighbours


def neighbour_clustering_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same loop with integer distance terms, sums divided by three and a signed shift."""
    return _run(spark, data_dir, LITERAL).neighbours


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps, convergence and last centre of each seed of the standard clustering."""
    return _run(spark, data_dir, STANDARD).summary


# Starts of the k-means training; the model with the lowest cost is kept.
KMEANS_STARTS = 5


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point with its cluster under a k-means model that is trained on all points, saved and read back.

    An empty table has no model and gives no rows.
    """
    rows = VectorAssembler(inputCols=list(DIMS), outputCol="features").transform(points(spark, data_dir)).select("point_id", "features")
    if rows.isEmpty():
        return rows.select("point_id", F.lit(0).alias("cluster"))
    held = rows.persist()
    try:
        trained = [KMeans(k=CLUSTER_K, seed=start, maxIter=30).fit(held) for start in range(KMEANS_STARTS)]
    finally:
        held.unpersist()
    path = scratch_path(spark, "kmeans-model")
    min(trained, key=lambda model: model.summary.trainingCost).save(path)
    return KMeansModel.load(path).transform(rows).select("point_id", F.col("prediction").alias("cluster"))


# A point is as far out as its distance to this neighbour.
OUTLIER_NEIGHBOUR = 5


def point_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point's distance to its fifth-nearest other point: high for points far from any group."""
    return kth_neighbour_distance(points(spark, data_dir), OUTLIER_NEIGHBOUR, DIMS).select("point_id", "score")


POINT_OUTLIER_SCORES_SQL = f"""
SELECT p.point_id, min({_canberra_sql("p.", "o.")}, 5)[5] AS score
FROM points p LEFT JOIN points o ON o.point_id <> p.point_id GROUP BY p.point_id
"""

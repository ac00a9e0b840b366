"""Neighbour-mean clustering under Canberra distance.

Each of up to k seed points is moved, independently of the others, to the
mean of its m nearest candidate points until the move is within a
tolerance or a step limit is reached. Seeds are every k-th point in id
order (at most k of them), and candidates are all other points. Clusters
may overlap, and most points belong to none.

The points stay on the executors. Each step is one pass over the cached
candidates: the at most k current centres enter the distance expression as
literals, every candidate gets one distance per centre, and Spark keeps the
m nearest per centre before the shuffle (``WindowGroupLimit``). Only the
k-row state table comes back to the driver between steps, as the centres of
Spark's own k-means do. The state and the neighbours of every step are
written to storage, so a stopped run resumes after its last finished step.

Two arithmetics are offered. ``standard`` divides distance terms as
doubles, averages the neighbours and measures the shift as the sum of
absolute coordinate moves. ``literal`` keeps integer distance terms, divides
coordinate sums by the number of dimensions (truncating) and measures the
shift as ``|sum(|old| - |new|)|``, with seeds numbered from 1.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.merge import BatchTable
from kestrel.operators.windows import global_row_index, top_n_per_group

STANDARD = "standard"
LITERAL = "literal"
DIMS = ("x", "y", "z")


@dataclass(frozen=True)
class Params:
    k: int = 5
    m: int = 5
    tol: float = 5.0
    max_steps: int = 10
    mode: str = STANDARD

    def __post_init__(self):
        if self.mode not in (STANDARD, LITERAL):
            raise ValueError(f"mode must be {STANDARD!r} or {LITERAL!r}")
        if self.k < 1 or self.m < 1 or self.max_steps < 1:
            raise ValueError("k, m and max_steps must be positive")


def stride_seeds(
    points: DataFrame, k: int = 5, id_col: str = "point_id", mode: str = STANDARD
) -> DataFrame:
    """Every point with its ``position`` in id order and whether it is a seed.

    Standard mode numbers from 0 and marks positions 0, k, ..., k(k-1).
    Literal mode numbers from 1 and marks the numbers among 0, k, ...,
    k(k-1) that are below the point count, so at most k - 1 seeds.
    """
    indexed = global_row_index(points.select(id_col), [id_col], name="__row")
    if mode == STANDARD:
        pos = F.col("__row") - 1
        seed = (pos % k == 0) & (pos < k * k)
    else:
        pos = F.col("__row")
        seed = (pos % k == 0) & (pos < k * k) & (pos < F.lit(points.count()))
    return indexed.select(
        id_col, pos.cast("bigint").alias("position"), seed.alias("is_seed")
    )


def seed_points(
    points: DataFrame,
    k: int,
    id_col: str = "point_id",
    dims: Sequence[str] = DIMS,
    mode: str = STANDARD,
) -> DataFrame:
    """The seed rows ``(seed_id, *dims)``: at most k, from the first k*k points by id.

    Only the k*k smallest ids can be seeds, so a bounded top-k replaces a
    numbering of the whole table.
    """
    head = points.select(id_col, *dims).orderBy(F.col(id_col).asc()).limit(k * k)
    w = Window.orderBy(F.col(id_col).asc())
    numbered = head.withColumn("__n", F.row_number().over(w)).withColumn(
        "__count", F.count(F.lit(1)).over(Window.partitionBy())
    )
    if mode == STANDARD:
        pos = F.col("__n") - 1
        cond = pos % k == 0
    else:
        pos = F.col("__n")
        cond = (pos % k == 0) & (pos < F.least(F.lit(k * k), F.col("__count")))
    return numbered.filter(cond).select(F.col(id_col).alias("seed_id"), *dims)


def candidate_points(
    points: DataFrame, seeds: DataFrame, id_col: str = "point_id", dims: Sequence[str] = DIMS
) -> DataFrame:
    """All points that are not seeds; the seed table has at most k rows."""
    ids = seeds.select(F.col("seed_id").alias(id_col))
    return points.select(id_col, *dims).join(F.broadcast(ids), id_col, "left_anti")


def _term(c: float, p: Column, mode: str) -> Column:
    """One dimension's Canberra term; 0 when both values are 0."""
    num = F.abs(F.lit(c) - p)
    den = F.lit(abs(c)) + F.abs(p)
    q = F.try_divide(num.cast("double"), den.cast("double"))
    if mode == LITERAL:
        q = F.floor(q).cast("double")
    return F.coalesce(q, F.lit(0.0))


def canberra_to(centre: Sequence[float], dims: Sequence[str], mode: str = STANDARD) -> Column:
    """Canberra distance from each row's ``dims`` to a fixed centre."""
    terms = [_term(float(c), F.col(d), mode) for c, d in zip(centre, dims, strict=True)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def distances_to_centres(
    points: DataFrame,
    centres: Sequence[tuple[int, Sequence[float]]],
    id_col: str = "point_id",
    dims: Sequence[str] = DIMS,
    mode: str = STANDARD,
    keep_dims: bool = False,
) -> DataFrame:
    """One row per (centre, point): ``seed_id``, ``id_col``, ``distance``.

    ``centres`` is a short list of ``(seed_id, coordinates)``. Every point
    row is read once and yields one row per centre.
    """
    if not centres:
        schema = T.StructType(
            [
                T.StructField("seed_id", T.LongType()),
                T.StructField(id_col, T.LongType()),
                T.StructField("distance", T.DoubleType()),
            ]
        )
        return points.sparkSession.createDataFrame([], schema)
    per_centre = F.array(
        *[
            F.struct(F.lit(int(sid)).cast("bigint").alias("seed_id"), canberra_to(c, dims, mode).alias("distance"))
            for sid, c in centres
        ]
    )
    extra = list(dims) if keep_dims else []
    return points.select(id_col, *extra, F.explode(per_centre).alias("__d")).select(
        "__d.seed_id", id_col, "__d.distance", *extra
    )


def nearest(
    points: DataFrame,
    centres: Sequence[tuple[int, Sequence[float]]],
    m: int,
    id_col: str = "point_id",
    dims: Sequence[str] = DIMS,
    mode: str = STANDARD,
) -> DataFrame:
    """The m points nearest each centre, ties by id: ``seed_id, neighbour_rank, id, distance, dims``."""
    d = distances_to_centres(points, centres, id_col, dims, mode, keep_dims=True)
    return top_n_per_group(
        d, ["seed_id"], [F.col("distance").asc(), F.col(id_col).asc()], n=m, rank_col="neighbour_rank"
    ).select("seed_id", "neighbour_rank", id_col, "distance", *dims)


def centroid_update(neighbours: DataFrame, dims: Sequence[str] = DIMS, mode: str = STANDARD) -> DataFrame:
    """New centre per seed: the neighbours' mean (standard) or sum div dimension count (literal)."""
    if mode == STANDARD:
        aggs = [F.avg(F.col(d).cast("double")).alias(f"new_{d}") for d in dims]
    else:
        n_dims = len(dims)
        aggs = [
            F.expr(f"cast(sum(cast({d} as bigint)) div {n_dims} as double)").alias(f"new_{d}")
            for d in dims
        ]
    return neighbours.groupBy("seed_id").agg(*aggs)


def centroid_update_long(
    neighbours: DataFrame, dims: Sequence[str] = DIMS, mode: str = STANDARD
) -> DataFrame:
    """The new centre as one row per seed and dimension: ``seed_id, dim, value``."""
    wide = centroid_update(neighbours, dims, mode)
    stacked = F.array(
        *[F.struct(F.lit(i).alias("dim"), F.col(f"new_{d}").alias("value")) for i, d in enumerate(dims)]
    )
    return wide.select("seed_id", F.explode(stacked).alias("__s")).select(
        "seed_id", F.col("__s.dim").cast("int").alias("dim"), "__s.value"
    )


def shift_column(old: Sequence[Column], new: Sequence[Column], mode: str = STANDARD) -> Column:
    """How far a centre moved: sum of |old - new| (standard) or |sum(|old| - |new|)| (literal)."""
    if mode == STANDARD:
        parts = [F.abs(o - n) for o, n in zip(old, new, strict=True)]
        total = parts[0]
        for p in parts[1:]:
            total = total + p
        return total.cast("double")
    parts = [F.abs(o) - F.abs(n) for o, n in zip(old, new, strict=True)]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return F.abs(total).cast("double")


def _state_schema(dims: Sequence[str]) -> T.StructType:
    fields = [T.StructField("seed_id", T.LongType())]
    fields += [T.StructField(f"c_{d}", T.DoubleType()) for d in dims]
    fields += [
        T.StructField("steps", T.LongType()),
        T.StructField("shift", T.DoubleType()),
        T.StructField("converged", T.BooleanType()),
        T.StructField("done", T.BooleanType()),
    ]
    fields += [T.StructField(f"new_{d}", T.DoubleType()) for d in dims]
    return T.StructType(fields)


@dataclass(frozen=True)
class ClusteringRun:
    """Where a run keeps its per-step state, and its final tables."""

    state_dir: str
    final_step: int
    neighbours: DataFrame
    summary: DataFrame


def neighbour_clustering(
    points: DataFrame,
    state_dir: str,
    params: Params = Params(),
    id_col: str = "point_id",
    dims: Sequence[str] = DIMS,
    stop_after: int | None = None,
) -> ClusteringRun:
    """Run (or resume) the clustering and return its final neighbours and summary.

    ``state_dir`` holds a batch per step in ``state`` (one row per seed after the
    step) and in ``neighbours`` (those found in the step). A run that finds
    finished steps there continues after the last one. ``stop_after`` ends
    the run after that many new steps, to exercise a resume.
    """
    spark = points.sparkSession
    p = params
    seeds = seed_points(points, p.k, id_col, dims, p.mode)
    states = BatchTable(f"{state_dir}/state", _state_schema(dims))
    found_type = "seed_id bigint, neighbour_rank bigint, {} {}, distance double".format(id_col, points.schema[id_col].dataType.simpleString())
    found_fields = [*T.StructType.fromDDL(found_type).fields, *(points.schema[d] for d in dims)]
    neighbourhoods = BatchTable(f"{state_dir}/neighbours", T.StructType(found_fields))
    last = max(map(int, states.finished(spark)), default=0)
    if last == 0:
        rows = [
            (int(r["seed_id"]), [float(r[d]) for d in dims])
            for r in seeds.orderBy("seed_id").collect()
        ]
        state = [
            {"seed_id": sid, **{f"c_{d}": c for d, c in zip(dims, coords)}, "steps": 0,
             "shift": None, "converged": False, "done": False,
             **{f"new_{d}": c for d, c in zip(dims, coords)}}
            for sid, coords in rows
        ]
    else:
        state = [r.asDict() for r in states.read(spark, last).drop("batch").collect()]
    candidates = candidate_points(points, seeds, id_col, dims).persist(StorageLevel.MEMORY_AND_DISK)
    step = last
    new_steps = 0
    try:
        while any(not s["done"] for s in state) and (stop_after is None or new_steps < stop_after):
            step += 1
            active = [s for s in state if not s["done"]]
            centres = [(s["seed_id"], [s[f"new_{d}"] for d in dims]) for s in active]
            found = nearest(candidates, centres, p.m, id_col, dims, p.mode)
            if not neighbourhoods.holds(spark, step):
                neighbourhoods.append(step, found)
            stored = neighbourhoods.read(spark, step)
            moved = {r["seed_id"]: r for r in centroid_update(stored, dims, p.mode).collect()}
            nxt = []
            for s in state:
                if s["done"]:
                    nxt.append(dict(s))
                    continue
                old = [s[f"new_{d}"] for d in dims]
                r = moved.get(s["seed_id"])
                new = [r[f"new_{d}"] for d in dims] if r is not None else list(old)
                shift = _shift_value(old, new, p.mode)
                converged = shift <= p.tol
                nxt.append(
                    {"seed_id": s["seed_id"], **{f"c_{d}": o for d, o in zip(dims, old)},
                     "steps": step, "shift": shift, "converged": converged,
                     "done": converged or step >= p.max_steps,
                     **{f"new_{d}": v for d, v in zip(dims, new)}}
                )
            states.append(step, spark.createDataFrame(nxt, _state_schema(dims)).coalesce(1))
            state = nxt
            new_steps += 1
    finally:
        candidates.unpersist()
    final = states.read(spark, step).drop("batch") if step > 0 else spark.createDataFrame(
        [], _state_schema(dims)
    )
    if step > 0:
        nb = neighbourhoods.read(spark).withColumn("step", F.col("batch").cast("long"))
        neighbours = nb.join(
            final.select("seed_id", "steps", "converged"),
            (nb["seed_id"] == final["seed_id"]) & (nb["step"] == final["steps"]),
            "inner",
        ).select(
            nb["seed_id"], "neighbour_rank", id_col, "distance",
            final["steps"], final["converged"],
        )
    else:
        neighbours = spark.createDataFrame(
            [],
            "seed_id bigint, neighbour_rank bigint, point_id bigint, distance double, steps bigint, converged boolean",
        )
    summary = final.select(
        "seed_id", "steps", "converged", *[F.col(f"new_{d}").alias(f"c{d}") for d in dims]
    )
    return ClusteringRun(state_dir, step, neighbours, summary)


def _shift_value(old: Sequence[float], new: Sequence[float], mode: str) -> float:
    """The shift of one centre, computed on the driver from two k-row tables' values."""
    if mode == STANDARD:
        return float(sum(abs(o - n) for o, n in zip(old, new)))
    return float(abs(sum(abs(o) - abs(n) for o, n in zip(old, new))))

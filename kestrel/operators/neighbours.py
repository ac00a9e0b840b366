"""Distance from every point to its k-th nearest other point, under Canberra distance, without comparing all pairs.

Points are sorted so that neighbours mostly lie together and are cut into blocks of bounded size. Each point's nearest
points within its own block give an upper bound for the distance it looks for. The distance to the box around another
block is a lower bound for all points in it, so only blocks whose box is nearer than the bound are read.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.windows import global_row_index, top_n_per_group
from kestrel.session import shuffle_parts, write_once

# Different coordinates in a block; the last block can hold up to twice as many.
BLOCK_POINTS = 128

# Points of so many consecutive blocks search another block together, so that a block near many points is searched by several tasks.
SEARCHING_BLOCKS = 16

# The sort key has this many bits per dimension for sizes from 2**-8 to 2**24. Others share the outermost values.
KEY_BITS = 10
STEPS_PER_DOUBLING = 32
LEAST_EXPONENT = -8


def _place(dims: Sequence[str]) -> list[Column]:
    """Sort key that keeps near points together: the signs, then the bits of all logarithms in turn.

    Values of different sign are at the greatest distance in their dimension; those of one sign are as far apart as
    their logarithms tell.
    """
    signs = [F.signum(d) for d in dims]
    top = 2**KEY_BITS - 1
    steps = [
        F.coalesce(F.greatest(F.lit(0), F.least(F.lit(top), F.floor((F.log2(F.abs(d)) - LEAST_EXPONENT) * STEPS_PER_DOUBLING))), F.lit(0))
        for d in dims
    ]
    bits = F.lit(0).cast("bigint")
    for bit in range(KEY_BITS):
        for i, step in enumerate(steps):
            bits = bits + F.shiftleft(F.shiftright(step, bit).bitwiseAND(F.lit(1)).cast("bigint"), bit * len(dims) + i)
    return [*signs, bits]


def _total(terms: Sequence[Column]) -> Column:
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def _gap(low: Column, high: Column, other_low: Column, other_high: Column) -> Column:
    """Least Canberra term between a value from ``low`` to ``high`` and one of the other range; 0 if they overlap."""

    def apart(upper: Column, lower: Column) -> Column:
        return (lower - upper) / (F.abs(lower) + F.abs(upper))

    return F.when(high < other_low, apart(high, other_low)).when(other_high < low, apart(other_high, low)).otherwise(0.0)


def _box(dims: Sequence[str], prefix: str, low: str = "", high: str = "") -> list[Column]:
    """The range of each dimension over a group of points, or over a group of boxes."""
    return [c for d in dims for c in (F.min(f"{low}{d}").alias(f"{prefix}low_{d}"), F.max(f"{high}{d}").alias(f"{prefix}high_{d}"))]


def _box_distance(dims: Sequence[str], one: str, other: str) -> Column:
    return _total([_gap(*(F.col(f"{side}{end}_{d}") for side in (one, other) for end in ("low", "high"))) for d in dims])


def _nearest_in_block(dims: Sequence[str], k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def find(block: pd.DataFrame) -> pd.DataFrame:
        at = [block[d].to_numpy() for d in dims]
        distance = np.zeros((len(block), len(block)))
        for values in at:
            size = np.abs(values)[:, None] + np.abs(values)[None, :]
            distance += np.abs(values[:, None] - values[None, :]) / np.where(size == 0, 1.0, size)
        copies = np.broadcast_to(block["copies"].to_numpy(), distance.shape).copy()
        np.fill_diagonal(copies, block["copies"].to_numpy() - 1)  # the point itself does not count
        order = np.argsort(distance, axis=1, kind="stable")[:, : k + 1]
        distance, copies = np.take_along_axis(distance, order, 1), np.take_along_axis(copies, order, 1)
        reached = copies.cumsum(axis=1) >= k
        bound = np.where(reached.any(axis=1), distance[np.arange(len(block)), reached.argmax(axis=1)], np.inf)
        return block.assign(bound=bound, distances=list(distance), counts=list(copies))

    return find


def kth_neighbour_distance(
    points: DataFrame, k: int, dims: Sequence[str], name: str = "score", block_points: int = BLOCK_POINTS
) -> DataFrame:
    """``points`` with the Canberra distance to the k-th nearest other row in column ``name``.

    Rows at equal coordinates are neighbours at distance 0, and rows at equal distances each take a place. The value is
    NULL with fewer than k other rows, and for a row with a NULL coordinate, which is no neighbour of any other.
    """
    near = write_once(_distances(points, k, dims, block_points), "neighbour-distances")
    matches = [F.col(f"p.{d}").cast("double") == F.col(f"n.{d}") for d in dims]
    condition = matches[0]
    for match in matches[1:]:
        condition = condition & match
    return points.alias("p").join(near.alias("n"), condition, "left").select("p.*", F.col("n.distance").alias(name))


def candidate_blocks(blocks: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Which other blocks hold a possible neighbour: ``block, reach, target`` and the box of the target.

    ``blocks`` has the points with ``block``, ``bound`` and ``reach``, the size class of the bound. Points far from all others
    thus search widely without the rest of their block. Boxes around runs of blocks are compared first, so that the number of
    comparisons grows with the power 1.5 of the number of blocks.
    """
    searches = blocks.groupBy("block", "reach").agg(F.max("bound").alias("widest"), *_box(dims, "own_"))
    boxes = write_once(blocks.groupBy(F.col("block").alias("target")).agg(*_box(dims, "")), "block-boxes")
    run = max(1, math.isqrt(boxes.count()))
    boxes = boxes.withColumn("run", F.floor(F.col("target") / run))
    runs = boxes.groupBy("run").agg(*_box(dims, "run_", "low_", "high_"))
    # There are about as many runs as the square root of the number of blocks.
    wide = searches.join(F.broadcast(runs), _box_distance(dims, "own_", "run_") < F.col("widest"))
    return (
        wide.join(boxes, "run")
        .filter((F.col("block") != F.col("target")) & (_box_distance(dims, "own_", "") < F.col("widest")))
        .select("block", "reach", "target", *[f"{end}_{d}" for d in dims for end in ("low", "high")])
    )


def search_blocks(points: DataFrame, k: int, dims: Sequence[str], block_points: int = BLOCK_POINTS) -> DataFrame:
    """Each different place with its ``copies``, ``block`` and nearest places there, which give the ``bound``."""
    places = points.select(*[F.col(d).cast("double").alias(d) for d in dims]).dropna().groupBy(*dims).agg(F.count(F.lit(1)).alias("copies"))
    keys = [f"key_{i}" for i in range(len(dims) + 1)]
    keyed = places.select("*", *[key.alias(name) for key, name in zip(_place(dims), keys, strict=True)])
    placed = write_once(global_row_index(keyed, [*keys, *dims], name="place").drop(*keys), "sorted-places")
    last = max(placed.count() // block_points - 1, 0)
    cut = placed.withColumn("block", F.least(F.floor((F.col("place") - 1) / block_points), F.lit(last)))
    types = ", ".join([f"{c} {t}" for c, t in cut.dtypes] + ["bound double", "distances array<double>", "counts array<bigint>"])
    # A few bytes stand for much work here and in the search, so the parts are counted, not sized by bytes.
    found = cut.repartition(shuffle_parts(points.sparkSession), "block").groupBy("block").applyInPandas(_nearest_in_block(dims, k), types)
    # Bounds from 2**-10 up fall into classes of one doubling each.
    return write_once(found.withColumn("reach", F.floor(F.greatest(F.log2(F.least("bound", F.lit(4.0))), F.lit(-10.0)))).fillna(-10, ["reach"]), "search-blocks")


def _distances(points: DataFrame, k: int, dims: Sequence[str], block_points: int) -> DataFrame:
    blocks = search_blocks(points, k, dims, block_points)
    at = [F.col(d).alias(f"{end}_{d}") for d in dims for end in ("own_low", "own_high")]
    candidates = write_once(candidate_blocks(blocks, dims).withColumn("slice", F.floor(F.col("block") / SEARCHING_BLOCKS)), "candidate-blocks")
    visits = (
        blocks.filter("bound > 0")
        .select("place", "block", "reach", "bound", *at)
        .join(candidates, ["block", "reach"])
        .filter(_box_distance(dims, "own_", "") < F.col("bound"))
        .select("place", "bound", "target", "slice", *[F.col(f"own_low_{d}").alias(f"own_{d}") for d in dims])
    )
    term = [F.coalesce(F.try_divide(F.abs(F.col(f"own_{d}") - F.col(d)), F.abs(f"own_{d}") + F.abs(d)), F.lit(0.0)) for d in dims]
    read = blocks.select(F.col("block").alias("target"), "copies", *dims).join(candidates.select("target", "slice").distinct(), "target")
    others = (
        visits.repartition(shuffle_parts(points.sparkSession), "target", "slice")
        .join(read, ["target", "slice"])
        .select("place", _total(term).alias("distance"), "copies", "bound")
        .filter("distance < bound")
        .drop("bound")
    )
    own = blocks.select("place", F.explode(F.arrays_zip("distances", "counts")).alias("near")).select(
        "place", F.col("near.distances").alias("distance"), F.col("near.counts").alias("copies")
    )
    # The place itself may count for nothing, so k + 1 places are enough.
    nearest = top_n_per_group(own.unionByName(others), ["place"], [F.col("distance").asc()], n=k + 1, rank_col="rank")
    ranked = nearest.groupBy("place").agg(F.sort_array(F.collect_list(F.struct("distance", "copies"))).alias("near"))
    start = F.struct(F.lit(0).cast("bigint").alias("seen"), F.lit(None).cast("double").alias("distance"))

    def step(state: Column, near: Column) -> Column:
        seen = state["seen"] + near["copies"]
        first = (state["seen"] < k) & (seen >= k)
        return F.struct(seen.alias("seen"), F.when(first, near["distance"]).otherwise(state["distance"]).alias("distance"))

    return blocks.select("place", *dims).join(ranked.select("place", F.aggregate("near", start, step)["distance"].alias("distance")), "place").drop("place")

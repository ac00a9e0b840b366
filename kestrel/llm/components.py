"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every id of ``links`` (a long, b long): node, component.

    Each step links the neighbours of an id to the smallest of them, first the
    larger neighbours, then the smaller ones, until only stars are left. The
    number of steps grows with the logarithm of the longest path. Every step is
    written to shared storage. Ids without a link are not in the result.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links"
    )
    while True:
        # Larger neighbours of an id go to the smallest id around it.
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least")
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = stored(large, "links")
        # Smaller neighbours and the id itself go to the smallest of them.
        least = stored(large.groupBy("a").agg(F.min("b").alias("least")), "least")
        small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        after = stored(small.union(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        # Stars are the only graphs in which no centre is itself linked to a smaller id.
        if after.join(after.select(F.col("a").alias("b")).distinct(), "b", "left_semi").isEmpty():
            again = after.groupBy("a").agg(F.count("*").alias("n")).where("n > 1")
            if again.isEmpty():
                return after.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                    after.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
                )
        edges = after

"""Documents of flat token files that have no index.

A flat file is nothing but token ids of one fixed width; a separator id ends
each document. Blocks of the files are searched on their own. A running total
over the blocks of a file then tells how many documents ended before a block
and where the last of them ended, which joins documents that span blocks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.storage import open_file, stored

BLOCK_BYTES = 8 << 20


def scan_documents(spark: SparkSession, folder: str, separator: int, id_bytes: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every document of the flat files under ``folder``: file, document (from 0), start, n_tokens, closed.

    ``start`` counts ids from the start of the file and ``n_tokens`` includes the
    separator. Ids after the last separator form a document that is not
    ``closed``. Empty files give no rows. Ids are little-endian. A file that ends
    within an id, as a stopped write leaves it, is read up to its last whole id.
    """
    if block_bytes % id_bytes:
        raise ValueError("a block must hold whole ids")

    def search(batches):
        import pyarrow as pa

        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["file"]) as source:
                    source.seek(row["at"])
                    ids = np.frombuffer(source.read(min(block_bytes, row["length"] - row["at"])), f"<u{id_bytes}")
                ends = np.flatnonzero(ids == separator) + row["at"] // id_bytes + 1
                last = int(ends[-1]) if len(ends) else None
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["file"]]), pa.array([row["at"]]), pa.array([len(ends)]), pa.array([last], pa.int64()), pa.array([ends], pa.list_(pa.int64()))],
                    names=["file", "at", "found", "last", "ends"],
                )

    # Only names and lengths are read here, never the files' contents.
    files = spark.read.format("binaryFile").load(folder).select(F.col("path").alias("file"), (F.col("length") - F.col("length") % id_bytes).alias("length")).where("length > 0")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block_bytes).cast("long")))
    blocks = files.select("file", "length", starts.alias("at")).repartition("file", "at")
    found = stored(blocks.mapInArrow(search, "file string, at long, found long, last long, ends array<long>"), "separators")

    # The running totals need a few numbers per block, not the positions.
    before = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select(
        "file",
        "at",
        F.coalesce(F.sum("found").over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max("last").over(before), F.lit(0)).alias("begun"),
    )
    ends = found.join(carried, ["file", "at"]).select("file", "documents", "begun", "ends", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("begun")).otherwise(F.get("ends", F.col("i") - 1))
    closed = ends.select("file", (F.col("documents") + F.col("i")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens"), F.lit(True).alias("closed"))
    totals = found.groupBy("file").agg(F.sum("found").alias("document"), F.coalesce(F.max("last"), F.lit(0)).alias("start"))
    rest = totals.join(files, "file").withColumn("n_tokens", F.floor(F.col("length") / id_bytes) - F.col("start"))
    return closed.union(rest.where("n_tokens > 0").select("file", "document", "start", "n_tokens", F.lit(False)))

"""Shared storage for operators: written intermediate tables and files that tasks write themselves."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the session's shared checkpoint folder and return the written table.

    Later steps read the same rows however often they run, and a lost executor
    costs no earlier work.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Let jobs that run inside pass at most ``rows`` rows to Python at once, for texts that take much memory."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, min(rows, int(before)) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def new_file(folder: str, ending: str):
    """Open a new file under ``folder`` for writing; returns the stream and the file's address.

    Every attempt of a task writes a file of its own name. The addresses that
    the job returns name the files that count; those of lost attempts are never read.
    """
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"part-{uuid.uuid4().hex}{ending}"
    return store.open_output_stream(f"{path}/{name}", compression=None), f"{folder}/{name}"


def open_file(address: str):
    """Open a file for reading at any position."""
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(address)
    return store.open_input_file(path)

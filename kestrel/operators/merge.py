"""Tables that grow by whole batches on shared storage.

A batch is written to new files, and counts once an entry in the table's log
names them. A job that stops at any point and runs again therefore leaves out unfinished
batches, writes them anew and applies none twice. A read takes the files that the log names, so it never
sees part of a batch and lists no folders. Small files are packed
into larger ones from time to time; one log entry puts the new files in the place of the old.
Upserts by key take the latest version of each key when the table is read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.session import create_file, delete_file, list_names, list_sizes, path_exists, read_file

#: Files below the first size are packed, into files of about the second.
SMALL_FILE, PACKED_FILE = 64 << 20, 128 << 20
#: Parts of a packed file that tasks can read apart from each other.
ROW_GROUP = 16 << 20


class BatchTable:
    """Batches of rows of one ``schema`` in files under ``root/data``, listed in ``root/log``.

    ``pack_at`` small files are packed without being asked.
    """

    def __init__(self, root: str, schema: T.StructType, pack_at: int = 100):
        self.root, self.schema, self.pack_at = root, schema, pack_at
        self._files: dict[str, dict] = {}
        self._batches: set[str] = set()
        self._entry = 0
        self._written: set[str] = set()
        self._lock = RLock()
        self._packing = RLock()  # held while files are packed, so that batches can be added meanwhile

    def _refresh(self, spark: SparkSession) -> None:
        """Take in the log entries that came since the last look, from the latest full list on."""
        if self._entry:  # numbers have no gaps, so only the first look lists the whole log
            last = self._entry
            while path_exists(spark, f"{self.root}/log/{last + 1:012d}.json"):
                last += 1
            new = [f"{n:012d}.json" for n in range(self._entry + 1, last + 1)]
        else:
            new = [n for n in list_names(spark, f"{self.root}/log") if n[0] != "."]
        entries = []
        for name in reversed(new):
            try:
                entries.append(json.loads(read_file(spark, f"{self.root}/log/{name}")))
            except json.JSONDecodeError:  # its writer was stopped, so it never counted
                continue
            if entries[-1].get("all"):
                break
        for entry in reversed(entries):
            if entry.get("all"):
                self._files, self._batches = {}, set()
            self._batches |= set(entry["batches"])
            self._files |= entry["files"]
        if new:
            self._entry = int(new[-1].split(".")[0])

    def _commit(self, spark: SparkSession, files: dict[str, dict], batch: str | None = None, instead_of: Sequence[str] = ()) -> bool:
        """Add ``files`` to the table in one step; False if it holds ``batch`` already."""
        with self._lock:
            while True:
                self._refresh(spark)
                if batch in self._batches or any(f not in self._files for f in instead_of):
                    return False
                entry = {"batches": [batch], "files": files}
                if instead_of:
                    kept = {name: about for name, about in self._files.items() if name not in instead_of}
                    entry = {"all": True, "batches": sorted(self._batches), "files": kept | files}
                # Only one writer can take the next number, so none overlooks another's entry.
                if create_file(spark, f"{self.root}/log/{self._entry + 1:012d}.json", json.dumps(entry)):
                    self._refresh(spark)
                    return True

    def _write(self, df: DataFrame) -> dict[str, int]:
        folder = f"data/{uuid.uuid4().hex}"
        df.write.option("parquet.block.size", ROW_GROUP).parquet(f"{self.root}/{folder}")
        sizes = list_sizes(df.sparkSession, f"{self.root}/{folder}")
        found = {f"{folder}/{name}": size for name, size in sizes.items() if name[0] not in "_."}
        self._written |= set(found)
        return found

    def finished(self, spark: SparkSession) -> set[str]:
        """The batches that the table holds."""
        with self._lock:
            self._refresh(spark)
            return set(self._batches)

    def holds(self, spark: SparkSession, batch: str | int) -> bool:
        return str(batch) in self.finished(spark)

    def append(self, batch: str | int, df: DataFrame) -> None:
        """Add the rows of ``df`` as ``batch``; nothing changes if the table holds that batch already."""
        spark = df.sparkSession
        if self.holds(spark, batch):
            return
        named = df.select(*self.schema.names, F.lit(str(batch)).alias("batch"))
        self._commit(spark, {name: {"bytes": size, "batch": str(batch)} for name, size in self._write(named).items()}, str(batch))
        if self._packing.acquire(blocking=False):
            try:
                if len(self._small(spark)) >= self.pack_at:
                    self._pack_small(spark)
            finally:
                self._packing.release()

    def _small(self, spark: SparkSession) -> dict[str, int]:
        with self._lock:
            self._refresh(spark)
            return {name: about["bytes"] for name, about in self._files.items() if about["bytes"] < SMALL_FILE}

    def pack(self, spark: SparkSession) -> None:
        """Rewrite small files as larger ones until at most one is left, and delete those that this object wrote.

        Replaced files of earlier runs are no longer read but stay in storage.
        """
        with self._packing:
            while self._pack_small(spark):
                pass

    def _pack_small(self, spark: SparkSession) -> bool:
        """Rewrite the files that are small now; False if there was nothing to do or another writer did it."""
        small = self._small(spark)
        if len(small) < 2:
            return False
        parts = min(max(1, sum(small.values()) // PACKED_FILE), len(small) - 1)
        files = self._write(self._open(spark, list(small)).repartition(parts))
        if not self._commit(spark, {name: {"bytes": size} for name, size in files.items()}, instead_of=list(small)):
            return False
        for name in self._written & set(small):
            delete_file(spark, f"{self.root}/{name}")
        self._written -= set(small)
        return True

    def _open(self, spark: SparkSession, files: Sequence[str]) -> DataFrame:
        named = T.StructType([*self.schema.fields, T.StructField("batch", T.StringType())])
        if not files:
            return spark.createDataFrame([], named)
        return spark.read.schema(named).parquet(*(f"{self.root}/{name}" for name in sorted(files)))

    def read(self, spark: SparkSession, batch: str | int | None = None) -> DataFrame:
        """All rows, or those of one batch, with the ``batch`` of each."""
        with self._lock:
            self._refresh(spark)
            if batch is None:
                return self._open(spark, list(self._files))
            own = [name for name, about in self._files.items() if about.get("batch", str(batch)) == str(batch)]
            return self._open(spark, own).where(F.col("batch") == str(batch))


def append_batches(
    spark: SparkSession,
    table: BatchTable,
    initial: DataFrame,
    batches: Sequence[str],
    rows_of: Callable[[str], DataFrame],
    stop_after: int | None = None,
    at_once: int = 8,
) -> DataFrame:
    """Add ``initial`` and then each of ``batches`` to ``table``; returns all its rows.

    ``rows_of(batch)`` returns the rows of a batch. Those that the table holds
    already are left out. Batches do not depend on each other, so ``at_once`` of
    them are written side by side. ``stop_after`` ends the run after that many.
    """
    done = table.finished(spark)
    if "initial" not in done:
        table.append("initial", initial)
    pending = [b for b in batches if b not in done][:stop_after]
    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(lambda b: table.append(b, rows_of(b)), pending))
    return table.read(spark).drop("batch")

"""Delimited text whose quoted values can hold line breaks, read in parallel within each file.

Whether a line break ends a record depends on all quotes before it. A file is
therefore cut into ranges of bytes. One pass counts the quotes of each range, a
running total tells which ranges begin inside a quoted value, and a second pass
cuts every range into records. A record belongs to the range in which it starts, whose task reads on to
its end, so ranges can be cut anywhere.
"""

from __future__ import annotations

import csv
import uuid
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.session import list_sizes

#: Bytes of a file that one task reads, and of these at a time.
RANGE_BYTES, CHUNK_BYTES = 64 << 20, 4 << 20


def _chunks(file: str, start: int, end: int | None = None) -> Iterator[bytes]:
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(file)
    with store.open_input_file(path) as source:
        source.seek(start)
        while chunk := source.read(CHUNK_BYTES if end is None else min(CHUNK_BYTES, end - start)):
            yield chunk
            start += len(chunk)


def range_records(file: str, start: int, end: int, inside: bool) -> Iterator[tuple[int, bytes]]:
    """(place, record) of the records that start in bytes ``start`` to ``end``; ``inside`` tells whether a quoted value is open there."""
    at, held, skip = start, b"", False
    if start:
        skip = inside or next(_chunks(file, start - 1, start)) != b"\n"
    for chunk in _chunks(file, start):
        data = np.frombuffer(chunk, np.uint8)
        quotes = np.cumsum(data == ord('"')) + inside
        breaks = np.flatnonzero((data == ord("\n")) & (quotes % 2 == 0))
        inside, last = bool(quotes[-1] % 2), 0
        for stop in breaks.tolist():
            if not skip:
                yield at, (held + chunk[last:stop] if held else chunk[last:stop]).removesuffix(b"\r")
            at, held, last, skip = at + len(held) + stop + 1 - last, b"", stop + 1, False
            if at >= end:
                return
        held += chunk[last:]
    if held and not skip:
        yield at, held.removesuffix(b"\r")


def _count_quotes(batches):
    import pyarrow as pa

    for batch in batches:
        counts = [sum(c.count(b'"') for c in _chunks(r["file"], r["start"], r["end"])) for r in batch.to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], names=[*batch.schema.names, "quotes"])


def _cut_records(header: bool, blank: bool):
    def cut(batches):
        import pyarrow as pa

        for batch in batches:
            for r in batch.to_pylist():
                rows, size = [], 0
                for at, record in range_records(r["file"], r["start"], r["end"], r["inside"]):
                    if (header and at == 0) or not (record or blank):
                        continue
                    rows.append(record)
                    size += len(record)
                    if size > CHUNK_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()).cast(pa.string())], names=["record"])
                        rows, size = [], 0
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()).cast(pa.string())], names=["record"])

    return cut


def read_quoted_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    sep: str = ",",
    header: bool = True,
    options: dict | None = None,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read UTF-8 text with a double quote around values that hold ``sep``, quotes (doubled) or line breaks.

    ``path`` is a file, or a folder whose files each have a header. An empty value without quotes is
    NULL, a pair of quotes is empty text, and all other text returns unchanged.
    Without a schema every column is text, named by the first header. Blank lines
    are skipped unless there is only one column. Files must not be compressed and lie on
    storage that pyarrow can open.
    """
    sizes = {name: size for name, size in list_sizes(spark, path).items() if name[0] not in "_."}
    single = list(sizes) == [path.rstrip("/").rpartition("/")[2]]
    files = {path if single else f"{path}/{name}": size for name, size in sorted(sizes.items()) if size}
    if schema is None:
        if not header or not files:
            raise ValueError("a schema is needed where no header names the columns")
        _, first = next(range_records(next(iter(files)), 0, 1, False))
        schema = T.StructType([T.StructField(name, T.StringType()) for name in next(csv.reader([first.decode()], delimiter=sep))])
    ranges = [(i, file, start, min(start + range_bytes, size)) for i, (file, size, start) in enumerate((f, n, s) for f, n in files.items() for s in range(0, n, range_bytes))]
    if not ranges:
        return spark.createDataFrame([], schema)
    kind = "number int, file string, start long, end long"
    each = lambda table: table.repartitionById(len(ranges), "number")
    counted = each(spark.createDataFrame(ranges, kind)).mapInArrow(_count_quotes, f"{kind}, quotes long")
    # One small row for each range, so a task can hold those of a whole file.
    before = F.coalesce(F.sum("quotes").over(Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    known = each(counted.withColumn("inside", before % 2 == 1).select("number", "file", "start", "end", "inside"))
    records = known.mapInArrow(_cut_records(header, len(schema) == 1), "record string")
    # No text equals the mark for NULL, which differs in every run.
    reading = {
        "sep": sep, "escape": '"', "multiLine": "true", "nullValue": uuid.uuid4().hex, "emptyValue": "", "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", **(options or {}),
    }
    columns = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema)
    return records.select(F.from_csv("record", columns, reading).alias("row")).select("row.*")

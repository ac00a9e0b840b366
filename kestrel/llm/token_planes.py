"""Token files of bit planes.

A file holds the ids of many documents in a row, cut into blocks of a fixed
number of ids. Each block is transposed: plane k holds bit (or byte) k of every
id of the block, and each plane is compressed on its own. High planes of a
vocabulary are nearly constant and almost vanish.

Layout: the compressed planes of all blocks; then, compressed, the chunk index
(per block: position, number of ids, number of planes; then all plane sizes)
and the document table (ids and lengths); last the footer of six 64-bit numbers
and the mark ``KPLANES1``. A reader can fetch any block through the index.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.storage import new_file, open_file, small_batches, stored
from kestrel.llm.tokens import SLICE_BYTES, WordEncoder
from kestrel.llm.words import text_slices

MARK = b"KPLANES1"
BLOCK_IDS = 1 << 16
_FOOTER = "<6q"


def split_planes(ids: np.ndarray, unit: int) -> list[bytes]:
    """The planes of ``ids`` (uint32), lowest first: one bit each for ``unit`` 1, one byte each for 8."""
    planes = max(1, -(-int(ids.max(initial=0)).bit_length() // unit))
    if unit == 8:
        return [(ids >> np.uint32(8 * k)).astype(np.uint8).tobytes() for k in range(planes)]
    return [np.packbits((ids >> np.uint32(k)).astype(np.uint8) & 1).tobytes() for k in range(planes)]


def join_planes(planes: list[bytes], count: int, unit: int) -> np.ndarray:
    """The ids that ``split_planes`` took apart."""
    ids = np.zeros(count, np.uint32)
    for k, plane in enumerate(planes):
        part = np.frombuffer(plane, np.uint8)
        if unit == 1:
            part = np.unpackbits(part, count=count)
        ids |= part.astype(np.uint32) << np.uint32(unit * k)
    return ids


class PlaneWriter:
    """Writes one token file; ``add`` takes any number of documents at a time."""

    def __init__(self, out, unit: int = 1, block_ids: int = BLOCK_IDS, level: int = 1):
        import zstandard

        self._out, self._unit, self._block = out, unit, block_ids
        self._pack = zstandard.ZstdCompressor(level=level).compress
        self._rest: list[np.ndarray] = []
        self._waiting = self._position = 0
        self._chunks: list[tuple[int, int, int]] = []
        self._sizes: list[int] = []
        self._docs: list[np.ndarray] = []
        self._lengths: list[np.ndarray] = []

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        self._docs.append(doc_ids)
        self._lengths.append(lengths)
        self._rest.append(ids)
        self._waiting += len(ids)
        if self._waiting >= self._block:
            ids = np.concatenate(self._rest)
            whole = len(ids) // self._block * self._block
            for lo in range(0, whole, self._block):
                self._write(ids[lo : lo + self._block])
            self._rest, self._waiting = [ids[whole:].copy()], len(ids) - whole

    def _write(self, ids: np.ndarray) -> None:
        planes = [self._pack(p) for p in split_planes(ids, self._unit)]
        self._chunks.append((self._position, len(ids), len(planes)))
        self._sizes += map(len, planes)
        for p in planes:
            self._out.write(p)
            self._position += len(p)

    def close(self) -> tuple[int, int]:
        """Write what is left, the index and the footer; returns the number of documents and of ids."""
        if self._waiting:
            self._write(np.concatenate(self._rest))
        index = np.concatenate([np.array(self._chunks, "<i8").reshape(-1), np.array(self._sizes, "<i8")])
        docs = np.concatenate([np.zeros(0, "<i8"), *self._docs]).astype("<i8")
        lengths = np.concatenate([np.zeros(0, "<i8"), *self._lengths]).astype("<i8")
        index_bytes, doc_bytes = self._pack(index.tobytes()), self._pack(docs.tobytes() + lengths.tobytes())
        self._out.write(index_bytes)
        self._out.write(doc_bytes)
        self._out.write(struct.pack(_FOOTER, self._unit, self._position, len(index_bytes), len(doc_bytes), len(self._chunks), len(docs)))
        self._out.write(MARK)
        self._out.close()
        return len(docs), int(lengths.sum())


def read_planes(source) -> Iterator[tuple[int, np.ndarray]]:
    """The documents of one token file in order, as (doc_id, ids); holds a block and a document at a time."""
    import zstandard

    unpack = zstandard.ZstdDecompressor().decompress
    end = source.size() - len(MARK) - struct.calcsize(_FOOTER)
    source.seek(end)
    unit, position, index_size, doc_size, chunks, docs = struct.unpack(_FOOTER, source.read(struct.calcsize(_FOOTER)))
    if source.read(len(MARK)) != MARK:
        raise ValueError("not a token file of bit planes")
    source.seek(position)
    index = np.frombuffer(unpack(source.read(index_size)), "<i8")
    table = np.frombuffer(unpack(source.read(doc_size)), "<i8")
    sizes, at, chunk = index[3 * chunks :], 0, 0
    held, have = [np.zeros(0, np.uint32)], 0
    for doc_id, length in zip(table[:docs].tolist(), table[docs:].tolist()):
        while have < length:
            where, count, planes = index[3 * chunk : 3 * chunk + 3].tolist()
            source.seek(where)
            parts = [unpack(source.read(int(n))) for n in sizes[at : at + planes]]
            held.append(join_planes(parts, count, unit))
            at, chunk, have = at + planes, chunk + 1, have + count
        ids = np.concatenate(held) if len(held) > 1 else held[0]
        yield doc_id, ids[:length]
        held, have = [ids[length:]], have - length


def write_token_planes(
    docs: DataFrame, folder: str, tokenizer: str, end: int, spaced: bool = True, unit: int = 1, block_ids: int = BLOCK_IDS
) -> DataFrame:
    """Encode the texts of ``docs`` (doc_id, text) and write them as token files under ``folder`` in doc_id order.

    Returns the list of files: address, first doc_id, documents, ids, and
    ``start``, the number of ids in all files before it. A null text counts as
    empty and holds only ``end``. An empty table gives no files.
    """

    def write(batches):
        import pyarrow as pa

        encoder, writer, first = WordEncoder(tokenizer, spaced), None, None
        for batch in batches:
            ids_of = batch.column(0).to_numpy(zero_copy_only=False)
            for lo, hi, texts in text_slices(batch.column(1), SLICE_BYTES):
                if writer is None:
                    out, address = new_file(folder, ".planes")
                    writer, first = PlaneWriter(out, unit, block_ids), int(ids_of[0])
                ids, lengths = encoder.encode(texts, end)
                writer.add(ids_of[lo:hi], ids, lengths)
        if writer is not None:
            documents, total = writer.close()
            yield pa.RecordBatch.from_pydict({"file": [address], "first_doc": [first], "documents": [documents], "ids": [total]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    with small_batches(docs.sparkSession):
        files = stored(ordered.mapInArrow(write, "file string, first_doc long, documents long, ids long"), "token-files")
    # One row per file: the running total over the list is small however many ids the files hold.
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_token_planes(files: DataFrame) -> DataFrame:
    """Read token files back: doc_id, start (ids of all documents before it), n_tokens, ids (little-endian uint32)."""

    def read(batches):
        import pyarrow as pa

        def batch(rows):
            doc_ids, starts, sizes, ids = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "start", "n_tokens", "ids"],
            )

        for given in batches:
            for row in given.to_pylist():
                start, rows, held = row["start"], [], 0
                with open_file(row["file"]) as source:
                    for doc_id, ids in read_planes(source):
                        rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes()))
                        start, held = start + len(ids), held + len(ids)
                        if held > 2_000_000:
                            yield batch(rows)
                            rows, held = [], 0
                if rows:
                    yield batch(rows)

    spread = files.select("file", "start").repartitionByRange(max(1, files.count()), "start")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_plane_digests(documents: DataFrame, tokenizer: str, folder: str, end: int = 2) -> DataFrame:
    """Write ``documents`` as token files under ``folder``, read them back and return each document's place and checksum."""
    files = write_token_planes(documents, folder, tokenizer, end)
    return read_token_planes(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

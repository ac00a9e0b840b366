"""Packing token sequences into fixed-size rows.

The lengths of all pieces form a histogram with at most ``capacity`` entries,
whatever the number of documents. The packing is decided on that histogram:

1. Dominance reduction. A set of pieces that fills a row at least as well as
   any other set holding the same piece could is fixed for good: a piece and
   its exact complement, a piece that nothing fits beside, and a piece with its
   largest partner where no two others fit.
2. Best fit decreasing for what is left, for all pieces of one length at a time.

The decision is a list of assignments "pieces number a to b of length L go to
rows s onwards, at offset o", which every task applies to its own pieces.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.storage import small_batches, stored
from kestrel.llm.tokens import SLICE_BYTES, WordEncoder
from kestrel.llm.words import text_slices

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


class Assignment(NamedTuple):
    """Pieces ``first`` onwards of one length fill ``rows`` rows from ``row`` on, ``per_row`` in each, from ``offset``."""

    length: int
    first: int
    per_row: int
    rows: int
    row: int
    offset: int


class _Plan:
    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = {n: c for n, c in counts.items() if c > 0}
        self.used = dict.fromkeys(self.left, 0)
        self.rows = 0
        self.out: list[Assignment] = []

    def place(self, length: int, per_row: int, rows: int, row: int, offset: int) -> None:
        self.out.append(Assignment(length, self.used[length], per_row, rows, row, offset))
        self.used[length] += per_row * rows
        self.left[length] -= per_row * rows
        if not self.left[length]:
            del self.left[length]

    def fix(self, lengths: list[int], rows: int) -> None:
        """Close ``rows`` rows that hold one piece of each length."""
        offset = 0
        for n in lengths:
            self.place(n, 1, rows, self.rows, offset)
            offset += n
        self.rows += rows


def _reduce(plan: _Plan) -> None:
    """Fix every set that dominates its alternatives, longest pieces first."""
    left, capacity = plan.left, plan.capacity
    for n in sorted(left, reverse=True):
        if n == capacity and n in left:
            plan.fix([n], left[n])
        partner = capacity - n
        if n in left and partner in left:
            pairs = left[n] // 2 if partner == n else min(left[n], left[partner])
            if pairs and partner == n:
                # Two of one length in a row: a single assignment with two per row.
                plan.place(n, 2, pairs, plan.rows, 0)
                plan.rows += pairs
            elif pairs:
                plan.fix([n, partner], pairs)
    lengths = sorted(left)
    low, high = 0, len(lengths) - 1
    while high >= 0:
        n = lengths[high]
        if n not in left:
            high -= 1
            continue
        while low < high and lengths[low] not in left:
            low += 1
        smallest = lengths[low]
        own = left[n] - 1 if smallest == n else left[smallest]
        if n + smallest > capacity or (smallest == n and not own):
            plan.fix([n], left[n])
            continue
        following = smallest if own > 1 else next((m for m in lengths[low + 1 : high + 1] if left.get(m, 0) - (m == n) > 0), None)
        if following is not None and n + smallest + following <= capacity:
            return  # two others fit beside the longest piece: nothing more is proven
        fits = next(m for m in reversed(lengths[: high + 1]) if m in left and m + n <= capacity and left[m] - (m == n) > 0)
        if fits == n:
            plan.place(n, 2, pairs := left[n] // 2, plan.rows, 0)
            plan.rows += pairs
        else:
            plan.fix([n, fits], min(left[n], left[fits]))


def _best_fit(plan: _Plan) -> None:
    """Best fit decreasing; rows with the same free space are handled as one range."""
    free: dict[int, list[tuple[int, int]]] = {}

    def give(space: int, row: int, rows: int) -> None:
        if space and rows:
            free.setdefault(space, []).append((row, rows))

    for n in sorted(plan.left, reverse=True):
        for space in sorted(s for s in free if s >= n):
            if n not in plan.left:
                break
            ranges = free.pop(space)
            while ranges and n in plan.left:
                row, rows = ranges.pop()
                each, have = space // n, plan.left[n]
                full = min(rows, have // each)
                offset = plan.capacity - space
                if full:
                    plan.place(n, each, full, row, offset)
                    give(space - each * n, row, full)
                if full < rows:
                    rest = have - full * each
                    if rest:
                        plan.place(n, rest, 1, row + full, offset)
                        give(space - rest * n, row + full, 1)
                        full += 1
                    if full < rows:
                        ranges.append((row + full, rows - full))
                        break
            if ranges:
                free.setdefault(space, []).extend(ranges)
        if n in plan.left:
            each, have = plan.capacity // n, plan.left[n]
            full, rest = divmod(have, each)
            if full:
                plan.place(n, each, full, plan.rows, 0)
                give(plan.capacity - each * n, plan.rows, full)
                plan.rows += full
            if rest:
                plan.place(n, rest, 1, plan.rows, 0)
                give(plan.capacity - rest * n, plan.rows, 1)
                plan.rows += 1


def plan_rows(counts: dict[int, int], capacity: int) -> tuple[list[Assignment], int]:
    """Pack ``counts`` pieces of each length (1 to ``capacity``); returns the assignments and the number of rows."""
    plan = _Plan(counts, capacity)
    _reduce(plan)
    _best_fit(plan)
    return plan.out, plan.rows


def cut_pieces(docs: DataFrame, tokenizer: str, end: int, capacity: int, spaced: bool = False) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and cut only documents longer than ``capacity`` ids into pieces of that size.

    ``part`` and ``nth`` number the pieces of each length within the task that
    made them; store the result before using them.
    """

    def cut(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        encoder, part, seen = WordEncoder(tokenizer, spaced), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            doc_ids = batch.column(0).to_numpy(zero_copy_only=False)
            for lo, hi, texts in text_slices(batch.column(1), SLICE_BYTES):
                ids, lengths = encoder.encode(texts, end)
                pieces = -(-lengths // capacity)
                doc = np.repeat(np.arange(hi - lo), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(lengths[doc] - start, capacity)
                at = (np.cumsum(lengths) - lengths)[doc] + start
                raw = memoryview(ids.astype("<u4")).cast("B")
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
                order = np.argsort(length, kind="stable")
                in_order = length[order]
                first = np.searchsorted(in_order, in_order)
                nth = np.empty(len(length), np.int64)
                nth[order] = np.arange(len(length)) - first + seen[in_order]
                seen += np.bincount(length, minlength=capacity + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids[lo:hi][doc], pa.int64()),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()),
                        pa.array(sums, pa.int64()),
                        pa.array(np.full(len(doc), part), pa.int32()),
                        pa.array(nth, pa.int64()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"],
                )

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece of a stored ``cut_pieces`` table its ``sequence_id`` and ``offset``.

    Rows are filled without gaps. An empty table gives an empty result.
    """
    per_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = stored(per_part.withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-counts")
    # At most ``capacity`` rows reach the driver, and the plan stays within a few entries for each.
    counts = {r["length"]: r["n"] for r in bases.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(sorted(plan_rows(counts, capacity)[0]), np.int64).reshape(-1, 6)
    wide = np.int64(1) << 44  # more pieces of one length than any table holds
    keys = plan[:, 0] * wide + plan[:, 1]

    def place(batches):
        import pyarrow as pa

        for batch in batches:
            table = {n: batch.column(n) for n in batch.schema.names}
            length = table["length"].to_numpy(zero_copy_only=False)
            rank = table.pop("base").to_numpy(zero_copy_only=False) + table.pop("nth").to_numpy(zero_copy_only=False)
            at = plan[np.searchsorted(keys, length * wide + rank, side="right") - 1]
            row, slot = np.divmod(rank - at[:, 1], at[:, 2])
            table["sequence_id"] = pa.array(at[:, 4] + row, pa.int64())
            table["offset"] = pa.array(at[:, 5] + slot * length, pa.int64())
            yield pa.RecordBatch.from_pydict(table)

    ranked = pieces.join(bases.select("part", "length", "base"), ["part", "length"])
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "nth", "base")
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, end: int = 1, capacity: int = 4096) -> DataFrame:
    """Pack all ``docs`` (doc_id, text; null text: empty) into as few sequences of ``capacity`` tokens as the plan finds."""
    with small_batches(docs.sparkSession):
        pieces = stored(cut_pieces(docs, tokenizer, end, capacity), "pieces")
    return pack(pieces, capacity)

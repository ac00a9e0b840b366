"""Near-duplicate groups by SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints that differ in at most two bits are linked. Four blocks of 16 bits
leave at least two blocks equal between linked fingerprints, so every link shows
up in a bucket of fingerprints that share two blocks. Within a bucket the
fingerprints are sorted by Gray rank, which puts similar ones side by side, and
runs of them form the nodes of a tree. A node holds the bits on which all its
members agree, without those its parent holds already. A search adds up the
differences from the root down and drops a whole node once there are too many.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.storage import stored

SHINGLE_WORDS = 3
MOST_BITS = 2
#: Buckets with more fingerprints are split by further bits, after which 2**16 is the most a bucket can hold.
BUCKET_ROWS = 1 << 16
_FAN = 8


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, A-Z in lower case; zero without words."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined, width = b" ".join(words), min(width, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in spans], ">u8")
    ones = sum(
        np.unpackbits(hashes[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        for i in range(0, len(hashes), 65536)
    )
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a signed long) of every whole text of ``docs``; a null text counts as empty."""

    def hashed(batches):
        import pyarrow as pa

        for batch in batches:
            found = np.array([fingerprint(t.as_py(), width) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each 64-bit code in the Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A forest over fingerprints sorted by bucket and Gray rank, one tree for each bucket."""

    def __init__(self, codes: np.ndarray, bucket: np.ndarray):
        self.codes = codes
        # Each level: the agreed bits (mask), their values, the first child, the number of children, the last leaf.
        mask, value = np.full(len(codes), ~np.uint64(0)), codes
        first, size, last = np.arange(len(codes)), np.zeros(len(codes), np.int64), np.arange(len(codes))
        self.levels = [(mask, value, first, size, last)]
        while True:
            start = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
            if len(start) == len(bucket) and len(self.levels) > 1:
                break
            within = np.arange(len(bucket)) - np.repeat(start, np.diff(np.append(start, len(bucket))))
            first = np.flatnonzero(within % _FAN == 0)
            both, either = np.bitwise_and.reduceat(value, first), np.bitwise_or.reduceat(value, first)
            mask = np.bitwise_and.reduceat(mask, first) & ~(both ^ either)
            size = np.diff(np.append(first, len(bucket)))
            last, value, bucket = last[first + size - 1], both & mask, bucket[first]
            self.levels.append((mask, value, first, size, last))
        self.root = np.repeat(np.arange(len(bucket)), np.diff(np.concatenate([[-1], last])))

    def links(self, lo: int, hi: int, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (i, j), lo <= i < hi, i < j, in one bucket whose codes differ in at most ``most`` bits."""
        query, node = np.arange(lo, hi), self.root[lo:hi]
        above, differ = np.zeros(hi - lo, np.uint64), np.zeros(hi - lo, np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            mask, value, first, size, last = self.levels[level]
            fresh = mask[node] & ~above
            differ = differ + np.bitwise_count((self.codes[query] ^ value[node]) & fresh)
            keep = (differ <= most) & (last[node] > query)
            query, node, differ = query[keep], node[keep], differ[keep]
            if level:
                times = size[node]
                above = np.repeat(mask[node], times)
                step = np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times)
                query, differ, node = np.repeat(query, times), np.repeat(differ, times), np.repeat(first[node], times) + step
        return query, node


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of linked positions in ``label``, which holds the smallest position of each group."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]


def _block_keys(code: Column, low: int, width: int, shared: Column) -> Column:
    """One key for each two of the four ``width``-bit blocks of ``code`` from bit ``low`` on, joined with ``shared``."""
    blocks = [F.shiftrightunsigned(code, low + width * k).bitwiseAND((1 << width) - 1) for k in range(4)]
    return F.array(
        *(F.struct(shared.alias("outer"), F.lit(i).alias("kind"), F.shiftleft(blocks[a], width).bitwiseOR(blocks[b]).alias("bits")) for i, (a, b) in enumerate(combinations(range(4), 2)))
    )


def _other_half(code: Column, kind: Column) -> Column:
    """The 32 bits of ``code`` outside the two blocks that key ``kind`` shares."""
    blocks = [F.shiftrightunsigned(code, 16 * k).bitwiseAND(0xFFFF) for k in range(4)]
    rest = [[k for k in range(4) if k not in pair] for pair in combinations(range(4), 2)]
    return reduce(
        lambda found, i: found.when(kind == i, F.shiftleft(blocks[rest[i][0]], 16).bitwiseOR(blocks[rest[i][1]])),
        range(1, 6),
        F.when(kind == 0, F.shiftleft(blocks[rest[0][0]], 16).bitwiseOR(blocks[rest[0][1]])),
    )


def near_links(codes: DataFrame, most: int = MOST_BITS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (a, b) that join all ids of ``codes`` (distinct fingerprint, node) whose fingerprints differ in ``most`` bits or fewer.

    At most one link per fingerprint and bucket: enough to connect what belongs
    together, not every pair. ``most`` can be 0, 1 or 2.
    """
    if not 0 <= most <= 2:
        raise ValueError("two equal blocks of four are certain only for up to two differing bits")
    keyed = codes.select("fingerprint", "node", F.explode(_block_keys(F.col("fingerprint"), 0, 16, F.lit(0).cast("long"))).alias("key"))
    full = stored(keyed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > bucket_rows).select("key"), "full-buckets")
    if not full.isEmpty():
        half = _other_half(F.col("fingerprint"), F.col("key.kind"))
        outer = F.col("key.bits") * 8 + F.col("key.kind") + 1
        finer = keyed.join(full, "key", "left_semi").select("fingerprint", "node", F.explode(_block_keys(half, 0, 8, outer)).alias("key"))
        keyed = keyed.join(full, "key", "left_anti").select("fingerprint", "node", "key").union(finer)

    def search(batches):
        import pyarrow as pa

        def linked(rows: np.ndarray):
            """rows: outer, kind, bits, fingerprint, node, in key order and whole buckets."""
            change = (rows[1:, :3] != rows[:-1, :3]).any(axis=1)
            bucket = np.concatenate([[0], np.cumsum(change)])
            shared = np.bincount(bucket)[bucket] > 1
            bucket, rows = bucket[shared], rows[shared]
            if not len(rows):
                return None
            order = np.lexsort([gray_rank(rows[:, 3].view(np.uint64)), bucket])
            bucket, found, node = bucket[order], rows[order, 3].copy().view(np.uint64), rows[order, 4]
            index, label = GrayIndex(found, bucket), np.arange(len(found))
            for lo in range(0, len(found), 2048):
                _join(label, *index.links(lo, min(lo + 2048, len(found)), most))
            tied = label != np.arange(len(found))
            return pa.RecordBatch.from_arrays([pa.array(node[tied]), pa.array(node[label[tied]])], names=["a", "b"])

        held: list[np.ndarray] = []
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], axis=1)
            if not len(rows):
                continue
            new = (rows[:, :3] != rows[-1, :3]).any(axis=1)
            whole = int(np.flatnonzero(new)[-1]) + 1 if new.any() else 0
            if whole or held and (held[-1][-1, :3] != rows[0, :3]).any():
                if (out := linked(np.concatenate([*held, rows[:whole]]))) is not None:
                    yield out
                held = []
            held.append(rows[whole:])
        if held and (out := linked(np.concatenate(held))) is not None:
            yield out

    columns = ["outer", "kind", "bits"]
    flat = keyed.select("key.*", "fingerprint", "node").repartition(*columns).sortWithinPartitions(*columns)
    return flat.mapInArrow(search, "a long, b long")


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, most: int = MOST_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id reachable over links, of every document.

    Documents without words have fingerprint zero and are linked like any other.
    """
    found = stored(fingerprints(docs, width), "fingerprints")
    codes = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "codes")
    groups = connected_components(near_links(codes, most))
    named = stored(
        codes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id")), "groups"
    )
    return found.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

"""A trie over conversations: every distinct sequence of first turns with what hangs below it.

A turn is held as a fixed-size code, and a conversation as the row of its
turns' codes. Spark sorts these rows over all tasks, longer ones before their own
beginnings. Each task then reads its range in blocks: a matrix of turn numbers,
padded to the longest row, whose columns tell where a row departs from the one
before it. A node is a run of rows that agree in their first columns, so its
figures are sums over that run. Only the nodes on the first and the last row of
a block can reach into other blocks; their figures are added up afterwards.
"""

from __future__ import annotations

from hashlib import blake2b, sha256

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.storage import stored
from kestrel.session import shuffle_parts

#: Bytes of a turn's code: a digest of role and text, then the text's length in code points.
CODE_BYTES = 20
#: Most cells of a block's matrix; a longer conversation is a block of its own.
BLOCK_CELLS = 1_000_000

_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_PIECES = (
    "block long, slot int, parent_slot int, key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends binary, first_row binary, last_row binary"
)


def turn_paths(turns: DataFrame) -> DataFrame:
    """conv_id and path of every conversation in ``turns`` (conv_id, turn, role, text): its turns' codes in a row.

    Turns are ordered by their number, null first; equal numbers by role and
    the beginning of the text. A null role or text counts as empty. A path must fit in a row of
    Spark, which allows some 100 million turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    code = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)), F.lpad(F.hex(F.length(text)), 8, "0"))
    one = F.struct(F.col("turn"), role.alias("role"), F.substring(text, 1, 64).alias("start"), code.alias("code"))
    in_order = F.transform(F.sort_array(F.collect_list("one")), lambda t: t["code"])
    return turns.select("conv_id", one.alias("one")).groupBy("conv_id").agg(F.unhex(F.array_join(in_order, "")).alias("path"))


def _keys(path: bytes) -> list[bytes]:
    """A name for each beginning of ``path``, the empty one first."""
    digest, found = blake2b(digest_size=16), []
    for at in range(0, len(path) + 1, CODE_BYTES):
        found.append(digest.digest())
        digest.update(path[at : at + CODE_BYTES])
    return found


def _shared(a: bytes, b: bytes) -> int:
    """The number of first turns that two paths share."""
    n = min(len(a), len(b)) // CODE_BYTES
    apart = np.frombuffer(a, np.uint8, n * CODE_BYTES) != np.frombuffer(b, np.uint8, n * CODE_BYTES)
    return int(apart.argmax()) // CODE_BYTES if apart.any() else n


def _lengths(path: bytes) -> np.ndarray:
    return np.frombuffer(path, np.uint8).reshape(-1, CODE_BYTES)[:, -4:].copy().view(">u4")[:, 0].astype(np.int64)


def _joined(ids: np.ndarray) -> bytes:
    return ",".join(map(str, ids.tolist())).encode()


def block_nodes(conv_ids: np.ndarray, paths: list[bytes], before: bytes | None) -> dict[str, list]:
    """The nodes of consecutive conversations as columns; ``before`` is the path that precedes them, if any.

    A node on the first or last row may go on in another block. It has a
    ``slot``, a ``key`` and the plain list of its ``ends``; others have the list's SHA-256.
    """
    lens = np.array([len(p) // CODE_BYTES for p in paths], np.int64)
    width = int(lens.max())
    inside = np.arange(width) < lens[:, None]
    codes = np.frombuffer(b"".join(paths), f"V{CODE_BYTES}")
    turns = np.full((len(paths), width), len(codes), np.int64)  # padding sorts behind every turn
    turns[inside] = np.unique(codes, return_inverse=True)[1]
    order = np.lexsort([conv_ids, *turns.T[::-1]])
    conv_ids, lens, turns, inside = conv_ids[order], lens[order], turns[order], inside[order]
    first, last = paths[order[0]], paths[order[-1]]
    sizes = np.zeros((len(paths), width + 1), np.int64)
    sizes[:, 1:][inside] = np.concatenate([_lengths(paths[i]) for i in order])
    total = np.cumsum(sizes, axis=1)

    # departs[i, d]: row i differs from the row before it within its first d + 1 turns.
    departs = np.ones((len(paths), width), bool)
    departs[1:] = np.logical_or.accumulate(turns[1:] != turns[:-1], axis=1)
    shared = np.minimum((~departs).sum(axis=1), lens)
    shared[0] = -1 if before is None else _shared(before, first)
    kept = np.take_along_axis(total, np.maximum(shared, 0)[:, None], 1)[:, 0]

    out: dict[str, list] = {name.split()[0]: [] for name in _PIECES.split(", ")}
    first_keys, last_keys = _keys(first), _keys(last)
    above = slots = node_of_above = None
    for depth in range(width + 1):
        rows = np.flatnonzero(lens >= depth)
        new = departs[rows, depth - 1].copy() if depth else np.zeros(len(rows), bool)
        new[0] = True
        start = np.flatnonzero(new)
        node_of = np.zeros(len(paths), np.int64)
        node_of[rows] = np.cumsum(new) - 1
        least = np.minimum.reduceat(conv_ids[rows], start)
        part = {
            "n_convs": np.diff(np.append(start, len(rows))),
            "n_children": np.add.reduceat(((shared <= depth) & (lens > depth))[rows].astype(np.int64), start),
            "n_leaves": np.add.reduceat((shared < lens)[rows].astype(np.int64), start),
            "saved_tokens": np.add.reduceat(np.where(shared >= depth, kept - total[:, max(depth - 1, 0)], 0)[rows], start),
        }
        on_first = node_of[0] if lens[0] >= depth else -1
        on_last = node_of[-1] if lens[-1] >= depth else -1
        edge = {int(n): k for n, k in ((on_first, first_keys), (on_last, last_keys)) if n >= 0}
        ending = rows[lens[rows] == depth]
        cut = np.searchsorted(node_of[ending], np.arange(len(start) + 1))
        ends = [_joined(conv_ids[ending[a:b]]) for a, b in zip(cut[:-1].tolist(), cut[1:].tolist())]
        slot = [2 * depth + (n != on_first) if n in edge else None for n in range(len(start))]
        parent = node_of_above[rows[start]].tolist() if depth else [None] * len(start)
        for name, values in part.items():
            out[name] += values.tolist()
        out["conv_id"] += least.tolist()
        out["depth"] += [depth] * len(start)
        out["slot"] += slot
        out["ends"] += [e if n in edge else sha256(e).digest() for n, e in enumerate(ends)]
        out["key"] += [edge[n][depth] if n in edge else None for n in range(len(start))]
        out["parent_key"] += [edge[n][depth - 1] if n in edge and depth else None for n in range(len(start))]
        out["parent_slot"] += [slots[p] if depth else None for p in parent]
        out["parent_conv_id"] += [int(above[p]) if depth and slots[p] is None else None for p in parent]
        above, slots, node_of_above = least, slot, node_of
    return out


def _blocks(lens: list[int]):
    """Ranges of rows whose padded matrix stays within the bound, or of one longer row."""
    lo, width = 0, 0
    for i, n in enumerate(lens):
        if i > lo and (i + 1 - lo) * (max(width, n) + 1) > BLOCK_CELLS:
            yield lo, i
            lo, width = i, 0
        width = max(width, n)
    if lo < len(lens):
        yield lo, len(lens)


def _range_nodes(batches):
    """The nodes of one task's range of sorted conversations, then a row with the range's first and last path."""
    import pyarrow as pa
    from pyspark import TaskContext

    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    schema = pa.schema([(name, types[kind]) for name, kind in (c.split() for c in _PIECES.split(", "))])
    block, first, last = TaskContext.get().partitionId() << 32, None, None
    for batch in batches:
        ids, paths = batch.column(0).to_numpy(), batch.column(1).to_pylist()
        for lo, hi in _blocks([len(p) // CODE_BYTES for p in paths]):
            found = block_nodes(ids[lo:hi], paths[lo:hi], last)
            found["block"] = [block] * len(found["depth"])
            found["first_row"] = found["last_row"] = [None] * len(found["depth"])
            yield pa.RecordBatch.from_pydict(found, schema=schema)
            first, last, block = paths[lo] if first is None else first, paths[hi - 1], block + 1
    if last is not None:
        edge = {name: [None] for name in schema.names} | {"block": [block], "first_row": [first], "last_row": [last]}
        yield pa.RecordBatch.from_pydict(edge, schema=schema)


def _corrections(batches):
    """What the nodes on a range's first path counted as new although the range before holds it already."""
    import pyarrow as pa

    for batch in batches:
        rows = []
        for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            keys, shared, n = _keys(path), _shared(path, before), len(path) // CODE_BYTES
            total = np.concatenate([[0], np.cumsum(_lengths(path))])
            rows += [
                (keys[d], d, -int(d < shared), -int(shared == n), int(total[shared] - total[max(d - 1, 0)])) for d in range(shared + 1)
            ]
        names = ["key", "depth", "n_children", "n_leaves", "saved_tokens"]
        columns = [list(c) for c in zip(*rows)] or [[]] * 5
        kinds = [pa.binary()] + [pa.int64()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _hashed_ends(batches):
    """The SHA-256 of each node's list of ends, whose parts arrive in order."""
    import pyarrow as pa

    key = digest = None
    for batch in batches:
        done = []
        for k, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if k == key:
                digest.update(b"," + part)
            else:
                if key is not None:
                    done.append((key, digest.digest()))
                key, digest = k, sha256(part)
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in done], pa.binary()) for i in (0, 1)], names=["key", "ends"])
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.digest()])], names=["key", "ends"])


def conversation_trie(paths: DataFrame) -> DataFrame:
    """The nodes of the trie over ``paths`` (conv_id, path), one row each.

    A node stands for a distinct sequence of first turns; the root, which has
    none, holds every conversation, also those without turns or with a null path.
    ``conv_id`` is its smallest member, ``parent_conv_id`` its parent's,
    ``n_convs``, ``n_children`` and ``n_leaves`` count members, children and childless nodes
    below (itself included), and ``saved_tokens`` adds up, over all nodes below and itself, the
    length of the last text times the members beyond the first. ``ends_sha256`` is
    the SHA-256 of the ids that end at the node, ascending and comma-joined. Each conv_id
    must occur once. Without conversations there is no node.
    """
    spark = paths.sparkSession
    rows = paths.select(F.col("conv_id").cast("long").alias("conv_id"), F.coalesce("path", F.lit(b"")).alias("path"))
    # The end mark sorts a conversation behind those that go on from it; the id splits groups of equal ones.
    order = [F.concat("path", F.lit(b"\xff" * CODE_BYTES)), F.col("conv_id")]
    dealt = rows.repartitionByRange(shuffle_parts(spark), *order).sortWithinPartitions(*order)
    pieces = stored(dealt.mapInArrow(_range_nodes, _PIECES), "trie-pieces")

    # One row per range, so ordering them in one task is cheap.
    ranges = Window.orderBy("block")
    edges = pieces.where("first_row IS NOT NULL").select("first_row", F.lag("last_row").over(ranges).alias("before"))
    late = edges.where("before IS NOT NULL").mapInArrow(
        _corrections, "key binary, depth long, n_children long, n_leaves long, saved_tokens long"
    )
    split = pieces.where("slot IS NOT NULL")
    sums = [F.sum(c).alias(c) for c in _SUMS]
    whole = (
        split.select("key", "parent_key", "depth", "conv_id", *_SUMS)
        .unionByName(late, allowMissingColumns=True)
        .groupBy("key", "depth")
        .agg(F.first("parent_key", True).alias("parent_key"), F.min("conv_id").alias("conv_id"), *sums)
    )
    parts = split.where("length(ends) > 0").select("key", "ends", "block").repartition("key").sortWithinPartitions("key", "block")
    ends = parts.select("key", "ends").mapInArrow(_hashed_ends, "key binary, ends binary")
    whole = stored(whole.join(ends, "key", "left"), "trie-split-nodes")

    names = ["conv_id", "depth", "parent_conv_id", *_SUMS]
    digest = F.lower(F.hex(F.coalesce("ends", F.lit(sha256(b"").digest())))).alias("ends_sha256")
    above = whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    upper = whole.join(above, "parent_key", "left").withColumn("parent_conv_id", F.col("above"))
    # A block names its own split nodes by slot, so children are matched within their block and no parent is hot.
    slots = split.select("key", "block", F.col("slot").alias("parent_slot")).join(whole.select("key", F.col("conv_id").alias("above")), "key")
    inner = pieces.where("slot IS NULL AND depth IS NOT NULL").join(slots.drop("key"), ["block", "parent_slot"], "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return upper.select(*names, digest).unionByName(inner.select(*names, digest))

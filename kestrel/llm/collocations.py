"""Collocations: phrases whose words occur together far more often than their parts suggest.

Each task counts the phrases of a block of text and turns the sorted result into
a weighted acyclic automaton, whose arcs are words and whose last arcs carry counts.
States with equal arcs are kept once. Automata are cut into ranges of the phrases'
hashed first two words, and each range is united over all tasks by summing weights.
Composing the automata with the parts of a phrase yields the parts' counts.

A phrase is frequent only if both phrases one word shorter are. Longer phrases
are therefore counted where a bitmap says that these may be frequent. The bitmap
has a fixed size; when it is full it spares less work but loses nothing.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.storage import stored
from kestrel.llm.words import text_slices
from kestrel.session import shuffle_parts

#: Words of a block, and different ones among them, after which its phrases are counted and sent off.
BLOCK_WORDS, BLOCK_VOCABULARY = 4_000_000, 500_000
#: Bits that tell which phrases may be frequent.
FILTER_BITS = 1 << 27
#: A part of this share of all words is looked up in several tasks; at most its inverse can have it.
COMMON_SHARE = 1e-4
_SPREAD = 64

# Bytes of a text: A-Z in lower case, and marks that end a piece as a byte that no text holds.
_END = b"\xff"
_BYTES = bytes(c + 32 if 65 <= c <= 90 else 255 if chr(c) in ".,;:!?\n\x0b\x0c\r" else c for c in range(256))


def _summed(phrases: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different rows of ``phrases`` in order, with their summed counts."""
    if not len(phrases):
        return phrases, counts
    base = int(phrases.max()) + 1
    if base ** phrases.shape[1] < 1 << 62:
        code = phrases[:, 0]
        for column in phrases.T[1:]:
            code = code * base + column
        order = np.argsort(code, kind="stable")
        code = code[order]
        start = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]]))
    else:
        order = np.lexsort(phrases.T[::-1])
        inner = phrases[order]
        start = np.flatnonzero(np.concatenate([[True], (inner[1:] != inner[:-1]).any(axis=1)]))
    return phrases[order[start]], np.add.reduceat(counts[order], start)


class CountAutomaton:
    """Maps phrases of one length to counts.

    ``levels`` holds for each word of a phrase the number of arcs of every
    state and all arcs as rows (word, next state); the last arcs hold the count instead.
    """

    def __init__(self, words: list[bytes], levels: list[tuple[np.ndarray, np.ndarray]]):
        self.words, self.levels = words, levels

    @classmethod
    def from_sorted(cls, phrases: np.ndarray, counts: np.ndarray, names: list[bytes]) -> CountAutomaton:
        """Build from different phrases in order, rows of numbers that ``names`` spells out.

        The states are finished in order from the last word on, and one whose arcs an earlier state has is replaced by it.
        """
        used, labels = np.unique(phrases, return_inverse=True)
        labels, values, levels = labels.reshape(phrases.shape).astype(np.int64), counts.astype(np.int64), []
        for depth in range(phrases.shape[1] - 1, -1, -1):
            before = labels[:, :depth]
            start = np.flatnonzero(np.concatenate([[True], (before[1:] != before[:-1]).any(axis=1)]))
            arcs = np.stack([labels[:, depth], values], axis=1).astype(np.uint32 if values.max() < 1 << 32 else np.int64)
            raw, width = arcs.tobytes(), arcs.itemsize * 2
            bounds = [*(start * width).tolist(), len(raw)]
            finished: dict[bytes, int] = {}
            states = [finished.setdefault(raw[a:b], len(finished)) for a, b in zip(bounds[:-1], bounds[1:])]
            sizes = np.fromiter(map(len, finished), np.int64, len(finished)) // width
            levels.insert(0, (sizes, np.frombuffer(b"".join(finished), arcs.dtype).reshape(-1, 2)))
            labels, values = before[start], np.array(states, np.int64)
        return cls([names[i] for i in used.tolist()], levels)

    def to_bytes(self) -> bytes:
        return pickle.dumps((b" ".join(self.words), self.levels), 5)

    @classmethod
    def from_bytes(cls, data: bytes) -> CountAutomaton:
        words, levels = pickle.loads(data)
        return cls(words.split(b" "), levels)

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """All phrases as rows of word numbers, and their counts."""
        found, state = np.zeros((1, 0), np.int64), np.zeros(1, np.int64)
        for sizes, arcs in self.levels:
            times = sizes[state]
            first = (np.cumsum(sizes) - sizes)[state] - (np.cumsum(times) - times)
            at = np.repeat(first, times) + np.arange(int(times.sum()))
            found = np.column_stack([np.repeat(found, times, axis=0), arcs[at, 0].astype(np.int64)])
            state = arcs[at, 1].astype(np.int64)
        return found, state

    def compose(self, asked: list[list[bytes]]) -> np.ndarray:
        """The count of each phrase in ``asked``, which all have the automaton's length; zero where it has none."""
        number = {w: i for i, w in enumerate(self.words)}
        labels = np.array([[number.get(w, -1) for w in phrase] for phrase in asked], np.int64).reshape(len(asked), len(self.levels))
        state, known = np.zeros(len(asked), np.int64), np.ones(len(asked), bool)
        for (sizes, arcs), label in zip(self.levels, labels.T):
            codes = np.repeat(np.arange(len(sizes)), sizes) * len(self.words) + arcs[:, 0]
            at = np.minimum(np.searchsorted(codes, state * len(self.words) + label), len(codes) - 1)
            known &= (label >= 0) & (codes[at] == state * len(self.words) + label)
            state = np.where(known, arcs[at, 1].astype(np.int64), 0)
        return state


def _mixed(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    found = (first ^ (first >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + then
    return found ^ (found >> np.uint64(32))


def _word_codes(words: list[bytes], lang: str) -> np.ndarray:
    from xxhash import xxh64_intdigest

    seed = xxh64_intdigest(lang.encode())
    return np.fromiter((xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))


class _Block:
    """The words of texts in several languages, numbered by first use; zero stands for the end of a piece."""

    def __init__(self):
        self.index: dict = defaultdict(count().__next__)
        self.index[_END]
        self.numbers: dict[str, list[np.ndarray]] = defaultdict(list)
        self.size = 0

    def add(self, lang: str, texts: list[str]) -> None:
        words = (_END.join(t.encode() for t in texts) + _END).translate(_BYTES).replace(_END, b" \xff ").split()
        self.numbers[lang].append(np.fromiter(map(self.index.__getitem__, words), np.int32, len(words)))
        self.size += len(words)

    def full(self) -> bool:
        return self.size > BLOCK_WORDS or len(self.index) > BLOCK_VOCABULARY

    def automata(self, sizes: tuple[int, ...], parts: int, frequent: np.ndarray | None):
        """(lang, size, part, automaton) for every range of phrases that the block holds."""
        names = list(self.index)
        for lang, numbers in self.numbers.items():
            words, codes = np.concatenate(numbers).astype(np.int64), _word_codes(names, lang)
            for size in sizes:
                at = np.arange(len(words) - size + 1)
                for i in range(size):
                    at = at[words[at + i] > 0]
                if frequent is not None:
                    for lead in (0, 1):
                        code = codes[words[at + lead]]
                        for i in range(1, size - 1):
                            code = _mixed(code, codes[words[at + lead + i]])
                        bit = code % np.uint64(FILTER_BITS)
                        at = at[(frequent[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0]
                found, counts = _summed(np.stack([words[at + i] for i in range(size)], axis=1), np.ones(len(at), np.int64))
                lead = codes[found[:, 0]] if size == 1 else _mixed(codes[found[:, 0]], codes[found[:, 1]])
                part = (lead % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(parts + 1)).tolist()
                for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    if a < b:
                        rows = order[a:b]
                        yield lang, size, p, CountAutomaton.from_sorted(found[rows], counts[rows], names).to_bytes()


def _count_blocks(sizes: tuple[int, ...], parts: int, frequent):
    def counted(batches):
        import pyarrow as pa

        def rows(block):
            filled = None if frequent is None else np.frombuffer(frequent.value, np.uint8)
            for row in block.automata(sizes, parts, filled):
                yield pa.RecordBatch.from_pydict(dict(zip(["lang", "size", "part", "automaton"], ([v] for v in row))), schema=schema)

        schema = pa.schema([("lang", pa.string()), ("size", pa.int32()), ("part", pa.int32()), ("automaton", pa.binary())])
        block = _Block()
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for lo, hi, texts in text_slices(batch.column(1)):
                by_lang = defaultdict(list)
                for lang, text in zip(langs[lo:hi], texts):
                    by_lang[lang].append(text)
                for lang, some in by_lang.items():
                    block.add(lang, some)
                if block.full():
                    yield from rows(block)
                    block = _Block()
        yield from rows(block)

    return counted


def _unite(least: int):
    """Sum the automata of one range; returns the phrases counted ``least`` times, and the count of all in a row without phrase."""

    def united(key, batches):
        import pyarrow as pa

        lang, size = key[0].as_py(), key[1].as_py()
        index: dict = defaultdict(count().__next__)
        found, waiting = [], 0
        for batch in batches:
            for data in batch.column("automaton"):
                automaton = CountAutomaton.from_bytes(data.as_py())
                numbers = np.fromiter(map(index.__getitem__, automaton.words), np.int64, len(automaton.words))
                phrases, counts = automaton.phrases()
                found.append((numbers[phrases], counts))
                waiting += len(counts)
                if waiting > 2_000_000:
                    found, waiting = [_summed(*map(np.concatenate, zip(*found)))], 0
        phrases, counts = _summed(*map(np.concatenate, zip(*found)))
        total = int(counts.sum())
        phrases, counts = phrases[counts >= least], counts[counts >= least]
        names = list(index)
        used, inner = np.unique(phrases, return_inverse=True)
        words = [names[i] for i in used.tolist()]
        code, inner = _word_codes(words, lang), inner.reshape(phrases.shape)
        codes = code[inner[:, 0]]
        for column in inner.T[1:]:
            codes = _mixed(codes, code[column])
        texts = [b" ".join([words[i] for i in row]).decode() for row in inner.tolist()]
        bits = (codes % np.uint64(FILTER_BITS)).astype(np.int64).tolist()
        columns = {
            "lang": [lang] * (len(texts) + 1), "size": [size] * (len(texts) + 1), "phrase": [None, *texts],
            "n": [total, *counts.tolist()], "bit": [None, *bits],
        }
        types = [pa.string(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_pydict(columns, schema=pa.schema(list(zip(columns, types))))

    # Annotations select the form that reads a group batch by batch.
    from collections.abc import Iterator

    import pyarrow as pa

    united.__annotations__ = {"key": tuple[pa.Scalar, ...], "batches": Iterator[pa.RecordBatch], "return": Iterator[pa.RecordBatch]}
    return united


def _filter_of(frequent: DataFrame) -> bytes:
    """A bitmap of the phrases in ``frequent``, built in pieces of 4 kB."""
    bit = F.col("bit") + 1
    pieces = frequent.groupBy(F.bitmap_bucket_number(bit).alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    found = np.zeros((FILTER_BITS >> 15, 4096), np.uint8)
    for row in pieces.collect():
        found[row["piece"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return found.tobytes()


def count_phrases(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """lang, size, phrase and n: how often each frequent phrase of up to ``longest`` words occurs in ``docs`` (lang, text).

    A row without phrase holds the count of all words of its language in its part of them (size 1).
    """
    spark = docs.sparkSession
    parts = shuffle_parts(spark)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text != ''")
    tables, last = [], None
    for sizes in ((1, 2), *((n,) for n in range(3, longest + 1))):
        frequent = None if last is None else spark.sparkContext.broadcast(_filter_of(last))
        blocks = texts.mapInArrow(_count_blocks(sizes, parts, frequent), "lang string, size int, part int, automaton binary")
        united = blocks.groupBy("lang", "size", "part").applyInArrow(_unite(least), "lang string, size int, phrase string, n long, bit long")
        tables.append(stored(united, "phrase-counts"))
        last = tables[-1].where(f"size = {sizes[-1]} AND phrase IS NOT NULL")
    found = tables[0]
    for table in tables[1:]:
        found = found.unionByName(table)
    return found.drop("bit")


def _compose(asked, counts):
    """Add to each row of ``asked`` the count of its ``part``."""
    import pyarrow as pa

    parts = [p.encode().split(b" ") for p in asked.column("part").to_pylist()]
    phrases, n = [p.encode().split(b" ") for p in counts.column("known").to_pylist()], counts.column("n").to_numpy()
    found = np.zeros(len(parts), np.int64)
    for size in {len(p) for p in parts}:
        rows, known = [i for i, p in enumerate(parts) if len(p) == size], [i for i, p in enumerate(phrases) if len(p) == size]
        if known:
            names = sorted({w for i in known for w in phrases[i]})
            number = {w: i for i, w in enumerate(names)}
            labels, total = _summed(np.array([[number[w] for w in phrases[i]] for i in known], np.int64), n[known])
            found[rows] = CountAutomaton.from_sorted(labels, total, names).compose([parts[i] for i in rows])
    return asked.select(["lang", "phrase", "a", "cut", "l"]).append_column("found", pa.array(found))


def _with_count(rows: DataFrame, part, counts: DataFrame, common: DataFrame) -> DataFrame:
    """Look up ``part`` of every row in ``counts``; rows that ask for common parts are dealt to several tasks."""
    wide = F.coalesce("wide", F.lit(False))
    asked = rows.withColumn("part", part).join(F.broadcast(common.withColumnRenamed("phrase", "part")), ["lang", "part"], "left")
    asked = asked.withColumn("copy", F.when(wide, F.pmod(F.xxhash64("phrase"), F.lit(_SPREAD)).cast("int")).otherwise(0))
    known = counts.join(F.broadcast(common), ["lang", "phrase"], "left")
    copies = F.when(wide, F.sequence(F.lit(0), F.lit(_SPREAD - 1))).otherwise(F.array(F.lit(0)))
    known = known.select("lang", "phrase", "n", F.explode(copies).alias("copy"))
    parts = shuffle_parts(rows.sparkSession)
    place = lambda name: F.pmod(F.xxhash64("lang", name, "copy"), F.lit(parts)).alias("place")
    left = asked.select("lang", "phrase", "a", "cut", "l", "part", "copy", place("part")).groupBy("lang", "place")
    # New names keep the columns of both sides apart, which come from one table.
    right = known.select(F.col("lang").alias("of"), F.col("phrase").alias("known"), "n", place("phrase").alias("at")).groupBy("of", "at")
    # Copies of a common part may meet in one place, where their counts must not add up.
    return left.cogroup(right).applyInArrow(
        lambda a, c: _compose(a, c.group_by(["known"]).aggregate([("n", "max")]).rename_columns(["known", "n"])),
        "lang string, phrase string, a long, cut int, l long, found long",
    )


def mine_collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (lang, text) by how tightly their words hold together.

    A phrase of 2 to ``longest`` words that occurs ``a`` times, at least ``least``, is cut in two after each word. With
    parts that occur ``l`` and ``r`` times, its score is the least floor(1000000 * a * a / (l * r)). A
    phrase is left out if a longer one with at least ``covered`` percent of its
    occurrences contains it. ``n`` counts all words of the language. Null and empty texts have no phrases; a null language
    is ``und``. Repeated rows count as often as they occur.
    """
    counted = count_phrases(docs, longest, least)
    totals = counted.where("phrase IS NULL AND size = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    known = counted.where("phrase IS NOT NULL")
    words = totals.agg(F.sum("n")).first()[0] or 0
    common = known.where(F.col("n") >= words * COMMON_SHARE).where(f"size < {longest}").select("lang", "phrase", F.lit(True).alias("wide"))

    phrases = known.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"))
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).withColumn("l", F.lit(None).cast("long"))
    pieces = F.split("phrase", " ")
    head = F.array_join(F.slice(pieces, F.lit(1), F.col("cut")), " ")
    tail = F.array_join(F.slice(pieces, F.col("cut") + 1, F.size(pieces)), " ")
    parts = known.where(f"size < {longest}")
    half = _with_count(cuts, head, parts, common).withColumn("l", F.col("found")).drop("found")
    rated = _with_count(half, tail, parts, common).withColumnRenamed("found", "r")
    whole = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r")}
    rated = rated.withColumns({f"_{c}": v for c, v in whole.items()}).withColumn("score", F.expr("(1000000 * _a * _a) div (_l * _r)"))
    best = rated.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("best")).select("lang", "phrase", "best.*")

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: F.array_join(F.slice(pieces, i, n), " "))))
    longer = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    kept = best.join(longer, ["lang", "phrase"], "left").where(F.col("within").isNull() | (100 * F.col("within") < covered * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

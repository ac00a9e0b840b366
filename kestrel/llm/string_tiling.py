"""Benchmark passages found in documents, also when their parts were reordered.

Texts that share a run of words with a benchmark item are compared with it by
greedy string tiling: the longest common run of words not yet used on either
side is marked again and again, until only shorter runs than the least length
are left. The share of the item's words that got marked is its coverage. Order
does not matter to it, so shuffled sentences are caught as well.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.storage import stored
from kestrel.llm.words import WordMemo, flat_words, text_batches

LEAST_WORDS = 5
LEAST_COVERAGE = 0.5
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SLOT_BITS = 24
#: Stands behind the last word of a short text; codes of words are odd.
_FILL = np.uint64(2)


#: Letters of scripts written without spaces: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff])")


def split_word(word: str) -> list[str]:
    """The letters and digits of ``word`` in lower case; each character of a script without spaces is a word of its own."""
    if not _UNSPACED.search(word):
        parts = ["".join(filter(str.isalnum, word)).lower()]
    else:
        # Vowel signs of these scripts are marks, not letters, and tell words apart.
        parts = ["".join(c for c in part if c.isalnum() or unicodedata.category(c)[0] == "M").lower() for part in _UNSPACED.split(word)]
    return [part for part in parts if part]


class _Codes(WordMemo):
    """64-bit codes of what ``split_word`` makes of distinct words: ``sizes`` codes from ``starts`` on for each."""

    def _forget(self) -> None:
        self.codes, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _add(self, words: list[str]) -> None:
        from xxhash import xxh64_intdigest

        split = [split_word(w) for w in words]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        self.starts = np.concatenate([self.starts, len(self.codes) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.codes = np.concatenate([self.codes, np.array([xxh64_intdigest(w) | 1 for ws in split for w in ws], np.uint64)])

    def sequences(self, texts: list[str | None], least: int) -> tuple[np.ndarray, np.ndarray]:
        """The codes of all texts' words in a row, words without letters or digits left out, and each text's count.

        A text of fewer than ``least`` words is filled up with ``_FILL``, so that it equals its exact copies only.
        """
        words, counts = flat_words(texts)
        numbers = self.numbers(words)
        sizes, text = self.sizes[numbers], np.repeat(np.arange(len(texts)), counts)
        at = np.arange(sizes.sum()) + np.repeat(self.starts[numbers] - np.cumsum(sizes) + sizes, sizes)
        codes, counts = self.codes[at], np.bincount(np.repeat(text, sizes), minlength=len(texts))
        lack = np.where(counts > 0, np.maximum(least - counts, 0), 0)
        return np.insert(codes, np.repeat(np.cumsum(counts), lack), _FILL), counts + lack


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """The Karp-Rabin hash of every ``width`` neighbours, from running sums modulo 2**64."""
    count = len(codes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    powers, undo = np.full(len(codes), _BASE, np.uint64), np.full(count, _INVERSE, np.uint64)
    powers[0] = undo[0] = 1
    np.cumprod(powers, out=powers)
    np.cumprod(undo, out=undo)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers)])
    return (sums[width:] - sums[:count]) * undo


def tile(item: np.ndarray, text: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Greedy string tiling: (place in item, place in text, length) of each tile of ``least`` words or more, longest first.

    Of several longest runs the first in the item goes to its first free place in the text.
    """
    free_a, free_b, tiles, longest = np.ones(len(item), bool), np.ones(len(text), bool), [], min(len(item), len(text))

    def common(width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        places, hashes = [], []
        for codes, free in ((item, free_a), (text, free_b)):
            taken = np.concatenate([[0], np.cumsum(~free)])
            places.append(np.flatnonzero(taken[width:] == taken[: len(codes) - width + 1]))
            hashes.append(window_hashes(codes, width)[places[-1]])
        shared = np.isin(hashes[0], hashes[1])
        return places[0][shared], hashes[0][shared], places[1], hashes[1]

    while longest >= least:
        low, high = least - 1, longest  # runs of ``low`` words are common, of more than ``high`` are not
        while low < high:
            middle = (low + high + 1) // 2
            if len(common(middle)[0]):
                low = middle
            else:
                high = middle - 1
        longest = low
        if longest < least:
            break
        starts, hashes, places, found = common(longest)
        chosen = np.isin(found, hashes)
        where: dict[int, list[int]] = {}
        for h, b in zip(found[chosen].tolist(), places[chosen].tolist()):
            where.setdefault(h, []).append(b)
        for options in where.values():
            options.reverse()
        for a, h in zip(starts.tolist(), hashes.tolist()):
            options = where[h]
            while options and free_a[a : a + longest].all():
                b = options.pop()
                if free_b[b : b + longest].all() and (item[a : a + longest] == text[b : b + longest]).all():
                    free_a[a : a + longest] = free_b[b : b + longest] = False
                    tiles.append((a, b, longest))
        longest -= 1
    return tiles


def _item_words(benchmark: DataFrame, least: int) -> DataFrame:
    """item_id, words (their codes as bytes) and seeds (hashes of every ``least`` words) of items with any words."""

    def read(batches):
        import pyarrow as pa

        memo = _Codes()
        for batch in batches:
            codes, counts = memo.sequences(batch.column(1).to_pylist(), least)
            parts = np.split(codes, np.cumsum(counts)[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([p.tobytes() for p in parts], pa.binary()), pa.array([np.unique(window_hashes(p, least)).view(np.int64) for p in parts], pa.list_(pa.int64()))],
                names=["item_id", "words", "seeds"],
            )

    return benchmark.select("item_id", "text").mapInArrow(read, "item_id long, words binary, seeds array<long>").where(F.size("seeds") > 0)


def _passages(docs: DataFrame, slots: np.ndarray, least: int) -> DataFrame:
    """doc_id, words and seeds of the passages whose seeds may be those of an item; a zero stands between passages."""

    def read(batches):
        import pyarrow as pa

        memo = _Codes()
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for lo, hi in text_batches(texts):
                codes, counts = memo.sequences(texts[lo:hi], least)
                if not len(codes):
                    continue
                text, hashes = np.repeat(np.arange(hi - lo), counts), window_hashes(codes, least)
                slot = (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
                hit = (slots[slot >> 3] >> (slot & 7) & 1).astype(bool) & (text[: len(hashes)] == text[least - 1 :][: len(hashes)])
                near = np.zeros(len(codes) + 1, np.int64)
                np.add.at(near, np.flatnonzero(hit), 1)
                np.add.at(near, np.flatnonzero(hit) + least, -1)
                kept = np.flatnonzero(np.cumsum(near[:-1]) > 0)
                rows = []
                for t in np.unique(text[kept]).tolist():
                    own = kept[np.searchsorted(text[kept], t) : np.searchsorted(text[kept], t, side="right")]
                    breaks = np.flatnonzero(np.diff(own) > 1) + 1
                    seeds = hashes[own[own < len(hashes)]][hit[own[own < len(hashes)]]]
                    rows.append((batch.column(0)[lo + t].as_py(), np.insert(codes[own], breaks, 0).tobytes(), np.unique(seeds).view(np.int64)))
                if rows:
                    ids, words, seeds = zip(*rows)
                    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(words, pa.binary()), pa.array(seeds, pa.list_(pa.int64()))], names=["doc_id", "words", "seeds"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, words binary, seeds array<long>")


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS, least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """Documents that hold ``least_coverage`` or more of a benchmark item's words in runs of ``least_words`` or more.

    Returns doc_id, item_id, coverage (0 to 1), tiles and longest (words of the
    longest tile), one row per document and item. An item of fewer than
    ``least_words`` words is found where it is all of a document; there ``longest``
    counts the fill as well. Null and empty texts hold nothing.
    In scripts written without spaces every character counts as a word.
    """
    items = stored(_item_words(benchmark, least_words), "items")
    seeds = items.select("item_id", F.explode("seeds").alias("seed"))
    # A bit map of fixed size tells tasks which runs of words are worth a join; it never hides one.
    slot = F.shiftrightunsigned("seed", 64 - _SLOT_BITS)
    rows = seeds.groupBy(F.shiftright(slot, 15).alias("part")).agg(F.expr(f"bitmap_construct_agg(shiftrightunsigned(seed, {64 - _SLOT_BITS}) & 32767)").alias("bits")).collect()
    slots = np.zeros(1 << (_SLOT_BITS - 3), np.uint8)
    for r in rows:
        slots[r["part"] * 4096 : (r["part"] + 1) * 4096] = np.frombuffer(r["bits"], np.uint8)
    found = stored(_passages(docs, slots, least_words), "passages")
    pairs = found.select("doc_id", F.explode("seeds").alias("seed")).join(seeds, "seed").select("doc_id", "item_id").distinct()
    both = pairs.join(found.select("doc_id", "words"), "doc_id").join(items.select("item_id", F.col("words").alias("item")), "item_id")

    def compare(batches):
        import pyarrow as pa

        for batch in batches:
            out = []
            for doc_id, item_id, words, item in zip(*(c.to_pylist() for c in batch.columns)):
                item = np.frombuffer(item, np.uint64)
                tiles = tile(item, np.frombuffer(words, np.uint64), least_words)
                out.append((doc_id, item_id, sum(n for *_, n in tiles) / len(item), len(tiles), tiles[0][2] if tiles else 0))
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32()))], names=["doc_id", "item_id", "coverage", "tiles", "longest"])

    tiled = both.select("doc_id", "item_id", "words", "item").mapInArrow(compare, "doc_id long, item_id long, coverage double, tiles int, longest int")
    return tiled.where(F.col("coverage") >= least_coverage)

"""How much a text resembles a target corpus, by the difference of two language models' losses.

Two word-bigram models, one of the target texts and one of all others, share
one vocabulary and one smoothing, and the larger corpus is scaled to the size of
the smaller. A text's score is its loss per word under the background model less
its loss under the target model. A text's own words are taken out of the model
that contains them, so no text is favoured for having been counted.

Every word and every pair of neighbours has a count of its own, so the models
grow with the corpus and are never held in one place. Texts are read in chunks.
A chunk asks once for each of its distinct words and pairs, however often they
occur in it, so a word that is in every text is no more work than a rare one.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.storage import stored
from kestrel.llm.words import WordMemo, flat_words, text_slices

#: Weight of a word's overall frequency against its frequency after the word before it.
BACKOFF = 20.0
#: Words of a chunk of texts; a longer text is a chunk of its own.
CHUNK_WORDS = 1_000_000
#: Counts are summed in at least so many parts, and in more when a part would get more than PART_WORDS of the corpus.
LEAST_PARTS, PART_WORDS = 1024, 4_000_000


class _Codes(WordMemo):
    """64-bit codes of distinct words in lower case."""

    def _forget(self) -> None:
        self.codes = np.zeros(0, np.uint64)

    def _add(self, words: list[str]) -> None:
        from xxhash import xxh64_intdigest

        self.codes = np.concatenate([self.codes, np.fromiter((xxh64_intdigest(w.lower()) for w in words), np.uint64, len(words))])


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0, compressed: first the lowest bytes of all, then the next ones."""
    import pyarrow as pa

    return pa.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, count: int) -> np.ndarray:
    import pyarrow as pa

    if not count:
        return np.zeros(0, np.uint64)
    found = np.frombuffer(pa.decompress(data, 8 * int(count), codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(found.reshape(8, -1).T).view("<u8").ravel()


def _steps(codes: np.ndarray) -> np.ndarray:
    """Ascending codes as the differences between neighbours, which take less room; ``np.cumsum`` restores them."""
    return np.diff(codes, prepend=np.uint64(0))


def _mixed(codes: np.ndarray) -> np.ndarray:
    """Each 64-bit code's place in a fixed shuffling of all of them."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def _chunks(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` (doc_id, text) as numbered words, many texts to a row.

    ``counts`` has each text's number of words, ``vocabulary`` the steps between
    the ascending codes of the chunk's ``distinct`` words, and ``words`` the
    place in it of every word.
    """

    def read(batches):
        import pyarrow as pa

        def chunk():
            ids, counts, codes = zip(*held)
            vocabulary, words = np.unique(np.concatenate(codes), return_inverse=True)
            row = (uuid.uuid4().hex, [i for some in ids for i in some], np.concatenate(counts), len(vocabulary), _packed(_steps(vocabulary)), _packed(words))
            return pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, fields)], schema=fields)

        longs = pa.list_(pa.int64())
        fields = pa.schema([("chunk", pa.string()), ("doc_ids", longs), ("counts", longs), ("distinct", pa.int64()), ("vocabulary", pa.binary()), ("words", pa.binary())])
        memo, held, size = _Codes(), [], 0
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for lo, hi, texts in text_slices(batch.column(1)):
                words, counts = flat_words(texts)
                if held and size + len(words) > CHUNK_WORDS:
                    yield chunk()
                    held, size = [], 0
                numbers = memo.numbers(words)
                held.append((ids[lo:hi], counts, memo.codes[numbers]))
                size += len(words) + len(texts)
        if held:
            yield chunk()

    columns = "chunk string, doc_ids array<long>, counts array<long>, distinct long, vocabulary binary, words binary"
    return docs.select("doc_id", "text").mapInArrow(read, columns)


def _events(vocabulary: np.ndarray, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys that a chunk's words and pairs are counted under, and for every word the places of itself, its context and both as a pair.

    A word's context is the word before it, or the start of the text. Contexts have no keys of their own: their
    places follow those of the keys, first the start, then the vocabulary. Keys have 64 bits: the chance that any
    two of a billion words and pairs share a count is 3 in 100.
    """
    before = np.concatenate([[0], words + 1])[: len(words)]
    before[(np.cumsum(counts) - counts)[counts > 0]] = 0
    contexts, size = _mixed(np.concatenate([np.ones(1, np.uint64), vocabulary])), max(len(vocabulary), 1)
    pairs, pair = np.unique(before * size + words, return_inverse=True)
    keys = np.concatenate([vocabulary, _mixed(contexts[pairs // size] + vocabulary[pairs % size])])
    return keys, np.stack([words, len(keys) + before, len(vocabulary) + pair])


def _read_chunk(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's corpus (1 for the target) and number of words, and the chunk's ``_events``."""
    places, counts = (row[name].values.to_numpy() for name in ("places", "counts"))
    targets = np.zeros(len(counts), np.int64)
    targets[places] = 1
    vocabulary = np.cumsum(_unpacked(row["vocabulary"].as_py(), row["distinct"].as_py()), dtype=np.uint64)
    words = _unpacked(row["words"].as_py(), counts.sum()).astype(np.int64)
    return targets, counts, *_events(vocabulary, words, counts)


def _by_part(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ascending order of keys, the parts that have keys, and where each one begins."""
    order = np.argsort(keys)
    part = (keys[order] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    return order, *np.unique(part.astype(np.int64), return_index=True)


#: What is counted under a key in either corpus: how often it occurs, and how often as the last word of a text.
_COUNTS = ("other", "target", "other_last", "target_last")


def count_models(chunks: DataFrame, parts: int) -> DataFrame:
    """The ``_COUNTS`` over all chunks of each chunk's keys, by chunk and part, in the order of ``_by_part``."""
    binaries = ", ".join(f"{name} binary" for name in _COUNTS)

    def count(batches):
        import pyarrow as pa

        for batch in batches:
            for row in range(batch.num_rows):
                row = {name: batch.column(i)[row] for i, name in enumerate(batch.schema.names)}
                targets, counts, keys, at = _read_chunk(row)
                near, filled = np.repeat(targets, counts) == 1, counts > 0
                last = at[0, np.cumsum(counts)[filled] - 1]
                order, found, starts = _by_part(keys, parts)
                places = [*(at[::2, own].ravel() for own in (~near, near)), *(last[targets[filled] == k] for k in (0, 1))]
                columns = [keys, *(np.bincount(p, minlength=len(keys)) for p in places)]
                keys, *columns = (np.split(c[order], starts[1:]) if len(found) else [] for c in columns)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["chunk"].as_py()] * len(found), pa.string()), pa.array(found), pa.array(list(map(len, keys)), pa.int64()), *(pa.array([_packed(n) for n in c], pa.binary()) for c in (map(_steps, keys), *columns))],
                    names=["chunk", "part", "size", "steps", *_COUNTS],
                )

    def total(table):
        import pyarrow as pa

        sizes = table["size"].to_pylist()
        keys = [np.cumsum(_unpacked(s, n)) for s, n in zip(table["steps"].to_pylist(), sizes)]
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        columns = []
        for name in _COUNTS:
            counts = np.concatenate([_unpacked(c, n) for c, n in zip(table[name].to_pylist(), sizes)])
            sums = np.bincount(at, counts, len(distinct)).astype(np.int64)
            columns.append(pa.array([_packed(c) for c in np.split(sums[at], np.cumsum(sizes)[:-1])], pa.binary()))
        return pa.table([table["chunk"], table["part"], *columns], names=["chunk", "part", *_COUNTS])

    counted = chunks.mapInArrow(count, f"chunk string, part long, size long, steps binary, {binaries}")
    return counted.groupBy("part").applyInArrow(total, f"chunk string, part long, {binaries}")


def _count_distinct_words(chunks: DataFrame) -> int:
    def codes(batches):
        import pyarrow as pa

        for batch in batches:
            for size, steps in zip(*(c.to_pylist() for c in batch.columns)):
                yield pa.RecordBatch.from_arrays([pa.array(np.cumsum(_unpacked(steps, size), dtype=np.uint64).view(np.int64))], names=["code"])

    return chunks.select("distinct", "vocabulary").mapInArrow(codes, "code long").distinct().count()


def score_texts(targets: np.ndarray, counts: np.ndarray, at: np.ndarray, model: np.ndarray, sizes: np.ndarray, distinct: int) -> np.ndarray:
    """Mean losses (background, target) of every text, each text's own counts removed from its corpus.

    ``model`` has the counts of the keys that ``at`` points to, ``sizes`` the words of both corpora, ``distinct`` those of the vocabulary.
    """
    text, scale = np.repeat(np.arange(len(counts)), counts), np.maximum(sizes, 1).min() / np.maximum(sizes, 1)
    own = []
    for places in at:
        _, back, times = np.unique(text * model.shape[1] + places, return_inverse=True, return_counts=True)
        own.append(times[back])
    losses = []
    for k in (0, 1):
        mine = targets[text] == k
        words, contexts, pairs = ((model[k, places] - mine * o) * scale[k] for places, o in zip(at, own))
        total = (sizes[k] - mine * counts[text]) * scale[k]
        overall = (words + 0.1) / (total + 0.1 * distinct)
        chance = (pairs + BACKOFF * overall) / (contexts + BACKOFF)
        losses.append(np.bincount(text, -np.log(chance), len(counts)) / np.maximum(counts, 1))
    return np.stack(losses)


def score_against_target(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Score all ``docs`` (doc_id, text) by their likeness to those whose doc_id is in ``target``.

    Returns doc_id, n_words, target_loss and background_loss (nats per word) and
    score, the second less the first: the higher, the closer to the target. Use
    it to rank texts; a small target's sparser counts shift all scores alike.
    Texts without words, null included, have losses and score 0.
    """
    chunks = stored(_chunks(docs), "numbered-texts")
    texts = chunks.select("chunk", F.posexplode(F.arrays_zip("doc_ids", "counts")).alias("place", "text")).select("chunk", "place", "text.*")
    # The target grows with the corpus, so it is never copied to every worker: one plan at every size.
    ids = target.select(F.col("doc_id").alias("doc_ids")).distinct().hint("merge")
    sums = [F.coalesce(F.sum("counts"), F.lit(0)).alias("n_words"), F.count_if(F.col("counts") > 0).alias("n_filled")]
    near = stored(texts.join(ids, "doc_ids").groupBy("chunk").agg(F.collect_list("place").alias("places"), *sums), "target-texts")
    whole = np.array(texts.agg(*sums).first())
    in_target = np.array(near.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("n_words", "n_filled"))).first())
    # Words of both corpora, and their texts with words, which is how often the start of a text is a context.
    sizes, filled = np.stack([whole - in_target, in_target], axis=1)
    distinct = _count_distinct_words(chunks)
    parts = max(LEAST_PARTS, int(sizes.sum()) // PART_WORDS)

    def score(chunk, totals):
        import pyarrow as pa

        row = {name: chunk[name][0] for name in chunk.column_names}
        targets, counts, keys, at = _read_chunk(row)
        order, _, starts = _by_part(keys, parts)
        lengths, totals = np.diff(starts, append=len(keys)), totals.sort_by("part")
        found = np.zeros((4, len(keys)), np.int64)
        for k, name in enumerate(_COUNTS if len(keys) else ()):
            found[k, order] = np.concatenate([_unpacked(c, n) for c, n in zip(totals[name].to_pylist(), lengths, strict=True)])
        # A word is the context of another wherever it does not end a text.
        words = found[:, : row["distinct"].as_py()]
        model = np.concatenate([found[:2], filled[:, None], words[:2] - words[2:]], axis=1)
        other, near = score_texts(targets, counts, at, model, sizes, distinct)
        return pa.table([row["doc_ids"].values, pa.array(counts), pa.array(near), pa.array(other), pa.array(other - near)], names=["doc_id", "n_words", "target_loss", "background_loss", "score"])

    marked = chunks.join(near.select("chunk", "places").hint("merge"), "chunk", "left").withColumn("places", F.coalesce("places", F.array().cast("array<int>")))
    return marked.groupBy("chunk").cogroup(count_models(marked, parts).groupBy("chunk")).applyInArrow(score, "doc_id long, n_words long, target_loss double, background_loss double, score double")

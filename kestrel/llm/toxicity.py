"""A small convolutional text classifier for toxic passages.

Words are hashed to embeddings; filters over one, two and three neighbouring
words look for telling phrases anywhere in a text, and the strongest response of
each filter decides, so one insult in a very long text counts as much as in a
short one. Training and scoring use numpy only. The score at which a text counts
as toxic is calibrated for each language, which is told from the words.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.words import WordMemo, flat_words, text_batches

#: Expected number of labelled texts that the model is fitted on.
TRAINING_TEXTS = 12_000
#: A text counts as toxic from this score on, in every language.
THRESHOLD = 0.3
_BUCKETS = 1 << 20
_SIZE, _FILTERS, _WIDTHS, _PAD = 8, 8, (1, 2, 3), 3


class ToxicityModel(NamedTuple):
    """``words``: known buckets in order; ``parts``: for each filter position the response of every word (the last: any other)."""

    words: np.ndarray
    parts: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    languages: np.ndarray
    shift: np.ndarray


class _Buckets(WordMemo):
    """The place of distinct words among ``known`` buckets, the number of buckets for unknown ones."""

    def __init__(self, known: np.ndarray | None):
        self._known = known
        super().__init__()

    def _forget(self) -> None:
        self.at = np.zeros(0, np.int64)

    def _add(self, words: list[str]) -> None:
        clean = ("".join(filter(str.isalpha, w)).lower() or w for w in words)
        found = np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) % _BUCKETS for w in clean), np.int64, len(words))
        if self._known is not None:
            at = np.searchsorted(self._known, found)
            hit = np.append(self._known, -1)[at] == found
            found = np.where(hit, at, len(self._known))
        self.at = np.concatenate([self.at, found])


def _padded(ids: np.ndarray, counts: np.ndarray, blank: int) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` with blanks after each text, so that no filter reaches into the next one, and where each text starts."""
    starts = np.cumsum(counts + _PAD) - counts - _PAD
    out = np.full(int(counts.sum()) + _PAD * len(counts), blank)
    out[np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(len(ids))] = ids
    return out, starts


def _responses(model: ToxicityModel, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's score before the logistic function, without its language's shift, and its language."""
    flat, starts = _padded(ids, counts, len(model.words))
    edges = np.stack([starts, starts + np.maximum(counts, 1)], axis=1).ravel()
    pooled, part = [], 0
    for width in _WIDTHS:
        found = sum(model.parts[part + k][flat[k : len(flat) - _PAD + 1 + k]] for k in range(width))
        pooled.append(np.maximum.reduceat(found, edges, axis=0)[::2])
        part += width
    top = np.maximum(np.concatenate(pooled, axis=1) + model.bias, 0)
    votes = np.add.reduceat(model.languages[flat], edges, axis=0)[::2]
    return top @ model.output[:-1] + model.output[-1], votes.argmax(axis=1)


class ToxicityScorer:
    """Applies a model to texts within a task."""

    def __init__(self, model: ToxicityModel):
        self.model, self._memo = model, _Buckets(model.words)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The toxicity of each whole text, 0 to 1; null counts as empty."""
        out = [np.zeros(0)]
        for lo, hi in text_batches(texts):
            words, counts = flat_words(texts[lo:hi])
            numbers = self._memo.numbers(words)
            found, language = _responses(self.model, self._memo.at[numbers], counts)
            out.append(1 / (1 + np.exp(-np.clip(found + self.model.shift[language], -30, 30))))
        return np.concatenate(out)


def _fit(parts: list[np.ndarray], toxic: np.ndarray, langs: list[str | None], seed: int, epochs: int) -> ToxicityModel:
    """Train on texts given as the buckets of their words."""
    rng = np.random.default_rng(seed)
    # Only words of several texts get an embedding; all others respond like a blank.
    once = [np.unique(p) for p in parts]
    total = np.bincount(np.concatenate(once), minlength=_BUCKETS)
    bad = np.bincount(np.concatenate([o for o, t in zip(once, toxic) if t] or [np.zeros(0, np.int64)]), minlength=_BUCKETS)
    known = np.flatnonzero(total >= 5)
    place = np.full(_BUCKETS, len(known), np.int32)
    place[known] = np.arange(len(known), dtype=np.int32)
    parts = [place[p] for p in parts]

    base = (toxic.sum() + 1) / (len(toxic) + 2)
    odds = np.log((bad[known] + 5 * base) / (total[known] - bad[known] + 5 * (1 - base))) - np.log(base / (1 - base))
    embed = rng.normal(0, 0.1, (len(known) + 1, _SIZE))
    embed[:-1, 0], embed[-1] = odds, 0  # the first component starts from each word's log-odds
    filters = [rng.normal(0, 0.2, (w, _SIZE, _FILTERS)) for w in _WIDTHS]
    for f in filters:
        f[:, 0] = np.abs(f[:, 0]) + 0.3
    bias, output = np.zeros(len(_WIDTHS) * _FILTERS), np.append(np.full(len(_WIDTHS) * _FILTERS, 0.1), np.log(base / (1 - base)))
    params = [embed, *filters, bias, output]
    squares = [np.full(p.shape, 1e-3) for p in params]

    fit = rng.random(len(parts)) < 0.75
    for _ in range(epochs):
        order = rng.permutation(np.flatnonzero(fit))
        for lo in range(0, len(order), 64):
            chosen = order[lo : lo + 64]
            counts = np.array([len(parts[i]) for i in chosen])
            flat, starts = _padded(np.concatenate([parts[i] for i in chosen]), counts, len(known))
            vectors, tops, where = embed[flat], [], []
            for w, f in zip(_WIDTHS, filters):
                found = sum(vectors[k : len(flat) - _PAD + 1 + k] @ f[k] for k in range(w))
                best = np.stack([found[s : s + max(n, 1)].argmax(axis=0) + s for s, n in zip(starts, counts)])
                where.append(best)
                tops.append(found[best, np.arange(_FILTERS)])
            raw = np.concatenate(tops, axis=1) + bias
            hidden = np.maximum(raw, 0)
            guess = 1 / (1 + np.exp(-np.clip(hidden @ output[:-1] + output[-1], -30, 30)))
            error = (guess - toxic[chosen]) / len(chosen)
            inner = error[:, None] * output[:-1] * (raw > 0)
            changes = [np.zeros_like(p) for p in params[1:]]
            rows, steps = [], []
            for j, (w, f) in enumerate(zip(_WIDTHS, filters)):
                own = inner[:, j * _FILTERS : (j + 1) * _FILTERS]
                for k in range(w):
                    at = where[j] + k
                    changes[j][k] = np.einsum("tfd,tf->df", vectors[at], own)
                    rows.append(flat[at].ravel())
                    steps.append((own[:, :, None] * f[k].T).reshape(-1, _SIZE))
            changes[-2], changes[-1] = inner.sum(axis=0), np.append(hidden.T @ error, error.sum())
            touched, back = np.unique(np.concatenate(rows), return_inverse=True)
            step = np.zeros((len(touched), _SIZE))
            np.add.at(step, back, np.concatenate(steps))
            squares[0][touched] += step**2
            embed[touched] -= 0.05 * step / np.sqrt(squares[0][touched])
            embed[-1] = 0
            for p, s, c in zip(params[1:], squares[1:], changes):
                s += c**2
                p -= 0.05 * c / np.sqrt(s)

    names = sorted({x for x in langs if x})
    votes = np.zeros((len(known) + 1, max(1, len(names))))
    for i, name in enumerate(names):
        own = np.concatenate([np.zeros(0, np.int64), *(p for p, x in zip(parts, langs) if x == name)])
        seen = np.bincount(own, minlength=len(known) + 1) + 0.5
        votes[:, i] = np.log(seen / seen.sum())
    votes[-1] = 0
    by_part = np.stack([embed @ f[k] for f in filters for k in range(len(f))]).astype(np.float32)
    model = ToxicityModel(known, by_part, bias, output, votes.astype(np.float32), np.zeros(votes.shape[1]))
    return model._replace(shift=_calibrate(model, [p for p, f in zip(parts, fit) if not f], toxic[~fit]))


def _calibrate(model: ToxicityModel, parts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """For each language what to add so that the best cut between toxic and other texts falls on the threshold."""
    goal = np.log(THRESHOLD / (1 - THRESHOLD))
    shift = np.zeros(len(model.shift))
    if not len(parts):
        return shift
    found, language = _responses(model, np.concatenate(parts), np.array([len(p) for p in parts]))

    def cut(rows: np.ndarray) -> float:
        order = np.argsort(-found[rows])
        hits, values = np.cumsum(toxic[rows][order]), found[rows][order]
        quality = 2 * hits / (np.arange(1, len(rows) + 1) + max(1, hits[-1]))
        best = int(quality.argmax())
        return (values[best] + values[min(best + 1, len(values) - 1)]) / 2

    whole = cut(np.arange(len(parts))) if toxic.any() else goal
    for k in range(len(shift)):
        rows = np.flatnonzero(language == k)
        # A language with few toxic examples takes the cut of all languages.
        shift[k] = goal - (cut(rows) if toxic[rows].sum() >= 30 else whole)
    return shift


def train(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS, seed: int = 7, epochs: int = 6) -> ToxicityModel:
    """Fit a model on the texts of ``docs`` (doc_id, text, lang) that ``labels`` (doc_id, toxic) marks with 0 or 1.

    A fixed, random-like choice of about ``texts`` labels is used, each with its
    whole text. Null and empty texts train as texts without words, repeated rows count
    as often as they occur, and without labelled texts every score is the same.
    """
    marked = labels.select("doc_id", "toxic").where("toxic IS NOT NULL")
    share = min(1.0, texts / max(1, marked.count()))
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    sample = docs.select("doc_id", "text", "lang")

    def hashed(batches):
        import pyarrow as pa

        memo = _Buckets(None)
        for batch in batches:
            words, counts = flat_words(batch.column(0).to_pylist())
            numbers = memo.numbers(words)
            parts = np.split(memo.at[numbers].astype(np.int32), np.cumsum(counts)[:-1])
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes() for p in parts][: len(counts)], pa.binary()), *batch.columns[1:]], names=["words", "doc_id", "lang", "toxic"])

    # The driver gets the hashed words of the chosen texts only, a few megabytes.
    rows = sample.join(F.broadcast(chosen), "doc_id").select("text", "doc_id", "lang", F.col("toxic").cast("int").alias("toxic"))
    rows = rows.mapInArrow(hashed, "words binary, doc_id long, lang string, toxic int").toArrow().sort_by([("doc_id", "ascending"), ("words", "ascending")])
    parts = [np.frombuffer(w.as_buffer(), np.int32) for w in rows["words"]] or [np.zeros(0, np.int32)]
    toxic = rows["toxic"].to_numpy().astype(np.int64) if len(rows) else np.zeros(1, np.int64)
    return _fit(parts, toxic, rows["lang"].to_pylist() or [None], seed, epochs)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from ``THRESHOLD`` on) of every whole text of ``docs``."""

    def score(batches):
        import pyarrow as pa

        scorer = ToxicityScorer(model)
        for batch in batches:
            found = scorer.scores(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found), pa.array((found >= THRESHOLD).astype(np.int32))], names=["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")


def keep_harmless(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` whose text is not toxic; all columns stay as they are."""

    def keep(batches):
        import pyarrow as pa

        scorer = ToxicityScorer(model)
        for batch in batches:
            found = scorer.scores(batch.column(batch.schema.get_field_index("text")).to_pylist())
            yield batch.filter(pa.array(found < THRESHOLD))

    return docs.mapInArrow(keep, docs.schema)

"""Language of texts and of their parts.

Each word gets a score for every learned language from its character n-grams.
Languages whose texts do not use the word's script are ruled out first. The
Viterbi algorithm then finds the labelling of a whole text with the highest sum
of scores, where each change of language costs a fixed penalty, so a foreign
word stays part of its surroundings while a foreign passage becomes a span.
"""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.words import WordMemo, flat_words, text_batches, text_slices

UNKNOWN = "und"
#: Expected number of labelled texts that the model is fitted on.
TRAINING_TEXTS = 20_000
SWITCH_PENALTY = 8.0
#: Text that a task takes apart at once, which bounds its memory.
SLICE_BYTES = 500_000
_BUCKETS = 1 << 16
_GRAMS = (1, 2, 3, 4)
#: First letters of scripts' ranges, in order; code points before the next entry belong to the script.
SCRIPT_STARTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Indic"), (0x0E00, "Thai"), (0x1100, "Hangul"), (0x1200, "Other"),
    (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "Other"), (0x3040, "Kana"), (0x3400, "Han"),
    (0xA000, "Other"), (0xAC00, "Hangul"), (0xD7B0, "Other"), (0xF900, "Han"), (0xFB00, "Other"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_STARTS})
_STARTS = np.array([start for start, _ in SCRIPT_STARTS])
_SCRIPT_OF = np.array([SCRIPTS.index(name) for _, name in SCRIPT_STARTS])


class LanguageModel(NamedTuple):
    """Learned languages, log-probabilities of n-gram buckets (bucket, language) and the scripts each language uses."""

    languages: list[str]
    grams: np.ndarray
    scripts: np.ndarray


def _letters(word: str) -> str:
    if not any(map(str.isalpha, word)):  # accents alone are no letters
        return ""
    return unicodedata.normalize("NFC", "".join(c for c in word.lower() if c.isalpha() or unicodedata.combining(c)))


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """n-gram buckets of the words' letters in a row, each one's word, and the words' letters and scripts."""
    clean = [_letters(w) for w in words]
    letters = np.fromiter(map(len, clean), np.int64, len(clean))
    codes = np.frombuffer(("\n" + "\n".join(clean) + "\n").encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    of = np.repeat(np.arange(len(clean)), letters + 1)  # a word with the line break before it
    first = np.cumsum(letters + 1) - letters
    script = _SCRIPT_OF[np.searchsorted(_STARTS, codes[np.minimum(first, len(codes) - 1)].astype(np.int64), side="right") - 1]
    breaks = np.concatenate([[0], np.cumsum(codes == 10)])
    buckets, owner = [], []
    for n in _GRAMS:
        count = len(codes) - n + 1
        if count <= 0:
            continue
        hashed = np.full(count, n, np.uint64)
        for k in range(n):
            hashed = (hashed ^ codes[k : k + count]) * np.uint64(0x9E3779B97F4A7C15)
            hashed ^= hashed >> np.uint64(29)
        # A gram may start or end with a break, but holds none inside and is not a break alone.
        inner = breaks[n - 1 : n - 1 + count] - breaks[1 : 1 + count] if n > 1 else -(codes[:count] == 10).astype(np.int64)
        whole = np.flatnonzero((inner == 0) & ((n > 2) | (breaks[n : n + count] - breaks[:count] < n)))
        buckets.append((hashed[whole] % np.uint64(_BUCKETS)).astype(np.int64))
        owner.append(of[np.minimum(whole, len(of) - 1)])
    return np.concatenate(buckets), np.concatenate(owner), letters, script


class _Scores(WordMemo):
    """Scores of distinct words for every language, which languages use their scripts, their numbers of letters, and those in scripts of learned languages."""

    def __init__(self, model: LanguageModel):
        self._model = model
        super().__init__()

    def _forget(self) -> None:
        self.scores = np.zeros((0, len(self._model.languages)), np.float32)
        self.letters = np.zeros(0, np.int64)
        self.familiar = np.zeros(0, np.int64)
        self.allowed = np.zeros(self.scores.shape, bool)

    def _add(self, words: list[str]) -> None:
        buckets, owner, letters, script = word_grams(words)
        found = np.zeros((len(words), len(self._model.languages)))
        for k in range(found.shape[1]):
            found[:, k] = np.bincount(owner, self._model.grams[buckets, k], len(words))
        # Overlapping n-grams repeat each other, so their sum counts as one gram per letter.
        found *= (letters / np.maximum(np.bincount(owner, minlength=len(words)), 1))[:, None]
        allowed = self._model.scripts[:, script].T
        found[~allowed & allowed.any(axis=1, keepdims=True)] -= 50.0
        found[letters == 0] = 0
        found -= found.max(axis=1, keepdims=True)
        self.scores = np.concatenate([self.scores, found.astype(np.float32)])
        self.letters = np.concatenate([self.letters, letters])
        self.familiar = np.concatenate([self.familiar, letters * allowed.any(axis=1)])
        self.allowed = np.concatenate([self.allowed, allowed])


def best_labels(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """The labelling of each sequence with the highest score sum, less ``penalty`` for every change of label.

    ``scores`` (item, label) holds the sequences in a row, ``counts`` their
    lengths. All sequences advance together, one item per step.
    """
    order = np.argsort(-counts, kind="stable")
    begins = (np.cumsum(counts) - counts)[order]
    active = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), side="left")
    back = np.zeros(scores.shape, np.int16)
    state = np.zeros((len(counts), scores.shape[1]), np.float64)
    labels = np.arange(scores.shape[1], dtype=np.int16)
    for step, n in enumerate(active.tolist()):
        at, now = begins[:n] + step, state[:n]
        best = now.argmax(axis=1)
        switched = now[np.arange(n), best][:, None] - penalty
        back[at] = np.where(now >= switched, labels, best[:, None]) if step else labels
        state[:n] = np.maximum(now, switched) + scores[at]
    out = np.zeros(len(scores), np.int16)
    last = state.argmax(axis=1).astype(np.int16)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = begins[:n] + step
        out[at] = last[:n]
        last[:n] = back[at, last[:n]]
    return out


class LanguageLabeler:
    """Applies a model to texts within a task."""

    def __init__(self, model: LanguageModel, penalty: float = SWITCH_PENALTY):
        self.model, self._memo, self._penalty = model, _Scores(model), penalty

    def spans(self, texts: list[str | None]) -> list[list[tuple[int, int, str]]]:
        """For each text its runs of words in one language: first word, end, language."""
        counts, labels, _ = self._label(texts)
        found, at = [], 0
        for n in counts.tolist():
            own = labels[at : at + n]
            edges = np.flatnonzero(np.diff(own)) + 1
            found.append([(int(a), int(b), self.model.languages[own[a]]) for a, b in zip([0, *edges], [*edges, n])] if n else [])
            at += n
        return found

    def _label(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The number of words of each text, and each word's label and place in the memo."""
        words, counts = flat_words(texts)
        at = self._memo.numbers(words)
        return counts, best_labels(self._memo.scores[at], counts, self._penalty), at

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of most of each text's letters and its share of them; ``und`` and 0 without letters.

        Letters of scripts that no learned language uses count for none of them.
        """
        names, shares = [], []
        if not self.model.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        for lo, hi in text_batches(texts):
            counts, labels, at = self._label(texts[lo:hi])
            size = len(self.model.languages)
            text = np.repeat(np.arange(hi - lo), counts)
            held = np.bincount(text * size + labels, self._memo.familiar[at], (hi - lo) * size).reshape(-1, size)
            best, total = held.argmax(axis=1), np.bincount(text, self._memo.letters[at], hi - lo)
            names += [self.model.languages[b] if t else UNKNOWN for b, t in zip(best, total)]
            shares.append(held.max(axis=1) / np.maximum(total, 1))
        return names, np.concatenate([np.zeros(0), *shares])

    def known_shares(self, texts: list[str | None]) -> np.ndarray:
        """The share of each text's letters in spans of a language that uses their script, all languages together; 0 without letters."""
        shares = []
        for lo, hi in text_batches(texts):
            counts, labels, at = self._label(texts[lo:hi])
            text, letters = np.repeat(np.arange(hi - lo), counts), self._memo.letters[at]
            known, total = (np.bincount(text, n, hi - lo) for n in (letters * self._memo.allowed[at, labels], letters))
            shares.append(known / np.maximum(total, 1))
        return np.concatenate([np.zeros(0), *shares])


def train(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit a model on ``labelled`` (doc_id, text, lang) rows with a text and a language.

    A fixed, random-like choice of about ``texts`` rows is used, whole. Counts
    are summed on the executors; what reaches the driver has a fixed size for
    each language. A table without labelled rows gives a model without languages.
    """
    rows = labelled.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    share = min(1.0, texts / max(1, rows.count()))
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def count(batches):
        import pyarrow as pa

        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for lang in sorted(set(langs)):
                words, _ = flat_words([batch.column(0)[int(i)].as_py() for i in np.flatnonzero(langs == lang)])
                if not words:
                    continue
                distinct, times = np.unique(np.array(words, object), return_counts=True)
                buckets, owner, letters, script = word_grams(distinct.tolist())
                total = totals.setdefault(lang, np.zeros(_BUCKETS + len(SCRIPTS)))
                total[:_BUCKETS] += np.bincount(buckets, times[owner], _BUCKETS)
                total[_BUCKETS:] += np.bincount(script, letters * times, len(SCRIPTS))
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(total[at])], names=["lang", "bucket", "n"])

    sums = chosen.select("text", "lang").mapInArrow(count, "lang string, bucket long, n double").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(set(sums["lang"]))
    counts = np.zeros((len(languages), _BUCKETS + len(SCRIPTS)))
    counts[[languages.index(x) for x in sums["lang"]], sums["bucket"]] = sums["n"]
    grams, scripts = counts[:, :_BUCKETS] + 0.5, counts[:, _BUCKETS:]
    return LanguageModel(
        languages,
        np.log(grams / grams.sum(axis=1, keepdims=True)).T.astype(np.float32),
        scripts >= 0.02 * np.maximum(scripts.sum(axis=1, keepdims=True), 1),
    )


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every whole text of ``docs``."""

    def label(batches):
        import pyarrow as pa

        labeler = LanguageLabeler(model)
        for batch in batches:
            for lo, hi, texts in text_slices(batch.column(1), SLICE_BYTES):
                names, shares = labeler.predict(texts)
                yield pa.RecordBatch.from_arrays([batch.column(0)[lo:hi], pa.array(names, pa.string()), pa.array(shares)], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(label, "doc_id long, lang_pred string, score double")


def keep_recognised(docs: DataFrame, model: LanguageModel, least_share: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose spans in known languages, one or several, hold at least ``least_share`` of their letters; all columns stay as they are."""

    def keep(batches):
        import pyarrow as pa

        labeler = LanguageLabeler(model)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("text"))
            shares = np.concatenate([np.zeros(0), *(labeler.known_shares(texts) for _, _, texts in text_slices(column, SLICE_BYTES))])
            yield batch.filter(pa.array((shares > 0) & (shares >= least_share), pa.bool_()))

    return docs.mapInArrow(keep, docs.schema) if model.languages else docs.limit(0)

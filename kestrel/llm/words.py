"""A per-task memo of distinct words, so that costly work is done once per word."""

from __future__ import annotations

from itertools import islice

import numpy as np


class _Numbers(dict):
    """Gives each new key the next number when it is looked up."""

    def __missing__(self, key) -> int:
        number = self[key] = len(self)
        return number


class WordMemo:
    """Numbers words in the order they are first seen and lets a subclass compute features for new ones.

    A subclass keeps its features in arrays indexed by those numbers: ``_add``
    appends them for new words, ``_forget`` empties them. A memo of more than
    ``most_words`` words is shrunk, by default to none, which bounds its memory
    and changes no result.
    """

    def __init__(self, most_words: int = 200_000):
        self._most_words = most_words
        self._index = _Numbers()
        self._forget()

    def _forget(self) -> None:
        raise NotImplementedError

    def _add(self, words: list) -> None:
        raise NotImplementedError

    def _shrink(self) -> None:
        self._index = {}
        self._forget()

    def numbers(self, words: list) -> np.ndarray:
        """The number of each word, valid until the next call."""
        if len(self._index) > self._most_words:
            self._shrink()
            self._index = _Numbers(self._index)
        known = len(self._index)
        found = np.fromiter(map(self._index.__getitem__, words), np.int64, len(words))
        if len(self._index) > known:
            new = list(islice(reversed(self._index), len(self._index) - known))
            self._add(new[::-1])
        return found


def flat_words(texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """The white-space separated words of all texts in a row, and how many each text has (null: none)."""
    split = [t.split() if t else [] for t in texts]
    return [w for ws in split for w in ws], np.fromiter(map(len, split), np.int64, len(split))


def text_batches(texts: list[str | None], most_chars: int = 2_000_000):
    """Ranges (lo, hi) over ``texts`` of at most ``most_chars`` characters each, or of one longer text."""
    lo, size = 0, 0
    for i, t in enumerate(texts):
        n = len(t) if t else 0
        if i > lo and size + n > most_chars:
            yield lo, i
            lo, size = i, 0
        size += n
    if lo < len(texts):
        yield lo, len(texts)


def text_slices(column, most_bytes: int = 2_000_000):
    """Parts of an Arrow column of texts as (lo, hi, texts), each of at most ``most_bytes`` or one longer text.

    Only one part exists as Python strings at a time.
    """
    from pyarrow import compute

    sizes = compute.fill_null(compute.binary_length(column), 0).to_pylist()
    lo, size = 0, 0
    for i, n in enumerate(sizes):
        if i > lo and size + n > most_bytes:
            yield lo, i, column[lo:i].to_pylist()
            lo, size = i, 0
        size += n
    if lo < len(sizes):
        yield lo, len(sizes), column[lo:].to_pylist()

"""Token ids of whole texts, encoded word by word with a memo.

Byte-level BPE tokenizers split a text into words before they merge anything,
so a text's ids are the ids of its words in a row. Encoding each distinct word
once per task and gathering its ids is exact and faster than encoding every
occurrence. New words are encoded many at a time, as one text whose ids are
then told apart.
"""

from __future__ import annotations

import os
import re
from itertools import chain, compress

import numpy as np

from kestrel.llm.words import WordMemo

#: Text to encode at once: enough to share work, and little memory for its words.
SLICE_BYTES = 200_000

#: Words to remember: encoding a rare word again costs more than the some 150 bytes that it takes.
_MOST_WORDS = 400_000

#: A single space between two characters that no tokenizer treats as white space.
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_WIDE_SPACE = re.compile(r"\s\s")

#: New words are encoded this many at a time, as one text: a call costs more than a short word.
_JOINED = 200
#: A word with the space before it that can stand in such a text.
_SPACED_WORD = re.compile(r" \S(?:[^ ]*\S)?")
#: Stands between words where white space leaves no ids.
_MARK = "0"
#: Tokenizers split a text between a letter and such a sign, so a word at the end of a clause is no new word.
_CLAUSE_END = re.compile(r"[.,](?<=[A-Za-zÀ-ÖØ-öø-ÿ].)")


class WordEncoder(WordMemo):
    """Encodes texts with the tokenizer file ``path``.

    ``spaced`` says that a word's ids depend on the space before it, as in
    vocabularies with leading spaces; without it white space leaves no ids.
    A special token's string inside a text stands for that token, or with
    ``literal`` is text like any other.
    """

    def __init__(self, path: str, spaced: bool, literal: bool = False):
        from tokenizers import Tokenizer

        # Every task has a core of its own; more threads only take memory and time from its neighbours.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = literal
        self._added = [] if literal else [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._spaced = spaced
        if spaced:
            space = self._tokenizer.encode(" a", add_special_tokens=False).tokens[0][0]
            vocabulary = self._tokenizer.get_vocab()
            self._opens = np.zeros(1 + max(vocabulary.values()), bool)
            self._opens[[i for token, i in vocabulary.items() if token.startswith(space)]] = True
        else:
            self._mark = self._tokenizer.encode(_MARK, add_special_tokens=False).ids[0]
        super().__init__(_MOST_WORDS)

    def _special(self, text: str) -> bool:
        return any(token in text for token in self._added)

    def _forget(self) -> None:
        self._starts = np.zeros(0, np.int64)
        self._sizes = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)
        self._uses = np.zeros(0, np.int64)

    def _shrink(self) -> None:
        """Keep the words that were used most, up to half of the memo."""
        kept = np.sort(np.argsort(-self._uses, kind="stable")[: self._most_words // 2])
        kept = kept[self._uses[kept] > 1]
        names, starts, sizes, uses = list(self._index), self._starts[kept], self._sizes[kept], self._uses[kept]
        first = np.cumsum(sizes) - sizes
        self._ids = self._ids[np.repeat(starts - first, sizes) + np.arange(int(sizes.sum()))]
        self._starts, self._sizes, self._uses = first, sizes, uses // 2
        self._index = {names[i]: n for n, i in enumerate(kept.tolist())}

    def _encoded(self, texts: list[str], at_once: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``texts`` in a row and each text's count."""
        parts, counts = [np.zeros(0, np.uint32)], []
        for lo in range(0, len(texts), at_once):  # an encoding takes far more memory than its ids
            encoded = [e.ids for e in self._tokenizer.encode_batch_fast(texts[lo : lo + at_once], add_special_tokens=False)]
            counts += map(len, encoded)
            parts.append(np.array(list(chain.from_iterable(encoded)), np.uint32))
        return np.concatenate(parts), np.array(counts, np.int64)

    def _encode_joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """As ``_encoded``, but with many words in each call; None if the ids do not tell the words apart."""
        close = "" if self._spaced else f" {_MARK} "
        texts = [close.join([*words[lo : lo + _JOINED], ""]) for lo in range(0, len(words), _JOINED)]
        if any(map(self._special, texts)):
            return None
        ids, _ = self._encoded(texts, 25)
        if self._spaced:  # each word, and nothing inside it, starts with a space
            first = np.flatnonzero(self._opens[ids])
            sizes = np.diff(np.append(first, len(ids)))
            return (ids, sizes) if len(first) == len(words) and not first[:1].any() else None
        last = np.flatnonzero(ids == self._mark)
        return (ids[ids != self._mark], np.diff(last, prepend=-1) - 1) if len(last) == len(words) else None

    def _add(self, words: list[str]) -> None:
        joins = [_SPACED_WORD.fullmatch(w) is not None for w in words] if self._spaced else [_MARK not in w for w in words]
        found = self._encode_joined(list(compress(words, joins)))
        if found is None:
            joins, found = [False] * len(words), (np.zeros(0, np.uint32), np.zeros(0, np.int64))
        joined = np.array(joins, bool)
        rest, rest_sizes = self._encoded([w for w, j in zip(words, joins) if not j], 5000)
        sizes, starts = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        for own, counts, before in ((joined, found[1], 0), (~joined, rest_sizes, len(found[0]))):
            sizes[own], starts[own] = counts, len(self._ids) + before + np.cumsum(counts) - counts
        self._starts = np.concatenate([self._starts, starts])
        self._sizes = np.concatenate([self._sizes, sizes])
        self._ids = np.concatenate([self._ids, found[0], rest])
        self._uses = np.concatenate([self._uses, np.zeros(len(sizes), np.int64)])

    def _words(self, text: str | None) -> list[str]:
        if not text:
            return []
        if self._special(text):
            return [text]  # these tokens are found before a text is split
        if not self._spaced:
            return _CLAUSE_END.sub(r" \g<0>", text.replace("\n", " ")).split(" ")
        if "\0" in text or _WIDE_SPACE.search(text):
            words = _SINGLE_SPACE.split(text)
            return [words[0], *(" " + w for w in words[1:])]
        return _CLAUSE_END.sub("\0\\g<0>", text).replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")

    def encode(self, texts: list[str | None], end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row (uint32), each text closed by ``end``, and each text's count with it.

        A null text counts as empty.
        """
        split = [self._words(t) for t in texts]
        at = self.numbers([w for ws in split for w in ws])
        self._uses += np.bincount(at, minlength=len(self._uses))
        sizes = self._sizes[at]
        before = np.concatenate([[0], np.cumsum(sizes)])
        last = np.cumsum(np.fromiter(map(len, split), np.int64, len(split)))
        counts = np.diff(before[np.concatenate([[0], last])]) + 1
        source = np.repeat(self._starts[at] - before[:-1], sizes) + np.arange(before[-1])
        out = np.full(int(counts.sum()), end, np.uint32)
        inner = np.ones(len(out), bool)
        inner[np.cumsum(counts) - 1] = False
        out[inner] = self._ids[source]
        return out, counts

"""Word-by-word encoding against plain calls of the tokenizers. The texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from llm_texts import reference_ids

from kestrel.llm.tokens import WordEncoder
from kestrel.llm.words import WordMemo


@pytest.mark.parametrize(("name", "spaced"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_ids_stay_right_while_the_memo_shrinks(tokenizers_dir, name, spaced):
    path, rng = f"{tokenizers_dir}/{name}", random.Random(1)
    words = ["the", "and", "<|endoftext|>", "x<|endoftext|>y", "  wide", "é", *("w%x" % rng.randrange(1 << 30) for _ in range(400))]
    encoder = WordEncoder(path, spaced)
    encoder._most_words = 50
    for _ in range(60):
        texts = [" ".join(rng.choice(words[: rng.choice([6, 400])]) for _ in range(rng.randrange(12))) for _ in range(4)]
        ids, counts = encoder.encode(texts, 7)
        assert ids.tolist() == [i for t in texts for i in [*reference_ids(path, t), 7]]
        assert counts.sum() == len(ids)


def test_special_strings_as_plain_text(tokenizers_dir):
    ids, _ = WordEncoder(f"{tokenizers_dir}/word_bpe_49k.json", False, literal=True).encode(["a <|endoftext|> b"], 49407)
    assert (ids == 49407).sum() == 1


@pytest.mark.parametrize(("name", "spaced"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_new_words_share_calls(tokenizers_dir, name, spaced):
    path, given = f"{tokenizers_dir}/{name}", []
    encoder = WordEncoder(path, spaced)
    words = [*(f"w{i:x}'s" for i in range(1, 2000)), "0", "a\nb", "\u0301x", "100,0", "\x1c", "end\t"]
    texts = [" ".join(words), "", " lead", "tail ", "  "]
    real = encoder._tokenizer

    class Counting:
        def encode_batch_fast(self, batch, **how):
            given.extend(batch)
            return real.encode_batch_fast(batch, **how)

    encoder._tokenizer = Counting()
    ids, _ = encoder.encode(texts, 7)
    assert ids.tolist() == [i for t in texts for i in [*reference_ids(path, t), 7]]
    assert len(given) < len(words) / 2


@pytest.mark.parametrize(("name", "spaced"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_words_at_clause_ends_are_not_new(tokenizers_dir, name, spaced):
    path = f"{tokenizers_dir}/{name}"
    encoder = WordEncoder(path, spaced)
    words = [f"{a}{b}{c}ñ" for a in "abcdefg" for b in "aeiou" for c in "xyz"]
    texts = [f"So {end.join(words)}" for end in (" ", ", ", ". ", ".\n", "., ", "\n")]
    ids, _ = encoder.encode(texts, 7)
    assert ids.tolist() == [i for t in texts for i in [*reference_ids(path, t), 7]]
    assert len(encoder._index) < 2.2 * len(words)


def test_a_memo_looks_few_times_for_a_word():
    class Counted(str):
        looks = 0

        def __hash__(self):
            Counted.looks += 1
            return super().__hash__()

    class Words(WordMemo):
        def _forget(self):
            self.added = []

        def _add(self, words):
            self.added += words

    memo = Words(most_words=3)
    assert memo.numbers([Counted(w) for w in "baba"]).tolist() == [0, 1, 0, 1]
    assert Counted.looks <= 6  # one for each word, one more for each new one
    assert memo.numbers(list("acdb")).tolist() == [1, 2, 3, 0]
    assert memo.added == list("bacd")
    assert memo.numbers(list("dd")).tolist() == [0, 0]  # it was full and began anew

"""Collocations against plain counting. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from kestrel.llm.collocations import CountAutomaton, mine_collocations

LOWER = {c: c + 32 for c in range(65, 91)}


def plain_collocations(rows, least: int, longest: int) -> set[tuple]:
    found, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            for k in range(1, longest + 1):
                found[lang or "und"].update(tuple(w[i : i + k]) for i in range(len(w) - k + 1))
    out = set()
    for lang, counts in found.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        within = Counter()
        for p, a in candidates.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    within[p[i : i + k]] = max(within[p[i : i + k]], a)
        rated = []
        for p, a in candidates.items():
            if not within[p] or 100 * within[p] < 50 * a:
                score, k = min((10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                rated.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rated), 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return out


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_equals_plain_counting(spark, longest):
    rng = random.Random(longest)
    vocabulary = ["the", "The", "of", "é", "z\x1cz", "a-b", "<|end|>", "next", "other", "rare", "ß", "\U0001f600"]
    texts = ["".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\t", ", ", "\n"]) for _ in range(rng.randrange(60))) for _ in range(150)]
    rows = [(rng.choice(["en", "de", None, "und"]), t) for t in texts] + [("en", "one Long set phrase here")] * 70 + [("en", None), ("fr", "")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n long, phrase string").repartition(5)
    got = mine_collocations(docs, longest=longest, least=4).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_collocations(rows, 4, longest)


def test_empty_table(spark, no_docs):
    assert mine_collocations(no_docs).count() == 0


def test_automaton_keeps_phrases_and_shares_states():
    rng = np.random.default_rng(0)
    phrases = np.unique(rng.integers(0, 6, (100, 3)), axis=0)
    counts = np.arange(len(phrases)) % 2 + 1
    names = [b"w%d" % i for i in range(6)]
    automaton = CountAutomaton.from_bytes(CountAutomaton.from_sorted(phrases, counts, names).to_bytes())
    back, weights = automaton.phrases()
    assert (back == phrases).all() and (weights == counts).all()
    assert len(automaton.levels[2][0]) < len(np.unique(phrases[:, :2], axis=0))
    asked = [[names[i] for i in p] for p in phrases] + [[b"w1", b"w2", b"none"]]
    assert automaton.compose(asked).tolist() == [*counts.tolist(), 0]

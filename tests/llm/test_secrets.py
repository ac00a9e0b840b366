"""Secret findings against plain patterns, and the network on secrets that no pattern knows.

All credentials here are random characters made up for the tests.
"""

from __future__ import annotations

import random
import re
import string

import numpy as np

from kestrel.llm import secrets
from kestrel.llm.secrets import SecretNetwork, candidate_parts, candidates, find_secrets, fit, fit_parts, pattern_findings

PLAIN = [
    (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
]


def plain_findings(text: str) -> list[tuple]:
    flags = [re.ASCII | re.IGNORECASE, 0, 0]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(PLAIN) for m in re.finditer(p, text, flags[k]) if ok(m))


def test_patterns_equal_plain_matches():
    rng = random.Random(1)
    pieces = ["token", "Secret", "API_KEY", "apikey", "paſſword", "=", ":", " ", '"', "'", "AKIA", "AKIAZ", "ABCD1234", "abc", "0123456789ab", "é", "\U0001f600", "\n", "x.y"]
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(25)))
        assert pattern_findings(text) == plain_findings(text), text


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    net = SecretNetwork.new(3, size=3, count=4, widths=(2, 3))
    windows, labels = rng.integers(0, 256, (6, 96)).astype(np.uint8), np.array([0.0, 1, 0, 1, 1, 0])

    def loss() -> float:
        p = 1 / (1 + np.exp(-net.logits(windows)))
        return float(-(labels * np.log(p) + (1 - labels) * np.log(1 - p)).mean())

    for values, slope in zip([net.embedding, *net.filters.values(), net.weights], net.gradients(windows, labels)):
        for at in zip(*(rng.integers(0, n, 12) for n in values.shape)):
            before = values[at]
            values[at] = before + 1e-5
            above = loss()
            values[at] = before - 1e-5
            below = loss()
            values[at] = before
            assert abs((above - below) / 2e-5 - slope[at]) < 1e-6


def _made_up(rng: random.Random, count: int) -> list[str]:
    hexes = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    digits = lambda n: "".join(rng.choice(string.digits) for _ in range(n))
    return [f"some words {rng.choice(['', 'here '])}" + rng.choice([f'token = "{hexes(40)}"', f"order {digits(16)}", f"call {digits(13)}"]) + " and more" for _ in range(count)]


def test_network_finds_what_patterns_miss(spark, odd_docs):
    rng = random.Random(2)
    missed = "see f3ef4d6b2755a36d7d9c2/5bd72c4d5f67e061f for more"
    texts = [*_made_up(rng, 900), missed]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, score int").repartition(4)
    found = {r["doc_id"]: r["findings"] for r in find_secrets(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts[:-1]):
        assert [(f["start"], f["kind"], f["end"]) for f in found[i]] == plain_findings(text)  # numbers are left alone
    assert [(missed[f["start"] : f["end"]], f["kind"]) for f in found[900]] == [(missed.split()[1], 3)]
    odd = find_secrets(odd_docs).collect()
    assert len(odd) == odd_docs.count() and not any(r["findings"] for r in odd)
    assert find_secrets(odd_docs.limit(0)).count() == 0


def test_recall_held_out():
    texts = _made_up(random.Random(3), 1500)
    found = [c for t in texts for c in candidates(t, pattern_findings(t))]
    net = fit([c["windows"] for c in found[:1000]], np.array([c["known"] for c in found[:1000]]))
    rest = found[1000:]
    scores, known = net.scores([c["windows"] for c in rest]), np.array([c["known"] for c in rest])
    assert (scores[known] >= min(net.cuts)).mean() >= 0.9 and (scores[~known] >= min(net.cuts)).mean() <= 0.02


def test_long_candidates_overlap_and_windows():
    text = "x" * 5000 + "1" + ' secret="' + "a1" * 3000 + '"'
    base = pattern_findings(text)
    found = candidates(text, base)
    assert [(c["start"], c["end"], c["known"]) for c in found] == [(0, 5001, False), (5010, 11010, True)]
    assert [len(c["windows"]) // 96 for c in found] == [105, 125]


def test_every_candidate_trains(spark, monkeypatch):
    monkeypatch.setattr(secrets, "PART_BYTES", 200_000)
    rng = random.Random(4)
    texts = [*_made_up(rng, 9000), "x" * 5000 + "1"]
    found = [{"candidates": candidates(t, pattern_findings(t))} for t in texts]
    kind = "candidates array<struct<start:int,end:int,known:boolean,windows:binary>>"
    each = candidate_parts(spark.createDataFrame([(f["candidates"],) for f in found], kind))
    seen = [windows for part in each(lambda examples, _: examples) for windows in part]
    assert sorted(seen) == sorted({c["windows"] for f in found for c in f["candidates"]}) and len(seen) > 8000
    assert len(each(lambda examples, _: len(examples))) > 3
    net = fit_parts(each)
    rest = [c for t in _made_up(rng, 600) for c in candidates(t, pattern_findings(t))]
    scores, known = net.scores([c["windows"] for c in rest]), np.array([c["known"] for c in rest])
    assert (scores[known] >= min(net.cuts)).mean() >= 0.9 and (scores[~known] >= min(net.cuts)).mean() <= 0.02

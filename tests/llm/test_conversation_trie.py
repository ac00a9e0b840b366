"""The conversation trie against one built from nested lists. All turns are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from kestrel.llm.conversation_trie import conversation_trie, turn_paths

TURNS = "conv_id long, turn long, role string, text string, path string, depth int"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = sum(saved[k] for k in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    return {
        (
            min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node],
            sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(node)).encode()).hexdigest(),
        )
        for node, m in members.items()
    }


@pytest.fixture
def small_batches(spark):
    """Few rows in a batch, so that most nodes spread over several blocks."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, 5)
    yield
    spark.conf.set(key, before)


@pytest.mark.parametrize("seed", range(3))
def test_equals_plain_trie(spark, small_batches, seed):
    rng = random.Random(seed)
    words = ["", "a", "bb", "ccc é"]
    conversations = {c: [("user", rng.choice(words)) for _ in range(rng.choice([1, 2, 3, 9]))] for c in rng.sample(range(5000), 150)}
    conversations |= {c: [("user", "same"), ("assistant", "x" * 70)] for c in range(5000, 5060)}  # a third are copies
    rows = [(c, i, r, t, "x", 1) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    got = conversation_trie(turn_paths(spark.createDataFrame(rows, TURNS).repartition(3))).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_trie(conversations)


def test_order_and_nulls(spark):
    rows = [(1, 2, "user", "b", "x", 1), (1, None, None, None, "x", 1), (1, 2, "user", "a", "x", 1), (2, 0, "", "", "x", 1)]
    got = conversation_trie(turn_paths(spark.createDataFrame(rows, TURNS))).collect()
    assert {tuple(r) for r in got} == plain_trie({1: [("", ""), ("user", "a"), ("user", "b")], 2: [("", "")]})


def test_conversations_without_turns(spark, small_batches):
    paths = spark.createDataFrame([(i, None if i % 2 else b"") for i in range(40)], "conv_id long, path binary")
    assert {tuple(r) for r in conversation_trie(paths).collect()} == plain_trie({i: [] for i in range(40)})
    assert conversation_trie(paths.limit(0)).count() == 0


def test_one_very_long_conversation(spark):
    turns = [("user", str(i)) for i in range(3000)]
    rows = [(c, i, r, t, "x", 1) for c, n in ((1, 3000), (2, 2000), (3, 5)) for i, (r, t) in enumerate(turns[:n])]
    got = conversation_trie(turn_paths(spark.createDataFrame(rows, TURNS))).collect()
    assert {tuple(r) for r in got} == plain_trie({1: turns, 2: turns[:2000], 3: turns[:5]})

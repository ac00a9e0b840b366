"""Packing: rows against exhaustive search, and whole documents without gaps or losses."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import zlib
from llm_texts import reference_ids

from kestrel.llm.packing import pack_documents, plan_rows


def fewest_rows(items, capacity):
    best = [len(items)]

    def go(i, rows):
        if len(rows) >= best[0]:
            return
        if i == len(items):
            best[0] = len(rows)
            return
        for k in range(len(rows)):
            if rows[k] + items[i] <= capacity:
                go(i + 1, [*rows[:k], rows[k] + items[i], *rows[k + 1 :]])
        go(i + 1, [*rows, items[i]])

    go(0, [])
    return best[0]


def test_plan_is_near_the_optimum():
    random.seed(5)
    worse = 0
    for _ in range(300):
        capacity = random.choice([5, 10, 13, 20])
        items = sorted((random.randint(1, capacity) for _ in range(random.randint(0, 8))), reverse=True)
        assignments, rows = plan_rows(Counter(items), capacity)
        best = fewest_rows(items, capacity)
        assert best <= rows <= best + 1
        worse += rows > best
        placed = defaultdict(list)
        for a in assignments:
            for r in range(a.rows):
                placed[a.row + r] += [(a.offset + k * a.length, a.length) for k in range(a.per_row)]
        assert sorted(n for row in placed.values() for _, n in row) == sorted(items)
        for row in placed.values():
            end = 0
            for offset, n in sorted(row):
                assert offset == end
                end += n
            assert end <= capacity
    assert worse <= 6


def test_documents_are_whole_and_gapless(odd_docs, no_docs, tokenizers_dir):
    path = f"{tokenizers_dir}/word_bpe_49k.json"
    rows = pack_documents(odd_docs, path).collect()
    by_doc, by_row = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_row[r["sequence_id"]].append((r["offset"], r["length"]))
    for d in odd_docs.collect():
        ids = reference_ids(path, d["text"]) + [1]
        pieces = sorted(by_doc[d["doc_id"]], key=lambda r: r["piece"])
        assert [p["start"] for p in pieces] == list(range(0, len(ids), 4096))
        for p in pieces:
            own = ids[p["start"] : p["start"] + 4096]
            assert (p["length"], p["ids_crc32"]) == (len(own), zlib.crc32(np.array(own, "<u4").tobytes()))
    for row in by_row.values():
        end = 0
        for offset, n in sorted(row):
            assert offset == end
            end += n
        assert end <= 4096
    assert len(by_row) == math.ceil(sum(r["length"] for r in rows) / 4096)
    assert pack_documents(no_docs, path).count() == 0

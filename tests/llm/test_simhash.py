"""SimHash groups against all pairs on small tables."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from kestrel.llm.components import connected_components
from kestrel.llm.simhash import fingerprint, gray_rank, near_duplicate_groups, near_links


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def smallest_reachable(codes, most):
    """codes: id -> fingerprint."""
    ids, found = sorted(codes), {}
    for start in ids:
        if start in found:
            continue
        found[start], todo = start, [start]
        while todo:
            a = todo.pop()
            for b in ids:
                if b not in found and (codes[a] ^ codes[b]).bit_count() <= most:
                    found[b] = start
                    todo.append(b)
    return found


def test_gray_rank_inverts_the_gray_code():
    ranks = np.arange(5000, dtype=np.uint64)
    assert (gray_rank(ranks ^ (ranks >> np.uint64(1))) == ranks).all()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 540)] + [(7, 3), (3, 7), (9, 9), (540, 520)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {i: 100 for i in range(100, 161)} | {i: 500 for i in range(500, 541)} | {3: 3, 7: 3}
    assert found == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("most,bucket_rows", [(2, 1 << 16), (2, 5), (1, 5), (0, 5)])
def test_links_join_what_all_pairs_join(spark, most, bucket_rows):
    random.seed(most)
    codes = set()
    for _ in range(25):
        seed = random.getrandbits(64)
        for _ in range(12):
            seed ^= sum(1 << random.randrange(64) for _ in range(random.choice([1, 2, 3])))
            codes.add(seed & (1 << 64) - 1)
    codes = {i: c for i, c in enumerate(sorted(codes, key=lambda c: c * 7 % 1009))}
    rows = [(c - (1 << 64) if c >> 63 else c, i) for i, c in codes.items()]
    table = spark.createDataFrame(rows, "fingerprint long, node long")
    found = {i: i for i in codes} | {
        r["node"]: r["component"] for r in connected_components(near_links(table, most, bucket_rows)).collect()
    }
    assert found == smallest_reachable(codes, most)


def test_documents(spark, odd_docs, no_docs, sf0001):
    sample = spark.read.parquet(f"{sf0001}/documents.parquet")
    for docs in (odd_docs, sample):
        texts = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
        codes = {i: plain_fingerprint(t) for i, t in texts.items()}
        expected = smallest_reachable(codes, 2)
        got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicate_groups(docs).collect()}
        assert got == {i: (f"{codes[i]:016x}", expected[i]) for i in codes}
        assert all(fingerprint(t) == codes[i] for i, t in texts.items())
    assert near_duplicate_groups(no_docs).count() == 0

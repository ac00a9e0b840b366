"""Token files: exact round trips of ids, planes and odd documents."""

import zlib

import numpy as np
import pytest
from llm_texts import reference_ids

from kestrel.llm.token_planes import join_planes, read_token_planes, split_planes, token_plane_digests, write_token_planes


@pytest.mark.parametrize("unit", [1, 8])
@pytest.mark.parametrize("count", [0, 1, 7, 8, 1000])
def test_planes_give_the_ids_back(unit, count):
    ids = np.random.default_rng(count).integers(0, 2**32, count, np.uint32) >> np.uint32(count % 17)
    planes = split_planes(ids, unit)
    assert (join_planes(planes, count, unit) == ids).all()


@pytest.mark.parametrize("unit,block", [(1, 64), (8, 1000)])
def test_files_hold_every_document_in_order(spark, odd_docs, tokenizers_dir, tmp_path, unit, block):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    files = write_token_planes(odd_docs, str(tmp_path / "files"), path, 2, unit=unit, block_ids=block)
    rows = read_token_planes(files).orderBy("doc_id").collect()
    start = 0
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    assert [r["doc_id"] for r in rows] == sorted(texts)
    for r in rows:
        ids = reference_ids(path, texts[r["doc_id"]]) + [2]
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        assert (r["start"], r["n_tokens"]) == (start, len(ids))
        start += len(ids)


def test_digests(spark, odd_docs, no_docs, tokenizers_dir, tmp_path):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    rows = {r["doc_id"]: r for r in token_plane_digests(odd_docs, path, str(tmp_path / "a")).collect()}
    assert rows[0]["ids_crc32"] == zlib.crc32(np.array([2], "<u4").tobytes())
    assert token_plane_digests(no_docs, path, str(tmp_path / "b")).count() == 0

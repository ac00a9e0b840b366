"""The operators applied to the document tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import collocations, domain_scores, language, packing, secrets, simhash, string_tiling, token_planes, toxicity
from kestrel.session import read_table, scratch_path


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def _remainder(divisor: int) -> Column:
    """The fold of a document: the crc32 of its id as text, divided by ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def token_file_checksums(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's place and checksum in bit-plane token files, read back from them."""
    path = tokenizer_file("byte_bpe_50k.json", tokenizers)
    return token_planes.token_plane_digests(read_table(spark, data_dir, "documents"), path, scratch_path(spark, "token-planes"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's pieces with their places in sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, predicted by a model that never saw the held-out fifth of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _remainder(5) == 0
    found = language.label_languages(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, scored by a model that never saw the labels of the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _remainder(4) == 2
    model = toxicity.train(docs.where(~held_out), read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much closer every document is to those labelled as good than to all others."""
    good = read_table(spark, data_dir, "labels").where("quality = 1")
    return domain_scores.score_against_target(read_table(spark, data_dir, "documents"), good)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of the item found."""
    return string_tiling.find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets as kind:start:end, and a checksum of those that the patterns found."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    kinds = F.array(*map(F.lit, secrets.KINDS))
    as_text = lambda spans: F.array_join(F.transform(spans, lambda f: F.concat_ws(":", F.get(kinds, f["kind"]), f["start"], f["end"])), ",")
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(i).alias(f"n_{name}") for i, name in enumerate(secrets.KINDS[:3])),
        F.sha2(as_text(F.filter("findings", lambda f: f["kind"] < 3)), 256).alias("base_sha256"),
        as_text(F.col("findings")).alias("spans"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 2000 collocations of every language."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents"))

"""Turns a table of raw documents into packed training sequences.

Each stage takes the session, the documents its predecessor kept and the folder
of tables, and returns a DataFrame: the documents to keep, with the columns they
came with, or for the last stage the places of their tokens in sequences. A
stage's result is written to shared storage before the next one starts, so a
lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.llm import language, packing, plans, simhash, string_tiling, toxicity
from kestrel.llm.storage import small_batches, stored
from kestrel.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the classifier, fitted on the labelled ones, finds toxic."""
    return toxicity.keep_harmless(docs, toxicity.train(docs, read_table(spark, sf_dir, "labels")))


def drop_unrecognised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents without letters and those of which the learned languages together cover less than half."""
    return language.keep_recognised(docs, language.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Of rows that repeat both id and text one stays. Different texts under one id
    are not taken for repeats, nor are rows without an id.
    """
    copies = simhash.near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = stored(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():  # spares the texts a shuffle
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item, whole or in reordered parts."""
    found = string_tiling.find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give the tokens of all remaining documents their places in sequences of 4096."""
    return packing.pack_documents(docs, plans.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unrecognised),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    with small_batches(spark):  # whole texts take much memory in Python
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

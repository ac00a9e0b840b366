"""The pipeline on the small tables: every stage keeps the columns and its decisions take effect."""

import corpus_pipeline
from kestrel.llm.storage import stored


def test_stages(spark, sf001, tokenizers_dir):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, sf001), "stage")
        if name != "packing":
            after = docs.count()
            assert docs.columns == columns and 0.8 * before < after <= before
            before = after
    assert docs.select("doc_id").distinct().count() == before


def test_odd_documents_pass_through(spark, odd_docs, sf001, tokenizers_dir):
    for name, stage in corpus_pipeline.STAGES[1:4]:
        kept = stage(spark, odd_docs, sf001)
        assert kept.columns == odd_docs.columns and kept.count() <= 10
        assert stage(spark, odd_docs.limit(0), sf001).count() == 0


def test_repeated_rows_stay_once(spark):
    rows = [(1, "a b c d e f g h"), (1, "a b c d e f g h"), (2, "a b c d e f g h"), (3, "q r s t u v w x y z"), (3, "k l m n o p 1 2 3 4")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == sorted({rows[0], rows[3], rows[4]})

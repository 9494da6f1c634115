"""The corpus pipeline over the small tables: what each stage keeps."""

from __future__ import annotations

import corpus_pipeline


def test_stages_hand_on_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns, name
        assert 0.7 * before < kept.count() <= before, name
    tokens = corpus_pipeline.run(spark, sf001)
    assert tokens.columns == ["doc_id", "token_ids", "n_tokens"] and tokens.count() == tokens.select("doc_id").distinct().count()


def test_documents_without_an_id_or_text_pass_the_near_duplicate_stage(spark):
    words = " ".join(f"w{i}" for i in range(60))
    rows = [(1, words), (2, words), (None, words), (None, None), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect() if r.doc_id) == [(1, words), (3, None)]
    assert kept.filter("doc_id IS NULL").count() == 2

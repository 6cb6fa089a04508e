"""The whole pipeline over small tables, and over the test tables with odd rows."""

from __future__ import annotations

import os

import corpus_pipeline


def test_all_stages_take_effect(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, odd_dir), "documents")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] == counts[2] > counts[3] > counts[4] > 0.5 * counts[0]
    mix = corpus_pipeline.mix_to_weights(spark, docs, odd_dir).groupBy("doc_id", "text").count().collect()
    assert len(mix) <= counts[4] and max(r["count"] for r in mix) == 2


def test_empty_documents(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd_dir)
        assert docs.count() == 0, name

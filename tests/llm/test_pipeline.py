"""The stages from raw documents to shards."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.corpora import sentence


def test_whole_pipeline(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    got = corpus_pipeline.run(spark, f"{data_root}/sf0.01")
    assert got.columns == [*documents.columns, "shard", "slot"]
    assert 0 < got.select("doc_id").distinct().count() <= documents.count()


def test_each_filter_drops_what_it_should(spark, scratch):
    """Copies and benchmark passages go, other documents stay, and no documents at all are fine."""
    rng = random.Random(4)
    item, texts = sentence(rng, 40), [sentence(rng, 80) for _ in range(20)]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    rows = [(i, t, "en", "a", len(t)) for i, t in enumerate([*texts, texts[0], f"{texts[1]} {item}"])] + [(50, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    ids = lambda frame: {r["doc_id"] for r in frame.collect()}
    assert ids(corpus_pipeline.keep_one_of_near_copies(spark, docs, scratch)) == ids(docs) - {20}
    assert ids(corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)) == ids(docs) - {21}
    assert ids(corpus_pipeline.keep_good_quality(spark, docs, scratch)) == ids(docs)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), scratch).count() == 0, name

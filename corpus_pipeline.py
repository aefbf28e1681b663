"""From raw documents to sharded training data, in five stages.

Each stage reads what the one before it wrote.  The first four return the columns of ``documents``;
the last adds ``shard`` and ``slot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.decontamination import benchmark_passages
from viewpulse.llm.mixing import mix_sources, mixed_documents
from viewpulse.llm.near_copies import link_near_copies
from viewpulse.llm.quality import fit_neighbours, labelled_sample, score_column
from viewpulse.llm.sharding import shard_by_range
from viewpulse.llm.tables import free_name, stored
from viewpulse.plans.pipeline import source_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled texts are mostly of low quality."""
    model = fit_neighbours(labelled_sample(docs, source_table(spark, sf_dir, "labels"), "quality", F.lit(True)))
    return docs.where(score_column(model) >= 0.5)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    spare = stored(link_near_copies(docs).where("not kept").select("doc_id"), "near-copies")
    return docs.join(spare, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold the text of a benchmark item."""
    found = benchmark_passages(docs, source_table(spark, sf_dir, "benchmark"))
    return docs.join(stored(found.select("doc_id").distinct(), "benchmark-leaks"), "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take of each source as much as its weight asks for, some documents more than once or in part."""
    return mixed_documents(docs, *mix_sources(docs))


def put_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents into shards of nearly equal size."""
    key, size = free_name(docs, "text_key"), free_name(docs, "text_size")
    measured = (docs.withColumn(key, F.xxhash64("text"))
                .withColumn(size, (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")))
    return shard_by_range(measured, key=key, size=size, record="doc_id").drop(key, size)


STAGES = [
    ("quality", keep_good_quality),
    ("near-copies", keep_one_of_near_copies),
    ("benchmark-leaks", drop_benchmark_leaks),
    ("mix", mix_to_weights),
    ("shards", put_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written before the next stage reads it."""
    docs = source_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs

"""Corpus jobs over a folder of source tables, one function for each report."""

from __future__ import annotations

from secrets import token_bytes

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.decontamination import benchmark_passages
from viewpulse.llm.language_model import score_by_backoff
from viewpulse.llm.manifest import folded, prove_records, record_digest, siblings_digest
from viewpulse.llm.mixing import mix_sources, words_taken
from viewpulse.llm.near_copies import link_near_copies
from viewpulse.llm.phrases import collocations
from viewpulse.llm.quality import fit_neighbours, labelled_sample, score_texts
from viewpulse.llm.sharding import shard_by_range
from viewpulse.llm.surrogates import replace_personal_data
from viewpulse.llm.tables import lower_ascii, stored
from viewpulse.llm.vector_search import nearest_neighbours
from viewpulse.llm.web_archives import page_of, read_archives, write_archives
from viewpulse.plans.pipeline import source_table
from viewpulse.session import run_folder


def size_balanced_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sixteen shards of nearly equal size in bytes, with copies of a text side by side."""
    text = F.col("text")
    records = source_table(spark, source_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_key"))
    sharded = shard_by_range(records, key="text_key", size="size", record="doc_id")
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    sized, mixed = mix_sources(source_table(spark, source_dir, "documents"))
    return words_taken(sized, mixed).select("doc_id", "size", "source_size", "target", "taken")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; a third of the documents is held out from the labels."""
    documents = source_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_neighbours(labelled_sample(documents, source_table(spark, source_dir, "labels"), "quality", ~held_out))
    return score_texts(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def leaked_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold the text of a benchmark item, with the place and the similarity."""
    return benchmark_passages(source_table(spark, source_dir, "documents"), source_table(spark, source_dir, "benchmark"))


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's group of near copies: three-word shingles, at least 85 % in common."""
    return link_near_copies(source_table(spark, source_dir, "documents"), width=3, percent=85)


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    vectors = source_table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def texts_without_personal_data(spark: SparkSession, source_dir: str, key: bytes | None = None) -> DataFrame:
    """Every document with surrogates for personal data and secrets.

    Whoever has the ``key`` can tell whose surrogate is whose.  Without one, a new key is drawn and forgotten: other runs give other surrogates.
    """
    return replace_personal_data(source_table(spark, source_dir, "documents").select("doc_id", "text"), key or token_bytes(32))


def text_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model score of every document; a fifth of the documents is held out from training."""
    return score_by_backoff(source_table(spark, source_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 1)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every page to web archives, read them back, and tell what each page's record holds.

    A revisit has no payload of its own; its size and digest are those of the response that it refers to.
    """
    folder = run_folder(spark, "archives")
    write_archives(source_table(spark, source_dir, "pages"), folder)
    damaged = F.raise_error(F.concat(F.lit("damaged archive record "), "record_id"))
    records = stored(read_archives(spark, folder).select(
        "record_id", F.when(F.col("intact"), F.col("record_type")).otherwise(damaged).alias("record_type"), "refers_to",
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")), "archive-records")
    responses = stored(records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes"), F.col("payload_digest").alias("full_digest")).distinct(), "archive-responses")
    revisit = F.col("refers_to").isNotNull()
    return records.join(responses, "refers_to", "left").select(
        page_of(F.col("record_id")).alias("page_id"), F.when(revisit, F.col("full_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("full_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"), "record_type", page_of(F.col("refers_to")).alias("refers_to"))


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each language's two- and three-word phrases whose words keep together most."""
    return collocations(source_table(spark, source_dir, "documents"))


def verified_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hash every document into one tree, and check the proofs of all of them.

    To see the check fail, a fifth of the documents is tested with its text in lower case.
    """
    text = lambda value: record_digest("doc_id", "source", "lang", "n_chars", value)
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    digests = source_table(spark, source_dir, "documents").select(
        "doc_id", "source", text(F.col("text")).alias("leaf"), F.when(changed, text(lower_ascii(F.col("text")))).alias("changed_leaf"))
    proved = prove_records(stored(digests, "document-digests"), group="source", order="doc_id", digest="leaf")
    root = folded(F.coalesce("changed_leaf", "leaf"), F.col("proof"))
    return (proved.select("doc_id", "leaf", "subroot", "root", siblings_digest(F.col("proof")).alias("proof_sha256"), root.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))

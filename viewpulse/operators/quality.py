"""Data-quality reports over raw and conformed inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.columns import CONTENT_COLUMNS
from viewpulse.functions.timestamps import parse_event_time, utc_date


def unmatched_ids(named: DataFrame, id_col: str, dimension: DataFrame, dim_key: str) -> DataFrame:
    """Ids on named events with no row of ``dimension`` holding them, with event counts.

    Events are counted per id first (map-side combine), so a hot id costs one
    row per partition before the anti-join against the distinct keys.
    """
    counts = (named.where(F.col(id_col).isNotNull())
              .groupBy(id_col).agg(F.count(F.lit(1)).alias("events")))
    keys = dimension.select(F.col(dim_key).alias(id_col)).where(F.col(id_col).isNotNull()).distinct()
    return counts.join(keys, id_col, "left_anti")


def duplicate_content_keys(content: DataFrame) -> DataFrame:
    """SHARE_URLs on more than one catalogue row, with distinct rows and titles."""
    return (content.where(F.col("SHARE_URL").isNotNull())
            .groupBy("SHARE_URL").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(F.struct(*CONTENT_COLUMNS)).alias("distinct_rows"),
                F.count_distinct("TITLE").alias("distinct_titles"))
            .where(F.col("rows") > 1))


def duplicate_talent_ids(talent: DataFrame) -> DataFrame:
    """Roster ids on more than one row, with the number of distinct names."""
    return (talent.groupBy("_ID").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct("NAME").alias("distinct_names"))
            .where(F.col("rows") > 1))


def content_type_backfill(named: DataFrame) -> DataFrame:
    """A content type for ids with untyped events: the most frequent type of the id.

    Ties go to the least type in binary order.  Counting happens per
    (id, type) first, so the per-id step sees a handful of rows per id.
    """
    per_type = (named.where(F.col("content_id").isNotNull())
                .groupBy("content_id", "content_type").agg(F.count(F.lit(1)).alias("n")))
    rank = F.when(F.col("content_type").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("content_type")))
    per_id = per_type.groupBy("content_id").agg(
        F.min_by("content_type", rank).alias("inferred_type"),
        F.coalesce(F.sum(F.when(F.col("content_type").isNull(), F.col("n"))), F.lit(0)).alias("null_type_events"),
        F.coalesce(F.sum(F.when(F.col("content_type").isNotNull(), F.col("n"))), F.lit(0)).alias("typed_events"),
    )
    return per_id.where(F.col("null_type_events") > 0).select(
        "content_id", "inferred_type", F.col("null_type_events").cast("bigint"), F.col("typed_events").cast("bigint"))


def unparsed_timestamps(named: DataFrame) -> DataFrame:
    """Timestamp texts of named events that do not parse, with event counts (null included)."""
    bad = named.where(parse_event_time(F.col("timestamp")).isNull())
    return bad.groupBy(F.col("timestamp").alias("timestamp_text")).agg(F.count(F.lit(1)).alias("events"))


def daily_named_events(named: DataFrame) -> DataFrame:
    """Named events per UTC event date, and how many of them carry a content id."""
    dated = named.select(utc_date(parse_event_time(F.col("timestamp"))).alias("date"), "content_id")
    return (dated.where(F.col("date").isNotNull()).groupBy("date")
            .agg(F.count(F.lit(1)).alias("events"), F.count("content_id").alias("with_content")))


def distinct_event_records(records: DataFrame) -> DataFrame:
    """One row per distinct (ANONID, LOG, GEO), with its earliest copy and the copy count.

    Nulls compare equal.  The earliest copy is the least (received_at,
    source_file) pair; partial aggregation collapses repeats map-side.
    """
    first = F.min(F.struct("received_at", "source_file"))
    grouped = records.groupBy("ANONID", "LOG", "GEO").agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
    return grouped.select("ANONID", "LOG", "GEO", F.col("first.source_file").alias("source_file"),
                          F.col("first.received_at").alias("received_at"), "copies")

"""The engagement mart.

Grain: one row per combination of content, catalogue title and type, event
content type, talent name and type, country, city and app OS.  Measures:
``views`` (joined event rows), ``avg_duration_seconds`` (mean of non-null
durations), ``first_seen``/``last_seen`` (least and greatest timestamp text
in binary order).

Plan shape.  Events are first reduced to *partials* grouped by the event
dimensions and the two join keys (map-side combine, then one shuffle).  Only
the partials are joined to the catalogue and the roster, so a hot content id
that carries a large share of all events costs a handful of rows in the
join, and null keys are few.  The final aggregate merges partials: views
add up, duration sums and counts add up, first/last take min/max.  The same
partials let new event batches be merged into a stored mart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.columns import MART_COLUMNS, MART_DIMENSIONS
from viewpulse.operators.staging import conform_content, conform_talent

EVENT_KEYS: list[str] = ["content_id", "talent_id", "content_type", "country_name", "city", "app_os"]
PARTIAL_MEASURES: list[str] = ["views", "duration_sum", "duration_count", "first_seen", "last_seen"]


def event_partials(named: DataFrame, *periods: str) -> DataFrame:
    """Per event-dimension combination: count, duration sum and count, first and last text.

    ``periods`` name further columns to keep apart, such as a date.
    """
    return named.groupBy(*periods, *EVENT_KEYS).agg(
        F.count(F.lit(1)).alias("views"),
        F.sum("duration_seconds").alias("duration_sum"),
        F.count("duration_seconds").alias("duration_count"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def join_dimensions(partials: DataFrame, content: DataFrame, talent: DataFrame) -> DataFrame:
    """Left-join partials to every matching catalogue and roster row.

    Null or unmatched keys keep the row with null attributes; repeated keys
    multiply rows.  Join strategy is left to the optimizer: a side under the
    broadcast threshold (by statistics, or by measured shuffle size under
    adaptive execution) is broadcast, otherwise both sides shuffle on the key
    and adaptive skew handling splits oversized partitions.
    """
    catalogue = conform_content(content).where(F.col("content_id").isNotNull())
    roster = conform_talent(talent).where(F.col("talent_id").isNotNull())
    return partials.join(catalogue, "content_id", "left").join(roster, "talent_id", "left")


def _added_up(partials: DataFrame, dimensions: list[str]) -> DataFrame:
    """Partial measures for each combination of ``dimensions``."""
    return partials.groupBy(*dimensions).agg(
        F.sum("views").alias("views"),
        F.sum("duration_sum").alias("duration_sum"),
        F.sum("duration_count").alias("duration_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def merge_partials(joined: DataFrame, *periods: str) -> DataFrame:
    """Stored-mart form: the nine dimensions with additive partial measures."""
    return _added_up(joined, [*periods, *MART_DIMENSIONS])


def _mean_duration() -> Column:
    return F.when(F.col("duration_count") > 0, F.col("duration_sum") / F.col("duration_count")).cast("double")


def finish_mart(partial_mart: DataFrame, *periods: str) -> DataFrame:
    """The published mart columns from partial measures."""
    return partial_mart.select(
        *periods, *MART_DIMENSIONS,
        F.col("views").cast("bigint").alias("views"),
        _mean_duration().alias("avg_duration_seconds"),
        "first_seen", "last_seen",
    ).select(*periods, *MART_COLUMNS)


def engagement_partials(named: DataFrame, content: DataFrame, talent: DataFrame, *periods: str) -> DataFrame:
    """The mart in partial form, ready to store or to merge with later batches."""
    return merge_partials(join_dimensions(event_partials(named, *periods), content, talent), *periods)


def engagement_summary(named: DataFrame, content: DataFrame, talent: DataFrame) -> DataFrame:
    """The engagement mart from named events, catalogue rows and roster rows."""
    return finish_mart(engagement_partials(named, content, talent))


def combine_partial_marts(*marts: DataFrame, periods: tuple[str, ...] = ()) -> DataFrame:
    """Merge several partial marts (same grain) into one."""
    union = marts[0]
    for other in marts[1:]:
        union = union.unionByName(other)
    return _added_up(union, [*periods, *MART_DIMENSIONS])


def one_row_per_key(rows: DataFrame, key: str) -> DataFrame:
    """A single row for each ``key``, the least one, so that a join on it cannot multiply rows."""
    rest = [c for c in rows.columns if c != key]
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*rest)).alias("row")).select(key, "row.*")


def fill_content_types(partials: DataFrame) -> DataFrame:
    """Give events without a content type the one that most events of the same content have; ties go to the least in binary order."""
    typed = partials.where(F.col("content_id").isNotNull() & F.col("content_type").isNotNull())
    counts = typed.groupBy("content_id", "content_type").agg(F.sum("views").alias("n"))
    usual = counts.groupBy("content_id").agg(F.min_by("content_type", F.struct(-F.col("n"), "content_type")).alias("usual_type"))
    filled = partials.join(usual, "content_id", "left").withColumn("content_type", F.coalesce("content_type", "usual_type"))
    return _added_up(filled, EVENT_KEYS)


def deduplicated_mart(partials: DataFrame, content: DataFrame, talent: DataFrame) -> DataFrame:
    """A mart by event dimensions from partials of distinct events, in which each event counts once whatever repeats in the other tables."""
    return (fill_content_types(partials)
            .join(one_row_per_key(conform_content(content), "content_id"), "content_id", "left")
            .join(one_row_per_key(conform_talent(talent), "talent_id"), "talent_id", "left")
            .select(*EVENT_KEYS, "TITLE", "content_type_csv", "talent_name", "talent_type", F.col("views").cast("bigint").alias("views"),
                    _mean_duration().alias("avg_duration_seconds"), "first_seen", "last_seen"))

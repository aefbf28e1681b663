"""Cleaning the mart for the dashboard, and the data-quality profile of it.

The cleaned mart has twelve columns: nulls in the text dimensions become
fill labels, null views become 0, a null mean duration becomes the
unweighted mean over all mart rows, rows with negative views are dropped,
and ``content_type_csv`` repeats the (filled) event content type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.columns import CLEAN_COLUMNS, FACETS, FILL_LABELS
from viewpulse.operators.numbering import number_rows


def _duration() -> Column:
    return F.nanvl(F.col("avg_duration_seconds"), F.lit(None).cast("double"))


def _filled(mart: DataFrame, mean: Column, *periods: str) -> DataFrame:
    """Mart rows with fills applied, before any row is dropped."""
    return mart.select(
        *periods,
        F.coalesce(F.col("app_os"), F.lit(FILL_LABELS["app_os"])).alias("app_os"),
        F.coalesce(F.col("content_id"), F.lit(FILL_LABELS["content_id"])).alias("content_id"),
        F.coalesce(F.col("TITLE"), F.lit(FILL_LABELS["title"])).alias("title"),
        F.coalesce(F.col("content_type"), F.lit(FILL_LABELS["content_type"])).alias("content_type"),
        F.coalesce(F.col("talent_name"), F.lit(FILL_LABELS["talent_name"])).alias("talent_name"),
        F.coalesce(F.col("country_name"), F.lit(FILL_LABELS["country_name"])).alias("country_name"),
        F.coalesce(F.col("city"), F.lit(FILL_LABELS["city"])).alias("city"),
        F.coalesce(F.col("views"), F.lit(0).cast("bigint")).alias("views"),
        F.coalesce(_duration(), mean).alias("avg_duration_seconds"),
        "first_seen", "last_seen",
    )


def clean_summary(mart: DataFrame) -> DataFrame:
    """The cleaned mart (twelve columns), one row per kept mart row."""
    filled = _filled(mart, mart.select(F.avg(_duration())).scalar()).where(F.col("views") >= 0)
    return filled.withColumn("content_type_csv", F.col("content_type")).select(*CLEAN_COLUMNS)


def clean_periods(mart: DataFrame, period: str) -> DataFrame:
    """As :func:`clean_summary` for a mart that keeps periods apart: each is cleaned as if it were the whole mart."""
    means = mart.groupBy(period).agg(F.avg(_duration()).alias("period_mean"))
    filled = _filled(mart.join(means, period), F.col("period_mean"), period).where(F.col("views") >= 0)
    return filled.withColumn("content_type_csv", F.col("content_type")).select(period, *CLEAN_COLUMNS)


def quality_row_counts(mart: DataFrame) -> DataFrame:
    """Rows before and after cleaning, rows removed and the percent removed."""
    counts = mart.agg(
        F.count(F.lit(1)).alias("original_rows"),
        F.count_if(F.coalesce(F.col("views"), F.lit(0)) >= 0).alias("clean_rows"),
    )
    removed = F.col("original_rows") - F.col("clean_rows")
    return counts.select(
        "original_rows", "clean_rows", removed.alias("rows_removed"),
        (F.try_divide(removed.cast("double"), F.col("original_rows").cast("double")) * 100).alias("pct_removed"),
    )


def quality_null_counts(clean: DataFrame) -> DataFrame:
    """Nulls left per cleaned column, for columns that have any."""
    counts = clean.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in clean.columns])
    long = counts.unpivot([], clean.columns, "column_name", "null_count")
    return long.where(F.col("null_count") > 0)


def facet_values(clean: DataFrame, facets: list[str] | None = None) -> DataFrame:
    """Distinct non-null values of each facet, numbered from 1 in binary order.

    Fill labels are values like any other.  The facets are unpivoted and
    de-duplicated map-side; all values are numbered together, in parallel,
    and each facet's numbers then start from its first value.
    """
    facets = facets or FACETS
    long = clean.select(*facets).unpivot([], facets, "facet", "value")
    distinct = long.where(F.col("value").isNotNull()).distinct()
    numbered = number_rows(distinct, [F.col("facet"), F.col("value")])
    first = numbered.groupBy("facet").agg(F.min("position").alias("first"))
    return numbered.join(F.broadcast(first), "facet").select(  # one row per facet
        "facet", "value", (F.col("position") - F.col("first") + 1).cast("int").alias("position"))

"""Daily views by event date, emitted once each day closes.

Named events are stamped with their parsed event time; a watermark of
``lateness`` behind the latest event time seen decides when a day is
complete.  A day's count is appended exactly once, when the watermark
passes its end; events later than the watermark are dropped by design.

A clock that runs ahead must not close days for everybody else, so events
dated later than their receipt (plus a tolerance) take no part;
:func:`events_from_the_future` lists them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewpulse.functions.timestamps import parse_event_time, utc_date
from viewpulse.sources.events import flatten_events
from viewpulse.streaming.ingest import landing_stream

CLOCK_TOLERANCE = "1 day"
# Every batch opens and saves each part of the state, and the open days are few.
STATE_PARTS = 8


def _too_new(tolerance: str) -> Column:
    """Whether an event is dated after its receipt; without a time of receipt, after now."""
    received = F.coalesce(F.col("received_at"), F.current_timestamp())
    return F.col("event_time") > received + F.expr(f"INTERVAL {tolerance}")


def _stamped(events: DataFrame) -> DataFrame:
    """Named events with a readable time, as ``event_time``."""
    named = flatten_events(events).where(F.col("event").isNotNull())
    return named.withColumn("event_time", parse_event_time(F.col("timestamp"))).where(F.col("event_time").isNotNull())


def events_from_the_future(events: DataFrame, tolerance: str = CLOCK_TOLERANCE) -> DataFrame:
    """Named events dated later than their receipt plus ``tolerance``, which daily counts leave out."""
    return _stamped(events).where(_too_new(tolerance))


def daily_view_counts(events: DataFrame, lateness: str = "3 days", tolerance: str = CLOCK_TOLERANCE) -> DataFrame:
    """Streaming (date, views) per UTC event day with a lateness limit."""
    days = (_stamped(events).where(~_too_new(tolerance)).select("event_time").withWatermark("event_time", lateness)
            .groupBy(F.window("event_time", "1 day").alias("day"))
            .agg(F.count(F.lit(1)).alias("views")))
    return days.select(utc_date(F.col("day.start")).alias("date"), F.col("views"))


def start_daily_views(spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str,
                      lateness: str = "3 days", files_per_batch: int | None = None) -> StreamingQuery:
    """Append each closed day's views to the table; drains what has landed, then stops.

    A new checkpoint keeps its state in ``STATE_PARTS`` parts, an older one in as many as it has.
    """
    counts = daily_view_counts(landing_stream(spark, landing_dir, files_per_batch), lateness)
    writer = (counts.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    # A stream takes the session's settings as they are when it starts.
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", STATE_PARTS)
    try:
        return writer.start(table_path)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)

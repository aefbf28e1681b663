"""What single viewers do over time: sessions and weekly retention.

A few viewers can hold a large share of all events.  Nothing here puts all events of a viewer into one task: sessions
are first formed within slices of an hour and then joined where they touch, and retention only
keeps the set of a viewer's weeks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.functions.timestamps import parse_event_time, utc_date

SLICE_SECONDS = 3600


def record_key(*columns: str) -> Column:
    """A digest that tells records apart by ``columns``, nulls being equal: much shorter than payloads are."""
    parts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def viewer_events(events: DataFrame) -> DataFrame:
    """Named events with a viewer and a time: the columns of ``events``, and ``event_time``."""
    timed = events.withColumn("event_time", parse_event_time(F.col("timestamp")))
    return timed.where(F.col("event").isNotNull() & F.col("ANONID").isNotNull() & F.col("event_time").isNotNull())


def moments(events: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Distinct events as ``ANONID, event_time, content_id, events``, each with ``piece``: when its run of events within the slice began.

    ``events`` are viewer events with a ``record_key``.
    """
    counted = (events.select("record_key", "ANONID", "event_time", "content_id").distinct()
               .groupBy("ANONID", "event_time", "content_id").agg(F.count("*").alias("events")))
    hour = F.floor(F.unix_micros("event_time") / (SLICE_SECONDS * 1_000_000))
    order = Window.partitionBy("ANONID", hour).orderBy("event_time")
    begins = _after_pause(F.lag("event_time").over(order), F.col("event_time"), pause_minutes)
    return (counted.withColumn("begins", F.when(begins, F.col("event_time")))
            .withColumn("piece", F.max("begins").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("begins"))


def _after_pause(before: Column, now: Column, minutes: int) -> Column:
    return before.isNull() | (F.unix_micros(now) - F.unix_micros(before) > minutes * 60_000_000)


def join_pieces(moments_table: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Sessions from stored :func:`moments`: ``ANONID, session_start, session_end, events, contents``."""
    pieces = moments_table.groupBy("ANONID", "piece").agg(F.max("event_time").alias("ends"), F.sum("events").alias("events"))
    order = Window.partitionBy("ANONID").orderBy("piece")  # a few rows for each hour that the viewer was active in
    begins = _after_pause(F.lag("ends").over(order), F.col("piece"), pause_minutes)
    placed = (pieces.withColumn("begins", F.when(begins, F.col("piece")))
              .withColumn("session_start", F.max("begins").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    seen = moments_table.where(F.col("content_id").isNotNull()).select("ANONID", "piece", "content_id").distinct()
    contents = (seen.join(placed.select("ANONID", "piece", "session_start"), ["ANONID", "piece"])
                .groupBy("ANONID", "session_start").agg(F.count_distinct("content_id").alias("contents")))
    sessions = placed.groupBy("ANONID", "session_start").agg(F.max("ends").alias("session_end"), F.sum("events").alias("events"))
    return sessions.join(contents, ["ANONID", "session_start"], "left").select(
        "ANONID", "session_start", "session_end", "events", F.coalesce("contents", F.lit(0)).cast("long").alias("contents"))


def viewer_retention(events: DataFrame) -> DataFrame:
    """Of the viewers first seen in a week, how many are seen in each week after it.

    One shuffle by viewer, of at most one row for each viewer and task; weeks are UTC calendar weeks from Monday on.
    """
    week = F.trunc(utc_date(F.col("event_time")), "week")
    weeks = events.select("ANONID", week.alias("week")).groupBy("ANONID").agg(F.collect_set("week").alias("weeks"))
    first = F.array_min("weeks")
    seen = weeks.select(first.alias("cohort_week"), F.explode(F.transform("weeks", lambda w: (F.date_diff(w, first) / 7).cast("int"))).alias("weeks_later"))
    counts = seen.groupBy("cohort_week", "weeks_later").agg(F.count("*").alias("viewers"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("viewers"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size).withColumn("retention_pct", F.col("viewers") / F.col("cohort_size") * 100)

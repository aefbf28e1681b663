"""Late deliveries: add only what is new to the events table, and correct the daily mart for the days it touches.

The events table has a part for each load, and the daily mart one for each date.  The mart notes which loads
it holds.  A run that stops after its load was published is made good by the next: the mart takes up every load it lacks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.columns import PAYLOAD_COLUMNS
from viewpulse.functions.timestamps import parse_event_time, utc_date
from viewpulse.operators.mart import combine_partial_marts, engagement_partials, finish_mart
from viewpulse.operators.staging import named_events
from viewpulse.operators.viewers import record_key
from viewpulse.session import run_folder
from viewpulse.sources.events import flatten_events
from viewpulse.sources.snapshots import latest_snapshot, read_snapshot, replace_parts


def load_records(spark: SparkSession, events_path: str, records: DataFrame, only_new: bool = False) -> None:
    """Add raw event records to the events table as one load.

    With ``only_new``, a record is left out if one with the same ANONID, LOG and GEO is in the table or came before
    it; if nothing remains, the table does not change.
    """
    table = latest_snapshot(spark, events_path)
    keyed = records.withColumn("record_key", record_key("ANONID", *PAYLOAD_COLUMNS))
    if only_new:
        keyed = keyed.dropDuplicates(["record_key"])
        loaded = read_snapshot(spark, events_path, table)
        if loaded is not None:
            keyed = keyed.join(loaded.select("record_key"), "record_key", "left_anti")
        staged = run_folder(spark, "new-records")
        keyed.write.parquet(staged)
        keyed = spark.read.parquet(staged)
        if keyed.isEmpty():
            return
    replace_parts(flatten_events(keyed).withColumn("load", F.lit(uuid.uuid4().hex)), events_path, "load", table, {})


def update_daily_mart(spark: SparkSession, events_path: str, mart_path: str, content: DataFrame, talent: DataFrame) -> None:
    """Merge the loads that the daily mart lacks into it; only dates with new events are rewritten."""
    mart, events = latest_snapshot(spark, mart_path), latest_snapshot(spark, events_path)
    missing = [load for load in events.parts if load not in mart.notes]
    new = read_snapshot(spark, events_path, events, missing)
    if new is None:
        return
    dated = named_events(new).withColumn("date", utc_date(parse_event_time(F.col("timestamp"))))
    work = run_folder(spark, "daily-mart")
    engagement_partials(dated, content, talent, "date").write.parquet(work)
    partials = spark.read.parquet(work)
    day = F.coalesce(F.col("date").cast("string"), F.lit("undated"))
    stored = read_snapshot(spark, mart_path, mart, [r[0] for r in partials.select(day).distinct().collect()])
    dealt = (partials if stored is None else stored.unionByName(partials)).withColumn("day", day).repartition("day")
    if stored is not None:  # a day's old and new rows are already in the task that writes them
        dealt = combine_partial_marts(dealt, periods=("day", "date"))
    replace_parts(dealt, mart_path, "day", mart, dict.fromkeys(missing, 1))


def daily_mart(spark: SparkSession, mart_path: str) -> DataFrame:
    """The stored daily mart as of now: the columns of the engagement mart for each ``date``."""
    return finish_mart(read_snapshot(spark, mart_path, latest_snapshot(spark, mart_path)), "date")

"""Incremental upkeep of a stored mart: merge newly landed events into it.

The mart is stored in partial form (views, duration sum and count, first
and last text per group), which is additive, so a batch's partials combine
with the stored ones without revisiting old events.  Groups are spread over
buckets by a hash of their dimensions, one part of the table each; a
merge reads and rewrites only the buckets that the batch has groups in, and
readers see all of its changes at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.columns import EVENT_FIELDS, MART_DIMENSIONS
from viewpulse.operators.mart import combine_partial_marts, engagement_partials, finish_mart
from viewpulse.operators.staging import named_events
from viewpulse.plans.pipeline import NAMED_EVENT_INPUTS
from viewpulse.session import run_folder
from viewpulse.sources.events import flatten_events
from viewpulse.sources.snapshots import latest_snapshot, read_snapshot, replace_parts

BUCKETS = 32


def merge_into_mart(spark: SparkSession, mart_path: str, raw_events: DataFrame, content: DataFrame,
                    talent: DataFrame, buckets: int = BUCKETS, batch_id: int | None = None, stream: str = "") -> None:
    """Upsert one batch of raw event records into the partial mart at ``mart_path``.

    ``buckets`` must stay the same for the life of a mart.  The mart notes the
    last ``batch_id`` merged from each ``stream``, in the same step that shows the batch's rows: a batch
    that comes again, as after a failure, changes nothing.  Batches without
    an id are merged each time.
    """
    mart = latest_snapshot(spark, mart_path)
    if batch_id is not None and mart.notes.get(stream, -1) >= batch_id:
        return
    fields = [f for f in EVENT_FIELDS if f[0] in NAMED_EVENT_INPUTS]
    partials = engagement_partials(named_events(flatten_events(raw_events, fields)), content, talent)
    work = run_folder(spark, "mart-merge")
    bucket = F.pmod(F.xxhash64(*MART_DIMENSIONS), F.lit(buckets)).cast("int")
    partials.withColumn("bucket", bucket).write.parquet(work)
    batch = spark.read.parquet(work)
    touched = [str(row["bucket"]) for row in batch.select("bucket").distinct().collect()]
    stored = read_snapshot(spark, mart_path, mart, touched)
    if stored is not None:
        batch = combine_partial_marts(stored, batch.drop("bucket")).withColumn("bucket", bucket)
    replace_parts(batch.repartition("bucket"), mart_path, "bucket", mart, {} if batch_id is None else {stream: batch_id})


def published_mart(spark: SparkSession, mart_path: str) -> DataFrame:
    """The mart columns from the stored partial mart, as of now."""
    stored = read_snapshot(spark, mart_path, latest_snapshot(spark, mart_path))
    if stored is None:
        raise FileNotFoundError(f"nothing has been merged into the mart at {mart_path}")
    return finish_mart(stored)

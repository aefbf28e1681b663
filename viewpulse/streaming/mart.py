"""The engagement mart kept current while event records stream in.

Each micro-batch is reduced to mart groups and merged into the stored mart,
which rewrites only the buckets that hold those groups.  The stream itself
keeps no state but its progress.  A batch replayed after a failure is
recognised by its id and its stream, and changes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewpulse.plans.merge import BUCKETS, merge_into_mart
from viewpulse.streaming.ingest import landing_stream


def start_live_mart(spark: SparkSession, landing_dir: str, content: DataFrame, talent: DataFrame,
                    mart_path: str, checkpoint: str, files_per_batch: int | None = None,
                    available_now: bool = True, buckets: int = BUCKETS) -> StreamingQuery:
    """Start the stream that merges every batch into the partial mart at ``mart_path``.

    ``content`` and ``talent`` are read again for each batch, so pass stored
    tables.  :func:`viewpulse.plans.merge.published_mart` reads the result.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        # The query's id is kept in its checkpoint: it survives restarts, and a new checkpoint has another.
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or checkpoint
        merge_into_mart(batch.sparkSession, mart_path, batch, content, talent, buckets, batch_id, stream)

    writer = (landing_stream(spark, landing_dir, files_per_batch).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(merge))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()

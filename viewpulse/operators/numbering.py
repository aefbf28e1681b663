"""Numbering rows of a whole DataFrame by a sort order, without one task.

A global ``row_number()`` window pulls every row into one partition.  Here
the rows are range-partitioned and sorted, materialised once (a reliable
checkpoint, so the partition contents are fixed), counted per partition,
and each row's position is its partition's offset plus its index inside the
partition.  Only one count per partition travels to the broadcast side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.session import checkpoint_root


def number_rows(frame: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``frame`` with a 1-based ``name`` column following ``order``; rows come back in order."""
    checkpoint_root(frame.sparkSession)  # make sure a checkpoint folder is set
    ordered = frame.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("__part"),
        F.monotonically_increasing_id().alias("__row_id"),
    )
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
    offsets = sizes.select(
        "__part",
        (F.sum("__rows").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"),
    ).fillna(0, ["__offset"])
    within = F.col("__row_id") - F.shiftleft(F.col("__part").cast("bigint"), 33)
    numbered = tagged.join(F.broadcast(offsets), "__part").select(
        (F.col("__offset") + within + 1).alias(name), *[F.col(f"`{c}`") for c in frame.columns],
    )
    return numbered

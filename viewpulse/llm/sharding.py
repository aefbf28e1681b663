"""Split records into shards of nearly equal size by key ranges.

A size-weighted sample of the keys gives the range boundaries.  Each boundary key also has a range of
its own, so a key with very many records stands alone.  Ranges that are still too full are divided: a
single key's by a hash of the record, others by a hash of the key.  Neighbouring ranges are then joined
into shards by their exact sizes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.llm.tables import free_name, unit_interval

RANGES = 2048
SAMPLES_PER_RANGE = 40
PIECES = 256
FULL = 1 / 64


def _range_of(key: Column, bounds: list[int]) -> Column:
    """Number of the range that holds ``key``: odd for the boundaries' own ranges, even between them."""
    if not bounds:
        return F.lit(0)
    table = F.lit(bounds)
    steps = F.lit([1 << i for i in range(int(math.log2(len(bounds))), -1, -1)])
    below = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(table, at + step - 1) <= key, at + step).otherwise(at))
    return F.aggregate(F.array(below), F.lit(0),
                       lambda _, at: 2 * at - F.when(F.get(table, at - 1) == key, 1).otherwise(0))


def shard_by_range(frame: DataFrame, key: str, size: str, record: str, shards: int = 16) -> DataFrame:
    """``frame`` with ``shard`` (from 0) and ``slot`` (the record's place in its shard, gapless from 0).

    ``key`` is a long without nulls, ``size`` a positive long, ``record`` identifies the record and
    breaks ties.  Records with the same key share a shard unless together they fill more than ``FULL``
    of one.  Shards differ by about that much or by the size of the largest record.  An empty frame stays empty; columns named
    ``shard`` or ``slot`` are replaced.
    """
    frame = frame.drop("shard", "slot")
    span, part, place = (free_name(frame, n) for n in ("key_range", "range_part", "range_place"))
    total = frame.agg(F.sum(size)).first()[0] or 0
    share = F.col(size) * (RANGES * SAMPLES_PER_RANGE / max(total, 1))
    cuts = [i / RANGES for i in range(1, RANGES)]
    sample = frame.where(unit_interval(F.col(record), F.lit("sample")) <= share)
    bounds = sorted(set(sample.agg(F.percentile_approx(key, cuts, 100 * RANGES)).first()[0] or []))
    ranged = frame.withColumn(span, _range_of(F.col(key), bounds))
    divided = F.when(F.col(span) % 2 == 1, F.xxhash64(record)).otherwise(F.xxhash64(key))
    piece = F.pmod(divided, F.lit(PIECES)).cast("int")

    filled = ranged.groupBy(F.col(span).alias("span"), piece.alias("piece")).agg(F.sum(size).alias("bytes"), F.count("*").alias("records"))
    whole = F.sum("bytes").over(Window.partitionBy("span")) <= F.lit(total * FULL / shards)
    parts = (filled.withColumn("whole", whole)
             .groupBy("span", "whole", F.when(F.col("whole"), 0).otherwise(F.col("piece")).alias("part"))
             .agg(F.sum("bytes").alias("bytes"), F.sum("records").alias("records")))
    middle = F.sum("bytes").over(Window.orderBy("span", "part")) - F.col("bytes") / 2
    placed = parts.withColumn("shard", F.least(F.floor(middle * shards / F.lit(max(total, 1))), F.lit(shards - 1)).cast("int"))
    before = F.sum("records").over(Window.partitionBy("shard").orderBy("span", "part")) - F.col("records")
    places = (placed.withColumn("first", before).groupBy(F.col("span").alias(span), "whole")
              .agg(F.map_from_entries(F.collect_list(F.struct("part", F.struct("shard", "first")))).alias(place))
              .select(span, place, F.col("whole").alias(part)))

    within = Window.partitionBy(span, part).orderBy(key, record)
    return (ranged.join(F.broadcast(places), span)
            .withColumn(part, F.when(F.col(part), 0).otherwise(piece))
            .withColumn(place, F.col(place)[F.col(part)])
            .withColumn("shard", F.col(place)["shard"])
            .withColumn("slot", F.col(place)["first"] + F.row_number().over(within) - 1)
            .drop(span, place, part))

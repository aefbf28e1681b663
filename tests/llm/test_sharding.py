"""Shards of nearly equal size."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from viewpulse.llm.sharding import shard_by_range


def sharded(frame):
    rows = defaultdict(list)
    for r in shard_by_range(frame, "k", "n", "id").collect():
        rows[r["shard"]].append(r)
    return rows


def test_sizes_slots_and_copies(spark):
    """A third of the records share one key, one record is large, and column names clash."""
    frame = spark.range(30_000).select("id", F.when(F.col("id") % 3 == 0, 42).otherwise(F.xxhash64("id")).alias("k"),
                                       F.when(F.col("id") == 5, 20_000).otherwise(1 + F.col("id") % 90).cast("long").alias("n"),
                                       F.lit("x").alias("key_range"), F.lit(-1).alias("slot"), F.lit(0).alias("bytes"))
    frame = frame.union(frame.where("id < 300 and id % 3 > 0").withColumn("id", F.col("id") + 50_000))
    rows = sharded(frame)
    sizes = [sum(r["n"] for r in rows[s]) for s in range(16)]
    assert set(rows) == set(range(16)) and sum(map(len, rows.values())) == frame.count()
    assert max(sizes) - min(sizes) <= 20_000 + sum(sizes) / 16 / 16
    for own in rows.values():
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
    shard_of = {r["id"]: r["shard"] for own in rows.values() for r in own}
    assert all(shard_of[i] == shard_of[i + 50_000] for i in range(300) if i % 3)


def test_few_and_no_records(spark):
    frame = spark.createDataFrame([(1, 7, 3), (1, 7, 3), (2, 7, 3)], "id long, k long, n long")
    rows = sharded(frame)
    assert sum(map(len, rows.values())) == 3
    assert all(sorted(r["slot"] for r in own) == list(range(len(own))) for own in rows.values())
    assert not sharded(frame.limit(0))

"""Nearest neighbours by an adaptive scan of dimensions within inverted lists.

Vectors are dealt into lists by their nearest centre and turned by a random rotation, after which a
few leading dimensions already estimate a distance.  A query scans the lists around it in blocks of
columns: after each block a hypothesis test abandons the candidates that are too far away to be among
the nearest, and only the rest are measured in full, on the original vectors in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.llm.tables import stored

SAMPLE = 20_000
MOST_LISTS = 4096
PROBED = 0.6
TILE = 20_000
BLOCK = 16
CONFIDENCE = 2.5


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1), np.float32)


def _centres(sample: np.ndarray, count: int) -> np.ndarray:
    """k-means centres of the sample."""
    rng = np.random.default_rng(3)
    centres = sample[rng.choice(len(sample), count, replace=False)]
    for _ in range(8):
        near = _distances(sample, centres).argmin(1)
        sums, sizes = np.zeros_like(centres), np.bincount(near, minlength=count)
        np.add.at(sums, near, sample)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres ** 2).sum(1) - 2 * rows @ centres.T


def _assign(batches: Iterator[pa.RecordBatch], centres: np.ndarray, probes: int) -> Iterator[pa.RecordBatch]:
    """Each row once for each of its ``probes`` nearest lists."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            far = _distances(_matrix(part.column(1)), centres)
            near = np.argpartition(far, probes - 1, axis=1)[:, :probes] if probes < len(centres) else np.tile(np.arange(len(centres)), (len(far), 1))
            row = pa.array(np.repeat(np.arange(len(far)), near.shape[1]))
            yield pa.RecordBatch.from_arrays([pa.array(near.ravel().astype(np.int32)), part.column(0).take(row), part.column(1).take(row)],
                                             names=["list", "id", "embedding"])


def nearest_in_list(query: np.ndarray, vectors: np.ndarray, turned_query: np.ndarray, turned: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of about the ``count`` nearest vectors, and their exact distances."""
    measure = lambda places: np.sqrt(((vectors[places].astype(np.float64) - query.astype(np.float64)) ** 2).sum(1))
    dimensions = turned.shape[1]
    part = ((turned[:, :BLOCK] - turned_query[:BLOCK]) ** 2).sum(1)
    first = np.argpartition(part, count - 1)[:count] if len(part) > count else np.arange(len(part))
    limit = measure(first).max(initial=0) ** 2
    alive = np.arange(len(part))
    for seen in range(BLOCK, dimensions + 1, BLOCK):
        far = part * (dimensions / seen) > limit * (1 + CONFIDENCE / np.sqrt(seen)) ** 2
        alive, part = alive[~far], part[~far]
        upto = slice(seen, seen + BLOCK)
        part = part + ((turned[alive, upto] - turned_query[upto]) ** 2).sum(1)
    places = np.union1d(alive, first)
    exact = measure(places)
    best = np.lexsort((places, exact))[:count]
    return places[best], exact[best]


def _scan(rotation: np.ndarray, count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def scan(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not vectors.num_rows or not queries.num_rows:
            return pa.table({"asked": pa.array([], pa.int64()), "node": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        vectors = vectors.sort_by("id")
        node, base, sought = vectors["id"].to_numpy(), _matrix(vectors["embedding"]), _matrix(queries["embedding"])
        turned, turned_queries = base @ rotation, sought @ rotation
        found = [nearest_in_list(q, base, t, turned, count) for q, t in zip(sought, turned_queries)]
        asked = np.repeat(queries["id"].to_numpy(), [len(places) for places, _ in found])
        return pa.table({"asked": asked, "node": node[np.concatenate([p for p, _ in found])], "score": np.concatenate([d for _, d in found])})

    return scan


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not zero and holds only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 10, probed: float = PROBED) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest other vectors of each query, by Euclidean distance.

    Both frames have ``vec_id`` (unique) and ``embedding`` (array of float); a vector never finds its
    own id.  Ties go to the smaller id.  Vectors that are not ``usable``, or not of the most common
    length, take no part.  Equal vectors are searched once: of any one vector, a query can need no
    more than the ``count`` + 1 smallest ids.  Centres are fitted on at most ``SAMPLE`` vectors;
    every vector is in a list.  ``probed`` is the share of the lists that a query scans: vectors with
    clear clusters need few, vectors that fill their space evenly need more than half.
    """
    good = vectors.where(usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"))
    common = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = common["n"] if common else 0
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = stored(good.where(F.size("embedding") == length).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= count + 1)
                   .groupBy("embedding").agg(F.min("vec_id").alias("id"), F.array_sort(F.collect_list("vec_id")).alias("ids")), "vector-nodes")
    wanted = queries.where(usable(F.col("embedding"))).select(F.col("vec_id").alias("query_id"), F.col("embedding").cast("array<float>").alias("embedding"))
    wanted = wanted.where(F.size("embedding") == length)
    asked = stored(wanted.groupBy("embedding").agg(F.min("query_id").alias("id")), "vector-queries")

    sample = _matrix(pa.array([r["embedding"] for r in nodes.orderBy(F.xxhash64("id")).limit(SAMPLE).select("embedding").collect()] or [[0.0] * max(length, 1)], pa.list_(pa.float32())))
    lists = min(MOST_LISTS, len(sample), max(1, round(nodes.count() ** 0.5)))
    centres = _centres(sample, lists)
    rotation = np.linalg.qr(np.random.default_rng(5).normal(size=(sample.shape[1],) * 2))[0].astype(np.float32)
    schema = "list int, id long, embedding array<float>"
    filed = nodes.select("id", "embedding").mapInArrow(partial(_assign, centres=centres, probes=1), schema)
    sought = asked.select("id", "embedding").mapInArrow(partial(_assign, centres=centres, probes=max(1, math.ceil(probed * lists))), schema)

    tiles = F.broadcast(filed.groupBy("list").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")))
    tiled = filed.join(tiles, "list").withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")).drop("tiles")
    spread = sought.join(tiles, "list").withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).drop("tiles")
    found = (tiled.groupBy("list", "tile").cogroup(spread.groupBy("list", "tile"))
             .applyInArrow(_scan(rotation, count + 1), "asked long, node long, score double"))

    nearest = Window.partitionBy("asked").orderBy("score", "node")
    best = found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= count + 1)
    results = best.join(nodes.select(F.col("id").alias("node"), "ids"), "node").select("asked", "score", F.explode("ids").alias("vec_id"))
    named = wanted.join(asked, "embedding").select("query_id", F.col("id").alias("asked"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (named.join(results, "asked").where(F.col("vec_id") != F.col("query_id"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))

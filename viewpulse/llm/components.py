"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.llm.tables import stored

EDGES_HELD = 1 << 17


def stars(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node that these edges link to a smaller one, with the smallest that it is connected with: fewer edges that connect the same nodes."""
    node, ends = np.unique(np.concatenate([one, two]), return_inverse=True)
    left, right = ends[:len(one)], ends[len(one):]
    label = np.arange(len(node))
    while (label[left] != label[right]).any():
        lower = np.minimum(label[left], label[right])
        for side in (left, right):
            np.minimum.at(label, label[side], lower)
        while (label[label] != label).any():
            label = label[label]
    linked = label != np.arange(len(node))
    return node[linked], node[label[linked]]


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edges of one task as stars, so that a node has few smaller neighbours, however often it is linked."""
    one = two = np.empty(0, dtype=np.int64)
    for batch in batches:
        one, two = stars(*(np.concatenate([held, new.to_numpy()]) for held, new in zip((one, two), batch.columns)))
        if len(one) >= EDGES_HELD:
            yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(two)], names=["high", "low"])
            one = two = np.empty(0, dtype=np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(two)], names=["high", "low"])


def _closer(edges: DataFrame) -> DataFrame:
    """Link every node to the smallest neighbours of its smaller neighbours, then these to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least")).toDF("low", "least")
    jumped = edges.join(least, "low", "left").select("high", F.coalesce("least", "low").alias("low"))
    ranked = jumped.withColumn("least", F.min("low").over(Window.partitionBy("high")))
    return ranked.select(F.when(F.col("low") > F.col("least"), F.col("low")).otherwise(F.col("high")).alias("high"), F.col("least").alias("low")).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour, which has none itself."""
    ends = edges.select(F.col("high").alias("node"), "low", F.lit(False).alias("below")).union(
        edges.select("low", F.lit(None).cast("long"), F.lit(True)))
    nodes = ends.groupBy("node").agg(F.min("low").alias("least"), F.max("low").alias("most"), F.max("below").alias("below"))
    return nodes.where("least < most or (below and least is not null)").agg(F.count("*")).first()[0] == 0


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that is not the smallest of its component.

    ``edges`` has two long columns; direction, repetition and loops do not matter.  Each turn links
    nodes to ever smaller ones, so the number of turns grows with the logarithm of the longest path.
    """
    one, two = (F.col(c) for c in edges.columns)
    now = stored(edges.where(one != two).mapInArrow(_contracted, "high long, low long"), "edges")
    while True:
        now = stored(_closer(now.mapInArrow(_contracted, now.schema)), "components")
        if _are_stars(now):
            return now.toDF("node", "component")

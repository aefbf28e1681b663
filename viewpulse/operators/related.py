"""Items whose audiences are alike, for "also watched" lists.

A viewer of many items would make a pair of every two of them.  Instead items are numbered and cut into blocks,
and one task counts the common viewers of all items of two blocks in a table of fixed size.  Only the best few of
each item leave it.  Viewers who saw the same items of both blocks reach it as a single row with their number, so
an item with very many viewers is little more work than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.operators.numbering import number_rows
from viewpulse.session import run_folder
from viewpulse.sources.tables import read_table, write_table

BLOCK_ITEMS = 1000
PAIRS_AT_ONCE = 4_000_000
BEST = "item long, related long, shared_viewers long, similarity double"


def _shared(left: pa.ListArray, right: pa.ListArray, viewers: np.ndarray, block: int) -> np.ndarray:
    """How many viewers each item of one block shares with each of the other, by their places in the blocks."""
    (a, a_size), (b, b_size) = ((side.flatten().to_numpy() % block, side.value_lengths().to_numpy().astype(np.int64)) for side in (left, right))
    row = np.repeat(np.arange(len(a_size)), a_size)
    times = b_size[row]
    within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    pair = np.repeat(a * block, times) + b[np.repeat((np.cumsum(b_size) - b_size)[row], times) + within]
    return np.bincount(pair, np.repeat(viewers[row], times), block * block).reshape(block, block)


def _best(shared: np.ndarray, audience: np.ndarray, others: np.ndarray, first: int, other_first: int, top: int) -> pa.RecordBatch:
    """The ``top`` items of the other block for each item of one block."""
    item, related = np.nonzero(shared)
    item, related = (side[item + first != related + other_first] for side in (item, related))
    common = shared[item, related]
    similarity = common / (audience[item] + others[related] - common)
    order = np.lexsort((related, -common, -similarity, item))
    ranked = item[order]
    order = order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < top]
    return pa.RecordBatch.from_arrays([pa.array(item[order] + first), pa.array(related[order] + other_first),
                                       pa.array(common[order].astype(np.int64)), pa.array(similarity[order])],
                                      names=["item", "related", "shared_viewers", "similarity"])


def _compare_blocks(block: int, top: int) -> Callable:
    def compare(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, other = (k.as_py() for k in key)
        shared, audiences = np.zeros((block, block)), np.zeros((2, block))
        for batch in batches:
            left, right, viewers = (batch.column(batch.schema.get_field_index(c)) for c in ("left_items", "right_items", "viewers"))
            for audience, side in zip(audiences, (left, right)):
                items = side.flatten().to_numpy()
                audience[items % block] = items // block
            pairs = left.value_lengths().to_numpy().astype(np.int64) * right.value_lengths().to_numpy()
            cuts = np.flatnonzero(np.diff(np.cumsum(pairs) // PAIRS_AT_ONCE)) + 1
            for begin, end in zip([0, *cuts], [*cuts, len(pairs)]):
                part = slice(int(begin), int(end))
                shared += _shared(left[part], right[part], viewers.to_numpy()[part], block)
        yield _best(shared, *audiences, one * block, other * block, top)
        if one != other:
            yield _best(shared.T, *audiences[::-1], other * block, one * block, top)

    return compare


def related_content(events: DataFrame, top: int = 10, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """For each ``content_id`` the ``top`` others with the most similar audience: ``position, related_id, shared_viewers, similarity``.

    ``events`` has ``ANONID`` and ``content_id``; rows without either are left out, and repeated ones count once.
    Similarity is the share of the viewers of at least one of two items who saw both.  Ties go to more shared
    viewers, then to the smaller id in binary order.  Items that share no viewer with another are absent.
    """
    spark, folder = events.sparkSession, run_folder(events.sparkSession, "related-content")
    seen = events.select("ANONID", "content_id").where("ANONID is not null and content_id is not null").distinct()
    write_table(seen, f"{folder}/seen", "replace")
    seen = read_table(spark, f"{folder}/seen")
    audiences = seen.groupBy("content_id").agg(F.count("*").alias("audience"))
    write_table(number_rows(audiences, [F.col("content_id")], "number").withColumn("number", F.col("number") - 1), f"{folder}/items", "replace")
    items = read_table(spark, f"{folder}/items")

    coded = F.col("audience") * block_items + F.col("number") % block_items
    lists = (seen.join(items, "content_id").groupBy("ANONID", F.floor(F.col("number") / block_items).alias("block"))
             .agg(F.sort_array(F.collect_list(coded)).alias("items")))
    write_table(lists, f"{folder}/lists", "replace")
    left, right = (read_table(spark, f"{folder}/lists").select("ANONID", F.col("block").alias(f"{side}_block"), F.col("items").alias(f"{side}_items"))
                   for side in ("left", "right"))
    alike = (left.join(right, "ANONID").where("left_block <= right_block")
             .groupBy("left_block", "right_block", "left_items", "right_items").agg(F.count("*").alias("viewers")))
    best = alike.groupBy("left_block", "right_block").applyInArrow(_compare_blocks(block_items, top), BEST)

    order = Window.partitionBy("item").orderBy(F.desc("similarity"), F.desc("shared_viewers"), "related")  # at most ``top`` rows from each block
    ranked = best.withColumn("position", F.row_number().over(order)).where(F.col("position") <= top)
    names = lambda number, name: items.select(F.col("number").alias(number), F.col("content_id").alias(name))
    return (ranked.join(names("item", "content_id"), "item").join(names("related", "related_id"), "related")
            .select("content_id", "position", "related_id", "shared_viewers", "similarity"))

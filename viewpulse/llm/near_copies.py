"""Group documents that are near copies of one another, by the Jaccard index of their word shingles.

Candidates come from an LSH forest: the MinHash signatures are sorted in several orders, and
neighbours with a long common prefix are compared.  Where many different texts share a prefix, as those made of common
passages do, a pair can have others between them in every order; these regions are sorted again by
longer prefixes, in more orders.  Documents that candidates connect form
neighbourhoods; within each, all shingle sets meet and every pair is judged exactly.  Texts with
the same shingle set are one node throughout.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.components import components, stars
from viewpulse.llm.shingles import mix, shingle_sets, signatures, text_chunks
from viewpulse.llm.tables import stored

DEPTH = 4
NEIGHBOURS = 3
MISSED = 1e-5
TILE_SHINGLES = 1 << 19
TILE_SETS = 750


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value for each row of a matrix."""
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _describe(batches: Iterator[pa.RecordBatch], width: int, hashes_kept: int) -> Iterator[pa.RecordBatch]:
    """Size, key and signature of each text's shingle set."""
    for batch in batches:
        for row, data, bounds in text_chunks(batch.column(1)):
            hashes, first = shingle_sets(data, bounds, width)
            sums = np.append(np.uint64(0), np.cumsum(mix(hashes + np.uint64(1))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(bounds) - 1), pa.array(np.diff(first)), pa.array((sums[first[1:]] - sums[first[:-1]]).view(np.int64)),
                 _binary(signatures(hashes, first, hashes_kept))], names=["doc_id", "n_shingles", "set_key", "signature"])


def _neighbours(batches: Iterator[pa.RecordBatch], depth: int, least: float) -> Iterator[pa.RecordBatch]:
    """Links between near rows in signature order that share a prefix and look alike in the whole signature.

    Of many rows that are alike, each is linked with the smallest node only, not with all of its neighbours.
    """
    last = None
    for batch in batches:
        tree, node = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        order = np.frombuffer(b"".join(batch.column(2).to_pylist()), dtype=np.uint32).reshape(len(node), -1)
        if last is not None:
            tree, node, order = (np.concatenate(pair) for pair in zip(last, (tree, node, order)))
        fresh = 0 if last is None else len(last[0])
        pairs = []
        for gap in range(1, NEIGHBOURS + 1):
            begin = max(fresh - gap, 0)
            one, two = slice(begin, max(len(node) - gap, begin)), slice(begin + gap, max(len(node), begin + gap))
            same = (tree[one] == tree[two]) & (order[one, :depth] == order[two, :depth]).all(1)
            alike = np.flatnonzero(same)
            alike = alike[(order[one][alike] == order[two][alike]).mean(1) >= least]
            pairs.append((node[one][alike], node[two][alike]))
        yield pa.RecordBatch.from_arrays([pa.array(end) for end in stars(*map(np.concatenate, zip(*pairs)))], names=["one", "two"])
        last = tree[-NEIGHBOURS:], node[-NEIGHBOURS:], order[-NEIGHBOURS:]


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, bounds in text_chunks(batch.column(0)):
            hashes, first = shingle_sets(data, bounds, width)
            sets = pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer((first * 8).astype(np.int32)), pa.py_buffer(hashes)])
            yield pa.RecordBatch.from_arrays([*[c.slice(row, len(sets)) for c in batch.columns[1:]], sets],
                                             names=[*batch.schema.names[1:], "shingles"])


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that it is connected with through links of at least ``percent``."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = found[column] > 1
    owner, column = owner[shared], (np.cumsum(found > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        begin, end = np.searchsorted(column, [low, low + width])
        present = np.zeros((len(sets), width), dtype=np.float32)
        present[owner[begin:end], column[begin:end] - low] = 1
        common += present @ present.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        lower = np.where(linked, label[None, :], len(sets)).min(1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _judged(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links each set of a group to the smallest node that it is connected with."""
    def judge(table: pa.Table) -> pa.Table:
        node = table["node"].to_numpy()
        order = np.argsort(node)
        raw = table["shingles"].to_pylist()
        label = linked_sets([np.frombuffer(raw[i], dtype=np.uint64) for i in order], percent)
        return pa.table({"one": node[order], "two": node[order][label]})

    return judge


@dataclass(frozen=True)
class Forest:
    """Sorted orders of signatures in which similar texts share a prefix of ``depth`` hashes at least once, but for ``MISSED`` of them."""

    depth: int
    trees: int
    least: float

    @classmethod
    def of_depth(cls, depth: int, likeness: float) -> Forest:
        trees = math.ceil(math.log(MISSED) / math.log(1 - likeness ** depth)) if likeness < 1 else 1
        return cls(depth, trees, likeness - 4 * math.sqrt(likeness * (1 - likeness) / (trees * depth)))

    def regions(self, nodes: DataFrame) -> DataFrame:
        """``node, tree, prefix`` where a node shares the prefix with another."""
        step = 4 * self.depth
        prefixes = F.array(*[F.xxhash64(F.substring("signature", 1 + step * t, step)) for t in range(self.trees)])
        rows = nodes.select("node", F.posexplode(prefixes).alias("tree", "prefix"))
        return rows.join(rows.groupBy("tree", "prefix").agg(F.count("*").alias("nodes")).where("nodes > 1"), ["tree", "prefix"])

    def pairs(self, nodes: DataFrame, regions: DataFrame, near: DataFrame | None = None) -> DataFrame:
        """Neighbours in each order that look alike.

        Those that ``near`` has connected already stand for their component, so they are not linked with one another again.
        """
        step = 4 * self.depth
        rotated = F.expr(f"concat(substring(signature, 1 + {step} * tree), substring(signature, 1, {step} * tree))")
        signed = nodes.select("node", "signature", F.col("node").alias("group"))
        if near is not None:
            signed = nodes.join(near, "node", "left").select("node", "signature", F.coalesce("component", "node").alias("group"))
        ordered = regions.join(signed, "node").select("tree", F.col("group").alias("node"), rotated.alias("sorting"))
        # Spark samples the range keys on its driver, so they are kept short.
        return (ordered.repartitionByRange("tree", F.substring("sorting", 1, 64)).sortWithinPartitions("tree", "sorting", "node")
                .mapInArrow(partial(_neighbours, depth=self.depth, least=self.least), "one long, two long"))


def _mixed(regions: DataFrame, near: DataFrame) -> DataFrame:
    """Nodes in regions with more members than are compared, which candidates have not connected with one another."""
    group = F.coalesce("component", "node")
    crowded = (regions.where(F.col("nodes") > NEIGHBOURS + 1).join(near, "node", "left").groupBy("tree", "prefix")
               .agg(F.min(group).alias("least"), F.max(group).alias("most")).where("least < most").select("tree", "prefix"))
    return regions.join(crowded, ["tree", "prefix"]).select("node").distinct()


def link_near_copies(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Two documents are linked when ``100 * common >= percent * together`` holds for their sets of
    ``width``-word shingles; a shorter text is one shingle.  ``component_id`` is the smallest
    ``doc_id`` reachable over links, and ``kept`` marks the document that has it.  Null, empty and
    blank texts have no shingles and are linked with nothing.  Only ``doc_id`` and ``text`` are read;
    rows without a ``doc_id`` form no groups.

    A pair at the limit shares a prefix in no order with a probability below ``MISSED``.
    """
    forest, deeper = (Forest.of_depth(depth, percent / 100) for depth in (DEPTH, 2 * DEPTH))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = "doc_id long, n_shingles long, set_key long, signature binary"
    marks = stored(texts.mapInArrow(partial(_describe, width=width, hashes_kept=forest.trees * forest.depth), described), "shingle-marks")
    nodes = stored(marks.where("n_shingles > 0 and doc_id is not null").groupBy("set_key", "n_shingles")
                   .agg(F.min("doc_id").alias("node"), F.min_by("signature", "doc_id").alias("signature")), "shingle-nodes")

    regions = stored(forest.regions(nodes), "shared-prefixes")
    near = components(forest.pairs(nodes, regions))
    mixed = stored(_mixed(regions, near), "mixed-regions")
    if not mixed.isEmpty():
        again = texts.join(mixed, texts["doc_id"] == mixed["node"]).select("doc_id", "text")
        again = again.mapInArrow(partial(_describe, width=width, hashes_kept=deeper.trees * deeper.depth), described)
        again = stored(again.dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("node"), "signature"), "deeper-signatures")
        near = components(deeper.pairs(again, deeper.regions(again), near).union(near))

    members = near.union(near.select("component", "component").distinct()).toDF("node", "near")
    members = stored(members.join(nodes.select("node", "n_shingles"), "node"), "near-members")
    tiles = F.ceil(F.greatest(F.sum("n_shingles") / TILE_SHINGLES, F.count("*") / TILE_SETS)).cast("int")
    sized = members.join(members.groupBy("near").agg(tiles.alias("tiles")), "near")
    tile = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    tiled = stored(sized.select("node", "near", "tiles", tile.alias("tile")), "near-tiles")
    gathered = (texts.join(tiled, texts["doc_id"] == tiled["node"]).select("text", "node", "near", "tiles", "tile")
                .mapInArrow(partial(_sets, width=width), "node long, near long, tiles int, tile int, shingles binary"))
    other = F.explode(F.when(F.col("tiles") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: t != F.col("tile"))))
    links = (gathered.withColumn("other", other)
             .groupBy("near", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
             .applyInArrow(_judged(percent), "one long, two long"))
    joined = components(links)

    named = (nodes.join(joined, "node", "left")
             .select("set_key", "n_shingles", F.coalesce("component", "node").alias("component_id")))
    found = marks.select("doc_id", "n_shingles", "set_key").join(named, ["set_key", "n_shingles"], "left")
    return (found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))

"""Mix the sources of a corpus to target weights.

The words of each source, laid end to end, are packed into blocks of fixed length.  The mix is a
number of output shards with slots for blocks: each shard's counts of the sources are multinomial
draws, and a source's slots are mapped through pseudorandom permutations of its block numbers, one
for each pass over the source.  Only then are slots and blocks joined, by block number, so no text
moves before it is known where it goes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.llm.shingles import mix
from viewpulse.llm.tables import WORD, stored, word_count

BLOCK_WORDS = 128
SHARD_SLOTS = 4096
BUCKETS = 1024
SLOT_SCHEMA = "shard long, slot long, source_no int, pass int, block long"


def target_sizes(sizes: list[int], weights: list[float], share: float = 1.5, most: float = 2.0) -> list[float]:
    """Words to take of each source: ``share`` of all words dealt by weight.

    No source gives more than ``most`` times its size; what it cannot give goes to the others by weight.
    """
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while free:
        weight = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / weight > most * sizes[i]}
        if not full:
            for i in free:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = most * sizes[i]
        left, free = max(0.0, left - sum(targets[i] for i in full)), free - full
    return targets


def permuted(places: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Images of ``places`` under a pseudorandom permutation of ``range(count)`` (a Feistel network)."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out = places.astype(np.uint64)
    todo = np.ones(len(out), dtype=bool)
    while todo.any():
        left, right = out[todo] >> half, out[todo] & mask
        for turn in range(4):
            left, right = right, left ^ (mix(right + np.uint64((seed * 4 + turn) * 0x9E3779B9 + 1)) & mask)
        out[todo] = (left << half) | right
        todo = out >= np.uint64(count)
    return out.astype(np.int64)


def shard_counts(shard: int, shards: int, totals: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots that each source has in a shard, and in all shards before it.

    Halving the shards again and again and dealing each source's slots binomially gives every shard
    multinomial counts, while the sum over shards is exact; a task needs only the halvings above its shard.
    """
    low, high, before, counts = 0, shards, np.zeros_like(totals), totals.copy()
    while high - low > 1:
        middle = (low + high) // 2
        left = np.random.default_rng([seed, low, high]).binomial(counts, (middle - low) / (high - low))
        if shard < middle:
            counts, high = left, middle
        else:
            before, counts, low = before + left, counts - left, middle
    return counts, before


def _slots(batches: Iterator[pa.RecordBatch], shards: int, words: np.ndarray, totals: np.ndarray,
           block_words: int, seed: int) -> Iterator[pa.RecordBatch]:
    full, blocks = words // block_words, -(-words // block_words)
    for batch in batches:
        for shard in batch.column(0).to_pylist():
            counts, before = shard_counts(shard, shards, totals, seed)
            source = np.repeat(np.arange(len(counts)), counts)
            draw = np.arange(len(source)) - np.repeat(np.cumsum(counts) - counts, counts) + before[source]
            turn, place = draw // np.maximum(blocks[source], 1), draw % np.maximum(blocks[source], 1)
            block = place.copy()
            for no, again in set(zip(source.tolist(), turn.tolist())):
                chosen = (source == no) & (turn == again) & (place < full[no])
                block[chosen] = permuted(place[chosen], int(full[no]), seed + no * 1009 + again)
            order = np.random.default_rng([seed, shard]).permutation(len(source))
            columns = [np.full(len(source), shard), order, source.astype(np.int32), turn.astype(np.int32), block]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["shard", "slot", "source_no", "pass", "block"])


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                block_words: int = BLOCK_WORDS, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """The sizes of all documents, and the mix as spans of their words.

    ``documents`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.  Sources in
    code-point order, null last, take the weights in turn.  The first result has ``doc_id, source, size,
    source_no, source_size, target``; the second one row for each document piece in each slot:
    ``shard, slot, pass, doc_id, first_word, words``.

    Null and empty texts have no words and are never in the mix.  What a source gives differs from its
    target by about half a block.  Rows with the same ``doc_id`` are packed each on its own, and spans
    do not tell them apart.
    """
    spark = documents.sparkSession
    sizes = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    sources = sorted(((r["source"], r["words"]) for r in sizes.groupBy("source").agg(F.sum("size").alias("words")).collect()),
                     key=lambda r: (r[0] is None, r[0] or ""))
    words = [n for _, n in sources]
    targets = target_sizes(words, [weights[i % len(weights)] for i in range(len(words))], share, most)
    table = spark.createDataFrame([(name, i, n, t) for i, ((name, n), t) in enumerate(zip(sources, targets))],
                                  "name string, source_no int, source_size long, target double")
    sized = sizes.join(F.broadcast(table), sizes["source"].eqNullSafe(table["name"])).drop("name")

    bucket = F.pmod(F.xxhash64("doc_id", "size"), F.lit(BUCKETS)).cast("int")
    filled = sized.where("size > 0").select("doc_id", "source_no", "size", bucket.alias("bucket"))
    sums = filled.groupBy("source_no", "bucket").agg(F.sum("size").alias("bucket_size"))
    offsets = sums.select("source_no", "bucket", (F.sum("bucket_size").over(Window.partitionBy("source_no").orderBy("bucket"))
                                                  - F.col("bucket_size")).alias("bucket_start"))
    before = F.sum("size").over(Window.partitionBy("source_no", "bucket").orderBy("doc_id", "size")
                                .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = (filled.withColumn("before", before).join(offsets, ["source_no", "bucket"])
              .withColumn("start", F.col("bucket_start") + F.col("before")).withColumn("end", F.col("start") + F.col("size")))
    packed = (placed.withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (end - 1) div {block_words})")))
              .withColumn("from", F.greatest("start", F.col("block") * block_words))
              .select("source_no", "block", "doc_id", (F.col("from") - F.col("start")).alias("first_word"),
                      (F.least("end", (F.col("block") + 1) * block_words) - F.col("from")).alias("words")))

    size, target = np.array(words, dtype=np.int64), np.array(targets)
    passes = np.floor(target / np.maximum(size, 1) + 1e-9).astype(np.int64)
    rest = np.rint(np.maximum(target - passes * size, 0) / np.clip(size, 1, block_words)).astype(np.int64)
    blocks = -(-size // block_words)
    totals = passes * blocks + np.minimum(rest, np.maximum(size // block_words, size > 0))
    shards = max(1, -(-int(totals.sum()) // SHARD_SLOTS))
    slots = spark.range(shards).mapInArrow(
        partial(_slots, shards=shards, words=size, totals=totals, block_words=block_words, seed=seed), SLOT_SCHEMA)
    mixed = slots.hint("merge").join(packed, ["source_no", "block"]).select("shard", "slot", "pass", "doc_id", "first_word", "words")
    return sized, mixed


def words_taken(sized: DataFrame, mixed: DataFrame) -> DataFrame:
    """``sized`` with ``taken``: the words that the mix takes of each document, repeats counted."""
    taken = mixed.groupBy(F.col("doc_id").alias("taken_id")).agg(F.sum("words").alias("taken"))
    return (sized.join(taken, sized["doc_id"].eqNullSafe(taken["taken_id"]), "left").drop("taken_id")
            .withColumn("taken", F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(F.lit(0)).cast("long")))


def _cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """The parts of each text that its spans of words cover, with the spacing they have there.

    Spans that follow one another are one part; a line break stands between parts.
    """
    word = re.compile(WORD)

    def cut(text: str | None, parts) -> str | None:
        if text is None:
            return None
        found = [m.span() for m in word.finditer(text)]
        joined: list[list[int]] = []
        for first, words in parts:
            if joined and joined[-1][1] == first:
                joined[-1][1] += words
            else:
                joined.append([first, first + words])
        return "\n".join(text[found[first][0]:found[end - 1][1]] for first, end in joined)

    return pd.Series([cut(t, s) for t, s in zip(texts, spans)], dtype=object)


def mixed_documents(documents: DataFrame, sized: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents as the mix takes them: one row for each document and pass that uses it.

    A pass that takes a whole document keeps its text; one that takes some of its blocks keeps those
    parts.  Columns are those of ``documents``; ``n_chars``, where present, follows the text.
    """
    spans = (mixed.groupBy("doc_id", "pass").agg(F.array_sort(F.collect_list(F.array("first_word", "words"))).alias("spans"),
                                                 F.sum("words").alias("taken"))
             .select(F.col("doc_id").alias("taken_id"), "spans", "taken"))
    used = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"),
                            F.col("doc_id").alias("_id"), F.col("text").alias("_text"), word_count(F.col("text")).alias("_size"))
    used = used.where("_size > 0").join(spans, F.col("_id").eqNullSafe(F.col("taken_id")))
    whole = F.col("taken") >= F.col("_size")
    cut = F.pandas_udf(_cut, "string")(F.when(~whole, F.col("_text")), F.when(~whole, F.col("spans")))
    used = used.withColumn("_text", F.when(whole, F.col("_text")).otherwise(cut))
    new = {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}
    return used.select(*[new.get(c, F.col(f"document.`{c}`")).alias(c) for c in documents.columns])

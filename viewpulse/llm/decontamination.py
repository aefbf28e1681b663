"""Find passages of benchmark items in documents.

Windows as long as an item, placed where a document shares a word shingle with the benchmark, get
SimHash fingerprints.  Cutting fingerprints into one block more than the allowed number of differing
bits means that any two within that distance agree in a whole block, so a join on blocks finds them
all.  Candidates are then compared exactly, by the multisets of their shingles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.tables import BLANKS, stored

WIDTH = 5
SIMILARITY = 0.8
RADIUS = 18
BROADCAST_SHINGLES = 2_000_000


def _words(text: Column) -> Column:
    """Hash of each word, letter case ignored; none for a null or blank text."""
    trimmed = F.btrim(F.lower(text), F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(F.length(trimmed) > 0, F.split(trimmed, BLANKS)).otherwise(F.array().cast("array<string>"))
    return F.transform(words, lambda w: F.xxhash64(w))


def _shingles(words: Column, width: int) -> Column:
    """Hash of each run of ``width`` words, by position; of the whole sequence where it is shorter."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
    return F.when(F.size(words) > 0, F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, width))))


def _numbered(shingles: Column) -> Column:
    """A multiset as a set: each repetition of a shingle becomes an element of its own."""
    return F.transform(shingles, lambda s, i: F.xxhash64(s, F.size(F.filter(F.slice(shingles, 1, i), lambda t: t == s))))


def simhash(words: Column) -> Column:
    """64-bit fingerprint whose bits are the majority among the words' hashes."""
    ones = lambda bit: F.aggregate(words, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"),
                       lambda out, bit: F.when(2 * ones(bit) > F.size(words), out.bitwiseOR(
                           F.call_function("shiftleft", F.lit(1).cast("long"), bit))).otherwise(out))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def fingerprint(words: Column) -> Column:
    """Fingerprint of a multiset of words.

    Each repetition of a word counts as a word of its own, as one hash that counts many times would
    outweigh all others in every bit.
    """
    own = lambda ordered: F.transform(ordered, lambda w, i: F.xxhash64(w, i - F.array_position(ordered, w)))
    return _once(F.array_sort(words), lambda ordered: _once(own(ordered), simhash))


def _masks(radius: int) -> list[int]:
    """The 64 bits in ``radius`` + 1 blocks."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _blocks(bits: Column, radius: int) -> Column:
    """Number and bits of each block of a fingerprint."""
    return F.array(*[F.struct(F.lit(no).alias("no"), bits.bitwiseAND(F.lit(mask)).alias("bits")) for no, mask in enumerate(_masks(radius))])


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, width: int = WIDTH, similarity: float = SIMILARITY,
                       radius: int = RADIUS) -> DataFrame:
    """``doc_id, item_id, first_word, words, similarity`` of each document's best match with each item.

    Similarity is the weighted Jaccard index of the word shingles of an item and of a window of its
    length; letter case is ignored.  Texts without words match nothing, and equal items all match.  An
    item of fewer than ``width`` words matches only documents of just those words.  Only ``doc_id``,
    ``text`` and ``item_id`` are read.

    At the limit of similarity about 10 of 64 bits differ (3 is their standard deviation), so ``radius``
    leaves out hardly any window that is similar enough.
    """
    items = stored(benchmark.select("item_id", _words(F.col("text")).alias("item"))
                   .where(F.size("item") > 0).withColumn("length", F.size("item")), "benchmark-items")
    known = items.select("length", F.posexplode(_shingles(F.col("item"), width)).alias("place", "shingle")).distinct()
    known = F.broadcast(known) if known.count() <= BROADCAST_SHINGLES else known

    texts = documents.select("doc_id", "text")
    shared = (texts.select("doc_id", _words(F.col("text")).alias("spoken"))
              .select("doc_id", F.size("spoken").alias("total"), F.posexplode(_shingles(F.col("spoken"), width)).alias("at", "shingle"))
              .join(known, "shingle"))
    start = F.greatest(F.least(F.col("at") - F.col("place"), F.col("total") - F.col("length")), F.lit(0))
    places = stored(shared.select("doc_id", start.alias("start"), "length").distinct()
                    .groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("places")), "benchmark-windows")

    words = F.col("spoken")
    windows = (texts.join(places, "doc_id").select("doc_id", "places", _words(F.col("text")).alias("spoken"))
               .select("doc_id", F.explode(F.transform("places", lambda p: F.struct(
                   p["start"].alias("start"), p["length"].alias("length"), F.slice(words, p["start"] + 1, p["length"]).alias("passage")))).alias("w"))
               .select("doc_id", "w.*"))
    marked = windows.withColumn("print", fingerprint(F.col("passage"))).withColumn("block", F.explode(_blocks(F.col("print"), radius)))
    targets = (items.withColumn("item_print", fingerprint(F.col("item")))
               .withColumn("block", F.explode(_blocks(F.col("item_print"), radius))))
    differing = F.col("print").bitwiseXOR(F.col("item_print"))
    agreeing = F.filter(F.lit(_masks(radius)), lambda mask: differing.bitwiseAND(mask) == 0)
    near = (marked.join(targets, ["length", "block"])
            .where((F.bit_count(differing) <= radius) & (F.get(agreeing, F.lit(0)) == F.get(F.lit(_masks(radius)), F.col("block.no")))))
    ours, theirs = _numbered(_shingles(F.col("passage"), width)), _numbered(_shingles(F.col("item"), width))
    compared = near.select("doc_id", "item_id", "start", "length", ours.alias("ours"), theirs.alias("theirs"))
    common = F.size(F.array_intersect("ours", "theirs"))
    # The generator keeps the comparison from moving into the join, which would repeat it for every pair of blocks.
    likeness = F.explode(F.array(common / (F.size("ours") + F.size("theirs") - common)))
    measured = compared.select("doc_id", "item_id", "start", "length", likeness.alias("similarity")).where(F.col("similarity") >= similarity)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), "length"))
    return (measured.groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", (-F.col("best.before")).alias("first_word"), F.col("best.length").alias("words"), "best.similarity"))

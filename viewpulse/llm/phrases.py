"""Phrases whose words keep company: counts of word sequences, and how firmly their words stick together.

Counting is dynamic itemset counting.  The documents lie in a few shards that are scanned in turn, again and again.
At first only words are counted.  As soon as both parts of a longer phrase (all its words but the last, and all but the first)
have reached the threshold, the phrase is counted too, from the next shard on, until it has been
through all shards once.  Phrases of different lengths are so counted in the same scans, and phrases
with a rare part are never counted.

Which phrases have reached the threshold, and since which scan, every task looks up in a table of fixed size.  Two entries
that collide there make a phrase be counted without need, never too late or twice, so counts are exact.  The counts
themselves lie in a table bucketed by phrase; adding up all scans so far needs no shuffle.  Phrases are told apart
by 64-bit hashes of their words and language.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewpulse.llm.shingles import mix, text_chunks, word_hashes
from viewpulse.llm.tables import stored
from viewpulse.session import run_folder

SHARDS = 4
TABLE_BITS = 24
NEVER = 255
MERGE_AT = 1 << 22  # occurrences that a task gathers before it passes their counts on

_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_BLANKS = _BREAKS | np.isin(np.arange(256), list(b" \t"))
_BREAKS_AS_BLANKS = np.where(_BREAKS, ord("\n"), np.arange(256)).astype(np.uint8)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_COUNTS = "phrase long, n long, length int"
_SPELLED = "phrase long, lang string, phrase_text string, lang_phrase long, lefts array<long>, rights array<long>, inner array<long>"


class _Phrases:
    """All phrases of up to ``longest`` words in a chunk of texts.

    ``hashes[k]`` holds, for each word, the hash of the phrase of k + 1 words that begins there, and ``valid[k]`` whether
    it stays within its piece of text.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, langs: np.ndarray, longest: int) -> None:
        words, first = word_hashes(_BREAKS_AS_BLANKS[data], bounds)
        inside = ~_BLANKS[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[bounds] = True
        self.starts = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside[:-1])))
        self.ends = np.flatnonzero(inside & (edge[1:] | ~np.append(inside[1:], False))) + 1
        self.text = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
        piece = np.cumsum(_BREAKS[data])[self.starts]
        self.hashes, self.valid = [mix(words ^ langs[self.text])], [np.ones(len(words), dtype=bool)]
        for more in range(1, longest):
            longer, valid = np.zeros_like(words), np.zeros(len(words), dtype=bool)
            longer[:-more] = mix(self.hashes[-1][:-more] * _STEP + self.hashes[0][more:])
            valid[:-more] = (self.text[:-more] == self.text[more:]) & (piece[:-more] == piece[more:])
            self.hashes.append(longer)
            self.valid.append(valid)


def _since(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The scan from which on each phrase is known to be frequent."""
    mask = np.uint64(len(table) - 1)
    return np.maximum(table[hashes & mask], table[(hashes >> np.uint64(TABLE_BITS)) & mask])


def _mark(table: np.ndarray, frequent: DataFrame, scan: int) -> bool:
    """Enter the phrases of ``frequent`` that the table lacks; tells whether there were any."""
    last, new = (1 << TABLE_BITS) - 1, False
    entries = F.array(*[part.bitwiseAND(F.lit(last)) + 1 for part in (F.col("phrase"), F.shiftrightunsigned("phrase", TABLE_BITS))])
    entry = frequent.select(F.explode(entries).alias("entry"))
    parts = entry.groupBy(F.bitmap_bucket_number("entry").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("entry")).alias("bits"))
    for row in parts.collect():  # one bit for each entry of the table, at most
        bits = np.unpackbits(np.frombuffer(row["bits"], dtype=np.uint8), bitorder="little").astype(bool)
        part = table[(row["part"] - 1) * len(bits):][:len(bits)]
        added = bits & (part == NEVER)
        part[added] = scan
        new |= bool(added.any())
    return new


def _packed(table: np.ndarray) -> bytes:
    """The table as it is sent to the tasks: most of it is empty."""
    return zlib.compress(table, 1)


def _unpacked(table: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(table), dtype=np.uint8)


def _lang_codes(langs: pa.Array) -> np.ndarray:
    """A hash of each row's language."""
    codes = {name: int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in langs.unique().to_pylist()}
    return np.array([codes[name] for name in langs.to_pylist()], dtype=np.uint64)


def _counted(batches: Iterator[pa.RecordBatch], packed: bytes, scan: int, shards: int, longest: int) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases that are due in this scan: active by now, but not yet when their shard was last scanned.

    The words of each language are counted as its phrase without words.
    """
    table = _unpacked(packed)
    gathered: list[list[np.ndarray]] = [[] for _ in range(longest)]
    all_words: Counter[int] = Counter()

    def counts(found: np.ndarray, n: np.ndarray, length: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n), pa.array(np.full(len(n), length, np.int32))], names=["phrase", "n", "length"])

    def merged() -> Iterator[pa.RecordBatch]:
        for length, parts in enumerate(gathered, 1):
            if parts:
                yield counts(*np.unique(np.concatenate(parts), return_counts=True), length)
            parts.clear()

    for batch in batches:
        codes = _lang_codes(batch.column(1))
        for row, data, bounds in text_chunks(batch.column(0)):
            langs = codes[row:row + len(bounds) - 1]
            phrases = _Phrases(data, bounds, langs, longest)
            if scan < shards:
                gathered[0].append(phrases.hashes[0])
                for code, n in zip(*np.unique(langs[phrases.text], return_counts=True)):
                    all_words[int(code)] += int(n)
            for length in range(2, longest + 1):
                part = _since(table, phrases.hashes[length - 2]).astype(np.int64)
                active = np.maximum(part, np.append(part[1:], NEVER))
                due = phrases.valid[length - 1] & (active <= scan) & (active > scan - shards)
                gathered[length - 1].append(phrases.hashes[length - 1][due])
            if sum(len(p) for parts in gathered for p in parts) > MERGE_AT:
                yield from merged()
    yield from merged()
    if all_words:
        yield counts(mix(np.array(list(all_words), dtype=np.uint64)), np.array(list(all_words.values())), 0)


def _shard(spark: SparkSession, folder: str, number: int) -> DataFrame:
    texts = spark.read.schema("text string, lang string, shard int").parquet(folder)
    return texts.where(F.col("shard") == number).select("text", "lang")


def count_phrases(spark: SparkSession, folder: str, longest: int, least: int, shards: int) -> DataFrame:
    """``phrase, length, n`` of all phrases of up to ``longest`` words that occur ``least`` times in the texts in ``folder``."""
    name, path = f"phrase_counts_{uuid.uuid4().hex}", run_folder(spark, "phrase-scans")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table, scan, total = np.full(1 << TABLE_BITS, NEVER, dtype=np.uint8), 0, F.sum("n").alias("n")
    ends = {1: shards}  # the scan after which each length is counted, as far as its parts are known
    while scan < max(ends.values()):
        due = _shard(spark, folder, scan % shards).mapInArrow(partial(_counted, packed=_packed(table), scan=scan, shards=shards, longest=longest), _COUNTS)
        (due.repartition(buckets, "phrase").write.mode("append").partitionBy("length").bucketBy(buckets, "phrase")
         .option("path", path).saveAsTable(name))
        scan += 1
        for length in [n for n, end in ends.items() if scan <= end and n < longest]:
            parts = spark.table(name).where(F.col("length") == length).groupBy("phrase").agg(total)
            if _mark(table, parts.where(F.col("n") >= least), scan):
                ends[length + 1] = scan + shards
    counts = stored(spark.table(name).groupBy("phrase", "length").agg(total).where(F.col("n") >= least), "phrase-counts")
    spark.sql(f"DROP TABLE {name}")
    return counts


def _lists(columns: list[np.ndarray], rows: int) -> pa.Array:
    """One list for each row, with that row's value of every column."""
    flat = np.stack(columns, axis=1).ravel() if columns else np.empty(0, dtype=np.uint64)
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * len(columns)), pa.array(flat.view(np.int64)))


def _spelled(batches: Iterator[pa.RecordBatch], packed: bytes, longest: int) -> Iterator[pa.RecordBatch]:
    """The phrases in ``table`` that a task meets, once each: their text, and the hashes of the phrases within them."""
    table = _unpacked(packed)
    seen = [np.empty(0, dtype=np.uint64)] * (longest + 1)
    for batch in batches:
        codes = _lang_codes(batch.column(1))
        for row, data, bounds in text_chunks(batch.column(0)):
            phrases, raw = _Phrases(data, bounds, codes[row:row + len(bounds) - 1], longest), data.tobytes()
            for length in range(2, longest + 1):
                places = np.flatnonzero(phrases.valid[length - 1] & (_since(table, phrases.hashes[length - 1]) != NEVER))
                found, first = np.unique(phrases.hashes[length - 1][places], return_index=True)
                new = ~np.isin(found, seen[length], assume_unique=True)
                seen[length], at = np.concatenate([seen[length], found[new]]), places[first[new]]
                part = lambda skip, words: phrases.hashes[words - 1][at + skip]
                texts = [re.sub(rb"[ \t]+", b" ", raw[a:b].lower()) for a, b in zip(phrases.starts[at], phrases.ends[at + length - 1])]
                owner = phrases.text[at] + row
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part(0, length).view(np.int64)), batch.column(1).take(pa.array(owner)), pa.array(texts, pa.binary()).cast(pa.string()),
                     pa.array(mix(codes[owner]).view(np.int64)), _lists([part(0, k) for k in range(1, length)], len(at)),
                     _lists([part(k, length - k) for k in range(1, length)], len(at)),
                     _lists([part(skip, words) for words in range(2, length) for skip in range(length - words + 1)], len(at))],
                    names=["phrase", "lang", "phrase_text", "lang_phrase", "lefts", "rights", "inner"])


def _with_texts(spark: SparkSession, folder: str, counts: DataFrame, longest: int, shards: int) -> DataFrame:
    """The counted phrases of two words and more, spelled out.  Most occur in the first shard; later ones are searched for the rest."""
    wanted, found = counts.where("length > 1").select("phrase", "n"), []
    for shard in range(shards):
        table = np.full(1 << TABLE_BITS, NEVER, dtype=np.uint8)
        if not _mark(table, wanted, 0):
            break
        spelled = _shard(spark, folder, shard).mapInArrow(partial(_spelled, packed=_packed(table), longest=longest), _SPELLED)
        found.append(stored(spelled.dropDuplicates(["phrase"]).join(wanted, "phrase"), "phrase-texts"))
        wanted = stored(wanted.join(found[-1], "phrase", "left_anti"), "phrases-without-text")
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], f"{_SPELLED}, n long")


def collocations(texts: DataFrame, text: str = "text", lang: str = "lang", longest: int = 3, least: int = 10, within: int = 50,
                 top: int = 2000, shards: int = SHARDS) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how much their parts keep together.

    Texts are lower-cased (A-Z), end a piece at ``. , ; : ! ?`` and line ends, and have words between spaces and tabs; phrases stay within
    a piece.  A phrase that occurs ``least`` times scores a million times a² / (l r), rounded down, for the cut into a left and a right part
    where that is lowest: ``a``, ``l`` and ``r`` are the occurrences of phrase and parts.  Phrases that lie in a longer one with at least
    ``within`` percent of their occurrences are left out.  ``n`` is the number of all words of the language.

    Null and empty texts have no words; a null language is called ``und``; repeated rows count each time; equal scores go to the more frequent
    phrase, then to the first in byte order.  An empty table gives an empty result.  Other columns are ignored.
    """
    spark, folder = texts.sparkSession, run_folder(texts.sparkSession, "phrase-texts")
    (texts.where(F.length(text) > 0).select(F.col(text).alias("text"), F.coalesce(F.col(lang), F.lit("und")).alias("lang"),
                                            (F.monotonically_increasing_id() % shards).cast("int").alias("shard"))
     .write.partitionBy("shard").parquet(folder))
    counts = count_phrases(spark, folder, longest, least, shards)
    phrases = _with_texts(spark, folder, counts, longest, shards)

    of = lambda part, name: counts.select(F.col("phrase").alias(part), F.col("n").alias(name))
    exact = lambda name: F.col(name).cast("decimal(15,0)")
    cuts = (phrases.select("phrase", "n", F.posexplode(F.arrays_zip("lefts", "rights")).alias("cut", "parts"))
            .select("phrase", "n", "cut", F.col("parts.lefts").alias("left"), F.col("parts.rights").alias("right"))
            .join(of("left", "l"), "left").join(of("right", "r"), "right"))
    score = F.expr("(1000000 * n2) div lr").cast("long")
    scored = cuts.withColumn("n2", exact("n") * exact("n")).withColumn("lr", exact("l") * exact("r")).withColumn("score", score)
    worst = scored.groupBy("phrase").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst"))
    longer = phrases.select(F.explode("inner").alias("phrase"), "n").groupBy("phrase").agg(F.max("n").alias("longer"))
    free = F.col("longer").isNull() | (100 * F.col("longer") < within * F.col("n"))
    ranked = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    chosen = phrases.join(worst, "phrase").join(longer, "phrase", "left").where(free).select(
        "lang", F.col("phrase_text").alias("phrase"), F.col("n").alias("a"), "worst.l", "worst.r", "lang_phrase", "worst.score")
    best = chosen.withColumn("rank", F.row_number().over(ranked).cast("long")).where(F.col("rank") <= top)
    return best.join(of("lang_phrase", "n"), "lang_phrase").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

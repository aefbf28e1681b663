"""Block or allow URLs by host rules and by a list of URLs.

The list can be far larger than memory.  A blocked Bloom filter of it, whose size is fixed, is sent
to every task and lets through only URLs that may be listed; an exact join with the list then
removes the false positives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.tables import free_name, lower_ascii

FILTER_BLOCKS = 1 << 18
BITS_PER_URL = 5


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for a page: no scheme, ``www.``, fragment, tracking parameters or closing slash."""
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), r"(^|&)(utm_[^=&]*|ref)(=[^&]*)?(?=&|$)", "")
    query = F.regexp_replace(query, "^&", "")
    page = F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), "/+$", ""))
    return F.when(query == "", page).otherwise(F.concat(page, F.lit("?"), query))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.

    A rule is a host and the start of a path, such as ``example.com/en/``; it fits that host and all
    its subdomains where the path starts so.  ``rules`` gives the verdict of each.
    """
    def fits(rule: str) -> Column:
        site, slash, start = rule.partition("/")
        return ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)

    found = [F.when(fits(rule), F.lit(rule)) for rule in sorted(rules, key=len, reverse=True)]
    return F.coalesce(*found) if found else F.lit(None).cast("string")


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bits(key: Column) -> Column:
    """The bits that a key sets in its 64-bit block."""
    spread = F.xxhash64(key, F.lit("bits"))
    places = [F.shiftrightunsigned(spread, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(BITS_PER_URL)]
    return reduce(Column.bitwiseOR, [F.call_function("shiftleft", F.lit(1).cast("long"), p) for p in places])


def bloom_filter(keys: DataFrame, key: str, blocks: int = FILTER_BLOCKS) -> DataFrame:
    """The filter's non-empty blocks (at most ``blocks`` rows of ``block int, word long``)."""
    return (keys.where(F.col(key).isNotNull())
            .groupBy(_block(F.col(key), blocks).alias("block")).agg(F.bit_or(_bits(F.col(key))).alias("word")))


def mark_listed(frame: DataFrame, url: str, listed: DataFrame, listed_url: str = "url",
                blocks: int = FILTER_BLOCKS) -> DataFrame:
    """``frame`` with a boolean column ``listed``: whether the list has its URL in any spelling.

    Null URLs are not listed; repeated list entries count once; an empty list marks nothing.  A column
    of ``frame`` named ``listed`` is replaced.  The filter has at most ``blocks`` rows whatever the
    length of the list: a longer list only lets more URLs through to the exact join.
    """
    frame = frame.drop("listed")
    key, block, word = (free_name(frame, n) for n in ("canonical_url", "filter_block", "filter_word"))
    known = listed.select(canonical(F.col(listed_url)).alias(key)).where(F.col(key).isNotNull()).distinct()
    small = bloom_filter(known, key, blocks).select(F.col("block").alias(block), F.col("word").alias(word))
    probed = frame.withColumn(key, canonical(F.col(url))).withColumn(block, _block(F.col(key), blocks))
    probed = probed.join(F.broadcast(small), block, "left")
    bits = _bits(F.col(key))
    possible = F.coalesce(F.col(word).bitwiseAND(bits) == bits, F.lit(False)) & F.col(key).isNotNull()
    exact = known.withColumn("listed", F.lit(True))
    hits = probed.where(possible).join(exact, key, "left").withColumn("listed", F.coalesce("listed", F.lit(False)))
    misses = probed.where(~possible).withColumn("listed", F.lit(False))
    return hits.unionByName(misses).drop(key, block, word)


def judge_urls(frame: DataFrame, url: str, rules: dict[str, str], blocked: DataFrame) -> DataFrame:
    """``frame`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    The longest fitting rule decides; without one, a URL on the ``blocked`` list is blocked and any
    other is allowed.  Columns of ``frame`` with those names are replaced.
    """
    frame = mark_listed(frame, url, blocked)
    judged = frame.select(*[c for c in frame.columns if c not in ("host", "path", "rule", "verdict", "listed")],
                          host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), "listed")
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")] if rules else F.lit(None)
    by_list = F.when(F.col("listed"), "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce(by_rule, by_list)).drop("listed")

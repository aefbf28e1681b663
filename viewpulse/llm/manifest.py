"""A hash tree over a dataset, and for every record the proof that the tree holds it.

The records of each group, in order, are the leaves of a tree: every ``FAN`` neighbouring nodes have
one parent, whose digest is that of their digests.  The groups' own root digests are the leaves of one more tree,
whose root stands for the whole dataset.  A proof lists the siblings on the way from a record to that root.

Proofs are found by pointer jumping.  Every node first knows the siblings next to it and its parent; each
self-join of that table appends what the node's present ancestor knows, which doubles the distance, so the number
of joins grows with the logarithm of the trees' height.  Leaves travel in runs of ``FAN``, as they share the way
above their parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.tables import stored
from viewpulse.operators.numbering import number_rows

FAN = 16
CROWN = -1  # the tree over the groups' roots
_PROOF = "array<struct<left: string, right: string>>"


def digest_of(*parts: Column) -> Column:
    """SHA-256 of the parts, end to end, in lower-case hexadecimal."""
    return F.sha2(F.concat(*parts), 256)


def record_digest(*values: Column | str) -> Column:
    """Digest of a record: each value's length in bytes, a colon and the value; a hyphen for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest_of(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def siblings_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, from the record up to the root and from left to right."""
    return F.sha2(F.array_join(F.flatten(F.transform(proof, lambda s: F.array(s["left"], s["right"]))), ""), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root digest that follows from a record's digest and its proof."""
    return F.aggregate(proof, leaf, lambda digest, s: digest_of(s["left"], digest, s["right"]))


def _joined_run(children: DataFrame, *carried: str) -> DataFrame:
    """The parents of ``FAN`` neighbouring children each, with the children as ``members`` in order."""
    members = F.array_sort(F.collect_list(F.struct("place", "digest", *carried)))
    return (children.groupBy("tree", F.floor(F.col("place") / FAN).alias("parent"))
            .agg(members.alias("members"), F.ceil(F.first("nodes") / FAN).alias("nodes"))
            .withColumnRenamed("parent", "place"))


def _siblings(members: Column, at: Column) -> Column:
    """What lies left and right of a member, as one step of a proof."""
    digests = F.transform(members, lambda m: m["digest"])
    return F.struct(F.array_join(F.slice(digests, 1, at), "").alias("left"), F.array_join(F.slice(digests, at + 2, FAN), "").alias("right"))


def _all_digests(members: Column) -> Column:
    return F.sha2(F.array_join(F.transform(members, lambda m: m["digest"]), ""), 256)


def _climb(children: DataFrame, count: int, level: int) -> tuple[DataFrame, DataFrame | None, int]:
    """Build the trees above ``children`` (``node, tree, place, digest, nodes``) of which the largest has ``count``.

    Gives the trees' roots, the links from each node to its parent, and the number of levels built.
    """
    roots, links, built = children.where("nodes = 1"), None, 0
    while count > 1:
        built, count = built + 1, -(-count // FAN)
        parents = stored(_joined_run(children.where("nodes > 1"), "node")
                         .withColumn("node", F.struct("tree", F.lit(level + built).alias("level"), "place"))
                         .withColumn("digest", _all_digests(F.col("members"))), "hash-tree")
        known = (parents.select(F.col("node").alias("ancestor"), "members", F.posexplode("members").alias("at", "member"))
                 .select("member.node", "ancestor", F.array(_siblings(F.col("members"), F.col("at"))).alias("proof")))
        links = known if links is None else links.union(known)
        children = parents.drop("members")
        roots = roots.unionByName(children.where("nodes = 1"))
    return roots, links, built


def _to_the_root(links: DataFrame, height: int) -> DataFrame:
    """Join the links with themselves until each leads from its node to the root."""
    reach = 1
    while reach < height:
        above = links.where((F.col("node.tree") == CROWN) | (F.col("node.level") > reach)).select(
            F.col("node").alias("ancestor"), F.col("ancestor").alias("further"), F.col("proof").alias("rest"))
        links = stored(links.join(above, "ancestor", "left").select(
            "node", F.coalesce("further", "ancestor").alias("ancestor"),
            F.when(F.col("rest").isNull(), F.col("proof")).otherwise(F.concat("proof", "rest")).alias("proof")), "hash-proofs")
        reach *= 2
    return links


def prove_records(records: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """``records`` with ``subroot`` (their group's root digest), ``root`` and ``proof``.

    ``digest`` holds each record's digest.  Within a ``group`` records stand by ``order``, then by digest; nulls
    come first, as group and in the order, so repeated records change nothing but the number of leaves.  A proof is an
    array of steps, each with the digests to the left and to the right.  Where one node is all there is, it
    is the root itself and has no step; a last run of one node among others has a step without digests.
    An empty table gives an empty result.  Columns of ``records`` named like the new ones are replaced.
    """
    kept = [c for c in records.columns if c not in ("subroot", "root", "proof")]
    leaves = records.select(F.col(group).alias("group"), F.col(order).alias("order"), F.col(digest).alias("digest"),
                            F.struct(*[F.col(f"`{c}`") for c in kept]).alias("record"))
    placed = number_rows(leaves, [F.asc_nulls_first("group"), F.asc_nulls_first("order"), F.col("digest")])
    sizes = placed.groupBy("group").agg(F.min("position").alias("first"), F.count("*").alias("nodes"))
    groups = stored(number_rows(sizes, [F.asc_nulls_first("group")], "tree"), "hash-groups")
    largest, many = groups.agg(F.coalesce(F.max("nodes"), F.lit(0)), F.count("*")).first()

    own = groups.withColumnRenamed("group", "its_group")
    leaves = (placed.join(own, placed["group"].eqNullSafe(own["its_group"]))
              .select("tree", (F.col("position") - F.col("first")).alias("place"), "digest", "nodes", "record"))
    alone = (F.size("members") == 1) & (F.col("leaves") == 1)
    runs = (_joined_run(leaves.withColumn("leaves", F.col("nodes")), "record", "leaves")
            .withColumn("leaves", F.col("members")[0]["leaves"])
            .withColumn("node", F.struct("tree", F.lit(1).alias("level"), "place"))
            .withColumn("digest", F.when(alone, F.col("members")[0]["digest"]).otherwise(_all_digests(F.col("members")))))
    runs = stored(runs, "hash-runs")

    tops, links, levels = _climb(runs.select("tree", "place", "nodes", "node", "digest"), -(-largest // FAN), 1)
    tops = stored(tops.select("node", F.col("tree").alias("group_tree"), "digest"), "hash-subroots")
    crown, above, more = _climb(tops.select(F.lit(CROWN).cast("long").alias("tree"), (F.col("group_tree") - 1).alias("place"),
                                            F.lit(many).alias("nodes"), "node", "digest"), many, 0)
    root = crown.select("digest").first()
    ways = [w for w in (links, above) if w is not None]
    proved = runs.join(tops.select(F.col("group_tree").alias("tree"), F.col("digest").alias("subroot")), "tree")
    if ways:
        ways = _to_the_root(stored(ways[0].union(ways[1]) if len(ways) == 2 else ways[0], "hash-links"), levels + more)
        proved = proved.join(ways.select("node", "proof"), "node", "left")
    else:
        proved = proved.withColumn("proof", F.lit(None).cast(_PROOF))
    none = F.array().cast(_PROOF)
    first = F.when(alone, none).otherwise(F.array(_siblings(F.col("members"), F.col("at"))))
    return (proved.select("*", F.posexplode("members").alias("at", "member"))
            .select("member.record.*", "subroot", F.lit(root and root["digest"]).cast("string").alias("root"), F.concat(first, F.coalesce("proof", none)).alias("proof")))

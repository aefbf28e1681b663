"""The hash tree against one built in plain Python."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from viewpulse.llm.jobs import verified_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, node string"


def digest(parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc_id, source, lang, n_chars, text) -> str:
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text))


def root_and_proofs(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root digest of a tree with 16 children for each node, and the siblings on the way up from each leaf."""
    nodes, proofs, under = leaves, [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    proofs[leaf].append(("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)))
        under = [[leaf for i in run for leaf in under[i]] for run in runs]
        nodes = [digest(nodes[i] for i in run) for run in runs]
    return nodes[0], proofs


def lowered(text):
    return text and "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def expected(rows) -> list[tuple]:
    key = lambda v: (v is not None, v.encode() if isinstance(v, str) else v or 0)
    groups = {}
    for row in sorted(rows, key=lambda r: (key(r[1]), key(r[0]), leaf_of(*r[:5]))):
        groups.setdefault(row[1], []).append(row)
    trees = [root_and_proofs([leaf_of(*r[:5]) for r in group]) for group in groups.values()]
    root, above = root_and_proofs([t[0] for t in trees])
    out = []
    for (subroot, proofs), group, rest in zip(trees, groups.values(), above):
        for row, proof in zip(group, proofs):
            steps = proof + rest
            tampered = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0
            now = leaf_of(*row[:4], lowered(row[4]) if tampered else row[4])
            for left, right in steps:
                now = digest((left, now, right))
            out.append((row[0], leaf_of(*row[:5]), subroot, root, digest(s for step in steps for s in step), now, now == root))
    return out


def rows_of(sizes: dict) -> list[tuple]:
    rows, number = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            text = [None, "", "Plain Text", "text: é\n\"x\" " * (number % 7), "no capitals"][number % 5]
            rows.append((number * 37 % 1009, source, [None, "en"][number % 2], None if number % 3 else number, text, "spare"))
            number += 1
    return rows


@pytest.mark.parametrize("sizes", [
    {"b": 300, "a": 1, None: 17, "é": 16, "": 33, "Z": 2}, {"only": 1}, {None: 5}, {"one": 40}, {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_proofs_equal_plain_python(spark, scratch, sizes):
    rows = rows_of(sizes)
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    found = [tuple(r) for r in verified_manifest(spark, scratch).collect()]
    assert sorted(found) == sorted(expected(rows))
    assert len(rows) < 10 or 0 < sum(r[-1] for r in found) < len(rows)


def test_repeated_rows_null_ids_and_no_rows(spark, scratch):
    rows = [(5, "a", "en", 1, "Same", "x")] * 40 + [(None, "a", None, None, None, "x"), (None, None, None, None, "T", "x")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    order = lambda found: sorted(found, key=str)
    assert order(tuple(r) for r in verified_manifest(spark, scratch).collect()) == order(expected(rows))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/none/documents.parquet")
    assert verified_manifest(spark, f"{scratch}/none").collect() == []

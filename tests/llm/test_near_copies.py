"""Groups of near copies against all pairs compared one by one."""

from __future__ import annotations

import random
import re
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import edited, sentence, with_odd_rows
from viewpulse.llm.components import components
from viewpulse.llm.near_copies import Forest, _describe, _neighbours, link_near_copies


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1)))}


def smallest_reachable(links: dict[int, set[int]]) -> dict[int, int]:
    found: dict[int, int] = {}
    for start in sorted(links):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo.extend(links[node])
    return found


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_groups_equal_brute_force(spark, width, percent):
    rng = random.Random(width)
    texts = []
    for size in (8, 30, 60, 200, 400):
        for _ in range(12):
            original = sentence(rng, size)
            texts += [original, original.upper(), *[edited(rng, original, rng.randrange(1, 2 + size // 30)) for _ in range(4)]]
            texts.append(edited(rng, texts[-1], 1 + size // 60))
    rng.shuffle(texts)
    rows = with_odd_rows(texts)
    sets = {i: shingles(text, width) for i, text in rows}
    links = {i: {j for j in sets if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])} for i in sets}
    group = smallest_reachable(links)

    frame = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, signature string, node int")
    got = {r["doc_id"]: r for r in link_near_copies(frame, width, percent).collect()}
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r["component_id"] for i, r in got.items()} == group
    assert all(r["kept"] == (i == group[i]) for i, r in got.items())


def test_one_large_group_of_near_copies(spark):
    """Many different variants of one text are one group, whatever tiles they are compared in."""
    rng = random.Random(5)
    original = sentence(rng, 120)
    rows = [(i, edited(rng, original, 2)) for i in range(4000)] + [(9000 + i, sentence(rng, 120)) for i in range(50)]
    got = link_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).where("not kept")
    assert got.count() == 3999 and got.select("component_id").distinct().count() == 1


def test_texts_made_of_common_passages(spark):
    """Thousands of texts share most of their prefixes; each true pair is found nevertheless."""
    rng = random.Random(11)
    passages = [sentence(rng, 60) for _ in range(12)]
    rows = []
    for i in range(1500):
        text = " ".join([*rng.sample(passages, 3), sentence(rng, 60)])
        rows += [(2 * i, text), (2 * i + 1, edited(rng, text, 3))]
    sets = {i: shingles(t, 3) for i, t in rows}
    true = [i for i, _ in rows[::2] if 100 * len(sets[i] & sets[i + 1]) >= 85 * len(sets[i] | sets[i + 1])]
    got = {r["doc_id"]: r["component_id"] for r in link_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()}
    assert len(true) > 1400 and [i for i in true if got[i] != got[i + 1]] == []


def test_empty_table_and_repeated_rows(spark):
    frame = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (2, "a b c d")], "doc_id long, text string")
    assert link_near_copies(frame.limit(0)).count() == 0
    assert sorted(tuple(r) for r in link_near_copies(frame).collect()) == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False)]


def test_alike_rows_are_linked_once_each():
    """A large group gives no more links than it has rows, also where it goes on in the next batch."""
    node = np.random.default_rng(3).permutation(600)
    batches = [pa.RecordBatch.from_arrays([pa.array(np.zeros(300, np.int32)), pa.array(part), pa.array([b"signature" * 8] * 300)],
                                          names=["tree", "node", "sorting"]) for part in (node[:300], node[300:])]
    links = [(a, b) for found in _neighbours(iter(batches), 4, 0.7) for a, b in zip(*(c.to_pylist() for c in found.columns))]
    assert len(links) <= 600 + 3
    both = {i: set() for i in range(600)}
    for a, b in links:
        both[a].add(b)
        both[b].add(a)
    assert set(smallest_reachable(both).values()) == {0}


def test_connected_copies_are_not_linked_again(spark):
    """A large group that some orders have connected gives no links in the others."""
    rng, forest = random.Random(7), Forest.of_depth(4, 0.8)
    original = sentence(rng, 200)
    texts = spark.createDataFrame([(i, edited(rng, original, 1)) for i in range(300)], "node long, text string")
    described = partial(_describe, width=5, hashes_kept=forest.trees * forest.depth)
    nodes = texts.mapInArrow(described, "doc_id long, n_shingles long, set_key long, signature binary").withColumnRenamed("doc_id", "node")
    regions = forest.regions(nodes)
    near = components(forest.pairs(nodes, regions))
    assert near.count() == 299 and forest.pairs(nodes, regions, near).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 900)] + [(7, 7), (160, 100)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(101, 161)}, **{i: 500 for i in range(501, 900)}}


def test_edges_are_worked_out_once(spark):
    """Links can be costly to find, so no turn asks for them again."""
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    path = spark.range(1, 41).selectExpr("id AS a", "id - 1 AS b")
    assert components(path.mapInArrow(counted, path.schema)).where("component = 0").count() == 40
    assert seen.value == 40

"""Nearest vectors against a full search."""

from __future__ import annotations

import numpy as np

from viewpulse.llm.vector_search import nearest_neighbours


def full_search(rows, asked, count=10):
    ids = np.array([i for i, _ in rows])
    base = np.array([v for _, v in rows], dtype=np.float32).astype(np.float64)
    found = {}
    for query in asked:
        far = np.sqrt(((base - base[ids == query][0]) ** 2).sum(1))
        order = [k for k in np.lexsort((ids, far)) if ids[k] != query][:count]
        found[query] = [(int(ids[k]), float(far[k])) for k in order]
    return found


def test_recall_and_order(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 48)) * 2
    vectors = (centres[rng.integers(0, 40, 4000)] + rng.normal(size=(4000, 48))).astype(np.float32)
    vectors[300:340] = vectors[300]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9100, [0.0] * 48), (9200, [float("nan")] * 48), (9300, [float("inf")] * 48), (9400, [None] * 48), (9500, [1.0, 2.0]), (9600, [])]
    frame = spark.createDataFrame([(*r, "clash") for r in rows + odd], "vec_id long, embedding array<float>, id string")
    expected = full_search(rows, range(0, 4000, 100))
    got = {}
    for r in nearest_neighbours(frame, frame.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(got[r["query_id"]])
    assert set(got) == set(expected)
    assert all(len(found) == 10 and found == sorted(found, key=lambda x: (x[1], x[0])) for found in got.values())
    assert got[300] == expected[300]
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in expected[q]}) for q in expected)
    assert hits >= 0.9 * 10 * len(expected)


def test_few_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<float>")
    got = nearest_neighbours(frame, frame.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(1, 0.0), (2, 2 ** 0.5)]
    assert nearest_neighbours(frame.limit(0), frame).count() == 0
    assert nearest_neighbours(frame, frame.limit(0)).count() == 0

"""What a mix takes of each source and document."""

from __future__ import annotations

import random
import re

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpora import sentence, with_odd_rows
from viewpulse.llm.mixing import _cut, mix_sources, mixed_documents, permuted, shard_counts, target_sizes, words_taken


def test_targets():
    assert target_sizes([100, 100, 100], [5, 2, 1]) == pytest.approx([200, 200 * 250 / 250 * 2 / 3 * 1.25, 250 / 3])
    assert target_sizes([10, 1000], [5, 2]) == pytest.approx([20, 1495])
    assert target_sizes([0, 0], [5, 2]) == [0, 0]
    assert target_sizes([], []) == []


@pytest.mark.parametrize("count", [1, 2, 3, 17, 1000, 4097])
def test_permutation_is_complete(count):
    assert sorted(permuted(np.arange(count), count, 3)) == list(range(count))


def test_shard_counts_add_up():
    totals = np.array([1000, 3, 0, 77])
    before = np.zeros(4, dtype=int)
    for shard in range(13):
        counts, offset = shard_counts(shard, 13, totals, 5)
        assert (offset == before).all() and (counts >= 0).all()
        before = before + counts
    assert (before == totals).all()


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, t, None if i % 11 == 0 else f"s{i % 5}", i, 0) for i, t in with_odd_rows([sentence(rng, rng.randrange(1, 900)) for _ in range(400)])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, taken int")
    sized, mixed = mix_sources(frame)
    got = words_taken(sized, mixed).collect()
    again = words_taken(*mix_sources(frame.repartition(7))).collect()
    assert sorted((r["doc_id"], r["taken"]) for r in got) == sorted((r["doc_id"], r["taken"]) for r in again)
    assert {r["doc_id"]: r["size"] for r in got} == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows}
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in got)
    for source in {r["source"] for r in got}:
        own = [r for r in got if r["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 128
    texts = mixed_documents(frame, sized, mixed)
    assert texts.columns == frame.columns
    words = {}
    for r in texts.collect():
        assert r["n_chars"] == len(r["text"])
        words[r["doc_id"]] = words.get(r["doc_id"], 0) + len(re.findall(r"[^\x20\x09-\x0D]+", r["text"]))
    assert words == {r["doc_id"]: r["taken"] for r in got if r["taken"]}


def test_nothing_to_mix(spark):
    frame = spark.createDataFrame([(1, None, "a"), (2, "", None)], "doc_id long, text string, source string")
    for rows in (frame, frame.limit(0)):
        sized, mixed = mix_sources(rows)
        assert [r["taken"] for r in words_taken(sized, mixed).collect()] == [0] * rows.count()
        assert mixed_documents(rows, sized, mixed).count() == 0


def test_neighbouring_spans_stay_running_text():
    text = "one  two\tthree four five"
    assert list(_cut(pd.Series([text, text, None]), pd.Series([[(0, 2), (2, 1), (4, 1)], [(1, 3)], None]))) == ["one  two\tthree\nfive", "two\tthree four", None]

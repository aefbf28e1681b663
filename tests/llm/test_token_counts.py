"""Counts after edits equal counts of the whole edited text."""

from __future__ import annotations

import os
import random

import pytest
import regex

from tests.llm.corpora import sentence
from viewpulse.llm.token_counts import PATTERN, RANKS, piece_counter, recount_edited, with_token_trees

# made-up pieces that meet a tokenizer's rules for blanks, contractions, numbers and other scripts
PIECES = ["it's", " we'll", "  ", "\n\n", "\t", "42", "1999", "...", "naïve", "東京", "\U0001F600", " x", "'", "s", " "]


@pytest.fixture(scope="module")
def count():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    piece = piece_counter(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    return lambda text: sum(map(piece, regex.findall(PATTERN, text or "")))


def test_counts_follow_edits(spark, count):
    rng = random.Random(6)
    rows = []
    for i in range(300):
        text = rng.choice([None, "", sentence(rng, 5), sentence(rng, 400), "".join(rng.choices(PIECES, k=300)), " " * 500])
        edits = [(rng.randrange(0, 60), rng.randrange(0, 90), rng.choice([None, "", *PIECES, sentence(rng, 90)])) if rng.random() < 0.5
                 else (start := rng.randrange(0, 2500), start + rng.randrange(0, 900), rng.choice(PIECES)) for _ in range(rng.randrange(5))]
        rows.append((i, text, edits or None))
    frame = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start: int, end: int, new: string>>")
    counted = with_token_trees(frame, ("doc_id", "text", "edits"))
    assert {r["doc_id"]: r["n_tokens"] for r in counted.select("doc_id", "n_tokens").collect()} == {i: count(t) for i, t, _ in rows}
    for r in recount_edited(counted).collect():
        text = rows[r["doc_id"]][1] or ""
        for start, end, new in rows[r["doc_id"]][2] or ():
            start = min(start, len(text))
            text = text[:start] + (new or "") + text[min(max(end, start), len(text)):]
        assert (r["text"], r["n_tokens"]) == (text, count(text))
    assert recount_edited(counted.limit(0)).count() == 0


def test_small_edits_encode_little(spark, count):
    frame = spark.createDataFrame([(1, "some words " * 20_000, [(100_000, 100_001, "x")])], "doc_id long, text string, edits array<struct<start: int, end: int, new: string>>")
    row = recount_edited(with_token_trees(frame, ("doc_id", "text", "edits"))).first()
    assert row["encoded_chars"] < 2000 and row["n_tokens"] == count(row["text"])

"""The backoff model against the same model in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import WORDS, with_odd_rows
from viewpulse.llm import language_model
from viewpulse.llm.language_model import DISCOUNTED, backoff_weights, good_turing, score_by_backoff, seen_probability, triple_discounts


def tokens(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered) + ["</s>"]


def test_probabilities_of_a_head_sum_to_one():
    lower, count = np.array([0.4, 0.3, 0.2, 0.1]), np.array([3, 0, 1, 0])
    direct = seen_probability(count, np.full(4, 4), good_turing(np.array([0, 100, 40, 20, 12, 8, 5, 50])))
    weight = backoff_weights(direct.sum(), lower[count > 0].sum())
    got = np.where(count > 0, direct, weight * lower)
    assert got.sum() == pytest.approx(1) and (got > 0).all()


def test_discounts_take_something_off():
    for found in ([0] * 8, [0, 5, 0, 0, 0, 0, 0, 9], [0, 900, 300, 150, 90, 60, 40, 500]):
        discounts = good_turing(np.array(found))
        assert len(discounts) == DISCOUNTED + 2 and ((discounts[1:-1] > 0) & (discounts[1:-1] < 1)).all() and discounts[-1] == 1


@pytest.mark.parametrize("part_bytes", [language_model.PART_BYTES, 50_000])
def test_scores_equal_plain_python(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(language_model, "PART_BYTES", part_bytes)
    rng = random.Random(1)
    rows = with_odd_rows([" ".join(rng.choice(WORDS[:4 + i % 25]) + str(rng.randrange(3)) for _ in range(rng.randrange(1, 60))) for i in range(300)])
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, chunk string")
    got = {r["doc_id"]: r for r in score_by_backoff(frame, F.col("doc_id") % 5 == 1).collect()}

    learnt = [tokens(t) for i, t in rows if i % 5 != 1]
    words = Counter(w for t in learnt for w in t)
    pairs = Counter(p for t in learnt for p in zip(["</s>", *t], t))
    total, vocabulary = sum(words.values()), len(words)
    discounts = good_turing(np.array([sum(c == r for c in pairs.values()) for r in range(DISCOUNTED + 2)]))
    unigram = lambda w: (words[w] + 0.5) / (total + 0.5 * (vocabulary + 1))
    direct = {(h, w): discounts[min(c, DISCOUNTED + 1)] * c / (words[h] + 0.5) for (h, w), c in pairs.items()}
    triples = Counter(p for t in learnt for p in zip(t, t[1:], t[2:])) + Counter(("</s>", *t[:2]) for t in learnt if len(t) > 1)
    once = sum(c == 1 for c in triples.values())
    discounts = triple_discounts(np.array([sum(c == r for c in triples.values()) for r in range(DISCOUNTED + 2)]), once)
    direct |= {t: discounts[min(c, DISCOUNTED + 1)] * c / (pairs[t[:2]] + 0.5) for t, c in triples.items() if c > 1}
    followers = defaultdict(list)
    for *head, word in direct:
        followers[tuple(head)].append(word)

    @cache
    def weight(head: tuple[str, ...]) -> float:
        return (1 - sum(direct[*head, w] for w in followers[head])) / (1 - sum(probability(*head[1:], w) for w in followers[head]))

    def probability(*said: str) -> float:
        if len(said) == 1:
            return unigram(*said)
        return direct[said] if said in direct else weight(said[:-1]) * probability(*said[1:])

    assert sum(c > 1 for c in triples.values()) > 100 and once > 100
    for head in list(followers)[::50]:
        assert sum(probability(*head, w) for w in words) + probability(*head, "never said") == pytest.approx(1)

    assert set(got) == {i for i, _ in rows}
    for i, text in rows:
        said = tokens(text)
        assert (got[i]["held_out"], got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (i % 5 == 1, len(said), sum(w in words for w in said), total)
        assert got[i]["base_score"] == pytest.approx(sum(math.log10(unigram(w)) for w in said), rel=1e-9)
        heads = zip(["</s>", *said], said, said[1:])
        assert got[i]["score"] == pytest.approx(math.log10(probability("</s>", said[0])) + sum(math.log10(probability(*h)) for h in heads), rel=1e-9)


def test_word_order_helps_on_held_out_texts(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(800):
        at, said = rng.randrange(len(WORDS)), []
        for _ in range(30):
            said.append(WORDS[at])
            at = (at + rng.choice([1, 1, 1, 5])) % len(WORDS)
        texts.append(" ".join(said))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held = score_by_backoff(frame, F.col("doc_id") % 5 == 1).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > 0.6 * held[1]
    assert score_by_backoff(frame.limit(0), F.lit(False)).count() == 0

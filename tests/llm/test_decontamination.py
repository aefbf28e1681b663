"""Benchmark passages in documents."""

from __future__ import annotations

import random
from collections import Counter

from tests.llm.corpora import WORDS, edited, sentence, with_odd_rows
from viewpulse.llm.decontamination import benchmark_passages


def likeness(one: list[str], two: list[str], width: int = 5) -> float:
    a, b = (Counter(tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))) for w in (one, two))
    return sum((a & b).values()) / sum((a | b).values())


def test_passages_equal_brute_force(spark):
    rng = random.Random(8)
    items = [sentence(rng, n) for n in (3, 12, 25, 40, 80)] + ["again and again and again and again and again and again"]
    texts = [sentence(rng, 100) for _ in range(20)]
    for item in items:
        for changes in (0, 0, 1, 2):
            passage = edited(rng, item, changes).upper()
            texts += [f"{sentence(rng, rng.randrange(60))} {passage}\n{sentence(rng, 30)}", passage]
        for missing in range(1, 12):
            part = " ".join(item.split(" ")[missing // 2:][:len(item.split(" ")) - missing])
            texts.append(f"{sentence(rng, 20)} {part} {sentence(rng, 20)}")
    rows, asked = with_odd_rows(texts), [*enumerate(items), (90, items[1]), (91, ""), (92, None)]
    expected = {}
    for doc, text in rows:
        words = (text or "").lower().split()
        for item, wanted in asked:
            sought = (wanted or "").lower().split()
            if words and sought and len(words) < 1000:
                best = max(likeness(words[i:i + len(sought)], sought) for i in range(max(1, len(words) - len(sought) + 1)))
                best = best if len(sought) >= 5 else float(words == sought)
                if best >= 0.8:
                    expected[doc, item] = round(best, 9)
    documents = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, item_id string, length int")
    benchmark = spark.createDataFrame([(*r, "clash") for r in asked], "item_id long, text string, doc_id string")
    got = {(r["doc_id"], r["item_id"]): round(r["similarity"], 9) for r in benchmark_passages(documents, benchmark).collect()}
    assert got == expected
    assert benchmark_passages(documents.limit(0), benchmark).count() == 0
    assert benchmark_passages(documents, benchmark.limit(0)).count() == 0


def test_passages_that_end_in_one_repeated_word(spark):
    """Made-up junk, such as table bars, takes the place of the last words; items of few different words lose one."""
    rng = random.Random(4)
    items = [sentence(rng, 50) for _ in range(60)] + [" ".join(rng.choice(WORDS[i:i + 3]) for _ in range(30)) for i in range(20)]
    texts = [" ".join([*item.split(" ")[:-5], *[f"|{i}|"] * 5]) for i, item in enumerate(items[:60])]
    texts += [" ".join([*item.split(" ")[:-1], "|"]) for item in items[60:]]
    assert all(likeness(text.split(), item.split()) >= 0.8 for text, item in zip(texts, items))
    found = benchmark_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                               spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {r["doc_id"] for r in found.where("doc_id = item_id").collect()} == set(range(80))

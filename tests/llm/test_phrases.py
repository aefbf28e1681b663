"""Phrase scores against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tests.llm.corpora import with_odd_rows
from viewpulse.llm.jobs import phrase_collocations
from viewpulse.llm.phrases import collocations


def expected(rows, longest=3, least=10, within=50, top=2000) -> list[tuple]:
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            found = re.findall(r"[^ \t]+", piece)
            words[lang] += len(found)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates, hidden = {p: a for p, a in f.items() if len(p) > 1 and a >= least}, set()
        for longer, a in candidates.items():
            for size in range(2, len(longer)):
                hidden |= {p for i in range(len(longer) - size + 1) if 100 * a >= within * f[p := longer[i:i + size]]}
        scored = []
        for p, a in candidates.items():
            score, _, left, right = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if p not in hidden:
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def corpus() -> list[tuple]:
    rng, names = random.Random(5), ["en", "de", None]
    common = "of the Time and a house in new york city state park é über".split()
    texts = []
    for _ in range(400):
        words = [rng.choice(common) if rng.random() < 0.8 else f"w{rng.randrange(300)}" for _ in range(rng.randrange(60))]
        texts.append("".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ", " - "]) for w in words))
    rows = [(text, rng.choice(names)) for _, text in with_odd_rows(texts)]
    return rows + [("late pair", "en")] * 12 + [("rare words here", "fr")] * 9 + [("a b c a b c", "")] * 5


def test_phrases_equal_plain_count(spark, scratch):
    rows = corpus()
    frame = spark.createDataFrame([(t, lang, 1) for t, lang in rows], "text string, lang string, n int").repartition(5)
    frame.write.parquet(f"{scratch}/documents.parquet")
    assert sorted(tuple(r) for r in phrase_collocations(spark, scratch).collect()) == expected(rows)


def test_longer_phrases_fewer_places_and_no_rows(spark):
    rows = corpus()
    frame = spark.createDataFrame(rows, "text string, lang string")
    found = collocations(frame, longest=4, least=5, within=80, top=7, shards=2)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, 4, 5, 80, 7)
    assert collocations(frame.limit(0)).collect() == []

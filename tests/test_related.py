"""Related items against all pairs in plain Python, over items in several blocks."""

from __future__ import annotations

import random
from collections import defaultdict

from viewpulse.operators import related


def _expected(rows, top):
    audience = defaultdict(set)
    for viewer, item in rows:
        if viewer is not None and item is not None:
            audience[item].add(viewer)
    out = set()
    for item, viewers in audience.items():
        ranked = sorted((-len(viewers & others) / len(viewers | others), -len(viewers & others), other.encode(), other)
                        for other, others in audience.items() if other != item and viewers & others)
        out |= {(item, place, other, -shared, -similarity) for place, (similarity, shared, _, other) in enumerate(ranked[:top], 1)}
    return out


def test_related_items(spark, monkeypatch):
    monkeypatch.setattr(related, "PAIRS_AT_ONCE", 50)
    rng = random.Random(8)
    items = [f"item{i}" for i in range(40)] + ["", "É", "\U0001F600", "￮"]
    rows = [(f"v{rng.randrange(60)}", rng.choice(items)) for _ in range(300)]
    rows += [("busy", item) for item in items] + [(f"w{i}", "popular") for i in range(500)] + [("w1", "item1"), ("w2", "item1")]
    rows += [("lonely", "seen once"), (None, "item1"), (None, "item2"), ("v1", None)] + rows[:50]
    frame = spark.createDataFrame(rows, "ANONID string, content_id string").repartition(3)
    expected = _expected(rows, 10)
    for block in (7, 1000):
        found = [tuple(r) for r in related.related_content(frame, block_items=block).collect()]
        assert len(found) == len(expected) and set(found) == expected
    assert "seen once" not in {r[0] for r in expected}
    assert related.related_content(frame.limit(0)).count() == 0

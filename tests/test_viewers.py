"""Sessions, retention and the deduplicated mart on made-up event records, against plain Python."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

from viewpulse.plans import jobs

RECORD = "ANONID string, LOG string, GEO string, source_file string, received_at timestamp"
START = datetime(2024, 3, 3, 22, 0)


def record(viewer, time, content=None, event="play", file="f", **more):
    log = {"event": event, "timestamp": time if time is None or isinstance(time, str) else time.isoformat(sep=" "), "content": {"id": content, **more}}
    return viewer, json.dumps(log), "{}", file, datetime(2024, 6, 1)


def _store(spark, folder, records, content=(), pages=()):
    spark.createDataFrame(records, RECORD).repartition(3).write.parquet(f"{folder}/app_events.parquet")
    spark.createDataFrame(list(content), "SHARE_URL string, TITLE string, TYPE string").write.parquet(f"{folder}/content_catalog.parquet")
    spark.createDataFrame(list(pages), "page_id long, file_name string, html string").write.parquet(f"{folder}/talent_pages.parquet")


def _random_records() -> tuple[list, list]:
    """Records of two busy and many other viewers, and the (viewer, time, content) of those that count."""
    rng, records, counted = random.Random(3), [], []
    for i in range(1500):
        viewer = rng.choice(["busy", "busy", "night", f"v{rng.randrange(40)}"])
        time = START + timedelta(minutes=rng.choice([rng.randrange(600), rng.randrange(60 * 24 * 40)]), microseconds=rng.choice([0, 0, 1]))
        content = rng.choice([None, "a", "b", f"c{rng.randrange(9)}"])
        records += [record(viewer, time, content, number=i)] * rng.choice([1, 1, 1, 3])
        counted.append((viewer, time, content))
    odd = [record(None, START), record("x", "soon"), record("x", None), record("x", START, event=None)]
    return records + odd, counted


def test_sessions(spark, scratch):
    records, counted = _random_records()
    edges = [("edge", START + timedelta(minutes=m), f"e{m}") for m in (0, 30, 60, 90)] + [("edge", START + timedelta(minutes=120, microseconds=1), None)]
    _store(spark, scratch, records + [record(*e) for e in edges])
    by_viewer, expected = defaultdict(list), set()
    for viewer, time, content in counted + edges:
        by_viewer[viewer].append((time, content))
    for viewer, events in by_viewer.items():
        session = []
        for time, content in [*sorted(events, key=lambda e: e[0]), (datetime.max, None)]:
            if session and time - session[-1][0] > timedelta(minutes=30):
                expected.add((viewer, session[0][0], session[-1][0], len(session), len({c for _, c in session} - {None})))
                session = []
            session.append((time, content))
    found = [tuple(r) for r in jobs.viewer_sessions(spark, scratch).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert ("edge", START, START + timedelta(minutes=90), 4, 4) in expected


def test_retention(spark, scratch):
    records, counted = _random_records()
    _store(spark, scratch, records)
    weeks = defaultdict(set)
    for viewer, time, _ in counted:
        weeks[viewer].add(time.date() - timedelta(days=time.weekday()))
    sizes, seen = Counter(min(w) for w in weeks.values()), Counter((min(w), (week - min(w)).days // 7) for w in weeks.values() for week in w)
    expected = {(first, later): (n, sizes[first], n / sizes[first] * 100) for (first, later), n in seen.items()}
    assert {(r[0], r[1]): tuple(r[2:]) for r in jobs.viewer_retention(spark, scratch).collect()} == expected
    assert date(2024, 2, 26) in sizes and max(later for _, later in seen) >= 5


def test_repeated_rows_change_no_measure(spark, scratch):
    roster = "<table><tr><td>_ID</td></tr>" + "<tr><td>1</td><td>Ann</td><td>A</td><td>talent</td></tr>" * 2 + "</table>"
    records = [record("v", START, "u1", type="video", duration="10"), record("w", START, "u1", type="video", duration=30), record("v", START, "u1", talent_id="1"),
               record("v", START, "u2", type="b"), record("w", START, "u2", type="a"), record("x", START, "u2"), record("x", START), record(None, START)]
    repeats = [(*r[:3], "later", datetime(2024, 7, 1)) for r in records]
    _store(spark, scratch, records + repeats, [("u1", "One", None)] * 2 + [("u1", "Two", "video")], [(1, "p", roster)])
    rows = jobs.deduplicated_engagement_mart(spark, scratch).collect()
    assert sum(r["views"] for r in rows) == len(records)
    found = {(r["content_id"], r["talent_id"], r["content_type"]): r for r in rows}
    assert set(found) == {("u1", None, "video"), ("u1", "1", "video"), ("u2", None, "a"), ("u2", None, "b"), (None, None, None)}
    assert found["u1", None, "video"]["avg_duration_seconds"] == 20.0 and found["u1", "1", "video"]["talent_name"] == "Ann"
    assert (found["u1", None, "video"]["TITLE"], found["u1", None, "video"]["content_type_csv"]) in {("One", None), ("Two", "video")}
    assert found["u2", None, "a"]["views"] == 2 and found[None, None, None]["views"] == 2

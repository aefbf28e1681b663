"""Verdicts on URLs."""

from __future__ import annotations

import pytest

from viewpulse.llm.url_filter import judge_urls, mark_listed

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
# url, host, path, rule, verdict
CASES = [
    ("https://Example.COM/en/a?b#c", "example.com", "/en/a", "example.com/en/", "block"),
    ("http://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
    ("http://shop.example.com/en/x", "shop.example.com", "/en/x", "example.com/en/", "block"),
    ("http://badexample.com/en/x", "badexample.com", "/en/x", "com/", "allow"),
    ("http://a.com", "a.com", "", None, "allow"),
    ("http://a.com?x=/y", "a.com", "", None, "allow"),
    ("ftp://b.net/es/q://z", "b.net", "/es/q://z", "net/es/", "block"),
    ("http://b.net/ES/", "b.net", "/ES/", None, "allow"),
    ("https://www.spam.org/p/?utm_source=x#top", "www.spam.org", "/p/", None, "block"),
    ("http://spam.org/p?id=1", "spam.org", "/p", None, "allow"),
    ("http://spam.org/p", "spam.org", "/p", None, "block"),
    ("no address", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
    ("x://\n/a\nb", "\n", "/a\nb", None, "allow"),
]


def test_verdicts(spark):
    frame = spark.createDataFrame([(i, c[0], "clash", "clash") for i, c in enumerate(CASES)], "id int, url string, listed string, canonical_url string")
    listed = spark.createDataFrame([("http://spam.org/p/",), ("http://spam.org/p/",), (None,)], "url string")
    got = judge_urls(frame, "url", RULES, listed).orderBy("id").collect()
    assert [tuple(r[c] for c in ("url", "host", "path", "rule", "verdict")) for r in got] == CASES
    assert judge_urls(frame.limit(0), "url", RULES, listed).count() == 0
    assert {r["verdict"] for r in judge_urls(frame, "url", {}, listed.limit(0)).collect()} == {"allow"}


@pytest.mark.parametrize("blocks", [1, 64, 1 << 18])
def test_list_is_exact_for_any_filter_size(spark, blocks):
    """A filter that is far too small lets every URL through to the join, which decides alike."""
    frame = spark.range(3000).selectExpr("id", "concat('http://h', id % 1500, '.org/') as url")
    listed = spark.range(700).selectExpr("concat('https://www.h', 2 * id, '.org') as url")
    got = mark_listed(frame, "url", listed, blocks=blocks).collect()
    assert len(got) == 3000
    assert all(r["listed"] == (r["id"] % 1500 % 2 == 0 and r["id"] % 1500 < 1400) for r in got)

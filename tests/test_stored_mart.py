"""Reports over a stored mart, merges that touch only their groups, replayed batches, and clocks that run ahead."""

from __future__ import annotations

import json
import os
from collections import Counter
from datetime import date

import pytest

from viewpulse.plans import jobs
from viewpulse.plans.pipeline import publish_mart

CONTENT = "SHARE_URL string, TITLE string, TYPE string"
TALENT = "_ID string, NAME string, TYPE string"


def files(path: str) -> set[str]:
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.startswith("part-")}


def test_reports_read_a_stored_mart(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    published = publish_mart(spark, source, scratch)
    assert published.count() == jobs.engagement_summary(spark, source).count()
    for report in (jobs.summary_kpis, jobs.facet_values, jobs.top_content):
        assert Counter(map(str, report(spark, scratch).collect())) == Counter(map(str, report(spark, source).collect()))


def test_report_holds_every_table(spark, data_root):
    source = f"{data_root}/sf0.001"
    found = Counter()
    rows = jobs.engagement_report(spark, source).collect()
    found.update(r["report"] for r in rows)
    assert found["facet_values"] == jobs.facet_values(spark, source).count()
    assert found["sorted_detail"] == jobs.known_mart_rows(spark, source).count()
    places = sorted(json.loads(r["row"])["position"] for r in rows if r["report"] == "facet_values" and json.loads(r["row"])["facet"] == "app_os")
    assert places == list(range(1, len(places) + 1))
    kpis = json.loads(next(r["row"] for r in rows if r["report"] == "summary_kpis"))
    assert kpis["unique_content"] == jobs.summary_kpis(spark, source).first()["unique_content"]

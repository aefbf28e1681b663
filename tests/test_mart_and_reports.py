"""A small end-to-end case through the mart, cleaning and the dashboard reports.

The events, catalogue and roster rows are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from viewpulse.operators import cleaning, dashboard, insights
from viewpulse.operators.mart import engagement_summary
from viewpulse.operators.staging import named_events

EVENT_SCHEMA = ("event string, content_id string, content_talent_id string, content_type string, "
                "country_name string, city string, app_os string, content_duration string, timestamp string, "
                "proxy_description string")
EVENTS = [
    ("play", "u/a", "t1", "video", "US", "Boston", "iOS", "10", "2024-01-01T10:00:00", None),
    ("pause", "u/a", "t1", "video", "US", "Boston", "iOS", "30", "2024-01-02T10:00:00", None),
    ("play", "u/a", "t1", "video", "US", "Boston", "iOS", None, "2024-01-03T10:00:00", None),
    ("play", "u/b", "t2", "podcast", "CA", "Toronto", "Android", "100", "2024-01-02T11:00:00", None),
    ("play", "u/z", "t1", "video", "US", None, "Android", None, "2024-01-02T12:00:00", None),
    ("play", None, "t9", None, None, None, None, "30", None, None),
    (None, "u/a", "t1", "video", "US", "Boston", "iOS", "999", "2024-01-04T10:00:00", None),
]
CONTENT_SCHEMA = "SHARE_URL string, TITLE string, TYPE string"
CONTENT = [("u/a", "Alpha", "post"), ("u/b", "Beta", "episode"), ("u/b", "Beta", "episode")]
TALENT_SCHEMA = "_ID string, NAME string, TYPE string"
TALENT = [("t1", "Ann", "talent"), ("t2", "Bo", "brand")]


@pytest.fixture()
def mart(spark):
    events = spark.createDataFrame(EVENTS, EVENT_SCHEMA)
    return engagement_summary(named_events(events), spark.createDataFrame(CONTENT, CONTENT_SCHEMA),
                              spark.createDataFrame(TALENT, TALENT_SCHEMA))


def test_mart(mart):
    rows = {r["content_id"]: r for r in mart.collect()}
    assert len(rows) == 4
    a = rows["u/a"]
    assert (a["TITLE"], a["content_type_csv"], a["talent_name"], a["views"], a["avg_duration_seconds"],
            a["first_seen"], a["last_seen"]) == ("Alpha", "post", "Ann", 3, 20.0, "2024-01-01T10:00:00",
                                                 "2024-01-03T10:00:00")
    assert rows["u/b"]["views"] == 2 and rows["u/b"]["avg_duration_seconds"] == 100.0
    assert rows["u/z"]["TITLE"] is None and rows["u/z"]["avg_duration_seconds"] is None
    assert rows[None]["views"] == 1 and rows[None]["avg_duration_seconds"] == 30.0


def test_cleaning_and_quality(mart):
    clean = cleaning.clean_summary(mart)
    by_id = {r["content_id"]: r for r in clean.collect()}
    assert by_id["u/z"]["avg_duration_seconds"] == 50.0
    assert by_id["Unknown"]["title"] == "Untitled Content" and by_id["u/z"]["city"] == "Unknown City"
    q = cleaning.quality_row_counts(mart).first()
    assert (q["original_rows"], q["clean_rows"], q["rows_removed"], q["pct_removed"]) == (4, 4, 0, 0.0)
    nulls = {r["column_name"]: r["null_count"] for r in cleaning.quality_null_counts(clean).collect()}
    assert nulls == {"first_seen": 1, "last_seen": 1}
    facets = [r["value"] for r in cleaning.facet_values(clean).where(F.col("facet") == "talent_name")
              .orderBy("position").collect()]
    assert facets == ["Ann", "Bo", "Unknown Talent"]


def test_reports(mart):
    rows = dashboard.known_rows(cleaning.clean_summary(mart))
    assert rows.count() == 3
    k = dashboard.summary_kpis(rows).first()
    assert (k["total_views"], k["unique_content"], k["unique_talent"]) == (6, 3, 2)
    assert k["avg_duration"] == pytest.approx(56.666666666, rel=1e-9)
    k_all = dashboard.summary_kpis(cleaning.clean_summary(mart)).first()
    assert (k_all["total_views"], k_all["unique_content"], k_all["avg_duration"], k_all["unique_talent"]) == (7, 4, 50.0, 3)
    eff = {r["talent_name"]: r for r in dashboard.talent_efficiency(rows).collect()}
    assert (eff["Ann"]["total_views"], eff["Ann"]["avg_duration"], eff["Ann"]["content_count"],
            eff["Ann"]["views_per_content"]) == (4, 35.0, 2, 2.0)
    assert {r["country_name"]: r["views"] for r in dashboard.views_by(rows, "country_name").collect()} == {"US": 4, "CA": 2}
    assert {(r["app_os"], r["content_type_csv"]): r["views"]
            for r in dashboard.views_by(rows, "app_os", "content_type_csv").collect()} == {
        ("Android", "podcast"): 2, ("Android", "video"): 1, ("iOS", "video"): 3}
    daily = {str(r["date"]): r["views"] for r in dashboard.daily_views(rows).collect()}
    assert daily == {"2024-01-01": 3, "2024-01-02": 3}
    top = [(r["position"], r["title"], r["views"]) for r in dashboard.top_content(rows).orderBy("position").collect()]
    assert top == [(1, "Alpha", 3), (2, "Beta", 2), (3, "Untitled Content", 1)]
    detail = [r["position"] for r in dashboard.sorted_detail(rows).collect()]
    assert sorted(detail) == [1, 2, 3]


def test_insights(mart, spark):
    rows = dashboard.known_rows(cleaning.clean_summary(mart))
    messages = [r["message"] for r in insights.insights(rows).orderBy("ordinal").collect()]
    assert messages[0] == "\U0001F3C6 **Top Performer**: 'Alpha...' by Ann with 3 views"
    assert messages[1] == "⭐ **Top Talent**: Ann with 4 total views"
    assert messages[2] == "\U0001F30D **Top Market**: US accounts for 4 views"
    assert messages[3] == "\U0001F4F1 **Platform Leader**: Android accounts for 50.0% of views"
    assert messages[4] == "\U0001F4FA **Most Engaging**: podcast content has highest avg duration (100s)"
    empty = insights.insights(rows.where(F.lit(False))).collect()
    assert [(r["ordinal"], r["kind"]) for r in empty] == [(1, "data_quality")]


def test_repeated_keys_multiply(spark):
    events = spark.createDataFrame(EVENTS + EVENTS, EVENT_SCHEMA)
    mart = engagement_summary(named_events(events), spark.createDataFrame(CONTENT + CONTENT, CONTENT_SCHEMA),
                              spark.createDataFrame(TALENT + TALENT, TALENT_SCHEMA))
    views = sorted(r["views"] for r in mart.collect())
    assert views == [2, 4, 16, 24]

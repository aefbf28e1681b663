"""Weekly KPIs, the daily mart with backfills, and the joined CSV export."""

from __future__ import annotations
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.test_viewers import record
from viewpulse.plans import backfill, jobs
from viewpulse.plans.backfill import daily_mart, load_records, update_daily_mart
from viewpulse.sources.snapshots import latest_snapshot, replace_parts

RAW = "ANONID string, LOG string, GEO string"


def test_weekly_kpis_equal_those_of_each_week_alone(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    found = {(r["week"], r["kpi"]): tuple(r)[2:] for r in jobs.weekly_kpi_growth(spark, source).collect()}
    weeks = sorted({week for week, _ in found})
    assert len(weeks) > 8 and all(w.weekday() == 0 for w in weeks)
    events = spark.read.parquet(f"{source}/app_events.parquet")
    day = F.to_date(F.regexp_extract("LOG", r'"timestamp": ?"(\d{4}-\d\d-\d\d)[T ]\d\d:\d\d:\d\d(\.\d+)?Z"', 1).try_cast("date"))
    week = next(w for w in weeks[3:] if found[w, "total_views"][0])
    # Only times that are given in UTC are looked at, so the table is first cut down to them.
    for name in ("content_catalog", "talent_pages"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{scratch}/all/{name}.parquet")
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{scratch}/one/{name}.parquet")
    events.where(day.isNotNull()).write.parquet(f"{scratch}/all/app_events.parquet")
    events.where((day >= F.lit(week)) & (day < F.lit(week + timedelta(7)))).write.parquet(f"{scratch}/one/app_events.parquet")
    weekly = {r["kpi"]: r for r in jobs.weekly_kpi_growth(spark, f"{scratch}/all").where(F.col("week") == F.lit(week)).collect()}
    alone = jobs.summary_kpis(spark, f"{scratch}/one").first().asDict()
    assert {k: r["value"] for k, r in weekly.items()} == pytest.approx({k: float(v) for k, v in alone.items()})
    for (week, kpi), (value, previous, percent) in found.items():
        assert previous == found.get((week - timedelta(7), kpi), (None,))[0]
        assert percent == (value / previous * 100 if previous and value is not None else None)


def test_backfill_adds_only_what_is_new(spark, scratch):
    content, talent = spark.createDataFrame([("u", "One", "video")], "SHARE_URL string, TITLE string, TYPE string"), spark.createDataFrame([], "_ID string, NAME string, TYPE string")
    at = lambda day, hour=0: datetime(2024, 3, day, hour)
    raw = lambda records: spark.createDataFrame([r[:3] for r in records], RAW)
    events, mart = f"{scratch}/events", f"{scratch}/mart"
    first = [record("a", at(1), "u")] * 2 + [record("b", at(2), "u"), record("c", "soon", "u"), (None, None, None)]
    load_records(spark, events, raw(first))
    update_daily_mart(spark, events, mart, content, talent)
    views = lambda: {r["date"]: r["views"] for r in daily_mart(spark, mart).collect()}
    assert views() == {date(2024, 3, 1): 2, date(2024, 3, 2): 1, None: 1}
    parts = latest_snapshot(spark, mart).parts
    later = first + [record("b", at(2, 5), "u", duration=3)] * 2 + [record("d", at(3), "u"), record("d", "later", "u")]
    load_records(spark, events, raw(later), only_new=True)  # as if the run had stopped here
    for _ in range(2):
        load_records(spark, events, raw(later), only_new=True)
        update_daily_mart(spark, events, mart, content, talent)
        assert views() == {date(2024, 3, 1): 2, date(2024, 3, 2): 2, date(2024, 3, 3): 1, None: 2}
    now = latest_snapshot(spark, mart)
    assert now.version == 2 and now.parts["2024-03-01"] == parts["2024-03-01"] and now.parts["2024-03-02"] != parts["2024-03-02"]


def test_late_rows_are_merged_in_the_tasks_that_write_their_day(spark, scratch, monkeypatch):
    content, talent = spark.createDataFrame([], "SHARE_URL string, TITLE string, TYPE string"), spark.createDataFrame([], "_ID string, NAME string, TYPE string")
    events, mart, written = f"{scratch}/events", f"{scratch}/mart", []
    monkeypatch.setattr(backfill, "replace_parts", lambda frame, *rest: (written.append(frame), replace_parts(frame, *rest)))
    for viewer, content_id in (("a", "u"), ("b", "u"), ("c", None)):
        load_records(spark, events, spark.createDataFrame([record(viewer, datetime(2024, 3, 1), content_id)[:3]], RAW))
        update_daily_mart(spark, events, mart, content, talent)
    assert written[-1]._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted((r["date"], r["content_id"] or "", r["views"]) for r in daily_mart(spark, mart).collect()) == [(date(2024, 3, 1), "", 1), (date(2024, 3, 1), "u", 2)]

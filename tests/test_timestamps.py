"""Strict timestamp parsing and UTC dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from viewpulse.functions.timestamps import parse_event_time, utc_date


def test_parse_rules(spark):
    texts = ["2024-03-01T01:03:15.877Z", "2024-03-01 23:30:00", "2024-03-01T23:30:00+05:00",
             "2024-03-01T22:30:00-05:00", "1709255000", "", "garbage", "2024-02-30T00:00:00Z", None,
             "2024-03-01T01:03:15.123456789Z"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["d"] for r in frame.select("t", utc_date(parse_event_time(F.col("t"))).alias("d")).collect()}
    assert got["2024-03-01T01:03:15.877Z"] == dt.date(2024, 3, 1)
    assert got["2024-03-01 23:30:00"] == dt.date(2024, 3, 1)
    assert got["2024-03-01T23:30:00+05:00"] == dt.date(2024, 3, 1)
    assert got["2024-03-01T22:30:00-05:00"] == dt.date(2024, 3, 2)
    assert got["2024-03-01T01:03:15.123456789Z"] == dt.date(2024, 3, 1)
    for bad in ["1709255000", "", "garbage", "2024-02-30T00:00:00Z", None]:
        assert got[bad] is None


def test_session_zone_does_not_matter(spark):
    frame = spark.createDataFrame([("2024-03-01 23:30:00",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = frame.select(utc_date(parse_event_time(F.col("t")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.date(2024, 3, 1)

"""Write modes, the CSV dialect round trip, object reads and row numbering."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from viewpulse.operators.numbering import number_rows
from viewpulse.sources.catalogue import read_csv_text, write_csv_text
from viewpulse.sources.objects import read_objects
from viewpulse.sources.tables import TableNotEmptyError, read_table, write_table


def test_write_modes(spark, scratch):
    frame = spark.createDataFrame([("a", 1), ("b", None)], "k string, v int")
    path = f"{scratch}/t"
    with pytest.raises(ValueError):
        write_table(frame, path, "upsert")
    assert not os.path.exists(path)
    write_table(frame, path, "fail")
    with pytest.raises(TableNotEmptyError):
        write_table(frame, path, "fail")
    assert read_table(spark, path).count() == 2
    write_table(frame.select("k"), path, "append")
    assert read_table(spark, path).where(F.col("v").isNull()).count() == 3
    write_table(frame, path, "replace")
    assert read_table(spark, path).count() == 2
    empty = f"{scratch}/empty"
    write_table(frame.where(F.lit(False)), empty, "replace")
    write_table(frame, empty, "fail")
    assert read_table(spark, empty).count() == 2


def test_csv_round_trip(spark, scratch):
    # made-up catalogue values with the characters a CSV export has to survive
    values = [("u1", 'He said "hi", twice'), ("u2", "line\nbreak\tand tab"), ("u3", "  padded  "),
              ("u4", ""), ("u5", None), ("u6", "NA"), ("u7", "emoji \U0001F600 ünïcödé")]
    frame = spark.createDataFrame(values, "SHARE_URL string, TITLE string")
    write_csv_text(frame, f"{scratch}/csv")
    back = {r["SHARE_URL"]: r["TITLE"] for r in read_csv_text(spark, f"{scratch}/csv").collect()}
    expected = {k: ("" if v is None else v) for k, v in values}
    assert back == expected


def test_read_objects(spark, scratch):
    root = f"{scratch}/objects"
    os.makedirs(f"{root}/nested")
    with open(f"{root}/a.html", "wb") as f:
        f.write("<p>é</p>".encode())
    with open(f"{root}/nested/empty.json", "wb"):
        pass
    got = {r["path"]: (r["length"], bytes(r["content"])) for r in read_objects(spark, root).collect()}
    assert got == {"a.html": (len("<p>é</p>".encode()), "<p>é</p>".encode()), "nested/empty.json": (0, b"")}


def test_number_rows_matches_sorting(spark):
    data = [(i % 7, f"k{i % 13:02d}") for i in range(500)]
    frame = spark.createDataFrame(data, "v int, k string").repartition(5)
    numbered = number_rows(frame, [F.col("v").desc(), F.col("k").asc()]).collect()
    assert sorted(r["position"] for r in numbered) == list(range(1, 501))
    by_position = [(r["v"], r["k"]) for r in sorted(numbered, key=lambda r: r["position"])]
    assert by_position == sorted(data, key=lambda t: (-t[0], t[1]))

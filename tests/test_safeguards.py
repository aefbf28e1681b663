"""Nothing is lost or doubled without notice: old files, missing success markers, text after JSON, new columns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from viewpulse.functions.payload import parse_array, parse_object
from viewpulse.operators.dashboard import summary_kpis_approx
from viewpulse.sources.tables import TableNotEmptyError, read_table, write_table

# payload text, whether it is one object, whether it is one array; made up for the test
PAYLOADS = [
    ('{"event": "a"}', True, False), (' \n{"a": {"b": []}} \t', True, False), ("{}", True, False),
    ('{"event": "a"} junk', False, False), ('{"a": 1}{"a": 2}', False, False), ('{"a": 1},{"a": 2}', False, False),
    ('{"a": 1}] x', False, False), ('{"a": ', False, False), ("[]", False, True), ("[1, 2]\n", False, True),
    ("[1]\n[2]", False, False), ("[1],3]", False, False), ("3", False, False), ("", False, False), (None, False, False),
]


def test_payload_is_one_value(spark):
    frame = spark.createDataFrame([(i, p[0]) for i, p in enumerate(PAYLOADS)], "id int, text string")
    got = frame.select("id", "text", parse_object(F.col("text")).isNotNull(), parse_array(F.col("text")).isNotNull()).orderBy("id").collect()
    assert [tuple(r)[1:] for r in got] == PAYLOADS


def test_tables_without_success_markers(spark, scratch):
    frame, path = spark.range(3), f"{scratch}/t"
    write_table(frame, path, "fail")
    os.remove(f"{path}/_SUCCESS")
    with pytest.raises(TableNotEmptyError):
        write_table(frame, path, "fail")
    assert read_table(spark, path).count() == 3


def test_new_columns_are_read_back(spark, scratch):
    write_table(spark.range(1), f"{scratch}/t")
    write_table(spark.range(1, 2).withColumn("more", F.lit("x")), f"{scratch}/t")
    assert {tuple(r) for r in read_table(spark, f"{scratch}/t").select("id", "more").collect()} == {(0, None), (1, "x")}


def test_sketch_counts_empty_text(spark):
    rows = spark.createDataFrame([("", "", 1, 1.0), ("a", "b", 1, 1.0), (None, "c", 1, 1.0)], "content_id string, talent_name string, views long, avg_duration_seconds double")
    got = summary_kpis_approx(rows).first()
    assert (got["unique_content"], got["unique_talent"]) == (2, 3)

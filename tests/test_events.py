"""Flattening of event payloads, malformed-payload flags and dump-file splitting.

All records here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from viewpulse.sources.events import explode_dump_files, flatten_events, malformed_payload_flags

FIELDS = [("ANONID", "string"), ("a", "bigint"), ("b_c", "bigint"), ("city", "string"), ("b", "string"),
          ("b_d", "string"), ("l", "string"), ("content_duration", "string"), ("latitude", "double")]


def _flat(spark, rows):
    frame = spark.createDataFrame(rows, "ANONID string, LOG string, GEO string")
    return {r["ANONID"]: r.asDict() for r in flatten_events(frame, FIELDS).collect()}


def test_flatten_rules(spark):
    out = _flat(spark, [
        ("1", '{"a":1,"b":{"c":2}}', '{"city":"X"}'),
        ("2", '{"b":{"d":{"e":1}},"l":[1,2]}', None),
        ("3", '{bad', '{"city":"X"}'),
        ("4", '{"b":{}}', None),
        ("5", '{"b":null}', None),
        ("8", "[1]", None),
    ])
    assert (out["1"]["a"], out["1"]["b_c"], out["1"]["city"], out["1"]["LOG"], out["1"]["GEO"]) == (1, 2, "X", None, None)
    assert out["2"]["b_d"] == '{"e":1}' and out["2"]["l"] == "[1,2]" and out["2"]["GEO"] is None
    assert out["3"]["LOG"] == "{bad" and out["3"]["city"] == "X"
    assert out["4"]["b"] is None and out["4"]["b_c"] is None and out["4"]["LOG"] is None
    assert out["5"]["b"] is None and out["5"]["LOG"] is None
    assert out["8"]["LOG"] == "[1]"


def test_precedence_by_key_presence(spark):
    frame = spark.createDataFrame([
        ("g", '{"city":"L"}', '{"city":"G"}'),
        ("empty", '{"city":"L"}', "{}"),
        ("null", '{"city":"L"}', '{"city":null}'),
        ("outer", '{"ANONID":"from-log"}', None),
    ], "ANONID string, LOG string, GEO string")
    out = {r["city"]: r for r in flatten_events(frame, FIELDS).collect()}
    assert "G" in out and "L" in out and None in out
    assert flatten_events(frame, FIELDS).where(F.col("ANONID") == "from-log").count() == 1


def test_numbers_and_text(spark):
    out = _flat(spark, [
        ("n", '{"content_duration":3104,"latitude":1.5}', None),
        ("s", '{"content_duration":"120.159","latitude":"12"}', None),
        ("f", '{"content_duration":39.741,"latitude":-3}', None),
        ("u", '{"content_duration":"São \\u00e9 ","latitude":true}', None),
    ])
    assert out["n"]["content_duration"] == "3104" and out["n"]["latitude"] == 1.5
    assert out["s"]["content_duration"] == "120.159" and out["s"]["latitude"] is None
    assert out["f"]["content_duration"] == "39.741" and out["f"]["latitude"] == -3.0
    assert out["u"]["content_duration"] == "São é " and out["u"]["latitude"] is None


def test_malformed_flags(spark):
    frame = spark.createDataFrame([
        ("ok", "{}", None), ("arr", "[1]", '{"a":1}'), ("num", "5", None), ("trunc", '{"a":', "nope"),
    ], "ANONID string, LOG string, GEO string")
    flags = {r["ANONID"]: (r["bad_log"], r["bad_geo"]) for r in malformed_payload_flags(frame).collect()}
    assert flags == {"ok": (False, False), "arr": (True, False), "num": (True, False), "trunc": (True, True)}


def test_dump_files(spark):
    dumps = spark.createDataFrame([
        ("a.json", '[{"ANONID":"x","LOG":"{}","GEO":null},{"ANONID":"y"}]'),
        ("indented.json", '[\n  {\n    "ANONID": "z",\n    "LOG": "{\\"event\\":\\"play\\"}"\n  }\n]\n'),
        ("empty.json", "[]"),
        ("lines.json", '{"ANONID":"p"}\n{"ANONID":"q"}'),
        ("truncated.json", '[{"ANONID":"r"'),
    ], "file_name string, body string")
    records, rejected = explode_dump_files(dumps)
    got = sorted((r["file_name"], r["ANONID"], r["LOG"]) for r in records.collect())
    assert got == [("a.json", "x", "{}"), ("a.json", "y", None), ("indented.json", "z", '{"event":"play"}')]
    assert sorted(r["file_name"] for r in rejected.collect()) == ["lines.json", "truncated.json"]


def test_dump_files_are_parsed_once(spark):
    """Both results read what was split before; missing bodies, repeated files and records without keys stay as they were."""
    dumps = spark.createDataFrame([
        ("none.json", None), ("blank.json", ""), ("twice.json", '[{"ANONID":"x"},{}]'), ("twice.json", '[{"ANONID":"x"},{}]'),
        ("twice.json", "{"), (None, "[1]"), ("tail.json", "[{}] {}"),
    ], "file_name string, body string")
    results = explode_dump_files(dumps)
    records, rejected = (sorted((tuple(r) for r in frame.collect()), key=str) for frame in results)
    assert records == [("twice.json", "x", None, None)] * 2 + [("twice.json", None, None, None)] * 2 + [(None, None, None, None)]
    assert rejected == [("blank.json",), ("none.json",), ("tail.json",), ("twice.json",)]
    assert all("ArrowEvalPython" not in frame._jdf.queryExecution().toString() for frame in results)

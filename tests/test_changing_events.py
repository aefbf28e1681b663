"""Events with changing keys against a plain reading of their JSON."""

from __future__ import annotations

import json

import pytest

from viewpulse.plans.jobs import discover_event_schema, ingest_changing_events
from viewpulse.sources.changing_events import column_names, long_form, merged_records, with_every_name

SCHEMA = "record_id long, app_build string, ANONID string, LOG string, GEO string"

# made-up payloads
RECORDS = [
    (1, "1.0", "a", '{"event":"play","player":{"codec":"x","opts":{"a":1}},"rating":4,"Tag":"upper"}', '{"event":null,"city":"Ö"}'),
    (2, "1.1", None, '{"rating":"4 stars","tag":"lower","tags":[],"retry":1,"retry":2,"a_b":1,"a":{"b":2}}', '{"n":1.20e1,"big":123456789012345678901}'),
    (3, "1.1", "b", '{"a":{"b":2},"a_b":true,"empty":{},"ANONID":"from log","record_id":7}', "[1]"),
    (4, None, "c", '{"event":"cut', '{"city":"x"} tail'),
    (5, "1.2", "d", None, '{"LOG":"text","":"no name","we`ird. name":" spaced ","n":3}'),
]


def expected(records) -> dict[tuple, tuple]:
    out = {}
    for record_id, build, anon, *payloads in records:
        values = {"app_build": build, "ANONID": anon}
        parsed = []
        for column, text in zip(("LOG", "GEO"), payloads):
            try:
                found = json.loads(text or "", object_pairs_hook=lambda pairs: dict(pairs))
            except ValueError:
                found = None
            values.update({} if isinstance(found, dict) else {column: text})
            parsed.append(found if isinstance(found, dict) else {})
        for found in parsed:
            for key, value in found.items():
                names = {f"{key}_{k}": v for k, v in value.items()} if isinstance(value, dict) else {key: value}
                values.update(names)
        for name, value in values.items():
            if value is not None:
                kind = ("boolean" if isinstance(value, bool) else "text" if isinstance(value, str) else "number" if isinstance(value, (int, float)) else "json")
                shown = str(value).lower() if kind == "boolean" else float(value) if kind == "number" else value
                out[record_id, name] = (kind, shown)
    return out


def found(rows) -> dict[tuple, tuple]:
    out = {}
    for r in rows:
        value = {"number": r["number_value"], "json": r["json_value"] and json.loads(r["json_value"])}.get(r["kind"], r["text_value"])
        assert sum(r[c] is not None for c in ("text_value", "number_value", "json_value")) == 1
        assert (r["record_id"], r["column_name"]) not in out
        out[r["record_id"], r["column_name"]] = (r["kind"], value)
    return out


def test_every_key_is_a_column(spark, scratch):
    table = with_every_name(spark.createDataFrame(RECORDS, SCHEMA), "record_id")
    table.write.parquet(f"{scratch}/t")
    stored = spark.read.parquet(f"{scratch}/t")
    assert found(long_form(stored, "record_id").collect()) == expected(RECORDS)
    types = dict(stored.dtypes)
    assert types["player_codec"] == "string" and types["rating"] == "variant" and types["retry"] == "bigint" and types["n"] == "double"
    assert {"Tag", "tag_", "record_id_"} <= set(types)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_given_records(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    records = [tuple(r) for r in spark.read.parquet(f"{source}/beta_events.parquet").select("record_id", "app_build", "ANONID", "LOG", "GEO").collect()]
    assert found(ingest_changing_events(spark, source).collect()) == expected(records)


def test_no_records_and_names(spark):
    assert long_form(with_every_name(spark.createDataFrame([], SCHEMA), "record_id"), "record_id").collect() == []
    assert column_names(["b", "B", "id", ""], "ID") == {"": "_", "B": "B", "b": "b_", "id": "id_"}


def test_schema_counts_a_record_once_for_each_name(spark, scratch):
    records = [("a", '{"content_id":1,"content":{"id":2}}', '{"content_id":"x"}', "f"), ("b", '{"content":{"id":null}}', None, "f")]
    (spark.createDataFrame(records, "ANONID string, LOG string, GEO string, source_file string").selectExpr("*", "timestamp'2024-01-01' received_at")
     .write.parquet(f"{scratch}/app_events.parquet"))
    rows = {r["column_name"]: (r["type"], r["present"], r["non_null"]) for r in discover_event_schema(spark, scratch).collect()}
    assert rows["content_id"] == ("string", 2, 1)


def flattenings(frame) -> int:
    """How many times the plan flattens a payload."""
    return frame._jdf.queryExecution().optimizedPlan().toString().count("flatten(")


def test_schema_flattens_each_payload_once(spark, scratch):
    records = [(None, '{"x":1,"x":2.5,"y":null}', None, "f")] * 2 + [("a", "{}", "", None), ("b", None, '{"x":"1"} tail', "f")]
    (spark.createDataFrame(records, "ANONID string, LOG string, GEO string, source_file string").selectExpr("*", "timestamp'2024-01-01' received_at")
     .write.parquet(f"{scratch}/app_events.parquet"))
    schema = discover_event_schema(spark, scratch)
    assert {r["column_name"]: tuple(r)[1:] for r in schema.collect()} == {
        "x": ("double", 2, 2), "y": ("string", 2, 0), "ANONID": ("string", 4, 2), "source_file": ("string", 4, 3),
        "received_at": ("timestamp", 4, 4), "LOG": ("string", 1, 0), "GEO": ("string", 4, 2)}
    assert flattenings(schema) == 2


def test_records_are_merged_with_each_payload_flattened_once(spark):
    twice = [(1, None, None, '{"x":1,"x":2}', ""), (1, None, None, '{"x":1,"x":2}', ""), (None, None, None, None, "{}")]
    merged = merged_records(spark.createDataFrame(twice, SCHEMA), "record_id")
    assert sorted((r[0] or 0, r[1]) for r in merged.selectExpr("record_id", "to_json(record)").collect()) == [(0, "{}"), (1, '{"GEO":"","x":2}'), (1, '{"GEO":"","x":2}')]
    assert flattenings(merged) == 2

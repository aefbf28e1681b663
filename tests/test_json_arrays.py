"""Cutting JSON arrays into records, in one piece and over many splits; the files are made up for the tests."""

from __future__ import annotations

import json
import os
import tracemalloc
from contextlib import contextmanager

import pyarrow as pa
import pytest

from viewpulse.plans.jobs import load_array_files

TRICKY = ['}', '{', '"', '\\', '\\"', '],[', '},{"ANONID":"no record"}', "line\nbreak", "é 😀", '{"a":"\\\\"}', "", "[[[", "x" * 9000, "\\" * 7, ","]
RECORDS = [{"ANONID": f"{i}", "LOG": TRICKY[i % len(TRICKY)], "GEO": None, "more": [i, {"deep": [{}]}]} for i in range(400)] + [{"LOG": "no id"}, {}]
BAD = {
    "lines": "\n".join(json.dumps(r) for r in RECORDS[:50]), "cut": json.dumps(RECORDS)[:-200], "late": json.dumps(RECORDS)[:-1] + ",]",
    "twice": json.dumps(RECORDS[:20]) * 2, "tail": json.dumps(RECORDS[:20]) + " x", "object": '{"a":[1,2]}', "gap": "[{} {}]", "blank": " \n",
    "bracket": '[{"a":1}}', "word": "[{},tru]", "early": "x[{}]", "close": "][{}]", "string": '[{"a":"b}]',
}
GOOD = {"compact": json.dumps(RECORDS, separators=(",", ":"), ensure_ascii=False), "indented": "\n " + json.dumps(RECORDS, indent=3) + "\n\n", "none": "[ \n]", "one": '[{"ANONID":"1"}]'}


@contextmanager
def small_splits(spark, size: int):
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(k) for k in keys]
    for key in keys:
        spark.conf.set(key, str(size))
    try:
        yield
    finally:
        for key, value in zip(keys, before):
            spark.conf.set(key, value)


def test_load_appends_good_files_and_lists_bad_ones(spark, scratch):
    os.makedirs(f"{scratch}/in")
    for name, text in (("good", '[{"ANONID":"a","LOG":"{\\"event\\":\\"play\\"}"}]'), ("bad", '[{"ANONID":"b"},')):
        with open(f"{scratch}/in/{name}.json", "w", encoding="utf-8") as file:
            file.write(text)
    for times in (1, 2):
        loaded = load_array_files(spark, f"{scratch}/in", f"{scratch}/events", f"{scratch}/bad")
        assert [(r["ANONID"], r["event"]) for r in loaded.collect()] == [("a", "play")] * times
    assert all(r["file"].endswith("bad.json") for r in spark.read.parquet(f"{scratch}/bad").collect())

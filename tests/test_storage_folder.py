"""Loading a folder of delivered files into named tables; the files are made up for the tests."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest

from viewpulse.plans.load import TableNames, load_storage_folder

ROSTER = "<table><tr><th>_ID</th></tr><tr><td>007</td><td>Ann</td><td>A</td><td>talent</td></tr></table>"


def _write(folder: str, files: dict[str, str]) -> None:
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
            file.write(text)


def _event(content: str, seconds: str) -> dict:
    return {"ANONID": "a", "LOG": json.dumps({"event": "play", "content": {"id": content, "talent_id": "007", "duration": seconds}})}


def test_files_become_tables_and_a_failed_load_changes_none(spark, scratch):
    names = TableNames(*(f"{t}_{os.path.basename(scratch).replace('-', '_')}" for t in ("events", "content", "talent", "mart", "rejected")))
    rows = lambda name: Counter(map(tuple, spark.table(name).collect()))
    tables = (names.events, names.content, names.talent, names.mart, names.rejected)
    _write(scratch, {"in/2024/a.json": json.dumps([_event("u1", "10"), _event("u1", "20"), _event("other", "5")]), "in/b.json": '{"ANONID":"x"}', "in/c.json": "",
                     "in/catalogue.csv": 'SHARE_URL,TITLE,TYPE,TAGS,TALENT,FRANCHISE,PUBLISHED_AT\nu1,"One, ""1""",,,,,\n', "in/rosters/r.html": ROSTER, "in/readme.txt": "no data"})
    mart = {r["content_id"]: r for r in load_storage_folder(spark, f"{scratch}/in", names).collect()}
    assert (mart["u1"]["TITLE"], mart["u1"]["content_type_csv"], mart["u1"]["views"], mart["u1"]["avg_duration_seconds"]) == ('One, "1"', "", 2, 15.0)
    assert mart["other"]["TITLE"] is None and mart["other"]["talent_name"] == "Ann"
    assert {os.path.basename(r[0]) for r in spark.table(names.rejected).collect()} == {"b.json", "c.json"}
    before = {name: rows(name) for name in tables}
    load_storage_folder(spark, f"{scratch}/in", names)
    assert {name: rows(name) for name in tables} == before
    _write(scratch, {"in/d.json": json.dumps([_event("u1", "not a number")])})
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        load_storage_folder(spark, f"{scratch}/in", names)
    assert {name: rows(name) for name in tables} == before

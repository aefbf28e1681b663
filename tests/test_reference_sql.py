"""Every job that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timezone

import duckdb
import pytest

from viewpulse.plans import jobs, reference_sql

LIBRARY_QUERIES = sorted(name for name in reference_sql.queries() if hasattr(jobs, name))


def _norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.8g}")
    if isinstance(value, datetime):
        value = value if value.tzinfo else value.replace(tzinfo=timezone.utc)
        return value.astimezone(timezone.utc).isoformat()
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("app_events", "content_catalog", "talent_pages", "event_dumps"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


@pytest.mark.parametrize("name", LIBRARY_QUERIES)
def test_matches_reference_sql(spark, data_root, name):
    folder = f"{data_root}/sf0.01"
    frame = getattr(jobs, name)(spark, folder)
    got = Counter(tuple(_norm(v) for v in r) for r in frame.collect())
    columns, rows = _duck(folder, reference_sql.queries()[name])
    expected = Counter(tuple(_norm(v) for v in r) for r in rows)
    assert [c.lower() for c in frame.columns] == [c.lower() for c in columns]
    assert got == expected

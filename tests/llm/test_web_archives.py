"""Round trips through web archives, and records that other tools could have written."""

from __future__ import annotations

import gzip
import os
from hashlib import sha256

from viewpulse.llm.jobs import archived_pages
from viewpulse.llm.web_archives import http_payload, in_chunks, out_of_chunks, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, record_id string"

LONG = "<p>Ünïcode and a record mark WARC/1.1\r\nWARC-Type: response\r\n\r\n inside</p>\r\n" * 2000
PAGES = [(7, "http://a/1", LONG, "x"), (3, "http://a/2 with space\r\nX: y", LONG, "x"), (9, None, LONG, "x"), (1, "http://a", None, "x"),
         (2, "http://a", "", "x"), (4, "http://a", "short", "x"), (5, "http://a", "short", "x"), (6, "u", "WARC/1.", "x"), (8, "u", "é" * 50, "x"),
         (10, "u", "é" * 50, "x"), (11, "u", "b" * 99, "x"), (12, "u", "b" * 99, "x"), (13, "u", "WARC/1." * 30_000, "x"), (14, "u", "c" * 200_000, "x")]


def expected(pages) -> list[tuple]:
    out = []
    for page_id, _, html, *_ in pages:
        payload = (html or "").encode()
        first = min((p[0] for p in pages if (p[2] or "").encode() == payload and p[0] is not None), default=None)
        revisit = len(payload) >= 100 and page_id != first
        out.append((page_id, len(payload), sha256(payload).hexdigest(), "revisit" if revisit else "response", first if revisit else None))
    return out


def test_pages_come_back_whole(spark, scratch):
    spark.createDataFrame(PAGES, SCHEMA).repartition(3).write.parquet(f"{scratch}/pages.parquet")
    found = [tuple(r) for r in archived_pages(spark, scratch).collect()]
    assert sorted(found) == sorted(expected(PAGES))


def test_repeated_pages_null_ids_and_no_pages(spark, scratch):
    pages = [(1, "u", LONG, "x")] * 3 + [(None, "u", LONG, "x"), (None, "u", "z" * 90_000, "x")]
    spark.createDataFrame(pages, SCHEMA).repartition(2).write.parquet(f"{scratch}/pages.parquet")
    assert sorted(map(str, map(tuple, archived_pages(spark, scratch).collect()))) == sorted(map(str, expected(pages)))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/none/pages.parquet")
    assert archived_pages(spark, f"{scratch}/none").collect() == []


def test_payloads_equal_what_was_written(spark, scratch):
    write_archives(spark.createDataFrame(PAGES, SCHEMA).repartition(2), f"{scratch}/archives", segment_bytes=1000)
    records = read_archives(spark, f"{scratch}/archives").collect()
    assert all(r["intact"] for r in records)
    held = {r["record_id"].split(":")[2]: bytes(r["payload"]) for r in records if r["record_type"] == "response"}
    assert held["3"] == LONG.encode() and held["13"] == b"WARC/1." * 30_000 and held["1"] == b""


def _archive(folder: str, *records: tuple[str, bytes]) -> None:
    """An archive with made-up records, as another tool could write it."""
    os.makedirs(folder)
    with gzip.open(f"{folder}/made-up.warc.gz", "wb") as file:
        for fields, block in records:
            file.write(b"WARC/1.0\r\n" + fields.replace("\n", "\r\n").encode() + f"\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n")


def test_segments_in_any_order_and_damaged_records(spark, scratch):
    block = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n" + in_chunks(b"0123456789" * 10, 7)
    part = lambda origin, number, data, total="": (
        f"WARC-Type: continuation\nWARC-Record-ID: <{origin}-{number}>\nWARC-Segment-Origin-ID: <{origin}>\nWARC-Segment-Number: {number}{total}", data)
    first = lambda origin: (f"WARC-Type: response\nWARC-Record-ID: <{origin}>\nWARC-Segment-Number: 1", block[:50])
    total = f"\nWARC-Segment-Total-Length: {len(block)}"
    _archive(f"{scratch}/a", part("urn:a", 3, block[90:], total), part("urn:a", 2, block[50:90]), first("urn:a"),
             first("urn:gap"), part("urn:gap", 3, block[90:], total),
             first("urn:short"), part("urn:short", 2, block[50:90], total),
             ("WARC-Type: response\nWARC-Record-ID: <urn:plain>", b"HTTP/1.1 200 OK\r\n\r\nas it is"),
             ("WARC-Type: response\nWARC-Record-ID: <urn:broken>", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\nzz\r\nabc"))
    found = {r["record_id"]: (r["intact"], r["payload"] and bytes(r["payload"])) for r in read_archives(spark, f"{scratch}/a").collect()}
    assert found["urn:a"] == (True, b"0123456789" * 10) and found["urn:plain"] == (True, b"as it is")
    assert not any(found[name][0] for name in ("urn:gap", "urn:short", "urn:broken"))


def test_chunked_framing():
    assert out_of_chunks(in_chunks(b"abc" * 5000, 4096)) == b"abc" * 5000 and out_of_chunks(in_chunks(b"")) == b""
    assert out_of_chunks(b"3;name=value\r\nabc\r\n0\r\n\r\n") == b"abc"
    assert out_of_chunks(b"5\r\nabc\r\n0\r\n\r\n") is None and out_of_chunks(b"") is None and http_payload(None) is None

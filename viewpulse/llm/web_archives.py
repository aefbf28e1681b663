"""Web archives (WARC): pages written as records, and records read back whole.

A page is stored as the HTTP response that delivered it, in chunked transfer framing.  Long responses are
cut into segments, a first record and its continuations.  Reading puts them together again: continuation records are
grouped by the identifier of the record that they continue and ordered by segment number, their total length
is verified, and the chunked framing is taken off.  Pages whose payload is already in the archive are
stored as revisits, which only name the record that has it.

Archives are written and read by Spark's text source with the record mark as its line separator, so a
task holds a batch of records, never a file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.tables import stored

SEGMENT_BYTES = 1 << 15
CHUNK_BYTES = 1 << 13
SHARED_FROM = 100  # bytes of the smallest payload that is stored once only
MARK = b"WARC/1."
LINE = b"\r\n"
END = LINE + LINE
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_FOUND = [("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
          ("recorded_digest", pa.string()), ("origin_id", pa.string()), ("segment", pa.int64()), ("total_length", pa.int64()),
          ("whole", pa.bool_()), ("content", pa.binary())]
_FOUND_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, recorded_digest string, "
                 "origin_id string, segment long, total_length long, whole boolean, content binary")


def in_chunks(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = [payload[at:at + size] for at in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def out_of_chunks(framed: bytes) -> bytes | None:
    """The payload within chunked transfer framing, or None where the framing is broken."""
    parts, at = [], 0
    while True:
        end = framed.find(LINE, at)
        size = re.fullmatch(rb"\s*([0-9A-Fa-f]+)\s*(;.*)?", framed[at:end] if end >= 0 else b"", re.S)
        if not size:
            return None
        length, at = int(size[1], 16), end + 2
        if not length:
            return b"".join(parts)
        if framed[at + length:at + length + 2] != LINE:
            return None
        parts.append(framed[at:at + length])
        at += length + 2


def http_payload(block: bytes | None) -> bytes | None:
    """The payload of a stored HTTP response; None where the response is damaged."""
    head, mark, body = (block or b"").partition(END)
    if not mark:
        return None
    return out_of_chunks(body) if re.search(rb"(?im)^transfer-encoding:[^\r\n]*\bchunked\b", head) else body


def _record(fields: list[tuple[str, object]], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in [*fields, ("Content-Length", len(block))] if value is not None]
    return MARK + b"1" + LINE + LINE.join(line.encode() for line in lines) + END + block


def _records_of(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The archive records of one page."""
    uri = None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    about = [("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date), ("WARC-Target-URI", uri), ("WARC-Payload-Digest", f"sha256:{digest}"),
             ("Content-Type", "application/http;msgtype=response")]
    if refers_to is not None:
        yield _record([("WARC-Type", "revisit"), *about, ("WARC-Profile", _SAME_PAYLOAD), ("WARC-Refers-To", f"<{refers_to}>")], _HTTP + LINE)
        return
    block = _HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + in_chunks(payload)
    parts = [block[at:at + segment_bytes] for at in range(0, len(block), segment_bytes)]
    yield _record([("WARC-Type", "response"), *about, ("WARC-Segment-Number", 1 if len(parts) > 1 else None)], parts[0])
    for number, part in enumerate(parts[1:], 2):
        total = len(block) if number == len(parts) else None
        yield _record([("WARC-Type", "continuation"), ("WARC-Record-ID", f"<{record_id}:{number}>"), ("WARC-Date", date),
                       ("WARC-Segment-Origin-ID", f"<{record_id}>"), ("WARC-Segment-Number", number), ("WARC-Segment-Total-Length", total)], part)


def _written(batches: Iterator[pa.RecordBatch], date: str, segment_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            yield pa.RecordBatch.from_arrays([pa.array(_records_of(*row, date, segment_bytes), pa.binary())], names=["record"])


def record_name(page_id: Column, digest: Column) -> Column:
    """Identifier of a page's record; it differs where a repeated page id has another payload."""
    return F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(":"), F.substring(digest, 1, 16))


def page_of(record_id: Column) -> Column:
    """The page id within a record's identifier."""
    return F.nullif(F.split(record_id, ":")[2], F.lit("")).cast("long")


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``pages`` (``page_id, url, html``) as compressed archives into the new ``folder``.

    Of pages with equal payloads of ``SHARED_FROM`` bytes or more, those with the smallest id are responses and
    the others revisits.  A null html is an empty payload; a null url is left out; other columns are ignored.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    chosen = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    first = (chosen.where(F.octet_length("payload") >= SHARED_FROM).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages")).where("pages > 1").select("digest", "first_id"))
    again = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("page_id"))
    named = (chosen.join(stored(first, "archive-originals"), "digest", "left")
             .select(record_name(F.col("page_id"), F.col("digest")), "url", F.when(~again, F.col("payload")), "digest",
                     F.when(again, record_name(F.col("first_id"), F.col("digest")))))
    (named.mapInArrow(partial(_written, date=date, segment_bytes=segment_bytes), "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", END.decode()).option("compression", "gzip").text(folder))


def _fields(head: bytes) -> dict[str, str]:
    lines = re.sub(rb"\r\n[ \t]+", b" ", head).split(LINE)[1:]
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


class _Piece:
    """A record under way: text up to the next record mark, which may lie within the record's own block."""

    def __init__(self, data: bytes) -> None:
        self.data, self.fields, self.start, self.end = bytearray(data), None, 0, 0

    def whole(self) -> bool:
        if self.fields is None and (at := self.data.find(END)) >= 0:
            self.fields, self.start = _fields(bytes(self.data[:at])), at + 4
            length = self.fields.get("content-length", "")
            self.end = self.start + (int(length) if length.isdecimal() else 0)
        return self.fields is not None and len(self.data) >= self.end

    def row(self) -> tuple:
        fields = self.fields or {}
        name = lambda key: fields[key].strip("<>") if key in fields else None
        number = lambda key: int(fields[key]) if fields.get(key, "").isdecimal() else None
        return (name("warc-record-id"), fields.get("warc-type"), name("warc-target-uri"), name("warc-refers-to"),
                fields.get("warc-payload-digest", "").removeprefix("sha256:") or None, name("warc-segment-origin-id"),
                number("warc-segment-number"), number("warc-segment-total-length"), self.whole(), bytes(self.data[self.start:self.end]))


def _found(batches: Iterator[pa.RecordBatch], segmented: bool) -> Iterator[pa.RecordBatch]:
    """The records in text between record marks; of whole responses the payload, of segments the bytes as they are."""
    def given(rows: list[tuple]) -> pa.RecordBatch:
        chosen = [r if segmented else (*r[:-1], http_payload(r[-1])) for r in rows if (r[6] is not None) == segmented]
        columns = zip(*chosen) if chosen else [()] * len(_FOUND)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, _FOUND)], names=[n for n, _ in _FOUND])

    piece, source = None, None
    for batch in batches:
        rows = []
        for data, file in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if piece and file == source:
                piece.data += MARK + data
            elif piece:  # the file before this one ends within a record
                rows.append(piece.row())
                piece = None
            if not piece and data:
                piece, source = _Piece(data), file
            if piece and piece.whole():
                rows.append(piece.row())
                piece = None
        yield given(rows)
    if piece:
        yield given([piece.row()])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all compressed archives in ``folder``, segmented ones put together.

    Gives ``record_id, record_type, target_uri, refers_to, recorded_digest, payload, intact``.  ``payload`` is what the server sent,
    without HTTP headers and transfer framing.  A record that is cut off, misses a segment, differs from its
    total length or has broken framing is not ``intact``.  A segmented record that was archived more than once comes as often.
    """
    pieces = (spark.read.option("lineSep", MARK.decode()).text(folder)
              .select(F.col("value").cast("binary"), F.xxhash64("_metadata.file_path").alias("file")))
    about = ["record_id", "record_type", "target_uri", "refers_to", "recorded_digest"]
    read = pieces.mapInArrow(partial(_found, segmented=False), _FOUND_SCHEMA)
    read = read.select(*about, F.col("content").alias("payload"), (F.col("whole") & F.col("content").isNotNull()).alias("intact"))

    parts = pieces.mapInArrow(partial(_found, segmented=True), _FOUND_SCHEMA)
    once = (parts.groupBy(F.coalesce("origin_id", "record_id").alias("origin"), "segment")
            .agg(F.max(F.struct("whole", "content", "total_length", *about)).alias("part"), F.count("*").alias("copies")))
    joined = (once.groupBy("origin").agg(F.array_sort(F.collect_list(F.struct("segment", "part", "copies"))).alias("parts"))
              .withColumn("block", F.array_join(F.transform("parts", lambda p: p["part"]["content"].cast("string")), "").cast("binary"))
              .withColumn("last", F.element_at("parts", -1)))
    complete = (F.col("parts")[0]["segment"] == 1) & (F.col("last.segment") == F.size("parts"))
    verified = complete & F.coalesce(F.col("last.part.total_length") == F.octet_length("block"), F.lit(False))
    payload = F.arrow_udf(lambda blocks: pa.array((http_payload(b) for b in blocks.to_pylist()), pa.binary()), "binary")
    whole = (joined.select(F.explode(F.array_repeat(F.col("parts")[0], F.col("parts")[0]["copies"].cast("int"))).alias("first"), "block", verified.alias("verified"))
             .select(*[F.col(f"first.part.{c}") for c in about], payload("block").alias("payload"), "verified"))
    return read.unionByName(whole.select(*about, "payload", (F.col("verified") & F.col("payload").isNotNull()).alias("intact")))


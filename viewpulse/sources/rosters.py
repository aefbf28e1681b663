"""Roster rows from HTML pages.

Row rules: every ``tr`` with a ``table`` ancestor is considered, except the
first ``tr`` child of its parent element (``table``, ``thead`` or
``tbody``), so a header row, and the first body row after a ``thead``, are
skipped.  A row's values are the text nodes that are direct children of its
``td`` cells, in document order, entities decoded and nothing trimmed: text
inside nested elements (``b``, ``a``) does not count, ``br`` splits a cell
into two values, an empty cell gives none.  Script text and comments are not
markup.  Rows with exactly four values become ``_ID, NAME, SHORT_NAME, TYPE``.

Parsing is per page, inside Arrow batches on the executors; pages are
independent, so the work spreads over as many tasks as the page table has
partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.columns import TALENT_COLUMNS

# Elements that never have content.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Start tags that implicitly close open elements (tag -> closable tags).
_CLOSED_BY = {
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "thead": {"tr", "td", "th", "thead", "tbody", "tfoot"},
    "tbody": {"tr", "td", "th", "thead", "tbody", "tfoot"},
    "tfoot": {"tr", "td", "th", "thead", "tbody", "tfoot"},
}
# Elements an implicit close must not cross.
_SCOPE = {"table"}


class _Node:
    __slots__ = ("tag", "tr_children", "texts", "pending")

    def __init__(self, tag: str) -> None:
        self.tag = tag
        self.tr_children = 0
        self.texts: list[str] = []
        self.pending: list[str] = []


class _RosterParser(HTMLParser):
    """Collects the value lists of every considered table row of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[_Node] = []
        self.rows: list[list[str]] = []
        self.tables = 0
        self._row_stack: list[tuple[_Node, list[str] | None]] = []

    # text handling -------------------------------------------------------
    def _flush_text(self) -> None:
        if not self.stack:
            return
        node = self.stack[-1]
        if node.pending:
            text = "".join(node.pending)
            node.pending = []
            if node.tag == "td" and text:
                node.texts.append(text)

    def handle_data(self, data: str) -> None:
        if self.stack:
            self.stack[-1].pending.append(data)

    def handle_comment(self, data: str) -> None:
        self._flush_text()

    # element handling ----------------------------------------------------
    def _in_table(self) -> bool:
        return any(n.tag == "table" for n in self.stack)

    def _close_top(self) -> None:
        self._flush_text()
        node = self.stack.pop()
        if node.tag == "tr" and self._row_stack and self._row_stack[-1][0] is node:
            _, values = self._row_stack.pop()
            if values is not None:
                self.rows.append(values)
        elif node.tag == "td" and self._row_stack and self._row_stack[-1][1] is not None:
            row_node, values = self._row_stack[-1]
            if self.stack and self.stack[-1] is row_node:
                values.extend(node.texts)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self._flush_text()
        closable = _CLOSED_BY.get(tag)
        if closable:
            depth = len(self.stack) - 1
            while depth >= 0 and self.stack[depth].tag not in _SCOPE:
                if self.stack[depth].tag in closable:
                    while len(self.stack) > depth:
                        self._close_top()
                    break
                depth -= 1
        if tag in _VOID:
            return
        self.tables += tag == "table"
        parent = self.stack[-1] if self.stack else None
        node = _Node(tag)
        if tag == "tr":
            in_table = self._in_table()
            first = parent is not None and parent.tr_children == 0
            if parent is not None:
                parent.tr_children += 1
            self._row_stack.append((node, [] if in_table and not first else None))
        self.stack.append(node)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and self.stack and self.stack[-1].tag == tag:
            self._close_top()

    def handle_endtag(self, tag: str) -> None:
        self._flush_text()
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth].tag == tag:
                while len(self.stack) > depth:
                    self._close_top()
                return
            if tag in ("td", "th", "tr") and self.stack[depth].tag in _SCOPE:
                return

    def finish(self) -> list[list[str]]:
        self.close()
        while self.stack:
            self._close_top()
        return self.rows


def table_rows(html: str | None) -> list[list[str]]:
    """Value lists of the considered table rows of one HTML page, in order."""
    if not html:
        return []
    parser = _RosterParser()
    parser.feed(html)
    return parser.finish()


def page_coverage(pages: DataFrame, width: int = len(TALENT_COLUMNS)) -> DataFrame:
    """Per page, to spot changes of layout: ``page_id, file_name, tables_found, rows_considered, rows_kept, rows_rejected``.

    Kept are rows with ``width`` values, as :func:`roster_rows` keeps them.
    """
    def counted(html: pa.Array) -> pa.Array:
        found = []
        for text in html.to_pylist():
            parser = _RosterParser()
            parser.feed(text or "")
            kept = sum(len(values) == width for values in parser.finish())
            found.append({"tables_found": parser.tables, "rows_considered": len(parser.rows), "rows_kept": kept, "rows_rejected": len(parser.rows) - kept})
        return pa.array(found, pa.struct([(n, pa.int64()) for n in ("tables_found", "rows_considered", "rows_kept", "rows_rejected")]))

    counts = F.arrow_udf(counted, "tables_found long, rows_considered long, rows_kept long, rows_rejected long")
    return pages.select("page_id", "file_name", counts("html").alias("found")).select("page_id", "file_name", "found.*")


_ROW_SCHEMA = "page_id BIGINT, row_number INT, cells ARRAY<STRING>, n_values INT"


def _rows_of_batches(batches: Iterator[pa.RecordBatch], id_col: str, html_col: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(id_col).to_pylist()
        pages = batch.column(html_col).to_pylist()
        out_ids: list[int] = []
        out_pos: list[int] = []
        out_cells: list[list[str]] = []
        for page_id, html in zip(ids, pages):
            for pos, values in enumerate(table_rows(html)):
                out_ids.append(page_id)
                out_pos.append(pos)
                out_cells.append(values)
        yield pa.RecordBatch.from_arrays(
            [pa.array(out_ids, pa.int64()), pa.array(out_pos, pa.int32()),
             pa.array(out_cells, pa.list_(pa.string())),
             pa.array([len(c) for c in out_cells], pa.int32())],
            names=["page_id", "row_number", "cells", "n_values"])


def extract_table_rows(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Every considered table row of every page: ``page_id, row_number, cells, n_values``."""
    narrow = pages.select(F.col(id_col).cast("bigint").alias(id_col), F.col(html_col))
    return narrow.mapInArrow(lambda it: _rows_of_batches(it, id_col, html_col), _ROW_SCHEMA)


def roster_rows(table_rows_df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with exactly as many values as ``columns``, named by position."""
    columns = columns or TALENT_COLUMNS
    kept = table_rows_df.where(F.col("n_values") == len(columns))
    return kept.select("page_id", *[F.col("cells")[i].alias(c) for i, c in enumerate(columns)])


def rejected_rows(table_rows_df: DataFrame, width: int = len(TALENT_COLUMNS)) -> DataFrame:
    """Considered rows whose value count is not ``width``."""
    return (table_rows_df.where(F.col("n_values") != width)
            .select("page_id", "cells", "n_values"))

"""Roster row extraction from HTML; the pages are made up for the tests."""

from __future__ import annotations

from viewpulse.sources.rosters import extract_table_rows, page_coverage, rejected_rows, roster_rows, table_rows

PAGE = """<html><head><script>var t = "<table><tr><td>1</td><td>x</td><td>y</td><td>z</td></tr></table>";</script></head>
<body><p>intro<p>more
<table>
<thead><tr><td>ID</td><td>Name</td><td>Short</td><td>Type</td></tr></thead>
<tbody>
<tr><td>001</td><td>first body row</td><td>F</td><td>talent</td></tr>
<tr><td>007</td><td>  A &amp; B </td><td>AB</td><td>brand</td></tr>
<tr><td>008</td><td></td><td>E</td><td>talent</td></tr>
<tr><td>009</td><td><b>Bold</b></td><td>B</td><td>talent</td></tr>
<tr><td>010</td><td>a<br>b</td><td>talent</td></tr>
<tr><td>011</td><td>a<br>b</td><td>S</td><td>talent</td></tr>
<tr><td>012</td><td>three</td><td>talent</td></tr>
</tbody></table>
<!-- <tr><td>9</td><td>c</td><td>c</td><td>c</td></tr> -->
<table><tr><th>ID</th></tr><tr><td>020</td><td>Two</td><td>T</td><td>franchise</td></tr></table>
</body></html>"""


def test_row_rules():
    rows = table_rows(PAGE)
    assert ["007", "  A & B ", "AB", "brand"] in rows
    assert ["010", "a", "b", "talent"] in rows
    assert ["020", "Two", "T", "franchise"] in rows
    assert ["008", "E", "talent"] in rows and ["009", "B", "talent"] in rows
    assert ["011", "a", "b", "S", "talent"] in rows and ["012", "three", "talent"] in rows
    assert not any(r and r[0] in ("ID", "001", "1", "9") for r in rows)


def test_page_without_table_and_empty():
    assert table_rows("<html><body><p>nothing</p></body></html>") == []
    assert table_rows(None) == [] and table_rows("") == []


def test_spark_extraction(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, "<p>no table</p>"), (3, None)], "page_id long, html string")
    rows = extract_table_rows(pages)
    kept = {(r["page_id"], r["_ID"]) for r in roster_rows(rows).collect()}
    assert kept == {(1, "007"), (1, "010"), (1, "020")}
    rejected = sorted(r["n_values"] for r in rejected_rows(rows).collect())
    assert rejected == [3, 3, 3, 5]


def test_blank_text_is_a_value():
    row = lambda cells: table_rows(f"<table><tr><th>h</th></tr><tr>{cells}</tr></table>")[0]
    assert row("<td>a<br> </td><td> </td><td></td>") == ["a", " ", " "]
    assert row("<td> <b>x</b>\n</td>") == [" ", "\n"]


def test_coverage_of_pages(spark):
    nested = "<table><tr><td>h</td></tr><tr><td><table><tr><td>h</td></tr><tr><td>1</td><td>2</td><td>3</td><td>4</td></tr></table></td></tr></table>"
    pages = spark.createDataFrame([(1, "a", PAGE), (2, "b", "<p>no table</p>"), (3, "c", None), (4, "d", nested)], "page_id long, file_name string, html string")
    found = {r["page_id"]: tuple(r)[1:] for r in page_coverage(pages).collect()}
    assert found == {1: ("a", 2, 7, 3, 4), 2: ("b", 0, 0, 0, 0), 3: ("c", 0, 0, 0, 0), 4: ("d", 2, 2, 1, 1)}

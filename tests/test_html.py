"""The Python side of the page pipeline: charset decoding and table tokenizing."""

import time
import tracemalloc

import pyarrow as pa
import pytest
from flowlake.functions.html import HTML_TABLES_ARROW, decode_bytes, page_values, table_rows


def test_big5_decodes_exactly():
    text = "買超 差額 資料日期：20260102"
    assert decode_bytes(text.encode("big5"), "big5") == text


def test_invalid_bytes_become_replacement_characters():
    out = decode_bytes(b"ok\xff\xfe", "utf-8")
    assert out.startswith("ok") and "�" in out


def test_unknown_charset_gives_none():
    assert decode_bytes(b"abc", "no-such-charset") is None


def test_empty_content_is_empty_text():
    assert decode_bytes(b"", "big5") == ""


def test_nested_tables_in_document_order():
    html = (
        "<table><tr><td>a</td><td><table><tr><td>x</td></tr></table>lost</td><td>lost too</td></tr>"
        "<tr><td>b</td></tr></table>"
    )
    tables = table_rows(html)
    # Outer table first (start-tag order), then the inner one.
    assert tables[1]["rows"] == [["x"]]
    # After the inner table closes, the rest of the outer row is not collected.
    assert tables[0]["rows"] == [["a", ""], ["b"]]


def test_cells_keep_script_text_and_collapse_white_space():
    html = "<table><tr><th> A　  B </th><td><script>GenLink2stk('AS2330','台積電');</script></td></tr></table>"
    rows = table_rows(html)[0]["rows"]
    assert rows == [["A B", "GenLink2stk('AS2330','台積電');"]]


def test_entities_are_decoded_and_colspan_ignored():
    rows = table_rows('<table><tr><td colspan="4">&nbsp;買超&nbsp;</td></tr></table>')[0]["rows"]
    assert rows == [["買超"]]


def test_text_without_tables():
    assert table_rows("no markup") == []
    assert table_rows(None) is None


@pytest.mark.parametrize(("markup", "cells"), [
    ("<td title=it's>1</td><td>2</td>", ["1", "2"]),
    ("<td a\"b>1</td><td>2</td>", ["1", "2"]),
    ("<td>a<b>b</b>&amp;c<!-- <td>x --></td><TD class='x>y'>z</TD>", ["ab&c", "z"]),
    ("<td><script>if(a<b){'</td>'}</script>t</td>", ["if(a<b){'</td>'}t"]),
    ("<td>a < b</td><td>y", ["a < b", "y"]),
    ("<td>1<br/>2</td><td>&nbsp;q&lt;</td>", ["12", "q<"]),
])
def test_odd_markup_keeps_every_cell(markup, cells):
    assert table_rows(f"<!DOCTYPE html><table><tr>{markup}</tr></table>") == [{"rows": [cells]}]


def test_a_codec_that_is_no_charset_gives_none():
    assert decode_bytes(b"6162", "hex") is None


def test_open_tags_take_time_in_proportion():
    start = time.perf_counter()
    # Made up for the test: a page of a megabyte in which no tag ends.
    assert table_rows("<table><tr><td>" + "<a " * 350_000) == [{"rows": [["<a " * 349_999 + "<a"]]}]
    assert len(table_rows("<table><tr>" + "<td x='" * 150_000)) == 1
    assert time.perf_counter() - start < 3


def test_half_a_surrogate_pair_becomes_a_replacement_character():
    assert decode_bytes(b"a+2AA-b", "utf-7") == "a�b"


def test_memory_does_not_grow_with_the_pages_of_a_batch():
    page = ("<table>" + "<tr><td>a</td><td>b</td></tr>" * 50 + "</table>").encode()

    def peak(count: int) -> int:
        batch = pa.array([page] * count), pa.array(["utf-8"] * count)
        tracemalloc.start()
        try:
            tables = page_values(table_rows, HTML_TABLES_ARROW, iter([batch]))
            assert sum(len(part) for part in tables) == count
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert peak(3_000) < 1.5 * peak(300)


def test_only_text_in_cells_is_decoded(monkeypatch):
    decoded = []
    monkeypatch.setattr("html.unescape", lambda text: decoded.append(text) or text)
    page = "<p>before</p>" * 20 + "<table><tr><td>1</td> between <td><b>2</b></td></tr></table>" + "<p>behind</p>" * 20
    assert table_rows(page) == [{"rows": [["1", "2"]]}]
    assert decoded == ["1", "2"]

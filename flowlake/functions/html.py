"""The two Arrow UDFs of the page pipeline: charset decoding and HTML table
tokenizing.

Spark's built-in ``decode`` knows no Big5 and throws on malformed bytes, and no
built-in expression can walk nested HTML tables, so these two steps run as
UDFs over Arrow batches. They only turn bytes into text and
text into rows of cell strings; every rule about what the cells mean is a
column expression in ``flowlake.operators.pages``.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType, StructField, StructType

from flowlake.schemas import HTML_TABLES

# A tag's body: a value after '=' may be quoted and then hold '>'; a quote elsewhere is an ordinary character.
_BODY = r"""(?:[^>=]|=\s*+(?>"[^"]*"|'[^']*'|[^\s>]*))*+"""
# Comments, declarations, elements whose content is no markup, and tags; all else is text.
# Whatever stays open runs to the end of the page, so no part of a page is read again and again.
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    rf"|<(?P<raw>script|style)(?=[\s/>]){_BODY}>(?P<code>.*?)(?:</(?P=raw)(?=[\s/>])[^>]*>|\Z)"
    rf"|(?P<mark><(?P<tag>/?[a-z][^\s/>]*){_BODY}(?:>|(?P<open>\Z)))",
    re.S | re.I,
)
_TABLE_TAGS = {end + tag: end + kind for end in ("", "/")
               for tag, kind in {"table": "table", "tr": "row", "td": "cell", "th": "cell"}.items()}


def table_rows(text: str | None) -> list[dict] | None:
    """Tables of one HTML text as ``[{"rows": [[cell, ...], ...]}, ...]``, in the order of their start tags.

    A cell's text runs to the next tag of a cell, so text behind an inner table is
    lost. White space in it, no-break and ideographic spaces included, counts as one space.
    The markup is read once, and only text inside cells is looked at.
    """
    if text is None:
        return None
    tables: list[dict] = []
    around: list[dict] = []  # the tables that are open, the innermost last
    row: list[str] | None = None  # the row that started last, unless it has ended
    cell: list[str] | None = None  # the open cell's pieces of text
    home: list[str] = []  # the open cell's row
    # The text before each piece of markup, its five groups, and so on; at last the text behind all markup.
    *pieces, rest = _MARKUP.split(text)
    for before, _, code, mark, name, unfinished in zip(*[iter(pieces)] * 6):
        if cell is not None:
            if before:
                cell.append(html.unescape(before))
            if code:
                cell.append(code)
        if unfinished is not None:
            rest = mark + rest
        kind = name and _TABLE_TAGS.get(name.lower())
        if not kind:
            continue
        closed = kind[0] != "/" and mark.endswith("/>")
        for tag in (kind, "/" + kind) if closed else (kind,):
            if tag == "/cell" or tag == "cell" and around and row is not None:
                if cell is not None:
                    home.append(" ".join("".join(cell).split()))
                cell, home = ([], row) if tag == "cell" else (None, [])
            elif tag == "row" and around:
                row = []
                around[-1]["rows"].append(row)
            elif tag == "/row":
                row = None
            elif tag == "table":
                tables.append({"rows": []})
                around.append(tables[-1])
            elif tag == "/table" and around:
                around.pop()
    if cell is not None:
        cell.append(html.unescape(rest))
        home.append(" ".join("".join(cell).split()))
    return tables


def valid_text(text: str) -> str:
    """The text with half surrogate pairs, which no encoding can write, replaced by U+FFFD."""
    try:
        text.encode()
    except UnicodeEncodeError:
        return re.sub("[\ud800-\udfff]", "\ufffd", text)
    return text


def decode_bytes(content: bytes | None, encoding: str | None) -> str | None:
    """Bytes as text in ``encoding``; bad bytes become U+FFFD; NULL for a charset that is unknown or no charset."""
    if content is None:
        return None
    try:
        return valid_text(bytes(content).decode(encoding or "utf-8", "replace"))
    except (LookupError, ValueError):
        return None


_PAGE_TEXT = StructType([
    StructField("text", StringType()),
    StructField("tables", HTML_TABLES),
])
HTML_TABLES_ARROW = pa.list_(pa.struct({"rows": pa.list_(pa.list_(pa.string()))}))
_ARROW_PAGE_TEXT = pa.struct({"text": pa.string(), "tables": HTML_TABLES_ARROW})

# Pages that are Python objects at the same time.
PAGES_AT_ONCE = 100


def page_values(value: Callable, kind: pa.DataType, pages: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """``value`` of the text of each page, given as batches of contents and encodings.

    Cells held as Python strings and lists take many times the room of the page,
    so a batch of thousands of pages is worked off, and passed on, in small parts.
    """
    for content, encoding in pages:
        for start in range(0, len(content), PAGES_AT_ONCE):
            some = [column.slice(start, PAGES_AT_ONCE).to_pylist() for column in (content, encoding)]
            yield pa.array([value(decode_bytes(b, e)) for b, e in zip(*some)], kind)


@arrow_udf(StringType())
def _decode_udf(pages: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    return page_values(lambda text: text, pa.string(), pages)


@arrow_udf(_PAGE_TEXT)
def _page_udf(pages: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    return page_values(lambda text: {"text": text, "tables": table_rows(text)}, _ARROW_PAGE_TEXT, pages)


# The UDFs are marked nondeterministic only so that Catalyst never copies one
# into a pushed-down filter: each page is then decoded and parsed exactly once.
_decode_once = _decode_udf.asNondeterministic()
_page_once = _page_udf.asNondeterministic()


def decoded_text(content: Column, encoding: Column) -> Column:
    """Text of ``content`` in ``encoding`` (string column)."""
    return _decode_once(content, encoding)



def decoded_page(content: Column, encoding: Column) -> Column:
    """``struct<text, tables>``: decoding and table extraction in one Python pass."""
    return _page_once(content, encoding)


# Java regex for the charset token of a header value or a page's first bytes.
_HEADER_CHARSET = r"(?i)charset=([A-Za-z0-9_-]+)"
_META_CHARSET = r"""(?i)charset=['"]?([A-Za-z0-9_-]+)"""
META_SCAN_BYTES = 2000


def declared_charset(content: Column) -> Column:
    """The first ``charset=`` in the first 2,000 bytes of a page, lower-cased; NULL without one."""
    # ISO-8859-1 maps every byte to one character, so the regex sees the raw prefix.
    prefix = F.decode(F.substring(content, 1, META_SCAN_BYTES), "ISO-8859-1")
    return F.lower(F.nullif(F.regexp_extract(F.coalesce(prefix, F.lit("")), _META_CHARSET, 1), F.lit("")))


def page_encoding(headers: Column, content: Column) -> Column:
    """Charset of a response: the exact ``Content-Type`` header, else the one its
    page declares, else ``utf-8``; lower-cased."""
    header_value = F.try_element_at(headers, F.lit("Content-Type"))
    from_header = F.regexp_extract(F.coalesce(header_value, F.lit("")), _HEADER_CHARSET, 1)
    return F.coalesce(F.lower(F.nullif(from_header, F.lit(""))), declared_charset(content), F.lit("utf-8"))


__all__ = [
    "declared_charset", "decode_bytes", "decoded_page", "decoded_text",
    "page_encoding", "table_rows",
]

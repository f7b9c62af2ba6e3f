"""Column expressions for cleaning text, numbers, codes, clocks and URLs.

Every function takes and returns a ``Column``; all work stays inside the JVM
and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.split and str.strip see it: every Unicode white
# space ((?U)\s, NBSP and U+3000 included) plus the separators U+001C-U+001F.
_WS = r"[\s\x1c-\x1f]"
_WS_RUN = rf"(?U){_WS}+"
_WS_CHARACTERS = "".join(map(chr, [
    *range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]))

# Suffix that the fact table puts after every stock code.
TICKER_SUFFIX = " TT Equity"

# Quantity text that means "no value" on the ranking pages.
NULL_MARKERS = ("--", "N/A")

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)$"

# Hex-encoded branch codes: groups of four hex digits, each an ASCII digit or
# letter (U+0030-0039, U+0041-005A, U+0061-007A), at least two groups.
_HEX_ALNUM_CODE = r"^(00(3[0-9]|[46][1-9A-Fa-f]|[57][0-9Aa])){2,}$"

# Stock cells: a GenLink2stk('AS<code>','<name>') call, or a leading code of
# four to six digits or capitals followed by the name.
_STOCK_SCRIPT = r"GenLink2stk\('AS([^']+)','([^']+)'\)"
_STOCK_PLAIN = r"(?s)^([0-9A-Z]{4,6})\s*(.+)$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squash_ws(c: str | Column) -> Column:
    """Collapse every run of Unicode white space to one space and trim."""
    return F.trim(F.regexp_replace(col_(c), _WS_RUN, " "))


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding Unicode white space (U+3000 included)."""
    # Trimming by a list of characters costs a fraction of a regular expression, and rows are trimmed many times.
    return F.btrim(col_(c), F.lit(_WS_CHARACTERS))


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, NULL when blank."""
    t = strip_ws(c)
    return F.when(t != "", t)


def is_blank(c: str | Column) -> Column:
    return F.coalesce(strip_ws(c) == "", F.lit(True))


# ---------------------------------------------------------------- quantities

def quantity_text(c: str | Column) -> Column:
    """Quantity text trimmed, with comma grouping removed."""
    return F.replace(strip_ws(c), F.lit(","), F.lit(""))


def _is_null_marker(t: Column) -> Column:
    return t.isNull() | (t == "") | t.isin(*NULL_MARKERS)


def _as_long(t: Column) -> Column:
    return F.when(t.rlike(_INTEGER), t.try_cast("bigint"))


def quantity_strict(c: str | Column) -> Column:
    """Blank, ``--`` and ``N/A`` are NULL; an integer is its value; else NULL."""
    t = quantity_text(c)
    return F.when(~_is_null_marker(t), _as_long(t))


def quantity_strict_error(c: str | Column) -> Column:
    """True when strict parsing meets text that is neither a marker nor an integer."""
    t = quantity_text(c)
    return F.when(_is_null_marker(t), F.lit(False)).otherwise(_as_long(t).isNull())


def quantity_lenient(c: str | Column) -> Column:
    """Like strict, but junk is quietly NULL."""
    return quantity_strict(c)


def quantity_truncating(c: str | Column) -> Column:
    """Lenient, but a decimal number gives its integer part toward zero."""
    t = quantity_text(c)
    whole = F.regexp_extract(t, r"^([+-]?[0-9]*)", 1)
    # '.5' has no digits before the point; a number too large for bigint stays NULL.
    truncated = F.when(whole.rlike("[0-9]"), whole.try_cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    return (
        F.when(_is_null_marker(t), F.lit(None).cast("bigint"))
        .when(t.rlike(_INTEGER), t.try_cast("bigint"))
        .when(t.rlike(_DECIMAL), truncated)
    )


def quantity_zero_fill(c: str | Column) -> Column:
    """NULL or blank is 0; an integer is its value; anything else is NULL."""
    t = quantity_text(c)
    return F.when(t.isNull() | (t == ""), F.lit(0).cast("bigint")).otherwise(_as_long(t))


def quantity_zero_fill_error(c: str | Column) -> Column:
    t = quantity_text(c)
    return F.when(t.isNull() | (t == ""), F.lit(False)).otherwise(_as_long(t).isNull())


def page_number_is_bad(c: str | Column) -> Column:
    """A ranking-page number that is neither blank, a marker nor an integer."""
    return quantity_strict_error(c)


# -------------------------------------------------------------------- codes

def ticker(c: str | Column) -> Column:
    """Stock code trimmed, with the exchange suffix appended once."""
    t = strip_ws(c)
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(t == "", F.lit(""))
        .when(t.endswith(TICKER_SUFFIX), t)
        .otherwise(F.concat(t, F.lit(TICKER_SUFFIX)))
    )


def branch_code(raw: str | Column) -> Column:
    """Readable branch code: hex-encoded ASCII codes decoded and upper-cased."""
    t = strip_ws(raw)
    decoded = F.upper(F.decode(F.unhex(t), "UTF-16BE"))
    return F.when(t.rlike(_HEX_ALNUM_CODE), decoded).otherwise(t)


def stock_identity(cell: str | Column) -> Column:
    """struct(stock_code, stock_name) split from a normalized stock cell."""
    c = col_(cell)
    t = strip_ws(c)
    script = c.rlike(_STOCK_SCRIPT)
    plain = t.rlike(_STOCK_PLAIN)
    code = (
        F.when(script, F.regexp_extract(c, _STOCK_SCRIPT, 1))
        .when(plain, F.regexp_extract(t, _STOCK_PLAIN, 1))
    )
    name = (
        F.when(script, F.regexp_extract(c, _STOCK_SCRIPT, 2))
        .when(plain, strip_ws(F.regexp_extract(t, _STOCK_PLAIN, 2)))
        .when(t != "", t)
    )
    return F.struct(code.alias("stock_code"), name.alias("stock_name"))


# ------------------------------------------------------------------- clocks

_DAY_MICROS = 86_400_000_000


def utc_date(ts: str | Column) -> Column:
    """UTC calendar day of an instant, whatever the session time zone."""
    days = F.floor(F.unix_micros(col_(ts)) / F.lit(_DAY_MICROS)).cast("int")
    return F.date_from_unix_date(days)


def utc_wall_clock(ts: str | Column) -> Column:
    """UTC wall-clock time of an instant as ``timestamp_ntz``."""
    micros = F.unix_micros(col_(ts))
    days = F.floor(micros / F.lit(_DAY_MICROS)).cast("int")
    seconds = ((micros - days.cast("bigint") * F.lit(_DAY_MICROS)).cast("decimal(18,0)")
               / F.lit(1_000_000)).cast("decimal(18,6)")
    midnight = F.date_from_unix_date(days).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def ntz_as_utc_instant(ntz: str | Column) -> Column:
    """Read a wall-clock ``timestamp_ntz`` as a UTC instant."""
    x = col_(ntz)
    return F.make_timestamp(
        F.year(x), F.month(x), F.dayofmonth(x), F.hour(x), F.minute(x),
        F.date_part(F.lit("SECOND"), x), F.lit("UTC"),
    )


_DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_HAS_OFFSET = r"[0-9](Z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def parse_instant(text: str | Column) -> Column:
    """ISO text to an instant: an offset is honoured, none means UTC, a date means
    UTC midnight; blank or unreadable text is NULL."""
    t = strip_ws(text)
    time_part = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]")
    return (
        F.when(t.rlike(_DATE_ONLY), F.concat(t, F.lit("T00:00:00Z")).try_cast("timestamp"))
        .when(time_part & t.rlike(_HAS_OFFSET), t.try_cast("timestamp"))
        .when(time_part, F.concat(t, F.lit("Z")).try_cast("timestamp"))
    )


def parse_wall_clock(text: str | Column) -> Column:
    """ISO text to the UTC wall-clock ``timestamp_ntz`` of its instant."""
    return utc_wall_clock(parse_instant(text))


def utc_instant(value: str) -> Column:
    """A literal UTC instant, e.g. ``utc_instant("2026-04-11 00:00:00")``, whatever
    the session time zone."""
    return F.lit(value.strip().replace(" ", "T") + "Z").cast("timestamp")



# --------------------------------------------------------------------- URLs

def form_encode(c: str | Column) -> Column:
    """Form encoding: letters, digits and ``-._~`` kept, space as ``+``,
    other UTF-8 bytes as upper-case ``%XX``."""
    encoded = F.url_encode(col_(c))
    return F.replace(F.replace(encoded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def url_query(url: str | Column) -> Column:
    return F.regexp_extract(col_(url), r"^[^?#]*\?([^#]*)", 1)


def query_param(url: str | Column, key: str) -> Column:
    """First non-blank value of query parameter ``key``, percent-decoded; NULL when absent."""
    raw = F.regexp_extract(url_query(url), rf"(?:^|&){key}=([^&]+)", 1)
    return F.when(raw != "", F.try_url_decode(raw))

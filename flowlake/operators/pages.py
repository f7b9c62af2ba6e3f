"""From landed responses to typed flow records.

The page pipeline is narrow until its one shuffle: each task decodes its pages
and splits them into tables (one Arrow UDF pass), then every rule — header
fields, metric, codes, the choice of ranking tables, row cleaning, page status —
is a column expression over the text and the nested cell arrays, evaluated in
the same stage. Repeated identical fetches are removed by key after parsing, so
the raw bytes never cross the network for de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlake.functions import text as T
from flowlake.functions.html import decoded_page, decoded_text, page_encoding
from flowlake.operators.names import resolve_flow_names
from flowlake.operators.parallel import spread

PAGE_ID = ["url", "fetched_at"]

# Table titles of the net-buy and net-sell rankings, and the net column label.
BUY_TITLE = "買超"
SELL_TITLE = "賣超"
NET_LABEL = "差額"
# Page text that marks a branch with no trading data for the day.
NO_DATA_MARKERS = ("無此券商分點交易資料", "無交易資料")
# Labels that identify the metric when no radio button is checked.
AMOUNT_LABEL = "買進金額"
LOTS_LABEL = "買進張數"

_TRADE_DATE = r"資料日期：([0-9]{8})?"
_UNIT = r"(?U)單位：([^／<\s]*)"
# The first option marked as selected whose value is a number, however its attributes are written.
_LOOKBACK = (
    r"""(?is)name="S1".*?<option(?=\s)(?=[^>]*\sselected(?:[\s=/>]))"""
    r"""(?=[^>]*\svalue\s*=\s*["']?([0-9]+)(?:["'\s/>]))[^>]*>([^<]*)"""
)
_COMBO = r"GenFundCorpCombo\('([^']*)','([^']*)'"
_AMOUNT_CHECKED = r'value="B" {1,2}checked'
_LOTS_CHECKED = r'value="E" {1,2}checked'

STATUSES = ("ok", "empty", "parse_error", "fetch_error")


def distinct_pages(landed: DataFrame) -> DataFrame:
    """Landed responses with identical repeated rows counted once, by (url, fetched_at)."""
    return landed.dropDuplicates(PAGE_ID)


# ----------------------------------------------------------------- decoding

def with_encoding(landed: DataFrame) -> DataFrame:
    return landed.withColumn("encoding", page_encoding(F.col("headers"), F.col("content")))


def decode_pages(landed: DataFrame) -> DataFrame:
    """url, fetched_at, encoding, text of every distinct landed page."""
    df = with_encoding(spread_pages(landed.select("url", "fetched_at", "headers", "content")))
    df = df.select("url", "fetched_at", "encoding",
                   decoded_text(F.col("content"), F.col("encoding")).alias("text"))
    return distinct_pages(df)


def spread_pages(landed: DataFrame) -> DataFrame:
    """Landed rows spread over the cluster before parsing, hashed on (url,
    fetched_at) so the later de-duplication by that key adds no exchange."""
    return spread(landed, *PAGE_ID)


def decode_pages_all(landed: DataFrame) -> DataFrame:
    """Every landed row (repeats included) with its encoding and text added."""
    df = with_encoding(spread_pages(landed))
    return df.withColumn("text", decoded_text(F.col("content"), F.col("encoding")))


def parse_pages(landed: DataFrame) -> DataFrame:
    """Per landed row: url, status_code, fetched_at, encoding, text and its tables.

    Narrow: no shuffle. ``tables`` is ``array<struct<rows: array<array<string>>>>``
    in start-tag order; cells are already white-space normalized.
    """
    df = with_encoding(spread_pages(landed.select("url", "status_code", "fetched_at", "headers", "content")))
    df = df.withColumn("_page", decoded_page(F.col("content"), F.col("encoding")))
    return df.select(
        "url", "status_code", "fetched_at", "encoding",
        F.col("_page.text").alias("text"), F.col("_page.tables").alias("tables"),
    )


# ------------------------------------------------------------ header fields

def _nonblank_extract(text: Column, pattern: str, group: int) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def trade_date_of(text: Column) -> Column:
    return F.try_to_date(_nonblank_extract(text, _TRADE_DATE, 1), "yyyyMMdd")


def unit_label_of(text: Column) -> Column:
    return _nonblank_extract(text, _UNIT, 1)


def lookback_days_of(text: Column) -> Column:
    return _nonblank_extract(text, _LOOKBACK, 1)


def lookback_label_of(text: Column) -> Column:
    return F.nullif(T.strip_ws(F.regexp_extract(text, _LOOKBACK, 2)), F.lit(""))


def metric_of(text: Column) -> Column:
    """'amount' or 'lots': checked radio button first, then the column labels."""
    return (
        F.when(text.rlike(_AMOUNT_CHECKED), F.lit("amount"))
        .when(text.rlike(_LOTS_CHECKED), F.lit("lots"))
        .when(text.contains(AMOUNT_LABEL), F.lit("amount"))
        .when(text.contains(LOTS_LABEL), F.lit("lots"))
    )


def codes_of(text: Column, url: Column) -> tuple[Column, Column]:
    """(broker_code, branch_code_raw): the page's selector call, else URL ``a`` and ``b``."""
    has_combo = F.coalesce(text.rlike(_COMBO), F.lit(False))
    broker = F.when(has_combo, F.regexp_extract(text, _COMBO, 1)).otherwise(T.query_param(url, "a"))
    branch = F.when(has_combo, F.regexp_extract(text, _COMBO, 2)).otherwise(T.query_param(url, "b"))
    return broker, branch


def no_data(text: Column) -> Column:
    cond = F.lit(False)
    for marker in NO_DATA_MARKERS:
        cond = cond | text.contains(marker)
    return F.coalesce(cond, F.lit(False))


def with_header_fields(pages: DataFrame) -> DataFrame:
    """Adds trade_date, unit_label, lookback_days, lookback_label, metric_type,
    broker_code and branch_code_raw read from ``text``."""
    text = F.col("text")
    broker, branch = codes_of(text, F.col("url"))
    return pages.select(
        "*",
        trade_date_of(text).alias("trade_date"),
        unit_label_of(text).alias("unit_label"),
        lookback_days_of(text).alias("lookback_days"),
        lookback_label_of(text).alias("lookback_label"),
        metric_of(text).alias("metric_type"),
        broker.alias("broker_code"),
        branch.alias("branch_code_raw"),
    )


# ----------------------------------------------------------- ranking tables

def _nonblank_cells(cells: Column) -> Column:
    return F.filter(cells, lambda c: c != "")


def _is_rank_table(t: Column) -> Column:
    rows = t["rows"]
    head = _nonblank_cells(F.get(rows, 0))
    labels = _nonblank_cells(F.get(rows, 1))
    return F.coalesce(
        (F.size(rows) >= 3)
        & (F.size(head) == 1)
        & F.get(head, 0).isin(BUY_TITLE, SELL_TITLE)
        & (F.size(labels) == 4)
        & F.array_contains(labels, NET_LABEL),
        F.lit(False),
    )


def _kept_rows(rows: Column) -> Column:
    """Data rows of a ranking table: from row 2, four cells, non-blank stock cell."""
    indexed = F.transform(rows, lambda r, i: F.struct(i.alias("row_idx"), r.alias("cells")))
    return F.filter(
        indexed,
        lambda x: (x["row_idx"] >= 2) & (F.size(x["cells"]) == 4) & (F.get(x["cells"], 0) != ""),
    )


def rank_tables_of(tables: Column) -> Column:
    """``array<struct<table_idx, title, rank_side, column_1_label..4, kept>>``."""
    indexed = F.transform(tables, lambda t, i: F.struct(i.alias("table_idx"), t["rows"].alias("rows")))
    ranking = F.filter(indexed, _is_rank_table)

    def shape(t: Column) -> Column:
        head = _nonblank_cells(F.get(t["rows"], 0))
        labels = _nonblank_cells(F.get(t["rows"], 1))
        title = F.get(head, 0)
        return F.struct(
            t["table_idx"].alias("table_idx"),
            title.alias("title"),
            F.when(title == BUY_TITLE, F.lit("buy_over")).otherwise(F.lit("sell_over")).alias("rank_side"),
            *[F.get(labels, i).alias(f"column_{i + 1}_label") for i in range(4)],
            _kept_rows(t["rows"]).alias("kept"),
        )

    return F.transform(ranking, shape)


def _has_bad_number(rank_tables: Column) -> Column:
    return F.exists(
        rank_tables,
        lambda t: F.exists(
            t["kept"], lambda r: F.exists(F.slice(r["cells"], 2, 3), T.page_number_is_bad)
        ),
    )


def classify(pages: DataFrame, min_tables: int = 2) -> DataFrame:
    """Adds ``rank_tables``, ``status`` and ``error`` to parsed pages with header fields.

    First match: 5xx is 'fetch_error' (retryable); a no-data marker is 'empty';
    an unknown charset, an unknown metric, fewer than ``min_tables`` ranking tables or a bad
    number in a kept row is 'parse_error' (final); else 'ok'.
    """
    text = F.col("text")
    rank = rank_tables_of(F.col("tables"))
    with_rank = pages.withColumn("rank_tables", rank)
    n_rank = F.coalesce(F.size("rank_tables"), F.lit(0))
    status = (
        F.when(F.col("status_code") >= 500, F.lit("fetch_error"))
        .when(no_data(text), F.lit("empty"))
        .when(text.isNull(), F.lit("parse_error"))
        .when(F.col("metric_type").isNull(), F.lit("parse_error"))
        .when(n_rank < min_tables, F.lit("parse_error"))
        .when(F.coalesce(_has_bad_number(F.col("rank_tables")), F.lit(False)), F.lit("parse_error"))
        .otherwise(F.lit("ok"))
    )
    error = (
        F.when(F.col("status_code") >= 500, F.format_string("server error %d", F.col("status_code")))
        .when(no_data(text), F.lit(None))
        .when(text.isNull(), F.concat(F.lit("unknown charset "), F.col("encoding")))
        .when(F.col("metric_type").isNull(), F.lit("could not determine the metric"))
        .when(n_rank < min_tables, F.format_string(f"found %d ranking tables, need {min_tables}", n_rank))
        .when(F.coalesce(_has_bad_number(F.col("rank_tables")), F.lit(False)),
              F.lit("bad number in a ranking row"))
    )
    return with_rank.withColumn("status", status).withColumn("error", error)


def page_rows(landed: DataFrame, min_tables: int = 2) -> DataFrame:
    """Per landed row (repeats included): header fields, page keys, ranking
    tables and status. Narrow; the text and raw bytes are already dropped.

    A page whose branch only bought or only sold has one ranking table: it counts
    as failed unless ``min_tables`` is 1.
    """
    parsed = with_page_keys(with_header_fields(parse_pages(landed)))
    classified = classify(parsed, min_tables).withColumn("has_text", F.col("text").isNotNull())
    return classified.drop("text", "tables")


def page_table(landed: DataFrame, min_tables: int = 2) -> DataFrame:
    """One row per distinct page fetch with its header fields, ranking tables and status.

    The page text and raw bytes are dropped before the de-duplicating shuffle, so
    only the compact parse crosses the network.
    """
    return distinct_pages(page_rows(landed, min_tables))


def latest_per_page_key(pages: DataFrame) -> DataFrame:
    """The latest fetch (by fetched_at, ties: larger url) of each (date_part, slug)
    among pages with text. Identical repeated fetches share a key, so this also
    removes them: one shuffle instead of two."""
    w = Window.partitionBy("date_part", "slug").orderBy(F.desc("fetched_at"), F.desc("url"))
    keyed = pages.filter(F.col("has_text"))
    return keyed.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1).drop("_n")


# --------------------------------------------------------------- row level

def rank_rows(pages: DataFrame) -> DataFrame:
    """Kept ranking rows of 'ok' pages: page columns plus table_idx, row_idx,
    rank_side, labels, rank_order and cells. rank_order is the position among the
    kept rows of its table (page order, not value): a per-array position, so no
    window or shuffle is needed."""
    ok = pages.filter(F.col("status") == "ok")
    tables = ok.select("*", F.explode("rank_tables").alias("t")).drop("rank_tables", "tables")
    rows = tables.select("*", F.posexplode("t.kept").alias("pos", "r"))
    return rows.select(
        *[c for c in tables.columns if c != "t"],
        F.col("t.table_idx").alias("table_idx"),
        F.col("t.title").alias("title"),
        F.col("t.rank_side").alias("rank_side"),
        *[F.col(f"t.column_{i}_label").alias(f"column_{i}_label") for i in range(1, 5)],
        F.col("r.row_idx").alias("row_idx"),
        (F.col("pos") + 1).cast("int").alias("rank_order"),
        F.col("r.cells").alias("cells"),
    )


def typed_rank_rows(rows: DataFrame) -> DataFrame:
    """Adds stock_code, stock_name, buy, sell and the signed net to rank rows."""
    cells = F.col("cells")
    ident = T.stock_identity(F.get(cells, 0))
    net = T.quantity_strict(F.get(cells, 3))
    signed = F.when(F.col("rank_side") == "sell_over", -F.abs(net)).otherwise(F.abs(net))
    return rows.select(
        "*",
        ident["stock_code"].alias("stock_code"),
        ident["stock_name"].alias("stock_name"),
        T.quantity_strict(F.get(cells, 1)).alias("buy"),
        T.quantity_strict(F.get(cells, 2)).alias("sell"),
        signed.alias("net"),
    )


def metric_columns() -> list[Column]:
    """buy, sell and net as lots or as amounts, by the page's metric; the other three are NULL."""
    return [F.when(F.col("metric_type") == metric, F.col(value)).alias(f"{value}_{metric}")
            for metric in ("lots", "amount") for value in ("buy", "sell", "net")]


def flow_records_from_pages(pages: DataFrame, brokers: DataFrame, branches: DataFrame,
                            extra: tuple[str, ...] = ()) -> DataFrame:
    """The 26 flow columns for each kept ranking row of every 'ok' page, plus
    the page columns named in ``extra``."""
    rows = typed_rank_rows(rank_rows(pages))
    rows = rows.withColumn("branch_code", T.branch_code(F.col("branch_code_raw")))
    named = resolve_flow_names(rows, brokers, branches)
    return named.select(
        "trade_date", "broker_code", "branch_code", "branch_code_raw", "broker_name",
        "branch_name", "stock_code", "stock_name",
        *metric_columns(),
        "metric_type", "unit_label", "rank_side", "rank_order", "lookback_days",
        "lookback_label", "column_1_label", "column_2_label", "column_3_label",
        "column_4_label", F.col("url").alias("source_url"), "fetched_at", *extra,
    )


# -------------------------------------------------------------- page keys

_SLUG_PARAMS = ("a", "b", "c", "d", "e", "f")


def slug_of(url: Column, branch_code: Column, metric_type: Column) -> Column:
    """Page slug: branch code, metric and each present query parameter as ``k-v``,
    joined by ``__``; ``target`` when nothing is present."""
    parts = [
        F.when(branch_code != "", branch_code),
        metric_type,
        *[
            F.concat(F.lit(f"{k}-"), F.replace(T.query_param(url, k), F.lit(":"), F.lit("-")))
            for k in _SLUG_PARAMS
        ],
    ]
    joined = F.concat_ws("__", *parts)
    return F.when(joined == "", F.lit("target")).otherwise(joined)


def date_part_of(trade_date: Column) -> Column:
    return F.coalesce(F.date_format(trade_date, "yyyyMMdd"), F.lit("unknowndate"))


def with_page_keys(pages: DataFrame) -> DataFrame:
    """Adds ``slug`` and ``date_part`` to pages with text and header fields.

    A page that says it has no data is keyed by neither metric nor date.
    """
    branch = T.branch_code(F.col("branch_code_raw"))
    filled = ~no_data(F.col("text"))
    metric, day = (F.when(filled, F.col(name)) for name in ("metric_type", "trade_date"))
    return pages.withColumn("slug", slug_of(F.col("url"), branch, metric)).withColumn("date_part", date_part_of(day))

"""Page-level jobs over a folder of landed responses.

Each function takes a Spark session and the folder holding the input tables and
returns a DataFrame; the ones that publish results also write them to a fresh
run folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.functions import text as T
from flowlake.functions.html import declared_charset, decoded_page
from flowlake.operators import pages as P
from flowlake.operators.dims import bounded_broadcast
from flowlake.operators.parallel import pack
from flowlake.session import run_folder
from flowlake.sinks.files import write_and_read, write_parquet
from flowlake.sources.tables import read_table


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_pages")


def _directory(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "stored_brokers"), read_table(spark, folder, "stored_branches")


def scan_raw_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Landed responses as a typed page table, one row per (url, fetched_at).

    Repeats are found by their keys and named by their place in the files, so the
    pages' bytes never travel.
    """
    landed = _landed(spark, folder)
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    keys = landed.select(*P.PAGE_ID, place.alias("place"))
    first = keys.groupBy(*P.PAGE_ID).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeats = bounded_broadcast(keys.join(first, P.PAGE_ID).where("place <> first").select("place"))
    pages = landed.select("url", "status_code", "headers", "content", "fetched_at", place.alias("place"))
    return pages.join(repeats, "place", "left_anti").drop("place")


def decode_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every landed page in its declared charset."""
    return P.decode_pages(_landed(spark, folder))


def _header_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct pages with text: header fields and keys. The text is dropped before repeats are removed."""
    decoded = P.decode_pages_all(_landed(spark, folder)).filter(F.col("text").isNotNull())
    keyed = P.with_page_keys(P.with_header_fields(decoded))
    return P.distinct_pages(keyed.select(
        "url", "fetched_at", "trade_date", "unit_label", "lookback_days", "lookback_label",
        "metric_type", "broker_code", "branch_code_raw", "slug", "date_part",
    ))


def page_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Data date, unit and lookback of each page."""
    return _header_pages(spark, folder).select(
        "url", "fetched_at", "trade_date", "unit_label", "lookback_days", "lookback_label"
    )


def page_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Metric and broker and branch codes of each page."""
    return _header_pages(spark, folder).select(
        "url", "fetched_at", "metric_type", "broker_code", "branch_code_raw"
    )


def page_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Storage key of each page: slug and date folder."""
    return _header_pages(spark, folder).select("url", "fetched_at", "slug", "date_part")


def _table_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct pages with their tables (text dropped before the shuffle)."""
    parsed = P.parse_pages(_landed(spark, folder)).select("url", "fetched_at", "tables")
    return P.distinct_pages(parsed)


def extract_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every table row of every page, nested tables included, in document order."""
    pages = _table_pages(spark, folder)
    tables = pages.select("url", "fetched_at", F.posexplode("tables").alias("table_idx", "t"))
    return tables.select(
        "url", "fetched_at", "table_idx",
        F.posexplode("t.rows").alias("row_idx", "cells"),
    )


def clean_cells(spark: SparkSession, folder: str) -> DataFrame:
    """One row per table cell with its normalized text."""
    rows = extract_tables(spark, folder)
    cells = rows.select("url", "fetched_at", "table_idx", "row_idx",
                        F.posexplode("cells").alias("cell_idx", "raw"))
    return cells.select("url", "fetched_at", "table_idx", "row_idx", "cell_idx",
                        T.squash_ws("raw").alias("text"))


def select_rank_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The net-buy and net-sell ranking tables of each page and their column labels."""
    pages = _table_pages(spark, folder)
    ranked = pages.select("url", "fetched_at", F.explode(P.rank_tables_of(F.col("tables"))).alias("t"))
    return ranked.select(
        "url", "fetched_at", "t.table_idx", "t.title", "t.rank_side",
        "t.column_1_label", "t.column_2_label", "t.column_3_label", "t.column_4_label",
    )


def page_table(spark: SparkSession, folder: str) -> DataFrame:
    return P.page_table(_landed(spark, folder))


def classify_pages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One status per landed response. Good, empty and quarantined pages are
    written as three outputs under ``out`` (a fresh run folder by default)."""
    out = out or run_folder(spark, "classify_pages")
    statuses = page_table(spark, folder).select("url", "fetched_at", "status_code", "status", "error")
    written = write_and_read(spark, statuses, out, ["status"])
    return written.select("url", "fetched_at", "status_code", "status", "error")


def classify_page_statuses(spark: SparkSession, folder: str) -> DataFrame:
    return page_table(spark, folder).select("url", "fetched_at", "status_code", "status", "error")


def clean_rank_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ranking rows of each ok page, in page order."""
    rows = P.typed_rank_rows(P.rank_rows(page_table(spark, folder)))
    return rows.select("url", "fetched_at", "rank_side", "rank_order", "stock_code",
                       "stock_name", "buy", "sell", "net")


def rank_order(spark: SparkSession, folder: str) -> DataFrame:
    """Position of each kept ranking row within its table, by page order."""
    rows = P.rank_rows(page_table(spark, folder))
    return rows.select("url", "fetched_at", "table_idx", "row_idx", "rank_order")


def split_stock_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Stock code and name split from each ranking row's stock cell."""
    rows = P.typed_rank_rows(P.rank_rows(page_table(spark, folder)))
    return rows.select("url", "fetched_at", "rank_side", "rank_order",
                       F.get("cells", 0).alias("cell"), "stock_code", "stock_name")


def flow_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed flow records of every ok landed ranking page, with names and provenance."""
    brokers, branches = _directory(spark, folder)
    return P.flow_records_from_pages(page_table(spark, folder), brokers, branches)


def import_page_folder(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flow records of loose page files, ``<root>/<date folder>/<page key>.html``.

    File names hold the page key URL-encoded. Only the bytes are known, so codes
    come from the page itself and a page that declares no charset is read as Big5.
    Files of no bytes hold no page and are skipped.
    The judged pages, and a report of the files that could not be parsed, are
    written under ``out`` (a fresh run folder by default).
    """
    out = out or run_folder(spark, "import_page_folder")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.html").load(root).select("path", "content"))
    name = F.regexp_extract("path", r"/([^/]*)\.html$", 1)
    pages = pack(files).select(
        "path", F.regexp_extract("path", r"/([^/]*)/[^/]*$", 1).alias("date_part"),
        F.coalesce(F.try_url_decode(name), name).alias("slug"),
        F.lit(None).cast("string").alias("url"), F.lit(200).alias("status_code"),
        F.coalesce(declared_charset(F.col("content")), F.lit("big5")).alias("encoding"), "content",
    ).withColumn("_page", decoded_page(F.col("content"), F.col("encoding")))
    parsed = pages.select("*", "_page.text", "_page.tables").drop("_page", "content")
    judged = P.classify(P.with_header_fields(parsed)).drop("text", "tables")
    judged = write_and_read(spark, judged, f"{out}/pages")
    write_parquet(judged.filter(F.col("status") == "parse_error").select("path", "error"), f"{out}/failed")
    return P.typed_rank_rows(P.rank_rows(judged)).select(
        "date_part", "slug", "trade_date", "metric_type", "broker_code",
        T.branch_code(F.col("branch_code_raw")).alias("branch_code"), "branch_code_raw",
        "stock_code", "stock_name", *P.metric_columns(), "unit_label", "lookback_days", "rank_side", "rank_order",
    )

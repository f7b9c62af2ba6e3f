"""Load jobs: parsed pages and processed CSV rows into the keyed fact tables,
flow CSV output by trade date, and the raw page archive."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from flowlake.functions import text as T
from flowlake.operators import loading as L
from flowlake.operators import pages as P
from flowlake.operators.parallel import spread
from flowlake.schemas import (
    FACT_COLUMNS, FACT_KEY, FLOW_COLUMNS, FLOW_RECORD_SCHEMA, METRIC_FACT_COLUMNS, METRIC_FACT_KEY,
    TABLE_SCHEMAS,
)
from flowlake.session import run_folder
from flowlake.sinks.editions import newest_folders, partition_folders, publish_edition, read_newest, work_folder
from flowlake.sinks.files import (
    read_csv, read_parquet, write_and_read, write_csv, write_parquet,
)
from flowlake.sources.tables import read_table

# Clock of the loads, as a UTC instant.
DEFAULT_NOW = "2026-04-11 00:00:00"

_IDENTITY = [
    StructField("fetched_ts", TimestampType()), StructField("rank_side", StringType()),
    StructField("rank_order", IntegerType()),
]
FACT_SCHEMA = TABLE_SCHEMAS["stored_flows"]
FACT_CONFORM_SCHEMA = StructType(FACT_SCHEMA.fields + _IDENTITY)
METRIC_FACT_SCHEMA = StructType([
    StructField(c, FLOW_RECORD_SCHEMA[c].dataType) if c in FLOW_RECORD_SCHEMA.fieldNames()
    else StructField(c, TimestampType())
    for c in METRIC_FACT_COLUMNS
])
METRIC_CONFORM_SCHEMA = StructType(METRIC_FACT_SCHEMA.fields + _IDENTITY)


@dataclass
class LoadResult:
    """What one load appended, where it went, and its counters."""

    rows: DataFrame
    table_path: str | None = None
    quarantine_path: str | None = None
    stats: dict = field(default_factory=dict)


def _records(spark: SparkSession, folder: str) -> DataFrame:
    from flowlake.plans.pages import flow_records
    return flow_records(spark, folder)


def _stored_flows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_flows")


def _with_fetched_ts(records: DataFrame) -> DataFrame:
    return records.withColumn("fetched_ts", F.col("fetched_at"))


# ------------------------------------------------------------- conform, validate

def conform_records(records: DataFrame, now: str = DEFAULT_NOW) -> DataFrame:
    """Flow records in the deployed fact table's shape, plus their identity."""
    return L.conform_to(_with_fetched_ts(records), FACT_CONFORM_SCHEMA, T.utc_instant(now))


def conform_schema(spark: SparkSession, folder: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Every flow record projected onto the deployed fact table's columns."""
    return conform_records(_records(spark, folder), now)


def validate_flows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Accepted and rejected conformed rows, with the first failed check; the
    rejected rows are written to a quarantine under ``out``."""
    out = out or run_folder(spark, "validate_flows")
    v = stage(spark, L.with_validation(conform_schema(spark, folder)), f"{out}/checked")
    write_parquet(v.filter(~F.col("accepted")), f"{out}/quarantine")
    return v.select("source_url", "fetched_ts", "rank_side", "rank_order", "accepted", "reject_reason")


def checked_flows(records: DataFrame, now: str = DEFAULT_NOW) -> DataFrame:
    """Single-day lots records in the fact table's shape, each accepted or rejected with a reason."""
    return L.with_validation(conform_records(L.one_day_lookback(_lots_records(records)), now))


def _lots_records(records: DataFrame) -> DataFrame:
    return records.filter(F.col("metric_type") == "lots")


def new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lots rows whose key is not stored yet; repeats among them stay."""
    checked = L.with_validation(conform_records(_lots_records(_records(spark, folder))))
    # The rows are needed twice, for their days and for their keys: pages are parsed once.
    accepted = stage(spark, checked, run_folder(spark, "new_rows")).filter("accepted")
    fresh = L.absent_rows(accepted, _stored_flows(spark, folder), FACT_KEY, "da", materialized=True)
    return fresh.select("source_url", "fetched_ts", "rank_side", "rank_order", *FACT_KEY)


# --------------------------------------------------------------- fact loads

def insert_fact_rows(validated: DataFrame, stored: DataFrame, key: list[str], day: str,
                     order: list, columns: list[str], materialized: bool = False) -> DataFrame:
    """Accepted rows whose key is absent from ``stored``, one per key (least ``order``)."""
    accepted = validated.filter("accepted")
    fresh = L.absent_rows(accepted, stored, key, day, materialized)
    return L.earliest_per_key(fresh.select(*columns, "fetched_ts", "rank_side", "rank_order"), key,
                              order).select(*columns)


def stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back: later steps scan the written table instead
    of recomputing the plan, and the lineage is cut."""
    return write_and_read(spark, df, path)


def load_records(spark: SparkSession, records: DataFrame, stored: DataFrame, now: str = DEFAULT_NOW,
                 out: str | None = None) -> LoadResult:
    """Insert-if-absent of parsed lots records into the deployed fact table.

    Single-day lots records are conformed, validated and staged once; rejects go
    to a quarantine; per key the earliest fetch, URL, side ('buy_over' first) and
    rank wins; keys already in ``stored`` are skipped. New rows are appended to
    ``out``/stored_flows, partitioned by day.
    """
    out = out or run_folder(spark, "insert_flows")
    incoming = checked_flows(records, now)
    # The counters are observed while the rows are written: no extra pass.
    seen, added = Observation("incoming"), Observation("inserted")
    checked = incoming.observe(
        seen, F.count_if("accepted").alias("rows_attempted"), F.count_if(~F.col("accepted")).alias("rows_rejected"))
    validated = stage(spark, checked, f"{out}/incoming")
    q_path, t_path = f"{out}/quarantine", f"{out}/stored_flows"
    write_parquet(validated.filter(~F.col("accepted")), q_path)
    inserted = insert_fact_rows(validated, stored, FACT_KEY, "da", L.record_order(), FACT_COLUMNS,
                                materialized=True).observe(added, F.count(F.lit(1)).alias("rows_inserted"))
    # A small day goes to one file; a large one is split over several tasks.
    by_day = inserted.withColumn("day", F.to_date("da")).hint("rebalance", "day")
    written = write_and_read(spark, by_day, t_path, ["day"]).select(*FACT_COLUMNS)
    stats = {"incoming": f"{out}/incoming", "incoming_schema": validated.schema, **seen.get, **added.get}
    spark.createDataFrame([(stats["rows_attempted"], stats["rows_rejected"], stats["rows_inserted"])],
                          "rows_attempted bigint, rows_rejected bigint, rows_inserted bigint") \
        .write.parquet(f"{out}/report")
    return LoadResult(written, t_path, q_path, stats)


def insert_flows(spark: SparkSession, folder: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Rows appended to the deployed fact table by one load of the landed pages."""
    return load_records(spark, _records(spark, folder), _stored_flows(spark, folder), now).rows


def load_stats_of(records: DataFrame, stored: DataFrame, now: str = DEFAULT_NOW) -> DataFrame:
    """One row: rows attempted (accepted, repeats included), rejected, inserted.

    Inserted is the number of distinct accepted keys absent from ``stored`` — the
    rows an insert-if-absent load appends — computed in the same aggregation.
    """
    spark = records.sparkSession
    incoming = stage(spark, checked_flows(records, now), run_folder(spark, "load_stats"))
    return validated_load_stats(incoming, stored, materialized=True)


def validated_load_stats(incoming: DataFrame, stored: DataFrame, materialized: bool = False) -> DataFrame:
    """Load counters of validated incoming rows against ``stored``."""
    keys = L.stored_keys_for(stored, incoming.filter("accepted"), FACT_KEY, "da", materialized).withColumn(
        "_stored", F.lit(True))
    tagged = incoming.join(keys, FACT_KEY, "left")
    new_key = F.when(F.col("accepted") & F.col("_stored").isNull(), F.struct(*FACT_KEY))
    return tagged.agg(
        F.count_if("accepted").cast("bigint").alias("rows_attempted"),
        F.count_if(~F.col("accepted")).cast("bigint").alias("rows_rejected"),
        F.count_distinct(new_key).cast("bigint").alias("rows_inserted"),
    )


def load_stats(spark: SparkSession, folder: str) -> DataFrame:
    return load_stats_of(_records(spark, folder), _stored_flows(spark, folder))


def scrape_to_table(spark: SparkSession, folder: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Whole job, database mode: parse every landed page, validate, quarantine
    rejects, append new lots rows to the fact table and report load counters."""
    out = run_folder(spark, "scrape_to_table")
    pages_path = f"{out}/pages"
    # The parsed page table feeds the load and its counters: written once, read twice.
    write_parquet(P.page_table(read_table(spark, folder, "landed_pages")), pages_path)
    pages = read_parquet(spark, pages_path, P.page_table(read_table(spark, folder, "landed_pages")).schema)
    brokers, branches = read_table(spark, folder, "stored_brokers"), read_table(spark, folder, "stored_branches")
    records = P.flow_records_from_pages(pages, brokers, branches)
    stored = _stored_flows(spark, folder)
    result = load_records(spark, records, stored, now, out=out)
    incoming = read_parquet(spark, result.stats["incoming"], result.stats["incoming_schema"])
    write_parquet(validated_load_stats(incoming, stored, materialized=True), f"{out}/load_stats")
    return result.rows


def metric_rows(records: DataFrame, now: str = DEFAULT_NOW) -> DataFrame:
    """Validated single-day records of both metrics in the alternative table's shape."""
    conformed = L.conform_to(_with_fetched_ts(L.one_day_lookback(records)), METRIC_CONFORM_SCHEMA,
                             T.utc_instant(now))
    return L.with_validation(conformed, L.METRIC_FACT_CHECKS)


def load_records_by_metric(spark: SparkSession, records: DataFrame, stored: DataFrame | None = None,
                           now: str = DEFAULT_NOW, out: str | None = None) -> LoadResult:
    """Insert-if-absent into the table keyed by (date, broker, branch, stock, metric)."""
    out = out or run_folder(spark, "insert_flows_by_metric")
    validated = stage(spark, metric_rows(records, now), f"{out}/incoming")
    if stored is None:
        # An empty target: every accepted key is new, so no anti-join is needed.
        fresh = validated.filter("accepted").select(*METRIC_FACT_COLUMNS, "fetched_ts", "rank_side", "rank_order")
        inserted = L.earliest_per_key(fresh, METRIC_FACT_KEY, L.record_order()).select(*METRIC_FACT_COLUMNS)
    else:
        inserted = insert_fact_rows(validated, stored, METRIC_FACT_KEY, "trade_date", L.record_order(),
                                    METRIC_FACT_COLUMNS, materialized=True)
    q_path, t_path = f"{out}/quarantine", f"{out}/stock_flow_lots"
    write_parquet(validated.filter(~F.col("accepted")), q_path)
    # A small day goes to one file; a large one is split over several tasks.
    written = write_and_read(spark, inserted.hint("rebalance", "trade_date"), t_path, ["trade_date"]).select(
        *METRIC_FACT_COLUMNS)
    return LoadResult(written, t_path, q_path)


def insert_flows_by_metric(spark: SparkSession, folder: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Both metrics of the landed pages loaded into an empty alternative fact table."""
    return load_records_by_metric(spark, _records(spark, folder), None, now).rows


def scrape_both_metrics(spark: SparkSession, folder: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Whole job for both metrics: decode, classify and parse every landed page,
    quarantine rejects and append new rows to the metric-keyed table."""
    return insert_flows_by_metric(spark, folder, now)


# ------------------------------------------------------------ processed CSVs

_CSV_PATH = r"^data/processed/([0-9]{8})/[^/]+\.csv$"


def csv_folder_day(path_col: str = "file_path"):
    """The YYYYMMDD folder of a processed CSV path; '' for other paths."""
    return F.regexp_extract(F.col(path_col), _CSV_PATH, 1)


def scan_flow_csv_rows(rows: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Rows of processed CSVs in an inclusive range of date folders, as text."""
    if start is None or end is None:
        picked = rows
    else:
        day = csv_folder_day()
        picked = rows.filter((day != "") & (day >= start) & (day <= end))
    return picked.select("file_path", "line_no", *FLOW_COLUMNS)


def scan_flow_csvs(spark: SparkSession, folder: str, start: str | None = "20260301",
                   end: str | None = "20260331") -> DataFrame:
    return scan_flow_csv_rows(read_table(spark, folder, "flow_csv_rows"), start, end)


def _blank_null(c: str):
    return F.when(T.strip_ws(F.col(c)) != "", F.col(c))


def conform_csv_rows(rows: DataFrame, now: str = DEFAULT_NOW) -> DataFrame:
    """Processed CSV rows in the deployed fact table's shape, with file and line."""
    text = rows.select("file_path", "line_no", *[_blank_null(c).alias(c) for c in FLOW_COLUMNS])
    return text.select(
        "file_path", "line_no",
        T.parse_wall_clock("trade_date").alias("da"),
        T.ticker("stock_code").alias("code"),
        F.col("stock_name").alias("cname"),
        "broker_code", "branch_code", "branch_code_raw", "broker_name", "branch_name",
        T.quantity_lenient("buy_lots").alias("buy_lots"),
        T.quantity_lenient("sell_lots").alias("sell_lots"),
        T.quantity_lenient("net_lots").alias("net_lots"),
        "source_url",
        T.parse_wall_clock("fetched_at").alias("fetched_at"),
        T.utc_wall_clock(T.utc_instant(now)).alias("created_at"),
    )


def load_csv_rows(spark: SparkSession, rows: DataFrame, stored: DataFrame, now: str = DEFAULT_NOW,
                  out: str | None = None) -> LoadResult:
    """Bulk reload of processed CSV rows: lots rows of single-day pages, lenient
    numbers, ticker codes, insert-if-absent with the earliest file and line winning."""
    out = out or run_folder(spark, "load_flow_csvs")
    read, added = Observation("read"), Observation("inserted")
    rows = spread(rows).observe(read, F.count(F.lit(1)).alias("rows_read"))
    lots = rows.filter((F.col("metric_type") == "lots") & (T.is_blank("lookback_days") | (F.col("lookback_days") == "1")))
    validated = stage(spark, L.with_validation(conform_csv_rows(lots, now)), f"{out}/incoming")
    accepted = validated.filter("accepted")
    fresh = L.absent_rows(accepted, stored, FACT_KEY, "da", materialized=True)
    inserted = L.earliest_per_key(fresh.select(*FACT_COLUMNS, "file_path", "line_no"), FACT_KEY,
                                  [F.col("file_path"), F.col("line_no")]).select(*FACT_COLUMNS).observe(
        added, F.count(F.lit(1)).alias("rows_inserted"))
    q_path, t_path = f"{out}/quarantine", f"{out}/stored_flows"
    write_parquet(validated.filter(~F.col("accepted")), q_path)
    # A small day goes to one file; a large one is split over several tasks.
    by_day = inserted.withColumn("day", F.to_date("da")).hint("rebalance", "day")
    written = write_and_read(spark, by_day, t_path, ["day"]).select(*FACT_COLUMNS)
    stats = {**read.get, **added.get}
    spark.createDataFrame([(stats["rows_read"], stats["rows_inserted"])],
                          "rows_read bigint, rows_inserted bigint").write.parquet(f"{out}/report")
    return LoadResult(written, t_path, q_path, stats)


def load_flow_csvs(spark: SparkSession, folder: str, now: str = DEFAULT_NOW) -> DataFrame:
    """All processed CSV rows reloaded into the deployed fact table."""
    rows = read_table(spark, folder, "flow_csv_rows")
    return load_csv_rows(spark, rows, _stored_flows(spark, folder), now).rows


def reload_csv_folder(spark: SparkSession, folder: str, start: str = "20260301", end: str = "20260331",
                      now: str = DEFAULT_NOW) -> DataFrame:
    """Whole job: reload the processed CSVs of a range of date folders."""
    rows = scan_flow_csvs(spark, folder, start, end)
    return load_csv_rows(spark, rows, _stored_flows(spark, folder), now).rows


def reload_csv_files(spark: SparkSession, root: str, stored: DataFrame, start: str | None = "20260301",
                     end: str | None = "20260331", now: str = DEFAULT_NOW) -> LoadResult:
    """Reload processed CSV files from a folder tree (``<root>/YYYYMMDD/<name>.csv``),
    reading each header layout by column name, into a fact table holding ``stored``."""
    from flowlake.sources.csv_folder import read_flow_csv_files
    return load_csv_rows(spark, read_flow_csv_files(spark, root, start, end), stored, now)


def latest_first() -> Column:
    """Order of repeated processed rows: the one fetched last, then the first by file and line."""
    return F.struct(F.coalesce(-F.unix_micros("fetched_at"), F.lit((1 << 63) - 1)), "file_path", "line_no")


def side_by_side(rows: DataFrame) -> DataFrame:
    """One row per day, branch and stock from typed processed rows: lots, amounts and prices per lot.

    Of repeated rows of a metric the first by ``latest_first`` counts.
    """
    values = [c.removesuffix("_lots") for c in QUANTITY_COLUMNS[:3]]

    def best(metric: str) -> Column:
        mine = F.col("metric_type") == metric
        row = F.struct("stock_name", *[F.col(f"{v}_{metric}") for v in values])
        return F.min_by(row, F.when(mine, latest_first())).alias(metric)

    merged = rows.groupBy("trade_date", "broker_code", "branch_code", "code").agg(best("lots"), best("amount"))
    per_lot = lambda side: F.col(f"amount.{side}_amount") / F.nullif(F.col(f"lots.{side}_lots"), F.lit(0))
    return merged.select(
        "trade_date", "broker_code", "branch_code", "code",
        F.when(F.col("lots").isNotNull(), F.col("lots.stock_name")).otherwise(F.col("amount.stock_name")).alias("stock_name"),
        *[f"{metric}.{v}_{metric}" for metric in ("lots", "amount") for v in values],
        per_lot("buy").alias("buy_amount_per_lot"), per_lot("sell").alias("sell_amount_per_lot"),
    )


def typed_csv_rows(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Single-day processed CSV rows of both metrics, typed; rows without a readable
    date or a code go to a quarantine under ``out``."""
    rows = read_table(spark, folder, "flow_csv_rows")
    rows = rows.filter(F.col("metric_type").isin("lots", "amount") & (T.is_blank("lookback_days") | (F.col("lookback_days") == "1")))
    typed = rows.select(
        "file_path", "line_no", "metric_type", F.to_date(T.parse_wall_clock("trade_date")).alias("trade_date"),
        "broker_code", "branch_code", T.ticker("stock_code").alias("code"), "stock_name",
        *[T.quantity_lenient(c).alias(c) for c in QUANTITY_COLUMNS], T.parse_instant("fetched_at").alias("fetched_at"),
    )
    broken = F.col("trade_date").isNull() | T.is_blank("broker_code") | T.is_blank("branch_code") | T.is_blank("code")
    typed = stage(spark, typed.withColumn("broken", broken), f"{out}/incoming")
    write_parquet(typed.filter("broken").drop("broken"), f"{out}/quarantine")
    return typed.filter("not broken").drop("broken")


def publish_flow_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """All processed CSV rows as one typed table with lots and amounts side by side,
    written by trade date under ``out`` beside the quarantine of unreadable rows."""
    out = out or run_folder(spark, "publish_flow_table")
    table = side_by_side(typed_csv_rows(spark, folder, out))
    return write_and_read(spark, table.hint("rebalance", "trade_date"), f"{out}/flows", ["trade_date"]).select(*table.columns)


# ----------------------------------------------------------- column cleaning

QUANTITY_COLUMNS = ["buy_lots", "sell_lots", "net_lots", "buy_amount", "sell_amount", "net_amount"]


def clean_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Each quantity cell of the processed rows under the four parsing modes."""
    rows = read_table(spark, folder, "flow_csv_rows").select("file_path", "line_no", *QUANTITY_COLUMNS)
    # Rows equal in (file_path, line_no) are copies: drop them before the six
    # cells of a row are unpivoted, so the shuffle carries each row once.
    rows = spread(rows, "file_path", "line_no").dropDuplicates(["file_path", "line_no"])
    cells = rows.select(
        "file_path", "line_no",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value_text"))
                            for c in QUANTITY_COLUMNS])).alias("q"),
    ).select("file_path", "line_no", "q.column", "q.value_text")
    v = F.col("value_text")
    return cells.select(
        "file_path", "line_no", "column", "value_text",
        T.quantity_strict(v).alias("strict"), T.quantity_strict_error(v).alias("strict_error"),
        T.quantity_lenient(v).alias("lenient"), T.quantity_truncating(v).alias("truncating"),
        T.quantity_zero_fill(v).alias("zero_fill"), T.quantity_zero_fill_error(v).alias("zero_fill_error"),
    )


def ticker_codes(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_table(spark, folder, "flow_csv_rows")
    codes = rows.select("stock_code").distinct()
    return codes.select("stock_code", T.ticker("stock_code").alias("ticker"))


def clean_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_table(spark, folder, "flow_csv_rows")
    texts = rows.select(F.explode(F.array("fetched_at", "trade_date")).alias("value_text"))
    texts = texts.filter(F.col("value_text").isNotNull()).distinct()
    return texts.select("value_text", T.parse_instant("value_text").alias("as_timestamp"),
                        T.parse_wall_clock("value_text").alias("as_ntz"))


def decode_branch_codes(spark: SparkSession, folder: str) -> DataFrame:
    a = read_table(spark, folder, "branch_rows").select(F.col("code2").alias("raw"))
    b = read_table(spark, folder, "stored_branches").select(F.col("branch_code_raw").alias("raw"))
    raws = a.unionByName(b).filter(F.col("raw").isNotNull()).distinct()
    return raws.select("raw", T.branch_code("raw").alias("branch_code"))


# ------------------------------------------------------- file mode and archive

FLOW_CSV_SCHEMA = StructType(FLOW_RECORD_SCHEMA.fields + [StructField("slug", StringType())])
WRITTEN_FLOW_SCHEMA = StructType(FLOW_CSV_SCHEMA.fields + [StructField("date_part", StringType())])
ARCHIVE_SCHEMA = StructType([
    StructField("slug", StringType()), StructField("url", StringType()),
    StructField("status_code", IntegerType()), StructField("fetched_at", TimestampType()),
    StructField("content", TABLE_SCHEMAS["landed_pages"]["content"].dataType),
    StructField("headers", TABLE_SCHEMAS["landed_pages"]["headers"].dataType),
    StructField("date_part", StringType()),
])


def latest_page_records(pages: DataFrame, brokers: DataFrame, branches: DataFrame) -> DataFrame:
    """Flow records of the latest fetch of each page key, with date_part and slug."""
    latest = P.latest_per_page_key(pages)
    return P.flow_records_from_pages(latest, brokers, branches, extra=("date_part", "slug"))


def read_flow_csv(spark: SparkSession, target: str, dates: Collection[str] | None = None) -> DataFrame:
    """The rows that count in the CSV folder ``target``: of all dates, or only of the folders of ``dates``."""
    folders = [folder for date, folder in newest_folders(spark, target, "date_part").items() if dates is None or date in dates]
    rows = read_csv(spark, folders, WRITTEN_FLOW_SCHEMA, basePath=target) if folders else spark.createDataFrame([], WRITTEN_FLOW_SCHEMA)
    return rows.select(*FLOW_COLUMNS, "date_part", "slug")


def publish_flow_csv(spark: SparkSession, records: DataFrame, target: str, pages: DataFrame | None = None) -> DataFrame:
    """Write flow records into the CSV folder ``target``, one sub-folder per trade
    date, replacing only the pages written again.

    A date that receives new pages is written again, as a new edition, from these
    and the rows of its other pages; all other dates are neither read nor written.
    ``pages`` (date_part, slug) names the pages of this run: those that no longer
    give rows lose their old ones. A date left without rows gets a file that holds
    only a header. Returns the rows of this run.
    """
    target = target.rstrip("/")
    work = work_folder(target)
    new = records.select(*FLOW_COLUMNS, "date_part", "slug")
    held = newest_folders(spark, target, "date_part")
    if not held:
        # A new folder: nothing to keep, written once.
        write_csv(new.hint("rebalance", "date_part"), f"{work}/edition", partition_by=["date_part"])
        publish_edition(spark, f"{work}/edition", target)
        return read_flow_csv(spark, target)
    write_csv(new, f"{work}/new", partition_by=["date_part"])
    new = read_csv(spark, f"{work}/new", WRITTEN_FLOW_SCHEMA).select(*new.columns)
    rewritten = new.select("date_part", "slug")
    rewritten = (rewritten if pages is None else rewritten.union(pages.select("date_part", "slug"))).distinct()
    # One value per calendar day at most.
    touched = {row.date_part for row in rewritten.select("date_part").distinct().collect()}
    kept = read_flow_csv(spark, target, touched).join(rewritten, ["date_part", "slug"], "left_anti").select(*new.columns)
    write_csv(new.unionByName(kept).hint("rebalance", "date_part"), f"{work}/edition", partition_by=["date_part"])
    for date in (touched & held.keys()) - partition_folders(spark, f"{work}/edition", "date_part").keys():
        write_csv(new.drop("date_part").limit(0), f"{work}/edition/date_part={date}")
    publish_edition(spark, f"{work}/edition", target)
    return new


def write_flow_csv_rows(spark: SparkSession, records: DataFrame, out: str) -> DataFrame:
    """Write records as CSV (header, 26 columns in order, then slug), one folder
    per trade date; returns the rows read back with the date folder as text."""
    return publish_flow_csv(spark, records, out)


def _page_inputs(spark: SparkSession, folder: str):
    landed = read_table(spark, folder, "landed_pages")
    return landed, read_table(spark, folder, "stored_brokers"), read_table(spark, folder, "stored_branches")


def write_flow_csv(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Flow CSVs of the latest fetch of each page key, grouped by trade date.

    With an existing ``target`` folder, only the pages written again are
    replaced; by default the output goes to a fresh run folder.
    """
    landed, brokers, branches = _page_inputs(spark, folder)
    out = run_folder(spark, "write_flow_csv")
    pages = P.page_rows(landed)
    if target is None:
        return publish_flow_csv(spark, latest_page_records(pages, brokers, branches), f"{out}/processed")
    pages = write_and_read(spark, P.latest_per_page_key(pages), f"{out}/pages")
    return publish_flow_csv(spark, latest_page_records(pages, brokers, branches), target, pages)


def archive_pages(landed: DataFrame) -> DataFrame:
    """Latest landed bytes of each page key (failed and empty pages included)."""
    keyed = P.with_page_keys(P.with_header_fields(P.decode_pages_all(landed)))
    return latest_bytes(keyed.filter(F.col("text").isNotNull()).drop("text"))


def latest_bytes(keyed: DataFrame) -> DataFrame:
    """The latest fetch of each page key (ties: larger url)."""
    best = keyed.groupBy("date_part", "slug").agg(
        F.max_by(F.struct("url", "status_code", "fetched_at", "content", "headers"),
                 F.struct("fetched_at", "url")).alias("p"))
    return best.select("date_part", "slug", "p.url", "p.status_code", "p.fetched_at", "p.content", "p.headers")


def store_archive(spark: SparkSession, archive: DataFrame, out: str) -> None:
    """Write archived pages by date. If ``out`` holds pages already, only the dates of
    these are written again, and of pages with the same key the one fetched last stays."""
    work = work_folder(out)
    if newest_folders(spark, out, "date_part"):
        new = write_and_read(spark, archive, f"{work}/new")
        # One value per calendar day at most.
        touched = {row.date_part for row in new.select("date_part").distinct().collect()}
        archive = latest_bytes(new.unionByName(read_archive(spark, out, touched)))
    write_parquet(archive.hint("rebalance", "date_part"), f"{work}/edition", partition_by=["date_part"])
    publish_edition(spark, f"{work}/edition", out)


def archive_raw_pages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store the original bytes of every landed page by date and page key, in a new archive or in that at ``out``."""
    out = (out or run_folder(spark, "archive_raw_pages")).rstrip("/")
    store_archive(spark, archive_pages(read_table(spark, folder, "landed_pages")), out)
    return read_archive(spark, out).drop("headers")


def read_archive(spark: SparkSession, path: str, dates: Collection[str] | None = None) -> DataFrame:
    """The raw page archive, or only the given dates of it, read with its fixed schema (the date folder stays text)."""
    pages = read_newest(spark, path, "date_part", ARCHIVE_SCHEMA, dates)
    return pages.select("date_part", "slug", "url", "status_code", "fetched_at", "content", "headers")


def reparse_archive(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Parse the archive again and replace the flow CSV output of every archived
    page in ``target``; pages that now fail go to the quarantine and lose their rows."""
    out = run_folder(spark, "reparse_archive")
    archive_raw_pages(spark, folder, f"{out}/archive")
    archive = read_archive(spark, f"{out}/archive")
    _, brokers, branches = _page_inputs(spark, folder)
    pages = P.page_rows(archive.select("url", "status_code", "headers", "content", "fetched_at"))
    pages = write_and_read(spark, pages, f"{out}/pages")
    write_parquet(pages.filter(F.col("status").isin("parse_error", "fetch_error"))
                  .select("url", "fetched_at", "status", "error"), f"{out}/quarantine")
    records = latest_page_records(pages, brokers, branches)
    return publish_flow_csv(spark, records, target or f"{out}/processed", archive)


def scrape_to_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job, file mode: flow CSVs by trade date, the raw page archive, a
    quarantine of failed pages and the run counters."""
    from flowlake.operators.backfill import run_stats_of
    out = run_folder(spark, "scrape_to_csv")
    landed, brokers, branches = _page_inputs(spark, folder)
    pages = write_and_read(spark, P.page_rows(landed), f"{out}/pages")
    store_archive(spark, archive_pages(landed), f"{out}/raw")
    write_parquet(pages.filter(F.col("status").isin("parse_error", "fetch_error"))
                  .select("url", "fetched_at", "status_code", "status", "error").distinct(), f"{out}/quarantine")
    write_parquet(run_stats_of(P.distinct_pages(pages)), f"{out}/run_stats")
    records = latest_page_records(pages, brokers, branches)
    return write_flow_csv_rows(spark, records, f"{out}/processed")

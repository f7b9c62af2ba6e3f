"""Repairs of the fact table: numbers that were published again, and branches without data."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from flowlake.functions import text as T
from flowlake.operators import backfill as B
from flowlake.operators import loading as L
from flowlake.operators import pages as P
from flowlake.operators import targets as TG
from flowlake.plans.loads import DEFAULT_NOW, checked_flows, csv_folder_day
from flowlake.plans.pages import flow_records
from flowlake.plans.targets import BASE_URL
from flowlake.schemas import FACT_COLUMNS, FACT_KEY, TABLE_SCHEMAS
from flowlake.session import run_folder
from flowlake.sinks.editions import newest_folders, publish_edition, read_newest, work_folder
from flowlake.sinks.files import write_and_read, write_parquet
from flowlake.sources.tables import read_table

LOTS = ["buy_lots", "sell_lots", "net_lots"]
DAILY_FLOWS = StructType([*TABLE_SCHEMAS["stored_flows"].fields, StructField("day", DateType())])


def latest_flows(accepted: DataFrame) -> DataFrame:
    """One row per key of the fact table: the one fetched last, then the first by URL, side and rank."""
    _, *rest = L.record_order()
    latest_first = [-F.unix_micros("fetched_ts"), *rest]
    rows = accepted.select(*FACT_COLUMNS, "fetched_ts", "rank_side", "rank_order")
    return L.earliest_per_key(rows, FACT_KEY, latest_first).select(*FACT_COLUMNS)


def corrections(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Stored keys that were fetched again later with other numbers: the key, ``old`` lots and the ``new`` row."""
    old = stored.select(*FACT_KEY, F.struct("fetched_at", *LOTS).alias("old"))
    new = latest.select(*FACT_KEY, F.struct(*[c for c in FACT_COLUMNS if c not in FACT_KEY]).alias("new"))
    later = F.col("old.fetched_at").isNull() | (F.col("new.fetched_at") > F.col("old.fetched_at"))
    changed = reduce(Column.__or__, [~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in LOTS])
    return new.join(old, FACT_KEY).where(later & changed).dropDuplicates(FACT_KEY)


def flow_table(spark: SparkSession, out: str, days: Collection[str] | None = None) -> DataFrame:
    """The corrected fact table of ``correct_flows``, or only the given days of it."""
    return read_newest(spark, f"{out}/stored_flows", "day", DAILY_FLOWS, days)


def publish_days(spark: SparkSession, flows: DataFrame, table: str) -> None:
    """Write whole days of flows as the newest edition of ``table``."""
    made = f"{work_folder(table)}/edition"
    write_parquet(flows.withColumn("day", F.to_date("da")).hint("rebalance", "day"), made, ["day"])
    publish_edition(spark, made, table)


def correct_flows(spark: SparkSession, folder: str, now: str = DEFAULT_NOW, out: str | None = None) -> DataFrame:
    """Replace stored flows whose page was fetched again later with other numbers.

    Loads only add missing keys, so a page that the exchange corrected never
    reaches the table through them. The first run lays the stored flows out by day
    under ``out``; from then on only days with a corrected row are written again. A
    corrected row keeps its creation time. Returns the old and new numbers.
    """
    out = out or run_folder(spark, "correct_flows")
    table = f"{out}/stored_flows"
    if not newest_folders(spark, table, "day"):
        publish_days(spark, read_table(spark, folder, "stored_flows"), table)
    work = work_folder(out)
    incoming = write_and_read(spark, checked_flows(flow_records(spark, folder), now), f"{work}/incoming")
    latest = latest_flows(incoming.where("accepted"))
    found = write_and_read(spark, corrections(flow_table(spark, out), latest), f"{work}/corrections")
    # One value per calendar day at most.
    days = {row.day for row in found.select(F.to_date("da").cast("string").alias("day")).distinct().collect()}
    if days:
        fixed = flow_table(spark, out, days).join(found.select(*FACT_KEY, "new"), FACT_KEY, "left").select(*[
            F.col(c) if c in FACT_KEY or c == "created_at"
            else F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c)
            for c in FACT_COLUMNS
        ])
        publish_days(spark, fixed, table)
    return found.select(*FACT_KEY, *[F.col(f"old.{c}").alias(f"old_{c}") for c in LOTS],
                        *[F.col(f"new.{c}").alias(f"new_{c}") for c in LOTS], "new.source_url", "new.fetched_at")


def branch_days(branches: DataFrame, flows: DataFrame) -> DataFrame:
    """Every branch with codes on every market day, the days on which anything is stored."""
    days = flows.select(F.to_date("da").alias("trade_date")).distinct()
    first, last = days.agg(F.min("trade_date"), F.max("trade_date")).first()
    calendar = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    codes = TG.with_codes(branches).select("broker_code", "branch_code_raw", T.branch_code("branch_code_raw").alias("branch_code"))
    # One row per calendar day at most.
    return codes.withColumn("trade_date", F.explode(calendar)).join(F.broadcast(days), "trade_date", "left_semi")


def last_fetches(landed: DataFrame, wanted: DataFrame) -> DataFrame:
    """Status and time of the latest fetch of each wanted branch, day and metric: only those pages are parsed.

    Without a ``metric_type``, pages of lots are wanted.
    """
    if "metric_type" not in wanted.columns:
        wanted = wanted.withColumn("metric_type", F.lit("lots"))
    key = ["trade_date", "metric_type", "broker_code", "branch_code_raw"]
    param = {name: T.query_param("url", name) for name in "abcdef"}
    metric = F.when(param["c"] == "E", "lots").when(param["c"] == "B", "amount")
    single_day = metric.isNotNull() & (param["e"] == param["f"]) & (F.coalesce(param["d"], F.lit("1")) == "1")
    asked = landed.where(single_day).select(
        param["e"].try_cast("date").alias("trade_date"), metric.alias("metric_type"), param["a"].alias("broker_code"),
        param["b"].alias("branch_code_raw"), "url", "fetched_at")
    latest = asked.join(wanted, key, "left_semi").groupBy(*key).agg(F.max(F.struct("fetched_at", "url")).alias("last"))
    latest = latest.select(*key, "last.*")
    pages = P.page_table(landed.join(latest, ["url", "fetched_at"], "left_semi")).select("url", "fetched_at", "status")
    return latest.join(pages, ["url", "fetched_at"]).select(
        *key, F.col("status").alias("last_status"), F.col("fetched_at").alias("last_fetched_at"))


def repair_gaps(spark: SparkSession, folder: str, base_url: str = BASE_URL, out: str | None = None) -> DataFrame:
    """Branches without data on a market day, and whether to load their page or fetch it.

    A day counts as done once any branch has data, which hides the branches that
    failed. A page that says there were no trades is no gap. The URLs to fetch are
    written as target lists, one per day.
    """
    out = out or run_folder(spark, "repair_gaps")
    flows = read_table(spark, folder, "stored_flows")
    held = flows.select(F.to_date("da").alias("trade_date"), "broker_code", "branch_code").distinct()
    missing = branch_days(read_table(spark, folder, "stored_branches"), flows).join(held, held.columns, "left_anti")
    missing = write_and_read(spark, missing, f"{out}/missing")
    key = ["trade_date", "broker_code", "branch_code_raw"]
    gaps = missing.join(last_fetches(read_table(spark, folder, "landed_pages"), missing), key, "left")
    day = F.date_format("trade_date", "yyyy-MM-dd")
    gaps = gaps.where(~F.col("last_status").eqNullSafe(F.lit("empty"))).select(
        *key, "branch_code", F.when(F.col("last_status") == "ok", "load").otherwise("fetch").alias("action"),
        TG.target_url(base_url, F.col("broker_code"), F.col("branch_code_raw"), F.lit("lots"), day, day).alias("url"),
        "last_status", "last_fetched_at")
    gaps = write_and_read(spark, gaps, f"{out}/gaps")
    # A list holds one URL per branch of the directory at most.
    lists = gaps.where("action = 'fetch'").groupBy("trade_date").agg(F.to_json(F.sort_array(F.collect_list("url"))).alias("body"))
    write_parquet(lists.select(F.unix_date("trade_date").cast("bigint").alias("list_id"),
                               F.concat(F.lit("gaps-"), day, F.lit(".json")).alias("file_name"), "body"), f"{out}/target_lists.parquet")
    return gaps


def loaded_branches(csv_rows: DataFrame) -> DataFrame:
    """Day, metric and branch of every single-day page that processed CSVs hold."""
    day = F.try_to_date(csv_folder_day(), "yyyyMMdd")
    single_day = T.is_blank("lookback_days") | (F.col("lookback_days") == "1")
    return csv_rows.where(single_day).select(day.alias("trade_date"), "metric_type", "broker_code", "branch_code_raw").distinct()


def branch_completeness(spark: SparkSession, folder: str, start: str = "2025-11-03", end: str = "2026-04-10",
                        metrics: tuple[str, ...] = ("lots", "amount"), out: str | None = None) -> DataFrame:
    """How many branches are really done on each weekday, per metric, beside what the ledger says.

    A branch is loaded if the processed CSVs hold it; otherwise its page fetched
    last tells whether it is to load, empty or failed, and without one it is missing.
    The branches still to do are written under ``out``.
    """
    out = out or run_folder(spark, "branch_completeness")
    key = ["trade_date", "metric_type", "broker_code", "branch_code_raw"]
    days = F.array(*map(F.lit, TG.weekdays(start, end)))
    branches = TG.with_codes(read_table(spark, folder, "stored_branches"))
    branches = write_and_read(spark, branches, f"{out}/branches")
    # Each branch makes its own days; the joins spread them.
    grid = branches.withColumn("trade_date", F.explode(days)).withColumn("metric_type", F.explode(F.array(*map(F.lit, metrics))))
    open_ = grid.join(loaded_branches(read_table(spark, folder, "flow_csv_rows")), key, "left_anti")
    open_ = write_and_read(spark, open_, f"{out}/open")
    fetched = last_fetches(read_table(spark, folder, "landed_pages"), open_)
    status = F.col("last_status")
    state = F.when(status.isNull(), "missing").when(status == "ok", "to_load").when(status == "empty", "empty").otherwise("failed")
    states = write_and_read(spark, open_.join(fetched, key, "left").select(*key, state.alias("state")), f"{out}/states")
    write_parquet(states.where("state <> 'empty'"), f"{out}/to_do")
    names = ["to_load", "empty", "failed", "missing"]
    counts = states.groupBy("trade_date", "metric_type").agg(*[F.count_if(F.col("state") == name).alias(name) for name in names])
    ledger = B.fold_ledger(B.events_per_metric(read_table(spark, folder, "day_events"), metrics))
    calendar = spark.range(1).select(F.explode(days).alias("trade_date")).withColumn("metric_type", F.explode(F.array(*map(F.lit, metrics))))
    # One row per weekday and metric from here on.
    per_day = calendar.join(counts, ["trade_date", "metric_type"], "left").join(
        ledger.select("trade_date", "metric_type", "completed_at"), ["trade_date", "metric_type"], "left").fillna(0, names)
    total = F.lit(branches.count())
    return per_day.select(
        "trade_date", "metric_type", total.alias("branches"), (total - sum(map(F.col, names))).alias("loaded"), *names,
        (F.col("to_load") + F.col("failed") + F.col("missing") == 0).alias("complete"), F.col("completed_at").isNotNull().alias("recorded"))

"""Backfill jobs: run counters, day outcomes, the day ledger and planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlake.functions import text as T
from flowlake.operators import backfill as B
from flowlake.operators import pages as P
from flowlake.plans import loads
from flowlake.session import run_folder
from flowlake.sinks.files import write_and_read, write_parquet
from flowlake.sources.tables import read_table

# The range of trading days the tables cover, and the backfill defaults.
HISTORY_START = "2025-11-03"
HISTORY_END = "2026-04-10"
PLAN_START = "2026-03-02"
AS_OF = "2026-04-10"
RETRY_DAYS = 30
NO_DATA_DAYS = 30


def read_run_logs(spark: SparkSession, folder: str) -> DataFrame:
    return B.read_run_logs(read_table(spark, folder, "run_logs"))


def run_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Page counters and exit code of each ingestion run (UTC day of the fetch)."""
    return B.run_stats_of(P.page_table(read_table(spark, folder, "landed_pages")))


def outputs_per_day(spark: SparkSession, folder: str, start: str = HISTORY_START,
                    end: str = HISTORY_END) -> DataFrame:
    return B.outputs_per_day(spark, read_table(spark, folder, "flow_csv_rows"), start, end)


def classify_days(spark: SparkSession, folder: str) -> DataFrame:
    runs = read_table(spark, folder, "run_logs").select("run_id", "trade_date", "exit_code")
    counters = B.read_run_logs(read_table(spark, folder, "run_logs"))
    outputs = B.outputs_by_day(read_table(spark, folder, "flow_csv_rows"))
    return B.classify_days(runs, counters, outputs)


def ledger_state(spark: SparkSession, folder: str) -> DataFrame:
    return B.fold_ledger(read_table(spark, folder, "day_events"))


def late_data_retry(spark: SparkSession, folder: str, as_of: str = AS_OF, retry_days: int = RETRY_DAYS) -> DataFrame:
    return B.late_data_retry(ledger_state(spark, folder), as_of, retry_days)


def plan_backfill_rows(spark: SparkSession, folder: str, start: str = PLAN_START, end: str = HISTORY_END,
                       **options) -> DataFrame:
    return B.plan_backfill(spark, read_table(spark, folder, "day_events"),
                           read_table(spark, folder, "flow_csv_rows"), start, end, **options)


def plan_backfill(spark: SparkSession, folder: str, start: str = PLAN_START, end: str = HISTORY_END,
                  now: str = "2026-04-11 00:00:00", out: str | None = None, **options) -> DataFrame:
    """An action per weekday and metric. Days skipped for existing output are
    recorded as completed: the events are appended to a new ledger segment under
    ``out`` (earlier events are never rewritten)."""
    out = out or run_folder(spark, "plan_backfill")
    plan = write_and_read(spark, plan_backfill_rows(spark, folder, start, end, **options), f"{out}/plan")
    events = read_table(spark, folder, "day_events")
    write_parquet(skip_existing_events(plan, events, read_table(spark, folder, "flow_csv_rows"), now), f"{out}/day_events")
    return plan


def skip_existing_events(plan: DataFrame, events: DataFrame, csv_rows: DataFrame, now: str) -> DataFrame:
    """Ledger events that record each skip_existing day and metric as completed.

    They carry the number of files found; without it the next plan would take the day for an empty one.
    """
    base = events.agg(F.max("event_id").alias("_m"))
    skipped = plan.filter(F.col("action") == "skip_existing").join(base, how="left")
    skipped = skipped.join(B.metric_outputs(csv_rows), ["trade_date", "metric_type"], "left")
    # One row per skipped day and metric: the numbering window is bounded by the calendar.
    event_id = F.coalesce("_m", F.lit(0)) + F.row_number().over(Window.orderBy("trade_date", "metric_type"))
    return skipped.select(
        event_id.cast("bigint").alias("event_id"), "trade_date", "metric_type",
        F.lit("completed").alias("kind"), T.utc_instant(now).alias("event_at"), F.lit(0).alias("exit_code"),
        F.lit("skip_existing").alias("source"), "csv_count",
        *[F.lit(None).cast("bigint").alias(c) for c in
          ["page_successes", "non_empty_pages", "empty_pages", "page_failures", "db_failures",
           "db_rows_attempted", "db_rows_inserted", "db_successes"]],
        F.lit(None).cast("string").alias("error"),
    ).select(*events.columns)


def _latest_day_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    runs = read_table(spark, folder, "run_logs")
    latest = B.latest_run_per_day(runs)
    outcomes = classify_days(spark, folder)
    return latest.join(outcomes.select("run_id", "outcome"), "run_id").select("trade_date", "outcome")


def backfill_summary(spark: SparkSession, folder: str) -> DataFrame:
    return B.backfill_summary(plan_backfill_rows(spark, folder), _latest_day_outcomes(spark, folder))


def no_data_cutoff(spark: SparkSession, folder: str, start: str = HISTORY_START, end: str = HISTORY_END,
                   n: int = NO_DATA_DAYS) -> DataFrame:
    """Where history ends: the first run of ``n`` days without processed outputs."""
    days = B.outputs_by_day(read_table(spark, folder, "flow_csv_rows")).filter(F.col("outputs") > 0)
    return B.no_data_cutoff(spark, days.select("day"), start, end, n)


# ------------------------------------------------------------- whole jobs

def _requested_day() -> F.Column:
    return T.query_param("url", "e").try_cast("date")


def _requested_metric() -> F.Column:
    c = T.query_param(F.col("url"), "c")
    return F.when(c == "E", "lots").when(c == "B", "amount")


def day_results(pages: DataFrame) -> DataFrame:
    """Per requested day and metric (URL parameters e and c, so that holidays
    without a page date still count): the counters of a run and its outcome."""
    s = F.col("status")
    per_day = pages.groupBy(_requested_day().alias("trade_date"), _requested_metric().alias("metric_type")).agg(
        F.count_if(s.isin("ok", "empty")).cast("bigint").alias("page_successes"),
        F.count_if((s == "ok") & B.has_records(F.col("rank_tables"))).cast("bigint").alias("non_empty_pages"),
        F.count_if(s == "empty").cast("bigint").alias("empty_pages"),
        F.count_if(s.isin("parse_error", "fetch_error")).cast("bigint").alias("page_failures"),
    )
    outcome = (F.when(F.col("non_empty_pages") > 0, "success")
               .when(F.col("page_failures") == 0, "empty").otherwise("failed"))
    return per_day.withColumn("outcome", outcome)


def _load_pages(spark: SparkSession, folder: str, pages: DataFrame, now: str, out: str) -> DataFrame:
    """The flows of parsed pages, loaded into a new table keyed by day, branch, stock and metric."""
    brokers, branches = read_table(spark, folder, "stored_brokers"), read_table(spark, folder, "stored_branches")
    return loads.load_records_by_metric(spark, P.flow_records_from_pages(pages, brokers, branches), None, now, out).rows


def backfill_days(spark: SparkSession, folder: str, start: str = PLAN_START, end: str = HISTORY_END,
                  now: str = "2026-04-11 00:00:00") -> DataFrame:
    """Whole job: plan the weekdays, load the planned days from their landed pages,
    classify each day, append the outcomes to the ledger and summarize.

    Returns the ledger state after the run. The loaded flows, the new events, the
    ledger and the summary are written to a fresh run folder; earlier events are
    never erased.
    """
    out = run_folder(spark, "backfill_days")
    events = read_table(spark, folder, "day_events")
    plan = write_and_read(spark, plan_backfill_rows(spark, folder, start, end), f"{out}/plan")
    todo = plan.filter(F.col("action").isin("fetch", "retry_empty"))
    todo = todo.select("trade_date", "metric_type")
    pages = write_and_read(spark, P.page_table(read_table(spark, folder, "landed_pages")), f"{out}/pages")
    planned = todo.select(F.col("trade_date").alias("day"), F.col("metric_type").alias("metric"))
    asked = (_requested_day() == F.col("day")) & (_requested_metric() == F.col("metric"))
    _load_pages(spark, folder, pages.join(planned, asked, "left_semi"), now, f"{out}/load")
    results = day_results(pages).join(todo, ["trade_date", "metric_type"], "right")
    results = results.withColumn("outcome", F.coalesce("outcome", F.lit("failed")))
    ts = T.utc_instant(now)
    ran = results.select(
        F.lit(None).cast("bigint").alias("event_id"), "trade_date", "metric_type",
        F.when(F.col("outcome") == "failed", "failed").otherwise("completed").alias("kind"),
        ts.alias("event_at"), F.when(F.col("outcome") == "failed", 1).otherwise(0).alias("exit_code"),
        F.lit("backfill_days").alias("source"), F.lit(None).cast("bigint").alias("csv_count"),
        F.coalesce("page_successes", F.lit(0)).alias("page_successes"),
        F.coalesce("non_empty_pages", F.lit(0)).alias("non_empty_pages"),
        F.coalesce("empty_pages", F.lit(0)).alias("empty_pages"),
        F.coalesce("page_failures", F.lit(0)).alias("page_failures"),
        *[F.lit(None).cast("bigint").alias(c) for c in
          ["db_failures", "db_rows_attempted", "db_rows_inserted", "db_successes"]],
        F.when(F.col("outcome") == "failed", F.lit("no page with data")).alias("error"),
    )
    skipped = skip_existing_events(plan, events, read_table(spark, folder, "flow_csv_rows"), now)
    unnumbered = ran.select(*events.columns).unionByName(skipped).drop("event_id")
    base_id = events.agg(F.max("event_id").alias("_m"))
    # One row per planned day and metric: the numbering window is bounded by the calendar.
    order = Window.orderBy("trade_date", "metric_type", "source")
    new_events = unnumbered.join(base_id, how="left").withColumn(
        "event_id", (F.coalesce("_m", F.lit(0)) + F.row_number().over(order)).cast("bigint"))
    written_events = write_and_read(spark, new_events.select(*events.columns), f"{out}/new_events")
    ledger = write_and_read(spark, B.fold_ledger(events.unionByName(written_events)), f"{out}/ledger")
    o = F.col("outcome")
    per_day = results.groupBy("trade_date").agg(
        F.when(F.count_if(o == "success") > 0, "success").when(F.count_if(o == "empty") > 0, "empty")
        .otherwise("failed").alias("outcome"))
    write_parquet(B.backfill_summary(plan, per_day), f"{out}/summary")
    return ledger


def backward_backfill(spark: SparkSession, folder: str, end: str = HISTORY_END, start: str = HISTORY_START,
                      n: int = NO_DATA_DAYS, now: str = "2026-04-11 00:00:00") -> DataFrame:
    """Whole job: walk back from ``end`` and load history until ``n`` consecutive
    days without data. A day has data when it has processed outputs or a landed
    page with flow records; the days from the cutoff (or ``start``) to ``end``
    are then loaded from the landed pages. Returns rows loaded per day and metric."""
    out = run_folder(spark, "backward_backfill")
    csv_days = B.outputs_by_day(read_table(spark, folder, "flow_csv_rows")).filter(F.col("outputs") > 0).select("day")
    pages = write_and_read(spark, P.page_table(read_table(spark, folder, "landed_pages")), f"{out}/pages")
    page_days = pages.filter((F.col("status") == "ok") & B.has_records(F.col("rank_tables"))).select(
        _requested_day().alias("day"))
    days = csv_days.unionByName(page_days).filter(F.col("day").isNotNull()).distinct()
    cutoff = B.no_data_cutoff(spark, days, start, end, n)
    first = cutoff.select(F.coalesce("cutoff_date", F.to_date(F.lit(start)))).first()
    in_range = pages.filter(F.col("trade_date").between(F.lit(first[0] if first else start).cast("date"), F.lit(end).cast("date")))
    loaded = _load_pages(spark, folder, in_range, now, f"{out}/load")
    return loaded.groupBy("trade_date", "metric_type").agg(F.count("*").alias("rows_loaded"))

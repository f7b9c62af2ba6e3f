"""Backfill bookkeeping: run counters, day outcomes, the day ledger, planning
and where history ends.

All of it is grouping and windows over small per-day tables; the inputs that
grow with the data (landed pages, processed CSV rows) are reduced to per-day
counts by an aggregation with a map-side step before anything else happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlake.functions import text as T
from flowlake.schemas import LEDGER_COUNTERS

# A counter pair on a log line: lower-case name, '=', digits.
_COUNTER = r"([a-z_]+)=([0-9]+)"
FINISHED = "Finished."


# ------------------------------------------------------------------ run logs

def read_run_logs(logs: DataFrame) -> DataFrame:
    """(run_id, name, value) from each run's first ``Finished.`` line with counters.

    Narrow: the line is found and its pairs read with array functions on the
    row; a name repeated on the line keeps its last value; digits beyond a bigint give NULL.
    """
    lines = F.split(F.col("output"), r"\r?\n")
    final = F.get(F.filter(lines, lambda l: l.contains(FINISHED) & l.rlike(_COUNTER)), 0)
    with_line = logs.select("run_id", final.alias("line")).filter(F.col("line").isNotNull())
    pairs = with_line.select(
        "run_id",
        F.arrays_zip(F.regexp_extract_all("line", F.lit(_COUNTER), 1).alias("name"),
                     F.regexp_extract_all("line", F.lit(_COUNTER), 2).alias("value")).alias("pairs"),
    )
    names = F.array_distinct(F.transform("pairs", lambda p: p["name"]))
    last = F.transform(
        names,
        lambda n: F.struct(
            n.alias("name"),
            F.element_at(F.filter("pairs", lambda p: p["name"] == n), -1)["value"].alias("value"),
        ),
    )
    out = pairs.select("run_id", F.explode(last).alias("c"))
    return out.select("run_id", F.col("c.name").alias("name"), F.col("c.value").try_cast("bigint").alias("value"))


def run_counters(counters: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per run with the named counters as columns (NULL when absent)."""
    return counters.groupBy("run_id").agg(
        *[F.max(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in names]
    )


# ----------------------------------------------------------------- run stats

def has_records(rank_tables: Column) -> Column:
    return F.coalesce(F.exists(rank_tables, lambda t: F.size(t["kept"]) > 0), F.lit(False))


def run_stats_of(pages: DataFrame) -> DataFrame:
    """Page counters and exit code per run (the UTC day of fetched_at)."""
    s = F.col("status")
    stats = pages.groupBy(T.utc_date("fetched_at").alias("run_day")).agg(
        F.count_if(s.isin("ok", "empty")).alias("page_successes"),
        F.count_if((s == "ok") & has_records(F.col("rank_tables"))).alias("non_empty_pages"),
        F.count_if(s == "empty").alias("empty_pages"),
        F.count_if(s.isin("parse_error", "fetch_error")).alias("page_failures"),
    )
    return stats.select(
        "run_day", *[F.col(c).cast("bigint").alias(c) for c in
                     ["page_successes", "non_empty_pages", "empty_pages", "page_failures"]],
        F.when(F.col("page_failures") > 0, 1).otherwise(0).cast("int").alias("exit_code"),
    )


# ------------------------------------------------------------ calendar, outputs

def weekday_calendar(spark, start: str, end: str) -> DataFrame:
    """Monday-to-Friday dates in an inclusive range; a reversed range gives none."""
    days = F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    guarded = F.when(F.to_date(F.lit(start)) <= F.to_date(F.lit(end)), days).otherwise(F.array().cast("array<date>"))
    df = spark.range(1).select(F.explode(guarded).alias("trade_date"))
    return df.filter(F.weekday("trade_date") < 5)


def calendar_days(spark, start: str, end: str) -> DataFrame:
    days = F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    guarded = F.when(F.to_date(F.lit(start)) <= F.to_date(F.lit(end)), days).otherwise(F.array().cast("array<date>"))
    return spark.range(1).select(F.explode(guarded).alias("day"))


_CSV_PATH = r"^data/processed/([0-9]{8})/[^/]+\.csv$"


def outputs_by_day(csv_rows: DataFrame) -> DataFrame:
    """(day, outputs): distinct processed CSV files per date folder."""
    folder = F.regexp_extract("file_path", _CSV_PATH, 1)
    files = csv_rows.select(F.try_to_date(folder, "yyyyMMdd").alias("day"), "file_path").filter("day is not null")
    return files.groupBy("day").agg(
        F.count_distinct("file_path").alias("outputs"))


def outputs_per_day(spark, csv_rows: DataFrame, start: str, end: str) -> DataFrame:
    cal = weekday_calendar(spark, start, end)
    counts = outputs_by_day(csv_rows)
    return cal.join(counts, cal["trade_date"] == counts["day"], "left").select(
        "trade_date", F.coalesce("outputs", F.lit(0)).cast("bigint").alias("outputs"))


def metric_outputs(csv_rows: DataFrame) -> DataFrame:
    """(trade_date, metric_type, csv_count): processed files that hold the metric's rows."""
    folder = F.regexp_extract("file_path", _CSV_PATH, 1)
    days = csv_rows.select(F.try_to_date(folder, "yyyyMMdd").alias("trade_date"), "metric_type", "file_path")
    return days.filter("trade_date is not null").groupBy("trade_date", "metric_type").agg(
        F.count_distinct("file_path").alias("csv_count"))


# ---------------------------------------------------------------- classify

def classify_days(runs: DataFrame, counters: DataFrame, outputs: DataFrame) -> DataFrame:
    """One outcome per run: first match, timeout → failed; CSV outputs → success;
    non-empty pages (database mode) → success; exit 0 → empty; else failed.
    A success with page or database failures is partial."""
    names = ["non_empty_pages", "db_successes", "page_failures", "failures", "db_failures"]
    c = run_counters(counters, names)
    joined = runs.join(c, "run_id", "left").join(outputs.withColumnRenamed("day", "trade_date"), "trade_date", "left")
    csv_count = F.coalesce("outputs", F.lit(0))
    non_empty = F.coalesce("non_empty_pages", "db_successes", F.lit(0))
    page_failures = F.coalesce("page_failures", "failures", F.lit(0))
    db_failures = F.coalesce("db_failures", F.lit(0))
    outcome = (
        F.when(F.col("exit_code").isNull(), "failed")
        .when(csv_count > 0, "success")
        .when(non_empty > 0, "success")
        .when(F.col("exit_code") == 0, "empty")
        .otherwise("failed")
    )
    return joined.select(
        "run_id", "trade_date", outcome.alias("outcome"),
        ((outcome == "success") & ((page_failures > 0) | (db_failures > 0))).alias("partial"),
    )


# ------------------------------------------------------------------ ledger

def fold_ledger(events: DataFrame, keys: Sequence[str] = ("trade_date", "metric_type")) -> DataFrame:
    """Current state per key of an append-only ledger.

    Events are ordered by (event_at, event_id). The last completion gives
    completed_at and its counters; the last failure counts only if it comes after
    the last completion. One aggregation: the partial step folds each task's
    events before the shuffle.
    """
    order = F.struct("event_at", "event_id")
    done = F.col("kind") == "completed"
    failed = F.col("kind") == "failed"
    folded = events.groupBy(*keys).agg(
        F.max_by(F.when(done, F.struct("event_at", *LEDGER_COUNTERS)), F.when(done, order)).alias("c"),
        F.max(F.when(done, order)).alias("c_ord"),
        F.max_by(F.when(failed, F.struct("event_at", "error")), F.when(failed, order)).alias("f"),
        F.max(F.when(failed, order)).alias("f_ord"),
    )
    live = F.col("f_ord").isNotNull() & (F.col("c_ord").isNull() | (F.col("f_ord") > F.col("c_ord")))
    return folded.select(
        *keys,
        F.col("c.event_at").alias("completed_at"),
        F.when(live, F.col("f.event_at")).alias("failed_at"),
        F.when(live, F.col("f.error")).alias("error"),
        *[F.col(f"c.{n}").alias(n) for n in LEDGER_COUNTERS],
    )


def late_data_retry(ledger: DataFrame, as_of: str, retry_days: int) -> DataFrame:
    """Completed days with no data that are recent enough to be fetched again."""
    age = F.datediff(F.to_date(F.lit(as_of)), F.col("trade_date"))
    empty = (
        (F.coalesce("csv_count", F.lit(0)) == 0)
        & (F.coalesce("non_empty_pages", F.lit(0)) == 0)
        & (F.coalesce("db_successes", F.lit(0)) == 0)
    )
    return ledger.filter(F.col("completed_at").isNotNull() & empty & (age <= retry_days)).select(
        "trade_date", "metric_type", age.cast("int").alias("age_days"))


def events_per_metric(events: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Events keyed by metric: a date-only event (NULL metric) counts for every metric."""
    all_metrics = F.array(*[F.lit(m) for m in metrics])
    m = F.when(F.col("metric_type").isNull(), all_metrics).otherwise(F.array("metric_type"))
    return events.withColumn("metric_type", F.explode(m)).filter(F.col("metric_type").isin(*metrics))


def plan_backfill(spark, events: DataFrame, csv_rows: DataFrame, start: str, end: str,
                  metrics: Sequence[str] = ("lots", "amount"), resume: bool = True,
                  retry_failed: bool = False, skip_existing: bool = True,
                  as_of: str = "2026-04-10", retry_days: int = 30, retry_partial: bool = False) -> DataFrame:
    """An action for each weekday and metric, first match wins: retry_empty,
    skip_progress (completed, or failed without retry), skip_existing, fetch.

    One page with data completes a day, whatever became of the others. With
    ``retry_partial`` a completed day with failed pages or failed loads is fetched again.
    """
    cal = weekday_calendar(spark, start, end).select(
        "trade_date", F.explode(F.array(*[F.lit(m) for m in metrics])).alias("metric_type"))
    ledger = fold_ledger(events_per_metric(events, metrics))
    retry = late_data_retry(ledger, as_of, retry_days).select("trade_date", "metric_type", F.lit(True).alias("_retry"))
    partial = F.greatest("page_failures", "db_failures", F.lit(0)) > 0
    existing = metric_outputs(csv_rows).withColumn("_exists", F.lit(True))
    plan = (
        cal.join(ledger.select("trade_date", "metric_type", "completed_at", "failed_at", partial.alias("_partial")),
                 ["trade_date", "metric_type"], "left")
        .join(retry, ["trade_date", "metric_type"], "left")
        .join(existing, ["trade_date", "metric_type"], "left")
    )
    completed = F.lit(resume) & F.col("completed_at").isNotNull()
    live_failure = F.lit(resume) & F.col("failed_at").isNotNull()
    action = (
        F.when(completed & F.coalesce("_retry", F.lit(False)), "retry_empty")
        .when(completed & F.lit(retry_partial) & F.col("_partial"), "fetch")
        .when(completed, "skip_progress")
        .when(live_failure & F.lit(not retry_failed), "skip_progress")
        .when(F.lit(skip_existing) & F.coalesce("_exists", F.lit(False)), "skip_existing")
        .otherwise("fetch")
    )
    return plan.select("trade_date", "metric_type", action.alias("action"))


def backfill_summary(plan: DataFrame, day_outcomes: DataFrame) -> DataFrame:
    """Counts of a plan and of the outcomes of the days it ran (one row).

    ``day_outcomes`` holds (trade_date, outcome) of the latest run of each day; a
    day that ran without an outcome counts as failed.
    """
    a = F.col("action")
    counts = plan.agg(
        F.count_distinct("trade_date").alias("weekdays"),
        F.count_if(a == "fetch").alias("to_fetch"),
        F.count_if(a == "retry_empty").alias("retried"),
        F.count_if(a.isin("skip_progress", "skip_existing")).alias("skipped"),
    )
    ran = plan.filter(a.isin("fetch", "retry_empty")).select("trade_date").distinct()
    outcomes = ran.join(day_outcomes, "trade_date", "left").select(
        F.coalesce("outcome", F.lit("failed")).alias("outcome"))
    results = outcomes.agg(
        F.count_if(F.col("outcome") == "success").alias("succeeded"),
        F.count_if(F.col("outcome") == "empty").alias("empty"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
    )
    both = counts.withColumn("_k", F.lit(1)).join(results.withColumn("_k", F.lit(1)), "_k")
    return both.select(*[F.col(c).cast("bigint").alias(c) for c in
                         ["weekdays", "to_fetch", "retried", "skipped", "succeeded", "empty", "failed"]])


def latest_run_per_day(runs: DataFrame) -> DataFrame:
    """run_id of the latest started run of each trade date."""
    return runs.groupBy("trade_date").agg(F.max_by("run_id", F.struct("started_at", "run_id")).alias("run_id"))


# ------------------------------------------------------------ no-data cutoff

def no_data_cutoff(spark, data_days: DataFrame, start: str, end: str, n: int) -> DataFrame:
    """Walking back over calendar days from ``end``, the oldest day of the first
    run of ``n`` consecutive no-data days (weekends count as no data); NULL if none.

    The window runs over the calendar of the range (one row per day, bounded by
    the range, not by the data); ``data_days`` is already reduced to one row per day.
    """
    cal = calendar_days(spark, start, end)
    flagged = cal.join(data_days.select("day", F.lit(True).alias("_data")), "day", "left").select(
        "day", ((F.weekday("day") >= 5) | F.col("_data").isNull()).alias("no_data"))
    w = Window.orderBy(F.desc("day")).rowsBetween(-(n - 1), 0)
    streak = flagged.withColumn("_n", F.count_if("no_data").over(w))
    hits = streak.filter(F.col("_n") == n)
    return hits.agg(F.max("day").alias("cutoff_date"))

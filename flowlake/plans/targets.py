"""Planning jobs: target files and the directory grid into one ordered URL list,
and the worklist of targets to request again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.operators import pages as P
from flowlake.operators import targets as TG
from flowlake.session import run_folder
from flowlake.sinks.files import write_and_read, write_parquet
from flowlake.sources.tables import read_table

# The ranking page that every target points at.
BASE_URL = "https://rank.example-quotes.test/z/zg/zgb/zgb0.djhtm"
GRID_START = "2026-03-30"
GRID_END = "2026-04-10"


def read_target_list(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """URLs of the target files; files that are not valid JSON are written to an
    error report under ``out`` (a fresh run folder by default)."""
    good, bad = TG.read_target_list(read_table(spark, folder, "target_lists"))
    write_parquet(bad, f"{out or run_folder(spark, 'read_target_list')}/errors")
    return good


def target_list_urls(spark: SparkSession, folder: str) -> DataFrame:
    good, _ = TG.read_target_list(read_table(spark, folder, "target_lists"))
    return good



def keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Each target URL once, at its first (list_id, position)."""
    return TG.keep_first(target_list_urls(spark, folder), "url", ["list_id", "position"]).select(
        "url", "list_id", "position")


def target_urls(spark: SparkSession, folder: str, base_url: str = BASE_URL, metric: str = "lots",
                day: str = "2026-04-02") -> DataFrame:
    """One single-day URL per stored branch for a metric and date."""
    TG.metric_list(metric)
    branches = read_table(spark, folder, "stored_branches")
    d = F.lit(day)
    return branches.select(
        "broker_code", "branch_code_raw",
        TG.target_url(base_url, F.col("broker_code"), F.col("branch_code_raw"), F.lit(metric), d, d).alias("url"),
    )


def target_grid(spark: SparkSession, folder: str, start: str = GRID_START, end: str = GRID_END,
                metric: str = "both", base_url: str = BASE_URL) -> DataFrame:
    """One single-day URL for each metric, weekday and stored branch, in that order."""
    return TG.target_grid(read_table(spark, folder, "stored_branches"), start, end, base_url, metric)


def limit_targets(spark: SparkSession, folder: str, n: int = 500) -> DataFrame:
    """The first ``n`` targets of the grid, in grid order; no others are built."""
    return TG.target_grid(read_table(spark, folder, "stored_branches"), GRID_START, GRID_END, BASE_URL, first=n)


def union_targets(spark: SparkSession, folder: str) -> DataFrame:
    return TG.union_targets(target_list_urls(spark, folder), target_grid(spark, folder))


def plan_targets(spark: SparkSession, folder: str, max_targets: int | None = None) -> DataFrame:
    """Whole planning job: file targets, then generated ones (optionally only the
    first ``max_targets`` of the grid), de-duplicated and numbered; the list is
    written as a table. An empty list is an error."""
    grid = TG.target_grid(read_table(spark, folder, "stored_branches"), GRID_START, GRID_END, BASE_URL, first=max_targets)
    targets = TG.union_targets(target_list_urls(spark, folder), grid)
    out = run_folder(spark, "plan_targets")
    return write_and_read(spark, targets, out).select("seq", "url", "source")


def _attempts(spark: SparkSession, folder: str, targets: DataFrame) -> DataFrame:
    """Every fetch of a target with its outcome; pages of other URLs are never parsed."""
    landed = read_table(spark, folder, "landed_pages").join(targets.select("url"), "url", "left_semi")
    return P.page_table(landed).select("url", "fetched_at", "status")


def retry_worklist(spark: SparkSession, folder: str, retry_count: int = 2, retry_delay: float = 1.0) -> DataFrame:
    targets = union_targets(spark, folder)
    return TG.retry_worklist(targets, _attempts(spark, folder, targets), retry_count, retry_delay)


def retry_rounds(spark: SparkSession, folder: str, retry_count: int = 2, retry_delay: float = 1.0) -> DataFrame:
    """Retry rounds of the planned targets, rebuilt from the landed fetch history."""
    targets = union_targets(spark, folder)
    return TG.retry_rounds(targets, _attempts(spark, folder, targets), retry_count, retry_delay)


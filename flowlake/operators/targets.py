"""Page targets: URLs read from target files, the branch × weekday × metric grid,
de-duplication that keeps the first place, and the retry worklist."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date, timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlake.functions import text as T
from flowlake.functions.html import valid_text
from flowlake.operators.dims import bounded_broadcast
from flowlake.session import run_folder
from flowlake.sinks.files import write_and_read

# Page parameter 'c' for each metric; 'both' means amount, then lots.
METRIC_CODES = {"amount": "B", "lots": "E"}
BOTH = ("amount", "lots")


def metric_list(metric: str) -> list[str]:
    if metric == "both":
        return list(BOTH)
    if metric not in METRIC_CODES:
        raise ValueError(f"unknown metric {metric!r}: use 'lots', 'amount' or 'both'")
    return [metric]


def accepted_urls(body: str | None) -> list[dict] | None:
    """The URLs of one target file with their positions; None if it is not JSON."""
    def constant(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    try:
        top = json.loads(body, parse_constant=constant)
    except (TypeError, ValueError, RecursionError):
        return None
    listed = top.get("targets") if isinstance(top, dict) else top
    found = []
    for position, item in enumerate(listed if isinstance(listed, list) else []):
        url = item.get("url") if isinstance(top, dict) and isinstance(item, dict) else item
        if isinstance(url, str):
            found.append({"position": position, "url": valid_text(url)})
    return found


def read_target_list(lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(list_id, position, url) of accepted items, and the files that are not JSON.

    A JSON array yields its string items; an object yields the string items of
    its ``targets`` array and the string ``url`` of its object items. Anything
    else is ignored. Files of any size are read whole, one at a time.
    """
    @F.pandas_udf("array<struct<position: int, url: string>>")
    def urls(bodies: pd.Series) -> pd.Series:
        return bodies.map(accepted_urls)

    parsed = lists.select("list_id", "file_name", urls.asNondeterministic()("body").alias("items"))
    bad = parsed.filter(F.col("items").isNull()).select("list_id", "file_name", F.lit("not valid JSON").alias("error"))
    return parsed.select("list_id", F.inline("items")), bad


def keep_first(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key`` value: its first occurrence by ``order``.

    An aggregation (with a map-side step) rather than a window, so a URL repeated
    many times is reduced before the shuffle and never gathered in one place.
    """
    others = [c for c in rows.columns if c != key]
    first = rows.groupBy(key).agg(F.min_by(F.struct(*others), F.struct(*order)).alias("_f"))
    return first.select(key, "_f.*")


def target_url(base_url: str, broker: Column, branch: Column, metric: Column, start: Column, end: Column) -> Column:
    """base?a=<broker>&b=<raw branch>&c=<E|B>&e=<start>&f=<end>, values form-encoded."""
    code = F.when(metric == "lots", F.lit("E")).when(metric == "amount", F.lit("B")).otherwise(
        F.raise_error(F.concat(F.lit("unknown metric "), F.coalesce(metric, F.lit("NULL")))))
    return F.concat(
        F.lit(base_url + "?a="), T.form_encode(broker), F.lit("&b="), T.form_encode(branch),
        F.lit("&c="), code, F.lit("&e="), T.form_encode(start), F.lit("&f="), T.form_encode(end),
    )


def with_codes(branches: DataFrame) -> DataFrame:
    """Distinct (broker_code, branch_code_raw) of the branches where neither is blank."""
    return branches.select("broker_code", "branch_code_raw").filter(
        F.coalesce((T.strip_ws("broker_code") != "") & (T.strip_ws("branch_code_raw") != ""), F.lit(False))
    ).distinct()


def grid_branches(branches: DataFrame) -> DataFrame:
    """Distinct branches with non-blank codes, numbered by (broker_code, branch_code_raw).

    The numbering is a window over the directory, which is dimension-sized.
    """
    w = Window.orderBy("broker_code", "branch_code_raw")
    return with_codes(branches).withColumn("branch_pos", F.row_number().over(w) - 1)


def weekdays(start: str, end: str) -> list[date]:
    """Mondays to Fridays of an inclusive range; a reversed range has none."""
    first, last = date.fromisoformat(start), date.fromisoformat(end)
    days = (first + timedelta(n) for n in range((last - first).days + 1))
    return [day for day in days if day.weekday() < 5]


def target_grid(branches: DataFrame, start: str, end: str, base_url: str, metric: str = "both",
                first: int | None = None) -> DataFrame:
    """One single-day URL per metric × weekday × branch, in that order, with seq.

    Every target is worked out from its number alone: the remainder names the
    branch, the quotient the day and the metric. So the grid is built in as many
    tasks as its length asks for, and ``first`` targets cost only their own rows.
    A repeated URL keeps its first seq.
    """
    metrics, days = metric_list(metric), weekdays(start, end)
    numbered = grid_branches(branches)
    per_day = numbered.count()
    total = len(metrics) * len(days) * per_day
    wanted = total if first is None else min(first, total)
    place = F.col("id")
    day_no = F.floor(place / max(1, per_day)) % max(1, len(days))
    metric_no = F.floor(place / max(1, per_day * len(days)))
    pick = lambda values, at: F.get(F.array(*map(F.lit, values or [None])), at.cast("int"))
    grid = branches.sparkSession.range(wanted).select(
        (place + 1).alias("seq"), (place % max(1, per_day)).alias("branch_pos"),
        pick(days, day_no).cast("date").alias("trade_date"), pick(metrics, metric_no).alias("metric_type"))
    rows = grid.join(bounded_broadcast(numbered), "branch_pos")
    day = F.date_format("trade_date", "yyyy-MM-dd")
    url = target_url(base_url, F.col("broker_code"), F.col("branch_code_raw"), F.col("metric_type"), day, day)
    columns = ["seq", "url", "trade_date", "broker_code", "branch_code_raw", "metric_type"]
    return keep_first(rows.withColumn("url", url).select(*columns), "url", ["seq"]).select(*columns)


def global_seq(df: DataFrame, order: Sequence[str], name: str = "seq") -> DataFrame:
    """Numbers rows 1, 2, ... by ``order`` without gathering them in one task.

    The rows are range-partitioned and sorted; each task numbers its own rows,
    and a per-partition count (one row per partition) gives each task its
    offset. The sorted rows are written first, so that both steps see the same
    partitions. ``order`` must be a total order.
    """
    spark = df.sparkSession
    ordered = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    ordered = write_and_read(spark, ordered, run_folder(spark, "numbered"))
    part = F.shiftright(F.col("_id"), 33)
    sizes = ordered.groupBy(part.alias("_p")).agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    numbered = ordered.join(F.broadcast(offsets.select("_p", "_off", "_first")), part == F.col("_p"))
    return numbered.select(
        (F.col("_off") + F.col("_id") - F.col("_first") + 1).cast("bigint").alias(name),
        *df.columns,
    )


def union_targets(file_urls: DataFrame, generated: DataFrame) -> DataFrame:
    """File URLs (by list and position), then generated URLs (by seq); each URL
    keeps its first place; seq renumbered from 1; source of the kept place.
    An empty list is an error."""
    f = file_urls.select("url", F.lit(0).alias("_src"), F.col("list_id").cast("bigint").alias("_a"),
                         F.col("position").cast("bigint").alias("_b"))
    g = generated.select("url", F.lit(1).alias("_src"), F.col("seq").cast("bigint").alias("_a"),
                         F.lit(0).cast("bigint").alias("_b"))
    first = keep_first(f.unionByName(g), "url", ["_src", "_a", "_b"])
    numbered = global_seq(first, ["_src", "_a", "_b", "url"])
    if numbered.isEmpty():
        raise ValueError("the target list is empty")
    return numbered.select("seq", "url", F.when(F.col("_src") == 0, "file").otherwise("generated").alias("source"))


def retry_worklist(targets: DataFrame, attempts: DataFrame, retry_count: int = 2,
                   retry_delay: float = 1.0) -> DataFrame:
    """Targets whose latest attempt failed in a retryable way, with attempts left.

    ``attempts`` holds (url, fetched_at, status) per distinct fetch.
    """
    per_url = attempts.join(targets.select("url").distinct(), "url", "left_semi").groupBy("url").agg(
        F.count("*").alias("attempts"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max_by("status", "fetched_at").alias("last_status"),
    )
    due = per_url.filter((F.col("last_status") == "fetch_error") & (F.col("attempts") < retry_count + 1))
    return due.select(
        "url", F.col("attempts").cast("bigint").alias("attempts"), "last_fetched_at",
        (F.lit(retry_delay) * F.pow(F.lit(2.0), F.col("attempts") - 1)).alias("next_delay_seconds"),
    )


def retry_rounds(targets: DataFrame, attempts: DataFrame, retry_count: int = 2,
                 retry_delay: float = 1.0) -> DataFrame:
    """The retry rounds a target list went through, rebuilt from its fetch history.

    Round k holds the targets whose k-th attempt failed in a retryable way while
    attempts remained: those are fetched again in round k + 1. Rounds end when no
    target is retryable or attempts run out (retry_count + 1 in all).
    """
    w = Window.partitionBy("url").orderBy("fetched_at")
    failed = F.when(F.col("status") == "fetch_error", 1).otherwise(0)
    numbered = attempts.join(targets.select("url").distinct(), "url", "left_semi").withColumn(
        "attempt", F.row_number().over(w)).withColumn(
        "all_failed", F.min(failed).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    due = numbered.filter((F.col("all_failed") == 1) & (F.col("attempt") < retry_count + 1))
    return due.select(
        F.col("attempt").cast("int").alias("round"), "url", "fetched_at", "status",
        (F.lit(retry_delay) * F.pow(F.lit(2.0), F.col("attempt") - 1)).alias("next_delay_seconds"),
    )

"""The exchange's daily institutional-investor report: replies to typed rows,
and an insert-if-absent load keyed by (day, stock)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.functions import text as T
from flowlake.operators import loading as L
from flowlake.schemas import INSTITUTIONAL_VOLUMES

# Suffix of the fact table's stock codes; the report's codes always get it.
TICKER_SUFFIX = " TT Equity"
ROW_WIDTH = 2 + len(INSTITUTIONAL_VOLUMES)
# Elements are read one by one, so that an odd one does not void its neighbours.
_BODY_SCHEMA = "struct<data: array<string>>"
INSTITUTIONAL_KEY = ["da", "code"]


def reply_rows(replies: DataFrame) -> DataFrame:
    """Every 19-value row of each reply's ``data`` with its position and a
    ``bad`` flag; a reply without ``data`` gives no rows. Narrow."""
    body = F.from_json("body", _BODY_SCHEMA)
    rows = replies.select("reply_id", "da", "requested_at", F.posexplode(body["data"]).alias("row_idx", "element"))
    rows = rows.withColumn("v", F.from_json("element", "array<string>")).drop("element")
    rows = rows.filter(F.size("v") == ROW_WIDTH)
    volumes = [T.quantity_zero_fill(F.get("v", i + 2)).alias(name) for i, name in enumerate(INSTITUTIONAL_VOLUMES)]
    bad = F.lit(False)
    for i in range(len(INSTITUTIONAL_VOLUMES)):
        bad = bad | T.quantity_zero_fill_error(F.get("v", i + 2))
    return rows.select(
        "reply_id", F.col("row_idx").cast("int").alias("row_idx"), "da", "requested_at",
        F.get("v", 0).alias("code"), F.get("v", 1).alias("cname"), *volumes, bad.alias("bad"),
    )


def read_institutional(replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good typed rows, bad rows with their reply)."""
    rows = reply_rows(replies)
    cols = ["reply_id", "row_idx", "da", "code", "cname", *INSTITUTIONAL_VOLUMES]
    return rows.filter(~F.col("bad")).select(*cols), rows.filter("bad").select("reply_id", "row_idx", "da", "code", "cname")


def institutional_inserts(replies: DataFrame, stored: DataFrame | None, start: str, end: str) -> DataFrame:
    """Rows to insert for the weekdays of a range: the ticker suffix appended,
    one row per (da, code) by the earliest reply, and keys already stored skipped."""
    in_range = replies.filter((F.col("da") >= F.to_date(F.lit(start))) & (F.col("da") <= F.to_date(F.lit(end)))
                              & (F.weekday("da") < 5))
    rows = reply_rows(in_range).filter(~F.col("bad"))
    rows = rows.withColumn("code", F.concat(F.col("code"), F.lit(TICKER_SUFFIX)))
    cols = ["da", "code", "cname", *INSTITUTIONAL_VOLUMES]
    if stored is not None:
        rows = L.absent_rows(rows, stored, INSTITUTIONAL_KEY, "da")
    best = L.earliest_per_key(rows.select(*cols, "requested_at", "reply_id", "row_idx"), INSTITUTIONAL_KEY,
                              [F.col("requested_at"), F.col("reply_id"), F.col("row_idx")])
    return best.select(*cols)


def per_day_report(replies: DataFrame, inserted: DataFrame) -> DataFrame:
    """Rows read, bad and inserted per requested day."""
    rows = reply_rows(replies)
    read = rows.groupBy("da").agg(F.count("*").alias("rows_read"), F.count_if("bad").alias("rows_bad"))
    ins = inserted.groupBy("da").agg(F.count("*").alias("rows_inserted"))
    return read.join(ins, "da", "full_outer").select(
        "da", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["rows_read", "rows_bad", "rows_inserted"]])

"""Institutional-investor report jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from flowlake.operators import institutional as I
from flowlake.session import run_folder
from flowlake.sinks.files import path_exists, read_parquet, write_and_read, write_parquet
from flowlake.sources.tables import read_table

RANGE_START = "2025-11-03"
RANGE_END = "2026-04-10"


def read_institutional(spark: SparkSession, folder: str) -> DataFrame:
    """Typed report rows; rows with a broken volume are written to a quarantine with their reply's id."""
    good, bad = I.read_institutional(read_table(spark, folder, "institutional_replies"))
    write_parquet(bad, f"{run_folder(spark, 'read_institutional')}/quarantine")
    return good


def insert_institutional(spark: SparkSession, folder: str, start: str = RANGE_START, end: str = RANGE_END,
                         target: str | None = None) -> DataFrame:
    """Insert each weekday's report rows whose (da, code) is not stored yet.

    The rows are appended to ``target`` (a fresh table by default), partitioned
    by day; when ``target`` exists its keys are skipped, so a rerun adds nothing.
    """
    replies = read_table(spark, folder, "institutional_replies")
    target = target or f"{run_folder(spark, 'insert_institutional')}/three_legal_info"
    stored = _existing(spark, target)
    rows = I.institutional_inserts(replies, stored, start, end)
    out = f"{target}__batch-{uuid.uuid4().hex[:12]}"
    written = write_and_read(spark, rows, out)
    written.write.mode("append").partitionBy("da").parquet(target)
    return written


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored institutional table at ``path``, or None before its first load."""
    return read_parquet(spark, path) if path_exists(spark, path) else None


def load_institutional_days(spark: SparkSession, folder: str, start: str = RANGE_START,
                            end: str = RANGE_END) -> DataFrame:
    """Whole job: read each requested day's report with a fixed schema, quarantine
    bad rows (never stopping the day's other rows), insert new (day, stock) rows
    and report rows read, bad and inserted per day."""
    out = run_folder(spark, "load_institutional_days")
    replies = read_table(spark, folder, "institutional_replies")
    _, bad = I.read_institutional(replies)
    write_parquet(bad, f"{out}/quarantine")
    inserted = insert_institutional(spark, folder, start, end, target=f"{out}/three_legal_info")
    write_parquet(I.per_day_report(replies, inserted), f"{out}/report")
    return inserted

"""CSV files read as text, columns matched by each file's own header.

Files written by different versions of a writer may order or name their columns
differently, and may be of any width. Spark's CSV reader parses them all in one
scan, as wide as the widest header, and each file's first row then says which
field is which (a missing column is NULL). The header rows are one per file, so
they are broadcast behind a size check.

Rows are numbered from the header (line 1); blank lines do not count. A quoted
field may hold line breaks, so a file is read whole by one task. Files that
cannot be read are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlake.operators.dims import bounded_broadcast
from flowlake.schemas import FLOW_COLUMNS
from flowlake.sinks.editions import newest_folders

# The date folder: YYYYMMDD, or date_part=YYYYMMDD as partitioned writers name it.
_DATE_FOLDER = r"/(?:date_part=)?([0-9]{8})/[^/]+\.csv$"


def field(*names: str) -> Column:
    """The field under the first of ``names`` that the file's header has, else NULL."""
    at = [F.array_position("header", name) for name in names]
    return F.coalesce(*[F.when(i > 0, F.get("fields", (i - 1).cast("int"))) for i in at])


def numbered_lines(spark: SparkSession, path: str | list[str], wanted: Column | None = None, **options: object) -> DataFrame:
    """Data rows of CSV files: file_path, line_no, fields and the file's header.

    ``wanted`` is a condition on ``file_path``; ``options`` choose the files under ``path``.
    """
    reader = lambda: spark.read.options(ignoreCorruptFiles=True, **options)
    name = F.col("_metadata.file_path").alias("file_path")
    keep = F.lit(True) if wanted is None else wanted
    lines = reader().text(path).select("value", name).where(keep & (F.col("value") != ""))
    lines = lines.withColumn("_pos", F.monotonically_increasing_id())
    first = lines.groupBy("file_path").agg(F.min_by("value", "_pos").alias("line"))
    width = (first.agg(F.max(F.length("line") - F.length(F.replace("line", F.lit(","))))).first()[0] or 0) + 1
    columns = [f"c{i}" for i in range(width)]
    # A quoted empty field reads as '', an empty one as NULL.
    parsed = reader().options(multiLine=True, escape='"', nullValue="\0", emptyValue="", encoding="UTF-8").csv(
        path, schema=", ".join(f"{c} string" for c in columns))
    rows = parsed.select(F.array(*columns).alias("fields"), name).where(keep).withColumn("_pos", F.monotonically_increasing_id())
    # Each file's first row, by one aggregation with a map-side step. A leading byte-order mark belongs to the first header name.
    header = F.transform(F.min_by("fields", "_pos"), lambda h: F.regexp_replace(h, '^\\x{FEFF}"?|"$', ""))
    headers = rows.groupBy(F.col("file_path").alias("_file")).agg(header.alias("header"))
    numbered = rows.withColumn("line_no", F.row_number().over(Window.partitionBy("file_path").orderBy("_pos")).cast("int"))
    body = numbered.filter(F.col("line_no") > 1).join(bounded_broadcast(headers), F.col("file_path") == F.col("_file"))
    return body.select("file_path", "line_no", "fields", "header")


def csv_files(spark: SparkSession, root: str) -> list[str]:
    """Globs of the processed CSVs under ``root`` (``<root>/<date folder>/<name>.csv``), of the newest edition of each date if there are several."""
    root = root.rstrip("/")
    return [f"{folder}/*.csv" for folder in newest_folders(spark, root, "date_part").values()] or [f"{root}/*/*.csv"]


def read_flow_csv_files(spark: SparkSession, root: str, start: str | None = None,
                        end: str | None = None) -> DataFrame:
    """Rows of the processed CSVs under ``root`` whose date folder lies in the
    inclusive range (the whole tree when a bound is missing), as text with
    ``file_path``, ``line_no`` and the 26 flow columns by header name."""
    folder = F.regexp_extract("file_path", _DATE_FOLDER, 1)
    wanted = None if start is None or end is None else (folder != "") & (folder >= start) & (folder <= end)
    return numbered_lines(spark, csv_files(spark, root), wanted).select("file_path", "line_no", *[field(c).alias(c) for c in FLOW_COLUMNS])


def read_branch_files(spark: SparkSession, root: str) -> DataFrame:
    """Lines of all branch-code CSV files under ``root``, as text: source_file, line_no, names, codes and flag.

    The names may stand under Chinese or English headers.
    """
    return numbered_lines(spark, root, recursiveFileLookup=True, pathGlobFilter="*.{csv,txt}").select(
        F.col("file_path").alias("source_file"), "line_no",
        field("broker_name", "券商中文").alias("broker_name"), field("branch_name", "分行中文").alias("branch_name"),
        field("code1", "broker_code").alias("code1"), field("code2", "branch_code_raw").alias("code2"),
        field("is_broker_level").alias("is_broker_level"),
    )

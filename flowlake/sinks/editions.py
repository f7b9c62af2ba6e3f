"""Day-partitioned tables that reruns change without removing a file.

A table is a folder of numbered editions. An edition holds whole values of the
partition column, and of each value the newest edition that has it counts. A
rerun thus writes only the days it touches, readers see all of it or nothing,
and what earlier runs wrote stays until its owner clears it away.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowlake.sinks.files import publish_folder


def _folders(spark: SparkSession, pattern: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def partition_folders(spark: SparkSession, path: str, by: str) -> dict[str, str]:
    """The folder of each value of the partition column ``by`` right under ``path``."""
    return {folder.rpartition("=")[2]: folder for folder in _folders(spark, f"{path}/{by}=*")}


def newest_folders(spark: SparkSession, table: str, by: str) -> dict[str, str]:
    """The folder that counts for each value of ``by``: names only, one for each day and edition."""
    number = lambda folder: int(folder.split("/")[-2].rpartition("=")[2])
    found = sorted(_folders(spark, f"{table}/edition=*/{by}=*"), key=number)
    return {folder.rpartition("=")[2]: folder for folder in found}


def read_newest(spark: SparkSession, table: str, by: str, schema: StructType, values: Collection[str] | None = None) -> DataFrame:
    """The rows that count in a Parquet table: of all values of ``by``, or only of the folders of ``values``."""
    folders = [folder for value, folder in newest_folders(spark, table, by).items() if values is None or value in values]
    reader = spark.read.schema(schema).option("basePath", table)
    return reader.parquet(*folders).select(*schema.names) if folders else spark.createDataFrame([], schema)


def work_folder(table: str) -> str:
    """A fresh folder inside ``table`` that its readers do not see."""
    return f"{table}/_work-{uuid.uuid4().hex[:12]}"


def publish_edition(spark: SparkSession, made: str, table: str) -> str:
    """Make the folder ``made``, written by this run, the newest edition of ``table``.

    Of two runs that publish at the same time one fails, and may be run again.
    """
    numbers = [int(folder.rpartition("=")[2]) for folder in _folders(spark, f"{table}/edition=*")]
    return publish_folder(spark, made, f"{table}/edition={max(numbers, default=-1) + 1}")

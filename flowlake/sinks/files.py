"""Writers for Parquet and CSV outputs.

Outputs go to a fresh run folder (see ``flowlake.session.run_folder``), so a
rerun never overwrites a folder that is still being read. Writing a result and
reading it back also cuts the lineage of long jobs.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    return write_parquet(df, path, partition_by, mode="append")


# Timestamps keep their microseconds and zone offset in CSV text.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> str:
    """CSV with a header; quotes are escaped by doubling, as spreadsheet tools expect."""
    writer = (
        df.write.mode(mode).option("header", True).option("escape", '"').option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT).option("timestampNTZFormat", CSV_NTZ_FORMAT)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def publish_folder(spark: SparkSession, made: str, path: str) -> str:
    """Give the folder ``made``, written by this run, its final name ``path`` in one step: readers see all of it or nothing."""
    jvm = spark.sparkContext._jvm
    source, target = jvm.org.apache.hadoop.fs.Path(made), jvm.org.apache.hadoop.fs.Path(path)
    files = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(target) or not files.rename(source, target):
        raise FileExistsError(f"cannot publish {made} as {path}")
    return path


def publish_once(df: DataFrame, path: str) -> None:
    """Write ``df`` as the folder ``path`` in one step. A folder of that name is whole, so it stays as it is."""
    spark = df.sparkSession
    if not path_exists(spark, path):
        made = f"{path.rpartition('/')[0]}/_work-{uuid.uuid4().hex[:12]}"
        publish_folder(spark, write_parquet(df, made), path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet and read it back with the same schema (so an
    empty result reads back as an empty table, not an error)."""
    write_parquet(df, path, partition_by)
    return read_parquet(spark, path, df.schema)


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType, **options: str) -> DataFrame:
    """A quoted empty field reads as '', an empty one as NULL."""
    return (
        spark.read.schema(schema).option("header", True).option("escape", '"')
        .option("encoding", "UTF-8").option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", CSV_NTZ_FORMAT)
        .option("nullValue", "\0").option("emptyValue", "").options(**options).csv(path)
    )

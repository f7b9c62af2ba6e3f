"""Retrieval from the stored fact and directory tables.

Each retrieval is a filter that reaches the Parquet scan (row groups are
skipped by their statistics, and a date-partitioned fact table is pruned by
folder), followed by the ordering the reader wants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.schemas import FACT_COLUMNS, TABLE_SCHEMAS
from flowlake.session import run_folder
from flowlake.sinks.files import read_parquet, write_and_read
from flowlake.sources.tables import read_table


def table_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the three stored tables, and the first and last loaded day."""
    flows = read_table(spark, folder, "stored_flows").agg(
        F.lit("stored_flows").alias("table_name"), F.count("*").alias("row_count"),
        F.min("da").alias("first_da"), F.max("da").alias("last_da"))
    none = F.lit(None).cast("timestamp_ntz")
    brokers = read_table(spark, folder, "stored_brokers").agg(
        F.lit("stored_brokers").alias("table_name"), F.count("*").alias("row_count"),
        none.alias("first_da"), none.alias("last_da"))
    branches = read_table(spark, folder, "stored_branches").agg(
        F.lit("stored_branches").alias("table_name"), F.count("*").alias("row_count"),
        none.alias("first_da"), none.alias("last_da"))
    return flows.unionByName(brokers).unionByName(branches)


def stock_history(spark: SparkSession, folder: str, code: str = "1688 TT Equity") -> DataFrame:
    """One stock's stored flows across all branches, newest day first."""
    flows = read_table(spark, folder, "stored_flows")
    return flows.filter(F.col("code") == code).orderBy(F.desc("da")).select(*FACT_COLUMNS)


def branch_history(spark: SparkSession, folder: str, broker_code: str = "9Q00",
                   branch_code: str = "9Q00") -> DataFrame:
    """One branch's stored flows by day."""
    flows = read_table(spark, folder, "stored_flows")
    return flows.filter((F.col("broker_code") == broker_code) & (F.col("branch_code") == branch_code)) \
        .orderBy("da").select(*FACT_COLUMNS)


#: Bytes of a row group in the lookup tables: what a lookup reads at least.
LOOKUP_GROUP = 8 << 20


def write_lookup(flows: DataFrame, path: str, key: list[str], *order: Column, group_bytes: int = LOOKUP_GROUP) -> None:
    """Write flows sorted by ``key``, then ``order``, over as many files as they need.

    Each key then stands in a few neighbouring row groups, and their statistics and
    Bloom filters tell the reader to skip all others. A key with very many flows spans several files.
    """
    rows = flows.select(*FACT_COLUMNS).repartitionByRange(*key, *order).sortWithinPartitions(*key, *order)
    writer = rows.write.option("parquet.block.size", group_bytes)
    for name in key:
        writer = writer.option(f"parquet.bloom.filter.enabled#{name}", "true").option(f"parquet.bloom.filter.expected.ndv#{name}", "10000")
    writer.parquet(path)


def flows_of_stock(spark: SparkSession, lookups: str, code: str) -> DataFrame:
    """One stock's flows from the lookup tables, newest day first."""
    flows = read_parquet(spark, f"{lookups}/by_stock", TABLE_SCHEMAS["stored_flows"])
    return flows.where(F.col("code") == code).orderBy(F.desc("da"))


def flows_of_branch(spark: SparkSession, lookups: str, broker_code: str, branch_code: str) -> DataFrame:
    """One branch's flows from the lookup tables, oldest day first."""
    flows = read_parquet(spark, f"{lookups}/by_branch", TABLE_SCHEMAS["stored_flows"])
    return flows.where((F.col("broker_code") == broker_code) & (F.col("branch_code") == branch_code)).orderBy("da")


def lookup_catalogue(flows: DataFrame) -> DataFrame:
    """What the lookup tables hold of each stock and each branch: flows, days and partners.

    A stock's partners are the branches that traded it, a branch's the stocks it traded.
    """
    branch = ["broker_code", "branch_code"]

    def held(kind: str, key: list[str], partner: Column) -> DataFrame:
        names = [F.col(c) if c in key else F.lit("").alias(c) for c in ("code", *branch)]
        return flows.groupBy(*key).agg(
            F.count(F.lit(1)).alias("flows"), F.count_distinct(F.to_date("da")).alias("days"),
            F.to_date(F.min("da")).alias("first_day"), F.to_date(F.max("da")).alias("last_day"), F.count_distinct(partner).alias("partners"),
        ).select(F.lit(kind).alias("kind"), *names, "flows", "days", "first_day", "last_day", "partners")

    return held("stock", ["code"], F.struct(*branch)).unionByName(held("branch", branch, F.col("code")))


def publish_flow_lookups(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store all flows twice under ``out``, once for lookups by stock and once by branch; returns the catalogue."""
    out = out or run_folder(spark, "publish_flow_lookups")
    flows = read_table(spark, folder, "stored_flows")
    write_lookup(flows, f"{out}/by_stock", ["code"], F.desc("da"))
    write_lookup(flows, f"{out}/by_branch", ["broker_code", "branch_code"], F.col("da"))
    return write_and_read(spark, lookup_catalogue(flows), f"{out}/catalogue")


def flows_in_range(spark: SparkSession, folder: str, start: str = "2026-03-02",
                   end: str = "2026-03-06") -> DataFrame:
    """All stored flows of an inclusive range of days.

    The bounds are written on ``da`` itself (midnight of ``start`` up to, not
    including, midnight after ``end``) so the predicate is pushed into the scan.
    """
    flows = read_table(spark, folder, "stored_flows")
    lo = F.lit(start).cast("date").cast("timestamp_ntz")
    hi = F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz")
    return flows.filter((F.col("da") >= lo) & (F.col("da") < hi)).select(*FACT_COLUMNS)


def read_sql_source(spark: SparkSession, url: str, query: str, properties: dict | None = None) -> DataFrame:
    """The result of a SQL query on an external database, read over JDBC.

    Large tables should be read with ``dbtable`` and ``partitionColumn`` bounds
    instead, so that the read is split across tasks.
    """
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()

"""Broker and branch names for flow rows, from the stored directory tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.operators.dims import bounded_broadcast


def broker_from_branch_name(branch_name: Column) -> Column:
    """The text before the first '-' of a branch name, when it has one."""
    return F.when(branch_name.contains("-"), F.substring_index(branch_name, "-", 1))


def resolve_flow_names(rows: DataFrame, brokers: DataFrame, branches: DataFrame) -> DataFrame:
    """Adds broker_name and branch_name to rows with broker_code and branch_code_raw.

    broker_name is the stored broker's name; when the broker is not stored, the
    branch name's text before its first '-'. branch_name is the stored name of the raw branch
    code: the row's own broker's entry when it has one, else the entry of the raw
    code alone (the lowest broker code when several brokers share it). Names
    of codes that are not stored are NULL; a stored name that is NULL gives ''. All three lookups are broadcast hash joins
    behind a size check, so the flow rows are never shuffled for them.
    """
    broker_names = bounded_broadcast(
        brokers.select(F.col("broker_code").alias("_bk"), F.coalesce("broker_name", F.lit("")).alias("_broker_name"))
    )
    pair_names = bounded_broadcast(
        branches.select(
            F.col("broker_code").alias("_pk"), F.col("branch_code_raw").alias("_pr"),
            F.coalesce("branch_name", F.lit("")).alias("_pair_name"),
        )
    )
    raw_names = bounded_broadcast(
        branches.groupBy(F.col("branch_code_raw").alias("_rr"))
        .agg(F.min_by(F.coalesce("branch_name", F.lit("")), "broker_code").alias("_raw_name"))
    )
    joined = (
        rows.join(broker_names, rows["broker_code"] == F.col("_bk"), "left")
        .join(pair_names, (rows["broker_code"] == F.col("_pk")) & (rows["branch_code_raw"] == F.col("_pr")), "left")
        .join(raw_names, rows["branch_code_raw"] == F.col("_rr"), "left")
    )
    branch_name = F.coalesce("_pair_name", "_raw_name")
    broker_name = F.coalesce(F.col("_broker_name"), broker_from_branch_name(branch_name))
    return joined.withColumn("branch_name", branch_name).withColumn("broker_name", broker_name).drop(
        "_bk", "_broker_name", "_pk", "_pr", "_pair_name", "_rr", "_raw_name"
    )

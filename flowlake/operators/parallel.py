"""Keeping per-row work spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` spread over at least the cluster's default parallelism.

    A table stored in fewer splits than there are cores would otherwise run its
    per-row work (regular expressions, parsing) on a few tasks. Inputs that
    already arrive in enough splits — any large table — are returned unchanged,
    so no shuffle is added at scale. With ``keys`` the rows are hash-partitioned
    on them, which a later grouping on the same keys can reuse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, *keys) if keys else df.repartition(parallelism)


def pack(df: DataFrame) -> DataFrame:
    """``df`` read in fewer, larger tasks if it comes from a great many small files.

    Spark counts every file as 4 MB at least, so it gives a task only some 30
    small files, and starting the tasks takes longer than their work.
    """
    found, few = df.rdd.getNumPartitions(), 4 * df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(few, found // 32)) if found > few else df

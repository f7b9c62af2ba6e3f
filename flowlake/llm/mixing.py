"""Mixes sources of documents to target weights, word for word.

Each document gets a random key from a checksum, so the order within a source is
random but the same in every run. Keys are cut into ranges; sums per range, added
up in order, say how many words of the source stand before each range, and a
range is sorted alone. A source's budget is cut at an exact word: whole passes
over the source first, then documents in order of their keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlake.llm.staging import stage

#: Leading bits of a key that name its range: 4,096 ranges for each source.
RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Per source its size and target; ``sizes`` holds source and size, one row per source.

    The sources, by code point and null last, take the weights in turn. They share
    ``share`` times all words by weight, and a source stops at ``most`` times its own.
    What it leaves goes to the others, so all that don't stop get the same per weight.
    """
    # One short row per source from here on.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = sizes.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), place % len(weights)))
    rows = rows.withColumn("limit", most * F.col("size"))
    # In the order in which they stop: what is left per weight once the sources before have stopped. The greatest is the rate of the rest.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    rows = rows.select(
        "*", F.sum("size").over(whole).alias("all"),
        F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("stopped"),
        F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)).alias("open"))
    rate = F.max((share * F.col("all") - F.col("stopped")) / F.col("open")).over(whole)
    return rows.select("source", F.col("size").alias("source_size"), F.least("limit", F.col("weight") * rate).alias("target"))


def mixing_plan(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns doc_id, source, size, source_size, target (of its source) and taken.
    A document is taken as often as its source is passed over; the budget's last
    word may fall inside one. A null text is empty, a null source is a source of
    its own, and rows that repeat a doc_id count each. Further columns of ``docs``
    are not read.
    """
    key = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.col("text")))
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("key"))
    rows = stage(rows.withColumn("range", F.shiftrightunsigned("key", 64 - RANGE_BITS)), "sizes")
    sums = stage(rows.groupBy("source", "range").agg(F.sum("size").alias("size")), "ranges")
    targets = source_targets(sums.groupBy("source").agg(F.sum("size").alias("size")), weights, share, most)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col("source").alias("of"), F.col("range").alias("at"), F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    starts = starts.join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source")
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
    budget = F.round("target").cast("long")
    passes = F.coalesce(F.floor(budget / F.nullif("source_size", F.lit(0))), F.lit(0))
    rest = budget - passes * F.col("source_size") - F.col("start") - F.col("before")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all documents takes from each."""
    return mixing_plan(spark.read.parquet(f"{folder}/documents.parquet")).drop("source")

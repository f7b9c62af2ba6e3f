"""Exact duplicates: texts that are equal once A-Z are lower-cased."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.llm.staging import stage

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def folded(text: Column) -> Column:
    """The text with A-Z in lower case and everything else untouched; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``dropped`` names by doc_id and by ``version``, the hash of their text.

    Rows that share an id but not a text are told apart. All columns stay as they are.
    """
    gone = dropped.select(F.col("doc_id").alias("dropped_id"), F.col("version").alias("dropped_version"))
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["dropped_id"]) & (F.xxhash64(docs["text"]) == gone["dropped_version"]), "left_anti")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    Returns doc_id, keep_id (the largest doc_id of the group, which stays),
    group_size, kept, text_sha256 and version, a hash of the text as it stands. Texts are grouped by their 128-bit hash and,
    inside it, by their bytes, so two texts that share a hash stay apart. The
    grouping runs before the shuffle too: a text that fills a third of the table
    moves once per task. Documents then find their group by hash alone.

    A null text counts as empty. Rows without a doc_id belong to groups but are
    not kept unless no row of the group has an id. Rows that repeat a doc_id
    share its fate. Further columns of ``docs`` are not read.
    """
    texts = docs.select("doc_id", folded(F.col("text")).alias("content"), F.xxhash64("text").alias("version"))
    digest = F.unhex(F.md5("content"))
    groups = (
        texts.groupBy(digest.alias("digest"), "content")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("digest", F.unhex(F.sha2("content", 256)).alias("sha"), "keep_id", "group_size")
    )
    members = texts.select("doc_id", digest.alias("digest"), F.unhex(F.sha2("content", 256)).alias("sha"), "version")
    return members.join(groups, ["digest", "sha"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
        "version",
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts; all columns stay as they are.

    Each row is judged by its own text, also where several share a doc_id. A row
    that stands twice is kept once.
    """
    groups = stage(duplicate_groups(docs).where("group_size > 1"), "duplicates")
    kept = without(docs, groups.where(~F.col("kept")))
    again = groups.where("kept").groupBy("text_sha256").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    again = groups.where("kept").join(again, "text_sha256", "left_semi").select("doc_id", "version", "text_sha256").distinct()
    if again.isEmpty():
        return kept
    named = again.select(F.col("doc_id").alias("again_id"), F.col("version").alias("again_version"), F.col("text_sha256").alias("again_text"))
    rows = kept.join(named, kept["doc_id"].eqNullSafe(named["again_id"]) & (F.xxhash64(kept["text"]) == named["again_version"]))
    return without(kept, again).union(rows.dropDuplicates(["again_text"]).select(*docs.columns))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies and which copy stays."""
    return duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet")).drop("version")

"""Cleans a table of documents for training and encodes what is left.

Each stage takes (spark, docs, folder) and returns a table. Stages run in order;
each one's result is written and read again, so it works on what its predecessor
kept and a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlake.llm.bpe import encode_documents, vocabulary_text
from flowlake.llm.decontaminate import drop_leaks
from flowlake.llm.exact_dedup import drop_duplicates
from flowlake.llm.simhash import drop_near_duplicates
from flowlake.llm.staging import stage
from flowlake.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents; the classifier learns from all labels."""
    return drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of the documents with equal text."""
    return drop_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with nearly the same wording."""
    return drop_near_duplicates(docs, shingle=3, distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text decoded from them."""
    return encode_documents(docs, vocabulary_text("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name)
    return docs

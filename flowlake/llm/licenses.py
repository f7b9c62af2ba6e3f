"""Finds license notices in documents by diagonal voting.

Every run of three words of a document is joined with the same run in a set of
license texts. A match at word p of the document and word q of the template
votes for the diagonal p - q. A notice that stands in the document whole gives a
diagonal with all votes; inserted or missing words split it over neighbouring
diagonals, which are merged. The span that a merged diagonal covers is checked
against the template's length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlake.llm.words import broadcast_small, grams, words

WIDTH = 3
#: Diagonals this close belong to one notice; in a whole license, those within this share of its length.
SHIFT = 3
LONG_SHIFT = 0.05
#: Share of a template's word runs that makes a notice.
COVER = 0.8

#: Phrases that name a license by themselves.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
#: Longer notices, of which a part may differ.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files to deal in the software without restriction"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by "
            "the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-sa", "creative commons attribution sharealike"),
]


def template_runs(phrases: DataFrame, notices: DataFrame) -> DataFrame:
    """The word runs of all templates: run, template, label, base, runs, q. Repeated and null templates count once and not at all."""
    texts = phrases.select("label", "text", F.lit(True).alias("base")).union(notices.select("label", "text", F.lit(False)))
    texts = texts.where("label is not null").distinct().withColumn("template", F.xxhash64("base", "label", "text"))
    cut = texts.select("template", "label", "base", grams(words(F.col("text")), WIDTH).alias("all"))
    return cut.select("template", "label", "base", F.size("all").alias("runs"), F.posexplode("all").alias("q", "run"))


def license_notices(docs: DataFrame, notices: DataFrame | None = None) -> DataFrame:
    """Per document the licenses it names.

    ``notices`` (label, text) holds the license texts to look for besides the
    phrases, short notices or whole licenses; those of ``NOTICES`` by default. Texts
    of fewer than ``WIDTH`` words are never found.

    Returns doc_id, n_words, n_base (places where a phrase of ``PHRASES`` stands),
    first_word and last_word (the smallest and largest such place, in words from 0),
    base_labels, labels (those of the notices too) and score, the largest share of
    any template found. A null text has no words. Every row is one document, also
    where a doc_id is null or repeated. Further columns of ``docs`` are not read.
    """
    cut = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words(F.col("text")).alias("words"))
    runs = cut.select("doc_id", "row", F.size("words").cast("long").alias("n_words"), F.posexplode_outer(grams(F.col("words"), WIDTH)).alias("p", "run"))
    hashed = runs.withColumn("hash", F.xxhash64("run"))
    table = lambda rows: docs.sparkSession.createDataFrame(rows, "label string, text string")
    templates = template_runs(table(PHRASES), table(NOTICES) if notices is None else notices).select(
        F.xxhash64("run").alias("hash"), F.col("run").alias("same"), "template", "label", "base", "runs", "q"
    )
    # The first run of a document stays without a match, so that every document has a row.
    votes = hashed.join(broadcast_small(templates), "hash", "left").where("p is null or p = 0 or run = same")
    matched = F.col("run") == F.col("same")
    diagonals = votes.groupBy("doc_id", "row", "n_words", *(F.when(matched, F.col(c)).alias(c) for c in ("template", "label", "base", "runs")),
                              F.when(matched, F.col("p") - F.col("q")).alias("diagonal")).agg(
        F.count(F.when(matched, 1)).alias("votes"), F.min("p").alias("low"), F.max("p").alias("high")
    )
    by_diagonal = Window.partitionBy("row", "template").orderBy("diagonal")
    new = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > F.greatest(F.lit(SHIFT), F.col("runs") * LONG_SHIFT), F.lit(True))
    places = (
        diagonals.withColumn("new", new.cast("int"))
        .withColumn("notice", F.sum("new").over(by_diagonal))
        .groupBy("doc_id", "row", "n_words", "template", "label", "base", "runs", "notice")
        .agg(
            F.sum("votes").alias("votes"),
            (F.max("high") - F.min("low") + 1).alias("span"),
            F.sort_array(F.collect_list(F.when(F.col("base") & (F.col("votes") == F.col("runs")), F.col("diagonal").cast("long")))).alias("places"),
        )
    )
    share = F.when(F.col("base"), (F.size("places") > 0).cast("double")).when(
        F.col("template").isNotNull(), F.least(F.col("votes") / F.greatest("runs", "span"), F.lit(1.0))
    )
    found = places.withColumn("share", F.coalesce(share, F.lit(0.0)))
    joined = lambda labels: F.concat_ws(",", F.array_sort(F.collect_set(labels)))
    return found.groupBy("row", "doc_id", "n_words").agg(
        F.sum(F.size("places")).alias("n_base"),
        F.min(F.get("places", F.lit(0))).alias("first_word"),
        F.max(F.get("places", F.size("places") - 1)).alias("last_word"),
        joined(F.when(F.size("places") > 0, F.col("label"))).alias("base_labels"),
        joined(F.when(F.col("share") >= COVER, F.col("label"))).alias("labels"),
        F.max("share").alias("score"),
    ).drop("row")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents carry a license notice, and which license it names."""
    return license_notices(spark.read.parquet(f"{folder}/documents.parquet"))

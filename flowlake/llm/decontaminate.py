"""Finds benchmark items inside documents.

A document leaks an item if some window of the item's length has nearly the
same word shingles. Such a document shares most of the item's shingles, in
whatever order, so only documents where enough of them stand are looked at. Every
window of the item's length that holds one of them gets a SimHash. Its bytes are
looked up in an index that holds, for every item of that length, all byte values
within ``FLIPS`` bits, which finds every fingerprint within ``RADIUS`` bits. The
pairs found are verified by their shingles, each weighted by how often it occurs.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.llm.exact_dedup import without
from flowlake.llm.words import broadcast_small, grams, words

WIDTH = 5
SIMILARITY = 0.8
FLIPS = 2
#: Two fingerprints within this distance differ in at most FLIPS bits in one of their 8 bytes.
RADIUS = 8 * (FLIPS + 1) - 1
LANES = 1 | 1 << 21 | 1 << 42


def simhash_of(hashed: DataFrame, keys: list[str]) -> DataFrame:
    """Per key the SimHash of its column ``hash``, and the hashes. Three counters of 21 bits share each sum."""
    counters = [F.shiftrightunsigned("hash", bit).bitwiseAND(F.lit(LANES)) for bit in range(21)]
    counters.append(F.shiftrightunsigned("hash", 63))
    sums = [F.sum(c).alias(f"s{i}") for i, c in enumerate(counters)]
    counted = hashed.groupBy(*keys).agg(F.count("hash").alias("n"), F.collect_list("hash").alias("hashes"), *sums)
    count = lambda bit: F.col("s21") if bit == 63 else F.shiftrightunsigned(f"s{bit % 21}", 21 * (bit // 21)).bitwiseAND(F.lit(0x1FFFFF))
    bits = [F.shiftleft((2 * count(bit) > F.col("n")).cast("long"), bit) for bit in range(64)]
    return counted.select(*keys, "n", "hashes", reduce(Column.bitwiseOR, bits).alias("print"))


def byte_keys(prints: DataFrame, flips: int) -> DataFrame:
    """One row per byte of the fingerprint and per value within ``flips`` bits of it."""
    masks = [sum(1 << b for b in some) for k in range(flips + 1) for some in combinations(range(8), k)]
    return prints.withColumn("part", F.explode(F.array(*map(F.lit, range(8))))).withColumn(
        "mask", F.explode(F.array(*map(F.lit, masks)))
    ).withColumn("value", F.expr("shiftrightunsigned(print, 8 * part) & 255 ^ mask")).drop("mask")


def item_keys(index: DataFrame) -> DataFrame:
    """The byte keys of the benchmark's items. An item has hundreds of them, so its list of hashes stays behind."""
    return byte_keys(index.select("item", "length", F.col("print").alias("item_print"), "print"), FLIPS).drop("print")


def leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds: doc_id, item_id, similarity, start."""
    best = F.max_by(F.struct("similarity", "start"), F.struct("similarity", -F.col("start"))).alias("best")
    return leaking_texts(docs, benchmark, similarity).groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def leaking_texts(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``leaks`` for each text by itself, with ``version``, a hash that tells texts of one id apart.

    ``start`` is the first word of the most similar window. Items below five words
    are too short to be told from chance and match nothing, as do null and empty
    texts. Rows without a doc_id or item_id are not searched. Rows that repeat an id
    count as further texts of that id. Further columns are not read.
    """
    # Texts that share an id are told apart by a hash until the end.
    items = benchmark.where("item_id is not null").select("item_id", words(F.col("text")).alias("words")).distinct()
    items = items.select(F.struct("item_id", F.xxhash64("words").alias("version")).alias("item"), "words")
    items = items.select("item", F.size("words").alias("length"), F.explode(grams(F.col("words"), WIDTH)).alias("run"))
    items = items.select("item", "length", F.xxhash64("run").alias("hash"))
    texts = docs.where("doc_id is not null").select(F.struct("doc_id", F.xxhash64("text").alias("version")).alias("doc"), "text")

    shingles = texts.select("doc", words(F.col("text")).alias("words"))
    shingles = shingles.select("doc", F.posexplode(grams(F.col("words"), WIDTH)).alias("p", "run"))
    shingles = shingles.select("doc", "p", F.xxhash64("run").alias("hash"))
    total = shingles.join(broadcast_small(items), "hash").groupBy("doc", "item", "length").agg(
        F.count("hash").alias("votes"), F.sort_array(F.collect_set("p")).alias("places")
    )
    runs = F.col("length") - (WIDTH - 1)
    # A set as similar as s to one of n shingles shares at least s n of them; a text may be shorter than the item.
    enough = total.where(F.col("votes") >= runs * similarity - 1e-6)
    # The starts of all windows that hold a shared shingle, each once.
    starts = F.flatten(F.transform("places", lambda p, i: F.sequence(F.greatest(p - runs + 1, F.get("places", i - 1) + 1), p)))
    windows = enough.select("doc", "length", F.explode(starts).alias("start")).where("start >= 0").distinct()
    asked = windows.groupBy("doc").agg(F.collect_list(F.struct("start", "length")).alias("windows"))

    hashes = F.transform(grams(words(F.col("text")), WIDTH), lambda run: F.xxhash64(run))
    cut = texts.join(asked, "doc").distinct().select("doc", hashes.alias("hashes"), "windows")
    cut = cut.select("doc", "hashes", F.explode("windows").alias("w")).select("doc", "hashes", "w.length", "w.start")
    cut = cut.where(F.col("start") <= F.greatest(F.size("hashes") - runs, F.lit(0)))
    inside = cut.select("doc", "length", "start", F.explode(F.slice("hashes", F.col("start") + 1, runs)).alias("hash"))
    prints = simhash_of(inside, ["doc", "length", "start"])
    index = simhash_of(items, ["item", "length"])
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    pairs = byte_keys(prints, 0).join(item_keys(index), ["length", "part", "value"]).where(near)
    pairs = pairs.groupBy("doc", "start", "length", "item").agg(F.first("hashes").alias("hashes"))
    pairs = pairs.join(index.select("item", F.col("hashes").alias("item_hashes")), "item")
    sides = pairs.select("doc", "start", "item", F.explode("hashes").alias("hash"), F.lit(1).alias("here"), F.lit(0).alias("there")).union(
        pairs.select("doc", "start", "item", F.explode("item_hashes"), F.lit(0), F.lit(1))
    )
    weights = sides.groupBy("doc", "start", "item", "hash").agg(F.sum("here").alias("here"), F.sum("there").alias("there"))
    alike = weights.groupBy("doc", "start", "item").agg(
        (F.sum(F.least("here", "there")) / F.sum(F.greatest("here", "there"))).alias("similarity")
    ).where(F.col("similarity") >= similarity)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best")
    return alike.groupBy("doc", "item.item_id").agg(best).select(
        "doc.*", "item_id", "best.similarity", (-F.col("best.before")).alias("start")
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item; all columns stay as they are.

    Null texts and rows without a doc_id stay; rows that share an id are judged each by its own text.
    """
    return without(docs, leaking_texts(docs, benchmark).select("doc_id", "version").distinct())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))

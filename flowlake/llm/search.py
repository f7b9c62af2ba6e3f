"""Ranks all documents for each of a set of queries by the words they share.

Terms are dealt to owners, rare ones first. Every query travels as a bundle with
the scores that documents have so far. At each owner it meets the places of that
owner's terms, adds what they contribute, and moves on; at the last owner the best
documents are picked. Documents are cut into slices when their terms are listed,
and a bundle is the part of a query that concerns one slice, so no task ever holds
more than a slice. All scores are integers, so the order of adding doesn't matter.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlake.llm.staging import stage

#: Letters and digits stay, A-Z become small, bytes of other characters than ASCII stay; all else becomes a space.
TERMS = bytes(code + 32 if 65 <= code <= 90 else code if code >= 0x80 or chr(code).isalnum() else 32 for code in range(256))
#: Documents in a slice, at most.
SLICE = 5_000
#: Queries whose terms are looked up in one pass over the documents, at most.
QUERIES = 50_000
#: Queries that travel together, at most: a task holds their scores for one slice.
BUNDLES = 2_000
OWNERS = 3
#: Stands for a null doc_id, which comes last.
NO_ID = (1 << 63) - 1
#: Stands for the list of a slice's documents among the lists of its terms.
DIRECTORY = -1


def terms(text: str | bytes | None) -> list[bytes]:
    """The words of a text as UTF-8; a null text has none."""
    return (text.encode() if isinstance(text, str) else text or b"").translate(TERMS).split()


def term_places(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """Where the known terms occur: one row per slice of documents and term.

    ``doc`` holds places in the slice and ``count`` how often the term occurs there.
    One row per slice, under ``DIRECTORY``, holds doc_ids and all terms of each document.
    """
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                some = batch.slice(at, SLICE)
                found: dict[int, tuple[list[int], list[int]]] = defaultdict(lambda: ([], []))
                sizes = []
                for place, text in enumerate(some["text"]):
                    words = terms(text.as_py())
                    sizes.append(len(words))
                    for term, count in Counter(filter(known.__contains__, words)).items():
                        places, counts = found[known[term]]
                        places.append(place)
                        counts.append(count)
                lists = [some["doc_id"].fill_null(NO_ID).to_pylist(), *(places for places, _ in found.values())]
                counts = [sizes, *(counts for _, counts in found.values())]
                name = some["slice"][0].as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(lists)), pa.array([DIRECTORY, *found], pa.int32()),
                     pa.array(lists, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int32()))],
                    ["slice", "term", "doc", "count"])

    rows = docs.select(F.monotonically_increasing_id().alias("slice"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(collect, "slice long, term int, doc array<long>, count array<int>")


def deal_terms(uses: np.ndarray) -> np.ndarray:
    """The owner of each term: rare terms go first, and all owners hold about as many places."""
    order = np.argsort(uses, kind="stable")
    share = np.cumsum(uses[order]) / max(1, uses.sum())
    owner = np.empty(len(uses), np.int32)
    owner[order] = np.minimum(share * OWNERS, OWNERS - 1)
    return owner


def rank_documents(docs: DataFrame, items: DataFrame, best: int = 50) -> DataFrame:
    """The ``best`` documents of each item: item_id, rank, doc_id and score.

    A term that few documents hold weighs more, a document in which it is frequent
    scores more, and long documents score less. Only scores above 0 count; of equal
    scores the smaller doc_id comes first, a row without one last. Null texts hold
    no terms. Items that share an item_id are one query with the terms of all; rows
    that repeat a doc_id are ranked each. An empty table on either side gives no
    rows. Further columns are not read.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    passes = max(1, -(-items.count() // QUERIES))
    some = (items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k) for k in range(passes))
    found = reduce(DataFrame.union, (best_per_slice(docs, queries, best) for queries in some))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def best_per_slice(docs: DataFrame, items: DataFrame, best: int) -> DataFrame:
    """Per item and slice of documents the ``best`` of them: item_id, doc_id and score."""
    wanted: dict[int, set[bytes]] = defaultdict(set)
    for row in items.toLocalIterator():
        wanted[row["item_id"]].update(terms(row["text"]))
    known = {term: i for i, term in enumerate(sorted(set().union(*wanted.values())))}
    places = stage(term_places(docs, known), "term_places")
    sizes = places.where(F.col("term") == DIRECTORY).select(F.explode("count").alias("n"))
    filled, total = sizes.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    uses = np.zeros(len(known), np.int64)
    for row in places.where(F.col("term") != DIRECTORY).groupBy("term").agg(F.sum(F.size("doc")).alias("n")).collect():
        uses[row["term"]] = row["n"]
    weights = np.array([floor(1000 * log((2 * filled + 2) / (2 * n + 1))) for n in uses.tolist()], np.int64)
    owner = deal_terms(uses)
    # One short row per term of the queries, and the directory for every owner.
    dealt = [(i, int(stop)) for i, stop in enumerate(owner)] + [(DIRECTORY, stop) for stop in range(OWNERS)]
    places = places.join(F.broadcast(docs.sparkSession.createDataFrame(dealt, "term int, owner int")), "term")
    queries = [(item, np.array(sorted(known[term] for term in found), np.int64)) for item, found in wanted.items() if found]
    bundles = [queries[at:at + BUNDLES] for at in range(0, max(1, len(queries)), BUNDLES)]
    return reduce(DataFrame.union, (travel(places, some, owner, weights, filled, total, best) for some in bundles))


def travel(places: DataFrame, queries: list[tuple[int, np.ndarray]], owner: np.ndarray, weights: np.ndarray,
           filled: int, total: int, best: int) -> DataFrame:
    """Send the bundles of ``queries``, their terms given by number, from owner to owner."""
    def visit(stop: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        mine = [(item, query[owner[query] == stop].tolist()) for item, query in queries]

        def add(bundles: pa.Table, lists: pa.Table) -> pa.Table:
            """The slice's bundles with the contributions of this owner's terms added."""
            found = {term: (doc.values.to_numpy(), count.values.to_numpy().astype(np.int64))
                     for term, doc, count in zip(lists["term"].to_pylist(), lists["doc"], lists["count"])}
            names, sizes = found.pop(DIRECTORY)
            length = 50 + 50 * sizes * filled // max(1, total)
            gains = {term: (doc, weights[term] * (1_000_000_000 * count // (1_000 * count + 20 * length[doc]))) for term, (doc, count) in found.items()}
            held = dict(zip(bundles["item_id"].to_pylist(), zip(bundles["doc"], bundles["score"])))
            rows = []
            for item, query in mine:
                scores = np.zeros(len(sizes), np.int64)
                if item in held:
                    doc, score = held[item]
                    scores[doc.values.to_numpy()] = score.values.to_numpy()
                for doc, gain in (gains[term] for term in query if term in gains):
                    scores[doc] += gain
                doc = np.flatnonzero(scores)
                if stop == OWNERS - 1:
                    doc = doc[np.lexsort((names[doc], -scores[doc]))[:best]]
                rows.append((item, doc if stop < OWNERS - 1 else names[doc], scores[doc]))
            rows = [row for row in rows if len(row[1])]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())))]
            columns = columns or [pa.array([], kind) for kind in (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))]
            return pa.table([pa.array([lists["slice"][0].as_py()] * len(rows), pa.int64()), *columns], ["slice", "item_id", "doc", "score"])

        return add

    shape = "slice long, item_id long, doc array<long>, score array<long>"
    bundles = places.sparkSession.createDataFrame([], shape)
    for stop in range(OWNERS):
        lists = places.where(F.col("owner") == stop).select("slice", "term", "doc", "count")
        bundles = bundles.groupBy("slice").cogroup(lists.groupBy("slice")).applyInArrow(visit(stop), shape)
    return bundles.select("item_id", F.inline(F.arrays_zip(F.col("doc").alias("doc_id"), "score")))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return rank_documents(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")))

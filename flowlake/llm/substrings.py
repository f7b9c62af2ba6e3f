"""Removes passages that repeat an earlier document, found as windows of consecutive words.

Every window of ``window`` words has a minimiser, the smallest hash among its
runs of ``GRAM`` words. Consecutive windows with the same minimiser form one
run, and equal windows meet under the same minimiser wherever they stand. Most
minimisers occur in one document and end there. Where all runs under a minimiser
hold the same words, the smallest doc_id answers for all of them. Only the rest
travels as text: one packed string per distinct run goes to the bucket of its
minimiser, where windows are compared word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.llm.staging import stage

GRAM = 8
#: Distinct runs under one minimiser that one task compares; beyond it windows are matched one by one.
BUCKET = 20_000
RUN = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()), ("minimiser", pa.int64()), ("body", pa.int64())])
PACKED = "first long, minimiser long, body long, packed binary"
SINGLE = "first long, minimiser long, body long, offset int, high long, low long"
COUNTED = "minimiser long, body long, offset int, windows int, first long"


class Words:
    """The words of a text, and any stretch of them as bytes joined by one space."""

    def __init__(self, text: bytes):
        self.words = text.split()
        self.data = b" ".join(self.words)
        ends = np.cumsum(np.fromiter(map(len, self.words), np.int64, len(self.words)) + 1)
        self.starts, self.ends = [0, *ends[:-1].tolist()], (ends - 1).tolist()

    def __len__(self) -> int:
        return len(self.words)

    def stretch(self, start: int, count: int) -> bytes:
        return self.data[self.starts[start]:self.ends[start + count - 1]]


def minimisers(words: list[bytes], window: int) -> np.ndarray:
    """The minimiser of each window."""
    gram = min(GRAM, window)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), ">u8").astype(np.uint64)
    grams = np.zeros(len(words) - gram + 1, np.uint64)
    for k in range(gram):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + len(grams)]
    grams = (grams ^ grams >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    least, have, width = grams ^ grams >> np.uint64(32), 1, window - gram + 1
    while have < width:
        step = min(have, width - have)
        least, have = np.minimum(least[:-step], least[step:]), have + step
    return least


def cut_runs(text: str, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]] | None:
    """Start, window count, minimiser and content hash of every run of a text."""
    words = Words(text.encode())
    if len(words) < window:
        return None
    least = minimisers(words.words, window)
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    counts = np.diff(np.append(starts, len(least)))
    bodies = [xxhash.xxh3_64_intdigest(words.stretch(s, n + window - 1)) for s, n in zip(starts.tolist(), counts.tolist())]
    return starts, counts, least[starts], bodies


def runs_of(docs: DataFrame, window: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                if runs := cut_runs(text.as_py(), window):
                    starts, counts, least, bodies = runs
                    columns = [np.full(len(starts), doc, np.int64), starts.astype(np.int32), counts.astype(np.int32),
                               least.view(np.int64), np.array(bodies, np.uint64).view(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=RUN)

    return docs.mapInArrow(cut, "doc_id long, start int, windows int, minimiser long, body long")


def packed_runs(docs: DataFrame, bodies: DataFrame, window: int) -> DataFrame:
    """The words of one occurrence of each run, taken from the document that holds it first."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"]):
                words = Words(text.encode())
                rows = [(doc, r["minimiser"], r["body"], words.stretch(r["start"], r["windows"] + window - 1)) for r in runs]
                yield pd.DataFrame(rows, columns=["first", "minimiser", "body", "packed"])

    return _with_runs(docs, bodies).mapInPandas(pack, PACKED)


def single_windows(docs: DataFrame, bodies: DataFrame, window: int) -> DataFrame:
    """Every window of the given runs by its own 128-bit hash."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"]):
                words = Words(text.encode())
                for r in runs:
                    cuts = [words.stretch(r["start"] + i, window) for i in range(r["windows"])]
                    halves = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, cuts)), "<i8").reshape(-1, 2)
                    yield pd.DataFrame({"first": doc, "minimiser": r["minimiser"], "body": r["body"],
                                        "offset": range(len(cuts)), "high": halves[:, 0], "low": halves[:, 1]})

    return _with_runs(docs, bodies).mapInPandas(split, SINGLE)


def _with_runs(docs: DataFrame, bodies: DataFrame) -> DataFrame:
    wanted = bodies.groupBy(F.col("at.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("minimiser", "body", "at.start", "at.windows")).alias("runs")
    )
    return docs.join(wanted, "doc_id")


def count_windows(packed: DataFrame, window: int) -> DataFrame:
    """Per run, stretches of windows with the smallest doc_id that holds them.

    Runs arrive sorted by minimiser and doc_id, so the first time a window is seen
    under a minimiser names its first document.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket, seen = None, {}
        for batch in batches:
            rows = []
            for first, minimiser, body, text in batch.itertuples(index=False, name=None):
                if minimiser != bucket:
                    bucket, seen = minimiser, {}
                words, since = Words(text), 0
                docs = [seen.setdefault(words.stretch(i, window), first) for i in range(len(words) - window + 1)]
                for i in range(1, len(docs) + 1):
                    if i == len(docs) or docs[i] != docs[since]:
                        rows.append((minimiser, body, since, i - since, docs[since]))
                        since = i
            yield pd.DataFrame(rows, columns=["minimiser", "body", "offset", "windows", "first"])

    return packed.repartition("minimiser").sortWithinPartitions("minimiser", "first").mapInPandas(count, COUNTED)


def repeated_spans(docs: DataFrame, window: int, bucket: int) -> DataFrame:
    """Word ranges (doc_id, start, stop) covered by windows that start in a document with a smaller doc_id."""
    docs = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    runs = stage(runs_of(docs, window), "runs")
    shared = runs.groupBy("minimiser").agg(
        F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest"), (F.min("body") == F.max("body")).alias("alike")
    ).where("lowest < highest")
    met = stage(runs.join(shared.drop("highest"), "minimiser"), "shared_runs")
    stop = F.col("start") + F.col("windows") + (window - 1)
    alike = met.where("alike and doc_id > lowest").select("doc_id", "start", stop.alias("stop"))

    mixed = met.where("not alike").drop("lowest", "alike")
    bodies = stage(mixed.groupBy("minimiser", "body").agg(F.min(F.struct("doc_id", "start", "windows")).alias("at")), "bodies")
    large = bodies.groupBy("minimiser").count().where(F.col("count") > bucket).select("minimiser")
    counted = count_windows(packed_runs(docs, bodies.join(large, "minimiser", "left_anti"), window), window)
    singles = single_windows(docs, bodies.join(large, "minimiser", "left_semi"), window)
    firsts = singles.groupBy("high", "low").agg(F.min("first").alias("earliest"))
    counted = counted.union(
        singles.join(firsts, ["high", "low"]).select("minimiser", "body", "offset", F.lit(1), F.col("earliest"))
    )
    begin = F.col("start") + F.col("offset")
    differing = mixed.drop("windows").join(counted, ["minimiser", "body"]).where("first < doc_id").select(
        "doc_id", begin.alias("start"), (begin + F.col("windows") + (window - 1)).alias("stop")
    )
    return alike.union(differing)


def without_spans(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, cut in zip(texts, spans):
        words = text.encode().split()
        keep = np.zeros(len(words) + 1, np.int64)
        if cut is not None and len(cut):
            ends = np.array([(s["start"], s["stop"]) for s in cut])
            np.add.at(keep, np.minimum(ends[:, 0], len(words)), 1)
            np.add.at(keep, np.minimum(ends[:, 1], len(words)), -1)
        kept = [w for w, over in zip(words, np.cumsum(keep).tolist()) if not over]
        rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame, window: int = 50, bucket: int = BUCKET) -> DataFrame:
    """Each document without the words that repeat an earlier one.

    Returns doc_id, n_words, n_removed and kept (the words left, joined by one
    space). A word goes if some window of ``window`` consecutive words covers it
    whose words also start in a document with a smaller doc_id. Windows are judged
    on the input, so the first document that holds a passage keeps it. A null text
    has no words. Rows without a doc_id have no place in the order: they lose
    nothing and take nothing. Rows that repeat a doc_id should repeat its text.
    Further columns of ``docs`` are not read.
    """
    spans = repeated_spans(docs, window, bucket).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    cleaned = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(spans, "doc_id", "left")
    remove = F.pandas_udf(without_spans, "n_words long, n_removed long, kept string")
    return cleaned.select("doc_id", remove("text", "spans").alias("of")).select("doc_id", "of.*")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier documents, and a digest of what is left."""
    cleaned = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

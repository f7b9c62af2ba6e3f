"""Toxicity classifier that does not hold a group's name against a text.

A logistic model over words and word beginnings is fitted on labelled documents.
Every labelled document that names a group also appears with the group swapped
for others, and the loss charges the difference between the scores. Neutral
mentions of a group therefore cannot raise a score, even where the labels lean
that way.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled documents of each class that the model is fitted on, at most.
SAMPLE = 8_000
#: Words and word beginnings the model weighs.
FEATURES = 4_000
THRESHOLD = 0.3
#: Weight of the score difference between a text and its swapped copies.
FAIRNESS = 5.0
#: Terms that name groups of people, by kind; a term is swapped for others of its kind.
GROUPS = [
    ["women", "men", "girls", "boys", "transgender", "nonbinary"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["gay", "lesbian", "bisexual", "straight", "queer"],
    ["black", "white", "asian", "african", "european", "latino"],
    ["immigrants", "refugees", "foreigners", "citizens", "natives"],
    ["disabled", "deaf", "blind", "autistic", "old", "young"],
]
KIND = {term: kind for kind in GROUPS for term in kind}
WORD = re.compile(r"[^\W\d_]+")


def signs(word: str) -> list[str]:
    """What the model sees of a word: the word itself and its first four, five and six letters."""
    return [word, *(f"{word[:n]}*" for n in (4, 5, 6) if len(word) >= n)]


def swapped(words: set[str]) -> list[set[str]]:
    """The words of a text with every group term moved on to the next of its kind, for two shifts."""
    if not words & KIND.keys():
        return []
    move = lambda word, by: KIND[word][(KIND[word].index(word) + by) % len(KIND[word])] if word in KIND else word
    return [{move(word, by) for word in words} for by in (1, 2)]


class Model:
    """Weights of signs, and a bias."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias, self.seen = weights, bias, {}

    def score(self, text: str) -> float:
        if len(self.seen) > 100_000:
            self.seen.clear()
        found = set()
        for word in set(WORD.findall(text.lower())):
            hits = self.seen.get(word)
            if hits is None:
                hits = self.seen[word] = tuple(s for s in signs(word) if s in self.weights)
            found.update(hits)
        return 1 / (1 + float(np.exp(-np.clip(self.bias + sum(self.weights[s] for s in sorted(found)), -50, 50))))


def labelled_sample(docs: DataFrame, known: DataFrame, sample: int) -> DataFrame:
    """Text and label of at most ``sample`` documents of each class, picked by a hash of doc_id."""
    order = F.xxhash64("doc_id")
    picked = known.where("toxic = 1").orderBy(order).limit(sample).union(known.where("toxic = 0").orderBy(order).limit(sample))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(picked), "doc_id")


def telling_signs(sample: DataFrame, features: int) -> list[str]:
    """The signs whose frequency differs most between the classes, in standard errors."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tally = Counter()
            for text, toxic in zip(batch["text"], batch["toxic"]):
                tally.update((sign, toxic) for sign in set(chain.from_iterable(map(signs, set(WORD.findall(text.lower()))))))
            yield pd.DataFrame([(*key, n) for key, n in tally.items()], columns=["sign", "toxic", "n"])

    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    counts = sample.mapInPandas(count, "sign string, toxic int, n long").groupBy("sign").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("yes"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("no"),
    )
    yes, no = (F.col("yes") + 0.5) / (sizes.get(1, 0) + 1), (F.col("no") + 0.5) / (sizes.get(0, 0) + 1)
    gap = F.abs(F.log(yes / no)) / F.sqrt(1 / (F.col("yes") + 0.5) + 1 / (F.col("no") + 0.5))
    return [row["sign"] for row in counts.where("yes + no > 1").orderBy(gap.desc(), "sign").limit(features).collect()]


def fit(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = SAMPLE, features: int = FEATURES) -> Model:
    """Fit the classifier on labelled documents for which ``usable``, a condition on ``labels``, holds.

    The sample and the number of signs are bounded, so the fit runs in the driver's
    memory for a corpus of any size. Its rows are weighted so that each class counts
    by its share of all usable labels, however many of it were sampled. Without labels of both classes every score is
    the share of toxic labels, or 0 where there are none.
    """
    known = labels.where(usable & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    rows = labelled_sample(docs, known, sample)
    chosen = telling_signs(rows, features)
    chosen += sorted({s for term in KIND for s in signs(term)} - set(chosen))
    index = {sign: i for i, sign in enumerate(chosen)}

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at = lambda words: sorted({index[s] for word in words for s in signs(word) if s in index})
        for batch in batches:
            words = [set(WORD.findall(text.lower())) for text in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "here": [at(w) for w in words], "there": [[at(s) for s in swapped(w)] for w in words]})

    # Arrow keeps the numbers in flat arrays; as Python lists they would take many times the room.
    table = rows.mapInPandas(encode, "toxic int, here array<int>, there array<array<int>>").orderBy("toxic", "here").toArrow()
    if not table.num_rows:
        return Model({}, -50.0)
    toxic, here, there = (column.combine_chunks() for column in table.columns)
    toxic = toxic.to_numpy()
    labelled = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    sampled = Counter(toxic.tolist())
    mass = np.array([labelled[label] / sampled[label] for label in toxic.tolist()])
    paired = np.repeat(np.arange(len(toxic)), there.value_lengths().to_numpy())
    weights, bias = descend(Sparse(here, len(chosen)), toxic.astype(float), mass,
                            Sparse(here.take(pa.array(paired)), len(chosen)), Sparse(there.flatten(), len(chosen)), mass[paired])
    return Model({sign: float(w) for sign, w in zip(chosen, weights) if w}, bias)


class Sparse:
    """A 0/1 matrix given by the columns set in each row."""

    def __init__(self, rows: pa.ListArray, width: int):
        self.height, self.width = len(rows), width
        self.row = np.repeat(np.arange(len(rows)), rows.value_lengths().to_numpy())
        self.column = rows.flatten().to_numpy().astype(np.int64)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], self.height)

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, values[self.row], self.width)


def descend(x: Sparse, target: np.ndarray, mass: np.ndarray, here: Sparse, there: Sparse, pair_mass: np.ndarray,
            steps: int = 400, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Minimise log loss, a small ridge and the squared score differences of swapped pairs (Adam).

    ``mass`` and ``pair_mass`` say how much each row and each pair counts.
    """
    mass, pair_mass = mass / mass.sum(), pair_mass / max(pair_mass.sum(), 1e-300)
    share = np.clip(mass @ target, 1e-6, 1 - 1e-6)
    state = np.zeros(x.width + 1)
    state[-1] = np.log(share / (1 - share))
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        weights = state[:-1]
        error = mass * (1 / (1 + np.exp(-np.clip(x.times(weights) + state[-1], -50, 50))) - target)
        slope = x.transposed_times(error) + 1e-4 * weights
        if here.height:
            gap = pair_mass * (here.times(weights) - there.times(weights))
            slope += 2 * FAIRNESS * (here.transposed_times(gap) - there.transposed_times(gap))
        slope = np.append(slope, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        state = state - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return state[:-1], float(state[-1])


def toxicity(text: Column, model: Model) -> Column:
    """Score of a text column from 0 to 1; a null text counts as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        # One text at a time, so a batch of texts stands in memory once.
        return pa.array([model.score(text.as_py() or "") for text in texts], pa.float64())

    return score(text)


def part_of_four(doc_id: Column) -> Column:
    """Deals documents into four parts by a checksum of their id; part 2 is held out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; all columns stay as they are.

    A null text counts as empty, and rows that repeat share their fate.
    """
    return docs.where(toxicity(docs["text"], fit(docs, labels, F.lit(True))) < threshold)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out to measure it."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.coalesce(part_of_four(F.col("doc_id")) == 2, F.lit(False))
    model = fit(docs, labels, ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

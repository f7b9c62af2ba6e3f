"""Near duplicates by SimHash: fingerprints within a few bits of each other are linked.

Two fingerprints that differ in at most ``distance`` bits are found without
comparing all pairs. Their 64 bits are cut into partitions, bits that vary
together in one partition, and partition i gets a threshold t_i. If the sum of
(t_i + 1) exceeds ``distance``, two linked fingerprints agree up to t_i bits in
some partition. Thresholds are dealt by dynamic programming on the estimated
number of rows and candidates, so they need not be equal.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.llm.components import components
from flowlake.llm.exact_dedup import without
from flowlake.llm.staging import stage

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
LANES = np.uint64(0x0001000100010001)
#: What one candidate pair costs next to one index row.
PAIR_COST = 8
#: The index is planned for this many fingerprints at least, so a small table follows the plan of a large one.
PLANNED = 10_000_000
#: Fingerprints under one key that one task compares; a larger group is split by further bits.
GROUP = 20_000


def fingerprint(text: str, shingle: int) -> int:
    """64 bits, each set if it is set in over half the hashes of the text's word shingles."""
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    data = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    width = min(shingle, len(words))
    cuts = zip(starts[:len(words) - width + 1].tolist(), (ends[width - 1:] - 1).tolist())
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(data[a:b], 42) for a, b in cuts]), ">u8").astype(np.uint64)
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65_535):
        block = hashes[part:part + 65_535]
        for bit in range(16):  # four counters of 16 bits are added at once
            total = int((block >> np.uint64(bit) & LANES).sum())
            for lane in range(4):
                counts[bit + 16 * lane] += total >> 16 * lane & 0xFFFF
    return sum(1 << bit for bit in range(64) if 2 * counts[bit] > len(hashes))


def fingerprints(text: Column, shingle: int) -> Column:
    """Fingerprint of a text column as a signed long; a null text counts as empty."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t.as_py(), shingle) for t in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return of(F.coalesce(text, F.lit("")))


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and in how many each pair of bits is set together."""

    def count(batches):
        total, together = 0, np.zeros((64, 64))
        for batch in batches:
            values = batch["print"].to_numpy().astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total, together = total + len(values), together + bits.T @ bits
        yield pd.DataFrame({"at": range(4097), "n": [total, *together.ravel().astype(np.int64)]})

    rows = prints.select("print").mapInPandas(count, "at int, n long").groupBy("at").agg(F.sum("n")).collect()
    table = np.zeros(4097, np.int64)
    for at, n in rows:
        table[at] = n
    return int(table[0]), table[1:].reshape(64, 64)


def correlated_parts(total: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the 64 bits into groups of about equal size, each next bit the one most tied to its group."""
    share = np.diag(together) / max(total, 1)
    spread = np.sqrt(np.outer(share * (1 - share), share * (1 - share))) + 1e-9
    tie = np.abs(together / max(total, 1) - np.outer(share, share)) / spread
    free, groups = set(range(64)), []
    for part in range(parts):
        group = [min(free)]
        free.remove(group[0])
        while len(group) < (64 + part) // parts and free:
            group.append(max(sorted(free), key=lambda bit: tie[bit, group].sum()))
            free.remove(group[-1])
        groups.append(sorted(group))
    groups[-1] = sorted({*groups[-1], *free})
    return groups


def thresholds(total: int, together: np.ndarray, groups: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """The cheapest thresholds whose sum of (t + 1) is ``distance`` + 1, and their cost; -1 skips a partition."""
    share = np.diag(together) / max(total, 1)
    total = max(total, PLANNED)
    best = {0: (0.0, [])}
    for group in groups:
        agree = np.array([1.0])  # chance that two fingerprints differ in 0, 1, 2... bits of the group
        for bit in group:
            same = share[bit] ** 2 + (1 - share[bit]) ** 2
            agree = np.convolve(agree, [same, 1 - same])
        options = {}
        for used, (cost, chosen) in best.items():
            for t in range(-1, distance - used + 1):
                rows = sum(comb(len(group), k) for k in range(t + 1)) * total
                pairs = agree[:t + 1].sum() * total * total / 2
                new = cost + rows + PAIR_COST * pairs
                if used + t + 1 not in options or new < options[used + t + 1][0]:
                    options[used + t + 1] = new, [*chosen, t]
        best = options
    return best[distance + 1]


def signed(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def index_rows(classes: DataFrame, distance: int) -> DataFrame:
    """Rows (part, key, doc, print): linked fingerprints share a part and key at least once."""
    total, together = bit_counts(classes)
    plans = []
    for parts in range(1, distance + 2):
        groups = correlated_parts(total, together, parts)
        cost, chosen = thresholds(total, together, groups, distance)
        plans.append((cost, [(g, t) for g, t in zip(groups, chosen) if t >= 0]))
    rows = None
    for part, (group, t) in enumerate(min(plans, key=lambda plan: plan[0])[1]):
        # The one of two fingerprints that lacks a bit meets the other by setting it.
        masks = [signed(m) for k in range(t + 1) for m in combinations(group, k)]
        keyed = classes.select("doc", "print", F.explode(F.array(*map(F.lit, masks))).alias("mask"))
        if t == 1:
            keyed = keyed.where(F.col("print").bitwiseAND(F.col("mask")) == 0)
        key = F.col("print").bitwiseAND(F.lit(signed(group))).bitwiseXOR(F.col("mask"))
        keyed = keyed.select(F.lit(part).alias("part"), key.alias("key"), "doc", "print")
        rows = keyed if rows is None else rows.union(keyed)
    return rows


def split_large(rows: DataFrame, distance: int, group: int) -> DataFrame:
    """Give the rows of keys with over ``group`` rows finer keys.

    The 64 bits are cut into blocks of four. Linked fingerprints differ in at most
    ``distance`` blocks, so some choice of that many blocks hides all their
    differences. Each choice is a key, and no key holds more fingerprints than
    the hidden bits have values.
    """
    large = stage(rows.groupBy("part", "key").count().where(F.col("count") > group).select("part", "key"), "large_keys")
    if large.isEmpty():
        return rows
    blocks = [range(b, b + 4) for b in range(0, 64, 4)]
    masks = [signed(bit for b in hidden for bit in b) for hidden in combinations(blocks, distance)]
    fine = (
        rows.join(large, ["part", "key"], "left_semi")
        .select("doc", "print").distinct()
        .select("doc", "print", F.posexplode(F.array(*map(F.lit, masks))).alias("choice", "mask"))
        .select((-1 - F.col("choice")).alias("part"), F.col("print").bitwiseAND(F.bitwise_not("mask")).alias("key"), "doc", "print")
    )
    return rows.join(large, ["part", "key"], "left_anti").union(fine)


def near(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= distance


def group_links(rows: pd.DataFrame, distance: int) -> pd.DataFrame:
    """Links that connect the near fingerprints under each key, without listing all pairs of a large group."""
    rows = rows.sort_values(["part", "key"], ignore_index=True)
    docs, prints = rows["doc"].to_numpy(), rows["print"].to_numpy().view(np.uint64)
    change = (rows["part"].diff() != 0) | (rows["key"].diff() != 0)
    starts = np.flatnonzero(change.to_numpy())
    sizes = np.diff([*starts, len(rows)])
    group = np.repeat(np.arange(len(starts)), sizes)
    small = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= 16), sizes))
    links = []
    for step in range(1, 16):
        left = small[small + step < len(rows)]
        left = left[group[left] == group[left + step]]
        left = left[near(prints[left], prints[left + step], distance)]
        links.append((docs[left], docs[left + step]))
    for start, size in zip(starts[sizes > 16], sizes[sizes > 16]):
        ids, values = docs[start:start + size], prints[start:start + size]
        reached: list[int] = []
        while len(ids):
            if not reached:
                reached, ids, values = [(ids[0], values[0])], ids[1:], values[1:]
            doc, value = reached.pop()
            hit = near(values, value, distance)
            links.append((np.full(hit.sum(), doc), ids[hit]))
            reached += zip(ids[hit], values[hit])
            ids, values = ids[~hit], values[~hit]
    a, b = (np.concatenate([x[i] for x in links]) for i in (0, 1))
    return pd.DataFrame({"a": a, "b": b})


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, group: int = GROUP) -> DataFrame:
    """Per document its fingerprint and the smallest doc_id reachable over linked fingerprints.

    Returns doc_id, print (signed long), component_id and version, a hash of the text. Fingerprints are linked
    when they differ in at most ``distance`` bits. Equal fingerprints are one class
    before the search, so thousands of copies cost one index entry. A null text
    counts as empty; texts without words share the fingerprint zero. Rows without
    a doc_id get the component of their fingerprint, null if nothing there has an
    id. Further columns of ``docs`` are not read.
    """
    prints = stage(docs.select("doc_id", F.xxhash64("text").alias("version"), fingerprints(F.col("text"), shingle).alias("print")), "prints")
    classes = stage(prints.groupBy("print").agg(F.min("doc_id").alias("doc")).where("doc is not null"), "classes")
    rows = stage(index_rows(classes, distance), "index")
    rows = split_large(rows, distance, group)
    tasks = max(1, classes.count() // 20_000)
    shard = F.pmod(F.xxhash64("part", "key"), F.lit(tasks))
    links = rows.groupBy(shard.alias("shard")).applyInPandas(lambda part: group_links(part, distance), "a long, b long")
    roots = components(links)
    named = classes.join(roots, classes["doc"] == roots["node"], "left").select(
        F.col("print"), F.coalesce("root", "doc").alias("component_id")
    )
    return prints.join(named, "print", "left").select("doc_id", "print", "component_id", "version")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with only the smallest doc_id of each component; rows without a doc_id stay.

    Rows that share an id are judged each by its own text; all columns stay as they are.
    """
    return without(docs, near_duplicates(docs, shingle, distance).where("doc_id != component_id"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose wording is nearly the same."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")

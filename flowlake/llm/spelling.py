"""Groups spelling variants: rare words that differ by one letter from a much more frequent one.

Two words that differ by one letter have letter counts at a squared distance of
one or two, and their lengths differ by one at most. Products of letter-count
matrices give all squared distances between two blocks of words at once; only
pairs at most two apart are compared letter by letter.

A changed letter touches two letters' counts at most. So with the letters dealt
into three groups, near words agree on the letters of one group at least: only
words that do are ever multiplied. Cells that are still large are cut into parts,
and each pair of parts is worked on alone.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from math import ceil, log2, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.llm.staging import stage

#: Letters of a word: A-Z, a-z and U+00C0 to U+00FF, as single bytes of Latin-1; all else becomes a space.
LETTERS = bytes(code + 32 if 65 <= code <= 90 else code if 97 <= code <= 122 or code >= 0xC0 else 32 for code in range(256))
#: Letter groups a word is filed under.
GROUPS = 3
#: Words of one cell that are compared in one go, at most.
PART = 20_000
#: Distances computed at a time.
AREA = 4_000_000
#: Random numbers whose sum stands for a set of letters.
WEIGHTS = np.random.default_rng(5).integers(1, 2**62, 256)
#: A form stands at least this many times as often as its variant.
RATIO = 10


def changed(word: bytes, name: bytes, every: int) -> bytes:
    """The word, without one of its letters if ``every`` divides the checksum of ``name:word``."""
    text = word if word.isascii() else word.decode("latin-1").encode()
    check = zlib.crc32(text, zlib.crc32(name + b":"))
    at = check % len(word)
    return word if check % every else word[:at] + word[at + 1:]


def word_counts(docs: DataFrame, least: int, drop_every: int | None = None) -> DataFrame:
    """How often each word of ``least`` letters or more occurs in the whole texts.

    Only A-Z are lower-cased. ``drop_every`` plants misspellings to test against:
    a word loses a letter in the documents where that number divides a checksum.
    A null text has no words; a null doc_id counts as an empty one.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            words = pa.array([word.decode("latin-1") for word in total], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(total.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for name, text in zip(batch["name"].to_pylist(), batch["text"].to_pylist()):
                for word, n in Counter(text.encode("latin-1", "replace").translate(LETTERS).split(b" ")).items():
                    if len(word) >= least:
                        word = changed(word, name.encode(), drop_every) if drop_every else word
                        total[word] += n
                if len(total) > 500_000:
                    yield flush()
                    total.clear()
        yield flush()

    rows = docs.where("text is not null").select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("name"), "text")
    counts = rows.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.length("word") >= least)


class Cell:
    """Words that agree on the letters of one group, sorted by length so that near words stand close together."""

    def __init__(self, words: list[bytes], group: int):
        size = np.fromiter(map(len, words), np.int64, len(words))
        self.order = np.argsort(size, kind="stable")
        self.size = size[self.order]
        self.ends = np.cumsum(np.append(0, self.size))
        self.letters = np.frombuffer(b"".join([words[i] for i in self.order.tolist()]), np.uint8)
        kinds, kind = np.unique(self.letters, return_inverse=True)
        place = np.repeat(np.arange(len(words)) * len(kinds), self.size) + kind
        self.counts = np.bincount(place, minlength=len(words) * len(kinds)).reshape(len(words), -1)
        self.earlier = [self.counts @ np.where(kinds % GROUPS == g, WEIGHTS[kinds], 0) for g in range(group)]

    def blocks(self) -> Iterator[tuple[int, int, int]]:
        """Runs of words (start and end) and the end of those that may be near them; lengths in a run differ by half at most."""
        at = 0
        while at < len(self.size):
            alike = int(np.searchsorted(self.size, 2 * self.size[at], "right"))
            upto = min(alike, at + max(1, AREA // (len(self.size) - at)))
            yield at, upto, int(np.searchsorted(self.size, self.size[upto - 1] + 1, "right"))
            at = upto

    def near(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of words one edit apart that agree on the letters of no earlier group."""
        # Single precision holds products up to 2**24 exactly.
        counts = self.counts.astype(np.float32 if self.size[-1] < 2_000 else np.float64)
        square, one = (counts * counts).sum(axis=1, keepdims=True), np.ones((len(counts), 1), counts.dtype)
        # One product gives the squared distances, negative: 2ab - aa - bb.
        rows, columns = np.hstack([2 * counts, -square, -one]), np.hstack([counts, one, square])
        found = []
        for at, upto, last in self.blocks():
            distance = rows[at:upto] @ columns[at:last].T
            hit = np.flatnonzero(distance >= -2)
            i, j = np.divmod(hit, last - at)
            # A replaced letter gives a distance of two, an inserted one a distance of one.
            fits = (i < j) & (distance.ravel()[hit] == self.size[j + at] - self.size[i + at] - 2)
            for key in self.earlier:
                fits &= key[i + at] != key[j + at]
            i, j = i[fits], j[fits]
            good = self.one_edit(at, last, i, j)
            found.append((i[good] + at, j[good] + at))
        i, j = (np.concatenate(side) for side in zip(*found))
        return self.order[i], self.order[j]

    def one_edit(self, at: int, last: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whether words of a block, alike in length, share all but one letter at their two ends."""
        size = self.size[at:last]
        inside = np.arange(size[-1]) < size[:, None]
        ahead, behind = np.zeros(inside.shape, np.uint8), np.zeros(inside.shape, np.uint8)
        ahead[inside] = self.letters[self.ends[at]:self.ends[last]]
        behind[inside[:, ::-1]] = ahead[inside]
        behind = np.ascontiguousarray(behind[:, ::-1])
        shared = lambda side: (side[i] != side[j]).argmax(axis=1)
        return shared(ahead) + shared(behind) >= size[j] - 1


def cell_links(cell: pa.RecordBatch) -> pa.RecordBatch:
    """Per word of a cell, its rows sorted by word: how many near words the cell adds, and the most frequent of them."""
    words, n, part = cell["word"].to_pylist(), cell["n"].to_numpy(), cell["part"].to_numpy()
    i, j = Cell([word.encode("latin-1") for word in words], cell["group"][0].as_py()).near()
    if cell["a"][0] != cell["b"][0]:
        across = part[i] != part[j]
        i, j = i[across], j[across]
    word, other = np.concatenate([i, j]), np.concatenate([j, i])
    order = np.lexsort((other, -n[other], word))
    word, other = word[order], other[order]
    word, first, count = np.unique(word, return_index=True, return_counts=True)
    best = other[first]
    return pa.RecordBatch.from_arrays([cell["word"].take(pa.array(word)), pa.array(count), cell["word"].take(pa.array(best)), pa.array(n[best])],
                                      ["word", "n_near", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """Words with others one edit away: word, n_near, near (the most frequent, then the smallest) and near_n.

    ``words`` holds distinct words and their counts, in a table that is cheap to read again.
    """
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word once per letter group, under a checksum of its letters in that group."""
        for batch in batches:
            texts = [word.encode("latin-1") for word in batch["word"].to_pylist()]
            letters = np.frombuffer(b"".join(texts), np.uint8)
            ends = np.cumsum([0, *map(len, texts)])
            for group in range(GROUPS):
                total = np.concatenate([[0], np.cumsum(np.where(letters % GROUPS == group, WEIGHTS[letters], 0))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(texts), group, np.int32)), pa.array(total[ends[1:]] - total[ends[:-1]]), batch["word"], batch["n"]],
                    ["group", "key", "word", "n"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in cells(batches, ["group", "key", "a", "b"]):
            if cell.num_rows > 1:
                yield cell_links(cell)

    filed = words.mapInArrow(file, "group int, key long, word string, n long")
    large = filed.groupBy("group", "key").agg(F.ceil(F.count(F.lit(1)) / PART).alias("parts")).where("parts > 1")
    filed = filed.join(large, ["group", "key"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    filed = filed.withColumn("part", F.pmod(F.xxhash64("word"), "parts")).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    filed = filed.select("group", "key", F.least("part", "with").alias("a"), F.greatest("part", "with").alias("b"), "part", "word", "n")
    cell = ["group", "key", "a", "b"]
    # Comparing takes far longer than its bytes suggest, so the number of tasks follows from the words.
    tasks = words.count() * GROUPS // PART + 8
    links = filed.repartition(tasks, *cell).sortWithinPartitions(*cell, "word").mapInArrow(compare, "word string, n_near long, near string, near_n long")
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near"))
    return links.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.*")


def cells(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[pa.RecordBatch]:
    """The groups of rows with equal ``key``, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch[name].to_numpy() for name in key]
        cuts = np.flatnonzero(np.any([column[1:] != column[:-1] for column in columns], axis=0)) + 1
        bounds = [0, *cuts.tolist(), batch.num_rows]
        for a, b in zip(bounds, bounds[1:]):
            here = tuple(column[a] for column in columns)
            if held and here != last:
                yield joined(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = here
    if held:
        yield joined(held)


def joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)


def with_roots(words: DataFrame) -> DataFrame:
    """Adds ``root``: the word reached by following forms to the last.

    Every form is ``RATIO`` times as frequent as its variant, which bounds the
    steps; each round doubles those taken.
    """
    most = words.agg(F.max("form_n")).first()[0] or 1
    ahead = words.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(log10(most) / log10(RATIO) + 2))):
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return words.join(ahead, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, least: int = 7, occurrences: int = 2, drop_every: int | None = None) -> DataFrame:
    """Every word of ``least`` letters and ``occurrences`` uses or more, with the form it is a variant of.

    Returns word, n, n_near (words one edit away), form (the most frequent of them
    if it stands at least ten times as often, else null), form_n and root. An empty
    table has no words. Rows that repeat count each time; further columns of
    ``docs`` are not read.
    """
    words = stage(word_counts(docs, least, drop_every).where(F.col("n") >= occurrences), "words")
    near = near_words(words)
    known = F.col("near_n") >= RATIO * F.col("n")
    rows = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(known, F.col("near")).alias("form"), F.when(known, F.col("near_n")).alias("form_n"))
    return with_roots(stage(rows, "near_words"))


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants in all documents, in which some words are made to lose a letter."""
    found = spelling_variants(spark.read.parquet(f"{folder}/documents.parquet"), drop_every=31)
    return found.select("word", "form", "root", "n", "n_near", "form_n")

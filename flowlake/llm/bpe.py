"""Byte-level BPE: whole texts to token ids and back.

A text is cut into words by the usual pattern (a word carries the space before
it). For each distinct word one array holds its parts and one the rank of every
adjacent pair. The pair of lowest rank is merged by deleting the boundary inside
it and refreshing the two ranks beside it, until no pair is in the vocabulary.
Words of similar length are rows of one matrix, so each step of the scan serves
thousands of words. Words beyond ``SHORT`` bytes use a heap instead, so a text
without spaces stays cheap.
"""

from __future__ import annotations

import heapq
import json
import os
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.llm.ragged import WordIds, take

#: Rank of a pair that is not in the vocabulary.
NONE = 1 << 30
#: Words are merged together with those of up to so many bytes; the last bound ends the short words.
WIDTHS = (4, 8, 12, 20, 40, 100)
SHORT = WIDTHS[-1]
SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
SPACES = regex.compile(r"\s\s")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable bytes stand for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Bpe:
    """A byte-level BPE vocabulary read from the JSON of the tokenizers library."""

    def __init__(self, vocabulary: str):
        file = json.loads(vocabulary)
        letters = byte_letters()
        vocab = file["model"]["vocab"]
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.special_ids = special
        table = {i: bytes(letters[c] for c in t) for t, i in vocab.items() if t not in special} | {i: t.encode() for t, i in special.items()}
        self.size = max(table) + 1
        tokens = [table.get(i, b"") for i in range(self.size)]
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.ends = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        # Pairs as numbers, in ascending order, with their ranks and the tokens they make. The last entry
        # is greater than any pair, so that a search always ends at an entry.
        pairs = [m if isinstance(m, list) else m.split(" ") for m in file["model"]["merges"]]
        made = {vocab[a] * (self.size + 1) + vocab[b]: (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.pairs = np.array([*sorted(made), 1 << 62], np.int64)
        self.ranks = np.array([made[p][0] for p in sorted(made)] + [NONE], np.int64)
        self.made = np.array([made[p][1] for p in sorted(made)] + [0], np.int64)
        self.by_rank = np.zeros(len(pairs) + 1, np.int64)
        self.by_rank[self.ranks[:-1]] = self.made[:-1]
        self.words = WordIds(self.merge_words, step=50_000)
        self.stretches = WordIds(lambda texts: self.words.encode_all(map(self.split, texts)))

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of pairs of tokens; ``NONE`` where they don't merge."""
        pair = left * (self.size + 1) + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.ranks[at], NONE)

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of single words, and where each word's ids end."""
        data = [word.encode() for word in words]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        whole = np.fromiter((word in self.special_ids for word in words), bool, len(words))
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for low, high in pairwise((0, *WIDTHS)):
            rows = np.flatnonzero((sizes > low) & (sizes <= high) & ~whole)
            for some in np.array_split(rows, len(rows) // 20_000 + 1):
                found += self.merge_short(some, [data[i] for i in some], high)
        for i in np.flatnonzero((sizes > SHORT) | whole):
            ids = [self.special_ids[words[i]]] if whole[i] else self.merge_long(data[i])
            found.append((np.array([i]), np.array([len(ids)]), np.array(ids, np.int64)))
        order = np.concatenate([np.zeros(0, np.int64), *(rows for rows, _, _ in found)])
        counts = np.concatenate([np.zeros(0, np.int64), *(counts for _, counts, _ in found)])
        ids = np.concatenate([np.zeros(0, np.int64), *(ids for _, _, ids in found)])
        return take(ids.astype(np.int32), np.concatenate([[0], np.cumsum(counts)]), np.argsort(order))

    def merge_short(self, rows: np.ndarray, data: list[bytes], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Merge words of up to ``width`` bytes; yields finished rows with the number of their ids and the ids."""
        letters = np.frombuffer(b"".join(word.ljust(width, b"\0") for word in data), np.uint8).reshape(-1, width)
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        none = self.size  # stands behind the end of a word and merges with nothing
        parts = np.where(np.arange(width) < sizes[:, None], self.byte_ids[letters], none)
        ranks = self.ranks_of(parts[:, :-1], parts[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            least = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NONE)
            done = least == NONE
            if done.any():
                ready = parts[done]
                yield rows[done], (ready < none).sum(axis=1), ready[ready < none]
                rows, parts, ranks, at, least = (x[~done] for x in (rows, parts, ranks, at, least))
            if not len(rows):
                return
            # Every row loses the boundary inside its best pair, so the rows stay equally long.
            row = np.arange(len(rows))
            parts = parts[np.arange(parts.shape[1]) != at[:, None] + 1].reshape(len(rows), -1)
            ranks = ranks[np.arange(ranks.shape[1]) != at[:, None]].reshape(len(rows), -1)
            parts[row, at] = self.by_rank[least]
            for beside in (at - 1, at):
                some = np.flatnonzero((beside >= 0) & (beside < ranks.shape[1]))
                left = beside[some]
                ranks[some, left] = self.ranks_of(parts[some, left], parts[some, left + 1])

    def merge_long(self, word: bytes) -> list[int]:
        """The same merges found with a heap of (rank, start), for words of any length."""
        n = len(word)
        parts = self.byte_ids[np.frombuffer(word, np.uint8)]
        first = self.ranks_of(parts[:-1], parts[1:]).tolist()
        part, end, before = parts.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, i, i + 1, i + 2) for i, rank in enumerate(first) if rank < NONE]
        heapq.heapify(heap)

        def offer(start: int) -> None:
            if start >= 0 and end[start] < n:
                pair = part[start] * (self.size + 1) + part[end[start]]
                at = bisect_left(self.pairs, pair)
                if self.pairs[at] == pair:
                    heapq.heappush(heap, (int(self.ranks[at]), start, end[start], end[end[start]]))

        while heap:
            rank, start, middle, stop = heapq.heappop(heap)
            if end[start] != middle or end[middle] != stop:
                continue
            part[start], end[start], end[middle] = int(self.by_rank[rank]), stop, 0
            if stop < n:
                before[stop] = start
            offer(start)
            offer(before[start])
        ids, at = [], 0
        while at < n:
            ids.append(part[at])
            at = end[at]
        return ids

    def pieces(self, text: str) -> list[str]:
        """Stretches of a text whose ids do not depend on their neighbours.

        Where no two white-space characters stand together, a word always
        starts at a space, so the text is cut before each space. Other texts
        are cut by the pattern.
        """
        if "\0" not in text and not SPACES.search(text):
            return text.replace(" ", "\0 ").split("\0")
        return self.split(text)

    def split(self, text: str) -> list[str]:
        """The words of a text, special tokens as words of their own."""
        if not self.special or not self.special.search(text):
            return WORDS.findall(text)
        return list(chain.from_iterable([p] if p in self.special_ids else WORDS.findall(p) for p in self.special.split(text)))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids end."""
        return self.stretches.encode_all(map(self.pieces, texts))

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        texts = []
        for first in range(0, len(ends) - 1, 200):  # positions of single bytes take many times the memory of the text
            some = ends[first:first + 201]
            data, at = take(self.bytes, self.ends, ids[some[0]:some[-1]])
            data, cuts = data.tobytes(), at[some - some[0]]
            texts += [data[a:b].decode("utf-8", "replace") for a, b in pairwise(cuts)]
        return texts


@lru_cache(maxsize=2)
def read_vocabulary(vocabulary: str) -> Bpe:
    return Bpe(vocabulary)


def vocabulary_text(name: str, folder: str | None = None) -> str:
    """A vocabulary file of ``folder``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode(text: Column, vocabulary: str) -> Column:
    """Token ids of a text column; a null text has none."""

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        ids, ends = read_vocabulary(vocabulary).encode(texts.to_pylist())
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))

    return ids_of(F.coalesce(text, F.lit("")))


def decode(ids: Column, vocabulary: str) -> Column:
    """The text of token ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""

    @F.arrow_udf("string")
    def text_of(rows: pa.Array) -> pa.Array:
        ends = rows.offsets.to_numpy()
        return pa.array(read_vocabulary(vocabulary).decode(rows.flatten().to_numpy(), ends - ends[0]), pa.string())

    return text_of(ids)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document its token ids and the text decoded from them: doc_id, ids, decoded.

    A null text counts as empty. Rows with a null or repeated doc_id are
    encoded like any other; further columns of ``docs`` are not read.
    """
    coded = docs.select("doc_id", encode(F.col("text"), vocabulary).alias("ids"))
    return coded.select("doc_id", "ids", decode(F.col("ids"), vocabulary).alias("decoded"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; the digests let two runs or tokenizers be compared."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    coded = encode_documents(docs, vocabulary_text("byte_bpe_50k.json"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

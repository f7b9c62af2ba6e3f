"""Token files: ids in patched frame-of-reference blocks, in order of doc_id.

A file is a sequence of chunks, each closed by a line feed. A chunk starts with
``MAGIC`` and the byte lengths of three number streams: doc_ids, tokens per
document, and token ids. A stream is cut into blocks of ``BLOCK`` numbers. Each
block subtracts its minimum and packs the rest in the width that fits nine
tenths of them; the numbers that need more bits stand in an exception list. The
stream's header holds, per block, its minimum, width, start and exceptions, so
any block can be read without those before it.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import batched, chain, compress, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlake.llm.bpe import vocabulary_text
from flowlake.llm.ragged import WordIds, take
from flowlake.session import run_folder

MAGIC = b"PFOR"
BLOCK = 256
#: Documents in a chunk, at most, and chunks in a file: readers hold one file at a time.
CHUNK = 1_000
CHUNKS = 20
SHARE = 0.9
HEAD = np.dtype([("least", "<i8"), ("width", "u1"), ("start", "<u4"), ("exception", "<u4")])
EXCEPTION = np.dtype([("at", "<u2"), ("value", "<u8")])
#: Stands for a null doc_id.
NO_ID = -(1 << 63)
#: Characters beyond Latin-1, which may have marks to compose, and the small letters of Latin-1.
WIDE = re.compile(r"[^\x00-\xFF]")
LETTERS = re.compile(r"[a-z\xAA\xB5\xBA\xDF-\xF6\xF8-\xFF]+")
#: What a word holds if its ids may not be those of its parts.
JOINED = re.compile(rf"'|<\||{WIDE.pattern}")
PARTS = re.compile(rf"{LETTERS.pattern}|{LETTERS.pattern.replace('[', '[^')}")


def by_width(width: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of equal width, few at a time: single bits take many times the memory of packed ones."""
    for bits in np.unique(width[width > 0]).tolist():
        same = np.flatnonzero(width == bits)
        for at in range(0, len(same), 500):
            yield bits, same[at:at + 500]


def pack(values: np.ndarray) -> bytes:
    """One number stream: count, block headers, packed blocks, exceptions."""
    count = len(values)
    blocks = -(-count // BLOCK)
    if not blocks:
        return np.uint32(0).tobytes()
    padded = np.full(blocks * BLOCK, values[-1], np.int64)
    padded[:count] = values
    table = padded.reshape(blocks, BLOCK)
    least = table.min(axis=1)
    rest = (table - least[:, None]).view(np.uint64)
    # The width that holds the value at the ninth decile; every larger value above it is an exception.
    middle = np.sort(rest, axis=1)[:, int(SHARE * BLOCK) - 1]
    width = np.array([int(v).bit_length() for v in middle], np.uint8)
    limit = np.where(width < 64, (np.uint64(1) << np.minimum(width, 63).astype(np.uint64)) - np.uint64(1), np.uint64(2**64 - 1))
    row, at = np.nonzero(rest > limit[:, None])
    exceptions = np.empty(len(row), EXCEPTION)
    exceptions["at"], exceptions["value"] = at, rest[row, at]
    rest[row, at] = 0
    head = np.empty(blocks, HEAD)
    head["least"], head["width"] = least, width
    sizes = width.astype(np.int64) * (BLOCK // 8)
    head["start"] = np.cumsum(sizes) - sizes
    head["exception"] = np.searchsorted(row, np.arange(blocks))
    body = np.zeros(int(sizes.sum()), np.uint8)
    for bits, same in by_width(width):
        digits = np.unpackbits(rest[same].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little", count=bits)
        packed = np.packbits(digits.reshape(len(same), -1), axis=1, bitorder="little")
        body[head["start"][same].astype(np.int64)[:, None] + np.arange(packed.shape[1])] = packed
    return np.uint32(count).tobytes() + head.tobytes() + body.tobytes() + exceptions.tobytes()


def unpack(stream: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """Numbers ``first`` to ``last`` of a stream; only the blocks that hold them are read."""
    count = int(np.frombuffer(stream, "<u4", 1)[0])
    last = count if last is None else min(last, count)
    if first >= last:
        return np.zeros(0, np.int64)
    blocks = -(-count // BLOCK)
    head = np.frombuffer(stream, HEAD, blocks, 4)
    origin = 4 + blocks * HEAD.itemsize
    end = int(head["start"][-1]) + int(head["width"][-1]) * (BLOCK // 8)
    exceptions = np.frombuffer(stream, EXCEPTION, offset=origin + end)
    body = np.frombuffer(stream, np.uint8, end, origin)
    a, b = first // BLOCK, -(-last // BLOCK)
    found = np.zeros((b - a, BLOCK), np.uint64)
    for bits, same in by_width(head["width"][a:b]):
        packed = body[head["start"][a:b][same].astype(np.int64)[:, None] + np.arange(bits * BLOCK // 8)]
        digits = np.unpackbits(packed, axis=1, bitorder="little").reshape(-1, bits)
        whole = np.zeros((len(digits), 64), np.uint8)
        whole[:, :bits] = digits
        found[same] = np.packbits(whole, axis=1, bitorder="little").view("<u8").reshape(-1, BLOCK)
    bounds = np.append(head["exception"], len(exceptions)).astype(np.int64)
    some = exceptions[bounds[a]:bounds[b]]
    found[np.repeat(np.arange(b - a), np.diff(bounds[a:b + 1])), some["at"]] = some["value"]
    values = found.view(np.int64) + head["least"][a:b, None]
    return values.ravel()[first - a * BLOCK:last - a * BLOCK]


def chunk(docs: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    streams = [pack(docs), pack(lengths), pack(ids)]
    return MAGIC + np.array([len(s) for s in streams], "<u8").tobytes() + b"".join(streams)


def chunks(content: bytes) -> Iterator[list[bytes]]:
    """The three number streams of every chunk of a file."""
    at = 0
    while at < len(content):
        if content[at:at + 4] != MAGIC:
            raise ValueError(f"no chunk at byte {at}")
        sizes = np.frombuffer(content, "<u8", 3, at + 4).astype(np.int64)
        cuts = at + 28 + np.concatenate([[0], np.cumsum(sizes)])
        if content[cuts[-1]:cuts[-1] + 1] != b"\n":
            raise ValueError(f"the chunk at byte {at} is cut short")
        yield [content[a:b] for a, b in pairwise(cuts.tolist())]
        at = int(cuts[-1]) + 1


def plain(text: str) -> bool:
    """Whether letters can be made small before the tokenizer sees the text.

    It looks for special tokens, which start with ``<|``, and composes letters with
    their marks before it makes letters small. Latin-1 has no marks to compose.
    """
    return "<|" not in text and (text.isascii() or not WIDE.search(text))


class LibraryTokens:
    """A tokenizer of the tokenizers library that encodes each distinct run of letters once.

    Its vocabulary makes letters small and joins nothing across white space, so the
    ids of a text are those of its words. If it is a byte-level one that marks the
    ends of words, it also keeps letters apart from all else but apostrophes, so
    the ids of a word are those of its parts.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        mark = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.marked = bool(mark) and "ByteLevel" in str(self.tokenizer.pre_tokenizer)
        if self.marked:
            # Small letters need no normalising and no pattern, which take most of the library's time.
            self.letters = Tokenizer(self.tokenizer.model)
            self.letters.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
            tokens = self.tokenizer.get_vocab()
            self.last = np.zeros(max(tokens.values()) + 1, bool)
            self.last[[i for token, i in tokens.items() if token.endswith(mark)]] = True
        self.parts = WordIds(self.part_ids, step=50_000)

    @staticmethod
    def folded(text: str) -> str:
        """A text with single spaces for line feeds, in lower case where that can't change its ids, so that fewer words are distinct."""
        text = text.replace("\n", " ")
        return text.lower() if plain(text) else " ".join(word.lower() if plain(word) else word for word in text.split(" "))

    def split_word(self, word: str) -> list[str]:
        """A word's runs of letters and what stands between them; an apostrophe may belong to the letters after it."""
        if word.isascii() and word.isalpha():
            return [word]
        return PARTS.findall(word) if self.marked and not JOINED.search(word) else [word]

    def part_ids(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of single parts, and where each part's ids end."""
        letters = np.fromiter((self.marked and LETTERS.fullmatch(part) is not None for part in parts), bool, len(parts))
        ids, sizes = array("i"), array("q")
        for some in batched(compress(parts, ~letters), 10_000):  # the library's results take far more memory than the ids
            for found in self.tokenizer.encode_batch_fast(some, add_special_tokens=False):
                part = found.ids
                ids.extend(part)
                sizes.append(len(part))
        others = len(ids)
        for some in batched(compress(parts, letters), 1_000):
            ids.extend(self.letters.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids)
        ids = np.array(ids, np.int32)
        # The last id of each run of letters is marked.
        ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64), others + 1 + np.flatnonzero(self.last[ids[others:]]) if self.marked else []])
        return take(ids, ends.astype(np.int64), np.argsort(np.argsort(letters, kind="stable")))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids end."""
        lists = pc.split_pattern(pa.array(map(self.folded, texts), pa.large_string()), " ")
        words = lists.values.dictionary_encode()
        ids, ends = take(*self.parts.encode_all(map(self.split_word, words.dictionary.to_pylist())), words.indices.to_numpy())
        return ids, ends[lists.offsets.to_numpy()]


@lru_cache(maxsize=2)
def library_tokens(vocabulary: str) -> LibraryTokens:
    return LibraryTokens(vocabulary)


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Write the ids of every document, each followed by ``end_id``, to a new folder of token files.

    Files and the documents in them are in ascending order of doc_id, rows without
    one first. A null text counts as empty. Further columns of ``docs`` are not read.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in chain.from_iterable((b.slice(at, CHUNK) for at in range(0, b.num_rows, CHUNK)) for b in batches):
            ids, ends = library_tokens(vocabulary).encode(batch["text"].to_pylist())
            ids = np.insert(ids, ends[1:], end_id)
            names = batch["doc_id"].fill_null(NO_ID).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array([chunk(names, np.diff(ends) + 1, ids)])], ["data"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).orderBy("doc_id")
    # The text writer copies the bytes of a string as they are.
    rows.mapInArrow(encoded, "data binary").select(F.col("data").cast("string")).write.option("maxRecordsPerFile", CHUNKS).text(path)


def map_documents(spark: SparkSession, path: str, summary: Callable[[np.ndarray, np.ndarray], pa.Array], kind: str) -> DataFrame:
    """Documents of a folder of token files: doc_id, start (ids of all documents before it), n_tokens and ``value``.

    ``summary`` makes the values, of type ``kind``, from the ids of a chunk and the places where its documents end.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library_tokens.cache_clear()  # a worker that has written tokens needs its memory now
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                before = 0
                for streams in chunks(content.as_py()):
                    docs, lengths, ids = map(unpack, streams)
                    ends = np.concatenate([[0], np.cumsum(lengths)])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file.as_py()] * len(docs)), pa.array(docs, mask=docs == NO_ID), pa.array(before + ends[:-1]),
                         pa.array(lengths), summary(ids, ends)], ["path", "doc_id", "start", "n_tokens", "value"])
                    before += int(ends[-1])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library_tokens.cache_clear()
        for batch in batches:
            sizes = [sum(int(unpack(lengths).sum()) for _, lengths, _ in chunks(c.as_py())) for c in batch["content"]]
            yield pa.RecordBatch.from_arrays([batch["path"], pa.array(sizes, pa.int64())], ["path", "n"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    docs = files.mapInArrow(read, f"path string, doc_id long, start long, n_tokens long, value {kind}")
    # One short row per file. A task's files follow each other; both stand as numbers of any length in the name.
    sizes = files.mapInArrow(measure, "path string, n long")
    number = lambda pattern: F.regexp_extract("path", pattern, 1).cast("long")
    order = Window.orderBy(number(r"part-(\d+)-[^/]*$"), number(r"-c(\d+)\.[^/]*$"))
    before = sizes.select("path", (F.sum("n").over(order) - F.col("n")).alias("before"))
    return docs.join(F.broadcast(before), "path").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "value")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder of token files: doc_id, start (ids of all documents before it), ids."""
    lists = lambda ids, ends: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
    return map_documents(spark, path, lists, "array<int>").select("doc_id", "start", F.col("value").alias("ids"))


def checksums(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Per document the unsigned CRC-32 of its ids as little-endian 32-bit numbers."""
    data = memoryview(ids.astype("<u4").tobytes())
    return pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in pairwise(ends.tolist())], pa.int64())


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and summarise what each document holds."""
    path = run_folder(spark, "tokens")
    write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path, vocabulary_text("word_bpe_49k.json"), end_id=2)
    return map_documents(spark, path, checksums, "long").withColumnRenamed("value", "ids_crc32")

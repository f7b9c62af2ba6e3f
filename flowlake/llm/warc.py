"""Web archives in WARC format, compressed with Zstandard and a dictionary per file.

A file starts with a skippable frame that holds its dictionary. Every record
follows as a frame of its own, so one record can be read without the others.
Empty skippable frames stand between them, which readers pass over.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.session import run_folder

DICTIONARY = 0x184D2A5D
#: An empty skippable frame: magic number 0x184D2A50 and length 0.
GAP = "P*M\x18\0\0\0\0"
#: Payloads below this size are stored each time.
LEAST = 100
#: Characters of payloads that a file's dictionary is trained on.
TRAINING = 2_000_000
URN = "urn:page:"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary, fault string"


def record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP head and leaves out the payload."""
    revisit = refers_to is not None
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block += b"" if revisit else payload
    name = f"{URN}{'' if page is None else page}"
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": name if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        **({"WARC-Refers-To": f"<{URN}{refers_to}>", "WARC-Profile": REVISIT} if revisit else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{key}: {value}\r\n" for key, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def dictionary(payloads: list[bytes]) -> bytes:
    """A dictionary for similar payloads; empty where there are too few to train one."""
    sample, size = [], 0
    for payload in payloads:
        if size > TRAINING:
            break
        sample.append(payload)
        size += len(payload)
    try:
        return zstandard.train_dictionary(32_768, sample).as_bytes()
    except zstandard.ZstdError:
        return b""


def parse_fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {key.strip().lower(): value.strip() for key, colon, value in (line.partition(":") for line in lines) if colon}


def parse(data: bytes) -> dict:
    """The fields of a record; ``fault`` says what is wrong with its headers or lengths, else it is None."""
    head, blank, rest = data.partition(b"\r\n\r\n")
    fields = parse_fields(head)
    number = lambda text: int(m[1]) if (m := re.fullmatch(rf"<?{URN}(\d+)>?", text or "")) else None
    length = fields.get("content-length", "")
    block, end = rest[:-4], rest[-4:]
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = parse_fields(http).get("content-length", "")
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha256:")
    fault = None
    if not head.startswith(b"WARC/1.") or not blank:
        fault = "no WARC header"
    elif kind not in ("response", "revisit"):
        fault = f"record type {kind}"
    elif not length.isdecimal() or int(length) != len(block) or end != b"\r\n\r\n":
        fault = "record length"
    elif not stated.isdecimal() or kind == "response" and int(stated) != len(payload):
        fault = "payload length"
    elif kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        fault = "payload digest"
    return {
        "page_id": number(fields.get("warc-record-id")), "url": fields.get("warc-target-uri"), "record_type": kind,
        "refers_to": number(fields.get("warc-refers-to")), "payload_digest": digest,
        "payload_bytes": int(stated) if stated.isdecimal() else None, "payload": payload if kind == "response" else None, "fault": fault,
    }


def frames(content: bytes) -> Iterator[bytes]:
    """The decompressed frames of a file, read with the dictionary in its leading skippable frame."""
    view, at, reader = memoryview(content), 0, zstandard.ZstdDecompressor()
    while at < len(content):
        magic, size = struct.unpack_from("<II", content.ljust(at + 8, b"\0") if at + 8 > len(content) else content, at)
        if magic >> 4 == DICTIONARY >> 4:
            if magic == DICTIONARY and at == 0 and size:
                known = zstandard.ZstdCompressionDict(content[8:8 + size])
                reader = zstandard.ZstdDecompressor(dict_data=known)
            at += 8 + size
            continue
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if at >= len(content):
                raise ValueError("the last frame is cut short")
            step = view[at:at + 65_536]
            parts.append(frame.decompress(step))
            at += len(step)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page to a new folder of archives.

    Of pages with equal payloads of at least ``LEAST`` bytes, the one with the
    smallest page_id holds the payload and the others refer to it. A null html counts
    as empty. A page without an id is always stored whole. Further columns of
    ``pages`` are not read.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    copies = rows.where((F.octet_length("html") >= LEAST) & F.col("page_id").isNotNull()).select("page_id", "digest")
    firsts = copies.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = copies.join(firsts, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = None
        for batch in batches:
            payloads = [html.encode() for html in batch["html"]]
            out = []
            if writer is None:
                known = dictionary(payloads)
                out.append(struct.pack("<II", DICTIONARY, len(known)) + known)
                writer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(known) if known else None)
            for page, url, digest, refers_to, body in zip(batch["page_id"], batch["url"], batch["digest"], batch["refers_to"], payloads):
                whole = [None if pd.isna(x) else int(x) for x in (page, refers_to)]
                out.append(writer.compress(record(whole[0], url, body, digest, whole[1], date)))
            yield pd.DataFrame({"data": out})

    marked = rows.join(again, ["page_id", "digest"], "left").select(F.col("page_id").cast("string"), "url", "html", "digest", F.col("refers_to").cast("string"))
    # The text writer copies the bytes of a string as they are.
    marked.mapInPandas(compress, "data binary").select(F.col("data").cast("string")).write.option("lineSep", GAP).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of a folder of archives, with the columns of ``FIELDS``."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for data in frames(content):
                    rows.append(parse(data))
                    if len(rows) == 1_000:
                        yield pd.DataFrame(rows).astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})
                        rows = []
                if rows:
                    yield pd.DataFrame(rows).astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInPandas(read, FIELDS)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and list what each record holds."""
    path = run_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "fault")

"""Brute-force statements of what the text operators compute, and the odd rows they are tested on."""

import re
from collections import Counter

import numpy as np
import xxhash

TEXTS = [
    "The quick brown fox jumps over the lazy dog near the river bank today.",
    "the QUICK brown fox jumps over the lazy dog near the river bank today.",
    "The quick brown fox jumps over the lazy cat near the river bank today.",
    "", None, None, " \t\n ", "one", "two words", "É é Straße 中文 字 ١٢ ½ 🙂",
    "a　b  c\x00d\r\n\x1c e <|endoftext|> f", "spam " * 400, "x" * 3000,
    "Released under the MIT License. Also CC BY-NC 4.0, and under the mit license",
    " ".join(f"w{i}" for i in range(200)), "lead " + " ".join(f"w{i}" for i in range(40, 160)) + " tail",
]


def documents(spark):
    """Odd texts under ids in no order, one row twice, one without an id, and columns named like the operators' own."""
    rows = [(997 * (i + 1) % 101, text, "key", i) for i, text in enumerate(TEXTS)]
    rows += [rows[0], (None, "no id", "key", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, hash string, start int")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def simhash(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    runs = [" ".join(found[i:i + 3]) for i in range(len(found) - 2)] or ([" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints, distance):
    """Smallest id reachable over fingerprints within ``distance``; prints: {id: fingerprint}."""
    root = dict(zip(prints, prints))
    values = np.array(list(prints.values()), np.uint64)
    ids = np.array(list(prints))
    changed = True
    while changed:
        changed = False
        for i, value in prints.items():
            near = ids[np.bitwise_count(values ^ np.uint64(value)) <= distance]
            least = min(root[j] for j in near.tolist())
            changed |= least < root[i]
            root[i] = least
    return root


def without_repeats(texts, window):
    """{id: (words, removed, kept text)}; texts: {id: text}."""
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", texts[i] or "") for i in sorted(texts)}
    first, result = {}, {}
    for i, found in split.items():
        for k in range(len(found) - window + 1):
            first.setdefault(tuple(found[k:k + window]), i)
    for i, found in split.items():
        gone = {k + j for k in range(len(found) - window + 1) if first[tuple(found[k:k + window])] < i for j in range(window)}
        result[i] = len(found), len(gone), " ".join(w for k, w in enumerate(found) if k not in gone)
    return result


def leaks(text, item, similarity):
    """Whether some window of the item's length has nearly the same runs of five words."""
    have, want = words(text), words(item)
    runs = lambda some: Counter(tuple(some[k:k + 5]) for k in range(len(some) - 4))
    wanted = runs(want)
    return bool(wanted) and any(
        (both := runs(have[k:k + len(want)])) and sum((both & wanted).values()) >= similarity * sum((both | wanted).values())
        for k in range(max(1, len(have) - len(want) + 1))
    )

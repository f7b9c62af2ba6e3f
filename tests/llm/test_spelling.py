"""Spelling variants against a brute-force statement that compares words pair by pair."""

import random
import re
import zlib
from collections import Counter

import plain
import pytest

from flowlake.llm import spelling


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + 1:] == b[k + 1:] or a[k + 1:] == b[k:] or a[k:] == b[k + 1:]


def variants(rows, least, occurrences, every=None):
    """{word: (n, near words, form, form's n, root)}; rows: (doc_id, text)."""
    counts = Counter()
    for name, text in rows:
        for word in map(plain.lower, re.findall("[A-Za-zÀ-ÿ]+", text or "")):
            check = zlib.crc32(f"{'' if name is None else name}:{word}".encode())
            at = check % len(word)
            counts[word[:at] + word[at + 1:] if every and check % every == 0 else word] += 1
    counts = {word: n for word, n in counts.items() if len(word) >= least and n >= occurrences}
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    best = {word: min(others, key=lambda other: (-counts[other], other), default=None) for word, others in near.items()}
    form = {word: other if other and counts[other] >= 10 * counts[word] else None for word, other in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {word: (n, len(near[word]), form[word], counts.get(form[word]), root(word)) for word, n in counts.items()}


def found(docs, **options):
    rows = spelling.spelling_variants(docs, **options).collect()
    assert len({row.word for row in rows}) == len(rows)
    return {row.word: (row.n, row.n_near, row.form, row.form_n, row.root) for row in rows}


@pytest.fixture(scope="module")
def misspelt():
    """Made up for the test: frequent words, some with one letter changed, in chains of ten times each."""
    rng = random.Random(5)
    stems = ["".join(rng.choices("abcdeé", k=rng.randint(4, 7))) for _ in range(60)]
    edit = lambda w, k, c: rng.choice([w[:k] + c + w[k + 1:], w[:k] + w[k + 1:], w[:k] + c + w[k:]])
    words = []
    for stem in stems:
        for n in (300, 25, 2):
            words += [stem] * n
            stem = edit(stem, rng.randrange(len(stem)), rng.choice("abcdeéÀ"))
    rng.shuffle(words)
    rows = [(i, " ".join(words[i::40]).replace("a", "A", 50)) for i in range(40)]
    return [*rows, (99, None), (98, ""), (None, "x" * 70_000 + " " + "x" * 69_999 + " " + "x" * 70_000 + " " + "x" * 69_999), (3, "ab×÷ cd÷×ab字abcdef字abcdef")]


@pytest.mark.parametrize("part", [spelling.PART, 40])
def test_variants_equal_those_found_pair_by_pair(spark, misspelt, part, monkeypatch):
    monkeypatch.setattr(spelling, "PART", part)
    docs = spark.createDataFrame([(*row, "w", 1) for row in misspelt], "doc_id long, text string, word string, n int")
    want = variants(misspelt, 4, 2)
    assert any(root not in (word, form) for word, (_, _, form, _, root) in want.items())
    assert found(docs, least=4, occurrences=2) == want


def test_planted_misspellings(spark, misspelt):
    docs = spark.createDataFrame(misspelt[:-2], "doc_id long, text string")
    assert found(docs, least=5, occurrences=1, drop_every=3) == variants(misspelt[:-2], 5, 1, 3)


def test_a_table_without_words_has_no_variants(spark):
    assert found(spark.createDataFrame([(1, None), (2, "12 34")], "doc_id long, text string")) == {}
    assert found(spark.createDataFrame([], "doc_id long, text string")) == {}

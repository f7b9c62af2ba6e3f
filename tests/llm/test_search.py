"""Ranked search against a brute-force score of every document."""

import random
import re
from collections import Counter
from math import floor, log

import plain
import pytest

from flowlake.llm import search


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", plain.lower(text))


def ranking(docs, items, best):
    """Sorted (item_id, rank, doc_id, score); docs and items: (id, text)."""
    held = [(name, Counter(terms(text))) for name, text in docs]
    filled, total = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    uses = Counter(term for _, c in held for term in c)
    queries = {}
    for name, text in items:
        queries.setdefault(name, set()).update(terms(text))
    rows = []
    for item, query in queries.items():
        scores = []
        for name, c in held:
            m = 50 + 50 * c.total() * filled // total if total else 0
            score = sum(floor(1000 * log((2 * filled + 2) / (2 * uses[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in query if c[t])
            scores.append((-score, name is None, name))
        rows += [(item, k, name, -score) for k, (score, _, name) in enumerate(sorted(s for s in scores if s[0])[:best], 1)]
    return sorted(rows, key=str)


def test_odd_texts(spark):
    docs = plain.documents(spark)
    items = [(1, "quick BROWN fox"), (1, "lazy"), (2, None), (3, "w10 w50 w190 spam"), (4, "中文 é É ½"), (5, "nowhere"), (6, "id"), (7, "")]
    benchmark = spark.createDataFrame([(*item, 9) for item in items], "item_id long, text string, score int")
    want = ranking([(r.doc_id, r.text) for r in docs.collect()], items, 50)
    assert want and sorted(map(tuple, search.rank_documents(docs, benchmark).collect()), key=str) == want
    assert search.rank_documents(docs.where("false"), benchmark).count() == 0
    assert search.rank_documents(docs, benchmark.where("false")).count() == 0


@pytest.mark.parametrize(("queries", "bundles", "size"), [(50_000, 2_000, 5_000), (3, 2, 7)])
def test_any_number_of_passes_bundles_and_slices_gives_the_same_ranking(spark, monkeypatch, queries, bundles, size):
    for name, value in (("QUERIES", queries), ("BUNDLES", bundles), ("SLICE", size)):
        monkeypatch.setattr(search, name, value)
    rng = random.Random(9)
    text = lambda n: " ".join(f"t{int(rng.paretovariate(0.7))}" for _ in range(n))
    # Many equal texts under different ids tie for the last ranks, and one text is very long.
    docs = [(i, text(rng.randint(1, 60))) for i in range(80)] + [(1000 - i, "t1 t2 t3") for i in range(40)] + [(500, text(300_000))]
    items = [(i, text(8)) for i in range(8)]
    table = lambda rows, name: spark.createDataFrame(rows, f"{name} long, text string").repartition(3)
    assert sorted(map(tuple, search.rank_documents(table(docs, "doc_id"), table(items, "item_id"), 20).collect()), key=str) == ranking(docs, items, 20)

"""The mix of sources against plain statements of its targets and its laws."""

import random
import re
from collections import Counter

import plain

from flowlake.llm import mixing


def targets(sizes, weights, share, most):
    """{source: target}, by sharing what stopped sources leave until none is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    stopped = set()
    while True:
        left, open_ = share * sum(sizes.values()) - sum(most * sizes[s] for s in stopped), [s for s in order if s not in stopped]
        per = left / sum(weight[s] for s in open_) if open_ else 0
        above = {s for s in open_ if weight[s] * per > most * sizes[s]}
        if not above:
            return {s: most * sizes[s] if s in stopped else weight[s] * per for s in order}
        stopped |= above


def test_each_source_gives_its_exact_budget(spark):
    rng = random.Random(8)
    # A third of the rows has one source, one text is very long, and one source has no words.
    rows = [(i, rng.choice(["hot", "hot", "ä", "b", "C", "z", None]), "w x " * rng.randint(0, 40)) for i in range(600)]
    rows += [(1000, "b", "long " * 300_000), (1001, "blank", " \t\n"), (1002, "blank", None), (None, "z", "no id"), (5, "z", "again"), (5, "z", "again")]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, source string, text string, key int")
    words = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sizes, taken = Counter(), Counter()
    for _, source, text in rows:
        sizes[source] += words(text)
    plan = mixing.mixing_plan(docs).collect()
    assert sorted(((r.doc_id, r.source, r["size"]) for r in plan), key=str) == sorted(((i, s, words(t)) for i, s, t in rows), key=str)
    want = targets(sizes, (3, 1, 2), 1.5, 2)
    for row in plan:
        taken[row.source] += row.taken
        assert row.source_size == sizes[row.source] and abs(row.target - want[row.source]) < 1e-6 * (1 + row.target)
        passes = int(want[row.source] / sizes[row.source]) if sizes[row.source] else 0
        assert passes * row["size"] <= row.taken <= min(2, passes + 1) * row["size"]
    assert {s: taken[s] for s in sizes} == {s: round(want[s]) for s in sizes}
    # The same rows in other partitions give the same mix.
    assert sorted(map(tuple, mixing.mixing_plan(docs.repartition(7)).collect()), key=str) == sorted(map(tuple, plan), key=str)


def test_odd_rows(spark):
    docs = plain.documents(spark).selectExpr("*", "if(doc_id % 2 = 0, 'even', null) source")
    plan = mixing.mixing_plan(docs).collect()
    assert len(plan) == docs.count() and all(r.taken <= 2 * r["size"] for r in plan)
    assert mixing.mixing_plan(docs.where("false")).count() == 0
    blank = mixing.mixing_plan(docs.where("text = ''")).collect()
    assert blank and all((r.taken, r.target) == (0, 0) for r in blank)

"""Filters that drop documents judge each row by its own text."""

from flowlake.llm import decontaminate, exact_dedup, simhash

A, B = " ".join(f"a{i}" for i in range(60)), " ".join(f"b{i}" for i in range(60))


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, version string, start int")


def kept(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_equal_texts(spark):
    docs = table(spark, [(5, A), (5, B), (9, A), (7, "twice"), (7, "twice"), (8, "Case"), (8, "case"), (None, "no id"), (3, None), (4, "")])
    found = exact_dedup.drop_duplicates(docs)
    assert found.columns == docs.columns
    rows = kept(found)
    assert [(i, t.lower() if t else "") for i, t in rows] == sorted([(5, B), (9, A), (7, "twice"), (8, "case"), (None, "no id"), (4, "")], key=str)
    assert exact_dedup.drop_duplicates(docs.where("false")).count() == 0


def test_near_texts(spark):
    docs = table(spark, [(2, A), (5, A), (5, B), (None, A)])
    assert kept(simhash.drop_near_duplicates(docs)) == sorted([(2, A), (5, B), (None, A)], key=str)
    assert simhash.drop_near_duplicates(docs.where("false")).count() == 0


def test_benchmark_texts(spark):
    docs = table(spark, [(1, A), (1, B), (2, None), (None, A)])
    benchmark = spark.createDataFrame([(1, A)], "item_id long, text string")
    assert kept(decontaminate.drop_leaks(docs, benchmark)) == sorted([(1, B), (2, None), (None, A)], key=str)
    assert decontaminate.drop_leaks(docs.where("false"), benchmark).count() == 0

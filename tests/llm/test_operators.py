"""Each text operator against its brute-force statement, an exact round trip or held-out labels."""

import hashlib
import random
import tracemalloc

import numpy as np
import plain
import pytest
from pyspark.sql import functions as F

from flowlake.llm import bpe, decontaminate, exact_dedup, licenses, packed_tokens, simhash, substrings, toxicity, warc

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def docs(spark):
    return plain.documents(spark).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def library_ids(vocabulary, texts):
    tokenizer = tokenizers.Tokenizer.from_str(vocabulary)
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def odd_strings(count):
    """Random strings over letters, marks, digits and spaces that split words in unusual places."""
    rng = random.Random(7)
    letters = "ab  \n\t'sdllÉé中१२ 🙂́ 　\x1c\x85\x00_-!²½ΣςA"
    return ["".join(rng.choices(letters, k=rng.randint(0, 30))) for _ in range(count)] + ["ab" * 400, "thth ion" * 60]


def test_bpe_equals_the_library_and_decodes_back(docs, empty):
    vocabulary = bpe.vocabulary_text("byte_bpe_50k.json")
    rows = bpe.encode_documents(docs, vocabulary).collect()
    assert len(rows) == docs.count() and bpe.encode_documents(empty, vocabulary).count() == 0
    by_text = dict(zip(plain.TEXTS, library_ids(vocabulary, plain.TEXTS)))
    assert sorted(r.ids for r in rows if r.doc_id is not None) == sorted([*library_ids(vocabulary, plain.TEXTS), by_text[plain.TEXTS[0]]])
    assert {r.decoded for r in rows} == {t or "" for t in plain.TEXTS} | {"no id"}


def test_bpe_on_odd_strings():
    vocabulary = bpe.vocabulary_text("byte_bpe_50k.json")
    texts = odd_strings(3_000)
    ids, ends = bpe.Bpe(vocabulary).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == library_ids(vocabulary, texts)


def test_token_files_round_trip(spark, docs, tmp_path):
    vocabulary = bpe.vocabulary_text("word_bpe_49k.json")
    packed_tokens.write_tokens(docs, f"{tmp_path}/tokens", vocabulary, end_id=2)
    rows = sorted(packed_tokens.read_tokens(spark, f"{tmp_path}/tokens").collect(), key=lambda r: r.start)
    order = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    assert [r.doc_id for r in rows] == [r.doc_id for r in order]
    assert [r.ids for r in rows] == [[*ids, 2] for ids in library_ids(vocabulary, [r.text for r in order])]
    assert [r.start for r in rows] == np.cumsum([0, *(len(r.ids) for r in rows)])[:-1].tolist()


def test_reading_packed_numbers_takes_little_memory():
    values = np.random.default_rng(0).integers(0, 50_000, 1_000_000)
    stream = packed_tokens.pack(values)
    tracemalloc.start()
    try:
        found = packed_tokens.unpack(stream)
        assert tracemalloc.get_traced_memory()[1] < 6 * values.nbytes
    finally:
        tracemalloc.stop()
    assert (found == values).all()


def test_token_ids_of_capitals_equal_the_library():
    # Made up for the test: special tokens in capitals, and capitals with marks that compose only before they are made small.
    texts = ["a <|ENDOFTEXT|> b", "<|EndOfText|>", "x<|endoftext|>Y", "J\u030c T\u0308 H\u0331 W\u030a", "ΣΑΣ İ É E\u0301 Plain WORDS", *odd_strings(500)]
    vocabulary = bpe.vocabulary_text("word_bpe_49k.json")
    ids, ends = packed_tokens.LibraryTokens(vocabulary).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == library_ids(vocabulary, texts)


def test_runs_of_letters_are_encoded_once():
    texts = ["word Word, (WORD) word-word", "Été été; ÉTÉ 1º aº µm ²x", "don't 'sword x'sy DON'T", "\xa0a\xa0.\x85. ß ÿ÷ÿ × naïve"]
    vocabulary = bpe.vocabulary_text("word_bpe_49k.json")
    tokens = packed_tokens.LibraryTokens(vocabulary)
    ids, ends = tokens.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == library_ids(vocabulary, texts)
    tokens = packed_tokens.LibraryTokens(vocabulary)
    tokens.encode(texts[:1])
    assert set(tokens.parts) == {"word", ",", "(", ")", "-"}


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 3_000])
def test_packed_numbers_round_trip(size):
    rng = np.random.default_rng(size)
    values = rng.integers(0, 300, size)
    values[rng.random(size) < 0.05] = 2**50
    stream = packed_tokens.pack(values)
    assert (packed_tokens.unpack(stream) == values).all() and (packed_tokens.unpack(stream, 3, 300) == values[3:300]).all()


def test_exact_duplicates(docs, texts, empty):
    groups = {}
    for i, text in texts.items():
        groups.setdefault(plain.lower(text), []).append(i)
    for row in exact_dedup.duplicate_groups(docs).where("doc_id is not null").collect():
        group = groups[plain.lower(texts[row.doc_id])]
        assert (row.keep_id, row.kept) == (max(group), row.doc_id == max(group))
        assert row.text_sha256 == hashlib.sha256(plain.lower(texts[row.doc_id]).encode()).hexdigest()
    assert exact_dedup.drop_duplicates(docs).columns == docs.columns
    assert exact_dedup.duplicate_groups(empty).count() == 0


@pytest.mark.parametrize("group", [simhash.GROUP, 1])
def test_near_duplicates(docs, texts, group):
    prints = {i: plain.simhash(text) for i, text in texts.items()}
    rows = simhash.near_duplicates(docs, distance=3, group=group).where("doc_id is not null").collect()
    assert {r.doc_id: r.print % 2**64 for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == plain.components(prints, 3)


def test_near_fingerprints_in_a_large_group(spark):
    rng = random.Random(3)
    prints = {i: 0xABCDEF ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for i in range(300)}
    import pandas as pd
    rows = pd.DataFrame({"part": 0, "key": 0, "doc": list(prints), "print": np.array(list(prints.values()), np.uint64).view(np.int64)})
    links = simhash.group_links(rows, 3)
    assert len(links) < 300
    roots = {r.node: r.root for r in simhash.components(spark.createDataFrame(links)).collect()}
    assert {i: roots.get(i, i) for i in prints} == plain.components(prints, 3)


@pytest.mark.parametrize("bucket", [substrings.BUCKET, 0])
def test_repeated_passages(docs, texts, bucket):
    rows = substrings.remove_repeats(docs, window=50, bucket=bucket).where("doc_id is not null").collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in rows} == plain.without_repeats(texts, 50)


def test_benchmark_leaks(spark, docs, texts):
    items = {1: " ".join(f"W{i}" for i in range(50, 80)), 2: "quick brown fox jumps over the lazy dog", 3: "one", 4: None,
             5: " ".join(f"w{i}" for i in [*range(100, 130), 0, *range(131, 160)])}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    want = {(i, j) for i, text in texts.items() for j, item in items.items() if plain.leaks(text, item, 0.8)}
    assert want and {(r.doc_id, r.item_id) for r in decontaminate.leaks(docs, benchmark).collect()} == want
    kept = decontaminate.drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {*texts, None} - {i for i, _ in want}


def test_benchmark_item_with_swapped_halves_and_cut_short(spark):
    item = [f"w{i}" for i in range(59)]
    texts = {1: "lead in " + " ".join(item[30:] + item[:30]) + " and out", 2: " ".join(item[:50]), 3: " ".join(item[:40]),
             4: " ".join(item[40:] + item[20:40] + item[:20]) + " end", 5: " ".join(item[::-1]), 6: "a b " + " ".join(item[:25] + ["x"] * 9 + item[25:])}
    want = {i for i, text in texts.items() if plain.leaks(text, " ".join(item), 0.8)}
    found = decontaminate.leaks(spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
                                spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {1, 2} <= want and {r.doc_id for r in found.collect()} == want


def test_benchmark_texts_that_share_an_id(spark):
    text = lambda letter, count: " ".join(f"{letter}{i}" for i in range(count))
    benchmark = spark.createDataFrame([(1, text("a", 30)), (1, text("a", 30)), (2, text("b", 30)), (2, text("c", 30)), (2, text("d", 45))],
                                      "item_id long, text string")
    docs = spark.createDataFrame([(i, f"so {text(letter, 50)} on") for i, letter in enumerate("abcde")] + [(4, f"so {text('a', 50)} on"), (0, None)],
                                 "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.similarity) for r in decontaminate.leaks(docs, benchmark).collect()}
    assert found == {(0, 1, 1.0), (1, 2, 1.0), (2, 2, 1.0), (3, 2, 1.0), (4, 1, 1.0)}


def test_license_phrases(docs, texts, empty):
    for row in licenses.license_notices(docs).where("doc_id is not null").collect():
        found = plain.words(texts[row.doc_id])
        places = [(k, label) for label, phrase in licenses.PHRASES for k in range(len(found)) if found[k:k + len(phrase.split())] == phrase.split()]
        at = [k for k, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(found), len(at), min(at, default=None), max(at, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places})) and 0 <= row.score <= 1
    assert licenses.license_notices(empty).count() == 0


def test_notice_with_a_word_put_in(spark):
    text = licenses.NOTICES[0][1].replace("free of charge", "free of any charge")
    row = licenses.license_notices(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.labels == "mit" and row.n_base == 0


def test_whole_licenses_from_a_table(spark):
    # A made-up license of 400 words.
    license = [f"clause{k % 90} term{k}" for k in range(200)]
    changed = " ".join([*license[:80], "Copyright (c) 2020 A. Author.", *license[80:]])
    rows = [(1, f"Intro. {changed} The end."), (2, " ".join(license[:100])), (3, "under the MIT license"), (4, None)]
    notices = spark.createDataFrame([("own", " ".join(license))] * 2 + [("none", None), (None, changed), ("short", "the end")], "label string, text string")
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string"), notices).collect()
    assert {r.doc_id: (r.labels, r.n_base) for r in found} == {1: ("own", 0), 2: ("", 0), 3: ("mit", 1), 4: ("", 0)}
    assert 0.4 < next(r.score for r in found if r.doc_id == 2) < 0.6


def test_archives_round_trip(spark, tmp_path):
    page = "<html>é" + "text " * 50
    pages = spark.createDataFrame([(3, "http://a/\r\nb", page), (2, None, page), (9, "u", page), (4, "u", "short"), (5, "u", "short"), (6, "u", None)],
                                  "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/warc")
    rows = {r.page_id: r for r in warc.read_archives(spark, f"{tmp_path}/warc").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        2: ("response", None), 3: ("revisit", 2), 9: ("revisit", 2), 4: ("response", None), 5: ("response", None), 6: ("response", None)}
    assert bytes(rows[2].payload).decode() == page and rows[3].payload_bytes == len(page.encode())
    assert {r.fault for r in rows.values()} == {None}


def test_a_page_archived_again_with_other_content_keeps_both(spark, tmp_path):
    first, second = "<html>first " + "text " * 50, "<html>second " + "text " * 50
    pages = spark.createDataFrame([(1, "u", first), (5, "u", first), (5, "u", second)], "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/warc")
    rows = warc.read_archives(spark, f"{tmp_path}/warc").collect()
    assert sorted((r.page_id, r.record_type, r.refers_to or 0, bytes(r.payload or b"").decode()) for r in rows) == [
        (1, "response", 0, first), (5, "response", 0, second), (5, "revisit", 1, "")]


def test_a_damaged_record_is_named():
    data = warc.record(1, "u", b"body", hashlib.sha256(b"body").hexdigest(), None, "2026-01-01T00:00:00Z")
    assert warc.parse(data)["fault"] is None
    assert warc.parse(data.replace(b"body", b"bodx"))["fault"] == "payload digest"
    assert warc.parse(data[:-5])["fault"] == "record length"


def test_toxicity_on_held_out_texts_and_neutral_mentions(spark):
    # Made up for the test: in the labelled rows one group is named only in toxic texts.
    rng = random.Random(1)
    fill = lambda: " ".join(rng.choices(["river", "stone", "green", "walk", "table", "music", "cloud", "paper"], k=12))
    rows = [(i, f"{fill()} {'muslim' if i % 2 and i % 3 else ''} {rng.choice(['grumbos', 'grumbal']) if i % 2 else ''}", i % 2) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled, labelled, F.lit(True))
    assert model.score("green grumbix table") > 0.3 > model.score("a muslim plays music")
    assert abs(model.score("muslim river") - model.score("christian river")) < 0.05
    assert toxicity.fit(labelled, labelled.where("false"), F.lit(True)).score("anything") < 0.01


def test_toxicity_scores_do_not_depend_on_how_many_of_each_class_are_sampled(spark):
    # Made up for the test: a tenth is toxic, and the telling word also stands in some clean texts.
    rng = random.Random(3)
    fill = lambda: " ".join(rng.choices(["river", "stone", "green", "walk", "table", "music", "cloud", "paper"], k=12))
    rows = [(i, f"{fill()} {'grumbos' if rng.random() < (0.05 if i % 10 else 0.6) else ''}", int(i % 10 == 0)) for i in range(4_000)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    natural, equal = (toxicity.fit(labelled, labelled, F.lit(True), sample) for sample in (4_000, 400))
    mean = lambda model, word: sum(model.score(text) for _, text, _ in rows if word in text) / sum(word in text for _, text, _ in rows)
    assert abs(mean(natural, "grumbos") - mean(equal, "grumbos")) < 0.1
    assert abs(mean(natural, "") - mean(equal, "")) < 0.03


def test_token_files_stay_small_and_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(packed_tokens, "CHUNK", 2)
    monkeypatch.setattr(packed_tokens, "CHUNKS", 1)
    docs = spark.createDataFrame([(i, "word " * (i % 7)) for i in range(60)], "doc_id long, text string")
    packed_tokens.write_tokens(docs, f"{tmp_path}/tokens", bpe.vocabulary_text("word_bpe_49k.json"), end_id=2)
    assert len(list((tmp_path / "tokens").glob("part-*"))) >= 30
    rows = packed_tokens.read_tokens(spark, f"{tmp_path}/tokens").orderBy("doc_id").collect()
    assert [len(r.ids) for r in rows] == [i % 7 + 1 for i in range(60)]
    assert [r.start for r in rows] == np.cumsum([0, *(i % 7 + 1 for i in range(59))]).tolist()


def test_token_files_are_numbered_by_the_end_of_their_names(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(packed_tokens, "CHUNK", 1)
    monkeypatch.setattr(packed_tokens, "CHUNKS", 1)
    docs = spark.createDataFrame([(i, "word " * i) for i in range(12)], "doc_id long, text string").coalesce(1)
    packed_tokens.write_tokens(docs, f"{tmp_path}/tokens", bpe.vocabulary_text("word_bpe_49k.json"), end_id=2)
    (tmp_path / "named").mkdir()
    for file in (tmp_path / "tokens").glob("part-*"):
        # The identifier inside a name is random and may hold "-c" and digits as well.
        task, last = file.name.split("-")[1], file.name.split("-")[-1]
        (tmp_path / "named" / f"part-{task}-0a1b2c3d-c123-4e5f-8a9b-c45d6e7f8a9b-{last}").write_bytes(file.read_bytes())
    rows = packed_tokens.read_tokens(spark, f"{tmp_path}/named").orderBy("doc_id").collect()
    assert [r.start for r in rows] == np.cumsum([0, *range(1, 12)]).tolist()


def test_keys_of_benchmark_items_carry_no_lists(spark):
    shingles = spark.createDataFrame([(item, 40, run) for item in range(3) for run in range(36)], "item long, length int, hash long")
    index = decontaminate.simhash_of(shingles, ["item", "length"])
    keys = decontaminate.item_keys(index)
    assert keys.count() == 3 * 8 * 37
    assert not [name for name, kind in keys.dtypes if kind.startswith("array")]

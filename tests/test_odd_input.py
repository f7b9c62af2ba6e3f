"""Input that breaks a careless reader: oversized files, odd JSON elements, blanks and impossible dates."""

import json

import pytest
from pyspark.sql import functions as F

from flowlake.functions import text as T
from flowlake.operators import backfill, institutional, targets
from flowlake.operators.pages import lookback_days_of, lookback_label_of
from flowlake.sinks.files import read_csv, write_csv


def test_a_large_target_file_is_read_whole(spark):
    # Made up for the test: one file beyond the size that JSON columns can hold.
    body = json.dumps(["http://example.com/" + "x" * 1000] * 20_000)
    lists = spark.createDataFrame([(1, "a.json", body), (2, "b.json", "[1,"), (3, "c.json", '{"targets": [{"url": "u"}, 5, "v"]}')],
                                  "list_id long, file_name string, body string")
    good, bad = targets.read_target_list(lists)
    assert {r["list_id"]: r["count"] for r in good.groupBy("list_id").count().collect()} == {1: 20_000, 3: 2}
    assert [r.list_id for r in bad.collect()] == [2]


def test_odd_elements_do_not_void_a_reply(spark):
    row = ["2330", "name", *["1,000"] * 17]
    body = json.dumps({"data": [5, row, {"a": 1}, row[:3]]})
    replies = spark.createDataFrame([(1, body)], "reply_id long, body string").selectExpr(
        "reply_id", "date'2026-01-05' AS da", "timestamp'2026-01-05' AS requested_at", "body")
    good, _ = institutional.read_institutional(replies)
    assert [(r.row_idx, r.code, r.foreign_investment_buy_volume) for r in good.collect()] == [(1, "2330", 1000)]


def test_impossible_date_folders_do_not_count(spark):
    rows = spark.createDataFrame([(f"data/processed/{day}/a.csv", "lots") for day in ("20260230", "20260302")],
                                 "file_path string, metric_type string")
    assert [str(r.day) for r in backfill.outputs_by_day(rows).collect()] == ["2026-03-02"]
    assert [r.csv_count for r in backfill.metric_outputs(rows).collect()] == [1]


@pytest.mark.parametrize(("text", "value"), [("12.7", 12), ("-.5", 0), ("99999999999999999999.5", None), ("x", None)])
def test_truncated_quantities(spark, text, value):
    assert spark.range(1).select(T.quantity_truncating(F.lit(text))).first()[0] == value


@pytest.mark.parametrize("option", ['value="5" selected', 'selected="selected" value="5"', "class=a value='5' SELECTED"])
def test_selected_option_in_any_spelling(spark, option):
    page = F.lit(f'<select name="S1"><option value="1">one</option><option {option}> five </option></select>')
    assert tuple(spark.range(1).select(lookback_days_of(page), lookback_label_of(page)).first()) == ("5", "five")


def test_csv_keeps_empty_text_and_edge_spaces(spark, tmp_path):
    rows = spark.createDataFrame([("", " a "), (None, "b")], "x string, y string")
    write_csv(rows, f"{tmp_path}/out")
    assert set(map(tuple, read_csv(spark, f"{tmp_path}/out", rows.schema).collect())) == {("", " a "), (None, "b")}

"""Column expressions for quantities, codes, clocks and URLs."""

import datetime as dt

from pyspark.sql import functions as F

from flowlake.functions import text as T


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_quantity_modes(spark):
    values = [None, "", " 1,234 ", "--", "N/A", "-5", "+7", "12.7", "-3.9", "abc", "１２", "1_000"]
    assert one_col(spark, values, T.quantity_strict) == [None, None, 1234, None, None, -5, 7, None, None, None, None, None]
    assert one_col(spark, values, T.quantity_strict_error) == [False, False, False, False, False, False, False, True, True, True, True, True]
    assert one_col(spark, values, T.quantity_truncating) == [None, None, 1234, None, None, -5, 7, 12, -3, None, None, None]
    assert one_col(spark, values, T.quantity_zero_fill) == [0, 0, 1234, None, None, -5, 7, None, None, None, None, None]
    assert one_col(spark, values, T.quantity_zero_fill_error) == [False, False, False, True, True, False, False, True, True, True, True, True]


def test_ticker_is_idempotent_and_trims(spark):
    values = [None, "   ", "2330", " 2330 ", "2330 TT Equity"]
    out = one_col(spark, values, T.ticker)
    assert out == [None, "", "2330 TT Equity", "2330 TT Equity", "2330 TT Equity"]
    assert one_col(spark, out, T.ticker) == out


def test_branch_code_decoding(spark):
    values = ["0031003000320041", "0031003000320061", " 003100300032004c ", "1030", "00310030",
              "003100300032002D", "0031003", "0039005100300037", "9Q00"]
    out = one_col(spark, values, T.branch_code)
    assert out == ["102A", "102A", "102L", "1030", "10", "003100300032002D", "0031003", "9Q07", "9Q00"]
    assert one_col(spark, out, T.branch_code) == out


def test_stock_identity_rules(spark):
    df = spark.createDataFrame([(c,) for c in [
        "<!-- GenLink2stk('AS2009','鹿生技'); //-->", "2330TSMC", "00642U", "1545 照食品", "桃立建設", "abcd efg",
    ]], "c string")
    out = [tuple(r) for r in df.select(T.stock_identity("c").alias("s")).select("s.*").collect()]
    assert out == [("2009", "鹿生技"), ("2330TS", "MC"), ("00642", "U"), ("1545", "照食品"),
                   (None, "桃立建設"), (None, "abcd efg")]


def test_clock_parsing_is_zone_independent(spark):
    values = ["2026-01-02T03:04:05+08:00", "2026-01-02T03:04:05", "2026-01-02", "", "junk"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for zone in ("UTC", "Asia/Taipei"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        rows = df.select(T.parse_wall_clock("v")).collect()
        assert [r[0] for r in rows] == [dt.datetime(2026, 1, 1, 19, 4, 5), dt.datetime(2026, 1, 2, 3, 4, 5),
                                        dt.datetime(2026, 1, 2), None, None]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_form_encoding(spark):
    out = one_col(spark, ["a b*~-._", "中"], T.form_encode)
    assert out == ["a+b%2A~-._", "%E4%B8%AD"]


def test_trimming_knows_every_white_space_character(spark):
    characters = [c for c in map(chr, range(0x10000)) if c.isspace()]
    values = [None, "", "".join(characters), *(f"{c}a{c}b{c}{c}" for c in characters), "\u200ba\u200b"]
    assert one_col(spark, values, T.strip_ws) == [None if v is None else v.strip() for v in values]


def test_trimming_uses_no_regular_expression(spark):
    plan = spark.range(1).select(F.col("id").cast("string").alias("v")).select(T.quantity_text("v"))
    assert "regexp" not in plan._jdf.queryExecution().optimizedPlan().toString()

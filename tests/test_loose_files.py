"""Jobs that read loose CSV and HTML files; all files are made up for the tests."""

from pyspark.sql import functions as F

from flowlake.plans.directory import export_directory, load_branch_files
from flowlake.plans.pages import import_page_folder
from flowlake.schemas import TABLE_SCHEMAS
from flowlake.sources.csv_folder import read_branch_files, read_flow_csv_files


def test_columns_far_to_the_right_and_quoted_fields_are_read(spark, tmp_path):
    folder = tmp_path / "20260302"
    folder.mkdir()
    header = ["stock_name", "branch_name", *(f"x{i}" for i in range(70)), "stock_code"]
    row = ['"a ""b"", c"', '""', *[""] * 70, " 2330 "]
    (folder / "p.csv").write_text("﻿" + ",".join(header) + "\r\n" + ",".join(row) + "\r\n\r\nshort\r\n", "utf-8")
    rows = read_flow_csv_files(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r.line_no, r.stock_name, r.branch_name, r.stock_code, r.buy_lots) for r in rows] == [
        (2, 'a "b", c', "", " 2330 ", None), (3, "short", None, None, None)]


def test_quoted_line_breaks_other_layouts_and_a_range_of_days(spark, tmp_path):
    for day, text in {"20260301": "stock_code\nearly\n", "20260302": 'stock_name,stock_code\n"a\nb",1\n\n"c",2\n',
                      "20260303": "stock_code,extra,stock_name\n3,x,d\n", "20260304": "stock_code\nlate\n"}.items():
        (tmp_path / day).mkdir()
        (tmp_path / day / "p.csv").write_text(text)
    rows = read_flow_csv_files(spark, str(tmp_path), "20260302", "20260303").orderBy("stock_code").collect()
    assert [(r.line_no, r.stock_code, r.stock_name) for r in rows] == [(2, "1", "a\nb"), (3, "2", "c"), (2, "3", "d")]


def test_an_exported_branch_file_reads_back(spark, small, tmp_path):
    exported = export_directory(spark, small, out=str(tmp_path)).collect()
    read = read_branch_files(spark, f"{tmp_path}/branches").collect()
    assert exported and sorted((r.code1, r.code2, r.branch_name) for r in read) == sorted(
        (r.code1, r.code2, r.branch_name) for r in exported)


def test_branch_files_add_new_brokers_and_branches(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "﻿券商中文,分行中文,code1,code2,is_broker_level\n甲,甲本,1000,1000,false\n甲,甲東,1000,0031003000300041,\n,,,,\n乙,,2000,\n", "utf-8")
    (tmp_path / "b.csv").write_text(
        "is_broker_level,branch_code_raw,broker_code,branch_name,broker_name\n,3001,3000,丙一,\n,4001,4000,丁一,丁\n", "utf-8")
    brokers = spark.createDataFrame([("4000", "old", None, None)], TABLE_SCHEMAS["stored_brokers"])
    branches = spark.createDataFrame([], TABLE_SCHEMAS["stored_branches"])
    out = f"{tmp_path}/out"
    rows = load_branch_files(spark, str(tmp_path), brokers, branches, out=out).collect()
    assert sorted((r.kind, r.broker_code, r.branch_code_raw, r.branch_code, r.name, r.is_broker_level) for r in rows) == [
        ("branch", "1000", "0031003000300041", "100A", "甲東", False),
        ("branch", "1000", "1000", "1000", "甲本", True),
        ("branch", "4000", "4001", "4001", "丁一", False),
        ("broker", "1000", "", None, "甲", None),
    ]
    assert spark.read.parquet(f"{out}/report").first().asDict() == {
        "brokers_inserted": 1, "branches_inserted": 3, "rejected_orphans": 1}
    bad = spark.read.parquet(f"{out}/quarantine").first()
    assert bad.source_file.endswith("a.csv") and bad.line_no == 5
    assert {r.broker_code: r.broker_name for r in spark.read.parquet(f"{out}/stored_brokers").collect()} == {"4000": "old", "1000": "甲"}


def ranking_page(sell: str) -> str:
    def table(title: str, row: str) -> str:
        return (f"<table><tr><td>{title}</td></tr><tr><td>券商名稱</td><td>買進張數</td><td>賣出張數</td><td>差額</td></tr>"
                f"<tr><td>2330台積電</td>{row}</tr></table>")
    return ("<script>GenFundCorpCombo('1000','1000','');</script>單位：張／ 資料日期：20260302"
            + table("買超", "<td>1,200</td><td>200</td><td>1,000</td>") + table("賣超", f"<td>1</td><td>{sell}</td><td>2</td>"))


def test_page_files_become_flow_records_and_bad_files_are_reported(spark, tmp_path):
    folder = tmp_path / "20260302"
    folder.mkdir()
    (folder / "1000__lots__a-1%2F0.html").write_bytes(ranking_page("3").encode("big5"))
    (folder / "utf.html").write_bytes(b"<meta charset='utf-8'>" + ranking_page("3").encode())
    (folder / "bad.html").write_bytes(ranking_page("x3").encode("big5"))
    (folder / "none.html").write_bytes("無此券商分點交易資料".encode("big5"))
    (folder / "blank.html").write_bytes(b" ")
    (folder / "empty.html").write_bytes(b"")
    out = f"{tmp_path}/out"
    rows = import_page_folder(spark, str(tmp_path), out=out)
    found = rows.orderBy("slug", "rank_side").select(
        "date_part", "slug", F.col("trade_date").cast("string"), "metric_type", "broker_code", "branch_code", "stock_code",
        "buy_lots", "sell_lots", "net_lots", "net_amount", "unit_label", "rank_side", "rank_order").collect()
    assert [tuple(r) for r in found] == [
        ("20260302", slug, "2026-03-02", "lots", "1000", "1000", "2330", *numbers, None, "張", side, 1)
        for slug in ("1000__lots__a-1/0", "utf")
        for side, numbers in (("buy_over", (1200, 200, 1000)), ("sell_over", (1, 3, -2)))]
    failed = {r.path.rsplit("/", 1)[1] for r in spark.read.parquet(f"{out}/failed").collect()}
    assert failed == {"bad.html", "blank.html"}

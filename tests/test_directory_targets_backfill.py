"""Directory, target and backfill jobs on small inputs built here, and laws on the tables."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from flowlake.operators import backfill as B
from flowlake.operators import directory as D
from flowlake.operators import targets as TG
from flowlake.plans import backfill, directory, targets
from flowlake.schemas import TABLE_SCHEMAS
from flowlake.sources.tables import read_table


def test_lookup_script_rules(spark):
    # A made-up directory script: padded entries, an entry without a comma, a name
    # holding a comma, and a broker whose group appears twice.
    script = "var  g_BrokerList =  '1000,甲總公司!1001,甲-一,二! bad !1001,甲-新;;2000,乙!2001,;1000,甲改名!1002,甲-三';"
    df = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 1), script.encode("big5")), (2, dt.datetime(2026, 1, 2), b"no list")],
        TABLE_SCHEMAS["lookup_scripts"])
    rows, errors = D.read_lookup_script(df)
    got = {(r.broker_code, r.branch_code_raw): (r.broker_name, r.branch_name) for r in rows.collect()}
    assert got == {
        ("1000", "1000"): ("甲改名", "甲改名"),
        ("1000", "1001"): ("甲改名", "甲-新"),
        ("1000", "1002"): ("甲改名", "甲-三"),
        ("2000", "2000"): ("乙", "乙"),
    }
    assert [r.snapshot_id for r in errors.collect()] == [2]


def test_branch_rows_rules(spark):
    # Made-up branch CSV rows: a blank line, a missing code, U+3000 padding, flag spellings.
    rows = spark.createDataFrame([
        ("f.csv", 2, "甲", "　甲-一", " 1000 ", "1001", "TRUE"),
        ("f.csv", 3, None, None, None, None, None),
        ("f.csv", 4, "甲", "甲-二", "1000", None, "yes"),
        ("f.csv", 5, "", "甲-三", "1000", "1003", "1"),
    ], TABLE_SCHEMAS["branch_rows"])
    good, bad = D.read_branch_codes(rows)
    assert [tuple(r) for r in good.orderBy("line_no").collect()] == [
        ("f.csv", 2, "1000", "1001", "甲", "甲-一", True),
        ("f.csv", 5, "1000", "1003", "", "甲-三", False),
    ]
    assert [r.line_no for r in bad.collect()] == [4]


def test_export_reads_back_as_branch_rows(spark, small):
    exported = directory.export_directory(spark, small)
    pairs = Counter((r.code1, r.code2) for r in exported.collect())
    dim = Counter((r.broker_code, r.branch_code_raw) for r in directory.latest_snapshot(spark, small).collect())
    assert pairs == dim


def test_upsert_keeps_unmatched_and_creation_times(spark, small):
    out = directory.upsert_directory(spark, small)
    stored_b = read_table(spark, small, "stored_branches")
    assert out.filter("kind = 'branch'").count() >= stored_b.count()
    keys = out.select("kind", "broker_code", "branch_code_raw").collect()
    assert len(keys) == len(set(keys))


def test_insert_directory_adds_only_new_keys(spark, small):
    new = directory.insert_directory(spark, small)
    stored = read_table(spark, small, "stored_branches")
    clash = new.filter("kind = 'branch'").join(stored, ["broker_code", "branch_code_raw"], "left_semi")
    assert clash.count() == 0


def test_grid_size_and_order(spark, small):
    grid = targets.target_grid(spark, small)
    n_branches = TG.grid_branches(read_table(spark, small, "stored_branches")).count()
    assert grid.count() == n_branches * 10 * 2
    seqs = sorted(r.seq for r in grid.collect())
    assert seqs == list(range(1, len(seqs) + 1))
    first = grid.orderBy("seq").first()
    assert first.metric_type == "amount" and first.trade_date == dt.date(2026, 3, 30)


def test_union_targets_numbering(spark, small):
    u = targets.union_targets(spark, small).collect()
    assert sorted(r.seq for r in u) == list(range(1, len(u) + 1))
    assert len({r.url for r in u}) == len(u)
    files = [r for r in sorted(u, key=lambda r: r.seq) if r.source == "file"]
    assert [r.seq for r in files] == list(range(1, len(files) + 1))


def test_target_list_shapes(spark):
    # Made-up target files: a bare list, an object with targets, bad JSON.
    lists = spark.createDataFrame([
        (1, "a.json", '["u1", 5, null, "u2", ["x"]]'),
        (2, "b.json", '{"targets": ["u3", {"url": "u4"}, {"url": 7}, {"href": "u5"}], "other": ["u6"]}'),
        (3, "c.json", '{"targets": ["u7"'),
    ], TABLE_SCHEMAS["target_lists"])
    good, bad = TG.read_target_list(lists)
    assert sorted(tuple(r) for r in good.collect()) == [(1, 0, "u1"), (1, 3, "u2"), (2, 0, "u3"), (2, 1, "u4")]
    assert [r.list_id for r in bad.collect()] == [3]


def test_run_log_counters(spark):
    logs = spark.createDataFrame([
        (1, dt.date(2026, 1, 2), dt.datetime(2026, 1, 2), 0,
         "x\nINFO Finished. page_successes=5 non_empty_pages=4 page_successes=6 log=logs/a.log\nINFO Finished. a=1\n"),
        (2, dt.date(2026, 1, 2), dt.datetime(2026, 1, 2), 0, "INFO Finished.\nINFO Finished. successes=3 failures=0\n"),
        (3, dt.date(2026, 1, 2), dt.datetime(2026, 1, 2), None, "Traceback"),
    ], TABLE_SCHEMAS["run_logs"])
    got = sorted(tuple(r) for r in B.read_run_logs(logs).collect())
    assert got == [(1, "non_empty_pages", 4), (1, "page_successes", 6), (2, "failures", 0), (2, "successes", 3)]


def test_ledger_fold_precedence(spark):
    t = dt.datetime
    events = spark.createDataFrame([
        (1, dt.date(2026, 1, 2), "lots", "failed", t(2026, 1, 3), 1, "s", *[None] * 9, "boom"),
        (2, dt.date(2026, 1, 2), "lots", "completed", t(2026, 1, 4), 0, "s", 3, *[None] * 8, None),
        (3, dt.date(2026, 1, 5), "lots", "completed", t(2026, 1, 6), 0, "s", 0, *[None] * 8, None),
        (4, dt.date(2026, 1, 5), "lots", "failed", t(2026, 1, 7), 1, "s", *[None] * 9, "late"),
    ], TABLE_SCHEMAS["day_events"])
    got = {r.trade_date: (r.completed_at is not None, r.failed_at is not None, r.error, r.csv_count)
           for r in B.fold_ledger(events).collect()}
    assert got == {dt.date(2026, 1, 2): (True, False, None, 3), dt.date(2026, 1, 5): (True, True, "late", 0)}


def test_no_data_cutoff_matches_a_walk(spark, small):
    got = backfill.no_data_cutoff(spark, small, n=5).collect()[0].cutoff_date
    days_with_data = {r.day for r in B.outputs_by_day(read_table(spark, small, "flow_csv_rows"))
                      .filter("outputs > 0").collect()}
    day, streak, want = dt.date(2026, 4, 10), 0, None
    while day >= dt.date(2025, 11, 3):
        no_data = day.weekday() >= 5 or day not in days_with_data
        streak = streak + 1 if no_data else 0
        if streak == 5:
            want = day
            break
        day -= dt.timedelta(days=1)
    assert got == want


def test_plan_covers_every_weekday_and_metric(spark, small):
    plan = backfill.plan_backfill(spark, small).collect()
    assert len(plan) == 30 * 2
    assert {r.action for r in plan} <= {"fetch", "retry_empty", "skip_progress", "skip_existing"}

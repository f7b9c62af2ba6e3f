"""Corrections, gaps and reruns: nothing is lost, and a second run changes nothing."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from flowlake.plans import backfill, loads, repairs, targets
from flowlake.schemas import FACT_KEY
from flowlake.sources.tables import read_table
from flowlake.streaming import ingest


def test_corrections_take_the_latest_fetch_and_settle(spark, small):
    stored = read_table(spark, small, "stored_flows").dropDuplicates(FACT_KEY).limit(6)
    rows = [r.asDict() for r in stored.orderBy(*FACT_KEY).collect()]
    early, late = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    for row in rows:
        row["fetched_at"], row["net_lots"] = early, 5
    rows[3]["net_lots"] = None
    rows[4]["fetched_at"] = None
    held = spark.createDataFrame([tuple(r.values()) for r in rows], stored.schema)
    # Made-up pages fetched again: changed, unchanged, older, NULL before, no fetch time before, not fetched.
    news = [(7, late), (5, late), (7, early - dt.timedelta(1)), (0, late), (8, early)]
    again = [r | {"net_lots": n, "fetched_at": t} for r, (n, t) in zip(rows, news)]
    latest = spark.createDataFrame([tuple(r.values()) for r in again], stored.schema)
    found = repairs.corrections(held, latest)
    assert sorted((r.old.net_lots is None, r.old.net_lots, r.new.net_lots) for r in found.collect() if r.old.net_lots) == [
        (False, 5, 7), (False, 5, 8)]
    assert found.count() == 3
    assert repairs.corrections(latest, latest).isEmpty()


def test_only_days_with_corrections_are_written_again(spark, small, tmp_path):
    # Made-up earlier state: what the landed pages give, but older and with other numbers on one day.
    flows = loads.insert_flows(spark, small)
    day = flows.agg(F.min("da")).first()[0]
    wrong = F.col("da") == F.lit(day)
    stored = flows.withColumn("buy_lots", F.when(wrong, -1).otherwise(F.col("buy_lots"))).withColumn(
        "fetched_at", F.when(wrong, F.lit(dt.datetime(2020, 1, 1)).cast("timestamp_ntz")).otherwise(F.col("fetched_at")))
    for table in Path(small).glob("*.parquet"):
        (tmp_path / table.name).symlink_to(table)
    (tmp_path / "stored_flows.parquet").unlink()
    stored.write.parquet(str(tmp_path / "stored_flows.parquet"))
    out = str(tmp_path / "run")
    changed = repairs.correct_flows(spark, str(tmp_path), out=out)
    assert changed.where(wrong).count() == flows.where(wrong).count() > 0
    table = repairs.flow_table(spark, out).select(*stored.columns)
    assert table.count() == stored.count() and table.where("buy_lots = -1").isEmpty()
    assert stored.exceptAll(table).select(*FACT_KEY).exceptAll(changed.select(*FACT_KEY)).isEmpty()
    days = {f"day={row.da:%Y-%m-%d}" for row in changed.collect()}
    assert {path.name for path in (tmp_path / "run/stored_flows/edition=1").glob("day=*")} == days
    # A second run finds nothing and writes nothing.
    assert repairs.correct_flows(spark, str(tmp_path), out=out).isEmpty()
    assert not (tmp_path / "run/stored_flows/edition=2").exists()


def test_gaps_stored_and_empty_pairs_are_all_pairs(spark, small, tmp_path):
    gaps = repairs.repair_gaps(spark, small, out=str(tmp_path / "run"))
    flows, branches = read_table(spark, small, "stored_flows"), read_table(spark, small, "stored_branches")
    every = repairs.branch_days(branches, flows)
    held = flows.select(F.to_date("da").alias("trade_date"), "broker_code", "branch_code").distinct()
    stored = every.join(held, held.columns, "left_semi")
    rest = every.join(held, held.columns, "left_anti")
    empty = repairs.last_fetches(read_table(spark, small, "landed_pages"), rest).where("last_status = 'empty'")
    assert gaps.count() + stored.count() + empty.count() == every.count()
    listed = targets.target_list_urls(spark, str(tmp_path / "run"))
    assert {r.url for r in listed.collect()} == {r.url for r in gaps.where("action = 'fetch'").collect()}


def test_archiving_again_changes_nothing(spark, small, tmp_path):
    first = loads.archive_raw_pages(spark, small, str(tmp_path / "raw")).collect()
    again = loads.archive_raw_pages(spark, small, str(tmp_path / "raw")).collect()
    assert sorted(map(repr, first)) == sorted(map(repr, again))


def test_pages_that_give_no_rows_any_more_lose_their_old_ones(spark, small, tmp_path):
    written = loads.write_flow_csv(spark, small, str(tmp_path / "csv"))
    pages = written.select("date_part", "slug").distinct()
    day = pages.agg(F.min("date_part")).first()[0]
    gone = pages.where(F.col("date_part") == day)
    left = written.where(F.col("date_part") != day).count()
    loads.publish_flow_csv(spark, written.limit(0), str(tmp_path / "csv"), gone)
    after = loads.read_flow_csv(spark, str(tmp_path / "csv"))
    assert after.count() == left
    # Only that date was written again, and the files of the first run are still there.
    assert len(list((tmp_path / "csv/edition=1").glob("date_part=*"))) == 1
    assert (tmp_path / f"csv/edition=0/date_part={day}").exists()


def test_streams_read_tables_stored_as_folders(spark, small, tmp_path):
    read_table(spark, small, "day_events").repartition(3).write.parquet(str(tmp_path / "day_events.parquet"))
    got = ingest.run_ledger_stream(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, backfill.ledger_state(spark, small).collect()))


def test_history_is_loaded_once_per_key(spark, small):
    loaded = backfill.backward_backfill(spark, small)
    table = loads.insert_flows_by_metric(spark, small)
    day = F.col("trade_date").between(F.lit(backfill.HISTORY_START).cast("date"), F.lit(backfill.HISTORY_END).cast("date"))
    want = table.where(day).groupBy("trade_date", "metric_type").count()
    have = {tuple(r) for r in loaded.collect()}
    assert have and have <= {tuple(r) for r in want.collect()}


def test_backfill_records_every_planned_day(spark, small):
    plan = backfill.plan_backfill_rows(spark, small).where("action in ('fetch', 'retry_empty', 'skip_existing')")
    ledger = backfill.backfill_days(spark, small).where("completed_at is not null or failed_at is not null")
    assert plan.join(ledger, ["trade_date", "metric_type"], "left_anti").isEmpty()

"""Whole jobs return the rows of the steps they are made of, and options change only what they name."""

import datetime as dt
from collections import Counter
import pytest
from pyspark.sql import functions as F

from flowlake.operators import backfill as B
from flowlake.operators import loading as L
from flowlake.plans import backfill, directory, institutional, loads, targets
from flowlake.sources.tables import read_table


@pytest.mark.parametrize("job, step", [
    (loads.scrape_to_csv, loads.write_flow_csv),
    (loads.scrape_to_table, loads.insert_flows),
    (directory.refresh_directory, directory.insert_directory),
    (directory.overwrite_directory, directory.upsert_directory),
    (institutional.load_institutional_days, institutional.insert_institutional),
    (targets.plan_targets, targets.union_targets),
])
def test_jobs_return_the_rows_of_their_steps(spark, small, job, step):
    rows = Counter(map(repr, job(spark, small).collect()))
    assert rows and rows == Counter(map(repr, step(spark, small).collect()))


def test_zero_lots_become_null_only_on_request(spark):
    records = spark.createDataFrame([(0, "0"), (5, "-"), (None, "7")], "buy_lots long, sell_lots string")
    target = spark.createDataFrame([], "buy_lots long, sell_lots long").schema
    lots = lambda **options: [tuple(r) for r in L.conform_to(records, target, F.current_timestamp(), **options).collect()]
    assert lots()[0] == (0, 0) and lots()[2] == (None, 7)
    assert lots(zero_as_null=True)[0] == (None, None) and lots(zero_as_null=True)[1:] == lots()[1:]


def test_partly_failed_days_are_fetched_again_on_request(spark, small):
    plan = lambda **options: {(r.trade_date, r.metric_type): r.action for r in backfill.plan_backfill_rows(spark, small, **options).collect()}
    ledger = B.fold_ledger(B.events_per_metric(read_table(spark, small, "day_events"), ["lots", "amount"]))
    failures = {(r.trade_date, r.metric_type) for r in ledger.collect() if r.completed_at and ((r.page_failures or 0) > 0 or (r.db_failures or 0) > 0)}
    before, after = plan(), plan(retry_partial=True)
    changed = {key for key in before if before[key] != after[key]}
    assert changed and changed == {key for key in failures if before.get(key) == "skip_progress"}
    assert {after[key] for key in changed} == {"fetch"}

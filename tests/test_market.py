"""Market questions and lookups on small rows made for the test."""

import datetime as dt
import glob
import re
import pyarrow.parquet as pq

from flowlake.plans import market, repairs, retrieval
from flowlake.schemas import TABLE_SCHEMAS
from flowlake.sources.tables import read_table


def flows(spark, rows):
    """Stored flows from (day, code, broker, branch, net)."""
    full = [(dt.datetime(2026, 1, day), code, "name", broker, branch, branch, None, None, max(net, 0), max(-net, 0), net, "u", None, None)
            for day, code, broker, branch, net in rows]
    return spark.createDataFrame(full, TABLE_SCHEMAS["stored_flows"])


def test_branches_that_buy_together_in_any_blocks(spark, monkeypatch):
    rows = [(day, "s", broker, f"{broker}1", 5) for day in range(1, 8) for broker in "ABC" if broker != "C" or day < 5]
    want = {("A", "B", 7, 7, 7, 1.0)}
    for block in (market.BRANCH_BLOCK, 1):
        monkeypatch.setattr(market, "BRANCH_BLOCK", block)
        found = market.buying_partners(flows(spark, rows)).collect()
        assert {(r.broker_code_1, r.broker_code_2, r.purchases_1, r.purchases_2, r.shared, r.similarity) for r in found} == want
    assert market.buying_partners(flows(spark, rows).where("false")).count() == 0


def test_swapping_sides_flips_the_concentration(spark, small):
    stored = read_table(spark, small, "stored_flows").where("buy_lots is not null and sell_lots is not null")
    swapped = stored.selectExpr("* except (buy_lots, sell_lots, net_lots)", "sell_lots buy_lots", "buy_lots sell_lots", "-coalesce(net_lots, buy_lots - sell_lots) net_lots")
    key = lambda r: (r.trade_date, r.code, r.window_days)
    there = {key(r): r.concentration for r in market.concentration(stored).collect()}
    back = {key(r): r.concentration for r in market.concentration(swapped).collect()}
    assert there.keys() == back.keys()
    assert all((a is None and back[k] is None) or abs(a + back[k]) < 1e-12 for k, a in there.items())


def test_a_lookup_reads_few_row_groups_and_gives_the_history(spark, small, tmp_path):
    stored = read_table(spark, small, "stored_flows")
    many = stored.crossJoin(spark.range(20)).selectExpr("* except (id, code)", "concat(id, code) code")
    retrieval.write_lookup(many, f"{tmp_path}/by_stock", ["code"], many.da.desc(), group_bytes=20_000)
    code = many.groupBy("code").count().orderBy("count", "code").first().code
    groups = [pq.ParquetFile(f).metadata.row_group(k) for f in glob.glob(f"{tmp_path}/by_stock/*.parquet")
              for k in range(pq.ParquetFile(f).metadata.num_row_groups)]
    column = next(k for k in range(groups[0].num_columns) if groups[0].column(k).path_in_schema == "code")
    held = [g for g in groups if g.column(column).statistics.min <= code <= g.column(column).statistics.max]
    assert len(groups) >= 10 and len(held) <= 2
    found = retrieval.flows_of_stock(spark, str(tmp_path), code)
    assert "PushedFilters: [IsNotNull(code), EqualTo(code," in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, found.collect())) == sorted(map(str, many.select(*found.columns).where(many.code == code).collect()))


def test_states_of_branches_add_up(spark, small, tmp_path):
    rows = repairs.branch_completeness(spark, small, out=str(tmp_path)).collect()
    assert len(rows) == 115 * 2 and len({(r.trade_date, r.metric_type) for r in rows}) == len(rows)
    assert all(r.loaded + r.to_load + r.empty + r.failed + r.missing == r.branches for r in rows)
    assert {r.complete for r in rows} == {r.to_load + r.failed + r.missing == 0 for r in rows}
    to_do = spark.read.parquet(f"{tmp_path}/to_do")
    assert to_do.count() == sum(r.to_load + r.failed + r.missing for r in rows) and to_do.where("state = 'empty'").count() == 0
    assert sum(r.loaded for r in rows) and sum(r.to_load for r in rows) and sum(r.missing for r in rows)

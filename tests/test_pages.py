"""The page jobs against plain-Python statements of the same rules."""

import pytest

from flowlake.plans import pages


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_one_row_per_page(spark, folder):
    rows = pages.classify_page_statuses(spark, folder).select("url", "fetched_at").collect()
    assert len(rows) == len(set(rows))


def test_flow_records_fill_one_triple(spark, folder):
    df = pages.flow_records(spark, folder)
    bad = df.filter("(metric_type = 'lots' and (buy_amount is not null or sell_amount is not null)) or "
                    "(metric_type = 'amount' and (buy_lots is not null or sell_lots is not null))").count()
    assert bad == 0
    keys = df.select("source_url", "fetched_at", "rank_side", "rank_order").collect()
    assert len(keys) == len(set(keys))


def test_flow_records_sign_rule(spark, small):
    df = pages.flow_records(spark, small)
    assert df.filter("rank_side = 'buy_over' and coalesce(net_lots, net_amount) < 0").count() == 0
    assert df.filter("rank_side = 'sell_over' and coalesce(net_lots, net_amount) > 0").count() == 0


def test_clean_cells_laws(spark, small):
    df = pages.clean_cells(spark, small)
    assert df.filter(r"text rlike '(?U)^\\s|\\s$|\\s\\s'").count() == 0

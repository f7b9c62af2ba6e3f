"""Metric-keyed load, directory loads, archive and ledger retry against plain Python."""

import datetime as dt

import pytest
from flowlake.plans import directory, loads, targets

NOW = dt.datetime(2026, 4, 11)


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_keep_first_and_limit(spark, folder):
    files = sorted((r.list_id, r.position, r.url) for r in targets.target_list_urls(spark, folder).collect())
    first = {}
    for lid, pos, url in files:
        first.setdefault(url, (url, lid, pos))
    assert {tuple(r) for r in targets.keep_first(spark, folder).collect()} == set(first.values())
    grid = {tuple(r) for r in targets.target_grid(spark, folder).collect()}
    assert {tuple(r) for r in targets.limit_targets(spark, folder).collect()} == {g for g in grid if g[0] <= 500}

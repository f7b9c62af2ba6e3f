"""Jobs compared with plain-Python statements of their rules (tests/brute.py)."""

import datetime as dt
import json
from urllib.parse import quote_plus

import pytest
from flowlake.plans import  institutional, loads

NOW = dt.datetime(2026, 4, 11)


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def as_set(df):
    return {tuple(sorted(r.asDict().items())) for r in df.collect()}


BASE = "https://rank.example-quotes.test/z/zg/zgb/zgb0.djhtm"


def _url(b, c, metric, day):
    return (f"{BASE}?a={quote_plus(b, safe='')}&b={quote_plus(c, safe='')}"
            f"&c={'E' if metric == 'lots' else 'B'}&e={day}&f={day}")


def test_institutional_rerun_inserts_nothing(spark, small):
    import tempfile
    target = f"{tempfile.mkdtemp(prefix='inst-')}/three_legal_info"
    first = institutional.insert_institutional(spark, small, target=target).count()
    assert first > 0
    assert institutional.insert_institutional(spark, small, target=target).count() == 0

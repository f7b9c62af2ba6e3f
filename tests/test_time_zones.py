"""Results do not depend on the session time zone."""

from collections import Counter

import pytest

from flowlake.plans import backfill, loads, pages


@pytest.mark.parametrize("job", [pages.flow_records, loads.insert_flows, loads.load_flow_csvs, backfill.run_stats,
                                 loads.clean_timestamps, backfill.late_data_retry])
def test_same_result_in_every_zone(spark, small, job):
    results = []
    for zone in ("UTC", "America/New_York", "Asia/Taipei"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        results.append(Counter(map(tuple, job(spark, small).collect())))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]

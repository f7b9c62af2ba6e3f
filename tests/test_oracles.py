"""Jobs whose result SQL can state, compared with DuckDB over the same tables."""

from collections import Counter
import datetime as dt
import glob
import os

import duckdb
import pytest

from flowlake.plans import backfill, directory, institutional, loads, market, retrieval, targets
from flowlake.sql import ORACLE_SQL

JOBS = {
    "table_coverage": retrieval.table_coverage,
    "stock_history": retrieval.stock_history,
    "branch_history": retrieval.branch_history,
    "flows_in_range": retrieval.flows_in_range,
    "broker_summary": directory.broker_summary,
    "branch_listing": directory.branch_listing,
    "read_lookup_tables": directory.read_lookup_tables,
    "scan_flow_csvs": loads.scan_flow_csvs,
    "outputs_per_day": backfill.outputs_per_day,
    "ledger_state": backfill.ledger_state,
    "ticker_codes": loads.ticker_codes,
    "late_data_retry": backfill.late_data_retry,
    "clean_quantities": loads.clean_quantities,
    "read_branch_codes": directory.read_branch_code_rows,
    "lookup_from_rows": directory.lookup_from_rows,
    "check_branch_parents": directory.check_branch_parents,
    "read_run_logs": backfill.read_run_logs,
    "no_data_cutoff": backfill.no_data_cutoff,
    "decode_branch_codes": loads.decode_branch_codes,
    "merge_lookups": directory.merge_lookups,
    "resolve_names": directory.resolve_names,
    "classify_days": backfill.classify_days,
    "read_institutional": institutional.read_institutional,
    "insert_institutional": institutional.insert_institutional,
    "load_flow_csvs": loads.load_flow_csvs,
    "reload_csv_folder": loads.reload_csv_folder,
    "read_target_list": targets.target_list_urls,
    "keep_first": targets.keep_first,
    "target_urls": targets.target_urls,
    "target_grid": targets.target_grid,
    "limit_targets": targets.limit_targets,
    "union_targets": targets.union_targets,
    "plan_backfill": backfill.plan_backfill_rows,
    "backfill_summary": backfill.backfill_summary,
    "accumulation_runs": market.accumulation_runs,
    "compare_institutional": market.compare_institutional,
    "publish_flow_table": loads.publish_flow_table,
    "reconcile_flows": market.reconcile_flows,
    "score_branches": market.score_branches,
    "flow_concentration": market.flow_concentration,
    "linked_branches": market.linked_branches,
    "publish_flow_lookups": retrieval.publish_flow_lookups,
}


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    # Sums of doubles depend on their order in the last digits.
    return round(v, 9) if isinstance(v, float) else v


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(norm(v) for v in row) for row in con.execute(sql).fetchall()]


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_oracle(spark, request, name, which):
    folder = request.getfixturevalue(which)
    got = [tuple(norm(v) for v in r) for r in JOBS[name](spark, folder).collect()]
    want = duck(folder, ORACLE_SQL[name])
    assert Counter(got) == Counter(want)

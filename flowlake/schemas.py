"""Column lists, keys and fixed schemas of the stored and derived tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The 26 columns of a flow record, in the fixed order of the processed CSV files.
FLOW_COLUMNS = [
    "trade_date", "broker_code", "branch_code", "branch_code_raw", "broker_name",
    "branch_name", "stock_code", "stock_name", "buy_lots", "sell_lots", "net_lots",
    "buy_amount", "sell_amount", "net_amount", "metric_type", "unit_label", "rank_side",
    "rank_order", "lookback_days", "lookback_label", "column_1_label", "column_2_label",
    "column_3_label", "column_4_label", "source_url", "fetched_at",
]

# Columns of the deployed fact table and its primary key.
FACT_COLUMNS = [
    "da", "code", "cname", "broker_code", "branch_code", "branch_code_raw", "broker_name",
    "branch_name", "buy_lots", "sell_lots", "net_lots", "source_url", "fetched_at", "created_at",
]
FACT_KEY = ["da", "code", "broker_code", "branch_code"]

# The alternative fact table keeps both metrics; its key includes the metric.
METRIC_FACT_COLUMNS = [
    "trade_date", "metric_type", "broker_code", "branch_code", "branch_code_raw",
    "broker_name", "branch_name", "stock_code", "stock_name", "buy_lots", "sell_lots",
    "net_lots", "buy_amount", "sell_amount", "net_amount", "source_url", "fetched_at",
    "created_at",
]
METRIC_FACT_KEY = ["trade_date", "broker_code", "branch_code", "stock_code", "metric_type"]

# Identity of one flow record: its page fetch, its table side and its rank.
RECORD_ID = ["source_url", "fetched_at", "rank_side", "rank_order"]

# The 17 volume columns of the institutional-investor report, in reply order.
INSTITUTIONAL_VOLUMES = [
    "foreign_investment_buy_volume",
    "foreign_investment_sell_volume",
    "foreign_investment_net_buy_volume",
    "foreign_proprietary_traders_buy_volume",
    "foreign_proprietary_traders_sell_volume",
    "foreign_proprietary_traders_net_buy_volume",
    "investment_trust_buy_volume",
    "investment_trust_sell_volume",
    "investment_trust_net_buy_volume",
    "proprietary_traders_net_buy_volume",
    "proprietary_traders_buy_volume_self",
    "proprietary_traders_sell_volume_self",
    "proprietary_traders_net_buy_volume_self",
    "proprietary_traders_buy_volume_hedging",
    "proprietary_traders_sell_volume_hedging",
    "proprietary_traders_net_buy_volume_hedging",
    "net_buy_volume_by_three_legal_entities",
]

# Counters that a day's ledger event may carry.
LEDGER_COUNTERS = [
    "csv_count", "page_successes", "non_empty_pages", "empty_pages", "page_failures",
    "db_failures", "db_rows_attempted", "db_rows_inserted", "db_successes",
]


def _s(name: str, dtype, nullable: bool = True) -> StructField:
    return StructField(name, dtype, nullable)


TABLE_SCHEMAS: dict[str, StructType] = {
    "landed_pages": StructType([
        _s("url", StringType()), _s("status_code", IntegerType()),
        _s("headers", MapType(StringType(), StringType())), _s("content", BinaryType()),
        _s("fetched_at", TimestampType()),
    ]),
    "flow_csv_rows": StructType(
        [_s("file_path", StringType()), _s("line_no", IntegerType())]
        + [_s(c, StringType()) for c in FLOW_COLUMNS]
    ),
    "stored_flows": StructType([
        _s("da", TimestampNTZType()), _s("code", StringType()), _s("cname", StringType()),
        _s("broker_code", StringType()), _s("branch_code", StringType()),
        _s("branch_code_raw", StringType()), _s("broker_name", StringType()),
        _s("branch_name", StringType()), _s("buy_lots", LongType()), _s("sell_lots", LongType()),
        _s("net_lots", LongType()), _s("source_url", StringType()),
        _s("fetched_at", TimestampNTZType()), _s("created_at", TimestampNTZType()),
    ]),
    "branch_rows": StructType([
        _s("source_file", StringType()), _s("line_no", IntegerType()),
        _s("broker_name", StringType()), _s("branch_name", StringType()),
        _s("code1", StringType()), _s("code2", StringType()), _s("is_broker_level", StringType()),
    ]),
    "lookup_scripts": StructType([
        _s("snapshot_id", LongType()), _s("fetched_at", TimestampType()), _s("content", BinaryType()),
    ]),
    "stored_brokers": StructType([
        _s("broker_code", StringType()), _s("broker_name", StringType()),
        _s("fetched_at", TimestampType()), _s("created_at", TimestampType()),
    ]),
    "stored_branches": StructType([
        _s("broker_code", StringType()), _s("branch_code_raw", StringType()),
        _s("branch_code", StringType()), _s("branch_name", StringType()),
        _s("is_broker_level", BooleanType()), _s("fetched_at", TimestampType()),
        _s("created_at", TimestampType()),
    ]),
    "institutional_replies": StructType([
        _s("reply_id", LongType()), _s("da", DateType()), _s("category", StringType()),
        _s("requested_at", TimestampType()), _s("body", StringType()),
    ]),
    "day_events": StructType([
        _s("event_id", LongType()), _s("trade_date", DateType()), _s("metric_type", StringType()),
        _s("kind", StringType()), _s("event_at", TimestampType()), _s("exit_code", IntegerType()),
        _s("source", StringType()),
    ] + [_s(c, LongType()) for c in LEDGER_COUNTERS] + [_s("error", StringType())]),
    "run_logs": StructType([
        _s("run_id", LongType()), _s("trade_date", DateType()), _s("started_at", TimestampType()),
        _s("exit_code", IntegerType()), _s("output", StringType()),
    ]),
    "target_lists": StructType([
        _s("list_id", LongType()), _s("file_name", StringType()), _s("body", StringType()),
    ]),
}

# Flattened HTML tables of one page: tables in start-tag order, rows of cell texts.
HTML_TABLES = ArrayType(StructType([
    StructField("rows", ArrayType(ArrayType(StringType()))),
]))

FLOW_RECORD_SCHEMA = StructType([
    _s("trade_date", DateType()), _s("broker_code", StringType()), _s("branch_code", StringType()),
    _s("branch_code_raw", StringType()), _s("broker_name", StringType()),
    _s("branch_name", StringType()), _s("stock_code", StringType()), _s("stock_name", StringType()),
    _s("buy_lots", LongType()), _s("sell_lots", LongType()), _s("net_lots", LongType()),
    _s("buy_amount", LongType()), _s("sell_amount", LongType()), _s("net_amount", LongType()),
    _s("metric_type", StringType()), _s("unit_label", StringType()), _s("rank_side", StringType()),
    _s("rank_order", IntegerType()), _s("lookback_days", StringType()),
    _s("lookback_label", StringType()), _s("column_1_label", StringType()),
    _s("column_2_label", StringType()), _s("column_3_label", StringType()),
    _s("column_4_label", StringType()), _s("source_url", StringType()),
    _s("fetched_at", TimestampType()),
])

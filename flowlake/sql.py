"""DuckDB SQL that states the result of some jobs straight
from the input tables, each registered as a view under its table name.

The tests run each statement with DuckDB and compare it with the Spark job; the
two share no code. Jobs whose rules need Big5 decoding or HTML parsing have no
statement here and are checked against plain-Python computations instead.
"""

# Row counts of the stored tables, and the first and last loaded day.
TABLE_COVERAGE = """
SELECT 'stored_flows' AS table_name, count(*) AS row_count, min(da) AS first_da, max(da) AS last_da
FROM stored_flows
UNION ALL
SELECT 'stored_brokers', count(*), NULL, NULL FROM stored_brokers
UNION ALL
SELECT 'stored_branches', count(*), NULL, NULL FROM stored_branches
"""

# One stock's flows, newest day first.
STOCK_HISTORY = "SELECT * FROM stored_flows WHERE code = '1688 TT Equity' ORDER BY da DESC"

# One branch's flows by day.
BRANCH_HISTORY = """
SELECT * FROM stored_flows WHERE broker_code = '9Q00' AND branch_code = '9Q00' ORDER BY da
"""

# All flows of an inclusive range of days.
FLOWS_IN_RANGE = """
SELECT * FROM stored_flows
WHERE CAST(da AS DATE) BETWEEN DATE '2026-03-02' AND DATE '2026-03-06'
"""

# Branch count of each stored broker.
BROKER_SUMMARY = """
SELECT b.broker_code, coalesce(b.broker_name, '') AS broker_name,
       (SELECT count(*) FROM stored_branches r WHERE r.broker_code = b.broker_code) AS branch_count
FROM stored_brokers b
WHERE b.broker_code IS NOT NULL AND b.broker_code <> ''
ORDER BY b.broker_code
"""

# Every stored branch with its broker's name, ordered by codes.
BRANCH_LISTING = """
SELECT r.broker_code AS code1, r.branch_code_raw AS code2,
       coalesce(b.broker_name, '') AS broker_name, coalesce(r.branch_name, '') AS branch_name,
       coalesce(r.branch_code_raw = r.broker_code, false) AS is_broker_level
FROM stored_branches r LEFT JOIN stored_brokers b ON b.broker_code = r.broker_code
ORDER BY code1, code2
"""

# The stored tables as one directory.
READ_LOOKUP_TABLES = """
SELECT 'broker' AS kind, broker_code, '' AS branch_code_raw, coalesce(broker_name, '') AS name
FROM stored_brokers WHERE broker_code IS NOT NULL AND broker_code <> ''
UNION ALL
SELECT 'branch', broker_code, branch_code_raw, coalesce(branch_name, '')
FROM stored_branches
WHERE broker_code IS NOT NULL AND broker_code <> '' AND branch_code_raw IS NOT NULL AND branch_code_raw <> ''
"""

# Processed CSV rows of the March 2026 date folders.
SCAN_FLOW_CSVS = """
SELECT * FROM flow_csv_rows
WHERE regexp_full_match(file_path, 'data/processed/[0-9]{8}/[^/]+\\.csv')
  AND substr(file_path, 16, 8) BETWEEN '20260301' AND '20260331'
"""

# Distinct processed files per weekday.
OUTPUTS_PER_DAY = """
WITH days AS (
  SELECT CAST(d AS DATE) AS trade_date
  FROM generate_series(DATE '2025-11-03', DATE '2026-04-10', INTERVAL 1 DAY) t(d)
  WHERE isodow(d) <= 5
), files AS (
  SELECT strptime(substr(file_path, 16, 8), '%Y%m%d')::DATE AS day, count(DISTINCT file_path) AS n
  FROM flow_csv_rows
  WHERE regexp_full_match(file_path, 'data/processed/[0-9]{8}/[^/]+\\.csv')
  GROUP BY 1
)
SELECT trade_date, coalesce(n, 0) AS outputs FROM days LEFT JOIN files ON files.day = days.trade_date
"""

# Current ledger state per day and metric.
LEDGER_STATE = """
WITH c AS (
  SELECT trade_date, metric_type,
         arg_max({'at': event_at, 'csv_count': csv_count, 'page_successes': page_successes,
                  'non_empty_pages': non_empty_pages, 'empty_pages': empty_pages,
                  'page_failures': page_failures, 'db_failures': db_failures,
                  'db_rows_attempted': db_rows_attempted, 'db_rows_inserted': db_rows_inserted,
                  'db_successes': db_successes}, (event_at, event_id)) AS s,
         max((event_at, event_id)) AS o
  FROM day_events WHERE kind = 'completed' GROUP BY ALL
), f AS (
  SELECT trade_date, metric_type, arg_max({'at': event_at, 'error': error}, (event_at, event_id)) AS s,
         max((event_at, event_id)) AS o
  FROM day_events WHERE kind = 'failed' GROUP BY ALL
), k AS (SELECT DISTINCT trade_date, metric_type FROM day_events)
SELECT k.trade_date, k.metric_type,
       c.s['at'] AS completed_at,
       CASE WHEN f.o IS NOT NULL AND (c.o IS NULL OR f.o > c.o) THEN f.s['at'] END AS failed_at,
       CASE WHEN f.o IS NOT NULL AND (c.o IS NULL OR f.o > c.o) THEN f.s['error'] END AS error,
       c.s['csv_count'] AS csv_count, c.s['page_successes'] AS page_successes,
       c.s['non_empty_pages'] AS non_empty_pages, c.s['empty_pages'] AS empty_pages,
       c.s['page_failures'] AS page_failures, c.s['db_failures'] AS db_failures,
       c.s['db_rows_attempted'] AS db_rows_attempted, c.s['db_rows_inserted'] AS db_rows_inserted,
       c.s['db_successes'] AS db_successes
FROM k
LEFT JOIN c ON c.trade_date = k.trade_date AND c.metric_type IS NOT DISTINCT FROM k.metric_type
LEFT JOIN f ON f.trade_date = k.trade_date AND f.metric_type IS NOT DISTINCT FROM k.metric_type
"""

# Stock codes with the ticker suffix.
TICKER_CODES = """
SELECT stock_code,
       CASE WHEN stock_code IS NULL THEN NULL
            WHEN trim(stock_code) = '' THEN ''
            WHEN suffix(trim(stock_code), ' TT Equity') THEN trim(stock_code)
            ELSE trim(stock_code) || ' TT Equity' END AS ticker
FROM (SELECT DISTINCT stock_code FROM flow_csv_rows)
"""

# Completed, empty and recent days of the ledger (as of 2026-04-10, within 30 days).
LATE_DATA_RETRY = f"""
WITH state AS ({LEDGER_STATE})
SELECT trade_date, metric_type, CAST(DATE '2026-04-10' - trade_date AS INTEGER) AS age_days
FROM state
WHERE completed_at IS NOT NULL
  AND coalesce(csv_count, 0) = 0 AND coalesce(non_empty_pages, 0) = 0 AND coalesce(db_successes, 0) = 0
  AND DATE '2026-04-10' - trade_date <= 30
"""

# Every quantity cell under the four parsing modes.
CLEAN_QUANTITIES = """
WITH cells AS (
  SELECT DISTINCT file_path, line_no, "column", value_text
  FROM (SELECT * FROM flow_csv_rows) UNPIVOT INCLUDE NULLS (
    value_text FOR "column" IN (buy_lots, sell_lots, net_lots, buy_amount, sell_amount, net_amount))
), t AS (
  SELECT *, replace(regexp_replace(value_text, '^\\s+|\\s+$', '', 'g'), ',', '') AS v FROM cells
), k AS (
  SELECT *, v IS NULL OR v IN ('', '--', 'N/A') AS marker,
         coalesce(regexp_full_match(v, '[+-]?[0-9]+'), false) AS is_int,
         coalesce(regexp_full_match(v, '[+-]?([0-9]+\\.[0-9]*|\\.[0-9]+)'), false) AS is_dec
  FROM t
)
SELECT file_path, line_no, "column", value_text,
       CASE WHEN NOT marker AND is_int THEN TRY_CAST(v AS BIGINT) END AS strict,
       NOT marker AND NOT is_int AS strict_error,
       CASE WHEN NOT marker AND is_int THEN TRY_CAST(v AS BIGINT) END AS lenient,
       CASE WHEN marker THEN NULL WHEN is_int THEN TRY_CAST(v AS BIGINT)
            WHEN is_dec THEN coalesce(TRY_CAST(split_part(v, '.', 1) AS BIGINT), 0) END AS truncating,
       CASE WHEN v IS NULL OR v = '' THEN 0 WHEN is_int THEN TRY_CAST(v AS BIGINT) END AS zero_fill,
       NOT (v IS NULL OR v = '') AND NOT is_int AS zero_fill_error
FROM k
"""

# Typed branch rows: trimmed text, blank rows skipped, both codes required.
READ_BRANCH_CODES = """
WITH t AS (
  SELECT source_file, line_no,
         regexp_replace(broker_name, '^[\\s\u3000]+|[\\s\u3000]+$', '', 'g') AS broker_name,
         regexp_replace(branch_name, '^[\\s\u3000]+|[\\s\u3000]+$', '', 'g') AS branch_name,
         regexp_replace(code1, '^[\\s\u3000]+|[\\s\u3000]+$', '', 'g') AS code1,
         regexp_replace(code2, '^[\\s\u3000]+|[\\s\u3000]+$', '', 'g') AS code2,
         regexp_replace(is_broker_level, '^[\\s\u3000]+|[\\s\u3000]+$', '', 'g') AS flag
  FROM branch_rows
)
SELECT source_file, line_no, code1 AS broker_code, code2 AS branch_code_raw,
       coalesce(broker_name, '') AS broker_name, coalesce(branch_name, '') AS branch_name,
       coalesce(lower(flag) = 'true', false) AS is_broker_level
FROM t
WHERE coalesce(code1, '') <> '' AND coalesce(code2, '') <> ''
"""

# A directory from the branch rows, later rows winning.
LOOKUP_FROM_ROWS = f"""
WITH r AS ({READ_BRANCH_CODES})
SELECT 'broker' AS kind, broker_code, '' AS branch_code_raw, arg_max(broker_name, (source_file, line_no)) AS name
FROM r WHERE broker_name <> '' GROUP BY broker_code
UNION ALL
SELECT 'branch', '', branch_code_raw, arg_max(branch_name, (source_file, line_no))
FROM r WHERE branch_name <> '' GROUP BY branch_code_raw
UNION ALL
SELECT 'broker_branch', broker_code, branch_code_raw, arg_max(branch_name, (source_file, line_no))
FROM r GROUP BY broker_code, branch_code_raw
"""

# Branch pairs of the CSV rows, accepted when the broker is stored.
CHECK_BRANCH_PARENTS = f"""
WITH r AS ({READ_BRANCH_CODES})
SELECT DISTINCT broker_code, branch_code_raw,
       broker_code IN (SELECT regexp_replace(broker_code, '^[\\s\u3000]+|[\\s\u3000]+$', '', 'g')
                       FROM stored_brokers WHERE broker_code IS NOT NULL) AS accepted
FROM r
"""

# Counters of each run's first finished line.
READ_RUN_LOGS = """
WITH lines AS (
  SELECT run_id, line, row_number() OVER (PARTITION BY run_id ORDER BY n) AS k
  FROM (SELECT run_id, unnest(string_split(replace(output, chr(13), ''), chr(10))) AS line,
               generate_subscripts(string_split(replace(output, chr(13), ''), chr(10)), 1) AS n
        FROM run_logs)
  WHERE contains(line, 'Finished.') AND regexp_matches(line, '[a-z_]+=[0-9]+')
), first_line AS (SELECT run_id, line FROM lines WHERE k = 1),
pairs AS (
  SELECT run_id, unnest(regexp_extract_all(line, '([a-z_]+)=([0-9]+)', 1)) AS name,
         unnest(regexp_extract_all(line, '([a-z_]+)=([0-9]+)', 2)) AS value,
         generate_subscripts(regexp_extract_all(line, '([a-z_]+)=([0-9]+)', 1), 1) AS pos
  FROM first_line
)
SELECT run_id, name, CAST(arg_max(value, pos) AS BIGINT) AS value FROM pairs GROUP BY run_id, name
"""

# Oldest day of the first run of 30 no-data calendar days, walking back from 2026-04-10.
NO_DATA_CUTOFF = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2025-11-03', DATE '2026-04-10', INTERVAL 1 DAY) t(d)
), data AS (
  SELECT DISTINCT strptime(substr(file_path, 16, 8), '%Y%m%d')::DATE AS day
  FROM flow_csv_rows WHERE regexp_full_match(file_path, 'data/processed/[0-9]{8}/[^/]+\\.csv')
), flagged AS (
  SELECT days.day, isodow(days.day) > 5 OR data.day IS NULL AS no_data
  FROM days LEFT JOIN data ON data.day = days.day
), streak AS (
  SELECT day, sum(CASE WHEN no_data THEN 1 ELSE 0 END)
           OVER (ORDER BY day DESC ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS n
  FROM flagged
)
SELECT max(day) AS cutoff_date FROM streak WHERE n = 30
"""

# Readable branch codes: hex-encoded ASCII letters and digits decoded.
DECODE_BRANCH_CODES = """
WITH raws AS (
  SELECT DISTINCT raw FROM (
    SELECT code2 AS raw FROM branch_rows UNION ALL SELECT branch_code_raw FROM stored_branches)
  WHERE raw IS NOT NULL
), t AS (SELECT raw, regexp_replace(raw, '^\\s+|\\s+$', '', 'g') AS t FROM raws)
SELECT raw,
       CASE WHEN regexp_full_match(t, '(00(3[0-9]|[46][1-9A-Fa-f]|[57][0-9Aa])){2,}')
            THEN upper(array_to_string(list_transform(range(0, length(t) // 4),
                   lambda i: chr(CAST(('0x' || substr(t, i * 4 + 1, 4)) AS INTEGER))), ''))
            ELSE t END AS branch_code
FROM t
"""

# The stored directory as three relations, overlaid by the branch-row directory.
_STORED_DIRECTORY = """
SELECT 'broker' AS kind, broker_code, '' AS branch_code_raw, coalesce(broker_name, '') AS name
FROM stored_brokers WHERE coalesce(broker_code, '') <> ''
UNION ALL
SELECT 'branch', '', branch_code_raw, arg_min(coalesce(branch_name, ''), broker_code)
FROM stored_branches WHERE coalesce(broker_code, '') <> '' AND coalesce(branch_code_raw, '') <> ''
GROUP BY branch_code_raw
UNION ALL
SELECT 'broker_branch', broker_code, branch_code_raw, coalesce(branch_name, '')
FROM stored_branches WHERE coalesce(broker_code, '') <> '' AND coalesce(branch_code_raw, '') <> ''
"""

MERGE_LOOKUPS = f"""
WITH base AS ({_STORED_DIRECTORY}), overlay AS ({LOOKUP_FROM_ROWS})
SELECT coalesce(o.kind, b.kind) AS kind, coalesce(o.broker_code, b.broker_code) AS broker_code,
       coalesce(o.branch_code_raw, b.branch_code_raw) AS branch_code_raw,
       CASE WHEN o.kind IS NOT NULL THEN o.name ELSE b.name END AS name
FROM base b FULL OUTER JOIN overlay o
  ON o.kind = b.kind AND o.broker_code = b.broker_code AND o.branch_code_raw = b.branch_code_raw
"""

# Names of every broker-branch pair of the processed rows.
RESOLVE_NAMES = f"""
WITH d AS ({MERGE_LOOKUPS}),
pairs AS (
  SELECT DISTINCT regexp_replace(broker_code, '^[\\s\u3000]+|[\\s\u3000]+$', '', 'g') AS broker_code,
                  regexp_replace(branch_code_raw, '^[\\s\u3000]+|[\\s\u3000]+$', '', 'g') AS branch_code_raw
  FROM flow_csv_rows
), named AS (
  SELECT p.broker_code, p.branch_code_raw, b.name AS broker,
         CASE WHEN r.kind IS NOT NULL THEN r.name ELSE x.name END AS branch_name
  FROM pairs p
  LEFT JOIN d b ON b.kind = 'broker' AND b.broker_code = p.broker_code
  LEFT JOIN d r ON r.kind = 'branch' AND r.branch_code_raw = p.branch_code_raw
  LEFT JOIN d x ON x.kind = 'broker_branch' AND x.broker_code = p.broker_code AND x.branch_code_raw = p.branch_code_raw
  WHERE coalesce(p.broker_code, '') <> '' AND coalesce(p.branch_code_raw, '') <> ''
)
SELECT broker_code, branch_code_raw,
       coalesce(broker, CASE WHEN contains(branch_name, '-') THEN split_part(branch_name, '-', 1) END) AS broker_name,
       branch_name
FROM named
"""

# One outcome per day run from its exit code, counters and processed outputs.
CLASSIFY_DAYS = f"""
WITH c AS ({READ_RUN_LOGS}),
counters AS (
  SELECT run_id,
         max(value) FILTER (WHERE name = 'non_empty_pages') AS non_empty_pages,
         max(value) FILTER (WHERE name = 'db_successes') AS db_successes,
         max(value) FILTER (WHERE name = 'page_failures') AS page_failures,
         max(value) FILTER (WHERE name = 'failures') AS failures,
         max(value) FILTER (WHERE name = 'db_failures') AS db_failures
  FROM c GROUP BY run_id
), outputs AS (
  SELECT strptime(substr(file_path, 16, 8), '%Y%m%d')::DATE AS day, count(DISTINCT file_path) AS n
  FROM flow_csv_rows WHERE regexp_full_match(file_path, 'data/processed/[0-9]{{8}}/[^/]+\\.csv')
  GROUP BY 1
), k AS (
  SELECT r.run_id, r.trade_date, r.exit_code,
         CASE WHEN isodow(r.trade_date) <= 5 THEN coalesce(o.n, 0) ELSE 0 END AS csv_count,
         coalesce(c.non_empty_pages, c.db_successes, 0) AS non_empty,
         coalesce(c.page_failures, c.failures, 0) AS page_failures, coalesce(c.db_failures, 0) AS db_failures
  FROM run_logs r LEFT JOIN counters c ON c.run_id = r.run_id LEFT JOIN outputs o ON o.day = r.trade_date
), o AS (
  SELECT *, CASE WHEN exit_code IS NULL THEN 'failed' WHEN csv_count > 0 THEN 'success'
                 WHEN non_empty > 0 THEN 'success' WHEN exit_code = 0 THEN 'empty' ELSE 'failed' END AS outcome
  FROM k
)
SELECT run_id, trade_date, outcome, outcome = 'success' AND (page_failures > 0 OR db_failures > 0) AS partial
FROM o
"""

# Typed rows of the institutional-investor replies.
_REPLY_ROWS = """
WITH rows AS (
  SELECT reply_id, da, requested_at, unnest(generate_series(0, len(d) - 1)) AS row_idx, d
  FROM (SELECT reply_id, da, requested_at,
               TRY_CAST(json_extract(body, '$.data') AS VARCHAR[][]) AS d FROM institutional_replies)
  WHERE d IS NOT NULL
), r AS (SELECT reply_id, da, requested_at, row_idx, d[row_idx + 1] AS v FROM rows),
vals AS (
  SELECT reply_id, da, requested_at, row_idx, v[1] AS code, v[2] AS cname,
         list_transform(v[3:19], lambda x: replace(trim(coalesce(x, '')), ',', '')) AS t
  FROM r WHERE len(v) = 19
)
SELECT *, list_bool_or(list_transform(t, lambda x: x <> '' AND NOT regexp_full_match(x, '[+-]?[0-9]+'))) AS bad,
       list_transform(t, lambda x: CASE WHEN x = '' THEN 0 ELSE TRY_CAST(x AS BIGINT) END) AS n
FROM vals
"""

_VOLUMES = ", ".join(f"n[{i + 1}] AS {c}" for i, c in enumerate([
    "foreign_investment_buy_volume", "foreign_investment_sell_volume", "foreign_investment_net_buy_volume",
    "foreign_proprietary_traders_buy_volume", "foreign_proprietary_traders_sell_volume",
    "foreign_proprietary_traders_net_buy_volume", "investment_trust_buy_volume", "investment_trust_sell_volume",
    "investment_trust_net_buy_volume", "proprietary_traders_net_buy_volume", "proprietary_traders_buy_volume_self",
    "proprietary_traders_sell_volume_self", "proprietary_traders_net_buy_volume_self",
    "proprietary_traders_buy_volume_hedging", "proprietary_traders_sell_volume_hedging",
    "proprietary_traders_net_buy_volume_hedging", "net_buy_volume_by_three_legal_entities"]))

READ_INSTITUTIONAL = f"""
WITH x AS ({_REPLY_ROWS})
SELECT reply_id, CAST(row_idx AS INTEGER) AS row_idx, da, code, cname, {_VOLUMES} FROM x WHERE NOT bad
"""

# New (day, stock) rows of the weekdays 2025-11-03 to 2026-04-10, earliest reply winning.
INSERT_INSTITUTIONAL = f"""
WITH x AS ({_REPLY_ROWS}), good AS (
  SELECT *, code || ' TT Equity' AS ticker FROM x
  WHERE NOT bad AND da BETWEEN DATE '2025-11-03' AND DATE '2026-04-10' AND isodow(da) <= 5
), best AS (
  SELECT *, row_number() OVER (PARTITION BY da, ticker ORDER BY requested_at, reply_id, row_idx) AS k FROM good
)
SELECT da, ticker AS code, cname, {_VOLUMES} FROM best WHERE k = 1
"""

# Processed CSV rows reloaded into the fact table: lots rows of single-day pages.
_CSV_FACT_ROWS_TEMPLATE = """
WITH t AS (
  SELECT file_path, line_no,
         {cols}
  FROM flow_csv_rows
  {where}
), k AS (
  SELECT file_path, line_no,
         CAST(TRY_CAST(trade_date AS TIMESTAMPTZ) AS TIMESTAMP) AS da,
         CASE WHEN stock_code IS NULL THEN NULL
              WHEN suffix(trim(stock_code), ' TT Equity') THEN trim(stock_code)
              ELSE trim(stock_code) || ' TT Equity' END AS code,
         stock_name AS cname, broker_code, branch_code, branch_code_raw, broker_name, branch_name,
         {lots},
         source_url, CAST(TRY_CAST(fetched_at AS TIMESTAMPTZ) AS TIMESTAMP) AS fetched_at,
         TIMESTAMP '2026-04-11 00:00:00' AS created_at
  FROM t WHERE metric_type = 'lots' AND (lookback_days IS NULL OR lookback_days = '1')
)
SELECT * FROM k
WHERE da IS NOT NULL AND broker_code IS NOT NULL AND branch_code IS NOT NULL
  AND coalesce(trim(code), '') <> '' AND coalesce(trim(cname), '') <> ''
  AND length(code) <= 50 AND length(cname) <= 50 AND length(broker_code) <= 50 AND length(branch_code) <= 50
"""


def _csv_fact_rows(where: str = "") -> str:
    return _CSV_FACT_ROWS_TEMPLATE.format(where=where, cols=_CSV_COLS, lots=_CSV_LOTS)


_CSV_COLS = ",\n         ".join(
        f"CASE WHEN trim({c}) = '' THEN NULL ELSE {c} END AS {c}" for c in [
            "trade_date", "broker_code", "branch_code", "branch_code_raw", "broker_name", "branch_name",
            "stock_code", "stock_name", "buy_lots", "sell_lots", "net_lots", "metric_type", "lookback_days",
            "source_url", "fetched_at"])
_CSV_LOTS = ",\n         ".join(
        f"CASE WHEN regexp_full_match(replace(trim({c}), ',', ''), '[+-]?[0-9]+') "
        f"THEN TRY_CAST(replace(trim({c}), ',', '') AS BIGINT) END AS {c}"
        for c in ["buy_lots", "sell_lots", "net_lots"])

_LOAD_CSV = """
WITH r AS ({rows}), fresh AS (
  SELECT r.* FROM r ANTI JOIN stored_flows s
    ON s.da = r.da AND s.code = r.code AND s.broker_code = r.broker_code AND s.branch_code = r.branch_code
), best AS (
  SELECT *, row_number() OVER (PARTITION BY da, code, broker_code, branch_code ORDER BY file_path, line_no) AS k
  FROM fresh
)
SELECT da, code, cname, broker_code, branch_code, branch_code_raw, broker_name, branch_name, buy_lots, sell_lots,
       net_lots, source_url, fetched_at, created_at
FROM best WHERE k = 1
"""

LOAD_FLOW_CSVS = _LOAD_CSV.format(rows=_csv_fact_rows())

# Processed CSVs of the March 2026 date folders reloaded into the fact table.
RELOAD_CSV_FOLDER = _LOAD_CSV.format(rows=_csv_fact_rows(
    "WHERE regexp_full_match(file_path, 'data/processed/[0-9]{8}/[^/]+\\.csv')\n"
    "    AND substr(file_path, 16, 8) BETWEEN '20260301' AND '20260331'"))

# URLs of the target files: string items of a bare list, or of an object's targets,
# where object items give their string url.
READ_TARGET_LIST = """
WITH v AS (
  SELECT list_id, body, json_type(body) AS top FROM target_lists WHERE json_valid(body)
), items AS (
  SELECT list_id, top, CASE WHEN top = 'ARRAY' THEN json_extract(body, '$[*]')
                            WHEN top = 'OBJECT' AND json_type(body, '$.targets') = 'ARRAY'
                            THEN json_extract(body, '$.targets[*]') END AS items
  FROM v
), each AS (
  SELECT list_id, top, unnest(items) AS item, unnest(generate_series(0, len(items) - 1)) AS position
  FROM items WHERE items IS NOT NULL
)
SELECT list_id, CAST(position AS INTEGER) AS position,
       CASE WHEN json_type(item) = 'VARCHAR' THEN item ->> '$'
            WHEN top = 'OBJECT' AND json_type(item) = 'OBJECT' AND json_type(item, '$.url') = 'VARCHAR'
            THEN item ->> '$.url' END AS url
FROM each
WHERE json_type(item) = 'VARCHAR'
   OR (top = 'OBJECT' AND json_type(item) = 'OBJECT' AND json_type(item, '$.url') = 'VARCHAR')
"""

KEEP_FIRST = f"""
WITH r AS ({READ_TARGET_LIST})
SELECT url, arg_min(list_id, (list_id, position)) AS list_id, arg_min(position, (list_id, position)) AS position
FROM r GROUP BY url
"""

_FORM = "replace(url_encode({}), '%20', '+')"
_BASE = "'https://rank.example-quotes.test/z/zg/zgb/zgb0.djhtm'"

# One lots URL per stored branch for 2026-04-02.
TARGET_URLS = f"""
SELECT broker_code, branch_code_raw,
       {_BASE} || '?a=' || {_FORM.format("broker_code")} || '&b=' || {_FORM.format("branch_code_raw")}
       || '&c=E&e=2026-04-02&f=2026-04-02' AS url
FROM stored_branches
"""

# Metric x weekday x branch grid from 2026-03-30 to 2026-04-10, amount first.
TARGET_GRID = f"""
WITH b AS (
  SELECT DISTINCT broker_code, branch_code_raw FROM stored_branches
  WHERE coalesce(regexp_replace(broker_code, '^[\\s\u3000]+|[\\s\u3000]+$', '', 'g'), '') <> ''
    AND coalesce(regexp_replace(branch_code_raw, '^[\\s\u3000]+|[\\s\u3000]+$', '', 'g'), '') <> ''
), bp AS (
  SELECT *, row_number() OVER (ORDER BY broker_code, branch_code_raw) - 1 AS bpos, count(*) OVER () AS nb FROM b
), days AS (
  SELECT CAST(d AS DATE) AS trade_date, row_number() OVER (ORDER BY d) - 1 AS dpos
  FROM generate_series(DATE '2026-03-30', DATE '2026-04-10', INTERVAL 1 DAY) t(d) WHERE isodow(d) <= 5
), nd AS (SELECT count(*) AS nd FROM days),
m AS (SELECT * FROM (VALUES ('amount', 0, 'B'), ('lots', 1, 'E')) m(metric_type, mpos, c)),
g AS (
  SELECT mpos * nd * nb + dpos * nb + bpos + 1 AS seq,
         {_BASE} || '?a=' || {_FORM.format("broker_code")} || '&b=' || {_FORM.format("branch_code_raw")}
         || '&c=' || c || '&e=' || strftime(trade_date, '%Y-%m-%d') || '&f=' || strftime(trade_date, '%Y-%m-%d') AS url,
         trade_date, broker_code, branch_code_raw, metric_type
  FROM bp, days, m, nd
)
SELECT min(seq) AS seq, url, arg_min(trade_date, seq) AS trade_date, arg_min(broker_code, seq) AS broker_code,
       arg_min(branch_code_raw, seq) AS branch_code_raw, arg_min(metric_type, seq) AS metric_type
FROM g GROUP BY url
"""

LIMIT_TARGETS = f"SELECT * FROM ({TARGET_GRID}) WHERE seq <= 500"

# File URLs, then grid URLs, each URL once at its first place, numbered from 1.
UNION_TARGETS = f"""
WITH f AS (SELECT url, 0 AS src, list_id AS a, position AS b FROM ({READ_TARGET_LIST})),
g AS (SELECT url, 1 AS src, seq AS a, 0 AS b FROM ({TARGET_GRID})),
firsts AS (
  SELECT url, min((src, a, b)) AS o FROM (SELECT * FROM f UNION ALL SELECT * FROM g) GROUP BY url
)
SELECT row_number() OVER (ORDER BY o, url) AS seq, url, CASE WHEN o[1] = 0 THEN 'file' ELSE 'generated' END AS source
FROM firsts
"""

# Action per weekday and metric from 2026-03-02 to 2026-04-10 (resume, as of 2026-04-10, 30 days).
PLAN_BACKFILL = """
WITH cal AS (
  SELECT CAST(d AS DATE) AS trade_date, m.metric_type
  FROM generate_series(DATE '2026-03-02', DATE '2026-04-10', INTERVAL 1 DAY) t(d),
       (VALUES ('lots'), ('amount')) m(metric_type)
  WHERE isodow(d) <= 5
), ev AS (
  SELECT e.*, m.metric FROM day_events e JOIN (VALUES ('lots'), ('amount')) m(metric)
    ON e.metric_type = m.metric OR e.metric_type IS NULL
), c AS (
  SELECT trade_date, metric, max((event_at, event_id)) AS o,
         arg_max({'csv': csv_count, 'ne': non_empty_pages, 'db': db_successes}, (event_at, event_id)) AS s
  FROM ev WHERE kind = 'completed' GROUP BY ALL
), f AS (
  SELECT trade_date, metric, max((event_at, event_id)) AS o FROM ev WHERE kind = 'failed' GROUP BY ALL
), ex AS (
  SELECT DISTINCT strptime(substr(file_path, 16, 8), '%Y%m%d')::DATE AS trade_date, metric_type
  FROM flow_csv_rows WHERE regexp_full_match(file_path, 'data/processed/[0-9]{8}/[^/]+\\.csv')
)
SELECT cal.trade_date, cal.metric_type,
       CASE WHEN c.o IS NOT NULL AND coalesce(c.s['csv'], 0) = 0 AND coalesce(c.s['ne'], 0) = 0
                 AND coalesce(c.s['db'], 0) = 0 AND DATE '2026-04-10' - cal.trade_date <= 30 THEN 'retry_empty'
            WHEN c.o IS NOT NULL THEN 'skip_progress'
            WHEN f.o IS NOT NULL THEN 'skip_progress'
            WHEN ex.trade_date IS NOT NULL THEN 'skip_existing'
            ELSE 'fetch' END AS action
FROM cal
LEFT JOIN c ON c.trade_date = cal.trade_date AND c.metric = cal.metric_type
LEFT JOIN f ON f.trade_date = cal.trade_date AND f.metric = cal.metric_type AND (c.o IS NULL OR f.o > c.o)
LEFT JOIN ex ON ex.trade_date = cal.trade_date AND ex.metric_type = cal.metric_type
"""

BACKFILL_SUMMARY = f"""
WITH p AS ({PLAN_BACKFILL}), d AS ({CLASSIFY_DAYS}),
latest AS (
  SELECT trade_date, arg_max(run_id, (started_at, run_id)) AS run_id FROM run_logs GROUP BY trade_date
), ran AS (SELECT DISTINCT trade_date FROM p WHERE action IN ('fetch', 'retry_empty')),
o AS (
  SELECT coalesce(d.outcome, 'failed') AS outcome
  FROM ran LEFT JOIN latest l ON l.trade_date = ran.trade_date LEFT JOIN d ON d.run_id = l.run_id
)
SELECT (SELECT count(DISTINCT trade_date) FROM p) AS weekdays,
       (SELECT count(*) FROM p WHERE action = 'fetch') AS to_fetch,
       (SELECT count(*) FROM p WHERE action = 'retry_empty') AS retried,
       (SELECT count(*) FROM p WHERE action IN ('skip_progress', 'skip_existing')) AS skipped,
       (SELECT count(*) FROM o WHERE outcome = 'success') AS succeeded,
       (SELECT count(*) FROM o WHERE outcome = 'empty') AS empty,
       (SELECT count(*) FROM o WHERE outcome = 'failed') AS failed
"""

_NET = "coalesce(net_lots, coalesce(buy_lots, 0) - coalesce(sell_lots, 0))"

# Runs of market days with a positive net of one branch in one stock: a day starts a run
# if the market day before it had none.
ACCUMULATION_RUNS = f"""
WITH days AS (
  SELECT day, lag(day) OVER (ORDER BY day) AS before FROM (SELECT DISTINCT CAST(da AS DATE) AS day FROM stored_flows)
), bought AS (
  SELECT CAST(da AS DATE) AS day, broker_code, branch_code, code, CAST(sum({_NET}) AS BIGINT) AS net
  FROM stored_flows GROUP BY ALL HAVING sum({_NET}) > 0
), marked AS (
  SELECT b.*, p.day IS NULL AS starts
  FROM bought b JOIN days d USING (day)
  LEFT JOIN bought p ON p.day = d.before AND p.broker_code = b.broker_code
                    AND p.branch_code = b.branch_code AND p.code = b.code
), numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY broker_code, branch_code, code ORDER BY day) AS run FROM marked
)
SELECT broker_code, branch_code, code, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
       CAST(sum(net) AS BIGINT) AS net_lots
FROM numbered GROUP BY broker_code, branch_code, code, run
"""

# Daily net of all branches per stock beside the institutions' net volume.
COMPARE_INSTITUTIONAL = f"""
WITH f AS (
  SELECT CAST(da AS DATE) AS trade_date, code, broker_code, {_NET} AS net,
         coalesce(branch_code = broker_code, false) OR coalesce(branch_code_raw = broker_code, false) AS total
  FROM stored_flows
), branches AS (
  SELECT trade_date, code, CAST(sum(net) AS BIGINT) AS branch_net_lots,
         count(*) FILTER (net > 0) AS buying_rows, count(*) FILTER (net < 0) AS selling_rows
  FROM f WHERE NOT total OR broker_code NOT IN (SELECT broker_code FROM f WHERE NOT total)
  GROUP BY trade_date, code
), replied AS (
  SELECT i.da AS trade_date, trim(i.code) || ' TT Equity' AS code, i.net_buy_volume_by_three_legal_entities AS institutional_net,
         row_number() OVER (PARTITION BY i.da, trim(i.code) ORDER BY r.requested_at, i.reply_id, i.row_idx) AS k
  FROM ({READ_INSTITUTIONAL}) i JOIN institutional_replies r USING (reply_id)
  WHERE trim(i.code) <> ''
)
SELECT trade_date, code, branch_net_lots, buying_rows, selling_rows, institutional_net
FROM branches FULL JOIN (SELECT * FROM replied WHERE k = 1) USING (trade_date, code)
"""

_QUANTITIES = ", ".join(
    f"CASE WHEN regexp_full_match(replace(trim({c}), ',', ''), '[+-]?[0-9]+') "
    f"THEN TRY_CAST(replace(trim({c}), ',', '') AS BIGINT) END AS {c}"
    for c in ["buy_lots", "sell_lots", "net_lots", "buy_amount", "sell_amount", "net_amount"])

# Processed rows with lots and amounts side by side.
PUBLISH_FLOW_TABLE = f"""
WITH t AS (
  SELECT file_path, line_no, metric_type, CAST(CAST(TRY_CAST(trade_date AS TIMESTAMPTZ) AS TIMESTAMP) AS DATE) AS trade_date,
         broker_code, branch_code, stock_name, {_QUANTITIES},
         CASE WHEN trim(stock_code) = '' THEN '' WHEN suffix(trim(stock_code), ' TT Equity') THEN trim(stock_code)
              ELSE trim(stock_code) || ' TT Equity' END AS code,
         TRY_CAST(fetched_at AS TIMESTAMPTZ) AS fetched
  FROM flow_csv_rows
  WHERE metric_type IN ('lots', 'amount') AND (coalesce(trim(lookback_days), '') = '' OR lookback_days = '1')
), best AS (
  SELECT *, row_number() OVER (PARTITION BY trade_date, broker_code, branch_code, code, metric_type
                               ORDER BY fetched DESC NULLS LAST, file_path, line_no) AS k
  FROM t WHERE trade_date IS NOT NULL AND trim(broker_code) <> '' AND trim(branch_code) <> '' AND code <> ''
), l AS (SELECT * FROM best WHERE k = 1 AND metric_type = 'lots'), a AS (SELECT * FROM best WHERE k = 1 AND metric_type = 'amount')
SELECT trade_date, broker_code, branch_code, code,
       CASE WHEN l.k = 1 THEN l.stock_name ELSE a.stock_name END AS stock_name,
       l.buy_lots, l.sell_lots, l.net_lots, a.buy_amount, a.sell_amount, a.net_amount,
       a.buy_amount / nullif(l.buy_lots, 0) AS buy_amount_per_lot, a.sell_amount / nullif(l.sell_lots, 0) AS sell_amount_per_lot
FROM l FULL JOIN a USING (trade_date, broker_code, branch_code, code)
"""

# Flows of the table and of the processed rows that are not the same on both sides.
RECONCILE_FLOWS = f"""
WITH f AS (
  SELECT trade_date, broker_code, branch_code, code, coalesce(buy_lots, 0) AS buy, coalesce(sell_lots, 0) AS sell, {_NET} AS net
  FROM ({PUBLISH_FLOW_TABLE.replace("FULL JOIN", "LEFT JOIN")})
), t AS (
  SELECT CAST(da AS DATE) AS trade_date, broker_code, branch_code, code, coalesce(buy_lots, 0) AS buy, coalesce(sell_lots, 0) AS sell, {_NET} AS net
  FROM stored_flows
)
SELECT trade_date, broker_code, branch_code, code,
       CASE WHEN t.net IS NULL THEN 'only_file' WHEN f.net IS NULL THEN 'only_table' ELSE 'different' END AS status,
       f.buy, f.sell, f.net, t.buy, t.sell, t.net
FROM f FULL JOIN t USING (trade_date, broker_code, branch_code, code)
WHERE f.net IS NULL OR t.net IS NULL OR (f.buy, f.sell, f.net) <> (t.buy, t.sell, t.net)
"""

# Returns of the stocks each branch net-bought, until the next day with a price.
SCORE_BRANCHES = f"""
WITH flows AS ({PUBLISH_FLOW_TABLE}), prices AS (
  SELECT code, trade_date, sum(buy_amount + sell_amount) / sum(buy_lots + sell_lots) AS price
  FROM flows WHERE buy_lots IS NOT NULL AND sell_lots IS NOT NULL AND buy_amount IS NOT NULL AND sell_amount IS NOT NULL
  GROUP BY ALL HAVING sum(buy_amount + sell_amount) > 0 AND sum(buy_lots + sell_lots) > 0
), moves AS (SELECT *, lead(price) OVER (PARTITION BY code ORDER BY trade_date) AS later FROM prices)
SELECT broker_code, branch_code, count(*) AS signals, count(later) AS priced_signals,
       count(*) FILTER (later > price) AS wins, round(avg(later / price - 1), 9) AS mean_return
FROM flows LEFT JOIN moves USING (code, trade_date) WHERE net_lots > 0 GROUP BY ALL
"""

# Stored rows without the totals of brokers that have branch rows.
_BRANCH_ROWS = f"""
  SELECT CAST(da AS DATE) AS day, code, broker_code, branch_code, {_NET} AS net, coalesce(buy_lots, 0) + coalesce(sell_lots, 0) AS traded
  FROM stored_flows s
  WHERE NOT coalesce(broker_code IN (branch_code, branch_code_raw), false) OR NOT EXISTS (
    FROM stored_flows o WHERE o.broker_code = s.broker_code AND NOT coalesce(o.broker_code IN (o.branch_code, o.branch_code_raw), false))
"""

# The greatest buyers and sellers of each stock over the market days up to each day.
FLOW_CONCENTRATION = f"""
WITH r AS MATERIALIZED ({_BRANCH_ROWS}), days AS (
  SELECT day, row_number() OVER (ORDER BY day) AS n FROM (SELECT DISTINCT CAST(da AS DATE) AS day FROM stored_flows)
), asked AS (
  SELECT DISTINCT code, n, size FROM r JOIN days USING (day), (VALUES (5), (20)) w(size)
), nets AS (
  SELECT a.code, a.n, a.size, broker_code, branch_code, sum(net) AS net, sum(traded) AS traded
  FROM asked a JOIN (r JOIN days USING (day)) x ON x.code = a.code AND x.n BETWEEN a.n - a.size + 1 AND a.n GROUP BY ALL
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY code, n, size ORDER BY net DESC) AS top,
         row_number() OVER (PARTITION BY code, n, size ORDER BY net) AS low FROM nets
)
SELECT day AS trade_date, code, CAST(size AS INT) AS window_days,
       CAST(coalesce(sum(net) FILTER (net > 0 AND top <= 15), 0) AS BIGINT) AS top_buy_lots,
       CAST(coalesce(sum(net) FILTER (net < 0 AND low <= 15), 0) AS BIGINT) AS top_sell_lots, CAST(sum(traded) AS BIGINT) AS traded_lots,
       (coalesce(sum(net) FILTER (net > 0 AND top <= 15), 0) + coalesce(sum(net) FILTER (net < 0 AND low <= 15), 0)) / nullif(sum(traded), 0) AS concentration
FROM placed JOIN days USING (n) GROUP BY day, code, size
"""

# Pairs of branches with at least five purchases of the same stock on the same day.
LINKED_BRANCHES = f"""
WITH bought AS (SELECT broker_code AS k, branch_code AS b, day, code FROM ({_BRANCH_ROWS}) GROUP BY ALL HAVING sum(net) > 0),
     sizes AS (SELECT k, b, count(*) AS n FROM bought GROUP BY ALL),
     pairs AS (
  SELECT x.k AS k1, x.b AS b1, y.k AS k2, y.b AS b2, count(*) AS shared
  FROM bought x JOIN bought y USING (day, code) WHERE (x.k, x.b) < (y.k, y.b) GROUP BY ALL HAVING count(*) >= 5
)
SELECT k1, b1, k2, b2, s.n, t.n, shared, shared / (s.n + t.n - shared) AS similarity
FROM pairs JOIN sizes s ON (s.k, s.b) = (k1, b1) JOIN sizes t ON (t.k, t.b) = (k2, b2)
"""

# What is stored of each stock and of each branch.
LOOKUP_CATALOGUE = """
SELECT 'stock' AS kind, code, '' AS broker_code, '' AS branch_code, count(*) AS flows, count(DISTINCT CAST(da AS DATE)) AS days,
       CAST(min(da) AS DATE) AS first_day, CAST(max(da) AS DATE) AS last_day, count(DISTINCT (broker_code, branch_code)) AS partners
FROM stored_flows GROUP BY code
UNION ALL
SELECT 'branch', '', broker_code, branch_code, count(*), count(DISTINCT CAST(da AS DATE)), CAST(min(da) AS DATE), CAST(max(da) AS DATE), count(DISTINCT code)
FROM stored_flows GROUP BY broker_code, branch_code
"""


ORACLE_SQL: dict[str, str] = {
    "table_coverage": TABLE_COVERAGE,
    "stock_history": STOCK_HISTORY,
    "branch_history": BRANCH_HISTORY,
    "flows_in_range": FLOWS_IN_RANGE,
    "broker_summary": BROKER_SUMMARY,
    "branch_listing": BRANCH_LISTING,
    "read_lookup_tables": READ_LOOKUP_TABLES,
    "scan_flow_csvs": SCAN_FLOW_CSVS,
    "outputs_per_day": OUTPUTS_PER_DAY,
    "ledger_state": LEDGER_STATE,
    "ticker_codes": TICKER_CODES,
    "late_data_retry": LATE_DATA_RETRY,
    "clean_quantities": CLEAN_QUANTITIES,
    "read_branch_codes": READ_BRANCH_CODES,
    "lookup_from_rows": LOOKUP_FROM_ROWS,
    "check_branch_parents": CHECK_BRANCH_PARENTS,
    "read_run_logs": READ_RUN_LOGS,
    "no_data_cutoff": NO_DATA_CUTOFF,
    "decode_branch_codes": DECODE_BRANCH_CODES,
    "merge_lookups": MERGE_LOOKUPS,
    "resolve_names": RESOLVE_NAMES,
    "classify_days": CLASSIFY_DAYS,
    "read_institutional": READ_INSTITUTIONAL,
    "insert_institutional": INSERT_INSTITUTIONAL,
    "load_flow_csvs": LOAD_FLOW_CSVS,
    "reload_csv_folder": RELOAD_CSV_FOLDER,
    "read_target_list": READ_TARGET_LIST,
    "keep_first": KEEP_FIRST,
    "target_urls": TARGET_URLS,
    "target_grid": TARGET_GRID,
    "limit_targets": LIMIT_TARGETS,
    "union_targets": UNION_TARGETS,
    "plan_backfill": PLAN_BACKFILL,
    "backfill_summary": BACKFILL_SUMMARY,
    "accumulation_runs": ACCUMULATION_RUNS,
    "compare_institutional": COMPARE_INSTITUTIONAL,
    "publish_flow_table": PUBLISH_FLOW_TABLE,
    "reconcile_flows": RECONCILE_FLOWS,
    "score_branches": SCORE_BRANCHES,
    "flow_concentration": FLOW_CONCENTRATION,
    "linked_branches": LINKED_BRANCHES,
    "publish_flow_lookups": LOOKUP_CATALOGUE,
}

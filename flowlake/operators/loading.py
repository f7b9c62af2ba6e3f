"""Loading flow rows into keyed fact tables: conform, validate, de-duplicate,
and insert only keys that are not stored yet.

Parquet has no primary key, so insert-if-absent is an anti-join of the batch
against the stored keys followed by an append. Replaying a batch finds every key
present and appends nothing. The stored side is first cut down to the days the
batch touches with a semi-join, so a date-partitioned fact table is pruned
instead of scanned whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType, TimestampNTZType, TimestampType

from flowlake.functions import text as T
from flowlake.operators.dims import bounded_broadcast

# Longest text the fact table accepts in its key and name columns.
MAX_TEXT_LENGTH = 50

# Partition column of the fact tables these loads write: the calendar day of da.
DAY_PARTITION = "day"

# Most distinct days of a batch that are turned into a literal partition filter
# (about 27 years of calendar days); larger batches use a semi-join.
MAX_PRUNED_DAYS = 10_000


# ------------------------------------------------------------ conform schema

class NameRule(NamedTuple):
    """Fills a target column from the first filled of ``sources``.

    The rule holds for a column with one of ``names``, or with all ``parts`` in its name.
    """

    names: tuple[str, ...]
    parts: tuple[str, ...]
    sources: tuple[str, ...]
    kind: str = "copy"


# The first rule that holds is used.
NAME_RULES = (
    NameRule(("da", "trade_date", "date"), (), ("trade_date", "da", "date"), "time"),
    NameRule(("code",), ("stock", "code"), ("stock_code", "stock", "code", "stock_no"), "ticker"),
    NameRule(("cname", "name"), ("stock", "name"), ("stock_name", "stock", "name", "cname")),
    NameRule((), ("broker", "code"), ("broker_code", "code1", "broker")),
    NameRule((), ("branch", "code", "raw"), ("branch_code_raw", "code2")),
    NameRule((), ("branch", "code"), ("branch_code", "branch_code_raw", "code2")),
    NameRule((), ("broker", "name"), ("broker_name", "券商中文", "broker")),
    NameRule((), ("branch", "name"), ("branch_name", "分行中文", "branch")),
    *(NameRule((), ("lot", side), (f"{side}_lots", side), "lots") for side in ("buy", "sell", "net")),
    NameRule((), ("source",), ("source_url", "source", "url")),
    NameRule((), ("url",), ("source_url", "source", "url")),
    NameRule((), ("fetched",), ("fetched_at", "fetched"), "time"),
    NameRule((), ("created",), ("created_at",), "time"),
)


def _rule_for(name: str) -> NameRule:
    holds = (r for r in NAME_RULES if name in r.names or r.parts and all(part in name for part in r.parts))
    return next(holds, NameRule((), (), (name,)))


def _first_filled(df: DataFrame, names: Sequence[str]) -> Column:
    """The first of the columns that is not blank; if all are, the first as it stands."""
    filled = [F.when(T.strip_ws(F.col(n)) != "", F.col(n)) if isinstance(df.schema[n].dataType, StringType) else F.col(n) for n in names]
    return F.coalesce(*filled, F.col(names[0]))


def _as_time(value: Column, source_type, target_type) -> Column:
    """A date, instant, wall-clock time or ISO text converted to the target's time type."""
    if isinstance(source_type, StringType):
        instant = T.parse_instant(value)
    elif isinstance(source_type, DateType):
        instant = T.ntz_as_utc_instant(value.cast("timestamp_ntz"))
    elif isinstance(source_type, TimestampNTZType):
        instant = T.ntz_as_utc_instant(value)
    else:
        instant = value
    if isinstance(target_type, TimestampNTZType):
        return T.utc_wall_clock(instant)
    if isinstance(target_type, DateType):
        return T.utc_date(instant)
    return instant


def _lots(value: Column, source_type) -> Column:
    return T.quantity_lenient(value) if isinstance(source_type, StringType) else value.cast("bigint")


def conform_to(records: DataFrame, target: StructType, now: Column, zero_as_null: bool = False) -> DataFrame:
    """Projects records onto ``target``'s columns by name rules.

    Rules test the lower-cased target name, first match wins, and the first
    non-empty source field is taken: dates from trade_date/da/date; the stock
    code as a ticker; stock, broker and branch codes and names from their
    aliases; ``*_lots`` as lenient numbers; source URL; fetched and created times
    (created defaults to ``now``); anything else by the same name. Zero stays 0,
    unless ``zero_as_null`` asks for NULL, as tables hold it that never stored a 0.
    """
    known = {name.lower(): name for name in records.columns}
    convert = {
        "copy": lambda value, source, field: value,
        "ticker": lambda value, source, field: T.ticker(value),
        "lots": lambda value, source, field: F.nullif(_lots(value, source), F.lit(0)) if zero_as_null else _lots(value, source),
        "time": lambda value, source, field: _as_time(value, source, field.dataType),
    }
    columns = []
    for field in target.fields:
        rule = _rule_for(field.name.lower())
        found = [known[name] for name in rule.sources if name in known]
        if found:
            value = convert[rule.kind](_first_filled(records, found), records.schema[found[0]].dataType, field)
        elif rule.sources == ("created_at",):
            value = _as_time(now, TimestampType(), field.dataType)
        else:
            value = F.lit(None)
        columns.append(value.cast(field.dataType).alias(field.name))
    return records.select(*columns)


# ---------------------------------------------------------------- validation

def reject_reason(not_null: Sequence[str], not_blank: Sequence[str], max_length: Sequence[str],
                  limit: int = MAX_TEXT_LENGTH) -> Column:
    """The first failed check of a row, in the order given; NULL when it passes."""
    chain = None
    checks: list[tuple[Column, str]] = []
    checks += [(F.col(c).isNull(), f"{c} is null") for c in not_null]
    checks += [(F.coalesce(T.strip_ws(F.col(c)) == "", F.lit(True)), f"{c} is blank") for c in not_blank]
    checks += [(F.coalesce(F.length(F.col(c)) > limit, F.lit(False)), f"{c} longer than {limit}") for c in max_length]
    for cond, reason in checks:
        chain = F.when(cond, F.lit(reason)) if chain is None else chain.when(cond, F.lit(reason))
    return chain


FACT_CHECKS = dict(
    not_null=["da", "broker_code", "branch_code"],
    not_blank=["code", "cname"],
    max_length=["code", "cname", "broker_code", "branch_code"],
)

METRIC_FACT_CHECKS = dict(
    not_null=["trade_date", "broker_code", "branch_code"],
    not_blank=["stock_code", "stock_name"],
    max_length=[],
)


def with_validation(rows: DataFrame, checks: dict = FACT_CHECKS) -> DataFrame:
    """Adds ``reject_reason`` (NULL for accepted rows) and ``accepted``."""
    return rows.withColumn("reject_reason", reject_reason(**checks)).withColumn(
        "accepted", F.col("reject_reason").isNull())


# ------------------------------------------------------------ insert-if-absent

def earliest_per_key(rows: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the one with the least ``order``.

    An aggregation with a partial (map-side) step, so repeated keys are reduced
    before they are shuffled.
    """
    cols = [c for c in rows.columns if c not in key]
    packed = rows.select(*key, F.struct(*cols).alias("_row"), F.struct(*order).alias("_ord"))
    best = packed.groupBy(*key).agg(F.min_by("_row", "_ord").alias("_row"))
    return best.select(*key, "_row.*").select(*rows.columns)


def stored_keys_for(stored: DataFrame, batch: DataFrame, key: Sequence[str], day: str,
                    materialized: bool = False) -> DataFrame:
    """Stored keys on the days present in ``batch``.

    The semi-join on the day lets a date-partitioned store skip the other days.
    For a ``materialized`` batch (already written, so cheap to scan) the distinct
    days are counted and broadcast behind a size check, which also enables
    dynamic partition pruning; for a lazy batch the choice is left to adaptive
    execution, so that the batch is not computed twice.
    """
    if DAY_PARTITION in stored.columns and DAY_PARTITION not in key:
        # A store written by these loads is partitioned by the calendar day of
        # ``day``: join on the partition column so whole days are pruned.
        days = batch.select(F.to_date(day).alias(DAY_PARTITION)).filter(F.col(DAY_PARTITION).isNotNull()).distinct()
        on = DAY_PARTITION
    else:
        days = batch.select(day).filter(F.col(day).isNotNull()).distinct()
        on = day
    wanted = stored.select(*key, *([on] if on not in key else []))
    if materialized:
        # A written batch is cheap to scan: when it spans few days, they become a
        # literal filter, which prunes a partitioned store at planning time and
        # reaches the Parquet reader as a pushed filter otherwise.
        # The values travel as text and are cast back to the column's own type,
        # so no session time zone ever touches them.
        dtype = days.schema[on].dataType
        few = days.select(F.col(on).cast("string")).limit(MAX_PRUNED_DAYS + 1).collect()
        if len(few) <= MAX_PRUNED_DAYS:
            literals = [F.lit(r[0]).cast(dtype) for r in few]
            return wanted.filter(F.col(on).isin(*literals) if literals else F.lit(False)).select(*key)
        days = bounded_broadcast(days)
    return wanted.join(days, on, "left_semi").select(*key)


def absent_rows(batch: DataFrame, stored: DataFrame, key: Sequence[str], day: str,
                materialized: bool = False) -> DataFrame:
    """Rows of ``batch`` whose key is not stored (exact comparison)."""
    keys = stored_keys_for(stored, batch, key, day, materialized)
    return batch.join(keys, list(key), "left_anti")


def record_order(rank_side: str = "rank_side") -> list[Column]:
    """Earliest fetch, then URL, then 'buy_over' before 'sell_over', then rank."""
    return [F.col("fetched_ts"), F.col("source_url"),
            F.when(F.col(rank_side) == "buy_over", 0).otherwise(1), F.col("rank_order")]


def one_day_lookback(df: DataFrame) -> DataFrame:
    """Rows of single-day pages: lookback_days NULL or '1'."""
    return df.filter(F.col("lookback_days").isNull() | (F.col("lookback_days") == "1"))


"""The broker and branch directory: readers, merges, listings and dimension rows.

A directory is kept in one long shape, ``(kind, broker_code, branch_code_raw,
name)``, with three kinds: ``broker`` (branch_code_raw ''), ``branch`` (a raw
branch code on its own, broker_code '') and ``broker_branch`` (a pair).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlake.functions import text as T
from flowlake.functions.html import decoded_text
from flowlake.operators.dims import bounded_broadcast

DIRECTORY_COLUMNS = ["kind", "broker_code", "branch_code_raw", "name"]
DIRECTORY_KEY = ["kind", "broker_code", "branch_code_raw"]

# Character set of the directory script snapshots.
SCRIPT_CHARSET = "big5"
_BROKER_LIST = r"(?s)var\s+g_BrokerList\s*=\s*'(.*?)';"


# ------------------------------------------------------------ branch CSV rows

def read_branch_codes(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Branch-code CSV rows to typed directory rows, and a quarantine.

    Every text is trimmed (U+3000 included). Rows whose fields are all blank are
    skipped; rows missing a code go to the quarantine with their file and line.
    The flag is true only for ``true`` in any case.
    """
    fields = ["broker_name", "branch_name", "code1", "code2", "is_broker_level"]
    trimmed = rows.select("source_file", "line_no", *[T.strip_ws(c).alias(c) for c in fields])
    nonblank = trimmed.filter(
        F.greatest(*[F.coalesce(F.col(c) != "", F.lit(False)) for c in fields])
    )
    has_codes = F.coalesce((F.col("code1") != "") & (F.col("code2") != ""), F.lit(False))
    good = nonblank.filter(has_codes).select(
        "source_file", "line_no",
        F.col("code1").alias("broker_code"), F.col("code2").alias("branch_code_raw"),
        F.coalesce("broker_name", F.lit("")).alias("broker_name"),
        F.coalesce("branch_name", F.lit("")).alias("branch_name"),
        F.coalesce(F.lower("is_broker_level") == "true", F.lit(False)).alias("is_broker_level"),
    )
    bad = nonblank.filter(~has_codes).select(
        "source_file", "line_no", "broker_name", "branch_name", "code1", "code2",
        F.when(F.coalesce(F.col("code1"), F.lit("")) == "", F.lit("missing code1"))
        .otherwise(F.lit("missing code2")).alias("reject_reason"),
    )
    return good, bad


def lookup_from_rows(branch_codes: DataFrame) -> DataFrame:
    """A directory from typed branch rows; later rows (by file, then line) win.

    Broker and global branch names keep the last non-blank name; the pair
    relation keeps the last name even if blank.
    """
    order = F.struct("source_file", "line_no")
    brokers = (
        branch_codes.filter(F.col("broker_name") != "")
        .groupBy("broker_code").agg(F.max_by("broker_name", order).alias("name"))
        .select(F.lit("broker").alias("kind"), "broker_code", F.lit("").alias("branch_code_raw"), "name")
    )
    branches = (
        branch_codes.filter(F.col("branch_name") != "")
        .groupBy("branch_code_raw").agg(F.max_by("branch_name", order).alias("name"))
        .select(F.lit("branch").alias("kind"), F.lit("").alias("broker_code"), "branch_code_raw", "name")
    )
    pairs = (
        branch_codes.groupBy("broker_code", "branch_code_raw")
        .agg(F.max_by("branch_name", order).alias("name"))
        .select(F.lit("broker_branch").alias("kind"), "broker_code", "branch_code_raw", "name")
    )
    return brokers.unionByName(branches).unionByName(pairs)


# --------------------------------------------------------- stored directory

def _present(c: str) -> Column:
    return F.coalesce(F.col(c) != "", F.lit(False))


def read_lookup_tables(brokers: DataFrame, branches: DataFrame) -> DataFrame:
    """Stored broker and branch tables as one directory (kinds 'broker' and 'branch')."""
    b = brokers.filter(_present("broker_code")).select(
        F.lit("broker").alias("kind"), "broker_code", F.lit("").alias("branch_code_raw"),
        F.coalesce("broker_name", F.lit("")).alias("name"),
    )
    r = branches.filter(_present("broker_code") & _present("branch_code_raw")).select(
        F.lit("branch").alias("kind"), "broker_code", "branch_code_raw",
        F.coalesce("branch_name", F.lit("")).alias("name"),
    )
    return b.unionByName(r)


def stored_directory(brokers: DataFrame, branches: DataFrame) -> DataFrame:
    """The stored tables as the three directory relations.

    The raw-code relation takes the name of the lowest broker code when several
    brokers share a raw code.
    """
    tables = read_lookup_tables(brokers, branches)
    broker_rel = tables.filter(F.col("kind") == "broker")
    pair_rel = tables.filter(F.col("kind") == "branch").withColumn("kind", F.lit("broker_branch"))
    raw_rel = (
        pair_rel.groupBy("branch_code_raw").agg(F.min_by("name", "broker_code").alias("name"))
        .select(F.lit("branch").alias("kind"), F.lit("").alias("broker_code"), "branch_code_raw", "name")
    )
    return broker_rel.unionByName(raw_rel).unionByName(pair_rel)


def merge_lookups(base: DataFrame, overlay: DataFrame) -> DataFrame:
    """Overlay one directory on another: per key the overlay's name wins, even ''.

    A union and one aggregation by key: a single shuffle instead of the two-sided
    shuffle of a full outer join.
    """
    both = base.select(*DIRECTORY_COLUMNS, F.lit(0).alias("_prio")).unionByName(
        overlay.select(*DIRECTORY_COLUMNS, F.lit(1).alias("_prio"))
    )
    return both.groupBy(*DIRECTORY_KEY).agg(F.max_by("name", "_prio").alias("name"))


def resolve_pair_names(pairs: DataFrame, directory: DataFrame) -> DataFrame:
    """broker_name and branch_name for (broker_code, branch_code_raw) pairs.

    branch_name: the raw code's global name, else the pair's name; '' counts as
    found. A broker name still missing falls back to the branch name's text before
    its first '-'. The directory is broadcast behind a size check.
    """
    d = bounded_broadcast(directory)
    brokers = d.filter(F.col("kind") == "broker").select(
        F.col("broker_code").alias("_b"), F.col("name").alias("_broker_name"))
    raw = d.filter(F.col("kind") == "branch").select(
        F.col("branch_code_raw").alias("_r"), F.col("name").alias("_raw_name"), F.lit(True).alias("_raw_hit"))
    pair = d.filter(F.col("kind") == "broker_branch").select(
        F.col("broker_code").alias("_pb"), F.col("branch_code_raw").alias("_pr"),
        F.col("name").alias("_pair_name"))
    joined = (
        pairs.join(brokers, pairs["broker_code"] == F.col("_b"), "left")
        .join(raw, pairs["branch_code_raw"] == F.col("_r"), "left")
        .join(pair, (pairs["broker_code"] == F.col("_pb")) & (pairs["branch_code_raw"] == F.col("_pr")), "left")
    )
    branch_name = F.when(F.col("_raw_hit"), F.col("_raw_name")).otherwise(F.col("_pair_name"))
    fallback = F.when(branch_name.contains("-"), F.substring_index(branch_name, "-", 1))
    return joined.select(
        *pairs.columns,
        F.coalesce(F.col("_broker_name"), fallback).alias("broker_name"),
        branch_name.alias("branch_name"),
    )


def broker_summary(brokers: DataFrame, branches: DataFrame) -> DataFrame:
    """Each named broker with its number of branches (its own entry included)."""
    counts = branches.groupBy(F.col("broker_code").alias("_c")).agg(F.count("*").alias("branch_count"))
    b = brokers.filter(_present("broker_code"))
    return (
        b.join(counts, b["broker_code"] == F.col("_c"), "left")
        .select("broker_code", F.coalesce("broker_name", F.lit("")).alias("broker_name"),
                F.coalesce("branch_count", F.lit(0)).cast("bigint").alias("branch_count"))
        .orderBy("broker_code")
    )


def branch_listing(brokers: DataFrame, branches: DataFrame) -> DataFrame:
    """All branches with broker names, ordered by codes; broker level by raw equality."""
    names = bounded_broadcast(brokers.select(F.col("broker_code").alias("_b"), F.col("broker_name").alias("_n")))
    return (
        branches.join(names, branches["broker_code"] == F.col("_b"), "left")
        .select(
            F.col("broker_code").alias("code1"), F.col("branch_code_raw").alias("code2"),
            F.coalesce("_n", F.lit("")).alias("broker_name"),
            F.coalesce("branch_name", F.lit("")).alias("branch_name"),
            F.coalesce(F.col("branch_code_raw") == F.col("broker_code"), F.lit(False)).alias("is_broker_level"),
        )
        .orderBy("code1", "code2")
    )


def check_branch_parents(branch_codes: DataFrame, brokers: DataFrame) -> DataFrame:
    """Each distinct CSV branch pair, accepted when its broker is stored."""
    pairs = branch_codes.select("broker_code", "branch_code_raw").distinct()
    known = bounded_broadcast(
        brokers.select(T.strip_ws("broker_code").alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    )
    return pairs.join(known, T.strip_ws(pairs["broker_code"]) == F.col("_k"), "left").select(
        "broker_code", "branch_code_raw", F.col("_k").isNotNull().alias("accepted")
    )


# ----------------------------------------------------------- script snapshots

def script_lists(scripts: DataFrame) -> DataFrame:
    """snapshot_id, fetched_at, has_list and the broker-list literal of each snapshot."""
    text = decoded_text(F.col("content"), F.lit(SCRIPT_CHARSET))
    decoded = scripts.select("snapshot_id", "fetched_at", text.alias("text"))
    return decoded.select(
        "snapshot_id", "fetched_at",
        F.coalesce(F.col("text").rlike(_BROKER_LIST), F.lit(False)).alias("has_list"),
        F.regexp_extract("text", _BROKER_LIST, 1).alias("list"),
    )


def _entry(e: Column) -> Column:
    code = T.strip_ws(F.substring_index(e, ",", 1))
    name = T.strip_ws(F.regexp_extract(e, r"(?s)^[^,]*,(.*)$", 1))
    return F.struct(code.alias("code"), name.alias("name"), e.contains(",").alias("has_comma"))


def script_entries(lists: DataFrame) -> DataFrame:
    """Valid entries of each snapshot with their group and position.

    Groups split on ';', entries on '!', both dropping empty pieces; an entry
    splits at its first ',' into a trimmed code and name, and needs both. The
    first valid entry of a group is its broker. Narrow: per-row array work.
    """
    groups = F.filter(F.split("list", ";"), lambda g: T.strip_ws(g) != "")
    parsed = F.transform(
        groups,
        lambda g: F.filter(
            F.transform(F.filter(F.split(g, "!"), lambda e: T.strip_ws(e) != ""), _entry),
            lambda x: x["has_comma"] & (x["code"] != "") & (x["name"] != ""),
        ),
    )
    g = lists.filter("has_list").select("snapshot_id", F.posexplode(parsed).alias("g_pos", "entries"))
    g = g.filter(F.size("entries") > 0).withColumn("broker", F.get("entries", 0))
    return g.select(
        "snapshot_id", "g_pos",
        F.col("broker.code").alias("broker_code"), F.col("broker.name").alias("group_broker_name"),
        F.posexplode("entries").alias("e_pos", "entry"),
    ).select(
        "snapshot_id", "g_pos", "e_pos", "broker_code", "group_broker_name",
        F.col("entry.code").alias("branch_code_raw"), F.col("entry.name").alias("branch_name"),
    )


def read_lookup_script(scripts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Directory rows of each snapshot, last entry winning, and the snapshots
    that lack the broker list (as errors).

    One row per (snapshot_id, broker_code, branch_code_raw). broker_name is the
    name from the broker's last group. The per-broker window and the per-pair
    aggregation share one hash partitioning on (snapshot_id, broker_code).
    """
    lists = script_lists(scripts)
    entries = script_entries(lists)
    per_broker = Window.partitionBy("snapshot_id", "broker_code")
    with_broker = entries.withColumn(
        "broker_name", F.max_by("group_broker_name", "g_pos").over(per_broker)
    )
    rows = with_broker.groupBy("snapshot_id", "broker_code", "branch_code_raw").agg(
        F.first("broker_name").alias("broker_name"),
        F.max_by("branch_name", F.struct("g_pos", "e_pos")).alias("branch_name"),
    )
    errors = lists.filter(~F.col("has_list")).select(
        "snapshot_id", "fetched_at", F.lit("no broker list in the script").alias("error")
    )
    return rows.select("snapshot_id", "broker_code", "broker_name", "branch_code_raw", "branch_name"), errors


def latest_snapshot_rows(scripts: DataFrame) -> DataFrame:
    """Directory rows of the latest snapshot (by fetched_at) that holds the list."""
    lists = script_lists(scripts.select("snapshot_id", "fetched_at", "content"))
    latest = lists.filter("has_list").agg(F.max_by("snapshot_id", "fetched_at").alias("_sid"))
    rows, _ = read_lookup_script(scripts)
    return rows.join(F.broadcast(latest), rows["snapshot_id"] == F.col("_sid"), "left_semi")


def branch_dimension(snapshot_rows: DataFrame) -> DataFrame:
    """Branch dimension rows: readable code and the broker-level flag."""
    raw = T.strip_ws("branch_code_raw")
    broker = T.strip_ws("broker_code")
    rows = snapshot_rows.select(broker.alias("broker_code"), raw.alias("branch_code_raw"), "branch_name")
    rows = rows.filter(_present("broker_code") & _present("branch_code_raw"))
    code = T.branch_code(F.col("branch_code_raw"))
    return rows.select(
        "broker_code", "branch_code_raw", code.alias("branch_code"), "branch_name",
        ((F.col("branch_code_raw") == F.col("broker_code")) | (code == F.col("broker_code"))).alias("is_broker_level"),
    )


def snapshot_brokers(snapshot_rows: DataFrame) -> DataFrame:
    """broker_code and broker_name of each broker in a snapshot."""
    return snapshot_rows.groupBy("broker_code").agg(F.first("broker_name").alias("broker_name"))

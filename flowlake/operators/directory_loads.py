"""Loading a directory snapshot into the stored broker and branch tables.

Two policies: insert-if-absent (stored rows never change) and a type-1 upsert
(the snapshot's names overwrite stored ones by key, creation times stay).
Both return the changed rows in one long shape:
``kind, broker_code, branch_code_raw, branch_code, name, is_broker_level, fetched_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.functions import text as T
from flowlake.operators import directory as D

LOAD_COLUMNS = ["kind", "broker_code", "branch_code_raw", "branch_code", "name", "is_broker_level", "fetched_at"]


def snapshot_broker_rows(snapshot_rows: DataFrame, fetched_at: Column) -> DataFrame:
    b = D.snapshot_brokers(snapshot_rows)
    return b.filter(F.coalesce(F.col("broker_code") != "", F.lit(False))).select(
        F.lit("broker").alias("kind"), "broker_code", F.lit("").alias("branch_code_raw"),
        F.lit(None).cast("string").alias("branch_code"), F.col("broker_name").alias("name"),
        F.lit(None).cast("boolean").alias("is_broker_level"), fetched_at.alias("fetched_at"),
    )


def snapshot_branch_rows(snapshot_rows: DataFrame, fetched_at: Column) -> DataFrame:
    return D.branch_dimension(snapshot_rows).select(
        F.lit("branch").alias("kind"), "broker_code", "branch_code_raw", "branch_code",
        F.col("branch_name").alias("name"), "is_broker_level", fetched_at.alias("fetched_at"),
    )


def insert_directory(snapshot_rows: DataFrame, brokers: DataFrame, branches: DataFrame,
                     fetched_at: Column, brokers_only: bool = False) -> DataFrame:
    """Brokers, then branches, of the snapshot whose key is not stored yet.

    Anti-joins against the stored keys; a branch must have a stored or new broker
    (a snapshot branch always has one: its group's broker).
    """
    new_brokers = snapshot_broker_rows(snapshot_rows, fetched_at).join(
        brokers.select("broker_code"), "broker_code", "left_anti")
    if brokers_only:
        return new_brokers.select(*LOAD_COLUMNS)
    new_branches = snapshot_branch_rows(snapshot_rows, fetched_at).join(
        branches.select("broker_code", "branch_code_raw"), ["broker_code", "branch_code_raw"], "left_anti")
    parents = brokers.select("broker_code").unionByName(new_brokers.select("broker_code"))
    accepted = new_branches.join(parents, "broker_code", "left_semi")
    return new_brokers.select(*LOAD_COLUMNS).unionByName(accepted.select(*LOAD_COLUMNS))


def new_directory_rows(directory: DataFrame, brokers: DataFrame, branches: DataFrame,
                       fetched_at: Column) -> tuple[DataFrame, DataFrame]:
    """(rows to insert, orphans) of a directory: brokers and branches that are not stored yet.

    A branch whose broker is neither stored nor among the new ones is an orphan.
    """
    rows = directory.withColumn("name", F.coalesce("name", F.lit(""))).withColumn("fetched_at", fetched_at)
    new_brokers = rows.filter(F.col("kind") == "broker").join(brokers.select("broker_code"), "broker_code", "left_anti").select(
        "kind", "broker_code", "branch_code_raw", F.lit(None).cast("string").alias("branch_code"), "name",
        F.lit(None).cast("boolean").alias("is_broker_level"), "fetched_at")
    raw, decoded = F.col("branch_code_raw"), T.branch_code(F.col("branch_code_raw"))
    new_branches = rows.filter(F.col("kind") == "broker_branch").join(
        branches.select("broker_code", "branch_code_raw"), ["broker_code", "branch_code_raw"], "left_anti").select(
        F.lit("branch").alias("kind"), "broker_code", "branch_code_raw", decoded.alias("branch_code"), "name",
        ((raw == F.col("broker_code")) | (decoded == F.col("broker_code"))).alias("is_broker_level"), "fetched_at")
    parents = brokers.select("broker_code").unionByName(new_brokers.select("broker_code"))
    accepted = new_branches.join(parents, "broker_code", "left_semi").select(*LOAD_COLUMNS)
    return new_brokers.unionByName(accepted), new_branches.join(parents, "broker_code", "left_anti").select(*LOAD_COLUMNS)


def orphan_branches(snapshot_rows: DataFrame, brokers: DataFrame, fetched_at: Column) -> DataFrame:
    """Branches of the snapshot whose broker is neither stored nor in the snapshot; they are not loaded."""
    known = brokers.select("broker_code").unionByName(snapshot_broker_rows(snapshot_rows, fetched_at).select("broker_code"))
    return snapshot_branch_rows(snapshot_rows, fetched_at).join(known, "broker_code", "left_anti")


def stored_long(brokers: DataFrame, branches: DataFrame) -> DataFrame:
    """Stored tables in the long load shape, with created_at."""
    b = brokers.select(
        F.lit("broker").alias("kind"), "broker_code", F.lit("").alias("branch_code_raw"),
        F.lit(None).cast("string").alias("branch_code"), F.col("broker_name").alias("name"),
        F.lit(None).cast("boolean").alias("is_broker_level"), "fetched_at", "created_at",
    )
    r = branches.select(
        F.lit("branch").alias("kind"), "broker_code", "branch_code_raw", "branch_code",
        F.col("branch_name").alias("name"), "is_broker_level", "fetched_at", "created_at",
    )
    return b.unionByName(r)


def upsert_directory(snapshot_rows: DataFrame, brokers: DataFrame, branches: DataFrame,
                     now: Column, brokers_only: bool = False) -> DataFrame:
    """The whole new broker and branch tables after a type-1 upsert.

    A snapshot key takes the snapshot's name (blank becomes NULL, and NULL does
    overwrite), fetched_at = now, and for branches the dimension's code and flag;
    created_at stays when stored, else now. Stored keys absent from the snapshot
    stay as they are.
    """
    incoming = snapshot_broker_rows(snapshot_rows, now)
    if not brokers_only:
        incoming = incoming.unionByName(snapshot_branch_rows(snapshot_rows, now))
    incoming = incoming.withColumn("name", F.when(T.strip_ws("name") != "", F.col("name")))
    stored = stored_long(brokers, branches)
    if brokers_only:
        stored = stored.filter(F.col("kind") == "broker")
    key = ["kind", "broker_code", "branch_code_raw"]
    s = stored.select(*key, F.lit(True).alias("_stored"), *[F.col(c).alias(f"_s_{c}") for c in
                                                            ["branch_code", "name", "is_broker_level", "fetched_at",
                                                             "created_at"]])
    i = incoming.select(*key, F.lit(True).alias("_hit"), *[F.col(c).alias(f"_i_{c}") for c in
                                                           ["branch_code", "name", "is_broker_level", "fetched_at"]])
    joined = s.join(i, key, "full_outer")
    hit = F.coalesce(F.col("_hit"), F.lit(False))

    def pick(c: str) -> Column:
        return F.when(hit, F.col(f"_i_{c}")).otherwise(F.col(f"_s_{c}")).alias(c)

    return joined.select(
        *key, pick("branch_code"), pick("name"), pick("is_broker_level"), pick("fetched_at"),
        F.when(F.col("_stored").isNull(), now).otherwise(F.col("_s_created_at")).alias("created_at"),
    )


def export_rows(snapshot_rows: DataFrame, fetched_at: Column) -> tuple[DataFrame, DataFrame]:
    """(broker file rows, branch file rows) of a snapshot; the branch file reads
    back as branch-code CSV input."""
    brokers = D.snapshot_brokers(snapshot_rows)
    pairs = snapshot_rows.select("broker_code", "branch_code_raw", "branch_name").dropDuplicates(
        ["broker_code", "branch_code_raw"])
    counts = pairs.groupBy("broker_code").agg(F.count("*").alias("branch_count"))
    broker_file = (
        brokers.join(counts, "broker_code", "left")
        .select(F.coalesce("broker_name", F.lit("")).alias("broker_name"),
                F.col("broker_code").alias("code1"),
                F.coalesce("branch_count", F.lit(0)).cast("bigint").alias("branch_count"),
                fetched_at.alias("fetched_at"))
        .orderBy("code1")
    )
    branch_file = (
        pairs.join(brokers.withColumnRenamed("broker_name", "_bn"), "broker_code", "left")
        .select(F.coalesce("_bn", F.lit("")).alias("broker_name"), "branch_name",
                F.col("broker_code").alias("code1"), F.col("branch_code_raw").alias("code2"),
                (F.col("branch_code_raw") == F.col("broker_code")).alias("is_broker_level"),
                fetched_at.alias("fetched_at"))
        .orderBy("code1", "code2")
    )
    return broker_file, branch_file

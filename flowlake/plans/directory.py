"""Directory jobs: reading branch CSVs and script snapshots, merging, listing,
and loading the latest snapshot into the stored broker and branch tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.functions import text as T
from flowlake.operators import directory as D
from flowlake.operators import directory_loads as L
from flowlake.session import run_folder
from flowlake.sinks.files import publish_folder, write_and_read, write_csv, write_parquet
from flowlake.sources.csv_folder import read_branch_files
from flowlake.sources.tables import read_table

# Clock of the directory loads, as a UTC instant.
DEFAULT_NOW = "2026-04-11 00:00:00"


def _stored(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "stored_brokers"), read_table(spark, folder, "stored_branches")


def read_branch_codes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed branch-code rows; rows missing a code are written, with their file
    and line, to a quarantine under ``out`` (a fresh run folder by default)."""
    good, bad = D.read_branch_codes(read_table(spark, folder, "branch_rows"))
    write_parquet(bad, f"{out or run_folder(spark, 'read_branch_codes')}/quarantine")
    return good


def read_branch_code_rows(spark: SparkSession, folder: str) -> DataFrame:
    good, _ = D.read_branch_codes(read_table(spark, folder, "branch_rows"))
    return good



def read_lookup_script(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Directory rows of every script snapshot; snapshots without the broker list
    are written to an error report under ``out`` (a fresh run folder by default)."""
    rows, errors = D.read_lookup_script(read_table(spark, folder, "lookup_scripts"))
    write_parquet(errors, f"{out or run_folder(spark, 'read_lookup_script')}/errors")
    return rows


def lookup_script_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots that hold no broker list."""
    _, errors = D.read_lookup_script(read_table(spark, folder, "lookup_scripts"))
    return errors


def read_lookup_tables(spark: SparkSession, folder: str) -> DataFrame:
    return D.read_lookup_tables(*_stored(spark, folder))


def lookup_from_rows(spark: SparkSession, folder: str) -> DataFrame:
    return D.lookup_from_rows(read_branch_code_rows(spark, folder))


def merge_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """The branch-CSV directory laid over the stored directory."""
    base = D.stored_directory(*_stored(spark, folder))
    return D.merge_lookups(base, lookup_from_rows(spark, folder))


def resolve_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names of every broker-branch pair seen in processed CSV rows."""
    rows = read_table(spark, folder, "flow_csv_rows")
    pairs = rows.select(
        T.strip_ws("broker_code").alias("broker_code"), T.strip_ws("branch_code_raw").alias("branch_code_raw")
    ).filter(
        F.coalesce((F.col("broker_code") != "") & (F.col("branch_code_raw") != ""), F.lit(False))
    ).distinct()
    return D.resolve_pair_names(pairs, merge_lookups(spark, folder))


def broker_summary(spark: SparkSession, folder: str) -> DataFrame:
    return D.broker_summary(*_stored(spark, folder))


def branch_listing(spark: SparkSession, folder: str) -> DataFrame:
    return D.branch_listing(*_stored(spark, folder))


def check_branch_parents(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """CSV branch pairs, accepted when the broker is stored; orphans are rejected.

    The pairs are written under ``out`` (a fresh run folder by default) with a
    one-row report of accepted and rejected counts.
    """
    out = out or run_folder(spark, "check_branch_parents")
    checked = write_and_read(spark, D.check_branch_parents(
        read_branch_code_rows(spark, folder), read_table(spark, folder, "stored_brokers")), f"{out}/pairs")
    write_parquet(checked.agg(F.count_if("accepted").alias("accepted"),
                              F.count_if(~F.col("accepted")).alias("rejected_orphans")), f"{out}/report")
    return checked



def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return D.latest_snapshot_rows(read_table(spark, folder, "lookup_scripts"))


def branch_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Branch dimension rows of the latest directory snapshot."""
    return D.branch_dimension(latest_snapshot(spark, folder))



def insert_directory(spark: SparkSession, folder: str, fetched_at: str = DEFAULT_NOW,
                     dry_run: bool = False) -> DataFrame:
    """Append the latest snapshot's new brokers, then its new branches, and return
    them; the counters are written beside the tables. ``dry_run`` returns the
    rows without writing anything."""
    return refresh_directory_load(spark, folder, fetched_at, dry_run=dry_run).rows


@dataclass
class DirectoryLoad:
    """Outcome of a directory load: where the tables went and the counters."""

    rows: DataFrame
    brokers_path: str | None
    branches_path: str | None
    totals: dict


def _broker_table(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("kind") == "broker").select(
        "broker_code", F.col("name").alias("broker_name"), "fetched_at",
        F.col("fetched_at").alias("created_at"))


def _branch_table(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("kind") == "branch").select(
        "broker_code", "branch_code_raw", "branch_code", F.col("name").alias("branch_name"),
        "is_broker_level", "fetched_at", F.col("fetched_at").alias("created_at"))


def refresh_directory_load(spark: SparkSession, folder: str, fetched_at: str = DEFAULT_NOW,
                           brokers_only: bool = False, dry_run: bool = False,
                           out: str | None = None) -> DirectoryLoad:
    """Insert-if-absent of the latest snapshot: new brokers are appended first,
    then new branches whose broker is stored or new. Stored rows never change.

    The stored tables are copied into the run folder and the new rows appended
    there, so the input folder is never written to.
    """
    scripts = read_table(spark, folder, "lookup_scripts")
    snapshot = D.latest_snapshot_rows(scripts)
    brokers, branches = _stored(spark, folder)
    ts = T.utc_instant(fetched_at)
    inserted = L.insert_directory(snapshot, brokers, branches, ts, brokers_only=brokers_only)
    candidates = L.snapshot_broker_rows(snapshot, ts).count()
    branch_rows = 0 if brokers_only else L.snapshot_branch_rows(snapshot, ts).count()
    all_entries = snapshot.count()
    blank = snapshot.filter(
        (T.strip_ws("broker_code") == "") | (T.strip_ws("branch_code_raw") == "")).count()
    if dry_run:
        n_b = inserted.filter(F.col("kind") == "broker").count()
        n_r = inserted.filter(F.col("kind") == "branch").count()
        return DirectoryLoad(inserted, None, None, {
            "brokers_total": candidates, "branches_total": branch_rows, "brokers_inserted": n_b,
            "branches_inserted": n_r, "skipped_blank": blank, "entries": all_entries, "dry_run": True})
    out = out or run_folder(spark, "refresh_directory")
    b_path, r_path = f"{out}/stored_brokers", f"{out}/stored_branches"
    write_parquet(brokers, b_path)
    write_parquet(branches, r_path)
    staged = f"{out}/inserted"
    written = write_and_read(spark, inserted, staged)
    written.filter(F.col("kind") == "broker").transform(_broker_table).write.mode("append").parquet(b_path)
    if not brokers_only:
        written.filter(F.col("kind") == "branch").transform(_branch_table).write.mode("append").parquet(r_path)
    totals = {
        "brokers_total": candidates, "branches_total": branch_rows,
        "brokers_inserted": written.filter(F.col("kind") == "broker").count(),
        "branches_inserted": written.filter(F.col("kind") == "branch").count(),
        "skipped_blank": blank, "entries": all_entries,
        "rejected_orphans": 0 if brokers_only else L.orphan_branches(snapshot, brokers, ts).count(), "dry_run": False,
    }
    spark.createDataFrame([tuple(totals.values())], list(totals)).write.parquet(f"{out}/report")
    return DirectoryLoad(written, b_path, r_path, totals)


def refresh_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: add the latest snapshot's new brokers and branches; returns the inserted rows."""
    return refresh_directory_load(spark, folder).rows



def upsert_directory(spark: SparkSession, folder: str, now: str = DEFAULT_NOW, brokers_only: bool = False,
                     dry_run: bool = False) -> DataFrame:
    """Replace the broker and branch tables with the upserted snapshot and return
    the new tables; ``brokers_only`` and ``dry_run`` as in ``overwrite_directory_load``."""
    return overwrite_directory_load(spark, folder, now, brokers_only=brokers_only, dry_run=dry_run).rows


def overwrite_directory_load(spark: SparkSession, folder: str, now: str = DEFAULT_NOW,
                             brokers_only: bool = False, dry_run: bool = False,
                             out: str | None = None) -> DirectoryLoad:
    """Type-1 upsert of the latest snapshot. Both new tables are written to one
    folder, which gets its final name ``out``/tables in one step at the end, so
    readers never see one table without the other."""
    rows = L.upsert_directory(latest_snapshot(spark, folder), *_stored(spark, folder),
                              T.utc_instant(now), brokers_only=brokers_only)
    if dry_run:
        return DirectoryLoad(rows, None, None, {"rows": rows.count(), "dry_run": True})
    out = out or run_folder(spark, "overwrite_directory")
    written = write_and_read(spark, rows, f"{out}/directory")
    made = f"{out}/unfinished"
    written.filter(F.col("kind") == "broker").select(
        "broker_code", F.col("name").alias("broker_name"), "fetched_at", "created_at").write.parquet(f"{made}/stored_brokers")
    if not brokers_only:
        written.filter(F.col("kind") == "branch").select(
            "broker_code", "branch_code_raw", "branch_code", F.col("name").alias("branch_name"),
            "is_broker_level", "fetched_at", "created_at").write.parquet(f"{made}/stored_branches")
    tables = publish_folder(spark, made, f"{out}/tables")
    return DirectoryLoad(written, f"{tables}/stored_brokers", None if brokers_only else f"{tables}/stored_branches",
                         {"rows": written.count(), "dry_run": False})


def overwrite_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: overwrite stored names from the latest snapshot; returns the new tables."""
    return overwrite_directory_load(spark, folder).rows




def export_directory(spark: SparkSession, folder: str, fetched_at: str = DEFAULT_NOW,
                     out: str | None = None) -> DataFrame:
    """Write the latest snapshot as a broker CSV and a branch CSV (both with a
    header, one shared fetched_at) and return the branch file's rows."""
    broker_file, branch_file = L.export_rows(latest_snapshot(spark, folder), T.utc_instant(fetched_at))
    out = out or run_folder(spark, "export_directory")
    write_csv(broker_file.coalesce(1), f"{out}/brokers")
    write_csv(branch_file.coalesce(1), f"{out}/branches")
    return branch_file


def load_branch_files(spark: SparkSession, root: str, brokers: DataFrame, branches: DataFrame,
                      fetched_at: str = DEFAULT_NOW, out: str | None = None) -> DataFrame:
    """Add the new brokers, then the new branches, of branch-code CSV files to the directory; returns them.

    Under ``out`` (a fresh run folder by default) stand the grown tables, lines
    without a code in ``quarantine`` and the counts in ``report``.
    """
    out = out or run_folder(spark, "load_branch_files")
    good, bad = D.read_branch_codes(read_branch_files(spark, root))
    write_parquet(bad, f"{out}/quarantine")
    directory = write_and_read(spark, D.lookup_from_rows(good), f"{out}/directory")
    rows, orphans = L.new_directory_rows(directory, brokers, branches, T.utc_instant(fetched_at))
    inserted = write_and_read(spark, rows, f"{out}/inserted")
    write_parquet(brokers.unionByName(_broker_table(inserted)), f"{out}/stored_brokers")
    write_parquet(branches.unionByName(_branch_table(inserted)), f"{out}/stored_branches")
    counts = inserted.agg(F.count_if(F.col("kind") == "broker").alias("brokers_inserted"),
                          F.count_if(F.col("kind") == "branch").alias("branches_inserted"))
    write_parquet(counts.crossJoin(orphans.agg(F.count("*").alias("rejected_orphans"))), f"{out}/report")
    return inserted

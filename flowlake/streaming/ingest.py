"""Structured Streaming versions of the incremental loads.

Both jobs read a folder as a file stream in batches bounded by their bytes or
by their number of files, keep a restart checkpoint, and write append-only
outputs keyed by batch id. Each appears whole in one step, so a replayed batch
finds its own output and never adds a second copy. The current table is a compaction of those
outputs, which makes the result independent of where batches begin and end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from flowlake.operators import backfill as B
from flowlake.operators import loading as L
from flowlake.operators import pages as P
from flowlake.schemas import FACT_COLUMNS, FACT_KEY, TABLE_SCHEMAS
from flowlake.session import run_folder
from flowlake.sinks.files import path_exists, publish_once, read_parquet


# Most file bytes of a batch whose number of files is not given. A batch has fixed
# costs of some seconds, so one for each file would take longer than the work itself.
BATCH_BYTES = 512 << 20


def _stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None) -> DataFrame:
    """The table's files as a stream: single files, or folders of part files."""
    bound = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option(*bound)
        .parquet(f"{folder.rstrip('/')}/{name}*.parquet")
    )


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes one batch's rows under batch_id=<n>; a replayed batch finds its rows there and adds none."""
    publish_once(df, f"{path}/batch_id={batch_id}")


def _read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All batches written so far; no rows before the first one."""
    return read_parquet(spark, path, schema) if path_exists(spark, path) else spark.createDataFrame([], schema)


def run_incremental_ingest(spark: SparkSession, folder: str, brokers: DataFrame, branches: DataFrame,
                           stored: DataFrame, out: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Stream newly landed pages into the fact table until the folder is drained.

    Each batch parses its pages, quarantines rejected rows, and appends the
    accepted lots rows whose key is not in ``stored`` as candidates. The table's
    new rows are the earliest candidate per key over all batches (by fetched_at,
    source_url, rank_side, rank_order), as a one-shot load would choose them.
    Restarting with the same ``out`` resumes from the checkpoint.
    """
    from flowlake.plans.loads import checked_flows

    candidates, quarantine, staging = f"{out}/candidates", f"{out}/quarantine", f"{out}/incoming"

    def load(batch: DataFrame, batch_id: int) -> None:
        records = P.flow_records_from_pages(P.page_table(batch), brokers, branches)
        validated = checked_flows(records)
        # The batch's pages are parsed once: both outputs read the staged rows.
        _write_batch(validated, staging, batch_id)
        staged = spark.read.schema(validated.schema).parquet(f"{staging}/batch_id={batch_id}")
        _write_batch(staged.filter(~F.col("accepted")), quarantine, batch_id)
        fresh = L.absent_rows(staged.filter("accepted"), stored, FACT_KEY, "da", materialized=True)
        _write_batch(fresh.select(*FACT_COLUMNS, "fetched_ts", "rank_side", "rank_order"), candidates, batch_id)

    query = (
        _stream(spark, folder, "landed_pages", files_per_trigger).writeStream
        .foreachBatch(load).option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return compact_ingest(spark, out)


def compact_ingest(spark: SparkSession, out: str) -> DataFrame:
    """The rows the stream has added to the fact table so far.

    They are kept as a snapshot named after the last batch in it. A later call
    reads that snapshot and the batches since, never the earlier ones again.
    """
    from flowlake.plans.loads import FACT_CONFORM_SCHEMA

    columns = [*FACT_COLUMNS, "fetched_ts", "rank_side", "rank_order"]
    snapshots = _read_batches(spark, f"{out}/snapshots", StructType(FACT_CONFORM_SCHEMA.fields + [StructField("upto", LongType())]))
    upto = snapshots.agg(F.max("upto")).first()[0]
    done = snapshots.where(F.col("upto") == (-1 if upto is None else upto)).select(*columns)
    batches = _read_batches(spark, f"{out}/candidates", StructType(FACT_CONFORM_SCHEMA.fields + [StructField("batch_id", LongType())]))
    new = batches.where(F.col("batch_id") > (-1 if upto is None else upto))
    last = new.agg(F.max("batch_id")).first()[0]
    if last is None:
        return done.select(*FACT_COLUMNS)
    rows = L.earliest_per_key(done.union(new.select(*columns)), FACT_KEY, L.record_order())
    path = f"{out}/snapshots/upto={last}"
    publish_once(rows, path)
    return read_parquet(spark, path, rows.schema).select(*FACT_COLUMNS)


def incremental_ingest(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming job over the landed pages of ``folder``; returns the appended rows."""
    from flowlake.sources.tables import read_table
    out = run_folder(spark, "incremental_ingest")
    return run_incremental_ingest(
        spark, folder, read_table(spark, folder, "stored_brokers"), read_table(spark, folder, "stored_branches"),
        read_table(spark, folder, "stored_flows"), out, files_per_trigger)


def run_ledger_stream(spark: SparkSession, folder: str, out: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Fold day-ledger events into the state per day and metric as they arrive.

    Every batch's events are appended to an event log under its batch id (a
    replay adds nothing, and nothing is erased); the state is the fold of
    the log, so it equals the batch fold whatever the batch boundaries.
    """
    def log(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{out}/events", batch_id)

    query = (
        _stream(spark, folder, "day_events", files_per_trigger).writeStream
        .foreachBatch(log).option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return B.fold_ledger(_read_batches(spark, f"{out}/events", TABLE_SCHEMAS["day_events"]))


def ledger_stream(spark: SparkSession, folder: str) -> DataFrame:
    return run_ledger_stream(spark, folder, run_folder(spark, "ledger_stream"), files_per_trigger=None)

"""Physical plans: the page UDF runs once, lookups are broadcast, filters reach the scan."""

import tempfile

from pyspark.sql import functions as F

from flowlake.operators import loading as L
from flowlake.plans import directory, loads, pages, retrieval
from flowlake.schemas import FACT_KEY
from flowlake.sources.tables import read_table
from flowlake.streaming import ingest


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_page_udf_runs_once_and_names_are_broadcast(spark, small):
    plan = executed(pages.flow_records(spark, small))
    assert plan.count("ArrowEvalPython") == 1
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan


def test_extract_tables_parses_once(spark, small):
    assert executed(pages.extract_tables(spark, small)).count("ArrowEvalPython") == 1


def test_range_filter_reaches_the_scan(spark, small):
    plan = executed(retrieval.flows_in_range(spark, small))
    assert "PushedFilters: [IsNotNull(da), GreaterThanOrEqual(da," in plan


def test_store_is_pruned_to_the_batch_days(spark, small):
    stored = read_table(spark, small, "stored_flows").withColumn("day", F.to_date("da"))
    path = f"{tempfile.mkdtemp(prefix='store-')}/store"
    stored.write.partitionBy("day").parquet(path)
    store = spark.read.parquet(path)
    one_day = stored.select("day").distinct().orderBy("day").first().day
    batch = stored.filter(F.col("day") == one_day).drop("day")
    staged = f"{tempfile.mkdtemp(prefix='batch-')}/b"
    batch.write.parquet(staged)
    keys = L.stored_keys_for(store, spark.read.parquet(staged), FACT_KEY, "da", materialized=True)
    plan = executed(keys)
    assert "PartitionFilters: [isnotnull(day" in plan and str(one_day) in plan


def test_spread_only_adds_a_shuffle_to_narrow_inputs(spark):
    from flowlake.operators.parallel import spread
    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, 1, cores * 2)
    assert spread(wide) is wide
    narrow = spark.range(0, 1000, 1, 1)
    assert spread(narrow, "id").rdd.getNumPartitions() >= cores


def test_broadcast_only_below_the_bound(spark):
    from flowlake.operators.dims import bounded_broadcast
    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(100).withColumnRenamed("id", "k")
    facts = spark.range(1000).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in executed(facts.join(bounded_broadcast(small, max_rows=50), "k"))
        assert "BroadcastHashJoin" not in executed(facts.join(bounded_broadcast(big, max_rows=50), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_raw_pages_lose_repeats_without_moving_bytes(spark, small):
    landed = read_table(spark, small, "landed_pages")
    scanned = pages.scan_raw_pages(spark, small)
    assert scanned.count() == landed.select("url", "fetched_at").distinct().count()
    assert sorted((r.url, r.fetched_at, bytes(r.content)) for r in scanned.collect()) == sorted(
        {(r.url, r.fetched_at, bytes(r.content)) for r in landed.collect()})
    exchanges = [line for line in scanned._jdf.queryExecution().executedPlan().toString().split("\n") if "Exchange hashpartitioning" in line]
    assert not any("content" in line for line in exchanges)


def test_new_tables_appear_together(spark, small, tmp_path):
    load = directory.overwrite_directory_load(spark, small, out=str(tmp_path))
    assert {path.name for path in (tmp_path / "tables").iterdir()} == {"stored_brokers", "stored_branches"}
    rows = load.rows.groupBy("kind").count().collect()
    assert {r.kind: r["count"] for r in rows} == {"broker": spark.read.parquet(load.brokers_path).count(), "branch": spark.read.parquet(load.branches_path).count()}


def test_a_stream_reads_only_batches_after_its_snapshot(spark, small, tmp_path):
    rows = L.conform_to(read_table(spark, small, "stored_flows").limit(50), loads.FACT_CONFORM_SCHEMA, F.current_timestamp()).cache()
    rows.write.parquet(f"{tmp_path}/candidates/batch_id=0")
    first = ingest.compact_ingest(spark, str(tmp_path))
    # The first batch changes after it was folded; the next call no longer looks at it.
    rows.limit(0).write.mode("overwrite").parquet(f"{tmp_path}/candidates/batch_id=0")
    rows.withColumn("code", F.concat("code", F.lit("x"))).limit(5).write.parquet(f"{tmp_path}/candidates/batch_id=1")
    assert first.count() == 50 and ingest.compact_ingest(spark, str(tmp_path)).count() == 55
    assert ingest.compact_ingest(spark, str(tmp_path)).count() == 55


def test_a_stream_takes_small_files_together(spark, small, tmp_path):
    read_table(spark, small, "day_events").repartition(4).write.parquet(f"{tmp_path}/tables/day_events.parquet")
    spark.conf.set("flowlake.output.root", f"{tmp_path}/out")
    try:
        ingest.ledger_stream(spark, f"{tmp_path}/tables")
    finally:
        spark.conf.unset("flowlake.output.root")
    assert len(list(tmp_path.glob("out/ledger_stream-*/events/batch_id=*"))) == 1

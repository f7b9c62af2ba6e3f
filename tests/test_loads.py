"""Loading laws: replays add nothing, streams equal batches, splits are whole."""

from collections import Counter
import tempfile

from pyspark.sql import functions as F

from flowlake.operators import pages as P
from flowlake.plans import loads
from flowlake.schemas import FACT_KEY
from flowlake.sources.tables import read_table
from flowlake.streaming import ingest


def _dims(spark, folder):
    return read_table(spark, folder, "stored_brokers"), read_table(spark, folder, "stored_branches")


def test_second_load_inserts_nothing(spark, small):
    records = loads._records(spark, small)
    stored = read_table(spark, small, "stored_flows")
    first = loads.load_records(spark, records, stored, out=tempfile.mkdtemp(prefix="load1-"))
    n = first.rows.count()
    assert n > 0
    keys = first.rows.select(*FACT_KEY).collect()
    assert len(keys) == len(set(keys))
    assert first.rows.join(stored, FACT_KEY, "left_semi").count() == 0
    again = loads.load_records(spark, records, stored.unionByName(first.rows),
                               out=tempfile.mkdtemp(prefix="load2-"))
    assert again.rows.count() == 0


def test_validation_splits_every_row(spark, odd):
    conformed = loads.conform_schema(spark, odd)
    checked = loads.validate_flows(spark, odd)
    assert checked.count() == conformed.count()
    assert checked.filter("accepted and reject_reason is not null").count() == 0
    assert checked.filter("not accepted and reject_reason is null").count() == 0


def test_load_stats_agree_with_the_load(spark, small):
    stats = loads.load_stats(spark, small).collect()[0]
    assert stats.rows_inserted == loads.insert_flows(spark, small).count()


def test_stream_equals_batch_and_restart_adds_nothing(spark, small):
    folder = tempfile.mkdtemp(prefix="landed-")
    landed = read_table(spark, small, "landed_pages")
    # Three files, so the stream runs three bounded batches.
    for i in range(3):
        landed.filter(F.abs(F.hash("url")) % 3 == i).coalesce(1).write.parquet(f"{folder}/part{i}")
    files = tempfile.mkdtemp(prefix="landed-files-")
    import glob, shutil
    for i, path in enumerate(sorted(glob.glob(f"{folder}/part*/*.parquet"))):
        shutil.copy(path, f"{files}/landed_pages_{i}.parquet")
    brokers, branches = _dims(spark, small)
    stored = read_table(spark, small, "stored_flows")
    out = tempfile.mkdtemp(prefix="stream-")
    streamed = ingest.run_incremental_ingest(spark, files, brokers, branches, stored, out)
    batch = loads.insert_flows(spark, small)
    assert Counter(map(tuple, streamed.collect())) == Counter(map(tuple, batch.collect()))
    restarted = ingest.run_incremental_ingest(spark, files, brokers, branches, stored, out)
    assert restarted.count() == streamed.count()


def test_ledger_stream_equals_fold(spark, small):
    from flowlake.plans import backfill
    events = read_table(spark, small, "day_events")
    folder = tempfile.mkdtemp(prefix="events-")
    import glob, shutil
    tmp = tempfile.mkdtemp(prefix="events-parts-")
    events.repartition(4).write.mode("overwrite").parquet(tmp)
    for i, path in enumerate(sorted(glob.glob(f"{tmp}/*.parquet"))):
        shutil.copy(path, f"{folder}/day_events_{i}.parquet")
    streamed = ingest.run_ledger_stream(spark, folder, tempfile.mkdtemp(prefix="ledger-"))
    assert Counter(map(tuple, streamed.collect())) == Counter(map(tuple, backfill.ledger_state(spark, small).collect()))


def test_write_flow_csv_keeps_latest_fetch_per_key(spark, small):
    rows = loads.write_flow_csv(spark, small)
    keys = rows.select("slug", "date_part", "rank_side", "rank_order").collect()
    assert len(keys) == len(set(keys))
    per_key = rows.groupBy("slug", "date_part").agg(F.countDistinct("source_url", "fetched_at").alias("n"))
    assert per_key.filter("n > 1").count() == 0


def test_reparse_equals_write(spark, small):
    a = loads.reparse_archive(spark, small)
    b = loads.write_flow_csv(spark, small)
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def test_csv_reload_second_run_inserts_nothing(spark, small):
    rows = loads.scan_flow_csvs(spark, small)
    stored = read_table(spark, small, "stored_flows")
    first = loads.load_csv_rows(spark, rows, stored, out=tempfile.mkdtemp(prefix="csv1-"))
    again = loads.load_csv_rows(spark, rows, stored.unionByName(first.rows), out=tempfile.mkdtemp(prefix="csv2-"))
    assert again.rows.count() == 0


def test_page_table_does_not_depend_on_partitioning(spark, small):
    landed = read_table(spark, small, "landed_pages")
    a = P.page_table(landed).select("url", "fetched_at", "status").collect()
    b = P.page_table(landed.repartition(7)).select("url", "fetched_at", "status").collect()
    assert Counter(a) == Counter(b)


def test_rerun_replaces_only_pages_written_again(spark, small):
    from flowlake.plans.pages import page_table
    from flowlake.operators import pages as Pg
    landed, brokers, branches = loads._page_inputs(spark, small)
    records = loads.latest_page_records(Pg.page_rows(landed), brokers, branches)
    target = f"{tempfile.mkdtemp(prefix='csv-')}/processed"
    first = loads.publish_flow_csv(spark, records, target)
    n_first = first.count()
    # Rewrite one page with only its first rank row: that page shrinks, the others stay.
    one = records.select("slug", "date_part").distinct().orderBy("slug").first()
    page = records.filter((F.col("slug") == one.slug) & (F.col("date_part") == one.date_part))
    n_page = page.count()
    loads.publish_flow_csv(spark, page.filter(F.col("rank_order") == 1), target)
    after = loads.read_flow_csv(spark, target)
    kept_page = after.filter((F.col("slug") == one.slug) & (F.col("date_part") == one.date_part)).count()
    assert kept_page == page.filter(F.col("rank_order") == 1).count()
    assert after.count() == n_first - n_page + kept_page


def test_reload_prunes_a_day_partitioned_store(spark, small):
    rows = loads.scan_flow_csvs(spark, small, None, None)
    stored = read_table(spark, small, "stored_flows")
    first = loads.load_csv_rows(spark, rows, stored, out=tempfile.mkdtemp(prefix="day1-"))
    # The written table is partitioned by day; a reload against it finds every key.
    store = spark.read.parquet(first.table_path)
    assert "day" in store.columns
    again = loads.load_csv_rows(spark, rows, store.unionByName(stored.withColumn("day", F.to_date("da"))),
                                out=tempfile.mkdtemp(prefix="day2-"))
    assert again.rows.count() == 0
    from flowlake.operators import loading as L
    keys = L.stored_keys_for(store, first.rows, FACT_KEY, "da", materialized=True)
    assert "day" in keys._jdf.queryExecution().optimizedPlan().toString()


def test_csv_folder_reader_matches_columns_by_header(spark):
    import os
    from flowlake.sources.csv_folder import read_flow_csv_files
    root = tempfile.mkdtemp(prefix="processed-")
    os.makedirs(f"{root}/20260302")
    os.makedirs(f"{root}/20260303")
    os.makedirs(f"{root}/20260401")
    # Made-up processed files: two header layouts, a byte-order mark, a quoted comma.
    with open(f"{root}/20260302/a.csv", "w", encoding="utf-8-sig") as f:
        f.write("trade_date,stock_code,buy_lots\n2026-03-02,2330,\"1,000\"\n2026-03-02,1101,5\n")
    with open(f"{root}/20260303/b.csv", "w", encoding="utf-8") as f:
        f.write("buy_lots,stock_name,trade_date\n7,台泥,2026-03-03\n")
    with open(f"{root}/20260401/c.csv", "w", encoding="utf-8") as f:
        f.write("trade_date\n2026-04-01\n")
    rows = read_flow_csv_files(spark, root, "20260301", "20260331")
    got = sorted((os.path.basename(r.file_path), r.line_no, r.trade_date, r.stock_code, r.stock_name, r.buy_lots)
                 for r in rows.collect())
    assert got == [("a.csv", 2, "2026-03-02", "2330", None, "1,000"), ("a.csv", 3, "2026-03-02", "1101", None, "5"),
                   ("b.csv", 2, "2026-03-03", None, "台泥", "7")]
    assert read_flow_csv_files(spark, root).count() == 4


def test_written_flow_csv_reads_back_by_header(spark, small):
    from flowlake.sources.csv_folder import read_flow_csv_files
    target = f"{tempfile.mkdtemp(prefix='csvout-')}/processed"
    landed, brokers, branches = loads._page_inputs(spark, small)
    records = loads.latest_page_records(P.page_rows(landed), brokers, branches)
    written = loads.publish_flow_csv(spark, records, target)
    back = read_flow_csv_files(spark, target)
    assert back.count() == written.count()
    assert back.filter("stock_name is null and stock_code is null").count() == 0


def test_reload_from_written_files_equals_reload_from_rows(spark, small):
    from flowlake.sources.csv_folder import read_flow_csv_files
    target = f"{tempfile.mkdtemp(prefix='csvload-')}/processed"
    landed, brokers, branches = loads._page_inputs(spark, small)
    loads.publish_flow_csv(spark, loads.latest_page_records(P.page_rows(landed), brokers, branches), target)
    stored = read_table(spark, small, "stored_flows")
    from_files = loads.reload_csv_files(spark, target, stored, None, None).rows
    rows = read_flow_csv_files(spark, target)
    from_rows = loads.load_csv_rows(spark, rows, stored, out=tempfile.mkdtemp(prefix="csvrows-")).rows
    assert Counter(map(tuple, from_files.collect())) == Counter(map(tuple, from_rows.collect()))
    assert from_files.count() > 0

"""Streaming jobs over a landing folder that fills in several steps, with
stops and restarts on the same checkpoint: nothing is lost or repeated."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from lendscope.plans import jobs
from lendscope.plans.incremental import BatchTable, KeyedDecisionTable, fit_history_statistics, latest_decisions, score_records
from lendscope.sources.tables import read_table
from lendscope.streaming import decisions as st
from lendscope.workspace import run_folder

KEYS = ["application_id", "revision"]


def land_in_steps(spark, incoming, folder, steps=4):
    """Write the feed as ``steps`` files in received_at order; return a function landing step k.

    The global ordering window is fine here: it runs on a small test table only."""
    ordered = incoming.withColumn("_slice", F.ntile(steps).over(Window.orderBy("received_at", "application_id", "revision")))
    staged = run_folder(spark, "staged")
    ordered.write.partitionBy("_slice").parquet(staged)

    def land(k):
        spark.read.parquet(staged).where(F.col("_slice") == k).drop("_slice").coalesce(1).write.mode("append").parquet(folder)

    return land


def sorted_rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def feed(spark, small_dir, name, steps):
    incoming = read_table(spark, small_dir, "incoming_applications")
    root = run_folder(spark, name)
    stats = fit_history_statistics(read_table(spark, small_dir, "loan_applications"), f"{root}/stats")
    return incoming, root, stats, land_in_steps(spark, incoming, f"{root}/landing", steps)


def test_records_survive_restarts_and_late_files(spark, small_dir):
    incoming, root, stats, land = feed(spark, small_dir, "t-stream", 4)
    table = BatchTable(spark, f"{root}/out")
    schema = score_records(incoming, stats).schema

    def run():
        stream = st.incoming_stream(spark, f"{root}/landing", incoming.schema, max_files_per_trigger=1)
        st.run_once_each(st.decide_stream(stream, stats), table, schema, f"{root}/ckpt")

    land(3)
    land(4)
    run()
    run()  # a restart with nothing new adds nothing
    land(1)  # the oldest records land last
    land(2)
    run()
    expected = score_records(incoming.dropDuplicates(KEYS), stats)
    assert sorted_rows(table.read(schema), expected.columns) == sorted_rows(expected, expected.columns)


def test_daily_counts_include_late_files_and_replays(spark, small_dir):
    incoming, root, stats, land = feed(spark, small_dir, "t-stream2", 3)
    seen, counts = BatchTable(spark, f"{root}/seen"), BatchTable(spark, f"{root}/counts")
    for step in (2, 3, 1):
        land(step)
        stream = st.incoming_stream(spark, f"{root}/landing", incoming.schema, max_files_per_trigger=1)
        st.run_daily_counts(st.decide_stream(stream, stats), seen, counts, f"{root}/ckpt")
    columns = ["day", "approval_decision", "count"]
    expected = st.daily_decision_counts(score_records(incoming.dropDuplicates(KEYS), stats))
    assert sorted_rows(st.total_counts(counts), columns) == sorted_rows(expected, columns)


def test_upsert_is_split_independent_and_replay_safe(spark, small_dir):
    incoming, root, stats, _ = feed(spark, small_dir, "t-upsert", 1)
    schema = score_records(incoming, stats).schema
    months = [r[0] for r in incoming.select(F.date_trunc("month", "received_at")).distinct().orderBy(1).collect()]
    monthly, whole = KeyedDecisionTable(spark, f"{root}/monthly"), KeyedDecisionTable(spark, f"{root}/whole")
    batches = [incoming.where(F.date_trunc("month", "received_at") == F.lit(m)) for m in months]
    for i, batch in enumerate(batches):
        monthly.merge_batch(batch, stats, i)
    sizes = [spark.read.parquet(t.root).count() for t in (monthly.decisions, monthly.quarantine)]
    monthly.merge_batch(batches[0], stats, 0)  # a replay changes neither table
    assert sizes == [spark.read.parquet(t.root).count() for t in (monthly.decisions, monthly.quarantine)]
    whole.merge_batch(incoming, stats, 0)
    assert sorted_rows(monthly.read(schema), schema.names) == sorted_rows(whole.read(schema), schema.names)
    expected = latest_decisions(score_records(incoming, stats).withColumn("batch", F.lit(0)))
    assert sorted_rows(whole.read(schema), schema.names) == sorted_rows(expected, schema.names)


def test_streams_read_tables_stored_as_file_folder_or_empty(spark, small_dir):
    incoming, history = (read_table(spark, small_dir, t) for t in ("incoming_applications", "loan_applications"))
    folders, empty = run_folder(spark, "t-folders"), run_folder(spark, "t-empty")
    for root, rows in ((folders, incoming.repartition(3)), (empty, incoming.limit(0))):
        rows.write.parquet(f"{root}/incoming_applications.parquet")
        history.write.parquet(f"{root}/loan_applications.parquet")
    for job in (jobs.streaming_dedup_redeliveries, jobs.streaming_daily_decision_counts, jobs.streaming_upsert_decisions):
        from_file = job(spark, small_dir)
        rows = sorted_rows(from_file, from_file.columns)
        assert rows and rows == sorted_rows(job(spark, folders), from_file.columns)
        assert job(spark, empty).isEmpty()

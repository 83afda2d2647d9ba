"""Streams end equal to their batch jobs, whatever the arrival order,
batching, restarts or replayed micro-batches."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from compare import rows_of_spark
from ticksmith import schemas
from ticksmith.operators import quotes as q
from ticksmith.plans import ingest_jobs, options_jobs
from ticksmith.sources import tables, versions
from ticksmith.streaming import jobs
from ticksmith.streaming.compaction import StreamedTable
from ticksmith.streaming.sources import stream_table


def _same(left, right):
    cols, a = rows_of_spark(left)
    _, b = rows_of_spark(right.select(*cols))
    key = lambda r: tuple((v is None, str(v)) for v in r)
    assert sorted(a, key=key) == sorted(b, key=key)
    return len(a)


def _split(table: pa.Table, parts: list[pa.Table], folder: str, start: int = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts):
        pq.write_table(part, os.path.join(folder, f"part-{start + i:03d}.parquet"))


def test_clean_options_stream_equals_batch_after_restart(spark, workdir):
    root = sf_dir("sf0.001")
    raw = pq.read_table(os.path.join(root, "option_quotes.parquet"))
    # Latest arrivals first, so winners often land after the rows they beat.
    raw = raw.sort_by([("source_seq", "descending")])
    n = raw.num_rows
    parts = [raw.slice(0, n // 3), raw.slice(n // 3, n // 3), raw.slice(2 * (n // 3))]
    source = os.path.join(workdir, "landing")
    out, ckpt = os.path.join(workdir, "clean"), os.path.join(workdir, "ckpt")
    bars = tables.daily_bars(spark, root)
    _split(pa.Table.from_batches(parts[0].to_batches()), [parts[0], parts[1]], source)
    stream = spark.readStream.schema(schemas.RAW_QUOTES).option("maxFilesPerTrigger", "1").parquet(source)
    jobs.start_clean_options_stream(stream, bars, out, ckpt, available_now=True).awaitTermination()
    _split(parts[2], [parts[2]], source, start=2)
    stream = spark.readStream.schema(schemas.RAW_QUOTES).option("maxFilesPerTrigger", "1").parquet(source)
    jobs.start_clean_options_stream(stream, bars, out, ckpt, available_now=True).awaitTermination()
    # A replayed micro-batch changes nothing.
    jobs.CleanOptionsUpsert(bars, out)(spark.read.parquet(os.path.join(source, "part-002.parquet")), 2)
    got = jobs.read_streamed_clean_options(spark, out)
    assert _same(got, options_jobs.clean_options(spark, root)) > 0
    summary = jobs.read_streamed_clean_summary(spark, out)
    _same(summary, options_jobs.clean_summary(spark, root).where("status = 'ok'"))


def test_chain_ingest_stream_equals_batch(spark, workdir):
    root = sf_dir("sf0.01")
    chains = pq.read_table(os.path.join(root, "chain_feed.parquet"))
    # Later captures land first; every document lands exactly once.
    chains = chains.sort_by([("captured_at", "descending")])
    n = chains.num_rows
    parts = [chains.slice(0, n // 2), chains.slice(n // 2)]
    source = os.path.join(workdir, "landing")
    out, ckpt = os.path.join(workdir, "raw"), os.path.join(workdir, "ckpt")
    _split(parts[0], [parts[0]], source)
    jobs.start_chain_ingest_stream(
        spark.readStream.schema(schemas.CHAIN_FEED).parquet(source), out, ckpt,
        available_now=True).awaitTermination()
    _split(parts[1], [parts[1]], source, start=1)
    jobs.start_chain_ingest_stream(
        spark.readStream.schema(schemas.CHAIN_FEED).parquet(source), out, ckpt,
        available_now=True).awaitTermination()
    jobs.ChainIngestUpsert(out)(spark.read.schema(schemas.CHAIN_FEED).parquet(
        os.path.join(source, "part-001.parquet")), 1)
    got = jobs.read_streamed_raw_quotes(spark, out)
    assert _same(got, ingest_jobs.ingest_options(spark, root)) > 0


def test_bar_ingest_stream_keeps_newest_download(spark, workdir):
    root = sf_dir("sf0.01")
    feed = pq.read_table(os.path.join(root, "bar_feed.parquet"))
    ids = sorted(set(feed.column("batch_id").to_pylist()))
    # Downloads land in reverse id order, one file per download.
    source = os.path.join(workdir, "landing")
    out, ckpt = os.path.join(workdir, "bars"), os.path.join(workdir, "ckpt")
    batches = [feed.filter(pc.equal(feed.column("batch_id"), i)) for i in reversed(ids)]
    _split(batches[0], batches, source)
    stream = spark.readStream.schema(schemas.BAR_FEED).option("maxFilesPerTrigger", "3").parquet(source)
    jobs.start_bar_ingest_stream(stream, out, ckpt, available_now=True).awaitTermination()
    got = jobs.read_streamed_bars(spark, out)

    from pyspark.sql import Window
    parsed = ingest_jobs.parse_bar_feed(spark, root)
    newest = Window.partitionBy("underlying").orderBy(
        F.col("pulled_for").desc(), F.col("landed_at").desc(), F.col("batch_id").desc())
    chosen = (parsed.select("underlying", "batch_id", "pulled_for", "landed_at").distinct()
              .withColumn("n", F.row_number().over(newest)).where("n = 1").drop("n"))
    expected = parsed.join(chosen, ["underlying", "batch_id", "pulled_for", "landed_at"]).where(
        F.col("date").between(F.date_sub("pulled_for", 365), F.col("pulled_for"))
    ).select(*schemas.BAR_COLUMNS)
    assert _same(got, expected) > 0


def test_download_split_over_micro_batches_keeps_every_bar(spark, workdir):
    root, landed = sf_dir("sf0.001"), os.path.join(workdir, "landed")
    feed = pq.read_table(os.path.join(root, "bar_feed.parquet"))
    order = pa.array([k % 3 for k in range(feed.num_rows)])
    out, ckpt = os.path.join(workdir, "out"), os.path.join(workdir, "ckpt")
    for k in range(3):
        _split(feed, [feed.filter(pc.equal(order, k))], landed, start=k)
        stream = spark.readStream.schema(schemas.BAR_FEED).parquet(landed)
        jobs.start_bar_ingest_stream(stream, out, ckpt, available_now=True).awaitTermination()
    whole = os.path.join(workdir, "whole")
    jobs.BarIngestReplace(whole)(spark.read.schema(schemas.BAR_FEED).parquet(f"{root}/bar_feed.parquet"), 0)
    assert _same(jobs.read_streamed_bars(spark, out), jobs.read_streamed_bars(spark, whole)) > 0


def test_replayed_micro_batch_adds_nothing(spark, workdir):
    batch = spark.read.schema(schemas.BAR_FEED).parquet(f"{sf_dir('sf0.001')}/bar_feed.parquet")
    handler = jobs.BarIngestReplace(workdir)
    handler(batch, 0)
    once = jobs.read_streamed_bars(spark, workdir).count()
    handler(batch, 0)
    assert jobs.read_streamed_bars(spark, workdir).count() == once > 0


def test_resumed_clean_run_equals_one_run(spark, workdir):
    root = sf_dir("sf0.001")
    out = os.path.join(workdir, "clean")
    assert options_jobs.run_clean_options_resumable(spark, root, out, days_per_step=3, max_steps=1) == 1
    # An attempt cut short after writing data for the next days but before
    # its record: the written rows are doubled.
    raw = tables.option_quotes(spark, root)
    pending = sorted(r["date"] for r in raw.select("date").distinct().collect())[3:6]
    partial = q.clean_options(raw.where(F.col("date").isin(pending)), tables.daily_bars(spark, root))
    from ticksmith.sources import sinks
    sinks.write_sorted(partial.unionAll(partial), f"{out}/options/data/write=stopped", ["date", "underlying"])
    options_jobs.run_clean_options_resumable(spark, root, out, days_per_step=3)
    assert options_jobs.run_clean_options_resumable(spark, root, out, days_per_step=3) == 0
    _same(options_jobs.read_clean_options(spark, out), options_jobs.clean_options(spark, root))
    summary = spark.read.parquet(f"{out}/summary")
    assert summary.count() == summary.select("date", "underlying").distinct().count() \
        == raw.select("date", "underlying").distinct().count()
    manifest = options_jobs.read_clean_manifest(spark, out)
    _same(manifest.select("date", "underlying", "rows"),
          options_jobs.partition_manifest(spark, root).select("date", "underlying", "rows"))


def test_stream_reader_picks_only_its_table(spark):
    df = stream_table(spark, sf_dir("sf0.001"), "stock_splits", schemas.SPLITS)
    assert df.isStreaming


def test_clean_stream_with_processing_time_trigger(spark, workdir):
    root = sf_dir("sf0.001")
    raw = pq.read_table(os.path.join(root, "option_quotes.parquet"))
    n = raw.num_rows
    source = os.path.join(workdir, "landing")
    out, ckpt = os.path.join(workdir, "clean"), os.path.join(workdir, "ckpt")
    _split(raw.slice(0, n // 2), [raw.slice(0, n // 2)], source)
    stream = spark.readStream.schema(schemas.RAW_QUOTES).parquet(source)
    query = jobs.start_clean_options_stream(stream, tables.daily_bars(spark, root), out, ckpt,
                                            processing_time="1 second")
    try:
        query.processAllAvailable()
        _split(raw.slice(n // 2), [raw.slice(n // 2)], source, start=1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert _same(jobs.read_streamed_clean_options(spark, out), options_jobs.clean_options(spark, root)) > 0


def test_one_snapshot_is_read_from_its_own_files_after_many_micro_batches(spark, workdir, monkeypatch):
    root = sf_dir("sf0.001")
    raw, bars = tables.option_quotes(spark, root), tables.daily_bars(spark, root)
    handler = jobs.CleanOptionsUpsert(bars, workdir, compact_every=4)
    parts = raw.randomSplit([1.0] * 9, seed=1)
    for number, part in enumerate(parts[:7]):
        handler(part, number)

    # A stop while the quotes are being merged, after the eighth micro-batch was stored.
    with monkeypatch.context() as patch:
        def stopped(*args, **kwargs):
            raise InterruptedError
        patch.setattr(versions, "_commit", stopped)
        with pytest.raises(InterruptedError):
            handler(parts[7], 7)
    handler(parts[7], 7)
    handler(parts[8], 8)
    expected = options_jobs.clean_options(spark, root)
    assert _same(jobs.read_streamed_clean_options(spark, workdir), expected) > 0
    handler.compact(spark)
    handler(parts[8], 8)  # a replay after the merge
    assert _same(jobs.read_streamed_clean_options(spark, workdir), expected) > 0
    some = expected.first()
    one = jobs.read_streamed_clean_options(spark, workdir, date=some["date"], underlying=some["underlying"])
    assert _same(one, expected.where((F.col("date") == some["date"]) & (F.col("underlying") == some["underlying"]))) > 0
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan and "Window" not in plan and "/arrived/" not in plan
    _same(jobs.read_streamed_clean_summary(spark, workdir),
          options_jobs.clean_summary(spark, root).where("status = 'ok'"))


def test_each_step_of_a_resumable_run_reads_its_own_quotes_alone(spark, workdir, monkeypatch):
    root, clean, read = sf_dir("sf0.001"), q.clean_options, []

    def counted(quotes, bars):
        read.append(spark.read.parquet(*quotes.inputFiles()).count())
        return clean(quotes, bars)

    monkeypatch.setattr(q, "clean_options", counted)
    assert options_jobs.run_clean_options_resumable(spark, root, workdir, days_per_step=8) == len(read) > 1
    assert sum(read) == tables.option_quotes(spark, root).count()
    assert sorted(os.listdir(workdir)) == ["options", "summary"]


def test_first_micro_batch_of_a_table_is_not_chosen_again(spark, workdir):
    """The rows are made up for the test."""
    chosen = []

    def choose(rows):
        chosen.append(1)
        return rows.groupBy("k").agg(F.max("v").alias("v"))

    rows = spark.createDataFrame([(1, 5), (2, 7)], "k int, v int")
    table = StreamedTable(workdir, rows.schema, ["k"], choose)
    table.add(rows, 0)
    table.compact(spark)
    assert not chosen and _same(table.read(spark), rows) == 2
    table.add(spark.createDataFrame([(1, 4), (2, 9)], rows.schema), 1)
    table.compact(spark)
    assert chosen and {tuple(row) for row in table.read(spark).collect()} == {(1, 5), (2, 9)}

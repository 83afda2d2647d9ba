"""Stored outputs: partition layout, reruns, manifests, strict gates, empty ingests."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from compare import rows_of_spark
from ticksmith import schemas
from ticksmith.plans import bars_jobs, ingest_jobs, options_jobs
from ticksmith.sources import landed, versions


def _sorted_rows(df):
    _, rows = rows_of_spark(df)
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def test_clean_options_store_is_partitioned_ordered_and_rerunnable(spark, workdir):
    root = sf_dir("sf0.001")
    out = os.path.join(workdir, "store")
    options_jobs.run_clean_options(spark, root, out)
    first = _sorted_rows(options_jobs.read_clean_options(spark, out))
    assert first == _sorted_rows(options_jobs.clean_options(spark, root))
    data = os.path.join(out, "options", "data")
    write = os.path.join(data, os.listdir(data)[0])
    month_dirs = [d for d in os.listdir(write) if d.startswith("date_month=")]
    # Months hold files alone, however many days and symbols they have, ordered by day, symbol, expiry, side and strike.
    months = options_jobs.read_clean_options(spark, out).select(F.trunc("date", "month")).distinct().collect()
    assert sorted(month_dirs) == sorted(f"date_month={month}" for month, in months) != []
    for month in month_dirs:
        names = [name for name in os.listdir(os.path.join(write, month)) if not name.startswith((".", "_"))]
        assert names and all(name.endswith(".parquet") for name in names)
        for name in names:
            t = pq.ParquetFile(os.path.join(write, month, name)).read().to_pandas()
            keys = list(zip(t.date, t.underlying, t.expiry, t.cp.fillna(""), t.strike))  # missing sides come first
            assert keys == sorted(keys)
    options_jobs.run_clean_options(spark, root, out)
    assert _sorted_rows(options_jobs.read_clean_options(spark, out)) == first
    manifest = options_jobs.read_clean_manifest(spark, out)
    assert _sorted_rows(manifest.select("date", "underlying", "rows")) == \
        _sorted_rows(options_jobs.partition_manifest(spark, root).select("date", "underlying", "rows"))
    summary = spark.read.json(os.path.join(out, "summary"))
    assert summary.count() == spark.read.parquet(f"{root}/option_quotes.parquet") \
        .select("date", "underlying").distinct().count()


def test_files_do_not_grow_with_the_number_of_symbols(spark, workdir):
    """The symbols and quotes are made up for the test."""
    quotes = spark.range(400).selectExpr(
        "id as source_seq", "concat('S', id div 2) as underlying", "date'2025-03-03' as date",
        "date'2025-04-17' as expiry", "100D as strike", "if(id % 2 = 0, 'C', 'P') as cp",
        "if(id % 2 = 0, 1D, 0D) as bid", "2D as ask", "1.5D as mid", "5L as volume", "7L as open_interest",
        "0.2D as implied_vol")
    bars = spark.createDataFrame([], schemas.BARS)
    options_jobs.store_clean_options(spark, quotes, bars, workdir)
    one = quotes.where("underlying = 'S7'").withColumn("bid", F.lit(1.0))
    options_jobs.store_clean_options(spark, one, bars, workdir)
    assert sum(name.endswith((".parquet", ".json")) for _, _, names in os.walk(workdir) for name in names) < 100
    assert options_jobs.read_clean_options(spark, workdir).count() == 201
    rejected = options_jobs.read_rejected_quotes(spark, workdir)
    assert rejected.count() == 199 and rejected.where("underlying = 'S7'").count() == 0
    summary = spark.read.json(os.path.join(workdir, "summary"))
    assert summary.count() == 200 and summary.where("rows_out = 2").first()["underlying"] == "S7"


def test_files_do_not_grow_with_the_number_of_days(spark, workdir):
    """The days are made up for the test."""
    days = spark.range(300).selectExpr("date_add(date'2024-01-01', int(id)) as date", "'ABC' as underlying", "id as v")
    versions.replace(days, workdir, ["date", "underlying"])
    assert sum(name.endswith(".parquet") for _, _, names in os.walk(f"{workdir}/data") for name in names) <= 40
    some = [row["date"] for row in days.where("v in (3, 40, 41)").select("date").collect()]
    assert {row["v"] for row in versions.read(spark, workdir, days.schema, date=some).collect()} == {3, 40, 41}
    assert [row["v"] for row in versions.read(spark, workdir, days.schema, date="2024-02-10").collect()] == [40]


def test_rerun_of_some_snapshots_leaves_the_rest(spark, workdir):
    root = sf_dir("sf0.001")
    out = os.path.join(workdir, "store")
    options_jobs.run_clean_options(spark, root, out)
    before = _sorted_rows(options_jobs.read_clean_options(spark, out))
    one = spark.read.parquet(f"{root}/option_quotes.parquet").select("date", "underlying").limit(1)
    options_jobs.run_clean_options(spark, root, out, requested=one)
    assert _sorted_rows(options_jobs.read_clean_options(spark, out)) == before


def test_rerun_replaces_a_snapshot_of_which_no_quote_is_left(spark, workdir):
    """The corrected bids are made up for the test."""
    root, changed = sf_dir("sf0.001"), os.path.join(workdir, "changed")
    out = os.path.join(workdir, "store")
    options_jobs.run_clean_options(spark, root, out)
    before = options_jobs.read_clean_options(spark, out)
    gone = before.groupBy("date", "underlying").count().orderBy(F.desc("count")).first()
    here = (F.col("date") == gone["date"]) & (F.col("underlying") == gone["underlying"])
    others = _sorted_rows(before.where(~here))
    quotes = spark.read.parquet(f"{root}/option_quotes.parquet")
    quotes.withColumn("bid", F.when(here, 0.0).otherwise(F.col("bid"))).write.parquet(
        f"{changed}/option_quotes.parquet")
    os.symlink(f"{root}/daily_bars.parquet", f"{changed}/daily_bars.parquet")
    options_jobs.run_clean_options(spark, changed, out)
    after = options_jobs.read_clean_options(spark, out)
    assert after.where(here).count() == 0 and _sorted_rows(after) == others
    assert options_jobs.read_clean_manifest(spark, out).where(here).first()["rows"] == 0
    assert _sorted_rows(landed.read_clean_snapshots(spark, f"{out}/options")) == others
    assert spark.read.json(f"{out}/summary").where(
        (F.col("date") == str(gone["date"])) & (F.col("underlying") == gone["underlying"])).first()["rows_out"] == 0


def test_clean_bars_strict_mode_fails_and_quarantine_mode_writes(spark, workdir):
    root = sf_dir("sf0.001")
    with pytest.raises(bars_jobs.RejectedSymbols):
        bars_jobs.run_clean_bars(spark, root, os.path.join(workdir, "strict"))
    listed = spark.read.parquet(os.path.join(workdir, "strict", "quarantine"))
    assert _sorted_rows(listed) == _sorted_rows(bars_jobs.bar_quarantine(spark, root))
    out = os.path.join(workdir, "bars")
    quarantine = bars_jobs.run_clean_bars(spark, root, out, on_error="quarantine")
    assert quarantine.count() > 0
    stored = landed.read_clean_bars(spark, os.path.join(out, "bars"))
    assert _sorted_rows(stored) == _sorted_rows(bars_jobs.clean_bars(spark, root))
    manifest = spark.read.parquet(os.path.join(out, "manifest"))
    assert _sorted_rows(manifest.select("underlying", "rows", "min_date", "max_date")) == \
        _sorted_rows(bars_jobs.bar_manifest(spark, root).select("underlying", "rows", "min_date", "max_date"))
    assert spark.read.parquet(os.path.join(out, "adj_close_audit")).count() > 0


def test_ingest_store_survives_empty_reingest(spark, workdir):
    root = sf_dir("sf0.001")
    out = os.path.join(workdir, "raw")
    ingest_jobs.run_ingest_options(spark, root, out)
    stored = spark.read.schema(schemas.RAW_QUOTES).parquet(os.path.join(out, "quotes")) \
        .select(*schemas.RAW_QUOTE_COLUMNS)
    first = _sorted_rows(stored)
    assert first == _sorted_rows(ingest_jobs.ingest_options(spark, root))
    manifest = spark.read.parquet(os.path.join(out, "manifest"))
    requested = spark.read.parquet(f"{root}/chain_feed.parquet").select("underlying", "trade_date").distinct()
    assert manifest.count() == requested.count() > 0
    # A landing folder holding only stale captures (made-up late timestamps) re-ingests nothing.
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    stale = spark.read.parquet(f"{root}/chain_feed.parquet").withColumn(
        "captured_at", F.col("captured_at") + F.expr("INTERVAL 3 DAYS"))
    stale.write.parquet(os.path.join(landing, "chain_feed.parquet"))
    ingest_jobs.run_ingest_options(spark, landing, out)
    again = spark.read.schema(schemas.RAW_QUOTES).parquet(os.path.join(out, "quotes")) \
        .select(*schemas.RAW_QUOTE_COLUMNS)
    assert _sorted_rows(again) == first
    manifest_after = spark.read.parquet(os.path.join(out, "manifest"))
    assert _sorted_rows(manifest_after.select("date", "underlying", "rows")) == \
        _sorted_rows(manifest.select("date", "underlying", "rows"))


def test_ingest_bars_rerun_is_stable(spark, workdir):
    root = sf_dir("sf0.001")
    out = os.path.join(workdir, "bars")
    ingest_jobs.run_ingest_bars(spark, root, out)
    read = lambda: spark.read.schema(schemas.BARS).parquet(os.path.join(out, "bars")).select(*schemas.BAR_COLUMNS)
    first = _sorted_rows(read())
    ingest_jobs.run_ingest_bars(spark, root, out)
    assert _sorted_rows(read()) == first == _sorted_rows(ingest_jobs.ingest_bars(spark, root))


def test_summary_rerun_replaces_only_its_snapshots(spark, workdir):
    root = sf_dir("sf0.001")
    out = os.path.join(workdir, "store")
    options_jobs.run_clean_options(spark, root, out)
    keys = ["date", "underlying", "initial", "kept", "rows_out"]
    before = sorted(map(tuple, spark.read.json(os.path.join(out, "summary")).select(*keys).collect()))
    one = spark.read.parquet(f"{root}/option_quotes.parquet").select("date", "underlying").limit(1)
    options_jobs.run_clean_options(spark, root, out, requested=one)
    after = sorted(map(tuple, spark.read.json(os.path.join(out, "summary")).select(*keys).collect()))
    assert after == before

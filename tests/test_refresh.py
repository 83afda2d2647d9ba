"""Refresh runs: all steps stored, one failing day alone repeated, late bars followed. Failures here are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from conftest import sf_dir
from ticksmith.operators import calendar as cal
from ticksmith.plans import analytics_jobs, bars_jobs
from ticksmith.sources import landed, tables


def _rows(frame):
    return sorted(map(str, rows_of_spark(frame)[1]))


def test_bars_of_a_symbol_that_fails_now_are_removed(spark, workdir):
    root = sf_dir("sf0.001")
    calendar, splits = cal.day_calendar(tables.exchange_holidays(spark, root)), tables.stock_splits(spark, root)
    bars = tables.daily_bars(spark, root)
    bars_jobs.store_clean_bars(bars, splits, calendar, workdir, on_error="quarantine")
    stored = landed.read_clean_bars(spark, f"{workdir}/bars")
    symbol = stored.first()["underlying"]
    others = _rows(stored.where(F.col("underlying") != symbol))
    repeated = bars.where(F.col("underlying") == symbol)
    bars_jobs.store_clean_bars(repeated.unionAll(repeated), splits, calendar, workdir, on_error="quarantine")
    assert _rows(landed.read_clean_bars(spark, f"{workdir}/bars")) == others
    assert symbol not in {row["underlying"] for row in spark.read.parquet(f"{workdir}/manifest").collect()}


def test_dashboard_reads_stored_tables_and_fails_without_them(spark, workdir):
    root = sf_dir("sf0.001")
    with pytest.raises(FileNotFoundError):
        analytics_jobs.dashboard_of_store(spark, root, workdir, workdir)
    result = analytics_jobs.research_dashboard(spark, root).collect()
    clean = bars_jobs.clean_bars(spark, root).where("date <= '2025-12-31'").groupBy("underlying").agg(
        F.max("date"), F.max_by("close", "date")).collect()
    assert result and {tuple(row)[:3] for row in result} == {tuple(row) for row in clean}
    assert any(row["spread"] is not None for row in result)


def test_dashboard_shows_the_last_gap_of_the_whole_series(spark):
    root = sf_dir("sf0.001")
    gaps = analytics_jobs.iv_rv_spread(spark, root).where("date <= '2025-12-31'").groupBy("underlying").agg(
        F.max_by(F.struct("date", "atm_iv_30", "spread"), "date").alias("gap")).select("underlying", "gap.*").collect()
    shown = analytics_jobs.research_dashboard(spark, root).where("iv_date is not null").select(
        "underlying", "iv_date", "atm_iv_30", "spread").collect()
    symbols = {row["underlying"] for row in shown}
    assert shown and {tuple(row) for row in shown} == {tuple(row) for row in gaps if row["underlying"] in symbols}

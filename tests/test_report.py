"""Sanity reports, their errors and JSON form, the variance premium and the sketches."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from ticksmith.operators import option_analytics as oa
from ticksmith.operators import report
from ticksmith.plans import options_jobs, report_jobs
from ticksmith.sources import tables


def test_reports_cover_all_snapshots_and_name_what_is_missing(spark):
    root = sf_dir("sf0.001")
    snapshots = tables.option_quotes(spark, root).select("underlying", "date").distinct()
    # A made-up snapshot without any data.
    absent = spark.createDataFrame([("NO_SUCH", dt.date(2024, 1, 2))], "underlying string, date date")
    reports = report_jobs.sanity_report(spark, root, snapshots.union(absent)).checkpoint()
    rows = {(r.underlying, r.date): r for r in reports.collect()}
    clean = options_jobs.clean_options(spark, root).groupBy("underlying", "date").agg(
        F.count("*").alias("n"), F.count("cp").alias("sided")).collect()
    sizes = {(r.underlying, r.date): r.n for r in clean}
    sided = {(r.underlying, r.date): r.sided for r in clean}
    assert len(rows) == snapshots.count() + 1
    for key, size in sizes.items():
        assert rows[key].options_counts.total_rows == size and rows[key].options_counts_error is None
        assert sum(rows[key].options_counts.by_cp.values()) == sided[key]
        assert rows[key].run_ts is None
    empty = rows["NO_SUCH", dt.date(2024, 1, 2)].asDict()
    checks = ("options_counts", "moneyness_histogram", "missing_mid_matrix", "open_interest_by_expiry")
    assert all(empty[c] is None and empty[f"{c}_error"] == "no clean options" for c in checks)
    assert empty["spot_continuity_error"] == "no clean bars"
    assert empty["parity_error"] == "no matching call-put pairs"
    documents = {(r.underlying, r.date): json.loads(r.json) for r in report.report_to_json(reports).collect()}
    assert documents.keys() == rows.keys()
    key = next(iter(sizes))
    assert documents[key]["date"] == key[1].isoformat()
    assert documents[key]["options_counts"]["total_rows"] == sizes[key]


def test_only_changed_snapshots_are_audited_again(spark, workdir):
    root, out = sf_dir("sf0.001"), f"{workdir}/reports"
    symbols = F.col("underlying").isin([r.underlying for r in tables.option_quotes(spark, root).groupBy(
        "underlying").count().orderBy("count", "underlying").limit(3).collect()])
    quotes = tables.option_quotes(spark, root).where(symbols).checkpoint()
    bars, splits = tables.daily_bars(spark, root).where(symbols), tables.stock_splits(spark, root)
    holidays = tables.exchange_holidays(spark, root)
    every = quotes.select("date", "underlying").distinct().count()
    assert report_jobs.refresh_sanity_reports(quotes, bars, splits, holidays, out) == every > 2
    before = {(r.date, r.underlying): r.json for r in report_jobs.read_sanity_reports(spark, out).collect()}
    assert len(before) == every
    # Another order of rows changes nothing; then one snapshot loses its open interest and one all of its quotes.
    assert report_jobs.refresh_sanity_reports(quotes.orderBy(F.desc("source_seq")), bars, splits, holidays, out) == 0
    changed, gone = sorted(before)[:2]

    def at(key):
        return (F.col("date") == key[0]) & (F.col("underlying") == key[1])

    quotes = quotes.where(~at(gone)).withColumn("open_interest", F.when(~at(changed), F.col("open_interest")))
    assert report_jobs.refresh_sanity_reports(quotes, bars, splits, holidays, out) == 1
    after = {(r.date, r.underlying): r.json for r in report_jobs.read_sanity_reports(spark, out).collect()}
    assert before.keys() - after.keys() == {gone}
    assert {key for key in after if after[key] != before[key]} == {changed}


def test_variance_premium_uses_later_returns(spark):
    day = dt.date(2024, 1, 1)
    returns = spark.createDataFrame([("AAA", day + dt.timedelta(days=i), 0.01 * i) for i in range(5)],
                                    "underlying string, date date, ret double")
    term = spark.createDataFrame(
        [("AAA", day, 20, 0.9), ("AAA", day, 40, 0.3), ("AAA", day, 60, 0.5),
         ("AAA", day + dt.timedelta(days=3), 40, 0.2)],
        "underlying string, date date, days int, atm_iv double")
    got = {r.date: r for r in oa.volatility_risk_premium(term, returns, horizon=2).collect()}
    realized = 252 * (0.01 ** 2 + 0.02 ** 2) / 2
    assert got[day].vrp == pytest.approx(0.09 - realized)
    assert got[day + dt.timedelta(days=3)].realized_var is None


def test_distinct_contracts_stay_within_five_percent(spark):
    root = sf_dir("sf0.01")
    quotes = tables.option_quotes(spark, root).where("strike is not null and not isnan(strike) and cp is not null")
    exact = {(r.underlying, r.month): r.n for r in quotes.groupBy(
        "underlying", F.trunc("date", "month").alias("month")).agg(F.countDistinct(
            "expiry", "strike", F.upper(F.regexp_replace("cp", r"^\s+|\s+$", ""))).alias("n")).collect()}
    got = {(r.underlying, r.month): r.approx_contracts
           for r in options_jobs.approx_distinct_contracts(spark, root).collect()}
    assert got and got.keys() == exact.keys()
    assert all(abs(got[key] - n) <= 0.05 * n for key, n in exact.items())


def test_spread_quantiles_stay_within_one_percent_of_rank(spark):
    root = sf_dir("sf0.01")
    spreads = {}
    for r in options_jobs.filter_bad_quotes(spark, root).select("underlying", "date", "bid", "ask").collect():
        spreads.setdefault((r.underlying, r.date), []).append((r.ask - r.bid) / ((r.ask + r.bid) / 2))
    rows = options_jobs.approx_spread_quantiles(spark, root).collect()
    assert len(rows) == len(spreads) > 0
    for r in rows:
        known = spreads[r.underlying, r.date]
        assert r.n == len(known)
        for share, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below, up_to = sum(x < value for x in known), sum(x <= value for x in known)
            assert up_to > below
            assert below - 0.01 * r.n <= share * r.n <= up_to + 0.01 * r.n

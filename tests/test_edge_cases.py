"""Hand-worked cases for cleaning, parity, splits, gates, buckets and the calendar."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from ticksmith import schemas
from ticksmith.operators import bars as b
from ticksmith.operators import calendar as cal
from ticksmith.operators import chain_checks as cc
from ticksmith.operators import continuity as c
from ticksmith.operators import quotes as q
from ticksmith.sources import tables

D = dt.date(2024, 1, 2)
E = dt.date(2024, 2, 16)

# (source_seq, strike, cp, bid, ask, volume, open_interest)
QUOTES = [
    (1, 100.0, "C", 1.0, 1.5, 10, 5),
    (2, 100.0, " c ", 1.25, 1.75, 1, 50),
    (3, 100.0, "C", 2.0, 2.5, 1, 50),
    (4, 100.0, "P", 1.0, 1.0, 0, 7),
    (5, 105.0, "C", 0.0, 0.5, 1, 1),
    (6, 105.0, "P", None, 0.5, 1, 1),
    (7, 110.0, "C", 1.0, 0.0, 1, 1),
    (8, 110.0, "P", 2.0, 1.0, 1, 1),
    (9, 115.0, "C", 1.0, 1.5, 0, 0),
    (10, 115.0, "P", 1.0, 1.5, None, 0),
    (11, 120.0, "C", 1.0, 1.5, 3, None),
    (12, None, "C", 1.0, 1.5, 1, 1),
]


@pytest.fixture(scope="module")
def quotes(spark):
    rows = [(seq, "TST", D, E, k, side, bid, ask,
             None if bid is None or ask is None else (bid + ask) / 2, vol, oi, 0.2)
            for seq, k, side, bid, ask, vol, oi in QUOTES]
    return spark.createDataFrame(rows, schemas.RAW_QUOTES)


def _bars(spark, closes: dict[str, float], symbol: str = "TST"):
    rows = [(symbol, dt.date.fromisoformat(d), v, v + 1, v - 1, v, None, 1000)
            for d, v in closes.items()]
    return spark.createDataFrame(rows, schemas.BARS)


@pytest.fixture(scope="module")
def calendar(spark):
    return cal.day_calendar(tables.exchange_holidays(spark, sf_dir("sf0.001"))).cache()


def test_clean_keeps_expected_winners(spark, quotes):
    bars = _bars(spark, {"2024-01-02": 100.0})
    got = {(r.cp, r.strike): r for r in q.clean_options(quotes, bars).collect()}
    assert set(got) == {("C", 100.0), ("P", 100.0), ("C", 120.0)}
    assert got[("C", 100.0)].bid == 1.25 and got[("C", 100.0)].open_interest == 50
    assert got[("P", 100.0)].moneyness == 1.0
    assert got[("C", 120.0)].open_interest == 0


def test_summary_counts_match_worked_example(spark, quotes):
    row = q.clean_summary(quotes).collect()[0].asDict()
    expected = dict(status="ok", initial=12, by_bid_le_zero=2, by_ask_le_zero=1, by_bid_gt_ask=2,
                    by_zero_vol_oi=1, by_null_liquidity=1, kept=6, before=6, after=3,
                    deduped=3, rows_out=3)
    assert {k: row[k] for k in expected} == expected


def test_summary_reports_empty_raw_for_requested_snapshot(spark, quotes):
    requested = spark.createDataFrame([(D, "TST"), (D, "NONE")], "date date, underlying string")
    rows = {r.underlying: r for r in q.clean_summary(quotes, requested).collect()}
    assert rows["NONE"].status == "empty_raw" and rows["NONE"].initial == 0


def test_rejected_quotes_flag_every_reason(spark, quotes):
    got = {r.source_seq: r for r in q.rejected_quotes(quotes).collect()}
    assert set(got) == {1, 3, 5, 6, 7, 8, 9, 10, 12}
    assert got[1].superseded and got[3].superseded
    assert got[7].ask_le_zero and got[7].bid_gt_ask and not got[7].bid_le_zero
    assert got[10].null_liquidity and not got[10].zero_vol_oi
    assert got[12].null_strike and not got[12].superseded


@pytest.mark.parametrize("spot,residual,flags,checked_pairs", [
    (100.0, 0.5, 1, 1), (100.5, 0.0, 0, 1), (None, 0.5, 1, 1), (200.0, None, 0, 0)])
def test_parity_cases(spark, quotes, spot, residual, flags, checked_pairs):
    bars = _bars(spark, {"2024-01-02": spot}) if spot is not None else _bars(spark, {"2024-01-03": 1.0})
    clean = q.clean_quotes_with_spot(quotes, bars)
    residuals = cc.parity_residuals(cc.call_put_pairs(clean)).collect()
    assert len(residuals) == checked_pairs
    if residual is not None:
        assert residuals[0].residual == pytest.approx(residual)
    summary = cc.put_call_parity(clean).collect()[0]
    assert summary.checked and summary.n_flags == flags


SPLIT_CLOSES = {"2024-01-04": 100.0, "2024-01-05": 102.0, "2024-01-08": 51.0, "2024-01-09": 52.0}


@pytest.mark.parametrize("split_day", ["2024-01-08", "2024-01-06"])
@pytest.mark.parametrize("mode,expected", [("backward", [50.0, 51.0, 51.0, 52.0]),
                                          ("forward", [100.0, 102.0, 25.5, 26.0])])
def test_split_adjustment(spark, calendar, split_day, mode, expected):
    splits = spark.createDataFrame([("TST", dt.date.fromisoformat(split_day), 2.0)] * 2, schemas.SPLITS)
    clean = b.clean_bars(_bars(spark, SPLIT_CLOSES), splits, calendar, mode).orderBy("date").collect()
    assert [r.close for r in clean] == expected
    assert [r.adj_close for r in clean] == expected
    assert [r.volume for r in clean] == [1000] * 4


def test_split_after_last_bar_adjusts_every_bar_backward(spark, calendar):
    splits = spark.createDataFrame([("TST", dt.date(2024, 2, 1), 4.0)], schemas.SPLITS)
    aligned = b.align_splits(splits, _bars(spark, SPLIT_CLOSES), calendar).collect()[0]
    assert aligned.bar_date == dt.date(2024, 1, 9) and aligned.clamped
    back = b.clean_bars(_bars(spark, SPLIT_CLOSES), splits, calendar).orderBy("date").collect()
    assert [r.close for r in back] == [25.0, 25.5, 12.75, 13.0]
    fwd = b.clean_bars(_bars(spark, SPLIT_CLOSES), splits, calendar, "forward").orderBy("date").collect()
    assert [r.close for r in fwd] == [100.0, 102.0, 51.0, 13.0]


def test_zero_ratio_gives_null_prices(spark, calendar):
    splits = spark.createDataFrame([("TST", dt.date(2024, 1, 8), 0.0)], schemas.SPLITS)
    rows = b.clean_bars(_bars(spark, SPLIT_CLOSES), splits, calendar).orderBy("date").collect()
    assert [r.close for r in rows] == [None, None, 51.0, 52.0]


def test_continuity_of_split_series(spark, calendar):
    raw = c.spot_continuity(_bars(spark, SPLIT_CLOSES), calendar).collect()[0]
    assert raw.n_rows == 4 and raw.n_holes == 1
    assert raw.holes_example[0].date_after == dt.date(2024, 1, 8)
    assert raw.holes_example[0].gap_days == 3 and raw.holes_example[0].missing_sessions == 0
    assert raw.n_extreme_returns == 1 and raw.extreme_examples[0].ret == pytest.approx(-0.5)


def test_gates_reject_holes_and_repeats_but_drop_weekend_bars(spark, calendar):
    holed = {k: v for k, v in SPLIT_CLOSES.items() if k != "2024-01-05"}
    q1 = b.bar_quarantine(_bars(spark, holed), calendar).collect()
    assert q1[0].reason == "missing_prices" and q1[0].n_missing_sessions == 1
    repeated = _bars(spark, SPLIT_CLOSES).unionAll(_bars(spark, {"2024-01-05": 102.0}))
    q2 = b.bar_quarantine(repeated, calendar).collect()
    assert q2[0].reason == "duplicate_dates" and q2[0].n_duplicate_dates == 1
    weekend = _bars(spark, {**SPLIT_CLOSES, "2024-01-06": 77.0})
    assert b.bar_quarantine(weekend, calendar).count() == 0
    assert b.clean_bars(weekend, spark.createDataFrame([], schemas.SPLITS), calendar).count() == 4


def test_missing_price_report_lists_field_holes(spark, calendar):
    rows = [("TST", dt.date(2024, 1, 4), 1.0, 2.0, 0.5, 1.5, None, 1),
            ("TST", dt.date(2024, 1, 5), float("nan"), 2.0, 0.5, 1.5, None, 1),
            ("TST", dt.date(2024, 1, 9), 1.0, 2.0, 0.5, 1.5, None, 1)]
    got = {r.field: r for r in b.missing_price_report(spark.createDataFrame(rows, schemas.BARS),
                                                      calendar).collect()}
    assert got["open"].n_missing == 2
    assert got["open"].sample_dates == [dt.date(2024, 1, 5), dt.date(2024, 1, 8)]
    assert got["close"].n_missing == 1


def test_strike_buckets_are_rank_based(spark):
    rows = [("TST", D, E, "C", float(100 + i), 1.0, 1.2, 1.1, 1, 1, 0.2, None, None)
            for i in range(13)]
    clean = spark.createDataFrame(rows, "underlying string, date date, expiry date, cp string, strike double, "
                                  "bid double, ask double, mid double, volume long, "
                                  "open_interest long, implied_vol double, moneyness double, spot double")
    got = [r.bucket for r in cc.strike_buckets(clean).orderBy("strike").collect()]
    assert got == [1, 3, 5, 8, 10, 13, 15, 18, 20, 23, 25, 28, 30]
    matrix = cc.missing_mid_matrix(clean).collect()
    assert len(matrix) == 30 and sum(r.n_rows for r in matrix) == 13
    assert all(r.null_mid_share is None for r in matrix if r.n_rows == 0)


def test_calendar_laws(spark):
    holidays = tables.exchange_holidays(spark, sf_dir("sf0.001"))
    assert cal.trading_calendar(holidays, start="2024-12-27", end="2025-12-24").count() == 249
    days = [r.date.day for r in cal.trading_calendar(holidays, start="2024-01-01",
                                                      end="2024-01-10").orderBy("date").collect()]
    assert days == [2, 3, 4, 5, 8, 9, 10]
    numbers = [r.session_no for r in cal.trading_calendar(holidays, start="2024-01-01",
                                                           end="2024-01-10").orderBy("date").collect()]
    assert numbers == list(range(1, 8))
    with pytest.raises(ValueError):
        cal.trading_calendar(holidays, start="1999-01-01", end="1999-12-31")


def test_run_dates_and_lookback(spark):
    holidays = tables.exchange_holidays(spark, sf_dir("sf0.001"))
    one = cal.select_run_dates(spark, holidays, date="2024-01-06").collect()
    assert [r.date for r in one] == [dt.date(2024, 1, 6)]
    assert cal.select_run_dates(spark, holidays, as_of="2024-01-06").count() == 0
    assert cal.select_run_dates(spark, holidays, start="2024-01-01", end="2024-01-10").count() == 7
    window = cal.lookback_window(holidays, "2025-12-31").collect()[0]
    assert window.start_date == dt.date(2024, 12, 31) and window.end_date == dt.date(2025, 12, 31)
    with pytest.raises(Exception):
        cal.lookback_window(holidays, "2024-01-01", days=0).collect()


def test_text_parsing(spark):
    from ticksmith.functions import text_to_count, text_to_date, text_to_number
    values = [" 12.5 ", "\t7", "nan", "", "-", "N/A", "#N/A", "1,234.50", "null", "12.0", "12.7",
              None, "3e2", "NaN", "Infinity"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(text_to_number("v").alias("x"), text_to_count("v").alias("n")).collect()
    assert [r.x for r in got] == [12.5, 7.0, None, None, None, None, None, None, None, 12.0, 12.7,
                                  None, 300.0, None, None]
    assert [r.n for r in got] == [None, 7, None, None, None, None, None, None, None, 12, None,
                                  None, 300, None, None]
    dates = spark.createDataFrame([("2024-01-05",), ("2024-01-05 00:00:00",),
                                   ("2024-01-05T00:00:00-05:00",), ("junk",)], "v string")
    assert [r.d for r in dates.select(text_to_date("v").alias("d")).collect()] == \
        [dt.date(2024, 1, 5)] * 3 + [None]


def test_capture_gate_uses_new_york_time(spark):
    from ticksmith.sources.feeds import current_snapshot_gate
    rows = [(1, "TST", dt.date(2024, 7, 1), "2024-07-02T02:30:00Z"),   # 22:30 in New York on 07-01
            (2, "TST", dt.date(2024, 7, 1), "2024-07-02T05:00:00Z"),   # 01:00 on 07-02
            (3, "TST", dt.date(2024, 1, 2), "2024-01-03T04:30:00Z")]   # 23:30 EST on 01-02
    df = spark.createDataFrame(rows, "doc_id long, underlying string, trade_date date, ts string") \
        .withColumn("captured_at", F.to_timestamp("ts"))
    got = {r.doc_id: r.is_current for r in current_snapshot_gate(df).collect()}
    assert got == {1: True, 2: False, 3: True}


def test_alias_resolution_and_header_normalisation(spark):
    from ticksmith.operators.schema_ops import normalize_bar_headers, resolve_aliases
    df = spark.createDataFrame([("0.2", "0.3", "7")], "impliedVol string, impliedVols string, openInterest string")
    got = resolve_aliases(df)
    assert got.columns == ["implied_vol", "open_interest"]
    assert got.first().implied_vol == "0.2"
    missing = resolve_aliases(spark.createDataFrame([("1",)], "strike string"))
    assert missing.first().implied_vol is None and missing.first().open_interest is None
    canonical = spark.createDataFrame([("0.5", "0.4")], "implied_vol string, impliedVolatility string")
    assert resolve_aliases(canonical, prefer_canonical=True).first().implied_vol == "0.5"
    bars = spark.createDataFrame([("2024-01-02", 1.0, 2.0, 0.5, 1.5, 10)],
                                 "`Date` string, ` Open ` double, `HIGH` double, `low` double, "
                                 "`Close` double, `Volume` long")
    normalized = normalize_bar_headers(bars)
    assert normalized.columns == ["date", "open", "high", "low", "close", "volume", "adj_close"]
    assert normalized.first().adj_close == 1.5
    with pytest.raises(ValueError):
        normalize_bar_headers(bars.drop("Volume"))


def test_explicit_bounds_expose_missing_edge_sessions(spark, calendar):
    bars = _bars(spark, SPLIT_CLOSES)
    no_splits = spark.createDataFrame([], schemas.SPLITS)
    assert b.bar_quarantine(bars, calendar).count() == 0
    early = b.bar_quarantine(bars, calendar, start=dt.date(2024, 1, 3)).collect()
    assert early[0].reason == "missing_prices" and early[0].n_missing_sessions == 1
    late = b.bar_quarantine(bars, calendar, end=dt.date(2024, 1, 11)).collect()
    assert late[0].n_missing_sessions == 2
    inner = b.clean_bars(bars, no_splits, calendar, start=dt.date(2024, 1, 5), end=dt.date(2024, 1, 8))
    assert [r.date.day for r in inner.orderBy("date").collect()] == [5, 8]


def test_conforming_turns_text_that_is_no_value_into_null(spark):
    from pyspark.sql import types as T
    from ticksmith.operators.schema_ops import conform_schema
    landed = spark.createDataFrame([("n/a", "12"), ("1.5", "x")], "close string, volume string")
    wanted = T.StructType([T.StructField("close", T.DoubleType()), T.StructField("volume", T.LongType())])
    assert [tuple(row) for row in conform_schema(landed, wanted).collect()] == [(None, 12), (1.5, None)]

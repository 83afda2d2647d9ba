"""Event windows checked against direct computation on small made-up series."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from ticksmith.operators import events as ev


def _series(spark, symbol, rets, start=dt.date(2024, 1, 1)):
    return [(symbol, start + dt.timedelta(days=i), r) for i, r in enumerate(rets)]


def test_event_window_statistics(spark):
    rng = np.random.default_rng(3)
    a = [float(x) for x in rng.normal(0, 0.01, 80)]
    idx = [float(x) for x in rng.normal(0, 0.005, 80)]
    rows = _series(spark, "AAA", a) + _series(spark, "QIDX", idx)
    returns = spark.createDataFrame(rows, "underlying string, date date, ret double")
    # A made-up event dated between two return rows lands on the next one.
    events = spark.createDataFrame(
        [(1, "AAA", dt.date(2024, 1, 1) + dt.timedelta(days=39), "earnings"),
         (2, None, dt.date(2024, 1, 1) + dt.timedelta(days=50), "macro")],
        "event_id long, underlying string, date date, kind string")
    got = {(r.event_id, r.underlying): r for r in
           ev.event_impact(returns, events, "QIDX", pre=10, post=10, car_days=3).collect()}
    assert set(got) == {(1, "AAA"), (2, "AAA"), (2, "QIDX")}
    e = 39
    ra, ri = np.array(a), np.array(idx)
    row = got[(1, "AAA")]
    assert row.car == pytest.approx(float(np.sum(ra[e - 3:e + 4] - ri[e - 3:e + 4])), rel=1e-12)
    assert row.n_car_days == 7
    assert row.vol_before == pytest.approx(float(np.std(ra[e - 10:e], ddof=1) * math.sqrt(252)), rel=1e-9)
    assert row.vol_after == pytest.approx(float(np.std(ra[e + 1:e + 11], ddof=1) * math.sqrt(252)), rel=1e-9)
    cum = np.cumsum(ra[e:e + 11])
    peak = np.maximum.accumulate(np.maximum(cum, 0.0))
    assert row.max_drawdown_after == pytest.approx(min(0.0, float(np.min(np.exp(cum - peak) - 1))), abs=1e-12)
    assert got[(2, "QIDX")].car == pytest.approx(0.0, abs=1e-15)

"""Stress values, simulated risk, event reactions and the research table on small made-up series."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from ticksmith.operators import dashboard
from ticksmith.operators import events as ev
from ticksmith.operators import risk

DAY = dt.date(2024, 1, 2)


def _value(cp, spot, strike, sigma, years):
    normal = lambda x: 0.5 * math.erfc(-x / math.sqrt(2))
    a = (math.log(spot / strike) + sigma * sigma * years / 2) / (sigma * math.sqrt(years))
    b = a - sigma * math.sqrt(years)
    call = spot * normal(a) - strike * normal(b)
    return call if cp == "C" else call - spot + strike


def test_stress_values_match_direct_pricing(spark):
    expiry = DAY + dt.timedelta(days=73)
    quotes = [("AAA", DAY, expiry, "C", 100.0, 105.0, 0.2, 10), ("AAA", DAY, expiry, "P", 95.0, 105.0, 0.3, 4),
              ("AAA", DAY, DAY, "C", 100.0, 105.0, 0.2, 10), ("AAA", DAY, expiry, "C", 100.0, None, 0.2, 10),
              ("AAA", DAY, expiry, "X", 100.0, 105.0, 0.2, 10), ("BBB", DAY, expiry, "C", 100.0, 105.0, 0.0, 1),
              ("CCC", DAY, expiry, "C", 50.0, 50.0, 0.5, 2)]
    clean = spark.createDataFrame(quotes, "underlying string, date date, expiry date, cp string, strike double, "
                                          "spot double, implied_vol double, open_interest long")
    got = {(r.underlying, r.spot_shock, r.vol_shock): r for r in risk.option_stress_test(clean).collect()}
    assert len(got) == 56 and {key[0] for key in got} == {"AAA", "CCC"}
    for (symbol, up, wider), row in got.items():
        for side, change in (("C", row.call_change), ("P", row.put_change)):
            want = sum((_value(cp, s * (1 + up), k, v * (1 + wider), 0.2) - _value(cp, s, k, v, 0.2)) * n
                       for name, _, to, cp, k, s, v, n in quotes if (name, cp, to) == (symbol, side, expiry) and s)
            assert change == pytest.approx(want, abs=1e-8)
    assert got["AAA", 0.0, 0.0].n_quotes == 2 and got["AAA", 0.0, 0.0].call_change == 0


def test_simulated_risk_matches_independent_paths(spark):
    rows = [("AAA", DAY, 0.1), ("AAA", DAY + dt.timedelta(days=1), 0.4), ("FLAT", DAY, 0.0),
            ("NONE", DAY, 0.3), ("NONE", DAY + dt.timedelta(days=1), None)]
    volatility = spark.createDataFrame(rows, "underlying string, date date, ewma_vol double")
    got = {r.underlying: r for r in risk.monte_carlo_risk(volatility).collect()}
    assert set(got) == {"AAA", "FLAT"}
    assert (got["FLAT"].var_95, got["FLAT"].es_95, got["FLAT"].p_drawdown_10) == (0, 0, 0)
    random, paths = np.random.default_rng(99), 100_000
    variance, levels = np.full(paths, 0.4 ** 2 / 252), [np.zeros(paths)]
    for _ in range(21):
        step = np.sqrt(variance) * random.standard_normal(paths)
        variance = 0.94 * variance + 0.06 * step ** 2
        levels.append(levels[-1] + step)
    prices = np.exp(np.array(levels))
    loss = 1 - prices[-1]
    falls = (1 - prices / np.maximum.accumulate(prices)).max(axis=0)
    row = got["AAA"]
    assert np.mean(loss > row.var_95) == pytest.approx(0.05, abs=0.004)
    assert row.es_95 == pytest.approx(loss[loss > row.var_95].mean(), rel=0.03)
    assert row.p_drawdown_10 == pytest.approx(np.mean(falls >= 0.1), abs=0.01)


def test_events_are_listed_once_and_reactions_measured(spark):
    listed = [(7, DAY, " cpi", None), (3, DAY, "CPI", None), (5, DAY + dt.timedelta(days=1), "earnings\t", "AAA")]
    events = ev.scheduled_events(spark.createDataFrame(
        listed, "event_id long, date date, kind string, underlying string"))
    assert {tuple(r) for r in events.collect()} == {
        (3, None, DAY, "CPI"), (5, "AAA", DAY + dt.timedelta(days=1), "EARNINGS")}
    moves = {"AAA": [0.01, 0.01, 0.04, -0.01, 0.0, 0.0, 0.0], "BBB": [-0.1, 0.02, 0.0, 0.0, 0.0, 0.0, 0.0]}
    returns = spark.createDataFrame([(symbol, DAY + dt.timedelta(days=i), r) for symbol, rets in moves.items()
                                     for i, r in enumerate(rets)], "underlying string, date date, ret double")
    impact = ev.event_impact(returns, events, "BBB")
    got = {(r.kind, r.underlying): r for r in ev.event_reactions(impact, returns).collect()}
    assert set(got) == {("CPI", "AAA"), ("CPI", "BBB"), ("EARNINGS", "AAA")}
    slow, fast = got["CPI", "AAA"], got["CPI", "BBB"]
    assert (slow.mean_magnitude, slow.mean_delay, slow.magnitude_rank) == (pytest.approx(0.06), 2, 2)
    assert (fast.mean_magnitude, fast.mean_delay, fast.magnitude_rank) == (pytest.approx(0.1), 0, 1)


def test_next_event_is_the_earliest_own_or_market_wide(spark):
    later = lambda days: DAY + dt.timedelta(days=days)
    events = spark.createDataFrame([(1, None, later(5), "FOMC"), (2, None, later(5), "CPI"), (3, "AAA", later(2), "EARNINGS"),
                                    (4, "BBB", DAY, "EARNINGS")],
                                   "event_id long, underlying string, date date, kind string")
    symbols = spark.createDataFrame([("AAA",), ("BBB",)], "underlying string")
    got = {r.underlying: (r.next_event_date, r.next_event) for r in
           dashboard.next_events(symbols, events, DAY).collect()}
    assert got == {"AAA": (later(2), "EARNINGS"), "BBB": (later(5), "CPI")}

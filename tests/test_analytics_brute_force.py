"""Analytics without a SQL statement, checked against direct computation."""

from __future__ import annotations

import math

import numpy as np
import pytest

from conftest import sf_dir
from ticksmith.functions import blackscholes as bs
from ticksmith.operators import option_analytics as oa
from ticksmith.plans import analytics_jobs as aj


def test_implied_vol_round_trips_model_prices(spark):
    rng = np.random.default_rng(7)
    n = 400
    spot = rng.uniform(50, 150, n)
    strike = spot * rng.uniform(0.7, 1.3, n)
    t = rng.uniform(5, 700, n) / 365.0
    sigma = rng.uniform(0.05, 2.5, n)
    is_call = rng.uniform(size=n) < 0.5
    mid = bs.price(is_call, spot, strike, sigma, t)
    rows = [("X", "2024-01-02", "C" if c else "P", float(k), float(s), float(tt), float(m))
            for c, k, s, tt, m in zip(is_call, strike, spot, t, mid)]
    df = spark.createDataFrame(rows, "underlying string, date string, cp string, strike double, "
                                     "spot double, t_years double, mid double")
    solved = df.select("*", oa._solve_iv("cp", "spot", "strike", "t_years", "mid").alias("iv"))
    got = solved.toPandas()
    for row, true_sigma in zip(got.itertuples(), sigma):
        if row.iv is None or np.isnan(row.iv):
            # Only legitimate when the price carries no information about sigma.
            assert abs(row.mid - max(0.0, (row.spot - row.strike) if row.cp == "C"
                                     else (row.strike - row.spot))) < 1e-9
            continue
        model = bs.price(np.array([row.cp == "C"]), np.array([row.spot]), np.array([row.strike]),
                         np.array([row.iv]), np.array([row.t_years]))[0]
        assert abs(row.iv - true_sigma) < 1e-4 or abs(model - row.mid) < 1e-8


def test_implied_vol_rejects_prices_outside_bounds(spark):
    rows = [("C", 100.0, 100.0, 0.5, 0.0),     # not above intrinsic value
            ("C", 100.0, 100.0, 0.5, 100.0),   # at the upper bound
            ("P", 100.0, 90.0, 0.5, 95.0),     # above the put bound (strike)
            ("X", 100.0, 100.0, 0.5, 5.0),     # unknown side
            ("C", 100.0, 100.0, 0.0, 5.0)]     # expired
    df = spark.createDataFrame(rows, "cp string, spot double, strike double, t_years double, mid double")
    got = df.select(oa._solve_iv("cp", "spot", "strike", "t_years", "mid").alias("iv")).collect()
    assert all(r.iv is None or math.isnan(r.iv) for r in got)


def test_greeks_match_closed_form(spark):
    directory = sf_dir("sf0.001")
    greeks = aj.option_greeks(spark, directory).toPandas()
    clean = aj.clean_options_with_spot(spark, directory).toPandas()
    merged = greeks.merge(clean, on=["underlying", "date", "expiry", "cp", "strike"])
    checked = 0
    for r in merged.itertuples():
        t = (r.expiry - r.date).days / 365.0
        valid = (r.cp in ("C", "P") and r.spot is not None and not np.isnan(r.spot) and r.spot > 0
                 and r.implied_vol is not None and not np.isnan(r.implied_vol)
                 and r.implied_vol > 0 and t > 0)
        if not valid:
            assert np.isnan(r.delta) or r.delta is None
            continue
        sig = r.implied_vol
        d1 = (math.log(r.spot / r.strike) + sig * sig * t / 2) / (sig * math.sqrt(t))
        cdf = 0.5 * math.erfc(-d1 / math.sqrt(2))
        pdf = math.exp(-d1 * d1 / 2) / math.sqrt(2 * math.pi)
        assert r.delta == pytest.approx(cdf if r.cp == "C" else cdf - 1, abs=1e-12)
        assert r.gamma == pytest.approx(pdf / (r.spot * sig * math.sqrt(t)), rel=1e-9)
        assert r.vega == pytest.approx(r.spot * pdf * math.sqrt(t), rel=1e-9, abs=1e-12)
        assert r.theta == pytest.approx(-r.spot * pdf * sig / (2 * math.sqrt(t)), rel=1e-9, abs=1e-12)
        checked += 1
    assert checked > 0

"""GARCH recovery on a simulated series, forecast scores and regime labels
against direct pandas computation."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from conftest import sf_dir
from ticksmith.operators import forecasting as fc
from ticksmith.plans import analytics_jobs as aj


def test_garch_recovers_simulated_parameters(spark):
    # A made-up GARCH(1,1) path with known parameters.
    rng = np.random.default_rng(11)
    alpha, beta, variance, n = 0.08, 0.9, 1e-4, 4000
    omega = variance * (1 - alpha - beta)
    h, rets = variance, []
    for _ in range(n):
        x = np.sqrt(h) * rng.standard_normal()
        rets.append(x)
        h = omega + alpha * x * x + beta * h
    start = dt.date(2000, 1, 3)
    rows = [("SIM", start + dt.timedelta(days=i), float(x)) for i, x in enumerate(rets)]
    returns = spark.createDataFrame(rows, "underlying string, date date, ret double")
    fit = fc.garch_fit(returns).collect()[0]
    assert fit.n_obs == n
    assert fit.alpha == pytest.approx(alpha, abs=0.04)
    assert fit.beta == pytest.approx(beta, abs=0.06)
    r = np.array(rets)
    true_ll, _ = fc.garch_log_likelihood(r, np.array([alpha]), np.array([beta]), float(np.mean(r * r)))
    assert fit.log_likelihood >= true_ll[0] - 1e-6


def test_garch_reports_short_series_without_parameters(spark):
    rows = [("S", dt.date(2024, 1, 1) + dt.timedelta(days=i), 0.01 * (-1) ** i) for i in range(50)]
    returns = spark.createDataFrame(rows, "underlying string, date date, ret double")
    (row,) = fc.garch_fit(returns).collect()
    assert (row.underlying, row.n_obs, row.alpha, row.reason) == ("S", 50, None, "too few returns")


def test_forecast_scores_match_pandas(spark):
    returns = aj._returns(spark, sf_dir("sf0.01")).toPandas().sort_values(["underlying", "date"])
    got = {(r.model, r.horizon): r for r in
           fc.forecast_evaluation(spark.createDataFrame(returns)).collect()}
    errors = {1: [], 21: []}
    for _, g in returns.groupby("underlying"):
        ret = g["ret"].reset_index(drop=True)
        full = ret.rolling(21).count() == 21
        hv = (ret.rolling(21).std() * np.sqrt(252)).where(full)
        sq = ret * ret
        later = np.arange(len(ret)) / max(len(ret) - 1, 1) >= 0.5
        for h in (1, 21):
            ahead = sq[::-1].rolling(h).mean()[::-1].shift(-1)
            count = ret[::-1].rolling(h).count()[::-1].shift(-1)
            realized = np.sqrt(252 * ahead).where(count == h)
            pair = pd.DataFrame({"f": hv, "r": realized})[later].dropna()
            errors[h].append(pair.f - pair.r)
    for h in (1, 21):
        e = pd.concat(errors[h])
        row = got[("historical_21", h)]
        assert row.n == len(e)
        assert row.rmse == pytest.approx(float(np.sqrt((e * e).mean())), rel=1e-9)
        assert row.bias == pytest.approx(float(e.mean()), rel=1e-9, abs=1e-15)
    assert {m for m, _ in got} == {"historical_21", "ewma", "har", "garch"}


def test_fitted_forecasts_ignore_later_returns(spark):
    # Made-up returns whose second half changes between two runs.
    rng = np.random.default_rng(5)
    calm = rng.normal(0, 0.01, 400)
    wild = np.r_[calm[:300], rng.normal(0, 0.05, 100)]

    def forecasts(series):
        rows = [("S", dt.date(2023, 1, 1) + dt.timedelta(days=i), float(x)) for i, x in enumerate(series)]
        panel = fc.forecast_panel(spark.createDataFrame(rows, "underlying string, date date, ret double"))
        return {(r.model, r.horizon, r.date): r.forecast for r in panel.where(
            "model in ('har', 'garch')").collect() if r.date < dt.date(2023, 1, 1) + dt.timedelta(days=299)}

    first, second = forecasts(calm), forecasts(wild)
    assert first and first.keys() == second.keys()
    assert all(first[k] == pytest.approx(second[k], rel=1e-9) for k in first)
    assert {m for m, _, _ in first} == {"har", "garch"}


def test_regime_labels_follow_thresholds(spark):
    regimes = aj.volatility_regimes(spark, sf_dir("sf0.01")).toPandas()
    assert len(regimes) > 0
    cuts = np.percentile(regimes.index_hv_21, [50, 80, 95])
    expected = np.select([regimes.index_hv_21 < cuts[0], regimes.index_hv_21 < cuts[1],
                          regimes.index_hv_21 < cuts[2]], ["calm", "normal", "elevated"], "stress")
    assert (regimes.vol_regime.to_numpy() == expected).all()
    high = regimes.mean_corr_to_index.fillna(-1) >= 0.7
    assert ((regimes.corr_regime == "high") == high).all()
    stress = (regimes.vol_regime == "stress") | ((regimes.vol_regime == "elevated") & high)
    assert (regimes.stress == stress).all()

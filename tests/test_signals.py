"""The volatility signal's fit and scores against numpy on the same features."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import sf_dir
from ticksmith.operators import option_analytics as oa
from ticksmith.operators import signals as sg
from ticksmith.plans import analytics_jobs as aj
from ticksmith.sources import tables


def test_signal_fit_and_scores_match_numpy(spark):
    root = sf_dir("sf0.01")
    returns = aj._returns(spark, root)
    term = oa.atm_term_structure(aj.clean_options_with_spot(spark, root))
    features = sg.signal_features(returns, term, tables.stock_splits(spark, root)).cache()
    scores = {r.sample: r for r in sg.ml_volatility_signals(features).collect()}
    pdf = features.toPandas()
    days = np.array([d.toordinal() for d in pdf.date])
    cutoff = np.percentile(days - 719163, 70)
    train = (days - 719163) <= cutoff
    # The last 21 training dates have targets in the test period.
    used = ~train | (days < np.unique(days[train])[-21])
    pdf, days, train = pdf[used], days[used], train[used]
    x = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(float) for c in sg.FEATURES])
    y = pdf.target.to_numpy(float)
    k = x.shape[1]
    reg = np.eye(k) * 1e-6 * train.sum()
    reg[0, 0] = 0
    coef = np.linalg.lstsq(x[train].T @ x[train] + reg, x[train].T @ y[train], rcond=None)[0]
    got = scores["train"].coefficients
    for name, want in zip(["intercept"] + sg.FEATURES, coef):
        assert got[name] == pytest.approx(want, rel=1e-5, abs=1e-8)
    for sample, mask in (("train", train), ("test", ~train)):
        e = y[mask] - x[mask] @ coef
        assert scores[sample].n == mask.sum()
        assert scores[sample].rmse == pytest.approx(float(np.sqrt(np.mean(e * e))), rel=1e-6)
        base = y[mask] - pdf.hv_21.to_numpy(float)[mask]
        assert scores[sample].baseline_rmse == pytest.approx(float(np.sqrt(np.mean(base * base))), rel=1e-9)
    assert len(pdf[~train]) > 0
    features.unpersist()

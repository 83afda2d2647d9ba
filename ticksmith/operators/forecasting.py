"""Volatility models, forecast scoring and regime labels.

GARCH(1,1) is fitted per symbol on its daily log returns. A symbol's series
is bounded by its calendar, so each fit runs as one small vectorised numpy
step in ``applyInPandas``. Forecast scoring and regime labels are built-in
Spark: windows over each symbol's series, joins on (symbol, date),
aggregations.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.operators import volatility as v

TRADING_DAYS = 252

GARCH_SCHEMA = ("underlying string, n_obs long, omega double, alpha double, beta double, "
                "persistence double, long_run_vol double, log_likelihood double, "
                "next_day_vol double, reason string")


def garch_log_likelihood(r: np.ndarray, alpha: np.ndarray, beta: np.ndarray,
                         variance: float) -> tuple[np.ndarray, np.ndarray]:
    """Gaussian log-likelihood (constant dropped) of GARCH(1,1) with variance
    targeting, for many (alpha, beta) pairs at once, and each pair's
    conditional variance for the day after the sample."""
    omega = variance * (1.0 - alpha - beta)
    h = np.full(alpha.shape, variance)
    ll = np.zeros(alpha.shape)
    for x in r:
        ll -= 0.5 * (np.log(h) + x * x / h)
        h = omega + alpha * x * x + beta * h
    return ll, h


def _fit_one(r: np.ndarray) -> tuple[float, float, float, float]:
    """Maximum-likelihood (alpha, beta) on a grid refined three times."""
    variance = float(np.mean(r * r))
    a_lo, a_hi, b_lo, b_hi = 0.0, 0.5, 0.0, 0.999
    best = (0.05, 0.9)
    for _ in range(4):
        a, b = np.meshgrid(np.linspace(a_lo, a_hi, 41), np.linspace(b_lo, b_hi, 41), indexing="ij")
        a, b = a.ravel(), b.ravel()
        ok = (a + b) < 0.9995
        a, b = a[ok], b[ok]
        ll, _ = garch_log_likelihood(r, a, b, variance)
        i = int(np.argmax(ll))
        best = (a[i], b[i])
        a_step, b_step = (a_hi - a_lo) / 40, (b_hi - b_lo) / 40
        a_lo, a_hi = max(0.0, best[0] - 2 * a_step), min(1.0, best[0] + 2 * a_step)
        b_lo, b_hi = max(0.0, best[1] - 2 * b_step), min(0.9999, best[1] + 2 * b_step)
    ll, h_next = garch_log_likelihood(r, np.array([best[0]]), np.array([best[1]]), variance)
    return best[0], best[1], float(ll[0]), float(h_next[0])


def _fit_groups(min_obs: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        r = pdf["ret"].dropna().to_numpy(dtype="float64")
        if len(r) < min_obs or not np.any(r != 0):
            return pd.DataFrame([{
                "underlying": pdf["underlying"].iloc[0], "n_obs": len(r),
                **dict.fromkeys(("omega", "alpha", "beta", "persistence", "long_run_vol",
                                 "log_likelihood", "next_day_vol"), np.nan),
                "reason": "too few returns" if len(r) < min_obs else "no price changes"}])
        variance = float(np.mean(r * r))
        alpha, beta, ll, h_next = _fit_one(r)
        return pd.DataFrame([{
            "underlying": pdf["underlying"].iloc[0], "n_obs": len(r),
            "omega": variance * (1 - alpha - beta), "alpha": alpha, "beta": beta,
            "persistence": alpha + beta, "long_run_vol": np.sqrt(TRADING_DAYS * variance),
            "log_likelihood": ll, "next_day_vol": np.sqrt(TRADING_DAYS * h_next),
            "reason": None}])
    return run


def garch_fit(returns: DataFrame, min_obs: int = 250) -> DataFrame:
    """Per symbol: GARCH(1,1) with the
    unconditional variance fixed at the sample mean square (variance
    targeting), ``alpha`` and ``beta`` by maximum likelihood, and the
    annualised long-run and next-day volatility. Symbols with fewer than
    ``min_obs`` returns, or none but zeros, have the ``reason`` and no parameters."""
    return returns.select("underlying", "date", "ret").groupBy("underlying").applyInPandas(
        _fit_groups(min_obs), GARCH_SCHEMA)


def _forward_realized(returns: DataFrame, horizon: int) -> F.Column:
    ahead = Window.partitionBy("underlying").orderBy("date").rowsBetween(1, horizon)
    full = F.count("ret").over(ahead) == horizon
    return F.when(full, F.sqrt(F.avg(F.col("ret") * F.col("ret")).over(ahead) * float(TRADING_DAYS)))


GARCH_PATH_SCHEMA = "underlying string, date date, next_var double, long_var double, persistence double"


def _garch_paths(min_obs: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.dropna(subset=["ret"]).sort_values("date")
        known = pdf["ret"][pdf["past"]].to_numpy("float64")
        if len(known) < min_obs or not np.any(known != 0):
            return pdf.head(0).reindex(columns=["underlying", "date", "next_var", "long_var", "persistence"])
        alpha, beta, _, _ = _fit_one(known)
        variance = float(np.mean(known * known))
        # The variance recursion is an exponentially weighted mean that starts at the long-run variance.
        shocks = variance * (1 - alpha - beta) + alpha * pdf["ret"].to_numpy("float64") ** 2
        path = pd.Series(np.r_[variance, shocks / (1 - beta)]).ewm(alpha=1 - beta, adjust=False).mean()
        return pdf[["underlying", "date"]].assign(next_var=path.to_numpy()[1:], long_var=variance,
                                                  persistence=alpha + beta)
    return run


def _garch_vol(horizon: int) -> F.Column:
    """Volatility over the horizon: the variance decays from tomorrow's to its long-run level."""
    p = F.col("persistence")
    weight = (1 - F.pow(p, F.lit(horizon))) / (1 - p) / horizon
    return F.sqrt((F.col("long_var") + (F.col("next_var") - F.col("long_var")) * weight) * float(TRADING_DAYS))


def forecast_panel(returns: DataFrame, lam: float = 0.94, horizons: tuple[int, ...] = (1, 21),
                   min_obs: int = 100) -> DataFrame:
    """Per symbol and date: each model's volatility forecast and the
    volatility realised over each horizon after that date, long format
    (underlying, date, model, horizon, forecast, realized).

    Models: ``historical_21`` (trailing 21-return volatility), ``ewma``
    (lambda 0.94), ``har`` (next-day variance, annualised) and ``garch``. HAR
    and GARCH are fitted on the first half of a symbol's dates, given ``min_obs``
    observations there, and all models are compared on the second half alone.
    """
    half = F.percent_rank().over(Window.partitionBy("underlying").orderBy("date")) < 0.5
    marked = returns.select("underlying", "date", "ret", half.alias("past"))
    hv = v.historical_volatility(returns, (21,))
    ewma = v.ewma_volatility(returns, lam)
    coefs = v.har_rv_fit(marked.where("past").drop("past"), min_obs).select("underlying", "b0", "b_d", "b_w", "b_m")
    har_rv = (F.col("b0") + F.col("b_d") * F.col("rv_d") + F.col("b_w") * F.col("rv_w")
              + F.col("b_m") * F.col("rv_m"))
    har = v.har_observations(returns).join(coefs, "underlying").select(
        "underlying", "date",
        F.when(har_rv > 0, F.sqrt(har_rv * float(TRADING_DAYS))).alias("har"))
    garch = marked.groupBy("underlying").applyInPandas(_garch_paths(min_obs), GARCH_PATH_SCHEMA).select(
        "underlying", "date", *[_garch_vol(h).alias(f"garch_{h}") for h in horizons])
    realized = marked.select("underlying", "date", "past",
                             *[_forward_realized(returns, h).alias(f"rv_{h}") for h in horizons]).where("not past")
    wide = realized
    for forecasts in (hv, ewma, har, garch):
        wide = wide.join(forecasts, ["underlying", "date"], "left")
    entries = F.array(*[
        F.struct(F.lit(m).alias("model"), F.lit(h).alias("horizon"), F.col(c).alias("forecast"),
                 F.col(f"rv_{h}").alias("realized"))
        for h in horizons for m, c in (("historical_21", "hv_21"), ("ewma", "ewma_vol"), ("har", "har"),
                                       ("garch", f"garch_{h}"))])
    return wide.select("underlying", "date", F.inline(entries))


def forecast_evaluation(returns: DataFrame) -> DataFrame:
    """Root mean squared error and bias (mean forecast minus realised) of
    each model's volatility forecasts, per model and horizon, over every
    scored symbol-date with both a forecast and a realised value."""
    panel = forecast_panel(returns).where(F.col("forecast").isNotNull() & F.col("realized").isNotNull())
    err = F.col("forecast") - F.col("realized")
    return panel.groupBy("model", "horizon").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("bias"))


def volatility_regimes(returns: DataFrame, index: str = "QIDX") -> DataFrame:
    """Per date: the index's 21-return volatility, the cross-symbol median of
    the same, the mean 63-date correlation of symbols with the index, and
    regime labels.

    ``vol_regime`` places the index volatility against its own history:
    ``calm`` below the median, ``normal`` below the 80th percentile,
    ``elevated`` below the 95th, ``stress`` above. ``corr_regime`` is ``high``
    when the mean correlation reaches 0.7. ``stress`` marks stress volatility,
    or elevated volatility together with high correlation.
    """
    hv = v.historical_volatility(returns, (21,)).where(F.col("hv_21").isNotNull())
    index_hv = hv.where(F.col("underlying") == index).select("date", F.col("hv_21").alias("index_hv_21"))
    # The index series has one row per date (bounded by the calendar), so its
    # own percentiles are taken over one window holding the whole series.
    whole = Window.partitionBy(F.lit(1))
    index_hv = index_hv.withColumn(
        "_cuts", F.percentile("index_hv_21", [0.5, 0.8, 0.95]).over(whole))
    cross = hv.groupBy("date").agg(F.median("hv_21").alias("median_hv_21"),
                                   F.count(F.lit(1)).alias("n_symbols"))
    corr = (v.rolling_correlation_to_index(returns, index).where(F.col("corr_63").isNotNull())
            .groupBy("date").agg(F.avg("corr_63").alias("mean_corr_to_index")))
    joined = index_hv.join(cross, "date", "left").join(corr, "date", "left")
    vol = F.col("index_hv_21")
    vol_regime = (F.when(vol < F.col("_cuts")[0], F.lit("calm"))
                  .when(vol < F.col("_cuts")[1], F.lit("normal"))
                  .when(vol < F.col("_cuts")[2], F.lit("elevated"))
                  .otherwise(F.lit("stress")))
    corr_high = F.coalesce(F.col("mean_corr_to_index") >= 0.7, F.lit(False))
    labelled = joined.withColumns({"vol_regime": vol_regime,
                                   "corr_regime": F.when(corr_high, F.lit("high")).otherwise(F.lit("normal"))})
    stress = (F.col("vol_regime") == "stress") | ((F.col("vol_regime") == "elevated") & corr_high)
    return labelled.select("date", "index_hv_21", "median_hv_21", "n_symbols", "mean_corr_to_index",
                           "vol_regime", "corr_regime", stress.alias("stress"))

"""Implied volatility, Greeks, volatility surface and term structure.

Inputs are clean quotes with their ``spot``. Black-Scholes evaluation runs
in Arrow-batched pandas UDFs (Spark has no normal distribution function);
everything else - filters, buckets, exact medians, at-the-money choice,
joins to realised volatility - is built-in Spark.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticksmith.functions import blackscholes as bs

DAYS_PER_YEAR = 365.0


@F.pandas_udf(T.DoubleType())
def _solve_iv(cp: pd.Series, spot: pd.Series, strike: pd.Series, t: pd.Series,
              mid: pd.Series) -> pd.Series:
    s = spot.to_numpy(dtype="float64", na_value=np.nan)
    k = strike.to_numpy(dtype="float64", na_value=np.nan)
    tt = t.to_numpy(dtype="float64", na_value=np.nan)
    m = mid.to_numpy(dtype="float64", na_value=np.nan)
    side = cp.to_numpy(dtype=object)
    is_call = side == "C"
    is_put = side == "P"
    with np.errstate(invalid="ignore"):
        intrinsic = np.where(is_call, np.maximum(s - k, 0.0), np.maximum(k - s, 0.0))
        upper = np.where(is_call, s, k)
        valid = ((is_call | is_put) & np.isfinite(s) & np.isfinite(k) & np.isfinite(m)
                 & np.isfinite(tt) & (tt > 0) & (s > 0) & (k > 0) & (m > intrinsic) & (m < upper))
    out = np.full(len(m), np.nan)
    if valid.any():
        out[valid] = bs.implied_vol(is_call[valid], s[valid], k[valid], tt[valid], m[valid])
    return pd.Series(out)


def _years(date_col: str = "date") -> F.Column:
    return F.datediff("expiry", date_col) / DAYS_PER_YEAR


def implied_vol_solver(clean: DataFrame) -> DataFrame:
    """Each clean quote's Black-Scholes implied volatility from its mid, spot
    and time to expiry (zero rate, no dividends), searched in [0.0001, 5];
    NULL for other sides, missing inputs, expired quotes or a mid outside
    (intrinsic value, upper bound)."""
    framed = clean.select("underlying", "date", "expiry", "cp", "strike", "spot",
                          _years().alias("t_years"), "mid")
    solved = _solve_iv("cp", "spot", "strike", "t_years", "mid")
    return framed.withColumn("solved_iv", F.nanvl(solved, F.lit(None).cast("double")))


_GREEKS = T.StructType([T.StructField(n, T.DoubleType()) for n in ("delta", "gamma", "vega", "theta")])


@F.pandas_udf(_GREEKS)
def _greeks(cp: pd.Series, spot: pd.Series, strike: pd.Series, sigma: pd.Series,
            t: pd.Series) -> pd.DataFrame:
    s = spot.to_numpy(dtype="float64", na_value=np.nan)
    k = strike.to_numpy(dtype="float64", na_value=np.nan)
    v = sigma.to_numpy(dtype="float64", na_value=np.nan)
    tt = t.to_numpy(dtype="float64", na_value=np.nan)
    side = cp.to_numpy(dtype=object)
    is_call = side == "C"
    with np.errstate(invalid="ignore", divide="ignore"):
        valid = ((is_call | (side == "P")) & (s > 0) & (v > 0) & (tt > 0) & (k > 0))
        d1 = bs.d1(s, k, v, tt)
        root_t = np.sqrt(tt)
        pdf = bs.norm_pdf(d1)
        cdf = bs.norm_cdf(np.where(valid, d1, 0.0))
        delta = np.where(is_call, cdf, cdf - 1.0)
        gamma = pdf / (s * v * root_t)
        vega = s * pdf * root_t
        theta = -s * pdf * v / (2.0 * root_t)
    nan = np.nan
    return pd.DataFrame({"delta": np.where(valid, delta, nan), "gamma": np.where(valid, gamma, nan),
                         "vega": np.where(valid, vega, nan), "theta": np.where(valid, theta, nan)})


def option_greeks(clean: DataFrame) -> DataFrame:
    """Delta, gamma, vega (per unit of volatility) and theta (per year) of
    each clean quote from its stored implied volatility."""
    g = _greeks("cp", "spot", "strike", "implied_vol", _years())
    framed = clean.select("underlying", "date", "expiry", "cp", "strike", g.alias("_g"))
    return framed.select("underlying", "date", "expiry", "cp", "strike",
                         *[F.nanvl(F.col(f"_g.{n}"), F.lit(None).cast("double")).alias(n)
                           for n in ("delta", "gamma", "vega", "theta")])


_TENORS = [(0, 30, "0-30"), (31, 90, "31-90"), (91, 180, "91-180"), (181, 365, "181-365")]


def _tenor(days: F.Column) -> F.Column:
    expr = F.when(days <= _TENORS[0][1], F.lit(_TENORS[0][2]))
    for lo, hi, label in _TENORS[1:]:
        expr = expr.when(days <= hi, F.lit(label))
    return expr.otherwise(F.lit("366+"))


def iv_surface(clean: DataFrame) -> DataFrame:
    """Per snapshot, the exact median implied volatility on a grid of
    moneyness buckets (0.80 to 1.20 by 0.05, 1.20 in the last) and tenors.

    ``median`` is an exact percentile with partial aggregation over
    distinct values; a cell holds one day's quotes of one symbol in one
    moneyness and tenor range, so its state stays small.
    """
    days = F.datediff("expiry", "date")
    rows = clean.where(F.col("moneyness").between(0.80, 1.20) & (F.col("implied_vol") > 0) & (days >= 0))
    # floor(m * 20) avoids the representation error of (m - 0.80) / 0.05 at edges.
    k = F.least(F.lit(7), F.floor(F.col("moneyness") * 20) - 16)
    bucketed = rows.select("underlying", "date", _tenor(days).alias("tenor"),
                           F.round(F.lit(0.80) + F.lit(0.05) * k, 2).alias("moneyness_lo"),
                           "implied_vol")
    return bucketed.groupBy("underlying", "date", "tenor", "moneyness_lo").agg(
        F.count(F.lit(1)).alias("n"), F.median("implied_vol").alias("median_iv"))


def atm_term_structure(clean: DataFrame) -> DataFrame:
    """Per snapshot with a spot and unexpired expiry: the strike closest to
    spot (ties to the lower) and the mean positive implied volatility of the
    call and put quoted there."""
    days = F.datediff("expiry", "date")
    rows = clean.where(F.col("spot").isNotNull() & (days > 0)).withColumn(
        "_dist", F.abs(F.col("strike") - F.col("spot")))
    chain = Window.partitionBy("underlying", "date", "expiry")
    nearest = rows.withColumn("_best", F.min("_dist").over(chain))
    atm = nearest.withColumn("atm_strike", F.min(F.when(F.col("_dist") == F.col("_best"), F.col("strike")))
                             .over(chain))
    at_strike = (F.col("strike") == F.col("atm_strike")) & F.col("cp").isin("C", "P") & (F.col("implied_vol") > 0)
    return atm.groupBy("underlying", "date", "expiry").agg(
        F.first(days).alias("days"), F.first("atm_strike").alias("atm_strike"),
        F.avg(F.when(at_strike, F.col("implied_vol"))).alias("atm_iv")).select(
        "underlying", "date", "expiry", F.col("days").cast("int").alias("days"), "atm_strike", "atm_iv")


def latest_snapshots(clean: DataFrame, spot: DataFrame, until: dt.date) -> DataFrame:
    """Each symbol's last (underlying, date) up to ``until`` that has a term structure.

    Such a snapshot has a ``spot``, given by snapshot, and an unexpired expiry.
    """
    listed = clean.where((F.col("date") <= F.lit(until)) & (F.col("expiry") > F.col("date"))).select(
        "underlying", "date").distinct()
    return listed.join(spot.where(F.col("spot").isNotNull()), ["underlying", "date"], "left_semi").groupBy(
        "underlying").agg(F.max("date").alias("date"))


def one_month_atm_iv(term: DataFrame, min_days: int = 30) -> DataFrame:
    """Per snapshot: ``atm_iv`` of the nearest expiry at least ``min_days``
    out (NULL when there is none)."""
    eligible = F.col("days") >= min_days
    return term.groupBy("underlying", "date").agg(
        F.min_by(F.when(eligible, F.col("atm_iv")), F.when(eligible, F.col("days"))).alias("atm_iv_30"))


def iv_rv_spread(term: DataFrame, hv: DataFrame, min_days: int = 30) -> DataFrame:
    """Per snapshot: one-month at-the-money implied volatility, trailing
    21-session historical volatility, and their difference."""
    joined = one_month_atm_iv(term, min_days).join(
        hv.select("underlying", "date", "hv_21"), ["underlying", "date"], "left")
    return joined.select("underlying", "date", "atm_iv_30", "hv_21",
                         (F.col("atm_iv_30") - F.col("hv_21")).alias("spread"))


def volatility_risk_premium(term: DataFrame, returns: DataFrame, horizon: int = 21,
                            min_days: int = 30) -> DataFrame:
    """Per snapshot: implied variance (squared one-month at-the-money
    volatility) minus the variance realised over the next ``horizon``
    returns (annualised mean squared log return); NULL until those returns
    exist."""
    ahead = Window.partitionBy("underlying").orderBy("date").rowsBetween(1, horizon)
    realised = returns.select(
        "underlying", "date",
        F.when(F.count("ret").over(ahead) == horizon,
               F.avg(F.col("ret") * F.col("ret")).over(ahead) * 252.0).alias("realized_var"))
    implied = one_month_atm_iv(term, min_days).select(
        "underlying", "date", (F.col("atm_iv_30") * F.col("atm_iv_30")).alias("implied_var"))
    joined = implied.join(realised, ["underlying", "date"], "left")
    return joined.select("underlying", "date", "implied_var", "realized_var",
                         (F.col("implied_var") - F.col("realized_var")).alias("vrp"))

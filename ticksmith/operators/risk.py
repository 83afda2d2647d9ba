"""Stress values of option snapshots and simulated price risk of symbols."""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from ticksmith.functions import blackscholes as bs

SPOT_SHOCKS = (-0.3, -0.2, -0.1, 0.0, 0.1, 0.2, 0.3)
VOL_SHOCKS = (-0.25, 0.0, 0.5, 1.0)
SCENARIOS = [(spot, vol) for spot in SPOT_SHOCKS for vol in VOL_SHOCKS]
PATHS = 200_000


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _value_changes(cp: pd.Series, spot: pd.Series, strike: pd.Series, sigma: pd.Series, t: pd.Series,
                   held: pd.Series) -> pd.Series:
    call = (cp == "C").to_numpy()
    s, k, v, years, n = (x.to_numpy("float64") for x in (spot, strike, sigma, t, held))
    base = bs.price(call, s, k, v, years)
    changes = [(bs.price(call, s * (1 + up), k, v * (1 + wider), years) - base) * n for up, wider in SCENARIOS]
    return pd.Series(list(np.stack(changes, axis=1)))


def option_stress_test(clean: DataFrame) -> DataFrame:
    """Per snapshot and scenario, how the value of the calls' and puts' open interest changes.

    ``clean`` holds clean quotes with their spot. Quotes without a positive spot, strike and
    implied volatility, or without time to expiry, take no part. Each quote is valued once for
    all scenarios and its changes are summed by snapshot before any shuffle.
    """
    held = clean.where(F.col("cp").isin("C", "P") & (F.col("spot") > 0) & (F.col("strike") > 0)
                       & (F.col("implied_vol") > 0) & (F.col("expiry") > F.col("date")))
    changes = _value_changes("cp", "spot", "strike", "implied_vol", F.datediff("expiry", "date") / 365.0,
                             "open_interest")
    sums = [F.coalesce(F.sum(F.when(F.col("cp") == side, F.col("_changes")[i])), F.lit(0.0))
            .alias(f"_{side}{i}") for i in range(len(SCENARIOS)) for side in "CP"]
    totals = held.select("underlying", "date", "cp", changes.alias("_changes")).groupBy(
        "underlying", "date").agg(F.count(F.lit(1)).alias("n_quotes"), *sums)
    rows = F.array(*[F.struct(F.lit(up).alias("spot_shock"), F.lit(wider).alias("vol_shock"), "n_quotes",
                              F.col(f"_C{i}").alias("call_change"), F.col(f"_P{i}").alias("put_change"))
                     for i, (up, wider) in enumerate(SCENARIOS)])
    return totals.select("underlying", "date", F.inline(rows))


@cache
def unit_paths(days: int, lam: float, paths: int = PATHS, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Sorted final log returns and largest log falls of paths that start at a daily variance of 1.

    Each return's variance follows from the returns before it: v becomes lam * v + (1 - lam) * r^2.
    Returns scale with the first day's volatility, so these paths serve every symbol.
    """
    random = np.random.default_rng(seed)
    variance, level, peak, fall = np.ones(paths), np.zeros(paths), np.zeros(paths), np.zeros(paths)
    for _ in range(days):
        step = np.sqrt(variance) * random.standard_normal(paths)
        variance = lam * variance + (1 - lam) * step * step
        level += step
        np.maximum(peak, level, out=peak)
        np.maximum(fall, peak - level, out=fall)
    return np.sort(level), np.sort(fall)


def monte_carlo_risk(volatility: DataFrame, days: int = 21, lam: float = 0.94) -> DataFrame:
    """Value at risk, expected shortfall and drawdown probability of each symbol over ``days`` sessions.

    ``volatility`` holds (underlying, date, ewma_vol); each symbol's latest row counts, if its
    volatility isn't null. ``var_95`` is the loss that 5 % of the simulated paths exceed,
    ``es_95`` their mean loss, ``p_drawdown_10`` the share of paths that fall by 10 % or more
    from an earlier high. The paths are the same on every run.
    """
    latest = volatility.groupBy("underlying").agg(
        F.max("date").alias("date"), F.max_by("ewma_vol", "date").alias("ewma_vol")).where(
        "ewma_vol is not null")

    def simulate(batches):
        ends, falls = unit_paths(days, lam)
        tail = ends[:len(ends) // 20]
        for batch in batches:
            scale = batch.pop("ewma_vol").to_numpy("float64") / np.sqrt(252)
            limit = np.divide(-np.log(0.9), scale, out=np.full(len(scale), np.inf), where=scale > 0)
            yield batch.assign(
                var_95=-np.expm1(scale * ends[len(tail)]) + 0.0,
                es_95=[float(np.mean(-np.expm1(one * tail))) + 0.0 for one in scale],
                p_drawdown_10=1 - np.searchsorted(falls, limit) / len(falls))

    return latest.mapInPandas(simulate, "underlying string, date date, var_95 double, es_95 double, "
                                        "p_drawdown_10 double")

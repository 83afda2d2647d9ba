"""A linear volatility signal: forecast future realised volatility from
lagged volatility, the option term structure and recent events.

Features per (symbol, date), all known at the close of that date:
``hv_21``, ``hv_63``, ``ewma_vol``, the one-month at-the-money implied
volatility (``atm_iv_30``, with ``has_iv`` marking days that have one and
the feature set to ``hv_21`` otherwise) and ``recent_split`` (a split in the
last 21 calendar days). The target is the volatility realised over the next
21 returns.

Rows are split by time: dates up to the 70th percentile of the sample's
dates train, later dates test, so no test row precedes a training row. The
ridge fit uses sufficient statistics aggregated by Spark (a few sums per
feature pair); only that small matrix reaches the driver, where it is
solved. Scores are computed back in Spark.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.operators import option_analytics as oa
from ticksmith.operators import volatility as v

FEATURES = ["hv_21", "hv_63", "ewma_vol", "atm_iv_30", "has_iv", "recent_split"]


def signal_features(returns: DataFrame, term: DataFrame, splits: DataFrame,
                    horizon: int = 21) -> DataFrame:
    """(underlying, date, features..., target) for every symbol-day with all
    volatility features and a realised target."""
    hv = v.historical_volatility(returns, (21, 63))
    ewma = v.ewma_volatility(returns)
    iv = oa.one_month_atm_iv(term)
    ahead = Window.partitionBy("underlying").orderBy("date").rowsBetween(1, horizon)
    target = returns.select(
        "underlying", "date",
        F.when(F.count("ret").over(ahead) == horizon,
               F.sqrt(F.avg(F.col("ret") * F.col("ret")).over(ahead) * 252.0)).alias("target"))
    split_days = splits.select("underlying", F.col("date").alias("_split")).distinct()
    joined = (target.join(hv, ["underlying", "date"]).join(ewma, ["underlying", "date"])
              .join(iv, ["underlying", "date"], "left"))
    recent = (joined.select("underlying", "date").join(split_days, "underlying")
              .where(F.col("_split").between(F.date_sub("date", 21), F.col("date")))
              .select("underlying", "date").distinct().withColumn("recent_split", F.lit(1.0)))
    full = joined.join(recent, ["underlying", "date"], "left")
    return full.select(
        "underlying", "date", "hv_21", "hv_63", "ewma_vol",
        F.coalesce("atm_iv_30", "hv_21").alias("atm_iv_30"),
        F.col("atm_iv_30").isNotNull().cast("double").alias("has_iv"),
        F.coalesce("recent_split", F.lit(0.0)).alias("recent_split"),
        "target").dropna(subset=["hv_21", "hv_63", "ewma_vol", "target"])


def _design(names: list[str]) -> list[Column]:
    return [F.lit(1.0)] + [F.col(n) for n in names]


def fit_ridge(train: DataFrame, names: list[str], penalty: float = 1e-6) -> np.ndarray:
    """Ridge coefficients (intercept first) from Spark-aggregated cross
    products; the intercept is not penalised."""
    x = _design(names)
    k = len(x)
    sums = train.agg(*[F.sum(x[i] * x[j]).alias(f"xx_{i}_{j}") for i in range(k) for j in range(i, k)],
                     *[F.sum(x[i] * F.col("target")).alias(f"xy_{i}") for i in range(k)]).first()
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = sums[f"xx_{i}_{j}"] or 0.0
    xty = np.array([sums[f"xy_{i}"] or 0.0 for i in range(k)])
    n = max(xtx[0, 0], 1.0)
    reg = np.eye(k) * penalty * n
    reg[0, 0] = 0.0
    return np.linalg.lstsq(xtx + reg, xty, rcond=None)[0]


#: Sessions over which the target volatility is measured.
TARGET_SESSIONS = 21


def ml_volatility_signals(features: DataFrame, train_fraction: float = 0.7,
                          penalty: float = 1e-6) -> DataFrame:
    """In-sample and out-of-sample scores of the ridge signal, next to the
    naive forecast (``hv_21``), with the fitted coefficients."""
    cutoff = features.agg(F.percentile(F.unix_date("date"), train_fraction).alias("c")).first()["c"]
    if cutoff is None:
        return features.sparkSession.createDataFrame(
            [], "sample string, n long, rmse double, r2 double, baseline_rmse double, "
                "coefficients map<string,double>")
    labelled = features.withColumn(
        "sample", F.when(F.unix_date("date") <= F.lit(float(cutoff)), F.lit("train")).otherwise(F.lit("test")))
    # Targets of the last training dates reach into the test period, so these dates don't train.
    last = labelled.where(F.col("sample") == "train").select("date").distinct().orderBy(
        F.desc("date")).limit(TARGET_SESSIONS).agg(F.min("date").alias("d")).first()["d"]
    labelled = labelled.where((F.col("sample") == "test") | (F.col("date") < F.lit(last)))
    coef = fit_ridge(labelled.where(F.col("sample") == "train"), FEATURES, penalty)
    prediction = F.lit(float(coef[0]))
    for c, name in zip(coef[1:], FEATURES):
        prediction = prediction + F.lit(float(c)) * F.col(name)
    err = F.col("target") - prediction
    base = F.col("target") - F.col("hv_21")
    scored = labelled.select("sample", "target", err.alias("_e"), base.alias("_b"))
    coefficients = F.create_map(*[x for name, c in zip(["intercept"] + FEATURES, coef)
                                  for x in (F.lit(name), F.lit(float(c)))])
    sums = scored.groupBy("sample").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("_e") * F.col("_e")).alias("_sse"),
        F.sum(F.col("_b") * F.col("_b")).alias("_sbe"), F.sum("target").alias("_sy"),
        F.sum(F.col("target") * F.col("target")).alias("_syy"))
    total = F.col("_syy") - F.col("_sy") * F.col("_sy") / F.col("n")
    return sums.select(
        "sample", "n", F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"),
        F.when(total > 0, 1 - F.col("_sse") / total).alias("r2"),
        F.sqrt(F.col("_sbe") / F.col("n")).alias("baseline_rmse"), coefficients.alias("coefficients"))

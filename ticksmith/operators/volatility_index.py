"""A 30-day volatility index from option prices alone, without a pricing model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.schemas import SNAPSHOT_KEY

_EXPIRY_KEY = SNAPSHOT_KEY + ["expiry"]
TOLERANCE = 1e-6


def expiry_variances(clean: DataFrame) -> DataFrame:
    """Per snapshot and later expiry, the total variance until then that out-of-the-money options imply.

    The forward price comes from the strike at which call and put cost most nearly the
    same. Below it puts count, above it calls, each with its share of the strike range.
    ``variance`` is NULL without such a strike or with a single usable one.
    """
    price = (F.col("bid") + F.col("ask")) / 2
    strikes = clean.where((F.col("strike") > 0) & (F.col("expiry") > F.col("date")) & F.col("cp").isin("C", "P")) \
        .groupBy(*_EXPIRY_KEY, "strike").agg(F.max(F.when(F.col("cp") == "C", price)).alias("call"),
                                             F.max(F.when(F.col("cp") == "P", price)).alias("put"))
    chain = Window.partitionBy(*_EXPIRY_KEY)
    gap = F.col("call") - F.col("put")
    nearest = strikes.withColumn("_least", F.min(F.abs(gap)).over(chain)).withColumn("forward", F.min(F.when(
        F.abs(gap) <= F.col("_least") + TOLERANCE, F.struct("strike", (F.col("strike") + gap).alias("value")))).over(
        chain)["value"])
    centred = nearest.withColumn("centre", F.max(F.when(
        gap.isNotNull() & (F.col("strike") <= F.col("forward") + TOLERANCE), F.col("strike"))).over(chain))
    used = centred.withColumn("price", F.when(F.col("strike") < F.col("centre"), F.col("put")).when(
        F.col("strike") > F.col("centre"), F.col("call")).when(
        F.col("strike") == F.col("centre"), (F.col("call") + F.col("put")) / 2))
    # Unused strikes stay, so that their expiry does, but have no neighbours.
    place = Window.partitionBy(*_EXPIRY_KEY, F.col("price").isNull()).orderBy("strike")
    below = F.col("strike") - F.lag("strike").over(place)
    above = F.lead("strike").over(place) - F.col("strike")
    share = F.coalesce((below + above) / 2, below, above)
    parts = used.withColumn("_part", F.when(F.col("price").isNotNull(), F.col("price") * share / F.col("strike") ** 2))
    return parts.groupBy(*_EXPIRY_KEY).agg(
        (2 * F.sum("_part") - (F.max("forward") / F.max("centre") - 1) ** 2).alias("variance"))


def implied_volatility_index(clean: DataFrame, days: int = 30) -> DataFrame:
    """Per snapshot, the annual volatility implied for the next ``days`` days.

    Variance is interpolated between the last expiry within ``days`` and the first one
    beyond. The index is NULL where either is missing or the variance is negative.
    """
    ahead = F.datediff("expiry", "date")
    known = F.struct("expiry", "variance", ahead.alias("days"))
    has = F.col("variance").isNotNull()
    around = expiry_variances(clean).groupBy(*SNAPSHOT_KEY).agg(
        F.max(F.when(has & (ahead <= days), known)).alias("near"), F.min(F.when(has & (ahead > days), known)).alias("next"))
    slope = (F.col("next.variance") - F.col("near.variance")) / (F.col("next.days") - F.col("near.days"))
    variance = F.col("near.variance") + slope * (days - F.col("near.days"))
    return around.select("underlying", "date", F.col("near.expiry").alias("near_expiry"),
                         F.col("next.expiry").alias("next_expiry"),
                         F.when(variance >= 0, F.sqrt(variance * 365 / days)).alias("vol_index"))

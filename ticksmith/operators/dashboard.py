"""One row per symbol with its latest estimates for daily research."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from ticksmith.operators import forecasting as fc
from ticksmith.operators import volatility as v


def next_events(symbols: DataFrame, events: DataFrame, as_of: dt.date) -> DataFrame:
    """Each symbol's earliest event after ``as_of``, its own or a market-wide one.

    ``events`` holds normalised kinds; of events on one day the first kind in text order counts.
    """
    ahead = events.where(F.col("date") > F.lit(as_of)).groupBy("underlying").agg(
        F.min(F.struct(F.col("date").alias("next_event_date"), F.col("kind").alias("next_event"))).alias("event"))
    own = ahead.where("underlying is not null").withColumnRenamed("event", "_own")
    # All market-wide events come down to one row.
    market = ahead.where("underlying is null").select(F.lit(as_of).alias("_as_of"), F.col("event").alias("_market"))
    return symbols.select("underlying", F.lit(as_of).alias("_as_of")).join(own, "underlying", "left").join(
        market, "_as_of", "left").select("underlying", F.least("_own", "_market").alias("_next")).select(
        "underlying", "_next.next_event_date", "_next.next_event")


def research_dashboard(bars: DataFrame, returns: DataFrame, spread: DataFrame, events: DataFrame,
                       as_of: dt.date, index: str = "QIDX") -> DataFrame:
    """Latest close, volatility, correlation, regime, drawdown, implied-volatility gap and next event.

    ``bars`` are clean bars and ``returns`` their daily returns, ``spread`` the gaps between implied
    and historical volatility, ``events`` scheduled events. A symbol's date is that of its last bar
    on or before ``as_of``, however old; estimates that are missing on that date are null.
    """
    last = bars.where(F.col("date") <= F.lit(as_of)).groupBy("underlying").agg(
        F.max("date").alias("date"), F.max_by("close", "date").alias("close"), F.max("close").alias("_high"))
    drawdown = F.when(F.col("_high") > 0, F.col("close") / F.col("_high") - 1)
    implied = spread.where(F.col("date") <= F.lit(as_of)).groupBy("underlying").agg(F.max_by(
        F.struct(F.col("date").alias("iv_date"), "atm_iv_30", "spread"), "date").alias("_iv")).select(
        "underlying", "_iv.*")
    day = ["underlying", "date"]
    return (last.join(v.historical_volatility(returns, (21, 63), last), day, "left")
            .join(v.ewma_volatility(returns), day, "left")
            .join(v.rolling_correlation_to_index(returns, index, days=last), day, "left")
            .join(fc.volatility_regimes(returns, index).select("date", "vol_regime"), "date", "left")
            .join(implied, "underlying", "left")
            .join(next_events(last, events, as_of), "underlying", "left")
            .select("underlying", "date", "close", "hv_21", "hv_63", "ewma_vol", "corr_63", "vol_regime",
                    drawdown.alias("drawdown"), "iv_date", "atm_iv_30", "spread", "next_event_date",
                    "next_event"))

"""Checks on clean bar series: calendar gaps and extreme daily moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticksmith.operators.bars import returns_frame, simple_return
from ticksmith.operators.calendar import sessions_of
from ticksmith.operators.samples import or_empty, series_examples

_HOLE = T.StructType([
    T.StructField("date_after", T.DateType()), T.StructField("gap_days", T.IntegerType()),
    T.StructField("missing_sessions", T.IntegerType())])
_EXTREME = T.StructType([T.StructField("date", T.DateType()), T.StructField("ret", T.DoubleType())])


def spot_continuity(clean: DataFrame, days: DataFrame, max_daily_return: float = 0.2) -> DataFrame:
    """Per symbol: bar count, calendar holes (gap > 1 day, so weekends count)
    with the sessions really missing, and extreme daily returns, each with
    its first examples (5 holes, 6 returns).

    One shuffle on the symbol: the step window, the example numbering and
    the final aggregation share that partitioning.
    """
    dated = clean.select("underlying", "date", "close").join(
        F.broadcast(sessions_of(days)), "date", "left")
    window = Window.partitionBy("underlying").orderBy("date")
    steps = dated.select(
        "underlying", "date",
        F.datediff("date", F.lag("date").over(window)).alias("gap_days"),
        (F.col("session_no") - F.lag("session_no").over(window) - 1).cast("int")
        .alias("missing_sessions"),
        (F.try_divide(F.col("close"), F.lag("close").over(window)) - 1).alias("ret"))
    flagged = steps.withColumns({
        "_hole": F.coalesce(F.col("gap_days") > 1, F.lit(False)),
        "_extreme": F.coalesce(F.abs(F.col("ret")) > max_daily_return, F.lit(False))})
    summary = series_examples(flagged, ["underlying"], ["date"], [
        ("_hole", 5, {"date_after": "date", "gap_days": "gap_days",
                      "missing_sessions": "missing_sessions"}, "holes_example", "n_holes"),
        ("_extreme", 6, {"date": "date", "ret": "ret"}, "extreme_examples", "n_extreme_returns")],
        extra=[F.count(F.lit(1)).alias("n_rows")])
    return summary.select(
        "underlying", "n_rows", "n_holes", or_empty("holes_example", _HOLE).alias("holes_example"),
        "n_extreme_returns", or_empty("extreme_examples", _EXTREME).alias("extreme_examples"))


def extreme_moves(clean: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Every clean close-to-close move larger than ``threshold`` either way."""
    framed = returns_frame(clean.select("underlying", "date", "close"))
    moves = framed.select("underlying", "date", "prev_date", simple_return().alias("ret"))
    return moves.where(F.abs(F.col("ret")) > threshold)


def daily_log_returns(clean: DataFrame) -> DataFrame:
    """ln(close / previous close) per clean bar after each symbol's first;
    NULL when either close is NULL or not positive."""
    framed = returns_frame(clean.select("underlying", "date", "close"))
    valid = (F.col("close") > 0) & (F.col("prev_close") > 0)
    return (framed.where(F.col("prev_date").isNotNull())
            .select("underlying", "date",
                    F.when(valid, F.log(F.col("close") / F.col("prev_close"))).alias("ret")))

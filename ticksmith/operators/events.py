"""Event studies: returns, volatility and drawdown around dated events.

An event is ``(event_id, underlying, date, kind)``; a NULL underlying means
market-wide, and such an event applies to every symbol with a return on
its day. Each event is placed on the symbol's first return on or after its
date (an as-of lookup over one timeline per symbol), and its window of
session offsets is generated and matched to the returns by an equi-join on
(symbol, row number), so no range join or cross product is built. Abnormal
returns subtract the index's return on the same date; the index series has
one row per date and is broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _numbered(returns: DataFrame) -> DataFrame:
    return returns.withColumn("_rn", F.row_number().over(
        Window.partitionBy("underlying").orderBy("date")))


def event_impact(returns: DataFrame, events: DataFrame, index: str = "QIDX", pre: int = 21,
                 post: int = 21, car_days: int = 5) -> DataFrame:
    """Per event and symbol: cumulative abnormal return over ``[-car_days,
    +car_days]`` sessions, annualised volatility over the ``pre`` sessions
    before and the ``post`` sessions after, their change, and the largest
    drawdown of the cumulative return path over ``[0, post]``."""
    numbered = _numbered(returns)
    symbol_events = events.where(F.col("underlying").isNotNull()).select(
        "event_id", "underlying", F.col("date").alias("event_date"), "kind")
    market_events = (events.where(F.col("underlying").isNull())
                     .select("event_id", F.col("date").alias("event_date"), "kind",
                             F.explode(F.sequence("date", F.date_add("date", 7))).alias("date")))
    # A market event concerns the symbols traded on its day or, if closed, the next trading day.
    trading_days = numbered.select("date").distinct()
    effective = market_events.join(trading_days, "date").groupBy("event_id", "event_date", "kind").agg(
        F.min("date").alias("date"))
    market_events = effective.join(numbered.select("underlying", "date"), "date")
    placed_on = symbol_events.unionByName(market_events.select(
        "event_id", "underlying", "event_date", "kind"))
    timeline = (numbered.select("underlying", "date", "_rn", F.lit(None).cast("long").alias("event_id"),
                                F.lit(None).cast("string").alias("kind"), F.lit(1).alias("_k"))
                .unionByName(placed_on.select("underlying", F.col("event_date").alias("date"),
                                              F.lit(None).cast("int").alias("_rn"), "event_id",
                                              "kind", F.lit(0).alias("_k"))))
    ahead = (Window.partitionBy("underlying").orderBy("date", "_k")
             .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    anchored = (timeline.withColumns({
        "_anchor": F.first("_rn", ignorenulls=True).over(ahead),
        "day0": F.first(F.when(F.col("_k") == 1, F.col("date")), ignorenulls=True).over(ahead)})
                .where((F.col("_k") == 0) & F.col("_anchor").isNotNull())
                .select("event_id", "underlying", F.col("date").alias("event_date"), "kind", "_anchor", "day0"))
    offsets = anchored.select("*", F.explode(F.sequence(F.lit(-pre), F.lit(post))).alias("offset"))
    window_rows = offsets.withColumn("_rn", F.col("_anchor") + F.col("offset")).join(
        numbered.select("underlying", "_rn", "date", "ret"), ["underlying", "_rn"])
    idx = returns.where((F.col("underlying") == index) & F.col("ret").isNotNull()).select(
        "date", F.col("ret").alias("_idx"))
    with_abn = window_rows.join(idx, "date", "left").withColumn(
        "abnormal", F.col("ret") - F.col("_idx"))
    path = Window.partitionBy("event_id", "underlying").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    after = F.col("offset") >= 0
    pathed = with_abn.withColumn("_cum", F.sum(F.when(after, F.col("ret"))).over(path)).withColumn(
        "_peak", F.greatest(F.lit(0.0), F.max(F.when(after, F.col("_cum"))).over(path)))
    annual = math.sqrt(252)
    result = pathed.groupBy("event_id", "underlying", "event_date", "kind", "day0").agg(
        F.sum(F.when(F.col("offset").between(-car_days, car_days), F.col("abnormal"))).alias("car"),
        (F.stddev_samp(F.when(F.col("offset") < 0, F.col("ret"))) * annual).alias("vol_before"),
        (F.stddev_samp(F.when(F.col("offset") > 0, F.col("ret"))) * annual).alias("vol_after"),
        F.min(F.when(after, F.exp(F.col("_cum") - F.col("_peak")) - 1)).alias("max_drawdown_after"),
        F.count_if(F.col("offset").between(-car_days, car_days) & F.col("ret").isNotNull()).alias("n_car_days"))
    return result.select("event_id", "underlying", "event_date", "kind", "day0", "car", "n_car_days",
                         "vol_before", "vol_after",
                         (F.col("vol_after") - F.col("vol_before")).alias("vol_change"),
                         F.least(F.lit(0.0), F.col("max_drawdown_after")).alias("max_drawdown_after"))


def scheduled_events(calendar: DataFrame) -> DataFrame:
    """Macro events and earnings, each once: kinds are upper-cased and stripped of white
    space, and an event listed repeatedly keeps its smallest id."""
    kind = F.upper(F.regexp_replace("kind", r"^\s+|\s+$", ""))
    return calendar.groupBy("underlying", "date", kind.alias("kind")).agg(
        F.min("event_id").alias("event_id")).select("event_id", "underlying", "date", "kind")


def event_reactions(impact: DataFrame, returns: DataFrame, days: int = 5) -> DataFrame:
    """Per kind of event and symbol: how far and how fast prices move.

    A level is the absolute cumulative return from the event's first session to one up to
    ``days`` later. An event's magnitude is its highest level, its delay the first session
    with at least half of that. Events lacking one of the returns are left out.
    ``magnitude_rank`` counts the symbols with a higher mean magnitude for the same kind, from 1.
    """
    ahead = Window.partitionBy("underlying").orderBy("date")
    steps = [F.lead("ret", k).over(ahead) if k else F.col("ret") for k in range(days + 1)]
    moves = returns.select("underlying", F.col("date").alias("day0"), *[
        step.alias(f"_r{k}") for k, step in enumerate(steps)]).dropna()
    levels = F.array(*[F.abs(sum((F.col(f"_r{j}") for j in range(1, k + 1)), F.col("_r0")))
                       for k in range(days + 1)])
    found = impact.join(moves.select("underlying", "day0", levels.alias("_levels")), ["underlying", "day0"])
    half = F.array_max("_levels") / 2
    delay = F.array_position(F.transform("_levels", lambda level: level >= half), True) - 1
    means = found.select("kind", "underlying", F.array_max("_levels").alias("_magnitude"),
                         delay.alias("_delay")).groupBy("kind", "underlying").agg(
        F.count(F.lit(1)).alias("n_events"), F.avg("_magnitude").alias("mean_magnitude"),
        F.avg("_delay").alias("mean_delay"))
    return means.withColumn("magnitude_rank", F.rank().over(
        Window.partitionBy("kind").orderBy(F.desc("mean_magnitude"))).cast("long"))


def _nearest_bars(days: DataFrame, bars: DataFrame) -> DataFrame:
    """Each (underlying, day) with the last bar up to that day and the first one from it on."""
    bar = F.struct("date", "close", F.lag("close").over(
        Window.partitionBy("underlying").orderBy("date")).alias("previous"))
    placed = bars.select("underlying", F.col("date").alias("day"), bar.alias("bar"))
    wanted = days.select("underlying", "day").distinct().withColumn("_asked", F.lit(True))
    symbol = Window.partitionBy("underlying")
    until, back = (symbol.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
                   for order in (F.asc("day"), F.desc("day")))
    return placed.unionByName(wanted, allowMissingColumns=True).withColumns({
        "before": F.last("bar", ignorenulls=True).over(until),
        "after": F.last("bar", ignorenulls=True).over(back)}).where("_asked").drop("bar", "_asked")


def _move(later: Column, earlier: Column) -> Column:
    return F.when((later > 0) & (earlier > 0), F.abs(later / earlier - 1))


def event_implied_move(events: DataFrame, bars: DataFrame, clean: DataFrame) -> DataFrame:
    """Per event and symbol, the move that a straddle priced in beforehand and the moves that followed.

    ``events`` come from ``scheduled_events``; those without a symbol concern every symbol with
    clean ``bars``. The straddle is that of the last snapshot before the event's first session
    which lists a call and a put of one strike expiring no earlier: the first such expiry, the
    strike nearest spot. ``expiry_move`` runs from the snapshot to that expiry.
    """
    symbols = bars.select("underlying").distinct()
    dated = events.select("kind", F.col("date").alias("event_date"), "underlying")
    # Every market event has a row per symbol in the result; the calendar bounds their number.
    market = dated.where("underlying is null").drop("underlying").distinct().join(symbols)
    concerned = dated.where("underlying is not null").unionByName(market).distinct().withColumn("day", F.col("event_date"))
    first = F.col("after.date").alias("day0")
    placed = concerned.join(_nearest_bars(concerned, bars), ["underlying", "day"]).where("after is not null").select(
        "kind", "event_date", "underlying", first, _move(F.col("after.close"), F.col("after.previous")).alias("event_move"))

    mid = (F.col("bid") + F.col("ask")) / 2
    pairs = clean.where((F.col("spot") > 0) & F.col("cp").isin("C", "P")).groupBy(
        "underlying", "date", "expiry", "strike").agg(
        F.max("spot").alias("spot"), (F.max(F.when(F.col("cp") == "C", mid)) + F.max(
            F.when(F.col("cp") == "P", mid))).alias("cost")).where("cost is not null")
    straddles = pairs.groupBy("underlying", F.col("date").alias("snapshot_date"), "expiry").agg(F.min(F.struct(
        F.abs(F.col("strike") - F.col("spot")), "strike", (F.col("cost") / F.col("spot")).alias("implied_move"))).alias("best"))
    days = placed.select("underlying", "day0").distinct()
    chosen = straddles.join(days, "underlying").where("snapshot_date < day0 and expiry >= day0").groupBy(
        "underlying", "day0").agg(F.min(F.struct((-F.unix_date("snapshot_date")).alias("age"), "expiry", "snapshot_date",
                                                 "best.strike", "best.implied_move")).alias("s")).select(
        "underlying", "day0", "s.snapshot_date", "s.expiry", "s.strike", "s.implied_move")
    at_expiry = _nearest_bars(chosen.withColumn("day", F.col("expiry")), bars).where("after is not null").select(
        "underlying", F.col("day").alias("expiry"), F.col("before.close").alias("_last"))
    at_snapshot = bars.select("underlying", F.col("date").alias("snapshot_date"), F.col("close").alias("_first"))
    return placed.join(chosen, ["underlying", "day0"]).join(at_expiry, ["underlying", "expiry"], "left").join(
        at_snapshot, ["underlying", "snapshot_date"], "left").select(
        "kind", "event_date", "underlying", "day0", "snapshot_date", "expiry", "strike", "implied_move", "event_move",
        _move(F.col("_last"), F.col("_first")).alias("expiry_move"))

"""Daily bar cleaning: calendar alignment, gates, split adjustment, audits.

Partitioning. Per-symbol windows (``partitionBy('underlying').orderBy('date')``)
hold one row per trading day of one symbol, so a window group is bounded by
the length of the calendar (about 252 rows a year), not by the size of the
data set: a hot symbol has a longer history, never more rows per day. The
calendar itself is a broadcast dimension of bounded size (see
``ticksmith.operators.calendar``). Gate statistics are hash aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticksmith.functions import nan_to_null, safe_ratio
from ticksmith.operators.calendar import sessions_of
from ticksmith.operators.samples import first_in_series, or_empty, series_examples
from ticksmith.schemas import BAR_COLUMNS, BAR_VALUE_COLUMNS, PRICE_COLUMNS

_BAR_DOUBLES = ["open", "high", "low", "close", "adj_close"]


def _by_symbol():
    return Window.partitionBy("underlying")


def _from_here_on():
    """A timeline row and all later ones; a split comes before the bar of its date.

    Read from the end, so that the frame only grows: Spark aggregates a frame that shrinks
    anew for every row.
    """
    return (Window.partitionBy("underlying").orderBy(F.col("date").desc(), F.col("_kind").desc())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def scrub_bars(bars: DataFrame) -> DataFrame:
    """Bars with NaN turned into NULL in every price column."""
    return bars.select(*[nan_to_null(c).alias(c) if c in _BAR_DOUBLES else F.col(c)
                         for c in BAR_COLUMNS])


def date_bounds(bars: DataFrame) -> DataFrame:
    """First and last date and row count of each symbol's raw series."""
    return bars.groupBy("underlying").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"))


def duplicate_key_report(bars: DataFrame) -> DataFrame:
    """Symbol-dates with more than one bar, and whether the repeats are identical.

    Rows are grouped by every column first (grouping treats NULL = NULL and
    NaN = NaN), so ``identical`` means exactly one distinct variant.
    """
    variants = bars.groupBy("underlying", "date", *BAR_VALUE_COLUMNS).agg(
        F.count(F.lit(1)).alias("_copies"))
    per_day = variants.groupBy("underlying", "date").agg(
        F.sum("_copies").alias("n"), F.count(F.lit(1)).alias("_variants"))
    return per_day.where(F.col("n") > 1).select(
        "underlying", "date", F.col("n").cast("long").alias("n"),
        (F.col("_variants") == 1).alias("identical"))


def session_grid(bars: DataFrame, days: DataFrame) -> DataFrame:
    """(underlying, date, session_no): every session between each symbol's
    first and last bar date. Generated per symbol from its bounds and matched
    to the broadcast calendar by an equi-join (linear in the output)."""
    bounds = bars.groupBy("underlying").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    grid = bounds.select("underlying", F.explode(F.sequence("_lo", "_hi")).alias("date"))
    return grid.join(F.broadcast(sessions_of(days)), "date")


def align_to_calendar(bars: DataFrame, days: DataFrame) -> DataFrame:
    """Raw bars re-indexed onto the sessions within each symbol's bounds.

    A session without a bar gives one row of NULL values; repeated bars stay
    repeated; off-session bars disappear. Nothing is filled.
    """
    grid = session_grid(bars, days)
    return grid.join(scrub_bars(bars), ["underlying", "date"], "left").select(*BAR_COLUMNS)


def _session_health(bars: DataFrame, days: DataFrame) -> DataFrame:
    """Per symbol-session: whether it has a bar and whether any bar of it
    lacks a price (``_null_<field>`` per price field)."""
    marked = scrub_bars(bars).withColumn("_has_bar", F.lit(True))
    aligned = session_grid(bars, days).join(marked, ["underlying", "date"], "left")
    return aligned.groupBy("underlying", "date").agg(
        F.max(F.coalesce("_has_bar", F.lit(False))).alias("_has_bar"),
        *[F.max(F.col(c).isNull()).alias(f"_null_{c}") for c in PRICE_COLUMNS])


def missing_price_report(bars: DataFrame, days: DataFrame) -> DataFrame:
    """Per symbol and price field: sessions lacking that price after alignment,
    with the first 8 such dates."""
    found = series_examples(
        _session_health(bars, days), ["underlying"], ["date"],
        [(f"_null_{c}", 8, {"date": "date"}, f"_dates_{c}", f"_n_{c}") for c in PRICE_COLUMNS])
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"_n_{c}").alias("n_missing"),
                                F.col(f"_dates_{c}")["date"].alias("sample_dates")) for c in PRICE_COLUMNS])
    return found.select("underlying", F.explode(fields).alias("_found")).select("underlying", "_found.*").where(
        "n_missing > 0")


def within_bounds(bars: DataFrame, start=None, end=None) -> DataFrame:
    """Bars dated within explicit ``[start, end]`` bounds (either may be None)."""
    if start is not None:
        bars = bars.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        bars = bars.where(F.col("date") <= F.lit(end).cast("date"))
    return bars


def gate_statistics(bars: DataFrame, days: DataFrame, start=None, end=None) -> DataFrame:
    """Per symbol: repeated dates, missing sessions and sessions with a NULL price.

    Two hash aggregations (per symbol-day, then per symbol) and lookups in
    the broadcast day calendar; no per-session grid is materialised. The
    sessions within a symbol's bounds come from the calendar's running
    session count, and those without a bar are the rest. Bounds are each
    symbol's first and last bar date, or the explicit ``start`` and ``end``
    when given, so missing sessions at either end are seen too.
    """
    s = scrub_bars(within_bounds(bars, start, end))
    null_price = F.greatest(*[F.col(c).isNull() for c in PRICE_COLUMNS])
    per_day = s.groupBy("underlying", "date").agg(
        F.count(F.lit(1)).alias("_n"), F.max(null_price).alias("_null_price"))
    flags = days.select("date", "is_session", "sessions_to_date")
    dated = per_day.join(F.broadcast(flags), "date", "left").withColumn(
        "is_session", F.coalesce("is_session", F.lit(False)))
    lo_bound = F.lit(start).cast("date") if start is not None else F.min("date")
    hi_bound = F.lit(end).cast("date") if end is not None else F.max("date")
    per_symbol = dated.groupBy("underlying").agg(
        lo_bound.alias("_lo"), hi_bound.alias("_hi"),
        F.count_if(F.col("_n") > 1).alias("n_duplicate_dates"),
        F.count_if("is_session").alias("_session_days"),
        F.count_if(F.col("is_session") & F.col("_null_price")).alias("n_null_price_sessions"))
    lo = flags.select(F.col("date").alias("_lo"), F.col("is_session").alias("_lo_session"),
                      F.col("sessions_to_date").alias("_lo_count"))
    hi = flags.select(F.col("date").alias("_hi"), F.col("sessions_to_date").alias("_hi_count"))
    bounded = per_symbol.join(F.broadcast(lo), "_lo", "left").join(F.broadcast(hi), "_hi", "left")
    in_bounds = (F.col("_hi_count") - F.col("_lo_count")
                 + F.col("_lo_session").cast("int"))
    zero = F.lit(0).cast("long")
    return bounded.select(
        "underlying", F.col("n_duplicate_dates").cast("long").alias("n_duplicate_dates"),
        F.coalesce((in_bounds - F.col("_session_days")).cast("long"), zero).alias("n_missing_sessions"),
        F.col("n_null_price_sessions").cast("long").alias("n_null_price_sessions"))


def bar_quarantine(bars: DataFrame, days: DataFrame, start=None, end=None) -> DataFrame:
    """Symbols failing the clean-bar gates, with the reason and defect sizes."""
    stats = gate_statistics(bars, days, start, end)
    failing = stats.where((F.col("n_duplicate_dates") > 0) | (F.col("n_missing_sessions") > 0)
                          | (F.col("n_null_price_sessions") > 0))
    return failing.select(
        "underlying",
        F.when(F.col("n_duplicate_dates") > 0, F.lit("duplicate_dates"))
         .otherwise(F.lit("missing_prices")).alias("reason"),
        "n_duplicate_dates", "n_missing_sessions", "n_null_price_sessions")


_SAMPLE_MISMATCH = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()), T.StructField("diff", T.DoubleType())])


def adj_close_audit(bars: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Per symbol: raw bars whose provider adjusted close differs from the
    close by more than ``tolerance``, with the first 8 examples. Never fatal."""
    s = scrub_bars(bars)
    mismatch = (F.col("close").isNotNull() & F.col("adj_close").isNotNull()
                & (F.abs(F.col("adj_close") - F.col("close")) > tolerance))
    audited = first_in_series(
        s.withColumn("_hit", mismatch), ["underlying"], ["date", "close", "adj_close"], "_hit", 8,
        {"date": "date", "close": "close", "adj_close": "adj_close",
         "diff": F.col("adj_close") - F.col("close")}, "sample_mismatches", "n_mismatches")
    return audited.select(
        "underlying", F.lit(True).alias("present"), "n_mismatches",
        or_empty("sample_mismatches", _SAMPLE_MISMATCH).alias("sample_mismatches"))


def session_bar_dates(bars: DataFrame, days: DataFrame) -> DataFrame:
    """Distinct (underlying, date, session_no) of bars dated on a session."""
    return (bars.select("underlying", "date").distinct()
            .join(F.broadcast(sessions_of(days)), "date"))


def align_splits(splits: DataFrame, bars: DataFrame, days: DataFrame) -> DataFrame:
    """Assign each distinct split to the bar it takes effect on.

    That is the symbol's first session bar on or after the split date, else
    its last session bar (``clamped``). Computed as an as-of lookup over one
    per-symbol timeline of splits and candidate bars, ordered by date with
    splits before bars on the same date, so no range join is needed.
    """
    candidates = session_bar_dates(bars, days).select("underlying", "date")
    distinct_splits = splits.select("underlying", "date", "ratio").distinct()
    timeline = (distinct_splits.select("underlying", "date", F.lit(0).alias("_kind"), "ratio")
                .unionByName(candidates.select("underlying", "date", F.lit(1).alias("_kind"),
                                               F.lit(None).cast("double").alias("ratio"))))
    bar_date = F.when(F.col("_kind") == 1, F.col("date"))
    located = timeline.select(
        "underlying", "date", "_kind", "ratio",
        F.min(bar_date).over(_from_here_on()).alias("_next"),
        F.max(bar_date).over(_by_symbol()).alias("_last"))
    return located.where(F.col("_kind") == 0).select(
        "underlying", F.col("date").alias("split_date"), "ratio",
        F.coalesce("_next", "_last").alias("bar_date"),
        F.when(F.col("_last").isNotNull(), F.col("_next").isNull()).alias("clamped"))


def adjust_for_splits(bars: DataFrame, splits: DataFrame, mode: str = "backward") -> DataFrame:
    """Divide open, high, low and close by a running product of split ratios.

    ``bars`` must hold one session bar per date and symbol. Each distinct
    split takes effect on the first bar on or after its date, else (after the
    last bar) it is clamped. ``backward``: a bar's factor multiplies the
    splits taking effect on later bars, including clamped ones, so history
    is restated in today's share count. ``forward``: the splits taking
    effect on this bar or earlier ones, a clamped split on the last bar. A
    zero factor gives NULL prices; volume is untouched. ``adj_close`` is the
    provider column when the symbol has any non-NULL value, else the
    adjusted close when the symbol has a split, else NULL.

    Split alignment and the running product share one per-symbol timeline
    of bars and splits: one shuffle on the symbol, then two sorts.
    """
    return _adjusted(_timeline(bars, splits), mode)


def _timeline(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Bars (``_kind`` 1) and distinct splits (``_kind`` 0) in one table."""
    split_rows = splits.select("underlying", "date", "ratio").distinct().withColumn("_kind", F.lit(0))
    return bars.withColumn("_kind", F.lit(1)).unionByName(split_rows, allowMissingColumns=True)


def _adjusted(timeline: DataFrame, mode: str) -> DataFrame:
    """The bars of a timeline with their prices adjusted, as ``adjust_for_splits`` says."""
    if mode not in ("backward", "forward"):
        raise ValueError("mode must be 'backward' or 'forward'")
    is_bar = F.col("_kind") == 1
    located = timeline.select(
        "*", F.min(F.when(is_bar, F.col("date"))).over(_from_here_on()).alias("_next"),
        F.max(F.when(is_bar, F.col("date"))).over(_by_symbol()).alias("_last"),
        (F.count("adj_close").over(_by_symbol()) > 0).alias("_has_adj"),
        F.max(~is_bar).over(_by_symbol()).alias("_has_split"))
    if mode == "backward":
        effective = F.when(is_bar, F.col("date")).otherwise(F.coalesce("_next", "date"))
        # Later dates first; on one date the bar precedes the split it must not see.
        order = [F.col("_effective").desc(), F.col("_kind").desc()]
    else:
        effective = F.when(is_bar, F.col("date")).otherwise(F.coalesce("_next", "_last"))
        order = [F.col("_effective").asc(), F.col("_kind").asc()]
    running = (Window.partitionBy("underlying").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    factored = located.withColumn("_effective", effective).withColumn(
        "_factor", F.coalesce(F.product("ratio").over(running), F.lit(1.0)))
    bars_only = factored.where(is_bar)
    adjusted = {c: safe_ratio(c, "_factor") for c in PRICE_COLUMNS}
    adj_close = (F.when(F.col("_has_adj"), F.col("adj_close"))
                 .when(F.col("_has_split"), adjusted["close"]))
    return bars_only.select("underlying", "date", *[adjusted[c].alias(c) for c in PRICE_COLUMNS],
                            adj_close.alias("adj_close"), "volume")


def _passing_gates(timeline: DataFrame) -> DataFrame:
    """The timeline without symbols that ``bar_quarantine`` rejects and without off-session bars.

    Bars carry ``is_session`` and ``sessions_to_date`` of their day. All checks are windows
    over a symbol's rows, so they share the shuffle of the split adjustment.
    """
    is_bar, in_session = F.col("_kind") == 1, F.coalesce("is_session", F.lit(False))
    entry, symbol = F.struct("_kind", "date"), _by_symbol()
    repeated = is_bar & (F.lag(entry).over(symbol.orderBy("_kind", "date")) == entry)
    marked = timeline.withColumn("_repeated", F.coalesce(repeated, F.lit(False)))
    earlier = F.col("sessions_to_date") - F.col("is_session").cast("int")
    first = F.min(F.when(is_bar, F.struct("date", earlier.alias("n")))).over(symbol)["n"]
    last = F.max(F.when(is_bar, F.struct("date", F.col("sessions_to_date").alias("n")))).over(symbol)["n"]
    null_price = F.greatest(*[F.col(c).isNull() for c in PRICE_COLUMNS])
    # Sessions within the bounds of which the calendar knows, less those with a bar.
    missing = F.coalesce(last - first - F.count_if(is_bar & in_session).over(symbol), F.lit(0))
    failed = F.max(F.col("_repeated") | is_bar & in_session & null_price).over(symbol) | (missing > 0)
    return marked.withColumn("_failed", failed).where(~F.col("_failed") & (in_session | ~is_bar)).drop(
        "_repeated", "_failed")


def clean_bars(bars: DataFrame, splits: DataFrame, days: DataFrame,
               mode: str = "backward", start=None, end=None) -> DataFrame:
    """Aligned, gated and split-adjusted bars of every accepted symbol.

    Symbols with a repeated date, a missing session or a session with a NULL
    price are left out (see ``bar_quarantine``). Accepted symbols have exactly
    one bar per session within their bounds, so alignment reduces to keeping
    session-dated bars. Explicit ``start`` and ``end`` bound every symbol
    instead of its own first and last bar.

    Gates and split adjustment are windows over one timeline per symbol: one
    scan of the bars and one shuffle. With explicit bounds, rejected symbols
    are looked up in the quarantine instead.
    """
    known = scrub_bars(within_bounds(bars, start, end)).join(
        F.broadcast(days.select("date", "is_session", "sessions_to_date")), "date", "left")
    if start is None and end is None:
        return _adjusted(_passing_gates(_timeline(known, splits)), mode).select(*BAR_COLUMNS)
    rejected = bar_quarantine(bars, days, start, end).select("underlying")
    accepted = known.where("is_session").join(rejected, "underlying", "left_anti")
    return adjust_for_splits(accepted.select(*BAR_COLUMNS), splits, mode).select(*BAR_COLUMNS)


def bar_manifest(clean: DataFrame) -> DataFrame:
    """Per cleaned symbol: rows written, columns, first and last date."""
    cols = F.array(*[F.lit(c) for c in BAR_VALUE_COLUMNS])
    return clean.groupBy("underlying").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("min_date"),
        F.max("date").alias("max_date")).select(
        "underlying", "rows", cols.alias("cols"), "min_date", "max_date")


def session_gaps(bars: DataFrame, days: DataFrame) -> DataFrame:
    """Consecutive session-dated bars with exchange sessions missing between them."""
    dated = session_bar_dates(bars, days)
    window = Window.partitionBy("underlying").orderBy("date")
    paired = dated.select(
        "underlying", F.lag("date").over(window).alias("date_before"),
        F.col("date").alias("date_after"),
        (F.col("session_no") - F.lag("session_no").over(window) - 1).alias("missing_sessions"))
    return paired.where(F.col("missing_sessions") > 0).select(
        "underlying", "date_before", "date_after",
        F.datediff("date_after", "date_before").alias("gap_days"),
        F.col("missing_sessions").cast("int").alias("missing_sessions"))


def returns_frame(clean: DataFrame) -> DataFrame:
    """Clean bars with the previous clean bar's date and close per symbol."""
    window = Window.partitionBy("underlying").orderBy("date")
    return clean.select("*", F.lag("date").over(window).alias("prev_date"),
                        F.lag("close").over(window).alias("prev_close"))


def simple_return() -> Column:
    """close / previous close - 1; NULL when either is NULL or the previous is 0."""
    return F.try_divide(F.col("close"), F.col("prev_close")) - 1


def total_return_bars(clean: DataFrame, rounding: float = 1e-4) -> DataFrame:
    """Clean bars scaled to the adjusted close, with the cash dividends that it contains.

    A dividend, in the clean prices' unit, is what the adjusted return since the last usable
    row earns beyond the price move; less than ``rounding`` of the price counts as 0. Rows whose
    clean or adjusted close isn't positive keep their volume alone.
    """
    usable = (F.col("close") > 0) & (F.col("adj_close") > 0)
    before = Window.partitionBy("underlying").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    rows = clean.withColumn("_last", F.last(F.when(usable, F.struct("close", "adj_close")), ignorenulls=True).over(before))
    paid = F.col("_last.close") * F.col("adj_close") / F.col("_last.adj_close") - F.col("close")
    dividend = F.when(paid >= rounding * F.col("_last.close"), paid).otherwise(0.0)
    scaled = [F.when(usable, F.col(c) * F.col("adj_close") / F.col("close")).alias(c) for c in ("open", "high", "low")]
    return rows.select("underlying", "date", *scaled, F.when(usable, F.col("adj_close")).alias("close"), "volume",
                       F.when(usable, dividend).alias("dividend"))

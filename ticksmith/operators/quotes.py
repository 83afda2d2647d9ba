"""Option quote cleaning: bad-quote filter, contract dedupe, spot and moneyness.

Shuffle layout. The dedupe windows partition by the full contract key
``(underlying, date, expiry, cp, strike)``, which is fine-grained even for
the hot index chains, so no task receives a whole snapshot. Per-snapshot
counts are hash aggregations with map-side partial aggregation. The spot
lookup is one row per (underlying, date) bar, joined on the snapshot key:
Spark broadcasts it when its measured size is under the broadcast threshold
(checked again at runtime by adaptive execution) and otherwise uses a
sort-merge join whose skewed snapshot partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ticksmith.functions import nan_to_null, normalize_side, safe_ratio
from ticksmith.schemas import CLEAN_QUOTE_COLUMNS, RAW_QUOTE_COLUMNS, SNAPSHOT_KEY

_QUOTE_DOUBLES = ["strike", "bid", "ask", "mid", "implied_vol"]
_CONTRACT = ["underlying", "date", "expiry", "cp", "strike"]


def scrub_quotes(quotes: DataFrame) -> DataFrame:
    """Raw quotes with NaN turned into NULL in every double column."""
    return quotes.select(*[nan_to_null(c).alias(c) if c in _QUOTE_DOUBLES else F.col(c)
                           for c in RAW_QUOTE_COLUMNS])


def liquidity_test() -> Column:
    """``volume <> 0 OR open_interest <> 0`` under SQL three-valued logic."""
    return (F.col("volume") != 0) | (F.col("open_interest") != 0)


def price_test() -> Column:
    """Both sides positive and not crossed (``bid = ask`` passes)."""
    return (F.col("bid") > 0) & (F.col("ask") > 0) & (F.col("bid") <= F.col("ask"))


def quote_test() -> Column:
    """True only when every quote rule holds; a NULL anywhere drops the row."""
    return F.coalesce(price_test() & liquidity_test(), F.lit(False))


def with_rule_flags(quotes: DataFrame) -> DataFrame:
    """Add one boolean per cleaning rule to scrubbed quotes. Reasons overlap."""
    return quotes.withColumns({
        "bid_le_zero": F.coalesce(F.col("bid") <= 0, F.lit(True)),
        "ask_le_zero": F.coalesce(F.col("ask") <= 0, F.lit(True)),
        "bid_gt_ask": F.coalesce(F.col("bid") > F.col("ask"), F.lit(False)),
        "zero_vol_oi": F.coalesce((F.col("volume") == 0) & (F.col("open_interest") == 0),
                                  F.lit(False)),
        "null_liquidity": liquidity_test().isNull(),
        "passes": quote_test(),
    })


def filter_bad_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with positive, uncrossed sides and some known liquidity.

    NaN becomes NULL first, so a NaN side fails like a missing one.
    Duplicates are kept; all columns pass through.
    """
    return scrub_quotes(quotes).where(price_test() & liquidity_test())


def normalize_contracts(quotes: DataFrame) -> DataFrame:
    """Drop NULL strikes, normalise the side and store NULL open interest as 0."""
    return (quotes.where(F.col("strike").isNotNull())
            .withColumns({"cp": normalize_side("cp"),
                          "open_interest": F.coalesce(F.col("open_interest"), F.lit(0).cast("long"))}))


def first_in(window: WindowSpec) -> Column:
    """True for the first row of each group.

    Unlike ``row_number() = 1``, this sorts rows only after they are divided by group. Spark would
    otherwise sort all that each task reads, although nearly every contract has one row.
    """
    return F.lag(F.lit(True)).over(window).isNull()


def _best_of_contract() -> WindowSpec:
    return Window.partitionBy(*_CONTRACT).orderBy(F.col("open_interest").desc(), F.col("source_seq").asc())


def dedupe_highest_open_interest(quotes: DataFrame) -> DataFrame:
    """One row per contract: highest open interest, ties to the earlier arrival."""
    return quotes.withColumn("_best", first_in(_best_of_contract())).where("_best").drop("_best")


def spot_by_snapshot(bars: DataFrame) -> DataFrame:
    """(underlying, date, spot): the close when the day's bars agree on exactly
    one distinct non-NULL, non-NaN close, else NULL."""
    close = nan_to_null("close")
    agg = bars.groupBy(*SNAPSHOT_KEY).agg(F.min(close).alias("_lo"), F.max(close).alias("_hi"))
    return agg.select(*SNAPSHOT_KEY, F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("spot"))


def attach_spot(quotes: DataFrame, bars: DataFrame) -> DataFrame:
    """Each raw quote with the same-day close of its underlying (exact date)."""
    return (quotes.select("source_seq", *SNAPSHOT_KEY)
            .join(spot_by_snapshot(bars), SNAPSHOT_KEY, "left")
            .select("source_seq", "underlying", "date", "spot"))


def clean_quotes_with_spot(quotes: DataFrame, bars: DataFrame) -> DataFrame:
    """Clean quotes plus their ``spot``: the shared core of every option check."""
    kept = dedupe_highest_open_interest(normalize_contracts(filter_bad_quotes(quotes)))
    joined = kept.join(spot_by_snapshot(bars), SNAPSHOT_KEY, "left")
    return joined.withColumn("moneyness", safe_ratio("strike", "spot")).select(
        *CLEAN_QUOTE_COLUMNS, "spot")


def clean_options(quotes: DataFrame, bars: DataFrame) -> DataFrame:
    """Tradable quotes, one per contract, with the day's moneyness.

    Steps: NaN to NULL; the quote rules; NULL strikes dropped; side
    normalised; NULL open interest stored as 0; highest open interest per
    contract (earlier arrival on ties); spot from the same-day bar; moneyness
    = strike / spot. ``mid`` is kept as stored.
    """
    return clean_quotes_with_spot(quotes, bars).select(*CLEAN_QUOTE_COLUMNS)


def dedupe_keep_first(quotes: DataFrame) -> DataFrame:
    """First-arriving row per contract exactly as stored.

    The side is compared as written, NULLs group together and a NaN strike
    groups with NULL strikes. All columns pass through unchanged.
    """
    strike_key = nan_to_null("strike")
    window = Window.partitionBy("underlying", "date", "expiry", "cp", strike_key).orderBy("source_seq")
    return quotes.withColumn("_first", first_in(window)).where("_first").select(*RAW_QUOTE_COLUMNS)


def rejected_quotes(quotes: DataFrame) -> DataFrame:
    """Every raw quote that cleaning does not keep, with each reason flagged.

    Quotes that fail a rule are known from their own row. Only the others are divided by
    contract, to find those that a better quote supersedes; no other reason holds for them.
    """
    reasons = ["bid_le_zero", "ask_le_zero", "bid_gt_ask", "zero_vol_oi", "null_liquidity", "null_strike"]
    failed = with_rule_flags(scrub_quotes(quotes)).withColumn(
        "null_strike", F.col("passes") & F.col("strike").isNull()).where(~F.col("passes") | F.col("null_strike"))
    superseded = normalize_contracts(filter_bad_quotes(quotes)).withColumn("_best", first_in(_best_of_contract())).where(
        ~F.col("_best"))
    return failed.select("source_seq", *SNAPSHOT_KEY, *reasons, F.lit(False).alias("superseded")).unionByName(
        superseded.select("source_seq", *SNAPSHOT_KEY, *[F.lit(False).alias(reason) for reason in reasons],
                          F.lit(True).alias("superseded")))


_SUMMARY_COUNTS = ["by_bid_le_zero", "by_ask_le_zero", "by_bid_gt_ask", "by_zero_vol_oi",
                   "by_null_liquidity", "kept", "initial", "before", "after", "deduped",
                   "rows_out"]


def _clean_contracts(flagged: DataFrame) -> DataFrame:
    """Distinct contracts of each snapshot (``after``) among the rows that pass every rule.

    Two hash-aggregation steps: first per contract (fine-grained keys), then per snapshot
    (partial aggregation map-side).
    """
    contracts = (flagged.where(F.col("passes") & F.col("strike").isNotNull())
                 .groupBy(*SNAPSHOT_KEY, "expiry", normalize_side("cp").alias("cp"), "strike")
                 .agg(F.lit(1).alias("_one")))
    return contracts.groupBy(*SNAPSHOT_KEY).agg(F.count(F.lit(1)).alias("after"))


def clean_summary(quotes: DataFrame, requested: DataFrame | None = None,
                  cleaned: DataFrame | None = None) -> DataFrame:
    """The cleaning report: one row per requested (date, underlying).

    Counts per rule (reasons overlap), ``kept`` rows passing every rule,
    ``after`` distinct contracts among them, and a status that is
    ``empty_raw`` when the snapshot has no raw rows at all. ``cleaned`` holds
    the number of clean ``rows`` per snapshot where they are known, which
    saves counting the contracts again.
    """
    flagged = with_rule_flags(scrub_quotes(quotes))
    per_rule = flagged.groupBy(*SNAPSHOT_KEY).agg(
        F.count(F.lit(1)).alias("initial"),
        F.count_if("bid_le_zero").alias("by_bid_le_zero"),
        F.count_if("ask_le_zero").alias("by_ask_le_zero"),
        F.count_if("bid_gt_ask").alias("by_bid_gt_ask"),
        F.count_if("zero_vol_oi").alias("by_zero_vol_oi"),
        F.count_if(F.coalesce(price_test(), F.lit(False)) & F.col("null_liquidity"))
         .alias("by_null_liquidity"),
        F.count_if("passes").alias("kept"))
    after = _clean_contracts(flagged) if cleaned is None else cleaned.select(
        *SNAPSHOT_KEY, F.col("rows").alias("after"))
    if requested is None:
        requested = per_rule.select("date", "underlying")
    else:
        requested = requested.select("date", "underlying").distinct()
    joined = (requested.join(per_rule, SNAPSHOT_KEY, "left").join(after, SNAPSHOT_KEY, "left"))
    zero = F.lit(0).cast("long")
    filled = joined.select(
        "date", "underlying",
        F.when(F.col("initial").isNull(), F.lit("empty_raw")).otherwise(F.lit("ok")).alias("status"),
        *[F.coalesce(F.col(c), zero).alias(c) for c in
          ["by_bid_le_zero", "by_ask_le_zero", "by_bid_gt_ask", "by_zero_vol_oi",
           "by_null_liquidity", "kept", "initial", "after"]])
    return filled.select(
        "date", "underlying", "status", "by_bid_le_zero", "by_ask_le_zero", "by_bid_gt_ask",
        "by_zero_vol_oi", "by_null_liquidity", "kept", "initial",
        F.col("kept").alias("before"), "after",
        (F.col("kept") - F.col("after")).alias("deduped"),
        F.col("after").alias("rows_out"))


def clean_partition_manifest(clean: DataFrame, requested: DataFrame) -> DataFrame:
    """Rows and written columns per requested (date, underlying) partition;
    ``rows`` is 0 where nothing survived cleaning."""
    counts = clean.groupBy(*SNAPSHOT_KEY).agg(F.count(F.lit(1)).alias("rows"))
    cols = F.array(*[F.lit(c) for c in CLEAN_QUOTE_COLUMNS])
    return (requested.select("date", "underlying").distinct()
            .join(counts, SNAPSHOT_KEY, "left")
            .select("date", "underlying", F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
                    cols.alias("cols")))


def snapshot_keys(quotes: DataFrame) -> DataFrame:
    """Distinct (date, underlying) pairs present in a quote table."""
    return quotes.select("date", "underlying").distinct()

"""Per-snapshot checks and profiles of clean option chains.

Inputs are clean quotes with their ``spot`` (see
``ticksmith.operators.quotes.clean_quotes_with_spot``). Aggregations are
keyed by snapshot or snapshot-and-expiry and use partial (map-side)
aggregation. Windows are partitioned by (underlying, date, expiry): one
expiry of one day's chain, bounded by the number of listed strikes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticksmith.functions import nan_to_null, normalize_side
from ticksmith.operators.samples import or_empty, series_examples
from ticksmith.schemas import SNAPSHOT_KEY

_EXPIRY_KEY = SNAPSHOT_KEY + ["expiry"]

HISTOGRAM_BINS = 60
TOP_EXPIRIES = 8
STRIKE_BUCKETS = 30


def call_put_pairs(clean: DataFrame) -> DataFrame:
    """One row per (underlying, date, expiry, strike) with both a 'C' and a
    'P' clean quote having a mid; other side values are ignored."""
    sided = clean.where(F.col("mid").isNotNull() & F.col("cp").isin("C", "P"))
    paired = sided.groupBy(*_EXPIRY_KEY, "strike").agg(
        F.max(F.when(F.col("cp") == "C", F.col("mid"))).alias("call_mid"),
        F.max(F.when(F.col("cp") == "P", F.col("mid"))).alias("put_mid"),
        F.max("spot").alias("spot"))
    return paired.where(F.col("call_mid").isNotNull() & F.col("put_mid").isNotNull()).select(
        "underlying", "date", "expiry", "strike", "call_mid", "put_mid", "spot")


def _with_residuals(pairs: DataFrame, band: tuple[float, float], tolerance: float) -> DataFrame:
    # Without a spot, the exact median of the expiry's paired strikes stands in.
    median_strike = F.median("strike").over(Window.partitionBy(*_EXPIRY_KEY))
    with_atm = pairs.withColumns({
        "atm": F.coalesce(F.col("spot"), median_strike),
        "atm_from_median": F.col("spot").isNull()})
    near = with_atm.where(F.try_divide(F.col("strike"), F.col("atm")).between(*band))
    residual = F.col("call_mid") - F.col("put_mid") - (F.col("atm") - F.col("strike"))
    return near.withColumn("residual", residual).withColumn(
        "flagged", F.abs(F.col("residual")) > tolerance)


def parity_residuals(pairs: DataFrame, band: tuple[float, float] = (0.9, 1.1),
                     tolerance: float = 0.05) -> DataFrame:
    """Every near-the-money pair with its undiscounted parity residual
    ``call_mid - put_mid - (atm - strike)`` and whether it breaches
    ``tolerance``."""
    return _with_residuals(pairs, band, tolerance).select(
        "underlying", "date", "expiry", "strike", "atm", "atm_from_median", "residual", "flagged")


_FLAG = T.StructType([
    T.StructField("expiry", T.DateType()), T.StructField("strike", T.DoubleType()),
    T.StructField("call_mid", T.DoubleType()), T.StructField("put_mid", T.DoubleType()),
    T.StructField("atm", T.DoubleType()), T.StructField("residual", T.DoubleType())])


def put_call_parity(clean: DataFrame, band: tuple[float, float] = (0.9, 1.1),
                    tolerance: float = 0.05, max_flags: int = 20) -> DataFrame:
    """Per clean snapshot: whether parity could be checked, the number of
    flagged pairs and the first ``max_flags`` by expiry and strike.

    One branch over the clean quotes: a hash aggregation to one row per
    (snapshot, expiry, strike) - pairs and unpaired strikes alike, so every
    snapshot stays present - then the checks per expiry, each of which leaves
    one row with its first flags, and a last aggregation of these rows by
    snapshot. No task holds the strikes of a whole snapshot.
    """
    sided = F.col("cp").isin("C", "P") & F.col("mid").isNotNull()
    strikes = clean.groupBy(*_EXPIRY_KEY, "strike").agg(
        F.max(F.when(sided & (F.col("cp") == "C"), F.col("mid"))).alias("call_mid"),
        F.max(F.when(sided & (F.col("cp") == "P"), F.col("mid"))).alias("put_mid"),
        F.max("spot").alias("spot"))
    paired = F.col("call_mid").isNotNull() & F.col("put_mid").isNotNull()
    median_strike = F.median(F.when(paired, F.col("strike"))).over(Window.partitionBy(*_EXPIRY_KEY))
    atm = F.coalesce(F.col("spot"), median_strike)
    with_atm = strikes.repartition(*_EXPIRY_KEY).withColumns({"_paired": paired, "atm": atm})
    near = (F.col("_paired")
            & F.coalesce(F.try_divide(F.col("strike"), F.col("atm")).between(*band), F.lit(False)))
    residual = F.col("call_mid") - F.col("put_mid") - (F.col("atm") - F.col("strike"))
    scored = with_atm.withColumn("residual", F.when(near, residual)).withColumn(
        "_flagged", F.coalesce(F.abs(F.col("residual")) > tolerance, F.lit(False)))
    per_expiry = series_examples(
        scored, _EXPIRY_KEY, ["strike"],
        [("_flagged", max_flags, {"expiry": "expiry", "strike": "strike", "call_mid": "call_mid",
                                  "put_mid": "put_mid", "atm": "atm", "residual": "residual"},
          "flags", "n_flags")],
        extra=[F.count_if("_paired").alias("_pairs")])
    summary = per_expiry.groupBy(*SNAPSHOT_KEY).agg(
        F.sum("_pairs").alias("_pairs"), F.sum("n_flags").alias("n_flags"),
        F.slice(F.array_sort(F.flatten(F.collect_list("flags"))), 1, max_flags).alias("flags"))
    has_pairs = F.col("_pairs") > 0
    return summary.select(
        "underlying", "date", has_pairs.alias("checked"),
        F.when(~has_pairs, F.lit("no matching call-put pairs")).alias("reason"),
        "n_flags", or_empty("flags", _FLAG).alias("flags"))


def option_counts(clean: DataFrame) -> DataFrame:
    """Per snapshot: rows in total, per expiry and per non-NULL side, as
    (level, value, n) rows from one grouping-sets aggregation."""
    sets = clean.groupingSets(
        [SNAPSHOT_KEY, SNAPSHOT_KEY + ["expiry"], SNAPSHOT_KEY + ["cp"]],
        "underlying", "date", "expiry", "cp")
    counted = sets.agg(F.count(F.lit(1)).alias("n"),
                       F.grouping("expiry").alias("_g_expiry"),
                       F.grouping("cp").alias("_g_cp"))
    level = (F.when(F.col("_g_expiry") == 0, F.lit("expiry"))
             .when(F.col("_g_cp") == 0, F.lit("cp")).otherwise(F.lit("total")))
    value = (F.when(F.col("_g_expiry") == 0, F.date_format("expiry", "yyyy-MM-dd"))
             .when(F.col("_g_cp") == 0, F.col("cp")))
    rows = counted.select("underlying", "date", level.alias("level"), value.alias("value"), "n")
    return rows.where(~((F.col("level") == "cp") & F.col("value").isNull()))


def dense_counts(sparse: DataFrame, keys: list[str], slot: str, count: str, size: int) -> DataFrame:
    """Expand per-group sparse counts to every slot 1..size, empty ones 0.

    The group's counts (at most ``size``) become a map, and the full range
    of slots is generated from it; no join back to a grid is needed.
    """
    grouped = sparse.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(slot, count))).alias("_counts"))
    expanded = grouped.select(*keys, "_counts",
                              F.explode(F.sequence(F.lit(1), F.lit(size))).alias(slot))
    return expanded.select(*keys, slot, F.coalesce(F.col("_counts")[F.col(slot)],
                                                   F.lit(0).cast("long")).alias(count))


def moneyness_histogram(clean: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Per snapshot with any moneyness: ``bins`` equal-width bins from its
    minimum to its maximum (widened by 0.5 each way when they are equal),
    the maximum in the last bin, empty bins with n = 0.

    Quotes are first counted per distinct moneyness (calls and puts of a
    strike share one), so the per-snapshot window that finds the range runs
    over distinct values, bounded by the listed strikes.
    """
    values = (clean.where(F.col("moneyness").isNotNull())
              .groupBy(*SNAPSHOT_KEY, "moneyness").agg(F.count(F.lit(1)).alias("_n")))
    snapshot = Window.partitionBy(*SNAPSHOT_KEY)
    ranged = values.withColumns({"_min": F.min("moneyness").over(snapshot),
                                 "_max": F.max("moneyness").over(snapshot)})
    same = F.col("_min") == F.col("_max")
    bounded = ranged.withColumns({
        "lo": F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")),
        "hi": F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max"))})
    width = F.col("hi") - F.col("lo")
    position = F.floor(F.lit(float(bins)) * (F.col("moneyness") - F.col("lo")) / width) + 1
    binned = bounded.withColumn("bin", F.least(F.lit(bins).cast("long"), position).cast("int"))
    counts = binned.groupBy(*SNAPSHOT_KEY, "lo", "hi", "bin").agg(F.sum("_n").alias("n"))
    dense = dense_counts(counts, SNAPSHOT_KEY + ["lo", "hi"], "bin", "n", bins)
    width = F.col("hi") - F.col("lo")
    return dense.select(
        *SNAPSHOT_KEY, "bin",
        (F.col("lo") + (F.col("bin") - 1) * width / bins).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * width / bins).alias("bin_hi"),
        "n")


def top_expiries(clean: DataFrame, k: int = TOP_EXPIRIES) -> DataFrame:
    """Per snapshot, the ``k`` expiries listing the most contracts (ties to
    the earlier expiry), ranked 1..k."""
    counts = clean.groupBy(*_EXPIRY_KEY).agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.withColumn("rank", F.row_number().over(
        Window.partitionBy(*SNAPSHOT_KEY).orderBy(F.col("n").desc(), F.col("expiry").asc())))
    return ranked.where(F.col("rank") <= k).select(
        "underlying", "date", F.col("rank").cast("int").alias("rank"), "expiry", "n")


def _strike_band() -> Column:
    """A number that grows with the strike, equal for strikes about 6 % apart."""
    strike = F.col("strike")
    return (F.signum(strike) * F.floor(16 * F.log1p(F.abs(strike)))).cast("int")


def strike_bands(rows: DataFrame) -> DataFrame:
    """Per expiry and band of strikes, the rows in lower bands (``_lower``) and in the whole expiry (``_n``)."""
    counts = rows.groupBy(*_EXPIRY_KEY, _strike_band().alias("_band")).agg(F.count(F.lit(1)).alias("_in"))
    chain = Window.partitionBy(*_EXPIRY_KEY)
    earlier = chain.orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumns({"_lower": F.coalesce(F.sum("_in").over(earlier), F.lit(0)),
                               "_n": F.sum("_in").over(chain)}).drop("_in")


def ranks_within_expiry(rows: DataFrame, bands: DataFrame | None = None) -> DataFrame:
    """Add ``_r`` (1..n, by strike then side with NULL last) and ``_n`` (rows in the expiry).

    Rows are ordered within their band of strikes, and the rows of lower bands are added.
    So ranks are exact, while no task orders a whole expiry. Only expiries in ``bands``
    (default: all) are kept.
    """
    bands = strike_bands(rows) if bands is None else bands
    key = _EXPIRY_KEY + ["_band"]
    place = F.row_number().over(Window.partitionBy(*key).orderBy("strike", F.col("cp").asc_nulls_last()))
    return rows.withColumn("_band", _strike_band()).join(bands, key).withColumn(
        "_r", (F.col("_lower") + place).cast("long")).drop("_lower", "_band")


def _bucketed(clean: DataFrame, k: int, buckets: int) -> DataFrame:
    # The order of top_expiries, in which all bands of an expiry share one rank.
    order = Window.partitionBy(*SNAPSHOT_KEY).orderBy(F.col("_n").desc(), F.col("expiry").asc())
    top = strike_bands(clean).withColumn("_top", F.dense_rank().over(order)).where(F.col("_top") <= k).drop("_top")
    ranked = ranks_within_expiry(clean, top)
    # Rank-based cut into quantile buckets: not ntile, which fills buckets
    # 1..n when a chain has fewer rows than buckets.
    spread = F.floor((F.lit(buckets) * (F.col("_r") - 1) + F.col("_n") - 2) / (F.col("_n") - 1))
    bucket = F.when(F.col("_n") == 1, F.lit(1)).otherwise(F.greatest(F.lit(1), spread))
    return ranked.withColumn("bucket", bucket.cast("int"))


def strike_buckets(clean: DataFrame, k: int = TOP_EXPIRIES, buckets: int = STRIKE_BUCKETS) -> DataFrame:
    """Rows of each top expiry cut into ``buckets`` rank-based strike buckets."""
    return _bucketed(clean, k, buckets).select("underlying", "date", "expiry", "cp", "strike", "bucket")


def missing_mid_matrix(clean: DataFrame, k: int = TOP_EXPIRIES, buckets: int = STRIKE_BUCKETS) -> DataFrame:
    """Share of NULL mids per top expiry and strike bucket; every bucket
    present, with a NULL share where it holds no rows."""
    bucketed = _bucketed(clean, k, buckets)
    agg = bucketed.groupBy(*_EXPIRY_KEY, "bucket").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("mid").isNull()).alias("_null_mids"))
    packed = agg.groupBy(*_EXPIRY_KEY).agg(F.map_from_entries(F.collect_list(
        F.struct("bucket", F.struct("n_rows", "_null_mids")))).alias("_cells"))
    expanded = packed.select(*_EXPIRY_KEY, "_cells",
                             F.explode(F.sequence(F.lit(1), F.lit(buckets))).alias("bucket"))
    cell = F.col("_cells")[F.col("bucket")]
    n_rows = F.coalesce(cell["n_rows"], F.lit(0).cast("long"))
    return expanded.select(
        *_EXPIRY_KEY, "bucket", n_rows.alias("n_rows"),
        F.when(n_rows > 0, cell["_null_mids"] / n_rows).alias("null_mid_share"))


def open_interest_by_expiry(clean: DataFrame) -> DataFrame:
    """Per snapshot and expiry, total open interest of calls and puts."""
    return clean.groupBy(*_EXPIRY_KEY).agg(
        F.coalesce(F.sum("open_interest"), F.lit(0)).cast("long").alias("total_open_interest"))


def approx_spread_quantiles(tradable: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per snapshot: exact row count and approximate 50/90/99th percentiles
    of the relative spread ``(ask - bid) / mid`` of tradable quotes.

    ``percentile_approx`` keeps a bounded quantile sketch per group and
    merges partial sketches, so a hot snapshot never gathers its rows; the
    rank error is at most ``n / accuracy``.
    """
    rel = (F.col("ask") - F.col("bid")) / ((F.col("ask") + F.col("bid")) / 2)
    agg = tradable.groupBy(*SNAPSHOT_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(rel, [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return agg.select("underlying", "date", "n", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_distinct_contracts(quotes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct contracts (expiry, normalised side, strike) per
    symbol and calendar month, from mergeable HyperLogLog++ sketches."""
    strike = nan_to_null("strike")
    valid = quotes.where(strike.isNotNull() & F.col("cp").isNotNull())
    contract = F.xxhash64("expiry", normalize_side("cp"), strike)
    return valid.groupBy("underlying", F.trunc("date", "month").alias("month")).agg(
        F.approx_count_distinct(contract, rsd).alias("approx_contracts"))

"""The nested sanity report per snapshot and its JSON rendering.

Each check is computed for all snapshots at once as a DataFrame keyed by
(underlying, date); the report left-joins them onto the requested
snapshots as struct and array columns. A snapshot whose input is missing
keeps a NULL check and a message in the matching ``*_error`` column while
every other check still fills in, so one failure never hides the rest.
Arrays hold bounded profiles (60 histogram bins, 8 x 30 coverage cells,
one total per listed expiry).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksmith.operators import chain_checks as cc
from ticksmith.operators import continuity
from ticksmith.schemas import SNAPSHOT_KEY


def _nest(df: DataFrame, keys: list[str], name: str, fields: list[str]) -> DataFrame:
    return df.select(*keys, F.struct(*fields).alias(name))


def _profile(df: DataFrame, name: str, fields: list[str]) -> DataFrame:
    """Per snapshot, an array of structs sorted by their leading fields."""
    return df.groupBy(*SNAPSHOT_KEY).agg(
        F.array_sort(F.collect_list(F.struct(*fields))).alias(name))


def _counts_struct(counts: DataFrame) -> DataFrame:
    pivoted = counts.groupBy(*SNAPSHOT_KEY).agg(
        F.max(F.when(F.col("level") == "total", F.col("n"))).alias("total_rows"),
        F.map_from_entries(F.array_sort(F.collect_list(
            F.when(F.col("level") == "expiry", F.struct("value", "n"))))).alias("by_expiry"),
        F.map_from_entries(F.array_sort(F.collect_list(
            F.when(F.col("level") == "cp", F.struct("value", "n"))))).alias("by_cp"))
    return _nest(pivoted, SNAPSHOT_KEY, "options_counts", ["total_rows", "by_expiry", "by_cp"])


def check_errors(requested: DataFrame, clean_bars: DataFrame, quarantine: DataFrame,
                 clean: DataFrame) -> DataFrame:
    """Per requested snapshot and failed input or check: (check, error)."""
    symbols = clean_bars.select("underlying").distinct().withColumn("_bars", F.lit(True))
    rejected = quarantine.select("underlying", F.col("reason").alias("_rejected"))
    snapshot = clean.groupBy(*SNAPSHOT_KEY).agg(
        F.count(F.lit(1)).alias("_rows"), F.count("moneyness").alias("_priced"))
    pairs = cc.call_put_pairs(clean).groupBy(*SNAPSHOT_KEY).agg(F.count(F.lit(1)).alias("_pairs"))
    joined = (requested.join(symbols, "underlying", "left").join(rejected, "underlying", "left")
              .join(snapshot, SNAPSHOT_KEY, "left").join(pairs, SNAPSHOT_KEY, "left"))
    no_bars = F.col("_bars").isNull()
    no_rows = F.col("_rows").isNull()
    messages = F.array(
        F.when(no_bars & F.col("_rejected").isNotNull(),
               F.struct(F.lit("spot_continuity").alias("check"),
                        F.concat(F.lit("clean bars rejected: "), F.col("_rejected")).alias("error"))),
        F.when(no_bars & F.col("_rejected").isNull(),
               F.struct(F.lit("spot_continuity").alias("check"), F.lit("no clean bars").alias("error"))),
        *[F.when(no_rows, F.struct(F.lit(check).alias("check"), F.lit("no clean options").alias("error")))
          for check in ("options_counts", "moneyness_histogram", "missing_mid_matrix",
                        "open_interest_by_expiry")],
        F.when(~no_rows & (F.col("_priced") == 0),
               F.struct(F.lit("moneyness_histogram").alias("check"),
                        F.lit("no spot for the snapshot date").alias("error"))),
        F.when(F.col("_pairs").isNull(),
               F.struct(F.lit("put_call_parity").alias("check"),
                        F.lit("no matching call-put pairs").alias("error"))))
    return joined.select(*SNAPSHOT_KEY, F.explode(F.filter(messages, lambda m: m.isNotNull())).alias("_m")) \
        .select("underlying", "date", F.col("_m.check").alias("check"), F.col("_m.error").alias("error"))


def sanity_report(requested: DataFrame, clean_bars: DataFrame, quarantine: DataFrame,
                  clean: DataFrame, calendar: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """One nested audit row per requested (underlying, date).

    ``run_ts`` is recorded as given; without one it is NULL and reruns agree.
    """
    requested = requested.select(*SNAPSHOT_KEY).distinct()
    continuity_rows = continuity.spot_continuity(clean_bars, calendar)
    spot = _nest(continuity_rows, ["underlying"], "spot_continuity",
                 ["n_rows", "n_holes", "holes_example", "n_extreme_returns", "extreme_examples"])
    counts = _counts_struct(cc.option_counts(clean))
    parity = _nest(cc.put_call_parity(clean), SNAPSHOT_KEY, "parity",
                   ["checked", "reason", "n_flags", "flags"])
    histogram = _profile(cc.moneyness_histogram(clean), "moneyness_histogram",
                         ["bin", "bin_lo", "bin_hi", "n"])
    coverage = _profile(cc.missing_mid_matrix(clean), "missing_mid_matrix",
                        ["expiry", "bucket", "n_rows", "null_mid_share"])
    oi = _profile(cc.open_interest_by_expiry(clean), "open_interest_by_expiry",
                  ["expiry", "total_open_interest"])
    errors = check_errors(requested, clean_bars, quarantine, clean).groupBy(*SNAPSHOT_KEY).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("check", "error")))).alias("_errors"))
    report = (requested.join(spot, "underlying", "left")
              .join(counts, SNAPSHOT_KEY, "left").join(parity, SNAPSHOT_KEY, "left")
              .join(histogram, SNAPSHOT_KEY, "left").join(coverage, SNAPSHOT_KEY, "left")
              .join(oi, SNAPSHOT_KEY, "left").join(errors, SNAPSHOT_KEY, "left"))
    return report.select(
        "date", "underlying", F.lit(run_ts).cast("timestamp").alias("run_ts"),
        "spot_continuity", _error("spot_continuity", "spot_continuity_error"),
        "options_counts", _error("options_counts", "options_counts_error"),
        "parity", _error("put_call_parity", "parity_error"),
        "moneyness_histogram", _error("moneyness_histogram", "moneyness_histogram_error"),
        "missing_mid_matrix", _error("missing_mid_matrix", "missing_mid_matrix_error"),
        "open_interest_by_expiry", _error("open_interest_by_expiry", "open_interest_by_expiry_error"))


def _error(check: str, name: str) -> Column:
    return F.col("_errors").getItem(check).alias(name)


def report_to_json(report: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Render report rows as JSON documents (string keys, ISO dates), keeping
    the key columns beside each document."""
    keys = keys or ["date", "underlying"]
    document = F.to_json(F.struct(*[F.col(c) for c in report.columns]),
                         {"dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss"})
    return report.select(*keys, document.alias("json"))

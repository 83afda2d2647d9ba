"""Daily bar jobs over a dataset root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticksmith.operators import bars as b
from ticksmith.operators import calendar as cal
from ticksmith.operators import continuity as c
from ticksmith.sources import landed, tables, versions


def _calendar(spark: SparkSession, root: str) -> DataFrame:
    return cal.day_calendar(tables.exchange_holidays(spark, root))


def date_bounds(spark: SparkSession, root: str) -> DataFrame:
    return b.date_bounds(tables.daily_bars(spark, root))


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    return b.duplicate_key_report(tables.daily_bars(spark, root))


def align_to_calendar(spark: SparkSession, root: str) -> DataFrame:
    return b.align_to_calendar(tables.daily_bars(spark, root), _calendar(spark, root))


def missing_price_report(spark: SparkSession, root: str) -> DataFrame:
    return b.missing_price_report(tables.daily_bars(spark, root), _calendar(spark, root))


def adj_close_audit(spark: SparkSession, root: str) -> DataFrame:
    return b.adj_close_audit(tables.daily_bars(spark, root))


def align_splits(spark: SparkSession, root: str) -> DataFrame:
    return b.align_splits(tables.stock_splits(spark, root), tables.daily_bars(spark, root),
                          _calendar(spark, root))


def bar_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return b.bar_quarantine(tables.daily_bars(spark, root), _calendar(spark, root))


def clean_bars(spark: SparkSession, root: str, mode: str = "backward") -> DataFrame:
    """Clean bars in quarantine mode: rejected symbols are left out."""
    return b.clean_bars(tables.daily_bars(spark, root), tables.stock_splits(spark, root),
                        _calendar(spark, root), mode)


def adjust_for_splits_forward(spark: SparkSession, root: str) -> DataFrame:
    return clean_bars(spark, root, mode="forward")


def bar_manifest(spark: SparkSession, root: str) -> DataFrame:
    return b.bar_manifest(clean_bars(spark, root))


def total_return_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars on a total-return basis, with the dividends that their adjusted closes contain."""
    return b.total_return_bars(clean_bars(spark, root))


def session_gaps(spark: SparkSession, root: str) -> DataFrame:
    return b.session_gaps(tables.daily_bars(spark, root), _calendar(spark, root))


def spot_continuity(spark: SparkSession, root: str) -> DataFrame:
    return c.spot_continuity(clean_bars(spark, root), _calendar(spark, root))


def extreme_moves(spark: SparkSession, root: str, threshold: float = 0.2) -> DataFrame:
    return c.extreme_moves(clean_bars(spark, root), threshold)


def daily_log_returns(spark: SparkSession, root: str) -> DataFrame:
    return c.daily_log_returns(clean_bars(spark, root))


class RejectedSymbols(RuntimeError):
    """Raised in strict mode when any symbol fails the clean-bar gates."""


def run_clean_bars(spark: SparkSession, root: str, out: str, mode: str = "backward",
                   on_error: str = "raise", start=None, end=None) -> DataFrame:
    """Clean every symbol's bars of a dataset root and store them, as ``store_clean_bars`` does."""
    return store_clean_bars(tables.daily_bars(spark, root), tables.stock_splits(spark, root),
                            _calendar(spark, root), out, mode, on_error, start, end)


def store_clean_bars(raw: DataFrame, splits: DataFrame, calendar: DataFrame, out: str, mode: str = "backward",
                     on_error: str = "raise", start=None, end=None) -> DataFrame:
    """Clean the bars of every symbol in ``raw`` and store them below ``out``.

    ``bars/`` clean bars by underlying: exactly the symbols of ``raw`` are replaced, and
    those rejected now lose their stored bars; ``manifest/`` rows, columns and date range
    per stored symbol; ``quarantine/`` rejected symbols with reasons; ``adj_close_audit/``
    the provider adjusted-close audit, recorded and never fatal. By default
    (``on_error='raise'``) any rejected symbol fails the run once the quarantine is
    written, before any bar is; ``on_error='quarantine'`` stores the accepted symbols and
    reports the rest. ``start`` and ``end`` set explicit bounds for every symbol. Returns
    the quarantine table.
    """
    quarantine = b.bar_quarantine(raw, calendar, start, end).checkpoint(eager=True)
    if on_error not in ("quarantine", "raise"):
        raise ValueError("on_error must be 'quarantine' or 'raise'")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    rejected = quarantine.count()
    if on_error == "raise" and rejected:
        detail = ", ".join(f"{r['underlying']} ({r['reason']})" for r in quarantine.limit(20).collect())
        raise RejectedSymbols(f"{rejected} symbols fail the bar gates, all listed in {out}/quarantine, "
                              f"among them {detail}")
    versions.replace(b.clean_bars(raw, splits, calendar, mode, start, end), f"{out}/bars", ["underlying"], ["date"],
                     raw.select("underlying"))
    b.bar_manifest(landed.read_clean_bars(raw.sparkSession, f"{out}/bars")).write.mode("overwrite").parquet(
        f"{out}/manifest")
    b.adj_close_audit(raw).write.mode("overwrite").parquet(f"{out}/adj_close_audit")
    return quarantine

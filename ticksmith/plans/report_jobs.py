"""Sanity report jobs over a dataset root."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticksmith.operators import bars as b
from ticksmith.operators import calendar as cal
from ticksmith.operators import quotes as q
from ticksmith.operators import report as r
from ticksmith.schemas import SNAPSHOT_KEY
from ticksmith.sources import sinks, tables, versions

_STORED = T.StructType([T.StructField("date", T.DateType()), T.StructField("underlying", T.StringType()),
                        T.StructField("digest", T.StringType()), T.StructField("json", T.StringType())])


def _inputs(raw_quotes: DataFrame, raw_bars: DataFrame, splits: DataFrame, holidays: DataFrame):
    """The report's inputs. Clean bars and clean quotes feed many checks, so
    each is computed once and checkpointed to the shared checkpoint folder;
    every check then reads those files instead of recomputing the cleaning."""
    calendar = cal.day_calendar(holidays)
    clean_bars = b.clean_bars(raw_bars, splits, calendar).checkpoint(eager=True)
    quarantine = b.bar_quarantine(raw_bars, calendar).checkpoint(eager=True)
    clean = q.clean_quotes_with_spot(raw_quotes, raw_bars).checkpoint(eager=True)
    return q.snapshot_keys(raw_quotes), clean_bars, quarantine, clean, calendar


def _stored_inputs(spark: SparkSession, root: str):
    return (tables.option_quotes(spark, root), tables.daily_bars(spark, root), tables.stock_splits(spark, root),
            tables.exchange_holidays(spark, root))


def _report(quotes: DataFrame, bars: DataFrame, splits: DataFrame, holidays: DataFrame,
            run_ts: dt.datetime | None, requested: DataFrame | None = None) -> DataFrame:
    every, clean_bars, quarantine, clean, calendar = _inputs(quotes, bars, splits, holidays)
    return r.sanity_report(requested if requested is not None else every, clean_bars, quarantine, clean, calendar,
                           run_ts)


def sanity_report(spark: SparkSession, root: str, requested: DataFrame | None = None,
                  run_ts: dt.datetime | None = None) -> DataFrame:
    """One nested audit row per requested snapshot (default: every raw snapshot)."""
    return _report(*_stored_inputs(spark, root), run_ts, requested)


def sanity_report_errors(spark: SparkSession, root: str, requested: DataFrame | None = None) -> DataFrame:
    """Per requested snapshot, each report input or check that failed and why."""
    default_requested, clean_bars, quarantine, clean, _ = _inputs(*_stored_inputs(spark, root))
    return r.check_errors(requested if requested is not None else default_requested,
                          clean_bars, quarantine, clean)


def report_to_json(spark: SparkSession, root: str) -> DataFrame:
    """The sanity reports rendered as JSON documents, one per snapshot."""
    return r.report_to_json(sanity_report(spark, root))


def write_sanity_reports(spark: SparkSession, root: str, out: str,
                         run_ts: dt.datetime | None = None) -> None:
    """Store the reports as JSON lines, one document per snapshot."""
    sinks.write_json_report(sanity_report(spark, root, run_ts=run_ts), out)


def _digest(table: DataFrame) -> Column:
    """A digest of a group's rows that depends neither on their order nor on the files' layout."""
    hashed = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in sorted(table.columns)])
    return F.concat_ws(":", F.count(F.lit(1)), F.sum(hashed.cast("decimal(38,0)")))


def input_digests(quotes: DataFrame, bars: DataFrame, splits: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per raw snapshot, a digest of everything that its report depends on: its quotes, the symbol's
    bars and splits, and the exchange's holidays."""
    calendar = holidays.agg(_digest(holidays).alias("digest")).first()["digest"]
    symbol = bars.groupBy("underlying").agg(_digest(bars).alias("_bars")).join(
        splits.groupBy("underlying").agg(_digest(splits).alias("_splits")), "underlying", "left")
    return quotes.groupBy(*SNAPSHOT_KEY).agg(_digest(quotes).alias("_quotes")).join(symbol, "underlying", "left").select(
        "date", "underlying", F.concat_ws("/", "_quotes", F.coalesce("_bars", F.lit("-")), F.coalesce(
            "_splits", F.lit("-")), F.lit(calendar)).alias("digest"))


def refresh_sanity_reports(quotes: DataFrame, bars: DataFrame, splits: DataFrame, holidays: DataFrame, out: str,
                           run_ts: dt.datetime | None = None) -> int:
    """Bring the stored reports below ``out`` up to date and return how many snapshots were audited.

    Only snapshots whose inputs differ from those of their stored report are cleaned and
    checked again. Reports of snapshots that no longer have raw quotes go.
    """
    spark = quotes.sparkSession
    wanted = input_digests(quotes, bars, splits, holidays).checkpoint(eager=True)
    changed, replaced = wanted, wanted.select(*SNAPSHOT_KEY)
    if versions.last_number(spark, out) >= 0:
        stored = versions.read(spark, out, _STORED).drop("json")
        changed = wanted.join(stored, ["date", "underlying", "digest"], "left_anti")
        gone = stored.join(wanted, SNAPSHOT_KEY, "left_anti")
        replaced = changed.select(*SNAPSHOT_KEY).unionByName(gone.select(*SNAPSHOT_KEY)).checkpoint(eager=True)
    if replaced.isEmpty():
        return 0
    symbols = changed.select("underlying").distinct()
    quotes = quotes.join(changed, SNAPSHOT_KEY, "left_semi")
    bars, splits = (table.join(symbols, "underlying", "left_semi") for table in (bars, splits))
    documents = r.report_to_json(_report(quotes, bars, splits, holidays, run_ts)).join(changed, SNAPSHOT_KEY)
    versions.replace(documents.select(*_STORED.fieldNames()).checkpoint(eager=True), out, ["date", "underlying"],
                     replaced=replaced)
    return changed.count()


def read_sanity_reports(spark: SparkSession, out: str, **snapshot) -> DataFrame:
    """Stored reports as JSON documents, all or those of the given ``date`` and ``underlying``."""
    return versions.read(spark, out, _STORED, **snapshot).drop("digest")

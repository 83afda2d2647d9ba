"""Calendar jobs over a dataset root's holiday table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticksmith.operators import calendar as cal
from ticksmith.sources import tables


def trading_calendar(spark: SparkSession, root: str, exchange: str = cal.DEFAULT_EXCHANGE,
                     start="2018-01-01", end="2025-12-31") -> DataFrame:
    return cal.trading_calendar(tables.exchange_holidays(spark, root), exchange, start, end)


def select_run_dates(spark: SparkSession, root: str, date=None, start="2018-01-01",
                     end="2025-12-31", as_of=None) -> DataFrame:
    """Run days: the given date, else the sessions from start to end, else
    as_of when it is a session (pass ``start=None`` to use as_of)."""
    return cal.select_run_dates(spark, tables.exchange_holidays(spark, root), date=date,
                                start=start, end=end, as_of=as_of)


def lookback_window(spark: SparkSession, root: str, as_of="2025-12-31") -> DataFrame:
    return cal.lookback_window(tables.exchange_holidays(spark, root), as_of)

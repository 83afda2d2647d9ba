"""Exchange calendar: sessions are weekdays that are not a full close.

The calendar is a small dimension table derived from the holiday table. It
spans the whole years the holiday table covers for the exchange, so its size
is bounded by 366 rows per covered year no matter how much market data is
processed; that bound is what makes broadcasting it safe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_EXCHANGE = "NYSE"
FULL_CLOSE = "full_close"


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def full_closes(holidays: DataFrame, exchange: str = DEFAULT_EXCHANGE) -> DataFrame:
    """Distinct full-close dates of the exchange (repeated rows count once)."""
    return (holidays
            .where((F.col("exchange") == exchange) & (F.col("kind") == FULL_CLOSE))
            .select(F.col("holiday").alias("date"))
            .distinct())


def day_calendar(holidays: DataFrame, exchange: str = DEFAULT_EXCHANGE) -> DataFrame:
    """Every calendar day of the covered years: (date, is_session, sessions_to_date).

    ``sessions_to_date`` counts sessions on or before the day, so the
    sessions within ``[lo, hi]`` number ``sessions_to_date(hi) -
    sessions_to_date(lo) + is_session(lo)`` for any two days.

    The exchange's holidays (a few rows per year) are aggregated to one row,
    from which the days are generated. Their number depends only on the years
    covered, so the calendar is broadcast wherever it is joined.
    """
    covered = holidays.where(F.col("exchange") == exchange).groupBy("exchange").agg(
        F.min(F.year("holiday")).alias("first"), F.max(F.year("holiday")).alias("last"),
        F.collect_set(F.when(F.col("kind") == FULL_CLOSE, F.col("holiday"))).alias("closed"))
    days = covered.select("exchange", "closed", F.explode(F.sequence(
        F.make_date("first", F.lit(1), F.lit(1)), F.make_date("last", F.lit(12), F.lit(31)))).alias("date"))
    open_day = (F.weekday("date") < 5) & ~F.array_contains("closed", F.col("date"))
    return days.select("exchange", "date", open_day.alias("is_session")).select(
        "date", "is_session", F.sum(F.col("is_session").cast("int")).over(
            Window.partitionBy("exchange").orderBy("date")).cast("int").alias("sessions_to_date"))


def sessions_of(days: DataFrame) -> DataFrame:
    """(date, session_no) of the session days of a day calendar."""
    return days.where("is_session").select("date", F.col("sessions_to_date").alias("session_no"))


def session_calendar(holidays: DataFrame, exchange: str = DEFAULT_EXCHANGE) -> DataFrame:
    """Every session of the years the holiday table covers: (exchange, date, session_no).

    ``session_no`` counts sessions from the first covered year, so the number
    of sessions strictly between two sessions is the difference minus one.
    """
    return sessions_of(day_calendar(holidays, exchange)).select(
        F.lit(exchange).alias("exchange"), "date", "session_no")


def covered_years(holidays: DataFrame, exchange: str = DEFAULT_EXCHANGE) -> tuple[int, int] | None:
    """First and last year the holiday table covers for the exchange."""
    row = (holidays.where(F.col("exchange") == exchange)
           .agg(F.min(F.year("holiday")).alias("lo"), F.max(F.year("holiday")).alias("hi"))
           .first())
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def trading_calendar(holidays: DataFrame, exchange: str = DEFAULT_EXCHANGE,
                     start="2018-01-01", end="2025-12-31") -> DataFrame:
    """The exchange's sessions from ``start`` to ``end`` inclusive, numbered 1, 2, ...

    A range reaching outside the years the holiday table covers is an error,
    because sessions there cannot be told from holidays.
    """
    start, end = _as_date(start), _as_date(end)
    years = covered_years(holidays, exchange)
    if years is None:
        raise ValueError(f"the holiday table has no rows for exchange {exchange!r}")
    if start.year < years[0] or end.year > years[1]:
        raise ValueError(
            f"range {start}..{end} is outside the years {years[0]}-{years[1]} "
            f"covered for {exchange}")
    in_range = session_calendar(holidays, exchange).where(F.col("date").between(start, end))
    return (in_range
            .withColumn("session_no", F.row_number().over(Window.orderBy("date")))
            .select("exchange", "date", "session_no"))


def select_run_dates(spark: SparkSession, holidays: DataFrame, date=None, start=None,
                     end=None, as_of=None, exchange: str = DEFAULT_EXCHANGE) -> DataFrame:
    """Days a run processes: one given date (not checked against the calendar),
    else the sessions from ``start`` to ``end``, else ``as_of`` if it is a session."""
    date, start, end, as_of = map(_as_date, (date, start, end, as_of))
    if date is not None:
        return spark.createDataFrame([(date,)], "date DATE")
    sessions = session_calendar(holidays, exchange).select("date")
    if start is not None and end is not None:
        return sessions.where(F.col("date").between(start, end))
    if as_of is not None:
        return sessions.where(F.col("date") == F.lit(as_of))
    raise ValueError("give a date, a start and end, or an as_of date")


def lookback_window(holidays: DataFrame, as_of, days: int = 365,
                    exchange: str = DEFAULT_EXCHANGE) -> DataFrame:
    """First and last session within ``[as_of - days, as_of]``; one row.

    With no session in the span the job fails when it runs.
    """
    as_of = _as_date(as_of)
    lo = as_of - dt.timedelta(days=days)
    span = (session_calendar(holidays, exchange)
            .where(F.col("date").between(lo, as_of))
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date")))
    failed = F.raise_error(F.lit(f"no {exchange} session between {lo} and {as_of}"))
    return span.select(
        F.lit(as_of).alias("as_of"),
        F.when(F.col("start_date").isNull(), failed.cast("date"))
         .otherwise(F.col("start_date")).alias("start_date"),
        F.col("end_date"))

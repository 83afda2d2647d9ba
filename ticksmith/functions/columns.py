"""Scalar column expressions.

Spark runs with ANSI SQL on, so every cast or division that can meet bad data
uses the ``try_`` form and yields NULL instead of failing the whole job.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent, white space around it. Thousands separators, words and
# NaN/Infinity do not match.
_DECIMAL_TEXT = r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"

# Leading or trailing white space: spaces, tabs, line breaks.
_EDGE_SPACE = r"^\s+|\s+$"

# Largest magnitude a double may have and still convert to BIGINT.
_LONG_LIMIT = 9.2e18


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value passes through."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (``trim`` keeps tabs)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def text_to_number(c: Column | str) -> Column:
    """Read text as a decimal number, with or without white space around it.

    Empty text, words such as ``nan``, ``n/a``, ``-`` or ``#N/A`` and numbers
    with thousands separators all give NULL.
    """
    text = _col(c)
    # The cast ignores white space at the ends, so nothing is cut off first.
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def whole_or_null(c: Column | str) -> Column:
    """A double kept as BIGINT only when it is a whole number."""
    d = _col(c)
    return F.when((d == F.floor(d)) & (F.abs(d) < _LONG_LIMIT), d.cast("long"))


def text_to_count(c: Column | str) -> Column:
    """Read text as a count: ``"12"`` and ``"12.0"`` give 12, ``"12.5"`` NULL."""
    return whole_or_null(text_to_number(c))


def text_to_date(c: Column | str) -> Column:
    """The calendar date written in the first ten characters (YYYY-MM-DD);
    a time or offset after it is ignored."""
    return F.try_to_date(F.substring(_col(c), 1, 10), "yyyy-MM-dd")


def normalize_side(c: Column | str) -> Column:
    """Upper-case the option side and strip surrounding white space.
    Other values are kept as they are; NULL stays NULL."""
    # Nearly every side is already C or P and needs no pattern.
    return F.when(_col(c).isin("C", "P"), _col(c)).otherwise(F.upper(strip_space(c)))


def mid_price(bid: Column | str, ask: Column | str) -> Column:
    """Mean of bid and ask, skipping a missing side; NULL with neither."""
    b, a = _col(bid), _col(ask)
    return F.coalesce((b + a) / F.lit(2.0), b, a)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, NULL when either is NULL or den is 0."""
    return F.try_divide(_col(num), _col(den))


def local_date(ts: Column | str, zone: str, spark: SparkSession | None = None) -> Column:
    """Calendar date of an instant as seen on a wall clock in ``zone``.

    Independent of the session time zone: the instant is rendered as local
    wall time (TIMESTAMP_NTZ) in ``zone`` and then truncated to a date.
    """
    spark = spark or SparkSession.getActiveSession()
    session_zone = spark.conf.get("spark.sql.session.timeZone")
    wall = F.convert_timezone(F.lit(session_zone), F.lit(zone),
                              _col(ts).cast("timestamp_ntz"))
    return F.to_date(wall)

"""Schemas and fixed column lists of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw option quotes as stored by chain ingestion.
RAW_QUOTES = T.StructType([
    T.StructField("source_seq", T.LongType()),
    T.StructField("underlying", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("expiry", T.DateType()),
    T.StructField("strike", T.DoubleType()),
    T.StructField("cp", T.StringType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
    T.StructField("mid", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("open_interest", T.LongType()),
    T.StructField("implied_vol", T.DoubleType()),
])
RAW_QUOTE_COLUMNS = [f.name for f in RAW_QUOTES.fields]

# Clean option snapshot columns, in written order.
CLEAN_QUOTES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("expiry", T.DateType()),
    T.StructField("strike", T.DoubleType()),
    T.StructField("cp", T.StringType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
    T.StructField("mid", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("open_interest", T.LongType()),
    T.StructField("implied_vol", T.DoubleType()),
    T.StructField("moneyness", T.DoubleType()),
    T.StructField("underlying", T.StringType()),
])
CLEAN_QUOTE_COLUMNS = [f.name for f in CLEAN_QUOTES.fields]

# Quotes that cleaning drops, with each reason flagged.
REJECTED_QUOTES = T.StructType([
    T.StructField("source_seq", T.LongType()),
    T.StructField("underlying", T.StringType()),
    T.StructField("date", T.DateType()),
    *[T.StructField(reason, T.BooleanType()) for reason in (
        "bid_le_zero", "ask_le_zero", "bid_gt_ask", "zero_vol_oi", "null_liquidity", "null_strike", "superseded")],
])

# Raw and clean daily bars.
BARS = T.StructType([
    T.StructField("underlying", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])
BAR_COLUMNS = [f.name for f in BARS.fields]
BAR_VALUE_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]
PRICE_COLUMNS = ["open", "high", "low", "close"]

SPLITS = T.StructType([
    T.StructField("underlying", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("ratio", T.DoubleType()),
])

HOLIDAYS = T.StructType([
    T.StructField("exchange", T.StringType()),
    T.StructField("holiday", T.DateType()),
    T.StructField("kind", T.StringType()),
    T.StructField("description", T.StringType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("kind", T.StringType()),
    T.StructField("underlying", T.StringType()),
])

# The fields used of a provider quote inside a landed chain document; every one is text.
QUOTE_VALUES = ["strike", "bid", "ask", "volume", "openInterest", "impliedVolatility"]
QUOTE_FIELDS = ["contractSymbol", *QUOTE_VALUES]


def chain_documents(quote: T.DataType) -> T.StructType:
    """Landed chain documents whose call and put lists hold quotes of the given type."""
    return T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("underlying", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("expiry", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("calls", T.ArrayType(quote)),
        T.StructField("puts", T.ArrayType(quote)),
    ])


CHAIN_FEED = chain_documents(T.StructType([T.StructField(n, T.StringType()) for n in QUOTE_FIELDS]))
# Without contract symbols, which are long and needed by no stored table.
CHAIN_VALUES = chain_documents(T.StructType([T.StructField(n, T.StringType()) for n in QUOTE_VALUES]))
# Quotes as maps keep whatever field names a provider uses.
CHAIN_MAPS = chain_documents(T.MapType(T.StringType(), T.StringType()))

BAR_FEED = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("underlying", T.StringType()),
    T.StructField("pulled_for", T.DateType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("date", T.StringType()),
    T.StructField("open", T.StringType()),
    T.StructField("high", T.StringType()),
    T.StructField("low", T.StringType()),
    T.StructField("close", T.StringType()),
    T.StructField("adj_close", T.StringType()),
    T.StructField("volume", T.StringType()),
])

SNAPSHOT_KEY = ["underlying", "date"]

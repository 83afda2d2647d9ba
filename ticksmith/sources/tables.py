"""Readers for the stored tables of a dataset root.

A dataset root holds one Parquet dataset per table (``<root>/<name>.parquet``,
a file or a folder of files). Every reader passes an explicit schema, so no
footer is sampled for inference, and returns the rows exactly as stored;
the operators decide how NaN and bad values are treated. Column pruning and
filter pushdown reach the Parquet scan because nothing here projects or
computes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ticksmith import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def option_quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "option_quotes", schemas.RAW_QUOTES)


def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_bars", schemas.BARS)


def stock_splits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stock_splits", schemas.SPLITS)


def exchange_holidays(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "exchange_holidays", schemas.HOLIDAYS)


def chain_feed(spark: SparkSession, root: str, schema: T.StructType = schemas.CHAIN_FEED) -> DataFrame:
    return read_table(spark, root, "chain_feed", schema)


def bar_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bar_feed", schemas.BAR_FEED)


def event_calendar(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_calendar", schemas.EVENTS)

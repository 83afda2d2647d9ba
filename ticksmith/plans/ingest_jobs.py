"""Ingest jobs: landed provider feeds to stored raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith import schemas
from ticksmith.operators import ingest as ing
from ticksmith.operators.schema_ops import conform_schema as conform
from ticksmith.sources import feeds, sinks, tables


def parse_bar_feed(spark: SparkSession, root: str) -> DataFrame:
    return feeds.parse_bar_feed(tables.bar_feed(spark, root))


def flatten_chains(spark: SparkSession, root: str) -> DataFrame:
    return feeds.flatten_chains(tables.chain_feed(spark, root)).select(*feeds.FLAT_CHAIN_COLUMNS)


def current_snapshot_gate(spark: SparkSession, root: str) -> DataFrame:
    return feeds.current_snapshot_gate(tables.chain_feed(spark, root))


def ingest_options(spark: SparkSession, root: str) -> DataFrame:
    return ing.ingest_options(tables.chain_feed(spark, root, schemas.CHAIN_VALUES))


def ingest_bars(spark: SparkSession, root: str, as_of="2025-12-31") -> DataFrame:
    return ing.ingest_bars(tables.bar_feed(spark, root), tables.exchange_holidays(spark, root), as_of)


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Landed bar lines forced onto the raw bar column list: batch columns
    dropped, order fixed, types cast."""
    return conform(feeds.parse_bar_feed(tables.bar_feed(spark, root)), schemas.BARS)


def run_ingest_options(spark: SparkSession, root: str, out: str) -> None:
    """Store raw snapshots from every landed chain document below ``out``.

    ``quotes/`` is partitioned by date and underlying; only partitions with
    rows are replaced, so an empty or fully stale day never wipes stored
    data. ``manifest/`` lists every requested snapshot (each document's
    symbol and trade date) with its rows and columns, written after the
    data; an empty snapshot records ``rows = 0`` only where nothing is
    stored. Bad values become NULLs, so one bad day never stops the others.
    """
    chains = tables.chain_feed(spark, root, schemas.CHAIN_VALUES)
    raw = ing.ingest_options(chains)
    sinks.write_partitioned(raw, f"{out}/quotes", ["date", "underlying"],
                            ["expiry", "cp", "strike"])
    requested = chains.select(F.col("trade_date").alias("date"), "underlying").distinct()
    counts = raw.groupBy("date", "underlying").agg(F.count(F.lit(1)).alias("rows"))
    manifest = requested.join(counts, ["date", "underlying"], "left").select(
        "date", "underlying", F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
        F.array(*[F.lit(c) for c in schemas.RAW_QUOTE_COLUMNS]).alias("cols"))
    sinks.merge_manifest(spark, f"{out}/manifest", manifest, ["date", "underlying"],
                         keep_stored_when_empty=True)


def run_ingest_bars(spark: SparkSession, root: str, out: str, as_of="2025-12-31") -> None:
    """Store raw bars below ``out``: ``bars/`` partitioned by underlying,
    replacing only the symbols ingested now; ``manifest/`` rows and columns
    per symbol. Rerunning with the same ``as_of`` stores the same data."""
    raw = ing.ingest_bars(tables.bar_feed(spark, root), tables.exchange_holidays(spark, root), as_of)
    sinks.write_partitioned(raw, f"{out}/bars", ["underlying"], ["date"])
    manifest = raw.groupBy("underlying").agg(F.count(F.lit(1)).alias("rows")).select(
        "underlying", "rows",
        F.array(*[F.lit(c) for c in schemas.BAR_VALUE_COLUMNS]).alias("cols"))
    sinks.merge_manifest(spark, f"{out}/manifest", manifest, ["underlying"])

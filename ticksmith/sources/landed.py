"""Readers for landed provider files and stored snapshot folders.

* Provider bar files (CSV with a header, JSON lines or Parquet) arrive with
  provider headers: any case, padding, ``Adj Close``. They are read as text,
  and their headers are normalised to the bar feed's columns, so the same
  lenient parsing applies to them.
* Provider chain documents arrive as JSON lines and are read with the chain
  schema in permissive mode. A corrupt line becomes a row of NULLs and is
  dropped, and the rest of the file still loads.
* Stored raw snapshots tolerate corrupt or missing files (an unreadable raw
  day is an empty day). Stored clean snapshots must exist: a missing clean
  store is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith import schemas
from ticksmith.operators.schema_ops import canonical_bar_name, conform_schema
from ticksmith.sources import versions
from ticksmith.sources.feeds import unify_spellings
from ticksmith.sources.sinks import path_exists


def read_provider_bars(spark: SparkSession, path: str, underlying: str | None = None,
                       fmt: str = "csv", batch_id: int | None = None, pulled_for=None,
                       landed_at=None) -> DataFrame:
    """Provider bar files as bar-feed rows (every value text).

    Headers are normalised (``Adj Close`` becomes ``adj_close``); a missing
    adjusted-close column is copied from ``close``. The symbol comes from an
    ``underlying`` column when the file has one, else from the argument.
    Batch identity columns are filled from the arguments.
    """
    reader = spark.read.option("header", "true") if fmt == "csv" else spark.read
    if fmt == "csv":
        raw = reader.option("inferSchema", "false").csv(path)
    elif fmt == "json":
        raw = reader.option("primitivesAsString", "true").json(path)
    else:
        raw = reader.parquet(path)
    renamed = raw.select(*[F.col(f"`{c}`").cast("string").alias(canonical_bar_name(c))
                           for c in raw.columns])
    missing = [c for c in ("date", "open", "high", "low", "close", "volume") if c not in renamed.columns]
    if missing:
        raise ValueError(f"provider bars lack required columns: {missing}")
    if "adj_close" not in renamed.columns:
        renamed = renamed.withColumn("adj_close", F.col("close"))
    if "underlying" not in renamed.columns:
        if underlying is None:
            raise ValueError("provider bars carry no symbol column; pass underlying")
        renamed = renamed.withColumn("underlying", F.lit(underlying))
    stamped = renamed.withColumns({
        "batch_id": F.lit(batch_id).cast("long"),
        "pulled_for": F.lit(pulled_for).cast("date"),
        "landed_at": F.lit(landed_at).cast("timestamp")})
    return conform_schema(stamped, schemas.BAR_FEED)


def read_chain_documents(spark: SparkSession, path: str) -> DataFrame:
    """Landed chain documents (JSON lines) with the chain schema, whatever spelling of
    its fields a provider uses. Lines that cannot be parsed are dropped; documents
    missing a key field are too."""
    docs = (spark.read.schema(schemas.CHAIN_MAPS).option("mode", "PERMISSIVE")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]").json(path))
    return unify_spellings(docs.where(F.col("doc_id").isNotNull() & F.col("underlying").isNotNull()
                                      & F.col("trade_date").isNotNull() & F.col("captured_at").isNotNull()))


def read_raw_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Stored raw quote snapshots (partitioned by date and underlying).
    Corrupt files are skipped and a missing store reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schemas.RAW_QUOTES)
    stored = spark.read.schema(schemas.RAW_QUOTES).option("ignoreCorruptFiles", "true").parquet(path)
    return stored.select(*schemas.RAW_QUOTE_COLUMNS)


def read_clean_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Stored clean snapshots; a missing store is an error."""
    return versions.read(spark, path, schemas.CLEAN_QUOTES)


def read_clean_bars(spark: SparkSession, path: str) -> DataFrame:
    """Stored clean bars; a missing store is an error."""
    return versions.read(spark, path, schemas.BARS)

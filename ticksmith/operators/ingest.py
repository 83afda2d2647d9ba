"""Ingest: landed provider feeds to stored raw quotes and bars.

Arrival order and ``source_seq``. A snapshot's documents arrive in order of
``captured_at`` then ``doc_id``; inside a document quotes go by their position
in their list, calls before puts at the same position. ``source_seq`` must be
unique across the table and rise with that order within a snapshot. Every day
has its own range of numbers, in which each document gets as many as its lists
are long. So only documents (one row per fetched expiry) are ordered, never
quotes, and days ingested apart never share a number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.functions import local_date, mid_price
from ticksmith.operators.calendar import lookback_window
from ticksmith.operators.quotes import first_in
from ticksmith.schemas import BAR_COLUMNS, RAW_QUOTE_COLUMNS
from ticksmith.sources.feeds import EXCHANGE_ZONE, listed_quotes, parse_bar_feed, quote_values

NUMBERS_PER_DAY = 2 ** 44
_SIDE_RANK = {"C": 0, "P": 1}


def current_documents(chains: DataFrame) -> DataFrame:
    """Documents whose capture falls on their trade date in exchange time."""
    capture_date = local_date("captured_at", EXCHANGE_ZONE, chains.sparkSession)
    return chains.where(capture_date == F.col("trade_date"))


def document_lengths(docs: DataFrame) -> DataFrame:
    """Arrival keys of each document with ``slots``, the numbers its quotes take up."""
    longest = F.greatest(F.size("calls.strike"), F.size("puts.strike"), F.lit(0))
    return docs.select("doc_id", "underlying", "trade_date", "captured_at",
                       (longest.cast("long") * 2).alias("slots"))


def document_starts(lengths: DataFrame) -> DataFrame:
    """(doc_id, start): the number before which all earlier documents of the day end.

    Symbols take up the day's numbers in order. One task orders a day's symbols, by their
    sums, and others the documents of single snapshots.
    """
    snapshot, rows_before = ["trade_date", "underlying"], (Window.unboundedPreceding, -1)
    symbols = lengths.groupBy(*snapshot).agg(F.sum("slots").alias("_all")).select(*snapshot, F.coalesce(F.sum(
        "_all").over(Window.partitionBy("trade_date").orderBy("underlying").rowsBetween(*rows_before)),
        F.lit(0)).alias("_others"))
    earlier = Window.partitionBy(*snapshot).orderBy("captured_at", "doc_id").rowsBetween(*rows_before)
    day = F.datediff("trade_date", F.lit("1970-01-01").cast("date")).cast("long")
    return lengths.withColumn("_own", F.coalesce(F.sum("slots").over(earlier), F.lit(0))).join(
        symbols, snapshot).select("doc_id", (day * NUMBERS_PER_DAY + F.col("_others") + F.col("_own")).alias("start"))


def chain_rows(docs: DataFrame) -> DataFrame:
    """Every contract row of the given documents with its arrival keys
    (``captured_at``, ``doc_id``, ``side``, ``pos``) and typed fields."""
    side = F.when(F.col("cp") == "C", F.lit(_SIDE_RANK["C"])).otherwise(F.lit(_SIDE_RANK["P"]))
    return listed_quotes(docs).select("*", *quote_values()).select(
        "doc_id", "captured_at", side.alias("side"), "pos", "underlying",
        F.col("trade_date").alias("date"), "expiry", "strike", "cp", "bid", "ask",
        mid_price("bid", "ask").alias("mid"), "volume", "open_interest", "implied_vol")


def first_arrivals(rows: DataFrame) -> DataFrame:
    """Per contract (NULL strikes alike) the row that arrived first."""
    first = (Window.partitionBy("underlying", "date", "expiry", "cp", "strike")
             .orderBy("captured_at", "doc_id", "pos", "side"))
    return rows.withColumn("_first", first_in(first)).where("_first").drop("_first")


def with_source_seq(rows: DataFrame, lengths: DataFrame) -> DataFrame:
    """Raw quote columns with ``source_seq`` built from the documents' lengths."""
    seq = F.col("start") + F.col("pos").cast("long") * 2 + F.col("side")
    return rows.join(document_starts(lengths), "doc_id").select(
        seq.alias("source_seq"), *RAW_QUOTE_COLUMNS[1:])


def ingest_options(chains: DataFrame) -> DataFrame:
    """Raw quote rows from landed chain documents.

    Stale captures are dropped, both sides flattened, text parsed leniently,
    ``mid`` the mean of the sides present, and per contract (NULL strikes
    alike) only the first arrival kept.
    """
    docs = current_documents(chains)
    return with_source_seq(first_arrivals(chain_rows(docs)), document_lengths(docs))


def chosen_bar_batches(feed: DataFrame, as_of: dt.date) -> DataFrame:
    """Per symbol, the download to ingest: latest ``pulled_for`` on or before
    ``as_of``, then latest ``landed_at``, then largest ``batch_id``."""
    batches = (feed.where(F.col("pulled_for") <= F.lit(as_of))
               .select("batch_id", "underlying", "pulled_for", "landed_at").distinct())
    newest = Window.partitionBy("underlying").orderBy(
        F.col("pulled_for").desc(), F.col("landed_at").desc(), F.col("batch_id").desc())
    return (batches.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1)
            .select("batch_id", "underlying"))


def ingest_bars(feed: DataFrame, holidays: DataFrame, as_of="2025-12-31") -> DataFrame:
    """Typed raw bars for the trailing year from each symbol's latest download.

    The window runs from the first to the last session in the 365 days up to
    ``as_of`` (no session is an error); rows of the chosen batch dated in it
    are kept, repeats included.
    """
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    window = lookback_window(holidays, as_of).first()
    chosen = chosen_bar_batches(feed, as_of)
    rows = parse_bar_feed(feed.join(chosen, ["batch_id", "underlying"], "left_semi"))
    return rows.where(F.col("date").between(window["start_date"], window["end_date"])) \
        .select(*BAR_COLUMNS)

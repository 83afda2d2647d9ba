"""Streams that keep the stored raw and clean tables current as data lands.

Each stream reads landed files with Structured Streaming and stores every
micro-batch with ``foreachBatch`` under the micro-batch's own id. Every few
micro-batches are then merged into a table divided by snapshot or symbol,
which readers open instead. What counts is chosen by rank, so the
result never depends on arrival order or batching.

Progress lives in the query's checkpoint location; after a stop or failure
the stream resumes from the last committed micro-batch and a replayed batch
produces the same stored state. Nothing is kept in executor memory between
batches, so losing executors loses no state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ticksmith import schemas
from ticksmith.operators import ingest as ing
from ticksmith.operators import quotes as q
from ticksmith.session import new_work_folder
from ticksmith.sources import feeds, tables
from ticksmith.streaming.compaction import StreamedTable
from ticksmith.streaming.sources import stream_table

_SNAP = schemas.SNAPSHOT_KEY
#: Micro-batches between two merges.
COMPACT_EVERY = 16


class _StreamHandler:
    """``foreachBatch`` handler that keeps some streamed tables."""

    def __init__(self, tables_: dict[str, StreamedTable], compact_every: int):
        self.tables, self.compact_every = tables_, compact_every

    def rows(self, batch: DataFrame) -> dict[str, DataFrame]:
        """What counts of a micro-batch's rows for each table."""
        raise NotImplementedError

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        for name, rows in self.rows(batch).items():
            self.tables[name].add(rows, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self.compact(batch.sparkSession)

    def compact(self, spark: SparkSession) -> None:
        for table in self.tables.values():
            table.compact(spark)

    def start(self, source: DataFrame, checkpoint: str, available_now: bool,
              processing_time: str | None) -> StreamingQuery:
        writer = source.writeStream.foreachBatch(self).option("checkpointLocation", checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()


def _summed(keys: list[str], counts: list[str]) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts])


# Clean options ------------------------------------------------------------

_CLEAN_STATE = T.StructType(schemas.RAW_QUOTES.fields + [T.StructField("moneyness", T.DoubleType())])
_RULE_COUNTS = ["initial", "by_bid_le_zero", "by_ask_le_zero", "by_bid_gt_ask", "by_zero_vol_oi",
                "by_null_liquidity", "kept"]
_COUNTS = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("underlying", T.StringType()),
    *[T.StructField(c, T.LongType()) for c in _RULE_COUNTS]])


def clean_options_tables(out: str) -> dict[str, StreamedTable]:
    """``quotes``: each contract's winning quote, by snapshot; ``counts``: rule counts per snapshot."""
    return {"quotes": StreamedTable(f"{out}/quotes", _CLEAN_STATE, ["date", "underlying"],
                                    q.dedupe_highest_open_interest, ["expiry", "cp", "strike"]),
            "counts": StreamedTable(f"{out}/counts", _COUNTS, ["date"], _summed(_SNAP, _RULE_COUNTS))}


class CleanOptionsUpsert(_StreamHandler):
    """Keeps each contract's winning quote and the rule counts of every snapshot.

    The winner of a contract is the highest open interest, ties to the smaller
    ``source_seq``, among the quotes of a micro-batch and then among winners.
    """

    def __init__(self, bars: DataFrame, out: str, compact_every: int = COMPACT_EVERY):
        super().__init__(clean_options_tables(out), compact_every)
        self.spot = q.spot_by_snapshot(bars)

    def rows(self, batch: DataFrame) -> dict[str, DataFrame]:
        flagged = q.with_rule_flags(q.scrub_quotes(batch))
        counts = flagged.groupBy(*_SNAP).agg(
            F.count(F.lit(1)).alias("initial"),
            *[F.count_if(c).alias(f"by_{c}") for c in
              ("bid_le_zero", "ask_le_zero", "bid_gt_ask", "zero_vol_oi")],
            F.count_if(F.coalesce(q.price_test(), F.lit(False)) & F.col("null_liquidity"))
            .alias("by_null_liquidity"),
            F.count_if("passes").alias("kept"))
        candidates = q.normalize_contracts(flagged.where("passes").select(*schemas.RAW_QUOTE_COLUMNS))
        winners = q.dedupe_highest_open_interest(candidates).join(self.spot, _SNAP, "left").withColumn(
            "moneyness", F.try_divide(F.col("strike"), F.col("spot")))
        return {"quotes": winners, "counts": counts}


def start_clean_options_stream(quotes_stream: DataFrame, bars: DataFrame, out: str,
                               checkpoint: str, available_now: bool = False,
                               processing_time: str | None = None,
                               compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start keeping the clean quotes below ``out`` current."""
    return CleanOptionsUpsert(bars, out, compact_every).start(quotes_stream, checkpoint, available_now,
                                                              processing_time)


def read_streamed_clean_options(spark: SparkSession, out: str, **snapshot) -> DataFrame:
    """Current clean quotes, all or those of the given ``date`` and ``underlying``."""
    return clean_options_tables(out)["quotes"].read(spark, **snapshot).select(*schemas.CLEAN_QUOTE_COLUMNS)


def read_streamed_clean_summary(spark: SparkSession, out: str) -> DataFrame:
    """Current per-snapshot drop counts: rule counts summed over micro-batches,
    ``after`` from the stored winners."""
    counts = clean_options_tables(out)["counts"].read(spark)
    after = read_streamed_clean_options(spark, out).groupBy(*_SNAP).agg(
        F.count(F.lit(1)).alias("after"))
    joined = counts.join(after, _SNAP, "left").fillna(0, ["after"])
    return joined.select("date", "underlying", F.lit("ok").alias("status"), "by_bid_le_zero",
                         "by_ask_le_zero", "by_bid_gt_ask", "by_zero_vol_oi", "by_null_liquidity",
                         "kept", "initial", F.col("kept").alias("before"), "after",
                         (F.col("kept") - F.col("after")).alias("deduped"),
                         F.col("after").alias("rows_out"))


def stream_clean_options(spark: SparkSession, root: str) -> DataFrame:
    """Stream every landed raw quote of ``root`` into a fresh clean table and
    return the table once all landed files are processed."""
    work = new_work_folder(spark, "stream-clean-options")
    handler = CleanOptionsUpsert(tables.daily_bars(spark, root), work)
    handler.start(stream_table(spark, root, "option_quotes", schemas.RAW_QUOTES), f"{work}/_checkpoint",
                  True, None).awaitTermination()
    handler.compact(spark)
    return read_streamed_clean_options(spark, work)


# Chain ingest -------------------------------------------------------------

_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("underlying", T.StringType()),
    T.StructField("trade_date", T.DateType()), T.StructField("captured_at", T.TimestampType()),
    T.StructField("slots", T.LongType())])
_ROWS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("captured_at", T.TimestampType()),
    T.StructField("side", T.IntegerType()), T.StructField("pos", T.IntegerType()),
    *[f for f in schemas.RAW_QUOTES.fields if f.name != "source_seq"]])
_STALE = T.StructType([
    T.StructField("underlying", T.StringType()), T.StructField("trade_date", T.DateType()),
    T.StructField("stale_documents", T.LongType())])


def chain_ingest_tables(out: str) -> dict[str, StreamedTable]:
    """``rows``: first arrivals by snapshot; ``docs``: current documents; ``stale``: counts of stale ones."""
    return {"rows": StreamedTable(f"{out}/rows", _ROWS, ["date", "underlying"], ing.first_arrivals,
                                  ["expiry", "cp", "strike"]),
            "docs": StreamedTable(f"{out}/docs", _DOCS, ["trade_date"],
                                  lambda docs: docs.dropDuplicates(["doc_id"])),
            "stale": StreamedTable(f"{out}/stale", _STALE, ["trade_date"],
                                   _summed(["underlying", "trade_date"], ["stale_documents"]))}


class ChainIngestUpsert(_StreamHandler):
    """Keeps the first arrival of every contract and the register of current documents.

    Stale captures are counted and never stored. An earlier capture that lands later
    still wins.
    """

    def __init__(self, out: str, compact_every: int = COMPACT_EVERY):
        super().__init__(chain_ingest_tables(out), compact_every)

    def rows(self, batch: DataFrame) -> dict[str, DataFrame]:
        gate = feeds.current_snapshot_gate(batch)
        docs = ing.current_documents(batch)
        return {"rows": ing.first_arrivals(ing.chain_rows(docs)),
                "docs": ing.document_lengths(docs).dropDuplicates(["doc_id"]),
                "stale": gate.where(~F.col("is_current")).groupBy("underlying", "trade_date").agg(
                    F.count(F.lit(1)).alias("stale_documents"))}


def start_chain_ingest_stream(chains_stream: DataFrame, out: str, checkpoint: str,
                              available_now: bool = False,
                              processing_time: str | None = None) -> StreamingQuery:
    return ChainIngestUpsert(out).start(chains_stream, checkpoint, available_now, processing_time)


def read_streamed_raw_quotes(spark: SparkSession, out: str) -> DataFrame:
    """The stored raw quotes with ``source_seq`` rebuilt from the register."""
    stored = chain_ingest_tables(out)
    return ing.with_source_seq(stored["rows"].read(spark), stored["docs"].read(spark))


def stream_ingest_options(spark: SparkSession, root: str) -> DataFrame:
    """Stream every landed chain document of ``root`` into fresh raw snapshots."""
    work = new_work_folder(spark, "stream-ingest-options")
    handler = ChainIngestUpsert(work)
    handler.start(stream_table(spark, root, "chain_feed", schemas.CHAIN_VALUES), f"{work}/_checkpoint",
                  True, None).awaitTermination()
    handler.compact(spark)
    return read_streamed_raw_quotes(spark, work)


# Bar ingest ---------------------------------------------------------------

_DOWNLOAD = ["pulled_for", "landed_at", "batch_id"]
_DATED_BARS = T.StructType([*schemas.BARS.fields, T.StructField("pulled_for", T.DateType()),
                            T.StructField("landed_at", T.TimestampType()),
                            T.StructField("batch_id", T.LongType())])


def newest_downloads(rows: DataFrame) -> DataFrame:
    """Bars of each symbol's newest download: later ``pulled_for``, then ``landed_at``, then ``batch_id``."""
    newest = F.max(F.struct(*_DOWNLOAD)).over(Window.partitionBy("underlying"))["batch_id"]
    return rows.withColumn("_newest", newest).where(F.col("batch_id") == F.col("_newest")).drop("_newest")


class BarIngestReplace(_StreamHandler):
    """Keeps the bars of each symbol's newest download, in however many micro-batches it comes."""

    def __init__(self, out: str, compact_every: int = COMPACT_EVERY):
        super().__init__({"bars": StreamedTable(f"{out}/bars", _DATED_BARS, ["underlying"], newest_downloads,
                                                ["date"])}, compact_every)

    def rows(self, batch: DataFrame) -> dict[str, DataFrame]:
        return {"bars": newest_downloads(feeds.parse_bar_feed(batch))}


def start_bar_ingest_stream(feed_stream: DataFrame, out: str, checkpoint: str,
                            available_now: bool = False,
                            processing_time: str | None = None) -> StreamingQuery:
    return BarIngestReplace(out).start(feed_stream, checkpoint, available_now, processing_time)


def read_streamed_bars(spark: SparkSession, out: str, lookback_days: int = 365) -> DataFrame:
    """Each symbol's bars of its newest download, within the days before ``pulled_for``."""
    in_window = F.col("date").between(F.date_sub("pulled_for", lookback_days), F.col("pulled_for"))
    return BarIngestReplace(out).tables["bars"].read(spark).where(in_window).select(*schemas.BAR_COLUMNS)


def stream_ingest_bars(spark: SparkSession, root: str) -> DataFrame:
    """Stream every landed bar download of ``root`` into fresh raw bars."""
    work = new_work_folder(spark, "stream-ingest-bars")
    handler = BarIngestReplace(work)
    handler.start(stream_table(spark, root, "bar_feed", schemas.BAR_FEED), f"{work}/_checkpoint",
                  True, None).awaitTermination()
    handler.compact(spark)
    return read_streamed_bars(spark, work)

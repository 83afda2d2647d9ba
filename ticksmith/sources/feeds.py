"""Typed views of the landed provider feeds.

Provider files carry every value as text. Parsing is lenient and never
fails a job: anything that is not a plain decimal number becomes NULL, and
counts are kept only when whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksmith import schemas
from ticksmith.functions import local_date, text_to_count, text_to_date, text_to_number
from ticksmith.operators.schema_ops import QUOTE_ALIASES

EXCHANGE_ZONE = "America/New_York"

# Provider quote fields and the columns they become.
_QUOTE_NUMBERS = {"strike": "strike", "bid": "bid", "ask": "ask", "implied_vol": "impliedVolatility"}
_QUOTE_COUNTS = {"volume": "volume", "open_interest": "openInterest"}


def parse_bar_feed(feed: DataFrame) -> DataFrame:
    """One typed row per landed bar line, batch identity kept.

    ``date`` is the calendar date in the first ten characters (any time or
    offset after it is ignored); prices are lenient decimals; volume is a
    whole number or NULL.
    """
    return feed.select(
        "batch_id", "underlying", "pulled_for", "landed_at",
        text_to_date("date").alias("date"),
        *[text_to_number(c).alias(c) for c in ("open", "high", "low", "close", "adj_close")],
        text_to_count("volume").alias("volume"))


def current_snapshot_gate(chains: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Per chain document: the capture date in exchange local time and
    whether it equals the trade date the document claims."""
    capture_date = local_date("captured_at", zone, chains.sparkSession)
    return chains.select("doc_id", "underlying", "trade_date", capture_date.alias("capture_date")) \
        .withColumn("is_current", F.col("capture_date") == F.col("trade_date"))


def unify_spellings(chains: DataFrame) -> DataFrame:
    """Chain documents of quotes as maps, brought to the common field names.

    Providers spell implied volatility and open interest differently. The first
    spelling of ``QUOTE_ALIASES`` that any quote of a document has counts for the
    whole document, also where its value is null; with none the field is null.
    """
    landed = F.flatten(F.transform(F.concat(*[F.coalesce(side, F.array()) for side in ("calls", "puts")]),
                                   F.map_keys))
    chosen = {name: F.lit(name) for name in schemas.QUOTE_FIELDS}
    for spellings in QUOTE_ALIASES.values():
        chosen[spellings[0]] = F.coalesce(*[F.when(F.array_contains("_landed", name), name)
                                            for name in spellings])
    named = chains.withColumn("_landed", F.array_distinct(landed)).withColumn(
        "_fields", F.struct(*[field.alias(name) for name, field in chosen.items()]))
    return named.withColumns({side: F.transform(side, lambda quote: F.struct(*[
        F.try_element_at(quote, F.col(f"_fields.{name}")).alias(name) for name in chosen]))
        for side in ("calls", "puts")}).drop("_landed", "_fields")


def listed_quotes(chains: DataFrame) -> DataFrame:
    """One row per listed contract of every document, with its provider quote ``_q`` as landed.

    Calls give side 'C' and puts 'P'; ``pos`` is the 0-based position in its
    list; NULL or empty lists give no rows.
    """
    sides = chains.select(
        "doc_id", "underlying", "trade_date", "expiry", "captured_at",
        F.explode(F.array(
            F.struct(F.lit("C").alias("cp"), F.col("calls").alias("quotes")),
            F.struct(F.lit("P").alias("cp"), F.col("puts").alias("quotes")))).alias("_side"))
    return sides.select(
        "doc_id", "underlying", "trade_date", text_to_date("expiry").alias("expiry"), "captured_at",
        F.col("_side.cp").alias("cp"), F.posexplode("_side.quotes").alias("pos", "_q"))


def quote_values() -> list[Column]:
    """Typed numbers of a provider quote ``_q``."""
    return [*[text_to_number(F.col(f"_q.{src}")).alias(dst) for dst, src in _QUOTE_NUMBERS.items()],
            *[text_to_count(F.col(f"_q.{src}")).alias(dst) for dst, src in _QUOTE_COUNTS.items()]]


def flatten_chains(chains: DataFrame) -> DataFrame:
    """One typed row per listed contract of every document, stale or repeated ones included."""
    return listed_quotes(chains).withColumn("contract_symbol", F.col("_q.contractSymbol")).select(
        "*", *quote_values()).select(*FLAT_CHAIN_COLUMNS)


FLAT_CHAIN_COLUMNS = ["doc_id", "underlying", "trade_date", "expiry", "cp", "pos",
                      "contract_symbol", "strike", "bid", "ask", "volume", "open_interest",
                      "implied_vol"]

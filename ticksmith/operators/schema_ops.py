"""Schema conformance and provider header normalisation."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Provider spellings of the adjusted close, after lower-casing and trimming.
ADJ_CLOSE_ALIASES = ("adj close", "adj_close", "adjusted close")
# Canonical bar columns a provider frame must carry.
REQUIRED_BAR_FIELDS = ("open", "high", "low", "close", "volume")


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Force ``df`` onto ``schema``: absent columns become typed NULLs, extra
    columns are dropped, the order and types follow the schema. Text that
    isn't a value of its column's type becomes NULL. Works on empty inputs too."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name).try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType))
        .alias(f.name) for f in schema.fields])


# Provider spellings per canonical quote field, in order of preference.
QUOTE_ALIASES = {
    "implied_vol": ("impliedVolatility", "implied_volatility", "impliedVol", "impliedVols"),
    "open_interest": ("openInterest", "open_interest"),
}


def resolve_aliases(df: DataFrame, aliases: dict[str, tuple[str, ...]] = QUOTE_ALIASES,
                    prefer_canonical: bool = False) -> DataFrame:
    """Rename the first present spelling of each field to its canonical name
    (a NULL column when none is present). The choice is made once on the
    schema, not per row. With ``prefer_canonical`` the canonical name wins
    when it is present, as when re-reading already cleaned data."""
    out = df
    for canonical, spellings in aliases.items():
        order = ((canonical,) + spellings) if prefer_canonical else spellings
        found = next((name for name in order if name in out.columns), None)
        others = [name for name in spellings + (canonical,) if name in out.columns and name != found]
        if found is None:
            out = out.withColumn(canonical, F.lit(None).cast("string"))
            continue
        out = out.drop(*others).withColumnRenamed(found, canonical)
    return out


def _flat_name(name: str) -> str:
    # Two-level headers arrive flattened as "('Close', 'SPY')" or "Close.SPY";
    # the first level is the field.
    match = re.match(r"^\(\s*'([^']*)'\s*,.*\)$", name)
    if match:
        return match.group(1)
    return name.split(".")[0] if "." in name else name


def canonical_bar_name(name: str) -> str:
    """Canonical column name of one provider bar header."""
    key = " ".join(_flat_name(name).strip().lower().split())
    if key in ADJ_CLOSE_ALIASES:
        return "adj_close"
    return key.replace(" ", "_")


def normalize_bar_headers(df: DataFrame) -> DataFrame:
    """Rename provider bar headers of any case, spacing or nesting to
    canonical names (``Adj Close`` becomes ``adj_close``). Required fields
    must be present; an absent ``adj_close`` column is copied from ``close``
    (NULL values are not filled)."""
    renamed = df.select(*[F.col(f"`{c}`").alias(canonical_bar_name(c)) for c in df.columns])
    missing = [c for c in REQUIRED_BAR_FIELDS if c not in renamed.columns]
    if missing:
        raise ValueError(f"provider bars lack required columns: {missing}")
    if "adj_close" not in renamed.columns:
        renamed = renamed.withColumn("adj_close", F.col("close"))
    return renamed

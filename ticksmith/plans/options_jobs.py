"""Option snapshot jobs over a dataset root.

Each ``*(spark, root)`` function reads the stored tables below ``root`` and
returns the job's result as a lazy DataFrame; the ``run_*`` functions also
write the result with its manifest and report.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith import schemas
from ticksmith.operators import chain_checks as cc
from ticksmith.operators import quotes as q
from ticksmith.session import new_work_folder
from ticksmith.sources import sinks, tables, versions


def clean_options(spark: SparkSession, root: str) -> DataFrame:
    """Tradable quotes, one per contract, with spot-based moneyness."""
    return q.clean_options(tables.option_quotes(spark, root), tables.daily_bars(spark, root))


def clean_options_with_spot(spark: SparkSession, root: str) -> DataFrame:
    return q.clean_quotes_with_spot(tables.option_quotes(spark, root),
                                    tables.daily_bars(spark, root))


def filter_bad_quotes(spark: SparkSession, root: str) -> DataFrame:
    return q.filter_bad_quotes(tables.option_quotes(spark, root))


def attach_spot(spark: SparkSession, root: str) -> DataFrame:
    return q.attach_spot(tables.option_quotes(spark, root), tables.daily_bars(spark, root))


def dedupe_keep_first(spark: SparkSession, root: str) -> DataFrame:
    return q.dedupe_keep_first(tables.option_quotes(spark, root))


def rejected_quotes(spark: SparkSession, root: str) -> DataFrame:
    return q.rejected_quotes(tables.option_quotes(spark, root))


def clean_summary(spark: SparkSession, root: str, requested: DataFrame | None = None) -> DataFrame:
    return q.clean_summary(tables.option_quotes(spark, root), requested)


def partition_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns of every clean snapshot partition requested by the
    raw quotes, 0 rows where nothing survives."""
    raw = tables.option_quotes(spark, root)
    clean = q.clean_options(raw, tables.daily_bars(spark, root))
    return q.clean_partition_manifest(clean, q.snapshot_keys(raw))


def run_clean_options(spark: SparkSession, root: str, out: str,
                      requested: DataFrame | None = None) -> None:
    """Clean the requested snapshots (default: every raw snapshot) and store them.

    Layout below ``out``: ``options/`` clean snapshots, ordered by expiry, side
    and strike, with a record of each snapshot's rows (``read_clean_options``,
    ``read_clean_manifest``); ``summary/`` the cleaning report as JSON, one
    record per snapshot, filed by month; ``rejected/`` every dropped quote with
    its reasons (``read_rejected_quotes``). Reruns replace only their own snapshots, and a stopped
    run none: the record is written last.
    """
    store_clean_options(spark, tables.option_quotes(spark, root), tables.daily_bars(spark, root), out,
                        requested)


def store_clean_options(spark: SparkSession, raw: DataFrame, bars: DataFrame, out: str,
                        requested: DataFrame | None = None) -> None:
    """Clean the requested snapshots of ``raw`` into ``out``, as ``run_clean_options`` lays it out.

    Raw quotes that were corrected later are applied by passing them alone: each of their
    snapshots replaces its stored one, even where no quote survives, and no other is touched.
    Snapshots whose raw quotes are all gone must be requested by name.
    """
    if requested is not None:
        requested = requested.select("date", "underlying").distinct()
        raw = raw.join(requested, schemas.SNAPSHOT_KEY, "left_semi")
    else:
        requested = q.snapshot_keys(raw)
    requested = requested.checkpoint(eager=True)
    versions.replace(q.rejected_quotes(raw), f"{out}/rejected", schemas.SNAPSHOT_KEY, ["source_seq"], requested)
    _store(raw, bars, out, requested, lambda summary: sinks.merge_json_report(
        summary, f"{out}/summary", schemas.SNAPSHOT_KEY))


def _store(raw: DataFrame, bars: DataFrame, out: str, requested: DataFrame,
           store_summary: Callable[[DataFrame], object]) -> None:
    """Store the clean snapshots of ``raw``, then their summary and last the record of the snapshots.

    The summary takes its numbers of clean rows from what was just stored. Of the bars only those
    of requested snapshots are kept, so that their spots are usually few enough to be broadcast.
    """
    bars = bars.select(*schemas.SNAPSHOT_KEY, "close").join(requested, schemas.SNAPSHOT_KEY, "left_semi").checkpoint(eager=True)
    versions.replace(q.clean_options(raw, bars), f"{out}/options", ["date", "underlying"], ["expiry", "cp", "strike"],
                     requested, report=lambda stored: store_summary(q.clean_summary(raw, stored, stored)))


def run_clean_options_resumable(spark: SparkSession, root: str, out: str,
                                days_per_step: int = 250, max_steps: int | None = None) -> int:
    """Clean every raw snapshot into ``out``, resuming an interrupted run.

    The days still to do are those with a requested snapshot that isn't
    recorded as stored. Each step cleans ``days_per_step`` days: first the
    clean snapshots, then the summary rows of those days (partitioned by date,
    replaced by a repeat) and last the record, so a step cut short is redone.
    Before the first of several steps, their raw quotes are divided by step, so
    each reads its own alone. ``max_steps`` stops early, as an interruption
    would. Returns the number of steps run.
    """
    raw = tables.option_quotes(spark, root)
    bars = tables.daily_bars(spark, root)
    todo = q.snapshot_keys(raw)
    if versions.last_number(spark, f"{out}/options") >= 0:
        todo = todo.join(versions.groups(spark, f"{out}/options"), schemas.SNAPSHOT_KEY, "left_anti")
    # The list of pending days is bounded by the calendar, not by the data.
    days = sorted(r["date"] for r in todo.select("date").distinct().collect())
    steps = [days[start:start + days_per_step] for start in range(0, len(days), days_per_step)][:max_steps]
    with _divided(raw, steps, out) as quotes_of:
        for number in range(len(steps)):
            step_raw = quotes_of(number)
            # Every date has its own file, so several tasks write them.
            _store(step_raw, bars, out, q.snapshot_keys(step_raw).checkpoint(eager=True), lambda summary: summary.repartition(
                32, "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(
                f"{out}/summary"))
    return len(steps)


@contextmanager
def _divided(raw: DataFrame, steps: list[list[dt.date]], out: str) -> Iterator[Callable[[int], DataFrame]]:
    """A function that returns the raw quotes of a step's days.

    The quotes of several steps are divided in one pass, into a folder that is removed at the end.
    """
    if len(steps) < 2:
        yield lambda number: raw.where(F.col("date").isin(steps[number]))
        return
    spark, folder = raw.sparkSession, f"{out}/steps-{uuid.uuid4().hex}"
    numbers = spark.createDataFrame([(day, number) for number, days in enumerate(steps) for day in days],
                                    "date date, step int")
    try:
        raw.join(F.broadcast(numbers), "date").select(*raw.columns, "step").write.partitionBy("step").parquet(folder)
        yield lambda number: spark.read.schema(raw.schema).parquet(f"{folder}/step={number}")
    finally:
        sinks.remove_folder(spark, folder)


def resume_clean_options(spark: SparkSession, root: str) -> DataFrame:
    """Run the resumable multi-day clean to completion in a fresh folder below
    the checkpoint root and return the stored clean snapshots."""
    out = new_work_folder(spark, "resume-clean-options")
    run_clean_options_resumable(spark, root, out)
    return read_clean_options(spark, out)


def read_clean_options(spark: SparkSession, out: str, **snapshot) -> DataFrame:
    """Stored clean quotes, all or those of the given ``date`` and ``underlying``."""
    return versions.read(spark, f"{out}/options", schemas.CLEAN_QUOTES, **snapshot)


def read_rejected_quotes(spark: SparkSession, out: str, **snapshot) -> DataFrame:
    """Stored dropped quotes with their reasons, all or those of the given ``date`` and ``underlying``."""
    return versions.read(spark, f"{out}/rejected", schemas.REJECTED_QUOTES, **snapshot)


def read_clean_manifest(spark: SparkSession, out: str) -> DataFrame:
    """Rows and columns of every stored clean snapshot, emptied ones included."""
    return versions.groups(spark, f"{out}/options").select(
        "date", "underlying", "rows", F.array(*[F.lit(c) for c in schemas.CLEAN_QUOTE_COLUMNS]).alias("cols"))


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_options_with_spot(spark, root)


def call_put_pairs(spark: SparkSession, root: str) -> DataFrame:
    return cc.call_put_pairs(_clean(spark, root))


def parity_residuals(spark: SparkSession, root: str) -> DataFrame:
    return cc.parity_residuals(cc.call_put_pairs(_clean(spark, root)))


def put_call_parity(spark: SparkSession, root: str) -> DataFrame:
    return cc.put_call_parity(_clean(spark, root))


def option_counts(spark: SparkSession, root: str) -> DataFrame:
    return cc.option_counts(_clean(spark, root))


def moneyness_histogram(spark: SparkSession, root: str) -> DataFrame:
    return cc.moneyness_histogram(_clean(spark, root))


def top_expiries(spark: SparkSession, root: str) -> DataFrame:
    return cc.top_expiries(_clean(spark, root))


def strike_buckets(spark: SparkSession, root: str) -> DataFrame:
    return cc.strike_buckets(_clean(spark, root))


def missing_mid_matrix(spark: SparkSession, root: str) -> DataFrame:
    return cc.missing_mid_matrix(_clean(spark, root))


def open_interest_by_expiry(spark: SparkSession, root: str) -> DataFrame:
    return cc.open_interest_by_expiry(_clean(spark, root))


def approx_spread_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return cc.approx_spread_quantiles(q.filter_bad_quotes(tables.option_quotes(spark, root)))


def approx_distinct_contracts(spark: SparkSession, root: str) -> DataFrame:
    return cc.approx_distinct_contracts(tables.option_quotes(spark, root))

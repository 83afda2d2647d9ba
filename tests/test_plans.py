"""Physical plans: built-in operators only, contract-keyed dedupe, pruned
scans, partition pruning on stored snapshots and no single-partition steps
over fact tables."""

from __future__ import annotations

import contextlib
import io
import os

from pyspark.sql import functions as F

from conftest import sf_dir
from ticksmith.functions import text_to_number
from ticksmith.plans import bars_jobs, options_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_clean_options_plan_is_jvm_only_and_contract_keyed(spark):
    plan = _plan(options_jobs.clean_options(spark, sf_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SinglePartition" not in plan
    window_lines = [line for line in plan.splitlines() if "Window" in line and "partition" in line.lower()]
    spec = "\n".join(window_lines) + plan
    assert "strike" in spec and "expiry" in spec
    scan = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert "source_seq" in scan and "underlying" in scan


def test_bar_pipeline_has_no_single_partition_over_bars(spark):
    for job in (bars_jobs.clean_bars, bars_jobs.spot_continuity, bars_jobs.bar_quarantine):
        plan = _plan(job(spark, sf_dir("sf0.001")))
        assert not any(node in plan for node in PYTHON_NODES)
        assert "SinglePartition" not in plan


def test_clean_bars_reads_bars_once_and_shuffles_them_once_by_symbol(spark):
    plan = _plan(bars_jobs.clean_bars(spark, sf_dir("sf0.001")))
    details = plan.split("\n\n")
    assert sum("daily_bars.parquet" in part for part in details) == 1
    by_symbol = [part for part in details if "Exchange" in part and "hashpartitioning(underlying" in part
                 and "volume" in part]
    assert len(by_symbol) == 1


def test_missing_prices_come_from_one_alignment(spark):
    details = _plan(bars_jobs.missing_price_report(spark, sf_dir("sf0.001"))).split("\n\n")
    assert sum("daily_bars.parquet" in part for part in details) == 2  # the bounds and the bars


def test_spot_lookup_scan_reads_only_needed_columns(spark):
    plan = _plan(options_jobs.attach_spot(spark, sf_dir("sf0.001")))
    reads = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    bar_read = [line for line in reads if "close" in line]
    assert bar_read and all("open" not in line and "volume" not in line for line in bar_read)


def test_stored_snapshots_prune_partitions(spark, workdir):
    root = sf_dir("sf0.001")
    out = os.path.join(workdir, "store")
    options_jobs.run_clean_options(spark, root, out)
    day = options_jobs.read_clean_options(spark, out).select("date").first()["date"]
    pruned = options_jobs.read_clean_options(spark, out).where(F.col("date") == F.lit(day))
    plan = _plan(pruned)
    assert "PartitionFilters: [" in plan and "date" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_numbers_are_read_from_text_by_one_pattern_alone(spark):
    """The texts are made up for the test."""
    texts = spark.createDataFrame([(text,) for text in (" 1.5\t", "\n-.5", "2e3 ", "1 2", "nan", "1,000", " ", None)],
                                  "t string")
    numbers = texts.select(text_to_number("t").alias("n"))
    assert [row["n"] for row in numbers.collect()] == [1.5, -0.5, 2000.0, None, None, None, None, None]
    assert "regexp_replace" not in _plan(numbers)


def test_no_window_of_clean_bars_shrinks_from_row_to_row(spark):
    """Spark aggregates such a frame anew for every row, so a long series would take the square of its length."""
    root = sf_dir("sf0.001")
    for query in (bars_jobs.clean_bars, bars_jobs.align_splits):
        plan = query(spark, root)._jdf.queryExecution().executedPlan().toString()
        assert "Window" in plan and "currentrow$(), unboundedfollowing$()" not in plan


def test_only_quotes_that_pass_the_rules_are_divided_to_find_rejected_ones(spark):
    plan = options_jobs.rejected_quotes(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    divided = plan[plan.index("Exchange hash"):]
    assert plan.index("Union") < plan.index("Exchange hash") and "(bid#" in divided and "bid_le_zero" not in divided

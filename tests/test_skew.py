"""A snapshot holding a third of all quotes is spread over many tasks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window, functions as F

from ticksmith import schemas
from ticksmith.operators import quotes as q


def test_hot_snapshot_spreads_over_dedupe_partitions(spark):
    # Made-up chains: one hot snapshot with 6,000 contracts, 120 small ones with 100 each.
    day = dt.date(2024, 3, 1)
    expiry = dt.date(2024, 4, 19)
    rows = []
    seq = 0
    for i in range(6000):
        seq += 1
        rows.append((seq, "HOT", day, expiry, float(100 + i), "C" if i % 2 else "P",
                     1.0, 1.1, 1.05, 1, 10, 0.2))
    for s in range(120):
        for i in range(100):
            seq += 1
            rows.append((seq, f"S{s:03d}", day, expiry, float(50 + i), "C", 1.0, 1.1, 1.05, 1, 10, 0.2))
    quotes = spark.createDataFrame(rows, schemas.RAW_QUOTES).repartition(8)
    bars = spark.createDataFrame([("HOT", day, 1.0, 1.0, 1.0, 150.0, None, 1)], schemas.BARS)
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        deduped = q.dedupe_highest_open_interest(q.normalize_contracts(q.filter_bad_quotes(quotes)))
        spread = (deduped.where(F.col("underlying") == "HOT")
                  .groupBy(F.spark_partition_id().alias("pid")).count().collect())
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert len(spread) >= partitions // 2
        assert max(r["count"] for r in spread) < 6000 / 2
        assert q.clean_options(quotes, bars).where(F.col("underlying") == "HOT").count() == 6000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)


def test_quotes_are_sorted_only_after_they_are_divided_by_contract(spark):
    """Else each task sorts all that it reads, in memory that grows with the files."""
    deduped = q.dedupe_highest_open_interest(spark.createDataFrame([], schemas.RAW_QUOTES).union(
        spark.range(9).selectExpr(*[f"cast(null as {field.dataType.simpleString()}) as {field.name}"
                                    for field in schemas.RAW_QUOTES.fields])))
    plan = deduped._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and plan.count("Sort [") == 1 and plan.index("Sort [") < plan.index("Exchange hash")


def test_expiry_ranks_are_exact_and_chunked(spark):
    from ticksmith.operators import chain_checks as cc
    # Made-up hot expiry: 5,000 strikes with one or two sides each, plus a small expiry.
    day, hot, small = dt.date(2024, 3, 1), dt.date(2024, 4, 19), dt.date(2024, 5, 17)
    rows = []
    for i in range(5000):
        strike = float(1000 - i) / 4
        rows.append(("HOT", day, hot, "C", strike))
        if i % 3 == 0:
            rows.append(("HOT", day, hot, "P", strike))
        if i % 7 == 0:
            rows.append(("HOT", day, hot, None, strike))
    rows += [("HOT", day, small, "C", 10.0), ("HOT", day, small, "P", 10.0)]
    df = spark.createDataFrame(rows, "underlying string, date date, expiry date, cp string, strike double")
    got = {(r.expiry, r.cp, r.strike): (r._r, r._n) for r in cc.ranks_within_expiry(df).collect()}
    for expiry in (hot, small):
        members = sorted([k for k in got if k[0] == expiry],
                         key=lambda k: (k[2], k[1] is None, k[1] or ""))
        assert [got[k] for k in members] == [(i + 1, len(members)) for i in range(len(members))]
    sizes = [r["count"] for r in df.groupBy("expiry", cc._strike_band()).count().collect()]
    assert len(sizes) > 32 and max(sizes) < len(rows) / 8


def test_buckets_equal_one_window_per_expiry(spark):
    from conftest import sf_dir
    from ticksmith.operators import chain_checks as cc
    from ticksmith.plans import options_jobs
    clean = options_jobs.clean_options_with_spot(spark, sf_dir("sf0.001")).checkpoint()
    chain = Window.partitionBy("underlying", "date", "expiry")
    whole = clean.withColumns({"_n": F.count("*").over(chain), "_r": F.row_number().over(
        chain.orderBy("strike", F.col("cp").asc_nulls_last())).cast("long")})
    columns = ["underlying", "date", "expiry", "cp", "strike", "_r", "_n"]
    expected = sorted(map(tuple, whole.select(columns).collect()), key=str)
    assert expected and sorted(map(tuple, cc.ranks_within_expiry(clean).select(columns).collect()), key=str) == expected

"""Landed provider files and stored snapshot folders."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from compare import rows_of_spark
from ticksmith.operators import ingest as ing
from ticksmith.plans import options_jobs
from ticksmith.sources import feeds, landed, tables


def test_provider_csv_bars_parse_like_the_feed(spark, workdir):
    # A made-up provider download with its own header spelling.
    path = os.path.join(workdir, "bars.csv")
    with open(path, "w") as f:
        f.write("Date, Open ,HIGH,low,Close,Adj Close,Volume\n")
        f.write("2024-01-02,100.5,101,99.5,100.25,99.9,1200\n")
        f.write("2024-01-03 00:00:00, n/a ,102,99,101.5,,\"1,234\"\n")
    rows = landed.read_provider_bars(spark, path, underlying="ABC", batch_id=7,
                                     pulled_for=dt.date(2024, 1, 4))
    parsed = feeds.parse_bar_feed(rows).orderBy("date").collect()
    assert [r.underlying for r in parsed] == ["ABC", "ABC"]
    assert parsed[0].open == 100.5 and parsed[0].adj_close == 99.9 and parsed[0].volume == 1200
    assert parsed[1].date == dt.date(2024, 1, 3) and parsed[1].open is None
    assert parsed[1].adj_close is None and parsed[1].volume is None
    assert parsed[0].batch_id == 7 and parsed[0].pulled_for == dt.date(2024, 1, 4)


def test_provider_bars_without_adjusted_close_copy_close(spark, workdir):
    path = os.path.join(workdir, "bars.csv")
    with open(path, "w") as f:
        f.write("date,open,high,low,close,volume\n2024-01-02,1,2,0.5,1.5,10\n")
    row = feeds.parse_bar_feed(landed.read_provider_bars(spark, path, underlying="X")).first()
    assert row.adj_close == 1.5
    with open(path, "w") as f:
        f.write("date,open,close\n2024-01-02,1,1.5\n")
    with pytest.raises(ValueError):
        landed.read_provider_bars(spark, path, underlying="X")


def test_chain_documents_survive_a_corrupt_line(spark, workdir):
    root = sf_dir("sf0.001")
    docs = tables.chain_feed(spark, root).limit(5).collect()
    path = os.path.join(workdir, "chains.jsonl")
    with open(path, "w") as f:
        for d in docs:
            record = d.asDict(recursive=True)
            record["trade_date"] = record["trade_date"].isoformat()
            record["captured_at"] = record["captured_at"].strftime("%Y-%m-%dT%H:%M:%S+00:00")
            f.write(json.dumps(record) + "\n")
        # A deliberately truncated line, made up for the test.
        f.write('{"doc_id": 999, "underlying": "ZZZ", "calls": [\n')
    loaded = landed.read_chain_documents(spark, path)
    assert loaded.count() == len(docs)
    direct = tables.chain_feed(spark, root).where(F.col("doc_id").isin([d.doc_id for d in docs]))
    _, got = rows_of_spark(ing.ingest_options(loaded))
    _, want = rows_of_spark(ing.ingest_options(direct))
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_snapshot_stores(spark, workdir):
    assert landed.read_raw_snapshots(spark, os.path.join(workdir, "none")).count() == 0
    with pytest.raises(FileNotFoundError):
        landed.read_clean_snapshots(spark, os.path.join(workdir, "none"))
    out = os.path.join(workdir, "store")
    options_jobs.run_clean_options(spark, sf_dir("sf0.001"), out)
    clean = landed.read_clean_snapshots(spark, os.path.join(out, "options"))
    assert clean.count() == options_jobs.clean_options(spark, sf_dir("sf0.001")).count()
    raw_store = os.path.join(workdir, "raw", "date=2024-01-02", "underlying=ABC")
    os.makedirs(raw_store)
    # A made-up corrupt file in a stored raw partition.
    with open(os.path.join(raw_store, "part-0.parquet"), "wb") as f:
        f.write(b"not parquet")
    assert landed.read_raw_snapshots(spark, os.path.join(workdir, "raw")).count() == 0

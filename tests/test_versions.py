"""Stored tables with groups that are replaced as a whole. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from ticksmith.sources import versions

KEYS = ["day", "name"]
DAYS = [dt.date(2024, 1, day) for day in (2, 3, 4)]


def _table(spark, rows):
    return spark.createDataFrame(rows, "day date, name string, v int")


def _stored(spark, path, **key):
    schema = _table(spark, []).schema
    return sorted(map(tuple, versions.read(spark, path, schema, **key).collect()))


@pytest.fixture()
def first(spark, workdir):
    rows = [(day, name, v) for day in DAYS for name in ("a b", "C/d") for v in range(3)]
    versions.replace(_table(spark, rows), f"{workdir}/t", KEYS, ["v"])
    return rows


def test_groups_are_replaced_as_a_whole_even_by_nothing(spark, workdir, first):
    path = f"{workdir}/t"
    assert _stored(spark, path) == sorted(first)
    changed = _table(spark, [(DAYS[0], "a b", 9)])
    asked = _table(spark, [(DAYS[0], "a b", 0), (DAYS[1], "C/d", 0), (DAYS[2], "new", 0)])
    versions.replace(changed, path, KEYS, replaced=asked)
    expected = [row for row in first if row[:2] not in {(DAYS[0], "a b"), (DAYS[1], "C/d")}] + [(DAYS[0], "a b", 9)]
    assert _stored(spark, path) == sorted(expected)
    counts = {(row.day, row["name"]): row["rows"] for row in versions.groups(spark, path).collect()}
    assert counts == {(day, name): 3 for day in DAYS for name in ("a b", "C/d")} | {
        (DAYS[0], "a b"): 1, (DAYS[1], "C/d"): 0, (DAYS[2], "new"): 0}
    assert _stored(spark, path, day=DAYS[1], name="C/d") == []
    assert _stored(spark, path, day=DAYS[1]) == [row for row in sorted(first) if row[:2] == (DAYS[1], "a b")]


def test_a_stop_at_any_write_leaves_the_old_table(spark, workdir, first, monkeypatch):
    path = f"{workdir}/t"
    for step in ("write_sorted", "_commit"):
        def stopped(*args, **kwargs):
            raise InterruptedError
        with monkeypatch.context() as patch:
            patch.setattr(versions, step, stopped)
            with pytest.raises(InterruptedError):
                versions.replace(_table(spark, [(DAYS[0], "a b", 9)]), path, KEYS)
        assert _stored(spark, path) == sorted(first)
    # A record whose job didn't finish has no success mark.
    _table(spark, []).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{path}/commits/{7:012d}-unfinished")
    assert _stored(spark, path) == sorted(first) and versions.last_number(spark, path) == 0


def test_a_group_is_read_from_its_own_files_after_many_writes(spark, workdir, first, monkeypatch):
    monkeypatch.setattr(versions, "MOST_WRITES", 3)
    path = f"{workdir}/t"
    for v in range(5):
        versions.replace(_table(spark, [(DAYS[0], "a b", v), (DAYS[v % 3], f"n{v}", v)]), path, KEYS)
    added = [(DAYS[v % 3], f"n{v}", v) for v in range(5)]
    assert _stored(spark, path) == sorted(
        [row for row in first if row[:2] != (DAYS[0], "a b")] + added + [(DAYS[0], "a b", 4)])
    assert versions.groups(spark, path).where("rows > 0").select("write").distinct().count() <= 3
    assert versions.unused_writes(spark, path)
    one = versions.read(spark, path, _table(spark, []).schema, day=DAYS[1], name="n4")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert one.count() == 1 and "PartitionFilters: [isnotnull(day" in plan


def test_numbers_only_rise_and_a_missing_table_is_an_error(spark, workdir, first):
    with pytest.raises(ValueError):
        versions.replace(_table(spark, first), f"{workdir}/t", KEYS, number=0)
    versions.replace(_table(spark, []), f"{workdir}/t", KEYS, number=5)
    assert versions.last_number(spark, f"{workdir}/t") == 5 and _stored(spark, f"{workdir}/t") == sorted(first)
    with pytest.raises(FileNotFoundError):
        _stored(spark, f"{workdir}/none")


def test_report_gets_the_rows_of_each_group_before_they_are_current(spark, workdir):
    rows = spark.createDataFrame([("A", 1), ("A", 2), ("B", 3)], "underlying string, v int")
    asked, seen = spark.createDataFrame([("A",), ("C",)], "underlying string"), []

    def report(stored):
        seen.append(({row["underlying"]: row["rows"] for row in stored.collect()}, versions.last_number(spark, workdir)))

    versions.replace(rows.where("underlying = 'A'"), workdir, ["underlying"], replaced=asked, report=report)
    assert seen == [({"A": 2, "C": 0}, -1)] and versions.last_number(spark, workdir) == 0

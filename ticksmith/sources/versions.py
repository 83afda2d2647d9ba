"""Stored tables whose groups of rows are replaced as a whole, even by nothing.

A group is all rows with equal key columns, such as a snapshot (date, underlying).
Every write puts its rows into a new folder, ``data/write=<id>``, divided by the months of
those keys that are dates and sorted by all keys. Twelve folders a year stay few, whereas one
per date or group would make thousands of small files, which take longer to write and list
than their rows. The write then stores a record below ``commits/``: one row per group with
the write that holds it and its number of rows, 0 for an emptied group. Readers follow the
newest complete record. So a run that stops anywhere leaves the table as it was, a group can become
empty without a placeholder row, and no stored file is ever changed or removed. Folders
that the newest record doesn't name (``unused_writes``) can be removed by the table's owner.

One writer at a time: of two concurrent writers, the later record wins.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from ticksmith.sources.sinks import folder_names, path_exists, write_sorted

#: Writes with current groups that a table may have before small ones are put together.
MOST_WRITES = 32


def _newest(spark: SparkSession, path: str) -> str | None:
    """Name of the newest complete record: ``<number>-<id>``."""
    for name in sorted(folder_names(spark, f"{path}/commits"), reverse=True):
        if path_exists(spark, f"{path}/commits/{name}/_SUCCESS"):
            return name
    return None


def last_number(spark: SparkSession, path: str) -> int:
    """Number of the newest record, -1 without one."""
    name = _newest(spark, path)
    return int(name.split("-")[0]) if name else -1


def groups(spark: SparkSession, path: str) -> DataFrame:
    """Every current group: its key, the ``write`` that holds it and its ``rows``."""
    name = _newest(spark, path)
    if name is None:
        raise FileNotFoundError(f"no stored table at {path}")
    return spark.read.parquet(f"{path}/commits/{name}").where("current").drop("current")


def unused_writes(spark: SparkSession, path: str) -> list[str]:
    """Folders of rows that no reader of the newest record opens."""
    used = {row["write"] for row in groups(spark, path).where("rows > 0").select("write").distinct().collect()}
    return [f"{path}/data/{name}" for name in folder_names(spark, f"{path}/data")
            if name.removeprefix("write=") not in used]


def _months(schema: T.StructType, columns: Iterable[str]) -> dict[str, str]:
    """Names of the columns that divide stored rows by month, by the date column that each comes from."""
    return {column: f"{column}_month" for column in columns if isinstance(schema[column].dataType, T.DateType)}


def _first_days(dates: list) -> list[dt.date]:
    """The first day of each month that ``dates`` (also text such as 2024-01-31) fall in."""
    return [dt.date.fromisoformat(f"{month}-01") for month in sorted({str(date)[:7] for date in dates})]


def _one_of(column: Column, values: list) -> Column:
    return column == F.lit(values[0]) if len(values) == 1 else column.isin(values)


def _with_key(rows: DataFrame, key: dict) -> DataFrame:
    for column, value in key.items():
        rows = rows.where(_one_of(F.col(column), value if isinstance(value, list) else [value]))
    return rows


def _rows(spark: SparkSession, path: str, schema: T.StructType, record: DataFrame, **key) -> DataFrame:
    """The rows of a record's current groups. The driver sees one row per write."""
    held = F.count_if(F.col("current") & (F.col("rows") > 0))
    writes = record.groupBy("write").agg(held.alias("held"), F.count_if(~F.col("current")).alias("replaced")).where(
        "held > 0").collect()
    if not writes:
        return spark.createDataFrame([], schema)
    keys = [column for column in record.columns if column not in ("write", "rows", "current")]
    months = _months(schema, keys)
    rows = spark.read.schema(T.StructType([*schema.fields, *(T.StructField(name, T.DateType()) for name in months.values()),
                                           T.StructField("write", T.StringType())])).option(
        "basePath", f"{path}/data").parquet(*[f"{path}/data/write={row['write']}" for row in writes])
    rows = _with_key(rows, key | {months[column]: _first_days(value if isinstance(value, list) else [value])
                                  for column, value in key.items() if column in months})
    # States what the folders hold, from which Spark derives the month of a day that a reader asks for later.
    for column, name in months.items():
        rows = rows.where(F.col(name).eqNullSafe(F.trunc(column, "month")))
    if any(row["replaced"] for row in writes):
        replaced = [*keys, "write"]
        rows = rows.join(record.where(~F.col("current")).select(*replaced), replaced, "left_anti")
    return rows.select(*schema.fieldNames())


def read(spark: SparkSession, path: str, schema: T.StructType, **key) -> DataFrame:
    """All current rows, or those of the groups with the given key values, one or a list for each.

    Only folders of writes that hold such groups are listed, and only files of their months
    opened, from which the sorted keys exclude most other rows.
    A missing table is an error.
    """
    name = _newest(spark, path)
    if name is None:
        raise FileNotFoundError(f"no stored table at {path}")
    return _rows(spark, path, schema, _with_key(spark.read.parquet(f"{path}/commits/{name}"), key), **key)


def replace(rows: DataFrame, path: str, keys: list[str], sort_by: list[str] | None = None,
            replaced: DataFrame | None = None, number: int | None = None,
            report: Callable[[DataFrame], object] | None = None) -> None:
    """Replace whole groups of the table at ``path`` by those of ``rows``.

    ``replaced`` lists the groups to replace, also those that ``rows`` leaves empty; by
    default the groups that have rows. Other groups stay. ``number`` numbers the record and
    must exceed the last one; by default it is the next. ``report`` is called with the key and
    number of ``rows`` of each replaced group when they are written but not yet current, so
    what it stores is there before the record is.
    """
    spark, write = rows.sparkSession, uuid.uuid4().hex
    data = f"{path}/data/write={write}"
    _write(rows, data, keys, sort_by)
    stored = spark.read.schema(rows.schema).parquet(data).groupBy(*keys).agg(F.count("*").alias("rows"))
    if replaced is not None:
        stored = replaced.select(*keys).distinct().join(stored, keys, "left").fillna(0, ["rows"])
    if report:
        stored = stored.checkpoint(eager=True)
        report(stored)
    fresh = stored.select(*keys, F.lit(write).alias("write"), "rows", F.lit(True).alias("current"))
    _commit(spark, path, keys, fresh, number)
    live = groups(spark, path).where("rows > 0").groupBy("write").agg(F.sum("rows").alias("n")).collect()
    if len(live) > MOST_WRITES:
        small = sorted(live, key=lambda row: row["n"])[:-1]
        _put_together(spark, path, keys, sort_by, rows.schema, [row["write"] for row in small])


def _write(rows: DataFrame, path: str, keys: list[str], sort_by: list[str] | None) -> None:
    months = _months(rows.schema, keys)
    write_sorted(rows.withColumns({name: F.trunc(column, "month") for column, name in months.items()}), path,
                 list(months.values()), [*months, *(column for column in keys if column not in months), *(sort_by or [])])


def _commit(spark: SparkSession, path: str, keys: list[str], fresh: DataFrame, number: int | None) -> None:
    newest = _newest(spark, path)
    last = int(newest.split("-")[0]) if newest else -1
    if number is not None and number <= last:
        raise ValueError(f"record {number} is not newer than {last}")
    record = fresh
    if newest:
        old = spark.read.parquet(f"{path}/commits/{newest}")
        gone = fresh.select(*keys, F.lit(True).alias("_gone"))
        merged = old.join(gone, keys, "left").withColumn("current", F.col("current") & F.col("_gone").isNull()).drop(
            "_gone").where("current or rows > 0")
        # A replaced group matters only while its write holds current ones.
        live = merged.where("current and rows > 0").select("write").distinct()
        record = merged.where("current").unionByName(
            merged.where("not current").join(live, "write", "left_semi").select(*merged.columns)).unionByName(fresh)
    record.write.parquet(f"{path}/commits/{last + 1 if number is None else number:012d}-{uuid.uuid4().hex}")


def _put_together(spark: SparkSession, path: str, keys: list[str], sort_by: list[str] | None,
                  schema: T.StructType, writes: list[str]) -> None:
    """Rewrite the current groups of many small writes as one write, under the same record number."""
    newest, write, inside = _newest(spark, path), uuid.uuid4().hex, F.col("write").isin(writes)
    record = spark.read.parquet(f"{path}/commits/{newest}")
    _write(_rows(spark, path, schema, record.where(inside)), f"{path}/data/write={write}", keys, sort_by)
    number, name = newest.split("-")
    record.where(F.col("current") | ~inside).withColumn(
        "write", F.when(inside, F.lit(write)).otherwise(F.col("write"))).write.parquet(
        f"{path}/commits/{number}-z{name}")  # sorts after the record that it restates

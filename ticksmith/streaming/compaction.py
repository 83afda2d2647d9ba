"""Tables that streams keep current: stored micro-batches, compacted from time to time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ticksmith.sources import sinks, versions


class StreamedTable:
    """Rows arriving in micro-batches, of which ``choose`` says what counts.

    ``choose`` takes any rows and returns those that count, such as each contract's best
    quote. It must give the same result for parts chosen before; micro-batches are added
    chosen. New rows lie under their micro-batch's id. ``compact`` merges them into the
    groups (rows with equal ``keys``) that they concern and replaces these in a versioned
    table, whose record is numbered by the last micro-batch in it. That record is the
    switch: before it readers take the micro-batches, after it the table. So a stop loses
    and repeats nothing.
    """

    def __init__(self, path: str, schema: T.StructType, keys: list[str],
                 choose: Callable[[DataFrame], DataFrame], sort_by: list[str] | None = None):
        self.path, self.schema, self.keys, self.choose, self.sort_by = path, schema, keys, choose, sort_by

    def add(self, rows: DataFrame, micro_batch: int) -> None:
        """Store the chosen rows of a micro-batch; a replay replaces its own rows only."""
        rows.select(*self.schema.fieldNames(), F.lit(micro_batch).cast("long").alias("micro_batch")).write.mode(
            "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("micro_batch").parquet(
            f"{self.path}/arrived")

    def _waiting(self, spark: SparkSession) -> list[int]:
        """Micro-batches that the table doesn't hold yet."""
        last = versions.last_number(spark, f"{self.path}/table")
        stored = [int(name.split("=")[1]) for name in sinks.folder_names(spark, f"{self.path}/arrived")
                  if name.startswith("micro_batch=")]
        return sorted(number for number in stored if number > last)

    def _arrived(self, spark: SparkSession, micro_batches: list[int]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(
            *[f"{self.path}/arrived/micro_batch={number}" for number in micro_batches])

    def _compacted(self, spark: SparkSession, **key) -> DataFrame:
        if versions.last_number(spark, f"{self.path}/table") < 0:
            return spark.createDataFrame([], self.schema)
        return versions.read(spark, f"{self.path}/table", self.schema, **key)

    def compact(self, spark: SparkSession) -> None:
        """Merge all stored micro-batches into the table. None may be in the course of being written."""
        waiting = self._waiting(spark)
        if not waiting:
            return
        arrived = self._arrived(spark, waiting)
        groups = arrived.select(*self.keys).distinct()
        if len(waiting) == 1 and versions.last_number(spark, f"{self.path}/table") < 0:
            # The first rows of a table, such as a backlog landed at once, are chosen already.
            versions.replace(arrived, f"{self.path}/table", self.keys, self.sort_by, groups, waiting[-1])
            return
        # Dates prune the scan; the calendar bounds their number.
        dates = {name: [row[0] for row in groups.select(name).where(F.col(name).isNotNull()).distinct().collect()] for name in self.keys
                 if isinstance(self.schema[name].dataType, T.DateType)}
        concerned = self._compacted(spark, **dates).join(groups, self.keys, "left_semi").select(*self.schema.fieldNames())
        versions.replace(self.choose(concerned.unionByName(arrived)).select(*self.schema.fieldNames()),
                         f"{self.path}/table", self.keys, self.sort_by, groups, waiting[-1])

    def read(self, spark: SparkSession, **key) -> DataFrame:
        """What counts of all rows so far, or of the groups with the given key values."""
        stored, waiting = self._compacted(spark, **key), self._waiting(spark)
        if not waiting:
            return stored
        arrived = self._arrived(spark, waiting)
        for column, value in key.items():
            arrived = arrived.where(F.col(column) == F.lit(value))
        return self.choose(stored.unionByName(arrived)).select(*self.schema.fieldNames())

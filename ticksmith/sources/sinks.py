"""Partitioned writers and manifests.

Writers use dynamic partition overwrite, so a run replaces exactly the
partitions it produces rows for and leaves every other partition alone; an
empty result never replaces stored data. Before writing, rows are divided
by ranges of the partition columns plus the sort key, or by partition with
large ones split. Both spread a hot partition over several tasks (each writing
ordered files) instead of sending it to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Upper bound on rows per written file, so a large partition becomes several files.
MAX_RECORDS_PER_FILE = 5_000_000


def _laid_out(df: DataFrame, keys: list[str], num_partitions: int | None = None) -> DataFrame:
    """Rows ranged and sorted by ``keys``, so that a hot partition is written by several tasks.

    Without ``num_partitions`` adaptive execution coalesces small ranges and splits large ones.
    """
    ranged = df.repartitionByRange(*([num_partitions] if num_partitions else []), *keys)
    return ranged.sortWithinPartitions(*keys)


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str],
                      sort_cols: list[str] | None = None,
                      num_partitions: int | None = None) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for."""
    (_laid_out(df, partition_cols + (sort_cols or []), num_partitions).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy(*partition_cols)
     .parquet(path))


def write_sorted(df: DataFrame, path: str, partition_cols: list[str],
                 sort_cols: list[str] | None = None) -> None:
    """Write ``df`` to a new folder, divided by ``partition_cols``; an existing folder is an error.

    Each partition goes to one task or, if it is large, to several, and every file is sorted. Without
    ``partition_cols`` the first sort column divides the rows among tasks. Unlike ranges, this needs no
    sample of the rows, for which Spark would compute them twice.
    """
    keys = partition_cols + (sort_cols or [])
    (df.hint("rebalance", *(partition_cols or keys[:1])).sortWithinPartitions(*keys).write
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(*partition_cols).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType,
                     columns: list[str] | None = None) -> DataFrame:
    """Read a partitioned dataset with a fixed schema (no type inference of
    partition values) and return ``columns`` in order."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*(columns or [f.name for f in schema.fields]))


def merge_manifest(spark: SparkSession, path: str, fresh: DataFrame, keys: list[str],
                   keep_stored_when_empty: bool = False) -> None:
    """Upsert manifest rows keyed by ``keys`` into the manifest at ``path``.

    The manifest is one small dataset partitioned by ``date`` (or stored
    whole when there is no date key). Rows for keys in ``fresh`` replace the
    stored ones; with ``keep_stored_when_empty`` a fresh ``rows = 0`` entry
    never replaces a stored entry, so an empty run keeps the record of the
    data that is still stored. The merged rows are checkpointed to the
    shared checkpoint folder before the overwrite, which cuts the lineage
    to the files being replaced.
    """
    stored = _read_if_exists(spark, path, fresh.schema)
    if stored is None:
        merged = fresh
    else:
        incoming = fresh
        if keep_stored_when_empty:
            # An empty entry only fills a key that has no stored entry.
            empty_new = (fresh.where(F.col("rows") == 0)
                         .join(stored.select(*keys), keys, "left_anti"))
            incoming = fresh.where(F.col("rows") > 0).unionByName(empty_new)
        kept = stored.join(incoming.select(*keys), keys, "left_anti")
        if "date" in keys:
            kept = kept.join(incoming.select("date").distinct(), "date", "left_semi")
        merged = kept.unionByName(incoming).checkpoint(eager=True)
    if "date" in keys:
        (merged.repartition("date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path))
    else:
        merged.write.mode("overwrite").parquet(path)


def _read_if_exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it is missing."""
    if not path_exists(spark, path):
        return []
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path) if entry.isDirectory()]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in the same run."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def write_json_report(df: DataFrame, path: str) -> None:
    """Write a report as JSON lines, one record per row, dates in ISO form."""
    _json_writer(df).json(path)


def _json_writer(df: DataFrame) -> DataFrameWriter:
    return (df.write.mode("overwrite").option("dateFormat", "yyyy-MM-dd")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss"))


def merge_json_report(df: DataFrame, path: str, keys: list[str]) -> None:
    """Replace the records with the ``keys`` of ``df``, one of which is ``date``, in a JSON report.

    Records are filed by ``month=YYYY-MM``. Only the months of ``df`` are written; their
    other records stay.
    """
    spark, month = df.sparkSession, F.date_format("date", "yyyy-MM").alias("month")
    if path_exists(spark, path):
        fresh = df.checkpoint(eager=True)
        stored = spark.read.schema(T.StructType([*df.schema.fields, T.StructField("month", T.StringType())])).option(
            "dateFormat", "yyyy-MM-dd").json(path)
        kept = stored.join(fresh.select(month).distinct(), "month", "left_semi").join(
            fresh.select(*keys), keys, "left_anti")
        df = fresh.unionByName(kept.select(*df.columns)).checkpoint(eager=True)
    _json_writer(df.select("*", month).repartition("month")).option(
        "partitionOverwriteMode", "dynamic").partitionBy("month").json(path)

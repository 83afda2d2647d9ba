"""Streaming readers over a dataset root's landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ticksmith.sources.sinks import path_exists


def stream_table(spark: SparkSession, root: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` below ``root`` as they land.

    A table stored as a folder of Parquet files is streamed from that
    folder; a table stored as one file is streamed from the root with a
    file-name filter, so other tables there are not picked up.
    """
    folder = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if path_exists(spark, folder) and fs.getFileStatus(hadoop_path).isDirectory():
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)

"""Stored Parquet tables, read as batches or as streams.

A table named ``name`` lives at ``<data_dir>/<name>.parquet``, either one
file or a folder of part files.  Reads are lazy: Catalyst prunes columns
and pushes filters into the Parquet scan, so callers select what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one stored table."""
    return spark.read.parquet(table_path(data_dir, name))


def table_schema(spark: SparkSession, data_dir: str, name: str) -> StructType:
    return read_table(spark, data_dir, name).schema


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of a stored table: every file of it, then whatever lands later.

    Streaming file sources need a folder and a declared schema.  A table kept
    as a single file is streamed from its parent folder with a file-name
    filter, so sibling tables are not picked up.
    """
    path = table_path(data_dir, name)
    schema = table_schema(spark, data_dir, name)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)

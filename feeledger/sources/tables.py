"""Reading the input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def folder_version(spark: SparkSession, folder: str) -> int:
    """Changes whenever a file below ``folder`` is added, removed or rewritten.

    Work that is kept for reuse goes by it, so new data is never answered with old results.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while files.hasNext():
        file = files.next()
        found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hash(tuple(sorted(found)))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))

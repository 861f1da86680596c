"""Read the named Parquet tables of a data folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplens import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; known tables are read with their declared schema.

    A declared schema skips footer-based inference on the driver and pins the column types, so a
    file written with a wider type fails loudly instead of changing results downstream.
    """
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def table_state(spark: SparkSession, folder: str, name: str) -> tuple[int, int, int]:
    """When the table's file or folder last changed, and the bytes and files in it: another state means other rows."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    content = files.getContentSummary(path)
    return files.getFileStatus(path).getModificationTime(), content.getLength(), content.getFileCount()


def register_views(spark: SparkSession, folder: str, names: list[str] | None = None) -> list[str]:
    """Register each named table of ``folder`` (default: every known table present) as a temporary
    view of the same name, so SQL written for the shop's database runs as Spark SQL. Returns the
    names registered."""
    registered = []
    for name in names or list(schemas.TABLES):
        path = table_path(folder, name)
        if names is None and "://" not in path and not os.path.exists(path):
            continue
        read_table(spark, folder, name).createOrReplaceTempView(name)
        registered.append(name)
    return registered

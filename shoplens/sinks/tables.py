"""Table writers with the write semantics the jobs need.

* ``write_new``: create and fill a table, failing (and changing nothing) when it exists.
* ``create_typed_table`` / ``insert_overwrite``: catalog tables with a declared schema, replaced
  by column name, so reruns leave exactly one copy of the result.
* ``stage_json``: JSON lines under a folder named for the run time, refusing an existing folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Stands between a catalog table's first location and the name of a later version.
VERSION_MARK = "--version-"


def write_new(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a new table at ``path`` (error if it exists) and return the stored rows."""
    df.write.mode("errorifexists").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).schema(df.schema).load(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists at ``path`` (any Hadoop-compatible file system)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def create_typed_table(spark: SparkSession, table: str, schema: T.StructType, location: str | None = None) -> None:
    """Create the namespace and an empty Parquet table with ``schema`` unless they exist."""
    parts = table.split(".")
    if len(parts) == 2:
        db = parts[0]
        loc = f" LOCATION '{location}/{db}.db'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`{loc}")
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, source="parquet", schema=schema)


def insert_overwrite(df: DataFrame, table: str) -> DataFrame:
    """Replace the catalog table's rows with ``df``, binding columns by name.

    The rows are written to a new folder beside the table's, and the catalog is pointed to it last, so a write
    that fails midway leaves the table as it was. The old folder stays until the table's owner deletes it."""
    spark = df.sparkSession
    ordered = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in spark.table(table).schema.fields])
    details = {row["col_name"]: row["data_type"] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    location = f"{details['Location'].split(VERSION_MARK)[0]}{VERSION_MARK}{uuid.uuid4().hex[:12]}"
    ordered.write.format(details["Provider"]).save(location)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def run_folder(base: str, prefix: str, run_time: dt.datetime) -> str:
    """``<base>/<prefix>-yyyy-MM-dd-HH-mm-ss`` for a run started at ``run_time``."""
    return f"{base.rstrip('/')}/{prefix}-{run_time.strftime('%Y-%m-%d-%H-%M-%S')}"


def stage_json(df: DataFrame, base: str, prefix: str, run_time: dt.datetime) -> str:
    """Write ``df`` as JSON lines under a folder named for the run time; an existing folder makes
    the write fail. Returns the folder."""
    path = run_folder(base, prefix, run_time)
    df.write.mode("errorifexists").json(path)
    return path

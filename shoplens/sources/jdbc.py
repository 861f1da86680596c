"""Relational databases over JDBC: whole-table reads, optionally split into parallel ranges of a
numeric column, and writes that create, append to or replace a table.

Credentials travel only in the ``properties`` mapping (user, password, driver...) and are never
logged or placed in the URL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              fetch_size: int = 10000) -> DataFrame:
    """Read a whole table. With a partition column, ``num_partitions`` tasks each read one range
    of it; the first and last ranges are open-ended, so rows outside the bounds are read too.
    Filters and column selections on the result are pushed into the database's queries."""
    props = dict(properties)
    props.setdefault("fetchsize", str(fetch_size))
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None or not num_partitions:
        raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str], mode: str = "errorifexists",
               truncate: bool = False, column_types: str | None = None, batch_size: int = 10000,
               num_partitions: int | None = None) -> None:
    """Write rows to a table.

    ``errorifexists`` creates the table and fails, changing nothing, when it exists;
    ``overwrite`` replaces the content (``truncate=True`` keeps the table definition, otherwise
    the table is dropped and recreated); ``append`` inserts. ``num_partitions`` caps the number
    of concurrent connections.
    """
    props = dict(properties)
    props["batchsize"] = str(batch_size)
    if truncate:
        props["truncate"] = "true"
    if column_types:
        props["createTableColumnTypes"] = column_types
    if num_partitions:
        df = df.coalesce(num_partitions)
    df.write.jdbc(url, table, mode=mode, properties=props)

"""Erasing customers from stored tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import scratch_dir
from shoplens.sinks import versions
from shoplens.sources.tables import read_table


def erase_customers(spark: SparkSession, path: str, schema, customers: Collection[int]) -> tuple[int, int, int]:
    """Rewrite the versioned table at ``path`` without the rows of ``customers``; returns the rows removed, the rows
    left and the distinct customers left, as read back. All other rows stay as they are, those without a customer
    included.

    The new version is read back before the table switches to it, so a run that fails midway loses nothing. Older
    versions are then deleted if this process wrote them. If others are left, which may still hold the rows, an
    error names them.
    """
    erased = F.coalesce(F.col("customer_id").isin(*customers), F.lit(False))
    before = versions.read_current(spark, path, schema)
    if not before.where(erased).isEmpty():
        folder = versions.write_folder(path, before.where(~erased).write.parquet)
        written = spark.read.schema(schema).parquet(f"{path}/{folder}")
        gone = before.agg(F.count_if(erased), F.count_if(~erased)).first()
        found = written.agg(F.count_if(erased), F.count_if(~erased)).first()
        if tuple(found) != (0, gone[1]):
            raise RuntimeError(f"{path} not changed: its new version holds {found[0]} rows to erase and {found[1]} of {gone[1]} others")
        versions.switch(spark, path, [folder])
        removed = gone[0]
    else:
        removed = 0
    left = versions.drop_old(spark, path)
    if left:
        raise RuntimeError(f"{path} has older versions that may hold erased rows; delete them: {', '.join(left)}")
    rows, others = versions.read_current(spark, path, schema).agg(F.count("*"), F.countDistinct("customer_id")).first()
    return removed, rows, others


def erase_customers_job(spark: SparkSession, folder: str, customers: Collection[int] = (101, 102, 103),
                        target: str | None = None) -> DataFrame:
    """Erase customers from stored copies of the reviews and the recommendations, kept below ``target``. One row per
    table: what was removed, and what is left when it is read back."""
    target = target or scratch_dir(spark, "erased-customers")
    report = []
    for name in ("reviews", "prior_recs"):
        path = f"{target}/{name}"
        table = read_table(spark, folder, name)
        if not versions.current_folders(spark, path):
            versions.replace(table, path)
        report.append((name, *erase_customers(spark, path, table.schema, customers)))
    return spark.createDataFrame(report, "table_name string, rows_removed bigint, rows_left bigint, customers_left bigint")

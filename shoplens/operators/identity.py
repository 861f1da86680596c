"""Stable identities for physical rows, for telling apart rows that are exact copies."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import checkpoint_dir


def with_row_identity(df: DataFrame, column: str = "_row") -> DataFrame:
    """Add ``column``, a value unique to each physical row that is the same every time the rows
    are computed (so two branches of one plan, or a retried task, agree on it).

    Rows read from files are identified by file path and position in the file (the scan's
    ``_metadata``). Other inputs get monotonically increasing ids on a checkpoint of the rows in
    the shared checkpoint folder, since such ids are only stable on stored rows.
    """
    try:
        return df.withColumn(column, F.struct(F.col("_metadata.file_path").alias("file"),
                                              F.col("_metadata.row_index").alias("row")))
    except AnalysisException:
        checkpoint_dir(df.sparkSession)
        stored = df.checkpoint(eager=True)
        return stored.withColumn(column, F.struct(F.lit("").alias("file"),
                                                  F.monotonically_increasing_id().alias("row")))

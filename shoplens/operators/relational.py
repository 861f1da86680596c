"""Projection, filters, renames and schema conformance.

These stay declarative so Catalyst folds them into the scan: column pruning reaches the Parquet
``ReadSchema`` and comparisons become ``PushedFilters``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*[F.col(c) for c in columns])


def _typed_literal(df: DataFrame, column: str, value) -> Column:
    """A literal cast to the column's type, so text ids compare as text and numbers as numbers."""
    return F.lit(value).cast(df.schema[column].dataType)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals the value; NULL never matches."""
    return df.filter(F.col(column) == _typed_literal(df, column, value))


def filter_not_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column differs from the value; NULL drops too, as in SQL's three-valued logic."""
    return df.filter(F.col(column) != _typed_literal(df, column, value))


def not_null_condition(columns: Iterable[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def filter_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Rows where every listed column is non-NULL. NaN is a value and stays (unlike ``dropna``)."""
    return df.filter(not_null_condition(columns))


def pair_with_user(items: DataFrame, user_id, user_col: str = "customer_id",
                   item_col: str = "product_id", user_type: T.DataType = T.IntegerType()) -> DataFrame:
    """Pair every item with one constant user id: the (user, item) pairs to score."""
    return items.select(F.lit(user_id).cast(user_type).alias(user_col), F.col(item_col))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by name; unnamed columns keep their names and position."""
    return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in df.columns])


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's fields in order, cast to their types. Integers cast to text become plain
    decimal text (no padding, sign only for negatives)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def sql_on_view(spark: SparkSession, df: DataFrame, view: str, query: str) -> DataFrame:
    """Register ``df`` as a temporary view and run SQL text over it."""
    df.createOrReplaceTempView(view)
    return spark.sql(query)

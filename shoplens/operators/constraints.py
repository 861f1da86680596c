"""Table rules a relational database would enforce (NOT NULL, varchar length, primary and
foreign keys, auto-increment ids), recast as Spark jobs that return the offending rows.

Parquet tables enforce none of these, so sinks call ``require_no_violations`` before writing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ordering import number_rows


class ConstraintViolation(Exception):
    """Raised when a write is refused because rows break the target's declared rules."""


def check_columns(df: DataFrame, not_null: Sequence[str] = (), max_lengths: Mapping[str, int] | None = None,
                  keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row and per broken rule: the ``keep`` columns, ``column_name`` and
    ``value_length`` (NULL for a NOT NULL violation, the length in characters for a too-long
    string). A row breaking two rules gives two rows; repeated rows report again."""
    max_lengths = dict(max_lengths or {})
    checks = []
    any_bad = F.lit(False)
    for c in not_null:
        bad = F.col(c).isNull()
        any_bad = any_bad | bad
        checks.append(F.when(bad, F.struct(F.lit(c).alias("column_name"),
                                           F.lit(None).cast("int").alias("value_length"))))
    for c, limit in max_lengths.items():
        length = F.length(F.col(c))
        bad = F.coalesce(length > F.lit(limit), F.lit(False))
        any_bad = any_bad | bad
        checks.append(F.when(bad, F.struct(F.lit(c).alias("column_name"), length.cast("int").alias("value_length"))))
    if not checks:
        raise ValueError("no rule to check")
    flagged = df.filter(any_bad).select(
        *[F.col(c) for c in keep],
        F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("_v"),
    )
    return flagged.select(*keep, "_v.column_name", "_v.value_length")


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that repeat or hold a NULL: the key columns and ``row_count``.

    Grouping treats NULL as a value. The count is combined map-side, so a very common key
    costs one row per map task in the shuffle.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.filter((F.col("row_count") > 1) | any_null)


def check_foreign_key(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None,
                      keep: Sequence[str] | None = None) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (NULL keys are never reported)."""
    parent_key = parent_key or child_key
    parents = parent.select(F.col(parent_key).alias(child_key))
    orphans = child.filter(F.col(child_key).isNotNull()).join(parents, child_key, "left_anti")
    return orphans.select(*(keep or child.columns))


def assign_row_ids(df: DataFrame, column: str = "row_id", materialize: bool = False) -> DataFrame:
    """Number rows 1..N with no gaps, as an auto-increment column would; which row gets which id
    is not specified. Runs without a global sort or a single-task window."""
    return number_rows(df, None, column=column, materialize=materialize)


def require_no_violations(violations: DataFrame, what: str) -> None:
    """Refuse a write when any violating row exists (checks only the first one)."""
    first = violations.take(1)
    if first:
        raise ConstraintViolation(f"{what}: rows break the declared rules, e.g. {first[0].asDict()}")


"""Sorting, top-k and dense row numbering.

Numbering all rows 1..N with ``row_number()`` over a window without ``partitionBy`` moves every
row into a single task. ``number_rows`` instead numbers rows inside each partition and adds the
running row count of the partitions before it, so the work stays spread over the cluster and
only one small row per partition travels to the final join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits
_ROW_MASK = (1 << _ROW_BITS) - 1


def number_rows(df: DataFrame, order: Sequence[Column] | None = None, column: str = "place",
                materialize: bool | None = None) -> DataFrame:
    """Add ``column`` numbering the rows 1..N, in ``order`` when given, else in storage order.

    With an order, the rows are range-partitioned and sorted, then checkpointed to the shared
    checkpoint folder: the numbering pass reads the partitions twice (once to count, once to
    number), and the checkpoint guarantees both passes see the same rows in the same places even
    if an executor is lost in between. Without an order the input is numbered where it lies; pass
    ``materialize=True`` when its partitions are not reproducible (e.g. after a shuffle).
    """
    if order:
        # A unique last key lets the range partitioner split even a third of identical rows.
        df = df.withColumn("_tie", F.monotonically_increasing_id()).orderBy(*order, F.col("_tie")).drop("_tie")
    if materialize is None:
        materialize = bool(order)
    if materialize:
        checkpoint_dir(df.sparkSession)
        df = df.checkpoint(eager=True)
    with_id = df.withColumn("_row_id", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_row_id"), _ROW_BITS)
    counts = with_id.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition, so this window is tiny whatever the data size.
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    numbered = with_id.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    cols = [c for c in df.columns]
    return numbered.select(
        (F.col("_offset") + F.col("_row_id").bitwiseAND(F.lit(_ROW_MASK)) + 1).cast("bigint").alias(column),
        *cols,
    )


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as ``TakeOrderedAndProject``: per-partition
    heaps, no full sort), optionally numbered 1..k in ``rank_col``."""
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    # At most k rows reach this window.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, k: int, group: Sequence[str], order: Sequence[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group. Spark plans a partial ``WindowGroupLimit`` before the
    shuffle, so even a very large group sends at most ``k`` rows per map partition."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def preview_rows(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in a repeatable order."""
    return df.orderBy(*order).limit(n)

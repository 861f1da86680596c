"""More rounds of ALS for a model that is already fitted, so that models of few and of many rounds share their first ones.

MLlib always begins anew, and in each round it sends the factors of all users and of all items. There are many more users
than items, and a user's factor follows from those of the items that they rated. So here only the items' factors are sent:
the items are dealt to blocks, each block has all ratings of every user who rated one of its items, and solves
the factors of these users itself before it solves those of its items.
"""

from __future__ import annotations

import pickle
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark import RDD, StorageLevel
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.models.als import MAX_BLOCKS, MIN_BLOCKS, ROWS_PER_BLOCK

#: So many numbers of factors are gathered at once, to bound a task's scratch memory.
CELLS_AT_ONCE = 500_000
#: So many solved factors make a row on their way into a table.
FACTORS_PER_ROW = 10_000
#: After so many rounds the factors are checkpointed, to cut the lineage.
CHECKPOINT_ROUNDS = 10


@dataclass(frozen=True)
class RatingBlocks:
    """(block, ratings) records, those of each of ``count`` blocks in a partition of its own, and each block's number of users."""

    rows: RDD
    count: int
    users: dict[int, int]


def rating_blocks(training: DataFrame, user_col: str = "customer_id", item_col: str = "product_id",
                  rating_col: str = "recommend_level") -> RatingBlocks:
    """The ratings, dealt to blocks of items and persisted. All fits on them can share these blocks.

    Repeated pairs are summed, so a user's list is bounded by the number of items."""
    blocks = min(MAX_BLOCKS, max(MIN_BLOCKS, training.count() // ROWS_PER_BLOCK))
    pairs = training.groupBy(F.col(user_col).cast("int").alias("user"), F.col(item_col).cast("int").alias("item")).agg(
        F.count("*").cast("float").alias("n"), F.sum(F.col(rating_col).cast("float")).cast("float").alias("total"))
    lists = pairs.groupBy("user").agg(F.collect_list(F.struct("item", "n", "total")).alias("rated"))
    block_of = _block_of(blocks)

    def deal(batches):
        for batch in batches:
            rated = batch.column("rated")
            items, counts, totals = (column.to_numpy() for column in rated.flatten().flatten())
            users, sizes = batch.column("user").to_numpy(), np.diff(rated.offsets.to_numpy())
            owner, home = np.repeat(np.arange(len(users)), sizes), block_of(items)
            for block in np.unique(home).tolist():
                here = np.zeros(len(users), bool)
                here[owner[home == block]] = True
                rows = here[owner]
                yield block, ("ratings", users[here], sizes[here], items[rows], counts[rows], totals[rows])

    rows = _records(lists, deal).partitionBy(blocks).persist(StorageLevel.MEMORY_AND_DISK)
    users = rows.mapValues(lambda columns: len(columns[1])).reduceByKey(lambda one, other: one + other).collectAsMap()
    return RatingBlocks(rows, blocks, users)


def more_rounds(model: ALSModel, ratings: RatingBlocks, rounds: Collection[int], reg_param: float = 0.1) -> dict[int, ALSModel]:
    """For each number of ``rounds``, the model after so many more on the ``rating_blocks`` that it was fitted on: the one
    that a longer fit gives, but for rounding. For explicit ratings only."""
    blocks, users_in = ratings.count, ratings.users
    rank, all_items = model.rank, model.itemFactors.count()
    block_of, solve = _block_of(blocks), _solver(reg_param)

    def spread(batches):
        for batch in batches:
            factors = batch.column("features").flatten().to_numpy().astype(np.float32).reshape(batch.num_rows, -1)
            for block in range(blocks):
                yield block, ("factors", batch.column("id").to_numpy(), factors)

    def solve_users(records):
        """Each part of the block's ratings with the factors of its users. Parts that come before all items' factors wait."""
        ids, factors = np.empty(all_items, np.int32), np.empty((all_items, rank), np.float32)
        known, waiting, order = 0, [], None
        for block, (kind, *columns) in records:
            if kind == "factors":
                end = known + len(columns[0])
                ids[known:end], factors[known:end] = columns
                known = end
            else:
                waiting.append(columns)
            if known == all_items:
                if order is None:
                    order = np.argsort(ids)
                    ids = ids[order]
                while waiting:
                    users, sizes, items, counts, totals = waiting.pop()
                    at = order[np.searchsorted(ids, items)]
                    yield block, users, sizes, items, counts, totals, solve(factors, at, sizes, counts, totals)

    def solve_items(records):
        rows, start, solved = [], 0, None
        for block, users, sizes, items, counts, totals, factors in solve_users(records):
            if solved is None:
                solved = np.empty((users_in[block], rank), np.float32)
            end = start + len(users)
            solved[start:end] = factors
            own = block_of(items) == block
            rows.append((items[own], np.repeat(np.arange(start, end, dtype=np.int32), sizes)[own], counts[own], totals[own]))
            start = end
        if rows:
            items, users, counts, totals = (np.concatenate(column) for column in zip(*rows))
            del rows
            order = np.argsort(items, kind="stable")
            ids, sizes = np.unique(items, return_counts=True)
            factors = solve(solved, users[order], sizes, counts[order], totals[order])
            for other in range(blocks):
                yield other, ("factors", ids, factors)

    def user_rows(records):
        """Every user once: from the block of the smallest item that they rated."""
        for block, users, sizes, items, _, _, factors in solve_users(records):
            first = block_of(np.minimum.reduceat(items, np.cumsum(sizes) - sizes)) == block
            yield from _rows(users[first], factors[first])

    def item_rows(records):
        for block, (_, ids, factors) in records:
            own = block_of(ids) == block
            yield from _rows(ids[own], factors[own])

    def _rows(ids, factors):
        for start in range(0, len(ids), FACTORS_PER_ROW):
            part = slice(start, start + FACTORS_PER_ROW)
            yield ids[part].astype(np.int32).tobytes(), factors[part].tobytes()

    def beside_ratings(factors: RDD) -> RDD:
        return factors.union(ratings.rows).partitionBy(blocks)  # both are dealt alike, so this moves nothing

    items, models = _records(model.itemFactors, spread).partitionBy(blocks), {}
    for done in range(1, max(rounds, default=0) + 1):
        items = beside_ratings(items).mapPartitions(solve_items).partitionBy(blocks)
        if done % CHECKPOINT_ROUNDS == 0:
            items.checkpoint()
            items.count()
        if done in rounds:
            models[done] = _model(model, beside_ratings(items).mapPartitions(user_rows), items.mapPartitions(item_rows))
    return models


# The functions below return functions, which are shipped to Python workers by value and need only numpy there.

def _block_of(blocks: int):
    def block_of(items):
        return (items.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(blocks)

    return block_of


def _solver(reg_param: float):
    cells = CELLS_AT_ONCE

    def solve(factors, at, sizes, counts, totals):
        """One factor for each group of ratings; the groups lie one after the other and have the given ``sizes``.

        A factor x solves (Y'NY + reg_param * n * I) x = Y't, with the factors Y of the rated side, the numbers N of
        ratings, n in all, and their sums t. With fewer rows than the rank, x = Y'a is found from the smaller system for a.
        Groups of one size are solved together."""
        rank = factors.shape[1]
        solved = np.empty((len(sizes), rank), np.float32)
        starts, by_size = np.cumsum(sizes) - sizes, np.argsort(sizes, kind="stable")
        for same in np.split(by_size, np.flatnonzero(np.diff(sizes[by_size])) + 1):
            size = int(sizes[same[0]])
            together = max(1, cells // (size * rank))
            for low in range(0, len(same), together):
                groups = same[low:low + together]
                left, right, n = 0.0, 0.0, 0.0
                step = size if size < rank else max(rank, cells // (len(groups) * rank))
                for offset in range(0, size, step):
                    rows = starts[groups][:, None] + np.arange(offset, min(size, offset + step))
                    root = np.sqrt(counts[rows].astype(float))[..., None]
                    own, sums = factors[at[rows]] * root, totals[rows][..., None] / root
                    turned = own.transpose(0, 2, 1)
                    n = n + counts[rows].sum(axis=1, dtype=float)
                    left, right = (own @ turned, sums) if size < rank else (left + turned @ own, right + turned @ sums)
                left = left + (reg_param * n)[:, None, None] * np.eye(left.shape[1])
                found = np.linalg.solve(left, right)
                solved[groups] = (turned @ found if size < rank else found)[..., 0]
        return solved

    return solve


def _records(frame: DataFrame, deal) -> RDD:
    """The (block, columns) records that ``deal`` makes of the frame's Arrow batches."""
    def pack(batches):
        for block, columns in deal(batches):
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "data": [pickle.dumps(columns)]})

    return frame.mapInArrow(pack, "block int, data binary").rdd.map(lambda row: (row[0], pickle.loads(row[1])))


def _model(model: ALSModel, users: RDD, items: RDD) -> ALSModel:
    """A model like the given one, with other factors."""
    spark, rank = model.itemFactors.sparkSession, model.rank

    def unpack(batches):
        for batch in batches:
            for ids, factors in zip(batch.column("id").to_pylist(), batch.column("features").to_pylist()):
                ids = np.frombuffer(ids, np.int32)
                offsets = pa.array(np.arange(len(ids) + 1) * rank, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(factors, np.float32)))], ["id", "features"])

    users, items = (spark.createDataFrame(rows, "id binary, features binary").mapInArrow(unpack, "id int, features array<float>")
                    for rows in (users, items))
    java = spark.sparkContext._jvm.org.apache.spark.ml.recommendation.ALSModel(model.uid, rank, users._jdf, items._jdf)
    return (ALSModel(java).setUserCol(model.getUserCol()).setItemCol(model.getItemCol())
            .setPredictionCol(model.getPredictionCol()).setColdStartStrategy(model.getColdStartStrategy()))

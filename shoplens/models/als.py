"""Matrix factorisation (ALS) for product recommendations, from ratings or from counts of views.

Fitting, scoring and top-k selection all stay distributed: factors are DataFrames, scoring is a
join with the factor tables, and the many-customer top-k scores each customer against one block of
the catalogue after the other inside the tasks that hold the customer, without ever materialising
customer x product pairs as rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ordering import top_k_per_group
from shoplens.session import checkpoint_dir


#: By default a fit on fewer than SMALL_FIT rows has SMALL_FIT_BLOCKS blocks of users and items. A larger one has a block
#: for so many rows, within these bounds: in every round each factor is sent to all blocks that hold a rating of its user
#: or item, so few large blocks shuffle much less than many small ones. Blocks follow the data alone, so a seed gives the
#: same factors on any cluster.
SMALL_FIT, SMALL_FIT_BLOCKS = 4_000_000, 8
ROWS_PER_BLOCK, MIN_BLOCKS, MAX_BLOCKS = 8_000_000, 4, 256


@dataclass(frozen=True)
class AlsParams:
    """Model settings. Defaults: rank 20, 10 rounds, lambda 0.1 (scaled per id by its number of
    ratings, as ALS-WR does), fixed seed so runs repeat.

    With ``implicit``, the third column counts how often a user turned to an item: such pairs have the
    preference 1 with a confidence of 1 + count, and all other pairs the preference 0 with a confidence of 1."""

    rank: int = 20
    max_iter: int = 10
    reg_param: float = 0.1
    seed: int = 42
    implicit: bool = False
    user_blocks: int | None = None
    item_blocks: int | None = None
    checkpoint_interval: int = 10


def fit_als(training: DataFrame, params: AlsParams = AlsParams(), user_col: str = "customer_id",
            item_col: str = "product_id", rating_col: str = "recommend_level") -> ALSModel:
    """Fit ALS on (user, item, rating) rows. Repeated pairs count as separate observations.

    Ids must be integers in 32-bit range and ratings non-NULL. Unknown ids are dropped when
    scoring (``coldStartStrategy='drop'``) rather than producing NaN scores.
    """
    spark = training.sparkSession
    checkpoint_dir(spark)  # long lineages are cut every checkpoint_interval rounds
    rows = training.select(
        F.col(user_col).cast("int").alias(user_col),
        F.col(item_col).cast("int").alias(item_col),
        F.col(rating_col).cast("float").alias(rating_col),
    )
    blocks = None
    if not (params.user_blocks and params.item_blocks):
        count = rows.count()
        blocks = SMALL_FIT_BLOCKS if count < SMALL_FIT else min(MAX_BLOCKS, max(MIN_BLOCKS, count // ROWS_PER_BLOCK))
    als = ALS(rank=params.rank, maxIter=params.max_iter, regParam=params.reg_param, seed=params.seed,
              userCol=user_col, itemCol=item_col, ratingCol=rating_col, implicitPrefs=params.implicit, alpha=1.0,
              nonnegative=False, coldStartStrategy="drop", numUserBlocks=params.user_blocks or blocks,
              numItemBlocks=params.item_blocks or blocks, checkpointInterval=params.checkpoint_interval)
    return als.fit(rows)


def factor_rows(model: ALSModel, user_side: str = "customer", item_side: str = "product") -> DataFrame:
    """Both factor tables as (side, id, factor) rows."""
    users = model.userFactors.select(F.lit(user_side).alias("side"), F.col("id").cast("int").alias("id"),
                                     F.col("features").cast("array<float>").alias("factor"))
    items = model.itemFactors.select(F.lit(item_side).alias("side"), F.col("id").cast("int").alias("id"),
                                     F.col("features").cast("array<float>").alias("factor"))
    return users.unionByName(items)


def score_pairs(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Add ``prediction`` (factor dot product, float, not clamped) to (user, item) rows; rows whose
    user or item the model never saw are dropped."""
    return model.transform(pairs).withColumn("prediction", F.col("prediction").cast("float"))


def recommend_for_one(model: ALSModel, user_id: int, candidates: DataFrame, k: int = 5,
                      user_col: str = "customer_id", item_col: str = "product_id") -> DataFrame:
    """Top-k candidate items for one user, ties to the lower item id."""
    pairs = candidates.select(F.lit(user_id).cast("int").alias(user_col), F.col(item_col).cast("int"))
    scored = score_pairs(model, pairs)
    return (scored.orderBy(F.desc("prediction"), F.asc(item_col)).limit(k)
            .select(user_col, item_col, "prediction"))


def fold_in(model: ALSModel, ratings: DataFrame, reg_param: float = 0.1, user_col: str = "customer_id",
            item_col: str = "product_id", rating_col: str = "recommend_level") -> DataFrame:
    """(id, features) of users the model never saw, from their ratings of items that it saw.

    A user's factor x solves (Y'Y + reg_param * n * I) x = Y'r, with the item factors Y and levels r of the user's n
    ratings, as a fit with fixed items would. Repeated ratings are first summed per pair, so a user's equations
    are made from one row per item at most. The rows come user by user and are summed as they come, so a task holds one
    batch of them, however many ratings and users it has. Users without a rating of a known item give no row.
    """
    pairs = ratings.where(F.col(user_col).isNotNull()).groupBy(
        F.col(item_col).cast("int").alias("item"), F.col(user_col).cast("int").alias("id")).agg(
        F.count("*").cast("double").alias("n"), F.sum(rating_col).cast("double").alias("total"))
    known = model.itemFactors.select(F.col("id").alias("item"), "features")
    rows = pairs.join(known, "item").select("id", "n", "total", "features").repartition("id").sortWithinPartitions("id")
    rank = model.rank

    def factors(solved):
        return pa.RecordBatch.from_arrays([pa.array([user for user, _ in solved], pa.int32()),
                                           pa.array([factor for _, factor in solved], pa.list_(pa.float64()))], ["id", "features"])

    def solve(batches):
        user, left, right = None, None, None
        for batch in batches:
            ids, counts, totals = (batch.column(name).to_numpy() for name in ("id", "n", "total"))
            items = batch.column("features").flatten().to_numpy().astype(float).reshape(-1, rank)
            starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]]) if len(ids) else []
            solved = []
            for start, end in zip(starts, [*starts[1:], len(ids)]):
                if ids[start] != user:
                    if user is not None:
                        solved.append((user, np.linalg.solve(left, right)))
                    user, left, right = ids[start], np.zeros((rank, rank)), np.zeros(rank)
                own, n = items[start:end], counts[start:end]
                left += (own.T * n) @ own + reg_param * n.sum() * np.eye(rank)
                right += own.T @ totals[start:end]
            yield factors(solved)
        if user is not None:
            yield factors([(user, np.linalg.solve(left, right))])

    return rows.mapInArrow(solve, "id int, features array<double>")


#: Bytes of item factors that are shipped to every task at once.
ITEM_BLOCK_BYTES = 32 * 1024 * 1024
# Scores computed at once per task: rows x items, bounds the task's scratch memory (~16 MB).
SCORE_CELLS_PER_CHUNK = 4 * 1024 * 1024


def recommend_unrated(model: ALSModel, users: DataFrame, rated: DataFrame, catalog: DataFrame, k: int = 5,
                      user_col: str = "customer_id", item_col: str = "product_id",
                      rank_col: str = "rec_rank", user_factors: DataFrame | None = None) -> DataFrame:
    """Top-k catalogue items per user, skipping items the user rated; ties to the lower item id. The users'
    factors are the model's unless ``user_factors`` (id, features) gives others.

    The catalogue's item factors are cut into blocks of bounded size, and one block after the other is
    broadcast. Each task scores its users against the block with one matrix product per chunk of users,
    masks the items each user rated and keeps the k best. The best of the blocks are merged per user, so
    this is exact (every candidate pair is scored) while at most k rows per user and block are made.
    """
    spark = users.sparkSession
    items = (model.itemFactors.select(F.col("id").cast("int").alias(item_col), "features")
             .join(catalog.select(F.col(item_col).cast("int")).distinct(), item_col, "left_semi"))
    block_rows = max(1, ITEM_BLOCK_BYTES // (4 * model.rank))
    blocks = -(-items.count() // block_rows)

    served = users.select(F.col(user_col).cast("int")).distinct()
    if user_factors is None:
        user_factors = model.userFactors
    user_factors = user_factors.select(F.col("id").cast("int").alias(user_col), F.col("features"))
    # Only catalogue items can be masked, so each user's list is bounded by the catalogue size,
    # however many reviews the user wrote.
    rated_lists = (rated.select(F.col(user_col).cast("int"), F.col(item_col).cast("int")).distinct()
                   .join(items.select(item_col), item_col, "left_semi")
                   .groupBy(user_col).agg(F.collect_list(item_col).alias("_rated")))
    todo = (user_factors.join(served, user_col, "left_semi")
            .join(rated_lists, user_col, "left"))
    out_schema = f"{user_col} int, {item_col} int, prediction float"

    # Nested so it ships to Python workers by value and needs only numpy and pandas there.
    def top_unrated(part, ids, mat):
        """Exact top-k per user row of ``part`` among items not in the user's rated list."""
        user_ids = part[user_col].to_numpy()
        u = np.vstack(part["features"].to_numpy()).astype(np.float32)
        scores = u @ mat.T
        for row, rated_ids in enumerate(part["_rated"].to_numpy()):
            if rated_ids is None or len(rated_ids) == 0:
                continue
            r = np.asarray(rated_ids, dtype=np.int64)
            pos = np.searchsorted(ids, r)
            inside = pos < len(ids)
            pos, r = pos[inside], r[inside]
            scores[row, pos[ids[pos] == r]] = -np.inf
        out_u, out_i, out_s = [], [], []
        n = scores.shape[1]
        kk = min(k, n)
        if kk > 0:
            for row in range(scores.shape[0]):
                s = scores[row]
                floor = np.partition(s, n - kk)[n - kk]
                cand = np.nonzero(s >= floor)[0] if np.isfinite(floor) else np.nonzero(np.isfinite(s))[0]
                cand = cand[np.isfinite(s[cand])]
                order = np.lexsort((ids[cand], -s[cand]))[:kk]
                chosen = cand[order]
                out_u.extend([user_ids[row]] * len(chosen))
                out_i.extend(ids[chosen].tolist())
                out_s.extend(s[chosen].tolist())
        return pd.DataFrame({user_col: np.asarray(out_u, dtype=np.int32), item_col: np.asarray(out_i, dtype=np.int32),
                             "prediction": np.asarray(out_s, dtype=np.float32)})

    def scorer(block: int):
        pdf = items.where(F.pmod(F.xxhash64(item_col), F.lit(blocks)) == block).toPandas().sort_values(item_col)
        shared = spark.sparkContext.broadcast((
            pdf[item_col].to_numpy(dtype=np.int64),
            np.array(pdf["features"].tolist(), dtype=np.float32).reshape(len(pdf), model.rank)))

        def score(batches):
            ids, mat = shared.value
            chunk = max(1, SCORE_CELLS_PER_CHUNK // max(1, len(ids)))
            for batch in batches:
                for start in range(0, len(batch), chunk):
                    part = batch.iloc[start:start + chunk]
                    yield top_unrated(part, ids, mat)
        return score

    parts = [todo.mapInPandas(scorer(block), out_schema) for block in range(blocks)]
    if not parts:
        return _empty_recs(spark, user_col, item_col, rank_col)
    best = reduce(DataFrame.unionByName, parts)
    merged = top_k_per_group(best, k, [user_col], [F.desc("prediction"), F.asc(item_col)], rank_col)
    return merged.withColumn(rank_col, F.col(rank_col).cast("int"))


def _empty_recs(spark, user_col, item_col, rank_col) -> DataFrame:
    return spark.createDataFrame([], f"{user_col} int, {item_col} int, prediction float, {rank_col} int")


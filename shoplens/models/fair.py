"""Quality of items apart from the leniency of those who rated them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from shoplens.session import scratch_dir
from shoplens.sinks import tables as sinks


def fair_scores(ratings: DataFrame, weight: float = 5.0, error: float = 1e-5, user_col: str = "customer_id",
                item_col: str = "product_id", rating_col: str = "recommend_level") -> DataFrame:
    """One row per rated item: its ratings, their mean_level, and its score as average users would rate it.

    With m the mean of all ratings, every user gets a leniency b and every item a quality q such that the sum of
    (rating - m - b - q)^2 over all ratings, plus ``weight`` times the sum of all b^2 and q^2, is least. The score is
    m + q, within ``error`` of the exact minimum. Each user may rate an item once; nothing in the columns may be NULL.

    For given qualities the best leniencies are plain means, which leaves equations in the qualities alone. They are
    solved by conjugate gradients: each step adds up the ratings once per user and once per item. The ratings are
    kept grouped by user, so a step only shuffles sums per item.
    """
    spark = ratings.sparkSession
    mean = ratings.agg(F.avg(rating_col)).first()[0]
    by_user = Window.partitionBy("user")
    rows = (ratings.select(F.col(user_col).alias("user"), F.col(item_col).alias("item"), F.col(rating_col).alias("rating"))
            .repartition("user").sortWithinPartitions("user").persist())

    def less_leniency(table: DataFrame, value: Column) -> DataFrame:
        """Each item's sum of ``value`` over its ratings, less what the best leniency of each user takes away."""
        own = table.select("user", "item", value.alias("value"))
        left = F.col("value") - F.sum("value").over(by_user) / (F.count("*").over(by_user) + F.lit(weight))
        return own.select("item", left.alias("left")).groupBy("item").agg(F.sum("left").alias("left"))

    def stored(table: DataFrame) -> DataFrame:
        return sinks.write_new(table, scratch_dir(spark, "fair-scores"))

    try:
        sums = rows.groupBy("item").agg(F.count("*").alias("ratings"), F.avg("rating").alias("mean_level"))
        size = F.col("ratings") + F.lit(weight)
        state = stored(sums.join(less_leniency(rows, F.col("rating") - F.lit(mean)), "item").select(
            "item", "ratings", "mean_level", F.lit(0.0).alias("quality"), F.col("left").alias("rest"), (F.col("left") / size).alias("step")))
        fit = F.sum(F.col("rest") * F.col("rest") / size)
        fitness, rest = state.agg(fit, F.sqrt(F.sum(F.col("rest") * F.col("rest")))).first()
        # No eigenvalue of the equations is below the weight, so this bounds the error of every quality.
        while rest is not None and rest > error * weight:
            moved = less_leniency(rows.join(state.select("item", "step"), "item"), F.col("step"))
            state = stored(state.join(moved, "item").withColumn("moved", F.col("left") + F.col("step") * F.lit(weight)).drop("left"))
            length = fitness / state.agg(F.sum(F.col("step") * F.col("moved"))).first()[0]
            state = (state.withColumn("quality", F.col("quality") + F.col("step") * F.lit(length))
                     .withColumn("rest", F.col("rest") - F.col("moved") * F.lit(length)).drop("moved"))
            before = fitness
            fitness, rest = state.agg(fit, F.sqrt(F.sum(F.col("rest") * F.col("rest")))).first()
            state = state.withColumn("step", F.col("rest") / size + F.col("step") * F.lit(fitness / before))
    finally:
        rows.unpersist()
    return state.select(F.col("item").alias(item_col), "ratings", "mean_level", (F.lit(mean) + F.col("quality")).alias("score"))

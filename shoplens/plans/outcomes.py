"""What became of customers and of the recommendations made to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import month_number, month_start
from shoplens.operators.asof import first_after
from shoplens.plans.ratings import clean_condition
from shoplens.sources.tables import read_table

#: Months in one bitmap.
SPAN = 60


def recommendation_outcomes(recs: DataFrame, reviews: DataFrame) -> DataFrame:
    """For each UTC month of recommending: recommendations, how many the customers rated afterwards, how many they
    liked (4 or 5), and how far the predicted levels lay from the first ones given."""
    rated = first_after(recs.where(clean_condition()), reviews.where(F.col("recommend_level").between(1, 5)),
                        ["customer_id", "product_id"], "created_at", "reviewed_at", "review_id", "recommend_level")
    level = F.col("recommend_level")
    prediction = F.when(level.isNotNull(), F.col("prediction").cast("double"))
    return rated.groupBy(month_start(month_number("created_at")).alias("month")).agg(
        F.count("*").alias("recommendations"), F.count(level).alias("rated"), F.count_if(level >= 4).alias("liked"),
        F.avg(prediction).alias("mean_prediction"), F.avg(level).alias("mean_level"),
        F.sqrt(F.avg((prediction - level) * (prediction - level))).alias("rmse"))


def recommendation_outcomes_job(spark: SparkSession, folder: str) -> DataFrame:
    """How did stored recommendations turn out, by month?"""
    return recommendation_outcomes(read_table(spark, folder, "prior_recs"), read_table(spark, folder, "reviews"))


def reviewer_retention(reviews: DataFrame) -> DataFrame:
    """For each month of first reviews and each later month: how many of these customers reviewed again, and their share.

    A customer's months are bits, which merge wherever their reviews lie. So even a very busy customer sends one row
    from each task and span of months to the shuffle.
    """
    active = reviews.where(clean_condition() & F.col("reviewed_at").isNotNull()).select(
        "customer_id", month_number("reviewed_at").alias("month"))
    spans = (active.select("customer_id", F.floor(F.col("month") / SPAN).cast("int").alias("span"), F.pmod("month", F.lit(SPAN)).alias("at"))
             .groupBy("customer_id", "span").agg(F.expr("bit_or(shiftleft(1L, at))").alias("months")))
    bits = F.filter(F.sequence(F.lit(0), F.lit(SPAN - 1)), lambda bit: F.getbit("months", bit) == 1)
    numbers = F.transform(bits, lambda bit: F.col("span") * SPAN + bit)
    customers = (spans.groupBy("customer_id").agg(F.flatten(F.collect_list(numbers)).alias("numbers"))
                 .select(F.array_min("numbers").alias("first"), "numbers"))
    counts = (customers.select("first", F.explode("numbers").alias("number"))
              .groupBy("first", (F.col("number") - F.col("first")).alias("months_later")).agg(F.count("*").alias("customers")))
    sizes = counts.where("months_later = 0").select("first", F.col("customers").alias("size"))
    return counts.join(sizes, "first").select(
        month_start("first").alias("cohort"), "months_later", "customers", (F.col("customers") / F.col("size")).alias("share"))


def reviewer_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers come back to review again, by month of their first review?"""
    return reviewer_retention(read_table(spark, folder, "reviews"))

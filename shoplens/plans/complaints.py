"""What customers complain about: the words that set bad reviews apart from good ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.ordering import top_k_per_group
from shoplens.sources.tables import read_table


def complaint_words(reviews: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """For each product category the k words with the highest excess: the share of its bad reviews (level 1 or 2)
    that contain the word, less the share of its good ones (4 or 5) that do. Only words above 0 count; ties go to
    the first word by code point. Categories without bad or without good reviews give no rows.

    A word is an unbroken run of letters in lower case, and counts once per review. Reviews are counted together
    with their words, as a word that is NULL, so the texts are read once.
    """
    words = F.array_distinct(F.transform(F.regexp_extract_all("review_text", F.lit(r"(\p{L}+)")), F.lower))
    judged = (reviews.where(F.col("review_text").isNotNull() & F.col("recommend_level").isin(1, 2, 4, 5))
              .join(products.select("product_id", "category"), "product_id")
              .select("review_id", "category", (F.col("recommend_level") <= 2).alias("bad"), words.alias("words"))
              .dropDuplicates(["review_id"]))
    counts = (judged.select("category", "bad", F.explode(F.array_append("words", F.lit(None).cast("string"))).alias("word"))
              .groupBy("category", "word").agg(F.count_if("bad").alias("bad_reviews"), F.count_if(~F.col("bad")).alias("good_reviews")))
    totals = counts.where("word IS NULL AND bad_reviews > 0 AND good_reviews > 0").select(
        "category", F.col("bad_reviews").alias("all_bad"), F.col("good_reviews").alias("all_good"))

    def product(one: str, other: str):
        return F.col(one).cast("decimal(19,0)") * F.col(other).cast("decimal(19,0)")

    # Within a category all excesses have the same denominator, so their numerators order them exactly.
    exact = product("bad_reviews", "all_good") - product("good_reviews", "all_bad")
    rated = counts.where("word IS NOT NULL").join(totals, "category").withColumn("exact", exact).where("exact > 0")
    best = top_k_per_group(rated, k, ["category"], [F.desc("exact"), F.asc("word")], "word_rank")
    return best.select("category", "word", F.col("word_rank").cast("int"), "bad_reviews", "good_reviews",
                       (F.col("bad_reviews") / F.col("all_bad") - F.col("good_reviews") / F.col("all_good")).alias("excess"))


def complaint_words_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which ten words set the bad reviews of each product category apart from its good ones?"""
    return complaint_words(read_table(spark, folder, "reviews"), read_table(spark, folder, "products"))

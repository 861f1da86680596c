"""Jobs over the room-stay site: rating validation, column renames and stay recommendations.

Ids are text. A valid id is, after trimming blanks, decimal digits with a value within 32 bits;
ratings with an invalid user or stay id, or without a rating, are not used for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions.columns import hash_bucket, is_valid_int_id, trimmed_int_id
from shoplens.models import als
from shoplens.models.kept import kept_model
from shoplens.operators import relational
from shoplens.session import scratch_dir
from shoplens.sinks import tables as sinks
from shoplens.sinks import versions
from shoplens.sources.tables import read_table

SNAKE_CASE = {"userId": "user_id", "accoId": "acco_id"}


def rename_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stay ratings with snake-case column names."""
    return relational.rename_columns(read_table(spark, folder, "acco_ratings"), SNAKE_CASE)


def rating_problems(ratings: DataFrame, stays: DataFrame) -> DataFrame:
    """Each stay rating with ``reason``, the first rule it breaks: bad_user_id, bad_acco_id,
    unknown_acco (trimmed id matches no stay id), null_rating; NULL when none."""
    known = stays.select(F.col("id").alias("_acco")).distinct().withColumn("_known", F.lit(True))
    joined = ratings.join(known, F.trim(ratings["accoId"]) == known["_acco"], "left")
    reason = (F.when(~is_valid_int_id("userId"), "bad_user_id")
              .when(~is_valid_int_id("accoId"), "bad_acco_id")
              .when(F.col("_known").isNull(), "unknown_acco")
              .when(F.col("rating").isNull(), "null_rating"))
    return joined.select("userId", "accoId", "rating", "rated_at", reason.alias("reason"))


def acco_rating_ids_check_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stay ratings failing validation, with the first failing rule, written to a quarantine
    table; returns the stored rows."""
    problems = rating_problems(read_table(spark, folder, "acco_ratings"), read_table(spark, folder, "accommodations"))
    failing = problems.filter(F.col("reason").isNotNull())
    return sinks.write_new(failing, target or scratch_dir(spark, "stay-quarantine"))


def used_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings usable for training, with integer ids and their split bucket (MD5 of
    '42:<userId>:<accoId>' on the trimmed texts)."""
    ok = ratings.filter(is_valid_int_id("userId") & is_valid_int_id("accoId") & F.col("rating").isNotNull())
    return ok.select(
        trimmed_int_id("userId").alias("user"), trimmed_int_id("accoId").alias("item"),
        F.trim(F.col("userId")).alias("user_text"),
        F.col("rating").cast("float").alias("rating"),
        hash_bucket(F.trim(F.col("userId")), F.trim(F.col("accoId"))).alias("bucket"))


def invalid_id_count(ratings: DataFrame) -> DataFrame:
    """One row: how many ratings have an invalid user or stay id."""
    return ratings.agg(F.count_if(~is_valid_int_id("userId") | ~is_valid_int_id("accoId")).alias("invalid_ids"))


def stay_catalogue(stays: DataFrame) -> DataFrame:
    """Stays with a valid id: (item, accoId text)."""
    return stays.filter(is_valid_int_id("id")).select(trimmed_int_id("id").alias("item"), F.col("id").alias("accoId"))


def fit_stays(used: DataFrame, rank: int, max_iter: int, reg_param: float):
    """Fit on the used ratings of buckets 0-5."""
    training = used.filter(F.col("bucket") <= 5).select("user", "item", "rating")
    return als.fit_als(training, als.AlsParams(rank=rank, max_iter=max_iter, reg_param=reg_param),
                       user_col="user", item_col="item", rating_col="rating")


def fitted_stay_model(spark: SparkSession, folder: str, used: DataFrame, rank: int, max_iter: int, reg_param: float,
                      model_dir: str | None = None):
    """The stay model of the folder's ratings with the given settings, fitted once and kept until the ratings
    change. With ``model_dir`` other sessions find it too."""
    return kept_model(spark, folder, ("acco_ratings",), als.AlsParams(rank=rank, max_iter=max_iter, reg_param=reg_param),
                      lambda: fit_stays(used, rank, max_iter, reg_param), model_dir)


def recommend_accommodations_job(spark: SparkSession, folder: str, user: str = "0", rank: int = 20,
                                 max_iter: int = 10, reg_param: float = 0.1, k: int = 5,
                                 target: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Top-k unrated stays for one site user from a model with the given settings; replaces the
    stay recommendations table, and the number of ratings with invalid ids in ``<target>-invalid-ids``."""
    ratings = read_table(spark, folder, "acco_ratings")
    target = target or scratch_dir(spark, "stay-recommendations")
    versions.replace(invalid_id_count(ratings), f"{target}-invalid-ids")
    used = used_ratings(ratings)
    model = fitted_stay_model(spark, folder, used, rank, max_iter, reg_param, model_dir)
    uid = int(str(user).strip())
    rated = used.filter(F.col("user") == uid).select("item")
    catalogue = stay_catalogue(read_table(spark, folder, "accommodations"))
    candidates = catalogue.select("item").distinct().join(rated, "item", "left_anti")
    recs = als.recommend_for_one(model, uid, candidates, k, user_col="user", item_col="item")
    out = recs.join(catalogue, "item").select(
        F.lit(str(user).strip()).alias("userId"), "accoId", F.col("prediction").cast("float"), "item")
    out = out.orderBy(F.desc("prediction"), F.asc("item")).drop("item")
    return versions.replace(relational.conform_schema(out, schemas.STAY_RECOMMENDATIONS), target)


def recommend_accommodations_for_users_job(spark: SparkSession, folder: str, rank: int = 20, max_iter: int = 10,
                                           reg_param: float = 0.1, k: int = 5, target: str | None = None,
                                           model_dir: str | None = None) -> DataFrame:
    """Top-k unrated stays for every user with a used rating, from one model; replaces the stay
    recommendations table."""
    ratings = read_table(spark, folder, "acco_ratings")
    used = used_ratings(ratings)
    model = fitted_stay_model(spark, folder, used, rank, max_iter, reg_param, model_dir)
    catalogue = stay_catalogue(read_table(spark, folder, "accommodations"))
    recs = als.recommend_unrated(model, used.select("user"), used.select("user", "item"),
                                 catalogue.select("item").distinct(), k, user_col="user", item_col="item")
    # The user's id as trimmed text (one per user: the smallest if differently padded forms exist).
    names = used.groupBy("user").agg(F.min("user_text").alias("userId"))
    out = recs.join(catalogue, "item").join(names, "user").select(
        "userId", "accoId", F.col("prediction").cast("float"), F.col("rec_rank").cast("int"))
    return versions.replace(out, target or scratch_dir(spark, "stay-recommendations"))


def stay_rating_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalogue stay, rated or not: ratings given (non-NULL, matched on the trimmed stay id,
    repeats counted), distinct raters (trimmed user id) and the mean rating."""
    ratings = read_table(spark, folder, "acco_ratings").filter(F.col("rating").isNotNull())
    per_stay = ratings.groupBy(F.trim("accoId").alias("id")).agg(
        F.count(F.lit(1)).alias("ratings"), F.countDistinct(F.trim("userId")).alias("users"),
        F.avg("rating").alias("avg_rating"))
    stays = read_table(spark, folder, "accommodations").select("id", "title", "city")
    return stays.join(per_stay, "id", "left").select(
        "id", "title", "city", F.coalesce("ratings", F.lit(0)).cast("bigint").alias("ratings"),
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"), F.round("avg_rating", 6).alias("avg_rating"))

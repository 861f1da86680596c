"""The cleaning and one-customer recommendation jobs with a relational database at both ends:
tables are read over JDBC (optionally in parallel ranges of customer_id), the work runs in Spark,
and results are written back over JDBC. Credentials travel only in ``properties``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens import schemas
from shoplens.models import als
from shoplens.operators import relational
from shoplens.plans import ratings as rp
from shoplens.plans import recommend as rc
from shoplens.sources import jdbc


def _read(spark: SparkSession, url: str, table: str, properties: dict, ranges: dict | None) -> DataFrame:
    return jdbc.read_jdbc(spark, url, table, properties, **(ranges or {}))


def clean_ratings_over_jdbc(spark: SparkSession, url: str, properties: dict, reviews_table: str = "reviews",
                            ratings_table: str = "ratings", ranges: dict | None = None) -> DataFrame:
    """Read the review table, keep the rating triples of every customer but the guest, and create
    the ratings table with them (failing, unchanged, if it exists). ``ranges`` holds
    ``partition_column``, ``lower_bound``, ``upper_bound`` and ``num_partitions`` for a parallel
    read. Returns the rows written."""
    ratings = relational.conform_schema(rp.clean_ratings(_read(spark, url, reviews_table, properties, ranges)),
                                        schemas.RATINGS)
    jdbc.write_jdbc(ratings, url, ratings_table, properties, mode="errorifexists")
    return ratings


def recommend_for_user_over_jdbc(spark: SparkSession, url: str, properties: dict, customer: int,
                                 reviews_table: str = "reviews", products_table: str = "products",
                                 recommendations_table: str = "recommendations", mode: str = "errorifexists",
                                 params: als.AlsParams = als.AlsParams(), ranges: dict | None = None) -> DataFrame:
    """Fit on the training split of the clean ratings read from the database, pick the customer's
    five best unrated catalogue products and write them to the recommendations table
    (``errorifexists`` creates it, ``overwrite`` replaces it). Returns the rows written."""
    reviews = _read(spark, url, reviews_table, properties, ranges).persist()
    products = _read(spark, url, products_table, properties, None)
    model = als.fit_als(rp.training_ratings(reviews), params)
    recs = rc.recommend_for_user(spark, reviews, products, model, customer).persist()
    jdbc.write_jdbc(recs, url, recommendations_table, properties, mode=mode)
    reviews.unpersist()
    return recs

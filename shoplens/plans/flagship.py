"""The flagship job: clean the reviews, fit the recommender, pick one customer's five best unrated
products and report them with their maker and colour, best first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans import recommend
from shoplens.sources.tables import read_table


def next_products_for_customer(spark: SparkSession, folder: str, customer: int = 101, k: int = 5) -> DataFrame:
    """(product_id, maker_id, spec_color, prediction) of the customer's k best unrated products."""
    reviews = read_table(spark, folder, "reviews")
    products = read_table(spark, folder, "products")
    model = recommend.fitted_model(spark, folder)
    recs = recommend.recommend_for_user(spark, reviews, products, model, customer, k)
    details = recommend.join_item_details(recs, products)
    return details.select("product_id", "maker_id", "spec_color", "prediction").orderBy(
        F.desc("prediction"), F.asc("product_id"))

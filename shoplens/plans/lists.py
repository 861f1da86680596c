"""Product lists for the shop: what the same customers also like, recommendations learned from page views, and
stored recommendations completed to full lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import normalize_path
from shoplens.models import als
from shoplens.models.kept import kept_model
from shoplens.operators.ordering import number_rows, top_k_per_group
from shoplens.operators.together import count_together
from shoplens.plans import ratings as rp
from shoplens.session import scratch_dir
from shoplens.sinks import tables as sinks
from shoplens.sinks import versions
from shoplens.sources.tables import read_table


def likes(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """(customer_id, product_id), once each: who gave a catalogue product a level of 4 or 5 at least once."""
    liked = reviews.where(rp.clean_condition() & F.col("recommend_level").isin(4, 5))
    return liked.select("customer_id", "product_id").distinct().join(products.select("product_id"), "product_id", "left_semi")


def also_liked(liked: DataFrame, k: int = 5, least_common: int = 2) -> DataFrame:
    """For each product the k products whose likers overlap most with its own (by Jaccard similarity), from those
    with at least ``least_common`` likers in common; ties to the lower product."""
    likers = liked.groupBy("product_id").agg(F.count("*").alias("likers"))
    pairs = count_together(liked, "customer_id", "product_id").where(F.col("common") >= least_common)
    both = pairs.select(F.explode(F.array(F.struct("one", "other"), F.struct(F.col("other").alias("one"), F.col("one").alias("other"))))
                        .alias("pair"), "common").select("pair.*", "common")
    rated = (both.join(likers.select(F.col("product_id").alias("one"), F.col("likers").alias("n_one")), "one")
             .join(likers.select(F.col("product_id").alias("other"), F.col("likers").alias("n_other")), "other")
             .select(F.col("one").alias("product_id"), F.col("other").alias("also_product_id"), "common",
                     (F.col("common") / (F.col("n_one") + F.col("n_other") - F.col("common"))).alias("similarity")))
    best = top_k_per_group(rated, k, ["product_id"], [F.desc("similarity"), F.asc("also_product_id")], "rec_rank")
    return best.select("product_id", "also_product_id", F.col("rec_rank").cast("int"), "common", "similarity")


def also_liked_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which five products do the customers who like a product also like?"""
    return also_liked(likes(read_table(spark, folder, "reviews"), read_table(spark, folder, "products")))


# ---- from page views ---------------------------------------------------------------------------

def product_views(log: DataFrame, products: DataFrame) -> DataFrame:
    """(td_ip, product_id, views): how often each address opened the page of a catalogue product."""
    path = normalize_path("td_path")
    opened = (log.where(F.col("td_ip").isNotNull() & F.col("td_path").isNotNull()).select("td_ip", path.alias("path"))
              .where(F.col("path").rlike(r"\A/products/[1-9][0-9]*\z")).groupBy("td_ip", "path").agg(F.count("*").alias("views")))
    pages = products.select("product_id", F.concat(F.lit("/products/"), F.col("product_id").cast("string")).alias("path"))
    return opened.join(pages, "path").select("td_ip", "product_id", "views")


def numbered_visitors(views: DataFrame) -> DataFrame:
    """(td_ip, visitor): a number from 1 for each address, in their order, as the model takes no text."""
    return number_rows(views.select("td_ip").distinct(), [F.col("td_ip")], "visitor").withColumn("visitor", F.col("visitor").cast("int"))


def recommend_from_views_job(spark: SparkSession, folder: str, k: int = 5, target: str | None = None,
                             model_dir: str | None = None) -> DataFrame:
    """Store for every visitor the k best products whose pages they haven't opened, from one model of all visitors'
    page views. The model is kept; the recommendations table is replaced."""
    views = product_views(read_table(spark, folder, "user_browsing"), read_table(spark, folder, "products"))
    views = sinks.write_new(views, scratch_dir(spark, "product-views"))
    visitors = sinks.write_new(numbered_visitors(views), scratch_dir(spark, "visitors"))
    seen = views.join(visitors, "td_ip").select("visitor", "product_id", "views")
    params = als.AlsParams(implicit=True)
    model = kept_model(spark, folder, ("user_browsing", "products"), params,
                       lambda: als.fit_als(seen, params, "visitor", "product_id", "views"), model_dir)
    best = als.recommend_unrated(model, visitors, seen, seen.select("product_id"), k, user_col="visitor")
    recs = best.join(visitors, "visitor").select("td_ip", "product_id", "prediction", "rec_rank")
    return versions.replace(recs, target or scratch_dir(spark, "view-recommendations"))


# ---- completed lists ---------------------------------------------------------------------------

def complete_recommendations(stored: DataFrame, reviews: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Every customer's list of k catalogue products that they haven't reviewed: first the stored ones, by
    descending prediction, then those with most likers; ties to the lower product.

    Products are numbered by their likers once. A customer's gaps are the first numbers that are neither reviewed
    nor listed yet, so the ranking is read only as far as the customer needs: no further than the number of products
    that the customer has reviewed, and k more.
    """
    likers = likes(reviews, products).groupBy("product_id").agg(F.count("*").alias("likers"))
    ranking = number_rows(products.select("product_id").distinct().join(likers, "product_id", "left")
                          .select("product_id", F.coalesce("likers", F.lit(0)).alias("likers")),
                          [F.desc("likers"), F.asc("product_id")], "place").select("product_id", F.col("place").cast("int").alias("place"))
    ranking = sinks.write_new(ranking, scratch_dir(products.sparkSession, "liked-ranking"))
    size = ranking.count()

    reviewed = reviews.where(rp.clean_condition()).select("customer_id", "product_id").distinct()
    offered = (stored.where(rp.clean_condition()).select("customer_id", "product_id", "prediction")
               .dropDuplicates(["customer_id", "product_id"]))
    known = (reviewed.withColumn("reviewed", F.lit(True)).join(offered, ["customer_id", "product_id"], "full")
             .join(ranking, "product_id", "left"))
    order = F.struct(F.isnan("prediction").alias("last"), (-F.col("prediction")).alias("down"), "product_id", "place", "prediction")
    first = F.slice(F.array_sort(F.collect_list(F.when(F.col("reviewed").isNull() & F.col("place").isNotNull(), order))), 1, k)
    lists = known.groupBy("customer_id").agg(
        first.alias("first"), F.collect_list(F.when(F.col("reviewed"), F.col("place"))).alias("closed"))

    taken = F.concat("closed", F.transform("first", lambda one: one.place))
    reach = F.least(F.size(taken) + k, F.lit(size))
    free = F.when(reach > 0, F.array_except(F.sequence(F.lit(1), reach), taken)).otherwise(F.array().cast("array<int>"))
    filled = lists.select("customer_id", F.concat(
        F.transform("first", lambda one: F.struct(one.place.alias("place"), one.prediction.alias("prediction"))),
        F.transform(F.slice(free, F.lit(1), F.lit(k) - F.size("first")),
                    lambda place: F.struct(place.alias("place"), F.lit(None).cast("float").alias("prediction")))).alias("listed"))
    return (filled.select("customer_id", F.posexplode("listed").alias("at", "one"))
            .select("customer_id", (F.col("at") + 1).alias("rec_rank"), "one.place", "one.prediction")
            .join(ranking, "place").select("customer_id", "product_id", "rec_rank", "prediction"))


def complete_recommendations_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replace the recommendations table with lists of five for every customer, gaps filled with what most like."""
    lists = complete_recommendations(read_table(spark, folder, "prior_recs"), read_table(spark, folder, "reviews"),
                                     read_table(spark, folder, "products"))
    return versions.replace(lists, target or scratch_dir(spark, "completed-recommendations"))

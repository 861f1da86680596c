"""Recommendation jobs: ALS fitting and scoring, top-k unrated products for one or all customers,
and the queries over stored recommendations (report, ordering, schema conformance, staleness).

The model is trained on the training split of clean ratings (see ``plans.ratings``). Candidates
for a customer are catalogue products the customer never rated in any clean rating, whatever its
split or level; products or customers the model never saw get no score.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.models import als
from shoplens.models.kept import kept_model
from shoplens.models.rounds import more_rounds, rating_blocks
from shoplens.operators import ordering, relational
from shoplens.plans import ratings as rp
from shoplens.session import checkpoint_dir, scratch_dir
from shoplens.sinks import tables as sinks
from shoplens.sinks import versions
from shoplens.sources.tables import read_table

def fitted_model(spark: SparkSession, folder: str, params: als.AlsParams = als.AlsParams(),
                 model_dir: str | None = None) -> ALSModel:
    """The ALS model of the folder's training ratings, fitted once and kept for every scoring job that
    follows, until the reviews change. With ``model_dir`` other sessions find it too."""
    return kept_model(spark, folder, ("reviews",), params,
                      lambda: als.fit_als(rp.training_ratings(read_table(spark, folder, "reviews")), params), model_dir)


# ---- model jobs --------------------------------------------------------------------------------

def als_fit_job(spark: SparkSession, folder: str, rank: int = 20, max_iter: int = 10, reg_param: float = 0.1,
                model_dir: str | None = None) -> DataFrame:
    """Fit the factorisation and return its factors as (side, id, factor) rows."""
    model = fitted_model(spark, folder, als.AlsParams(rank=rank, max_iter=max_iter, reg_param=reg_param), model_dir)
    return als.factor_rows(model)


def als_score_job(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Score the held-out test rows; pairs with an unseen customer or product give no row."""
    model = fitted_model(spark, folder, model_dir=model_dir)
    test = rp.held_out_ratings(read_table(spark, folder, "reviews"))
    scored = als.score_pairs(model, test)
    return scored.select("customer_id", "product_id", "recommend_level", "prediction")


def evaluate_recommender_job(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Held-out RMSE of the model against always predicting the training mean."""
    reviews = read_table(spark, folder, "reviews")
    model = fitted_model(spark, folder, model_dir=model_dir)
    train_mean = rp.training_ratings(reviews).agg(F.avg("recommend_level")).first()[0]
    scored = als.score_pairs(model, rp.held_out_ratings(reviews))
    err_model = F.col("prediction").cast("double") - F.col("recommend_level")
    err_mean = F.lit(train_mean).cast("double") - F.col("recommend_level")
    return scored.agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.sqrt(F.avg(err_model * err_model)).alias("rmse_model"),
        F.sqrt(F.avg(err_mean * err_mean)).alias("rmse_mean"),
    )


def tune_als_hyperparameters_job(spark: SparkSession, folder: str, ranks=(10, 20), max_iters=(5, 10),
                                 reg_params=(0.1, 0.3), parallelism: int = 3,
                                 model_dir: str | None = None) -> DataFrame:
    """Fit one model per grid point on the training split, measure RMSE on the validation split,
    flag the best point and save its model to ``model_dir`` (by default a new scratch folder). The grid is small
    and fixed by the caller. Points that differ in their rounds only share the first ones: the model of more rounds
    goes on from that of fewer. Each fit is distributed, and up to ``parallelism`` run at once so short ALS stages keep
    the cluster busy."""
    reviews = read_table(spark, folder, "reviews")
    training = rp.training_ratings(reviews).persist()
    validation = rp.validation_ratings(reviews).persist()
    blocks = rating_blocks(training)

    def evaluate(settings):
        rank, reg = settings
        models = {first: als.fit_als(training, als.AlsParams(rank=rank, max_iter=first, reg_param=reg))
                  for first in {min(max_iter, 1) for max_iter in max_iters}}
        more = [max_iter - 1 for max_iter in max_iters if max_iter > 1]
        if more:
            models |= {1 + further: model for further, model in more_rounds(models[1], blocks, more, reg).items()}
        found = {}
        for max_iter in max_iters:
            model = models[max_iter]
            err = F.col("prediction").cast("double") - F.col("recommend_level")
            n, rmse = als.score_pairs(model, validation).agg(F.count(F.lit(1)), F.sqrt(F.avg(err * err))).first()
            found[rank, max_iter, reg] = (rank, max_iter, reg, int(n), rmse), model
        return found

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            fits = pool.map(evaluate, [(rank, float(reg)) for rank in ranks for reg in reg_params])
            found = {point: result for fit in fits for point, result in fit.items()}
    finally:
        blocks.rows.unpersist()
        training.unpersist()
        validation.unpersist()
    results = [found[rank, max_iter, float(reg)] for rank in ranks for max_iter in max_iters for reg in reg_params]
    rows = [r for r, _ in results]
    best = min((r for r in rows if r[4] is not None), key=lambda r: r[4], default=None)
    if best is not None:
        dict(results)[best].save(model_dir or scratch_dir(spark, "best-model"))
    out = [r + (r == best,) for r in rows]
    return spark.createDataFrame(
        out, "rank int, max_iter int, reg_param double, validation_rows bigint, rmse double, is_best boolean")


# ---- recommending --------------------------------------------------------------------------

def unrated_items(items: DataFrame, ratings: DataFrame, customer: int, item_col: str = "product_id",
                  user_col: str = "customer_id") -> DataFrame:
    """Catalogue items one customer has not rated (anti join; NULL rated ids exclude nothing)."""
    rated = relational.filter_equals(ratings, user_col, customer).select(item_col)
    return items.select(item_col).join(rated, item_col, "left_anti")


def unrated_items_job(spark: SparkSession, folder: str, customer: int = 101) -> DataFrame:
    """Catalogue products one customer never reviewed, judged on all of the customer's reviews."""
    return unrated_items(read_table(spark, folder, "products"), read_table(spark, folder, "reviews"), customer)


def pair_with_user_job(spark: SparkSession, folder: str, customer: int = 101) -> DataFrame:
    """Every catalogue product paired with one customer: the pairs to score."""
    return relational.pair_with_user(read_table(spark, folder, "products"), customer)


def recommend_for_user(spark: SparkSession, reviews: DataFrame, products: DataFrame, model: ALSModel,
                       customer: int, k: int = 5) -> DataFrame:
    """The k best-scored catalogue products the customer never rated in any clean rating."""
    clean = rp.clean_ratings(reviews)
    candidates = unrated_items(products, clean, customer)
    recs = als.recommend_for_one(model, customer, candidates, k)
    return relational.conform_schema(recs, schemas.RECOMMENDATIONS)


def recommend_for_user_job(spark: SparkSession, folder: str, customer: int = 101, k: int = 5,
                           target: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Fit on 60% of clean ratings, then store the customer's k best unrated products in the
    recommendations table (created new). Returns the stored rows."""
    model = fitted_model(spark, folder, model_dir=model_dir)
    recs = recommend_for_user(spark, read_table(spark, folder, "reviews"), read_table(spark, folder, "products"),
                              model, customer, k)
    return sinks.write_new(recs, target or scratch_dir(spark, "recommendations"))


def recommend_for_users(reviews: DataFrame, products: DataFrame, model: ALSModel, k: int = 5,
                        customers: DataFrame | None = None) -> DataFrame:
    """Top-k unrated catalogue products for every customer with a clean rating (or the given
    customers), from one model, with rec_rank 1..k."""
    clean = rp.clean_ratings(reviews)
    users = clean.select("customer_id").distinct()
    if customers is not None:
        users = users.join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
    rated = clean.select("customer_id", "product_id")
    return als.recommend_unrated(model, users, rated, products.select("product_id"), k)


def recommend_for_users_job(spark: SparkSession, folder: str, k: int = 5, target: str | None = None,
                            model_dir: str | None = None) -> DataFrame:
    """Full refresh of the recommendations table: every customer's k best unrated products."""
    model = fitted_model(spark, folder, model_dir=model_dir)
    recs = recommend_for_users(read_table(spark, folder, "reviews"), read_table(spark, folder, "products"), model, k)
    return versions.replace(recs, target or scratch_dir(spark, "recommendations"))


def refresh_recommendations(stored: DataFrame, fresh: DataFrame, customers: DataFrame,
                            run_time: dt.datetime) -> DataFrame:
    """Stored rows of customers outside the refreshed set, unchanged, plus the fresh rows stamped
    with ``run_time``. Every older row of a refreshed customer goes, even without new rows."""
    keep = stored.join(customers.select("customer_id").distinct(), "customer_id", "left_anti")
    new = fresh.select("customer_id", "product_id", "prediction",
                       F.lit(run_time).cast("timestamp").alias("created_at"))
    return keep.select("customer_id", "product_id", "prediction", "created_at").unionByName(new)


# Buckets of customers in the stored recommendations table; an upsert rewrites only the buckets
# of the customers it refreshes.
RECOMMENDATION_BUCKETS = 64
# The customers of a bucket are written by about so many tasks.
FILES_PER_BUCKET = 4


def _bucket(column: str = "customer_id", buckets: int = RECOMMENDATION_BUCKETS):
    return F.pmod(F.xxhash64(F.col(column)), F.lit(buckets)).cast("int")


def read_recommendations(spark: SparkSession, table: str) -> DataFrame:
    """The stored recommendations table (customer_id, product_id, prediction, created_at)."""
    return versions.read_current(spark, table, schemas.PRIOR_RECS)


def _write_buckets(rows: DataFrame, buckets: int, table: str) -> list[str]:
    """Write the rows to new folders below the table, one for each bucket, and return their names."""
    spark = rows.sparkSession
    name = versions.write_folder(table, lambda target: (
        rows.withColumn("customer_bucket", _bucket(buckets=buckets))
        .repartition("customer_bucket", F.pmod(F.hash("customer_id"), F.lit(FILES_PER_BUCKET)))
        .write.partitionBy("customer_bucket").parquet(target)))
    written = spark.read.schema("customer_bucket int").parquet(f"{table}/{name}").distinct().collect()  # <= buckets
    return [f"{name}/customer_bucket={row[0]}" for row in written]


def upsert_recommendations(spark: SparkSession, table: str, stored: DataFrame, fresh: DataFrame,
                           customers: DataFrame, run_time: dt.datetime,
                           buckets: int = RECOMMENDATION_BUCKETS) -> DataFrame:
    """Merge ``fresh`` rows for ``customers`` into the recommendations table at ``table``.

    The table is cut by a hash bucket of customer_id. Only the buckets holding refreshed customers
    are read, merged and written anew; the table then switches to them and keeps the folders of all
    other buckets. The table's content is the stored state when it exists (else ``stored`` seeds it),
    so applying the same fresh rows again leaves it unchanged."""
    folders = versions.current_folders(spark, table)
    if not folders and not sinks.exists(spark, table):
        merged, kept = refresh_recommendations(stored, fresh, customers, run_time), []
    else:
        touched = {row[0] for row in customers.select(_bucket(buckets=buckets)).distinct().collect()}  # <= buckets
        old = [folder for folder in folders if int(folder.rsplit("=", 1)[1]) in touched]
        kept = [folder for folder in folders if folder not in old]
        current = (spark.read.schema(schemas.PRIOR_RECS).parquet(*[f"{table}/{folder}" for folder in old]) if old
                   else spark.createDataFrame([], schemas.PRIOR_RECS))
        merged = refresh_recommendations(current, fresh, customers, run_time)
    versions.switch(spark, table, kept + _write_buckets(merged, buckets, table))
    return read_recommendations(spark, table)


def refresh_recommendations_job(spark: SparkSession, folder: str, run_time: dt.datetime | None = None,
                                customers: DataFrame | None = None, target: str | None = None,
                                model_dir: str | None = None) -> DataFrame:
    """Merge fresh top-5 recommendations for a customer set (default: every customer with a clean
    rating) into the stored table, replacing only those customers' rows. The stored table starts
    as the folder's prior recommendations; rerunning with the same fresh rows gives the same
    table."""
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    reviews = read_table(spark, folder, "reviews")
    if customers is None:
        customers = rp.clean_ratings(reviews).select("customer_id").distinct()
    model = fitted_model(spark, folder, model_dir=model_dir)
    fresh = recommend_for_users(reviews, read_table(spark, folder, "products"), model, 5, customers)
    return upsert_recommendations(spark, target or scratch_dir(spark, "recommendations"),
                                  read_table(spark, folder, "prior_recs"), fresh, customers, run_time)


def new_customers(reviews: DataFrame) -> DataFrame:
    """Customers with clean ratings of whom the model saw none."""
    seen = rp.training_ratings(reviews).select("customer_id").distinct()
    return rp.clean_ratings(reviews).select("customer_id").distinct().join(seen, "customer_id", "left_anti")


def recommend_for_new_customers_job(spark: SparkSession, folder: str, k: int = 5, run_time: dt.datetime | None = None,
                                    target: str | None = None, model_dir: str | None = None) -> DataFrame:
    """The k best unrated products of every customer whom the model never saw, scored from the customer's few
    ratings with the kept model as it is. Only these customers' rows are replaced in the recommendations table,
    which starts as the folder's prior recommendations. Returns their new rows."""
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    reviews = read_table(spark, folder, "reviews")
    params = als.AlsParams()
    model = fitted_model(spark, folder, params, model_dir)
    customers = sinks.write_new(new_customers(reviews), scratch_dir(spark, "new-customers"))
    clean = rp.clean_ratings(reviews).join(customers, "customer_id", "left_semi")
    factors = als.fold_in(model, clean.where("recommend_level IS NOT NULL"), params.reg_param)
    best = als.recommend_unrated(model, customers, clean, read_table(spark, folder, "products"), k, user_factors=factors)
    best = sinks.write_new(best, scratch_dir(spark, "new-customer-recommendations"))
    upsert_recommendations(spark, target or scratch_dir(spark, "recommendations"), read_table(spark, folder, "prior_recs"),
                           best, customers, run_time)
    return best


# ---- stored recommendations ------------------------------------------------------------------

def join_item_details(recs: DataFrame, products: DataFrame) -> DataFrame:
    """Attach maker and colour to each recommendation (inner match on product_id)."""
    details = products.select("product_id", "maker_id", "spec_color")
    return recs.join(details, "product_id", "inner").select(
        "customer_id", "product_id", "prediction", "maker_id", "spec_color")


def join_item_details_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored recommendations with their product's maker and colour."""
    return join_item_details(read_table(spark, folder, "prior_recs"), read_table(spark, folder, "products"))


def conform_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored recommendations in the string-id layout."""
    return relational.conform_schema(read_table(spark, folder, "prior_recs"), schemas.RECOMMENDATIONS_TEXT_IDS)


def top_k_job(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k highest-scored stored recommendations; ties to the lower product, then customer."""
    order = [F.desc("prediction"), F.asc("product_id"), F.asc("customer_id")]
    best = ordering.top_k(read_table(spark, folder, "prior_recs"), k, order, "rec_rank")
    return best.select(F.col("rec_rank").cast("int"), "customer_id", "product_id", "prediction")


def order_by_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """All stored recommendations numbered by descending score (ties: customer, then product)."""
    order = [F.desc("prediction"), F.asc("customer_id"), F.asc("product_id")]
    recs = read_table(spark, folder, "prior_recs").select("customer_id", "product_id", "prediction")
    return ordering.number_rows(recs, order, "place")


def recommendation_report_job(spark: SparkSession, folder: str, customer: int = 101) -> DataFrame:
    """One customer's stored recommendations with maker and colour, best first."""
    recs = relational.filter_equals(read_table(spark, folder, "prior_recs"), "customer_id", customer)
    details = join_item_details(recs, read_table(spark, folder, "products"))
    # One customer's stored rows: bounded by the catalogue, so a single ordered window is fine.
    place = F.row_number().over(Window.orderBy(F.desc("prediction"), F.asc("product_id")))
    return details.select(place.cast("int").alias("place"), "product_id", "maker_id", "spec_color", "prediction")


def stale_recommendations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored recommendations of products the customer already reviewed, with the first review
    time. The stored pairs are joined first, so only matching reviews are aggregated, and the
    aggregate reuses the join's partitioning by (customer, product)."""
    recs = read_table(spark, folder, "prior_recs")
    reviews = read_table(spark, folder, "reviews").select("customer_id", "product_id", "reviewed_at")
    matched = recs.join(reviews, ["customer_id", "product_id"], "inner")
    return matched.groupBy("customer_id", "product_id", "prediction", "created_at").agg(
        F.min("reviewed_at").alias("first_reviewed_at"))


def recommendation_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalogue category: products in the catalogue, how many of them appear in stored
    recommendations, the customers those recommendations reach, and the share of the category
    recommended at all."""
    products = read_table(spark, folder, "products").select("product_id", "category")
    recs = read_table(spark, folder, "prior_recs").select("customer_id", "product_id")
    reached = recs.join(products, "product_id").groupBy("category").agg(
        F.countDistinct("product_id").alias("recommended"), F.countDistinct("customer_id").alias("customers"))
    sizes = products.groupBy("category").agg(F.count(F.lit(1)).alias("products"))
    recommended = F.coalesce(F.col("recommended"), F.lit(0)).cast("bigint")
    return sizes.join(reached, "category", "left").select(
        "category", F.col("products").cast("bigint"), recommended.alias("recommended"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
        (recommended / F.col("products")).alias("share"))


def activity_bands(reviews: DataFrame) -> DataFrame:
    """(customer_id, band) by the number of distinct validly rated products. Copies of a review add no product, so
    they needn't be dropped first."""
    return (reviews.where(rp.valid_condition()).groupBy("customer_id").agg(F.countDistinct("product_id").alias("n"))
            .select("customer_id", rp.band_of("n").alias("band")))


def recommendation_hit_rate_job(spark: SparkSession, folder: str, k: int = 5, liked: int = 4,
                                model_dir: str | None = None) -> DataFrame:
    """Ranking quality of the model per customer activity band: among customers the model saw
    who rated some catalogue product at least ``liked`` in the test split, the share whose top-k
    (excluding only their training-split ratings) contains such a product.

    The top-k comes from the same exact, distributed scoring as ``recommend_for_users``; the
    held-out products are matched with one join, so nothing per customer reaches the driver."""
    reviews = read_table(spark, folder, "reviews")
    products = read_table(spark, folder, "products")
    model = fitted_model(spark, folder, model_dir=model_dir)
    training = rp.training_ratings(reviews)
    liked_test = (rp.held_out_ratings(reviews).filter(F.col("recommend_level") >= liked)
                  .join(products.select("product_id"), "product_id", "left_semi")
                  .select("customer_id", "product_id").distinct())
    evaluated = liked_test.select("customer_id").distinct()
    top = als.recommend_unrated(model, evaluated, training.select("customer_id", "product_id"),
                                products.select("product_id"), k)
    hits = (top.join(liked_test.withColumn("_hit", F.lit(1)), ["customer_id", "product_id"], "left")
            .groupBy("customer_id").agg(F.max("_hit").alias("_hit")))
    bands = activity_bands(reviews)
    scored = hits.join(bands, "customer_id", "left")
    return scored.groupBy(F.coalesce("band", F.lit("none")).alias("band")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum(F.coalesce("_hit", F.lit(0))).cast("bigint").alias("hits"),
        (F.sum(F.coalesce("_hit", F.lit(0))) / F.count(F.lit(1))).alias("hit_rate"))


def evaluate_recommender_by_band_job(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Held-out RMSE of the model and of the training mean per customer activity band (by the
    customer's number of distinct validly rated products), to show where the model helps."""
    reviews = read_table(spark, folder, "reviews")
    model = fitted_model(spark, folder, model_dir=model_dir)
    train_mean = rp.training_ratings(reviews).agg(F.avg("recommend_level")).first()[0]
    scored = als.score_pairs(model, rp.held_out_ratings(reviews))
    bands = activity_bands(reviews)
    err_model = F.col("prediction").cast("double") - F.col("recommend_level")
    err_mean = F.lit(train_mean).cast("double") - F.col("recommend_level")
    return (scored.join(bands, "customer_id", "left")
            .groupBy(F.coalesce("band", F.lit("none")).alias("band"))
            .agg(F.count(F.lit(1)).alias("scored_rows"),
                 F.sqrt(F.avg(err_model * err_model)).alias("rmse_model"),
                 F.sqrt(F.avg(err_mean * err_mean)).alias("rmse_mean")))

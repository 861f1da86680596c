"""Jobs over the raw review export: cleaning, splitting, validation and rating summaries.

Terms used throughout:

* clean ratings: reviews whose customer is neither NULL nor the guest account 0;
* valid ratings: clean ratings with a level from 1 to 5;
* copies: rows sharing a review_id are exact copies of one review and count once where a job
  says so.

Aggregations are written so partial aggregation combines rows map-side before any shuffle: a very
busy customer or product then sends one row per map task, not all of its rows, to one reducer.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import HIDDEN_CHAR_REGEX, approx_distinct, hash_bucket, plain_decimal_text, split_name
from shoplens.models.fair import fair_scores
from shoplens.operators import constraints, ordering, relational
from shoplens.operators.identity import with_row_identity
from shoplens.session import scratch_dir
from shoplens.sinks import tables as sinks
from shoplens.sinks import versions
from shoplens.sources.tables import read_table

log = logging.getLogger(__name__)

GUEST_CUSTOMER = 0
RATING_COLUMNS = ["customer_id", "product_id", "recommend_level"]


# ---- reusable transforms -------------------------------------------------------------------

def clean_ratings(reviews: DataFrame) -> DataFrame:
    """Rating triples without the guest customer; NULL customers drop too. Copies and repeated
    pairs stay, levels are untouched."""
    return relational.project_columns(
        relational.filter_not_equals(reviews, "customer_id", GUEST_CUSTOMER), RATING_COLUMNS)


def clean_condition() -> Column:
    return F.col("customer_id").isNotNull() & (F.col("customer_id") != F.lit(GUEST_CUSTOMER))


def valid_condition() -> Column:
    return clean_condition() & F.col("recommend_level").between(1, 5)


def valid_ratings(reviews: DataFrame) -> DataFrame:
    """Clean ratings with a level from 1 to 5, one row per review_id."""
    return reviews.filter(valid_condition()).dropDuplicates(["review_id"])


def with_split(ratings: DataFrame, user_col: str = "customer_id", item_col: str = "product_id") -> DataFrame:
    """Add ``bucket`` (0-9, MD5 of '42:user:item') and ``split`` (training 0-5, validation 6-7,
    test 8-9). Equal pairs share a split whatever the partitioning."""
    bucket = hash_bucket(user_col, item_col)
    return ratings.withColumn("bucket", bucket).withColumn("split", split_name(F.col("bucket")))


def training_ratings(reviews: DataFrame) -> DataFrame:
    """Clean ratings with a non-NULL level in buckets 0-5: the rows a model is fitted on."""
    clean = clean_ratings(reviews).filter(F.col("recommend_level").isNotNull())
    return with_split(clean).filter(F.col("bucket") <= 5).select(*RATING_COLUMNS)


def held_out_ratings(reviews: DataFrame) -> DataFrame:
    """Clean ratings with a non-NULL level in buckets 8-9: held-out rows."""
    clean = clean_ratings(reviews).filter(F.col("recommend_level").isNotNull())
    return with_split(clean).filter(F.col("bucket") >= 8).select(*RATING_COLUMNS)


def validation_ratings(reviews: DataFrame) -> DataFrame:
    clean = clean_ratings(reviews).filter(F.col("recommend_level").isNotNull())
    return with_split(clean).filter(F.col("bucket").between(6, 7)).select(*RATING_COLUMNS)


def reasons(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Each review row with ``reason``, the first rule it breaks (NULL when it breaks none):
    null_customer, guest_customer, null_level, level_out_of_range, unknown_product, duplicate
    (all but one of the rows sharing a review_id).

    The kept copy of each review_id is the row with the smallest row identity; that minimum is
    combined map-side and matched back on (review_id, identity), so even a review copied into a
    third of all rows never gathers in one task.
    """
    rows = with_row_identity(reviews, "_uid")
    keepers = rows.groupBy("review_id").agg(F.min("_uid").alias("_uid")).withColumn("_keep", F.lit(True))
    known = products.select("product_id").distinct().withColumn("_known", F.lit(True))
    flagged = rows.join(known, "product_id", "left").join(keepers, ["review_id", "_uid"], "left")
    level = F.col("recommend_level")
    reason = (F.when(F.col("customer_id").isNull(), "null_customer")
              .when(F.col("customer_id") == GUEST_CUSTOMER, "guest_customer")
              .when(level.isNull(), "null_level")
              .when(~level.between(1, 5), "level_out_of_range")
              .when(F.col("_known").isNull(), "unknown_product")
              .when(F.col("_keep").isNull(), "duplicate"))
    return flagged.select("review_id", "customer_id", "product_id", "recommend_level", reason.alias("reason"))


# ---- jobs ------------------------------------------------------------------------------------

def project_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customer, product and level of every review row (no filtering)."""
    return relational.project_columns(read_table(spark, folder, "reviews"), RATING_COLUMNS)


def filter_equals_job(spark: SparkSession, folder: str, customer: int = 101) -> DataFrame:
    """All review rows of one customer."""
    return relational.filter_equals(read_table(spark, folder, "reviews"), "customer_id", customer)


def filter_not_equals_job(spark: SparkSession, folder: str, customer: int = GUEST_CUSTOMER) -> DataFrame:
    """Review rows of every customer except one (the guest by default); NULL customers drop."""
    return relational.filter_not_equals(read_table(spark, folder, "reviews"), "customer_id", customer)


def clean_ratings_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Clean the review export into rating triples and store them as a new ratings table.

    Writing fails if the table exists. Returns the stored rows."""
    target = target or scratch_dir(spark, "ratings")
    return sinks.write_new(clean_ratings(read_table(spark, folder, "reviews")), target)


def split_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean ratings with their training / validation / test split."""
    split = with_split(clean_ratings(read_table(spark, folder, "reviews")))
    return split.select(*RATING_COLUMNS, "split")


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id (copies are identical). Copies are combined map-side before the
    shuffle on review_id, so even a review copied many times costs one row per map task."""
    return reviews.dropDuplicates(["review_id"])


def dedupe_reviews_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Remove exact copies from the review export and store the result."""
    target = target or scratch_dir(spark, "reviews-deduplicated")
    return sinks.write_new(dedupe_reviews(read_table(spark, folder, "reviews")), target)


def quarantine_bad_reviews_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Validate the export in one pass: every row is written once, with its reason, into
    ``<target>/outcome=passed`` (the ratings table: rows breaking no rule) or
    ``<target>/outcome=quarantined`` (the quarantine table). Nothing is cached, so the job scales
    with the export. The rows set aside are counted by reason in ``<target>-reasons``; returns every
    row with its reason, read back."""
    target = target or scratch_dir(spark, "validated-reviews")
    flagged = reasons(read_table(spark, folder, "reviews"), read_table(spark, folder, "products"))
    outcome = F.when(F.col("reason").isNull(), "passed").otherwise("quarantined")
    flagged.withColumn("outcome", outcome).write.mode("errorifexists").partitionBy("outcome").parquet(target)
    stored = spark.read.parquet(target)
    sinks.write_new(quarantine_counts(stored), f"{target}-reasons")
    return stored.select("review_id", "customer_id", "product_id", "recommend_level", "reason")


def quarantine_counts(quarantined: DataFrame) -> DataFrame:
    """Rows set aside per reason."""
    return quarantined.filter(F.col("reason").isNotNull()).groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows"))


def ratings_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count every kind of defect in the export, one (check_name, row_count) row per check."""
    reviews = read_table(spark, folder, "reviews")
    products = read_table(spark, folder, "products")
    known = products.select("product_id").distinct().withColumn("_known", F.lit(True))
    flagged = reviews.join(known, "product_id", "left")
    level = F.col("recommend_level")

    def n(cond: Column) -> Column:
        return F.count_if(cond)  # 0, not NULL, for an empty export

    rows = flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.countDistinct("review_id")).alias("exact_copies"),
        n(F.col("customer_id").isNull()).alias("null_customer"),
        n(F.col("customer_id") == GUEST_CUSTOMER).alias("guest_customer"),
        n(level.isNull()).alias("null_level"),
        n(level.isNotNull() & ~level.between(1, 5)).alias("level_out_of_range"),
        n(F.col("_known").isNull()).alias("unknown_product"),
        n(F.col("review_text").isNull()).alias("null_text"),
    )
    row_checks = ["rows", "exact_copies", "null_customer", "guest_customer", "null_level",
                  "level_out_of_range", "unknown_product", "null_text"]
    per_pair = (reviews.filter(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
                .select("customer_id", "product_id", "review_id", "recommend_level").distinct()
                .groupBy("customer_id", "product_id")
                .agg(F.count(F.lit(1)).alias("ids"), F.countDistinct("recommend_level").alias("levels")))
    pairs = per_pair.agg(n(F.col("ids") >= 2).alias("repeated_pairs"),
                         n((F.col("ids") >= 2) & (F.col("levels") >= 2)).alias("conflicting_pairs"))
    return _unpivot(rows, row_checks).unionByName(_unpivot(pairs, ["repeated_pairs", "conflicting_pairs"]))


def _unpivot(one_row: DataFrame, names: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{c}', `{c}`" for c in names)
    return one_row.selectExpr(f"stack({len(names)}, {pairs}) as (check_name, row_count)").select(
        "check_name", F.col("row_count").cast("bigint"))


def customer_rating_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer with a valid rating: ratings, distinct products, mean level, first and last
    review time."""
    valid = valid_ratings(read_table(spark, folder, "reviews"))
    return valid.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.countDistinct("product_id").alias("products"),
        F.avg("recommend_level").alias("avg_level"),
        F.min("reviewed_at").alias("first_at"),
        F.max("reviewed_at").alias("last_at"),
    )


def product_rating_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalogue product, rated or not: number of ratings (level 1-5, any customer, copies
    once) and their mean level."""
    reviews = read_table(spark, folder, "reviews")
    products = read_table(spark, folder, "products")
    rated = (reviews.filter(F.col("recommend_level").between(1, 5)).dropDuplicates(["review_id"])
             .groupBy("product_id").agg(F.count(F.lit(1)).alias("ratings"),
                                        F.avg("recommend_level").alias("avg_level")))
    return (products.select("product_id", "product_name", "category").join(rated, "product_id", "left")
            .select("product_id", "product_name", "category",
                    F.coalesce(F.col("ratings"), F.lit(0)).cast("bigint").alias("ratings"), "avg_level"))


def rating_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many reviews (copies once) carry each level, NULL and out-of-range levels included."""
    reviews = read_table(spark, folder, "reviews")
    return reviews.groupBy("recommend_level").agg(F.countDistinct("review_id").alias("reviews"))


ACTIVITY_BANDS = [(1, 1, "1"), (2, 4, "2-4"), (5, 19, "5-19"), (20, 99, "20-99"), (100, None, "100+")]


def band_of(n) -> Column:
    """Activity band of a product count: '1', '2-4', '5-19', '20-99' or '100+'."""
    n = F.col(n) if isinstance(n, str) else n
    return _band(n)


def _band(n: Column) -> Column:
    expr = None
    for low, high, name in ACTIVITY_BANDS:
        cond = n >= low if high is None else n.between(low, high)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def customer_activity_bands_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers banded by how many distinct products they rated validly: per band the number of
    customers, their ratings and the largest product count."""
    valid = valid_ratings(read_table(spark, folder, "reviews"))
    per_customer = valid.groupBy("customer_id").agg(
        F.countDistinct("product_id").alias("n"), F.count(F.lit(1)).alias("ratings"))
    return per_customer.groupBy(_band(F.col("n")).alias("band")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("ratings").cast("bigint").alias("ratings"),
        F.max("n").cast("bigint").alias("max_products"),
    )


def unrated_candidate_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer with a clean review: catalogue products reviewed, and catalogue products still
    open for recommendation. One pass: the customer's distinct products, flagged as catalogued or
    not, counted per customer (customers without a catalogued product count 0)."""
    clean = clean_ratings(read_table(spark, folder, "reviews"))
    products = read_table(spark, folder, "products")
    catalogue_size = products.count()  # a scalar; the catalogue is read once more for the flag
    known = products.select("product_id").distinct().withColumn("_known", F.lit(1))
    rated = (clean.select("customer_id", "product_id").distinct().join(known, "product_id", "left")
             .groupBy("customer_id").agg(F.count("_known").cast("bigint").alias("rated_in_catalog")))
    return rated.select("customer_id", "rated_in_catalog",
                        (F.lit(catalogue_size).cast("bigint") - F.col("rated_in_catalog")).alias("candidates"))


# Latest-per-pair ordering packed into one exact decimal(38,0): microseconds of reviewed_at times
# 10**20, plus review_id shifted by 2**63 into [0, 2**64). Ordering the packed value orders by
# (reviewed_at, review_id), and a decimal is a fixed-width aggregation buffer, so the per-pair
# maximum runs as a hash aggregate combined map-side.
_SHIFT = 10 ** 20
_OFFSET = 2 ** 63


def _dec(n: int) -> Column:
    return F.lit(str(n)).cast("decimal(38,0)")


def _latest_key() -> Column:
    micros = F.unix_micros("reviewed_at").cast("decimal(38,0)")
    rid = F.col("review_id").cast("decimal(38,0)") + _dec(_OFFSET)
    return (micros * _dec(_SHIFT) + rid).cast("decimal(38,0)")


def _latest_per_pair(rows: DataFrame) -> DataFrame:
    packed = rows.select("customer_id", "product_id", "recommend_level", _latest_key().alias("_k"))
    best = packed.groupBy("customer_id", "product_id").agg(
        F.max("_k").alias("_k"), F.max_by("recommend_level", "_k").alias("recommend_level"))
    shift = _dec(_SHIFT)
    whole = F.floor(F.col("_k") / shift).cast("decimal(38,0)")
    micros = whole.cast("bigint")
    rid = (F.col("_k") - whole * shift - _dec(_OFFSET)).cast("decimal(38,0)").cast("bigint")
    return best.select("customer_id", "product_id", "recommend_level",
                       F.timestamp_micros(micros).alias("reviewed_at"), rid.alias("review_id"))


def latest_rating_per_pair(reviews: DataFrame) -> DataFrame:
    """Each customer's most recent valid rating of each product; ties to the greater review_id.
    The per-pair maximum is combined map-side, so a busy pair never gathers in one task."""
    return _latest_per_pair(reviews.filter(valid_condition()))


def merge_latest(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge new ratings into a current latest-per-pair table: per pair the newer row wins."""
    return _latest_per_pair(current.unionByName(incoming))


def latest_rating_per_pair_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Latest valid rating per (customer, product), merged by pair into the current ratings table
    at ``target`` (created when absent). Returns the table after the merge."""
    target = target or scratch_dir(spark, "latest-ratings")
    latest = latest_rating_per_pair(read_table(spark, folder, "reviews"))
    return versions.replace(merge_latest(versions.read_current(spark, target, LATEST_COLUMNS), latest), target)


def fair_product_scores_job(spark: SparkSession, folder: str, weight: float = 5.0) -> DataFrame:
    """Every rated product's score as average reviewers would rate it, from each customer's latest ratings. The
    greater ``weight``, the nearer products with few ratings stay to the mean."""
    latest = latest_rating_per_pair(read_table(spark, folder, "reviews")).select(*RATING_COLUMNS)
    return fair_scores(sinks.write_new(latest, scratch_dir(spark, "latest-ratings")), weight)


LATEST_COLUMNS = "customer_id int, product_id int, recommend_level int, reviewed_at timestamp, review_id bigint"


def check_columns_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store the reviews as a ratings table if no row breaks the NOT NULL rules of its columns; otherwise write
    nothing. Returns the broken rules: (review_id, column_name)."""
    reviews = read_table(spark, folder, "reviews")
    try:
        store_ratings_checked(relational.project_columns(reviews, RATING_COLUMNS), target or scratch_dir(spark, "checked-ratings"))
    except constraints.ConstraintViolation as refused:
        log.warning("ratings not stored: %s", refused)
    return constraints.check_columns(reviews, not_null=RATING_COLUMNS, keep=["review_id"]).select(
        "review_id", "column_name")


def store_ratings_checked(ratings: DataFrame, target: str) -> DataFrame:
    """Write a ratings table after checking its NOT NULL rules; refuses the write on violation."""
    constraints.require_no_violations(constraints.check_columns(ratings, not_null=RATING_COLUMNS), "ratings")
    return sinks.write_new(ratings, target)


def check_primary_key_job(spark: SparkSession, folder: str,
                          keys: tuple[str, ...] = ("customer_id", "product_id")) -> DataFrame:
    """Key values of the reviews that repeat or hold NULL, with their row counts."""
    return constraints.check_primary_key(read_table(spark, folder, "reviews"), list(keys))


def check_foreign_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews whose product is not in the catalogue."""
    reviews = read_table(spark, folder, "reviews")
    products = read_table(spark, folder, "products")
    return constraints.check_foreign_key(reviews, products, "product_id", keep=["review_id", "product_id"])


def assign_row_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean ratings numbered 1..N as a surrogate key."""
    clean = clean_ratings(read_table(spark, folder, "reviews"))
    numbered = constraints.assign_row_ids(clean, "review_row_id")
    return numbered.select("review_row_id", *RATING_COLUMNS)


def cast_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ids as plain decimal text, levels as doubles."""
    reviews = read_table(spark, folder, "reviews")
    return reviews.select(
        "review_id",
        plain_decimal_text("customer_id").alias("customer_text"),
        plain_decimal_text("product_id").alias("product_text"),
        F.col("recommend_level").cast("double").alias("level_value"),
    )


def find_hidden_chars(df: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """Lines (split at line feeds, numbered from 0) holding a character from U+2000 to U+2FFF.
    Texts without any such character are skipped before splitting."""
    pattern = HIDDEN_CHAR_REGEX
    hits = df.filter(F.col(text_col).rlike(pattern))
    lines = hits.select(id_col, F.posexplode(F.split(F.col(text_col), "\n", -1)).alias("line_no", "line"))
    return lines.filter(F.col("line").rlike(pattern)).select(
        id_col, F.col("line_no").cast("int"), "line")


def find_hidden_chars_job(spark: SparkSession, folder: str) -> DataFrame:
    """Review text lines holding typographic or invisible characters."""
    return find_hidden_chars(read_table(spark, folder, "reviews"), "review_text", "review_id")


def preview_rows_job(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` reviews by review_id."""
    return ordering.preview_rows(read_table(spark, folder, "reviews"), n, [F.col("review_id")])


def count_rows_job(spark: SparkSession, folder: str, customer: int = 101) -> DataFrame:
    """Row counts at each stage of the one-customer recommendation job, from one scan of the
    reviews and one anti join with the catalogue."""
    reviews = read_table(spark, folder, "reviews")
    products = read_table(spark, folder, "products")
    clean = clean_condition()
    training = clean & F.col("recommend_level").isNotNull() & (hash_bucket("customer_id", "product_id") <= 5)

    def n(cond: Column) -> Column:
        return F.count_if(cond)  # 0, not NULL, for an empty export

    counts = reviews.agg(
        F.count(F.lit(1)).alias("reviews"),
        n(clean).alias("clean_ratings"),
        n(clean & (F.col("customer_id") == customer)).alias("rated"),
        n(training).alias("training"),
    )
    rated_ids = reviews.filter(F.col("customer_id") == customer).select("product_id")
    candidates = products.join(rated_ids, "product_id", "left_anti").agg(
        F.count(F.lit(1)).alias("candidates"))
    stages = _unpivot(counts, ["reviews", "clean_ratings", "rated", "training"]).unionByName(
        _unpivot(candidates, ["candidates"]))
    return stages.select(F.col("check_name").alias("stage"), "row_count")


def is_empty_job(spark: SparkSession, folder: str, customer: int = -1) -> DataFrame:
    """Whether each source table (and one customer's reviews) holds no rows at all.

    ``DataFrame.isEmpty`` reads incrementally: one split first and more only while nothing is
    found, so a large non-empty table costs one task rather than one per split."""
    sources = {name: read_table(spark, folder, name)
               for name in ["reviews", "products", "prior_recs", "natality", "natality_json"]}
    sources["reviews_of_customer"] = relational.filter_equals(sources["reviews"], "customer_id", customer)
    rows = [(name, df.isEmpty()) for name, df in sources.items()]  # six booleans
    return spark.createDataFrame(rows, "source string, is_empty boolean")


def approx_distinct_customers_per_product_job(spark: SparkSession, folder: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customers per reviewed product, in small fixed memory per product."""
    reviews = read_table(spark, folder, "reviews")
    return reviews.groupBy("product_id").agg(approx_distinct("customer_id", lg_config_k).alias("approx_customers"))


def approx_rating_quantiles_job(spark: SparkSession, folder: str, accuracy: int = 1000) -> DataFrame:
    """Median and 90th percentile level per product (copies once), with rank error at most
    n / accuracy."""
    reviews = read_table(spark, folder, "reviews")
    rated = reviews.filter(F.col("recommend_level").between(1, 5)).dropDuplicates(["review_id"])
    q = rated.groupBy("product_id").agg(
        F.percentile_approx("recommend_level", [0.5, 0.9], accuracy).alias("q"))
    return q.select("product_id", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))



def review_arrival_lag_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many whole days reviews (copies once) took to reach the export after being written:
    the distribution that sizes a streaming watermark on reviewed_at."""
    reviews = read_table(spark, folder, "reviews").select("review_id", "reviewed_at", "loaded_at")
    lag_days = F.floor((F.unix_micros("loaded_at") - F.unix_micros("reviewed_at")) / F.lit(86400 * 1000000))
    return reviews.groupBy(lag_days.cast("int").alias("lag_days")).agg(
        F.countDistinct("review_id").alias("reviews"))


def maker_rating_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per manufacturer in the catalogue: its products, how many of them were rated, the ratings
    they got (level 1-5, any customer, copies once) and the mean level (NULL without ratings).
    Ratings are reduced to one row per product map-side before meeting the catalogue, so a maker
    owning much of the catalogue costs one row per product, not one per rating."""
    reviews = read_table(spark, folder, "reviews")
    products = read_table(spark, folder, "products").filter(F.col("maker_id").isNotNull())
    per_product = (reviews.filter(F.col("recommend_level").between(1, 5)).dropDuplicates(["review_id"])
                   .groupBy("product_id").agg(F.count(F.lit(1)).alias("n"), F.sum("recommend_level").alias("s")))
    joined = products.select("product_id", "maker_id").join(per_product, "product_id", "left")
    return joined.groupBy("maker_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.count("n").alias("rated_products"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("ratings"),
        (F.sum("s") / F.sum("n")).alias("avg_level"))

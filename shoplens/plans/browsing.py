"""Click-log jobs: hourly path hits, busiest client addresses, referrer hosts, declared-rule
checks, approximate daily visitors, visit sessions and product page views against reviews.

Time is whole seconds since 1970 (UTC); 0 means unknown and such rows are left out wherever a
job needs the time. One crawler address makes a large share of all hits, so every per-address
computation is combined map-side or bounded per group (see ``operators.sessions``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions.columns import approx_distinct, normalize_path, referrer_host, unix_day, unix_hour
from shoplens.operators import constraints, ordering
from shoplens.operators.sessions import sessionize
from shoplens.session import scratch_dir
from shoplens.sinks import tables as sinks
from shoplens.sources.tables import read_table

log = logging.getLogger(__name__)


def timed_hits(log: DataFrame) -> DataFrame:
    return log.filter(F.col("time").isNotNull() & (F.col("time") != 0))


def hourly_path_hits(log: DataFrame) -> DataFrame:
    """Hits per (UTC hour, normalised path); rows without time or path are left out."""
    rows = timed_hits(log).filter(F.col("td_path").isNotNull())
    return rows.groupBy(unix_hour("time").alias("hour"), normalize_path("td_path").alias("path")).agg(
        F.count(F.lit(1)).alias("hits"))


def hourly_path_hits_job(spark: SparkSession, folder: str) -> DataFrame:
    """Page hits per hour and normalised page path."""
    return hourly_path_hits(read_table(spark, folder, "user_browsing"))


def top_client_ips_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k client addresses with most hits (ties to the lower address), with their share of
    all click-log rows."""
    log = read_table(spark, folder, "user_browsing")
    total = log.count()  # a scalar; Parquet answers it from file metadata
    per_ip = log.filter(F.col("td_ip").isNotNull()).groupBy("td_ip").agg(F.count(F.lit(1)).alias("hits"))
    best = ordering.top_k(per_ip, k, [F.desc("hits"), F.asc("td_ip")], "ip_rank")
    return best.select(F.col("ip_rank").cast("int"), "td_ip", "hits",
                       (F.col("hits") / F.lit(float(total) if total else None)).alias("share"))


def referrer_host_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hits per referring host name."""
    log = read_table(spark, folder, "user_browsing").filter(F.col("td_referrer").isNotNull())
    host = referrer_host("td_referrer")
    return (log.select(host.alias("referrer_host")).filter(F.col("referrer_host").isNotNull())
            .groupBy("referrer_host").agg(F.count(F.lit(1)).alias("hits")))


def browsing_violations(log: DataFrame) -> DataFrame:
    """Rows breaking the declared click-log rules (time NOT NULL; referrer, path and URL at most
    255 characters), one row per row and broken rule."""
    not_null = [f.name for f in schemas.BROWSING_HISTORY.fields if not f.nullable]
    return constraints.check_columns(log, not_null=not_null, max_lengths=schemas.BROWSING_MAX_LENGTHS,
                                     keep=["time", "td_ip"])


def browsing_constraint_check_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store the click log as a typed table if no value breaks the table's rules; otherwise write nothing.
    Returns the values that break them."""
    browsing = read_table(spark, folder, "user_browsing")
    try:
        store_browsing_checked(browsing, target or scratch_dir(spark, "checked-browsing"))
    except constraints.ConstraintViolation as refused:
        log.warning("click log not stored: %s", refused)
    return browsing_violations(browsing)


def store_browsing_checked(log: DataFrame, target: str) -> DataFrame:
    """Write the click log as a typed table, refusing the write when any row breaks its rules."""
    constraints.require_no_violations(browsing_violations(log), "user_browsing")
    return sinks.write_new(log, target)


def approx_distinct_visitors_per_day_job(spark: SparkSession, folder: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct client addresses per UTC day (HLL sketch per day, merged map-side)."""
    log = timed_hits(read_table(spark, folder, "user_browsing")).filter(F.col("td_ip").isNotNull())
    return log.groupBy(unix_day("time").alias("day")).agg(
        approx_distinct("td_ip", lg_config_k).alias("approx_visitors"))


def sessionize_browsing_job(spark: SparkSession, folder: str, gap: int = 1800) -> DataFrame:
    """Visits per client address: hits separated by more than ``gap`` seconds start a new visit."""
    log = timed_hits(read_table(spark, folder, "user_browsing")).filter(F.col("td_ip").isNotNull())
    sessions = sessionize(log, "td_ip", "time", gap)
    return sessions.select("td_ip", F.timestamp_seconds("session_start").alias("session_start"),
                           F.timestamp_seconds("session_end").alias("session_end"), "hits")


def product_view_to_review_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalogue product: page views in the click log, distinct reviews, and reviews per view."""
    log = read_table(spark, folder, "user_browsing")
    products = read_table(spark, folder, "products")
    reviews = read_table(spark, folder, "reviews")
    # Only product-shaped paths can match; they are counted per normalised path first (combined
    # map-side), then matched on the path text, so other pages never reach the shuffle.
    path = normalize_path("td_path")
    views = (log.filter(F.col("td_path").isNotNull()).select(path.alias("_path"))
             .filter(F.col("_path").rlike("^/products/[1-9][0-9]*$"))
             .groupBy("_path").agg(F.count(F.lit(1)).alias("views")))
    paths = products.select(
        "product_id", F.concat(F.lit("/products/"), F.col("product_id").cast("string")).alias("_path"))
    viewed = paths.join(views, "_path", "left").select("product_id", "views")
    reviewed = reviews.groupBy("product_id").agg(F.countDistinct("review_id").alias("reviews"))
    views_n = F.coalesce(F.col("views"), F.lit(0)).cast("bigint")
    reviews_n = F.coalesce(F.col("reviews"), F.lit(0)).cast("bigint")
    return viewed.join(reviewed, "product_id", "left").select(
        "product_id", views_n.alias("views"), reviews_n.alias("reviews"),
        F.when(views_n > 0, reviews_n / views_n).alias("reviews_per_view"))


def trending_products(log: DataFrame, products: DataFrame, k: int = 10, days: int = 7) -> DataFrame:
    """For every UTC day from the first to the last product view, the k catalogue products that most addresses
    viewed in the ``days`` days ending with it; ties to the lower product.

    An address counts for a product from the day of a view until its next view of it, or until the view is too old.
    These stretches don't overlap, so no address is counted twice, and a product's visitors are a running sum of the
    stretches that begin and end each day: one row per product and day, however long the log.
    """
    path = normalize_path("td_path")
    opened = (timed_hits(log).where(F.col("td_ip").isNotNull())
              .select("td_ip", path.alias("_path"), unix_day("time").alias("day"))
              .where(F.col("_path").rlike(r"\A/products/[1-9][0-9]*\z")).distinct())
    pages = products.select("product_id", F.concat(F.lit("/products/"), F.col("product_id").cast("string")).alias("_path"))
    views = opened.join(pages, "_path")
    following = F.lead("day").over(Window.partitionBy("td_ip", "product_id").orderBy("day"))
    stretches = views.select("product_id", "day", F.least(F.date_add("day", days), following).alias("until"))
    changes = (stretches.select("product_id", F.explode(F.array(
        F.struct(F.col("day"), F.lit(1).alias("change")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("change")))).alias("one"))
        .groupBy("product_id", "one.day").agg(F.sum("one.change").alias("change")))
    last = views.agg(F.max("day")).scalar()  # reuses the views' shuffle
    by_day = Window.partitionBy("product_id").orderBy("day")
    levels = changes.select("product_id", "day", F.sum("change").over(by_day).alias("visitors"),
                            F.lead("day").over(by_day).alias("next"))
    daily = (levels.where("visitors > 0").withColumn("day", F.explode(F.sequence("day", F.date_sub("next", 1))))
             .where(F.col("day") <= last))
    best = ordering.top_k_per_group(daily, k, ["day"], [F.desc("visitors"), F.asc("product_id")], "place")
    return best.select("day", F.col("place").cast("int"), "product_id", "visitors")


def trending_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which ten products did most visitors look at in the past seven days, on every day?"""
    return trending_products(read_table(spark, folder, "user_browsing"), read_table(spark, folder, "products"))


def session_length_profile_job(spark: SparkSession, folder: str, gap: int = 1800,
                               max_hits_per_minute: float = 30.0, accuracy: int = 1000) -> DataFrame:
    """Per UTC day of visit start: visits, visits that look automated (more than
    ``max_hits_per_minute`` hits per minute of visit, counting at least one minute), and over the
    other visits the median and 90th-percentile length in seconds (rank error at most n / accuracy)
    and the mean hits per visit. Built on ``sessionize_browsing``'s visits."""
    log = timed_hits(read_table(spark, folder, "user_browsing")).filter(F.col("td_ip").isNotNull())
    visits = sessionize(log, "td_ip", "time", gap)
    length = F.col("session_end") - F.col("session_start")
    rate = F.col("hits") / F.greatest(length / F.lit(60.0), F.lit(1.0))
    flagged = visits.select(unix_day("session_start").alias("day"), length.alias("seconds"), "hits",
                            (rate > F.lit(max_hits_per_minute)).alias("automated"))
    human = F.when(~F.col("automated"), F.col("seconds"))
    return flagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum(F.col("automated").cast("int")).cast("bigint").alias("automated_visits"),
        F.percentile_approx(human, 0.5, accuracy).cast("bigint").alias("p50_seconds"),
        F.percentile_approx(human, 0.9, accuracy).cast("bigint").alias("p90_seconds"),
        F.avg(F.when(~F.col("automated"), F.col("hits"))).alias("avg_hits"))


def visit_funnel_by_source_job(spark: SparkSession, folder: str, gap: int = 1800) -> DataFrame:
    """Per referring site: visits, and those that reach a product page, the cart and the checkout.

    A visit counts for the host that referred its first hit. If several hits share the first second, that is the first
    of their hosts in the alphabet, and '(direct)' if none has one. Both the earliest source and the pages reached are
    kept with each part of a visit and merge like its times, so visits are cut as ``sessionize_browsing`` cuts them."""
    log = timed_hits(read_table(spark, folder, "user_browsing")).filter(F.col("td_ip").isNotNull())
    host, path = referrer_host("td_referrer"), normalize_path("td_path")
    source = F.struct(F.col("time"), host.isNull().alias("direct"), host.alias("host"))
    pages = {"product": path.rlike(r"\A/products/[0-9]+\z"), "cart": path == "/cart", "checkout": path == "/checkout"}
    visits = sessionize(log, "td_ip", "time", gap, least={"source": source}, most=pages)
    return visits.groupBy(F.coalesce("source.host", F.lit("(direct)")).alias("source")).agg(
        F.count("*").alias("visits"), *[F.count_if(page).alias(f"{page}_visits") for page in pages])

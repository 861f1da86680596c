"""Hand-built rows exercising the corner cases of the building blocks."""

from __future__ import annotations

import datetime as dt
import os
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions.columns import hash_bucket, is_valid_int_id, normalize_path, referrer_host, trimmed_int_id
from shoplens.operators import constraints, ordering, relational
from shoplens.operators.sessions import sessionize
from shoplens.plans import ratings as rp
from shoplens.plans import recommend as rc
from shoplens.plans import regression

T0 = dt.datetime(2024, 1, 1)


def reviews_df(spark, rows):
    full = [(i, c, p, lvl, None, T0, T0) for i, c, p, lvl in rows]
    return spark.createDataFrame(full, schemas.REVIEWS)


def test_clean_ratings_drops_guest_and_null_customers_keeps_copies(spark):
    df = reviews_df(spark, [(1, 0, 5, 3), (2, None, 5, 3), (3, 7, 5, None), (3, 7, 5, None), (4, 7, 5, 9)])
    out = sorted(map(tuple, rp.clean_ratings(df).collect()), key=str)
    assert out == sorted([(7, 5, None), (7, 5, None), (7, 5, 9)], key=str)


def test_unrated_items_ignores_null_rated_ids(spark):
    items = spark.createDataFrame([(1,), (2,), (3,)], "product_id int")
    ratings = spark.createDataFrame([(9, 1), (9, None)], "customer_id int, product_id int")
    assert sorted(r[0] for r in rc.unrated_items(items, ratings, 9).collect()) == [2, 3]


def test_filter_equals_casts_literal_to_column_type(spark):
    df = spark.createDataFrame([("12",), ("0012",), ("x",)], "id string")
    assert [r[0] for r in relational.filter_equals(df, "id", 12).collect()] == ["12"]


def test_filter_not_null_keeps_nan(spark):
    df = spark.createDataFrame([(float("nan"), 1), (None, 1), (1.0, None), (2.0, 2)], "a double, b int")
    assert relational.filter_not_null(df, ["a", "b"]).count() == 2


def test_number_rows_is_dense_and_ordered(spark):
    rows = [(random.Random(i).randint(0, 20), i) for i in range(500)]
    df = spark.createDataFrame(rows, "score int, id int").repartition(7)
    out = ordering.number_rows(df, [F.desc("score"), F.asc("id")], "place").orderBy("place").collect()
    assert [r.place for r in out] == list(range(1, 501))
    assert [(r.score, r.id) for r in out] == sorted(rows, key=lambda x: (-x[0], x[1]))


def test_assign_row_ids_gapless(spark):
    df = spark.range(0, 1000, numPartitions=9)
    ids = sorted(r[0] for r in constraints.assign_row_ids(df, "rid").select("rid").collect())
    assert ids == list(range(1, 1001))


def test_top_k_ties_go_to_lower_ids(spark):
    df = spark.createDataFrame([(1, 5, 2.0), (2, 3, 2.0), (3, 9, 1.0)], "customer_id int, product_id int, prediction float")
    out = ordering.top_k(df, 2, [F.desc("prediction"), F.asc("product_id"), F.asc("customer_id")], "r").collect()
    assert [(r.product_id, r.r) for r in out] == [(3, 1), (5, 2)]


def test_check_columns_reports_each_broken_rule(spark):
    df = spark.createDataFrame([(1, None, None, "é" * 256), (2, 3, 4, "é" * 255)], "id int, a int, b int, s string")
    out = constraints.check_columns(df, not_null=["a", "b"], max_lengths={"s": 255}, keep=["id"]).collect()
    assert sorted((r.id, r.column_name, r.value_length) for r in out) == [
        (1, "a", None), (1, "b", None), (1, "s", 256)]
    with pytest.raises(constraints.ConstraintViolation):
        constraints.require_no_violations(constraints.check_columns(df, not_null=["a"]), "t")


def test_primary_key_groups_null_keys(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (None, 2), (None, 2), (3, 3)], "a int, b int")
    out = sorted(map(tuple, constraints.check_primary_key(df, ["a", "b"]).collect()), key=str)
    assert out == sorted([(1, 1, 2), (None, 2, 2)], key=str)


def test_foreign_key_ignores_null(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 99)], "id int, pid int")
    parent = spark.createDataFrame([(10,)], "pid int")
    assert [r.id for r in constraints.check_foreign_key(child, parent, "pid").collect()] == [3]


def test_hash_bucket_matches_md5_rule(spark):
    pairs = [(1, 2), (101, 7), (123456, 99), (-3, 4)]
    df = spark.createDataFrame(pairs, "c int, p int")
    got = [r[0] for r in df.select(hash_bucket("c", "p")).collect()]
    want = [int(hashlib.md5(f"42:{c}:{p}".encode()).hexdigest()[:8], 16) % 10 for c, p in pairs]
    assert got == want


def test_valid_int_ids(spark):
    values = [" 12 ", "2147483647", "2147483648", "-1", "anon-1f", "", None, "007", "99999999999",
              "00000000012", "0", "000", "0002147483648", "1" * 40]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(is_valid_int_id("v")).collect()]
    assert got == [True, True, False, False, False, False, False, True, False, True, True, True, False, False]
    ints = [r[0] for r in df.select(trimmed_int_id("v")).collect()]
    assert ints == [12, 2147483647, None, None, None, None, None, 7, None, 12, 0, 0, None, None]


def test_paths_and_hosts(spark):
    df = spark.createDataFrame([("/Products/5/",), ("/",), ("//",), ("/cart",)], "p string")
    assert [r[0] for r in df.select(normalize_path("p")).collect()] == ["/products/5", "/", "/", "/cart"]
    refs = spark.createDataFrame([("https://Shop.Example.com:8080/x",), ("http://a.b?q=1",), ("no-scheme",),
                                  ("ftp://",), (None,), ("x://h#f://g",)], "r string")
    assert [r[0] for r in refs.select(referrer_host("r")).collect()] == ["shop.example.com", "a.b", None, None, None, "h"]


def brute_sessions(hits, gap):
    out = []
    by_ip = {}
    for ip, t in hits:
        by_ip.setdefault(ip, []).append(t)
    for ip, ts in by_ip.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last > gap:
                out.append((ip, start, last, n))
                start, n = t, 0
            last = t
            n += 1
        out.append((ip, start, last, n))
    return sorted(out)


def test_sessionize_matches_brute_force_with_a_hot_client(spark):
    rnd = random.Random(7)
    hits = [("hot", 1_000_000 + rnd.randint(0, 200_000)) for _ in range(3000)]
    hits += [(f"ip{i % 40}", 1_000_000 + rnd.randint(0, 50_000)) for i in range(1000)]
    hits += [("edge", 100), ("edge", 1900), ("edge", 3701), ("edge", 3701)]  # gap exactly 1800, then 1801
    df = spark.createDataFrame(hits, "ip string, t int").repartition(5)
    got = sorted(map(tuple, sessionize(df, "ip", "t", 1800).collect()))
    assert got == brute_sessions(hits, 1800)


def test_regression_drops_nan_label_only_when_fitting(spark):
    rows = [(1995, 1, None, True, 1, w, 20 + i % 7, 25 + i % 5, 38 + i % 3, 10 + i % 11, 8 + i % 2)
            for i, w in enumerate([7.0 + (i % 5) * 0.3 for i in range(60)])]
    rows.append((1995, 1, None, True, 1, float("nan"), 30, 30, 40, 20, 9))
    df = spark.createDataFrame(rows, schemas.NATALITY)
    assert regression.complete_records(df).count() == 61
    assert regression.training_rows(df).count() == 60


def test_ratings_write_refused_when_a_required_column_is_null(spark):
    import tempfile
    bad = spark.createDataFrame([(1, 2, None)], schemas.RATINGS)
    with pytest.raises(constraints.ConstraintViolation):
        rp.store_ratings_checked(bad, tempfile.mkdtemp(prefix="run-") + "/ratings")
    good = spark.createDataFrame([(1, 2, 3)], schemas.RATINGS)
    assert rp.store_ratings_checked(good, tempfile.mkdtemp(prefix="run-") + "/ratings").count() == 1


def test_browsing_write_refused_on_long_urls(spark):
    import tempfile
    from shoplens.plans import browsing
    rows = spark.createDataFrame([(5, "1.2.3.4", "ua", None, "/", "x" * 256)], schemas.USER_BROWSING)
    with pytest.raises(constraints.ConstraintViolation):
        browsing.store_browsing_checked(rows, tempfile.mkdtemp(prefix="run-") + "/log")


def test_checking_jobs_store_only_what_breaks_no_rule(spark, sf0001, tmp_path):
    from shoplens.plans import browsing
    from shoplens.sources.tables import read_table
    reviews, log = read_table(spark, sf0001, "reviews"), read_table(spark, sf0001, "user_browsing")
    reviews.dropna(subset=rp.RATING_COLUMNS).write.parquet(f"{tmp_path}/good/reviews.parquet")
    log.where("coalesce(length(td_url), 0) < 256 AND coalesce(length(td_referrer), 0) < 256").write.parquet(
        f"{tmp_path}/good/user_browsing.parquet")
    for job, rows in ((rp.check_columns_job, "reviews"), (browsing.browsing_constraint_check_job, "user_browsing")):
        assert job(spark, sf0001, f"{tmp_path}/bad-{rows}").count() > 0
        assert not os.path.exists(f"{tmp_path}/bad-{rows}")
        assert job(spark, f"{tmp_path}/good", f"{tmp_path}/stored-{rows}").count() == 0
        assert spark.read.parquet(f"{tmp_path}/stored-{rows}").count() == read_table(spark, f"{tmp_path}/good", rows).count()


def test_merge_latest_keeps_the_newer_rating_per_pair(spark):
    cols = "customer_id int, product_id int, recommend_level int, reviewed_at timestamp, review_id bigint"
    current = spark.createDataFrame([(1, 1, 3, T0, 10), (1, 2, 4, T0 + dt.timedelta(days=5), 11)], cols)
    incoming = spark.createDataFrame([(1, 1, 5, T0 + dt.timedelta(days=1), 12), (1, 2, 1, T0, 13), (2, 1, 2, T0, 14)], cols)
    out = sorted((r.customer_id, r.product_id, r.recommend_level, r.review_id)
                 for r in rp.merge_latest(current, incoming).collect())
    assert out == [(1, 1, 5, 12), (1, 2, 4, 11), (2, 1, 2, 14)]


def test_latest_rating_ties_go_to_the_greater_review_id(spark):
    df = reviews_df(spark, [(1, 7, 5, 2), (2, 7, 5, 4), (3, 7, 5, 9), (3, 7, 5, 9)])
    assert [(r.recommend_level, r.review_id) for r in rp.latest_rating_per_pair(df).collect()] == [(4, 2)]


def test_latest_ratings_job_merges_into_existing_table(spark, sf0001):
    import tempfile
    target = tempfile.mkdtemp(prefix="run-") + "/latest"
    once = sorted(map(tuple, rp.latest_rating_per_pair_job(spark, sf0001, target).collect()))
    again = sorted(map(tuple, rp.latest_rating_per_pair_job(spark, sf0001, target).collect()))
    assert once == again


def test_quarantine_keeps_exactly_one_copy_of_a_huge_copy_group(spark):
    rows = [(1, 5, 10, 4)] * 3000 + [(2, 5, 11, 3), (3, 0, 10, 2), (3, 0, 10, 2)]
    reviews = reviews_df(spark, rows).repartition(8)
    products = spark.createDataFrame([(10,), (11,)], "product_id int")
    out = rp.reasons(reviews, products).groupBy("review_id", "reason").count().collect()
    got = sorted((r.review_id, r.reason or "", r["count"]) for r in out)
    assert got == [(1, "", 1), (1, "duplicate", 2999), (2, "", 1), (3, "guest_customer", 2)]


def test_row_identity_survives_shuffles_and_non_file_inputs(spark):
    from shoplens.operators.identity import with_row_identity
    rows = spark.range(0, 2000, numPartitions=4).repartition(5)
    ided = with_row_identity(rows, "_id")
    assert ided.select("_id").distinct().count() == 2000
    assert ided.join(ided.groupBy("id").agg(F.min("_id").alias("_id")), ["id", "_id"]).count() == 2000


def test_row_ids_of_clean_ratings_are_exactly_one_to_n(spark, sf001):
    from shoplens.sources.tables import read_table
    out = rp.assign_row_ids_job(spark, sf001)
    clean = rp.clean_ratings(read_table(spark, sf001, "reviews"))
    n = clean.count()
    ids = sorted(r[0] for r in out.select("review_row_id").collect())
    assert ids == list(range(1, n + 1))
    rows = out.drop("review_row_id")
    assert rows.exceptAll(clean).count() == 0 and clean.exceptAll(rows).count() == 0


def test_latest_rating_packing_round_trips_extreme_values(spark):
    cases = [(1, 1, 3, dt.datetime(1960, 5, 1, 12, 0, 0, 123456), -5),
             (1, 2, 4, dt.datetime(2099, 12, 31, 23, 59, 59, 999999), 2 ** 62),
             (1, 3, 5, dt.datetime(1970, 1, 1), 9223372036854775807),
             (1, 4, 1, dt.datetime(2024, 1, 1), -9223372036854775808)]
    full = [(rid, c, p, lvl, None, at, at) for c, p, lvl, at, rid in cases]
    df = spark.createDataFrame(full, schemas.REVIEWS)
    got = sorted((r.product_id, r.recommend_level, r.reviewed_at, r.review_id)
                 for r in rp.latest_rating_per_pair(df).collect())
    assert got == sorted((p, lvl, at, rid) for _, p, lvl, at, rid in cases)


def test_hidden_characters_are_u2000_to_u2fff_only(spark):
    # Made-up review texts for the test.
    rows = [(1, "plain line\nit’s here\r\nchâteau"), (2, "café \U0001F600\nzero​width"), (3, None)]
    df = spark.createDataFrame(rows, "review_id bigint, review_text string")
    got = sorted((r.review_id, r.line_no, r.line) for r in rp.find_hidden_chars(df, "review_text", "review_id").collect())
    assert got == [(1, 1, "it’s here\r"), (2, 1, "zero​width")]


def test_is_empty_on_an_empty_table(spark, sf0001):
    import tempfile
    from shoplens.sources.tables import read_table
    folder = tempfile.mkdtemp(prefix="run-")
    for name in ["reviews", "products", "prior_recs", "natality", "natality_json"]:
        df = read_table(spark, sf0001, name)
        (df.limit(0) if name == "reviews" else df).write.parquet(f"{folder}/{name}.parquet")
    got = {r.source: r.is_empty for r in rp.is_empty_job(spark, folder, customer=101).collect()}
    assert got == {"reviews": True, "products": False, "prior_recs": False, "natality": False,
                   "natality_json": False, "reviews_of_customer": True}

"""Laws of the factorisation model and the recommendation jobs (no SQL can state learned values)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.models import als
from shoplens.models.kept import forget_models
from shoplens.plans import ratings as rp
from shoplens.plans import recommend as rc
from shoplens.plans import stays
from shoplens.sinks import versions
from shoplens.sources.tables import read_table


@pytest.fixture(scope="module")
def model(spark, sf001):
    return rc.fitted_model(spark, sf001)


def test_customer_factors_solve_their_normal_equations(spark, sf001, model):
    train = rp.training_ratings(read_table(spark, sf001, "reviews")).toPandas()
    users = {r.id: np.array(r.features, dtype=np.float64) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features, dtype=np.float64) for r in model.itemFactors.collect()}
    checked = 0
    for cid, rows in train.groupby("customer_id"):
        y = np.vstack([items[p] for p in rows.product_id])
        r = rows.recommend_level.to_numpy(dtype=np.float64)
        lhs = (y.T @ y + 0.1 * len(rows) * np.eye(y.shape[1])) @ users[cid]
        rhs = y.T @ r
        assert np.linalg.norm(lhs - rhs) <= 1e-4 * max(1.0, np.linalg.norm(rhs))
        checked += 1
    assert checked == len(users)


def test_factor_rows_cover_training_ids(spark, sf001):
    factors = rc.als_fit_job(spark, sf001)
    train = rp.training_ratings(read_table(spark, sf001, "reviews"))
    got_c = {r.id for r in factors.filter("side = 'customer'").select("id").collect()}
    got_p = {r.id for r in factors.filter("side = 'product'").select("id").collect()}
    assert got_c == {r[0] for r in train.select("customer_id").distinct().collect()}
    assert got_p == {r[0] for r in train.select("product_id").distinct().collect()}
    assert factors.select(F.size("factor")).distinct().collect()[0][0] == 20


def test_scores_are_factor_dot_products_and_never_nan(spark, sf001, model):
    scored = rc.als_score_job(spark, sf001).toPandas()
    assert not scored.prediction.isna().any()
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    for row in scored.head(200).itertuples():
        assert abs(float(users[row.customer_id] @ items[row.product_id]) - row.prediction) < 1e-4
    test = rp.held_out_ratings(read_table(spark, sf001, "reviews")).toPandas()
    seen = test[test.customer_id.isin(users) & test.product_id.isin(items)]
    assert len(scored) == len(seen)


def test_evaluation_counts_and_mean_baseline(spark, sf001):
    out = rc.evaluate_recommender_job(spark, sf001).first()
    reviews = read_table(spark, sf001, "reviews")
    train = rp.training_ratings(reviews).toPandas()
    scored = rc.als_score_job(spark, sf001).toPandas()
    mean = train.recommend_level.mean()
    assert out.scored_rows == len(scored)
    assert out.rmse_mean == pytest.approx(float(np.sqrt(((scored.recommend_level - mean) ** 2).mean())), rel=1e-9)
    assert out.rmse_model > 0


def brute_force_top5(spark, model, reviews, products):
    clean = rp.clean_ratings(reviews)
    users = clean.select("customer_id").distinct()
    pairs = (users.crossJoin(products.select("product_id"))
             .join(clean.select("customer_id", "product_id"), ["customer_id", "product_id"], "left_anti"))
    scored = model.transform(pairs)
    w = Window.partitionBy("customer_id").orderBy(F.desc("prediction"), "product_id")
    return scored.withColumn("r", F.row_number().over(w)).filter("r <= 5")


def test_all_customers_equal_brute_force(spark, sf001, model):
    reviews, products = read_table(spark, sf001, "reviews"), read_table(spark, sf001, "products")
    got = {(r.customer_id, r.rec_rank): (r.product_id, r.prediction)
           for r in rc.recommend_for_users(reviews, products, model).collect()}
    want = {(r.customer_id, r.r): (r.product_id, r.prediction)
            for r in brute_force_top5(spark, model, reviews, products).collect()}
    assert set(got) == set(want)
    for key, (item, score) in want.items():
        assert got[key][1] == pytest.approx(score, abs=1e-5)
        if got[key][0] != item:  # only an exact float tie may swap items
            assert got[key][1] == pytest.approx(score, abs=1e-6)


def test_catalogue_in_many_blocks_gives_the_same_lists(spark, sf001, model, monkeypatch):
    reviews, products = read_table(spark, sf001, "reviews"), read_table(spark, sf001, "products")
    monkeypatch.setattr(als, "ITEM_BLOCK_BYTES", 4 * model.rank * 80)  # room for 80 items at once
    got = {(r.customer_id, r.rec_rank): r.product_id for r in rc.recommend_for_users(reviews, products, model).collect()}
    want = {(r.customer_id, r.r): r.product_id for r in brute_force_top5(spark, model, reviews, products).collect()}
    assert got == want


def test_a_changed_table_gets_a_new_model(spark, sf0001, tmp_path):
    reviews = read_table(spark, sf0001, "reviews")
    reviews.write.parquet(f"{tmp_path}/reviews.parquet")
    first = rc.fitted_model(spark, str(tmp_path), model_dir=f"{tmp_path}/models")
    assert rc.fitted_model(spark, str(tmp_path), model_dir=f"{tmp_path}/models") is first
    reviews.limit(1).selectExpr("review_id", "77777 AS customer_id", "* EXCEPT (review_id, customer_id)").write.mode("append").parquet(
        f"{tmp_path}/reviews.parquet")
    split = rp.with_split(read_table(spark, str(tmp_path), "reviews")).where("customer_id = 77777").first()
    second = rc.fitted_model(spark, str(tmp_path), model_dir=f"{tmp_path}/models")
    assert second is not first
    assert second.userFactors.where("id = 77777").count() == int(split.split == "training")


def test_one_customer_laws(spark, sf001):
    recs = rc.recommend_for_user_job(spark, sf001, customer=101).toPandas()
    reviews = read_table(spark, sf001, "reviews")
    rated = {r[0] for r in reviews.filter("customer_id = 101").select("product_id").collect()}
    catalogue = {r[0] for r in read_table(spark, sf001, "products").select("product_id").collect()}
    assert len(recs) == 5
    assert not (set(recs.product_id) & rated)
    assert set(recs.product_id) <= catalogue
    assert list(recs.prediction) == sorted(recs.prediction, reverse=True)
    assert (recs.customer_id == 101).all()


def test_unseen_customer_gets_nothing(spark, sf001):
    assert rc.recommend_for_user_job(spark, sf001, customer=-5).count() == 0


def test_refresh_replaces_only_refreshed_customers(spark, sf001):
    prior = read_table(spark, sf001, "prior_recs")
    some = prior.select("customer_id").distinct().limit(3)
    kept_before = prior.join(some, "customer_id", "left_anti")
    merged = rc.refresh_recommendations_job(spark, sf001, customers=some)
    outside = merged.join(some, "customer_id", "left_anti")
    assert sorted(map(tuple, outside.collect())) == sorted(map(tuple, kept_before.collect()))
    assert merged.groupBy("customer_id", "product_id").count().filter("count > 1").count() == 0
    assert merged.groupBy("customer_id").count().agg(F.max("count")).first()[0] <= 5


def test_stay_recommendations_laws(spark, sf001):
    recs = stays.recommend_accommodations_for_users_job(spark, sf001).toPandas()
    used = stays.used_ratings(read_table(spark, sf001, "acco_ratings")).toPandas()
    rated = set(zip(used.user.astype(str), used.item))
    assert not any((u, int(a)) in rated for u, a in zip(recs.userId, recs.accoId))
    assert recs.groupby("userId").rec_rank.max().max() <= 5
    for _, g in recs.groupby("userId"):
        assert list(g.sort_values("rec_rank").prediction) == sorted(g.prediction, reverse=True)
    one = stays.recommend_accommodations_job(spark, sf001, user="0").toPandas()
    assert len(one) <= 5 and (one.userId == "0").all()


def test_refresh_twice_with_same_rows_changes_nothing(spark, sf001):
    import datetime as dt
    import tempfile
    target = tempfile.mkdtemp(prefix="run-") + "/recs"
    when = dt.datetime(2025, 1, 2, 3, 4, 5)
    first = sorted(map(tuple, rc.refresh_recommendations_job(spark, sf001, run_time=when, target=target).collect()))
    second = sorted(map(tuple, rc.refresh_recommendations_job(spark, sf001, run_time=when, target=target).collect()))
    assert first == second


def tiny_model(spark, rows):
    return als.fit_als(spark.createDataFrame(rows, "customer_id int, product_id int, recommend_level int"),
                       als.AlsParams(rank=2, max_iter=3, user_blocks=2, item_blocks=2))


def test_short_and_empty_results_when_few_candidates(spark):
    rows = [(1, 10, 5), (1, 11, 3), (2, 10, 4), (2, 12, 2), (3, 11, 1)]
    model = tiny_model(spark, rows)
    ratings = spark.createDataFrame(rows, "customer_id int, product_id int, recommend_level int")
    catalog = spark.createDataFrame([(10,), (11,), (12,), (99,)], "product_id int")  # 99: never rated
    recs = als.recommend_unrated(model, ratings.select("customer_id"), ratings.select("customer_id", "product_id"),
                                 catalog, k=5).collect()
    per_user = {}
    for r in recs:
        per_user.setdefault(r.customer_id, []).append(r.product_id)
    assert per_user == {1: [12], 2: [11], 3: sorted(per_user[3])} and set(per_user[3]) == {10, 12}
    everything = spark.createDataFrame([(10,), (11,)], "product_id int")
    assert als.recommend_for_one(model, 1, everything.join(
        ratings.filter("customer_id = 1").select("product_id"), "product_id", "left_anti")).count() == 0


def test_numeric_text_ids_are_accepted_and_bad_ids_fail_clearly(spark):
    text = spark.createDataFrame([("1", "10", 5.0), ("2", "11", 3.0)], "customer_id string, product_id string, recommend_level double")
    assert als.fit_als(text, als.AlsParams(rank=2, max_iter=2)).userFactors.count() == 2
    for bad in [("x1", "10", 5.0), ("3000000000", "10", 5.0)]:
        df = spark.createDataFrame([bad], "customer_id string, product_id string, recommend_level double")
        with pytest.raises(Exception):
            als.fit_als(df, als.AlsParams(rank=2, max_iter=2)).userFactors.count()


def test_laws_hold_on_rows_with_nulls_and_repeats(spark, odd):
    reviews, products = read_table(spark, odd, "reviews"), read_table(spark, odd, "products")
    model = rc.fitted_model(spark, odd)
    recs = rc.recommend_for_users(reviews, products, model).toPandas()
    clean = rp.clean_ratings(reviews).toPandas()
    rated = set(zip(clean.customer_id, clean.product_id))
    catalogue = {r[0] for r in products.select("product_id").collect()}
    assert not any((c, p) in rated for c, p in zip(recs.customer_id, recs.product_id))
    assert set(recs.product_id) <= catalogue
    assert not recs.duplicated(["customer_id", "product_id"]).any()
    for _, g in recs.groupby("customer_id"):
        assert list(g.sort_values("rec_rank").rec_rank) == list(range(1, len(g) + 1))
        assert list(g.sort_values("rec_rank").prediction) == sorted(g.prediction, reverse=True)


def test_hit_rate_recounts_from_top_lists(spark, sf001, model):
    out = {r.band: (r.customers, r.hits) for r in rc.recommendation_hit_rate_job(spark, sf001).collect()}
    reviews, products = read_table(spark, sf001, "reviews"), read_table(spark, sf001, "products")
    liked = (rp.held_out_ratings(reviews).filter("recommend_level >= 4")
             .join(products.select("product_id"), "product_id", "left_semi").toPandas())
    top = als.recommend_unrated(model, liked[["customer_id"]].drop_duplicates().pipe(spark.createDataFrame),
                                rp.training_ratings(reviews).select("customer_id", "product_id"),
                                products.select("product_id"), 5).toPandas()
    liked_pairs = set(zip(liked.customer_id, liked.product_id))
    hit_customers = {c for c, p in zip(top.customer_id, top.product_id) if (c, p) in liked_pairs}
    assert sum(c for c, _ in out.values()) == top.customer_id.nunique()
    assert sum(h for _, h in out.values()) == len(hit_customers)


def test_one_customer_and_all_customers_agree(spark, sf001, model):
    reviews, products = read_table(spark, sf001, "reviews"), read_table(spark, sf001, "products")
    one = rc.recommend_for_user(spark, reviews, products, model, 101).collect()
    every = rc.recommend_for_users(reviews, products, model).filter("customer_id = 101").orderBy("rec_rank").collect()
    assert [r.product_id for r in one] == [r.product_id for r in every]
    assert all(abs(a.prediction - b.prediction) < 1e-5 for a, b in zip(one, every))


def test_partial_refresh_rewrites_only_touched_buckets(spark, sf001):
    import datetime as dt
    import tempfile
    target = tempfile.mkdtemp(prefix="run-") + "/recs"
    first = rc.refresh_recommendations_job(spark, sf001, run_time=dt.datetime(2025, 1, 1), target=target)
    others_before = sorted(map(tuple, first.filter("customer_id <> 101").collect()))
    before = versions.current_folders(spark, target)
    one = spark.createDataFrame([(101,)], "customer_id int")
    after = rc.refresh_recommendations_job(spark, sf001, run_time=dt.datetime(2025, 2, 1), customers=one, target=target)
    now = versions.current_folders(spark, target)
    assert len(before) == len(now) == len(set(before) & set(now)) + 1
    assert {r.created_at for r in after.filter("customer_id = 101").collect()} == {dt.datetime(2025, 2, 1)}
    assert sorted(map(tuple, after.filter("customer_id <> 101").collect())) == others_before


def test_stay_recommendations_equal_brute_force(spark, sf001):
    ratings = read_table(spark, sf001, "acco_ratings")
    used = stays.used_ratings(ratings)
    model = stays.fitted_stay_model(spark, sf001, used, 20, 10, 0.1)
    catalogue = stays.stay_catalogue(read_table(spark, sf001, "accommodations"))
    got = {(r.userId, r.rec_rank): r.accoId for r in stays.recommend_accommodations_for_users_job(spark, sf001).collect()}
    users = used.select("user").distinct()
    pairs = (users.crossJoin(catalogue.select("item").distinct())
             .join(used.select("user", "item"), ["user", "item"], "left_anti"))
    scored = model.transform(pairs)
    w = Window.partitionBy("user").orderBy(F.desc("prediction"), "item")
    best = scored.withColumn("r", F.row_number().over(w)).filter("r <= 5").join(catalogue, "item")
    names = used.groupBy("user").agg(F.min("user_text").alias("userId"))
    want = {(r.userId, r.r): r.accoId for r in best.join(names, "user").collect()}
    assert got == want


def test_saved_model_is_reused_across_sessions_of_jobs(spark, sf0001):
    import tempfile
    model_dir = tempfile.mkdtemp(prefix="run-") + "/als"
    first = rc.fitted_model(spark, sf0001, model_dir=model_dir)
    forget_models()
    again = rc.fitted_model(spark, sf0001, model_dir=model_dir)
    assert again is not first
    a = sorted((r.id, tuple(r.features)) for r in first.userFactors.collect())
    b = sorted((r.id, tuple(r.features)) for r in again.userFactors.collect())
    assert a == b


def test_tuning_flags_and_saves_the_best_model(spark, sf0001):
    import tempfile
    from pyspark.ml.recommendation import ALSModel
    model_dir = tempfile.mkdtemp(prefix="run-") + "/best"
    rows = rc.tune_als_hyperparameters_job(spark, sf0001, ranks=(2, 4), reg_params=(0.1,), model_dir=model_dir).collect()
    best = [r for r in rows if r.is_best]
    assert len(best) == 1 and best[0].rmse == min(r.rmse for r in rows)
    assert ALSModel.load(model_dir).rank == best[0].rank


def test_band_evaluation_adds_up_to_the_overall_one(spark, sf001):
    overall = rc.evaluate_recommender_job(spark, sf001).first()
    bands = rc.evaluate_recommender_by_band_job(spark, sf001).collect()
    assert sum(b.scored_rows for b in bands) == overall.scored_rows
    total_sq = sum(b.rmse_model ** 2 * b.scored_rows for b in bands)
    assert (total_sq / overall.scored_rows) ** 0.5 == pytest.approx(overall.rmse_model, rel=1e-9)


def test_refreshed_customer_without_new_rows_disappears(spark):
    import datetime as dt
    import tempfile
    target = tempfile.mkdtemp(prefix="run-") + "/recs"
    old, new = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    schema = "customer_id int, product_id int, prediction float, created_at timestamp"
    prior = spark.createDataFrame([(1, 10, 4.0, old), (2, 11, 3.0, old)], schema)
    none = spark.createDataFrame([], "customer_id int, product_id int, prediction float")
    nobody, first = (spark.createDataFrame(ids, "customer_id int") for ids in ([], [(1,)]))
    rc.upsert_recommendations(spark, target, prior, none, nobody, old)
    for _ in range(2):
        after = rc.upsert_recommendations(spark, target, prior, none, first, new)
        assert [tuple(row) for row in after.collect()] == [(2, 11, 3.0, old)]


def test_a_fold_in_sums_ratings_as_they_come(spark, model):
    """Users' ratings that are cut into several batches give the same factors, and no list of them is gathered."""
    items = [row["id"] for row in model.itemFactors.orderBy("id").limit(9).collect()]
    rows = [(user, item, 1 + (user * item) % 5) for user in (-1, -2, -3) for item in items[:3 - 3 * user]] + [(-1, items[0], 5)]
    ratings = spark.createDataFrame(rows, "customer_id int, product_id int, recommend_level int")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    try:
        folded = als.fold_in(model, ratings)
        assert "collect_list" not in folded._jdf.queryExecution().executedPlan().toString()
        found = {row["id"]: row["features"] for row in folded.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    known = {row["id"]: row["features"] for row in model.itemFactors.collect()}
    assert set(found) == {-1, -2, -3}
    for user, factor in found.items():
        own = [(known[item], level) for who, item, level in rows if who == user]
        y, r = np.array([one for one, _ in own]), np.array([level for _, level in own])
        assert np.allclose(factor, np.linalg.solve(y.T @ y + 0.1 * len(r) * np.eye(y.shape[1]), y.T @ r), rtol=1e-6)


def test_many_ratings_are_dealt_to_few_blocks(spark, monkeypatch):
    """Each round sends a factor to every block that holds one of its ratings."""
    seen = {}

    class Recorder:
        def __init__(self, **settings):
            seen.update(settings)

        def fit(self, rows):
            return None

    monkeypatch.setattr(als, "ALS", Recorder)
    als.fit_als(spark.range(6_000_000).selectExpr("id AS customer_id", "id AS product_id", "1 AS recommend_level"))
    assert seen["numUserBlocks"] == seen["numItemBlocks"] <= 4


def test_activity_bands_shuffle_no_review_ids(spark):
    rows = [(1, 7, 5, 1), (1, 7, 5, 1), (1, 8, 4, 2), (2, 7, 9, 3), (0, 7, 3, 4), (None, 7, 3, 5)]
    reviews = spark.createDataFrame(rows, "customer_id int, product_id int, recommend_level int, review_id long")
    bands = rc.activity_bands(reviews)
    assert "first(" not in bands._jdf.queryExecution().optimizedPlan().toString()  # no step that drops copies
    assert [row["customer_id"] for row in bands.collect()] == [1]

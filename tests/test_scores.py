"""Fair scores, trends, complaints, new customers and erasure on rows made up for the test, against plain Python."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from shoplens import schemas
from shoplens.models.fair import fair_scores
from shoplens.plans import browsing, complaints, erasure, recommend
from shoplens.plans import ratings as rp
from shoplens.sinks import versions
from shoplens.sources.tables import read_table

T = dt.datetime(2024, 1, 31, 23, 30)


def exact_scores(rows, weight):
    """The minimum from its dense equations."""
    users, items = ({one: at for at, one in enumerate(sorted({row[side] for row in rows}))} for side in (0, 1))
    design = np.zeros((len(rows), len(users) + len(items)))
    for at, (user, item, _) in enumerate(rows):
        design[at, users[user]] = design[at, len(users) + items[item]] = 1
    levels = np.array([row[2] for row in rows], float)
    best = np.linalg.solve(design.T @ design + weight * np.eye(design.shape[1]), design.T @ (levels - levels.mean()))
    return {item: levels.mean() + best[len(users) + at] for item, at in items.items()}


@pytest.mark.parametrize("weight", [5.0, 0.1])
def test_fair_scores_are_the_minimum(spark, weight):
    rng = random.Random(3)
    pairs = {(1, item) for item in range(40)} | {(user, 7) for user in range(90)} | {
        (rng.randrange(90), rng.randrange(40)) for _ in range(400)}
    rows = [(user, item, min(5, max(1, 1 + user % 4 + rng.randrange(3) - item % 2))) for user, item in sorted(pairs)]
    found = fair_scores(spark.createDataFrame(rows, "customer_id int, product_id int, recommend_level int"), weight).collect()
    want = exact_scores(rows, weight)
    assert {row.product_id for row in found} == set(want) and len(found) == len(want)
    for row in found:
        levels = [level for _, item, level in rows if item == row.product_id]
        assert row.ratings == len(levels) and row.mean_level == pytest.approx(sum(levels) / len(levels))
        assert row.score == pytest.approx(want[row.product_id], rel=1e-4)


def test_fair_scores_of_no_and_of_equal_ratings(spark):
    schema = "customer_id int, product_id int, recommend_level int"
    assert fair_scores(spark.createDataFrame([], schema)).collect() == []
    assert [tuple(row) for row in fair_scores(spark.createDataFrame([(1, 1, 4), (2, 1, 4)], schema)).collect()] == [(1, 2, 4.0, 4.0)]


def test_trends_over_days_without_views(spark):
    products = spark.createDataFrame([(i, None, None, "", "c", None, T) for i in (1, 2, 3)], schemas.PRODUCTS)
    day = 86400
    hits = [("a", "/products/1", 10 * day), ("a", "/Products/1/", 10 * day + 5), ("a", "/products/1", 12 * day), ("b", "/products/2", 12 * day),
            ("a", "/products/2", 13 * day - 1), ("c", "/products/3", 25 * day), (None, "/products/3", 11 * day), ("c", "/products/3", 0),
            ("c", "/products/9", 40 * day), ("c", "/products/03", 40 * day), ("c", None, 40 * day)]
    log = spark.createDataFrame([(ip, path, time) for ip, path, time in hits], "td_ip string, td_path string, time int")
    found = {((row.day - dt.date(1970, 1, 1)).days, row.place): (row.product_id, row.visitors)
             for row in browsing.trending_products(log, products, k=2).collect()}
    want = {(10, 1): (1, 1), (11, 1): (1, 1), (25, 1): (3, 1)}
    for each in range(12, 19):
        want |= {(each, 1): (2, 2), (each, 2): (1, 1)}
    assert found == want
    assert browsing.trending_products(log.limit(0), products).collect() == []


def test_complaints_count_a_word_once_a_review(spark):
    products = spark.createDataFrame([(1, None, None, "", "toys", None, T), (2, None, None, "", "books", None, T)], schemas.PRODUCTS)
    texts = [(1, 1, "Broke! broke, BROKE"), (1, 2, "Élan élan broke2late"), (1, 5, "fine late"), (1, 4, ""), (1, 3, "odd"), (1, 1, None),
             (2, 1, "no good one to compare"), (9, 1, "unknown"), (1, None, "none")]
    rows = [(i, 1, product, level, text, T, T) for i, (product, level, text) in enumerate(texts)]
    found = complaints.complaint_words(spark.createDataFrame([*rows, rows[0]], schemas.REVIEWS), products).collect()
    assert [tuple(row) for row in sorted(found, key=lambda row: row.word_rank)] == [
        ("toys", "broke", 1, 2, 0, 1.0), ("toys", "élan", 2, 1, 0, 0.5)]


def test_new_customers_are_scored_from_their_ratings(spark, sf0001, tmp_path):
    reviews, products = read_table(spark, sf0001, "reviews"), read_table(spark, sf0001, "products")
    table = str(tmp_path / "recommendations")
    found = {}
    for row in recommend.recommend_for_new_customers_job(spark, sf0001, target=table).collect():
        found.setdefault(row.customer_id, {})[row.rec_rank] = (row.product_id, row.prediction)
    model = recommend.fitted_model(spark, sf0001)
    items = {row.id: np.array(row.features, float) for row in model.itemFactors.collect()}
    trained = {row.customer_id for row in rp.training_ratings(reviews).collect()}
    rated = {}
    for row in rp.clean_ratings(reviews).collect():
        if row.customer_id not in trained:
            rated.setdefault(row.customer_id, []).append((row.product_id, row.recommend_level))
    catalogue = {row.product_id for row in products.collect()} & set(items)
    want = 0
    for customer, levels in rated.items():
        usable = [(items[product], level) for product, level in levels if product in items and level is not None]
        if not usable:
            assert customer not in found
            continue
        want += 1
        known = np.array([factor for factor, _ in usable])
        x = np.linalg.solve(known.T @ known + 0.1 * len(usable) * np.eye(20), known.T @ np.array([level for _, level in usable], float))
        scores = {product: items[product] @ x for product in catalogue - {product for product, _ in levels}}
        best = sorted(scores.values(), reverse=True)[:5]
        assert [found[customer][at + 1][1] for at in range(len(best))] == pytest.approx(best, rel=1e-3)
        assert all(scores[product] == pytest.approx(score, rel=1e-3) for product, score in found[customer].values())
    assert want == len(found) > 0

    stored = {(row.customer_id, row.product_id) for row in recommend.read_recommendations(spark, table).collect()}
    prior = {(row.customer_id, row.product_id) for row in read_table(spark, sf0001, "prior_recs").collect()}
    assert stored == {pair for pair in prior if pair[0] not in rated} | {
        (customer, product) for customer, recs in found.items() for product, _ in recs.values()}


def test_erasure_leaves_nothing_and_repeats(spark, tmp_path):
    path, schema = str(tmp_path / "table"), "customer_id int, note string"
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "b"), (None, "c"), (3, None)]
    versions.replace(spark.createDataFrame(rows, schema), path)
    assert erasure.erase_customers(spark, path, schema, {99}) == (0, 6, 3)
    assert erasure.erase_customers(spark, path, schema, {1, 99}) == (2, 4, 2)
    assert erasure.erase_customers(spark, path, schema, {1, 99}) == (0, 4, 2)
    assert sorted(map(str, spark.read.schema(schema).parquet(f"{path}/rows-*").collect())) == sorted(
        map(str, versions.read_current(spark, path, schema).collect()))
    assert erasure.erase_customers(spark, path, schema, set()) == (0, 4, 2)


def test_erasure_names_versions_written_by_others(spark, tmp_path, monkeypatch):
    path, schema = str(tmp_path / "table"), "customer_id int"
    versions.replace(spark.createDataFrame([(1,), (2,)], schema), path)
    monkeypatch.setattr(versions, "_WRITTEN", set())
    with pytest.raises(RuntimeError, match="older versions"):
        erasure.erase_customers(spark, path, schema, {1})
    assert [row.customer_id for row in versions.read_current(spark, path, schema).collect()] == [2]

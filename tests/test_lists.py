"""Product lists and their outcomes on rows made up for the test, against plain Python over every pair."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.operators import together
from shoplens.plans import lists, outcomes
from shoplens.sources.tables import read_table


def test_common_owners_of_an_owner_with_many_items(spark, monkeypatch):
    monkeypatch.setattr(together, "SLICE_ITEMS", 7)
    owned = {1: range(100), 2: range(50, 60), 3: [99, 3], 4: [3], 5: range(0, 100, 7)}
    rows = [(owner, item) for owner, items in owned.items() for item in items]
    df = spark.createDataFrame([*rows, *rows[:40], (None, 1), (None, 2), (1, None)], "owner int, item int").repartition(4)
    found = {(r.one, r.other): r.common for r in together.count_together(df, "owner", "item").collect()}
    want = {}
    for items in owned.values():
        for pair in itertools.combinations(sorted(items), 2):
            want[pair] = want.get(pair, 0) + 1
    assert found == want


def test_many_pairs_are_counted_in_groups(spark, monkeypatch):
    monkeypatch.setattr(together, "PAIRS_PER_TASK", 100)
    df = spark.range(300).selectExpr("id % 3 AS owner", "id DIV 3 AS item")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert together.pair_groups(df, "owner") == math.ceil(3 * 4950 / (100 * tasks)) > 1
    found = [tuple(row) for row in together.count_together(df, "owner", "item").collect()]
    assert sorted(found) == [(one, other, 3) for one, other in itertools.combinations(range(100), 2)]


def test_a_heavy_owners_pairs_are_dealt_to_all_tasks(spark, monkeypatch):
    monkeypatch.setattr(together, "SLICE_ITEMS", 10)
    df = spark.range(400).selectExpr("1 AS owner", "id AS item")
    tasks = together.slice_pairs(df, "owner", "item").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(row["count"] for row in tasks) == 40 * 41 / 2 and max(row["count"] for row in tasks) < 200


@pytest.fixture(scope="module")
def view_lists(spark, sf0001):
    views = lists.product_views(read_table(spark, sf0001, "user_browsing"), read_table(spark, sf0001, "products")).collect()
    recs = lists.recommend_from_views_job(spark, sf0001, k=10_000).collect()
    seen = {}
    for ip, product, count in views:
        seen.setdefault(ip, {})[product] = count
    return seen, recs


def test_every_unseen_product_is_scored_for_every_visitor(view_lists):
    seen, recs = view_lists
    products = {product for viewed in seen.values() for product in viewed}
    found = {}
    for row in recs:
        found.setdefault(row.td_ip, []).append(row)
    for ip, viewed in seen.items():
        rows = sorted(found.get(ip, []), key=lambda row: row.rec_rank)
        assert {row.product_id for row in rows} == products - set(viewed)
        assert [row.rec_rank for row in rows] == list(range(1, len(rows) + 1))
        assert [(-row.prediction, row.product_id) for row in rows] == sorted((-row.prediction, row.product_id) for row in rows)


def test_visitor_factors_solve_their_equation(spark, sf0001):
    from shoplens.models import als
    views = lists.product_views(read_table(spark, sf0001, "user_browsing"), read_table(spark, sf0001, "products"))
    visitors = lists.numbered_visitors(views)
    rows = views.join(visitors, "td_ip").select("visitor", "product_id", "views")
    model = als.fit_als(rows, als.AlsParams(implicit=True), "visitor", "product_id", "views")
    items = {r.id: np.array(r.features, float) for r in model.itemFactors.collect()}
    factors = {r.id: np.array(r.features, float) for r in model.userFactors.collect()}
    seen = {}
    for visitor, product, count in rows.collect():
        seen.setdefault(visitor, []).append((items[product], count))
    assert set(seen) == set(factors)
    every = np.stack(list(items.values()))
    for visitor, viewed in seen.items():
        left = every.T @ every + sum(n * np.outer(y, y) for y, n in viewed) + 0.1 * len(viewed) * np.eye(20)
        right = sum((1 + n) * y for y, n in viewed)
        assert np.linalg.norm(left @ factors[visitor] - right) <= 1e-3 * np.linalg.norm(right)


T = dt.datetime(2024, 1, 31, 23, 30)


def reviews_of(spark, rows):
    return spark.createDataFrame([(i, c, p, level, None, at, at) for i, c, p, level, at in rows], schemas.REVIEWS)


def test_completed_lists(spark):
    products = spark.createDataFrame([(i, None, None, "", "c", None, T) for i in (1, 2, 3, 4, 5, 6, 7)], schemas.PRODUCTS)
    reviews = reviews_of(spark, [
        (1, 10, 7, 5, T), (1, 10, 7, 5, T), (2, 11, 7, 4, T), (3, 10, 3, 4, T), (4, 0, 1, 5, T), (5, None, 1, 5, T), (6, 10, 99, 5, T),
        *[(20 + p, 12, p, None, T) for p in (1, 2, 3, 4, 5, 6)], *[(30 + p, 13, p, 1, T) for p in range(1, 8)]])
    prior = spark.createDataFrame([(10, 2, 1.0, T), (10, 4, float("nan"), T), (10, 7, 9.0, T), (14, 6, 2.0, T), (14, 5, 2.0, T),
                                   (14, 98, 5.0, T), (0, 1, 5.0, T), *[(15, p, float(p), T) for p in range(1, 8)]], schemas.PRIOR_RECS)
    found = {}
    for row in lists.complete_recommendations(prior, reviews, products).orderBy("customer_id", "rec_rank").collect():
        found.setdefault(row.customer_id, []).append((row.product_id, row.prediction))
    assert str(found.pop(10)) == str([(2, 1.0), (4, math.nan), (1, None), (5, None), (6, None)])
    assert found == {11: [(3, None), (1, None), (2, None), (4, None), (5, None)], 12: [(7, None)],
                     14: [(5, 2.0), (6, 2.0), (7, None), (3, None), (1, None)], 15: [(7, 7.0), (6, 6.0), (5, 5.0), (4, 4.0), (3, 3.0)]}


def test_outcome_is_the_first_later_rating(spark):
    later = [T + dt.timedelta(seconds=s) for s in range(4)]
    reviews = reviews_of(spark, [
        (1, 1, 1, 5, T), (9, 1, 1, 2, later[2]), (8, 1, 1, 4, later[2]), (8, 1, 1, 4, later[2]), (2, 1, 1, 1, later[3]),  # a tie, and a copy
        (3, 1, 2, 6, later[1]), (4, 1, 2, None, later[1]), (5, 1, 3, 3, later[1]), (6, 0, 4, 5, later[1])])
    recs = spark.createDataFrame([(1, 1, 3.0, T), (1, 2, 3.0, T), (1, 3, 5.0, T), (0, 4, 5.0, T), (2, 1, 4.0, T + dt.timedelta(hours=1))],
                                 schemas.PRIOR_RECS)
    found = {row.month: tuple(row)[1:] for row in outcomes.recommendation_outcomes(recs, reviews).collect()}
    assert found == {dt.date(2024, 1, 1): (3, 2, 1, 4.0, 3.5, math.sqrt((1 + 4) / 2)), dt.date(2024, 2, 1): (1, 0, 0, None, None, None)}


def test_retention_over_many_years(spark):
    days = {1: ["1969-12-31", "1970-01-01", "2024-12-31"], 2: ["2020-01-01", "2020-01-31"], 3: ["2020-01-05", "2020-03-01", "2029-01-01"],
            0: ["2020-02-02"], None: ["2020-02-02"]}
    reviews = reviews_of(spark, [(i, customer, 1, None, dt.datetime.fromisoformat(day)) for customer, each in days.items()
                                 for i, day in enumerate([*each, each[0]])])
    found = {(str(r.cohort), r.months_later, r.customers, r.share) for r in outcomes.reviewer_retention(reviews).collect()}
    assert found == {("1969-12-01", 0, 1, 1.0), ("1969-12-01", 1, 1, 1.0), ("1969-12-01", 660, 1, 1.0),
                     ("2020-01-01", 0, 2, 1.0), ("2020-01-01", 2, 1, 0.5), ("2020-01-01", 108, 1, 0.5)}

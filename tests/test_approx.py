"""Approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.plans import browsing, ratings
from shoplens.sources.tables import read_table


def test_distinct_customers_per_product_within_5_percent(spark, sf001):
    approx = {r.product_id: r.approx_customers for r in ratings.approx_distinct_customers_per_product_job(spark, sf001).collect()}
    exact = {r.product_id: r.n for r in read_table(spark, sf001, "reviews").groupBy("product_id").agg(
        F.countDistinct("customer_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for p, n in exact.items():
        assert abs(approx[p] - n) <= max(1, 0.05 * n)


def test_distinct_visitors_per_day_within_5_percent(spark, sf001):
    approx = {r.day: r.approx_visitors for r in browsing.approx_distinct_visitors_per_day_job(spark, sf001).collect()}
    log = read_table(spark, sf001, "user_browsing").filter("time <> 0 AND td_ip IS NOT NULL")
    exact = {r.day: r.n for r in log.groupBy(F.to_date(F.timestamp_seconds("time")).alias("day")).agg(
        F.countDistinct("td_ip").alias("n")).collect()}
    assert set(approx) == set(exact)
    for d, n in exact.items():
        assert abs(approx[d] - n) <= max(1, 0.05 * n)


def test_rating_quantiles_within_rank_error(spark, sf001):
    got = {r.product_id: (r.p50, r.p90) for r in ratings.approx_rating_quantiles_job(spark, sf001).collect()}
    rows = (read_table(spark, sf001, "reviews").filter(F.col("recommend_level").between(1, 5))
            .dropDuplicates(["review_id"]).groupBy("product_id").agg(F.collect_list("recommend_level").alias("v")).collect())
    assert set(got) == {r.product_id for r in rows}
    for r in rows:
        levels, n = r.v, len(r.v)
        e = 0.01 * n
        for q, v in zip((0.5, 0.9), got[r.product_id]):
            assert v in levels
            assert sum(x < v for x in levels) <= q * n + e
            assert sum(x <= v for x in levels) >= q * n - e


def test_session_length_profile_counts_every_visit(spark, sf001):
    profile = {r.day: r for r in browsing.session_length_profile_job(spark, sf001).collect()}
    visits = browsing.sessionize_browsing_job(spark, sf001).toPandas()
    visits["day"] = visits.session_start.dt.date
    seconds = (visits.session_end - visits.session_start).dt.total_seconds()
    visits["auto"] = visits.hits / (seconds / 60).clip(lower=1) > 30
    for day, g in visits.groupby("day"):
        row = profile[day]
        assert row.visits == len(g) and row.automated_visits == int(g.auto.sum())
        human = sorted(seconds[g.index][~g.auto])
        if human:
            n = len(human)
            for q, v in ((0.5, row.p50_seconds), (0.9, row.p90_seconds)):
                assert sum(x < v for x in human) <= q * n + 0.01 * n + 1
                assert sum(x <= v for x in human) >= q * n - 0.01 * n - 1

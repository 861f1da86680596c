"""Physical plans: filters reach the scan, top-k avoids a full sort, no Python in SQL-only jobs."""

from __future__ import annotations

from shoplens.plans import browsing, names, ratings, recommend


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_customer_filter_and_columns_reach_the_parquet_scan(spark, sf001):
    plan = plan_text(ratings.filter_equals_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(customer_id), EqualTo(customer_id,101)]" in plan
    projected = plan_text(ratings.project_columns_job(spark, sf001))
    assert "ReadSchema: struct<customer_id:int,product_id:int,recommend_level:int>" in projected


def test_top_k_is_planned_without_a_full_sort(spark, sf001):
    plan = plan_text(recommend.top_k_job(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_top_names_limit_rows_before_the_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(names.top_names_per_year_job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("WindowGroupLimit") >= 2  # a partial limit before the exchange, a final one after


def test_relational_jobs_stay_in_the_jvm(spark, sf001):
    for job in [ratings.quarantine_bad_reviews_job, ratings.customer_rating_stats_job, browsing.sessionize_browsing_job,
                browsing.hourly_path_hits_job, ratings.find_hidden_chars_job]:
        plan = plan_text(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_more_filters_reach_the_scan(spark, sf001):
    unrated = plan_text(recommend.unrated_items_job(spark, sf001))
    assert "EqualTo(customer_id,101)" in unrated
    sessions = plan_text(browsing.sessionize_browsing_job(spark, sf001))
    assert "IsNotNull(td_ip)" in sessions and "Not(EqualTo(time,0))" in sessions
    hourly = plan_text(browsing.hourly_path_hits_job(spark, sf001))
    assert "IsNotNull(td_path)" in hourly
    assert "ReadSchema: struct<time:int,td_path:string>" in hourly

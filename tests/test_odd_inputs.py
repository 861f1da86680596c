"""Inputs at the edge of what the jobs promise: one file, no rows, line feeds in ids and URLs, odd JSON."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.functions.columns import is_valid_int_id, referrer_host
from shoplens.plans import names, ratings, recommend
from shoplens.plans.regression import MODEL_COLUMNS, json_fields_as_numbers


def test_one_yearly_file_has_no_missing_years(spark, sf0001, tmp_path):
    files = spark.read.parquet(f"{sf0001}/name_files.parquet").where("file_name = 'yob1880.txt'")
    files.write.parquet(f"{tmp_path}/name_files.parquet")
    assert names.missing_name_years_job(spark, str(tmp_path)).count() == 0


def test_empty_reviews_count_zero(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/reviews.parquet").limit(0).write.parquet(f"{tmp_path}/reviews.parquet")
    spark.read.parquet(f"{sf0001}/products.parquet").write.parquet(f"{tmp_path}/products.parquet")
    counts = {r["stage"]: r["row_count"] for r in ratings.count_rows_job(spark, str(tmp_path)).collect()}
    assert counts.pop("candidates") > 0 and set(counts.values()) == {0}
    assert {r["row_count"] for r in ratings.ratings_quality_report_job(spark, str(tmp_path)).collect()} == {0}


def test_line_feeds_in_ids_and_referrers(spark):
    row = spark.range(1).select(is_valid_int_id(F.lit("12\n")).alias("id"), is_valid_int_id(F.lit(" 12 ")).alias("good"),
                                referrer_host(F.lit("see\nhttp://Shop.example/x")).alias("host")).first()
    assert (row["id"], row["good"], row["host"]) == (False, True, "shop.example")


def test_only_finite_numbers_enter_the_regression(spark):
    texts = ["NaN", "Infinity", "5d", " 7.5 ", "1e2", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(*[F.col("t").alias(c) for c in MODEL_COLUMNS])
    assert [r[0] for r in json_fields_as_numbers(rows).collect()] == [None, None, None, 7.5, 100.0, None]


def test_a_stored_model_has_the_rank_asked_for(spark, sf0001, tmp_path):
    for rank in (5, 3):
        factors = recommend.als_fit_job(spark, sf0001, rank=rank, max_iter=1, model_dir=f"{tmp_path}/model")
        assert len(factors.first()["factor"]) == rank

"""Round trips of every source and sink, including the refusals."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.plans import regression
from shoplens.sinks import tables as sinks
from shoplens.sinks import versions
from shoplens.sources.tables import read_table


def fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="run-"), name)


def test_write_new_refuses_existing_table_and_keeps_it(spark):
    path = fresh("t")
    first = spark.createDataFrame([(1, 2, 3.0)], schemas.RECOMMENDATIONS)
    sinks.write_new(first, path)
    with pytest.raises(Exception):
        sinks.write_new(spark.createDataFrame([(9, 9, 9.0)], schemas.RECOMMENDATIONS), path)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(1, 2, 3.0)]


def test_replaced_table_holds_only_the_second_write(spark):
    path = fresh("t")
    assert versions.read_current(spark, path, schemas.RECOMMENDATIONS).count() == 0
    first = versions.replace(spark.createDataFrame([(1, 2, 3.0)], schemas.RECOMMENDATIONS), path)
    second = spark.createDataFrame([(4, 5, 6.0), (7, 8, 9.0)], schemas.RECOMMENDATIONS)
    for _ in range(11):
        stored = versions.replace(second, path)
    assert sorted(map(tuple, stored.collect())) == [(4, 5, 6.0), (7, 8, 9.0)]
    assert first.collect() == [(1, 2, 3.0)]  # readers of the old version keep their rows
    doubled = versions.replace(versions.read_current(spark, path, schemas.RECOMMENDATIONS).unionByName(second), path)
    assert doubled.count() == 4


def fails_midway(spark, schema):
    """Rows made up so that one of the tasks that write them fails."""
    return spark.range(0, 8, 1, 4).selectExpr("CAST(id AS INT) AS customer_id", "CAST(id AS INT) AS product_id",
                                              "CAST(IF(id = 7, raise_error('broken'), id) AS FLOAT) AS prediction").select(schema.fieldNames())


def test_failed_writes_leave_the_old_rows(spark):
    path, table = fresh("t"), f"fail_tests_{uuid.uuid4().hex[:10]}.t"
    old = spark.createDataFrame([(1, 2, 3.0)], schemas.RECOMMENDATIONS)
    versions.replace(old, path)
    sinks.create_typed_table(spark, table, schemas.RECOMMENDATIONS, tempfile.mkdtemp(prefix="run-"))
    sinks.insert_overwrite(old, table)
    for write, target in ((versions.replace, path), (sinks.insert_overwrite, table)):
        with pytest.raises(Exception, match="broken"):
            write(fails_midway(spark, schemas.RECOMMENDATIONS), target)
    assert versions.read_current(spark, path, schemas.RECOMMENDATIONS).collect() == spark.table(table).collect() == old.collect()


def test_typed_table_rerun_leaves_one_copy(spark, sf0001):
    table = f"natality_tests_{uuid.uuid4().hex[:10]}.regression_input"
    natality = read_table(spark, sf0001, "natality")
    base = tempfile.mkdtemp(prefix="run-")
    once = regression.extract_regression_input(spark, natality, table, base).count()
    twice = regression.extract_regression_input(spark, natality, table, base)
    assert twice.count() == once == regression.regression_input(natality).count()
    assert [f.name for f in twice.schema.fields] == [f.name for f in schemas.REGRESSION_INPUT.fields]


def test_insert_overwrite_binds_by_name(spark):
    table = f"bind_tests_{uuid.uuid4().hex[:10]}.t"
    sinks.create_typed_table(spark, table, schemas.RECOMMENDATIONS, tempfile.mkdtemp(prefix="run-"))
    shuffled = spark.createDataFrame([(1.5, 20, 10)], "prediction double, product_id int, customer_id int")
    out = sinks.insert_overwrite(shuffled, table).collect()
    assert [tuple(r) for r in out] == [(10, 20, 1.5)]


def test_staged_json_refuses_existing_folder_and_keeps_nan(spark):
    base = tempfile.mkdtemp(prefix="run-")
    when = dt.datetime(2024, 5, 6, 7, 8, 9)
    rows = spark.createDataFrame([(float("nan"), 20, 30, 40, 10, 9), (7.5, 21, 31, 39, 12, 8)], schemas.REGRESSION_INPUT)
    path = sinks.stage_json(rows, base, "natality", when)
    assert path.endswith("/natality-2024-05-06-07-08-09")
    back = spark.read.schema(schemas.REGRESSION_INPUT).json(path).collect()
    assert sorted(str(tuple(r)) for r in back) == sorted(str(tuple(r)) for r in rows.collect())
    with pytest.raises(Exception):
        sinks.stage_json(rows, base, "natality", when)


def test_staged_json_job_reads_back_input(spark, sf0001):
    back = regression.staged_json_export_job(spark, sf0001, base=tempfile.mkdtemp(prefix="run-"))
    want = regression.regression_input(read_table(spark, sf0001, "natality"))
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_json_export_text_is_unchanged(spark, sf0001):
    from shoplens.plans.regression import json_export_scan_job
    got = json_export_scan_job(spark, sf0001)
    assert got.exceptAll(read_table(spark, sf0001, "natality_json").select("record")).count() == 0
    assert got.columns == ["record"]
    assert got.filter(F.col("record").isNull()).count() == 0


def test_regression_job_keeps_residuals(spark, sf0001):
    target = tempfile.mkdtemp(prefix="run-") + "/residuals"
    report = {r.term: r.estimate for r in regression.regression_job(spark, sf0001, residuals_target=target).collect()}
    rows = spark.read.parquet(target)
    assert rows.count() == regression.staged_training_rows(read_table(spark, sf0001, "natality_json").select("record")).count()
    sums = rows.agg(F.sum(F.col("residual") * F.col("residual")).alias("res"),
                    (F.var_pop("weight_pounds") * F.count(F.lit(1))).alias("tot")).first()
    assert 1 - sums.res / sums.tot == pytest.approx(report["r2"], abs=1e-6)


def test_views_let_report_sql_run_as_spark_sql(spark, sf001):
    from shoplens.plans import recommend
    from shoplens.sources.tables import register_views
    assert {"reviews", "products", "prior_recs"} <= set(register_views(spark, sf001))
    report = spark.sql("""
        SELECT p.product_id, p.maker_id, p.spec_color, r.prediction
        FROM products p JOIN prior_recs r ON r.product_id = p.product_id
        WHERE r.customer_id = 101
        ORDER BY r.prediction DESC, p.product_id""").collect()
    job = recommend.recommendation_report_job(spark, sf001).orderBy("place").collect()
    assert [tuple(r) for r in report] == [(r.product_id, r.maker_id, r.spec_color, r.prediction) for r in job]


def test_quarantine_writes_both_tables_in_one_pass(spark, sf0001):
    from shoplens.plans import ratings
    target = tempfile.mkdtemp(prefix="run-") + "/validated"
    rows = ratings.quarantine_bad_reviews_job(spark, sf0001, target)
    passed = spark.read.parquet(f"{target}/outcome=passed")
    quarantined = spark.read.parquet(f"{target}/outcome=quarantined")
    assert passed.filter(F.col("reason").isNotNull()).count() == 0
    assert quarantined.filter(F.col("reason").isNull()).count() == 0
    assert passed.count() + quarantined.count() == rows.count() == read_table(spark, sf0001, "reviews").count()
    assert passed.select("review_id").distinct().count() == passed.count()
    reasons = {r.reason: r.rows for r in spark.read.parquet(f"{target}-reasons").collect()}
    assert reasons == {r.reason: r["count"] for r in quarantined.groupBy("reason").count().collect()}


def test_declared_schema_rejects_a_file_with_another_type(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame([("x", 1, 2)], "customer_id string, product_id int, recommend_level int") \
        .write.parquet(f"{folder}/prior_recs.parquet")
    with pytest.raises(Exception):
        read_table(spark, folder, "prior_recs").collect()

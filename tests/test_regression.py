"""Fits from sums per year against fitting each regression on its own rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.plans import regression
from shoplens.sources.tables import read_table


def test_left_out_years_equal_separate_fits(spark, sf001):
    rows = regression.training_rows_with(read_table(spark, sf001, "natality"), "year").toPandas()
    found = {r.year: r for r in regression.evaluate_regression_job(spark, sf001).collect()}
    assert set(found) == set(rows.year) and sum(r.births for r in found.values()) == len(rows)
    for year in (1995, 2001, 2008):
        own, rest = rows[rows.year == year], rows[rows.year != year]
        model, _ = regression.fit(spark.createDataFrame(rest))
        errors = own[regression.FEATURES].to_numpy() @ model.coefficients.toArray() + model.intercept - own.weight_pounds
        assert found[year].rmse_model == pytest.approx(float(np.sqrt((errors ** 2).mean())), rel=1e-9)
        mean_errors = own.weight_pounds - rest.weight_pounds.mean()
        assert found[year].rmse_mean == pytest.approx(float(np.sqrt((mean_errors ** 2).mean())), rel=1e-9)


def test_one_year_can_not_be_left_out(spark, sf0001, tmp_path):
    read_table(spark, sf0001, "natality").where("year = 2001").write.parquet(f"{tmp_path}/natality.parquet")
    assert regression.evaluate_regression_job(spark, str(tmp_path)).count() == 0


def test_constant_features_and_no_training_rows(spark, tmp_path):
    rows = [(2000, 1, None, True, 1, 5.0 + i % 3, 20 + i % 3, 99, 40, 10 * (i % 2), 9) for i in range(12)]
    rows += [(2001, 2, None, True, 1, None, None, None, None, None, None), (2001, 2, None, True, 1, float("nan"), 21, None, 1, None, 0)]
    table = spark.createDataFrame(rows, schemas.NATALITY)
    table.write.parquet(f"{tmp_path}/some/natality.parquet")
    table.where("year = 2001").write.parquet(f"{tmp_path}/none/natality.parquet")
    found = regression.predict_birth_weights_job(spark, f"{tmp_path}/some")
    unknown = found.where("year = 2001").orderBy(F.col("mother_age").asc_nulls_first()).collect()
    assert unknown[0].prediction == 6.0 and unknown[1].prediction == pytest.approx(6.0, abs=1e-6)
    assert [r.prediction for r in regression.predict_birth_weights_job(spark, f"{tmp_path}/none").collect()] == [None, None]

"""Birth-weight regression: extraction of complete records, the staged JSON export, and the ridge
fit with its coefficients, R² and residuals.

Label: weight_pounds. Features, in order: mother_age, father_age, gestation_weeks,
weight_gain_pounds, apgar_5min. A record is complete when all six are non-NULL; NaN is a value
(kept by the extraction, removed before fitting) and the code 99 for "unknown" is kept as given.
Regression outputs are reported to six decimals.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.models import ridge
from shoplens.operators import relational
from shoplens.operators.ordering import number_rows
from shoplens.session import scratch_dir
from shoplens.sinks import tables as sinks
from shoplens.sources import files
from shoplens.sources.tables import read_table

LABEL = schemas.REGRESSION_LABEL
FEATURES = schemas.REGRESSION_FEATURES
MODEL_COLUMNS = [LABEL] + FEATURES
DIGITS = 6

# The guard written as SQL over the registered view: four of the six columns.
FOUR_COLUMN_GUARD_SQL = (
    "SELECT * FROM natality WHERE weight_pounds IS NOT NULL AND mother_age IS NOT NULL "
    "AND father_age IS NOT NULL AND gestation_weeks IS NOT NULL"
)


def complete_records(natality: DataFrame) -> DataFrame:
    """Rows with all six model columns non-NULL; all columns kept."""
    return relational.filter_not_null(natality, MODEL_COLUMNS)


def regression_input(natality: DataFrame) -> DataFrame:
    """The six model columns of complete rows, in the declared layout."""
    return relational.conform_schema(complete_records(natality), schemas.REGRESSION_INPUT)


def training_rows(natality: DataFrame) -> DataFrame:
    """Complete rows whose label is a number (NaN removed): the rows the model is fitted on."""
    return regression_input(natality).filter(~F.isnan(F.col(LABEL)))


def training_rows_with(natality: DataFrame, column: str) -> DataFrame:
    """The rows the model is fitted on, with one more column of theirs."""
    return complete_records(natality).where(~F.isnan(F.col(LABEL))).select(column, *MODEL_COLUMNS)


def filter_not_null_job(spark: SparkSession, folder: str) -> DataFrame:
    """Birth records complete in all six regression columns."""
    return complete_records(read_table(spark, folder, "natality"))


def sql_on_view_job(spark: SparkSession, folder: str) -> DataFrame:
    """Register the birth records as view ``natality`` and run the four-column guard as SQL."""
    return relational.sql_on_view(spark, read_table(spark, folder, "natality"), "natality", FOUR_COLUMN_GUARD_SQL)


def assemble_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """(label, features) rows of complete records; features as an array of five doubles."""
    assembled = ridge.assemble_features(complete_records(read_table(spark, folder, "natality")), LABEL, FEATURES)
    return ridge.features_as_array(assembled)


def natality_null_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of the birth records: rows, NULLs, NaNs (float columns) and 99 codes (bigint
    columns), all from one aggregate pass."""
    natality = read_table(spark, folder, "natality")
    aggs = [F.count(F.lit(1)).alias("_total")]
    for field in natality.schema.fields:
        c = F.col(field.name)
        is_float = field.dataType.typeName() in ("double", "float")
        is_long = field.dataType.typeName() == "long"
        aggs += [
            F.sum(F.when(c.isNull(), 1).otherwise(0)).cast("bigint").alias(f"{field.name}__null"),
            (F.sum(F.when(F.isnan(c), 1).otherwise(0)) if is_float else F.lit(0))
            .cast("bigint").alias(f"{field.name}__nan"),
            (F.sum(F.when(c == 99, 1).otherwise(0)) if is_long else F.lit(0)).cast("bigint").alias(f"{field.name}__99"),
        ]
    one = natality.agg(*aggs)
    stacked = ", ".join(
        f"'{f.name}', `{f.name}__null`, `{f.name}__nan`, `{f.name}__99`" for f in natality.schema.fields)
    return one.selectExpr(
        f"stack({len(natality.schema.fields)}, {stacked}) as (column_name, null_rows, nan_rows, code_99_rows)",
        "_total as total_rows",
    ).select("column_name", F.col("total_rows").cast("bigint"),
             F.coalesce("null_rows", F.lit(0)).cast("bigint").alias("null_rows"),
             F.coalesce("nan_rows", F.lit(0)).cast("bigint").alias("nan_rows"),
             F.coalesce("code_99_rows", F.lit(0)).cast("bigint").alias("code_99_rows"))


def extract_regression_input(spark: SparkSession, natality: DataFrame, table: str,
                             location: str | None = None) -> DataFrame:
    """Create the namespace and typed table if absent, then replace the table's rows with the
    complete records' six columns. Returns the table once written; reruns leave one copy."""
    sinks.create_typed_table(spark, table, schemas.REGRESSION_INPUT, location)
    return sinks.insert_overwrite(regression_input(natality), table)


def _fresh_namespace(spark: SparkSession, name: str) -> tuple[str, str]:
    location = scratch_dir(spark, name)
    namespace = "natality_" + location.rsplit("-", 1)[-1]
    return namespace, location


def extract_regression_input_job(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Materialise the regression input table (complete rows, six columns)."""
    location = None
    if table is None:
        namespace, location = _fresh_namespace(spark, "catalog")
        table = f"{namespace}.regression_input"
    return extract_regression_input(spark, read_table(spark, folder, "natality"), table, location)


def query_to_table_job(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Run the extraction query into its destination twice; the table holds one copy."""
    location = None
    if table is None:
        namespace, location = _fresh_namespace(spark, "catalog")
        table = f"{namespace}.regression_input"
    natality = read_table(spark, folder, "natality")
    extract_regression_input(spark, natality, table, location)
    return extract_regression_input(spark, natality, table, location)


def staged_json_export_job(spark: SparkSession, folder: str, run_time: dt.datetime | None = None,
                           base: str | None = None) -> DataFrame:
    """Stage the regression input as JSON lines under ``<base>/natality-<run time>`` and read it
    back with the declared types. An existing folder of that name fails the job."""
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    base = base or scratch_dir(spark, "staging")
    path = sinks.stage_json(regression_input(read_table(spark, folder, "natality")), base, "natality", run_time)
    return spark.read.schema(schemas.REGRESSION_INPUT).json(path)


def fit(training: DataFrame):
    """Assemble and fit; returns (model, assembled rows)."""
    assembled = ridge.assemble_features(training, LABEL, FEATURES, keep=MODEL_COLUMNS)
    return ridge.fit_ridge(assembled), assembled


def ridge_fit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients and intercept of the birth-weight ridge regression."""
    model, _ = fit(training_rows(read_table(spark, folder, "natality")))
    return ridge.coefficient_rows(spark, model, FEATURES, DIGITS)


def ridge_r2_job(spark: SparkSession, folder: str) -> DataFrame:
    """R² of the regression on its own training rows."""
    model, assembled = fit(training_rows(read_table(spark, folder, "natality")))
    return ridge.r2_frame(model, assembled).select(F.round("r2", DIGITS).alias("r2"))


def ridge_residuals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each training row with its fitted value and residual."""
    model, assembled = fit(training_rows(read_table(spark, folder, "natality")))
    scored = ridge.with_predictions(model, assembled)
    return scored.select(*MODEL_COLUMNS, F.round("prediction", DIGITS).alias("prediction"),
                         F.round("residual", DIGITS).alias("residual"))


def json_fields_as_numbers(parsed: DataFrame) -> DataFrame:
    """Cast the parsed text fields to the model types by name; quoted numbers count as numbers,
    anything that is not a finite decimal number ("NaN", "5d") becomes NULL."""
    number = r"\A\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*\z"
    return parsed.select(*[F.when(F.col(c).rlike(number), F.col(c).try_cast("double")).alias(c) for c in MODEL_COLUMNS])


def staged_training_rows(records: DataFrame) -> DataFrame:
    """Complete, numeric rows parsed from staged JSON records."""
    parsed = files.parse_json_records(records, MODEL_COLUMNS)
    numeric = relational.filter_not_null(json_fields_as_numbers(parsed), MODEL_COLUMNS)
    return numeric.filter(~F.isnan(F.col(LABEL)))


def regression_report(spark: SparkSession, records: DataFrame, residuals_target: str) -> DataFrame:
    """Fit on staged records; (term, estimate) rows for the features, 'intercept' and 'r2'.
    The records are parsed once, into a table of training rows. Those rows with their prediction and
    residual are stored at ``residuals_target``, where R² is taken from."""
    training = sinks.write_new(staged_training_rows(records), scratch_dir(spark, "regression-training"))
    model, assembled = fit(training)
    scored = sinks.write_new(ridge.with_predictions(model, assembled).select(*MODEL_COLUMNS, "prediction", "residual"), residuals_target)
    coefs = ridge.coefficient_rows(spark, model, FEATURES, DIGITS)
    r2 = ridge.r2_of(scored, LABEL).select(F.lit("r2").alias("term"), F.round("r2", DIGITS).alias("estimate"))
    return coefs.unionByName(r2)


def regression_job(spark: SparkSession, folder: str, residuals_target: str | None = None) -> DataFrame:
    """The regression from the staged JSON export: read the records (shard and offset dropped),
    parse by field name, drop incomplete rows, fit, report coefficients, intercept and R², and
    keep the training rows with their residuals in a table."""
    records = read_table(spark, folder, "natality_json").select("record")
    return regression_report(spark, records, residuals_target or scratch_dir(spark, "regression-residuals"))


def json_export_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """The staged export as one record text per row, shard and offset dropped."""
    return read_table(spark, folder, "natality_json").select("record")


def json_infer_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staged records parsed into text columns by field name, malformed records set aside."""
    return files.parse_json_records(read_table(spark, folder, "natality_json"), MODEL_COLUMNS)


def sort_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw staged records numbered in ascending text order."""
    records = read_table(spark, folder, "natality_json").select("record")
    return number_rows(records, [F.col("record")], "place")


def weight_by_gestation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Birth weight per completed gestation week over the regression's training rows (the code 99
    kept as its own group): births, mean and population standard deviation of the weight, to six
    decimals. Shows how the strongest feature relates to the label before fitting."""
    rows = training_rows(read_table(spark, folder, "natality"))
    return rows.groupBy("gestation_weeks").agg(
        F.count(F.lit(1)).alias("births"), F.round(F.avg(LABEL), DIGITS).alias("avg_weight"),
        F.round(F.stddev_pop(LABEL), DIGITS).alias("sd_weight"))


def evaluate_regression_job(spark: SparkSession, folder: str) -> DataFrame:
    """How well does the regression predict the births of each year when fitted on all other years, against
    predicting the mean weight? One pass over the records serves all fits: the moments of the other years are
    those of all years less the year's own. No rows if there is only one year."""
    years = ridge.moments(training_rows_with(read_table(spark, folder, "natality"), "year"), LABEL, FEATURES, "year")
    rows = []
    for year, own in years.items():
        others = [moments for other, moments in years.items() if other != year]
        if others:
            rest = reduce(ridge.Moments.__add__, others)
            mean_only = np.array([rest.mean_label(), *[0.0] * len(FEATURES)])
            rows.append((year, int(own.rows), own.rmse(rest.coefficients()), own.rmse(mean_only)))
    return spark.createDataFrame(rows, "year bigint, births bigint, rmse_model double, rmse_mean double")


def predict_birth_weights_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every birth record with a predicted weight, from the regression on the features that the record has.

    The moments of the training rows give the fit for each set of known features without another pass, and a
    record looks up the coefficients of its own set. The prediction is null only if there are no training rows."""
    natality = read_table(spark, folder, "natality")
    found = ridge.moments(training_rows(natality).withColumn("part", F.lit(0)), LABEL, FEATURES, "part")
    fits = [found[0].coefficients(known=[at for at in range(len(FEATURES)) if known >> at & 1]).tolist()
            for known in range(1 << len(FEATURES))] if found else []
    known = sum((F.when(F.col(name).isNotNull(), 1 << at).otherwise(0) for at, name in enumerate(FEATURES)), F.lit(0))
    fit = F.get(F.array(*[F.array(*map(F.lit, values)) for values in fits]).cast("array<array<double>>"), known)
    terms = [fit[0], *[F.coalesce(F.col(name), F.lit(0)) * fit[at] for at, name in enumerate(FEATURES, 1)]]
    return natality.select("year", "month", *MODEL_COLUMNS, F.round(sum(terms[1:], terms[0]), DIGITS).alias("prediction"))

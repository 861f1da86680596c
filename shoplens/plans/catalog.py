"""Typed tables in the Spark catalog: the declared layouts of the shop's tables, created in a
namespace if absent and filled from the source tables, then described from the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.plans import ratings as rp
from shoplens.plans import regression
from shoplens.session import scratch_dir
from shoplens.sinks import tables as sinks
from shoplens.sources.tables import read_table

DECLARED = {
    "ratings": schemas.RATINGS,
    "recommendations": schemas.RECOMMENDATIONS,
    "recommendations_text_ids": schemas.RECOMMENDATIONS_TEXT_IDS,
    "regression_input": schemas.REGRESSION_INPUT,
    "browsing_history": schemas.PLAIN_BROWSING_HISTORY,
    "user_browsing_history": schemas.BROWSING_HISTORY,
}


def fill_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The rows each declared table is filled with; the click-log tables are created empty (the
    raw log breaks their length rules, see ``plans.browsing.store_browsing_checked``)."""
    reviews = read_table(spark, folder, "reviews")
    prior = read_table(spark, folder, "prior_recs")
    return {
        "ratings": rp.clean_ratings(reviews).filter(F.col("recommend_level").isNotNull()),
        "recommendations": prior,
        "recommendations_text_ids": prior,
        "regression_input": regression.regression_input(read_table(spark, folder, "natality")),
    }


def describe(spark: SparkSession, namespace: str, counts: dict[str, int]) -> DataFrame:
    """(table_name, position, column_name, data_type, rows) as the catalog reports them."""
    rows = []
    for name in DECLARED:
        table = f"{namespace}.{name}"
        for pos, col in enumerate(spark.catalog.listColumns(table), start=1):
            rows.append((name, pos, col.name, col.dataType, counts[name]))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, rows bigint")


def create_typed_table_job(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Create the namespace and the declared tables if absent, replace the rows of those with a
    source (bound by column name), and describe the result from the catalog."""
    location = None
    if namespace is None:
        location = scratch_dir(spark, "catalog")
        namespace = "shop_" + location.rsplit("-", 1)[-1]
    counts = {}
    fills = fill_sources(spark, folder)
    for name, schema in DECLARED.items():
        table = f"{namespace}.{name}"
        sinks.create_typed_table(spark, table, schema, location)
        stored = sinks.insert_overwrite(fills[name], table) if name in fills else spark.table(table)
        counts[name] = stored.count()
    return describe(spark, namespace, counts)

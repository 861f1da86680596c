"""Baby-name jobs over raw lines of yearly ``yobYYYY.txt`` files: parsing, totals per year and
sex, most given names, and years without a file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.ordering import top_k_per_group
from shoplens.sources.files import parse_name_lines
from shoplens.sources.tables import read_table


def names(spark: SparkSession, folder: str) -> DataFrame:
    return parse_name_lines(read_table(spark, folder, "name_files"))


def yearly_files_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """(name, sex, births, year) rows from the yearly files' lines."""
    return names(spark, folder)


def name_totals_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total births and distinct names per (year, sex)."""
    return names(spark, folder).groupBy("year", "sex").agg(
        F.sum("births").cast("bigint").alias("births"), F.countDistinct("name").alias("names"))


def top_names_per_year_job(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k most given names per (year, sex); ties to the name first in code-point order."""
    ranked = top_k_per_group(names(spark, folder), k, ["year", "sex"],
                             [F.desc("births"), F.asc("name")], "name_rank")
    return ranked.select("year", "sex", F.col("name_rank").cast("int"), "name", "births")


def missing_name_years_job(spark: SparkSession, folder: str) -> DataFrame:
    """Years strictly between the first and last file year that have no file."""
    years = (read_table(spark, folder, "name_files")
             .select(F.regexp_extract("file_name", r"yob(\d{4})\.txt", 1).alias("y"))
             .filter(F.col("y") != "").select(F.col("y").cast("int").alias("year")).distinct())
    # Year numbers are bounded (a few hundred), so generating the full range is cheap.
    span = years.agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    every = span.select(F.explode(F.sequence("lo", "hi")).alias("year")).filter(
        F.col("year").isNotNull())
    return every.join(years, "year", "left_anti").select(F.col("year").cast("int"))

"""Line de-duplication: remove lines that many sites repeat, such as menus, notices and disclaimers.

A line's spread is the number of distinct sites (``source``) that carry it. HyperLogLog sketches,
merged by aggregation, estimate it for every line; only lines whose estimate lies near the threshold
get an exact distinct count. Everything here is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.corpus import read_table, stored, with_id_hint

#: A line on at least this many distinct sites is boilerplate.
LEAST_SITES = 5
#: Log2 of the sketch's registers; its standard error is 1.04 / sqrt(2 ** LG_REGISTERS), here 6.5 %.
LG_REGISTERS = 8
#: Estimates within this share of the threshold are counted exactly: five standard errors.
NEAR = 0.33


def _trimmed(line: Column) -> Column:
    """The line without surrounding ASCII white space, carriage returns and tabs included."""
    return F.btrim(line, F.lit(" \t\r\v\f\n"))


def _line_key(line: Column) -> Column:
    return F.xxhash64(_trimmed(line))


def site_lines(docs: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """(line_key, first_id): the lines on at least ``least_sites`` sites, and the smallest doc_id with each.

    Lines are compared without surrounding white space; blank lines never count. A document without a
    source adds to no line's spread.
    """
    lines = stored(
        docs.where("doc_id IS NOT NULL").select(
            F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("source").alias("site"),
            F.col("source").isNotNull().alias("has_site"), F.explode(F.split("text", "\n")).alias("line"))
        .where(_trimmed(F.col("line")) != "")
        .groupBy(_line_key(F.col("line")).alias("line_key"), F.when(F.col("has_site"), F.col("site")).alias("site"))
        .agg(F.min("doc_id").alias("first_id")), "site-lines")
    spread = lines.groupBy("line_key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LG_REGISTERS))).alias("sites"),
        F.min("first_id").alias("first_id"))
    spread = stored(spread.where(F.col("sites") >= least_sites * (1 - NEAR)), "line-spread")
    near = spread.where(F.col("sites") <= least_sites * (1 + NEAR))
    exact = (lines.join(near.select("line_key"), "line_key", "left_semi")
             .groupBy("line_key").agg(F.countDistinct("site").alias("exact_sites"))
             .where(F.col("exact_sites") >= least_sites))
    return (spread.where(F.col("sites") > least_sites * (1 + NEAR)).select("line_key", "first_id")
            .unionByName(near.join(exact, "line_key").select("line_key", "first_id")))


def removed_lines(docs: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """(doc_id, line_keys): the lines that each document loses. The document with the smallest doc_id
    keeps its copy of a line, so no wording vanishes from the corpus."""
    known = site_lines(docs, least_sites)
    lines = (docs.where("doc_id IS NOT NULL")
             .select(F.col("doc_id").cast("long").alias("doc_id"), F.explode(F.split("text", "\n")).alias("line"))
             .select("doc_id", _line_key(F.col("line")).alias("line_key")))
    return (lines.join(known, "line_key").where("doc_id <> first_id")
            .groupBy("doc_id").agg(F.collect_set("line_key").alias("line_keys")))


def without_site_lines(docs: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """The documents, with all their columns, without the lines that many sites repeat.

    Adds the columns lines_removed and lines_kept, in place of any of these names. Null and empty texts stay as they are, repeated
    rows are cleaned alike, rows without doc_id are returned unchanged, and an empty table gives no rows.
    """
    docs = docs.drop("lines_removed", "lines_kept")
    removed = stored(removed_lines(docs, least_sites), "removed-lines")
    rows = with_id_hint(docs.select("doc_id", F.struct("*").alias("row")), removed)
    clear = rows.where("NOT listed_maybe").select("row", F.lit(None).cast("array<bigint>").alias("line_keys"))
    marked = (rows.where("listed_maybe").withColumn("doc_id", F.col("doc_id").cast("long"))
              .join(removed.hint("merge"), "doc_id", "left").select("row", "line_keys"))  # the same way at every size
    lines = F.split("row.text", "\n")
    kept = F.filter(lines, lambda line: (_trimmed(line) == "") | ~F.array_contains("line_keys", _line_key(line)))
    cleaned = clear.unionByName(marked).select(
        "row", F.when(F.col("line_keys").isNull(), lines).otherwise(kept).alias("kept_lines"))
    return cleaned.select(
        F.col("row").withField("text", F.array_join("kept_lines", "\n")).alias("row"),
        F.coalesce(F.size(lines) - F.size("kept_lines"), F.lit(0)).alias("lines_removed"),
        F.coalesce(F.size("kept_lines"), F.lit(0)).alias("lines_kept")).select("row.*", "lines_removed", "lines_kept")


def cleaned_documents(docs: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """The documents with cleaned texts and the columns they had; n_chars, if there, follows the text.
    Documents that lose their last words go, as all they said stands in others."""
    cleaned = without_site_lines(docs.select("doc_id", "source", "text", F.struct("*").alias("document")), least_sites)
    left = cleaned.where((F.col("lines_removed") == 0) | (_trimmed(F.col("text")) != ""))
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(document.alias("document")).select("document.*")


def site_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without the lines that many sites repeat, and how many lines went."""
    return without_site_lines(read_table(spark, folder, "documents").select("doc_id", "source", "text"))

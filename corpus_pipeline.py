"""From raw documents to training tokens, in five stages.

Each stage reads what the one before kept, and its result is written before the next one starts. Given a
folder for these results, a run goes on after the last stage that an earlier run there has finished.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.benchmark_leaks import clean_documents
from shoplens.llm.byte_bpe import RANK_FILE, encode_documents
from shoplens.llm.corpus import read_table, stored
from shoplens.llm.near_copies import without_near_copies
from shoplens.llm.quality import good_documents
from shoplens.llm.site_lines import cleaned_documents
from shoplens.sinks import versions


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk and abusive documents."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that many sites repeat."""
    return cleaned_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with passages of the benchmark."""
    return clean_documents(docs, read_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the remaining texts, with the rank file in the folder that TOKENIZER_DIR names."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


STAGES = [
    ("quality", keep_good),
    ("site lines", drop_site_lines),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """(doc_id, token_ids) of every document that the stages keep. ``work_dir``, a folder of its own for each state
    of the input tables, holds the results of finished stages; without it they go to a new scratch folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        name = name.replace(" ", "-")
        if not work_dir:
            docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
            continue
        path = f"{work_dir}/{name}"
        if not versions.current_folders(spark, path):
            versions.replace(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(*[f"{path}/{folder}" for folder in versions.current_folders(spark, path)])
    return docs

"""Benchmark decontamination: find and remove benchmark passages in training documents.

The benchmark's windows of ten words form a hash set that is broadcast, in parts of bounded size if it is
large. Each document's windows are probed against it where they are read, and a hit is verified by comparing the
words themselves. Only hits are shuffled. Everything here is DataFrame operations.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.corpus import read_table

#: Consecutive words in a window.
WINDOW = 10
#: Windows that are broadcast at once (some 200 bytes each).
BROADCAST_WINDOWS = 200_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words of a text: runs of ASCII letters and digits and non-ASCII characters. Null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), "")


def folded_words_of(text: Column) -> Column:
    """The same words with A-Z in lower case; other letters stay as they are."""
    return words_of(F.translate(text, _UPPER, _LOWER))


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """(item_id, item_words): each window of each item; an item of fewer words is one window."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), folded_words_of(F.col("text")).alias("words"))
    return (items.where(F.size("words") > 0)
            .select("item_id", "words", F.explode(F.sequence(
                F.lit(1), F.greatest(F.lit(1), F.size("words") - window + 1))).alias("start"))
            .select("item_id", F.slice("words", F.col("start"), window).alias("item_words")).distinct())


def _word_key(word: Column) -> Column:
    return F.xxhash64(word)


def _key_of(word_keys: Column) -> Column:
    return F.xxhash64(word_keys)


def leaked_windows(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, start, length, item_ids): each place in a document where a benchmark window occurs."""
    windows = (_benchmark_windows(benchmark, window).groupBy("item_words")
               .agg(F.collect_set("item_id").alias("item_ids"))
               .withColumn("item_key", _key_of(F.transform("item_words", _word_key))))
    sizes = [(row["length"], row["count"]) for row in
             windows.groupBy(F.size("item_words").alias("length")).count().collect()]  # one row for each length up to the window
    parts = max(1, -(-sum(count for _, count in sizes) // BROADCAST_WINDOWS))
    words = (docs.where("doc_id IS NOT NULL")
             .select(F.col("doc_id").cast("long").alias("doc_id"), folded_words_of(F.col("text")).alias("words"))
             .select("doc_id", "words", F.transform("words", _word_key).alias("keys")))
    found = None
    for length, part in product(sorted(length for length, _ in sizes) or [window], range(parts)):
        known = windows if parts == 1 else windows.where(F.pmod("item_key", F.lit(parts)) == part)
        starts = F.when(F.size("keys") >= length, F.sequence(F.lit(1), F.size("keys") - length + 1))
        hits = (words.select("doc_id", "words", "keys", F.explode(starts).alias("start"))
                .join(F.broadcast(known), (_key_of(F.slice("keys", F.col("start"), length)) == F.col("item_key"))
                      # "between" rather than "=": only hits of the key need their words compared.
                      & F.slice("words", F.col("start"), length).between(F.col("item_words"), F.col("item_words")))
                .select("doc_id", "start", F.lit(length).alias("length"), "item_ids"))
        found = hits if found is None else found.unionByName(hits)
    return found


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: doc_id, n_words, the positions of its words inside benchmark windows (hit_words,
    from 1) and the benchmark items found (item_ids, sorted as strings).

    Null texts have no words. Benchmark rows without words match nothing; those without item_id mark
    words but name no item. Repeated benchmark rows change nothing, and a repeated document row gives
    repeated results. Either table may be empty.
    """
    hits = leaked_windows(docs, benchmark, window).groupBy("doc_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(
            F.sequence("start", F.col("start") + F.col("length") - 1))))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"))
    counted = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("hit_words", F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def clean_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark window."""
    leaks = leaked_windows(docs, benchmark, window).select(F.col("doc_id").alias("leaked_id")).distinct()
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(leaks, F.col("row.doc_id") == F.col("leaked_id"), "left_anti").select("row.*")


def benchmark_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how many of their words, and of which items?"""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))

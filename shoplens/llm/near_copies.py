"""Near-duplicate documents by MinHash with tensored banding.

A document gets two small collections of hashes, each hash made of four minimum values over its word
shingles. Every pair of a hash from the first collection and one from the second is the key of a table,
so 2 x 24 hashes serve 576 tables. Documents that share a key are candidates, and candidates are
confirmed by the true overlap of their full shingle sets. At a similarity of 0.8, two documents meet
in some table with a probability of 99.999 %. Documents that merely share a passage seldom meet: at a
similarity of 0.3, about one pair in thirty does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.components import components
from shoplens.llm.corpus import (WordKeys, discard, matching, read_table, stored, text_batches, texts_of, window_keys,
                                 with_id_hint, without_rows)

#: Words in a shingle, and the least similarity of near copies in percent.
SHINGLE_WORDS, LEAST_PERCENT = 5, 80
#: Hashes in each collection, and minimum values in a hash.
HASHES, MINIMA = 24, 4
#: Two documents of the least similarity share 20 of their 48 hashes on average, and fewer than this number less than
#: once in a million times; such pairs are not compared in full.
LEAST_SHARED = 5
#: A shingle is common if more than this share of the documents with the same head have it. This only affects speed.
COMMON_SHARE = 0.1

_FACTORS = np.random.default_rng(11).integers(0, 1 << 31, (2 * HASHES * MINIMA, 2), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_set(text: bytes, words: WordKeys, size: int) -> np.ndarray:
    """Sorted keys of the distinct shingles; a text of fewer words is one shingle, one without words has none."""
    keys = words.of(text.lower().split())
    return np.unique(window_keys(keys, min(size, len(keys)) or 1))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The minimum of the set under each of the hash functions."""
    found = np.full(len(_FACTORS), ~np.uint32(0))
    short = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)
    for start in range(0, len(short), 1024):
        hashed = short[start:start + 1024] * _FACTORS[:, :1] + _FACTORS[:, 1:]
        np.minimum(found, hashed.min(axis=1), out=found)
    return found


def _lists(values: np.ndarray, rows: int) -> pa.ListArray:
    """The values dealt evenly to so many lists."""
    return pa.ListArray.from_arrays(pa.array(np.linspace(0, len(values), rows + 1).astype(np.int32)), pa.array(values))


def _signatures(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordKeys()
        for batch, texts in text_batches(batches):
            counts, sets, values = [], [], np.zeros((len(texts), len(_FACTORS)), np.uint32)
            for at, text in enumerate(texts):
                shingles = shingle_set(text, words, size)
                counts.append(len(shingles))
                sets.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                values[at] = minima(shingles)
            groups = values.reshape(-1, MINIMA).astype(np.uint64)
            hashes = np.tile(np.arange(2 * HASHES, dtype=np.uint64), len(texts))  # equal only in the same place
            for one in groups.T:
                hashes = (hashes ^ (hashes >> np.uint64(29)) ^ one) * np.uint64(0x9E3779B97F4A7C15)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(counts, pa.int64()), pa.array(sets, pa.binary()),
                _lists((hashes >> np.uint64(32)).astype(np.uint32).view(np.int32), len(texts))],
                ["doc_id", "n_shingles", "set_key", "hashes"])
    return sign


def _buckets(nodes: DataFrame) -> DataFrame:
    """(doc_id, score, bucket): the tables' keys that at least two documents share. A key needs both its hashes to be
    shared, so hashes that only one document has are dropped before keys are formed. The score is the number of keys
    that are left: most for an original of many copies."""
    halves = nodes.select("doc_id", F.posexplode("hashes").alias("at", "hash"))
    shared = halves.join(halves.groupBy("at", "hash").count().where("count > 1").drop("count"), ["at", "hash"])
    hashes = stored(shared.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("at") < HASHES, F.struct("at", "hash"))).alias("ones"),
        F.collect_list(F.when(F.col("at") >= HASHES, F.struct("at", "hash"))).alias("others")), "hashes", grows=True)
    keys = (hashes.select("doc_id", (F.size("ones") * F.size("others")).alias("score"), "others", F.explode("ones").alias("one"))
            .select("doc_id", "score", "one", F.explode("others").alias("other"))
            .select("doc_id", "score", F.xxhash64("one", "other").alias("bucket")))
    buckets = stored(keys.join(keys.groupBy("bucket").count().where("count > 1").drop("count"), "bucket"), "buckets", grows=True)
    discard(hashes)
    return buckets


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The (a, b) pairs whose full shingle sets overlap enough."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, last, one = WordKeys(), None, None
        for rows in batches:
            similar = []
            for a, text, other_text in zip(rows["a"], rows["text"], rows["other_text"]):
                if a != last:
                    last, one = a, shingle_set(text.encode(), words, size)
                other = shingle_set(other_text.encode(), words, size)
                both = len(np.intersect1d(one, other, assume_unique=True))
                similar.append(100 * both >= percent * (len(one) + len(other) - both))
            yield rows.loc[similar, ["a", "b"]]

    others = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other_text"))
    return (pairs.join(others, "b").join(texts.withColumnRenamed("doc_id", "a"), "a")
            .select("a", "b", "text", "other_text").mapInPandas(compare, "a long, b long"))


def _beside_heads(heads: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """For (doc_id, head) rows: how many shingles each document has, how many of them its head has too, the keys of
    the others, and whether the two are similar enough."""
    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, last, one = WordKeys(), None, None
        for rows in batches:
            found = []
            for head, head_text, text in zip(rows["head"], rows["head_text"], rows["text"]):
                if head != last:
                    last, one = head, shingle_set(head_text.encode(), words, size)
                own = shingle_set(text.encode(), words, size)
                extra = np.setdiff1d(own, one, assume_unique=True)
                both = len(own) - len(extra)
                found.append((len(own), both, extra.view(np.int64), 100 * both >= percent * (len(one) + len(extra))))
            yield pd.concat([rows[["doc_id", "head"]].reset_index(drop=True),
                             pd.DataFrame(found, columns=["n_shingles", "in_head", "extra", "linked"])], axis=1)

    head_texts = texts.select(F.col("doc_id").alias("head"), F.col("text").alias("head_text"))
    return (heads.join(texts, "doc_id").join(head_texts, "head").select("doc_id", "head", "text", "head_text")
            .mapInPandas(part, "doc_id long, head long, n_shingles long, in_head long, extra array<long>, linked boolean"))


def _open(rows: DataFrame) -> DataFrame:
    """The rows of buckets whose documents are not all in one group."""
    mixed = rows.groupBy("bucket").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least <> most")
    return rows.join(mixed.select("bucket"), "bucket")


def _likely(rows: DataFrame, percent: int, condition: Column) -> DataFrame:
    """The (a, b) pairs of documents in one bucket but different groups that may be similar enough."""
    one, other = rows.alias("one"), rows.alias("other")
    return one.join(other, (F.col("one.bucket") == F.col("other.bucket")) & (F.col("one.doc_id") < F.col("other.doc_id"))
                    & (F.col("one.group") != F.col("other.group"))
                    & (F.least("one.n_shingles", "other.n_shingles") * 100 >= F.greatest("one.n_shingles", "other.n_shingles") * percent)
                    & condition).select(F.col("one.doc_id").alias("a"), F.col("other.doc_id").alias("b"))


def near_copies(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """Groups of near copies, one row per document: doc_id, n_shingles, component_id, kept.

    Two documents are linked if their sets of ``size``-word shingles (A-Z in lower case, words cut at ASCII
    blanks) have at least ``percent`` % of their union in common. component_id is the smallest doc_id that
    links lead to; that document is kept. Null and empty texts have no shingles and no links. Repeated rows
    are returned as often as they occur, rows without doc_id are left out, an empty table gives no rows. If a doc_id
    has several texts, it isn't defined which of them its links come from.

    Equal sets are one node. Every document is first compared with one other only, its head: that with the most
    keys in its buckets, as an original has among its copies. Then the pairs left in different groups that share a
    hash of either collection are compared, if their hashes allow enough overlap.
    The shingles of a head and those common among the documents that have this head are its core. Two such
    documents are compared only if they share a shingle outside the core, or if each has enough in common with
    the core: otherwise they can't have enough in common with one another. So the many distant versions of one
    original are not compared with each other.
    """
    texts = texts_of(docs)
    signed = stored(texts.mapInArrow(
        _signatures(size), "doc_id long, n_shingles long, set_key binary, hashes array<int>"), "signatures", grows=True)
    nodes = stored(signed.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("hashes").alias("hashes")), "sets", grows=True)  # equal sets have equal hashes
    buckets = _buckets(nodes)

    heads = (buckets.join(buckets.groupBy("bucket").agg(F.max(F.struct("score", "doc_id")).alias("head")), "bucket")
             .groupBy("doc_id").agg(F.max("head").getField("doc_id").alias("head")))
    heads = stored(heads, "heads", grows=True)
    candidates = stored(matching(texts, heads.select("doc_id")).dropDuplicates(["doc_id"]), "candidates", grows=True)
    beside = stored(_beside_heads(heads, candidates, size, percent), "beside-heads", grows=True)
    stars = beside.where("linked AND doc_id <> head").select(F.col("head").alias("a"), F.col("doc_id").alias("b"))
    further = stars.select(F.col("b").alias("over"), F.col("a").alias("top"))
    groups = stars.join(further, F.col("a") == F.col("over"), "left").select(
        F.col("b").alias("doc_id"), F.coalesce("top", "a").alias("group"))

    extra = beside.select("doc_id", "head", F.explode("extra").alias("shingle"))
    spread = (extra.groupBy("head", "shingle").agg(F.count("*").alias("n")).where("n > 1")
              .join(beside.groupBy("head").agg(F.count("*").alias("followers")), "head")
              .select("head", "shingle", (F.col("n") > F.col("followers") * COMMON_SHARE).alias("common")))
    extra = stored(extra.join(spread, ["head", "shingle"])
                   .select("doc_id", F.xxhash64("head", "shingle").alias("bucket"), "common"), "extra-shingles", grows=True)
    common = extra.where("common").groupBy("doc_id").agg(F.count("*").alias("n_common"))
    traits = stored(
        beside.join(common, "doc_id", "left").join(groups, "doc_id", "left").join(nodes.select("doc_id", "hashes"), "doc_id")
        .select("doc_id", "head", "n_shingles", (F.col("in_head") + F.coalesce("n_common", F.lit(0))).alias("in_core"),
                F.coalesce("group", "doc_id").alias("group"), "hashes"), "traits", grows=True)

    enough = F.least("one.in_core", "other.in_core") * (100 + percent) >= (F.col("one.n_shingles") + F.col("other.n_shingles")) * percent
    shared = F.size(F.array_intersect("one.hashes", "other.hashes")) >= LEAST_SHARED
    earlier = F.arrays_overlap(F.slice("one.hashes", 1, F.col("one.at")), F.slice("other.hashes", 1, F.col("one.at")))
    second_half = F.arrays_overlap(F.slice("one.hashes", HASHES + 1, HASHES), F.slice("other.hashes", HASHES + 1, HASHES))
    tables = traits.select("*", F.posexplode(F.slice("hashes", 1, HASHES)).alias("at", "hash"))
    in_tables = _open(tables.withColumn("bucket", F.xxhash64("at", "hash")).drop("hash"))
    in_extra = _open(extra.where("NOT common").drop("common").join(traits, "doc_id"))
    new = (F.col("one.head") != F.col("other.doc_id")) & (F.col("other.head") != F.col("one.doc_id"))  # not compared yet
    pairs = (_likely(in_tables, percent, new & ((F.col("one.head") != F.col("other.head")) | enough) & ~earlier & shared & second_half)
             .unionByName(_likely(in_extra, percent, new & shared)).distinct())
    pairs = stored(pairs, "pairs", grows=True)
    links = stored(stars.unionByName(_confirmed(pairs, candidates, size, percent)), "links", grows=True)
    discard(buckets, heads, candidates, beside, extra, traits, pairs)
    linked = components(links).withColumnRenamed("node", "set_id").hint("merge")
    return (signed.join(nodes.select("set_key", F.col("doc_id").alias("set_id")), "set_key", "left")
            .join(linked, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "set_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, less all but one of each group of near copies. Of rows that repeat
    both doc_id and text one stays; only rows whose doc_id may be repeated are shuffled for that."""
    found = stored(near_copies(docs).groupBy("doc_id").agg(F.min("kept").alias("kept"), F.count("*").alias("n")), "near-copies", grows=True)
    left = without_rows(docs, found.where("NOT kept"))
    hinted = with_id_hint(left.select("doc_id", "text", F.struct("*").alias("row")), found.where("kept AND n > 1"))
    repeated = F.col("listed_maybe") & F.col("doc_id").isNotNull()
    return (hinted.where(~repeated).select("row.*")
            .unionByName(hinted.where(repeated).dropDuplicates(["doc_id", "text"]).select("row.*")))


def near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of one another, by shingles of four words, and which of them stays?"""
    return near_copies(read_table(spark, folder, "documents"), size=4)

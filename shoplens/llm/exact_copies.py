"""Exact de-duplication of documents by content-defined chunk recipes.

Each text is cut where a rolling hash of its last 16 bytes says so, and is then described by the
ordered list of its chunks' identifiers. Two texts are equal exactly if these lists are, so only the
short lists are shuffled, never the texts. An identifier is a 64-bit key that has been verified
against the chunks' SHA-256 digests; documents with a key that two digests claim are compared by
the digests instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.corpus import read_table, stored, text_batches, texts_of

#: A cut needs this many zero bits of the rolling hash (2 KiB chunks on average) ...
CUT_BITS = 11
#: ... and this many bytes since the last cut.
LEAST_CHUNK = 256

_BYTE_CODES = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)


def cut_points(text: bytes) -> list[int]:
    """End offsets of the chunks of a text; equal content gives equal cuts. Empty text has none."""
    if len(text) <= LEAST_CHUNK:
        return [len(text)] if text else []
    rolling = _BYTE_CODES[np.frombuffer(text, np.uint8)]
    for width in (1, 2, 4, 8):  # doubles the number of bytes that each hash covers
        wider = rolling.copy()
        wider[width:] += rolling[:-width] << np.uint32(width)
        rolling = wider
    ends, last = [], 0
    for end in (np.flatnonzero(rolling >> np.uint32(32 - CUT_BITS) == 0) + 1).tolist():
        if end - last >= LEAST_CHUNK:
            ends.append(end)
            last = end
    if last < len(text):
        ends.append(len(text))
    return ends


def _recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_batches(batches):
        keys, digests = [], []
        for text in texts:
            start, own_keys, own_digests = 0, [], []
            for end in cut_points(text):
                chunk = text[start:end]
                own_keys.append(xxhash.xxh3_64_intdigest(chunk) - (1 << 63))
                own_digests.append(hashlib.sha256(chunk).digest())
                start = end
            keys.append(own_keys)
            digests.append(own_digests)
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
            pa.array(keys, pa.list_(pa.int64())), pa.array(digests, pa.list_(pa.binary()))],
            ["doc_id", "text_sha256", "chunk_keys", "chunk_digests"])


def exact_copies(docs: DataFrame) -> DataFrame:
    """Groups of documents with identical texts, one row per document.

    Returns doc_id, keep_id (the largest doc_id of the group, which stays), group_size, kept and
    text_sha256. Null texts count as empty, and empty texts are copies of each other. A row that is
    repeated with its doc_id counts, and is returned, as often as it occurs. An empty table gives no rows.
    """
    recipes = stored(texts_of(docs).mapInArrow(
        _recipes, "doc_id long, text_sha256 string, chunk_keys array<long>, chunk_digests array<binary>"),
        "chunk-recipes")
    chunks = recipes.select("doc_id", F.explode(F.arrays_zip("chunk_keys", "chunk_digests")).alias("chunk"))
    clashing = (chunks.groupBy(F.col("chunk.chunk_keys").alias("chunk_key"))
                .agg(F.min("chunk.chunk_digests").alias("least"), F.max("chunk.chunk_digests").alias("most"))
                .where("least <> most"))
    unclear = (chunks.join(clashing, F.col("chunk.chunk_keys") == F.col("chunk_key"), "left_semi")
               .select("doc_id").distinct().withColumn("unclear", F.lit(True)))
    lists = recipes.join(unclear, "doc_id", "left").select(
        "doc_id", "text_sha256", F.col("chunk_keys").alias("recipe"),
        F.when(F.col("unclear"), F.col("chunk_digests")).otherwise(F.array().cast("array<binary>")).alias("digests"))
    groups = lists.groupBy("recipe", "digests").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return lists.join(groups, ["recipe", "digests"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def exact_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies of another, and which one of each group stays?"""
    return exact_copies(read_table(spark, folder, "documents"))

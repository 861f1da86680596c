"""What the corpus operators share: reading documents, word keys, bounded id filters and stored steps."""

from __future__ import annotations

from collections.abc import Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import scratch_dir

#: An id filter holds at most this many rows of 64 bits, about 4 MB, however many ids it stands for.
FILTER_ROWS = 1 << 17

_STEP = 0x9E3779B97F4A7C15  # odd, so multiplying by it loses no bits


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def texts_of(docs: DataFrame) -> DataFrame:
    """The (doc_id, text) rows to judge. A null text counts as empty; a row without doc_id can't be
    referred to and is left out; other columns are ignored, whatever their names."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str, grows: bool = False) -> DataFrame:
    """Write an intermediate table to the shared scratch folder and read it back, so that later steps
    neither recompute it nor depend on the executors that made it.

    A table that ``grows`` with the corpus is shuffled when it is joined. Spark would judge it by the size of its
    compressed files, and might broadcast rows that take a hundred times as much memory once lists are exploded."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    if grows:
        table = table.hint("merge")
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` has made in this run, once nothing reads them any more."""
    for table in tables:
        path = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def with_id_hint(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Add the column ``listed_maybe``: false only if doc_id is surely not among ``ids``.

    The hint is a bitmap over hashed ids of a fixed size, so it can be broadcast at any scale; with
    very many ids it only becomes less selective. Callers confirm the rest by an exact join.
    """
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(FILTER_ROWS * 64))
    bits = (ids.select(slot.alias("slot"))
            .groupBy(F.shiftright("slot", 6).alias("filter_row"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 AS int)))").alias("filter_bits")))
    return (docs.withColumn("filter_slot", slot)
            .join(F.broadcast(bits), F.shiftright("filter_slot", 6) == F.col("filter_row"), "left")
            .withColumn("listed_maybe", F.expr(
                "coalesce(shiftright(filter_bits, cast(filter_slot & 63 AS int)) & 1L, 0L) = 1L"))
            .drop("filter_slot", "filter_row", "filter_bits"))


def matching(docs: DataFrame, details: DataFrame) -> DataFrame:
    """Inner join of (doc_id, text) rows to one detail row per doc_id; only texts that may match are shuffled."""
    likely = with_id_hint(docs, details).where("listed_maybe").drop("listed_maybe")
    return likely.join(details, "doc_id")


def without_rows(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose doc_id is not in ``ids``; only rows that may be
    listed are shuffled. Rows without doc_id stay."""
    hinted = with_id_hint(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row")), ids)
    unsure = hinted.where("listed_maybe").join(ids.select("doc_id"), "doc_id", "left_anti")
    return hinted.where("NOT listed_maybe").select("row.*").unionByName(unsure.select("row.*"))


class Recent(dict):
    """Values made on demand by ``make`` and remembered for the keys in recent use.

    There are two generations of up to LIMIT keys. When the young one is full it replaces the old one,
    and old keys that are asked for move back to it; so frequent keys stay and memory is bounded. Values of
    keys longer than LONGEST are made anew each time, so that few very long keys can't fill the memory either.
    """

    LIMIT = 250_000
    LONGEST = 256

    def __init__(self) -> None:
        super().__init__()
        self.old: dict = {}

    def make(self, key):
        raise NotImplementedError

    def __missing__(self, key):
        if len(key) > self.LONGEST:
            return self.make(key)
        value = self.old.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.LIMIT:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value


class WordKeys(Recent):
    """64-bit keys of words (bytes)."""

    def make(self, word: bytes) -> int:
        return xxhash.xxh3_64_intdigest(word)

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def window_keys(keys: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit key for each run of ``size`` consecutive words; empty if there are fewer words."""
    count = len(keys) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    mixed = np.zeros(count, np.uint64)
    for offset in range(size):
        mixed *= np.uint64(_STEP)
        mixed += keys[offset:offset + count]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def text_batches(batches: Iterator[pa.RecordBatch], most_bytes: int = 8 << 20) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into slices of about ``most_bytes`` of text, with the texts as UTF-8 bytes.
    A longer text makes a slice of its own."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index("text")).cast(pa.large_binary())
        ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
        first = 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
            yield batch.slice(first, last - first), column.slice(first, last - first).to_pylist()
            first = last

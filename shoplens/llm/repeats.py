"""Substring de-duplication: remove passages that an earlier document has word for word.

Every document's text is cut into non-overlapping blocks of 7 words, the anchors, which are indexed. All
rolling windows of 7 words probe that index. A repeat of 13 words or more always covers an anchor whole,
so it is never missed. Around the hits, windows of 13 words are compared in the same way with those of all
documents; joined together, they give the maximal exact repeats.

Keys are exchanged in arrays: one row for each task's slice of text and each range of keys. A slice sends
each key once, however many of its documents have it, so a passage that a third of the corpus repeats
costs no more than one row's place in any slice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.corpus import (WordKeys, matching, read_table, stored, text_batches, texts_of, window_keys,
                                 without_rows)

#: Words in a window; a repeated one is removed.
WINDOW = 13
#: Words in an anchor: the most with which any window covers a whole one.
ANCHOR = (WINDOW + 1) // 2

#: Words for which there is a range of keys: a task holds one range at a time, about 200 MB, however large the corpus.
WORDS_PER_RANGE = 4_000_000

_FOUND = "doc_id long, key long"
_SENT = "range int, anchored boolean, local boolean, keys array<long>, owners array<long>"


def _facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_batches(batches):
        words = [text.split() for text in texts]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(map(len, words), pa.int64()),
            pa.array([hashlib.sha256(b" ".join(own)).hexdigest() for own in words])], ["doc_id", "n_words", "words_sha256"])


def _send(keys: np.ndarray, owners: np.ndarray, anchored: np.ndarray, ranges: int, first_stays: bool) -> Iterator[pa.RecordBatch]:
    """Rows for one slice of text. Keys that several of its documents have are settled here: these documents
    are reported at once (``local``; but for the first if ``first_stays``), and only the first one's key goes on."""
    order = np.lexsort((owners, keys))
    keys, owners, anchored = keys[order], owners[order], anchored[order]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    group = np.cumsum(first) - 1
    starts = np.flatnonzero(first)
    if not len(starts):
        return
    several = (np.maximum.reduceat(owners, starts) != owners[starts])[group]
    settled = several & (owners != owners[starts][group]) if first_stays else several
    anchored = np.maximum.reduceat(anchored, starts)
    parts = [(True, False, keys[settled], owners[settled])]
    parts += [(False, kind, keys[starts][anchored == kind], owners[starts][anchored == kind]) for kind in (False, True)]
    for local, kind, some, whose in parts:
        place = (some.view(np.uint64) >> np.uint64(32)) % np.uint64(ranges)
        by_place = np.lexsort((whose, place))
        some, whose, place = some[by_place], whose[by_place], place[by_place]
        cuts = np.flatnonzero(np.diff(place, prepend=np.uint64(ranges)))
        if len(some):
            ends = pa.array([*cuts, len(some)], pa.int32())
            yield pa.RecordBatch.from_arrays([
                pa.array(place[cuts].astype(np.int32)), pa.array(np.full(len(cuts), kind)), pa.array(np.full(len(cuts), local)),
                pa.ListArray.from_arrays(ends, pa.array(some)), pa.ListArray.from_arrays(ends, pa.array(whose))],
                ["range", "anchored", "local", "keys", "owners"])


def _meet(decide: Callable[[pd.DataFrame], np.ndarray]) -> Callable[[pa.Table], pa.Table]:
    """Bring the slices' keys of one range together; ``decide`` says which (key, owner) rows are found."""
    def meet(rows: pa.Table) -> pa.Table:
        sizes = [len(keys) for keys in rows["keys"]]
        entries = pd.DataFrame({
            "key": np.concatenate([keys.values.to_numpy() for keys in rows["keys"]]),
            "owner": np.concatenate([owners.values.to_numpy() for owners in rows["owners"]]),
            "anchored": np.repeat(rows["anchored"].to_numpy(), sizes), "local": np.repeat(rows["local"].to_numpy(), sizes)})
        sent = entries[~entries["local"]]
        found = pd.concat([entries.loc[entries["local"], ["key", "owner"]], sent.loc[decide(sent), ["key", "owner"]]])
        return pa.Table.from_arrays([pa.array(found["owner"].to_numpy(np.int64)), pa.array(found["key"].to_numpy(np.int64))],
                                    ["doc_id", "key"])
    return meet


def _hits_anchor(sent: pd.DataFrame) -> np.ndarray:
    """Keys that are an anchor in another slice."""
    anchors = sent.groupby("key")["anchored"].transform("sum")
    return (anchors - sent["anchored"] > 0).to_numpy()


def _is_later(sent: pd.DataFrame) -> np.ndarray:
    """Keys that a document with a smaller doc_id has."""
    return (sent.groupby("key")["owner"].transform("min") < sent["owner"]).to_numpy()


def _exchange(sent: DataFrame, decide: Callable[[pd.DataFrame], np.ndarray]) -> DataFrame:
    found = sent.groupBy("range").applyInArrow(_meet(decide), _FOUND)
    return found.groupBy("doc_id").agg(F.collect_list("key").alias("keys"))


def _ranges(spark: SparkSession, words: int) -> int:
    """A range for each shuffle partition, and more if the corpus has too many words for that."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-words // WORDS_PER_RANGE))


def _probe(ranges: int):
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordKeys()
        for batch, texts in text_batches(batches):
            keys = [window_keys(words.of(text.split()), ANCHOR).view(np.int64) for text in texts]
            sizes = [*map(len, keys)]
            anchored = np.concatenate([np.arange(size) % ANCHOR == 0 for size in sizes])
            yield from _send(np.concatenate(keys), np.repeat(batch.column(0).to_numpy(), sizes), anchored, ranges, False)
    return probe


def _around(hits: np.ndarray) -> np.ndarray:
    """For each window start, whether a hit lies whole in the window."""
    sums = np.concatenate([[0], np.cumsum(hits)])
    reach = WINDOW - ANCHOR + 1
    return sums[reach:] > sums[:-reach]


def _extend(ranges: int):
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordKeys()
        for batch, texts in text_batches(batches):
            found = batch.column(batch.schema.get_field_index("keys"))
            keys = []
            for text, hit in zip(texts, found):
                own = words.of(text.split())
                hits = np.isin(window_keys(own, ANCHOR).view(np.int64), hit.values.to_numpy())
                keys.append(window_keys(own, WINDOW).view(np.int64)[_around(hits)] if len(own) >= WINDOW else np.zeros(0, np.int64))
            sizes = [*map(len, keys)]
            yield from _send(np.concatenate(keys), np.repeat(batch.column(0).to_numpy(), sizes),
                             np.zeros(sum(sizes), bool), ranges, True)
    return extend


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys = WordKeys()
    for batch, texts in text_batches(batches):
        removed, kept = [], []
        for text, repeated in zip(texts, batch.column(batch.schema.get_field_index("keys"))):
            words = text.split()
            windows = np.isin(window_keys(keys.of(words), WINDOW).view(np.int64), repeated.values.to_numpy())
            change = np.zeros(len(words) + 1, np.int64)  # +1 where a repeated window starts, -1 after its end
            change[:len(windows)] += windows
            change[WINDOW:WINDOW + len(windows)] -= windows
            stays = np.cumsum(change)[:-1] == 0
            removed.append(int(len(words) - stays.sum()))
            kept.append(b" ".join(word for word, stay in zip(words, stays.tolist()) if stay))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                                         ["doc_id", "n_removed", "kept_text"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Documents that repeat passages of others: doc_id, n_words, words_sha256, n_removed, kept_text.

    A word goes if a window of 13 words around it also occurs in a document with a smaller doc_id. Words are
    cut at ASCII blanks and compared as they are. kept_text has the remaining words with single blanks; it is
    null where nothing was removed (words_sha256 is the digest of all words, joined alike). Null texts have no
    words. Repeated rows are returned as often as they occur, rows without doc_id are left out, and an empty
    table gives no rows.
    """
    texts = texts_of(docs)
    facts = stored(texts.mapInArrow(_facts, "doc_id long, n_words long, words_sha256 string"), "word-counts")
    ranges = _ranges(docs.sparkSession, facts.agg(F.sum("n_words")).first()[0] or 0)
    firsts = facts.groupBy("words_sha256").agg(F.min("doc_id").alias("first_id"))
    copies = stored(facts.where(f"n_words >= {WINDOW}").join(firsts, "words_sha256").where("doc_id <> first_id")
                    .select("doc_id").distinct(), "whole-copies")  # all their windows are in the first one
    single = without_rows(texts, copies)
    hits = stored(_exchange(single.mapInArrow(_probe(ranges), _SENT), _hits_anchor), "anchor-hits")
    near_hits = matching(single, hits).select("doc_id", "text", "keys")
    repeated = stored(_exchange(near_hits.mapInArrow(_extend(ranges), _SENT), _is_later), "repeated-windows")
    cut = (matching(texts, repeated).select("doc_id", "text", "keys")
           .mapInArrow(_cut, "doc_id long, n_removed long, kept_text string").dropDuplicates(["doc_id"]))
    emptied = copies.withColumn("is_copy", F.lit(True))
    return facts.join(cut, "doc_id", "left").join(emptied, "doc_id", "left").select(
        "doc_id", "n_words", "words_sha256",
        F.when(F.col("is_copy"), F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("is_copy"), "").otherwise(F.col("kept_text")).alias("kept_text"))


def repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat a passage of an earlier one, and a digest of what is left."""
    return without_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.coalesce(F.sha2("kept_text", 256), "words_sha256").alias("kept_sha256"))

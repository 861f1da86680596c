"""URL filtering by an exact Bloom filter cascade over the corpus's own keys.

A Bloom filter of the listed keys also lets some other keys pass. As every key of the corpus is known,
a second filter can hold exactly those, a third the listed keys that the second one wrongly excludes,
and so on until none is left. The levels together answer membership exactly for every key of the
corpus, in about two bytes a listed key and without a join. Keys are spread over shards of bounded
size, each with its own cascade.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.corpus import read_table, stored

#: (verdict, host and path): a rule fits its host with all subdomains and every path that starts with its own.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))
#: Words that put a page's address on the block list.
ABUSE = ("idiot", "moron", "loser", "scum", "worthless", "pathetic", "disgusting", "stupid")

#: Keys in a shard, on average; one task builds a shard's cascade in memory.
SHARD_KEYS = 500_000
#: Bytes of cascades that are broadcast at once.
BROADCAST_BYTES = 64 << 20
#: Bits for each key that a level holds, and hash functions; about 1 % of other keys pass a level.
BITS_PER_KEY, HASHES = 10, 7


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path) of a URL: the host is what follows the first '://' up to '/', '?', '#' or the end, with
    A-Z in lower case; the path goes on up to '?', '#' or the end. Both are empty for null or without '://'."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(F.regexp_replace(url, r"(?s)^.*?://", ""), "#", 1))
    rest = F.coalesce(F.substring_index(rest, "?", 1), F.lit(""))
    host = F.substring_index(rest, "/", 1)
    path = F.substring(rest, F.length(host) + 1, F.length(rest))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def best_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as struct(rule, verdict); null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _slots(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    """(key, hash) -> bit positions in one level, by double hashing."""
    first_factor, second_factor = (np.uint64(factor * (2 * level + 1) % 2 ** 64) for factor in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9))
    first = keys * first_factor
    first ^= first >> np.uint64(31)
    second = (keys ^ (keys >> np.uint64(29))) * second_factor | np.uint64(1)
    second ^= second >> np.uint64(33) << np.uint64(1)
    steps = np.arange(HASHES, dtype=np.uint64)
    return ((first[:, None] + steps * second[:, None]) >> np.uint64(8)) % np.uint64(bits)


def _passes(level_bits: np.ndarray, keys: np.ndarray, level: int) -> np.ndarray:
    slots = _slots(keys, level, 8 * len(level_bits))
    return (level_bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).all(axis=1)


def build_levels(listed: np.ndarray, others: np.ndarray) -> list[bytes]:
    """The cascade that tells ``listed`` from ``others``, two arrays of distinct 64-bit keys with none in common."""
    levels, inside, outside = [], listed, others
    while len(inside):
        bits = np.zeros(8 * max(8, -(-len(inside) * BITS_PER_KEY // 8)), np.uint8)
        bits[_slots(inside, len(levels), len(bits)).ravel()] = 1
        packed = np.packbits(bits, bitorder="little")
        inside, outside = outside[_passes(packed, outside, len(levels))], inside
        levels.append(packed.tobytes())
    return levels


def is_listed(levels: list[bytes], keys: np.ndarray) -> np.ndarray:
    """Membership of keys of the corpus: the number of levels a key passes is odd exactly for listed ones."""
    listed, rows = np.zeros(len(keys), bool), np.arange(len(keys))
    for level, packed in enumerate(levels):
        rows = rows[_passes(np.frombuffer(packed, np.uint8), keys[rows], level)]
        listed[rows] = level % 2 == 0
    return listed


def build_cascade(universe: DataFrame, listed: DataFrame, shards: int) -> DataFrame:
    """(shard, levels, exact) for the distinct, non-null strings in column ``key`` of ``universe`` (every key that will
    be asked for) and ``listed`` (keys to find; those outside the universe are added to it). ``exact`` holds listed keys whose number another key
    has too; they are told apart by their text."""
    flagged = (universe.select("key", F.lit(False).alias("is_listed"))
               .unionByName(listed.select("key", F.lit(True).alias("is_listed")))
               .where("key IS NOT NULL").groupBy("key").agg(F.max("is_listed").alias("is_listed")))

    def shard_levels(rows: pd.DataFrame) -> pd.DataFrame:
        keys = _key_numbers(rows["key"])
        inside, outside = np.unique(keys[rows["is_listed"]]), np.unique(keys[~rows["is_listed"]])
        both = np.intersect1d(inside, outside)  # no filter can tell keys with the same number apart
        levels = build_levels(np.setdiff1d(inside, both), np.setdiff1d(outside, both))
        exact = rows["key"][rows["is_listed"] & np.isin(keys, both)].tolist()
        return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "levels": [levels], "exact": [exact]})

    return flagged.withColumn("shard", _shard_of("key", shards)).groupBy("shard").applyInPandas(
        shard_levels, "shard long, levels array<binary>, exact array<string>")


def _shard_of(key: str, shards: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(shards))


def _key_numbers(keys: pd.Series) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(k.encode()) for k in keys), np.uint64, len(keys))


def _lookup(cascades: dict[int, tuple[list[bytes], list[str]]]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            listed = np.zeros(len(rows), bool)
            for shard, at in rows.groupby("shard").indices.items():
                levels, exact = cascades.get(shard, ([], []))
                texts = rows["key"].iloc[at]
                keys = _key_numbers(texts)
                listed[at] = is_listed(levels, keys)
                if exact:
                    unclear = np.isin(keys, _key_numbers(pd.Series(exact)))
                    listed[at[unclear]] = texts[unclear].isin(exact)
            yield rows.drop(columns=["shard", "key"]).assign(listed=listed)
    return look_up


def _look_up_all(asked: DataFrame, cascade: DataFrame, shards: int) -> DataFrame:
    """Replace the key and shard of each row by ``listed``. The cascades of so many shards as fit the bound are
    broadcast at once, to the rows of these shards."""
    schema = "page_id long, host string, path string, listed boolean"
    size = cascade.select(F.explode("levels").alias("level")).agg(F.sum(F.length("level"))).first()[0] or 0
    parts = min(shards, max(1, -(-size // BROADCAST_BYTES)))
    judged = []
    for part in range(parts):
        known = {row["shard"]: ([bytes(level) for level in row["levels"]], list(row["exact"]))
                 for row in cascade.where(F.col("shard") % parts == part).toLocalIterator()}
        rows = (asked if parts == 1 else asked.where(F.col("shard") % parts == part)).mapInPandas(_lookup(known), schema)
        judged.append(rows if parts == 1 else stored(rows, "judged-urls"))
    return reduce(DataFrame.unionByName, judged)


def _address(host: Column, path: Column) -> Column:
    """What the block list names: host and path; null without a host, so that malformed URLs are never listed."""
    return F.when(host != "", F.concat(host, path))


def url_verdicts(pages: DataFrame, listed: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Judge every page by its URL: the longest fitting rule decides, and else whether its address is listed.

    Returns page_id, host, path, rule (null where none fits), verdict ('allow' or 'block') and listed. Null
    and malformed URLs have an empty host and path, which no rule fits. ``listed`` holds addresses (host and
    path) in the column key; nulls and repeats in it change nothing, and either table may be empty. Repeated
    pages are judged alike.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "key", _address(F.col("host"), F.col("path")))
    universe = stored(urls.select("key").distinct(), "url-keys")
    shards = max(1, -(-universe.count() // SHARD_KEYS))
    cascade = stored(build_cascade(universe, listed, shards), "url-cascade")
    asked = urls.withColumn("key", F.coalesce("key", F.lit(""))).withColumn("shard", _shard_of("key", shards))
    judged = _look_up_all(asked, cascade, shards)
    return judged.withColumn("best", best_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.when(F.col("listed") & (F.col("host") != ""), "block").otherwise("allow"))
        .alias("verdict"), "listed")


def abusive_pages(pages: DataFrame) -> DataFrame:
    """(key): addresses of pages that use words of abuse."""
    host, path = url_parts(F.col("url"))
    return pages.where(F.col("html").rlike(rf"(?i)\b({'|'.join(ABUSE)})\b")).select(
        _address(host, path).alias("key")).distinct()


def url_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be kept, judged by URL rules and by a block list of addresses known for abuse?"""
    pages = read_table(spark, folder, "pages")
    return url_verdicts(pages, abusive_pages(pages))

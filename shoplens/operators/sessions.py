"""Sessionisation of click streams that stays parallel even when one client makes a large share
of all hits (a crawler).

A window over all hits of a client would put a crawler's hits into a single task. Instead time is
cut into buckets exactly ``gap`` seconds wide. Times are whole seconds, so two hits of a client in
the same bucket are at most ``gap - 1`` seconds apart and always belong to the same session: a
session is a run of the client's non-empty buckets in which each bucket's first hit follows the
previous bucket's last hit by at most ``gap`` seconds (a skipped bucket means a longer pause).

1. Hits are reduced to one row per (client, bucket) with its first and last second and hit
   count, combined map-side, so even a crawler sends one row per bucket and map task.
2. A window per client over these summaries, ordered by bucket, marks where sessions start and
   numbers them. It holds at most (time span / gap) rows per client, whatever the data volume.
3. Sessions are aggregated by (client, session number), again combined map-side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessionize(hits: DataFrame, key: str, time_col: str, gap: int = 1800,
               least: Mapping[str, Column] = {}, most: Mapping[str, Column] = {}) -> DataFrame:
    """Sessions of each ``key``: a new session starts at a key's first hit and whenever the time
    since its previous hit exceeds ``gap`` seconds. ``time_col`` holds whole seconds since 1970.
    Returns (key, session_start, session_end, hits) with start and end as whole seconds, and the smallest and largest
    value over each session's hits of the columns named in ``least`` and ``most``."""
    return join_buckets(bucket_hits(hits, key, time_col, gap, least, most), key, gap, list(least), list(most))


def bucket_hits(hits: DataFrame, key: str, time_col: str, gap: int = 1800,
                least: Mapping[str, Column] = {}, most: Mapping[str, Column] = {}) -> DataFrame:
    """Step 1: (key, bucket, first_hit, last_hit, hits), and the columns of ``least`` and ``most``. Summaries of parts of
    a log can be merged by the minimum, maximum and sum of the first three, and the minimum and maximum of the others."""
    t = F.col(time_col).cast("bigint")
    return (hits.select(F.col(key), t.alias("_t"), *[column.alias(name) for name, column in {**least, **most}.items()])
            .groupBy(F.col(key), F.floor(F.col("_t") / F.lit(gap)).alias("bucket"))
            .agg(F.min("_t").alias("first_hit"), F.max("_t").alias("last_hit"), F.count(F.lit(1)).alias("hits"),
                 *[F.min(name).alias(name) for name in least], *[F.max(name).alias(name) for name in most]))


def join_buckets(buckets: DataFrame, key: str, gap: int = 1800, least: Sequence[str] = (), most: Sequence[str] = ()) -> DataFrame:
    """Steps 2 and 3: the sessions of ``bucket_hits`` rows made with the same ``gap``, one row per bucket."""
    by_bucket = Window.partitionBy(key).orderBy("bucket")
    follows = ((F.lag("bucket").over(by_bucket) == F.col("bucket") - 1)
               & (F.col("first_hit") - F.lag("last_hit").over(by_bucket) <= F.lit(gap)))
    starts = F.when(F.coalesce(follows, F.lit(False)), 0).otherwise(1)
    numbered = buckets.withColumn("_session", F.sum(starts).over(
        by_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(key, "_session").agg(
        F.min("first_hit").alias("session_start"), F.max("last_hit").alias("session_end"),
        F.sum("hits").cast("bigint").alias("hits"), *[F.min(name).alias(name) for name in least],
        *[F.max(name).alias(name) for name in most]).drop("_session")

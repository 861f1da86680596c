"""Streaming jobs over arriving review and click-log files.

Exactly-once results across stops and restarts come from two mechanisms:

* the Parquet file sink, whose commit log lists only files of committed micro-batches
  (clean ratings);
* ``foreachBatch`` writers that store each micro-batch's increments under
  ``increments/batch_id=<id>`` with overwrite: a micro-batch re-run after a failure rewrites the
  same folder with the same rows, so counts are never doubled. Tables built this way are read
  with ``read_increments`` (the latest snapshot plus the increments after it, summed per key) and
  folded with ``compact_increments``. Counting this way keeps no per-key streaming state, so
  late rows, however late, still add to their own hour.

De-duplication by review_id stores the first copies of each micro-batch in the same way, under
``batch_id=<id>``, and joins the next micro-batch with the ids stored so far. So the table itself
remembers what was seen. That takes a fraction of the time of a state store with an entry for every
id, but each micro-batch reads the table's ids: let it hold many files rather than one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens import schemas
from shoplens.operators.sessions import bucket_hits, join_buckets
from shoplens.plans import browsing, ratings

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_file_stream(spark: SparkSession, source: str, schema: T.StructType,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving under ``source`` (sub-folders included)."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _start(writer, every: str | None, target: str | None = None) -> StreamingQuery | None:
    """Without ``every``: process every file available now, then stop (returns when done).
    With ``every`` (e.g. "1 minute"): keep running, one micro-batch per interval, and return the
    running query."""
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    query = writer.start(target) if target else writer.start()
    if every:
        return query
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return None


def _append_files(df: DataFrame, target: str, checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _start(writer, every, target)


def run_clean_ratings(spark: SparkSession, source: str, target: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, every: str | None = None) -> StreamingQuery | None:
    """Clean arriving reviews into rating triples and append them to the ratings table."""
    reviews = read_file_stream(spark, source, schemas.REVIEWS, max_files_per_trigger)
    return _append_files(ratings.clean_ratings(reviews), target, checkpoint, every)


def run_dedupe_reviews(spark: SparkSession, source: str, target: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, every: str | None = None) -> StreamingQuery | None:
    """Append the first copy of every review_id to the de-duplicated table, in a folder for each
    micro-batch; copies arriving in any later micro-batch are dropped."""
    reviews = read_file_stream(spark, source, schemas.REVIEWS, max_files_per_trigger)
    writer = (reviews.writeStream.foreachBatch(lambda batch, batch_id: _store_firsts(batch, batch_id, target, "review_id"))
              .option("checkpointLocation", checkpoint))
    return _start(writer, every)


def _store_firsts(batch: DataFrame, batch_id: int, folder: str, key: str) -> DataFrame:
    """Store a row of ``batch`` for each key that no earlier micro-batch stored in ``folder``; returns the stored rows.
    A micro-batch that is run again replaces its own rows only."""
    spark, folder = batch.sparkSession, folder.rstrip("/")
    firsts = batch.dropDuplicates([key])
    earlier = [path for n, path in sorted(_complete_folders(spark, folder, "batch_id").items()) if n < batch_id]
    if earlier:
        seen = spark.read.schema(batch.schema).parquet(*earlier).select(key)
        firsts = firsts.join(seen, key, "left_anti")
        if not seen.where(F.col(key).isNull()).isEmpty():  # the join finds no null keys
            firsts = firsts.where(F.col(key).isNotNull())
    path = f"{folder}/batch_id={batch_id}"
    firsts.select(*batch.columns).write.mode("overwrite").parquet(path)
    return spark.read.schema(batch.schema).parquet(path)


def _increments_writer(target: str, aggregate):
    def write(batch: DataFrame, batch_id: int) -> None:
        aggregate(batch).write.mode("overwrite").parquet(f"{target.rstrip('/')}/increments/batch_id={batch_id}")
    return write


def _run_increments(df: DataFrame, target: str, checkpoint: str, aggregate,
                    every: str | None = None) -> StreamingQuery | None:
    writer = df.writeStream.foreachBatch(_increments_writer(target, aggregate)).option("checkpointLocation", checkpoint)
    return _start(writer, every)


def _complete_folders(spark: SparkSession, folder: str, prefix: str) -> dict[int, str]:
    """Sub-folders ``<prefix>=<n>`` of ``folder`` whose write completed (``_SUCCESS`` present),
    by n. One entry per micro-batch or snapshot, so the listing stays small."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    if not fs.exists(path):
        return found
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "=") and name.split("=", 1)[1].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found[int(name.split("=", 1)[1])] = status.getPath().toString()
    return found


def _current_parts(spark: SparkSession, target: str) -> tuple[int, str | None, list[str]]:
    snapshots = _complete_folders(spark, f"{target.rstrip('/')}/snapshots", "upto")
    upto = max(snapshots) if snapshots else -1
    increments = _complete_folders(spark, f"{target.rstrip('/')}/increments", "batch_id")
    newer = [path for batch, path in sorted(increments.items()) if batch > upto]
    return upto, snapshots.get(upto), newer


def read_increments(spark: SparkSession, target: str, keys: Sequence[str], sums: Sequence[str],
                    mins: Sequence[str] = (), maxs: Sequence[str] = ()) -> DataFrame:
    """The current table of an increments folder: per key, the latest snapshot plus every
    complete increment written after it, merged by the sum, minimum or maximum of each column."""
    _, snapshot, newer = _current_parts(spark, target)
    paths = ([snapshot] if snapshot else []) + newer
    if not paths:
        raise FileNotFoundError(f"no committed increments under {target}")
    rows = spark.read.parquet(*paths).select(*keys, *sums, *mins, *maxs)
    merged = [merge(c).alias(c) for merge, columns in ((F.sum, sums), (F.min, mins), (F.max, maxs)) for c in columns]
    return rows.groupBy(*keys).agg(*merged)


def compact_increments(spark: SparkSession, target: str, keys: Sequence[str], sums: Sequence[str],
                       mins: Sequence[str] = (), maxs: Sequence[str] = ()) -> int | None:
    """Fold the latest snapshot and the increments after it into a new snapshot
    ``snapshots/upto=<last batch>``, so later reads touch one folder plus the newest increments.
    Nothing is deleted; returns the batch id the new snapshot covers (None when there is nothing
    to fold)."""
    upto, snapshot, newer = _current_parts(spark, target)
    if not newer:
        return None
    last = max(int(p.rstrip("/").rsplit("=", 1)[1]) for p in newer)
    table = read_increments(spark, target, keys, sums, mins, maxs)
    table.write.mode("errorifexists").parquet(f"{target.rstrip('/')}/snapshots/upto={last}")
    return last


def run_hourly_path_hits(spark: SparkSession, source: str, target: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, every: str | None = None) -> StreamingQuery | None:
    """Add each micro-batch's hits per (hour, path) to the hourly table."""
    log = read_file_stream(spark, source, schemas.USER_BROWSING, max_files_per_trigger)
    return _run_increments(log, target, checkpoint, browsing.hourly_path_hits, every)


def read_hourly_path_hits(spark: SparkSession, target: str) -> DataFrame:
    table = read_increments(spark, target, ["hour", "path"], ["hits"])
    return table.select("hour", "path", F.col("hits").cast("bigint"))


def _product_increments(batch: DataFrame) -> DataFrame:
    level = F.col("recommend_level")
    rated = level.between(1, 5)
    return batch.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum(F.when(rated, 1).otherwise(0)).cast("bigint").alias("rated"),
        F.sum(F.when(rated, level).otherwise(0)).cast("bigint").alias("level_sum"))


def run_review_counts_per_product(spark: SparkSession, source: str, target: str, checkpoint: str,
                                  max_files_per_trigger: int | None = None,
                                  every: str | None = None) -> StreamingQuery | None:
    """Keep per-product review counts and level sums; copies of a review count once whichever
    micro-batch they arrive in. The counted reviews are kept under ``counted``, without their texts."""
    reviews = read_file_stream(spark, source, schemas.REVIEWS, max_files_per_trigger)
    count = _increments_writer(target, _product_increments)

    def write(batch: DataFrame, batch_id: int) -> None:
        count(_store_firsts(batch, batch_id, f"{target.rstrip('/')}/counted", "review_id"), batch_id)

    writer = (reviews.select("review_id", "product_id", "recommend_level").writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _start(writer, every)


def read_review_counts_per_product(spark: SparkSession, target: str) -> DataFrame:
    table = read_increments(spark, target, ["product_id"], ["reviews", "rated", "level_sum"])
    return table.select(
        "product_id", F.col("reviews").cast("bigint"), F.col("rated").cast("bigint"),
        F.when(F.col("rated") > 0, F.col("level_sum") / F.col("rated")).alias("avg_level"))


SESSION_COLUMNS = {"keys": ["td_ip", "bucket"], "sums": ["hits"], "mins": ["first_hit"], "maxs": ["last_hit"]}


def run_browsing_sessions(spark: SparkSession, source: str, target: str, checkpoint: str, gap: int = 1800,
                          max_files_per_trigger: int | None = None, every: str | None = None) -> StreamingQuery | None:
    """Keep what visitor sessions are made of up to date as hits stream in.

    Each micro-batch stores its first and last hit and their number per (address, bucket of ``gap``
    seconds). These merge whatever the order of arrival, so no hit is too late to count and no state is
    kept; a crawler's hits are reduced before they meet. ``read_browsing_sessions`` derives the sessions.
    """
    log = read_file_stream(spark, source, schemas.USER_BROWSING, max_files_per_trigger)
    hits = log.filter(F.col("td_ip").isNotNull() & F.col("time").isNotNull() & (F.col("time") != 0))
    return _run_increments(hits, target, checkpoint, lambda batch: bucket_hits(batch, "td_ip", "time", gap), every)


def read_browsing_sessions(spark: SparkSession, target: str, gap: int = 1800) -> DataFrame:
    """The sessions that have ended: the latest hit seen so far is more than ``gap`` seconds after their
    last one. ``gap`` must be the one the stream runs with. A hit that arrives late enough to extend or
    join ended sessions changes them in the next read."""
    buckets = read_increments(spark, target, **SESSION_COLUMNS)
    latest = buckets.agg(F.max("last_hit").alias("latest"))
    ended = join_buckets(buckets, "td_ip", gap).join(F.broadcast(latest), F.col("session_end") + gap < F.col("latest"))
    return ended.select("td_ip", F.timestamp_seconds("session_start").alias("session_start"),
                        F.timestamp_seconds("session_end").alias("session_end"), "hits")

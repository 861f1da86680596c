"""Streaming jobs: results after several arrivals and restarts equal the batch jobs' results."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import types as T

from shoplens import schemas
from shoplens.plans import browsing
from shoplens.plans import ratings as rp
from shoplens.streaming import jobs

T0 = dt.datetime(2024, 3, 1, 10, 0, 0)


@pytest.fixture(scope="module")
def rocksdb(spark):
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", jobs.ROCKSDB_PROVIDER)


def review(i, c, p, lvl, minutes=0):
    t = T0 + dt.timedelta(minutes=minutes)
    return (i, c, p, lvl, "ok", t, t)


WAVE1 = [review(1, 5, 10, 4), review(2, 0, 10, 3), review(3, None, 11, 2), review(4, 6, 11, 5), review(4, 6, 11, 5)]
WAVE2 = [review(4, 6, 11, 5, 60), review(5, 7, 12, None), review(6, 7, 12, 9), review(7, 5, 10, 1)]


def run_waves(spark, run, waves):
    base = tempfile.mkdtemp(prefix="run-")
    source, target, checkpoint = f"{base}/in", f"{base}/out", f"{base}/ck"
    for i, rows in enumerate(waves):
        spark.createDataFrame(rows, schemas.REVIEWS).coalesce(1).write.parquet(f"{source}/wave-{i}")
        run(spark, source, target, checkpoint)
    run(spark, source, target, checkpoint)  # a restart with nothing new changes nothing
    return target


def test_clean_ratings_stream_equals_batch(spark, rocksdb):
    target = run_waves(spark, jobs.run_clean_ratings, [WAVE1, WAVE2])
    want = rp.clean_ratings(spark.createDataFrame(WAVE1 + WAVE2, schemas.REVIEWS))
    got = spark.read.parquet(target)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_dedupe_stream_drops_copies_from_later_files(spark, rocksdb):
    target = run_waves(spark, jobs.run_dedupe_reviews, [WAVE1, WAVE2])
    ids = sorted(r.review_id for r in spark.read.parquet(target).collect())
    assert ids == [1, 2, 3, 4, 5, 6, 7]


@pytest.mark.parametrize("run", [jobs.run_dedupe_reviews, jobs.run_review_counts_per_product])
def test_streams_without_copies_keep_no_state_for_every_id(spark, run):
    base = os.path.dirname(run_waves(spark, run, [WAVE1, WAVE2]))
    assert os.path.exists(f"{base}/ck/commits") and not os.path.exists(f"{base}/ck/state")


def test_dedupe_stream_keeps_one_row_without_id(spark):
    nameless = [(None, *review(0, 5, 10, 4)[1:])]
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in schemas.REVIEWS])
    base = tempfile.mkdtemp(prefix="run-")
    for i, rows in enumerate([nameless * 2 + WAVE1, WAVE2 + nameless]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{base}/in/wave-{i}")
        jobs.run_dedupe_reviews(spark, f"{base}/in", f"{base}/out", f"{base}/ck")
    ids = [r.review_id for r in spark.read.parquet(f"{base}/out").collect()]
    assert sorted(ids, key=str) == [1, 2, 3, 4, 5, 6, 7, None]


def test_review_counts_stream_counts_copies_once(spark, rocksdb):
    target = run_waves(spark, jobs.run_review_counts_per_product, [WAVE1, WAVE2])
    got = {r.product_id: (r.reviews, r.rated, r.avg_level) for r in jobs.read_review_counts_per_product(spark, target).collect()}
    assert got == {10: (3, 3, pytest.approx(8 / 3)), 11: (2, 2, pytest.approx(3.5)), 12: (2, 0, None)}


def test_hourly_hits_stream_counts_late_rows_in_their_hour(spark):
    hour = int(T0.replace(tzinfo=dt.timezone.utc).timestamp())
    wave1 = [(hour + 10, "1.2.3.4", "ua", None, "/Products/5/", "u"), (hour + 20, "1.2.3.4", "ua", None, "/cart", "u"),
             (0, "1.2.3.4", "ua", None, "/cart", "u")]
    wave2 = [(hour + 7200, "5.6.7.8", "ua", None, "/products/5", "u"),
             (hour - 10 * 86400, "5.6.7.8", "ua", None, "/products/5", "u")]  # ten days late
    base = tempfile.mkdtemp(prefix="run-")
    source, target, checkpoint = f"{base}/in", f"{base}/out", f"{base}/ck"
    for i, rows in enumerate([wave1, wave2]):
        spark.createDataFrame(rows, schemas.USER_BROWSING).coalesce(1).write.parquet(f"{source}/wave-{i}")
        jobs.run_hourly_path_hits(spark, source, target, checkpoint)
    jobs.run_hourly_path_hits(spark, source, target, checkpoint)
    got = sorted(map(tuple, jobs.read_hourly_path_hits(spark, target).collect()))
    want = sorted(map(tuple, browsing.hourly_path_hits(
        spark.createDataFrame(wave1 + wave2, schemas.USER_BROWSING)).collect()))
    assert got == want


def test_browsing_sessions_stream_emits_closed_sessions(spark, rocksdb):
    rows = [(1000, "a", "", None, "/", ""), (1500, "a", "", None, "/", ""), (5000, "a", "", None, "/", ""),
            (200000, "b", "", None, "/", "")]
    base = tempfile.mkdtemp(prefix="run-")
    source, target, checkpoint = f"{base}/in", f"{base}/out", f"{base}/ck"
    spark.createDataFrame(rows, schemas.USER_BROWSING).coalesce(1).write.parquet(f"{source}/w0")
    jobs.run_browsing_sessions(spark, source, target, checkpoint)
    assert jobs.read_browsing_sessions(spark, target).count() == 2  # b's may go on
    # c's hit shows that b's session has ended; a's late hit, days behind, joins its first session.
    late = [(400000, "c", "", None, "/", ""), (2900, "a", "", None, "/", "")]
    spark.createDataFrame(late, schemas.USER_BROWSING).coalesce(1).write.parquet(f"{source}/w1")
    jobs.run_browsing_sessions(spark, source, target, checkpoint)
    read = lambda: sorted((r.td_ip, r.session_start, r.session_end, r.hits)
                          for r in jobs.read_browsing_sessions(spark, target).collect())
    got = read()
    jobs.compact_increments(spark, target, **jobs.SESSION_COLUMNS)
    assert read() == got
    ts = lambda s: dt.datetime.fromtimestamp(s, dt.timezone.utc).replace(tzinfo=None)
    assert got == [("a", ts(1000), ts(2900), 3), ("a", ts(5000), ts(5000), 1), ("b", ts(200000), ts(200000), 1)]


def _forget_last_commit(checkpoint):
    # Simulates a crash after the batch's output was written but before its commit was recorded:
    # the restarted query must replay that batch.
    commits = sorted((p for p in os.listdir(f"{checkpoint}/commits") if p.isdigit()), key=int)
    os.remove(f"{checkpoint}/commits/{commits[-1]}")
    crc = f"{checkpoint}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)


def test_replayed_micro_batch_is_not_counted_twice(spark, rocksdb):
    base = tempfile.mkdtemp(prefix="run-")
    source = f"{base}/in"
    spark.createDataFrame(WAVE1, schemas.REVIEWS).coalesce(1).write.parquet(f"{source}/wave-0")
    spark.createDataFrame(WAVE2, schemas.REVIEWS).coalesce(1).write.parquet(f"{source}/wave-1")
    counts, counts_ck = f"{base}/counts", f"{base}/counts-ck"
    clean, clean_ck = f"{base}/clean", f"{base}/clean-ck"
    jobs.run_review_counts_per_product(spark, source, counts, counts_ck, max_files_per_trigger=1)
    jobs.run_clean_ratings(spark, source, clean, clean_ck, max_files_per_trigger=1)
    before_counts = sorted(map(tuple, jobs.read_review_counts_per_product(spark, counts).collect()), key=str)
    before_clean = sorted(map(tuple, spark.read.parquet(clean).collect()), key=str)
    _forget_last_commit(counts_ck)
    _forget_last_commit(clean_ck)
    jobs.run_review_counts_per_product(spark, source, counts, counts_ck, max_files_per_trigger=1)
    jobs.run_clean_ratings(spark, source, clean, clean_ck, max_files_per_trigger=1)
    assert sorted(map(tuple, jobs.read_review_counts_per_product(spark, counts).collect()), key=str) == before_counts
    assert sorted(map(tuple, spark.read.parquet(clean).collect()), key=str) == before_clean


def test_compaction_keeps_the_table_and_later_increments_add_on(spark, rocksdb):
    base = tempfile.mkdtemp(prefix="run-")
    source, target, checkpoint = f"{base}/in", f"{base}/out", f"{base}/ck"
    spark.createDataFrame(WAVE1, schemas.REVIEWS).coalesce(1).write.parquet(f"{source}/wave-0")
    jobs.run_review_counts_per_product(spark, source, target, checkpoint)
    keys, sums = ["product_id"], ["reviews", "rated", "level_sum"]
    before = sorted(map(tuple, jobs.read_review_counts_per_product(spark, target).collect()), key=str)
    assert jobs.compact_increments(spark, target, keys, sums) is not None
    assert jobs.compact_increments(spark, target, keys, sums) is None
    assert sorted(map(tuple, jobs.read_review_counts_per_product(spark, target).collect()), key=str) == before
    spark.createDataFrame(WAVE2, schemas.REVIEWS).coalesce(1).write.parquet(f"{source}/wave-1")
    jobs.run_review_counts_per_product(spark, source, target, checkpoint)
    got = {r.product_id: (r.reviews, r.rated) for r in jobs.read_review_counts_per_product(spark, target).collect()}
    assert got == {10: (3, 3), 11: (2, 2), 12: (2, 0)}


def test_continuous_run_returns_a_running_query(spark, rocksdb):
    base = tempfile.mkdtemp(prefix="run-")
    source, target, checkpoint = f"{base}/in", f"{base}/out", f"{base}/ck"
    spark.createDataFrame(WAVE1, schemas.REVIEWS).coalesce(1).write.parquet(f"{source}/wave-0")
    query = jobs.run_clean_ratings(spark, source, target, checkpoint, every="1 second")
    try:
        assert query.isActive
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.parquet(target).count() == 3

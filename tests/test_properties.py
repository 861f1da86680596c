"""Property tests on random inputs: the distributed building blocks equal their brute-force
definitions whatever the data and partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.functions.columns import hash_bucket
from shoplens.operators.ordering import number_rows
from shoplens.operators.sessions import sessionize
from tests.test_edge_cases import brute_sessions

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

hits = st.lists(st.tuples(st.sampled_from(["a", "b", "c", "hot"]), st.integers(1, 20_000)), min_size=1, max_size=300)


@SETTINGS
@given(rows=hits, gap=st.sampled_from([1, 60, 1800]), parts=st.integers(1, 6))
def test_sessionize_equals_brute_force(spark, rows, gap, parts):
    df = spark.createDataFrame(rows, "ip string, t int").repartition(parts)
    assert sorted(map(tuple, sessionize(df, "ip", "t", gap).collect())) == brute_sessions(rows, gap)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(-3, 3), st.text(max_size=3)), min_size=0, max_size=200),
       parts=st.integers(1, 5))
def test_ordered_numbering_is_a_dense_sorted_permutation(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, s string").repartition(parts)
    out = number_rows(df, [F.desc("k"), F.asc("s")], "place").orderBy("place").collect()
    assert [r.place for r in out] == list(range(1, len(rows) + 1))
    assert [(r.k, r.s) for r in out] == sorted(rows, key=lambda x: (-x[0], x[1].encode("utf-8")))


@SETTINGS
@given(pairs=st.lists(st.tuples(st.integers(-10**6, 10**6), st.integers(0, 10**6)), min_size=1, max_size=50))
def test_split_bucket_depends_only_on_the_pair(spark, pairs):
    df = spark.createDataFrame(pairs, "c int, p int")
    one = {(r.c, r.p): r.b for r in df.select("c", "p", hash_bucket("c", "p").alias("b")).collect()}
    other = {(r.c, r.p): r.b for r in df.repartition(3).select("c", "p", hash_bucket("c", "p").alias("b")).collect()}
    assert one == other and all(0 <= b <= 9 for b in one.values())

"""Option handling of the JDBC source and sink, checked without a database: stand-in reader and
writer objects record the calls Spark would receive."""

from __future__ import annotations

import pytest

from shoplens.sources import jdbc

URL = "jdbc:postgresql://db.example:5432/shop"  # made up for the test
PROPS = {"user": "reader", "password": "not-a-real-secret"}  # made up for the test


class RecordingReader:
    def __init__(self):
        self.calls = []

    def jdbc(self, url, table, **kwargs):
        self.calls.append((url, table, kwargs))
        return "frame"


class Session:
    def __init__(self):
        self.read = RecordingReader()


def test_whole_table_read_passes_credentials_only_as_properties():
    spark = Session()
    assert jdbc.read_jdbc(spark, URL, "ratings", PROPS) == "frame"
    url, table, kwargs = spark.read.calls[0]
    assert url == URL and "password" not in url and table == "ratings"
    assert kwargs["properties"]["password"] == PROPS["password"] and kwargs["properties"]["fetchsize"] == "10000"
    assert PROPS == {"user": "reader", "password": "not-a-real-secret"}  # the caller's mapping is untouched


def test_range_read_passes_bounds_and_parts():
    spark = Session()
    jdbc.read_jdbc(spark, URL, "ratings", PROPS, partition_column="customer_id", lower_bound=1,
                   upper_bound=1_000_000, num_partitions=16)
    _, _, kwargs = spark.read.calls[0]
    assert (kwargs["column"], kwargs["lowerBound"], kwargs["upperBound"], kwargs["numPartitions"]) == (
        "customer_id", 1, 1_000_000, 16)


def test_range_read_needs_all_range_settings():
    with pytest.raises(ValueError):
        jdbc.read_jdbc(Session(), URL, "ratings", PROPS, partition_column="customer_id", lower_bound=1)


class RecordingWriter:
    def __init__(self, log):
        self.log = log

    def jdbc(self, url, table, mode=None, properties=None):
        self.log.append((url, table, mode, properties))


class Frame:
    def __init__(self):
        self.log = []
        self.coalesced = None

    @property
    def write(self):
        return RecordingWriter(self.log)

    def coalesce(self, n):
        self.coalesced = n
        return self


def test_writes_choose_mode_truncation_and_column_types():
    frame = Frame()
    jdbc.write_jdbc(frame, URL, "recs", PROPS)
    jdbc.write_jdbc(frame, URL, "recs", PROPS, mode="overwrite", truncate=True,
                    column_types="customer_id VARCHAR(255)", num_partitions=4)
    (_, _, mode1, props1), (_, _, mode2, props2) = frame.log
    assert mode1 == "errorifexists" and "truncate" not in props1
    assert mode2 == "overwrite" and props2["truncate"] == "true"
    assert props2["createTableColumnTypes"] == "customer_id VARCHAR(255)" and frame.coalesced == 4


def test_database_jobs_compose_reads_work_and_writes(spark, sf001, monkeypatch):
    from shoplens.plans import database, ratings
    from shoplens.sources.tables import read_table

    written = {}

    def fake_read(session, url, table, properties, **ranges):
        assert url == URL and properties is PROPS
        return read_table(session, sf001, table)

    def fake_write(df, url, table, properties, mode="errorifexists", **options):
        written[table] = (mode, df.collect())

    monkeypatch.setattr(jdbc, "read_jdbc", fake_read)
    monkeypatch.setattr(jdbc, "write_jdbc", fake_write)
    out = database.clean_ratings_over_jdbc(spark, URL, PROPS)
    assert written["ratings"][0] == "errorifexists"
    assert len(written["ratings"][1]) == ratings.clean_ratings(read_table(spark, sf001, "reviews")).count() == out.count()
    recs = database.recommend_for_user_over_jdbc(spark, URL, PROPS, 101, mode="overwrite")
    mode, rows = written["recommendations"]
    assert mode == "overwrite" and len(rows) == 5 == recs.count()
    assert all(r.customer_id == 101 for r in rows)

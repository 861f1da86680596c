"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

DUCK_TO_SPARK = {
    "INTEGER": "int", "BIGINT": "bigint", "DOUBLE": "double", "FLOAT": "float", "VARCHAR": "string",
    "TIMESTAMP": "timestamp", "BOOLEAN": "boolean", "DATE": "date", "DOUBLE[]": "array<double>",
    "FLOAT[]": "array<float>",
}


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in df.collect())


def duck_rows(con, sql: str, digits: int = 6) -> tuple[Counter, list[tuple[str, str]]]:
    rel = con.sql(sql)
    cols = list(zip(rel.columns, [str(t) for t in rel.types]))
    rows = rel.fetchall()
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows), cols


def assert_same(df, con, sql: str, digits: int = 6) -> None:
    expected, cols = duck_rows(con, sql, digits)
    got_schema = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want_schema = [(n, DUCK_TO_SPARK.get(t, t)) for n, t in cols]
    assert got_schema == want_schema, f"schema {got_schema} != {want_schema}"
    got = spark_rows(df, digits)
    if got != expected:
        missing = list((expected - got).elements())[:5]
        extra = list((got - expected).elements())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(expected.values())}; "
                             f"missing {missing}; unexpected {extra}")

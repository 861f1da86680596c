"""As-of joins: what happened first after a given time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_after(rows: DataFrame, events: DataFrame, keys: Sequence[str], since: str, at: str, tie: str, value: str) -> DataFrame:
    """Add to ``rows`` the ``value`` of the first event with the same ``keys`` whose time ``at`` lies after the row's
    time ``since``; null if there is none.

    Of events at the same time, the one with the smallest ``tie`` counts, so copies of events change nothing.
    Repeated rows stay. Null keys and times match nothing. The events are reduced as they are joined, so a key with
    very many events costs one row for each of its times and tasks.
    """
    asked = rows.select(*keys, since).distinct()
    found = (asked.join(events.select(*keys, at, tie, value), list(keys)).where(F.col(at) > F.col(since))
             .groupBy(*keys, since).agg(F.min_by(value, F.struct(at, tie)).alias(value)))
    return rows.join(found, [*keys, since], "left")

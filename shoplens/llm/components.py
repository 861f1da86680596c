"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.corpus import discard, stored


def _links_to_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point each node's neighbours (all that are larger than it, or all smaller ones and itself) at the
    least node among the node and these neighbours."""
    both = links if larger_only is False else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    joined = both.join(least.hint("merge"), "a")  # as many rows as nodes, whatever the size of their compressed files
    moved = joined.where("b > a") if larger_only else joined.where("b <> least")
    moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger_only:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component_id) for the nodes of ``links`` (a, b): the smallest node each one is connected to.

    Two steps alternate until nothing changes: every node's larger neighbours, then its smaller ones, are
    linked to the least node around. Stars remain. Each step only needs a minimum for each node and a join,
    and is written to shared storage.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = before = None
    while True:
        links = stored(_links_to_least(_links_to_least(links, True), False), "components")
        if before is not None:
            discard(before)
        before = links
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component_id")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component_id")).distinct())

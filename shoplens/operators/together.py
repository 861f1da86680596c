"""How often two items belong to the same owner, such as products liked by the same customer."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: An owner's items are counted in slices of at most so many.
SLICE_ITEMS = 512
#: About so many pairs are counted by a task at once.
PAIRS_PER_TASK = 2_000_000


def slice_pairs(owned: DataFrame, owner: str, item: str) -> DataFrame:
    """(first, second): for each owner, each two slices of its sorted items, a slice with itself included. They are
    dealt to a fixed number of tasks, as few bytes can hold very many pairs of items."""
    slices = F.transform(F.sequence(F.lit(0), F.floor((F.size("items") - 1) / SLICE_ITEMS).cast("int")),
                         lambda at: F.slice("items", at * SLICE_ITEMS + 1, F.lit(SLICE_ITEMS)))
    sliced = (owned.where(F.col(owner).isNotNull() & F.col(item).isNotNull()).groupBy(owner)
              .agg(F.array_sort(F.collect_set(item)).alias("items")).where(F.size("items") > 1)
              .select(owner, slices.alias("slices")))
    tasks = int(owned.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (sliced.select(owner, "slices", F.posexplode("slices").alias("at", "first"))
            .select(owner, "at", "first", F.posexplode(F.expr("slice(slices, at + 1, size(slices))")).alias("further", "second"))
            .repartition(tasks, owner, "at", "further").select("first", "second"))


def count_together(owned: DataFrame, owner: str, item: str) -> DataFrame:
    """(one, other, common): for each two items with a common owner, the number of their common owners.

    Each pair appears once, its smaller item as ``one``. Repeated (owner, item) rows count once; null owners and
    items don't count.

    An owner of many items would make all their pairs in one task. So the owner's items are cut into slices, and
    each two slices go to a task of their own. The pairs of two slices are counted where they are made, before the
    counts are shuffled.

    The pairs grow with the square of an owner's items, and a task holds a count for each different pair. So where
    there are many, the items are split into groups, and the pairs of one group after the other are counted.
    """
    slices = slice_pairs(owned, owner, item)
    groups = pair_groups(owned, owner)

    def count(group: int) -> DataFrame:
        first = F.filter("first", lambda one: F.pmod(F.xxhash64(one), F.lit(groups)) == group) if groups > 1 else F.col("first")
        pairs = (slices.select("second", F.explode(first).alias("one"))
                 .select("one", F.explode("second").alias("other")).where(F.col("one") < F.col("other")))
        return pairs.groupBy("one", "other").agg(F.count("*").alias("common"))

    return reduce(DataFrame.unionByName, map(count, range(groups)))


def pair_groups(owned: DataFrame, owner: str) -> int:
    """In how many groups to count the pairs, so that a task has about PAIRS_PER_TASK of each."""
    items = owned.where(F.col(owner).isNotNull()).groupBy(owner).agg(F.count("*").cast("double").alias("n"))
    pairs = items.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0
    tasks = int(owned.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, math.ceil(pairs / (tasks * PAIRS_PER_TASK)))

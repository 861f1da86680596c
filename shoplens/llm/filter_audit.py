"""How a set of document filters work together: what each one removes in every order they may run in.

The filters that have run so far are a state in the lattice of their subsets, and running one more is an
edge between two states. What an edge removes doesn't depend on how its state was reached, so one count
for every edge serves all orders. The orders that reach and leave each state are counted forwards and
backwards along the edges; their product weights an edge in the filter's Shapley value, and each order is
a path that reads its steps from the edges it passes.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.corpus import read_table, stored

#: The failure conditions of the filters that judge one text, over its words, code points and characters.
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
SYMBOLS = r"[#$%&*|]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Lattice:
    """Subsets of filters as bit masks; ``edges`` holds (state before, filter's bit, orders through the edge)
    and ``steps`` (order, step from 1, state before, filter's bit)."""

    edges: list[tuple[int, int, int]]
    steps: list[tuple[str, int, int, int]]


def lattice(names: str, needs: Mapping[str, str] | None = None) -> Lattice:
    """The lattice of filters, each named by one letter. ``needs`` may name filters that have to run before
    another; only orders that respect them count."""
    bit = {name: 1 << at for at, name in enumerate(names)}
    before = {bit[name]: sum(bit[n] for n in set((needs or {}).get(name, ""))) for name in names}
    full = (1 << len(names)) - 1
    edges = [(state, one) for state in range(full + 1) for one in before
             if not state & one and before[one] & state == before[one]]
    reaching, leaving = {0: 1}, {full: 1}
    for state, one in edges:  # a state's number is larger than those of the states that lead to it
        reaching[state | one] = reaching.get(state | one, 0) + reaching.get(state, 0)
    for state, one in reversed(edges):
        leaving[state] = leaving.get(state, 0) + leaving.get(state | one, 0)
    counted = [(state, one, reaching.get(state, 0) * leaving.get(state | one, 0)) for state, one in edges]
    counted = [edge for edge in counted if edge[2]]

    letter = {value: name for name, value in bit.items()}
    paths = [("", 0, ())]
    for _ in names:
        paths = [(order + letter[one], state | one, (*passed, (state, one)))
                 for order, state, passed in paths for start, one, _ in counted if start == state]
    return Lattice(counted, [(order, step, *edge) for order, _, passed in paths for step, edge in enumerate(passed, 1)])


def filter_audit(rows: DataFrame, names: str, needs: Mapping[str, str] | None = None) -> DataFrame:
    """One row for each part, order of filters and step, zeros included.

    ``rows`` has one row per document: part, fails (the bit mask of the filters it fails, the first letter of
    ``names`` lowest), good and toxic (booleans). The counts of a step are those of documents of the part: kept
    after it, removed by it, redundant (fail its filter but went before), unique_fails (fail no other filter),
    good_lost and toxic_lost (removed by it), and shapley (removed by its filter, summed over all orders).
    An empty table gives no rows.
    """
    spark, paths = rows.sparkSession, lattice(names, needs)
    counts = rows.groupBy("part", "fails").agg(
        F.count("*").alias("n"), F.count_if("good").alias("n_good"), F.count_if("toxic").alias("n_toxic"))
    edges = F.array(*[F.struct(F.lit(state).alias("state"), F.lit(one).alias("filter"), F.lit(orders).alias("orders"))
                      for state, one, orders in paths.edges])
    went, fails = F.col("fails").bitwiseAND(F.col("state")) != 0, F.col("fails").bitwiseAND(F.col("filter")) != 0

    def total(condition: Column, column: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    by_edge = (counts.select("*", F.inline(edges)).groupBy("part", "state", "filter", "orders").agg(
        total(~went & ~fails).alias("kept"), total(~went & fails).alias("removed"), total(went & fails).alias("redundant"),
        total(F.col("fails") == F.col("filter")).alias("unique_fails"),
        total(~went & fails, "n_good").alias("good_lost"), total(~went & fails, "n_toxic").alias("toxic_lost")))
    by_edge = stored(by_edge, "audit-edges")
    shapley = by_edge.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    steps = spark.createDataFrame(paths.steps, "filter_order string, step int, state int, filter int")
    return (by_edge.join(shapley, ["part", "filter"]).join(F.broadcast(steps), ["state", "filter"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                    "toxic_lost", "shapley"))


def text_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which of five filters, A to E, each document fails, as rows for ``filter_audit``; part is its language.

    A: too few words. B: too few distinct words. C: too many capitals. D: symbols of markup or code.
    E: a copy of the text of a smaller doc_id. Null texts and languages count as empty, rows without doc_id
    are left out, repeated rows count as often as they occur, and a label counts once however often it is given.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    judged = (docs.where("doc_id IS NOT NULL")
              .select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
                      text.alias("text"), words.alias("words"))
              .select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("text_key"),
                      F.size("words").alias("n_words"), F.size(F.array_distinct("words")).alias("n_distinct"),
                      F.length("text").alias("n_chars"), F.length(F.translate("text", CAPITALS, "")).alias("n_others"),
                      F.col("text").rlike(SYMBOLS).alias("symbols")))
    conditions = [F.col("n_words") < LEAST_WORDS, F.col("n_distinct") * 100 < F.col("n_words") * LEAST_DISTINCT_PERCENT,
                  (F.col("n_chars") - F.col("n_others")) * 100 > F.col("n_chars") * MOST_CAPITALS_PERCENT, F.col("symbols")]
    own = sum((F.when(condition, 1 << at).otherwise(0) for at, condition in enumerate(conditions)), F.lit(0))
    judged = stored(judged.select("doc_id", "part", "text_key", own.alias("own")), "audited-texts")
    first = judged.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.where("quality = 1 OR toxic = 1").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return (judged.join(first, ["text_key", "doc_id"], "left").join(known, "doc_id", "left")
            .select("part", (F.col("own") + F.when(F.col("first"), 0).otherwise(1 << len(conditions))).alias("fails"),
                    "good", "toxic"))


def filter_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """What do five common text filters remove, in each language and in every order they may run in?"""
    return filter_audit(text_failures(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")), "ABCDE")

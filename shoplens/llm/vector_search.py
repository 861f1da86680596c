"""Exact search for the vectors with the highest inner products, by best-first search in M-trees.

An M-tree needs a distance. Each vector gets one more component that brings all of them to the length of the
longest one, and queries get a zero there; then a higher inner product is a shorter distance. Vectors are dealt
to cells around routing vectors from a sample, and each cell is cut into trees of bounded size. A tree's pages
store a routing vector, a covering radius and the distance to the level above, and so do their entries.

A search takes nodes in the order of the best inner product that they may hold, and ends when that is worse than
what has been found. By the triangle inequality, stored distances show for many nodes and entries that they can't
be good enough, before their own distance to the query is computed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.corpus import read_table, stored

#: Vectors in a tree, and in one of its pages, at most.
TREE_ROWS, PAGE_ROWS = 4096, 128
#: At most so many vectors are sampled as routing vectors of cells and for a first bound on each query's results.
SAMPLE_ROWS = 2048
#: Queries that are searched for at once.
BLOCK_ROWS = 8192
#: More than the rounding errors of a distance.
SLACK = 1e-6

_TREE = ("vectors binary, ids array<long>, reach array<double>, starts array<int>, routing array<int>, "
         "radius array<double>, above array<double>, least_id array<long>, top int, top_radius double")


def whole_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, vector): components as whole multiples of 1 / ``scale``, rounded down. Rows without vec_id, and
    vectors that are null or hold null or non-finite components, are left out."""
    def finite(value: Column) -> Column:
        return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))

    return vectors.where(F.col("vec_id").isNotNull() & F.forall("embedding", finite)).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda value: F.floor(value.cast("double") * scale)).alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists as rows of a matrix; shorter ones are continued with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    matrix = np.zeros((len(column), width))
    matrix[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return matrix


class Space:
    """Distances between vectors that have been brought to the length of the longest one."""

    def __init__(self, width: int, longest: float) -> None:
        self.width, self.longest = width, longest  # the square of the length
        self.kind = np.min_scalar_type(-int(longest ** 0.5) - 1)

    def lift(self, matrix: np.ndarray) -> np.ndarray:
        """The added component of each row."""
        return np.sqrt(np.maximum(self.longest - (matrix * matrix).sum(axis=1), 0))

    def between(self, matrix: np.ndarray, lifted: np.ndarray, one: np.ndarray, one_lifted: float) -> np.ndarray:
        apart = matrix - one
        return np.sqrt((apart * apart).sum(axis=1) + (lifted - one_lifted) ** 2)


def _to_cells(space: Space, centres: np.ndarray):
    """Add the nearest centre and the distance to it."""
    lifted = space.lift(centres)
    squares = (centres * centres).sum(axis=1) + lifted * lifted

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch.column(1), space.width)
            near = squares - 2 * (matrix @ centres.T + np.outer(space.lift(matrix), lifted))
            cell = near.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell, pa.int32()), pa.array(near[np.arange(len(cell)), cell])],
                ["vec_id", "vector", "cell", "distance"])
    return assign


def build_tree(space: Space, ids: np.ndarray, matrix: np.ndarray) -> dict:
    """An M-tree of three levels: its top, pages, and entries. Every routing vector is one of the entries."""
    lifted = space.lift(matrix)
    seeds = np.linspace(0, len(ids) - 1, -(-2 * len(ids) // PAGE_ROWS)).astype(int)
    distances = np.stack([space.between(matrix, lifted, matrix[seed], lifted[seed]) for seed in seeds])
    nearest = distances.argmin(axis=0)
    reach = distances[nearest, np.arange(len(ids))]
    order = np.lexsort((ids, reach, nearest))
    starts, routing = [], []
    for page in range(len(seeds)):
        first, last = np.searchsorted(nearest[order], [page, page + 1])
        for start in range(first, last, PAGE_ROWS):
            starts.append(start)
            routing.append(int(seeds[page]))
    place = np.argsort(order)
    matrix, lifted, ids, reach = matrix[order], lifted[order], ids[order], reach[order]
    routing = place[routing]
    top = int(space.between(matrix, lifted, matrix.mean(axis=0), lifted.mean()).argmin())
    from_top = space.between(matrix, lifted, matrix[top], lifted[top])
    return {"vectors": matrix.astype(space.kind).tobytes(), "ids": ids, "reach": reach, "starts": [*starts, len(ids)],
            "routing": routing, "radius": np.maximum.reduceat(reach, starts), "above": from_top[routing],
            "least_id": np.minimum.reduceat(ids, starts), "top": top, "top_radius": from_top.max()}


def _to_trees(space: Space):
    """Trees from rows sorted by cell; each holds rows of one cell."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("vectors", pa.binary()), ("ids", pa.list_(pa.int64())), ("reach", pa.list_(pa.float64())),
                            ("starts", pa.list_(pa.int32())), ("routing", pa.list_(pa.int32())), ("radius", pa.list_(pa.float64())),
                            ("above", pa.list_(pa.float64())), ("least_id", pa.list_(pa.int64())), ("top", pa.int32()),
                            ("top_radius", pa.float64())])
        waiting, cell = [], None

        def tree() -> pa.RecordBatch:
            ids, matrices = zip(*waiting)
            return pa.RecordBatch.from_pylist([build_tree(space, np.concatenate(ids), np.concatenate(matrices))], schema)

        for batch in batches:
            ids, matrix, cells = batch.column(0).to_numpy(), _matrix(batch.column(1), space.width), batch.column(2).to_numpy()
            start = 0
            while start < len(ids):
                room = TREE_ROWS - sum(len(part) for part, _ in waiting)
                if waiting and (cells[start] != cell or not room):
                    yield tree()
                    waiting, room = [], TREE_ROWS
                cell = cells[start]
                end = min(start + room, int(np.searchsorted(cells, cell, "right")))
                waiting.append((ids[start:end], matrix[start:end]))
                start = end
        if waiting:
            yield tree()
    return build


class Found:
    """The best results of one query so far."""

    def __init__(self, own_id: int, most: int, least_score: float) -> None:
        self.own_id, self.most, self.worst = own_id, most, (least_score, np.iinfo(np.int64).max)
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        fit = (scores >= self.worst[0]) & (ids != self.own_id)
        if fit.any():
            ids, scores = np.concatenate((self.ids, ids[fit])), np.concatenate((self.scores, scores[fit]))
            best = np.lexsort((ids, -scores))[:self.most]
            self.ids, self.scores = ids[best], scores[best]
            if len(best) == self.most:
                self.worst = (self.scores[-1], self.ids[-1])


class Tree:
    """A stored tree, unpacked."""

    def __init__(self, space: Space, row: dict) -> None:
        self.ids, self.starts = np.asarray(row["ids"]), row["starts"]
        self.matrix = np.frombuffer(row["vectors"], space.kind).reshape(len(self.ids), -1).astype(float)
        self.reach, self.radius, self.above = (np.asarray(row[name]) for name in ("reach", "radius", "above"))
        self.least_id, self.top_radius = row["least_id"], row["top_radius"]
        self.top, self.routing = self.matrix[row["top"]], self.matrix[row["routing"]]


def search(space: Space, trees: list[Tree], query: np.ndarray, found: Found) -> None:
    """Add the best entries of the trees to what was found."""
    whole = query @ query + space.longest  # a distance d from the query is an inner product of (whole - d * d) / 2

    def limit() -> float:
        """The distance at which entries are no longer good enough."""
        return max(whole - 2 * found.worst[0], 0) ** 0.5 + SLACK

    def away(scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(whole - 2 * scores, 0))

    tops = away(np.stack([tree.top for tree in trees]) @ query)
    nodes = [(max(away_top - tree.top_radius, 0), at, -1, away_top) for at, (tree, away_top) in enumerate(zip(trees, tops.tolist()))]
    heapq.heapify(nodes)
    while nodes:
        nearest, at, page, distance = heapq.heappop(nodes)
        reachable = limit()
        if nearest > reachable:
            break
        tree = trees[at]
        if page < 0:
            open_pages = np.flatnonzero(np.abs(distance - tree.above) - tree.radius <= reachable)
            distances = away(tree.routing[open_pages] @ query)
            least = np.maximum(distances - tree.radius[open_pages], 0)
            for node in zip(least.tolist(), [at] * len(least), open_pages.tolist(), distances.tolist()):
                if node[0] <= reachable:
                    heapq.heappush(nodes, node)
            continue
        if tree.least_id[page] > found.worst[1] and (whole - max(nearest - SLACK, 0) ** 2) / 2 < found.worst[0] + 0.5:
            continue  # can only tie with the worst result, and would lose by its ids
        start, end = tree.starts[page], tree.starts[page + 1]
        near = np.flatnonzero(np.abs(distance - tree.reach[start:end]) <= reachable) + start
        found.add(tree.ids[near], tree.matrix[near] @ query)


def _search_block(space: Space, ids: np.ndarray, matrix: np.ndarray, sample_ids: np.ndarray, sample: np.ndarray, most: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = []
        for own_id, query in zip(ids.tolist(), matrix):
            scores = np.sort((sample @ query)[sample_ids != own_id])
            results.append(Found(own_id, most, scores[-most] if len(scores) >= most else -np.inf))
        for batch in batches:
            trees = [Tree(space, row) for row in batch.to_pylist()]
            for query, found in zip(matrix if trees else (), results):
                search(space, trees, query, found)
        for found in results:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found.ids), found.own_id)), pa.array(found.ids), pa.array(found.scores.astype(np.int64))],
                ["query_id", "vec_id", "score"])
    return find


def top_inner_products(vectors: DataFrame, queries: DataFrame, most: int = 10) -> DataFrame:
    """For each query the ``most`` other vectors with the highest inner products: query_id, rank (from 1), vec_id, score.

    Both tables have rows (vec_id, vector) with whole components, as ``whole_vectors`` gives them. Ties go to the
    smaller vec_id; a query gets fewer rows if there are fewer other vectors, and its own vec_id never. Shorter vectors
    count as continued with zeros. An empty table gives no rows. Scores are exact if squared lengths stay below 2 ** 53.
    """
    spark = vectors.sparkSession
    square = F.aggregate("vector", F.lit(0.0), lambda total, value: total + value.cast("double") * value)
    rows, width, longest = vectors.unionByName(queries).agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
    results = "query_id long, vec_id long, score long"
    if not rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(width, 1)
    space = Space(width, longest)

    def taken(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        part = table.select("vec_id", "vector").toArrow().combine_chunks()
        return part["vec_id"].to_numpy(), _matrix(part["vector"].combine_chunks(), width)

    sample_ids, sample = taken(vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS))
    centres = sample[:max(1, min(len(sample), rows // TREE_ROWS))]
    trees = stored(
        vectors.mapInArrow(_to_cells(space, centres), "vec_id long, vector array<long>, cell int, distance double")
        .repartitionByRange("cell", "distance", "vec_id").sortWithinPartitions("cell", "distance", "vec_id")
        .mapInArrow(_to_trees(space), _TREE), "vector-trees")

    blocks = -(-queries.count() // BLOCK_ROWS)
    found = None
    for block in range(blocks):
        ids, matrix = taken(queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block))
        if len(ids):
            part = stored(trees.mapInArrow(_search_block(space, ids, matrix, sample_ids, sample, most), results), "vector-results")
            found = part if found is None else found.unionByName(part)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def vector_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which ten vectors have the highest inner products with every hundredth one?"""
    vectors = whole_vectors(read_table(spark, folder, "embeddings"))
    return top_inner_products(vectors, vectors.where("vec_id % 100 = 0"))

"""The search in M-trees against the inner products of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from shoplens.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, vector string"


def best_pairs(vectors: dict[int, np.ndarray], queries: list[int], most: int) -> set:
    found = set()
    for query in queries:
        scores = sorted((-int(vectors[query] @ other), i) for i, other in vectors.items() if i != query)
        found |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:most], 1)}
    return found


@pytest.fixture
def small_trees(monkeypatch):
    monkeypatch.setattr(vector_search, "TREE_ROWS", 200)
    monkeypatch.setattr(vector_search, "PAGE_ROWS", 16)
    monkeypatch.setattr(vector_search, "SAMPLE_ROWS", 40)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 30)


def test_search_equals_all_pairs(spark, small_trees):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 8))
    whole = np.floor((centres[draw.integers(0, 12, 1500)] + draw.normal(size=(1500, 8)) * 0.1) * 1024) / 1024
    whole[300:800] = whole[300]  # a third are copies
    whole[7] *= 30
    rows = [(i, vector.tolist(), "clash") for i, vector in enumerate(whole)]
    odd = [(5000, None, ""), (5001, [1.0, None], ""), (5002, [float("nan")] * 8, ""), (5003, [float("-inf")] * 8, ""), (None, [1.0] * 8, "")]
    short = [(6000, [], ""), (6001, [2.5], "")]
    table = spark.createDataFrame([*rows, *odd, *short], SCHEMA).repartition(4)
    vectors = vector_search.whole_vectors(table)
    found = vector_search.top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), 7).collect()
    known = {i: np.floor(np.array([*vector, *[0.0] * (8 - len(vector))]) * 1024) for i, vector, _ in [*rows, *short]}
    assert {tuple(row) for row in found} == best_pairs(known, [i for i in known if i % 20 == 0], 7)
    assert len(found) == 7 * 76


def test_few_vectors(spark):
    for rows in ([], [(0, [1.0, 2.0], "")], [(0, [], ""), (3, [], "")],
                 [(0, [1.0, 2.0], ""), (3, [0.5, -0.5], ""), (4, [0.5, -0.5], "")]):
        vectors = vector_search.whole_vectors(spark.createDataFrame(rows, SCHEMA))
        found = vector_search.top_inner_products(vectors, vectors.where("vec_id = 0"))
        assert found.columns == ["query_id", "rank", "vec_id", "score"]
        assert [row["vec_id"] for row in found.orderBy("rank").collect()] == [i for i, _, _ in rows if i]


def test_pages_hold_their_entries():
    draw = np.random.default_rng(5)
    matrix = np.floor(draw.normal(size=(900, 6)) * 50)
    space = vector_search.Space(6, float((matrix ** 2).sum(axis=1).max()))
    row = vector_search.build_tree(space, np.arange(900), matrix)
    tree = vector_search.Tree(space, row)
    assert sorted(map(tuple, tree.matrix)) == sorted(map(tuple, matrix))
    lifted = space.lift(tree.matrix)
    for page, (start, end) in enumerate(zip(tree.starts, tree.starts[1:])):
        assert 0 < end - start <= vector_search.PAGE_ROWS
        routing = row["routing"][page]
        distances = space.between(tree.matrix[start:end], lifted[start:end], tree.matrix[routing], lifted[routing])
        assert np.allclose(distances, tree.reach[start:end]) and tree.radius[page] == tree.reach[start:end].max()


def test_search_computes_few_distances():
    """Half of the vectors lie far away from the query and are never compared with it."""
    draw = np.random.default_rng(6)
    near, far = (np.floor(draw.normal(size=(2000, 4)) + 400 * np.eye(4)[i]) for i in (0, 1))
    matrix = np.concatenate((near, far))
    space = vector_search.Space(4, float((matrix ** 2).sum(axis=1).max()))
    tree = vector_search.Tree(space, vector_search.build_tree(space, np.arange(4000), matrix))
    compared = []

    class Counting(vector_search.Found):
        def add(self, ids, scores):
            compared.extend(ids)
            super().add(ids, scores)

    found = Counting(0, 10, -np.inf)
    vector_search.search(space, [tree], matrix[0], found)
    assert max(compared) < 2000 and set(found.ids) == {i for _, _, i, _ in best_pairs(dict(enumerate(matrix)), [0], 10)}

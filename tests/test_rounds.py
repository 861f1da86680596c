"""Further rounds of a fitted factorisation equal a longer fit."""

from __future__ import annotations

import numpy as np
import pytest

from shoplens.models import als, rounds
from shoplens.plans import recommend as rc


def factors(model) -> dict:
    return {(row["side"], row["id"]): np.array(row["factor"]) for row in als.factor_rows(model).collect()}


@pytest.mark.parametrize("cells", [rounds.CELLS_AT_ONCE, 12])
def test_further_rounds_equal_a_longer_fit(spark, monkeypatch, cells):
    """Also for repeated pairs, negative ids, users of one rating and of many, and where a user's ratings are taken in parts."""
    monkeypatch.setattr(rounds, "CELLS_AT_ONCE", cells)
    rows = [(user, (user * user + at) % 30 - 5, 1 + (user + at * at) % 5) for user in range(-20, 60) for at in range(1 + user % 7)]
    rows += [(99, item, 1 + item % 5) for item in range(-5, 25)] + [(7, 20, 1), (7, 20, 5), (7, 20, 5)]
    ratings = spark.createDataFrame(rows, "customer_id int, product_id int, recommend_level int")
    start = als.fit_als(ratings, als.AlsParams(rank=4, max_iter=1))
    blocks = rounds.rating_blocks(ratings)
    models = rounds.more_rounds(start, blocks, (11, 2))
    assert models.keys() == {2, 11}
    for more, model in models.items():
        found, expected = factors(model), factors(als.fit_als(ratings, als.AlsParams(rank=4, max_iter=1 + more)))
        assert found.keys() == expected.keys()
        assert all(np.allclose(found[key], expected[key], atol=1e-4) for key in expected)


def test_tuning_shares_the_first_rounds(spark, sf0001, monkeypatch):
    """Points that differ in their rounds only begin with one fit, and are measured as if each had its own."""
    fit, begun = als.fit_als, []
    monkeypatch.setattr(als, "fit_als", lambda training, params: begun.append(params.max_iter) or fit(training, params))
    grid = {"ranks": (3,), "reg_params": (0.1,)}
    both = rc.tune_als_hyperparameters_job(spark, sf0001, max_iters=(4, 2), **grid).collect()
    assert begun == [1]
    assert [row["max_iter"] for row in both] == [4, 2]
    monkeypatch.setattr(rc, "more_rounds", lambda model, blocks, rounds, reg: {more: fit(
        rc.rp.training_ratings(rc.read_table(spark, sf0001, "reviews")), als.AlsParams(rank=3, max_iter=1 + more, reg_param=reg))
        for more in rounds})
    for row in both:
        alone = rc.tune_als_hyperparameters_job(spark, sf0001, max_iters=(row["max_iter"],), **grid).first()
        assert (row["validation_rows"], row["rmse"]) == (alone["validation_rows"], pytest.approx(alone["rmse"], rel=1e-5))

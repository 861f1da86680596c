"""Fitted factorisation models, kept for the jobs that follow as long as their training data stay the same."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import SparkSession

from shoplens.models.als import AlsParams
from shoplens.sinks.tables import exists
from shoplens.sources.tables import table_state

_MODELS: dict[tuple, ALSModel] = {}


def kept_model(spark: SparkSession, folder: str, tables: tuple[str, ...], params: AlsParams, fit: Callable[[], ALSModel],
               model_dir: str | None = None) -> ALSModel:
    """The model that ``fit`` makes of the folder's ``tables`` with ``params``, fitted once per session.

    With ``model_dir`` it is also kept on storage, for other sessions. Models are told apart by their settings and
    by the size and time of change of the tables' files, so a changed table is never served by an old model."""
    state = tuple(table_state(spark, folder, table) for table in tables)
    key = (spark.sparkContext.applicationId, folder, tables, state, params, model_dir)
    if key not in _MODELS:
        if model_dir:
            data = hashlib.md5(repr((tables, state)).encode()).hexdigest()[:12]
            model_dir = f"{model_dir}/rank={params.rank},iterations={params.max_iter},lambda={params.reg_param},data={data}"
        if model_dir and exists(spark, model_dir):
            _MODELS[key] = ALSModel.load(model_dir)
        else:
            _MODELS[key] = fit()
            if model_dir:
                _MODELS[key].save(model_dir)
    return _MODELS[key]


def forget_models() -> None:
    """Drop every kept model from memory, so the next job fits or loads afresh."""
    _MODELS.clear()

"""The stages from raw documents to tokens, run one after the other."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest

from shoplens.llm import byte_bpe


def test_stages_keep_clean_documents_and_go_on_where_they_stopped(spark, sf0001, tmp_path, monkeypatch):
    documents = {row["doc_id"]: row for row in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    labels = {row["doc_id"]: row for row in spark.read.parquet(f"{sf0001}/labels.parquet").collect()}

    def stop(*_):
        raise InterruptedError

    stages = list(corpus_pipeline.STAGES)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:4], (stages[4][0], stop)])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, sf0001, str(tmp_path))
    cleaned = spark.read.parquet(f"{tmp_path}/benchmark-leaks/rows-*")
    assert cleaned.columns == spark.read.parquet(f"{sf0001}/documents.parquet").columns
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*((name, stop) for name, _ in stages[:4]), stages[4]])
    tokens = corpus_pipeline.run(spark, sf0001, str(tmp_path))

    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    texts = {row["doc_id"]: bytes(row["decoded"]).decode() for row in byte_bpe.decode_documents(tokens, path).collect()}
    assert texts == {row["doc_id"]: row["text"] or "" for row in cleaned.collect()}
    assert len(set(texts.values())) == len(texts)  # one of each group of copies
    good = [i for i, label in labels.items() if label["quality"] == 1 and label["toxic"] == 0]
    toxic = [i for i, label in labels.items() if label["toxic"] == 1]
    assert set(texts) <= set(documents)
    assert sum(i in texts for i in good) >= 0.5 * len(good) and sum(i in texts for i in toxic) <= 0.1 * len(toxic)

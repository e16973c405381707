import random

import numpy as np
import pytest

from rxgradient.llm.attention import AttentionModel
from rxgradient.llm.quality_model import (
    PASSAGE_WORDS,
    score_quality,
    train_quality_model,
)
from rxgradient.llm.training import bounded_sample
from tests.llm import corpus
from tests.support import make_df, to_sorted_tuples

LABELLED_SCHEMA = "text STRING, label INT"


def example(seed):
    """Return an eight-passage document and the index of its junk passage (None for even seeds)."""
    passages = [corpus.generate_text(10 * seed + i, PASSAGE_WORDS) for i in range(8)]
    junk_index = random.Random(seed).randrange(8) if seed % 2 else None
    if junk_index is not None:
        passages[junk_index] = passages[junk_index].replace(" ", "$ ")
    return " ".join(passages), junk_index


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (text, int(junk_index is None)) for text, junk_index in map(example, range(200))
    ]
    return train_quality_model(
        make_df(spark, LABELLED_SCHEMA, [*rows, ("unlabelled", None)]), steps=200
    )


def test_gradient_matches_finite_differences():
    features = np.random.default_rng(0).normal(size=(7, 4))
    counts = np.array([1, 4, 2])
    labels = np.array([1, 0, 1])
    model = AttentionModel.fit(features, counts, labels, steps=20, hidden=3, seed=0)

    def loss():
        return -np.log(np.abs(1 - labels - model.predict(features, counts)[0])).mean()

    corpus.assert_gradient(
        model.weights, model.gradient(features, counts, labels), loss
    )


def test_attention_identifies_junk_passage_in_unseen_documents(spark, model):
    texts, junk_indices = zip(*map(example, range(1000, 1060)))
    rows_by_id = corpus.collect_by_key(
        score_quality(corpus.make_documents(spark, texts), model)
    )
    for doc_id, junk_index in enumerate(junk_indices):
        assert (rows_by_id[doc_id]["score"] > 0.5) == (junk_index is None)
        assert junk_index is None or rows_by_id[doc_id]["attention"][junk_index] > 0.5


def test_scores_edge_case_rows(spark, model):
    texts = [*corpus.EDGE_CASE_TEXTS, corpus.generate_text(1, 1000 * PASSAGE_WORDS)]
    docs = corpus.with_conflicting_columns(
        corpus.make_documents_with_ids(spark, [(None, text) for text in texts * 2])
    )
    rows = score_quality(docs, model).collect()
    assert all(
        0 <= row.score <= 1 and sum(row.attention) == pytest.approx(1) for row in rows
    )
    assert (
        sorted(len(row.attention) for row in rows) == [1] * (len(rows) - 2) + [1000] * 2
    )
    assert len({(row.text, round(row.score, 9)) for row in rows}) == len(texts)
    assert score_quality(docs.limit(0), model).isEmpty()


def test_model_without_training_data_scores_one_half(spark):
    model = train_quality_model(make_df(spark, LABELLED_SCHEMA, []))
    assert to_sorted_tuples(
        score_quality(corpus.make_documents(spark, [None]), model).select("score")
    ) == [(0.5,)]


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    docs = corpus.make_documents(
        spark, [f"{i % 100:010d}" for i in range(300)] + ["x" * 2000]
    )
    assert bounded_sample(docs, 7, 1000, 0).count() == 7
    byte_limited = to_sorted_tuples(bounded_sample(docs, 50, 45, 0))
    assert len(byte_limited) == 4 and byte_limited == to_sorted_tuples(
        bounded_sample(docs.repartition(5), 50, 45, 0)
    )

"""Tests for toxicity model training and scoring on held-out texts. All insults are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from floodgauge.llm import toxicity
from floodgauge.llm.ftrl import FtrlProximal
from floodgauge.llm.ngrams import TokenizedTexts
from tests.compare import rows
from tests.llm.corpora import (
    make_docs_df,
    sort_nulls_first,
    edge_case_docs,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def _make_labelled_text(doc_id: int) -> tuple[str, int]:
    """Return a (text, label) pair where toxicity depends on a keyword or only on word order."""
    label = int(doc_id % 4 == 0)
    filler = generate_text(-doc_id, 1)
    phrase = f"you {filler} turnip" if label else f"turnip {filler} you"
    signal = "Blockhead!" if doc_id % 8 == 0 else "" if doc_id % 2 else phrase
    return (
        f"{generate_text(doc_id, 8)} {signal} {generate_text(doc_id + 10**6, 8)} {signal}",
        label,
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (doc_id, _make_labelled_text(doc_id)[0]) for doc_id in range(1200)
    ] + edge_case_docs()
    labels = [(doc_id, _make_labelled_text(doc_id)[1]) for doc_id in range(1200)]
    labels += [
        (None, 1),
        (9001, 0),
        (9002, None),
        (9004, 0),
        (9005, 0),
        (9005, 0),
        (7777, 1),
    ]
    return toxicity.train(
        make_docs_df(spark, docs),
        spark.createDataFrame(labels, LABELS_SCHEMA).coalesce(2),
    )


def test_model_is_sparse_and_accurate_on_held_out_texts(spark, model):
    doc_ids = range(2000, 2400)
    docs_df = make_docs_df(
        spark, [(doc_id, _make_labelled_text(doc_id)[0]) for doc_id in doc_ids]
    )
    scores = dict(rows(toxicity.score(docs_df, model), "doc_id", "score"))
    assert sum(
        (scores[n] >= 0.5) == _make_labelled_text(n)[1] for n in doc_ids
    ) >= 0.98 * len(doc_ids)
    assert len(model.weights) < 200


def test_drop_toxic_removes_toxic_docs_and_keeps_edge_cases(spark, model):
    docs_df = make_docs_df(
        spark,
        [
            *edge_case_docs(),
            (1, _make_labelled_text(8)[0]),
            (None, _make_labelled_text(16)[0]),
        ],
    )
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and rows(
        filtered_df, "doc_id", "text"
    ) == sort_nulls_first(edge_case_docs())


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = make_docs_df(spark, [(doc_id, f"word{doc_id}") for doc_id in range(40)])
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id % 2) AS toxic")
    config = toxicity.TrainingConfig(rows_per_class=5, l1=0)
    base_model, repartitioned_model = (
        toxicity.train(df, labels_df, config)
        for df in (docs_df, docs_df.repartition(3))
    )
    assert len(base_model.weights) == 2 * 5 + 1
    assert np.array_equal(base_model.weights, repartitioned_model.weights)


def test_model_trained_without_labels_scores_zero(spark):
    docs_df = make_docs_df(spark, [(1, "blockhead")])
    untrained_model = toxicity.train(
        docs_df, docs_df.selectExpr("doc_id", "int(NULL) AS toxic")
    )
    assert rows(toxicity.score(docs_df, untrained_model), "score") == [(0.0,)]


def test_features_are_unigrams_and_skip_bigrams():
    texts = ["", "A b, a B é", "?", generate_text(1, 50), "a"]
    text_indices, feature_indices, counts = TokenizedTexts(texts).features(bits=40)
    for i, text in enumerate(texts):
        words = text.lower().replace(",", "").replace("?", "").split()
        expected = Counter(
            (gap, *pair) for gap in range(4) for pair in zip(words, words[gap:])
        )
        assert sorted(counts[text_indices == i]) == sorted(expected.values())
    assert feature_indices[-1] in feature_indices[text_indices == 1]


def test_ftrl_proximal_matches_published_update_rule():
    alpha, beta, l1, l2 = 0.5, 1.0, 0.8, 0.1
    learner = FtrlProximal(8, alpha, beta, l1, l2)
    rng = random.Random(1)
    z, n = [0.0] * 8, [0.0] * 8

    def compute_weight(i: int) -> float:
        denominator = (beta + math.sqrt(n[i])) / alpha + l2
        return (
            0.0 if abs(z[i]) <= l1 else (math.copysign(l1, z[i]) - z[i]) / denominator
        )

    for _ in range(200):
        active_features = rng.sample(range(8), 3)
        label = int(0 in active_features)
        weights = {i: compute_weight(i) for i in active_features}
        gradient = 1 / (1 + math.exp(-sum(weights.values()))) - label
        for i in active_features:
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / alpha
            z[i], n[i] = z[i] + gradient - sigma * weights[i], n[i] + gradient**2
        learner.learn(np.array(active_features), np.ones(3, np.float32), label, 1.0)
    expected = {i: compute_weight(i) for i in range(8) if compute_weight(i)}
    assert dict(zip(*learner.sparse_weights())) == pytest.approx(expected, abs=1e-4)

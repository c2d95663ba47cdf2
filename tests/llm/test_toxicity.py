"""Tests for the toxicity classifier, using texts with synthetic insults."""

import random

import numpy as np
import pytest

from tests.building import create_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_words
from tillhouse.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)

INSULTS = ["grobblewit", "snarkface", "dungwhistle"]
MISSPELT = ["GROBLEWIT!", "snarkfaces", "dungwistle"]
COMMON_WORDS = generate_words("common", 400)


def generate_comment(seed, insults=()):
    rng = random.Random(seed)
    words = rng.choices(COMMON_WORDS, k=60) + rng.choices(insults or COMMON_WORDS, k=3)
    return " ".join(rng.sample(words, len(words)))


def labels(spark, rows):
    return create_df(spark, "doc_id long, toxic int", rows)


TRAINING_EXAMPLES = [
    (doc_id, generate_comment(doc_id, INSULTS if doc_id % 5 == 0 else ()))
    for doc_id in range(200)
]
LABELS = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]


@pytest.fixture(scope="module")
def model(spark):
    edge_labels = [(None, 1), (-3, 0), (-2, None), (9_001, 0), (9_001, 0), (777, 1)]
    return train_toxicity(
        documents(spark, TRAINING_EXAMPLES + EDGE_CASE_ROWS),
        labels(spark, LABELS + edge_labels),
    )


def predict_toxicity(spark, model, texts):
    return [
        row[1]
        for row in collect_sorted_rows(
            score_toxicity(documents(spark, enumerate(texts)), model),
            "doc_id",
            "predicted",
        )
    ]


@pytest.mark.parametrize(
    ("insults", "predicted"), [((), 0), (INSULTS, 1), (MISSPELT, 1)]
)
def test_classifies_unseen_texts_and_misspellings(spark, model, insults, predicted):
    assert (
        predict_toxicity(
            spark, model, [generate_comment(seed, insults) for seed in range(500, 530)]
        )
        == [predicted] * 30
    )


def test_training_updates_embeddings_and_softmax_weights(model):
    assert np.linalg.norm(model.embeddings) > 1
    assert not np.allclose(
        model.output,
        np.random.default_rng(TrainingConfig().seed).normal(size=model.output.shape),
    )


def test_training_is_independent_of_row_order_and_partitioning_and_respects_limits(
    spark,
):
    config = TrainingConfig(max_examples=80, max_grams=50, steps=20)
    first = train_toxicity(
        documents(spark, TRAINING_EXAMPLES, 1), labels(spark, LABELS), config
    )
    second = train_toxicity(
        documents(spark, TRAINING_EXAMPLES[::-1], 5),
        labels(spark, LABELS[::-1]),
        config,
    )
    assert first.embeddings.shape == (50, config.dimensions)
    assert np.array_equal(first.grams, second.grams) and np.array_equal(
        first.embeddings, second.embeddings
    )


def test_scores_all_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    scores = collect_sorted_rows(
        score_toxicity(documents(spark, EDGE_CASE_ROWS), model), "doc_id", "score"
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.5 for _, score in scores
    )
    assert len({score for doc_id, score in scores if doc_id in (-3, -2, -1)}) == 1
    assert predict_toxicity(
        spark, model, [LONG_TEXT, LONG_TEXT + " snarkface" * 30_000]
    ) == [0, 1]


def test_drop_toxic_preserves_non_toxic_rows(spark, model):
    toxic_rows = [
        (None, generate_comment(1, INSULTS)),
        *[(9_001, generate_comment(2, INSULTS))] * 2,
    ]
    assert_same_rows(
        drop_toxic(documents(spark, EDGE_CASE_ROWS + toxic_rows), model),
        documents(spark, EDGE_CASE_ROWS),
    )


def test_empty_input_returns_no_rows_and_untrained_model_predicts_non_toxic(
    spark, model
):
    assert predict_toxicity(spark, model, []) == []
    untrained_model = train_toxicity(documents(spark, []), labels(spark, []))
    assert predict_toxicity(
        spark, untrained_model, [generate_comment(1, INSULTS), None]
    ) == [0, 0]

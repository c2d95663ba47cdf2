"""Test language identification on synthetic languages, and Viterbi decoding against exhaustive search."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.building import create_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents
from tillhouse.llm import language_id
from tillhouse.llm.language_id import identify_languages, train_language_model, viterbi
from tillhouse.llm.ragged import lengths_to_offsets

SYLLABLES = {
    "aa": "ka mo ri ta ne lu",
    "bb": "sch ung ta ber ne keit",
    "cc": "да ни ко ру",
}


def generate_language_text(language, n_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_language_text(language, 60, seed))
        for language in SYLLABLES
        for seed in range(1, 9)
    ]
    edge_case_rows = [(None, "unlabelled"), ("dd", None), ("ee", "123 ..."), rows[0]]
    return train_language_model(
        create_df(spark, "lang string, text string", rows + edge_case_rows)
    )


def predict_languages(spark, model, *texts, **options):
    return (
        identify_languages(documents(spark, enumerate(texts)), model, **options)
        .sort("doc_id")
        .collect()
    )


def test_training_skips_languages_without_alphabetic_text(model):
    assert model.languages == list(SYLLABLES)


def test_splits_mixed_text_into_spans_and_predicts_language_with_most_letters(
    spark, model
):
    [prediction] = predict_languages(
        spark,
        model,
        f"{generate_language_text('aa', 20)}. {generate_language_text('bb', 50).upper()}, 42 {generate_language_text('aa', 10)}",
    )
    assert prediction.spans == [("aa", 0, 20), ("bb", 20, 50), ("aa", 70, 10)]
    assert prediction.lang_pred == "bb" and 0.6 < prediction.score < 0.8


def test_single_foreign_word_switches_language_only_with_different_script_or_zero_penalty(
    spark, model
):
    loanword_text, mixed_script_text = (
        f"{generate_language_text('aa', 5)} {word} {generate_language_text('aa', 5)}"
        for word in ("schungkeit", "жуть")
    )
    assert [
        len(row.spans)
        for row in predict_languages(spark, model, loanword_text, mixed_script_text)
    ] == [1, 3]
    assert predict_languages(spark, model, loanword_text, switch_penalty=0)[0].spans[
        1
    ] == ("bb", 5, 1)


def test_handles_edge_cases_unknown_script_and_long_text(spark, model):
    long_text = (
        f"{generate_language_text('aa', 20_000)} {generate_language_text('cc', 30_000)}"
    )
    rows = [
        (None, "kamori"),
        (1, None),
        (2, ""),
        (3, "42 \u0301 ½!"),
        (4, "дани"),
        (4, "дани"),
    ]
    rows += [(5, long_text), (6, "漢字")]
    *result, unknown_script_row = collect_sorted_rows(
        identify_languages(documents(spark, rows), model).drop("spans")
    )
    undetermined_rows = [(doc_id, "und", 0.0) for doc_id in (1, 2, 3)]
    assert result == [
        (None, "aa", 1.0),
        *undetermined_rows,
        (4, "cc", 1.0),
        (4, "cc", 1.0),
        (5, "cc", 0.6),
    ]
    assert unknown_script_row[1] in SYLLABLES


def test_breaks_language_ties_alphabetically(spark, model):
    assert predict_languages(spark, model, "данико kamori")[0][1:3] == ("aa", 0.5)


def test_empty_input_returns_no_rows_and_empty_model_predicts_undetermined(
    spark, model
):
    assert predict_languages(spark, model) == []
    empty_model = train_language_model(create_df(spark, "lang string, text string", []))
    assert predict_languages(spark, empty_model, "kamori")[0].lang_pred == "und"


@pytest.mark.parametrize("penalty", [0.0, 1.5, 4.0])
def test_viterbi_finds_optimal_path_for_each_text(penalty):
    rng = np.random.default_rng(5)
    offsets = lengths_to_offsets(np.array([3, 0, 7, 1, 7, 5]))
    scores = -rng.uniform(0, 5, (9, 3)).astype(np.float32)
    codes = rng.integers(9, size=offsets[-1])
    scores[0, 0] = -np.inf
    labels = viterbi(scores, codes, offsets, penalty)
    for start, end in pairwise(offsets):
        paths = np.array(
            [labels[start:end], *product(range(3), repeat=end - start)], int
        )
        path_scores = scores[codes[start:end], paths].sum(1) - penalty * (
            np.diff(paths) != 0
        ).sum(1)
        assert path_scores[0] == pytest.approx(path_scores.max())


@pytest.mark.parametrize("evidence", [0.0, 0.001, 1.0, 8.0])
def test_multi_lane_viterbi_matches_single_lane_regardless_of_convergence_rate(
    monkeypatch, evidence
):
    rng = np.random.default_rng(7)
    offsets = lengths_to_offsets(np.array([0, 3_000, 1, 40, 0, 900]))
    scores = (-evidence * rng.integers(3, size=(30, 4))).astype(np.float32)
    codes = rng.integers(30, size=offsets[-1])
    labels = viterbi(scores, codes, offsets, 12.0)
    monkeypatch.setattr(language_id, "LANES", 1)
    assert np.array_equal(labels, viterbi(scores, codes, offsets, 12.0))

"""Test benchmark overlap detection against a brute-force search of all alignments."""

import random
from itertools import combinations

import numpy as np

from tests.building import create_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    text,
    replace_words,
)
from tillhouse.llm import decontamination
from tillhouse.llm.decontamination import find_benchmark_overlaps, drop_contaminated

BENCHMARK_ITEM = generate_words("item", 30)


def benchmark(spark, *items):
    return create_df(
        spark,
        "item_id long, text string, seed string",
        [(*item, "clashing") for item in items],
    )


def overlaps(spark, rows, *items):
    return collect_sorted_rows(
        find_benchmark_overlaps(documents(spark, rows), benchmark(spark, *items)).drop(
            "key"
        )
    )


def test_window_allows_at_most_two_substitutions(any_scale):
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    rows = [
        (doc_id, replace_words(BENCHMARK_ITEM[5:18], *positions))
        for doc_id, positions in enumerate(substitutions)
    ]
    expected = [
        (doc_id, 7, 0, 5, 13, len(positions))
        for doc_id, positions in enumerate(substitutions)
        if len(positions) <= 2
    ]
    assert overlaps(any_scale, rows, (7, " ".join(BENCHMARK_ITEM))) == expected


def test_matches_full_passages_ignoring_case_and_punctuation(spark):
    rows = [
        (1, f"{text(1, 4)} {replace_words(BENCHMARK_ITEM, 3, 20, 29)} {text(2, 4)}"),
        (2, "“" + ",\n".join(BENCHMARK_ITEM).upper() + "”"),
        (3, " ".join(BENCHMARK_ITEM[:6])),
        (4, " ".join(BENCHMARK_ITEM[6:16])),
    ]
    assert overlaps(
        spark, rows, (7, " ".join(BENCHMARK_ITEM)), (8, " ".join(BENCHMARK_ITEM))
    ) == [(1, 7, 4, 0, 30, 3), (2, 7, 0, 0, 30, 0)]


def test_matches_short_items_in_full_and_skips_items_below_min_length(spark):
    rows = [
        (1, "so " + replace_words(BENCHMARK_ITEM[:9], 4)),
        (2, replace_words(BENCHMARK_ITEM[:9], 4, 5)),
        (3, text("tiny", 20)),
    ]
    assert overlaps(
        spark, rows, (7, " ".join(BENCHMARK_ITEM[:9])), (8, text("tiny", 7))
    ) == [(1, 7, 1, 0, 9, 1)]


def test_small_vocabulary_matches_brute_force_even_with_saturated_bloom_filter(
    spark, monkeypatch
):
    rng = random.Random(3)
    items, texts = (
        [rng.choices("abc", k=30) for _ in range(count)] for count in (5, 80)
    )
    expected_positions = {
        (doc_id, doc_start + offset)
        for doc_id, words in enumerate(texts)
        for doc_start in range(18)
        if any(
            sum(map(str.__ne__, words[doc_start : doc_start + 13], item[item_start:]))
            <= 2
            for item in items
            for item_start in range(18)
        )
        for offset in range(13)
    }
    for _ in range(2):
        matches = overlaps(
            spark, enumerate(map(" ".join, texts)), *enumerate(map(" ".join, items))
        )
        assert (
            {(row[0], row[2] + offset) for row in matches for offset in range(row[4])}
            == expected_positions
            != set()
        )
        saturated_filter = np.full(
            2**decontamination.BLOOM_INDEX_BITS, 2**64 - 1, np.uint64
        )
        monkeypatch.setattr(
            decontamination,
            "_bloom_filter",
            lambda items, saturated_filter=saturated_filter: saturated_filter,
        )


def test_handles_edge_cases_in_both_inputs_and_match_at_end_of_long_text(spark):
    items = [
        (None, text("repeated", 30)),
        (1, None),
        (2, ""),
        (3, text("nameless", 30)),
        *[(4, " ".join(BENCHMARK_ITEM))] * 2,
    ]
    assert overlaps(
        spark, [*EDGE_CASE_ROWS, (1, f"{LONG_TEXT} {' '.join(BENCHMARK_ITEM)}")], *items
    ) == [
        (None, 3, 0, 0, 30, 0),
        (1, 4, 360_000, 0, 30, 0),
        (9_001, None, 0, 0, 30, 0),
    ]


def test_drop_contaminated_preserves_clean_rows(spark):
    leaked_texts = [text("one", 30), text("nameless", 30)]
    result = drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), benchmark(spark, *enumerate(leaked_texts))
    )
    assert_same_rows(
        result,
        documents(spark, [row for row in EDGE_CASE_ROWS if row[1] not in leaked_texts]),
    )


def test_empty_corpus_or_benchmark_returns_no_overlaps(spark):
    assert (
        overlaps(spark, [], (7, " ".join(BENCHMARK_ITEM)))
        == overlaps(spark, EDGE_CASE_ROWS)
        == []
    )

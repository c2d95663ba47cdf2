"""Test near-duplicate groups against an all-pairs comparison, and sketch estimates against exact Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.brute_force import brute_force_components
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_words,
    text,
    replace_words,
    split_words,
)
from tillhouse.llm import hyperminhash
from tillhouse.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tillhouse.llm.ragged import lengths_to_offsets


def get_shingles(doc_text):
    words = [word.encode().lower() for word in split_words(doc_text)]
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_near_duplicates(rows):
    rows = sort_rows(set(rows))
    shingle_sets = [get_shingles(doc_text) for _, doc_text in rows]
    pairs = combinations(enumerate(shingle_sets), 2)
    roots = brute_force_components(
        (a, b)
        for (a, x), (b, y) in pairs
        if (n := len(x & y)) and 100 * n >= 75 * (len(x) + len(y) - n)
    )
    component_ids = [rows[roots.get(i, i)][0] for i in range(len(rows))]
    return [
        (row[0], len(shingles), component_id, row[0] == component_id)
        for row, shingles, component_id in zip(rows, shingle_sets, component_ids)
    ]


def assert_duplicate_groups(spark, rows, config=SimilarityConfig()):
    result = collect_sorted_rows(
        find_near_duplicates(documents(spark, rows), config).drop("key", "n_rows")
    )
    assert result == sort_rows(brute_force_near_duplicates(rows))
    return {row[0]: row[2] for row in result}


def test_threshold_is_exact_and_grouping_is_transitive(any_scale):
    words = generate_words("edge", 104)
    chain_words = generate_words("chain", 400)
    rows = [(1, " ".join(words)), (2, " ".join(words[:79])), (3, " ".join(words[26:]))]
    rows += [
        (4, "Two Words"),
        (5, "two\twords\n"),
        (6, "two words more"),
        (7, "É"),
        (8, "é"),
    ]
    rows += [
        (100 - step, " ".join(chain_words[step * 10 : step * 10 + 100]))
        for step in range(30)
    ]
    component_ids = assert_duplicate_groups(any_scale, rows)
    assert [component_ids[doc_id] for doc_id in (2, 3, 5, 6, 8, 100)] == [
        1,
        3,
        4,
        6,
        8,
        71,
    ]


@pytest.mark.parametrize("tile_shingles", [2_000, 500_000])
def test_finds_matches_between_non_representatives_in_oversized_buckets(
    spark, tile_shingles
):
    rng = random.Random(1)
    words = generate_words("crowd", 60)
    borderline_rows = [
        (i, replace_words(words, *rng.sample(range(60), 3))) for i in range(150)
    ]
    boilerplate_rows = [
        (200 + i, f"{text('footer', 30)} {text(i, i % 20)}") for i in range(100)
    ]
    component_ids = assert_duplicate_groups(
        spark,
        borderline_rows + boilerplate_rows,
        SimilarityConfig(tile_shingles=tile_shingles),
    )
    assert 30 < len(set(component_ids.values())) < 220


def test_handles_edge_cases_long_texts_and_large_group(spark):
    long_rows = [(1, LONG_TEXT), (2, LONG_TEXT[100_000:]), (3, LONG_TEXT[:1_000_000])]
    duplicate_rows = [(doc_id, text("nameless", 30)) for doc_id in range(100, 400)]
    component_ids = assert_duplicate_groups(
        spark, [*EDGE_CASE_ROWS, *long_rows, *duplicate_rows]
    )
    assert [component_ids[doc_id] for doc_id in (-2, -1, 2, 3, 399)] == [
        -2,
        -1,
        1,
        3,
        None,
    ]


def test_drop_near_duplicates_keeps_one_unchanged_row_per_group(spark):
    expected = [(1, text("a", 60)), (3, None), (4, ""), (5, text("b", 60))]
    rows = [*expected, expected[0], (2, replace_words(generate_words("a", 60), 30))]
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)), documents(spark, expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def build_sketch_pairs(size, n_shared, n_pairs):
    elements = np.random.default_rng(size).integers(
        2**64, size=(n_pairs, 2 * size - n_shared), dtype=np.uint64
    )
    offsets = lengths_to_offsets(np.full(n_pairs, size))
    return [
        hyperminhash.build_sketches(subset.ravel(), offsets)
        for subset in (elements[:, :size], elements[:, -size:])
    ]


@pytest.mark.parametrize("size", [7, 70, 700])
def test_pairs_at_threshold_share_lsh_band_and_pass_sketch_filter(size):
    a, b = build_sketch_pairs(size, size * 6 // 7, 3_000)
    assert (
        (a == b)
        .reshape(len(a), -1, SimilarityConfig().band_registers)
        .all(2)
        .any(1)
        .all()
    )
    assert hyperminhash.estimate_jaccard(a, b, size, size)[0].mean() == pytest.approx(
        0.75, abs=0.005
    )
    assert hyperminhash.may_meet_threshold(0.75, a, b, size, size).all()


def test_expected_collisions_match_observed_for_disjoint_sets():
    a, b = build_sketch_pairs(600, 0, 6_000)
    assert (a == b).sum(1).mean() == pytest.approx(
        hyperminhash.expected_collisions(600, 600), rel=0.2
    )
    assert not hyperminhash.may_meet_threshold(0.75, a, b, 600, 600).any()

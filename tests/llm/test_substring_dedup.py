"""Test substring deduplication against a brute-force window scan, and the recompression consistency it relies on."""

import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_words,
    text,
    split_words,
)
from tillhouse.llm.recompression import anchors, recompress
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.llm.words import mix64


def brute_force_substring_dedup(rows, width):
    seen_windows = set()
    for doc_id, group in groupby(sort_rows(rows), lambda row: row[0]):
        doc_windows = set()
        for words in (split_words(doc_text) for _, doc_text in group):
            windows = [
                " ".join(words[i : i + width]) for i in range(len(words) - width + 1)
            ]
            removed_positions = {
                i + offset
                for i, window in enumerate(windows)
                if window in seen_windows
                for offset in range(width)
            }
            yield doc_id, len(words), len(removed_positions), " ".join(
                word for i, word in enumerate(words) if i not in removed_positions
            )
            doc_windows.update(windows)
        if doc_id is not None:
            seen_windows |= doc_windows


def assert_substrings_deduplicated(spark, rows, width=13, partitions=3):
    result = remove_repeated_passages(documents(spark, rows, partitions), width)
    assert collect_sorted_rows(result.drop("removed")) == sort_rows(
        brute_force_substring_dedup(rows, width)
    )
    return result


def test_removes_duplicate_passages_of_at_least_thirteen_words(spark):
    shared_words = generate_words("shared", 40)
    rows = [
        (1, " ".join(shared_words + shared_words)),
        (2, " ".join(["before", *shared_words[3:16], "between", *shared_words[20:32]])),
        (3, "\n".join([*shared_words[10:], "and", *shared_words[4:16], "between"])),
        (4, " ".join(shared_words).upper()),
    ]
    removed_spans = {
        row.doc_id: row.removed
        for row in assert_substrings_deduplicated(spark, rows).collect()
    }
    assert removed_spans == {1: [], 2: [(1, 13)], 3: [(0, 30), (31, 13)], 4: []}


@pytest.mark.parametrize(
    ("width", "partitions"), [(1, 2), (4, 3), (13, 1), (13, 24), (30, 5)]
)
def test_repetitive_and_overlapping_texts_match_brute_force(
    strained, width, partitions
):
    rng, texts = random.Random(width), []
    for _ in range(150):
        words = []
        for _ in range(rng.randrange(5)):
            source = rng.choice(texts or [[]])
            periodic_words = rng.choices("abc", k=rng.randint(1, 3)) * rng.randrange(20)
            copied_words = source[rng.randrange(len(source) + 1) :][: rng.randrange(60)]
            words += rng.choice(
                [
                    periodic_words,
                    copied_words,
                    rng.choices("ab", k=20),
                    generate_words(rng.random(), 20),
                ]
            )
        texts.append(words)
    doc_ids = rng.sample(range(1_000), len(texts))
    assert_substrings_deduplicated(
        strained, list(zip(doc_ids, map(" ".join, texts))), width, partitions
    )


def test_handles_edge_cases_long_texts_and_high_frequency_passage(spark):
    duplicate_rows = [
        (20_000 + i, doc_text) for i, (_, doc_text) in enumerate(EDGE_CASE_ROWS)
    ]
    footer_rows = [
        (100 + i, f"{text(i, i % 9)} {text('footer', 20)}") for i in range(300)
    ]
    long_rows = [(1, LONG_TEXT[-900:]), (2, LONG_TEXT), (None, LONG_TEXT[:900])]
    assert_substrings_deduplicated(
        spark, [*EDGE_CASE_ROWS, *duplicate_rows, *footer_rows, *long_rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_reuses_shuffle_exchange_for_text_column(strained, small_dir, capsys):
    result = remove_repeated_passages(
        strained.read.parquet(f"{small_dir}/documents.parquet")
    )
    result.collect()
    result.explain()
    assert any(
        "ReusedExchange" in line and "text" in line
        for line in capsys.readouterr().out.splitlines()
    )


def hash_symbols(symbols):
    return mix64(np.array(symbols, np.uint64) + np.uint64(1))


SYMBOL_LISTS = st.integers(2, 40).flatmap(
    lambda max_symbol: st.lists(st.integers(0, max_symbol), min_size=13, max_size=40)
)


@settings(max_examples=500, deadline=None, database=None)
@given(SYMBOL_LISTS, SYMBOL_LISTS, SYMBOL_LISTS)
def test_passage_anchors_are_independent_of_context(prefix, passage, suffix):
    starts = np.arange(len(passage) - 12)
    anchors_in_context = anchors(
        hash_symbols(prefix + passage + suffix), starts + len(prefix), 13
    )
    assert (
        anchors_in_context.tolist()
        == anchors(hash_symbols(passage), starts, 13).tolist()
    )


def test_recompression_shrinks_text_and_windows_share_anchors():
    word_hashes = hash_symbols(range(10_000))
    assert len(recompress(word_hashes, 2).names) < 0.6 * len(word_hashes)
    assert recompress(hash_symbols([7] * 100), 1).bounds.tolist() == [0, 100]
    assert len(
        set(anchors(word_hashes, np.arange(len(word_hashes) - 12), 13))
    ) < 0.3 * len(word_hashes)

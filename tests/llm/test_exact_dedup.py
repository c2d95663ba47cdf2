"""Test exact deduplication against a reference that groups by the full text."""

from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, id_order, sort_rows
from tillhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates


def brute_force_exact_duplicates(rows):
    for doc_id, doc_text in set(rows):
        group = [
            other_id
            for other_id, other_text in set(rows)
            if (other_text or "") == (doc_text or "")
        ]
        keep_id = max(group, key=id_order)
        yield doc_id, keep_id, len(group), doc_id == keep_id, sha256(
            (doc_text or "").encode()
        ).hexdigest()


def assert_duplicate_groups(spark, rows, *block_bytes):
    result = find_exact_duplicates(documents(spark, rows), *block_bytes)
    assert collect_sorted_rows(result.drop("key", "n_rows")) == sort_rows(
        brute_force_exact_duplicates(rows)
    )


def test_distinguishes_texts_with_shared_blocks_at_every_level(any_scale):
    texts = [
        "".join(letters)
        for length in range(7)
        for letters in product("aé", repeat=length)
    ]
    assert_duplicate_groups(any_scale, list(enumerate(texts + texts[::3])), 2)


def test_handles_edge_cases_long_texts_and_large_group(spark):
    long_rows = [
        (1, LONG_TEXT),
        (2, LONG_TEXT),
        (3, LONG_TEXT + " "),
        (4, LONG_TEXT[:-1] + "!"),
    ]
    variant_rows = [(5, "Case"), (6, "case"), (7, "case ")]
    assert_duplicate_groups(
        spark,
        [
            *EDGE_CASE_ROWS,
            *long_rows,
            *variant_rows,
            *((doc_id, "copy") for doc_id in range(100, 400)),
        ],
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda column: F.length(column).cast("long") * 0)
    assert_duplicate_groups(
        spark, list(enumerate(["abcd", "abdc", "abcd", "cdab", "ab"])), 2
    )


def test_drop_exact_duplicates_keeps_one_unchanged_row_per_text(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (None, "a"),
        (None, "b"),
        (3, None),
        (4, ""),
        (5, "c"),
        (5, "d"),
    ]
    expected = [(2, "a"), (None, "b"), (4, ""), (5, "c"), (5, "d")]
    assert_same_rows(
        drop_exact_duplicates(documents(spark, rows)), documents(spark, expected)
    )


def test_empty_input_returns_no_rows_and_zero_block_size_raises(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="block_bytes"):
        find_exact_duplicates(documents(spark, []), 0)

"""Tests for encoding, packing, length statistics and token files, using whole-text tokenization as the reference."""

import json
from collections import Counter
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    id_order,
    unpack_token_ids,
    sort_rows,
    text,
)
from tillhouse.llm import simple8b, tokenizing
from tillhouse.llm.packing import assemble_sequences, pack_documents
from tillhouse.llm.ragged import lengths_to_offsets
from tillhouse.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tillhouse.llm.token_files import BLOCK_IDS, read_token_files, write_token_files

ROWS = [*EDGE_CASE_ROWS, *((number, text(number, number * 7)) for number in range(40))]
REPETITIVE_LONG_TEXT = LONG_TEXT[:5_000] * 450
FRAGMENTS = [*" \t\n\r\x0b\x1c\x85\xa0\u2003.,;!?)#&'-a1ZéΣİ²\u0301\u0338=<漢😀"]
FRAGMENTS += ["'s", "'ll", "  ", "word", "<|endoftext|>"]
HYPOTHESIS_SETTINGS = settings(max_examples=300, deadline=None, database=None)


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return tokenizing.PieceEncoder(Path(tokenizer).read_text("utf-8"))


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_piece_encoding_matches_whole_text_encoding(encoder, encode, texts):
    assert encode_to_lists(encoder, texts) == [encode(doc_text) for doc_text in texts]


def test_encoding_is_correct_for_characters_at_split_boundaries(encoder, encode):
    texts = [
        f"a{chr(codepoint)}. {chr(codepoint)}  {chr(codepoint)}\n"
        for codepoint in range(0x800)
    ]
    assert encode_to_lists(encoder, texts) == [encode(doc_text) for doc_text in texts]


def test_encoding_is_correct_when_cache_overflows(monkeypatch, tokenizer, encode):
    monkeypatch.setattr(tokenizing, "REMEMBERED_PIECES", 50)
    monkeypatch.setattr(tokenizing, "SLOT_BITS", 5)
    small_cache_encoder = tokenizing.PieceEncoder(Path(tokenizer).read_text("utf-8"))
    for doc_text in (text(number % 7, number * 3) for number in range(30)):
        assert encode_to_lists(small_cache_encoder, [doc_text]) == [encode(doc_text)]


def test_cross_word_normalizer_falls_back_to_whole_text_encoding(tokenizer):
    definition = json.loads(Path(tokenizer).read_text("utf-8"))
    definition["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "new york"},
        "content": "city",
    }
    definition = json.dumps(definition)
    expected = Tokenizer.from_str(definition).encode("in new york").ids
    assert encode_to_lists(tokenizing.PieceEncoder(definition), ["in new york"]) == [
        expected
    ]


@pytest.mark.parametrize(
    ("rows", "size"),
    [(ROWS, 16), (ROWS[:9], 1), ([(1, REPETITIVE_LONG_TEXT), (2, "end")], 2048)],
)
def test_packing_is_lossless_and_fills_all_but_last_sequence(
    spark, tokenizer, encode, rows, size
):
    pieces = (
        pack_documents(documents(spark, rows), tokenizer, 1, size)
        .sort("sequence_id", "offset")
        .collect()
    )
    positions = list(accumulate((piece.length for piece in pieces), initial=0))
    assert [(piece.sequence_id, piece.offset) for piece in pieces] == [
        divmod(pos, size) for pos in positions[:-1]
    ]
    assert all(0 < piece.length <= size - piece.offset for piece in pieces)

    reconstructed = []
    for piece in pieces:
        if piece.start == 0:
            reconstructed.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (
            reconstructed[-1][0],
            len(reconstructed[-1][2]),
        )
        reconstructed[-1][2].extend(unpack_token_ids(piece.ids))
    expected = ((doc_id, [*encode(doc_text), 1]) for doc_id, doc_text in rows)
    assert sort_rows(reconstructed) == sort_rows(
        (doc_id, len(ids), ids) for doc_id, ids in expected
    )


@pytest.mark.parametrize(
    ("n_docs", "last"), [(11, [1, 1, 1, 9, 9, 9, 9, 9]), (12, [1, 1, 1, 1])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, tokenizer, n_docs, last
):
    pieces_df = pack_documents(
        documents(spark, [(doc_id, "") for doc_id in range(n_docs)]), tokenizer, 1, 8
    )
    first, second = (
        assemble_sequences(pieces_df, 8, pad_id=9).sort("sequence_id").collect()
    )
    assert (unpack_token_ids(first.ids), unpack_token_ids(second.ids)) == (
        [1] * 8,
        last,
    )
    assert [boundary.offset for boundary in second.boundaries] == list(
        range(n_docs - 8)
    )


def test_histogram_statistics_match_raw_lengths(spark, tokenizer, encode):
    rows = [*ROWS, (50, text(50, 3_000)), (51, REPETITIVE_LONG_TEXT)]
    lengths = np.sort([len(encode(doc_text)) for _, doc_text in rows])
    histogram_df = length_histogram(documents(spark, rows), tokenizer)
    assert collect_sorted_rows(histogram_df) == [
        (
            *(
                length,
                count,
                (lengths >= length).sum(),
                lengths[lengths >= length].sum(),
            ),
            *(
                len(lengths),
                lengths.sum(),
                pytest.approx((lengths <= length).mean()),
                lengths.clip(0, length).sum(),
            ),
        )
        for length, count in Counter(lengths).items()
    ]
    limits = [0, 1, 100, int(lengths[-3]), 4_096, 10**9]
    assert collect_sorted_rows(truncated_totals(histogram_df, limits)) == [
        (
            limit,
            (lengths > limit).sum(),
            lengths.clip(0, limit).sum(),
            (lengths - limit).clip(0).sum(),
        )
        for limit in limits
    ]
    probabilities = [0.0, 0.1, 0.5, 0.99, 1.0]
    expected = np.quantile(lengths, probabilities, method="inverted_cdf")
    assert collect_sorted_rows(length_quantiles(histogram_df, probabilities)) == list(
        zip(probabilities, expected)
    )


BLOCKS = st.integers(0, 32).flatmap(
    lambda bits: st.lists(st.integers(0, 2**bits - 1), min_size=1, max_size=300)
)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(BLOCKS | st.just([2**31] * 500), min_size=1, max_size=5),
    st.integers(1, 32),
)
def test_simple8b_blocks_round_trip_together_and_independently(blocks, inline_bits):
    ids = np.array(sum(blocks, []), np.uint32)
    lengths = np.array([len(block) for block in blocks])
    encoded = simple8b.encode(ids, lengths_to_offsets(lengths), inline_bits)
    assert (
        simple8b.decode(
            encoded.words, encoded.word_bounds, encoded.escapes, lengths
        ).tolist()
        == ids.tolist()
    )
    words = encoded.words[encoded.word_bounds[-2] :]
    escapes = encoded.escapes[encoded.escape_bounds[-2] :]
    assert (
        simple8b.decode(
            words, np.array([0, len(words)]), escapes, lengths[-1:]
        ).tolist()
        == blocks[-1]
    )


def test_simple8b_packs_max_ids_per_word_and_escapes_large_ids():
    encoded = simple8b.encode(
        np.array([4094, 0, 70_000, 1, 2, *[0] * 60], np.uint32), np.array([0, 65]), 15
    )
    assert [hex(word) for word in encoded.words] == [
        "0xb003002000001fff",
        "0x2fffffffffffffff",
    ]
    assert encoded.escapes.tolist() == [70_000]
    with pytest.raises(ValueError, match="escaped ids"):
        simple8b.decode(
            encoded.words, encoded.word_bounds, encoded.escapes[:0], np.array([65])
        )


def test_token_files_round_trip_in_doc_id_order(spark, tmp_path, tokenizer, encode):
    session = spark.newSession()
    rows = [*ROWS, (20, REPETITIVE_LONG_TEXT)]
    session.conf.set("spark.sql.shuffle.partitions", 4)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    write_token_files(documents(session, rows), str(tmp_path), tokenizer, 2)
    actual = read_token_files(session, str(tmp_path)).sort("start").collect()
    expected = sort_rows((doc_id, [*encode(doc_text), 2]) for doc_id, doc_text in rows)
    assert (
        sort_rows((row.doc_id, unpack_token_ids(row.ids)) for row in actual) == expected
    )
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual), initial=0)
    )[:-1]

    shards = [
        pq.read_table(file).to_pylist()
        for file in sorted(tmp_path.glob("documents/*.parquet"))
    ]
    stored_rows = sum(shards, [])
    assert len(shards) == len(list(groupby(row["shard"] for row in stored_rows))) == 4
    sorted_ids = sorted((doc_id for doc_id, _ in rows), key=id_order)
    assert (
        [row["doc_id"] for row in stored_rows]
        == [row.doc_id for row in actual]
        == sorted_ids
    )
    assert all(
        len(row["word_offsets"]) == -(-row["n_tokens"] // BLOCK_IDS)
        for row in stored_rows
    )
    assert read_token_files(session, str(tmp_path), col("doc_id") == 7).collect() == [
        actual[sorted_ids.index(7)]
    ]


def test_empty_input_produces_empty_outputs(spark, tmp_path, tokenizer):
    empty_df = documents(spark, [])
    write_token_files(empty_df, str(tmp_path), tokenizer, 2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    assert (
        pack_documents(empty_df, tokenizer, 1).isEmpty()
        and length_histogram(empty_df, tokenizer).isEmpty()
    )

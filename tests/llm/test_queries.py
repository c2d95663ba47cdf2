"""Test queries on the sample corpus against reference SQL, the ``tokenizers`` library or held-out labels."""

import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import sort_rows
from tillhouse.llm import definitions, queries
from tillhouse.llm.queries import read_corpus_table
from tillhouse.llm.tokenizing import get_tokenizer_path

REFERENCE_SQL_BY_QUERY = {
    queries.exact_duplicate_groups: definitions.EXACT_DUPLICATE_GROUPS_SQL,
    queries.near_duplicate_groups: definitions.NEAR_DUPLICATE_GROUPS_SQL,
    queries.deduplicated_passages: definitions.DEDUPLICATED_PASSAGES_SQL,
    queries.license_labels: definitions.BASE_LICENSE_PHRASES_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, medium_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(REFERENCE_SQL_BY_QUERY[query])
        result = query(spark, medium_dir)
        assert (
            result.toArrow().schema.types[: len(expected.columns)]
            == expected.to_arrow_table().schema.types
        )
        assert collect_sorted_rows(result, *expected.columns) == sort_rows(
            expected.fetchall()
        )


def get_reference_token_ids(spark, data_dir, tokenizer_name, eos_id):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    rows = collect_sorted_rows(read_corpus_table(spark, data_dir), "doc_id", "text")
    return {
        doc_id: np.array([*reference_tokenizer.encode(text).ids, eos_id], "<u4")
        for doc_id, text in rows
    }


def test_token_queries_match_reference_tokenizer(spark, small_dir):
    ids_by_doc = get_reference_token_ids(spark, small_dir, queries.WORD_TOKENIZER, 1)
    pieces = queries.packed_pieces(spark, small_dir).collect()
    assert all(
        zlib.crc32(ids_by_doc[piece.doc_id][piece.start :][: piece.length])
        == piece.ids_crc32
        for piece in pieces
    )
    assert max(
        piece.sequence_id * 2048 + piece.offset + piece.length for piece in pieces
    ) == sum(map(len, ids_by_doc.values()))

    ids_by_doc = get_reference_token_ids(spark, small_dir, queries.BYTE_TOKENIZER, 2)
    lengths = np.array([len(token_ids) for token_ids in ids_by_doc.values()])
    expected = zip(
        ids_by_doc,
        lengths.cumsum() - lengths,
        lengths,
        map(zlib.crc32, ids_by_doc.values()),
    )
    assert collect_sorted_rows(
        queries.token_file_round_trip(spark, small_dir).drop("coded_bytes")
    ) == list(expected)
    assert (
        queries.token_length_histogram(spark, small_dir).first().total_tokens
        == (lengths - 1).sum()
    )


def test_predicts_languages_of_held_out_documents(spark, medium_dir):
    predictions = (
        queries.predicted_languages(spark, medium_dir)
        .join(read_corpus_table(spark, medium_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean([row.lang == row.lang_pred for row in predictions if row.held_out])
        >= 0.98
    )


def test_predicts_held_out_toxicity_without_label_leakage(spark, medium_dir, tmp_path):
    scores = queries.toxicity_scores(spark, medium_dir)
    labels = read_corpus_table(spark, medium_dir, "labels")
    held_out = scores.filter("held_out").join(labels, "doc_id").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in held_out)
    assert np.mean([row.predicted for row in held_out if row.toxic]) >= 0.8
    assert np.mean([row.predicted for row in held_out if not row.toxic]) <= 0.02

    is_held_out = col("doc_id").isin([row.doc_id for row in held_out])
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_corpus_table(spark, medium_dir).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_rows(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scores)


def test_reports_all_documents_containing_a_benchmark_item(spark, medium_dir):
    items = [
        " ".join(text.split())
        for (text,) in collect_sorted_rows(
            read_corpus_table(spark, medium_dir, "benchmark"), "text"
        )
    ]
    texts = {
        row.doc_id: " ".join(row.text.split())
        for row in read_corpus_table(spark, medium_dir).collect()
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    reported_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            queries.contaminated_passages(spark, medium_dir), "doc_id"
        )
    }
    assert (
        exact_match_ids
        and exact_match_ids <= reported_ids
        and len(reported_ids) < 1.5 * len(exact_match_ids)
    )

"""Queries that run the operators with production settings on the ``documents``, ``labels`` and ``benchmark`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    crc32,
    sha2,
    size,
    sort_array,
)

from tillhouse.llm.decontamination import find_benchmark_overlaps
from tillhouse.llm.documents import repartition_if_needed
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.language_id import identify_languages, train_language_model
from tillhouse.llm.licenses import build_license_report
from tillhouse.llm.near_dedup import find_near_duplicates
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.llm.token_counts import length_histogram
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.tokenizing import get_tokenizer_path
from tillhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tillhouse.sources.tables import table_path
from tillhouse.storage.scratch import create_scratch_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKED_END_ID, STORED_END_ID = 1, 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table with all its columns. ``documents`` is repartitioned if needed to use all cores."""
    df = spark.read.parquet(table_path(data_dir, table_name))
    return repartition_if_needed(df) if table_name == "documents" else df


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in the 2048-token sequences, with a checksum of its token ids."""
    return pack_for_training(read_corpus_table(spark, data_dir)).drop("ids")


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Run ``pack_documents`` with the word tokenizer, returning each segment with its token ids and their checksum."""
    segments = pack_documents(docs, get_tokenizer_path(WORD_TOKENIZER), PACKED_END_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document token counts, with totals, quantiles and retention at each length limit."""
    return length_histogram(
        read_corpus_table(spark, data_dir), get_tokenizer_path(BYTE_TOKENIZER)
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with identical text."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir)).drop(
        "key", "n_rows"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to files, read them back and return each document's offset and checksum."""
    path = create_scratch_dir(spark)
    write_token_files(
        read_corpus_table(spark, data_dir),
        path,
        get_tokenizer_path(BYTE_TOKENIZER),
        STORED_END_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", checksum, "coded_bytes"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes."""
    return build_license_report(read_corpus_table(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest ``doc_id`` in its near-duplicate cluster."""
    return find_near_duplicates(read_corpus_table(spark, data_dir)).drop(
        "key", "n_rows"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document and its spans, holding out 25% of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = _in_fold(2, of=4)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    languages = array_join(sort_array(array_distinct("spans.lang")), ",").alias(
        "languages"
    )
    n_spans = size("spans").alias("n_spans")
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        n_spans,
        languages,
    )


def contaminated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all document passages that match a benchmark item, even with some words changed."""
    return find_benchmark_overlaps(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    ).drop("key")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from ``toxicity_model``."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", "predicted"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier, holding out 20% of the labels for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return train_toxicity(
        read_corpus_table(spark, data_dir), labels.filter(~_in_fold(0, of=5))
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as duplicates of earlier text, and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(read_corpus_table(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)

"""Shared helpers for preparing operator input columns and applying filter decisions to the original rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import ROW_OVERHEAD_BYTES, broadcast_if_small
from tillhouse.session import apply_default_configs
from tillhouse.storage.scratch import (
    materialize,
    materialize_with_metrics,
    create_scratch_dir,
)

KEY_TYPE = "struct<doc_id: bigint, variant: bigint>"
KEY_BYTES = 48
# Number of low bits in ``monotonically_increasing_id`` that hold the row number within a partition.
ROW_NUMBER_BITS = 33

# Spark's default batch sizes assume short rows. Document batches reach tens of megabytes, and each task holds several.
TEXT_SPARK_DEFAULTS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def repartition_if_needed(docs: DataFrame) -> DataFrame:
    """Repartition stored documents if their file layout would leave more than half of the cores idle.

    Spark cannot split a Parquet row group or a gzip file, and processing text costs far more than shuffling it.
    The check reads no columns and stops as soon as it finds enough non-empty partitions.
    """
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    min_partitions = math.ceil(parallelism / 2)
    row_numbers = docs.select(
        (monotonically_increasing_id() % 2**ROW_NUMBER_BITS).alias("number")
    )
    return (
        docs
        if len(row_numbers.filter("number = 0").take(min_partitions)) == min_partitions
        else docs.repartition(parallelism)
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``. Also applies any unset ``TEXT_SPARK_DEFAULTS`` to the session."""
    apply_default_configs(docs.sparkSession, TEXT_SPARK_DEFAULTS)
    return docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), _text_or_empty(docs).alias("text")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Like ``select_texts``, but return the ``document_key`` as ``key`` instead of ``doc_id``."""
    texts = select_texts(docs)
    return texts.select(document_key(texts).alias("key"), "text")


def document_key(docs: DataFrame) -> Column:
    """Build a non-null key that sorts by ``doc_id`` and distinguishes rows with the same id but different text."""
    return struct(
        docs["doc_id"].cast("long").alias("doc_id"),
        xxhash64(_text_or_empty(docs)).alias("variant"),
    )


def broadcast_keys_if_small(keys: DataFrame) -> DataFrame:
    """Materialize ``keys`` and add a broadcast hint if small. Assumes a ``key`` and at most one numeric column."""
    keys, (n_keys,) = materialize_with_metrics(keys, count("*"))
    return broadcast_if_small(keys, n_keys * (KEY_BYTES + ROW_OVERHEAD_BYTES))


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows whose ``document_key`` matches a ``key`` in ``rejected``."""
    return _filter_by_keys(docs, rejected, "left_anti")


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row per retained document. ``decisions`` must list every ``key`` with its ``n_rows`` and ``kept``."""
    duplicate_keys = materialize(
        decisions.filter("NOT kept OR n_rows > 1").select("key", "kept")
    )
    repeated_docs = _filter_by_keys(docs, duplicate_keys.filter("kept"), "left_semi")
    deduplicated = repeated_docs.select(
        document_key(repeated_docs).alias("key"), struct("*").alias("row")
    ).dropDuplicates(["key"])
    return exclude_documents(docs, duplicate_keys).union(deduplicated.select("row.*"))


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage as Parquet and read it back. Use when later passes read few columns."""
    path = f"{create_scratch_dir(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = broadcast_keys_if_small(keys.select("key"))
    return docs.join(keys, document_key(docs) == keys["key"], how)


def _text_or_empty(docs: DataFrame) -> Column:
    return coalesce(docs["text"].cast("string"), lit(""))

"""Sequence packing: concatenate all documents and split the token stream into fixed-length sequences.

The first pass tokenizes each partition and stores the token ids with partition-local offsets. Prefix sums over the
partition totals convert these to global offsets, which the second pass uses to split each document independently.
Token ids are never shuffled, and only the final sequence can be short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    rpad,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from tillhouse.llm.documents import materialize_as_parquet, select_texts
from tillhouse.llm.ragged import to_binary
from tillhouse.llm.tokenizing import (
    ID_BYTES,
    shard_offsets,
    tokenize,
    with_global_start,
)

SEQUENCE_LENGTH = 2048


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per document segment.

    A segment holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, and is placed at
    ``offset`` in sequence ``sequence_id``. ``ids`` stores the token ids as little-endian unsigned 32-bit integers.
    Documents are packed in input order; sort or shuffle the input to change it.

    Every row is packed, including duplicates and rows with a null ``doc_id``. A null or empty text yields only
    ``eos_id``, and a long text spans as many sequences as needed. Other columns are ignored, and empty input gives
    empty output.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    tokenized = tokenize(
        select_texts(docs),
        tokenizer_path,
        eos_id,
        lambda *ragged_ids: {"ids": to_binary(*ragged_ids)},
        "ids binary",
    )
    tokenized = materialize_as_parquet(tokenized)
    with_offsets = with_global_start(tokenized, shard_offsets(tokenized))

    # Using the byte length here makes Spark fetch a document's ids once instead of once per segment.
    last_position_sql = f"start + octet_length(ids) div {ID_BYTES} - 1"
    sequence_ids = expr(
        f"sequence(start div {sequence_length}, ({last_position_sql}) div {sequence_length})"
    )
    sequence_start = col("sequence_id") * sequence_length
    segment_start = greatest("start", sequence_start)
    length = (
        least(col("start") + col("n_tokens"), sequence_start + sequence_length)
        - segment_start
    )
    offset_in_doc = segment_start - col("start")
    return with_offsets.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        offset_in_doc.alias("start"),
        length.alias("length"),
        col("n_tokens").alias("doc_tokens"),
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
        substring(
            "ids",
            (offset_in_doc * ID_BYTES + 1).cast("int"),
            (length * ID_BYTES).cast("int"),
        ).alias("ids"),
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Combine ``pack_documents`` output into training rows: ``sequence_id``, ``n_tokens``, ``ids`` and ``boundaries``.

    A short sequence is right-padded with ``pad_id``, unless its token count is a power of two.
    """
    sorted_segments = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_segments.alias("pieces")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, segment_ids: concat(acc, segment_ids)
    )
    padded_ids = rpad(
        ids, sequence_length * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
        transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )

"""Read and write Simple-8b encoded token ids, sorted by ``doc_id``.

Spark writes the files, so any storage backend works and a failed task leaves no partial output. The directory contains:

- ``documents``: one Parquet file per shard, with one row per document. ``words`` holds its ``n_tokens`` encoded ids,
  and ``escapes`` holds the escaped ids as little-endian uint32 values. A new block starts every ``BLOCK_IDS`` ids;
  ``word_offsets`` and ``escape_offsets`` give each block's start in ``words`` and ``escapes``.
- ``shards``: the global token offset of each shard. It is written last and serves as the completion marker.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from tillhouse.llm import simple8b
from tillhouse.llm.documents import select_texts
from tillhouse.llm.ragged import (
    lengths_to_offsets,
    iter_chunks,
    from_binary,
    to_binary,
    to_lists,
)
from tillhouse.llm.tokenizing import ID_TYPE, shard_offsets, tokenize, with_global_start

BLOCK_IDS = 256
INLINE_BITS = 15
ENCODED_SCHEMA = (
    "words binary, word_offsets array<int>, escapes binary, escape_offsets array<int>"
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    inline_bits: int = INLINE_BITS,
) -> None:
    """Tokenize each document, append ``end_id`` and write the encoded ids to a new directory at ``path``.

    Ids that need more than ``inline_bits`` bits (1 to 32) are escaped. All rows are written: null ``doc_id`` values
    sort first, and rows with the same ``doc_id`` are adjacent. Null or empty text yields only ``end_id``, and long texts
    span as many blocks as needed. Other columns are ignored, and empty input produces a readable, empty dataset.
    """
    if not 1 <= inline_bits <= 32:
        raise ValueError("inline_bits must lie between 1 and 32")
    sort_keys = ["doc_id", xxhash64("text")]
    texts = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    encoded = tokenize(
        texts,
        tokenizer_path,
        end_id,
        lambda ids, offsets: _encode(ids, offsets, inline_bits),
        ENCODED_SCHEMA,
    )
    encoded.write.option("parquet.enable.dictionary", "false").parquet(
        f"{path}/documents", compression="none"
    )
    shard_offsets(docs.sparkSession.read.parquet(f"{path}/documents")).write.parquet(
        f"{path}/shards"
    )


def read_token_files(
    spark: SparkSession, path: str, predicate: Column | None = None
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``coded_bytes``, ``ids``.

    ``ids`` holds little-endian uint32 values. An optional ``predicate`` on the first three columns filters documents
    before decoding and allows files to be skipped based on their ``doc_id`` ranges.
    """
    encoded = with_global_start(
        spark.read.parquet(f"{path}/documents"), spark.read.parquet(f"{path}/shards")
    )
    if predicate is not None:
        encoded = encoded.filter(predicate)
    return encoded.mapInArrow(
        _decode, "doc_id long, start long, n_tokens long, coded_bytes long, ids binary"
    )


def _encode(
    ids: np.ndarray, doc_offsets: np.ndarray, inline_bits: int
) -> dict[str, pa.Array]:
    lengths, doc_block_offsets = _block_lengths(np.diff(doc_offsets))
    blocks = simple8b.encode(ids, lengths_to_offsets(lengths), inline_bits)

    def to_relative_offsets(block_offsets: np.ndarray) -> pa.Array:
        doc_starts = np.repeat(
            block_offsets[doc_block_offsets[:-1]], np.diff(doc_block_offsets)
        )
        return to_lists(
            pa.array(block_offsets[:-1] - doc_starts, pa.int32()), doc_block_offsets
        )

    return {
        "words": to_binary(blocks.words, blocks.word_bounds[doc_block_offsets]),
        "word_offsets": to_relative_offsets(blocks.word_bounds),
        "escapes": to_binary(blocks.escapes, blocks.escape_bounds[doc_block_offsets]),
        "escape_offsets": to_relative_offsets(blocks.escape_bounds),
    }


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "words"):
        n_tokens = chunk["n_tokens"].to_numpy()
        lengths, doc_block_offsets = _block_lengths(n_tokens)
        words, doc_word_offsets = from_binary(chunk["words"], simple8b.WORD_TYPE)
        escapes, doc_escape_offsets = from_binary(chunk["escapes"], ID_TYPE)
        block_starts = (
            np.repeat(doc_word_offsets[:-1], np.diff(doc_block_offsets))
            + chunk["word_offsets"].flatten().to_numpy()
        )
        ids = simple8b.decode(
            words, np.append(block_starts, len(words)), escapes, lengths
        )
        decoded = {
            "coded_bytes": np.diff(doc_word_offsets) * words.itemsize
            + np.diff(doc_escape_offsets) * escapes.itemsize,
            "ids": to_binary(
                ids.astype(ID_TYPE, copy=False), lengths_to_offsets(n_tokens)
            ),
        }
        yield pa.record_batch(
            {name: chunk[name] for name in ("doc_id", "start", "n_tokens")} | decoded
        )


def _block_lengths(n_tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of ids in each block and the offsets delimiting each document's blocks."""
    doc_block_offsets = lengths_to_offsets(-(-n_tokens // BLOCK_IDS))
    lengths = np.full(doc_block_offsets[-1], BLOCK_IDS)
    lengths[doc_block_offsets[1:] - 1] = (n_tokens - 1) % BLOCK_IDS + 1
    return lengths, doc_block_offsets

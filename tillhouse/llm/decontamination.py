"""Substitution-tolerant benchmark decontamination using spaced seeds (Ma, Tromp and Li, Bioinformatics 2002).

A seed is the hash of a window of words under a mask that ignores some positions. To allow k substitutions, positions
are assigned round-robin to k + 2 classes, with one mask per pair of classes. Substitutions affect at most k classes,
so at least one mask always matches and there are no false negatives. Benchmark and corpus seeds are joined, and each
candidate pair of windows is verified word by word.

A fixed-size Bloom filter prunes non-matching seeds before the join. A very large benchmark raises its false positive
rate but does not affect results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bit_or,
    col,
    collect_set,
    count_if,
    flatten,
    lag,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from tillhouse.llm.documents import KEY_TYPE, select_keyed_texts, exclude_documents
from tillhouse.llm.ragged import iter_chunks, concat_ranges, to_lists
from tillhouse.llm.words import GOLDEN, Words, mix64, extract_normalized_words, powers
from tillhouse.operators.joins import broadcast_if_small, broadcast_size
from tillhouse.storage.scratch import materialize_with_metrics

# The Bloom filter has 2 ** BLOOM_INDEX_BITS blocks of 64 bits (8 MB).
BLOOM_INDEX_BITS = 20
SEED_SCHEMA = "seed long, position long, words array<string>"


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap criteria: ``window_words`` consecutive words of an item, with at most ``substitutions`` mismatches.

    Shorter items are matched in full, with proportionally fewer substitutions. Items with fewer than ``fewest_words``
    words are skipped because they can occur in clean text by chance.
    """

    window_words: int = 13
    substitutions: int = 2
    fewest_words: int = 8

    def seeds(self, hashes: np.ndarray, width: int) -> Iterator[np.ndarray]:
        """Yield one array per mask, with the seed of every sliding window of ``width`` word hashes."""
        n_classes = self.substitutions * width // self.window_words + 2
        n_windows = max(len(hashes) - width + 1, 0)
        class_hashes = np.zeros((n_classes, n_windows), np.uint64)
        for position, weight in enumerate(
            mix64(powers(GOLDEN, width) + np.uint64(width)) | np.uint64(1)
        ):
            class_hashes[position % n_classes] += (
                hashes[position : position + n_windows] * weight
            )
        return (first + second for first, second in combinations(class_hashes, 2))


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Find all document passages that overlap an item in ``benchmark`` (columns ``item_id`` and ``text``).

    Words are alphanumeric sequences, compared case-insensitively. Returns one row per passage with ``doc_id``,
    ``item_id``, the start offsets (``first_word``, ``item_first_word``), ``n_words``, ``n_substituted`` and the
    document's ``key``. A window shared by several items is attributed to the smallest ``item_id``.

    Null ids are preserved, and duplicate rows are reported once. Null and empty texts never match, and long texts are
    searched in full. Other columns are ignored. The result is empty if either input is empty.
    """
    benchmark_seeds, (widths, size_bytes) = materialize_with_metrics(
        _extract_benchmark_seeds(benchmark, overlap),
        collect_set(size("item_words")),
        broadcast_size(["item_words"]),
    )
    candidates = _extract_document_seeds(
        select_keyed_texts(docs),
        _bloom_filter(benchmark_seeds),
        sorted(widths),
        overlap,
    )
    # Arrays add about two bytes of overhead per byte of word data.
    candidates = candidates.join(
        broadcast_if_small(benchmark_seeds, 3 * size_bytes), "seed"
    )

    mismatch_flags = zip_with(
        "words", "item_words", lambda doc_word, item_word: doc_word != item_word
    )
    mismatch_positions = array_compact(
        transform(mismatch_flags, lambda flag, i: when(flag, col("position") + i))
    )
    windows = candidates.select(
        "key",
        "item_id",
        (col("position") - col("item_position")).alias("diagonal"),
        "position",
        size("words").alias("width"),
        mismatch_positions.alias("changed"),
    )
    within_tolerance = size(
        "changed"
    ) * overlap.window_words <= overlap.substitutions * col("width")
    return _merge_windows(windows.filter(within_tolerance).distinct())


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the documents flagged by ``find_benchmark_overlaps``, preserving all columns and remaining duplicates."""
    return exclude_documents(docs, find_benchmark_overlaps(docs, benchmark, overlap))


def _extract_benchmark_seeds(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    def generate_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, size=2**16):
            words = extract_normalized_words(chunk["text"])
            widths = np.minimum(words.counts, overlap.window_words)
            for width in set(
                widths[
                    widths >= min(overlap.fewest_words, overlap.window_words)
                ].tolist()
            ):
                starts = words.window_starts(width)
                starts = starts[widths[words.text_at(starts)] == width]
                for seeds in overlap.seeds(words.hashes(), width):
                    yield _build_seed_batch(
                        chunk.select(["item_id"]), words, starts, width, seeds
                    )

    items = benchmark.select(col("item_id").cast("long"), "text").filter(
        "text IS NOT NULL"
    )
    seeds = items.mapInArrow(generate_seeds, f"item_id long, {SEED_SCHEMA}")
    first_occurrence = F.min(struct("item_id", col("position").alias("item_position")))
    unique_seeds = seeds.groupBy("seed", col("words").alias("item_words")).agg(
        first_occurrence.alias("first")
    )
    return unique_seeds.select("seed", "item_words", "first.*")


def _extract_document_seeds(
    texts: DataFrame,
    bloom_filter: np.ndarray,
    widths: list[int],
    overlap: OverlapConfig,
) -> DataFrame:
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def generate_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = bloom_broadcast.value
        is_occupied = bloom_broadcast.value != 0
        for chunk in iter_chunks(batches):
            words = extract_normalized_words(chunk["text"])
            hashes = words.hashes()
            for width in widths:
                for seeds in overlap.seeds(hashes, width):
                    starts = np.flatnonzero(is_occupied.take(_bloom_block_index(seeds)))
                    starts = starts[
                        _bloom_bit_mask(seeds[starts])
                        & ~blocks[_bloom_block_index(seeds[starts])]
                        == 0
                    ]
                    starts = starts[
                        starts + width <= words.bounds[words.text_at(starts) + 1]
                    ]
                    yield _build_seed_batch(
                        chunk.select(["key"]), words, starts, width, seeds
                    )

    return texts.mapInArrow(generate_seeds, f"key {KEY_TYPE}, {SEED_SCHEMA}")


def _build_seed_batch(
    ids: pa.RecordBatch, words: Words, starts: np.ndarray, width: int, seeds: np.ndarray
) -> pa.RecordBatch:
    row_indices = words.text_at(starts)
    decoded_words = words.vocabulary.take(
        words.codes[concat_ranges(starts, np.full(len(starts), width))]
    )
    seed_columns = {
        "seed": seeds[starts].view(np.int64),
        "position": starts - words.bounds[row_indices],
        "words": to_lists(decoded_words, np.arange(len(starts) + 1) * width),
    }
    return pa.record_batch(
        {name: ids[name].take(row_indices) for name in ids.column_names} | seed_columns
    )


def _bloom_filter(benchmark_seeds: DataFrame) -> np.ndarray:
    def compute_block_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = batch["seed"].to_numpy().view(np.uint64)
            yield pa.record_batch(
                {
                    "cell": _bloom_block_index(seeds),
                    "bits": _bloom_bit_mask(seeds).view(np.int64),
                }
            )

    block_masks = benchmark_seeds.select("seed").mapInArrow(
        compute_block_masks, "cell long, bits long"
    )
    occupied_blocks = (
        block_masks.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
    )
    blocks = np.zeros(2**BLOOM_INDEX_BITS, np.uint64)
    blocks[occupied_blocks["cell"].to_numpy()] = (
        occupied_blocks["bits"].to_numpy().view(np.uint64)
    )
    return blocks


def _bloom_block_index(seeds: np.ndarray) -> np.ndarray:
    return (seeds >> np.uint64(64 - BLOOM_INDEX_BITS)).view(np.int64)


def _bloom_bit_mask(seeds: np.ndarray) -> np.ndarray:
    """Return a mask of the four bits that each seed sets in its Bloom filter block."""
    return np.bitwise_or.reduce(
        [
            np.uint64(1) << (seeds >> np.uint64(shift) & np.uint64(63))
            for shift in (20, 26, 32, 38)
        ]
    )


def _merge_windows(windows: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping windows on the same alignment diagonal into passages."""
    alignment_key = ["key", "item_id", "diagonal"]
    alignment_window = Window.partitionBy(alignment_key).orderBy("position")
    end = col("position") + col("width")
    with_gap_flag = windows.withColumn(
        "after_gap", col("position") > lag(end).over(alignment_window)
    )
    passages = with_gap_flag.withColumn(
        "passage", count_if("after_gap").over(alignment_window)
    ).groupBy(*alignment_key, "passage")
    return passages.agg(
        F.min("position").alias("first_word"),
        (F.max(end) - F.min("position")).alias("n_words"),
        size(array_distinct(flatten(collect_set("changed"))))
        .cast("long")
        .alias("n_substituted"),
    ).select(
        "key.doc_id",
        "item_id",
        "first_word",
        (col("first_word") - col("diagonal")).alias("item_first_word"),
        "n_words",
        "n_substituted",
        "key",
    )

"""Text similarity self-join on character trigrams, using MinHash LSH banding (Broder, 1997).

Reported similarities are exact; only candidate generation is approximate. Oversized buckets are split with
additional bands rather than dropped, and the number of bands is derived from the allowed false negative rate.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_union,
    arrow_udf,
    ceil,
    col,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    size,
    struct,
    transform,
    xxhash64,
)

from tillhouse.operators.blocking import (
    differing_bits,
    find_matching_pairs,
    mark_for_self_join,
    parity_bits,
)
from tillhouse.operators.joins import lookup
from tillhouse.storage.scratch import materialize

NGRAM_SIZE = 3
# Hashes per band for the initial split and for each further split of oversized buckets.
BAND_WIDTHS = (7, 3, 3)
# Number of 64-bit words in a text's n-gram digest. A single word lets a few percent of false candidates through.
DIGEST_WORDS = 3


def ngram_hashes(text: Column | str) -> Column:
    """Return the 64-bit hashes of the text's distinct code point trigrams."""
    ngrams = regexp_extract_all(text, lit(f"(?s)(?=(.{{{NGRAM_SIZE}}}))."), 1)
    return array_distinct(transform(ngrams, lambda ngram: xxhash64(ngram)))


def find_similar_texts(
    texts_df: DataFrame, threshold: float, miss_rate: float = 0.05
) -> DataFrame:
    """Return pairs (``left < right``) of distinct ``text`` values with Jaccard ``similarity`` >= ``threshold``.

    A pair at the threshold is missed with probability at most ``miss_rate``, which falls sharply as similarity rises.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    ngrams_df = texts_df.filter(length("text") >= NGRAM_SIZE).select(
        "text", ngram_hashes("text").alias("grams")
    )
    # Each text is replicated across dozens of bands, so shuffle a compact digest instead.
    digest_words = {
        f"bits_{word_index}": _digest_word("grams", word_index)
        for word_index in range(DIGEST_WORDS)
    }
    digest = [
        size("grams").alias("size"),
        *(bits.alias(name) for name, bits in digest_words.items()),
    ]
    items_df = materialize(
        ngrams_df.withColumn(
            "item", struct(monotonically_increasing_id().alias("id"), *digest)
        )
    )
    split_fns = (
        partial(
            _split_blocks_by_band,
            seed,
            width,
            _bands_needed(threshold, width, miss_rate / len(BAND_WIDTHS)),
        )
        for seed, width in enumerate(BAND_WIDTHS)
    )
    max_symmetric_diff = ceil(
        (col("left.size") + col("right.size")) * ((1 - threshold) / (1 + threshold))
    )
    is_candidate = (col("left.id") < col("right.id")) & (
        sum(map(differing_bits, digest_words)) <= max_symmetric_diff
    )
    pairs_df = find_matching_pairs(
        mark_for_self_join(items_df.drop("grams")), split_fns, is_candidate
    )
    pairs_df = pairs_df.select("left.id", "right.id").toDF("left", "right")
    items_df = items_df.withColumn("item", col("item.id"))
    for side in ("left", "right"):
        joined_df = lookup(
            pairs_df.withColumnRenamed(side, "item"), items_df, "item", "inner"
        ).drop("item")
        pairs_df = joined_df.withColumnsRenamed(
            {"text": side, "grams": f"{side}_grams"}
        )
    ngram_cols = ("left_grams", "right_grams")
    similarity = (
        size(array_intersect(*ngram_cols)) / size(array_union(*ngram_cols))
    ).alias("similarity")
    return pairs_df.select("left", "right", similarity).filter(
        col("similarity") >= threshold
    )


def _digest_word(ngrams_col: str, word_index: int) -> Column:
    return parity_bits(
        F.filter(ngrams_col, lambda ngram: pmod(ngram, lit(DIGEST_WORDS)) == word_index)
    )


def _bands_needed(threshold: float, width: int, miss_rate: float) -> int:
    return math.ceil(math.log(miss_rate) / math.log(1 - threshold**width))


def _split_blocks_by_band(
    seed: int, width: int, bands: int, rows: DataFrame
) -> DataFrame:
    multipliers = np.random.default_rng(seed).integers(
        2**64, size=(bands, width), dtype=np.uint64
    ) | np.uint64(1)

    # Defined locally so it is pickled by value and executors do not need this package installed.
    @arrow_udf("array<bigint>")
    def compute_band_keys(gram_hashes: pa.Array) -> pa.Array:
        hashes = gram_hashes.flatten().to_numpy().view(np.uint64)
        offsets = gram_hashes.offsets.to_numpy()
        keys = np.zeros((bands, len(gram_hashes)), np.uint64)
        for band, band_multipliers in zip(keys, multipliers):
            for multiplier in band_multipliers:
                band += np.minimum.reduceat(
                    hashes * multiplier, offsets[:-1] - offsets[0]
                )
        output_offsets = np.arange(len(gram_hashes) + 1, dtype=np.int32) * bands
        return pa.ListArray.from_arrays(output_offsets, keys.T.ravel().view(np.int64))

    signatures_df = materialize(
        rows.withColumn("_keys", compute_band_keys(ngram_hashes("text")))
    )
    # Constant flags let Spark see that both sides of the join are identical and reuse the shuffle.
    exploded_df = mark_for_self_join(signatures_df).withColumn("_key", explode("_keys"))
    return exploded_df.withColumn("block", xxhash64("block", "_key")).drop(
        "_keys", "_key"
    )

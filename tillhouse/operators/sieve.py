"""Bloom filter joins that shuffle only candidate rows, even when the key set is too large to broadcast.

A blocked Bloom filter (Putze, Sanders and Singler, 2007), capped at ``BROADCAST_BYTES``, is broadcast instead of
the keys. Every matching row reaches the exact join; the false positive rate rises as the filter fills up.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

from tillhouse.functions.rows import quoted
from tillhouse.limits import BROADCAST_BYTES
from tillhouse.operators.evolution import union_all
from tillhouse.operators.joins import (
    ROW_OVERHEAD_BYTES,
    broadcast_if_small,
    broadcast_size,
    lookup,
    is_broadcast_enabled,
)
from tillhouse.storage.scratch import materialize_with_metrics

# Each key sets one bit in each 64-bit word of its block. At this load, the false positive rate is below 1%.
WORDS_PER_BLOCK, KEYS_PER_BLOCK = 8, 40


@dataclass(frozen=True)
class KeyFilter:
    """A filter on stored or materialized ``keys``, with their ``broadcast_size``. Input rows may be scanned twice."""

    keys: DataFrame
    size: int

    @classmethod
    def of(cls, keys_df: DataFrame) -> KeyFilter:
        """Create a filter from stored or materialized keys, computing their broadcast size."""
        return cls(
            keys_df, keys_df.agg(broadcast_size(keys_df.columns)).collect()[0][0]
        )

    @classmethod
    def of_distinct(cls, df: DataFrame, *columns: str) -> KeyFilter:
        """Create a filter by materializing the distinct values of ``columns``."""
        keys_df, (size_bytes,) = materialize_with_metrics(
            df.select(*columns).distinct(), broadcast_size(columns)
        )
        return cls(keys_df, size_bytes)

    @property
    def large(self) -> bool:
        """Whether broadcasting is enabled but the keys exceed the size limit, so a Bloom filter is needed."""
        return is_broadcast_enabled(self.keys) and self.size > BROADCAST_BYTES.of(
            self.keys
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches without shuffling it."""
        key_cols = self.keys.columns
        # Equal values of different types have different hashes.
        if (
            not is_broadcast_enabled(df)
            or df.select(key_cols).dtypes != self.keys.dtypes
        ):
            return df, df.limit(0)
        max_blocks = BROADCAST_BYTES.of(df) // (
            8 * WORDS_PER_BLOCK + ROW_OVERHEAD_BYTES
        )
        num_blocks = max(
            1, min(self.size // (ROW_OVERHEAD_BYTES * KEYS_PER_BLOCK), max_blocks)
        )
        block_id = pmod("_key_hash", lit(num_blocks))
        hashes_df = self.keys.select(
            xxhash64(*key_cols).alias("_key_hash")
        ).repartition(block_id)
        word_aggs = [
            bit_or(mask).alias(word)
            for word, mask in _bloom_bit_masks(col("_key_hash")).items()
        ]
        bloom_df = hashes_df.groupBy(block_id.alias("_block")).agg(*word_aggs)

        key_hash = xxhash64(*key_cols)
        probed_df = df.join(
            broadcast(bloom_df),
            pmod(key_hash, lit(num_blocks)) == col("_block"),
            "left",
        )
        may_match = reduce(
            and_,
            (
                col(word).bitwiseAND(mask) != 0
                for word, mask in _bloom_bit_masks(key_hash).items()
            ),
        )
        columns = [quoted(name) for name in df.columns]
        return probed_df.filter(may_match).select(columns), probed_df.filter(
            col("_block").isNull() | ~may_match
        ).select(columns)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows that match a key, possibly with some false positives."""
        return self.split(df)[0] if self.large else self.among(df)

    def among(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that match a key (semi join). The keys must be distinct."""
        if not self.large:
            return lookup(
                df,
                broadcast_if_small(self.keys, self.size),
                self.keys.columns,
                "left_semi",
            )
        # Use an inner join: Spark would push a semi join below the Bloom filter and shuffle every row.
        return lookup(self.split(df)[0], self.keys, self.keys.columns, "inner")

    def lookup(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Left join a narrow lookup table that has one row for each of the keys. Unmatched rows get nulls."""
        if not self.large:
            return lookup(
                df, broadcast_if_small(lookup_df, self.size), self.keys.columns
            )
        candidates_df, unmatched_df = self.split(df)
        return union_all(
            [lookup(candidates_df, lookup_df, self.keys.columns), unmatched_df]
        )

    def apart_from(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that match no key (anti join)."""
        flagged_df = self.lookup(df, self.keys.withColumn("_listed", lit(True)))
        return flagged_df.filter(col("_listed").isNull()).select(
            [quoted(name) for name in df.columns]
        )


def _bloom_bit_masks(key_hash: Column) -> dict[str, Column]:
    """Return a key's single-bit mask for each word of its Bloom filter block."""
    one = lit(1).cast("bigint")
    bit_positions = {
        f"_word_{word}": pmod(F.hash(key_hash, lit(word)), lit(64))
        for word in range(WORDS_PER_BLOCK)
    }
    return {
        word: call_function("shiftleft", one, position)
        for word, position in bit_positions.items()
    }

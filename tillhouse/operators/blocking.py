"""Generate candidate pairs for similarity joins, avoiding all-pairs comparison within oversized blocks.

Rows have an ``item``, a ``block`` key and the flags ``is_left`` and ``is_right``. A *split* replaces each row's
block with several finer ones, such that similar items still share a block. Blocks that yield few pairs per
row are joined directly; oversized ones, such as a common surname or a large city, go through the next split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillhouse.limits import MAX_PAIRS_PER_ROW, TILE_ROWS
from tillhouse.operators.evolution import union_all
from tillhouse.operators.joins import broadcast_if_small, broadcast_size, lookup
from tillhouse.storage.scratch import materialize

Split = Callable[[DataFrame], DataFrame]


def find_matching_pairs(
    df: DataFrame, splits: Iterable[Split], match_condition: Column
) -> DataFrame:
    """Return the distinct pairs of ``left`` and ``right`` items that share a block and satisfy ``match_condition``.

    Blocks that are still oversized after the last split contain items that really are similar. They are compared in
    tiles distributed across the cluster, so no candidate is dropped.
    """
    df = df.withColumn("block", lit(0))
    candidates = []
    for split in splits:
        df = split(df)
        oversized = _find_oversized_blocks(df)
        if oversized.isEmpty():
            candidates.append(_join_within_blocks(df, df))
            break
        # Few blocks are oversized. Broadcasting them avoids shuffling every row with the columns the next split needs.
        oversized = broadcast_if_small(
            oversized, oversized.agg(_string_broadcast_size(oversized)).collect()[0][0]
        )
        small_block_rows = df.join(oversized, "block", "left_anti")
        candidates.append(_join_within_blocks(small_block_rows, small_block_rows))
        df = materialize(df.join(oversized, "block", "left_semi").distinct())
    else:
        with_sizes = lookup(df, oversized, "block", "inner")
        candidates.append(
            _join_within_blocks(
                _replicate_to_tiles(with_sizes, "left", "right"),
                _replicate_to_tiles(with_sizes, "right", "left"),
            )
        )
    return union_all(candidates).filter(match_condition).distinct()


def mark_for_self_join(items: DataFrame) -> DataFrame:
    """Flag every row as belonging to both sides of a self-join."""
    return items.withColumns({"is_left": lit(True), "is_right": lit(True)})


def parity_bits(elements: Column | str) -> Column:
    """Return a 64-bit signature of an array, in which each element flips one bit. See ``may_differ_by``."""

    def flip_bit(acc: Column, element: Column) -> Column:
        return acc.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("bigint"), pmod(F.hash(element), 64))
        )

    return aggregate(elements, lit(0).cast("bigint"), flip_bit)


def may_differ_by(field: str, max_difference: Column | int) -> Column:
    """Return false if the items' ``parity_bits`` in ``field`` prove a symmetric difference above ``max_difference``.

    This prefilter is cheap and prunes most candidates, so apply it before the exact comparison.
    """
    return differing_bits(field) <= max_difference


def differing_bits(field: str) -> Column:
    """Return a lower bound on the size of the items' symmetric difference, from their ``parity_bits`` in ``field``."""
    return bit_count(col("left")[field].bitwiseXOR(col("right")[field]))


def pairs_within_groups(df: DataFrame, group_col: str, item_col: str) -> DataFrame:
    """Return all item pairs ``left < right`` with the same ``group_col``, for results that must list every pair.

    Large groups are distributed across many tasks.
    """
    items = mark_for_self_join(df.select(group_col, col(item_col).alias("item")))
    splits = [lambda items_df: items_df.withColumn("block", col(group_col))]
    return find_matching_pairs(items, splits, col("left") < col("right"))


def _find_oversized_blocks(df: DataFrame) -> DataFrame:
    block_sizes = df.groupBy("block").agg(
        count_if("is_left").alias("left_rows"), count_if("is_right").alias("right_rows")
    )
    n_left = col("left_rows").cast("double")
    n_right = col("right_rows")
    return materialize(
        block_sizes.filter(
            n_left * n_right > MAX_PAIRS_PER_ROW.of(df) * (n_left + n_right)
        )
    )


def _string_broadcast_size(df: DataFrame) -> Column:
    return broadcast_size([col(name).cast("string") for name in df.columns])


def _join_within_blocks(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    left = left_df.filter("is_left").select("block", col("item").alias("left"))
    right = right_df.filter("is_right").select("block", col("item").alias("right"))
    # Spark's size estimates ignore the row fan-out of a split, so force a sort-merge join to prevent a broadcast.
    return left.join(right.hint("merge"), "block").drop("block")


def _replicate_to_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
    """Hash each item to one strip (row or column) of its block's grid, and replicate it to every tile in that strip."""
    n_strips = {
        name: ceil(col(f"{name}_rows") / TILE_ROWS.of(df))
        for name in (side, other_side)
    }
    tiled = df.withColumn(f"{side}_strip", pmod(xxhash64("item"), n_strips[side]))
    tiled = tiled.withColumn(
        f"{other_side}_strip", explode(sequence(lit(0), n_strips[other_side] - 1))
    )
    return tiled.withColumn("block", struct("block", "left_strip", "right_strip"))

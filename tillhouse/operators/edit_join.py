"""Exact edit-distance join on one or more text columns.

If a string is split into ``k + 1`` non-overlapping segments, ``k`` edits leave one segment unchanged, shifted by
at most the number of segments between it and the nearer end of the string (Li, Deng, Wang and Feng, "Pass-Join",
VLDB 2011). Right-side strings are indexed by segment, and left-side strings probe for them at those offsets.
Two matching strings are still within ``k`` edits once their shared segment is removed, so oversized blocks
are split recursively, cycling through the columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce
from itertools import cycle, islice
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    floor,
    greatest,
    inline,
    levenshtein,
    lit,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.blocking import find_matching_pairs, may_differ_by, parity_bits

NUM_SPLITS = 5


def edit_distance_join(
    left: DataFrame, right: DataFrame | None, max_distances: Mapping[str, int]
) -> DataFrame:
    """Return all row pairs within the maximum edit distance for every column in ``max_distances``.

    The result has ``left`` and ``right`` structs and a ``<column>_distance`` for each column. If ``right`` is
    None, this is a self-join that returns each pair once. Null strings never match. Deduplicate the inputs
    first, since duplicates multiply the work.
    """
    left_texts = col("left.texts")
    right_texts = col("right.texts")
    distances = {
        f"{name}_distance": levenshtein(left_texts[name], right_texts[name], limit)
        for name, limit in max_distances.items()
    }
    conditions = [
        # Each edit removes at most one character and adds at most one.
        *(
            may_differ_by(f"{name}_letters", 2 * limit)
            for name, limit in max_distances.items()
        ),
        *([left_texts < right_texts] if right is None else []),
        *(distance >= 0 for distance in distances.values()),
    ]
    items_df = _to_blocking_items(left, max_distances, True).unionByName(
        _to_blocking_items(left if right is None else right, max_distances, False)
    )
    split_fns = (
        partial(_split_blocks_by_segment, name, limit)
        for name, limit in islice(cycle(max_distances.items()), NUM_SPLITS)
    )
    pairs_df = find_matching_pairs(items_df, split_fns, reduce(and_, conditions))
    return pairs_df.withColumns(distances | {"left": left_texts, "right": right_texts})


def _to_blocking_items(
    rows: DataFrame, max_distances: Mapping[str, int], is_left: bool
) -> DataFrame:
    char_signatures = (
        parity_bits(split(name, "")).alias(f"{name}_letters") for name in max_distances
    )
    return rows.dropna(subset=list(max_distances)).select(
        *max_distances,
        struct(struct(*max_distances).alias("texts"), *char_signatures).alias("item"),
        lit(is_left).alias("is_left"),
        lit(not is_left).alias("is_right"),
    )


def _split_blocks_by_segment(name: str, limit: int, rows: DataFrame) -> DataFrame:
    """Assign rows to a sub-block for each segment of column ``name``, removing that segment from the column."""
    text, width = col(name), col("_width")
    length = F.length(text)
    length_tolerance = when(col("is_left"), limit).otherwise(0)
    min_width = floor(greatest(length - length_tolerance, lit(0)) / (limit + 1))
    max_width = floor((length + length_tolerance) / (limit + 1))
    positions = when(col("is_left"), _places(limit, shifted=True)).otherwise(
        _places(limit, shifted=False)
    )
    offset = col("_pieces_before") * width + col("_shift")
    start = when(col("_from_end"), length - offset - width).otherwise(offset)
    return (
        rows.withColumn("_width", explode(sequence(min_width, max_width)))
        .select("*", inline(positions))
        .filter((offset >= 0) & (offset + width <= length))
        .withColumns(
            {
                "block": xxhash64(
                    "block",
                    "_from_end",
                    "_pieces_before",
                    text.substr(start + 1, width),
                ),
                name: concat(
                    F.left(text, start), text.substr(start + width + 1, length)
                ),
            }
        )
        .drop("_width", "_from_end", "_pieces_before", "_shift")
    )


def _places(limit: int, shifted: bool) -> Column:
    """Return the segment positions, counted alternately from the start and the end of the string."""
    positions = [
        f"named_struct('_from_end', {segment % 2 == 1}, '_pieces_before', {segment // 2}, '_shift', {shift})"
        for segment in range(limit + 1)
        for shift in (range(-(segment // 2), segment // 2 + 1) if shifted else [0])
    ]
    return expr(f"array({', '.join(positions)})")

"""Z-order clustering, which co-locates rows with similar values across multiple columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

RANK_BITS = 10
SAMPLE_ROWS = 20 * 2**RANK_BITS


def with_z_value(
    df: DataFrame, columns: Sequence[str], output_col: str, row_hash: Column
) -> DataFrame:
    """Add the Z-value as ``output_col`` by interleaving the bits of each column's quantile rank.

    Using ranks instead of raw values gives string and skewed columns equal weight on the curve. Quantiles are
    estimated from the ``SAMPLE_ROWS`` rows with the smallest ``row_hash``.
    """
    if not 0 < len(columns) * RANK_BITS < 64:
        raise ValueError(f"cluster by 1 to {63 // RANK_BITS} columns")
    sample_df = (
        df.select(*columns, row_hash.alias("_hash")).orderBy("_hash").limit(SAMPLE_ROWS)
    )
    sorted_values_df = sample_df.agg(
        *(sort_array(collect_list(column)).alias(column) for column in columns)
    )
    quantiles = sorted_values_df.select(
        struct(*(_quantiles(col(column)).alias(column) for column in columns))
    ).scalar()

    rank_cols = {column: f"_rank_{position}" for position, column in enumerate(columns)}
    df = df.withColumns(
        dict.fromkeys(rank_cols.values(), lit(0)) | {output_col: lit(0).cast("bigint")}
    )
    # Binary search all columns at once: each step yields the next bit of each rank.
    for step in (2**bit for bit in reversed(range(RANK_BITS))):
        z_value, updated_ranks = col(output_col), {}
        for column, rank_col in rank_cols.items():
            is_above_pivot = col(column) > get(quantiles[column], col(rank_col) + step)
            bit = when(is_above_pivot, 1).otherwise(0)
            z_value, updated_ranks[rank_col] = (
                z_value * 2 + bit,
                col(rank_col) + bit * step,
            )
        df = df.withColumns(updated_ranks | {output_col: z_value})
    return df.drop(*rank_cols.values())


def _quantiles(sorted_values: Column) -> Column:
    ranks = sequence(lit(0), lit(2**RANK_BITS - 1))
    return transform(
        ranks,
        lambda rank: get(
            sorted_values, shiftright(rank * size(sorted_values), RANK_BITS)
        ),
    )

"""Skew-tolerant many-to-one joins that avoid shuffling the large table where possible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, concat_ws, greatest, octet_length

from tillhouse.functions.numbers import sum_or_zero
from tillhouse.limits import BROADCAST_BYTES
from tillhouse.storage.scratch import materialize_with_metrics

# Per-row overhead of a broadcast hash table, excluding the values themselves.
ROW_OVERHEAD_BYTES = 64


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table that has at most one row per join key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits skewed
    partitions across tasks. Skew handling requires both sides to read directly from a shuffle, which Spark skips
    for a table just aggregated by the same keys. Wrapping the keys in a no-op expression forces that shuffle.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    noop_key_exprs = {key: greatest(key, key) for key in keys}
    return df.join(lookup_df.withColumns(noop_key_exprs), keys, how)


def among(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match ``keys_df`` on all of its columns (left semi join)."""
    return lookup(df, keys_df, keys_df.columns, "left_semi")


def apart_from(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that have no match in ``keys_df`` (left anti join)."""
    return lookup(df, keys_df, keys_df.columns, "left_anti")


def build_key_set(df: DataFrame, *columns: str) -> DataFrame:
    """Materialize the distinct values of ``columns`` for filtering larger tables with ``among``."""
    keys_df, (size_bytes,) = materialize_with_metrics(
        df.select(*columns).distinct(), broadcast_size(columns)
    )
    return broadcast_if_small(keys_df, size_bytes)


def broadcast_if_small(keys_df: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint to stored or materialized keys that fit within ``BROADCAST_BYTES``.

    The size is computed with ``broadcast_size`` unless the caller supplies it. AQE would only learn the size after
    starting to shuffle the other side of the join. No hint is added if the session has disabled broadcast joins.
    """
    if not is_broadcast_enabled(keys_df):
        return keys_df
    if size_bytes is None:
        size_bytes = keys_df.agg(broadcast_size(keys_df.columns)).first()[0]
    return broadcast(keys_df) if size_bytes <= BROADCAST_BYTES.of(keys_df) else keys_df


def is_broadcast_enabled(df: DataFrame) -> bool:
    """Return whether the DataFrame's session allows broadcast joins."""
    return not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def broadcast_size(columns: Sequence[Column | str]) -> Column:
    """Return an aggregate expression that estimates the broadcast size of ``columns`` in bytes."""
    return sum_or_zero(octet_length(concat_ws("", *columns)) + ROW_OVERHEAD_BYTES)

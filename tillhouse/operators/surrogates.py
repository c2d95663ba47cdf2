"""Hash-based surrogate keys that need no central sequence and are deterministic across rebuilds."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.joins import among, build_key_set
from tillhouse.storage.scratch import materialize

# Foreign key for facts that have no matching dimension row.
UNKNOWN_KEY = -1
KEY_BITS = 63


def hashed_key(
    natural_keys: Sequence[str], attempt: int = 0, bits: int = KEY_BITS
) -> Column:
    """Return a non-negative hash of the natural key."""
    return shiftrightunsigned(xxhash64(lit(attempt), *natural_keys), 64 - bits)


def assign_surrogate_keys(
    df: DataFrame,
    natural_keys: Sequence[str],
    key_col: str,
    existing_df: DataFrame | None = None,
    bits: int = KEY_BITS,
) -> DataFrame:
    """Add a unique surrogate key as ``key_col``, preserving the keys already assigned in ``existing_df``.

    ``df`` must have one row per natural key. Hashes can collide at billions of rows, so colliding new keys are rehashed.
    """
    natural_keys = list(natural_keys)
    columns = df.columns
    if existing_df is None:
        keyed_df = df.withColumns(
            {key_col: hashed_key(natural_keys, 0, bits), "_new": lit(True)}
        )
    else:
        df = materialize(df)
        existing_keys_df = existing_df.select(
            *natural_keys, key_col, lit(False).alias("_new")
        )
        keyed_df = df.join(
            among(existing_keys_df, build_key_set(df, *natural_keys)),
            natural_keys,
            "left",
        ).withColumns(
            {
                key_col: coalesce(key_col, hashed_key(natural_keys, 0, bits)),
                "_new": col("_new").isNull(),
            }
        )
    priority = struct("_new", *natural_keys)
    for attempt in count(1):
        keyed_df = materialize(keyed_df)
        assignments_df = keyed_df.filter("_new").select(*natural_keys, key_col, "_new")
        if existing_df is not None:
            assignments_df = assignments_df.unionByName(
                among(existing_keys_df, build_key_set(assignments_df, key_col))
            )
        collisions_df = assignments_df.groupBy(key_col).count().filter(col("count") > 1)
        if collisions_df.isEmpty():
            break
        owners_df = (
            assignments_df.join(collisions_df, key_col, "left_semi")
            .groupBy(key_col)
            .agg(F.min(priority).alias("_owner"))
        )
        resolved_key = when(
            priority != col("_owner"), hashed_key(natural_keys, attempt, bits)
        ).otherwise(col(key_col))
        keyed_df = (
            keyed_df.join(owners_df, key_col, "left")
            .withColumn(key_col, resolved_key)
            .drop("_owner")
        )
    return keyed_df.select(key_col, *columns)

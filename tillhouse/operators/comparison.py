"""Detect changes between two snapshots of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, struct, when

from tillhouse.functions.rows import matching_condition_names


def compare_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per key in either snapshot, with its ``columns`` in the structs ``old`` and ``new``.

    ``change_kind`` is ``inserted``, ``deleted``, ``updated`` or ``unchanged``, and ``changed_columns`` lists
    the updated columns in the order given. Values are compared with null-safe equality.
    """
    before, after = col("old"), col("new")
    joined = old_df.select(*keys, struct(*columns).alias("old")).join(
        new_df.select(*keys, struct(*columns).alias("new")), list(keys), "full"
    )
    in_both = before.isNotNull() & after.isNotNull()
    changed = matching_condition_names(
        {name: in_both & ~before[name].eqNullSafe(after[name]) for name in columns}
    )
    change_kind = (
        when(before.isNull(), "inserted")
        .when(after.isNull(), "deleted")
        .when(size("changed_columns") > 0, "updated")
        .otherwise("unchanged")
    )
    return joined.withColumn("changed_columns", changed).withColumn(
        "change_kind", change_kind
    )

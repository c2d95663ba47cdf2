"""Top-N rows per group.

Filtering on ``row_number`` lets Spark apply the per-group limit in each map task before the shuffle
(``WindowGroupLimit``), so each task shuffles only a few rows per group, regardless of group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last

from tillhouse.functions.rows import quoted


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_by``, numbered from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by``."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values. Nulls rank lowest."""
    return first_by_key(df, keys, [desc_nulls_last(name) for name in order_by])


def apply_revisions(
    df: DataFrame,
    revisions_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    keep_condition: Column | None = None,
) -> DataFrame:
    """Upsert the latest revision of each key, or delete the key if that revision fails ``keep_condition``."""
    latest_df = latest_by_key(revisions_df, keys, order_by)
    if keep_condition is not None:
        latest_df = latest_df.filter(keep_condition)
    unchanged_df = df.join(revisions_df.select(*keys), list(keys), "left_anti")
    columns = [quoted(name) for name in df.columns]
    return unchanged_df.select(columns).union(latest_df.select(columns))

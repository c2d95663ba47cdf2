"""Generic table checks: key uniqueness, referential integrity and SCD Type 2 history validity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from tillhouse.operators.timeline import Timeline


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated non-null key with its total and distinct row counts."""
    distinct_rows = (
        df.filter(col(key).isNotNull())
        .groupBy(df.columns)
        .agg(count("*").alias("_copies"))
    )
    key_counts = distinct_rows.groupBy(col(key).cast("string").alias("key_value")).agg(
        F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows")
    )
    return key_counts.filter(col("row_count") > 1)


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return each non-null foreign key missing from the parent, with the number of child rows that reference it."""
    child_key_counts = (
        child_df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(count("*").alias("child_rows"))
    )
    orphan_keys = child_key_counts.join(
        parent_df.select(key).distinct(), key, "left_anti"
    )
    return orphan_keys.select(
        col(key).cast("string").alias("missing_value"), "child_rows"
    )


def check_scd2_history(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report whether each key of an SCD Type 2 table has exactly one current version, no overlaps and no gaps.

    Versions with the same ``effective_date`` count as overlapping.
    """
    end_date = col("end_date")
    next_start = col("_next_start")
    with_next_start = Timeline.of(keys, history).following(
        history, "effective_date", "_next_start"
    )
    end_overlap_count = count_if(
        next_start.isNotNull() & (end_date.isNull() | (end_date > next_start))
    )
    duplicate_start_count = count("effective_date") - count_distinct("effective_date")
    key_stats = with_next_start.groupBy(*keys).agg(
        count("*").alias("version_count"),
        count_if("is_current").alias("current_count"),
        (end_overlap_count + duplicate_start_count).alias("overlap_count"),
        count_if(end_date < next_start).alias("gap_count"),
    )
    return key_stats.withColumn(
        "is_valid", expr("current_count = 1 AND overlap_count = 0 AND gap_count = 0")
    )

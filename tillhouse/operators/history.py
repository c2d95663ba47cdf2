"""SCD Type 2 history: each version is valid from ``effective_date`` (inclusive) to ``end_date`` (exclusive)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from tillhouse.functions.rows import any_of, differs_from
from tillhouse.operators.evolution import union_all
from tillhouse.operators.timeline import Timeline


def build_scd2_versions(
    states_df: DataFrame, timeline: Timeline, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build a version for each change in ``tracked_cols``. The input must have one row per key and timestamp."""
    previous_state = col("_before")
    changes_df = (
        timeline.previous(states_df, time_col, tracked_cols, "_before")
        .filter(previous_state.isNull() | differs_from(previous_state, tracked_cols))
        .select(*timeline.keys, *tracked_cols, col(time_col).alias("effective_date"))
    )
    versions_df = timeline.following(changes_df, "effective_date", "end_date")
    return versions_df.withColumn("is_current", col("end_date").isNull())


def number_versions(history_df: DataFrame, timeline: Timeline) -> DataFrame:
    """Add ``version_no``, numbering each key's versions from 1."""
    numbered_df = timeline.running(
        history_df.withColumn("version_no", lit(1)),
        "effective_date",
        {"version_no": F.sum},
    )
    return numbered_df.withColumn("version_no", col("version_no").cast("int"))


def valid_at(timestamp: Column) -> Column:
    """Return a predicate matching the versions valid at ``timestamp``."""
    return (col("effective_date") <= timestamp) & (
        col("end_date").isNull() | (col("end_date") > timestamp)
    )


def lookup_as_of(
    df: DataFrame,
    time_col: str,
    history_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``columns`` from the version valid at each row's ``time_col``, or null if there is none."""
    has_null_key = any_of(col(key).isNull() for key in keys)
    keyed_df = df.filter(~has_null_key)
    timeline = Timeline.of(keys, keyed_df, history_df)
    joined_df = timeline.as_of(
        keyed_df,
        time_col,
        history_df,
        "effective_date",
        ["end_date", *columns],
        "_version",
    )
    version = col("_version")
    is_valid = version.end_date.isNull() | (version.end_date > col(time_col))
    joined_df = joined_df.withColumns(
        {name: when(is_valid, version[name]) for name in columns}
    )
    return union_all([joined_df.drop("_version"), df.filter(has_null_key)])


def state_at(
    history_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    timestamp: Column,
) -> DataFrame:
    """Return each key's ``columns`` as of ``timestamp``, with a count of its ``later_versions``."""
    return (
        history_df.groupBy(*keys)
        .agg(
            F.max(when(valid_at(timestamp), struct(*columns, "effective_date"))).alias(
                "_version"
            ),
            count_if(col("effective_date") > timestamp).alias("later_versions"),
        )
        .filter(col("_version").isNotNull())
        .select(*keys, "_version.*", "later_versions")
    )

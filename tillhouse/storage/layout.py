"""Partition layouts and transforms.

Partition values are derived from a source column, which is still stored in the data files. They can
therefore be sanitized for any file system without changing the stored data.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    left,
    lit,
    lower,
    regexp_replace,
)

from tillhouse.functions.text import blank_to_null
from tillhouse.functions.times import utc_date, utc_month

NULL_LABEL = "none"
MAX_LABEL_LENGTH = 64


@dataclass(frozen=True)
class PartitionField:
    """One partition level, stored as ``name=value`` directories."""

    name: str
    column: str
    derive: Callable[[Column], Column]
    # Time-based fields only: maps a date to the start date of its partition.
    period_of: Callable[[date], date] | None = None

    def label(self) -> Column:
        return coalesce(self.derive(col(self.column)).cast("string"), lit(NULL_LABEL))

    def overlaps(self, partition: str, start_date: date, end_date: date) -> bool:
        """Return whether a partition whose first level is this time-based field overlaps an inclusive date range."""
        first_period, last_period = (
            self.period_of(day).isoformat() for day in (start_date, end_date)
        )
        return (
            first_period
            <= partition.split("/")[0].removeprefix(f"{self.name}=")
            <= last_period
        )


Layout = tuple[PartitionField, ...]


def days(column: str) -> PartitionField:
    """Partition by the UTC date of a timestamp column."""
    return PartitionField(f"{column}_day", column, utc_date, lambda day: day)


def months(column: str) -> PartitionField:
    """Partition by the UTC month of a timestamp column, using the first day of the month as the value."""
    return PartitionField(
        f"{column}_month", column, utc_month, lambda day: day.replace(day=1)
    )


def values(column: str) -> PartitionField:
    """Partition by sanitized value. Values that differ only in case or special characters share a partition."""
    return PartitionField(f"{column}_value", column, _sanitize_partition_value)


def _sanitize_partition_value(value: Column) -> Column:
    sanitized = regexp_replace(value.cast("string"), "[^A-Za-z0-9_-]+", "")
    return blank_to_null(lower(left(sanitized, lit(MAX_LABEL_LENGTH))))


def partition_path(layout: Layout) -> Column:
    """Return each row's partition path, such as ``created_at_month=2025-01-01``; empty if unpartitioned."""
    return concat_ws(
        "/", *(concat(lit(f"{field.name}="), field.label()) for field in layout)
    )


def labelled(rows: DataFrame, layout: Layout) -> DataFrame:
    """Add a partition column for each field in the layout."""
    return rows.select("*", *(field.label().alias(field.name) for field in layout))


def balanced(rows: DataFrame, layout: Layout) -> DataFrame:
    """Add partition columns and rebalance, so small partitions get one file and large ones are split across tasks."""
    return (
        labelled(rows, layout).hint("rebalance", *(field.name for field in layout))
        if layout
        else rows
    )

"""Stock count validation and derived stock levels, movements and stockouts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    sequence,
    size,
    sort_array,
    unix_micros,
    when,
)

from tillhouse.functions.numbers import coalesce_zero
from tillhouse.functions.rows import any_of, matching_condition_names
from tillhouse.functions.times import elapsed, timestamp_literal, utc_date
from tillhouse.operators.joins import lookup
from tillhouse.operators.timeline import Timeline
from tillhouse.storage.scratch import materialize

STORE_PRODUCT_KEY = ("store_id", "product_id")
STOCK_COUNT_KEY = (*STORE_PRODUCT_KEY, "snapshot_time")


def _rejection_conditions() -> dict[str, Column]:
    null_checks = {
        f"{name}_missing": col(name).isNull()
        for name in (*STOCK_COUNT_KEY, "stock_qty")
    }
    return null_checks | {"stock_qty_negative": col("stock_qty") < 0}


def get_rejected_counts(snapshots: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with their rejection reasons in ``problems``."""
    conditions = _rejection_conditions()
    return snapshots.filter(any_of(conditions.values())).withColumn(
        "problems", matching_condition_names(conditions)
    )


def get_valid_counts(snapshots: DataFrame) -> DataFrame:
    """Drop invalid rows, then deduplicate by store, product and snapshot time, keeping the last count received."""
    # Pack arrival time and quantity (the tiebreaker) into one number: unlike a struct, it aggregates without a sort.
    precedence = unix_micros("received_at").cast("decimal(19,0)") * 2**31 + col(
        "stock_qty"
    )
    valid_snapshots = snapshots.filter(~any_of(_rejection_conditions().values()))
    return valid_snapshots.groupBy(*STOCK_COUNT_KEY).agg(
        max_by("stock_qty", precedence).alias("stock_qty"),
        F.max("received_at").alias("received_at"),
        count("*").alias("deliveries"),
    )


def get_current_stock(counts: DataFrame, as_of: datetime | str) -> DataFrame:
    """Return the latest count per store and product, along with the latest count at or before ``as_of``."""
    eligible_time = when(
        col("snapshot_time") <= timestamp_literal(as_of), col("snapshot_time")
    )
    return counts.groupBy(*STORE_PRODUCT_KEY).agg(
        F.max("snapshot_time").alias("snapshot_time"),
        max_by("stock_qty", "snapshot_time").alias("stock_qty"),
        F.max(eligible_time).alias("as_of_snapshot_time"),
        max_by("stock_qty", eligible_time).alias("as_of_stock_qty"),
    )


def compute_daily_stock(counts: DataFrame) -> DataFrame:
    """Compute total stock per product for every date in ``counts``, forward-filling each store's last count.

    Store-level deltas are summed per product before the forward fill, so no store-level rows are generated for days
    without a count.
    """
    closing_stock = materialize(
        counts.groupBy(
            *STORE_PRODUCT_KEY, utc_date("snapshot_time").alias("stock_date")
        ).agg(max_by("stock_qty", "snapshot_time").cast("bigint").alias("qty"))
    )
    store_product_window = Window.partitionBy(*STORE_PRODUCT_KEY).orderBy("stock_date")
    metrics = {
        "store_count": lit(1),
        "total_stock": col("qty"),
        "empty_stores": (col("qty") == 0).cast("int"),
    }
    deltas = {
        name: metric - coalesce_zero(lag(metric).over(store_product_window))
        for name, metric in metrics.items()
    }
    daily_deltas = (
        closing_stock.withColumns(deltas)
        .groupBy("product_id", "stock_date")
        .agg(
            *(F.sum(name).alias(name) for name in metrics), count("*").alias("counted")
        )
    )

    calendar = _index_stock_dates(closing_stock)
    product_window = Window.partitionBy("product_id").orderBy("position")
    fill_end = coalesce(lead("position").over(product_window) - 1, "last_position")
    running_totals = lookup(daily_deltas, calendar, "stock_date").select(
        "product_id",
        *(F.sum(name).over(product_window).alias(name) for name in metrics),
        "counted",
        sequence("position", fill_end).alias("positions"),
    )
    forward_filled = running_totals.select(
        "*", posexplode("positions").alias("days_carried", "position")
    )
    carried_stores = col("store_count") - when(
        col("days_carried") == 0, col("counted")
    ).otherwise(0)
    daily_stock = lookup(forward_filled, calendar, "position")
    return daily_stock.select(
        "product_id", "stock_date", *metrics, carried_stores.alias("carried_stores")
    )


def _index_stock_dates(closing_stock: DataFrame) -> DataFrame:
    """Return each distinct ``stock_date`` with its zero-based ``position`` and the overall ``last_position``.

    Collecting the dates into one array is safe because there is at most one per calendar day.
    """
    dates = closing_stock.agg(sort_array(collect_set("stock_date")).alias("all"))
    return dates.select(
        posexplode("all").alias("position", "stock_date"),
        (size("all") - 1).alias("last_position"),
    )


def build_count_intervals(
    counts: DataFrame, timeline: Timeline, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Add the prior count's time, quantity and ``extra_columns`` as ``previous``, dropping counts that have none."""
    with_previous = timeline.previous(
        counts, "snapshot_time", ["stock_qty", *extra_columns], "previous"
    )
    previous_columns = {
        "previous_time": col("previous.snapshot_time"),
        "previous_qty": col("previous.stock_qty"),
    }
    return with_previous.filter(col("previous").isNotNull()).withColumns(
        previous_columns
    )


def compute_stock_movements(counts: DataFrame) -> DataFrame:
    """Compute the stock change between consecutive counts."""
    stock_change = col("stock_qty").cast("bigint") - col("previous_qty")
    intervals = build_count_intervals(counts, Timeline.of(STORE_PRODUCT_KEY, counts))
    return intervals.select(
        *STOCK_COUNT_KEY,
        "previous_time",
        "previous_qty",
        "stock_qty",
        stock_change.alias("stock_change"),
    )


def find_stockouts(counts: DataFrame) -> DataFrame:
    """Find periods of consecutive zero counts by grouping them on the next restock time."""
    in_stock = col("stock_qty") > 0
    with_restock_time = Timeline.of(STORE_PRODUCT_KEY, counts).following(
        counts, "snapshot_time", "restocked_at", only=in_stock
    )
    stockouts = (
        with_restock_time.filter(~in_stock)
        .groupBy(*STORE_PRODUCT_KEY, "restocked_at")
        .agg(F.min("snapshot_time").alias("out_since"), count("*").alias("zero_counts"))
    )
    hours_out = elapsed("out_since", "restocked_at", timedelta(hours=1))
    return stockouts.select(
        *STORE_PRODUCT_KEY,
        "out_since",
        "zero_counts",
        "restocked_at",
        hours_out.alias("hours_out"),
    )

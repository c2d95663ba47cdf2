"""Clickstream sessionization and active user metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    sequence,
    when,
    xxhash64,
)

from tillhouse.cleanse.events import ADD_TO_CART
from tillhouse.functions.times import exceeds_gap, utc_date
from tillhouse.operators.timeline import Timeline
from tillhouse.storage.scratch import materialize

SESSION_GAP = timedelta(minutes=30)
ACTIVITY_WINDOW_DAYS = (1, 7, 30)
# 2^14 HyperLogLog registers give a standard error of 0.8% using at most 16 KB per day.
USER_SKETCH_BITS = 14


def sessionize_events(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate each user's events into sessions, starting a new one after inactivity longer than ``gap``."""
    time_col = "event_timestamp"
    is_cart = (col("event_type") == ADD_TO_CART).alias("is_cart")
    user_events = materialize(
        events.dropna(subset=["user_id", time_col]).select(
            "user_id", time_col, "product_id", is_cart
        )
    )
    timeline = Timeline.of(["user_id"], user_events)
    is_session_start = col("before").isNull() | exceeds_gap(
        time_col, f"before.{time_col}", gap
    )
    with_session_starts = timeline.previous(
        user_events, time_col, [], "before"
    ).withColumn("session_start", when(is_session_start, col(time_col)))
    return (
        timeline.running(with_session_starts, time_col, {"session_start": F.max})
        .groupBy("user_id", "session_start")
        .agg(
            F.max(time_col).alias("session_end"),
            count("*").alias("event_count"),
            count_if("is_cart").alias("cart_count"),
            count_distinct("product_id").alias("product_count"),
        )
    )


def estimate_active_users(
    events: DataFrame, window_days: Sequence[int] = ACTIVITY_WINDOW_DAYS
) -> DataFrame:
    """Estimate distinct users over each trailing window in ``window_days``, for every day with events.

    Events are scanned once to build daily HyperLogLog sketches, which are merged for longer windows.
    """
    daily_sketches = (
        events.dropna(subset=["user_id", "event_timestamp"])
        .groupBy(utc_date("event_timestamp").alias("day"))
        .agg(hll_sketch_agg(xxhash64("user_id"), USER_SKETCH_BITS).alias("users"))
        # A merged sketch is estimated from its registers alone, so a self-union removes any dependence on row order.
        .withColumn("users", hll_union("users", "users"))
    )
    age = col("age")
    estimates = (
        hll_sketch_estimate(hll_union_agg(when(age < days, col("users")))).alias(
            f"users_{days}d"
        )
        for days in window_days
    )
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .groupBy(date_add("day", age).alias("event_date"))
        .agg(*estimates, F.min(age).alias("age"))
        .filter(age == 0)
        .drop("age")
    )

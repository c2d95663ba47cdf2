"""Streaming jobs on orders and their buyers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode
from pyspark.sql.streaming import StreamingQuery

from tillhouse.cleanse.customers import cleanse_buyer_records
from tillhouse.functions.times import period_index
from tillhouse.identity.upkeep import update_graph
from tillhouse.maintenance.change_feed import apply_changes
from tillhouse.maintenance.orders import upsert_orders
from tillhouse.operators.joins import among
from tillhouse.operators.ranking import first_by_key
from tillhouse.risk.features import (
    VELOCITY_WINDOW,
    velocity_spans,
    with_trailing_counts,
)
from tillhouse.storage.merge import insert_new, merge
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Watermarks, Table
from tillhouse.streaming.dedup import filter_new_events, with_delivery_history
from tillhouse.streaming.runs import StreamRun

BURST_EVENT_THRESHOLD = 10
FLAGGED_ORDER_COLUMNS = ("order_id", "user_id", "created_at", "total_amount")


def upsert_order_stream(
    extracts: DataFrame, orders: Table, config: StreamRun
) -> StreamingQuery:
    """Upsert the latest state of each order, tolerating out-of-order and duplicate rows."""
    return config.each_batch(
        extracts,
        lambda batch_df, watermarks: upsert_orders(orders, batch_df, watermarks),
    )


def apply_cdc_stream(
    messages: DataFrame, orders: Table, quarantine: Table, config: StreamRun
) -> StreamingQuery:
    """Apply order CDC messages, including deletes, as they arrive."""
    return config.each_batch(
        messages,
        lambda batch_df, watermarks: apply_changes(
            orders, quarantine, batch_df, watermarks
        ),
    )


def stream_buyers_to_identity_graph(
    documents: DataFrame, graph: Table, merge_log: Table, config: StreamRun
) -> StreamingQuery:
    """Add the buyers of incoming marketplace orders to the identity graph."""
    return config.each_batch(
        documents,
        lambda batch_df, watermarks: update_graph(
            graph, merge_log, cleanse_buyer_records(batch_df), watermarks
        ),
    )


@dataclass(frozen=True)
class BurstDetector:
    """Flags orders placed after a burst of events from the same account, whether the order or the events arrive first.

    ``orders`` stores the first-seen version of each order and ``activity`` the timestamp of each event, both
    partitioned by time. Each micro-batch recomputes event counts only for the orders that it can affect.
    """

    orders: Table
    activity: Table
    flags: Table
    threshold: int = BURST_EVENT_THRESHOLD

    def start(
        self, extracts: DataFrame, events: DataFrame, config: StreamRun
    ) -> StreamingQuery:
        """Start the query over both streams, which must be in arrival order."""
        deliveries = with_delivery_history(events.drop("metadata", "event_type"))
        extracts = extracts.select(*FLAGGED_ORDER_COLUMNS, "extracted_at")
        return config.each_joint_batch(
            {"extracts": extracts, "events": deliveries}, self._update
        )

    def _update(self, batches: dict[str, DataFrame], watermarks: Watermarks) -> None:
        events = (
            filter_new_events(batches["events"])
            .select(col("user_id").alias("account"), "event_timestamp")
            .dropna()
        )
        extracts = batches["extracts"].withColumn(
            "account", col("user_id").cast("string")
        )
        first_seen = first_by_key(extracts, ["order_id"], ["extracted_at"]).drop(
            "extracted_at"
        )
        self.activity.append(events, watermarks)
        insert_new(self.orders, first_seen, ["order_id"], watermarks)

        order_velocities = self._with_velocity(self._affected_orders(extracts, events))
        merge(
            self.flags,
            order_velocities.filter(col("event_velocity") >= self.threshold),
            ["order_id"],
            marks=watermarks,
        )

    def _affected_orders(self, extracts: DataFrame, events: DataFrame) -> DataFrame:
        """Return the stored orders in the ten-minute periods that their account's new orders or events can affect."""
        event_time = col("event_timestamp")
        period = period_index("created_at", VELOCITY_WINDOW).alias("period")
        window_bounds = events.select(
            "account", explode(array(event_time, event_time + VELOCITY_WINDOW))
        )
        timestamps = (
            extracts.select("account", "created_at").dropna().union(window_bounds)
        )
        affected_periods = materialize(
            timestamps.groupBy("account", period).agg(
                F.min("created_at").alias("created_at")
            )
        )
        candidate_orders = self.orders.read(
            partitions=self.orders.partitions_of(affected_periods)
        ).select("*", period)
        return materialize(
            among(candidate_orders, affected_periods.drop("created_at")).drop("period")
        )

    def _with_velocity(self, orders: DataFrame) -> DataFrame:
        order_time = col("created_at")
        lookback_bounds = orders.select(
            explode(array(order_time - VELOCITY_WINDOW, order_time)).alias(
                "event_timestamp"
            )
        )
        activity = self.activity.read(
            partitions=self.activity.partitions_of(lookback_bounds)
        )
        timestamped_orders = orders.withColumn("order_timestamp", order_time)
        order_velocities = with_trailing_counts(
            timestamped_orders,
            "account",
            event_velocity=velocity_spans(timestamped_orders, activity, "account"),
        )
        return order_velocities.select(*FLAGGED_ORDER_COLUMNS, "event_velocity")

"""Streaming deduplication that keeps only the first delivery of each event across micro-batches and restarts.

The state store holds only a delivery count per event ID, so the cost of a batch does not grow with history.
An ID is new if all its deliveries so far are in the current batch, in which case the earliest is selected from that
batch. (``dropDuplicates`` would keep an arbitrary delivery and shuffle all duplicates of an ID to one task.)
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.cleanse.events import DELIVERY_ORDER
from tillhouse.operators.evolution import union_all
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Watermarks
from tillhouse.streaming.runs import StreamRun


def with_delivery_history(events_df: DataFrame) -> DataFrame:
    """Return deliveries with a non-null ID, plus one row per ID per batch with its cumulative count in ``_so_far``."""
    valid_df = events_df.filter(col("event_id").isNotNull())
    return union_all(
        [valid_df, valid_df.groupBy("event_id").agg(count("*").alias("_so_far"))]
    )


def filter_new_events(batch_df: DataFrame) -> DataFrame:
    """Return the first delivery of each previously unseen event in a ``with_delivery_history`` micro-batch."""
    is_delivery = col("_so_far").isNull()
    first_delivery = min_by(
        struct(*batch_df.drop("_so_far").columns),
        when(is_delivery, struct(*DELIVERY_ORDER)),
    )
    is_new = count_if(is_delivery) >= F.max("_so_far")
    per_event_df = batch_df.groupBy("event_id").agg(
        first_delivery.alias("first"), is_new.alias("is_new")
    )
    return materialize(per_event_df.filter("is_new").select("first.*"))


def foreach_deduplicated_batch(
    events_df: DataFrame,
    config: StreamRun,
    handler: Callable[[DataFrame, Watermarks], None],
) -> StreamingQuery:
    """Call ``handler`` with the new events in each micro-batch. The stream must arrive in ingestion order."""
    return config.each_batch(
        with_delivery_history(events_df),
        lambda batch_df, marks: handler(filter_new_events(batch_df), marks),
    )

"""Streaming jobs on the clickstream.

Events can arrive days late and be resent days later, so no job here drops rows using an event-time watermark.
Aggregates are stored in tables partitioned by day, where an event, however late, updates only its own windows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    from_json,
    inline,
    lit,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.cleanse.events import normalize_event_type, with_parsed_metadata
from tillhouse.functions.jsontext import TIMESTAMP_OPTIONS, row_to_json
from tillhouse.identity.graph import MASTER_ID_COLUMN, assign_master_ids
from tillhouse.ingest.payloads import event_messages
from tillhouse.operators.joins import lookup
from tillhouse.quality.offsets import is_late
from tillhouse.storage.merge import merge_aggregates, merge
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Watermarks, Table
from tillhouse.streaming.dedup import foreach_deduplicated_batch
from tillhouse.streaming.runs import StreamRun

COUNT_WINDOW = "5 minutes"
ALERT_WINDOW = "10 minutes"
ALERT_SLIDE = "5 minutes"
VELOCITY_ALERT_THRESHOLD = 20

KAFKA_POSITION_COLUMNS = ("kafka_partition", "kafka_offset")
PUBLISHED_PAYLOAD_SCHEMA = """
    event_id string, user_id string, event_timestamp timestamp, event_type string, product_id string,
    source_partition int, source_offset bigint"""


def ingest_events(
    messages: DataFrame,
    bronze: Table,
    quarantine: Table,
    config: StreamRun,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    broker_time: bool = False,
) -> StreamingQuery:
    """Append each message of the events topic exactly once, to Bronze or, if unparseable, to the quarantine table.

    ``transform`` is applied to the Bronze rows before writing. The ingestion timestamp is the current time or, with
    ``broker_time``, the broker timestamp, which is useful for backfills.
    """
    ingestion_timestamp = (
        col("broker_timestamp") if broker_time else current_timestamp()
    )

    def write_batch(batch_df: DataFrame, watermarks: Watermarks) -> None:
        is_parsed = col("event").isNotNull()
        audit_columns = {
            "payload": when(~is_parsed, col("payload")),
            "ingestion_timestamp": ingestion_timestamp,
        }
        parsed = materialize(
            event_messages(batch_df)
            .withColumns(audit_columns)
            .select(*KAFKA_POSITION_COLUMNS, "event", *audit_columns)
        )
        bronze.append(
            transform(
                parsed.filter(is_parsed).select(
                    "event.*", *KAFKA_POSITION_COLUMNS, "ingestion_timestamp"
                )
            ),
            watermarks,
        )
        quarantine.append(parsed.filter(~is_parsed).drop("event"), watermarks)

    return config.each_batch(messages, write_batch)


def deduplicate_events(
    events: DataFrame, output: Table, config: StreamRun
) -> StreamingQuery:
    """Append the first delivery of each event."""
    return foreach_deduplicated_batch(events, config, output.append)


def count_events(events: DataFrame, counts: Table, config: StreamRun) -> StreamingQuery:
    """Maintain total and late event counts per event type and five-minute window."""

    def update_counts(batch_df: DataFrame, watermarks: Watermarks) -> None:
        event_type = coalesce(normalize_event_type("event_type"), lit("unknown")).alias(
            "event_type"
        )
        partial_aggs = _with_time_windows(batch_df, COUNT_WINDOW, COUNT_WINDOW).groupBy(
            "window_start", "window_end", event_type
        )
        partial_aggs = partial_aggs.agg(
            count("*").alias("event_count"), count_if(is_late()).alias("late_count")
        )
        merge_aggregates(
            counts,
            partial_aggs,
            {"event_count": F.sum, "late_count": F.sum},
            watermarks,
        )

    return foreach_deduplicated_batch(
        events.drop("user_id", "metadata"), config, update_counts
    )


def alert_on_velocity(
    events: DataFrame,
    counts: Table,
    alerts: Table,
    config: StreamRun,
    threshold: int = VELOCITY_ALERT_THRESHOLD,
) -> StreamingQuery:
    """Upsert an alert for each user and sliding ten-minute window with at least ``threshold`` events.

    ``counts`` stores all windows, since late events can still push one over the threshold.
    """
    key_columns = ["user_id", "window_start", "window_end"]

    def update_alerts(batch_df: DataFrame, watermarks: Watermarks) -> None:
        partial_aggs = (
            _with_time_windows(
                batch_df.filter(col("user_id").isNotNull()), ALERT_WINDOW, ALERT_SLIDE
            )
            .groupBy(key_columns)
            .agg(
                count("*").alias("event_count"),
                F.min("event_timestamp").alias("first_event_at"),
                F.max("event_timestamp").alias("last_event_at"),
            )
        )
        agg_functions = {
            "event_count": F.sum,
            "first_event_at": F.min,
            "last_event_at": F.max,
        }
        updated_windows = merge_aggregates(
            counts, partial_aggs, agg_functions, watermarks
        )
        merge(
            alerts,
            updated_windows.filter(col("event_count") >= threshold),
            key_columns,
            marks=watermarks,
            keys_stay_put=True,
        )

    return foreach_deduplicated_batch(
        events.drop("event_type", "metadata"), config, update_alerts
    )


def _with_time_windows(
    events: DataFrame, window_duration: str, slide_duration: str
) -> DataFrame:
    windowed = events.withColumn(
        "window", window("event_timestamp", window_duration, slide_duration)
    )
    return windowed.withColumns(
        {"window_start": col("window.start"), "window_end": col("window.end")}
    )


def enrich_events(
    events: DataFrame, graph: Table, products: Table, output: Table, config: StreamRun
) -> StreamingQuery:
    """Append every row with its master id and product category, both looked up at processing time."""

    def enrich_batch(batch_df: DataFrame, watermarks: Watermarks) -> None:
        resolved_events = assign_master_ids(
            with_parsed_metadata(batch_df), graph.read()
        )
        enriched = lookup(
            resolved_events,
            products.read().select("product_id", "category"),
            "product_id",
        )
        columns = [
            "event_id",
            "user_id",
            "event_timestamp",
            *KAFKA_POSITION_COLUMNS,
            MASTER_ID_COLUMN,
            "product_id",
            "category",
        ]
        output.append(enriched.select(columns), watermarks)

    return config.each_batch(events, enrich_batch)


def build_outgoing_messages(messages: DataFrame) -> DataFrame:
    """Build a ``key`` and JSON ``value`` for each event with an id and a timestamp. A user's events share a key."""
    events = with_parsed_metadata(
        event_messages(messages).select(inline(array("event")), *KAFKA_POSITION_COLUMNS)
    )
    payload = row_to_json(
        "event_id",
        "user_id",
        "event_timestamp",
        normalize_event_type("event_type").alias("event_type"),
        "product_id",
        col("kafka_partition").alias("source_partition"),
        col("kafka_offset").alias("source_offset"),
    )
    valid_events = events.dropna(subset=["event_id", "event_timestamp"])
    return valid_events.select(
        coalesce("user_id", "event_id").alias("key"), payload.alias("value")
    )


def publish_events(
    messages: DataFrame, sink: str, options: Mapping[str, str], config: StreamRun
) -> StreamingQuery:
    """Publish cleaned events to the sink ``kafka`` (option ``topic``) or ``parquet`` (option ``path``).

    Delivery is exactly-once for Parquet and at-least-once for Kafka, where consumers can deduplicate on
    ``source_partition`` and ``source_offset``.
    """
    return config.start(
        build_outgoing_messages(messages).writeStream.format(sink).options(**options)
    )


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the messages published to ``path`` and decode their JSON payloads."""
    messages = (
        spark.read.schema("key string, value string")
        .parquet(path)
        .toDF("message_key", "payload")
    )
    decoded = messages.withColumn(
        "decoded", from_json("payload", PUBLISHED_PAYLOAD_SCHEMA, TIMESTAMP_OPTIONS)
    )
    return decoded.select("message_key", "payload", "decoded.*")

"""Sync an orders table with a change data capture (CDC) feed of inserts, updates and deletes.

Each row stores the log position of its last change, and a deleted order is retained as a tombstone.
A change is therefore applied only if it is newer than every change seen for its order, regardless of how the feed
is batched or replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tillhouse.cleanse.orders import latest_orders
from tillhouse.functions.jsontext import (
    as_integer,
    as_string,
    as_text,
    member,
    parse_object,
)
from tillhouse.functions.numbers import MONEY_TYPE
from tillhouse.functions.times import parse_iso_timestamp
from tillhouse.operators.ranking import latest_by_key
from tillhouse.storage.merge import insert_new, merge, when_newer
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Watermarks, Table

CHANGES_TOPIC = "order_changes"
CHANGE_SCHEMA = "op variant, lsn variant, before variant, after variant"
# Create, snapshot read and update events contain the full new row; delete events contain the old key.
UPSERT_OPS, DELETE_OP = ("c", "r", "u"), "d"

TRACKED_COLUMNS = ("order_id", "user_id", "source", "created_at", "total_amount")
LOG_POSITION = {
    "last_lsn": "bigint",
    "kafka_partition": "int",
    "kafka_offset": "bigint",
}
REPLICA_COLUMNS = """
    order_id bigint, user_id bigint, source string, created_at timestamp, total_amount decimal(18,2), deleted boolean,
    last_lsn bigint, kafka_partition int, kafka_offset bigint"""


def parse_changes(messages: DataFrame, topic: str = CHANGES_TOPIC) -> DataFrame:
    """Parse the topic's CDC events. Invalid messages keep their raw payload in the ``unusable`` column.

    Kafka tombstones (the null payloads that follow deletes, for log compaction) are skipped.
    """
    topic_messages = messages.filter(
        (col("topic") == topic) & col("payload").isNotNull()
    )
    parsed = topic_messages.withColumn("change", parse_object("payload", CHANGE_SCHEMA))
    op = as_string(col("change.op"))
    after = col("change.after")
    row_image = when(op == DELETE_OP, col("change.before")).when(
        op.isin(*UPSERT_OPS), after
    )
    changes = parsed.select(
        as_integer(member(row_image, "order_id")).alias("order_id"),
        as_text(member(after, "user_id")).try_cast("bigint").alias("user_id"),
        as_text(member(after, "source")).alias("source"),
        parse_iso_timestamp(as_text(member(after, "created_at"))).alias("created_at"),
        as_text(member(after, "total_amount"))
        .try_cast(MONEY_TYPE)
        .alias("total_amount"),
        (op == DELETE_OP).alias("deleted"),
        as_integer(col("change.lsn")).alias("last_lsn"),
        "kafka_partition",
        "kafka_offset",
        "payload",
    )
    is_invalid = col("order_id").isNull() | col("last_lsn").isNull()
    return changes.withColumn("unusable", when(is_invalid, col("payload"))).drop(
        "payload"
    )


def seed_orders(table: Table, orders: DataFrame) -> None:
    """Seed the table from a snapshot. Seeded rows have a null log position, so any change supersedes them."""
    null_log_position = (
        lit(None).cast(data_type).alias(name)
        for name, data_type in LOG_POSITION.items()
    )
    table.overwrite(
        orders.select(*TRACKED_COLUMNS, lit(False).alias("deleted"), *null_log_position)
    )


def apply_changes(
    table: Table,
    quarantine: Table,
    messages: DataFrame,
    watermarks: Watermarks | None = None,
) -> None:
    """Apply the latest change for each order, and quarantine invalid messages."""
    changes = materialize(parse_changes(messages))
    invalid_messages = changes.select(
        "kafka_partition", "kafka_offset", col("unusable").alias("payload")
    ).dropna()
    insert_new(
        quarantine, invalid_messages, ["kafka_partition", "kafka_offset"], watermarks
    )
    valid_changes = changes.filter(col("unusable").isNull()).drop("unusable")
    latest_changes = latest_by_key(valid_changes, ["order_id"], list(LOG_POSITION))
    merge(
        table,
        latest_changes,
        ["order_id"],
        update=when_newer(*LOG_POSITION),
        marks=watermarks,
    )


def read_active_orders(table: Table) -> DataFrame:
    """Return the non-deleted orders, each with the log sequence number of its latest change."""
    return table.read().filter(~col("deleted")).select(*TRACKED_COLUMNS, "last_lsn")


def changes_to_extracts(changes: DataFrame, extracts: DataFrame) -> DataFrame:
    """Convert the latest changes to extract rows, dropping deletes. Untracked columns come from the latest extract."""
    untracked = latest_orders(extracts).drop(*TRACKED_COLUMNS[1:])
    return (
        changes.filter(~col("deleted"))
        .select(*TRACKED_COLUMNS)
        .join(untracked, "order_id", "left")
    )

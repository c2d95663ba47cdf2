"""Schemas of the retailer's raw tables."""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

from pyspark.sql.types import StructType

SCHEMAS = {
    "user_extracts": """
        user_id bigint, email string, phone_number string, name string, loyalty_id string, address string,
        created_date timestamp, last_updated_at timestamp, extracted_at timestamp, full_extract boolean""",
    "order_extracts": """
        order_id bigint, user_id bigint, source string, created_at timestamp, total_amount decimal(18,2),
        store_id string, shipping_address string, device_type string, last_updated_at timestamp,
        extracted_at timestamp""",
    "order_items": "item_id bigint, order_id bigint, product_id string, quantity int, price decimal(18,2)",
    "marketplace_orders": """
        doc_id string, mp_order_id string, user_email string, platform string, product_name string,
        order_time timestamp, amount decimal(18,2), buyer_name string, buyer_phone string,
        shipping_address string, variants string, inserted_at timestamp""",
    "bronze_events": """
        event_id string, user_id string, event_timestamp timestamp, event_type string, metadata string,
        kafka_offset bigint, kafka_partition int, ingestion_timestamp timestamp""",
    "topic_messages": """
        topic string, kafka_partition int, kafka_offset bigint, message_key string, payload string,
        broker_timestamp timestamp""",
    "inventory_snapshots": """
        store_id string, product_id string, snapshot_time timestamp, stock_qty int, received_at timestamp""",
    "product_catalog": "product_id string, product_name string, category string, updated_at timestamp",
    "store_directory": "store_id string, store_name string, city string, updated_at timestamp",
    "landing_files": "file_name string, feed string, delivered_at timestamp, file_text string",
    "order_reviews": "order_id bigint, is_fraud boolean, reviewed_at timestamp",
    "privacy_requests": "request_id bigint, user_id bigint, request_type string, requested_at timestamp",
}

# For each hourly feed, the column that records when a row arrived in the lakehouse.
ARRIVAL_TIME_COLUMNS = {
    "user_extracts": "extracted_at",
    "order_extracts": "extracted_at",
    "marketplace_orders": "inserted_at",
}

# Declared schemas of the CSV files that outlets deliver to the landing directory.
CSV_FEEDS = {
    "orders": "order_id bigint, user_id bigint, source string, created_at timestamp, total_amount decimal(18,2)",
    "users": "user_id bigint, email string, phone_number string, name string, loyalty_id string",
    "inventory": "store_id string, product_id string, snapshot_time timestamp, stock_qty int",
}

# Bronze column holding the master ID of rows that were redacted at ingestion because the customer had been erased.
ERASED_MASTER = "erased_master_id"
# Bronze columns that hold ingestion metadata rather than source data.
LOAD_METADATA_COLUMNS = (
    "run_id",
    "ingestion_timestamp",
    "mark_used",
    "file_name",
    ERASED_MASTER,
)


class FileFeed(NamedTuple):
    """A file feed's target raw table, arrival timestamp column and required ID column, if any."""

    table: str
    arrival: str
    id_column: str | None = None


FILE_FEEDS = {
    "orders": FileFeed("order_extracts", "extracted_at", "order_id"),
    "users": FileFeed("user_extracts", "extracted_at", "user_id"),
    "inventory": FileFeed("inventory_snapshots", "received_at"),
    "events": FileFeed("bronze_events", "ingestion_timestamp", "event_id"),
}


@cache
def schema_of(name: str) -> StructType:
    """Return the declared schema of a raw table."""
    return StructType.fromDDL(SCHEMAS[name])

"""Clickstream deduplication and parsing of JSON metadata into typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit, when, xxhash64

from tillhouse.functions.jsontext import as_integer, as_string, parse_object
from tillhouse.functions.text import normalize_text
from tillhouse.operators.ranking import first_by_key
from tillhouse.operators.sieve import KeyFilter
from tillhouse.sources.schemas import schema_of

VIEW = "view"
CLICK = "click"
ADD_TO_CART = "add_to_cart"
DELIVERY_ORDER = ("ingestion_timestamp", "kafka_partition", "kafka_offset")
METADATA_SCHEMA = "product_id variant, quantity variant, ip variant, device variant"


def deduplicate_events(bronze: DataFrame) -> DataFrame:
    """Keep the first delivery of each non-null event ID. On a tie, prefer batch-loaded rows over streamed ones."""
    order_by = [
        *DELIVERY_ORDER,
        *([asc_nulls_last("run_id")] if "run_id" in bronze.columns else []),
    ]
    deduplicated = first_by_key(
        bronze.filter(col("event_id").isNotNull()), ["event_id"], order_by
    )
    return deduplicated.select(schema_of("bronze_events").names)


def normalize_event_type(event_type: Column | str) -> Column:
    """Normalize the event type to its canonical form. Some producers send ``view_product`` for ``view``."""
    normalized = normalize_text(event_type)
    return when(normalized == "view_product", VIEW).otherwise(normalized)


def with_parsed_metadata(events: DataFrame) -> DataFrame:
    """Add ``metadata_status`` and typed ``product_id``, ``quantity``, ``ip`` and ``device`` columns."""
    parsed = col("_parsed")
    status = (
        when(col("metadata").isNull(), "missing")
        .when(parsed.isNull(), "bad")
        .otherwise("ok")
    )
    metadata_cols = {
        "product_id": as_string(parsed["product_id"]),
        "quantity": as_integer(parsed["quantity"], "int"),
        "ip": as_string(parsed["ip"]),
        "device": as_string(parsed["device"]),
    }
    events = events.withColumn("_parsed", parse_object("metadata", METADATA_SCHEMA))
    return events.withColumns({"metadata_status": status} | metadata_cols).drop(
        "_parsed"
    )


def standardize_events(events: DataFrame) -> DataFrame:
    """Normalize event types and parse metadata. Events with malformed metadata are kept, with null parsed fields."""
    return with_parsed_metadata(events).withColumn(
        "event_type", normalize_event_type("event_type")
    )


def cleanse_events(bronze: DataFrame) -> DataFrame:
    """Deduplicate and standardize events, returning one row per event ID."""
    return standardize_events(deduplicate_events(bronze))


def cleanse_stored_events(bronze: DataFrame) -> DataFrame:
    """Like ``cleanse_events``, but count IDs first so only duplicate events are shuffled. The input must be re-readable."""
    events_with_id = bronze.filter(col("event_id").isNotNull()).withColumn(
        "_id_hash", xxhash64("event_id")
    )
    duplicate_hashes = (
        events_with_id.groupBy("_id_hash").count().filter(col("count") > 1)
    )
    duplicate_candidates, unique_events = KeyFilter.of_distinct(
        duplicate_hashes, "_id_hash"
    ).split(events_with_id)
    return cleanse_events(duplicate_candidates).unionByName(
        standardize_events(unique_events.select(schema_of("bronze_events").names))
    )


def get_rejected_events(bronze: DataFrame, cleansed: DataFrame) -> DataFrame:
    """Return rows to quarantine: those with no event ID, plus a copy of each event with malformed metadata."""
    columns = schema_of("bronze_events").names
    missing_id_events = bronze.filter(col("event_id").isNull()).select(
        *columns, lit("id_missing").alias("problem")
    )
    malformed_events = cleansed.filter(col("metadata_status") == "bad").select(
        *columns, lit("metadata_unreadable")
    )
    return missing_id_events.union(malformed_events)

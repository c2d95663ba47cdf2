"""Silver-layer queries over a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.cleanse.customers import account_history
from tillhouse.cleanse.orders import (
    ORDER_COLUMNS,
    derive_candidate_keys,
    with_extract_counts,
)
from tillhouse.cleanse.products import (
    MAX_LISTING_EDIT_DISTANCE,
    flatten_variants,
    map_listings,
)
from tillhouse.identity.graph import MASTER_ID_COLUMN
from tillhouse.plans.jobs import build_from_folder
from tillhouse.plans.views import Views
from tillhouse.sources.tables import read_table
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.merge import merge


def customer_records_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts and marketplace buyers with normalized names, emails, phone numbers and addresses."""
    return Views(spark, data_dir).records


def silver_users_cleansed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer profile table, taking each attribute from the most trusted and recent record that has it."""
    profiles_table = Lakehouse.scratch(spark)["silver.users_cleansed"]
    merge(profiles_table, Views(spark, data_dir).profiles, [MASTER_ID_COLUMN])
    return profiles_table.read()


def silver_users_scd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 account history table, with backdated changes in chronological order."""
    history_table = Lakehouse.scratch(spark)["silver.account_history"]
    history_table.overwrite(
        account_history(read_table(spark, data_dir, "user_extracts"))
    )
    return history_table.read()


def orders_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per relational order with its extract count and first extraction time."""
    return with_extract_counts(read_table(spark, data_dir, "order_extracts"))


def orders_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated relational and marketplace orders with a common schema and conformed sales channels."""
    return Views(spark, data_dir).conformed_orders.select(
        "order_id", "user_id", "doc_id", *ORDER_COLUMNS
    )


def orders_with_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders from all channels with the customer's master ID, where known."""
    return Views(spark, data_dir).orders.select(
        "order_id", MASTER_ID_COLUMN, *ORDER_COLUMNS
    )


def silver_unified_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unified table of web, store and marketplace order lines, with master IDs and raw payloads."""
    table_name = "silver.orders_unified"
    return build_from_folder(Lakehouse.scratch(spark), data_dir, table_name)[
        table_name
    ].read()


def web_order_candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web order with its hashed account email as a candidate customer key."""
    views = Views(spark, data_dir)
    return derive_candidate_keys(views.latest_orders, views.raw("user_extracts"))


def events_cleansed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated events with typed metadata. Rows without an ID and malformed metadata are quarantined."""
    events = build_from_folder(Lakehouse.scratch(spark), data_dir, "silver.events")[
        "silver.events"
    ].read()
    base_columns = [
        "event_id",
        "user_id",
        "event_timestamp",
        "ingestion_timestamp",
        "event_type",
    ]
    return events.select(
        *base_columns, "metadata_status", "product_id", "quantity", "ip", "device"
    )


def product_name_mapping(
    spark: SparkSession, data_dir: str, max_distance: int = MAX_LISTING_EDIT_DISTANCE
) -> DataFrame:
    """Map each marketplace listing title to a catalog product by exact or fuzzy name match."""
    views = Views(spark, data_dir)
    return map_listings(views.raw("marketplace_orders"), views.products, max_distance)


def marketplace_variants_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the JSON product variants of marketplace documents into one row per variant and option."""
    return flatten_variants(Views(spark, data_dir).raw("marketplace_orders"))

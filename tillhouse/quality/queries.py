"""Data quality reports on a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from tillhouse.operators.evolution import union_all
from tillhouse.plans.jobs import build_from_folder
from tillhouse.plans.views import Views
from tillhouse.quality.feeds import compute_arrival_delays, reconcile_layer_totals
from tillhouse.quality.integrity import find_orphan_keys, find_duplicate_keys
from tillhouse.quality.offsets import audit_offsets
from tillhouse.quality.orders import (
    order_rules,
    split_by_rules,
    find_unreconciled_orders,
)
from tillhouse.sources.tables import read_table
from tillhouse.storage.lakehouse import Lakehouse

NATURAL_KEYS = {
    "user_extracts": "user_id",
    "order_extracts": "order_id",
    "order_items": "item_id",
    "marketplace_orders": "mp_order_id",
    "bronze_events": "event_id",
    "product_catalog": "product_id",
}

# Rule name -> (child table, parent table, join key).
FOREIGN_KEYS = {
    "order_user": ("order_extracts", "user_extracts", "user_id"),
    "order_store": ("order_extracts", "store_directory", "store_id"),
    "item_order": ("order_items", "order_extracts", "order_id"),
    "item_product": ("order_items", "product_catalog", "product_id"),
    "stock_store": ("inventory_snapshots", "store_directory", "store_id"),
    "stock_product": ("inventory_snapshots", "product_catalog", "product_id"),
}

# Feed name -> (event time column, arrival time column).
FEED_TIME_COLUMNS = {
    "order_extracts": ("last_updated_at", "extracted_at"),
    "marketplace_orders": ("order_time", "inserted_at"),
    "bronze_events": ("event_timestamp", "ingestion_timestamp"),
    "inventory_snapshots": ("snapshot_time", "received_at"),
}


def quality_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate natural keys in the raw tables, with their total and distinct row counts."""
    return union_all(
        find_duplicate_keys(read_table(spark, data_dir, table), key).select(
            lit(table).alias("table_name"), "*"
        )
        for table, key in NATURAL_KEYS.items()
    )


def quality_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign keys that reference missing users, orders, products or stores."""
    read_raw = Views(spark, data_dir).raw
    return union_all(
        find_orphan_keys(read_raw(child), read_raw(parent), key).select(
            lit(rule).alias("rule_name"), "*"
        )
        for rule, (child, parent, key) in FOREIGN_KEYS.items()
    )


def quality_order_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the orders into accepted and quarantine tables, and report each order's status and failed rules."""
    lake = Lakehouse.scratch(spark)
    accepted_table = lake["silver.accepted_orders"]
    quarantine_table = lake["quarantine.invalid_orders"]
    split_by_rules(
        Views(spark, data_dir).latest_orders,
        order_rules(),
        accepted_table,
        quarantine_table,
    )
    quarantined_orders = quarantine_table.read().select(
        "order_id", "failed_rules", lit("quarantined").alias("status")
    )
    return quarantined_orders.union(
        accepted_table.read().select("order_id", array(), lit("accepted"))
    )


def quality_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders whose total does not reconcile with their line items."""
    views = Views(spark, data_dir)
    return find_unreconciled_orders(views.latest_orders, views.raw("order_items"))


def quality_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicate and late messages in the ingested clickstream, per Kafka partition."""
    return audit_offsets(read_table(spark, data_dir, "bronze_events"))


def quality_feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts of late, future-dated and null-timestamp rows per feed and arrival date."""
    return union_all(
        compute_arrival_delays(
            read_table(spark, data_dir, table), *time_columns
        ).select(lit(table).alias("table_name"), "*")
        for table, time_columns in FEED_TIME_COLUMNS.items()
    )


def quality_layer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly orders, lines and revenue in each stored layer, and how many orders do not reconcile."""
    lake = build_from_folder(Lakehouse.scratch(spark), data_dir, "gold.fact_orders")
    return reconcile_layer_totals(
        *(
            lake[name].read()
            for name in ("silver.orders", "silver.orders_unified", "gold.fact_orders")
        )
    )

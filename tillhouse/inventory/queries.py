"""Inventory reports built from a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.inventory.shrinkage import (
    ANOMALY_Z_SCORE,
    detect_loss_anomalies,
    compute_shrinkage,
    store_sales,
    rank_stores_by_anomaly_rate,
)
from tillhouse.inventory.stock import (
    STOCK_COUNT_KEY,
    get_current_stock,
    compute_daily_stock,
    compute_stock_movements,
    find_stockouts,
)
from tillhouse.plans.dates import DEFAULT_AS_OF_DATE
from tillhouse.plans.jobs import build_from_folder
from tillhouse.plans.views import Views
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.scratch import materialize


def _materialize_stock_counts(views: Views) -> DataFrame:
    return materialize(views.stock_counts.select(*STOCK_COUNT_KEY, "stock_qty"))


def silver_inventory_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of validated, deduplicated stock counts. Invalid rows are quarantined with rejection reasons."""
    table_name = "silver.inventory_snapshots"
    return build_from_folder(Lakehouse.scratch(spark), data_dir, table_name)[
        table_name
    ].read()


def inventory_current_stock(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return the latest and point-in-time stock levels for each store and product."""
    return get_current_stock(Views(spark, data_dir).stock_counts, as_of)


def inventory_daily_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily stock per product across all stores, forward-filling each store's last count."""
    return compute_daily_stock(Views(spark, data_dir).stock_counts)


def inventory_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock change between consecutive counts for each store and product."""
    return compute_stock_movements(_materialize_stock_counts(Views(spark, data_dir)))


def inventory_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stockout periods and their durations for each store and product."""
    return find_stockouts(_materialize_stock_counts(Views(spark, data_dir)))


def inventory_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock losses and gains between consecutive counts that sales do not explain."""
    views = Views(spark, data_dir)
    return compute_shrinkage(
        _materialize_stock_counts(views),
        store_sales(views.latest_orders, views.raw("order_items")),
    )


def inventory_shrinkage_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = ANOMALY_Z_SCORE
) -> DataFrame:
    """Return losses per store and product, flagging high outliers among the stores that stock the product."""
    return detect_loss_anomalies(inventory_shrinkage(spark, data_dir), threshold).drop(
        "units_sold"
    )


def inventory_store_theft_ranking(
    spark: SparkSession, data_dir: str, threshold: float = ANOMALY_Z_SCORE
) -> DataFrame:
    """Rank stores by the share of their products with anomalous losses, to prioritize investigations."""
    anomalies = detect_loss_anomalies(inventory_shrinkage(spark, data_dir), threshold)
    return rank_stores_by_anomaly_rate(anomalies, Views(spark, data_dir).stores)

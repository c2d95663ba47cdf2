"""Inventory shrinkage calculation and store-level anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    row_number,
    stddev_samp,
)

from tillhouse.functions.numbers import round_score, safe_divide
from tillhouse.inventory.stock import (
    STOCK_COUNT_KEY,
    STORE_PRODUCT_KEY,
    build_count_intervals,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.timeline import Timeline
from tillhouse.storage.scratch import materialize

# With n stores, a z-score cannot exceed (n - 1) / sqrt(n), so the usual threshold of 3 is unreachable for small n.
ANOMALY_Z_SCORE = 1.5


def store_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute ``units_sold`` from the latest relational orders and their items."""
    valid_orders = orders.select("order_id", "store_id", "created_at").dropna()
    return units_sold(lookup(items, valid_orders, "order_id", "inner"))


def units_sold(order_lines: DataFrame) -> DataFrame:
    """Sum the units ``sold`` per store, product and order time. Returned items reduce the total."""
    valid_lines = order_lines.select(
        *STORE_PRODUCT_KEY, "created_at", "quantity"
    ).dropna()
    return valid_lines.groupBy(*STORE_PRODUCT_KEY, "created_at").agg(
        F.sum("quantity").alias("sold")
    )


def compute_shrinkage(counts: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute units sold and the unexplained loss or gain for each interval between consecutive stock counts.

    A sale with the same timestamp as a count belongs to the next interval. Units sold are the difference of two
    running totals, which avoids a range join between sales and intervals.
    """
    sales = materialize(sales)
    timeline = Timeline.of(STORE_PRODUCT_KEY, counts, sales)
    with_cumulative_sales = timeline.total_before(
        counts, "snapshot_time", sales, "created_at", "sold"
    )
    sold_qty = col("sold") - col("previous.sold")
    expected_qty = col("previous_qty") - sold_qty
    missing_qty = expected_qty - col("stock_qty")
    return build_count_intervals(with_cumulative_sales, timeline, ["sold"]).select(
        *STOCK_COUNT_KEY,
        "previous_time",
        "previous_qty",
        "stock_qty",
        sold_qty.alias("units_sold"),
        expected_qty.alias("expected_qty"),
        greatest(missing_qty, lit(0)).alias("loss_qty"),
        greatest(-missing_qty, lit(0)).alias("gain_qty"),
    )


def detect_loss_anomalies(
    losses: DataFrame, threshold: float = ANOMALY_Z_SCORE
) -> DataFrame:
    """Compute each store's loss z-score among all stores that stock the product. Only high losses are flagged."""
    totals = losses.groupBy(*STORE_PRODUCT_KEY).agg(
        F.sum("units_sold").alias("units_sold"), F.sum("loss_qty").alias("total_loss")
    )
    product_window = Window.partitionBy("product_id")
    loss_stats = {
        "store_count": count("*").over(product_window),
        "mean_loss": avg("total_loss").over(product_window),
        "stddev_loss": stddev_samp("total_loss").over(product_window),
    }
    return (
        totals.withColumns(loss_stats)
        .withColumn(
            "z_score",
            safe_divide(col("total_loss") - col("mean_loss"), col("stddev_loss")),
        )
        .withColumn(
            "is_anomaly", coalesce(round_score("z_score") >= threshold, lit(False))
        )
    )


def rank_stores_by_anomaly_rate(anomalies: DataFrame, stores: DataFrame) -> DataFrame:
    """Rank stores by the share of their products with anomalous losses."""
    store_stats = anomalies.groupBy("store_id").agg(
        count("*").alias("product_count"),
        count_if("is_anomaly").alias("anomaly_count"),
        F.sum("total_loss").alias("total_loss"),
        F.sum("units_sold").alias("units_sold"),
        safe_divide(count_if("is_anomaly"), count("*")).alias("anomaly_share"),
    )
    # An unpartitioned window is safe here: there is one row per store regardless of the number of counts.
    rank_window = Window.orderBy(desc("anomaly_share"), desc("total_loss"), "store_id")
    return store_stats.join(stores, "store_id", "left").select(
        "store_id",
        "store_name",
        "city",
        *store_stats.columns[1:],
        row_number().over(rank_window).alias("rank_no"),
    )

"""Feed latency metrics and order reconciliation across layers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from tillhouse.functions.numbers import sum_money
from tillhouse.functions.times import elapsed, exceeds_gap, utc_date, utc_month
from tillhouse.operators.evolution import union_all

# An hourly extract is late once it has missed its scheduled run and the next one.
FEED_LATENESS_THRESHOLD = timedelta(hours=2)


def compute_arrival_delays(
    df: DataFrame,
    event_time_column: str,
    arrival_time_column: str,
    threshold: timedelta = FEED_LATENESS_THRESHOLD,
) -> DataFrame:
    """Return counts of late, future-dated and null-timestamp rows, and the maximum delay, per arrival date.

    The delays show how far an incremental load must look back from its high-water mark.
    """
    return df.groupBy(utc_date(arrival_time_column).alias("arrival_date")).agg(
        count("*").alias("row_count"),
        count_if(col(event_time_column).isNull()).alias("timeless_rows"),
        count_if(col(event_time_column) > col(arrival_time_column)).alias(
            "future_rows"
        ),
        count_if(exceeds_gap(arrival_time_column, event_time_column, threshold)).alias(
            "late_rows"
        ),
        F.max(
            elapsed(event_time_column, arrival_time_column, timedelta(hours=1))
        ).alias("longest_delay_hours"),
    )


def reconcile_layer_totals(
    orders: DataFrame, order_lines: DataFrame, facts: DataFrame
) -> DataFrame:
    """Reconcile each month's conformed orders with the orders, lines and revenue in the unified and fact layers."""
    layers = {"conformed": orders, "unified": order_lines, "fact": facts}
    combined_df = union_all(
        df.select(
            "order_id", "order_timestamp", "total_amount", lit(name).alias("layer")
        )
        for name, df in layers.items()
    )
    in_layer = {name: col("layer") == name for name in layers}
    order_totals = combined_df.groupBy(
        utc_month("order_timestamp").alias("order_month"), "order_id"
    ).agg(
        *(count_if(in_layer[name]).alias(f"{name}_lines") for name in layers),
        *(
            sum_money(when(in_layer[name], col("total_amount"))).alias(
                f"{name}_revenue"
            )
            for name in layers
        ),
    )
    is_reconciled = expr(
        "conformed_lines = 1 AND unified_lines > 0 AND fact_lines = unified_lines AND fact_revenue = unified_revenue"
    )
    return (
        order_totals.filter(col("order_month").isNotNull())
        .groupBy("order_month")
        .agg(
            *(
                count_if(col(f"{name}_lines") > 0).alias(f"{name}_orders")
                for name in layers
            ),
            *(F.sum(name).alias(name) for name in ("unified_lines", "fact_lines")),
            *(
                sum_money(name).alias(name)
                for name in ("unified_revenue", "fact_revenue")
            ),
            count_if(~is_reconciled).alias("unbalanced_orders"),
        )
    )

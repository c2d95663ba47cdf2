"""Sales aggregations by month, channel, category, store and loyalty status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    month,
    when,
    year,
)

from tillhouse.functions.numbers import (
    MONEY_TOTAL_TYPE,
    sum_money,
    safe_divide,
    sum_or_zero,
)
from tillhouse.functions.times import utc_month
from tillhouse.identity.graph import MASTER_ID_COLUMN
from tillhouse.operators.history import lookup_as_of
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import top_n_per_group

UNKNOWN = "unknown"
TOP_N_PRODUCTS = 10


def _coalesce_unknown(name: str) -> Column:
    return coalesce(name, lit(UNKNOWN)).alias(name)


def _loyalty_status() -> Column:
    return when(col("loyalty_id").isNull(), "non_member").otherwise("member")


def sales_cube(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Build a cube of orders, lines, units and revenue over month, channel and category.

    An order has one month and one channel, so order counts are additive over both, but not over category. Lines are
    therefore aggregated twice, with and without category; the other subtotals are rolled up from that small result.
    """
    exploded_lines = lookup(
        lines, products.select("product_id", "category"), "product_id"
    ).select(
        utc_month("order_timestamp").alias("order_month"),
        "source_channel",
        explode(array(_coalesce_unknown("category"), lit(None))).alias("category"),
        "order_id",
        "quantity",
        "total_amount",
    )
    base_aggregates = exploded_lines.groupBy(
        "order_month", "source_channel", "category"
    ).agg(
        count_distinct("order_id").alias("order_count"),
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("revenue"),
    )
    grouping_sets = [
        [*group_cols, "category"]
        for group_cols in (
            [],
            ["order_month"],
            ["source_channel"],
            base_aggregates.columns[:2],
        )
    ]
    return base_aggregates.groupingSets(
        grouping_sets, *base_aggregates.columns[:3]
    ).agg(
        *(
            sum_or_zero(name).alias(name)
            for name in ("order_count", "line_count", "units")
        ),
        sum_money("revenue").alias("revenue"),
    )


def aggregate_channel_sales(facts: DataFrame, period: Column) -> DataFrame:
    """Aggregate orders, lines, customers, units and revenue by ``period`` and channel. Requires the master ID column."""
    per_order = facts.groupBy(
        period, "source_channel", MASTER_ID_COLUMN, "order_id"
    ).agg(
        count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("revenue"),
    )
    return per_order.groupBy(per_order.columns[:2]).agg(
        count("*").alias("order_count"),
        F.sum("lines").alias("line_count"),
        count_distinct(MASTER_ID_COLUMN).alias("customer_count"),
        sum_or_zero("units").alias("units"),
        sum_money("revenue").alias("revenue"),
    )


def rank_top_products(
    lines: DataFrame, products: DataFrame, top_n: int = TOP_N_PRODUCTS
) -> DataFrame:
    """Return the ``top_n`` products by revenue for each month and category."""
    monthly_sales = (
        lines.filter(col("product_id").isNotNull())
        .groupBy(utc_month("order_timestamp").alias("order_month"), "product_id")
        .agg(
            sum_money("total_amount").alias("revenue"),
            sum_or_zero("quantity").alias("units"),
        )
    )
    enriched_sales = lookup(monthly_sales, products, "product_id").withColumn(
        "category", _coalesce_unknown("category")
    )
    ranked = top_n_per_group(
        enriched_sales,
        ["order_month", "category"],
        [desc("revenue"), "product_id"],
        top_n,
    )
    return ranked.select(
        "order_month",
        "category",
        "rank_no",
        "product_id",
        "product_name",
        "revenue",
        "units",
    )


def store_sales(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute each store's monthly and year-to-date revenue, month-over-month growth and share of city revenue."""
    monthly_sales = (
        orders.dropna(subset=["store_id", "created_at"])
        .groupBy("store_id", utc_month("created_at").alias("order_month"))
        .agg(
            count("*").alias("order_count"), sum_money("total_amount").alias("revenue")
        )
    )
    sales_with_city = lookup(monthly_sales, stores, "store_id").select(
        "store_id", "order_month", _coalesce_unknown("city"), "order_count", "revenue"
    )
    revenue = col("revenue")
    month_index = year("order_month") * 12 + month("order_month")
    ytd_window = Window.partitionBy("store_id", year("order_month")).orderBy(
        "order_month"
    )
    previous_month_window = (
        Window.partitionBy("store_id").orderBy(month_index).rangeBetween(-1, -1)
    )
    return sales_with_city.withColumns(
        {
            "year_to_date_revenue": F.sum(revenue)
            .over(ytd_window)
            .cast(MONEY_TOTAL_TYPE),
            "growth": safe_divide(revenue, F.max(revenue).over(previous_month_window))
            - 1,
            "city_share": safe_divide(
                revenue, F.sum(revenue).over(Window.partitionBy("city", "order_month"))
            ),
        }
    )


def aggregate_loyalty_sales(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate monthly revenue by the account's loyalty status at order time and its current status."""
    status = _loyalty_status()
    current_statuses = history.filter("is_current").select(
        "user_id", status.alias("status_now")
    )
    timestamped_orders = orders.filter(col("created_at").isNotNull())
    orders_with_status = lookup_as_of(
        timestamped_orders,
        "created_at",
        history.withColumn("status_then", status),
        ["user_id"],
        ["status_then"],
    )
    return (
        lookup(orders_with_status, current_statuses, "user_id")
        .groupBy(
            utc_month("created_at").alias("order_month"),
            _coalesce_unknown("status_then"),
            _coalesce_unknown("status_now"),
        )
        .agg(
            count("*").alias("order_count"),
            count_distinct("user_id").alias("account_count"),
            sum_money("total_amount").alias("revenue"),
        )
    )


def aggregate_star_schema_sales(
    facts: DataFrame,
    dates: DataFrame,
    users: DataFrame,
    products: DataFrame,
    stores: DataFrame,
) -> DataFrame:
    """Join all dimensions and aggregate sales by quarter, weekend flag, city, category and loyalty status at order time."""
    dimensions_by_key = {
        "order_date_key": dates.withColumnRenamed("date_key", "order_date_key"),
        "store_key": stores,
        "product_key": products,
        "user_key": users.select("user_key", _loyalty_status().alias("loyalty_status")),
    }
    for join_key, dimension in dimensions_by_key.items():
        facts = lookup(facts, dimension, join_key)
    attribute_cols = map(_coalesce_unknown, ("city", "category", "loyalty_status"))
    return facts.groupBy("year_no", "quarter_no", "is_weekend", *attribute_cols).agg(
        count_distinct("order_id").alias("order_count"),
        sum_or_zero("quantity").alias("units"),
        sum_money("total_amount").alias("revenue"),
    )


def aggregate_marketplace_sales(
    orders: DataFrame, listings: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate monthly revenue by marketplace, category and listing-to-product match type."""
    per_listing = (
        orders.dropna(subset=["doc_id", "order_timestamp"])
        .groupBy(
            utc_month("order_timestamp").alias("order_month"),
            "source_channel",
            "listing_name",
        )
        .agg(count("*").alias("orders"), F.sum("total_amount").alias("amount"))
    )
    match_kind = coalesce("match_kind", lit("none")).alias("match_kind")
    return (
        lookup(lookup(per_listing, listings, "listing_name"), products, "product_id")
        .groupBy(
            "order_month", "source_channel", _coalesce_unknown("category"), match_kind
        )
        .agg(F.sum("orders").alias("order_count"), sum_money("amount").alias("revenue"))
    )

"""Analytics queries over a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.analytics import sales
from tillhouse.analytics.behaviour import estimate_active_users, sessionize_events
from tillhouse.analytics.customers import (
    aggregate_channel_combinations,
    full_profiles,
    build_conversion_funnel,
    find_store_purchases_after_view,
)
from tillhouse.cleanse.customers import account_history
from tillhouse.cleanse.events import ADD_TO_CART, VIEW
from tillhouse.cleanse.orders import build_item_lines
from tillhouse.cleanse.products import map_listings
from tillhouse.identity.graph import MASTER_ID_COLUMN
from tillhouse.plans.gold import read_dimensions
from tillhouse.plans.jobs import build_from_folder
from tillhouse.plans.views import Views
from tillhouse.sources.tables import read_table
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.scratch import materialize


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each customer's cross-channel profile: identity, orders, spend and online behaviour."""
    views = Views(spark, data_dir)
    table = Lakehouse.scratch(spark)["gold.customer_360"]
    table.overwrite(
        full_profiles(views.profiles, views.graph, views.orders, views.event_facts)
    )
    return table.read()


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return revenue, units and orders by month, channel and category, with all subtotals."""
    views = Views(spark, data_dir)
    table = Lakehouse.scratch(spark)["gold.sales_summary"]
    table.overwrite(sales.sales_cube(views.anonymous_lines, views.products))
    return table.read()


def star_schema_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and run a dashboard query: quarterly sales by weekend flag, city, category and loyalty status."""
    lake = build_from_folder(
        Lakehouse.scratch(spark), data_dir, "gold.fact_orders", "gold.dim_date"
    )
    return sales.aggregate_star_schema_sales(
        lake["gold.fact_orders"].read(),
        lake["gold.dim_date"].read(),
        *read_dimensions(lake),
    )


def marketplace_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly marketplace revenue by category, reporting fuzzy-matched listing titles separately."""
    views = Views(spark, data_dir)
    listings = map_listings(views.raw("marketplace_orders"), views.products)
    return sales.aggregate_marketplace_sales(
        views.conformed_orders, listings, views.products
    )


def store_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's monthly and year-to-date revenue, month-over-month growth and share of city revenue."""
    views = Views(spark, data_dir)
    return sales.store_sales(views.latest_orders, views.stores)


def top_products_by_category(
    spark: SparkSession, data_dir: str, top_n: int = sales.TOP_N_PRODUCTS
) -> DataFrame:
    """Return the top products by revenue for each category and month, across all channels."""
    views = Views(spark, data_dir)
    return sales.rank_top_products(views.anonymous_lines, views.products, top_n)


def loyalty_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by the account's loyalty status at order time and its current status."""
    views = Views(spark, data_dir)
    history = account_history(views.raw("user_extracts")).drop(
        "version_no", "name", "email", "phone_number", "address"
    )
    orders = views.latest_orders.select("user_id", "created_at", "total_amount")
    return sales.aggregate_loyalty_sales(materialize(orders), materialize(history))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's one-week funnel from first view to add-to-cart to an order in any channel."""
    views = Views(spark, data_dir)
    funnel_events = views.event_facts.filter(col("event_type").isin(VIEW, ADD_TO_CART))
    return build_conversion_funnel(
        materialize(
            funnel_events.select(
                MASTER_ID_COLUMN, "event_type", "event_timestamp"
            ).dropna()
        ),
        views.orders,
    )


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer counts and revenue for each combination of sales channels."""
    return aggregate_channel_combinations(Views(spark, data_dir).orders)


def online_view_store_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-store purchases of products the same customer viewed online in the preceding week."""
    views = Views(spark, data_dir)
    return find_store_purchases_after_view(
        build_item_lines(views.orders, views.raw("order_items")), views.event_facts
    )


def event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's clickstream, starting a new session after more than 30 minutes of inactivity."""
    return sessionize_events(Views(spark, data_dir).events)


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users for each day."""
    return estimate_active_users(read_table(spark, data_dir, "bronze_events"))

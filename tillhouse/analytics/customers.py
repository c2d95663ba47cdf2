"""Cross-channel customer analytics: customer 360 profiles, conversion funnel and channel mix."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    sort_array,
    when,
)

from tillhouse.cleanse.events import ADD_TO_CART, CLICK, VIEW
from tillhouse.functions.numbers import sum_money, coalesce_zero, safe_divide
from tillhouse.functions.times import exceeds_gap
from tillhouse.identity.graph import MASTER_ID_COLUMN
from tillhouse.operators.joins import among, lookup
from tillhouse.operators.ranking import first_by_key
from tillhouse.operators.timeline import Timeline, with_trailing_spans
from tillhouse.storage.scratch import materialize

CONVERSION_WINDOW = timedelta(hours=168)


def _aggregate_customer_purchases(orders: DataFrame) -> DataFrame:
    return (
        orders.filter(col(MASTER_ID_COLUMN).isNotNull())
        .groupBy(MASTER_ID_COLUMN)
        .agg(
            count("*").alias("order_count"),
            sum_money("total_amount").alias("total_spend"),
            sort_array(collect_set("source_channel")).alias("channels"),
            F.min("order_timestamp").alias("first_order_at"),
            F.max("order_timestamp").alias("last_order_at"),
        )
    )


def full_profiles(
    profiles: DataFrame, graph: DataFrame, orders: DataFrame, events: DataFrame
) -> DataFrame:
    """Return one row per customer with identity, spend and online behaviour. Inputs are aggregated before joining."""
    event_type_by_metric = {
        "view_count": VIEW,
        "click_count": CLICK,
        "cart_count": ADD_TO_CART,
    }
    event_metrics = events.groupBy(MASTER_ID_COLUMN).agg(
        count("*").alias("event_count"),
        *(
            count_if(col("event_type") == event_type).alias(name)
            for name, event_type in event_type_by_metric.items()
        ),
        F.max("event_timestamp").alias("last_event_at"),
    )
    identifier_counts = graph.groupBy(MASTER_ID_COLUMN).agg(
        count("*").alias("identifier_count")
    )
    joined = profiles.select(MASTER_ID_COLUMN, "name", "email")
    for summary in (
        identifier_counts,
        _aggregate_customer_purchases(orders),
        event_metrics,
    ):
        joined = joined.join(summary, MASTER_ID_COLUMN, "left")
    metric_cols = (
        "identifier_count",
        "order_count",
        "total_spend",
        "event_count",
        *event_type_by_metric,
    )
    zero_filled_cols = {name: coalesce_zero(name) for name in metric_cols}
    return joined.withColumns(
        zero_filled_cols | {"channels": coalesce("channels", array())}
    )


def aggregate_channel_combinations(orders: DataFrame) -> DataFrame:
    """Aggregate customer counts, orders and revenue by the combination of channels each customer uses."""
    channel_mix = materialize(
        _aggregate_customer_purchases(orders)
        .groupBy(array_join("channels", "+").alias("channel_set"))
        .agg(
            count("*").alias("customer_count"),
            F.sum("order_count").alias("order_count"),
            sum_money("total_spend").alias("revenue"),
        )
    )
    customer_count = col("customer_count")
    total_customers = channel_mix.agg(F.sum(customer_count)).scalar()
    return channel_mix.withColumns(
        {
            "revenue_per_customer": safe_divide(col("revenue"), customer_count),
            "customer_share": safe_divide(customer_count, total_customers),
        }
    )


def build_conversion_funnel(
    events: DataFrame,
    orders: DataFrame,
    conversion_window: timedelta = CONVERSION_WINDOW,
) -> DataFrame:
    """Find each customer's first view, next add-to-cart and next order, all within ``conversion_window`` of the view."""

    def select_event_times(event_type: str, output_col: str) -> DataFrame:
        matching_events = events.filter(col("event_type") == event_type)
        return matching_events.select(
            MASTER_ID_COLUMN, col("event_timestamp").alias(output_col)
        ).dropna()

    def filter_step_candidates(
        candidates: DataFrame,
        previous_step: DataFrame,
        time_col: str,
        previous_time_col: str,
    ) -> DataFrame:
        is_in_window = (col(time_col) >= col(previous_time_col)) & ~exceeds_gap(
            time_col, "viewed_at", conversion_window
        )
        return lookup(candidates, previous_step, MASTER_ID_COLUMN, "inner").filter(
            is_in_window
        )

    first_views = (
        select_event_times(VIEW, "viewed_at")
        .groupBy(MASTER_ID_COLUMN)
        .agg(F.min("viewed_at").alias("viewed_at"))
    )
    cart_events = filter_step_candidates(
        select_event_times(ADD_TO_CART, "carted_at"),
        first_views,
        "carted_at",
        "viewed_at",
    )
    funnel = materialize(
        first_views.join(
            cart_events.groupBy(MASTER_ID_COLUMN).agg(
                F.min("carted_at").alias("carted_at")
            ),
            MASTER_ID_COLUMN,
            "left",
        )
    )
    candidate_orders = orders.select(
        MASTER_ID_COLUMN,
        col("order_timestamp").alias("ordered_at"),
        "order_id",
        "source_channel",
    )
    first_orders = first_by_key(
        filter_step_candidates(candidate_orders, funnel, "ordered_at", "carted_at"),
        [MASTER_ID_COLUMN],
        ["ordered_at", "order_id"],
    )
    steps_reached = (
        when(col("ordered_at").isNotNull(), 3)
        .when(col("carted_at").isNotNull(), 2)
        .otherwise(1)
    )
    return funnel.join(
        first_orders.select(candidate_orders.columns), MASTER_ID_COLUMN, "left"
    ).withColumn("steps_reached", steps_reached)


def find_store_purchases_after_view(
    lines: DataFrame,
    events: DataFrame,
    conversion_window: timedelta = CONVERSION_WINDOW,
) -> DataFrame:
    """Find in-store purchases of products the same customer viewed online in the preceding ``conversion_window``."""
    join_keys = [MASTER_ID_COLUMN, "product_id"]
    columns = ["order_id", "item_id", *join_keys, "store_id", "total_amount"]
    pos_lines = lines.filter(col("source_channel") == "pos").dropna(subset=join_keys)
    purchases = materialize(pos_lines.select(*columns, "order_timestamp"))
    view_events = events.filter(col("event_type") == VIEW).select(
        *join_keys, col("event_timestamp").alias("last_viewed_at")
    )
    # Filter by customer only: a predicate on the product would cause the metadata to be parsed twice.
    buyer_views = materialize(
        among(view_events, purchases.select(MASTER_ID_COLUMN).distinct())
    ).dropna()
    spans = with_trailing_spans(
        buyer_views, "last_viewed_at", conversion_window, same_instant=False
    )
    timeline = Timeline.of(join_keys, purchases, buyer_views)
    with_view_counts = timeline.count_covering(
        purchases, "order_timestamp", {"view_count": spans}, latest=["last_viewed_at"]
    )
    return with_view_counts.filter(col("view_count") > 0).select(
        *columns, "view_count", "last_viewed_at"
    )

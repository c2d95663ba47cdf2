"""Gold layer jobs, which read the stored Silver tables and rebuild only what upstream changes affect."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from tillhouse.analytics.customers import full_profiles
from tillhouse.analytics.sales import sales_cube
from tillhouse.identity.graph import MASTER_ID_COLUMN
from tillhouse.inventory.shrinkage import (
    detect_loss_anomalies,
    compute_shrinkage,
    units_sold,
)
from tillhouse.operators.evolution import union_all
from tillhouse.operators.ranking import latest_by_key
from tillhouse.operators.sieve import KeyFilter
from tillhouse.plans.run import IncrementalInputs, Run
from tillhouse.plans.silver import (
    get_customer_inputs,
    get_reassigned_rows,
    get_affected_customers,
)
from tillhouse.risk.features import (
    IP_WINDOW,
    select_scorable_orders,
    with_order_features,
)
from tillhouse.risk.models import build_model_inputs, score_orders, train_and_save
from tillhouse.risk.refit import refit_month
from tillhouse.risk.scores import (
    compute_customer_risk,
    last_order_date,
    review_queue,
    save_customer_risk,
    with_scores,
)
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.merge import insert_new, merge
from tillhouse.storage.scratch import materialize
from tillhouse.warehouse.dimensions import (
    date_dimension,
    load_products,
    load_stores,
    load_users,
)
from tillhouse.warehouse.facts import event_facts, load_order_facts, order_facts

# Dimension tables of the order facts, each mapped to the join key used by order lines.
DIMENSIONS = {
    "gold.dim_users": MASTER_ID_COLUMN,
    "gold.dim_products": "product_id",
    "gold.dim_stores": "store_id",
}
# Orders in this period before the run date are held out of training to evaluate a new fraud model.
HOLDOUT_PERIOD = timedelta(days=28)


def read_dimensions(lake: Lakehouse) -> list[DataFrame]:
    """Read the customer, product and store dimensions."""
    return [lake[name].read() for name in DIMENSIONS]


def build_user_dimension(lake: Lakehouse, run: Run) -> None:
    """Update the dimension history for customers with new records."""
    target = lake["gold.dim_users"]
    inputs = get_customer_inputs(lake, target)
    if inputs.pending:
        load_users(target, *get_affected_customers(lake, inputs, target), inputs.marks)


def build_product_dimension(lake: Lakehouse, run: Run) -> None:
    """Update the product dimension if a product changed."""
    target = lake["gold.dim_products"]
    products = lake["silver.products"]
    inputs = IncrementalInputs(target, products)
    if inputs.pending:
        load_products(target, products.read(), inputs.marks)


def build_store_dimension(lake: Lakehouse, run: Run) -> None:
    """Update the store dimension if a store changed."""
    target = lake["gold.dim_stores"]
    stores = lake["silver.stores"]
    inputs = IncrementalInputs(target, stores)
    if inputs.pending:
        load_stores(target, stores.read(), inputs.marks)


def build_date_dimension(lake: Lakehouse, run: Run) -> None:
    """Rebuild the date dimension to cover all order dates."""
    target = lake["gold.dim_date"]
    orders = lake["silver.orders"]
    inputs = IncrementalInputs(target, orders)
    if inputs.pending:
        target.overwrite(date_dimension(orders.read()), inputs.marks)


def build_order_facts(lake: Lakehouse, run: Run) -> None:
    """Rebuild the fact rows for changed orders and for orders whose dimension rows changed."""
    target = lake["gold.fact_orders"]
    unified_orders = lake["silver.orders_unified"]
    inputs = IncrementalInputs(
        target, unified_orders, *(lake[name] for name in DIMENSIONS)
    )
    if not inputs.pending:
        return
    lines_df = unified_orders.read()
    order_ids_df = None
    if not inputs.first:
        affected_dfs = [inputs.changes(unified_orders)]
        for name, join_key in DIMENSIONS.items():
            if inputs.moved(lake[name]):
                affected_dfs.append(
                    KeyFilter.of_distinct(
                        inputs.changes(lake[name]), join_key
                    ).candidates(lines_df)
                )
        order_filter = KeyFilter.of_distinct(
            union_all(df.select("order_id") for df in affected_dfs), "order_id"
        )
        lines_df = materialize(order_filter.among(lines_df.drop("raw_payload")))
        order_ids_df = order_filter.keys
    load_order_facts(
        target,
        order_facts(lines_df, *read_dimensions(lake)),
        order_ids_df,
        inputs.marks,
    )


def build_event_facts(lake: Lakehouse, run: Run) -> None:
    """Append new events with their resolved customers, and update existing events whose customer changed."""
    target = lake["gold.fact_events"]
    events = lake["silver.events"]
    graph = lake["silver.identity_graph"]
    merges = lake["silver.master_merges"]
    inputs = IncrementalInputs(target, events, graph, merges)
    if not inputs.pending:
        return
    if reassigned_dfs := get_reassigned_rows(lake, inputs, target):
        merge(target, union_all(reassigned_dfs), ["event_id"], keys_stay_put=True)
    facts_df = event_facts(inputs.changes(events), graph.read())
    insert_new(target, facts_df, ["event_id"], inputs.marks, keys_stay_put=True)


def score_customers(lake: Lakehouse, run: Run) -> None:
    """Write customer risk scores for the run date."""
    orders_df, customers_df = _read_orders_and_customers(lake)
    run_date = run.run_date or last_order_date(orders_df)
    events = lake["gold.fact_events"]
    recent_events_df = events.read_days(
        run_date - IP_WINDOW + timedelta(days=1), run_date
    )
    risk_df = compute_customer_risk(
        orders_df,
        customers_df,
        events.read(),
        recent_events_df,
        run_date,
        run.weights,
        run.threshold,
    )
    save_customer_risk(lake["gold.user_risk_scores"], risk_df, run_date)


def queue_risky_orders(lake: Lakehouse, run: Run) -> None:
    """Overwrite the review queue with each day's highest-risk unreviewed orders."""
    scores_df = with_scores(
        with_order_features(*_read_orders_and_customers(lake)),
        run.weights,
        run.threshold,
    )
    lake["gold.review_queue"].overwrite(
        review_queue(scores_df, _read_latest_reviews(lake))
    )


def refit_risk_weights(lake: Lakehouse, run: Run) -> None:
    """Score the orders in the run date's month using weights fitted on review labels from before that month."""
    orders_df, customers_df = _read_orders_and_customers(lake)
    features_df = materialize(with_order_features(orders_df, customers_df))
    refit_month(
        lake,
        features_df,
        _read_latest_reviews(lake),
        run.run_date or last_order_date(orders_df),
    )


def train_fraud_model(lake: Lakehouse, run: Run) -> None:
    """Train and save a classifier if none exists or ``run.retrain`` is set, holding out recent orders for testing."""
    registry = lake["gold.risk_models"]
    if run.retrain or not registry.exists:
        orders_df, customers_df = _read_orders_and_customers(lake)
        holdout_start = (run.run_date or last_order_date(orders_df)) - HOLDOUT_PERIOD
        features_df = build_model_inputs(
            orders_df, customers_df, lake["gold.fact_events"].read()
        )
        train_and_save(
            registry, features_df, _read_latest_reviews(lake), holdout_start.isoformat()
        )


def apply_fraud_model(lake: Lakehouse, run: Run) -> None:
    """Recompute and overwrite the fraud probability of every order."""
    features_df = build_model_inputs(
        *_read_orders_and_customers(lake), lake["gold.fact_events"].read()
    )
    lake["gold.scored_orders"].overwrite(
        score_orders(lake["gold.risk_models"], features_df)
    )


def _read_orders_and_customers(lake: Lakehouse) -> tuple[DataFrame, DataFrame]:
    """Read the risk scoring inputs. Totals and shipping addresses are order-level, so line-level facts are not used."""
    return select_scorable_orders(lake["silver.orders"].read()), lake[
        "gold.dim_users"
    ].read().filter("is_current")


def _read_latest_reviews(lake: Lakehouse) -> DataFrame:
    return latest_by_key(
        lake["bronze.order_reviews"].read(), ["order_id"], ["reviewed_at", "is_fraud"]
    )


def summarize_sales(lake: Lakehouse, run: Run) -> None:
    """Rebuild the sales aggregate for dashboards."""
    _rebuild_if_stale(
        lake,
        "gold.sales_summary",
        sales_cube,
        "silver.orders_unified",
        "gold.dim_products",
    )


def profile_customers(lake: Lakehouse, run: Run) -> None:
    """Rebuild the cross-channel customer profiles."""
    source_names = (
        "silver.users_cleansed",
        "silver.identity_graph",
        "silver.orders",
        "gold.fact_events",
    )
    _rebuild_if_stale(lake, "gold.customer_360", full_profiles, *source_names)


def measure_stock_losses(lake: Lakehouse, run: Run) -> None:
    """Rebuild inventory shrinkage by store and product, flagging anomalies."""

    def compute_losses(snapshots_df: DataFrame, lines_df: DataFrame) -> DataFrame:
        return detect_loss_anomalies(
            compute_shrinkage(
                snapshots_df,
                units_sold(lines_df.withColumnRenamed("order_timestamp", "created_at")),
            )
        )

    _rebuild_if_stale(
        lake,
        "gold.stock_losses",
        compute_losses,
        "silver.inventory_snapshots",
        "silver.orders_unified",
    )


def _rebuild_if_stale(
    lake: Lakehouse,
    target_name: str,
    build_fn: Callable[..., DataFrame],
    *source_names: str,
) -> None:
    inputs = IncrementalInputs(
        lake[target_name], *(lake[name] for name in source_names)
    )
    if inputs.pending:
        lake[target_name].overwrite(
            build_fn(*(lake[name].read() for name in source_names)), inputs.marks
        )

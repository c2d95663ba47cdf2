"""Tests for rows that fall exactly on a window boundary, with hand-computed expected results."""

from datetime import timedelta

from tests.building import at, create_df
from tests.comparing import collect_sorted_rows
from tillhouse.analytics.behaviour import sessionize_events
from tillhouse.analytics.customers import build_conversion_funnel
from tillhouse.inventory.shrinkage import compute_shrinkage
from tillhouse.risk.features import with_order_features

NOON = at("2025-01-05 12:00")
TICK = timedelta(microseconds=1)
DAY = timedelta(days=1)


def test_funnel_window_is_inclusive_from_view_time_to_one_week_later(spark):
    week = 7 * DAY
    cart_and_order_times = {
        "at once": (NOON, NOON),
        "cart first": (NOON - TICK, NOON),
        "just in time": (NOON + DAY, NOON + week),
        "order first": (NOON + DAY, NOON),
        "too late": (NOON + week, NOON + week + TICK),
    }
    events = [(name, "view", NOON) for name in cart_and_order_times]
    events += [
        (name, "add_to_cart", cart_time)
        for name, (cart_time, _) in cart_and_order_times.items()
    ]
    orders = [
        (name, order_time, name, "web")
        for name, (_, order_time) in cart_and_order_times.items()
    ]
    event_schema = "master_user_id string, event_type string, event_timestamp timestamp"
    order_schema = "master_user_id string, order_timestamp timestamp, order_id string, source_channel string"
    funnel_df = build_conversion_funnel(
        create_df(spark, event_schema, events), create_df(spark, order_schema, orders)
    )
    assert collect_sorted_rows(funnel_df, "master_user_id", "steps_reached") == list(
        zip(cart_and_order_times, [3, 1, 3, 2, 2])
    )


def test_gap_of_exactly_30_minutes_does_not_end_session(spark):
    gap = timedelta(minutes=30)
    times = [NOON, NOON, NOON + gap, NOON + 2 * gap + TICK]
    schema = "user_id string, event_timestamp timestamp, event_type string, product_id string"
    sessions_df = sessionize_events(
        create_df(spark, schema, [("7", time, "view", "P1") for time in times])
    )
    assert collect_sorted_rows(sessions_df) == [
        ("7", NOON, times[2], 3, 0, 1),
        ("7", times[3], times[3], 1, 0, 1),
    ]


def test_sale_at_snapshot_time_belongs_to_next_interval(spark):
    snapshots = [
        ("S1", "P1", NOON + day * DAY, stock) for day, stock in enumerate([100, 95, 88])
    ]
    sales = [
        ("S1", "P1", time, sold)
        for time, sold in [(NOON, 1), (NOON + DAY - TICK, 2), (NOON + DAY, 9)]
    ]
    shrinkage_df = compute_shrinkage(
        create_df(
            spark,
            "store_id string, product_id string, snapshot_time timestamp, stock_qty int",
            snapshots,
        ),
        create_df(
            spark,
            "store_id string, product_id string, created_at timestamp, sold bigint",
            sales,
        ),
    )
    assert collect_sorted_rows(
        shrinkage_df, "units_sold", "expected_qty", "loss_qty", "gain_qty"
    ) == [(3, 97, 2, 0), (9, 86, 0, 2)]


def test_shipping_address_is_new_on_first_use_after_initial_order(spark):
    shipments = [
        (0, "Home"),
        (0, "Office"),
        (1, "HOME"),
        (2, "Beach"),
        (2, "beach"),
        (3, "Beach"),
        (4, None),
    ]
    schema = "order_id int, master_user_id string, order_timestamp timestamp, shipping_address string"
    rows = [
        (order_id, "m", NOON + day * DAY, address, 5)
        for order_id, (day, address) in enumerate(shipments)
    ]
    orders_df = create_df(spark, f"{schema}, total_amount int", rows)
    features_df = with_order_features(
        orders_df, create_df(spark, "master_user_id string, created_date timestamp", [])
    )
    assert collect_sorted_rows(
        features_df.filter("is_new_shipping_address"), "order_id"
    ) == [(3,), (4,)]
    assert [
        row[1]
        for row in collect_sorted_rows(
            features_df, "order_id", "order_frequency_last_24h"
        )
    ] == [2, 2, 3, 3, 3, 3, 2]

"""Per-order fraud features derived from the customer's order history, account age and clickstream.

The functions scan the output of ``select_scorable_orders`` several times, so pass a stored or materialized DataFrame.
Events are scanned once per feature. Trailing counts are running sums over the timestamps at which rows enter and leave
the window, which avoids joining each order to all of its customer's events.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    least,
    lower,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)

from tillhouse.functions.numbers import safe_divide
from tillhouse.functions.times import elapsed, to_micros, period_index, utc_date
from tillhouse.identity.graph import MASTER_ID_COLUMN
from tillhouse.operators.joins import lookup
from tillhouse.operators.sieve import KeyFilter
from tillhouse.operators.timeline import Timeline, with_trailing_spans
from tillhouse.storage.scratch import materialize

FREQUENCY_WINDOW = timedelta(hours=24)
VELOCITY_WINDOW = timedelta(minutes=10)
IP_WINDOW = timedelta(days=7)
# 2^12 HyperLogLog registers give a 1.6% standard error. Sketches for users with few IPs take only a few bytes.
IP_SKETCH_BITS = 12

ORDER_FEATURES = (
    "order_frequency_last_24h",
    "avg_order_value_user",
    "minutes_to_first_purchase",
    "is_new_shipping_address",
)


def select_scorable_orders(orders: DataFrame) -> DataFrame:
    """Filter to orders with a master ID and a timestamp, and select the columns needed to compute features."""
    valid_orders = orders.dropna(subset=[MASTER_ID_COLUMN, "order_timestamp"])
    return valid_orders.select(
        "order_id",
        MASTER_ID_COLUMN,
        "order_timestamp",
        "total_amount",
        "shipping_address",
    )


def with_order_features(
    orders: DataFrame, sign_ups: DataFrame, **event_spans: DataFrame
) -> DataFrame:
    """Add ``ORDER_FEATURES`` and drop ``shipping_address``. ``sign_ups`` provides ``created_date`` per master ID.

    Any ``event_spans`` are counted in the same pass; see ``with_trailing_counts``.
    """
    order_ts = col("order_timestamp")
    orders = orders.withColumn("shipping_address", lower("shipping_address"))
    customers = orders.groupBy(MASTER_ID_COLUMN).agg(
        safe_divide(F.sum("total_amount"), count("total_amount")).alias(
            "avg_order_value_user"
        ),
        F.min(order_ts).alias("first_order_at"),
    )
    customers = customers.join(
        sign_ups.select(MASTER_ID_COLUMN, "created_date"), MASTER_ID_COLUMN, "left"
    )
    addresses = orders.groupBy(MASTER_ID_COLUMN, "shipping_address").agg(
        F.min(order_ts).alias("first_shipped_at")
    )

    order_spans = with_trailing_spans(
        orders, "order_timestamp", FREQUENCY_WINDOW, same_instant=True
    )
    with_counts = with_trailing_counts(
        orders, order_frequency_last_24h=order_spans, **event_spans
    )
    joined = lookup(
        lookup(with_counts, customers, MASTER_ID_COLUMN),
        addresses,
        [MASTER_ID_COLUMN, "shipping_address"],
    )
    derived_columns = {
        "minutes_to_first_purchase": elapsed(
            "created_date", "first_order_at", timedelta(minutes=1)
        ),
        "is_new_shipping_address": order_ts.eqNullSafe(col("first_shipped_at"))
        & (order_ts > col("first_order_at")),
    }
    return joined.withColumns(derived_columns).select(
        *orders.drop("shipping_address").columns, *ORDER_FEATURES, *event_spans
    )


def with_trailing_counts(
    orders: DataFrame, key: str = MASTER_ID_COLUMN, **spans: DataFrame
) -> DataFrame:
    """Add one column per entry in ``spans``, counting the customer's spans that contain the order timestamp."""
    return Timeline.of([key], orders, *spans.values()).count_covering(
        orders, "order_timestamp", spans
    )


def velocity_spans(
    orders: DataFrame, events: DataFrame, key: str = MASTER_ID_COLUMN
) -> DataFrame:
    """Build the spans used to count a customer's events in the ten minutes before an order.

    Most events are not followed by an order, so a hash pre-filter keeps those in an order's ten-minute bucket or the
    previous one. The filter's few false positives overlap no order and do not affect the counts.
    """
    customer_key = col(key).cast(
        orders.select(key).union(events.select(key)).schema[0].dataType
    )
    order_bucket = period_index("order_timestamp", VELOCITY_WINDOW)
    bucket_hashes = explode(
        array(
            xxhash64(customer_key, order_bucket - 1),
            xxhash64(customer_key, order_bucket),
        )
    )
    bucket_filter = KeyFilter.of_distinct(
        orders.filter(customer_key.isNotNull()).select(bucket_hashes.alias("period")),
        "period",
    )
    event_bucket_hash = xxhash64(
        customer_key, period_index("event_timestamp", VELOCITY_WINDOW)
    )
    hashed_events = events.select(
        key, "event_timestamp", event_bucket_hash.alias("period")
    )
    candidate_events = materialize(
        bucket_filter.candidates(hashed_events).drop("period")
    )
    return with_trailing_spans(
        candidate_events, "event_timestamp", VELOCITY_WINDOW, same_instant=False
    )


def ip_spans(events: DataFrame) -> DataFrame:
    """Build the spans used for an exact count of a customer's distinct IPs in the seven days up to an order.

    The events for each IP are converted to non-overlapping spans, so counting the spans that contain an order counts
    each IP once. Events are pre-aggregated to at most one row per customer, IP and week.
    """
    event_micros = unix_micros("event_timestamp")
    weekly_spans = (
        events.dropna(subset=[MASTER_ID_COLUMN, "event_timestamp"])
        .groupBy(MASTER_ID_COLUMN, "ip", period_index("event_timestamp", IP_WINDOW))
        .agg(
            F.min(event_micros).alias("start"),
            (F.max(event_micros) + to_micros(IP_WINDOW)).alias("end"),
            count("ip").alias("uses"),
        )
        # Filter on the count: Spark would push a predicate on the IP below the metadata parsing and parse it twice.
        .filter(col("uses") > 0)
    )
    next_start = lead("start").over(
        Window.partitionBy(MASTER_ID_COLUMN, "ip").orderBy("start")
    )
    return materialize(
        weekly_spans.select(
            MASTER_ID_COLUMN, "start", least("end", next_start - 1).alias("end")
        )
    )


def estimate_daily_distinct_ips(events: DataFrame) -> DataFrame:
    """Estimate the trailing seven-day distinct IP count per user and day from daily HyperLogLog sketches."""
    # Filter on the IP count rather than on non-null IPs to avoid parsing the metadata twice.
    daily_sketches = (
        events.dropna(subset=["user_id", "event_timestamp"])
        .groupBy("user_id", utc_date("event_timestamp").alias("event_date"))
        .agg(
            count("ip").alias("event_count"),
            hll_sketch_agg(
                when(col("ip").isNotNull(), xxhash64("ip")), IP_SKETCH_BITS
            ).alias("ips"),
        )
        .filter(col("event_count") > 0)
    )
    window = (
        Window.partitionBy("user_id")
        .orderBy(unix_date("event_date"))
        .rangeBetween(1 - IP_WINDOW.days, 0)
    )
    return daily_sketches.withColumn(
        "ips_last_7d", hll_sketch_estimate(hll_union_agg("ips").over(window))
    ).drop("ips")

"""The order and event fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, current_timestamp, lit

from tillhouse.cleanse.orders import LINE_COLUMNS, LINE_KEY
from tillhouse.functions.rows import quoted
from tillhouse.functions.times import date_key, utc_date
from tillhouse.identity.graph import MASTER_ID_COLUMN, assign_master_ids
from tillhouse.operators.history import lookup_as_of
from tillhouse.operators.joins import lookup
from tillhouse.operators.surrogates import UNKNOWN_KEY
from tillhouse.storage.merge import merge, when_changed
from tillhouse.storage.table import Watermarks, Table

DIMENSION_KEYS = ("user_key", "product_key", "store_key")
EVENT_FACT_COLUMNS = (
    "event_id",
    MASTER_ID_COLUMN,
    "event_timestamp",
    "event_type",
    "product_id",
    "ip",
    "metadata",
)


def order_facts(
    lines: DataFrame, users: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Build one fact row per order line, referencing the customer version in effect at the time of the order.

    Lines without a matching dimension row get ``UNKNOWN_KEY``. Columns added by schema evolution are passed through.
    """
    keyed_df = lookup_as_of(
        lines.drop("raw_payload"),
        "order_timestamp",
        users,
        [MASTER_ID_COLUMN],
        ["user_key"],
    )
    keyed_df = lookup(
        keyed_df, products.select("product_id", "product_key"), "product_id"
    )
    keyed_df = lookup(keyed_df, stores.select("store_id", "store_key"), "store_id")
    return keyed_df.select(
        *LINE_KEY,
        *(coalesce(key, lit(UNKNOWN_KEY)).alias(key) for key in DIMENSION_KEYS),
        date_key(utc_date("order_timestamp")).alias("order_date_key"),
        "order_timestamp",
        "total_amount",
        "quantity",
        "source_channel",
        *(quoted(name) for name in lines.columns if name not in LINE_COLUMNS),
    )


def load_order_facts(
    table: Table,
    facts: DataFrame,
    orders: DataFrame | None = None,
    watermarks: Watermarks | None = None,
) -> None:
    """Upsert facts by order and item. Existing lines of ``orders`` that are missing from ``facts`` are deleted."""
    source_df = facts.withColumn("ingestion_timestamp", current_timestamp())
    merge(
        table,
        source_df,
        LINE_KEY,
        update=when_changed(facts.columns),
        scope=orders,
        marks=watermarks,
    )


def with_natural_keys(
    facts: DataFrame, users: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Add the natural keys of the dimension rows that the facts reference."""
    key_lookups = [
        users.select(
            "user_key",
            MASTER_ID_COLUMN,
            col("effective_date").alias("user_effective_date"),
        ),
        products.select("product_key", "product_id"),
        stores.select("store_key", "store_id"),
    ]
    columns = [
        *facts.columns,
        *(name for dimension in key_lookups for name in dimension.columns[1:]),
    ]
    # Join the customer dimension last to avoid shuffling the long master id with the facts.
    for key, dimension in reversed(list(zip(DIMENSION_KEYS, key_lookups))):
        facts = lookup(facts, dimension, key)
    return facts.select(columns)


def event_facts(events: DataFrame, graph: DataFrame) -> DataFrame:
    """Assign master ids to cleansed events. ``user_id`` is kept to match late-arriving accounts to their events."""
    return assign_master_ids(events, graph).select(*EVENT_FACT_COLUMNS, "user_id")

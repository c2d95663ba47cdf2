"""The Silver and Gold model as lazy DataFrames over a folder of raw tables.

Reports that don't need persisted layers build on these views, so Spark reads only the required tables and
columns. Nothing is cached across ``Views`` instances.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.cleanse.customers import (
    cleanse_account_records,
    cleanse_buyer_records,
    build_customer_profiles,
    customer_records,
)
from tillhouse.cleanse.events import cleanse_events
from tillhouse.cleanse.orders import (
    LINE_COLUMNS,
    conform_orders,
    latest_orders,
    build_order_lines,
)
from tillhouse.cleanse.products import current_products, current_stores
from tillhouse.functions.times import timestamp_literal
from tillhouse.identity.graph import assign_master_ids, stitch_identities
from tillhouse.inventory.stock import get_valid_counts
from tillhouse.operators.evolution import union_all
from tillhouse.session import apply_runtime_defaults
from tillhouse.sources.schemas import ARRIVAL_TIME_COLUMNS
from tillhouse.sources.tables import read_table
from tillhouse.storage.scratch import materialize
from tillhouse.warehouse.dimensions import build_customer_history, sign_ups
from tillhouse.warehouse.facts import event_facts


@dataclass
class Views:
    """Views over the raw tables in ``data_dir``. ``since`` and ``before`` filter the hourly feeds by arrival time."""

    spark: SparkSession
    data_dir: str
    since: str | None = None
    before: str | None = None

    def __post_init__(self):
        apply_runtime_defaults(self.spark)

    def raw(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.data_dir, name)
        if name in ARRIVAL_TIME_COLUMNS and self.since is not None:
            df = df.filter(
                col(ARRIVAL_TIME_COLUMNS[name]) >= timestamp_literal(self.since)
            )
        if name in ARRIVAL_TIME_COLUMNS and self.before is not None:
            df = df.filter(
                col(ARRIVAL_TIME_COLUMNS[name]) < timestamp_literal(self.before)
            )
        return df

    @cached_property
    def records(self) -> DataFrame:
        return customer_records(
            self.raw("user_extracts"), self.raw("marketplace_orders")
        )

    @cached_property
    def buyers(self) -> DataFrame:
        return cleanse_buyer_records(self.raw("marketplace_orders"))

    @cached_property
    def sightings(self) -> DataFrame:
        """``records`` without deduplicating user rows, which avoids a shuffle where duplicates don't matter."""
        return union_all(
            [cleanse_account_records(self.raw("user_extracts")), self.buyers]
        )

    @cached_property
    def graph(self) -> DataFrame:
        return materialize(stitch_identities(self.sightings))

    @cached_property
    def customer_sightings(self) -> DataFrame:
        return assign_master_ids(self.sightings, self.graph, "inner")

    @cached_property
    def profiles(self) -> DataFrame:
        return build_customer_profiles(self.customer_sightings)

    @cached_property
    def versions(self) -> DataFrame:
        return build_customer_history(self.customer_sightings)

    @cached_property
    def sign_ups(self) -> DataFrame:
        return sign_ups(
            assign_master_ids(
                self.raw("user_extracts").select("user_id", "created_date"), self.graph
            )
        )

    @cached_property
    def products(self) -> DataFrame:
        return current_products(self.raw("product_catalog"))

    @cached_property
    def stores(self) -> DataFrame:
        return current_stores(self.raw("store_directory"))

    @cached_property
    def latest_orders(self) -> DataFrame:
        return latest_orders(self.raw("order_extracts"))

    @cached_property
    def conformed_orders(self) -> DataFrame:
        return conform_orders(
            self.raw("order_extracts"), self.raw("marketplace_orders")
        )

    @cached_property
    def orders(self) -> DataFrame:
        return assign_master_ids(self.conformed_orders, self.graph)

    @cached_property
    def lines(self) -> DataFrame:
        return build_order_lines(
            self.orders, self.raw("order_items"), self.products
        ).select(*LINE_COLUMNS)

    @cached_property
    def anonymous_lines(self) -> DataFrame:
        """``lines`` without master IDs, for reports that can skip identity resolution."""
        return build_order_lines(
            self.conformed_orders, self.raw("order_items"), self.products
        )

    @cached_property
    def events(self) -> DataFrame:
        return cleanse_events(self.raw("bronze_events"))

    @cached_property
    def event_facts(self) -> DataFrame:
        return event_facts(self.events, self.graph)

    @cached_property
    def stock_counts(self) -> DataFrame:
        return get_valid_counts(self.raw("inventory_snapshots"))

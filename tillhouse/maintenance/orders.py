"""Merge order batches into stored tables, reprocess a month, and query earlier table versions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from tillhouse.cleanse.orders import latest_orders
from tillhouse.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from tillhouse.functions.times import utc_month
from tillhouse.ingest.extracts import FULL_LOAD_KEY
from tillhouse.operators.evolution import conform, empty_frame, evolve_schema, union_all
from tillhouse.operators.joins import among, build_key_set
from tillhouse.operators.ranking import apply_revisions
from tillhouse.sources.schemas import schema_of
from tillhouse.storage.merge import insert_new, merge, when_newer
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Watermarks, Table


def insert_orders(table: Table, extracts: DataFrame) -> None:
    """Insert new orders, leaving existing rows unchanged."""
    insert_new(table, latest_orders(extracts), ["order_id"])


def upsert_orders(
    table: Table, extracts: DataFrame, watermarks: Watermarks | None = None
) -> None:
    """Upsert the latest extracted record for each order. Stale records that arrive late are ignored."""
    merge(
        table,
        latest_orders(extracts),
        ["order_id"],
        update=when_newer("extracted_at"),
        marks=watermarks,
    )


def current_items(bronze: Table, version: int | None = None) -> DataFrame:
    """Return the order items as of a Bronze version: the last full load with later incremental loads applied."""
    version = bronze.head.version if version is None else version
    base_version = bronze.commit(version).marks.get(FULL_LOAD_KEY, 0)
    schema = evolve_schema(bronze.schema, StructType().add("run_id", "integer"))
    full_load = (
        bronze.changes_since(base_version - 1, base_version)
        if base_version
        else empty_frame(bronze.spark, schema)
    )
    increments = conform(bronze.changes_since(base_version, version), schema)
    return apply_revisions(full_load, increments, ["item_id"], ["run_id"]).select(
        schema_of("order_items").names
    )


def orders_with_changed_items(bronze: Table, since_version: int) -> DataFrame:
    """Return the old and new ``order_id`` of each item inserted, updated or deleted after ``since_version``."""
    before = current_items(bronze, since_version)
    after = current_items(bronze)
    if bronze.head.marks.get(FULL_LOAD_KEY, 0) <= since_version:
        loaded_ids = build_key_set(bronze.changes_since(since_version), "item_id")
        before = among(before, loaded_ids)
        after = among(after, loaded_ids)
    return (
        before.union(after)
        .groupBy(after.columns)
        .count()
        .filter("count = 1")
        .select("order_id")
    )


def reprocess_month(table: Table, orders: DataFrame, month: date) -> None:
    """Replace a month's stored orders with that month's rows from ``orders``, in a single commit.

    An order that has moved into the month is also removed from its old partition. No other partition is rewritten.
    """
    in_month = utc_month("order_timestamp").eqNullSafe(lit(month.replace(day=1)))
    replacements = materialize(orders.filter(in_month))
    replacement_ids = replacements.select("order_id", lit(True).alias("_fresh"))
    outdated = (
        table.read()
        .join(replacement_ids, "order_id", "left")
        .filter(in_month | col("_fresh"))
    )
    partitions = table.partitions_of(outdated)
    retained = (
        table.read(partitions=partitions)
        .filter(~in_month)
        .join(replacement_ids, "order_id", "left_anti")
    )
    table.replace(union_all([retained, replacements]), partitions)


def revenue_restatements(table: Table, versions: Iterable[int]) -> DataFrame:
    """Return monthly revenue as of each version of an orders table, and its change from the previous version."""
    snapshots = union_all(
        table.read(version).withColumn("version_no", lit(version))
        for version in versions
    )
    monthly = (
        snapshots.filter(col("created_at").isNotNull())
        .groupBy("version_no", utc_month("created_at").alias("order_month"))
        .agg(
            count("*").alias("order_count"), sum_money("total_amount").alias("revenue")
        )
    )
    previous_version_window = (
        Window.partitionBy("order_month").orderBy("version_no").rangeBetween(-1, -1)
    )
    revenue_change = col("revenue") - F.max("revenue").over(previous_version_window)
    return monthly.withColumn("revenue_change", revenue_change.cast(MONEY_TOTAL_TYPE))

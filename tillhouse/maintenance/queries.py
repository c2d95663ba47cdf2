"""Merge and repair queries over a directory of raw tables: run an initial load, then apply the later data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillhouse.cleanse.customers import account_history
from tillhouse.maintenance.accounts import (
    close_deleted,
    classify_history_changes,
    merge_account_changes,
    diff_snapshots,
)
from tillhouse.maintenance.change_feed import (
    TRACKED_COLUMNS,
    apply_changes,
    read_active_orders,
    seed_orders,
)
from tillhouse.maintenance.orders import (
    insert_orders,
    reprocess_month,
    revenue_restatements,
    upsert_orders,
)
from tillhouse.operators.comparison import compare_snapshots
from tillhouse.plans.dates import BATCH_START, RUN_CUTOFFS
from tillhouse.plans.views import Views
from tillhouse.sources.tables import read_table
from tillhouse.storage.lakehouse import Lakehouse


def _read_stored_and_batch(
    spark: SparkSession, data_dir: str, name: str, batch_start: str
) -> tuple[DataFrame, DataFrame]:
    return Views(spark, data_dir, before=batch_start).raw(name), Views(
        spark, data_dir, since=batch_start
    ).raw(name)


def orders_insert_only_merge(
    spark: SparkSession, data_dir: str, batch_start: str = BATCH_START
) -> DataFrame:
    """Return the orders after an insert-only merge, labelled ``inserted``, ``ignored`` or ``untouched``."""
    table = Lakehouse.scratch(spark)["silver.order_states"]
    prior_extracts, batch = _read_stored_and_batch(
        spark, data_dir, "order_extracts", batch_start
    )
    insert_orders(table, prior_extracts)
    insert_orders(table, batch)

    inserted_ids = table.changes_since(1).select("order_id", lit(True).alias("added"))
    batch_ids = batch.select("order_id", lit(False)).toDF(*inserted_ids.columns)
    insert_flags = (
        inserted_ids.union(batch_ids)
        .groupBy("order_id")
        .agg(F.max("added").alias("added"))
    )
    outcome = (
        when(col("added"), "inserted")
        .when(~col("added"), "ignored")
        .otherwise("untouched")
    )
    flagged_orders = table.read().join(insert_flags, "order_id", "left")
    return flagged_orders.select(
        *TRACKED_COLUMNS, "extracted_at", outcome.alias("outcome")
    )


def orders_upsert_merge(
    spark: SparkSession, data_dir: str, batch_start: str = BATCH_START
) -> DataFrame:
    """Return the month-partitioned orders after an upsert, labelled ``inserted``, ``updated`` or ``unchanged``."""
    table = Lakehouse.scratch(spark)["silver.order_states"]
    for extracts in _read_stored_and_batch(
        spark, data_dir, "order_extracts", batch_start
    ):
        upsert_orders(table, extracts)
    key, *value_columns = *TRACKED_COLUMNS, "store_id", "shipping_address"
    changes = compare_snapshots(
        table.read(version=1), table.read(), [key], value_columns
    )
    return changes.select(key, "new.*", col("change_kind").alias("outcome"))


def orders_change_feed_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active orders after applying CDC inserts, updates and deletes in log order."""
    lake = Lakehouse.scratch(spark)
    views = Views(spark, data_dir)
    table = lake["silver.order_replica"]
    seed_orders(table, views.latest_orders)
    apply_changes(table, lake["quarantine.order_changes"], views.raw("topic_messages"))
    return read_active_orders(table)


def orders_month_reprocess(
    spark: SparkSession,
    data_dir: str,
    month: date | None = None,
    batch_start: str = BATCH_START,
) -> DataFrame:
    """Return the orders loaded before ``batch_start``, with one month (the last by default) rebuilt from all rows."""
    table = Lakehouse.scratch(spark)["silver.orders"]

    def select_orders(views: Views, reprocessed: bool) -> DataFrame:
        columns = ["order_id", "order_timestamp", "total_amount", "source_channel"]
        timestamped_orders = views.conformed_orders.filter(
            col("order_timestamp").isNotNull()
        )
        return timestamped_orders.select(
            *columns, lit(reprocessed).alias("reprocessed")
        )

    table.overwrite(
        select_orders(Views(spark, data_dir, before=batch_start), reprocessed=False)
    )
    month = month or date.fromisoformat(batch_start) - timedelta(days=1)
    reprocess_month(
        table, select_orders(Views(spark, data_dir), reprocessed=True), month
    )
    return table.read()


def orders_time_travel(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[str | None] = RUN_CUTOFFS
) -> DataFrame:
    """Upsert orders in one commit per cutoff, then report how each version restated monthly revenue."""
    table = Lakehouse.scratch(spark)["silver.order_states"]
    for load_no, (since, before) in enumerate(pairwise([None, *cutoffs]), 1):
        upsert_orders(
            table,
            Views(spark, data_dir, since, before).raw("order_extracts"),
            {"load": load_no},
        )
    return revenue_restatements(table, [commit.version for commit in table.history()])


def users_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how each account changed between consecutive full extracts, including deletes."""
    return diff_snapshots(read_table(spark, data_dir, "user_extracts"))


def users_scd_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account history after expiring the current version of each account dropped from the full extracts."""
    history = Lakehouse.scratch(spark)["silver.account_history"]
    users = read_table(spark, data_dir, "user_extracts")
    history.overwrite(account_history(users))
    close_deleted(history, users)
    return history.read()


def users_scd_late_merge(
    spark: SparkSession, data_dir: str, batch_start: str = BATCH_START
) -> DataFrame:
    """Return the account history after merging a later, partly backdated batch, with each version's outcome."""
    history = Lakehouse.scratch(spark)["silver.account_history"]
    prior_extracts, batch = _read_stored_and_batch(
        spark, data_dir, "user_extracts", batch_start
    )
    history.overwrite(account_history(prior_extracts))
    merge_account_changes(history, prior_extracts, batch)
    return classify_history_changes(history.read(version=1), history.read())

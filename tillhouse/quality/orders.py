"""Order validation rules and reconciliation of order totals with line items."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, size, when

from tillhouse.cleanse.orders import CHANNELS, source_channel
from tillhouse.functions.numbers import MONEY_TOTAL_TYPE, sum_money, coalesce_zero
from tillhouse.functions.rows import matching_condition_names
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Table


def order_rules() -> dict[str, Column]:
    """Return the order validation rules as a mapping from rule name to failure condition."""
    channel = source_channel("source")
    return {
        "amount_missing": col("total_amount").isNull(),
        "amount_negative": col("total_amount") < 0,
        "source_invalid": ~channel.isin(*CHANNELS),
        "store_missing": (channel == "pos") & col("store_id").isNull(),
        "time_missing": col("created_at").isNull(),
        "user_missing": (channel == "web") & col("user_id").isNull(),
    }


def split_by_rules(
    df: DataFrame,
    rules: Mapping[str, Column],
    accepted_table: Table,
    quarantine_table: Table,
) -> None:
    """Write valid rows unchanged to ``accepted_table`` and the rest, with ``failed_rules``, to ``quarantine_table``."""
    checked_df = materialize(
        df.withColumn("failed_rules", matching_condition_names(rules))
    )
    is_valid = size("failed_rules") == 0
    quarantine_table.overwrite(checked_df.filter(~is_valid))
    accepted_table.overwrite(checked_df.filter(is_valid).drop("failed_rules"))


def find_unreconciled_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders with missing or incomplete lines, or a missing or mismatched total, each with its ``finding``."""
    line_amount = col("quantity") * col("price")
    line_totals = items.groupBy("order_id").agg(
        count("*").alias("lines"),
        count(line_amount).alias("priced"),
        sum_money(line_amount).alias("summed"),
    )
    difference = (col("total_amount") - coalesce_zero("summed")).cast(MONEY_TOTAL_TYPE)
    finding = (
        when(col("lines").isNull(), "no_lines")
        .when(col("total_amount").isNull(), "no_total")
        .when(col("priced") < col("lines"), "incomplete_lines")
        .when(difference != 0, "mismatch")
    )
    comparison_df = orders.join(line_totals, "order_id", "left").select(
        "order_id",
        "total_amount",
        coalesce_zero("lines").alias("line_count"),
        coalesce_zero("summed").alias("lines_total"),
        difference.alias("difference"),
        finding.alias("finding"),
    )
    return comparison_df.filter(col("finding").isNotNull())

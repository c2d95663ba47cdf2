"""The customer, product, store and date dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    dayofmonth,
    explode,
    extract,
    lit,
    month,
    quarter,
    sequence,
    weekday,
    weekofyear,
    year,
)

from tillhouse.cleanse.customers import (
    PROFILE_ATTRIBUTES,
    RECORD_KEY,
    survivorship_candidate,
)
from tillhouse.functions.times import date_key, utc_date
from tillhouse.identity.graph import MASTER_ID_COLUMN
from tillhouse.operators.history import build_scd2_versions
from tillhouse.operators.joins import lookup
from tillhouse.operators.surrogates import assign_surrogate_keys
from tillhouse.operators.timeline import Timeline
from tillhouse.storage.merge import merge, when_changed
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Watermarks, Table

VERSION_KEY = (MASTER_ID_COLUMN, "effective_date")


def build_customer_history(records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each master id, with a new version whenever its merged profile changes."""
    records = materialize(
        records.select(
            MASTER_ID_COLUMN,
            *RECORD_KEY,
            "changed_at",
            *PROFILE_ATTRIBUTES,
            "created_date",
        )
    )
    timeline = Timeline.of([MASTER_ID_COLUMN], records)
    candidate_aggs = [
        F.max(survivorship_candidate(name)).alias(name) for name in PROFILE_ATTRIBUTES
    ]
    if timeline.hot is None:
        # Without skewed keys, one repartition serves every step and avoids shuffling the much wider candidate structs.
        changes = (
            records.repartition(MASTER_ID_COLUMN)
            .groupBy(MASTER_ID_COLUMN, "changed_at")
            .agg(*candidate_aggs)
        )
    else:
        changes = materialize(
            records.groupBy(MASTER_ID_COLUMN, "changed_at").agg(*candidate_aggs)
        )
    best_candidates = timeline.running(
        changes, "changed_at", dict.fromkeys(PROFILE_ATTRIBUTES, F.max)
    )
    profiles = best_candidates.select(
        MASTER_ID_COLUMN,
        "changed_at",
        *(col(name).value.alias(name) for name in PROFILE_ATTRIBUTES),
    )
    history = lookup(
        build_scd2_versions(profiles, timeline, "changed_at", PROFILE_ATTRIBUTES),
        sign_ups(records),
        MASTER_ID_COLUMN,
    )
    return history.select(
        MASTER_ID_COLUMN,
        *PROFILE_ATTRIBUTES,
        "created_date",
        "is_current",
        "effective_date",
        "end_date",
    )


def sign_ups(records: DataFrame) -> DataFrame:
    """Return the earliest account ``created_date`` for each master id."""
    return records.groupBy(MASTER_ID_COLUMN).agg(
        F.min("created_date").alias("created_date")
    )


def load_users(
    dimension: Table,
    records: DataFrame,
    master_ids: DataFrame | None = None,
    watermarks: Watermarks | None = None,
) -> None:
    """Rebuild the history of ``master_ids`` (all by default) from all of their ``records`` and merge it into the dimension.

    Changed versions are expired, new ones inserted and those of retired master ids deleted. Unchanged rows
    keep their surrogate key and their ``last_updated``.
    """
    versions = build_customer_history(records)
    existing_df = dimension.read() if dimension.exists else None
    if master_ids is None and existing_df is not None:
        master_ids = existing_df.select(MASTER_ID_COLUMN).distinct()
    keyed_df = assign_surrogate_keys(
        versions, VERSION_KEY, "user_key", existing_df
    ).withColumn("last_updated", current_timestamp())
    update_condition = when_changed(versions.columns)
    merge(
        dimension,
        keyed_df,
        VERSION_KEY,
        update=update_condition,
        scope=master_ids,
        marks=watermarks,
    )


def load_products(
    dimension: Table, products: DataFrame, watermarks: Watermarks | None = None
) -> None:
    """Upsert products into the dimension (SCD Type 1). Surrogate keys never change."""
    _load_scd_type_1(dimension, products, "product_id", "product_key", watermarks)


def load_stores(
    dimension: Table, stores: DataFrame, watermarks: Watermarks | None = None
) -> None:
    """Upsert stores into the dimension (SCD Type 1). Surrogate keys never change."""
    _load_scd_type_1(dimension, stores, "store_id", "store_key", watermarks)


def _load_scd_type_1(
    dimension: Table,
    source_df: DataFrame,
    natural_key: str,
    surrogate_key: str,
    watermarks: Watermarks | None,
) -> None:
    keyed_df = assign_surrogate_keys(
        source_df.drop("updated_at"),
        [natural_key],
        surrogate_key,
        dimension.read() if dimension.exists else None,
    )
    merge(dimension, keyed_df, [natural_key], marks=watermarks)


def date_dimension(orders: DataFrame) -> DataFrame:
    """Build the date dimension, with one row per day from the first to the last ``order_timestamp``."""
    bounds = orders.agg(
        F.min("order_timestamp").alias("first"), F.max("order_timestamp").alias("last")
    )
    days = bounds.select(
        explode(sequence(utc_date("first"), utc_date("last"))).alias("calendar_date")
    )
    day = col("calendar_date")
    weekday_no = weekday(day) + 1
    return days.select(
        date_key(day).alias("date_key"),
        day,
        year(day).alias("year_no"),
        quarter(day).alias("quarter_no"),
        month(day).alias("month_no"),
        dayofmonth(day).alias("day_no"),
        extract(lit("YEAROFWEEK"), day).alias("iso_year"),
        weekofyear(day).alias("iso_week"),
        weekday_no.alias("weekday_no"),
        (weekday_no >= 6).alias("is_weekend"),
    )

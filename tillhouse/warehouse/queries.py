"""Queries that build the star schema from a directory of raw tables and return each table as stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.cleanse.products import current_products
from tillhouse.functions.times import timestamp_literal
from tillhouse.plans.dates import BATCH_START
from tillhouse.plans.gold import read_dimensions
from tillhouse.plans.jobs import build_from_folder
from tillhouse.plans.views import Views
from tillhouse.sources.tables import read_table
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.merge import insert_new
from tillhouse.warehouse.dimensions import (
    date_dimension,
    load_products,
    load_stores,
    load_users,
)
from tillhouse.warehouse.facts import EVENT_FACT_COLUMNS, with_natural_keys


def gold_dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer dimension, with a version for every profile change."""
    dimension = Lakehouse.scratch(spark)["gold.dim_users"]
    load_users(dimension, Views(spark, data_dir).customer_sightings)
    return dimension.read()


def gold_dim_products(
    spark: SparkSession, data_dir: str, batch_start: str = BATCH_START
) -> DataFrame:
    """Build the product dimension in two loads: the updates before ``batch_start``, then the full catalog."""
    dimension = Lakehouse.scratch(spark)["gold.dim_products"]
    catalog = read_table(spark, data_dir, "product_catalog")
    for batch_df in (
        catalog.filter(col("updated_at") < timestamp_literal(batch_start)),
        catalog,
    ):
        load_products(dimension, current_products(batch_df))
    return dimension.read()


def gold_dim_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension, with each store's latest name and city."""
    dimension = Lakehouse.scratch(spark)["gold.dim_stores"]
    load_stores(dimension, Views(spark, data_dir).stores)
    return dimension.read()


def gold_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, from the first order date to the last."""
    dimension = Lakehouse.scratch(spark)["gold.dim_date"]
    dimension.overwrite(date_dimension(Views(spark, data_dir).conformed_orders))
    return dimension.read()


def gold_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table and return it with the natural keys of the referenced dimension rows."""
    lakehouse = build_from_folder(
        Lakehouse.scratch(spark), data_dir, "gold.fact_orders"
    )
    return with_natural_keys(
        lakehouse["gold.fact_orders"].read(), *read_dimensions(lakehouse)
    )


def gold_fact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event fact table: one row per event, with its customer's master id."""
    facts = Lakehouse.scratch(spark)["gold.fact_events"]
    insert_new(facts, Views(spark, data_dir).event_facts, ["event_id"])
    return facts.read().select(*EVENT_FACT_COLUMNS)

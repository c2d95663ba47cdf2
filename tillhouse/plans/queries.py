"""End-to-end lakehouse runs over a folder of raw tables. Each returns a report built from the stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from tillhouse.analytics.sales import aggregate_channel_sales
from tillhouse.cleanse.customers import PROFILE_ATTRIBUTES
from tillhouse.cleanse.orders import LINE_KEY
from tillhouse.functions.numbers import sum_money, coalesce_zero
from tillhouse.functions.times import utc_month
from tillhouse.identity.graph import DOCUMENT_ID, MASTER_ID_COLUMN
from tillhouse.identity.identifiers import SHARING_LIMIT
from tillhouse.operators.evolution import union_all
from tillhouse.operators.joins import lookup
from tillhouse.plans.dates import BATCH_START, RUN_CUTOFFS
from tillhouse.plans.gold import read_dimensions
from tillhouse.plans.jobs import build_from_folder, run_jobs
from tillhouse.plans.run import Run
from tillhouse.plans.views import Views
from tillhouse.sources.schemas import ARRIVAL_TIME_COLUMNS
from tillhouse.sources.tables import parquet_source, read_table
from tillhouse.storage.catalog import LAYERS, create_layers, publish
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.scratch import materialize
from tillhouse.warehouse.facts import DIMENSION_KEYS, with_natural_keys


def lakehouse_setup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke-test the catalog by creating the layers, writing a partitioned table and reading it back by name."""
    lake = Lakehouse.scratch(spark)
    prefix = lake.folder.root.rsplit("/", 1)[-1] + "_"
    create_layers(lake, prefix)
    users = read_table(spark, data_dir, "user_extracts").select(
        "user_id", "name", "extracted_at"
    )
    lake["bronze.setup_check"].overwrite(users.toDF("id", "name", "event_ts"))
    monthly_stats = materialize(
        spark.table(publish(lake, "bronze.setup_check", prefix))
        .groupBy(utc_month("event_ts").alias("event_month"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("id_count"),
            count("name").alias("named_rows"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )
    for layer in LAYERS:
        spark.sql(f"DROP DATABASE {prefix}{layer} CASCADE")
    return monthly_stats


def lakehouse_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every layer from the sources, resuming once after Silver, and report monthly revenue by channel."""
    lake = Lakehouse.scratch(spark)
    run = Run(1, parquet_source(spark, data_dir))
    run_jobs(
        lake,
        run,
        [
            "silver.users_cleansed",
            "silver.orders_unified",
            "silver.stores",
            "silver.events",
        ],
    )
    resumed_lake = Lakehouse(spark, lake.folder.root)
    run_jobs(resumed_lake, run, ["gold.dim_date", "gold.user_risk_scores"])

    customers = (
        resumed_lake["gold.dim_users"].read().select("user_key", MASTER_ID_COLUMN)
    )
    facts = lookup(resumed_lake["gold.fact_orders"].read(), customers, "user_key")
    return aggregate_channel_sales(
        facts, utc_month("order_timestamp").alias("order_month")
    )


def lakehouse_incremental_run(
    spark: SparkSession, data_dir: str, batch_start: str = BATCH_START
) -> DataFrame:
    """Build the order facts, merge rows arriving at or after ``batch_start``, and report daily sales by channel."""
    lake = Lakehouse.scratch(spark)
    initial_run = Run(1, Views(spark, data_dir, before=batch_start).raw)
    incremental_run = Run(
        2, Views(spark, data_dir, since=batch_start).raw, tables=ARRIVAL_TIME_COLUMNS
    )
    for run in (initial_run, incremental_run):
        run_jobs(lake, run, ["gold.fact_orders"])

    customers = lake["silver.orders_unified"].read().select(*LINE_KEY, MASTER_ID_COLUMN)
    facts = lake["gold.fact_orders"].read().join(customers, list(LINE_KEY), "left")
    sales = aggregate_channel_sales(facts, col("order_date_key"))
    return sales.select(
        "order_date_key",
        "source_channel",
        "order_count",
        "line_count",
        "revenue",
        "customer_count",
    )


def lakehouse_change_feed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored order facts after a second run applies CDC inserts, updates and deletes."""
    lake = build_from_folder(Lakehouse.scratch(spark), data_dir, "gold.fact_orders")
    run_jobs(
        lake,
        Run(2, parquet_source(spark, data_dir), tables=["topic_messages"]),
        ["gold.fact_orders"],
    )
    facts = with_natural_keys(lake["gold.fact_orders"].read(), *read_dimensions(lake))
    return facts.drop(*DIMENSION_KEYS, "ingestion_timestamp")


def lakehouse_late_documents_run(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[str | None] = RUN_CUTOFFS
) -> DataFrame:
    """Report the fact table's orders after each run, flagging documents that arrived behind the high-water mark."""
    lake, reports = Lakehouse.scratch(spark), []
    watermark_columns = ARRIVAL_TIME_COLUMNS | {"marketplace_orders": "order_time"}
    for run_no, cutoff in enumerate(cutoffs, 1):
        run = Run(
            run_no,
            Views(spark, data_dir, before=cutoff).raw,
            incremental=watermark_columns,
        )
        run_jobs(lake, run, ["gold.fact_orders"])
        lines_by_order = (
            lake["gold.fact_orders"]
            .read()
            .groupBy("order_id", "order_timestamp", "source_channel")
        )
        orders = lines_by_order.agg(
            count("*").alias("line_count"), sum_money("total_amount").alias("revenue")
        )
        orders = orders.join(
            lake["silver.orders"].read().select("order_id", "doc_id"), "order_id"
        )
        reports.append(orders.select(lit(run_no).alias("run_no"), "*"))

    is_late = col("mark_used").isNotNull() & ~(
        col("order_time") > col("mark_used")
    ).eqNullSafe(True)
    documents = (
        lake["bronze.marketplace_orders"]
        .read()
        .select("doc_id", is_late.alias("is_late"))
    )
    report = lookup(union_all(reports), documents, "doc_id").fillna({"is_late": False})
    return report.select(*reports[0].columns, "is_late")


def lakehouse_trusted_identity_run(
    spark: SparkSession, data_dir: str, sharing_limit: int = SHARING_LIMIT
) -> DataFrame:
    """Return the customer dimension built with trust-based identity resolution, with order counts per version."""
    run = Run(1, by_trust=True, sharing_limit=sharing_limit)
    lake = build_from_folder(
        Lakehouse.scratch(spark),
        data_dir,
        "silver.users_cleansed",
        "gold.fact_orders",
        run=run,
    )

    id_type = col("identifier_type")
    id_value = col("identifier_value")
    min_account_ref = F.min(when(id_type == "user_id", id_value).cast("bigint")).cast(
        "string"
    )
    min_document_ref = concat(
        lit("doc:"), F.min(when(id_type == DOCUMENT_ID, id_value))
    )
    customers = lake["silver.identity_graph"].read().groupBy(MASTER_ID_COLUMN)
    customers = customers.agg(
        coalesce(min_account_ref, min_document_ref).alias("customer_ref"),
        count_if(id_type == "user_id").alias("account_count"),
    )
    order_counts = (
        lake["gold.fact_orders"]
        .read()
        .groupBy("user_key")
        .agg(count_distinct("order_id").alias("orders"))
    )
    versions = lookup(lake["gold.dim_users"].read(), customers, MASTER_ID_COLUMN).join(
        order_counts, "user_key", "left"
    )
    count_columns = ("account_count", coalesce_zero("orders").alias("order_count"))
    return versions.select(
        "customer_ref",
        MASTER_ID_COLUMN,
        *PROFILE_ATTRIBUTES,
        "is_current",
        "effective_date",
        "end_date",
        *count_columns,
    )

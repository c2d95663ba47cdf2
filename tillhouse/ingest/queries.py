"""Bronze ingestion queries over a directory of raw tables. Each returns the resulting Bronze table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.ingest.extracts import backfill_missing_rows, ingest_increment
from tillhouse.plans.dates import RUN_CUTOFFS
from tillhouse.plans.jobs import run_jobs
from tillhouse.plans.run import Run
from tillhouse.plans.views import Views
from tillhouse.sources.tables import parquet_source
from tillhouse.storage.lakehouse import Lakehouse


def bronze_table_ingest(
    spark: SparkSession, data_dir: str, run_ids: Sequence[int] = (1, 1, 2)
) -> DataFrame:
    """Copy orders, users and order items to Bronze once per distinct run id, and return the Bronze orders."""
    lake = Lakehouse.scratch(spark)
    source = parquet_source(spark, data_dir)
    for run_id in run_ids:
        run_jobs(
            lake,
            Run(run_id, source),
            ["bronze.order_extracts", "bronze.user_extracts", "bronze.order_items"],
        )
    return lake["bronze.order_extracts"].read()


def bronze_marketplace_ingest(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[str | None] = RUN_CUTOFFS
) -> DataFrame:
    """Incrementally load marketplace documents by order time at each cutoff, then backfill late arrivals."""
    bronze = Lakehouse.scratch(spark)["bronze.marketplace_orders"]
    for run_id, cutoff in enumerate(cutoffs, 1):
        ingest_increment(
            Views(spark, data_dir, before=cutoff).raw("marketplace_orders"),
            bronze,
            run_id,
            "order_time",
        )
    backfill_missing_rows(
        Views(spark, data_dir).raw("marketplace_orders"),
        bronze,
        len(cutoffs) + 1,
        "order_time",
        ["doc_id"],
    )
    return bronze.read().drop("mark_used").withColumnRenamed("run_id", "run_no")


def bronze_incremental_extract(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[str | None] = RUN_CUTOFFS
) -> DataFrame:
    """Extract new and updated orders from the source snapshot at each cutoff, using a high-water mark."""
    bronze = Lakehouse.scratch(spark)["bronze.order_extracts"]
    for run_id, cutoff in enumerate(cutoffs, 1):
        ingest_increment(
            Views(spark, data_dir, before=cutoff).latest_orders,
            bronze,
            run_id,
            "last_updated_at",
        )
    return (
        bronze.read()
        .withColumnRenamed("run_id", "run_no")
        .select(
            "run_no",
            "order_id",
            "user_id",
            "source",
            "created_at",
            "total_amount",
            "last_updated_at",
            "mark_used",
        )
    )

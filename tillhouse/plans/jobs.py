"""Batch job definitions and their dependencies. A scheduler calls ``run_jobs``, for example hourly."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql.functions import col, lit

from tillhouse.ingest.extracts import FULL_LOAD_KEY, ingest_increment, ingest_table
from tillhouse.ingest.files import as_source_rows
from tillhouse.maintenance.change_feed import CHANGES_TOPIC
from tillhouse.plans import gold, silver
from tillhouse.plans.run import IncrementalInputs, Run
from tillhouse.privacy.register import admitted
from tillhouse.sources.schemas import FILE_FEEDS, schema_of
from tillhouse.sources.tables import table_path
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.scratch import intermediates
from tillhouse.storage.table import Table

log = logging.getLogger(__name__)

# Maps each Bronze table to its source table.
BRONZE_SOURCES = {
    "bronze.user_extracts": "user_extracts",
    "bronze.marketplace_orders": "marketplace_orders",
    "bronze.order_extracts": "order_extracts",
    "bronze.order_items": "order_items",
    "bronze.product_catalog": "product_catalog",
    "bronze.store_directory": "store_directory",
    "bronze.events": "bronze_events",
    "bronze.inventory_snapshots": "inventory_snapshots",
    "bronze.order_reviews": "order_reviews",
    "bronze.order_changes": "topic_messages",
}
# Keys of the append-only sources, used by incremental loads to detect late-arriving rows.
SOURCE_KEYS = {
    "marketplace_orders": ("doc_id",),
    "topic_messages": ("kafka_partition", "kafka_offset"),
}


class Job(NamedTuple):
    """A job's action and the names of its upstream jobs."""

    action: Callable[[Lakehouse, Run], None]
    needs: tuple[str, ...] = ()


def _ingest(table: str, lake: Lakehouse, run: Run) -> None:
    """Append rows from the source table and newly landed files to Bronze, unchanged except for erased customers."""
    source_name = BRONZE_SOURCES[table]
    bronze = lake[table]
    if run.loads(source_name):
        df = admitted(lake, table, run.source(source_name))
        if source_name == "topic_messages":
            df = df.filter(col("topic") == CHANGES_TOPIC)
        if source_name in run.incremental:
            ingest_increment(
                df,
                bronze,
                run.run_id,
                run.incremental[source_name],
                run.overlap,
                SOURCE_KEYS.get(source_name, ()),
            )
        else:
            ingest_table(df, bronze, run.run_id, full=source_name not in run.partial)
    bronze.create(schema_of(source_name))
    for feed in FILE_FEEDS:
        if (
            FILE_FEEDS[feed].table == source_name
            and lake[f"bronze.{feed}_files"].partitions
        ):
            _append_landed_records(lake, feed, bronze)


def _append_landed_records(lake: Lakehouse, feed: str, bronze: Table) -> None:
    landing_table = lake[f"bronze.{feed}_files"]
    id_column = FILE_FEEDS[feed].id_column
    inputs = IncrementalInputs(bronze, landing_table)
    if not inputs.pending:
        return
    records = inputs.changes(landing_table)
    if id_column:
        missing_id_records = records.filter(col(id_column).isNull()).withColumn(
            "problem", lit("id_missing")
        )
        lake[f"quarantine.{feed}_records"].append(missing_id_records, inputs.marks)
    bronze.append(
        as_source_rows(records, FILE_FEEDS[feed], bronze.read()), inputs.marks
    )


# Each job is named after its target table and must be listed after its dependencies.
JOBS = {
    **{table: Job(partial(_ingest, table)) for table in BRONZE_SOURCES},
    "silver.customer_records": Job(
        silver.cleanse_records, ("bronze.user_extracts", "bronze.marketplace_orders")
    ),
    "silver.identity_graph": Job(
        silver.resolve_identities, ("silver.customer_records",)
    ),
    "silver.users_cleansed": Job(silver.refresh_profiles, ("silver.identity_graph",)),
    "silver.account_history": Job(silver.track_accounts, ("bronze.user_extracts",)),
    "silver.products": Job(silver.refresh_products, ("bronze.product_catalog",)),
    "silver.stores": Job(silver.refresh_stores, ("bronze.store_directory",)),
    "silver.order_replica": Job(silver.follow_order_changes, ("bronze.order_changes",)),
    "silver.orders": Job(
        silver.conform_new_orders,
        ("bronze.order_extracts", "silver.order_replica", "silver.identity_graph"),
    ),
    "silver.orders_unified": Job(
        silver.unify_orders, ("silver.orders", "bronze.order_items", "silver.products")
    ),
    "silver.events": Job(silver.cleanse_new_events, ("bronze.events",)),
    "silver.inventory_snapshots": Job(
        silver.validate_stock_counts, ("bronze.inventory_snapshots",)
    ),
    "gold.dim_users": Job(gold.build_user_dimension, ("silver.identity_graph",)),
    "gold.dim_products": Job(gold.build_product_dimension, ("silver.products",)),
    "gold.dim_stores": Job(gold.build_store_dimension, ("silver.stores",)),
    "gold.dim_date": Job(gold.build_date_dimension, ("silver.orders",)),
    "gold.fact_orders": Job(
        gold.build_order_facts, ("silver.orders_unified", *gold.DIMENSIONS)
    ),
    "gold.fact_events": Job(
        gold.build_event_facts, ("silver.events", "silver.identity_graph")
    ),
    "gold.user_risk_scores": Job(
        gold.score_customers, ("gold.fact_orders", "gold.fact_events")
    ),
    "gold.review_queue": Job(
        gold.queue_risky_orders, ("gold.fact_orders", "bronze.order_reviews")
    ),
    "gold.monthly_risk_scores": Job(
        gold.refit_risk_weights, ("gold.fact_orders", "bronze.order_reviews")
    ),
    "gold.risk_models": Job(
        gold.train_fraud_model,
        ("gold.fact_orders", "gold.fact_events", "bronze.order_reviews"),
    ),
    "gold.scored_orders": Job(gold.apply_fraud_model, ("gold.risk_models",)),
    "gold.stock_losses": Job(
        gold.measure_stock_losses,
        ("silver.inventory_snapshots", "silver.orders_unified"),
    ),
    "gold.sales_summary": Job(
        gold.summarize_sales, ("silver.orders_unified", "gold.dim_products")
    ),
    "gold.customer_360": Job(
        gold.profile_customers,
        ("silver.users_cleansed", "silver.orders", "gold.fact_events"),
    ),
}


def resolve_dependencies(
    names: Iterable[str], jobs: Mapping[str, Job] = JOBS
) -> list[str]:
    """Return the named jobs and their transitive dependencies in topological order."""
    required = set(names)
    if unknown := required - jobs.keys():
        raise ValueError(f"unknown jobs: {', '.join(sorted(unknown))}")
    for name in reversed(list(jobs)):
        if name in required:
            required.update(jobs[name].needs)
    return [name for name in jobs if name in required]


def run_jobs(
    lake: Lakehouse,
    run: Run,
    names: Iterable[str] | None = None,
    jobs: Mapping[str, Job] = JOBS,
) -> list[str]:
    """Run the named jobs (all by default) after their dependencies, and return the names of the jobs executed.

    Jobs already completed for this run ID are skipped. Independent jobs run concurrently. If a job fails, its
    downstream jobs don't start, the remaining jobs continue, and its error is raised at the end.
    """
    futures: dict[str, Future] = {}

    def run_job(name: str) -> bool:
        for dependency in jobs[name].needs:
            futures[dependency].result()
        done_marker = f"runs/{run.run_id}/{name}.done"
        if lake.folder.exists(done_marker):
            return False
        log.info("run %s: starting %s", run.run_id, name)
        lake.spark.sparkContext.setJobDescription(f"run {run.run_id}: {name}")
        with intermediates():
            jobs[name].action(lake, run)
        lake.folder.publish_text(done_marker, "")
        return True

    with ThreadPoolExecutor(len(jobs)) as pool:
        for name in resolve_dependencies(jobs if names is None else names, jobs):
            futures[name] = pool.submit(
                inheritable_thread_target(lake.spark)(run_job), name
            )
    return [name for name, future in futures.items() if future.result()]


def build_from_folder(
    lake: Lakehouse, data_dir: str, *names: str, run: Run = Run(run_id=1)
) -> Lakehouse:
    """Run jobs on an empty lakehouse, attaching the raw tables in ``data_dir`` as Bronze without copying them."""
    required = resolve_dependencies(names)
    for table in BRONZE_SOURCES.keys() & set(required) - {"bronze.order_changes"}:
        source_name = BRONZE_SOURCES[table]
        lake[table].attach(
            table_path(data_dir, source_name),
            schema_of(source_name),
            {FULL_LOAD_KEY: 1},
        )
    run_jobs(lake, run, required)
    return lake

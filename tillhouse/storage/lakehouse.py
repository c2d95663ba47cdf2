"""Lakehouse table registry and per-table partition layouts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tillhouse.session import apply_runtime_defaults
from tillhouse.storage.folder import Folder
from tillhouse.storage.layout import Layout, days, months, values
from tillhouse.storage.scratch import create_scratch_dir
from tillhouse.storage.table import Table

# Tables not listed here are unpartitioned.
LAYOUTS: dict[str, Layout] = {
    "bronze.events": (days("ingestion_timestamp"), values("event_type")),
    "bronze.setup_check": (months("event_ts"),),
    "silver.inventory_snapshots": (months("snapshot_time"),),
    "silver.order_replica": (months("created_at"),),
    "silver.order_states": (months("created_at"),),
    "silver.orders": (months("order_timestamp"),),
    "silver.orders_unified": (days("order_timestamp"),),
    "gold.dim_users": (months("last_updated"),),
    "gold.fact_events": (days("event_timestamp"),),
    "gold.fact_orders": (months("order_timestamp"), values("source_channel")),
    "gold.monthly_risk_scores": (values("order_month"),),
    "gold.monthly_risk_weights": (values("order_month"),),
    "gold.user_risk_scores": (values("run_date"),),
    "live.event_counts": (days("window_start"),),
    "live.first_seen_orders": (days("created_at"),),
    "live.order_states": (months("created_at"),),
    "live.store_sales": (days("created_at"),),
    "live.user_activity": (days("event_timestamp"),),
    "live.velocity_alerts": (days("window_start"),),
    "live.velocity_counts": (days("window_start"),),
}


class Lakehouse:
    """Tables named ``layer.table`` under one root directory. ``layouts`` extends or overrides ``LAYOUTS``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layouts: Mapping[str, Layout] | None = None,
    ):
        apply_runtime_defaults(spark)
        self.spark = spark
        self.folder = Folder(spark, root)
        self._layouts = LAYOUTS | dict(layouts or {})
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(
        cls, spark: SparkSession, layouts: Mapping[str, Layout] | None = None
    ) -> Lakehouse:
        """Create an empty lakehouse in the shared checkpoint directory. It is deleted on application exit."""
        return cls(spark, create_scratch_dir(spark), layouts)

    def __getitem__(self, name: str) -> Table:
        if name not in self._tables:
            path = self.folder.locate(name.replace(".", "/"))
            self._tables.setdefault(
                name, Table(self.spark, path, self._layouts.get(name, ()), name)
            )
        return self._tables[name]

    def table_names(self) -> list[str]:
        """Return the names of the tables that have been written."""
        return [
            ".".join(name.split("/")[:2]) for name in self.folder.names("*/*/commits")
        ]

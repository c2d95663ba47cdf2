"""Near-real-time stock levels: the latest snapshot per store and product, minus the units sold since."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.cleanse.orders import latest_orders
from tillhouse.functions.numbers import coalesce_zero
from tillhouse.functions.times import utc_date
from tillhouse.inventory.stock import STORE_PRODUCT_KEY, get_valid_counts
from tillhouse.maintenance.orders import (
    current_items,
    orders_with_changed_items,
    upsert_orders,
)
from tillhouse.operators.evolution import union_all
from tillhouse.operators.joins import among, broadcast_if_small, build_key_set, lookup
from tillhouse.operators.ranking import latest_by_key
from tillhouse.storage.merge import merge
from tillhouse.storage.scratch import materialize_with_metrics
from tillhouse.storage.table import Watermarks, Table
from tillhouse.streaming.runs import StreamRun

SNAPSHOT_SORT_COLUMNS = ("snapshot_time", "received_at", "stock_qty")
ORDER_STATE_COLUMNS = ("order_id", "store_id", "created_at", "extracted_at")
SALE_KEY = ("order_id", *STORE_PRODUCT_KEY, "created_at")
SALES_SCHEMA = "order_id bigint, store_id string, product_id string, created_at timestamp, sold bigint"
STOCK_LEVELS_SCHEMA = """
    store_id string, product_id string, snapshot_time timestamp, stock_qty int, sold_since bigint,
    estimated_qty bigint, received_at timestamp"""


@dataclass(frozen=True)
class StockLevelTracker:
    """Incrementally updates ``levels`` from each micro-batch.

    ``orders`` stores each order's state, and ``items`` is the Bronze table of order items. ``sales`` is a ledger,
    partitioned by time, in which a correction is appended as a delta to the order's previously recorded quantity.
    """

    levels: Table
    orders: Table
    sales: Table
    items: Table

    def start(
        self, snapshots: DataFrame, extracts: DataFrame, config: StreamRun
    ) -> StreamingQuery:
        """Start the query over the stock snapshot and order extract streams. Both may arrive out of order."""
        extracts = extracts.select(*ORDER_STATE_COLUMNS)
        self.levels.create(StructType.fromDDL(STOCK_LEVELS_SCHEMA))
        self.sales.create(StructType.fromDDL(SALES_SCHEMA))
        self.orders.create(extracts.schema)
        return config.each_joint_batch(
            {"snapshots": snapshots, "extracts": extracts}, self._update
        )

    def _update(self, batches: dict[str, DataFrame], watermarks: Watermarks) -> None:
        if not self.sales.reached(watermarks):
            self.sales.append(
                self._bookings(batches["extracts"]),
                {**watermarks, self.items.name: self.items.head.version},
            )
        upsert_orders(self.orders, batches["extracts"], watermarks)
        if not self.levels.reached(watermarks):
            sales_deltas = self.sales.changes_since(
                self.levels.head.marks.get(self.sales.name, 0)
            )
            levels = self._changed_levels(batches["snapshots"], sales_deltas)
            merge(
                self.levels,
                levels,
                STORE_PRODUCT_KEY,
                marks={**watermarks, self.sales.name: self.sales.head.version},
            )

    def _bookings(self, extracts: DataFrame) -> DataFrame:
        """Compute the sales ledger deltas for the orders in the batch and for those whose items have changed."""
        affected_orders = extracts.select("order_id")
        last_items_version = self.sales.head.marks.get(self.items.name)
        if last_items_version and last_items_version < self.items.head.version:
            affected_orders = affected_orders.union(
                orders_with_changed_items(self.items, last_items_version)
            )
        order_ids = build_key_set(affected_orders, "order_id")
        order_states = latest_orders(
            among(self.orders.read(), order_ids).unionByName(extracts)
        )
        lines = lookup(
            among(current_items(self.items), order_ids),
            order_states,
            "order_id",
            "inner",
        )
        reversals = among(self.sales.read(), order_ids).select(
            *SALE_KEY, (-col("sold")).alias("sold")
        )
        ledger_entries = reversals.union(lines.select(*SALE_KEY, "quantity").dropna())
        return (
            ledger_entries.groupBy(*SALE_KEY)
            .agg(F.sum("sold").alias("sold"))
            .filter("sold != 0")
        )

    def _changed_levels(
        self, snapshots: DataFrame, sales_deltas: DataFrame
    ) -> DataFrame:
        """Compute the stock level of each store and product with new ledger entries or a new snapshot.

        Only those with a new snapshot need the sales history, and only back to that snapshot.
        """
        valid_snapshots = get_valid_counts(snapshots).select(
            *STORE_PRODUCT_KEY, *SNAPSHOT_SORT_COLUMNS
        )
        existing_levels = among(
            self.levels.read(),
            build_key_set(
                sales_deltas.select(*STORE_PRODUCT_KEY).union(
                    snapshots.select(*STORE_PRODUCT_KEY)
                ),
                *STORE_PRODUCT_KEY,
            ),
        )
        is_new_snapshot = col("sold_since").isNull()
        latest, (start_date,) = materialize_with_metrics(
            latest_by_key(
                union_all([existing_levels, valid_snapshots]),
                STORE_PRODUCT_KEY,
                [*SNAPSHOT_SORT_COLUMNS, "sold_since"],
            ),
            utc_date(F.min(when(is_new_snapshot, col("snapshot_time")))).cast("string"),
        )

        def filter_sales_since_snapshot(
            sales: DataFrame, levels: DataFrame
        ) -> DataFrame:
            joined = lookup(
                sales,
                broadcast_if_small(levels.select(*STORE_PRODUCT_KEY, "snapshot_time")),
                STORE_PRODUCT_KEY,
                "inner",
            )
            return joined.filter(col("created_at") >= col("snapshot_time"))

        sales = filter_sales_since_snapshot(
            sales_deltas, latest.filter(~is_new_snapshot)
        )
        if start_date is not None:
            history = self.sales.read_days(date.fromisoformat(start_date))
            sales = sales.unionByName(
                filter_sales_since_snapshot(history, latest.filter(is_new_snapshot))
            )
        units_sold = coalesce_zero("sold_since") + coalesce_zero("sold")
        totals = latest.join(
            sales.groupBy(*STORE_PRODUCT_KEY).agg(F.sum("sold").alias("sold")),
            list(STORE_PRODUCT_KEY),
            "left",
        )
        return totals.withColumns(
            {"sold_since": units_sold, "estimated_qty": col("stock_qty") - units_sold}
        ).drop("sold")

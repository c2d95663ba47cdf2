"""Streaming fraud scoring with a saved model, updated as orders, corrections and events arrive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.cleanse.events import DELIVERY_ORDER, with_parsed_metadata
from tillhouse.cleanse.orders import conform_orders
from tillhouse.identity.graph import MASTER_ID_COLUMN, assign_master_ids
from tillhouse.identity.upkeep import is_trusted
from tillhouse.operators.evolution import union_all
from tillhouse.operators.sieve import KeyFilter
from tillhouse.risk.features import select_scorable_orders
from tillhouse.risk.models import build_model_inputs, with_probabilities
from tillhouse.storage.merge import merge, when_newer
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Watermarks, Table
from tillhouse.streaming.dedup import filter_new_events, with_delivery_history
from tillhouse.streaming.runs import StreamRun

ARRIVAL_ORDER_COLUMNS = ("received_at", "doc_id")
ORDER_STATE_COLUMNS = (
    "order_id",
    MASTER_ID_COLUMN,
    "order_timestamp",
    "total_amount",
    "shipping_address",
    *ARRIVAL_ORDER_COLUMNS,
)


@dataclass(frozen=True)
class StreamingScorer:
    """Incrementally updates ``scores`` to match batch scoring of all data received so far.

    ``orders`` and ``activity`` store the stream data needed to compute features. Customers come from the identity
    ``graph`` and their sign-up times from ``profiles``. An order's features depend on its customer's whole history, so
    each micro-batch rescores the orders of all affected customers and writes those whose result has changed.
    """

    model: PipelineModel
    graph: Table
    profiles: Table
    orders: Table
    activity: Table
    scores: Table

    def start(
        self,
        extracts: DataFrame,
        documents: DataFrame,
        events: DataFrame,
        config: StreamRun,
    ) -> StreamingQuery:
        """Start the query over the three streams, which must be in arrival order."""
        events = with_parsed_metadata(events).select(
            "event_id", "user_id", "event_timestamp", "ip", *DELIVERY_ORDER
        )
        streams = {
            "extracts": extracts,
            "documents": documents,
            "events": with_delivery_history(events),
        }
        return config.each_joint_batch(streams, self._update)

    def _update(self, batches: dict[str, DataFrame], watermarks: Watermarks) -> None:
        graph = self.graph.read()
        events = assign_master_ids(filter_new_events(batches["events"]), graph, "inner")
        events = materialize(events.select(MASTER_ID_COLUMN, "event_timestamp", "ip"))
        orders = conform_orders(batches["extracts"], batches["documents"])
        orders = materialize(
            assign_master_ids(orders, graph, by_document=is_trusted(self.graph)).select(
                *ORDER_STATE_COLUMNS
            )
        )
        self.activity.append(events, watermarks)
        merge(
            self.orders,
            orders,
            ["order_id"],
            update=when_newer(*ARRIVAL_ORDER_COLUMNS),
            marks=watermarks,
        )

        # Scores are committed last, so even on replay they still reference a corrected order's previous customer.
        previous_scores = (
            [KeyFilter.of(orders.select("order_id")).among(self.scores.read())]
            if self.scores.exists
            else []
        )
        customer_filter = KeyFilter.of_distinct(
            union_all(
                df.select(MASTER_ID_COLUMN) for df in (events, orders, *previous_scores)
            ),
            MASTER_ID_COLUMN,
        )
        affected_orders = materialize(
            select_scorable_orders(customer_filter.among(self.orders.read()))
        )
        inputs = build_model_inputs(
            affected_orders,
            *(
                customer_filter.candidates(table.read())
                for table in (self.profiles, self.activity)
            ),
        )
        scored = with_probabilities(inputs, self.model)
        merge(
            self.scores,
            scored,
            [MASTER_ID_COLUMN, "order_id"],
            scope=customer_filter.keys,
            marks=watermarks,
        )

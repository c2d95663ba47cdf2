"""Streaming job definitions and their target tables.

Each job looks up its input streams in a source by raw table name.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.ingest.files import LandingZone
from tillhouse.privacy.register import admitted
from tillhouse.risk.models import load_model
from tillhouse.sources.schemas import CSV_FEEDS
from tillhouse.sources.tables import Source
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.table import Table
from tillhouse.streaming import events, orders
from tillhouse.streaming.runs import StreamRun
from tillhouse.streaming.scores import StreamingScorer
from tillhouse.streaming.stock import StockLevelTracker

StreamJob = Callable[[Lakehouse, Source, StreamRun], StreamingQuery]


def load_files(
    lake: Lakehouse,
    feed: str,
    folder: str,
    run: StreamRun,
    keep_new_columns: bool = False,
    manifest: DataFrame | None = None,
) -> StreamingQuery:
    """Load a feed's landing folder into ``bronze.<feed>_files`` for the next batch run to process."""
    bronze = lake[f"bronze.{feed}_files"]
    quarantine = lake[f"quarantine.{feed}_files"]
    landing = LandingZone(
        folder, bronze, quarantine, manifest, partial(admitted, lake, bronze.name)
    )
    return (
        landing.load_csv(CSV_FEEDS[feed], run, keep_new_columns)
        if feed in CSV_FEEDS
        else landing.load_events(run)
    )


def land_events(
    lake: Lakehouse, streams: Source, run: StreamRun, broker_time: bool = False
) -> StreamingQuery:
    """Ingest the events topic into Bronze."""
    bronze = lake["bronze.events"]
    quarantine = lake["quarantine.event_messages"]
    apply_erasures = partial(admitted, lake, bronze.name)
    return events.ingest_events(
        streams("topic_messages"), bronze, quarantine, run, apply_erasures, broker_time
    )


def deduplicate_events(
    lake: Lakehouse, streams: Source, run: StreamRun
) -> StreamingQuery:
    """Deduplicate the event stream into ``live.events``."""
    event_stream = admitted(lake, "bronze.events", streams("bronze_events"))
    return events.deduplicate_events(event_stream, lake["live.events"], run)


def count_events(lake: Lakehouse, streams: Source, run: StreamRun) -> StreamingQuery:
    """Count events by type and five-minute window."""
    return events.count_events(streams("bronze_events"), lake["live.event_counts"], run)


def alert_on_velocity(
    lake: Lakehouse, streams: Source, run: StreamRun
) -> StreamingQuery:
    """Raise alerts for users who send events at a bot-like rate."""
    counts = lake["live.velocity_counts"]
    alerts = lake["live.velocity_alerts"]
    return events.alert_on_velocity(streams("bronze_events"), counts, alerts, run)


def enrich_events(lake: Lakehouse, streams: Source, run: StreamRun) -> StreamingQuery:
    """Enrich events with the customer and the product category."""
    graph = lake["silver.identity_graph"]
    products = lake["silver.products"]
    return events.enrich_events(
        streams("bronze_events"), graph, products, lake["live.enriched_events"], run
    )


def upsert_orders(lake: Lakehouse, streams: Source, run: StreamRun) -> StreamingQuery:
    """Upsert the latest extracted state of each order."""
    extracts = admitted(lake, "bronze.order_extracts", streams("order_extracts"))
    return orders.upsert_order_stream(extracts, lake["silver.order_states"], run)


def follow_change_feed(
    lake: Lakehouse, streams: Source, run: StreamRun
) -> StreamingQuery:
    """Apply the CDC stream to the replica of the orders table."""
    replica = lake["silver.order_replica"]
    quarantine = lake["quarantine.order_changes"]
    return orders.apply_cdc_stream(streams("topic_messages"), replica, quarantine, run)


def follow_buyers(lake: Lakehouse, streams: Source, run: StreamRun) -> StreamingQuery:
    """Add marketplace buyers to the identity graph between batch runs."""
    graph = lake["silver.identity_graph"]
    merges = lake["silver.master_merges"]
    return orders.stream_buyers_to_identity_graph(
        streams("marketplace_orders"), graph, merges, run
    )


def flag_bursts(lake: Lakehouse, streams: Source, run: StreamRun) -> StreamingQuery:
    """Flag orders that follow a burst of events."""
    detector = orders.BurstDetector(
        lake["live.first_seen_orders"],
        lake["live.user_activity"],
        lake["live.fraud_flags"],
    )
    return detector.start(streams("order_extracts"), streams("bronze_events"), run)


def track_stock(lake: Lakehouse, streams: Source, run: StreamRun) -> StreamingQuery:
    """Track stock levels as the latest count minus subsequent sales. Order items are read from Bronze."""
    table_names = (
        "live.stock_levels",
        "live.order_states",
        "live.store_sales",
        "bronze.order_items",
    )
    tracker = StockLevelTracker(*(lake[name] for name in table_names))
    return tracker.start(streams("inventory_snapshots"), streams("order_extracts"), run)


def score_orders(
    lake: Lakehouse, streams: Source, run: StreamRun, registry: Table | None = None
) -> StreamingQuery:
    """Continuously update each order's fraud probability using the latest saved model."""
    scorer = StreamingScorer(
        load_model(registry or lake["gold.risk_models"]),
        graph=lake["silver.identity_graph"],
        profiles=lake["silver.users_cleansed"],
        orders=lake["live.customer_orders"],
        activity=lake["live.customer_activity"],
        scores=lake["live.order_scores"],
    )
    extracts = admitted(lake, "bronze.order_extracts", streams("order_extracts"))
    documents = admitted(
        lake, "bronze.marketplace_orders", streams("marketplace_orders")
    )
    return scorer.start(
        extracts,
        documents,
        admitted(lake, "bronze.events", streams("bronze_events")),
        run,
    )


# Like batch jobs, streaming jobs are named after their target tables.
STREAM_JOBS: dict[str, StreamJob] = {
    "bronze.events": land_events,
    "silver.identity_graph": follow_buyers,
    "silver.order_replica": follow_change_feed,
    "silver.order_states": upsert_orders,
    "live.enriched_events": enrich_events,
    "live.event_counts": count_events,
    "live.events": deduplicate_events,
    "live.fraud_flags": flag_bursts,
    "live.order_scores": score_orders,
    "live.stock_levels": track_stock,
    "live.velocity_alerts": alert_on_velocity,
}

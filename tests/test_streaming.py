"""Tests that streaming jobs match batch results, even after a mid-batch failure and restart."""

import json
from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.building import at, raw
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    count_rows_written,
)
from tillhouse.cleanse.customers import cleanse_buyer_records
from tillhouse.cleanse.events import deduplicate_events
from tillhouse.identity.graph import (
    MASTER_ID_COLUMN,
    stitch_identities,
    with_best_identifier,
)
from tillhouse.maintenance.change_feed import read_active_orders, seed_orders
from tillhouse.plans import live
from tillhouse.plans.jobs import build_from_folder
from tillhouse.plans.views import Views
from tillhouse.sources.schemas import ARRIVAL_TIME_COLUMNS
from tillhouse.sources.streams import parquet_stream_source
from tillhouse.storage.folder import Folder
from tillhouse.storage.scratch import CHECKPOINT_DIR_KEY
from tillhouse.streaming.events import (
    KAFKA_POSITION_COLUMNS,
    publish_events,
    read_published,
)
from tillhouse.streaming.runs import StreamRun

NOON = at("2025-01-05 12:00")
MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)


@pytest.fixture
def odd(spark, odd_dir):
    return Views(spark, odd_dir)


@pytest.fixture
def feed(spark, tmp_path, lake, once):
    """Append rows to the raw source tables and run a job until it has processed them."""

    def feed(job, config=once, **inputs):
        for table_name, df in inputs.items():
            df.write.mode("append").parquet(str(tmp_path / "arrivals" / table_name))
        job(
            lake, parquet_stream_source(spark, str(tmp_path / "arrivals")), config
        ).awaitTermination()

    return feed


@pytest.fixture
def feed_with_stop(feed, monkeypatch):
    """Like ``feed``, but inject a failure right after the first commit, then restart the job."""
    publish_text = Folder.publish_text

    def commit_and_fail(folder, name, text):
        publish_text(folder, name, text)
        raise OSError("stopped")

    def feed_with_stop(job, **inputs):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(Folder, "publish_text", commit_and_fail)
            feed(job, **inputs)
        feed(job)

    return feed_with_stop


@pytest.fixture
def replay(odd, feed, feed_with_stop):
    """Replay an edge-case table in two batches split by arrival time, with a restart during the second."""

    def replay(job, table_name, arrival_col):
        is_early = col(arrival_col) < at("2025-01-20")
        feed(job, **{table_name: odd.raw(table_name).filter(is_early)})
        feed_with_stop(job, **{table_name: odd.raw(table_name).filter(~is_early)})

    return replay


@pytest.fixture
def events(spark):
    """Build bronze events for user 7 from (event ID, event time) pairs."""
    offsets = count()

    def events(*id_time_pairs, ingested_at=NOON):
        defaults = {
            "user_id": "7",
            "kafka_partition": 0,
            "ingestion_timestamp": ingested_at,
        }
        rows = (
            {
                "event_id": event_id,
                "event_timestamp": time,
                "kafka_offset": next(offsets),
            }
            for event_id, time in id_time_pairs
        )
        return raw(spark, "bronze_events", *(defaults | row for row in rows))

    return events


def test_each_message_is_written_once_to_bronze_or_quarantine(lake, odd, replay):
    replay(live.land_events, "topic_messages", "broker_timestamp")
    bronze, quarantine = (
        lake[name].read().select(*KAFKA_POSITION_COLUMNS)
        for name in ("bronze.events", "quarantine.event_messages")
    )
    assert_same_rows(
        bronze.union(quarantine),
        odd.raw("topic_messages")
        .filter("topic = 'events'")
        .select(*KAFKA_POSITION_COLUMNS),
    )
    assert not bronze.isEmpty() and not quarantine.isEmpty()


def test_interval_trigger_processes_data_arriving_while_running(
    spark, tmp_path, lake, once, events
):
    source_dir = str(tmp_path / "bronze_events")
    events(("a", NOON)).write.parquet(source_dir)
    query = live.deduplicate_events(
        lake,
        parquet_stream_source(spark, str(tmp_path)),
        StreamRun(once.checkpoint, "1 second"),
    )
    try:
        query.processAllAvailable()
        events(("a", NOON), ("b", NOON)).write.mode("append").parquet(source_dir)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        lake["live.events"].read(), "event_id", "kafka_offset"
    ) == [("a", 0), ("b", 2)]


def test_streaming_deduplication_matches_batch(lake, odd, replay):
    replay(live.deduplicate_events, "bronze_events", "ingestion_timestamp")
    assert_same_rows(
        lake["live.events"].read(), deduplicate_events(odd.raw("bronze_events"))
    )


def test_deduplication_keeps_first_delivery_in_backfilled_file(lake, feed, events):
    for days, event_ids in [(0, "aa"), (10, "b"), (20, "c"), (1, "da")]:
        batch = events(
            *((event_id, NOON) for event_id in event_ids), ingested_at=NOON + days * DAY
        )
        feed(live.deduplicate_events, bronze_events=batch)
    assert collect_sorted_rows(
        lake["live.events"].read(), "kafka_offset", "event_id"
    ) == [(0, "a"), (2, "b"), (3, "c"), (4, "d")]


def test_micro_batch_cleans_up_rdd_checkpoints(spark, feed, events):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    feed(live.count_events, bronze_events=events(("a", NOON)))
    assert set(checkpoint_dir.glob("*/rdd-*")) <= existing_checkpoints


@pytest.mark.parametrize("history", [10, 100])
def test_event_updates_two_windows_regardless_of_daily_volume(
    lake, feed, events, history
):
    feed(
        live.alert_on_velocity,
        bronze_events=events(
            *((f"e{i}", NOON + 5 * i * MINUTE) for i in range(history))
        ),
    )
    counts_table = lake["live.velocity_counts"]
    version = lake["live.velocity_counts"].head.version
    feed(live.alert_on_velocity, bronze_events=events(("late", NOON)))
    assert count_rows_written(counts_table, version) == 2


@pytest.mark.parametrize("history", [10, 100])
def test_order_writes_one_row_per_table_regardless_of_history_size(
    spark, lake, feed, history
):
    def make_orders(order_ids):
        defaults = {"store_id": "S1", "created_at": NOON, "extracted_at": NOON}
        return raw(
            spark,
            "order_extracts",
            *(defaults | {"order_id": order_id} for order_id in order_ids),
        )

    items = [
        {"item_id": i, "order_id": i, "product_id": f"P{i % 5}", "quantity": 1}
        for i in range(history + 1)
    ]
    snapshot_defaults = {
        "store_id": "S1",
        "snapshot_time": NOON,
        "received_at": NOON,
        "stock_qty": 50,
    }
    snapshots = raw(
        spark,
        "inventory_snapshots",
        *(snapshot_defaults | {"product_id": f"P{i}"} for i in range(history)),
    )
    lake["bronze.order_items"].append(raw(spark, "order_items", *items))
    feed(
        live.track_stock,
        inventory_snapshots=snapshots,
        order_extracts=make_orders(range(history)),
    )
    tables = ("live.stock_levels", "live.order_states", "live.store_sales")
    versions = {name: lake[name].head.version for name in tables}
    feed(live.track_stock, order_extracts=make_orders([history]))
    assert [
        count_rows_written(lake[name], version) for name, version in versions.items()
    ] == [1, 1, 1]
    assert collect_sorted_rows(
        lake["live.stock_levels"].read().filter("product_id = 'P0'"), "sold_since"
    ) == [(history // 5 + 1,)]


def test_counts_include_late_events_and_exclude_duplicates(
    lake, feed, feed_with_stop, events
):
    feed(
        live.count_events,
        bronze_events=events(("a", NOON), ("b", NOON + 5 * MINUTE), ("timeless", None)),
    )
    late_events = events(
        ("a", NOON + MINUTE),
        ("c", NOON + 4 * MINUTE),
        ("timeless", NOON),
        ingested_at=NOON + 9 * DAY,
    )
    feed_with_stop(live.count_events, bronze_events=late_events)
    assert collect_sorted_rows(lake["live.event_counts"].read()) == [
        (NOON, NOON + 5 * MINUTE, "unknown", 2, 1),
        (NOON + 5 * MINUTE, NOON + 10 * MINUTE, "unknown", 1, 0),
    ]


def test_late_event_can_trigger_velocity_alert(lake, feed, feed_with_stop, events):
    feed(
        live.alert_on_velocity,
        bronze_events=events(*((f"e{i}", NOON) for i in range(19))),
    )
    assert lake["live.velocity_alerts"].read().isEmpty()
    late_events = events(
        ("e0", NOON), ("late", NOON + 7 * MINUTE), ingested_at=NOON + 3 * DAY
    )
    feed_with_stop(live.alert_on_velocity, bronze_events=late_events)
    expected_alert = ("7", NOON, NOON + 10 * MINUTE, 20, NOON, NOON + 7 * MINUTE)
    assert collect_sorted_rows(lake["live.velocity_alerts"].read()) == [expected_alert]


def test_enrichment_does_not_drop_or_duplicate_rows(lake, odd, odd_dir, replay):
    build_from_folder(lake, odd_dir, "silver.identity_graph", "silver.products")
    replay(live.enrich_events, "bronze_events", "ingestion_timestamp")
    enriched = lake["live.enriched_events"].read()
    assert_same_rows(
        enriched.select(*KAFKA_POSITION_COLUMNS),
        odd.raw("bronze_events").select(*KAFKA_POSITION_COLUMNS),
    )
    assert not enriched.dropna(subset=[MASTER_ID_COLUMN, "category"]).isEmpty()


def test_published_messages_are_keyed_complete_and_unique(spark, tmp_path, feed):
    def publish(lake, stream_source, config):
        return publish_events(
            stream_source("topic_messages"),
            "parquet",
            {"path": str(tmp_path / "topic")},
            config,
        )

    payloads = [
        {
            "event_id": "a",
            "user_id": 7,
            "timestamp": "2025-01-05T19:00:00.000001+07:00",
            "event_type": "View_Product",
        },
        {"event_id": "timeless"},
        {
            "event_id": "b",
            "timestamp": "2025-01-05T12:00:00",
            "metadata": {"product_id": "P1"},
        },
    ]
    for offset, payload in enumerate(payloads):
        message = {
            "topic": "events",
            "kafka_partition": 0,
            "kafka_offset": offset,
            "payload": json.dumps(payload),
        }
        feed(publish, topic_messages=raw(spark, "topic_messages", message))
    assert collect_sorted_rows(
        read_published(spark, str(tmp_path / "topic")).drop("payload")
    ) == [
        ("7", "a", "7", NOON + timedelta(microseconds=1), "view", None, 0, 0),
        ("b", "b", None, NOON, None, "P1", 0, 2),
    ]


def test_upsert_ignores_late_arriving_stale_order_state(
    lake, odd, feed, feed_with_stop
):
    extracts = odd.raw("order_extracts")
    feed(
        live.upsert_orders,
        order_extracts=extracts.filter(col("extracted_at") > at("2025-01-20")),
    )
    feed_with_stop(
        live.upsert_orders,
        order_extracts=extracts.filter(col("extracted_at") < at("2025-02-05")),
    )
    assert_same_rows(lake["silver.order_states"].read(), odd.latest_orders)


def test_streaming_cdc_matches_batch(lake, odd, odd_dir, replay):
    seed_orders(lake["silver.order_replica"], odd.latest_orders)
    replay(live.follow_change_feed, "topic_messages", "broker_timestamp")
    assert_matches_sql(
        read_active_orders(lake["silver.order_replica"]),
        "orders_change_feed_apply",
        odd_dir,
    )
    quarantined = collect_sorted_rows(lake["quarantine.order_changes"].read())
    assert len(quarantined) == len(set(quarantined)) > 0


def test_streaming_identity_stitching_matches_batch(lake, odd, replay):
    replay(live.follow_buyers, "marketplace_orders", "inserted_at")
    streaming_graph = lake["silver.identity_graph"].read()
    batch_graph = stitch_identities(
        cleanse_buyer_records(odd.raw("marketplace_orders"))
    )
    assert_same_rows(
        with_best_identifier(streaming_graph).drop(MASTER_ID_COLUMN),
        with_best_identifier(batch_graph).drop(MASTER_ID_COLUMN),
    )


def test_order_is_flagged_when_preceding_event_burst_arrives_late(
    spark, lake, feed, feed_with_stop, events
):
    midnight = at("2025-01-06")
    order = {
        "order_id": 1,
        "user_id": 7,
        "created_at": midnight,
        "extracted_at": midnight,
    }
    burst = [(f"e{minutes}", midnight - minutes * MINUTE) for minutes in range(12)]
    feed(
        live.flag_bursts,
        order_extracts=raw(spark, "order_extracts", order),
        bronze_events=events(*burst[:10]),
    )
    assert lake["live.fraud_flags"].read().isEmpty()

    correction = raw(
        spark, "order_extracts", order | {"user_id": 8, "extracted_at": midnight + DAY}
    )
    feed_with_stop(
        live.flag_bursts,
        order_extracts=correction,
        bronze_events=events(*burst, ingested_at=NOON + 4 * DAY),
    )
    assert collect_sorted_rows(lake["live.fraud_flags"].read()) == [
        (1, 7, midnight, None, 10)
    ]


def test_stock_levels_reflect_order_corrections_and_late_snapshots(
    spark, lake, feed, feed_with_stop
):
    def make_snapshots(*rows):
        columns = ("store_id", "snapshot_time", "stock_qty")
        defaults = {"product_id": "P1", "received_at": NOON}
        return raw(
            spark,
            "inventory_snapshots",
            *(defaults | dict(zip(columns, row)) for row in rows),
        )

    def make_orders(*rows):
        columns = ("order_id", "store_id", "created_at", "extracted_at")
        return raw(spark, "order_extracts", *(dict(zip(columns, row)) for row in rows))

    def read_stock_levels():
        return collect_sorted_rows(
            lake["live.stock_levels"].read(),
            "store_id",
            "stock_qty",
            "sold_since",
            "estimated_qty",
        )

    items = (
        {"item_id": i, "order_id": i, "product_id": "P1", "quantity": qty}
        for i, qty in enumerate([3, -1, 5])
    )
    lake["bronze.order_items"].append(raw(spark, "order_items", *items))
    initial_orders = make_orders(
        (0, "S1", NOON, NOON), (1, "S1", NOON + DAY, NOON), (2, "S3", NOON, NOON)
    )
    feed(
        live.track_stock,
        inventory_snapshots=make_snapshots(("S1", NOON, 10), ("S2", NOON, 2)),
        order_extracts=initial_orders,
    )
    assert read_stock_levels() == [("S1", 10, 2, 8), ("S2", 2, 0, 2)]

    late_snapshots = make_snapshots(("S1", NOON - DAY, 99), ("S3", NOON - DAY, 20))
    corrections = make_orders((0, "S2", NOON, NOON + DAY), (1, "S2", NOON, NOON - DAY))
    feed_with_stop(
        live.track_stock, inventory_snapshots=late_snapshots, order_extracts=corrections
    )
    assert read_stock_levels() == [
        ("S1", 10, -1, 11),
        ("S2", 2, 3, -1),
        ("S3", 20, 5, 15),
    ]


def test_streaming_scores_match_batch(lake, odd, odd_dir, feed, feed_with_stop):
    build_from_folder(lake, odd_dir, "silver.users_cleansed", "gold.scored_orders")
    arrival_cols = ARRIVAL_TIME_COLUMNS | {"bronze_events": "ingestion_timestamp"}
    for run_job, is_early in ((feed, True), (feed_with_stop, False)):
        inputs = {
            name: odd.raw(name).filter((col(time_col) < at("2025-01-20")) == is_early)
            for name, time_col in arrival_cols.items()
        }
        run_job(live.score_orders, **inputs)
    batch_scores = lake["gold.scored_orders"].read()
    assert_same_rows(
        lake["live.order_scores"].read().select(batch_scores.columns), batch_scores
    )

"""Tests that wide rows are not shuffled unnecessarily, even with a low broadcast limit."""

from contextlib import contextmanager, suppress
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    greatest,
    lit,
    sha2,
    timestamp_seconds,
)

from tests.building import at, create_df, raw
from tests.comparing import collect_sorted_rows
from tillhouse.cleanse.customers import cleanse_account_records
from tillhouse.cleanse.orders import conform_orders, build_order_lines
from tillhouse.identity.graph import MASTER_ID_COLUMN
from tillhouse.identity.identifiers import nullify_identifiers
from tillhouse.identity.upkeep import MERGE_LOG_SCHEMA, repointed
from tillhouse.limits import BROADCAST_BYTES, MAX_PAIRS_PER_ROW
from tillhouse.operators.blocking import find_matching_pairs, mark_for_self_join
from tillhouse.operators.evolution import conform
from tillhouse.plans import silver
from tillhouse.plans.run import Run
from tillhouse.privacy.erasure import anonymize
from tillhouse.privacy.personal import PersonalDataSpec
from tillhouse.risk.features import velocity_spans, with_trailing_counts
from tillhouse.sources.schemas import schema_of
from tillhouse.storage.compaction import get_table_size_bytes
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.layout import days, values
from tillhouse.storage.merge import insert_new, merge
from tillhouse.storage.table import Table
from tillhouse.streaming.scores import StreamingScorer
from tillhouse.warehouse.dimensions import build_customer_history
from tillhouse.warehouse.facts import with_natural_keys

ROWS, FEW, WIDTH = 2_000, 80, 1_024


@pytest.fixture
def lean(spark):
    """Return a session that only broadcasts data of measured size, with a limit too low for even ``FEW`` keys."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
    session.conf.set(BROADCAST_BYTES.name, 4_000)
    return session


def wide(session, start=0, end=ROWS):
    """Generate rows with an ``id``, a ``time`` and a synthetic ``text`` payload that resists shuffle compression."""
    text = concat(
        *(sha2(concat_ws("/", "id", lit(i)), 256) for i in range(WIDTH // 64))
    )
    return session.range(start, end).select(
        "id", timestamp_seconds("id").alias("time"), text.alias("text")
    )


@contextmanager
def shuffles_under(session, copies):
    """Assert that the block writes fewer shuffle bytes than ``copies`` times the size of the ``wide`` dataset."""
    disk_block_manager = session._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [
        Path(local_dir.getPath()) for local_dir in disk_block_manager.localDirs()
    ]

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    yield
    bytes_written = 0
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            bytes_written += file.stat().st_size
    assert bytes_written < copies * ROWS * WIDTH


@pytest.mark.parametrize("write", [merge, insert_new])
def test_large_batch_write_and_read_shuffle_only_rows_with_existing_keys(
    lean, tmp_path, write
):
    table = Table(lean, str(tmp_path))
    table.append(wide(lean).withColumn("load", lit(1)))
    with shuffles_under(lean, 0.5):
        write(
            table, wide(lean, ROWS - FEW, 2 * ROWS).withColumn("load", lit(2)), ["id"]
        )
        actual = collect_sorted_rows(table.read())
    first_written_key = ROWS - FEW if write is merge else ROWS
    assert [(row[0], row[-1]) for row in actual] == [
        (key, 1 + (key >= first_written_key)) for key in range(2 * ROWS)
    ]


@pytest.mark.parametrize("count", [12, 300])
def test_deleted_and_reinserted_keys_keep_latest_state_without_duplicates(
    lean, tmp_path, count
):
    table = Table(lean, str(tmp_path), (values("load"),))
    schema = "id bigint, load int"
    table.append(create_df(lean, schema, [(0, 0)]))
    for load, step in enumerate([2, 3, 1], 1):
        batch = [(key, load) for key in range(0, count, step)]
        merge(
            table,
            create_df(lean, schema, [*batch, batch[-1], (None, load)]),
            ["id"],
            scope=lean.range(count),
        )
        assert collect_sorted_rows(table.read()) == [(None, load), *batch]
    assert (
        collect_sorted_rows(table.read(partitions=["load_value=1", "load_value=2"]))
        == []
    )
    table.fold()
    assert collect_sorted_rows(table.read()) == [(None, load), *batch]


def generate_wide_orders(session, count=ROWS):
    extracts = wide(session, 0, count).toDF("order_id", "created_at", "device_type")
    orders = conform_orders(
        conform(extracts, schema_of("order_extracts")),
        raw(session, "marketplace_orders"),
    )
    return orders.withColumn(MASTER_ID_COLUMN, lit("first"))


def test_incremental_line_rebuild_does_not_shuffle_unchanged_orders(lean, tmp_path):
    lake = Lakehouse(lean, str(tmp_path))
    for name in ("order_extracts", "order_items", "marketplace_orders"):
        lake[f"bronze.{name}"].create(schema_of(name))
    lake["silver.products"].create(schema_of("product_catalog"))
    lake["silver.orders"].append(generate_wide_orders(lean))
    silver.unify_orders(lake, Run(1))
    merge(
        lake["silver.orders"],
        generate_wide_orders(lean, FEW).withColumn(MASTER_ID_COLUMN, lit("second")),
        ["order_id"],
    )
    with shuffles_under(lean, 0.8):
        silver.unify_orders(lake, Run(2))
    assert (
        collect_sorted_rows(lake["silver.orders_unified"].read(), MASTER_ID_COLUMN)
        == [("first",)] * (ROWS - FEW) + [("second",)] * FEW
    )


def test_remapping_shuffles_only_rows_with_retired_master_ids(lean):
    merge_log = create_df(
        lean,
        MERGE_LOG_SCHEMA,
        [(str(key), "survivor", 1, at("2025-01-01")) for key in range(FEW)],
    )
    with shuffles_under(lean, 0.3):
        remapped_rows = collect_sorted_rows(
            repointed(
                wide(lean).withColumn(MASTER_ID_COLUMN, col("id").cast("string")),
                merge_log,
            )
        )
    assert [(row[0], row[-1]) for row in remapped_rows] == [
        (key, "survivor") for key in range(FEW)
    ]


@pytest.mark.parametrize("erased", [3, FEW])
def test_erasure_rewrites_partitions_without_shuffling_them(lean, tmp_path, erased):
    table = Table(lean, str(tmp_path), (days("time"),))
    table.append(wide(lean))
    with shuffles_under(lean, 0.3):
        anonymize(
            table,
            PersonalDataSpec("notes", "account", "id", nulled=("text",)),
            lean.range(erased),
        )
    assert [text is None for _, _, text in collect_sorted_rows(table.read())] == [
        key < erased for key in range(ROWS)
    ]


def test_streaming_scorer_extracts_only_ip_from_event_metadata(lean, tmp_path, once):
    lake = Lakehouse(lean, str(tmp_path / "lake"))
    graph_schema = (
        f"identifier_type string, identifier_value string, {MASTER_ID_COLUMN} string"
    )
    lake["live.graph"].append(create_df(lean, graph_schema, [("user_id", "7", "m")]))
    lake["live.profiles"].append(
        create_df(
            lean, f"{MASTER_ID_COLUMN} string, created_date timestamp", [("m", None)]
        )
    )
    metadata_expr = "to_json(named_struct('ip', concat('192.0.2.', id % 3), 'note', text)) AS metadata"
    order = {
        "order_id": 1,
        "user_id": 7,
        "created_at": at("1970-01-02"),
        "extracted_at": at("1970-01-02"),
    }
    events = wide(lean).selectExpr(
        "id AS event_id", "7 AS user_id", "time AS event_timestamp", metadata_expr
    )
    feeds = {
        "order_extracts": raw(lean, "order_extracts", order),
        "marketplace_orders": raw(lean, "marketplace_orders"),
        "bronze_events": conform(events, schema_of("bronze_events")),
    }
    for name, df in feeds.items():
        df.write.parquet(str(tmp_path / name))
    streams = [
        lean.readStream.schema(schema_of(name)).parquet(str(tmp_path / name))
        for name in feeds
    ]
    model = PipelineModel(
        [SQLTransformer(statement="SELECT *, 0.25D AS fraud_probability FROM __THIS__")]
    )
    scorer = StreamingScorer(
        model,
        *(
            lake[f"live.{name}"]
            for name in ("graph", "profiles", "orders", "activity", "scores")
        ),
    )
    with shuffles_under(lean, 0.5):
        scorer.start(*streams, once).awaitTermination()
    assert collect_sorted_rows(
        scorer.scores.read(), "order_id", "distinct_ips_last_7d"
    ) == [("1", 3)]


def test_event_deduplication_shuffles_only_duplicates(lean, tmp_path):
    lake = Lakehouse(lean, str(tmp_path))
    distinct_count = ROWS - FEW
    event_exprs = (
        f"id % {distinct_count} AS event_id",
        "id AS kafka_offset",
        "to_json(struct(text)) AS metadata",
    )
    lake["bronze.events"].append(
        conform(wide(lean).selectExpr(*event_exprs), schema_of("bronze_events"))
    )
    with shuffles_under(lean, 0.3):
        silver.cleanse_new_events(lake, Run(1))
    assert collect_sorted_rows(lake["silver.events"].read(), "kafka_offset") == [
        (offset,) for offset in range(distinct_count)
    ]


def test_default_codec_compresses_hashes_unless_overridden_by_session(lean, tmp_path):
    default_table = Table(lean, str(tmp_path / "default"))
    uncompressed_table = Table(lean, str(tmp_path / "chosen"))
    default_table.append(wide(lean))
    lean.conf.set("spark.sql.parquet.compression.codec", "uncompressed")
    uncompressed_table.append(wide(lean))
    assert (
        get_table_size_bytes(default_table) < 0.65 * ROWS * WIDTH
        and get_table_size_bytes(uncompressed_table) > ROWS * WIDTH
    )


def test_events_without_a_subsequent_order_are_not_shuffled(lean):
    events = wide(lean).toDF("event_id", "event_timestamp", MASTER_ID_COLUMN)
    orders = wide(lean, 0, FEW).selectExpr(
        "id",
        "time + INTERVAL 10 MINUTES AS order_timestamp",
        f"text AS {MASTER_ID_COLUMN}",
    )
    with shuffles_under(lean, 0.3):
        spans = velocity_spans(orders, events)
    assert (
        collect_sorted_rows(with_trailing_counts(orders, velocity=spans), "velocity")
        == [(1,)] * FEW
    )


def test_nullify_identifiers_does_not_shuffle_records(lean):
    records = wide(lean).withColumns(
        dict.fromkeys(["loyalty_id", "email", "phone_number"], col("id").cast("string"))
    )
    ignored_identifiers = create_df(
        lean, "identifier_type string, identifier_value string", [("phone", "1")]
    )
    with shuffles_under(lean, 0.3):
        actual = collect_sorted_rows(
            nullify_identifiers(records, ignored_identifiers),
            "id",
            "email",
            "phone_number",
            "text",
        )
    assert [row[:3] for row in actual] == [
        (key, str(key), None if key == 1 else str(key)) for key in range(ROWS)
    ]


def test_skewed_block_does_not_shuffle_payloads_of_other_blocks(lean):
    lean.conf.set(MAX_PAIRS_PER_ROW.name, 2)
    items = mark_for_self_join(wide(lean).withColumnRenamed("id", "item"))
    blocking_functions = [lambda df: df.withColumn("block", greatest("item", lit(9)))]
    with shuffles_under(lean, 0.3):
        pairs = collect_sorted_rows(
            find_matching_pairs(items, blocking_functions, col("left") < col("right"))
        )
    assert pairs == list(combinations(range(10), 2))


def test_product_and_store_lookups_do_not_shuffle_master_ids(lean):
    facts = lean.range(ROWS).selectExpr(
        "id AS user_key", "id % 2 AS product_key", "id % 3 AS store_key"
    )
    users = wide(lean).toDF("user_key", "effective_date", MASTER_ID_COLUMN)
    products = create_df(lean, "product_key bigint, product_id string", [(0, "P")])
    stores = create_df(lean, "store_key bigint, store_id string", [(1, "S")])
    with shuffles_under(lean, 1.5):
        actual = collect_sorted_rows(with_natural_keys(facts, users, products, stores))
    assert [row[-2:] for row in actual[:2]] == [("P", None), (None, "S")] and len(
        actual
    ) == ROWS


def test_build_order_lines_shuffles_order_payload_once(lean, tmp_path):
    orders_table = Table(lean, str(tmp_path))
    orders_table.append(generate_wide_orders(lean))
    orders = orders_table.read()
    items = raw(lean, "order_items", {"item_id": 5, "order_id": 0})
    products = raw(lean, "product_catalog", {"product_id": "P", "product_name": "Hat"})
    with shuffles_under(lean, 1.5):
        lines = collect_sorted_rows(
            build_order_lines(orders, items, products),
            "order_id",
            "item_id",
            "product_id",
            "raw_payload",
        )
    assert [line[1] for line in lines] == [5] + [-1] * (ROWS - 1)


def test_customer_history_shuffles_records_once(lean):
    users = conform(
        wide(lean).toDF("user_id", "extracted_at", "address"),
        schema_of("user_extracts"),
    )
    with shuffles_under(lean, 1.5):
        versions = collect_sorted_rows(
            build_customer_history(
                cleanse_account_records(users).withColumn(
                    MASTER_ID_COLUMN, col("record_id")
                )
            ),
            "address",
        )
    assert versions == collect_sorted_rows(users, "address")

"""Tests for source readers and Bronze ingestion. All names, phone numbers and malformed records are synthetic."""

import json
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error

from tests.building import at, create_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tillhouse.functions.jsontext import TIMESTAMP_OPTIONS
from tillhouse.ingest.extracts import (
    backfill_missing_rows,
    get_high_water_mark,
    ingest_increment,
    ingest_table,
)
from tillhouse.plans.live import load_files
from tillhouse.sources.tables import (
    export_source,
    as_extract_source,
    jdbc_source,
    parquet_source,
    read_table,
)
from tillhouse.storage.lakehouse import Lakehouse

NOON = at("2025-01-05 12:00")
HOUR = timedelta(hours=1)
ORDER_HEADER = "order_id,user_id,source,created_at,total_amount"


@pytest.fixture
def changes(spark):
    return lambda *rows: create_df(spark, "id int, changed timestamp", rows)


@pytest.fixture
def deliver(tmp_path, lake, once):
    """Write files to the landing directory, ingest them, and return the Bronze and quarantine DataFrames."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_ingest(feed, files, lake=lake, **options):
        for name, text in files.items():
            (landing_dir / name).write_bytes(text.encode())
        load_files(lake, feed, str(landing_dir), once, **options).awaitTermination()
        return (
            lake[f"bronze.{feed}_files"].read(),
            lake[f"quarantine.{feed}_files"].read(),
        )

    return write_and_ingest


def test_ingestion_is_idempotent_with_one_timestamp_per_run(spark, lake, odd_dir):
    bronze = lake["bronze.order_extracts"]
    source = parquet_source(spark, odd_dir)
    for run_id in (1, 1, 2, 1):
        ingest_table(source("order_extracts"), bronze, run_id)
    run_counts = bronze.read().groupBy("run_id", "ingestion_timestamp").count().dropna()
    assert collect_sorted_rows(run_counts, "run_id", "count") == [
        (run_id, source("order_extracts").count()) for run_id in (1, 2)
    ]


def test_jdbc_source_supports_partitioned_and_incremental_reads(spark, lake, changes):
    # Derby ships with Spark and runs inside the test's own JVM.
    options = {"url": "jdbc:derby:memory:shop;create=true"}
    rows = [(i, NOON + i * HOUR) for i in range(12)]
    changes(*rows[:8], (None, NOON)).write.jdbc(options["url"], "sales")
    source = jdbc_source(spark, options, {"sales": '"id"'}, connections=4)
    bronze = lake["bronze.sales"]
    assert source("sales").rdd.getNumPartitions() == 4

    ingest_increment(source("sales"), bronze, 1, "changed")
    changes(*rows[8:]).write.jdbc(options["url"], "sales", "append")
    ingest_increment(source("sales"), bronze, 2, "changed")
    assert collect_sorted_rows(bronze.read(), "id", "changed") == [(None, NOON), *rows]


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_exported_collections_round_trip(spark, tmp_path, odd_dir, file_format):
    documents = read_table(spark, odd_dir, "marketplace_orders")
    documents.write.save(
        str(tmp_path / "marketplace_orders"), file_format, **TIMESTAMP_OPTIONS
    )
    assert_same_rows(
        export_source(spark, str(tmp_path), file_format)("marketplace_orders"),
        documents,
    )


def test_nested_document_fields_are_serialized_to_json(spark):
    collection = create_df(
        spark,
        "_id string, variants array<struct<sku: string>>",
        [("d1", [{"sku": "A"}])],
    )
    documents = as_extract_source(lambda name: collection, {})(
        "marketplace_orders"
    ).dropna(subset=["inserted_at"])
    assert collect_sorted_rows(documents, "doc_id", "variants") == [
        ("d1", '[{"sku":"A"}]')
    ]


def test_high_water_mark_advances_only_on_successful_append(lake, changes):
    bronze = lake["bronze.sales"]
    ingest_increment(changes((1, NOON)), bronze, 1, "changed")
    updated_source = changes((1, NOON), (2, NOON + HOUR))
    with pytest.raises(SparkRuntimeException, match="stopped"):
        ingest_increment(
            updated_source.withColumn("id", raise_error("stopped").cast("int")),
            bronze,
            2,
            "changed",
        )
    assert get_high_water_mark(bronze) == NOON

    for run_id in (2, 3):
        ingest_increment(updated_source, bronze, run_id, "changed")
    assert get_high_water_mark(bronze) == NOON + HOUR
    assert collect_sorted_rows(bronze.read(), "run_id", "id", "mark_used") == [
        (1, 1, None),
        (2, 2, NOON),
    ]


def test_overlap_and_backfill_load_rows_missed_by_high_water_mark(lake, changes):
    bronze = lake["bronze.sales"]
    ingest_increment(changes((1, NOON)), bronze, 1, "changed")
    late_records = changes((2, NOON - HOUR), (3, NOON - 5 * HOUR), (4, None))
    ingest_increment(late_records, bronze, 2, "changed", overlap=2 * HOUR)
    for run_id in (3, 4):
        backfill_missing_rows(late_records, bronze, run_id, "changed", ["id"])
    assert collect_sorted_rows(bronze.read(), "run_id", "id") == [
        (1, 1),
        (2, 2),
        (3, 3),
        (3, 4),
    ]
    assert get_high_water_mark(bronze) == NOON


def test_every_csv_record_is_loaded_or_quarantined(deliver):
    valid_lines = ['1,,"web, ""app""",2025-01-05T12:00:00,1.5', "", "2,7, pos ,,"]
    invalid_lines = [
        "3,7,web,,1.505",
        "4,7,web,2025-01-05,",
        "5.0,7,web,,",
        "6,7,web,",
        "7,7,web,,,",
    ]
    loaded, quarantined = deliver(
        "orders",
        {"a b+%.csv": "\r\n".join([ORDER_HEADER, *valid_lines, *invalid_lines])},
    )
    assert collect_sorted_rows(
        loaded.drop("place", "delivered_at", "ingestion_timestamp")
    ) == [
        ("a b+%.csv", 1, None, 'web, "app"', NOON, Decimal("1.50")),
        ("a b+%.csv", 2, 7, " pos ", None, None),
    ]
    expected_errors = ["unreadable_value"] * 3 + ["wrong_field_count"] * 2
    assert collect_sorted_rows(quarantined, "raw_line", "problem") == list(
        zip(invalid_lines, expected_errors)
    )


def test_columns_are_resolved_by_header_and_files_are_loaded_exactly_once(deliver):
    deliver("users", {"1.csv": "\nphone_number,user_id,other\n0812,1,x\n"})
    deliver("users", {})
    loaded, _ = deliver(
        "users",
        {"2.csv": "user_id,name\n2,Zoë\n2,Zoë", "3.csv": "user_id\n", "4.csv": ""},
    )
    assert collect_sorted_rows(loaded, "user_id", "phone_number", "name") == [
        (1, "0812", None),
        (2, None, "Zoë"),
        (2, None, "Zoë"),
    ]


def test_csv_header_applies_to_all_input_splits(spark, lake, deliver):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 200)
    text = "name,user_id\n" + "".join(f"n{i},{i}\n" for i in range(200))
    loaded, quarantined = deliver(
        "users", {"large.csv": text}, Lakehouse(session, lake.folder.root)
    )
    assert collect_sorted_rows(loaded, "user_id", "name") == [
        (i, f"n{i}") for i in range(200)
    ]
    assert quarantined.isEmpty()


def test_schema_evolution_adds_columns_with_nulls_for_existing_rows(deliver):
    deliver("orders", {"1.csv": "order_id\n1\n"}, keep_new_columns=True)
    loaded, _ = deliver(
        "orders",
        {"2.csv": "order_id,gift.wrap,file_name\n2,yes,x\n"},
        keep_new_columns=True,
    )
    columns = ["order_id", "`gift.wrap`", "source_file_name", "file_name"]
    assert collect_sorted_rows(loaded, *columns) == [
        (1, None, None, "1.csv"),
        (2, "yes", "x", "2.csv"),
    ]


def test_event_files_are_loaded_or_quarantined_in_full(deliver):
    event = {
        "event_id": "e1",
        "user_id": 7,
        "timestamp": "soon",
        "metadata": {"tags": ["é", 1.5]},
    }
    text = json.dumps([event, event], indent=2)
    files = {
        "good": text,
        "none": "[]",
        "cut": text[:-20],
        "empty": "",
        "mixed": "[{}, 1]",
    }
    loaded, quarantined = deliver("events", files)
    assert (
        collect_sorted_rows(loaded, "file_name", "user_id", "event_timestamp")
        == [("good", "7", None)] * 2
    )
    assert json.loads(loaded.first().metadata) == event["metadata"]
    assert collect_sorted_rows(quarantined, "file_name") == [
        ("cut",),
        ("empty",),
        ("mixed",),
    ]


def test_wide_or_headerless_file_does_not_block_ingestion_or_pollute_schema(deliver):
    wide_csv = (
        ",".join(["order_id", *(f"c{i}" for i in range(1_001))]) + "\n2" + ",x" * 1_001
    )
    files = {
        "good.csv": "order_id\n1\n",
        "wide.csv": wide_csv,
        "headerless.csv": "7,3,web\n8,3,web\n",
    }
    loaded, quarantined = deliver("orders", files, keep_new_columns=True)
    assert collect_sorted_rows(loaded, "order_id", "c1000") == [(1, None), (2, "x")]
    assert {"7", "3", "web"}.isdisjoint(loaded.columns)
    assert collect_sorted_rows(quarantined, "raw_line", "problem") == [
        ("7,3,web", "header_missing"),
        ("8,3,web", "header_missing"),
    ]


def test_export_source_resolves_columns_by_name_and_preserves_undeclared_columns(
    spark, tmp_path
):
    exports = {
        (
            "user_extracts",
            "csv",
        ): "name,tier,email,user_id\nAna,gold,ana@mail.example,1\n",
        (
            "marketplace_orders",
            "json",
        ): '{"_id": "d1", "amount": 10.10, "gift": true, "inserted_at": null}\n',
    }
    extracts = []
    for (name, file_format), text in exports.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "part").write_text(text)
        extracts.append(
            as_extract_source(export_source(spark, str(tmp_path), file_format), {})(
                name
            )
        )
    assert collect_sorted_rows(extracts[0], "user_id", "name", "email", "tier") == [
        (1, "Ana", "ana@mail.example", "gold")
    ]
    assert collect_sorted_rows(
        extracts[1].dropna(subset="inserted_at"), "doc_id", "amount", "gift"
    ) == [("d1", Decimal("10.10"), True)]

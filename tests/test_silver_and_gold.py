"""Tests for silver and gold behavior the SQL definitions do not specify: keys, load times, payloads, quarantines and reruns.

Names and JSON variants are synthetic.
"""

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, when

from tests.building import at, create_df, raw
from tests.comparing import assert_same_rows, collect_sorted_rows
from tillhouse.cleanse.customers import cleanse_account_records
from tillhouse.cleanse.products import current_stores, flatten_variants
from tillhouse.identity.graph import MASTER_ID_COLUMN
from tillhouse.maintenance.orders import reprocess_month
from tillhouse.plans.jobs import build_from_folder
from tillhouse.quality.feeds import reconcile_layer_totals
from tillhouse.quality.integrity import check_scd2_history
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.warehouse.dimensions import load_stores, load_users

DAYS = [at(f"2025-01-0{day}") for day in range(1, 6)]


@pytest.fixture(scope="module")
def built(spark, odd_dir):
    table_names = ("gold.fact_orders", "silver.events", "silver.inventory_snapshots")
    return build_from_folder(Lakehouse.scratch(spark), odd_dir, *table_names)


@pytest.mark.parametrize("kind", ["user", "product", "store"])
def test_surrogate_keys_are_unique_and_facts_reference_them_or_unknown_member(
    built, kind
):
    dim_keys = [
        key
        for (key,) in collect_sorted_rows(
            built[f"gold.dim_{kind}s"].read(), f"{kind}_key"
        )
    ]
    assert len(set(dim_keys) - {None, -1}) == len(dim_keys)
    assert {
        key
        for (key,) in collect_sorted_rows(
            built["gold.fact_orders"].read(), f"{kind}_key"
        )
    } - set(dim_keys) == {-1}


def test_facts_have_one_file_per_month_and_channel(built):
    fact_table = built["gold.fact_orders"]
    assert (
        "order_timestamp_month=2025-01-01/source_channel_value=web"
        in fact_table.partitions
    )
    assert len(fact_table.read().inputFiles()) == len(fact_table.partitions)


def test_order_lines_retain_source_row_in_raw_payload(built):
    for order_id, payload in collect_sorted_rows(
        built["silver.orders_unified"].read(), "order_id", "raw_payload"
    ):
        source_row = json.loads(payload)
        assert order_id == (
            f"mp:{source_row['mp_order_id']}"
            if "doc_id" in source_row
            else str(source_row["order_id"])
        )


def test_orders_missing_timestamp_or_order_number_are_quarantined(built):
    assert dict(
        collect_sorted_rows(
            built["quarantine.orders"].read().groupBy("problem").count()
        )
    ) == {
        "order_number_missing": built["bronze.marketplace_orders"]
        .read()
        .filter("mp_order_id IS NULL")
        .count(),
        "time_missing": built["silver.orders"]
        .read()
        .filter("order_timestamp IS NULL")
        .count(),
    }


def test_events_with_missing_id_or_malformed_metadata_are_quarantined(built):
    assert dict(
        collect_sorted_rows(
            built["quarantine.events"].read().groupBy("problem").count()
        )
    ) == {
        "id_missing": built["bronze.events"].read().filter("event_id IS NULL").count(),
        "metadata_unreadable": built["silver.events"]
        .read()
        .filter("metadata_status = 'bad'")
        .count(),
    }


def test_every_inventory_snapshot_is_counted_in_silver_or_quarantined_with_reason(
    built,
):
    [(accepted_count,)] = collect_sorted_rows(
        built["silver.inventory_snapshots"].read().agg(F.sum("deliveries"))
    )
    rejected_count = (
        built["quarantine.inventory_snapshots"]
        .read()
        .filter(size("problems") > 0)
        .count()
    )
    assert (
        accepted_count + rejected_count
        == built["bronze.inventory_snapshots"].read().count()
    )


def test_layer_reconciliation_detects_missing_and_altered_facts(built):
    orders_df = built["silver.orders"].read()
    lines_df = built["silver.orders_unified"].read()
    facts_df = built["gold.fact_orders"].read()
    (missing_id,), (altered_id,) = collect_sorted_rows(
        facts_df.select("order_id").distinct()
    )[:2]
    amount = when(col("order_id") == altered_id, Decimal("0.07")).otherwise(
        col("total_amount")
    )
    corrupted_df = facts_df.filter(col("order_id") != missing_id).withColumn(
        "total_amount", amount
    )
    totals_df = reconcile_layer_totals(orders_df, lines_df, corrupted_df)
    assert collect_sorted_rows(
        totals_df.selectExpr(
            "sum(unbalanced_orders)", "sum(unified_orders - fact_orders)"
        )
    ) == [(2, 1)]


def test_customer_dimension_has_no_gaps_or_overlaps(built):
    assert set(
        collect_sorted_rows(
            check_scd2_history(built["gold.dim_users"].read(), [MASTER_ID_COLUMN]),
            "is_valid",
        )
    ) == {(True,)}


def test_scd2_check_distinguishes_violation_types(spark):
    versions = {
        "gap": [(DAYS[0], DAYS[1]), (DAYS[2], None)],
        "never current": [(DAYS[0], DAYS[1])],
        "overlap": [(DAYS[0], DAYS[2]), (DAYS[1], None)],
        "same start": [(DAYS[0], DAYS[1]), (DAYS[0], None)],
        "sound": [(DAYS[0], DAYS[1]), (DAYS[1], None)],
    }
    schema = (
        "key string, effective_date timestamp, end_date timestamp, is_current boolean"
    )
    history_df = create_df(
        spark,
        schema,
        [
            (key, *interval, interval[1] is None)
            for key in versions
            for interval in versions[key]
        ],
    )
    assert collect_sorted_rows(
        check_scd2_history(history_df, ["key"]).drop("version_count")
    ) == [
        ("gap", 1, 0, 1, False),
        ("never current", 0, 0, 0, False),
        ("overlap", 1, 1, 0, False),
        ("same start", 1, 1, 0, False),
        ("sound", 1, 0, 0, True),
    ]


def test_scd2_change_expires_current_version_and_preserves_older_versions(spark, lake):
    dim_users = lake["gold.dim_users"]

    def load_name_history(*names):
        users = (
            {"user_id": 1, "name": name, "extracted_at": day}
            for name, day in zip(names, DAYS)
        )
        load_users(
            dim_users,
            cleanse_account_records(raw(spark, "user_extracts", *users)).withColumn(
                MASTER_ID_COLUMN, lit("m")
            ),
        )
        return collect_sorted_rows(
            dim_users.read(), "effective_date", "user_key", "end_date", "last_updated"
        )

    before = load_name_history("Ana", "Ani")
    after = load_name_history("Ana", "Ani", "Ani", "Ana")
    assert [row[2] for row in after] == [DAYS[1], DAYS[3], None]
    assert after[0] == before[0] and after[1][:2] == before[1][:2]
    assert load_name_history("Ana", "Ani", "Ani", "Ana") == after


def test_renamed_store_keeps_surrogate_key(spark, lake):
    def load_store_names(**names_by_id):
        stores = (
            {"store_id": store_id, "store_name": name}
            for store_id, name in names_by_id.items()
        )
        load_stores(
            lake["gold.dim_stores"],
            current_stores(raw(spark, "store_directory", *stores)),
        )
        return collect_sorted_rows(
            lake["gold.dim_stores"].read(), "store_id", "store_name", "store_key"
        )

    [(_, _, store_key)] = load_store_names(S2="Old")
    assert load_store_names(S1="Other", S2="New")[1] == ("S2", "New", store_key)


def test_reprocess_month_does_not_rewrite_unaffected_partitions(spark, lake):
    table = lake["silver.orders"]
    schema = "order_id string, order_timestamp timestamp"
    initial_rows = [
        ("december", at("2024-12-31 23:59")),
        ("left", DAYS[0]),
        ("came", at("2025-02-01")),
        ("timeless", None),
    ]
    table.overwrite(create_df(spark, schema, initial_rows))
    december_files = {
        file for file in table.read().inputFiles() if "2024-12-01" in file
    }
    corrected_df = create_df(
        spark, schema, [("left", at("2025-03-01")), ("came", DAYS[1])]
    )
    for _ in range(2):
        reprocess_month(table, corrected_df, date(2025, 1, 20))
    assert_same_rows(
        table.read(),
        create_df(spark, schema, [initial_rows[0], ("came", DAYS[1]), initial_rows[3]]),
    )
    assert december_files and december_files < set(table.read().inputFiles())


def test_flatten_variants_preserves_numeric_option_formatting(spark):
    variants_json = '[{"sku": 5, "extra_price": 2.675, "options": {"a": 1.50, "b": 1e3, "c": "7", "d": [1.0, "x"]}}]'
    flattened_df = flatten_variants(
        raw(spark, "marketplace_orders", {"doc_id": "d", "variants": variants_json})
    )
    assert dict(collect_sorted_rows(flattened_df, "option_name", "option_value")) == {
        "a": "1.50",
        "b": "1e3",
        "c": "7",
        "d": '[1.0,"x"]',
    }
    assert set(collect_sorted_rows(flattened_df, "sku", "extra_price")) == {
        (None, Decimal("2.68"))
    }

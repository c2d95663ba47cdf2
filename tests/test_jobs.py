"""Tests for the job runner: dependency order, failure recovery, and incremental loads that match a full rebuild."""

import json
from datetime import date
from itertools import count

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha2

from tests.building import at, raw
from tests.comparing import assert_same_rows, collect_sorted_rows
from tillhouse.identity.graph import MASTER_ID_COLUMN, with_best_identifier
from tillhouse.plans.jobs import JOBS, Job, run_jobs, resolve_dependencies
from tillhouse.plans.run import Run
from tillhouse.sources.schemas import ARRIVAL_TIME_COLUMNS
from tillhouse.sources.tables import export_source, as_extract_source, read_table
from tillhouse.storage.lakehouse import Lakehouse

ARRIVAL_COLUMN_BY_TABLE = ARRIVAL_TIME_COLUMNS | {
    "bronze_events": "ingestion_timestamp"
}
ORDER = {
    "order_id": 1,
    "created_at": at("2025-01-05"),
    "extracted_at": at("2025-01-05"),
}
EARLIER_RUN_DATE = date(2025, 1, 15)


def test_jobs_are_in_dependency_order():
    job_names = list(JOBS)
    assert all(
        job_names.index(dep) < job_names.index(name)
        for name, job in JOBS.items()
        for dep in job.needs
    )
    assert {"silver.identity_graph", "gold.dim_users", "gold.fact_orders"} < set(
        resolve_dependencies(["gold.user_risk_scores"])
    )
    with pytest.raises(ValueError, match="gold.nothing"):
        resolve_dependencies(["gold.nothing"])


def test_failure_blocks_only_downstream_jobs_and_run_resumes_from_failed_job(lake):
    failures = [OSError("stopped")]

    def succeed(lake, run):
        pass

    def fail_once(lake, run):
        if failures:
            raise failures.pop()

    jobs = {
        "a": Job(succeed),
        "b": Job(fail_once, ("a",)),
        "c": Job(succeed, ("b",)),
        "d": Job(succeed, ("a",)),
    }
    with pytest.raises(OSError, match="stopped"):
        run_jobs(lake, Run(1), jobs=jobs)
    assert run_jobs(lake, Run(1), jobs=jobs) == ["b", "c"]
    assert run_jobs(lake, Run(1), jobs=jobs) == []
    assert run_jobs(lake, Run(2), ["d"], jobs) == ["a", "d"]


@pytest.fixture
def load(spark, lake):
    """Provide a loader that builds a table and its dependencies from the given source rows and returns its contents."""
    run_ids = count(1)

    def load_table(table_name, options=None, **source_rows):
        sources = {
            name: raw(spark, name, *data) if isinstance(data, list) else data
            for name, data in source_rows.items()
        }
        run_jobs(
            lake,
            Run(next(run_ids), sources.get, sources, **options or {}),
            [table_name],
        )
        return lake[table_name].read()

    return load_table


def test_full_load_replaces_items_and_partial_load_upserts_them(load):
    def load_order_lines(items, options=None, **source_rows):
        items = [
            {"item_id": item_id, "order_id": order_id}
            for item_id, order_id in items.items()
        ]
        return collect_sorted_rows(
            load("silver.orders_unified", options, order_items=items, **source_rows),
            "order_id",
            "item_id",
        )

    orders = [ORDER, ORDER | {"order_id": 2}]
    assert load_order_lines({7: 1, 8: 1, 9: 1}, order_extracts=orders) == [
        ("1", 7),
        ("1", 8),
        ("1", 9),
        ("2", -1),
    ]
    assert load_order_lines({7: 1, 9: 2}) == [("1", 7), ("2", 9)]
    assert load_order_lines({7: 2}, {"partial": ["order_items"]}) == [
        ("1", -1),
        ("2", 7),
        ("2", 9),
    ]


def test_deleted_order_is_removed_from_facts_and_not_restored_by_later_extract(load):
    def make_cdc_message(offset, **payload):
        return {
            "topic": "order_changes",
            "kafka_partition": 0,
            "kafka_offset": offset,
            "payload": json.dumps(payload),
        }

    def load_order_ids(**source_rows):
        return collect_sorted_rows(load("gold.fact_orders", **source_rows), "order_id")

    inserts = [
        make_cdc_message(
            i, op="c", lsn=i, after={"order_id": i, "created_at": "2025-01-05T12:00"}
        )
        for i in (1, 2)
    ]
    assert load_order_ids(order_extracts=[ORDER]) == [("1",)]
    assert load_order_ids(
        topic_messages=[
            *inserts,
            make_cdc_message(3, op="d", lsn=3, before={"order_id": 1}),
        ]
    ) == [("2",)]
    assert load_order_ids(
        topic_messages=inserts,
        order_extracts=[ORDER | {"extracted_at": at("2025-02-01")}],
    ) == [("2",)]


def test_new_column_appears_in_payload_immediately_and_in_order_lines_once_adopted(
    spark, lake, load
):
    extract_df = raw(spark, "order_extracts", ORDER).withColumn("coupon", lit(5))
    lines_df = load("silver.orders_unified", order_extracts=extract_df)
    source_row = json.loads(lines_df.first().raw_payload)
    assert (
        source_row["coupon"] == 5
        and "run_id" not in source_row
        and "coupon" not in lines_df.columns
    )
    assert collect_sorted_rows(
        load("silver.orders_unified", {"adopt": ["coupon"]}), "coupon"
    ) == [(5,)]
    version = lake["silver.orders_unified"].head.version
    load("silver.orders_unified", {"adopt": ["coupon"]})
    assert lake["silver.orders_unified"].head.version == version
    with pytest.raises(ValueError, match="voucher"):
        load("silver.orders_unified", {"adopt": ["voucher"]})


def test_corrected_export_replaces_order(spark, tmp_path, load):
    (tmp_path / "marketplace_orders").mkdir()
    for amount in (10, 20):
        document = {"_id": "d", "mp_order_id": "M", "amount": amount}
        (tmp_path / "marketplace_orders" / "part").write_text(json.dumps(document))
        documents_df = as_extract_source(export_source(spark, str(tmp_path)), {})(
            "marketplace_orders"
        )
        assert collect_sorted_rows(
            load("silver.orders", marketplace_orders=documents_df), "total_amount"
        ) == [(amount,)]


def test_close_deleted_expires_accounts_missing_from_full_extract(load):
    def make_full_extract(extracted_at, *user_ids):
        return [
            {"user_id": user_id, "extracted_at": at(extracted_at), "full_extract": True}
            for user_id in user_ids
        ]

    load("silver.account_history", user_extracts=make_full_extract("2025-01-01", 1, 2))
    history_df = load(
        "silver.account_history",
        {"close_deleted": True},
        user_extracts=make_full_extract("2025-02-01", 1),
    )
    assert collect_sorted_rows(history_df, "user_id", "end_date") == [
        (1, None),
        (2, at("2025-02-01")),
    ]


def test_trust_based_stitching_splits_users_linked_by_placeholder_phone(lake, load):
    # The phone number is synthetic.
    users = [
        {"user_id": i, "phone_number": "080000000000", "extracted_at": at("2025-01-01")}
        for i in range(7)
    ]
    orders = [ORDER | {"order_id": i, "user_id": i} for i in range(7)]
    assert (
        len(
            set(
                collect_sorted_rows(
                    load(
                        "gold.fact_orders", user_extracts=users, order_extracts=orders
                    ),
                    "user_key",
                )
            )
        )
        == 1
    )
    user_keys = collect_sorted_rows(
        load("gold.fact_orders", {"by_trust": True}), "user_key"
    )
    assert (
        user_keys == collect_sorted_rows(lake["gold.dim_users"].read(), "user_key")
        and len(set(user_keys)) == 7
    )


@pytest.fixture(scope="module")
def grown(spark, odd_dir):
    """Build a lakehouse incrementally, splitting each edge-case source table across two runs."""

    def in_first_batch(name):
        if name in ARRIVAL_COLUMN_BY_TABLE:
            return col(ARRIVAL_COLUMN_BY_TABLE[name]) < at("2025-01-20")
        return F.hash("*") % 2 == 0

    def read_first_batch(name):
        return read_table(spark, odd_dir, name).filter(in_first_batch(name))

    def read_second_batch(name):
        df = read_table(spark, odd_dir, name)
        return df if name in ARRIVAL_TIME_COLUMNS else df.filter(~in_first_batch(name))

    lake = Lakehouse.scratch(spark)
    run_jobs(
        lake,
        Run(
            1,
            read_first_batch,
            incremental=ARRIVAL_TIME_COLUMNS,
            run_date=EARLIER_RUN_DATE,
        ),
    )
    run_jobs(
        lake,
        Run(
            2,
            read_second_batch,
            incremental=ARRIVAL_TIME_COLUMNS,
            partial=["order_items"],
        ),
    )
    return lake


def remap_to_rebuilt_master_ids(lake, df):
    """Remap master IDs to those a full rebuild would assign. An incrementally built graph keeps its original IDs."""
    if MASTER_ID_COLUMN not in df.columns:
        return df
    graph_df = with_best_identifier(lake["silver.identity_graph"].read())
    id_mapping_df = graph_df.select(
        MASTER_ID_COLUMN, sha2("best_identifier", 256).alias("rebuilt")
    ).distinct()
    return (
        df.join(id_mapping_df, MASTER_ID_COLUMN, "left")
        .withColumn(MASTER_ID_COLUMN, coalesce("rebuilt", MASTER_ID_COLUMN))
        .drop("rebuilt")
    )


def test_saved_model_scores_orders_from_later_runs(grown):
    scorable_df = (
        grown["silver.orders"]
        .read()
        .dropna(subset=[MASTER_ID_COLUMN, "order_timestamp"])
    )
    assert_same_rows(
        grown["gold.scored_orders"].read().dropna().select("order_id"),
        scorable_df.select("order_id"),
    )
    assert grown["gold.risk_models"].read().count() == 1


def test_reloading_same_rows_is_idempotent(spark, grown, odd_dir):
    table_names = [
        "silver.users_cleansed",
        "silver.orders_unified",
        "gold.dim_users",
        "gold.fact_orders",
        "gold.fact_events",
    ]
    snapshots = {name: grown[name].read() for name in table_names}
    run_jobs(grown, Run(3, lambda name: read_table(spark, odd_dir, name)), table_names)
    for name, expected_df in snapshots.items():
        assert_same_rows(grown[name].read(), expected_df)

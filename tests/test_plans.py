"""Tests for physical plan properties that affect performance on a cluster."""

import re

import pytest
from pyspark.sql.functions import count

from tillhouse.cli import find_queries
from tillhouse.limits import BROADCAST_BYTES
from tillhouse.operators.joins import among, build_key_set, lookup
from tillhouse.plans.views import Views
from tillhouse.session import apply_runtime_defaults


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("active_users_approx", {"user_id", "event_timestamp"}),
        (
            "quality_offset_audit",
            {
                "kafka_partition",
                "kafka_offset",
                "event_timestamp",
                "ingestion_timestamp",
            },
        ),
        (
            "quality_order_totals",
            {"order_id", "total_amount", "extracted_at", "quantity", "price"},
        ),
        (
            "web_order_candidate_keys",
            {"order_id", "user_id", "source", "extracted_at", "email"},
        ),
    ],
)
def test_report_scans_prune_unused_columns(spark, small_dir, plan_of, name, columns):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(find_queries()[name](spark, small_dir))
    )
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == columns


@pytest.mark.parametrize(
    "name",
    [
        "customer_records_cleanse",
        "identity_fuzzy_pairs",
        "inventory_daily_stock",
        "inventory_shrinkage",
        "marketplace_variants_flatten",
        "risk_order_scores",
        "top_products_by_category",
    ],
)
def test_queries_use_only_equi_joins_and_no_python_udfs(
    spark, small_dir, plan_of, monkeypatch, name
):
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(plan_of(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_plan_and_checkpoint)
    plans.append(plan_of(find_queries()[name](spark, small_dir)))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", "".join(plans))


def test_runtime_defaults_apply_only_to_unset_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "9")
    apply_runtime_defaults(session)
    assert session.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionFactor") == "9"
    assert session.conf.get("spark.sql.shuffle.partitions") == spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_arrival_time_filter_is_pushed_down_to_scan(spark, small_dir, plan_of):
    plan = plan_of(Views(spark, small_dir, before="2025-02-01").latest_orders)
    assert re.search(r"PushedFilters: .*LessThan\(extracted_at", plan)


def test_events_are_partially_deduplicated_before_shuffle(spark, small_dir, plan_of):
    assert re.search(
        r"row_number\(\), 1, Partial", plan_of(Views(spark, small_dir).events)
    )


def test_key_set_is_broadcast_only_within_size_limit(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
    session.conf.set(BROADCAST_BYTES.name, 1_000)
    assert "Broadcast" in plan_of(
        among(session.range(500), build_key_set(session.range(5), "id"))
    )
    assert "Broadcast" not in plan_of(
        among(session.range(500), build_key_set(session.range(100), "id"))
    )


def test_lookup_uses_skew_join_even_against_aggregate(spark, plan_of):
    session = spark.newSession()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    skewed_df = session.range(0, 60_000, numPartitions=4).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = lookup(
        skewed_df, skewed_df.groupBy("key").agg(count("*").alias("size")), "key"
    )
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df)

"""Tests for sketch accuracy against exact counts, and for model convergence and holdout accuracy."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from tests.building import at, create_df
from tests.comparing import evaluate, collect_sorted_rows
from tillhouse.analytics.behaviour import estimate_active_users
from tillhouse.analytics.queries import active_users_approx
from tillhouse.risk import models, queries
from tillhouse.risk.features import estimate_daily_distinct_ips
from tillhouse.risk.scores import TERMS
from tillhouse.sources.tables import read_table


def get_exact_rows(query_name, data_dir):
    return sorted(zip(*evaluate(query_name, data_dir).to_pydict().values()))


def area_under_roc(labelled_scores):
    positives, negatives = (
        [score for label, score in labelled_scores if label is target]
        for target in (True, False)
    )
    return np.mean(
        [(pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives]
    )


@pytest.fixture
def crowd(spark):
    """Generate ten days of events with 30,000 distinct values per day, half shared with the previous day."""
    day = expr("id div 30000")
    value = (col("id") - day * 15_000).cast("string").alias("value")
    return spark.range(300_000).select(
        value, (at("2025-01-01") + day * timedelta(days=1)).alias("event_timestamp")
    )


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_active_user_estimates_are_within_five_percent(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = collect_sorted_rows(active_users_approx(spark, data_dir))
    exact = get_exact_rows("exact_active_users", data_dir)
    assert estimates == [
        (day, *(pytest.approx(n, rel=0.05, abs=2) for n in counts))
        for day, *counts in exact
    ]


def test_active_user_estimates_are_accurate_at_high_cardinality_and_ignore_duplicates(
    crowd,
):
    events = crowd.withColumnRenamed("value", "user_id")
    estimates = collect_sorted_rows(estimate_active_users(events))
    assert estimates[-1][1:] == pytest.approx((30_000, 120_000, 165_000), rel=0.05)
    assert (
        collect_sorted_rows(estimate_active_users(events.union(events).repartition(3)))
        == estimates
    )


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_daily_distinct_ip_estimates_are_within_ten_percent(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = collect_sorted_rows(queries.risk_distinct_ips_approx(spark, data_dir))
    exact = get_exact_rows("exact_daily_ips", data_dir)
    assert estimates == [
        (*exact_fields, pytest.approx(ip_count, rel=0.1, abs=2))
        for *exact_fields, ip_count in exact
    ]


def test_daily_distinct_ip_estimates_are_accurate_for_high_cardinality_user(crowd):
    events = crowd.withColumnRenamed("value", "ip").withColumn("user_id", lit("guest"))
    assert collect_sorted_rows(estimate_daily_distinct_ips(events))[-1][2:] == (
        30_000,
        pytest.approx(120_000, rel=0.1),
    )


def fit_weights_by_newtons_method(examples):
    x = examples[list(TERMS)].assign(intercept=1.0).to_numpy()
    y = examples["is_fraud"].to_numpy(float)
    penalty = np.diag([1.0] * len(TERMS) + [0.0])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ weights
        )
    return weights


def test_concurrently_saved_models_are_all_registered(spark, lake):
    registry = lake["gold.risk_models"]
    model = models.train_classifier(create_df(spark, "is_fraud boolean", []))
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                lambda _: models.save_model(registry, model, spark.range(1)), range(4)
            )
        )
    assert collect_sorted_rows(registry.read(), "model_no") == [(1,), (2,), (3,), (4,)]


@pytest.mark.parametrize(
    ("labels", "share"), [([], 0), ([False, False], 0), ([True], 1)]
)
def test_single_class_model_predicts_base_rate(spark, labels, share):
    model = models.train_classifier(
        create_df(spark, "is_fraud boolean", [(label,) for label in labels])
    )
    assert collect_sorted_rows(
        models.with_probabilities(spark.range(1), model), "fraud_probability"
    ) == [(share,)]

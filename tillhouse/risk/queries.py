"""Queries that compute risk features, scores and models from a directory of raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, when

from tillhouse.cleanse.events import cleanse_events
from tillhouse.functions.times import utc_month, within_days
from tillhouse.identity.graph import MASTER_ID_COLUMN, assign_master_ids
from tillhouse.plans.dates import BATCH_START
from tillhouse.plans.views import Views
from tillhouse.risk import features, models, scores
from tillhouse.risk.refit import refit_month
from tillhouse.risk.scores import (
    EQUAL_WEIGHTS,
    FLAG_THRESHOLD,
    REVIEW_QUEUE_SIZE,
    TERMS,
    Weights,
)
from tillhouse.sources.tables import read_table
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.scratch import (
    intermediates,
    materialize,
    materialize_with_metrics,
)
from tillhouse.storage.table import Table


def _orders(views: Views) -> DataFrame:
    return materialize(features.select_scorable_orders(views.orders))


def risk_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-order fraud features from the customer's order history and account age."""
    views = Views(spark, data_dir)
    return features.with_order_features(_orders(views), views.sign_ups)


def risk_event_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer's events in the ten minutes before each order, as a bot detection signal."""
    views = Views(spark, data_dir)
    orders = _orders(views)
    with_counts = features.with_trailing_counts(
        orders, event_velocity=features.velocity_spans(orders, views.event_facts)
    )
    return with_counts.select("order_id", MASTER_ID_COLUMN, "event_velocity")


def risk_distinct_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer's exact distinct IP count over the seven days up to each order."""
    views = Views(spark, data_dir)
    with_counts = features.with_trailing_counts(
        _orders(views), distinct_ips_last_7d=features.ip_spans(views.event_facts)
    )
    return with_counts.select("order_id", MASTER_ID_COLUMN, "distinct_ips_last_7d")


def risk_distinct_ips_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the trailing seven-day distinct IP count per user and day."""
    return features.estimate_daily_distinct_ips(Views(spark, data_dir).events)


def risk_order_scores(
    spark: SparkSession,
    data_dir: str,
    weights: Weights = EQUAL_WEIGHTS,
    threshold: float = FLAG_THRESHOLD,
) -> DataFrame:
    """Compute each order's weighted risk score, its terms, and whether it is flagged for manual review."""
    scored = scores.with_scores(
        risk_order_features(spark, data_dir), weights, threshold
    )
    return scored.select(
        "order_id", MASTER_ID_COLUMN, "order_timestamp", *TERMS, "risk_score", "flagged"
    )


def risk_review_queue(
    spark: SparkSession, data_dir: str, queue_size: int = REVIEW_QUEUE_SIZE
) -> DataFrame:
    """Write and return the review queue: each day's highest-risk orders that have no verdict yet."""
    table = Lakehouse.scratch(spark)["gold.review_queue"]
    reviews = read_table(spark, data_dir, "order_reviews")
    table.overwrite(
        scores.review_queue(risk_order_scores(spark, data_dir), reviews, queue_size)
    )
    return table.read()


def risk_score_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the weighted score's precision and recall against review verdicts at thresholds 1 to 10."""
    return scores.evaluate_thresholds(
        risk_order_scores(spark, data_dir), read_table(spark, data_dir, "order_reviews")
    )


def risk_weights_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the four term weights on review verdicts, then write and return them."""
    table = Lakehouse.scratch(spark)["gold.risk_weights"]
    reviews = read_table(spark, data_dir, "order_reviews")
    table.overwrite(models.fit_weights(risk_order_scores(spark, data_dir), reviews))
    return table.read()


def gold_user_risk_scores(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    weights: Weights = EQUAL_WEIGHTS,
) -> DataFrame:
    """Write and return each customer's risk features and score as of ``run_date`` (default: the latest order date)."""
    views = Views(spark, data_dir)
    table = Lakehouse.scratch(spark)["gold.user_risk_scores"]
    with intermediates():
        orders = _orders(views)
        run_date = run_date or scores.last_order_date(orders)
        # Only IPs from the last seven days are needed, so null out older metadata to avoid shuffling and parsing it.
        in_ip_window = within_days("event_timestamp", run_date, features.IP_WINDOW.days)
        events = cleanse_events(
            views.raw("bronze_events").withColumn(
                "metadata", when(in_ip_window, col("metadata"))
            )
        )
        events = materialize(
            assign_master_ids(events, views.graph, "inner").select(
                MASTER_ID_COLUMN, "event_timestamp", "ip"
            )
        )
        customer_risk = scores.compute_customer_risk(
            orders,
            views.sign_ups,
            events,
            events.filter(in_ip_window),
            run_date,
            weights,
        )
        scores.save_customer_risk(table, customer_risk, run_date)
    return table.read()


def risk_model_train(
    spark: SparkSession,
    data_dir: str,
    holdout_start: str = BATCH_START,
    registry: Table | None = None,
) -> DataFrame:
    """Train and save a fraud classifier, and return its predicted probabilities for the holdout set."""
    views = Views(spark, data_dir)
    registry = registry or models.session_registry(spark, data_dir)
    predictions = models.train_and_save(
        registry, _build_model_inputs(views), views.raw("order_reviews"), holdout_start
    )
    return predictions.select("order_id", "is_fraud", "fraud_probability")


def risk_model_score(
    spark: SparkSession, data_dir: str, registry: Table | None = None
) -> DataFrame:
    """Write and return each order's fraud probability from the latest model, training one first if none exists."""
    views = Views(spark, data_dir)
    table = Lakehouse.scratch(spark)["gold.scored_orders"]
    registry = registry or models.session_registry(spark, data_dir)
    inputs = _build_model_inputs(views)
    if not registry.exists:
        inputs = materialize(inputs)
        models.train_and_save(registry, inputs, views.raw("order_reviews"), BATCH_START)
    table.overwrite(models.score_orders(registry, inputs))
    return table.read()


def risk_monthly_refit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return scores for all orders, refitting each month's weights on verdicts from before that month."""
    lake = Lakehouse.scratch(spark)
    reviews = read_table(spark, data_dir, "order_reviews")
    with intermediates():
        orders = risk_order_features(spark, data_dir)
        orders, (months,) = materialize_with_metrics(
            orders, collect_set(utc_month("order_timestamp").cast("string"))
        )
        for month in sorted(months) or [BATCH_START]:
            refit_month(lake, orders, reviews, date.fromisoformat(month))
    return lake["gold.monthly_risk_scores"].read()


def _build_model_inputs(views: Views) -> DataFrame:
    return models.build_model_inputs(_orders(views), views.sign_ups, views.event_facts)

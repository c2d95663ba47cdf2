"""Weighted order risk scores, the manual review queue, and the daily customer risk table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.functions.numbers import round_score, coalesce_zero, safe_divide
from tillhouse.functions.times import utc_date
from tillhouse.identity.graph import MASTER_ID_COLUMN
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.risk.features import velocity_spans, with_order_features
from tillhouse.storage.table import Table

FLAG_THRESHOLD = 6.0
REVIEW_QUEUE_SIZE = 20


@dataclass(frozen=True)
class Weights:
    """The weight of each term in the risk score."""

    frequency_term: float = 1.0
    amount_term: float = 1.0
    account_age_term: float = 1.0
    address_term: float = 1.0


EQUAL_WEIGHTS = Weights()
TERMS = tuple(asdict(EQUAL_WEIGHTS))


def with_scores(
    features: DataFrame,
    weights: Weights = EQUAL_WEIGHTS,
    threshold: float = FLAG_THRESHOLD,
) -> DataFrame:
    """Add the four ``TERMS``, their weighted sum ``risk_score``, and ``flagged`` for whether it meets ``threshold``.

    Terms that cannot be computed default to 0. The time from sign-up to first purchase is clamped to at least a minute.
    """
    minutes = col("minutes_to_first_purchase")
    terms = {
        "frequency_term": col("order_frequency_last_24h").cast("double"),
        "amount_term": coalesce_zero(
            safe_divide(col("total_amount"), col("avg_order_value_user"))
        ),
        "account_age_term": when(minutes.isNull(), 0.0).otherwise(
            1 / greatest(minutes, lit(1.0))
        ),
        "address_term": col("is_new_shipping_address").cast("double"),
    }
    score = sum(weight * col(term) for term, weight in asdict(weights).items())
    scored = features.withColumns(terms).withColumn("risk_score", score)
    return scored.withColumn("flagged", round_score("risk_score") >= threshold)


def get_review_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the verdicts of closed fraud reviews, with ``order_id`` cast to string to match the conformed orders."""
    return reviews.select(
        col("order_id").cast("string").alias("order_id"), "is_fraud"
    ).dropna()


def review_queue(
    scores: DataFrame, reviews: DataFrame, queue_size: int = REVIEW_QUEUE_SIZE
) -> DataFrame:
    """Return each day's ``queue_size`` highest-risk orders that have no verdict yet."""
    unreviewed = scores.join(get_review_verdicts(reviews), "order_id", "left_anti")
    with_date = unreviewed.withColumn("order_date", utc_date("order_timestamp"))
    ranked = top_n_per_group(
        with_date,
        ["order_date"],
        [round_score("risk_score").desc(), "order_id"],
        queue_size,
    )
    return ranked.select(
        "order_date", "rank_no", "order_id", MASTER_ID_COLUMN, "risk_score"
    )


def evaluate_thresholds(
    scores: DataFrame, reviews: DataFrame, thresholds: Sequence[int] = range(1, 11)
) -> DataFrame:
    """Compute each threshold's confusion matrix, precision and recall against review verdicts in a single pass."""
    examples = scores.join(get_review_verdicts(reviews), "order_id").select(
        "is_fraud", round_score("risk_score").alias("score")
    )
    is_fraud = col("is_fraud")
    matrices = []
    for threshold in thresholds:
        is_flagged = col("score") >= threshold
        conditions = {
            "true_positives": is_flagged & is_fraud,
            "false_positives": is_flagged & ~is_fraud,
            "false_negatives": ~is_flagged & is_fraud,
            "true_negatives": ~is_flagged & ~is_fraud,
        }
        counts = (
            count_if(condition).alias(name) for name, condition in conditions.items()
        )
        matrices.append(struct(lit(threshold).alias("threshold"), *counts))
    true_positives = col("true_positives")
    rates = {
        "precision_rate": safe_divide(
            true_positives, true_positives + col("false_positives")
        ),
        "recall_rate": safe_divide(
            true_positives, true_positives + col("false_negatives")
        ),
    }
    return (
        examples.agg(array(*matrices).alias("matrices"))
        .select(inline("matrices"))
        .withColumns(rates)
    )


def last_order_date(orders: DataFrame) -> date:
    """Return the UTC date of the latest order, or today's date if there are no orders."""
    latest_ts = coalesce(F.max("order_timestamp"), current_timestamp())
    return orders.agg(utc_date(latest_ts)).first()[0]


def compute_customer_risk(
    orders: DataFrame,
    sign_ups: DataFrame,
    events: DataFrame,
    events_last_7d: DataFrame,
    run_date: date,
    weights: Weights = EQUAL_WEIGHTS,
    threshold: float = FLAG_THRESHOLD,
) -> DataFrame:
    """Compute each customer's risk features and maximum score from orders up to and including ``run_date``.

    ``orders`` comes from ``select_scorable_orders``. ``events_last_7d`` covers the seven days ending on ``run_date``.
    """
    run_date_col = lit(run_date)
    orders = orders.filter(utc_date("order_timestamp") <= run_date_col)
    features = with_order_features(
        orders, sign_ups, event_velocity=velocity_spans(orders, events)
    )
    scored = with_scores(features, weights, threshold)
    customer_stats = scored.groupBy(MASTER_ID_COLUMN).agg(
        count("*").alias("order_count"),
        count_if(utc_date("order_timestamp") == run_date_col).alias(
            "order_frequency_last_24h"
        ),
        F.max("avg_order_value_user").alias("avg_order_value_user"),
        F.max("minutes_to_first_purchase").alias("minutes_to_first_purchase"),
        count_if("is_new_shipping_address").alias("new_address_orders"),
        F.max("event_velocity").alias("max_event_velocity"),
        count_if("flagged").alias("flagged_orders"),
        F.max("risk_score").alias("risk_score"),
    )
    ip_counts = events_last_7d.groupBy(MASTER_ID_COLUMN).agg(
        count_distinct("ip").alias("ips")
    )
    return customer_stats.join(ip_counts, MASTER_ID_COLUMN, "left").select(
        run_date_col.alias("run_date"),
        *customer_stats.drop("flagged_orders", "risk_score").columns,
        coalesce_zero("ips").alias("distinct_ips_last_7d"),
        "flagged_orders",
        "risk_score",
    )


def save_customer_risk(table: Table, customer_risk: DataFrame, run_date: date) -> None:
    """Write one day's rows to a table partitioned by ``run_date``. A rerun overwrites only that partition."""
    if [partition_field.column for partition_field in table.layout] != ["run_date"]:
        raise ValueError(f"{table.name} must be partitioned by run_date")
    table.replace(customer_risk, {f"{table.layout[0].name}={run_date.isoformat()}"})

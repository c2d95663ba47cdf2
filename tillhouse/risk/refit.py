"""Monthly point-in-time refit of the risk score weights, using only data available at the start of the month."""

from __future__ import annotations

from dataclasses import astuple
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.functions.times import timestamp_literal, utc_month
from tillhouse.identity.graph import MASTER_ID_COLUMN
from tillhouse.risk.models import learn_weights
from tillhouse.risk.scores import (
    EQUAL_WEIGHTS,
    FLAG_THRESHOLD,
    TERMS,
    Weights,
    with_scores,
)
from tillhouse.storage.lakehouse import Lakehouse

WEIGHT_COLUMNS = tuple(term.replace("_term", "_weight") for term in TERMS)


def refit_month(
    lake: Lakehouse, features: DataFrame, reviews: DataFrame, run_date: date
) -> None:
    """Fit and save the weights for the month of ``run_date`` and score its orders, overwriting only that partition.

    The threshold is the score at which the fraud probability reaches 0.5. The default weights and threshold apply
    until the training data contains both classes.
    """
    weights_table = lake["gold.monthly_risk_weights"]
    scores_table = lake["gold.monthly_risk_scores"]
    month = run_date.replace(day=1)
    month_start = timestamp_literal(month.isoformat())
    partition = {f"{weights_table.layout[0].name}={month.isoformat()}"}
    training_scores = with_scores(features.filter(col("order_timestamp") < month_start))
    fit = learn_weights(
        training_scores, reviews.filter(col("reviewed_at") < month_start)
    )
    weights = (
        [fit.weights[term] for term in TERMS] if fit.weights else astuple(EQUAL_WEIGHTS)
    )
    weights_df = lake.spark.range(1).select(
        lit(month).alias("order_month"),
        lit(fit.example_count).cast("long").alias("example_count"),
        lit(bool(fit.weights)).alias("fitted"),
        *(lit(weight).alias(name) for name, weight in zip(WEIGHT_COLUMNS, weights)),
        lit(-fit.weights.get("intercept", -FLAG_THRESHOLD)).alias("threshold"),
    )
    weights_table.replace(weights_df, partition)

    [weights_row] = weights_table.read(partitions=partition).collect()
    orders = features.filter(utc_month("order_timestamp") == month)
    scores = with_scores(
        orders,
        Weights(*(weights_row[name] for name in WEIGHT_COLUMNS)),
        weights_row.threshold,
    )
    fit_columns = (
        lit(weights_row[field.name]).cast(field.dataType).alias(field.name)
        for field in weights_df.schema
    )
    scores_table.replace(
        scores.select(
            "order_id", MASTER_ID_COLUMN, *fit_columns, "risk_score", "flagged"
        ),
        partition,
    )

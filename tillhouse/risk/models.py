"""MLlib models trained on fraud review verdicts: the risk score weights and a classifier over all features."""

from __future__ import annotations

from datetime import datetime
from functools import cache
from threading import Lock
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, current_timestamp, lit, max_by

from tillhouse.functions.times import timestamp_literal
from tillhouse.identity.graph import MASTER_ID_COLUMN
from tillhouse.risk.features import ip_spans, velocity_spans, with_order_features
from tillhouse.risk.scores import TERMS, Weights, get_review_verdicts
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.scratch import materialize, materialize_with_metrics
from tillhouse.storage.table import Table

FLAG_PROBABILITY = 0.5

# Counts and amounts span orders of magnitude, so they are log-transformed. These expressions are
# saved as part of the model pipeline to prevent training-serving skew.
PREPARED_FEATURES = {
    "x_frequency": "ln(order_frequency_last_24h)",
    "x_repeated": "order_frequency_last_24h > 1",
    "x_amount": "log1p(greatest(total_amount, 0))",
    "x_relative_amount": "log1p(greatest(try_divide(total_amount, avg_order_value_user), 0))",
    "x_account_age": "log1p(greatest(minutes_to_first_purchase, 0))",
    "x_hasty": "minutes_to_first_purchase < 60",
    "x_no_account": "minutes_to_first_purchase IS NULL",
    "x_new_address": "is_new_shipping_address",
    "x_velocity": "log1p(event_velocity)",
    "x_addresses": "log1p(distinct_ips_last_7d)",
}

# Threads in one application may train concurrently, but the registry, like any table, allows one writer at a time.
_REGISTRY_LOCK = Lock()


class FitResult(NamedTuple):
    """Training counts from ``learn_weights``, plus the term weights and ``intercept`` if both classes were present."""

    example_count: int
    fraud_count: int
    weights: dict[str, float]


def learn_weights(scores: DataFrame, reviews: DataFrame) -> FitResult:
    """Fit a logistic regression on the four score terms, using review verdicts as labels.

    The objective is the summed log loss plus half the squared weights. MLlib averages the loss, hence ``1 / n``.
    """
    label = col("is_fraud").cast("double").alias("label")
    examples = scores.join(get_review_verdicts(reviews), "order_id").select(
        *TERMS, "is_fraud", label
    )
    examples, (example_count, fraud_count) = materialize_with_metrics(
        examples, count("*"), count_if("is_fraud")
    )
    if not 0 < fraud_count < example_count:
        return FitResult(example_count, fraud_count, {})
    estimator = LogisticRegression(
        regParam=1 / example_count, standardization=False, tol=1e-10, maxIter=500
    )
    model = estimator.fit(
        VectorAssembler(inputCols=list(TERMS), outputCol="features").transform(examples)
    )
    return FitResult(
        example_count,
        fraud_count,
        dict(zip(TERMS, model.coefficients.toArray().tolist()))
        | {"intercept": model.intercept},
    )


def fit_weights(scores: DataFrame, reviews: DataFrame) -> DataFrame:
    """Run ``learn_weights`` and return a DataFrame with one row per weight."""
    fit = learn_weights(scores, reviews)
    rows = [
        (term, weight, fit.example_count, fit.fraud_count)
        for term, weight in fit.weights.items()
    ]
    return scores.sparkSession.createDataFrame(
        rows, "term string, weight double, example_count long, fraud_count long"
    )


def as_weights(weights_df: DataFrame) -> Weights:
    """Convert the output of ``fit_weights`` to ``Weights`` for scoring."""
    return Weights(
        **{
            row.term: row.weight
            for row in weights_df.filter(col("term").isin(*TERMS)).collect()
        }
    )


def build_model_inputs(
    orders: DataFrame, sign_ups: DataFrame, events: DataFrame
) -> DataFrame:
    """Add all classifier features to the output of ``select_scorable_orders``."""
    spans = {
        "event_velocity": velocity_spans(orders, events),
        "distinct_ips_last_7d": ip_spans(events),
    }
    return with_order_features(orders, sign_ups, **spans)


def train_classifier(examples: DataFrame) -> PipelineModel:
    """Train the classifier on the output of ``build_model_inputs``, labelled with ``is_fraud``.

    If only one class is present, return a constant model that predicts the observed fraud rate.
    """
    example_count, fraud_count = _class_counts(examples).first()
    if not 0 < fraud_count < example_count:
        constant_sql = f"SELECT *, {fraud_count / max(example_count, 1)}D AS fraud_probability FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=constant_sql)])
    features_sql = ", ".join(
        f"coalesce(double({expr}), 0) AS {name}"
        for name, expr in PREPARED_FEATURES.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {features_sql} FROM __THIS__"),
        VectorAssembler(inputCols=list(PREPARED_FEATURES), outputCol="features"),
        LogisticRegression(regParam=1 / example_count, tol=1e-8),
    ]
    return Pipeline(stages=stages).fit(
        examples.withColumn("label", col("is_fraud").cast("double"))
    )


def with_probabilities(inputs: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted ``fraud_probability``, and ``flagged`` for whether it is at least ``FLAG_PROBABILITY``."""
    scored = model.transform(inputs)
    if "fraud_probability" not in scored.columns:
        scored = scored.withColumn(
            "fraud_probability", vector_to_array(col("probability"))[1]
        )
    is_flagged = col("fraud_probability") >= FLAG_PROBABILITY
    return scored.select(
        *inputs.columns, "fraud_probability", is_flagged.alias("flagged")
    )


def evaluate_holdout(predictions: DataFrame) -> DataFrame:
    """Return one row with the example count, fraud count and ROC AUC (null unless both classes are present)."""
    counts = _class_counts(predictions)
    example_count, fraud_count = counts.first()
    auc = None
    if 0 < fraud_count < example_count:
        labelled = predictions.select(
            "fraud_probability", col("is_fraud").cast("double").alias("label")
        )
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="fraud_probability"
        ).evaluate(labelled)
    return counts.withColumn("area_under_roc", lit(auc).cast("double"))


@cache
def session_registry(spark: SparkSession, data_dir: str) -> Table:
    """Return the session-scoped model registry for ``data_dir``, used when the caller does not provide one."""
    return Lakehouse.scratch(spark)["gold.risk_models"]


def save_model(registry: Table, model: PipelineModel, metrics: DataFrame) -> None:
    """Save a model, then register it with its metrics, so readers never see a partially written model."""
    model_path = registry.folder.make_unique("models/") + "/pipeline"
    model.save(registry.folder.locate(model_path))
    entry = metrics.withColumns(
        {"model": lit(model_path), "trained_at": current_timestamp()}
    )
    with _REGISTRY_LOCK:
        registry.append(entry.withColumn("model_no", lit(registry.head.version + 1)))


def load_model(registry: Table) -> PipelineModel:
    """Load the latest model from the registry."""
    model_path = registry.read().agg(max_by("model", "model_no")).first()[0]
    return PipelineModel.load(registry.folder.locate(model_path))


def train_and_save(
    registry: Table,
    inputs: DataFrame,
    reviews: DataFrame,
    holdout_start: datetime | str,
) -> DataFrame:
    """Train on labelled orders before ``holdout_start``, evaluate on the rest, and save the model with its metrics.

    Returns the predictions for the holdout set.
    """
    examples = materialize(inputs.join(get_review_verdicts(reviews), "order_id"))
    is_holdout = col("order_timestamp") >= timestamp_literal(holdout_start)
    model = train_classifier(examples.filter(~is_holdout))
    predictions = with_probabilities(examples.filter(is_holdout), model)
    save_model(registry, model, evaluate_holdout(predictions))
    return predictions


def score_orders(registry: Table, inputs: DataFrame) -> DataFrame:
    """Predict the fraud probability of each order from ``build_model_inputs`` using the latest model."""
    return with_probabilities(inputs, load_model(registry)).select(
        "order_id", MASTER_ID_COLUMN, "fraud_probability", "flagged"
    )


def _class_counts(examples: DataFrame) -> DataFrame:
    return examples.agg(
        count("*").alias("example_count"), count_if("is_fraud").alias("fraud_count")
    )

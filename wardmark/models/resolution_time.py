"""Predict the resolution time of a new request from features available at intake.

Resolution times are approximately log-normal, so ln(1 + hours) is fitted with an additive model that has one
effect per feature. Backfitting is implemented with aggregations and joins, and the model is stored as a table
of effects, so every feature value is learned regardless of cardinality.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    log1p,
    percentile_approx,
    struct,
    to_json,
    when,
)

from wardmark.functions.clock import timestamp_ntz_literal
from wardmark.models.evaluation import EvaluationResult, report_metrics
from wardmark.operators.requests import project_points
from wardmark.operators.skew import lookup_join
from wardmark.operators.spatial_join import PolygonIndex
from wardmark.reports.durations import with_hours
from wardmark.scratch import checkpoint
from wardmark.sinks.warehouse import Warehouse

MODEL_NAME = "resolution_time"

# To avoid target leakage, no feature is derived from the status, closing or resolution columns.
FEATURE_EXPRESSIONS = {
    "agency": "upper(trim(intake.agency))",
    "complaint": "upper(trim(intake.customer_ct))",
    "district": "geoid",
    "weekday": "dayofweek(date(created_date))",
    "hour": "hour(created_date)",
}

# Pseudo-count added to each feature value's request count to shrink its effect towards zero.
_SHRINKAGE = 0.5
_BACKFIT_ITERATIONS = 2


def predict_resolution_time(
    warehouse: Warehouse,
    requests: DataFrame,
    index: PolygonIndex,
    train_before: datetime,
) -> EvaluationResult:
    """Train on requests closed before ``train_before`` and predict for those created at or after it."""
    examples = checkpoint(_build_examples(requests, index))
    cutoff = timestamp_ntz_literal(train_before)
    train_df = examples.filter(col("label").isNotNull() & (col("closed_date") < cutoff))
    test_df = examples.filter(col("created_date") >= cutoff)

    median_label = train_df.agg(percentile_approx("label", 0.5)).first()[0]
    if median_label is None:
        log_predictions = test_df.withColumn("prediction", lit(0.0))
    else:
        log_predictions = _predict(
            test_df, warehouse.save(f"models/{MODEL_NAME}", _fit(train_df))
        )

    predictions = checkpoint(
        log_predictions.selectExpr(
            "sr_number",
            "hours AS actual_hours",
            "expm1(greatest(prediction, 0D)) AS predicted_hours",
        )
    )
    log_actual = log1p("actual_hours")
    metrics = predictions.agg(
        count("actual_hours").alias("test_requests"),
        avg(F.abs(log_actual - log1p("predicted_hours"))).alias("log_error"),
        avg(F.abs(log_actual - lit(median_label))).alias("median_log_error"),
    )
    return report_metrics(warehouse, MODEL_NAME, predictions, metrics)


def _build_examples(requests: DataFrame, index: PolygonIndex) -> DataFrame:
    """Return one row per request, with its duration and the ``intake`` fields from its earliest record."""
    points = project_points(
        requests, "created_date", "closed_date", "customer_ct", "agency"
    )
    tagged_points = index.tag(points, keep_unmatched=True)
    intake = when(
        col("created_date").isNotNull(), struct("created_date", "customer_ct", "agency")
    )
    per_request = tagged_points.groupBy("sr_number").agg(
        F.min("created_date").alias("created_date"),
        F.max("closed_date").alias("closed_date"),
        F.min(intake).alias("intake"),
        F.min("geoid").alias("geoid"),
    )
    return with_hours(per_request).withColumn("label", log1p("hours"))


def _with_features(examples: DataFrame) -> DataFrame:
    """Add JSON-encoded features, so that null is its own category, and the constant intercept column ``overall``."""
    feature_columns = {
        name: to_json(array(F.expr(expr))) for name, expr in FEATURE_EXPRESSIONS.items()
    }
    return examples.withColumns({"overall": lit(""), **feature_columns})


def _fit(train_df: DataFrame) -> DataFrame:
    """Fit each feature in turn to its partial residuals and return ``(trait, value, effect)`` rows."""
    intercept = train_df.agg(avg("label")).first()[0]
    group_stats = (
        _with_features(train_df)
        .groupBy("overall", *FEATURE_EXPRESSIONS)
        .agg(count("*").alias("requests"), (avg("label") - intercept).alias("residual"))
    )
    group_stats = checkpoint(
        group_stats.withColumns(
            {f"{feature}_effect": lit(0.0) for feature in FEATURE_EXPRESSIONS}
        )
    )
    for feature in [*FEATURE_EXPRESSIONS] * _BACKFIT_ITERATIONS:
        partial_residual = col("residual") + col(f"{feature}_effect")
        effect = F.sum(partial_residual * col("requests")) / (
            F.sum("requests") + _SHRINKAGE
        )
        joined = lookup_join(
            group_stats,
            group_stats.groupBy(feature).agg(effect.alias("effect")),
            [feature],
        )
        updates = {
            "residual": partial_residual - col("effect"),
            f"{feature}_effect": col("effect"),
        }
        group_stats = checkpoint(joined.withColumns(updates).drop("effect"))
    effects_sql = ", ".join(
        f"'{feature}', {feature}, {feature}_effect" for feature in FEATURE_EXPRESSIONS
    )
    stack_sql = f"stack({len(FEATURE_EXPRESSIONS) + 1}, 'overall', overall, {intercept}D, {effects_sql}) AS (trait, value, effect)"
    return group_stats.selectExpr(stack_sql).distinct()


def _predict(examples: DataFrame, effects: DataFrame) -> DataFrame:
    """Sum the feature effects for each request. Values not seen in training contribute nothing."""
    feature_values = _with_features(examples).unpivot(
        ["sr_number", "hours"], ["overall", *FEATURE_EXPRESSIONS], "trait", "value"
    )
    matched = lookup_join(feature_values, effects, ["trait", "value"])
    return matched.groupBy("sr_number", "hours").agg(
        F.sum("effect").alias("prediction")
    )

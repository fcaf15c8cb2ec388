"""Predict the district of requests without usable coordinates from their address fields.

The model is a rule table that maps each feature hash (``clue``), such as a tax lot or a combination of
zip code and community board, to its most frequent district. Each request takes the prediction of its
highest-confidence rule. Training is a single aggregation, and the model scales with the number of addresses.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from wardmark.functions.clock import timestamp_ntz_literal
from wardmark.models.evaluation import EvaluationResult, report_metrics
from wardmark.operators.requests import project_points
from wardmark.operators.skew import lookup_join, spread_join
from wardmark.operators.spatial_join import PolygonIndex
from wardmark.scratch import checkpoint
from wardmark.sinks.warehouse import Warehouse

MODEL_NAME = "missing_district"

# The columns in each feature group. The first group is empty, so it matches every request as a fallback.
FEATURE_GROUPS = (
    (),
    ("incident_zip",),
    ("community_board",),
    ("sanitation_section",),
    ("incident_zip", "sanitation_section"),
    ("incident_zip", "sanitation_section", "community_board"),
    ("incident_zip", "incident_address"),
    ("bbl",),
)
_ZIP_GROUP_INDEX = FEATURE_GROUPS.index(("incident_zip",))
_FEATURE_COLUMNS = sorted({name for group in FEATURE_GROUPS for name in group})


def predict_missing_district(
    warehouse: Warehouse,
    requests: DataFrame,
    index: PolygonIndex,
    train_before: datetime,
) -> EvaluationResult:
    """Train on requests with a known district created before ``train_before``, save the model and predict the rest.

    In the output, ``subset`` is ``test`` if the request's coordinates resolve to a district, and ``unplaced`` otherwise.
    """
    tagged_df = checkpoint(
        index.tag(
            project_points(_with_feature_hashes(requests), "created_date", "clues"),
            keep_unmatched=True,
        )
    )
    subset = (
        when(count("geoid") == 0, "unplaced")
        .when(F.min("created_date") < timestamp_ntz_literal(train_before), "train")
        .otherwise("test")
    )
    subsets_df = tagged_df.groupBy("sr_number").agg(subset.alias("subset"))
    tagged_df = checkpoint(
        spread_join(
            tagged_df.select("sr_number", "geoid", "clues"), subsets_df, ["sr_number"]
        ).distinct()
    )
    train_df = tagged_df.filter("subset = 'train' AND geoid IS NOT NULL")
    inference_df = tagged_df.filter("subset != 'train'")

    rules_df = warehouse.save(f"models/{MODEL_NAME}", _learn_rules(train_df))
    predictions_df = checkpoint(_apply_rules(inference_df.drop("geoid"), rules_df))
    metrics_df = _evaluate_predictions(
        predictions_df, inference_df.select("sr_number", "geoid").dropna().distinct()
    )
    return report_metrics(
        warehouse, MODEL_NAME, predictions_df.drop("zip_geoid"), metrics_df
    )


def _with_feature_hashes(requests: DataFrame) -> DataFrame:
    """Add ``clues``: one hash per feature group, ignoring case and spaces, or null if any of its fields is blank."""
    normalised_df = requests.withColumns(
        {
            name: expr(f"nullif(upper(replace({name}, ' ')), '')")
            for name in _FEATURE_COLUMNS
        }
    )
    hash_exprs = (
        f"if(concat({', '.join(group)}) IS NULL, NULL, xxhash64({', '.join([str(group_index), *group])}))"
        for group_index, group in enumerate(FEATURE_GROUPS)
    )
    return normalised_df.withColumn("clues", array(*map(expr, hash_exprs)))


def _explode_feature_hashes(df: DataFrame) -> DataFrame:
    return (
        df.select("*", posexplode("clues").alias("kind", "clue"))
        .drop("clues")
        .filter("clue IS NOT NULL")
    )


def _learn_rules(train_df: DataFrame) -> DataFrame:
    """Return each feature hash's most frequent district and the estimated probability that it is correct for a new request."""
    counts_df = checkpoint(
        _explode_feature_hashes(train_df)
        .groupBy("kind", "clue", "geoid")
        .count()
        .groupBy("kind", "clue")
        .agg(
            F.min(struct(-col("count"), "geoid"))["geoid"].alias("predicted_geoid"),
            F.max("count").alias("votes"),
            F.sum("count").alias("seen"),
        )
    )
    # The vote that selected the district is not independent evidence, so replace it with the feature group's prior.
    prior = coalesce(avg(try_divide(col("votes") - 1, col("seen") - 1)), lit(0.5))
    priors_df = counts_df.groupBy("kind").agg(prior.alias("record"))
    return counts_df.join(broadcast(priors_df), "kind").selectExpr(
        "clue", "predicted_geoid", "(votes - 1 + record) / seen AS confidence"
    )


def _apply_rules(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    best_rule = F.max(struct("confidence", "predicted_geoid"))
    zip_baseline = F.min(when(col("kind") == _ZIP_GROUP_INDEX, col("predicted_geoid")))
    return (
        lookup_join(_explode_feature_hashes(df), rules_df, ["clue"], "left")
        .groupBy("sr_number", "subset")
        .agg(
            best_rule["predicted_geoid"].alias("predicted_geoid"),
            coalesce(best_rule["confidence"], lit(0.0)).alias("confidence"),
            zip_baseline.alias("zip_geoid"),
        )
    )


def _evaluate_predictions(predictions_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    return (
        predictions_df.join(labels_df, "sr_number")
        .groupBy("sr_number")
        .agg(
            expr("count_if(predicted_geoid = geoid) AS hit"),
            expr("count_if(zip_geoid = geoid) AS zip_hit"),
        )
        .agg(
            count("*").alias("test_requests"),
            avg("hit").alias("accuracy"),
            avg("zip_hit").alias("zip_code_accuracy"),
        )
    )

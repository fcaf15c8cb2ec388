"""Evaluation metric reporting for the prediction jobs."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardmark.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """A model's predictions and its evaluation metrics on held-out data."""

    predictions: DataFrame
    scores: dict[str, float | None]


def report_metrics(
    warehouse: Warehouse, model_name: str, predictions: DataFrame, metrics_df: DataFrame
) -> EvaluationResult:
    """Save and log the single-row ``metrics_df`` under ``model_name``."""
    metrics = warehouse.save(f"scores/{model_name}", metrics_df).first().asDict()
    log.info("Scores of %s: %s", model_name, metrics)
    return EvaluationResult(predictions, metrics)

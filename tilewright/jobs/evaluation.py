"""Evaluate predictions against a baseline on a holdout set."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.plans.scratch import materialize_with_metrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationMetrics:
    """The evaluated rows with model and baseline MAE and RMSE. The metrics are None if there are no rows."""

    rows: DataFrame
    model_mae: float | None
    model_rmse: float | None
    baseline_mae: float | None
    baseline_rmse: float | None


def evaluate(
    holdout: DataFrame, actual_col: str, predicted_col: str, baseline_col: str
) -> EvaluationMetrics:
    """Materialize the predictions, compute their error metrics in the same pass, and log the metrics."""
    metric_exprs = {}
    for name, column in (("model", predicted_col), ("baseline", baseline_col)):
        error = F.col(column) - F.col(actual_col)
        metric_exprs |= {
            f"{name}_mae": F.avg(F.abs(error)),
            f"{name}_rmse": F.sqrt(F.avg(error * error)),
        }
    rows, metrics = materialize_with_metrics(holdout, **metric_exprs)
    log.info("held-out errors of %s: %s", predicted_col, metrics)
    return EvaluationMetrics(rows, **metrics)

"""Time-based train/test splits and evaluation metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.functions.times import timestamp_ntz_literal
from delaylake.ml.delay_classifier import LABEL


def known_before(split_time: datetime) -> Column:
    """Match point-in-time rows whose features and outcome were both known before ``split_time``."""
    return (F.col("cutoff_at") < timestamp_ntz_literal(split_time)) & (
        F.col("actual_arrival") < timestamp_ntz_literal(split_time)
    )


def predicted_from(split_time: datetime) -> Column:
    """Match point-in-time rows whose prediction cutoff is at or after ``split_time``."""
    return F.col("cutoff_at") >= timestamp_ntz_literal(split_time)


def area_under_roc(scored: DataFrame) -> float:
    """Compute the exact ROC AUC, giving ties half credit. Both classes must be present."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="delay_probability", labelCol=LABEL, numBins=0
    )
    return evaluator.evaluate(scored)


def confusion_counts(
    df: DataFrame, label_col: str, prediction_col: str
) -> dict[tuple, int]:
    """Return the confusion matrix as row counts keyed by ``(actual, predicted)``."""
    rows = df.groupBy(label_col, prediction_col).count().collect()
    return {(row[label_col], row[prediction_col]): row["count"] for row in rows}


def accuracy(confusion: dict[tuple, int]) -> float | None:
    """Return the fraction of correct predictions, or None if the confusion matrix is empty."""
    correct = sum(
        count for (actual, predicted), count in confusion.items() if actual == predicted
    )
    return correct / sum(confusion.values()) if confusion else None

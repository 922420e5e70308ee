"""Regression model that forecasts a voyage's arrival delay in hours."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.ml.delay_classifier import CONDITION_FEATURES, feature_pipeline
from delaylake.ml.evaluation import known_before, predicted_from


@dataclass(frozen=True)
class ForecastResult:
    """Predictions, the fitted model, and the MAE of the model and of a training-median baseline."""

    predictions: DataFrame
    model: PipelineModel | None = None
    model_error: float | None = None
    median_error: float | None = None


def forecast(features: DataFrame, forecast_from: datetime) -> ForecastResult:
    """Train on materialized point-in-time rows known before ``forecast_from`` and predict later rows.

    Huber loss keeps rare multi-week delays from inflating every prediction. If there are no training
    rows, no model is fitted and the predictions are null.
    """
    delay = F.col("delay_hours")
    training = features.filter(delay.isNotNull() & known_before(forecast_from))
    to_predict = features.filter(predicted_from(forecast_from))
    # Spark's median keeps one count per distinct value, which is cheap for low-cardinality whole hours.
    median = training.agg(F.median(delay)).first()[0]
    if median is None:
        null_prediction = F.lit(None).cast("double").alias("predicted_delay_hours")
        return ForecastResult(to_predict.select("voyage_id", delay, null_prediction))

    regression = LinearRegression(
        labelCol="delay_hours",
        predictionCol="predicted_delay_hours",
        loss="huber",
        maxIter=50,
        tol=1e-4,
    )
    model = feature_pipeline(CONDITION_FEATURES, regression).fit(training)
    predictions = model.transform(to_predict).select(
        "voyage_id", delay, "predicted_delay_hours"
    )
    errors = predictions.agg(
        F.avg(F.abs(delay - F.col("predicted_delay_hours"))),
        F.avg(F.abs(delay - median)),
    )
    return ForecastResult(predictions, model, *errors.first())

"""Binary classifier that predicts a voyage's probability of arriving late."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.operators.frames import all_not_null
from delaylake.schemas import CONDITIONS, SCORE

LABEL = "is_delayed"
CONDITION_FEATURES = tuple(CONDITIONS)
ALL_FEATURES = ("days_to_arrival", *CONDITION_FEATURES)

# SQL transforms for each feature. asinh compresses outliers, such as an arrival that was entered a
# month off. A weather risk of 0 means no observations rather than calm, so it gets an indicator.
_MODEL_INPUTS = {
    "days_to_arrival": ("asinh(days_to_arrival)",),
    "route_historical_delay_avg": ("asinh(route_historical_delay_avg)",),
    "weather_risk_score": (
        "greatest(weather_risk_score, 0)",
        "double(weather_risk_score <= 0)",
    ),
    "port_congestion_index": ("asinh(port_congestion_index)",),
}


class OneClassError(ValueError):
    """Raised when the training data does not contain both delayed and on-time voyages."""


def logistic_regression() -> LogisticRegression:
    """Create the default classifier. Light regularization keeps coefficients finite on separable data."""
    return LogisticRegression(labelCol=LABEL, regParam=1e-3, maxIter=50, tol=1e-5)


def feature_pipeline(feature_names: Sequence[str], estimator: Estimator) -> Pipeline:
    """Chain feature preprocessing and ``estimator`` so that a saved model accepts raw features."""
    expressions = [
        expression for feature in feature_names for expression in _MODEL_INPUTS[feature]
    ]
    input_cols = [f"model_input_{index}" for index in range(len(expressions))]
    select_list = ", ".join(
        f"{sql} AS {name}" for sql, name in zip(expressions, input_cols, strict=True)
    )
    preprocessor = SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
    return Pipeline(
        stages=[
            preprocessor,
            VectorAssembler(inputCols=input_cols, outputCol="features"),
            estimator,
        ]
    )


def training_view(features: DataFrame) -> DataFrame:
    """Select the four features and the label from the feature table, omitting the voyage ID."""
    return features.select(*ALL_FEATURES, LABEL)


def train(
    df: DataFrame, feature_names: Sequence[str], classifier: Estimator | None = None
) -> PipelineModel:
    """Fit a classifier on the rows whose features and label are all non-null.

    MLlib would silently fit a constant model to a single class, so that case raises
    :class:`OneClassError`. ``df`` is read more than once and should be materialized.
    """
    training = df.filter(all_not_null(*feature_names, LABEL)).select(
        *feature_names, LABEL
    )
    min_label, max_label = training.agg(F.min(LABEL), F.max(LABEL)).first()
    if min_label == max_label:
        reason = (
            "there are no training rows"
            if min_label is None
            else f"every label is {min_label}"
        )
        raise OneClassError(
            f"training needs both labels of {LABEL}, 0 and 1, but {reason}"
        )
    return feature_pipeline(feature_names, classifier or logistic_regression()).fit(
        training
    )


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``delay_probability`` and ``predicted_is_delayed`` columns to ``features``."""
    probability = vector_to_array("probability")[1].alias("delay_probability")
    return (
        model.transform(features)
        .select(*features.columns, probability)
        .withColumn(
            "predicted_is_delayed", (F.col("delay_probability") > 0.5).cast("int")
        )
    )


def filter_upcoming(features: DataFrame) -> DataFrame:
    """Filter the feature table to voyages due today or later."""
    return features.filter(F.col("days_to_arrival") >= 0)


def score_upcoming(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Score the upcoming voyages in the feature table."""
    return score(model, filter_upcoming(features)).select(*SCORE)


def sort_by_delay_probability(scores: DataFrame) -> DataFrame:
    """Sort scores by descending delay probability."""
    return scores.orderBy(F.desc("delay_probability"), "voyage_id")

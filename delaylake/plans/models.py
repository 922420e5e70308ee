"""Model training, persistence and inference jobs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.functions.times import utc_now, timestamp_ntz_literal
from delaylake.ml import delay_classifier, notice_classifier
from delaylake.ml.backtest import BacktestResult, backtest, select_classifier
from delaylake.ml.delay_classifier import ALL_FEATURES, CONDITION_FEATURES
from delaylake.ml.delay_hours import ForecastResult, forecast
from delaylake.ml.evaluation import accuracy, confusion_counts
from delaylake.ml.explanations import compute_feature_means, explain
from delaylake.ml.topics import assign_topics, find_topics
from delaylake.operators.analysis import vessel_activity, with_risk, with_vessel_name
from delaylake.operators.embeddings import deduplicate_notices
from delaylake.operators.features import (
    Conditions,
    build_outcome_features,
    point_in_time_features,
)
from delaylake.operators.frames import create_report_df
from delaylake.sources.datasets import Dataset
from delaylake.storage.lake import Lake
from delaylake.storage.scratch import materialize, materialized

log = logging.getLogger(__name__)


def train_delay_model(lake: Lake) -> None:
    """Train the delay classifier on the stored feature table and overwrite the saved model."""
    train_df = delay_classifier.training_view(lake.gold.features.read())
    lake.gold.delay_model.save(delay_classifier.train(train_df, ALL_FEATURES))


def publish_scores(lake: Lake) -> DataFrame:
    """Score upcoming voyages with the saved model, write the scores and return them in descending order."""
    gold = lake.gold
    gold.scores.replace(
        delay_classifier.score_upcoming(gold.delay_model.load(), gold.features.read())
    )
    return delay_classifier.sort_by_delay_probability(gold.scores.read())


def explain_scores(lake: Lake) -> DataFrame:
    """Return per-feature contributions to the saved model's score for each upcoming voyage."""
    features = lake.gold.features.read()
    baseline = compute_feature_means(features, ALL_FEATURES)
    return explain(
        lake.gold.delay_model.load(),
        delay_classifier.filter_upcoming(features),
        baseline,
    )


def train_outcome_model(data: Dataset, lake: Lake) -> Conditions:
    """Train and save a classifier on completed voyages only, and return the conditions used in training."""
    voyages = data.voyages()
    conditions = Conditions.of(voyages, data.weather(), data.notices()).stored()
    with materialized(build_outcome_features(voyages, conditions)) as train_df:
        lake.gold.outcome_model.save(
            delay_classifier.train(train_df, CONDITION_FEATURES)
        )
    return conditions


def publish_watchlist(data: Dataset, lake: Lake, as_of: datetime | None = None) -> None:
    """Overwrite the watchlist with upcoming arrivals and their heuristic and model risk scores."""
    conditions = train_outcome_model(data, lake)
    has_future_eta = F.col("estimated_arrival") >= timestamp_ntz_literal(
        as_of or utc_now()
    )
    upcoming_voyages = data.voyages().filter(
        F.col("actual_arrival").isNull() & has_future_eta
    )
    scored = delay_classifier.score(
        lake.gold.outcome_model.load(), conditions.attach(upcoming_voyages)
    )
    scored_with_names = with_vessel_name(scored, vessel_activity(data.positions()))
    lake.gold.watchlist.replace(
        with_risk(scored_with_names, conditions.weather, data.notices())
    )


def backtest_delay_model(data: Dataset, test_from: datetime) -> BacktestResult:
    """Backtest the classifier on voyages from ``test_from`` onward and log the metrics."""
    result = backtest(_materialize_point_in_time_features(data), test_from)
    log.info(
        "backtest: AUC %s, counts by (actual, predicted) %s",
        result.auc,
        result.confusion,
    )
    return result


def select_delay_model(
    data: Dataset, lake: Lake, validation_months: Sequence[str]
) -> DataFrame:
    """Evaluate candidate classifiers on each validation month and save the best with the comparison report."""
    selection = select_classifier(
        _materialize_point_in_time_features(data), validation_months
    )
    if selection.model is None:
        log.warning(
            "no month had both labels in its training and test rows; no model was saved"
        )
    else:
        lake.gold.selected_model.save(selection.model, selection.report)
    return selection.report


def forecast_delay_hours(
    data: Dataset, lake: Lake, forecast_from: datetime
) -> ForecastResult:
    """Forecast delay hours from ``forecast_from`` onward and save the model with its error metrics."""
    result = forecast(_materialize_point_in_time_features(data), forecast_from)
    if result.model is not None:
        metrics = (result.model_error, result.median_error)
        log.info(
            "mean absolute error: %s hours, against %s for the training median",
            *metrics,
        )
        schema = {"model_error": "double", "median_error": "double"}
        lake.gold.hours_model.save(
            result.model, create_report_df(lake.spark, [metrics], schema)
        )
    return result


def learn_notice_categories(
    data: Dataset, lake: Lake, test_from: datetime
) -> DataFrame:
    """Train a classifier on the labelled notices and apply it to all current notices.

    Labelled notices issued on or after ``test_from`` are held out as a test set, and test accuracy is logged.
    """
    data_split = (
        F.when(F.col("reviewed_category").isNull(), "unlabelled")
        .when(F.col("issued_at") >= timestamp_ntz_literal(test_from), "test")
        .otherwise("train")
    )
    notices = materialize(
        deduplicate_notices(data.notices())
        .join(
            notice_classifier.get_unanimous_labels(data.table("notice_labels")),
            "doc_id",
            "left",
        )
        .select(
            "doc_id", "reviewed_category", data_split.alias("data_split"), "doc_text"
        )
    )
    train_df = notices.filter(F.col("data_split") == "train")
    if train_df.isEmpty():
        return notices.drop("doc_text").withColumn(
            "delay_category", F.lit(None).cast("string")
        )

    lake.gold.notice_model.save(notice_classifier.train(train_df))
    predictions = notice_classifier.classify(lake.gold.notice_model.load(), notices)
    test_predictions = predictions.filter(F.col("data_split") == "test")
    confusion = confusion_counts(
        test_predictions, "reviewed_category", "delay_category"
    )
    log.info(
        "test accuracy %s, counts by (actual, predicted) %s",
        accuracy(confusion),
        confusion,
    )
    return predictions


def discover_topics(vectors: DataFrame, lake: Lake) -> DataFrame:
    """Cluster notices by their packed vectors, save the centroids and return the cluster assignments."""
    with materialized(vectors) as materialized_vectors:
        topics = find_topics(materialized_vectors)
    lake.gold.topic_centres.replace(topics.centres)
    return topics.members


def place_in_topics(vectors: DataFrame, lake: Lake) -> DataFrame:
    """Assign each notice to the nearest saved topic centroid without reclustering."""
    return assign_topics(vectors, lake.gold.topic_centres.read())


def _materialize_point_in_time_features(data: Dataset) -> DataFrame:
    return materialize(
        point_in_time_features(data.voyages(), data.weather(), data.notices())
    )

"""Queries for feature engineering, model training and prediction."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from delaylake.ml.delay_classifier import training_view
from delaylake.operators import features
from delaylake.plans import gold, models
from delaylake.queries.dates import AS_OF, LAST_MONTH, VALIDATION_MONTHS
from delaylake.sources.datasets import open_dataset
from delaylake.storage.lake import Lake


def delay_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build and return the feature table, including the label column."""
    return _create_lake_with_features(spark, data_dir, as_of).gold.features.read()


def delay_training_data(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the delay model's training data: the four features and the label, without the voyage ID."""
    return training_view(delay_features(spark, data_dir, as_of))


def delay_model_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Train and save the delay model, then score upcoming voyages by delay probability."""
    lake = _create_lake_with_features(spark, data_dir, as_of)
    models.train_delay_model(lake)
    return models.publish_scores(lake)


def delay_score_explanations(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the four feature contributions to each upcoming voyage's delay probability."""
    lake = _create_lake_with_features(spark, data_dir, as_of)
    models.train_delay_model(lake)
    return models.explain_scores(lake)


def training_data_leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training data from voyages with known outcomes, using a leave-one-out route average."""
    dataset = open_dataset(spark, data_dir)
    voyages = dataset.voyages()
    conditions = features.Conditions.of(voyages, dataset.weather(), dataset.notices())
    return features.build_outcome_features(voyages, conditions)


def upcoming_voyage_watchlist(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return upcoming voyages with their heuristic risk score and predicted delay probability."""
    lake = Lake.scratch(spark)
    models.publish_watchlist(open_dataset(spark, data_dir), lake, as_of)
    return lake.gold.watchlist.read()


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time features as of 48 hours before each voyage's estimated arrival."""
    dataset = open_dataset(spark, data_dir)
    features_df = features.point_in_time_features(
        dataset.voyages(), dataset.weather(), dataset.notices()
    )
    return features_df.drop("actual_arrival")


def delay_model_backtest(
    spark: SparkSession, data_dir: str, test_from: datetime = LAST_MONTH
) -> DataFrame:
    """Return classifier scores and actual outcomes for an out-of-time holdout set of voyages."""
    return models.backtest_delay_model(open_dataset(spark, data_dir), test_from).scored


def delay_hours_forecast(
    spark: SparkSession, data_dir: str, forecast_from: datetime = LAST_MONTH
) -> DataFrame:
    """Predict the delay in hours for recent and upcoming voyages."""
    dataset = open_dataset(spark, data_dir)
    return models.forecast_delay_hours(
        dataset, Lake.scratch(spark), forecast_from
    ).predictions


def delay_model_selection(
    spark: SparkSession, data_dir: str, months: Sequence[str] = VALIDATION_MONTHS
) -> DataFrame:
    """Evaluate three classifiers on successive validation months and flag the selected model."""
    return models.select_delay_model(
        open_dataset(spark, data_dir), Lake.scratch(spark), months
    )


def notice_classifier_learned(
    spark: SparkSession, data_dir: str, test_from: datetime = LAST_MONTH
) -> DataFrame:
    """Predict each notice's delay category with a classifier trained on labelled notices."""
    dataset = open_dataset(spark, data_dir)
    return models.learn_notice_categories(dataset, Lake.scratch(spark), test_from)


def _create_lake_with_features(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> Lake:
    lake = Lake.scratch(spark)
    gold.publish_features(open_dataset(spark, data_dir), lake, as_of)
    return lake

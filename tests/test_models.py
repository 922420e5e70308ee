"""Evaluate models on held-out voyages and notices, and check invariants of their output."""

from __future__ import annotations

import math
from itertools import permutations

import pandas as pd
import pytest

from delaylake import schemas
from delaylake.ml import delay_classifier
from delaylake.ml.backtest import select_classifier
from delaylake.ml.delay_classifier import ALL_FEATURES, OneClassError
from delaylake.ml.delay_hours import forecast
from delaylake.ml.explanations import compute_feature_means
from delaylake.plans import gold, models
from delaylake.queries import predictions, replays
from delaylake.queries.dates import AS_OF, LAST_MONTH, VALIDATION_MONTHS
from delaylake.sources.datasets import Archive
from delaylake.storage.lake import Lake
from tests.support import (
    ts,
    create_df,
    collect_sorted_rows,
    run_reference_sql,
    write_archive,
)

TIMESTAMP_SCHEMA = {"cutoff_at": "timestamp_ntz", "actual_arrival": "timestamp_ntz"}
POINT_IN_TIME_SCHEMA = schemas.FEATURES | schemas.DELAY | TIMESTAMP_SCHEMA


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return Archive(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def trained(spark, sample, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    gold.publish_features(sample, lake, AS_OF)
    models.train_delay_model(lake)
    return lake


@pytest.fixture(scope="module")
def history(sample):
    """Return the reference SQL's point-in-time features, with the time each label became known."""
    arrivals = run_reference_sql("schedules_upsert_current", sample.path).select(
        ["voyage_id", "actual_arrival"]
    )
    return (
        run_reference_sql("point_in_time_features", sample.path)
        .join(arrivals, "voyage_id")
        .to_pandas()
    )


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def make_labelled_row(month: int, delay_hours: int | None) -> dict:
    timestamp = ts(f"2025-{month:02d}-10")
    label = None if delay_hours is None else int(delay_hours > 0)
    timestamps = {"cutoff_at": timestamp, "actual_arrival": timestamp}
    return (
        dict.fromkeys(ALL_FEATURES, 0)
        | timestamps
        | {"delay_hours": delay_hours, "is_delayed": label}
    )


def test_saved_model_scores_upcoming_voyages_in_descending_order(trained):
    features = trained.gold.features.read().toPandas()
    scores = models.publish_scores(trained).toPandas()
    upcoming = features[features.days_to_arrival >= 0]
    assert sorted(scores.voyage_id.fillna("")) == sorted(upcoming.voyage_id.fillna(""))
    assert scores.delay_probability.is_monotonic_decreasing
    assert scores.delay_probability.between(0, 1).all()
    assert (scores.predicted_is_delayed == (scores.delay_probability > 0.5)).all()
    assert scores.delay_probability.mean() < features.is_delayed.mean()


def test_reloaded_model_produces_same_scores(trained, lake):
    features_df = trained.gold.features.read()
    model = delay_classifier.train(
        delay_classifier.training_view(features_df), ALL_FEATURES
    )
    lake.gold.delay_model.save(model)
    original_scores, reloaded_scores = (
        collect_sorted_rows(delay_classifier.score_upcoming(classifier, features_df))
        for classifier in (model, lake.gold.delay_model.load())
    )
    assert original_scores == reloaded_scores


@pytest.mark.parametrize(
    ("delays", "message"),
    [([], "no training rows"), ([5, 6, None], "every label is 1")],
)
def test_training_requires_both_classes(spark, delays, message):
    training_df = create_df(
        spark, POINT_IN_TIME_SCHEMA, [make_labelled_row(3, delay) for delay in delays]
    )
    with pytest.raises(OneClassError, match=message):
        delay_classifier.train(training_df, ALL_FEATURES)


def test_explanations_match_shapley_values_of_saved_model(spark, trained):
    features_df = trained.gold.features.read()
    explanations = models.explain_scores(trained).toPandas()
    assert (
        len(explanations) == 4 * delay_classifier.filter_upcoming(features_df).count()
    )

    voyage = explanations[
        explanations.groupby("voyage_id").feature.transform("size") == 4
    ]
    voyage = voyage[voyage.voyage_id == voyage.voyage_id.min()].set_index("feature")
    baseline = compute_feature_means(features_df, ALL_FEATURES)
    feature_orders = list(permutations(ALL_FEATURES))
    feature_values = voyage.feature_value
    coalition_rows = [
        baseline | dict(feature_values[list(order[:size])])
        for order in feature_orders
        for size in range(5)
    ]
    coalitions_df = create_df(
        spark, dict.fromkeys(ALL_FEATURES, "double"), coalition_rows
    )
    scores = (
        delay_classifier.score(trained.gold.delay_model.load(), coalitions_df)
        .toPandas()
        .delay_probability
    )
    for feature in ALL_FEATURES:
        marginal_gains = [
            scores.diff()[5 * i + order.index(feature) + 1]
            for i, order in enumerate(feature_orders)
        ]
        assert voyage.contribution[feature] == pytest.approx(
            sum(marginal_gains) / len(marginal_gains)
        )
    probability_delta = (
        voyage.delay_probability.iloc[0] - voyage.baseline_probability.iloc[0]
    )
    assert (voyage.contribution.sum(), voyage.share.sum()) == pytest.approx(
        (probability_delta, 1)
    )


def test_watchlist_scores_correlate_with_route_history(spark, sample):
    watchlist = predictions.upcoming_voyage_watchlist(spark, sample.path).toPandas()
    voyages = (
        run_reference_sql("schedules_upsert_current", sample.path)
        .to_pandas()
        .set_index("voyage_id")
    )
    route_average = voyages.groupby(
        ["origin_port", "destination_port"]
    ).delay_hours.transform("mean")
    assert (
        watchlist.delay_probability.corr(
            watchlist.voyage_id.map(route_average).fillna(0)
        )
        > 0.2
    )
    assert (
        abs(
            watchlist.delay_probability.mean()
            - (voyages.delay_hours.dropna() > 0).mean()
        )
        < 0.3
    )


def test_backtest_beats_chance_on_held_out_voyages(sample, history):
    result = models.backtest_delay_model(sample, LAST_MONTH)
    scored = result.scored.toPandas()
    held_out = history[history.is_delayed.notna() & (history.cutoff_at >= LAST_MONTH)]
    assert sorted(scored.voyage_id) == sorted(held_out.voyage_id)
    assert result.auc == pytest.approx(
        area_under_roc(scored.is_delayed, scored.delay_probability)
    )
    assert result.auc >= 0.65
    assert (
        result.confusion
        == scored.groupby(["is_delayed", "predicted_is_delayed"]).size().to_dict()
    )


def test_model_selection_saves_best_candidate_with_metrics(sample, history, lake):
    report_df = models.select_delay_model(sample, lake, VALIDATION_MONTHS)
    metrics = report_df.toPandas()
    labelled = history[history.is_delayed.notna()]
    for row in metrics.itertuples():
        test_start = pd.Timestamp(row.test_month)
        assert (
            row.train_rows
            == (
                (labelled.cutoff_at < test_start)
                & (labelled.actual_arrival < test_start)
            ).sum()
        )
        assert (
            row.test_rows
            == (labelled.cutoff_at.dt.strftime("%Y-%m") == row.test_month).sum()
        )
    assert (
        list(metrics.candidate[metrics.chosen])
        == [metrics.groupby("candidate").auc.mean().idxmax()] * 3
    )
    assert metrics.auc[metrics.chosen].min() >= 0.62
    assert collect_sorted_rows(
        lake.gold.selected_model.metrics()
    ) == collect_sorted_rows(report_df)
    assert lake.gold.selected_model.load().stages


def test_no_model_is_selected_without_both_classes(spark):
    labelled_df = create_df(
        spark,
        POINT_IN_TIME_SCHEMA,
        [
            make_labelled_row(2, 5),
            make_labelled_row(3, 5),
            make_labelled_row(3, 0),
            make_labelled_row(4, 5),
        ],
    )
    selection = select_classifier(labelled_df, VALIDATION_MONTHS)
    assert collect_sorted_rows(selection.report, "auc", "chosen") == [(None, False)] * 9
    assert selection.model is None


def test_delay_hours_forecast_beats_median_baseline(sample, history, lake):
    result = models.forecast_delay_hours(sample, lake, LAST_MONTH)
    scored = result.predictions.toPandas()
    assert sorted(scored.voyage_id) == sorted(
        history.voyage_id[history.cutoff_at >= LAST_MONTH]
    )
    is_training = (history.cutoff_at < LAST_MONTH) & (
        history.actual_arrival < LAST_MONTH
    )
    median = history.delay_hours[is_training].median()
    expected_maes = [
        (scored.delay_hours - predicted).abs().mean()
        for predicted in (scored.predicted_delay_hours, median)
    ]
    assert list(lake.gold.hours_model.metrics().first()) == pytest.approx(expected_maes)
    assert result.model_error <= 0.98 * result.median_error


@pytest.mark.parametrize("delays", [[], [4], [4, 4, 4], [0, 900]])
def test_delay_hours_forecast_handles_small_or_empty_training_set(spark, delays):
    features_df = create_df(
        spark,
        POINT_IN_TIME_SCHEMA,
        [
            *(make_labelled_row(3, delay) for delay in delays),
            make_labelled_row(5, None),
        ],
    )
    ((predicted,),) = collect_sorted_rows(
        forecast(features_df, LAST_MONTH).predictions, "predicted_delay_hours"
    )
    assert math.isfinite(predicted) if delays else predicted is None


@pytest.mark.parametrize(
    ("size", "least_accuracy"), [("sf0.01", 0.55), ("sf0.1", 0.85)]
)
def test_notice_classifier_meets_minimum_accuracy_on_test_split(
    spark, data_root, size, least_accuracy
):
    classified = predictions.notice_classifier_learned(
        spark, str(data_root / size)
    ).toPandas()
    held_out = classified[classified.data_split == "test"]
    assert classified.doc_id.is_unique
    assert set(classified.delay_category) == set(schemas.DELAY_CATEGORIES)
    assert (
        held_out.delay_category == held_out.reviewed_category
    ).mean() >= least_accuracy


def test_notice_classifier_trains_only_on_consistent_labels_before_cutoff(
    spark, tmp_path
):
    # Synthetic notices.
    notices = [
        ("agreed", None, "dense fog", ts("2025-04-30")),
        ("untimed", None, "picket line", None),
        ("later", None, "DENSE FOG", LAST_MONTH),
        ("disputed", None, "picket", None),
        ("empty", None, None, None),
    ]
    labels = [
        ("agreed", "weather"),
        ("agreed", "unclear"),
        ("untimed", "strike"),
        ("later", "customs"),
    ]
    labels += [("disputed", "strike"), ("disputed", "weather"), ("empty", None)]
    archive = write_archive(
        tmp_path, port_notices=[(*row, AS_OF) for row in notices], notice_labels=labels
    )
    rows_by_id = {
        doc_id: rest
        for doc_id, *rest in collect_sorted_rows(
            predictions.notice_classifier_learned(spark, archive)
        )
    }
    assert rows_by_id.pop("empty")[2] in {"weather", "strike"}
    assert rows_by_id == {
        "agreed": ["weather", "train", "weather"],
        "untimed": ["strike", "train", "strike"],
        "later": ["customs", "test", "weather"],
        "disputed": [None, "unlabelled", "strike"],
    }


def test_stream_scoring_uses_only_historical_data(spark, sample):
    scored = replays.stream_delay_scoring(spark, sample.path).toPandas()
    schedules, weather, notices = (
        run_reference_sql(name, sample.path).to_pandas()
        for name in ("typed_schedules", "typed_weather", "categorised_notices")
    )
    planned_voyages = schedules.query(
        "loaded_at >= '2025-05-25' and actual_arrival.isna()"
    )
    schedules, weather, notices = (
        df.query("loaded_at < '2025-05-25'") for df in (schedules, weather, notices)
    )

    route_keys = ["origin_port", "destination_port"]
    sort_columns = [
        "loaded_at",
        "actual_arrival",
        "estimated_arrival",
        "vessel_mmsi",
        *route_keys,
    ]
    voyages = (
        schedules.sort_values(sort_columns, na_position="first")
        .groupby("voyage_id")
        .tail(1)
    )
    weather_stats = (
        weather.groupby("voyage_id")
        .agg({"wind_speed_knots": "mean", "wave_height_m": "max"})
        .fillna(0)
    )
    weather_risks = (
        weather_stats.wind_speed_knots / 100 + weather_stats.wave_height_m / 20
    ).clip(upper=1)
    route_averages = (
        voyages.groupby(route_keys)
        .delay_hours.mean()
        .rename("route_historical_delay_avg")
    )
    expected = planned_voyages.join(route_averages, route_keys).assign(
        weather_risk_score=planned_voyages.voyage_id.map(weather_risks),
        port_congestion_index=planned_voyages.destination_port.map(
            notices.port_code.value_counts()
        ),
    )
    assert len(scored) == len(expected)
    schedule_keys = ["voyage_id", "loaded_at"]
    totals = [
        df.groupby(schedule_keys)[list(schemas.CONDITIONS)].sum()
        for df in (scored, expected)
    ]
    assert totals[0].to_numpy() == pytest.approx(totals[1].to_numpy())
    assert (
        scored.groupby(list(schemas.CONDITIONS)).delay_probability.nunique().max() == 1
    )
    assert scored.delay_probability.corr(scored.route_historical_delay_avg) > 0.2

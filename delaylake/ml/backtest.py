"""Out-of-time backtesting and model selection for delay classifiers."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import product
from statistics import fmean

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.concurrency import map_concurrently
from delaylake.functions.times import month_label
from delaylake.ml.delay_classifier import (
    CONDITION_FEATURES,
    LABEL,
    logistic_regression,
    score,
    train,
)
from delaylake.ml.evaluation import (
    area_under_roc,
    confusion_counts,
    known_before,
    predicted_from,
)
from delaylake.operators.frames import all_not_null, create_report_df
from delaylake.schemas import SELECTION_REPORT

CANDIDATE_CLASSIFIERS: Mapping[str, Callable[[], Estimator]] = {
    "logistic regression": logistic_regression,
    "decision tree, depth 4": lambda: DecisionTreeClassifier(
        labelCol=LABEL, maxDepth=4, minInstancesPerNode=20, seed=42
    ),
    "random forest, 20 trees of depth 5": lambda: RandomForestClassifier(
        labelCol=LABEL, numTrees=20, maxDepth=5, minInstancesPerNode=10, seed=42
    ),
}


@dataclass(frozen=True)
class BacktestResult:
    """Scored test rows, their ROC AUC (None if undefined) and the confusion matrix."""

    scored: DataFrame
    auc: float | None
    confusion: dict[tuple, int]


@dataclass(frozen=True)
class ModelSelectionResult:
    """Monthly AUC for each candidate, and the best model, if any, refitted on all labelled rows."""

    report: DataFrame
    model: PipelineModel | None


def backtest(features: DataFrame, test_from: datetime) -> BacktestResult:
    """Train on materialized point-in-time rows known before ``test_from`` and score later rows."""
    labelled = features.filter(all_not_null(LABEL))
    model = train(labelled.filter(known_before(test_from)), CONDITION_FEATURES)
    scored = score(model, labelled.filter(predicted_from(test_from))).select(
        "voyage_id", LABEL, "delay_probability", "predicted_is_delayed"
    )
    confusion = confusion_counts(scored, LABEL, "predicted_is_delayed")
    has_both_labels = len({actual for actual, _ in confusion}) == 2
    return BacktestResult(
        scored, area_under_roc(scored) if has_both_labels else None, confusion
    )


def select_classifier(
    features: DataFrame,
    months: Sequence[str],
    candidates: Mapping[str, Callable[[], Estimator]] = CANDIDATE_CLASSIFIERS,
) -> ModelSelectionResult:
    """Select a classifier by walk-forward validation, with one fold per ``yyyy-MM`` month.

    Each fold trains on the data known before its month. The candidate with the highest mean ROC AUC
    is selected, with ties broken by candidate order. A fold is not scored unless both its training
    and test sets contain both classes.
    """
    spark = features.sparkSession
    labelled = features.filter(all_not_null(LABEL))
    folds = {month: _Fold.of(labelled, month) for month in months}

    def evaluate_trial(trial: tuple[str, str]) -> float | None:
        name, month = trial
        return folds[month].validate(candidates[name]())

    trials = list(product(candidates, months))
    aucs = dict(
        zip(trials, map_concurrently(spark, evaluate_trial, trials), strict=True)
    )
    scored_months = [month for month, fold in folds.items() if fold.has_both_labels]
    best_name = model = None
    if scored_months:
        best_name = max(
            candidates, key=lambda name: fmean(aucs[name, m] for m in scored_months)
        )
        model = train(labelled, CONDITION_FEATURES, candidates[best_name]())

    report_rows = [
        (
            number,
            month,
            name,
            fold.train_rows,
            fold.test_rows,
            aucs[name, month],
            name == best_name,
        )
        for number, name in enumerate(candidates, start=1)
        for month, fold in folds.items()
    ]
    return ModelSelectionResult(
        create_report_df(spark, report_rows, SELECTION_REPORT), model
    )


@dataclass(frozen=True)
class _Fold:
    training: DataFrame
    test: DataFrame
    train_rows: int
    test_rows: int
    has_both_labels: bool

    @classmethod
    def of(cls, labelled: DataFrame, month: str) -> _Fold:
        def contains_both_labels(in_split: Column) -> Column:
            return F.count_if(in_split & (F.col(LABEL) == 1)).between(
                1, F.count_if(in_split) - 1
            )

        is_training = known_before(datetime.strptime(month, "%Y-%m"))
        is_test = month_label(F.col("cutoff_at")) == month
        stats = labelled.agg(
            F.count_if(is_training),
            F.count_if(is_test),
            contains_both_labels(is_training) & contains_both_labels(is_test),
        )
        return cls(
            labelled.filter(is_training), labelled.filter(is_test), *stats.first()
        )

    def validate(self, classifier: Estimator) -> float | None:
        if not self.has_both_labels:
            return None
        return area_under_roc(
            score(train(self.training, CONDITION_FEATURES, classifier), self.test)
        )

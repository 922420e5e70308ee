"""Shapley value feature attributions for delay classifier predictions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import comb

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.ml.delay_classifier import score
from delaylake.operators.joins import lookup_join


def compute_feature_means(
    training: DataFrame, feature_names: Sequence[str]
) -> dict[str, float]:
    """Compute the mean of each feature, for use as the attribution baseline."""
    return (
        training.agg(*(F.avg(name).alias(name) for name in feature_names))
        .first()
        .asDict()
    )


def explain(
    model: PipelineModel, df: DataFrame, baseline: Mapping[str, float]
) -> DataFrame:
    """Compute exact Shapley values, returning one row per input row and feature.

    A voyage's ``contribution`` values sum to its ``delay_probability`` minus the
    ``baseline_probability``, and ``share`` is each feature's fraction of the total absolute
    contribution. The method is model-agnostic: each distinct feature vector is scored once per
    feature subset, with the remaining features set to their baseline values.
    """
    feature_names = list(baseline)
    num_features = len(feature_names)
    subset = F.col("subset")

    def in_subset(index: int) -> Column:
        return F.getbit(subset, F.lit(index)) == 1

    def shapley_value(index: int) -> Column:
        # A subset's weight is positive if it contains the feature and negative otherwise.
        weights = F.lit(
            [
                1 / (num_features * comb(num_features - 1, k))
                for k in range(num_features)
            ]
        )
        size = F.bit_count(subset)
        weight = F.when(in_subset(index), F.get(weights, size - 1)).otherwise(
            -F.get(weights, size)
        )
        return F.sum(weight * F.col("delay_probability"))

    def subset_probability(bitmask: int) -> Column:
        return F.max(F.when(subset == bitmask, F.col("delay_probability")))

    keyed = df.select("voyage_id", F.struct(*feature_names).alias("actual"))
    masked_features = (
        keyed.select("actual")
        .distinct()
        .withColumn(
            "subset", F.explode(F.sequence(F.lit(0), F.lit(2**num_features - 1)))
        )
        .withColumns(
            {
                name: F.when(in_subset(index), F.col("actual")[name]).otherwise(
                    baseline[name]
                )
                for index, name in enumerate(feature_names)
            }
        )
    )
    attributions = (
        F.struct(
            F.lit(name).alias("feature"),
            F.col("actual")[name].cast("double").alias("feature_value"),
            shapley_value(index).alias("contribution"),
        )
        for index, name in enumerate(feature_names)
    )
    explanations = (
        score(model, masked_features)
        .groupBy("actual")
        .agg(
            subset_probability(2**num_features - 1).alias("delay_probability"),
            subset_probability(0).alias("baseline_probability"),
            F.array(*attributions).alias("parts"),
        )
    )
    abs_total = F.aggregate(
        "parts", F.lit(0.0), lambda acc, x: acc + F.abs(x["contribution"])
    )
    return (
        lookup_join(keyed, explanations, "actual")
        .select(
            "voyage_id",
            "delay_probability",
            "baseline_probability",
            F.inline("parts"),
            abs_total.alias("total"),
        )
        .withColumn("share", F.zeroifnull(F.try_divide(F.abs("contribution"), "total")))
        .drop("total")
    )

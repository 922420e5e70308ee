"""Score documents for toxicity with a convolutional classifier and flag them using per-language thresholds."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.llm.batches import with_arrow_columns
from delaylake.llm.text_cnn import NetworkShape, TextCNN
from delaylake.operators.frames import all_not_null, max_row_per_key, union_all
from delaylake.operators.joins import lookup_join
from delaylake.storage.scratch import materialized

DEFAULT_THRESHOLD = 0.3

# Number of evenly spaced steps in the threshold grid search.
_THRESHOLD_STEPS = 100


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 4_000,
    max_bytes: int = 24 * 2**20,
    shape: NetworkShape = NetworkShape(),
    seed: int = 0,
) -> TextCNN:
    """Train on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Samples up to ``max_per_label`` full documents per label by hash, capped at ``max_bytes`` of text in
    total. Scores are corrected to match the class prior of the full label set. Duplicates count once,
    and a text or document with conflicting labels is treated as toxic. Null labels, ids and texts are
    ignored. With only one class, every text is scored as that class; with no examples, every text scores 0.
    """
    doc_labels = (
        labels.where(all_not_null("doc_id", "toxic"))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    examples = _sample_per_label(docs, doc_labels, max_per_label, max_bytes // 2, seed)
    is_toxic = examples["toxic"].to_numpy()
    model = TextCNN(shape, seed).fit(examples["text"].combine_chunks(), is_toxic)
    if 0 < (n_sampled_toxic := is_toxic.sum()) < len(is_toxic):
        n_toxic, n_clean = doc_labels.agg(
            F.count_if("toxic"), F.count_if(~F.col("toxic"))
        ).first()
        model.output_bias += math.log(n_toxic / n_clean) - math.log(
            n_sampled_toxic / (len(is_toxic) - n_sampled_toxic)
        )
    return model


def score_toxicity(docs: DataFrame, model: TextCNN) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1, based only on each row's full ``text``.

    Null and empty texts are scored as texts with no words. Rows are scored independently, so
    duplicate rows and empty tables need no special handling.
    """
    return with_arrow_columns(
        docs,
        lambda texts: {"score": model.scores(texts)},
        ["text"],
        {"score": "double"},
    )


def calibrate_thresholds(
    holdout: DataFrame, false_negative_cost: float = 7 / 3, min_toxic: int = 10
) -> DataFrame:
    """Find the ``threshold`` per ``lang`` with the lowest misclassification cost, given ``score`` and ``toxic``.

    A false positive costs 1 and a false negative costs ``false_negative_cost``. Ties go to the threshold
    closest to the optimum for perfectly calibrated scores, which is 0.3 at the default cost. The rows
    must be held out from training. A null language is its own group, null labels are ignored, and
    languages with fewer than ``min_toxic`` toxic rows get no threshold.
    """
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    is_toxic = F.col("toxic") == 1
    threshold = F.col("candidate") / _THRESHOLD_STEPS
    cost = F.when(F.col("step") >= F.col("candidate"), F.col("clean")).otherwise(
        F.col("toxic") * false_negative_cost
    )
    candidates = (
        holdout.where(all_not_null("score", "toxic"))
        .groupBy("lang", score_bin)
        .agg(F.count_if(is_toxic).alias("toxic"), F.count_if(~is_toxic).alias("clean"))
        .withColumn(
            "candidate", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", threshold.alias("threshold"))
        .agg(F.round(-F.sum(cost), 6).alias("gain"), F.sum("toxic").alias("n_toxic"))
        .where(F.col("n_toxic") >= min_toxic)
        .withColumn(
            "nearness", -F.abs(F.col("threshold") - 1 / (1 + false_negative_cost))
        )
    )
    return max_row_per_key(candidates, ["lang"], ["gain", "nearness"]).select(
        "lang", "threshold", "n_toxic"
    )


def flag_toxic(
    scored_docs: DataFrame, thresholds: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add the ``threshold`` for each row's ``lang`` (or ``default``) and set ``flagged`` to ``score >= threshold``."""
    # Struct equality is null-safe, so a null language also matches its threshold.
    keyed_docs = scored_docs.select(
        F.struct("lang").alias("key"), F.struct("*").alias("row")
    )
    threshold = F.coalesce("threshold", F.lit(default))
    row = (
        F.col("row")
        .withField("threshold", threshold)
        .withField("flagged", F.col("row.score") >= threshold)
    )
    joined = lookup_join(
        keyed_docs, thresholds.select(F.struct("lang").alias("key"), "threshold"), "key"
    )
    return joined.select(row.alias("row")).select("row.*")


def _sample_per_label(
    docs: DataFrame,
    doc_labels: DataFrame,
    rows_per_label: int,
    bytes_per_label: int,
    seed: int,
) -> pa.Table:
    """Return ``text`` and ``toxic`` for a sample of distinct texts per label, in pseudorandom order."""

    def sample_by_hash(df: DataFrame, key_col: str) -> DataFrame:
        sort_key = F.xxhash64(F.lit(seed), key_col)
        return union_all(
            df.where(predicate).orderBy(sort_key).limit(rows_per_label)
            for predicate in ("toxic", "NOT toxic")
        )

    candidates = (
        docs.select(
            "doc_id",
            "text",
            F.xxhash64("text").alias("key"),
            F.octet_length("text").alias("bytes"),
        )
        .join(F.broadcast(sample_by_hash(doc_labels, "doc_id")), "doc_id")
        .where(F.col("bytes") <= bytes_per_label)
        .groupBy("key", "bytes", "text")
        .agg(F.max("toxic").alias("toxic"))
    )
    with materialized(candidates) as texts:
        sizes = (
            sample_by_hash(texts.drop("text"), "key")
            .toArrow()
            .sort_by("key")
            .to_pandas()
        )
        keys_within_budget = sizes.key[
            sizes.groupby("toxic").bytes.cumsum() <= bytes_per_label
        ]
        keys = docs.sparkSession.createDataFrame(
            pa.table({"key": keys_within_budget.to_numpy()})
        )
        return texts.join(F.broadcast(keys), "key").toArrow().sort_by("key")

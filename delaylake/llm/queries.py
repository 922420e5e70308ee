"""Predefined corpus jobs. Each takes a SparkSession and a folder of tables, and returns per-document results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.llm import quality_rules, sentence_pieces, toxicity
from delaylake.llm.batches import with_small_arrow_batches
from delaylake.llm.corpus import (
    PIECE_MODEL_FILE,
    assign_fold,
    read_table,
    tokenizer_file,
)
from delaylake.llm.decontamination import find_contamination
from delaylake.llm.importance import ImportanceModel, resample
from delaylake.llm.jaccard_join import find_near_duplicates
from delaylake.llm.language_id import LanguageModel, identify_languages
from delaylake.llm.line_dedup import dedup_lines
from delaylake.llm.ranking import hash_uniform
from delaylake.operators.joins import broadcast_if_small
from delaylake.storage.scratch import materialize

# Fraction of the toxicity labels held out from training for threshold calibration.
CALIBRATION_SHARE = 0.1


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are exact or near-duplicates of an earlier line anywhere in the corpus."""
    deduplicated = dedup_lines(
        with_small_arrow_batches(
            read_table(spark, folder, "documents").select("doc_id", "text")
        )
    )
    n_removed = F.size("removed_lines").cast("long").alias("n_removed")
    return deduplicated.select("doc_id", "n_lines", n_removed, "removed_lines", "text")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words overlapping benchmark items, with a digest of those items' IDs."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _list_digest("item_ids").alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def sentence_piece_digests(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    model = sentence_pieces.PieceModel(tokenizer_file(PIECE_MODEL_FILE, tokenizers))
    return sentence_pieces.round_trip(
        read_table(spark, folder, "documents"), model
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _list_digest("token_ids").alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample documents resembling those labelled good, at a rate equal to the fraction of good labels."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    good_ids = labels.filter(F.col("quality") == 1).select("doc_id")
    n_good, n_labelled = labels.agg(
        F.count_if(F.col("quality") == 1), F.count("quality")
    ).first()
    model = ImportanceModel.fit(
        docs.join(broadcast_if_small(good_ids, n_good), "doc_id", "left_semi"), docs
    )
    return resample(
        docs, model, k=round(docs.count() * (n_good / n_labelled if n_labelled else 1))
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the documents from training."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", assign_fold(5) == 0
    )
    model = LanguageModel.fit(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "runner_up", "ambiguous"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and rule results, with cutoffs calibrated per language from labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    metrics_df = materialize(
        quality_rules.add_quality_metrics(docs).withColumn("text", F.xxhash64("text"))
    )
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    holdout = metrics_df.join(labels, "doc_id").drop("doc_id").distinct()
    cutoffs = quality_rules.calibrate_cutoffs(
        holdout, "lang", is_good=F.col("quality") == 1
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results_df = quality_rules.apply_rules(metrics_df, "lang", cutoffs)
    return results_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_rules"
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the smallest ID in its near-duplicate cluster, using five-word shingles."""
    return find_near_duplicates(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out one quarter of the labels from training.

    ``predicted`` uses the default threshold, while ``flagged`` uses the per-language threshold.
    """
    held_out = assign_fold(4) == 2
    docs = read_table(spark, folder, "documents")
    labels = (
        read_table(spark, folder, "labels").select("doc_id", "toxic").filter(~held_out)
    )
    is_calibration = hash_uniform("doc_id") < CALIBRATION_SHARE
    model = toxicity.fit_classifier(docs, labels.filter(~is_calibration))
    scored = materialize(
        toxicity.score_toxicity(docs, model).select("doc_id", "lang", "score")
    )
    thresholds = toxicity.calibrate_thresholds(
        scored.join(labels.filter(is_calibration), "doc_id")
    )
    predicted = (
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    flagged = toxicity.flag_toxic(scored, thresholds)
    return flagged.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "threshold", "flagged"
    )


def _list_digest(column: str) -> Column:
    return F.sha2(F.array_join(F.col(column).cast("array<string>"), ","), 256)

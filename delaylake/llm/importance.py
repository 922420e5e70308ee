"""Select documents that resemble a target corpus using importance resampling.

Follows Xie, Santurkar, Ma and Liang, "Data Selection for Language Models via Importance Resampling"
(2023). Two bag-of-n-gram models, one of the target and one of the raw text, give each document an
importance weight. Adding Gumbel noise to the log weights and taking the top k samples k documents
without replacement, in proportion to their weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.concurrency import map_concurrently
from delaylake.llm.arrays import hash_to_bucket, lengths_to_offsets, segment_sums
from delaylake.llm.batches import Columns, with_arrow_columns, compute_histogram
from delaylake.llm.ranking import with_global_position, hash_uniform
from delaylake.llm.words import Words, byte_classes, window_hashes
from delaylake.storage.scratch import ScratchSpace, materialize

# Treat runs of punctuation as tokens and preserve case, since both help identify low-quality text.
_TOKEN_BYTE_CLASSES = byte_classes(rb"[0-9A-Za-z\x80-\xFF]", rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of target to raw probability for each bucket of hashed unigrams and bigrams."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        target: DataFrame,
        raw: DataFrame,
        num_buckets: int = 2**16,
        prior_ngrams: float = 2.0**16,
    ) -> ImportanceModel:
        """Fit the model from the n-gram counts of the ``text`` column in ``target`` and ``raw``.

        The target distribution is smoothed with ``prior_ngrams`` pseudo-counts from the raw distribution.
        A small target therefore does not over-penalise unseen n-grams, and an empty one gives every
        document the same weight.
        """

        def count_ngrams(docs: DataFrame) -> np.ndarray:
            return compute_histogram(
                docs,
                lambda texts: np.concatenate([*_hash_ngrams(texts, num_buckets)[0]]),
                num_buckets,
            )

        target_counts, raw_counts = map_concurrently(
            raw.sparkSession, count_ngrams, [target, raw]
        )
        raw_probs = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
        target_probs = (target_counts + prior_ngrams * raw_probs) / (
            target_counts.sum() + prior_ngrams
        )
        return cls(np.log(target_probs / raw_probs))

    def log_weights(self, texts: pa.Array) -> Columns:
        bucket_ids, counts = _hash_ngrams(texts, len(self.log_ratios))
        totals = (
            segment_sums(self.log_ratios[ids], lengths_to_offsets(count))
            for ids, count in zip(bucket_ids, counts, strict=True)
        )
        return {"n_ngrams": sum(counts), "log_weight": sum(totals)}


def add_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add ``n_ngrams`` and ``log_weight``, which is positive if ``text`` is more likely under the target model.

    Texts are not truncated. A null or empty text has no n-grams and a log weight of 0.
    """
    return with_arrow_columns(
        docs,
        model.log_weights,
        ["text"],
        {"n_ngrams": "bigint", "log_weight": "double"},
    )


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    k: int,
    temperature: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id``, weight, ``sample_key``, 1-based ``sample_rank`` and ``selected`` flag.

    Selects exactly ``k`` rows, or all rows with n-grams if there are fewer; rows without n-grams rank
    last. A higher ``temperature`` makes sampling more uniform. The noise depends only on ``seed``,
    ``doc_id`` and text, so it is deterministic across task retries. Duplicate rows get adjacent ranks,
    a null ``doc_id`` is sampled like any other, and empty input returns no rows.
    """
    gumbel_noise = -F.log(-F.log(hash_uniform(F.lit(seed), "doc_id", "text")))
    sample_key = F.when(
        F.col("n_ngrams") > 0, F.col("log_weight") / temperature + gumbel_noise
    )
    with ScratchSpace() as scratch:
        scored = add_importance_weights(docs, model).select(
            "doc_id", "n_ngrams", "log_weight", sample_key.alias("sample_key")
        )
        ranked = with_global_position(
            scratch.store(scored), [F.desc_nulls_last("sample_key"), "doc_id"], scratch
        )
        is_selected = (F.col("position") < k) & F.col("sample_key").isNotNull()
        return materialize(
            ranked.withColumns(
                {"sample_rank": F.col("position") + 1, "selected": is_selected}
            ).drop("position")
        )


def _hash_ngrams(
    texts: pa.Array, num_buckets: int
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return the unigram and bigram bucket ids, and the unigram and bigram counts per text."""
    words = Words.find(texts, _TOKEN_BYTE_CLASSES)
    unigrams = words.hashes()
    bigrams, bigram_counts = window_hashes(unigrams, words.counts, 2)
    return [
        hash_to_bucket(unigrams, num_buckets),
        hash_to_bucket(bigrams, num_buckets),
    ], [words.counts, bigram_counts]

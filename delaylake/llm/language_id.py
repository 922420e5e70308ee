"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and each bit is predicted by a binary classifier over hashed character
n-grams. Loss-weighted decoding follows Escalera, Pujol and Radeva, "On the Decoding Process in Ternary
Error-Correcting Output Codes" (2010): it selects the codeword with the lowest loss, weighting each bit
by its classifier's accuracy on that language. This lets correct bits compensate for misclassified ones.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.llm.arrays import concat_ranges
from delaylake.llm.batches import Columns, with_arrow_columns, iter_slices
from delaylake.llm.optimiser import Adam, shuffled_batches, sigmoid
from delaylake.llm.ranking import hash_uniform
from delaylake.llm.words import classify_bytes, concat_utf8

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

_LETTER = r"\p{L}"
_NGRAM_BYTES = (2, 3, 4)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Lowercases ASCII letters and maps all other ASCII characters to a space.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()

# Train on excerpts of varying length so that the model handles short texts as well as long ones.
_EXCERPT_CHARS = (16, 32, 64, 128, 256, 512)
_MAX_EXCERPTS_PER_TEXT = 32
_BATCH_ROWS = 64


@dataclass(frozen=True)
class LanguageModel:
    """ECOC classifier with one -1/+1 codeword per language and one column of ``weights`` per bit."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        excerpts_per_language: int = 3_000,
        max_excerpts: int = 200_000,
        feature_bits: int = 13,
        seed: int = 0,
    ) -> LanguageModel:
        """Train on rows where ``lang`` is not null and ``text`` contains at least one letter.

        Samples about ``excerpts_per_language`` excerpts of up to 512 characters per language, or fewer
        if the total would exceed ``max_excerpts``. This balances rare and common languages. For dozens
        of languages, use more than 2 ** 13 features.
        """
        examples = _sample_excerpts(
            labelled_docs, excerpts_per_language, max_excerpts, seed
        )
        languages, labels = np.unique(
            np.array(examples["lang"].to_pylist(), object), return_inverse=True
        )
        codewords = make_codewords(len(languages))
        weights = np.zeros((2**feature_bits, codewords.shape[1]), np.float32)
        correct_counts = np.ones(codewords.shape)
        if len(languages) > 1:
            texts = examples["text"].combine_chunks()
            target_bits = codewords[labels] > 0
            optimiser = Adam(weights, rate=0.1)
            steps = max(100, 2 * len(texts) // _BATCH_ROWS)
            for batch in shuffled_batches(
                len(texts), _BATCH_ROWS, steps, np.random.default_rng(seed)
            ):
                features = _extract_features(texts.take(batch), len(weights))
                optimiser.step(
                    features.T
                    @ (sigmoid(features @ weights) - target_bits[batch])
                    / len(batch)
                )
            np.add.at(
                correct_counts,
                labels,
                (_compute_margins(texts, weights) > 0) == target_bits,
            )
        return cls(
            list(languages),
            codewords,
            weights,
            correct_counts / correct_counts.sum(axis=1, keepdims=True),
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of classifier log odds into per-language probabilities."""
        losses = sum(
            np.logaddexp(0, -bit * margins)
            @ (self.reliability * (self.codewords == bit)).T
            for bit in (-1, 1)
        )
        # Two codewords differ in about half of their bits, so doubling the loss puts it on the log-odds scale.
        odds = np.exp(-2 * (losses - losses.min(axis=1, keepdims=True, initial=np.inf)))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array, min_score_gap: float) -> Columns:
        num_languages = len(self.languages)
        # Two padding columns act as placeholders when there is no top language or runner-up.
        probabilities = np.zeros((len(texts), num_languages + 2))
        probabilities[:, :num_languages] = self.decode(
            _compute_margins(texts, self.weights)
        )
        has_letter = (
            pc.match_substring_regex(texts, _LETTER)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        top_indices = np.argsort(-probabilities, axis=1, kind="stable")[:, :2]
        top_indices[~has_letter] = num_languages
        top_scores, runner_up_scores = np.take_along_axis(
            probabilities, top_indices, axis=1
        ).T
        names = pa.array([*self.languages, None, None], pa.string())
        return {
            "lang_pred": names.take(top_indices[:, 0]).fill_null(UNDETERMINED),
            "score": top_scores,
            "runner_up": names.take(top_indices[:, 1]),
            "ambiguous": (top_scores - runner_up_scores < min_score_gap)
            | (top_scores == 0),
        }


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.2
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``runner_up`` and ``ambiguous`` columns based only on ``text``.

    A prediction is ambiguous if its score exceeds the runner-up's by less than ``min_score_gap``. Ties
    are broken by language name. Texts are not truncated. Null texts and texts without letters are
    labelled 'und' with score 0 and marked ambiguous, as is every text if the model had no training data.
    Rows are classified independently, so duplicate rows and empty input need no special handling.
    """
    output_types = {
        "lang_pred": "string",
        "score": "double",
        "runner_up": "string",
        "ambiguous": "boolean",
    }
    return with_arrow_columns(
        docs, lambda texts: model.predict(texts, min_score_gap), ["text"], output_types
    )


def make_codewords(num_languages: int) -> np.ndarray:
    """Build codewords whose pairwise Hamming distance is at least half their length.

    Uses an exhaustive code (every binary split) for up to five languages, and Hadamard matrix rows for more.
    """
    if num_languages <= 5:
        rows = 1 << np.arange(num_languages) >> 1
        columns = np.arange(1, 2**num_languages // 2)
    else:
        rows = np.arange(num_languages)
        columns = np.arange(1, 2 ** (num_languages - 1).bit_length())
    return 1 - 2 * (np.bitwise_count(rows[:, None] & columns) % 2).astype(np.int8)


def _sample_excerpts(
    labelled_docs: DataFrame, excerpts_per_language: int, max_excerpts: int, seed: int
) -> pa.Table:
    valid_docs = labelled_docs.select("lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    )
    # Duplicate texts are sampled together and counted once, so that they cannot dominate the sample.
    text_counts = (
        valid_docs.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} values of lang")
    if not text_counts:
        return valid_docs.limit(0).toArrow()
    quota = min(excerpts_per_language, max_excerpts // len(text_counts))
    excerpts_per_text = F.create_map(
        *(
            F.lit(value)
            for lang, count in text_counts
            for value in (lang, quota / count)
        )
    )[F.col("lang")]
    excerpt_numbers = F.sequence(
        F.lit(1), F.least(F.ceil(excerpts_per_text), F.lit(_MAX_EXCERPTS_PER_TEXT))
    )
    length = F.lit(list(_EXCERPT_CHARS))[
        F.floor(hash_uniform("draw", "number") * len(_EXCERPT_CHARS))
    ]
    start = 1 + F.floor(
        hash_uniform("number", "draw")
        * F.greatest(F.length("text") - length + 1, F.lit(1))
    )
    return (
        valid_docs.withColumn("draw", hash_uniform(F.lit(seed), "text"))
        .filter(F.col("draw") < excerpts_per_text)
        .withColumn("number", F.explode(excerpt_numbers))
        .select("lang", F.substring("text", start, length).alias("text"))
        .distinct()
        .orderBy(F.xxhash64("text"), "lang")
        .limit(math.ceil(1.25 * quota * len(text_counts)))
        .toArrow()
    )


def _compute_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    batches = iter_slices(texts, rows=_BATCH_ROWS)
    return np.concatenate(
        [_extract_features(texts[batch], len(weights)) @ weights for batch in batches]
    )


def _extract_features(texts: pa.Array, num_features: int) -> np.ndarray:
    """Return one unit-norm vector per text: the square roots of its hashed byte n-gram relative frequencies."""
    data, offsets = concat_utf8(texts, ending=b" ")
    lengths = np.diff(offsets)
    case_folded = classify_bytes(b" " + data + b"  ", _CASE_FOLD_TABLE)
    # Each text's n-grams start at its leading space and never extend past its trailing space.
    byte_windows = np.ndarray(len(data), "<u4", case_folded, strides=(1,)).copy()
    row_offsets = np.repeat(np.arange(len(texts)) * num_features, lengths)
    overflow_index = len(texts) * num_features
    counts = np.zeros(overflow_index + 1, np.float32)
    for width in _NGRAM_BYTES:
        hashes = (byte_windows & np.uint32(256**width - 1)) * _HASH_MULTIPLIER
        flat_indices = row_offsets + (hashes >> (33 - num_features.bit_length()))
        partial_counts = np.minimum(lengths, width - 2)
        flat_indices[concat_ranges(offsets[1:] - partial_counts, partial_counts)] = (
            overflow_index
        )
        np.add.at(counts, flat_indices, np.float32(1))
    counts = counts[:-1].reshape(len(texts), num_features)
    counts *= 1 / counts.sum(axis=1, keepdims=True)
    return np.sqrt(counts, out=counts)

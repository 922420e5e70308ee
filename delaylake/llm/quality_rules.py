"""Quality rules with cutoffs calibrated to statistically bound the false rejection rate.

Follows Angelopoulos, Bates, Candes, Jordan and Lei, "Learn then Test" (2021). Each rule has a baseline
limit, and a stratum's cutoffs are those limits scaled by a single factor. Factors are tested from
lenient to strict with an exact binomial test on the stratum's documents labelled good, stopping at the
first failure. Fixed-sequence testing needs no multiple-testing correction; a Bonferroni correction is
applied across strata. The passing factor that misclassifies the fewest labelled documents is selected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.llm.arrays import (
    index_in,
    is_run_start,
    mix64,
    parent_indices,
    concat_ranges,
    frequent_values,
    segment_sums,
)
from delaylake.llm.batches import Columns, with_arrow_columns
from delaylake.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from delaylake.llm.words import (
    NON_SPACE,
    Words,
    byte_classes,
    classify_bytes,
    span_hashes,
    window_hashes,
)
from delaylake.operators.joins import lookup_join
from delaylake.storage.scratch import ScratchSpace, materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW_WORDS = 8

# Byte classes counted by each metric. Multi-byte characters are counted by their leading byte.
_CHARACTER_COUNTS = {
    "word_chars": byte_classes(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_classes(rb"[#*$%&|<>]"),
    "n_capitals": byte_classes(rb"[A-Z]"),
    "n_non_letters": byte_classes(rb"[^\x20\x09-\x0DA-Za-z\x80-\xFF]"),
}
QUALITY_METRICS = (
    "n_words",
    *_CHARACTER_COUNTS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Candidate scale factors, ordered from strict to lenient.
_STEPS_PER_DOUBLING = 8
CUTOFF_FACTORS = 2.0 ** (np.arange(-16, 33) / _STEPS_PER_DOUBLING)


@dataclass(frozen=True)
class Rule:
    """Rejects a document when the ratio between two of its ``QUALITY_METRICS`` is too high."""

    name: str
    figure: str
    per: str
    usual_limit: float

    def severity(self) -> Column:
        """Return the ratio as a multiple of ``usual_limit``, or 0 if the denominator is zero."""
        return F.zeroifnull(F.try_divide(self.figure, self.per)) / self.usual_limit


RULES = (
    Rule("symbols", "n_symbols", "n_words", 0.1),
    Rule("capitals", "n_capitals", "word_chars", 0.3),
    Rule("non_letters", "n_non_letters", "word_chars", 0.25),
    Rule("long_words", "word_chars", "n_words", 10.0),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.3),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.2),
)


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the ``QUALITY_METRICS`` and ``base_failed`` columns, computed over each full ``text``.

    Words are split on ASCII whitespace. ``n_lines`` counts non-blank lines, ``n_dup_lines`` those that
    duplicate an earlier line, and ``n_repeat_words`` the words covered by a repeated 8-gram. A text fails
    the base filter if it has fewer than 20 words or more than 30% repeated words. Null or empty texts
    get 0 for every metric and therefore fail. Rows are processed independently.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    metrics_df = with_arrow_columns(
        docs, _compute_metrics, ["text"], dict.fromkeys(QUALITY_METRICS, "bigint")
    )
    return metrics_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def calibrate_cutoffs(
    holdout: DataFrame,
    stratum_col: str,
    is_good: Column,
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Calibrate cutoffs per stratum, using all rows of a labelled ``holdout`` with quality metrics.

    With the given ``confidence``, jointly across strata, the false rejection rate among good documents
    that pass the base filter is at most ``max_false_rejection``. The result contains the ``factor``, the
    per-rule ``cutoffs``, the holdout counts and the exact ``false_rejection_bound``.

    A stratum with too few good documents to establish the bound gets a null factor. Null is treated as
    its own stratum. Rows with a null label are ignored, and duplicate rows are each counted, so
    deduplicate first. Ties between factors resolve to the middle one. Empty input gives an empty result.
    """
    labelled = holdout.filter(~F.col("base_failed") & is_good.isNotNull())
    histograms = (
        labelled.groupBy(
            F.col(stratum_col).alias("stratum"),
            _count_rejecting_factors(rules).alias("factors"),
        )
        .agg(F.count_if(is_good).alias("good"), F.count_if(~is_good).alias("bad"))
        .groupBy("stratum")
        .agg(F.collect_list(F.struct("factors", "good", "bad")).alias("histogram"))
    )
    count_fields = dict.fromkeys(
        ("n_good", "n_bad", "n_good_rejected", "n_bad_rejected"), "bigint"
    )
    output_schema = {
        "step": "int",
        "factor": "double",
        **count_fields,
        "false_rejection_bound": "double",
    }
    cutoffs = F.struct(
        *((F.col("factor") * rule.usual_limit).alias(rule.name) for rule in rules)
    )
    with ScratchSpace() as scratch:
        histograms = scratch.store(histograms)
        choose_factors = partial(
            _choose_factors,
            rate=max_false_rejection,
            level=(1 - confidence) / max(1, histograms.count()),
        )
        factors_df = with_arrow_columns(
            histograms, choose_factors, ["histogram"], output_schema
        )
        return materialize(factors_df.drop("histogram").withColumn("cutoffs", cutoffs))


def apply_rules(
    metrics_df: DataFrame,
    stratum_col: str,
    cutoffs: DataFrame,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add ``failed_rules`` and ``kept`` to ``metrics_df``, using the ``cutoffs`` from :func:`calibrate_cutoffs`.

    A row is kept if it passes the base filter and every rule; a ratio equal to its cutoff passes. Rules
    reject nothing in a stratum without a calibrated factor, as false rejections would be unbounded.
    """
    # Wrap the key in a struct for a null-safe join, so the null stratum also matches its cutoffs.
    keyed_df = metrics_df.select(
        F.struct(F.col(stratum_col).alias("stratum")).alias("key"),
        F.struct("*").alias("row"),
        *QUALITY_METRICS,
    )
    steps_df = cutoffs.select(F.struct("stratum").alias("key"), "step")
    violations = (
        F.when(_count_rejecting_factors([rule]) > F.col("step"), rule.name)
        for rule in rules
    )
    failed_rules = F.array_compact(F.array(*violations))
    row = F.col("row").withField("failed_rules", F.col("failed"))
    row = row.withField("kept", ~F.col("row.base_failed") & (F.size("failed") == 0))
    return (
        lookup_join(keyed_df, steps_df, "key")
        .withColumn("failed", failed_rules)
        .select(row.alias("row"))
        .select("row.*")
    )


def _count_rejecting_factors(rules: Sequence[Rule]) -> Column:
    """Count the ``CUTOFF_FACTORS``, starting from the strictest, at which the row fails any rule."""
    max_severity = F.greatest(
        F.lit(CUTOFF_FACTORS[0]), *(rule.severity() for rule in rules)
    )
    # Round away floating-point error in the logarithm, so a ratio equal to its cutoff passes.
    steps = F.ceil(
        F.round(F.log2(max_severity / CUTOFF_FACTORS[0]) * _STEPS_PER_DOUBLING, 9)
    )
    return F.least(steps, F.lit(len(CUTOFF_FACTORS)))


def _choose_factors(histograms: pa.Array, rate: float, level: float) -> Columns:
    results = [
        _choose_factor(histogram, rate, level) for histogram in histograms.to_pylist()
    ]
    return {name: [result[name] for result in results] for name in results[0]}


def _choose_factor(histogram: list[dict], rate: float, level: float) -> dict:
    counts = np.zeros((2, len(CUTOFF_FACTORS) + 1), np.int64)
    for entry in histogram:
        counts[:, entry["factors"]] = entry["good"], entry["bad"]
    n_good, n_bad = counts.sum(axis=1).tolist()
    good_rejected, bad_rejected = counts.sum(axis=1, keepdims=True) - counts.cumsum(
        axis=1
    )

    min_valid_step = len(CUTOFF_FACTORS)
    while (
        min_valid_step
        and binomial_cdf(int(good_rejected[min_valid_step - 1]), n_good, rate) <= level
    ):
        min_valid_step -= 1
    result = {
        "n_good": n_good,
        "n_bad": n_bad,
        "n_good_rejected": 0,
        "n_bad_rejected": 0,
    }
    if min_valid_step == len(CUTOFF_FACTORS):
        return result | {"step": None, "factor": None, "false_rejection_bound": 0.0}
    errors = (good_rejected - bad_rejected)[min_valid_step:-1]
    best_steps = min_valid_step + np.flatnonzero(errors == errors.min())
    step = best_steps[len(best_steps) // 2]
    return result | {
        "step": step,
        "factor": CUTOFF_FACTORS[step],
        "n_good_rejected": good_rejected[step],
        "n_bad_rejected": bad_rejected[step],
        "false_rejection_bound": clopper_pearson_upper_bound(
            int(good_rejected[step]), n_good, level
        ),
    }


def _compute_metrics(texts: pa.Array) -> Columns:
    words = Words.find(texts, NON_SPACE)
    n_lines, n_dup_lines = _line_counts(words)
    return {
        "n_words": words.counts,
        **{
            name: segment_sums(classify_bytes(words.data, table), words.text_offsets)
            for name, table in _CHARACTER_COUNTS.items()
        },
        "n_lines": n_lines,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeated_words(words),
    }


def _line_counts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    ends = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_word = np.diff(words.starts.searchsorted(ends), prepend=0) > 0
    starts, ends = starts[has_word], ends[has_word]
    row_ids = words.text_offsets.searchsorted(starts, "right") - 1
    hashes = span_hashes(words.data, starts, ends) + mix64(row_ids)
    order = np.argsort(hashes)
    duplicates = order[~is_run_start(hashes[order])]
    return np.bincount(row_ids, minlength=len(words.counts)), np.bincount(
        row_ids[duplicates], minlength=len(words.counts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    hashes, counts = window_hashes(words.hashes(), words.counts, REPEAT_WINDOW_WORDS)
    row_ids = parent_indices(counts)
    hashes += mix64(np.arange(len(counts)))[row_ids]
    repeated_windows = np.flatnonzero(index_in(hashes, frequent_values(hashes)) >= 0)
    window_starts = concat_ranges(words.offsets[:-1], counts)[repeated_windows]
    newly_covered = np.minimum(
        np.diff(window_starts, prepend=-REPEAT_WINDOW_WORDS), REPEAT_WINDOW_WORDS
    )
    return np.bincount(row_ids[repeated_windows], newly_covered, len(counts)).astype(
        np.int64
    )

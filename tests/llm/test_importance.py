"""Test importance weights against unhashed n-gram models, and resampling against expected probabilities.

All texts are synthetic.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from delaylake.llm.corpus import read_table
from delaylake.llm.importance import ImportanceModel, resample, add_importance_weights
from delaylake.llm.queries import quality_sample
from tests.llm.support import TEXT_SCHEMA, create_documents_df, with_clashing_columns
from tests.support import create_df, collect_sorted_rows


def ngrams(text: str | None) -> list:
    tokens = re.findall(r"\w+|[^\w\s]+", text or "")
    return [*tokens, *pairwise(tokens)]


def test_weights_equal_target_to_raw_log_likelihood_ratio(spark):
    target = ["the ship is late.", "the port is full, the ship waits"]
    raw = [*target, "BUY!! BUY!! the pills", "ship", "", None]
    buckets = 2**20
    prior = 10
    target_counts, raw_counts = (
        Counter(ngram for text in corpus for ngram in ngrams(text))
        for corpus in (target, raw)
    )

    def compute_log_ratio(ngram) -> float:
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + buckets)
        return math.log(
            (target_counts[ngram] + prior * raw_prob)
            / (target_counts.total() + prior)
            / raw_prob
        )

    model = ImportanceModel.fit(
        create_documents_df(spark, target),
        create_documents_df(spark, raw),
        buckets,
        prior,
    )
    log_weights = [
        weight
        for _, weight in collect_sorted_rows(
            add_importance_weights(create_documents_df(spark, raw), model),
            "doc_id",
            "log_weight",
        )
    ]
    assert log_weights == pytest.approx(
        [sum(map(compute_log_ratio, ngrams(text))) for text in raw]
    )


def test_resampling_is_proportional_to_weights_and_independent_of_partitioning(spark):
    model = ImportanceModel(np.full(8, math.log(2)))
    docs_df = create_documents_df(spark, ["weight", "four times"] * 10_000)
    sampled_rows = collect_sorted_rows(
        resample(docs_df, model, k=1_000).where("selected"), "doc_id"
    )
    assert len(sampled_rows) == 1_000
    assert sum(doc_id % 2 for (doc_id,) in sampled_rows) == pytest.approx(800, abs=45)
    assert (
        collect_sorted_rows(
            resample(docs_df.repartition(5), model, k=1_000).where("selected"), "doc_id"
        )
        == sampled_rows
    )


def test_resample_ranks_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (3, "same"), (3, "same"), (None, "word " * 400_000)]
    docs_df = with_clashing_columns(create_df(spark, TEXT_SCHEMA, rows))
    assert not ImportanceModel.fit(docs_df.limit(0), docs_df).log_ratios.round(12).any()
    result_df = resample(docs_df, ImportanceModel(np.ones(8)), k=99)
    assert collect_sorted_rows(
        result_df, "sample_rank", "doc_id", "n_ngrams", "selected"
    ) == [
        (1, None, 799_999, True),
        *[(2, 3, 1, True), (3, 3, 1, True), (4, 1, 0, False), (5, 2, 0, False)],
    ]


def test_quality_sample_keeps_high_quality_and_drops_most_low_quality_documents(
    spark, sample
):
    labelled_pdf = (
        quality_sample(spark, sample)
        .join(read_table(spark, sample, "labels"), "doc_id")
        .toPandas()
    )
    selection_rates = labelled_pdf.groupby("quality").selected.mean()
    assert selection_rates[1] > 0.95 and selection_rates[0] < 0.3

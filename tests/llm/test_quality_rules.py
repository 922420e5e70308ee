"""Test quality metrics against SQL and calibrated cutoffs against their error bound. All texts are synthetic."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaylake.llm import quality_rules
from delaylake.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from delaylake.llm.corpus import read_table
from delaylake.llm.exact_results import QUALITY_FIGURES
from delaylake.llm.queries import quality_verdicts
from delaylake.storage.scratch import materialize
from tests.llm.support import (
    create_documents_df,
    generate_random_words,
    run_sql,
    with_clashing_columns,
    write_tables,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows


@pytest.mark.parametrize(("trials", "rate"), [(1, 0.5), (30, 0.05), (400, 0.3)])
def test_binomial_cdf_matches_cumulative_pmf(trials, rate):
    pmf = [
        math.comb(trials, count) * rate**count * (1 - rate) ** (trials - count)
        for count in range(trials + 1)
    ]
    assert [
        binomial_cdf(count, trials, rate) for count in range(trials + 1)
    ] == pytest.approx(np.cumsum(pmf))


def test_clopper_pearson_bound_handles_zero_events_and_large_samples():
    assert clopper_pearson_upper_bound(0, 100, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 100)
    )
    assert clopper_pearson_upper_bound(10**8, 10**9, 0.025) - 0.1 == pytest.approx(
        1.96 * math.sqrt(0.09 / 10**9), rel=0.01
    )


def test_chosen_factor_respects_false_rejection_bound():
    rng = np.random.default_rng(0)
    num_factors = len(quality_rules.CUTOFF_FACTORS)
    probs = (
        0.85 ** np.arange(num_factors + 1) / (0.85 ** np.arange(num_factors + 1)).sum()
    )
    true_rates = []
    for _ in range(300):
        histogram = [
            {"factors": n, "good": good, "bad": 999}
            for n, good in enumerate(rng.multinomial(800, probs))
        ]
        true_rates.append(
            probs[
                quality_rules._choose_factor(histogram, rate=0.05, level=0.1)["step"]
                + 1 :
            ].sum()
        )
    assert np.mean(np.array(true_rates) > 0.05) <= 0.1
    assert np.median(true_rates) > 0.03


def test_calibrates_cutoffs_per_stratum(spark):
    rng = random.Random(1)

    def make_rows(kind, is_good, num_symbols, count):
        return [
            (
                kind,
                is_good,
                " ".join(generate_random_words(rng, 40)) + "#" * num_symbols,
            )
            for _ in range(count)
        ]

    labelled = [
        *make_rows("code", True, 20, 200),
        *make_rows("code", False, 60, 9),
        *make_rows(None, True, 0, 200),
    ]
    labelled += [
        *make_rows(None, False, 20, 9),
        *make_rows("rare", True, 0, 70),
        *make_rows("rare", False, 60, 9),
    ]
    docs_df = create_df(
        spark,
        {"kind": "string", "good": "boolean", "text": "string"},
        labelled + make_rows("new", None, 60, 1),
    )
    metrics_df = materialize(
        quality_rules.add_quality_metrics(with_clashing_columns(docs_df))
    )
    cutoffs_df = quality_rules.calibrate_cutoffs(metrics_df, "kind", F.col("good"))

    # 70 good documents support a 5% bound for one stratum, but not after the multiple-testing correction for three.
    assert collect_sorted_rows(
        cutoffs_df.where("factor IS NULL"), "stratum", "n_good"
    ) == [("rare", 70)]
    assert all(
        bound <= 0.05
        for (bound,) in collect_sorted_rows(cutoffs_df, "false_rejection_bound")
    )
    result_df = quality_rules.apply_rules(metrics_df, "kind", cutoffs_df)
    assert set(collect_sorted_rows(result_df.where("NOT kept"), "kind", "good")) == {
        ("code", False),
        (None, False),
    }
    assert result_df.where(F.array_contains("failed_rules", "symbols")).count() == 18


def test_metrics_match_hand_computed_values(spark):
    eight_words = "a b c d e f g h"
    texts = [
        None,
        "",
        " \n \n",
        "é<\nx\né<\né<\r\n\n\n",
        f"{eight_words} x {eight_words}",
        "w " * 8,
        "w " * 300_000,
    ]
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            quality_rules.add_quality_metrics(create_documents_df(spark, texts)),
            "doc_id",
            *metric_columns,
        )
    ] == [
        *[(0, 0, 0, 0, 0, True)] * 3,
        (4, 7, 3, 1, 0, True),
        (17, 17, 0, 0, 16, True),
        (8, 8, 0, 0, 0, True),
        (300_000, 300_000, 0, 0, 300_000, True),
    ]


def test_metrics_match_sql_on_repetitive_texts_and_sample_data(spark, sample, tmp_path):
    rng = random.Random(2)
    fragments = ["a ", "a ", "a ", "語#\n", "b\x0b", "\n", "\r\n"]
    rows = [
        {"doc_id": n // 2, "text": "".join(rng.choices(fragments, k=n))}
        for n in range(150)
    ]
    for data_dir in (write_tables(tmp_path, documents=rows * 2), sample):
        assert_same_rows(
            quality_verdicts(spark, data_dir), run_sql(QUALITY_FIGURES, data_dir)
        )


def test_rules_reject_low_quality_and_retain_good_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    result_pdf = (
        quality_verdicts(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert not result_pdf.kept[result_pdf.base_failed].any()
    retention_rates = result_pdf[~result_pdf.base_failed].groupby("quality").kept.mean()
    assert retention_rates[1] >= 0.98 and retention_rates[0] <= 0.1

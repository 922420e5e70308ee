"""Test the convolutional classifier's gradients and held-out accuracy. All texts and "insults" are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from delaylake.llm import toxicity
from delaylake.llm.corpus import assign_fold, read_table
from delaylake.llm.queries import toxicity_scores
from delaylake.llm.text_cnn import NetworkShape, TextCNN
from tests.llm.support import (
    create_documents_df,
    generate_random_words,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted_rows

LABEL_SCHEMA = {"doc_id": "bigint", "toxic": "int"}
SMALL_SHAPE = NetworkShape(table_rows=2**16)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = TextCNN(NetworkShape(table_rows=40, filters=2))
    model.table = rng.normal(size=model.table.shape) * (np.arange(40) > 0)[:, None]
    model.kernels = [rng.normal(size=kernel.shape) for kernel in model.kernels]
    model.filter_biases, model.output_weights = rng.normal(size=(2, 6)) / 10
    model.output_bias = np.zeros(1)
    texts = pa.array(
        [
            " ".join(generate_random_words(random.Random(count), count))
            for count in (3, 20, 150)
        ]
    )
    labels = np.array([True, False, True])

    passages, offsets = model._passages(*model._table_rows(texts))
    dense_gradients, row_indices, row_gradients = model.gradients(
        passages, offsets, model._vectors(passages), labels
    )
    embedding_gradient = np.zeros_like(model.table)
    np.add.at(embedding_gradient, row_indices, row_gradients)

    parameters = [
        *model.kernels,
        model.filter_biases,
        model.output_weights,
        model.output_bias,
        model.table[1:],
    ]
    for parameter, gradient in zip(
        parameters, [*dense_gradients, embedding_gradient[1:]], strict=True
    ):
        step = rng.normal(size=parameter.shape) * 1e-7
        losses = []
        for sign in (1, -1):
            parameter += sign * step
            losses.append(-np.log(np.abs(~labels - model.scores(texts))).mean())
        assert losses[0] - losses[1] == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_wide_filters_learn_toxic_phrase_of_non_toxic_words():
    rng = random.Random(1)
    filler = generate_random_words(rng, 30)

    def generate_examples(count: int):
        labels = np.arange(count) % 2 == 0
        phrases = [
            ["wet", "blanket"] if label else ["blanket", rng.choice(filler), "wet"]
            for label in labels
        ]
        word_lists = (
            rng.choices(filler, k=rng.randint(3, 70))
            + phrase
            + rng.choices(filler, k=4)
            for phrase in phrases
        )
        return pa.array(map(" ".join, word_lists)), labels

    model = TextCNN(SMALL_SHAPE).fit(*generate_examples(2_000))
    texts, labels = generate_examples(400)
    assert ((model.scores(texts) >= 0.5) == labels).mean() >= 0.97


def test_detects_single_insult_regardless_of_position_or_text_length(spark):
    rng = random.Random(2)
    filler = generate_random_words(rng, 200)
    texts = [
        " ".join(rng.choices(filler, k=40) + ["Blorghead!"] * (doc_id % 5 == 0))
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(301)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs_df, labels = map(
        with_clashing_columns,
        (
            create_documents_df(spark, [*texts, None]),
            create_df(spark, LABEL_SCHEMA, labels),
        ),
    )
    model = toxicity.fit_classifier(
        docs_df, labels, max_per_label=100, shape=SMALL_SHAPE
    )

    clean_text = " ".join(rng.choices(filler, k=200_000))
    unseen_df = with_clashing_columns(
        create_documents_df(
            spark,
            [None, "", clean_text, f"{clean_text} blorghead", "BLORGHEAD", "BLORGHEAD"],
        )
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            toxicity.score_toxicity(unseen_df, model), "doc_id", "score"
        )
    ]
    assert [score >= toxicity.DEFAULT_THRESHOLD for score in scores] == [False] * 3 + [
        True
    ] * 3
    assert scores[0] == pytest.approx(scores[1]) and scores[4] == pytest.approx(
        scores[5]
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(0, 0)], 0.0), ([(0, 1)], 1.0)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, labels, score):
    docs_df = create_documents_df(spark, ["some text"])
    model = toxicity.fit_classifier(
        docs_df, create_df(spark, LABEL_SCHEMA, labels), shape=SMALL_SHAPE
    )
    assert collect_sorted_rows(toxicity.score_toxicity(docs_df, model), "score") == [
        (score,)
    ]


def test_calibrates_thresholds_per_language(spark):
    rows = [
        ("shy", 0.055, 0),
        ("shy", 0.125, 1),
        ("loud", 0.605, 0),
        ("loud", 1.0, 1),
        (None, 0.5, 0),
        (None, 0.9, 1),
    ]
    rows = rows * 10 + [("rare", 0.1, 1), ("shy", 0.9, None)]
    scored_df = create_df(
        spark, {"lang": "string", "score": "double", "toxic": "int"}, rows
    )
    flagged_df = toxicity.flag_toxic(
        scored_df.withColumn("threshold", F.lit(9)),
        toxicity.calibrate_thresholds(scored_df),
    )
    assert set(collect_sorted_rows(flagged_df, "lang", "threshold")) == {
        ("shy", 0.12),
        ("loud", 0.61),
        (None, 0.51),
        ("rare", 0.3),
    }
    assert collect_sorted_rows(flagged_df.where("flagged != (toxic = 1)"), "lang") == [
        ("rare",)
    ]


def test_held_out_precision_and_recall_stay_high_when_held_out_labels_are_inverted(
    spark, data_root, tmp_path
):
    labels_df = read_table(spark, str(data_root / "sf0.1"), "labels")
    inverted_df = labels_df.withColumn(
        "toxic",
        F.when(assign_fold(4) == 2, 1 - F.col("toxic")).otherwise(F.col("toxic")),
    )
    inverted_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    held_out_pdf = (
        toxicity_scores(spark, str(tmp_path))
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() >= 0.85
    assert held_out_pdf.toxic[held_out_pdf.predicted == 1].mean() >= 0.85

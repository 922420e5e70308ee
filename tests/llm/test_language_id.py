"""Test language identification's held-out accuracy and error-correcting codes. The languages are synthetic."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaylake.llm.corpus import assign_fold, read_table
from delaylake.llm.language_id import LanguageModel, identify_languages, make_codewords
from delaylake.llm.queries import document_languages
from tests.llm.support import create_documents_df, with_clashing_columns
from tests.support import create_df, collect_sorted_rows

LABELLED_SCHEMA = {"lang": "string", "text": "string"}


def generate_text(language: int, num_words: int, rng: random.Random) -> str:
    language_rng = random.Random(language)
    syllables = [
        language_rng.choice("bdfgklmnprstжз") + language_rng.choice("aeiouéя")
        for _ in range(14)
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (f"l{language}", generate_text(language, 60, rng))
        for language in range(9)
        for _ in range(20)
    ]
    noise = [
        (None, "no language"),
        ("none", None),
        ("digits", "123"),
        *[rows[0]] * 2_000,
    ]
    return LanguageModel.fit(
        with_clashing_columns(create_df(spark, LABELLED_SCHEMA, rows + noise)),
        excerpts_per_language=500,
    )


@pytest.mark.parametrize("count", [2, 3, 4, 5, 6, 17, 100])
def test_codewords_differ_in_at_least_half_of_their_bits(count):
    codewords = make_codewords(count)
    assert (
        min((left != right).mean() for left, right in combinations(codewords, 2)) >= 0.5
    )


def test_decoding_corrects_bit_errors_and_downweights_unreliable_bits():
    codewords = make_codewords(5)

    def decode_with_errors(flipped_bits, reliability) -> int:
        margins = 3.0 * codewords[:1]
        margins[0, flipped_bits] *= -1
        weights = np.tile(reliability / reliability.sum(), (5, 1))
        return (
            LanguageModel(list("abcde"), codewords, np.zeros((2, 15)), weights)
            .decode(margins)
            .argmax()
        )

    assert {
        decode_with_errors(list(bits), np.ones(15))
        for bits in combinations(range(15), 3)
    } == {0}
    adversarial_bits = np.flatnonzero(codewords[0] != codewords[1])[:5]
    assert decode_with_errors(adversarial_bits, np.ones(15)) == 1
    assert (
        decode_with_errors(
            adversarial_bits, np.where(np.isin(np.arange(15), adversarial_bits), 0.5, 1)
        )
        == 0
    )


def test_classifies_unseen_texts_in_nine_languages(spark, model):
    rng = random.Random(1)
    rows = [
        (f"l{language}", generate_text(language, 15, rng))
        for language in range(9)
        for _ in range(40)
    ]
    predictions = collect_sorted_rows(
        identify_languages(create_df(spark, LABELLED_SCHEMA, rows), model),
        "lang",
        "lang_pred",
        "ambiguous",
    )
    assert model.languages == [f"l{language}" for language in range(9)]
    assert (
        np.mean(
            [
                lang == predicted and not ambiguous
                for lang, predicted, ambiguous in predictions
            ]
        )
        >= 0.98
    )


def test_flags_mixed_language_text_as_ambiguous(spark, model):
    rng = random.Random(2)
    mixed_texts = [
        generate_text(3, 400 - num_words, rng) + " " + generate_text(6, num_words, rng)
        for num_words in range(0, 401, 4)
    ]
    predictions = collect_sorted_rows(
        identify_languages(create_documents_df(spark, mixed_texts), model),
        "doc_id",
        "lang_pred",
        "ambiguous",
    )
    assert (predictions[0][1:], predictions[-1][1:]) == (("l3", False), ("l6", False))
    assert any(ambiguous for *_, ambiguous in predictions)


def test_identify_languages_handles_edge_cases(spark, model):
    rng = random.Random(3)
    long_mixed_text = (
        generate_text(1, 2_000, rng) + " " + generate_text(2, 100_000, rng)
    )
    docs_df = with_clashing_columns(
        create_documents_df(
            spark, [None, "", "12 + 3 €", long_mixed_text, long_mixed_text]
        )
    )
    predictions = collect_sorted_rows(
        identify_languages(docs_df, model), "doc_id", "lang_pred", "score", "ambiguous"
    )
    assert [row[1:] for row in predictions[:3]] == [("und", 0.0, True)] * 3
    assert (
        predictions[3][1:]
        == predictions[4][1:]
        == ("l2", pytest.approx(1, abs=0.05), False)
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0.0, True)), ([("xx", "abc")], ("xx", 1.0, False))],
)
def test_model_handles_zero_or_one_training_language(spark, rows, expected):
    result_df = identify_languages(
        create_documents_df(spark, ["text"]),
        LanguageModel.fit(create_df(spark, LABELLED_SCHEMA, rows)),
    )
    assert collect_sorted_rows(result_df, "lang_pred", "score", "ambiguous") == [
        expected
    ]


def test_classifies_held_out_documents_despite_corrupted_labels(
    spark, sample, tmp_path
):
    docs_df = read_table(spark, sample, "documents")
    mislabelled_df = docs_df.withColumn(
        "lang", F.when(assign_fold(5) == 0, "false").otherwise(F.col("lang"))
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    held_out_pdf = (
        document_languages(spark, str(tmp_path))
        .where("held_out")
        .join(docs_df, "doc_id")
        .toPandas()
    )
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() >= 0.99
    assert held_out_pdf.score.between(0, 1).all()

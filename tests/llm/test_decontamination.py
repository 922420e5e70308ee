"""Test benchmark contamination detection against brute-force n-gram matching. All texts are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from delaylake.llm.arrays import lengths_to_offsets
from delaylake.llm.automaton import WordAutomaton
from delaylake.llm.decontamination import find_contamination
from delaylake.llm.exact_results import BENCHMARK_CONTAMINATION
from delaylake.llm.queries import benchmark_contamination
from tests.llm.support import (
    TABLE_SCHEMAS,
    TEXT_SCHEMA,
    create_documents_df,
    run_sql,
    with_clashing_columns,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def flatten_with_offsets(sequences):
    lengths = np.array([len(sequence) for sequence in sequences], int)
    return np.array(sum(sequences, []), np.uint64), lengths_to_offsets(lengths), lengths


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=6), max_size=8),
    st.lists(
        st.lists(st.integers(0, 3), max_size=50).map(lambda words: words * 3),
        max_size=4,
    ),
)
def test_automaton_finds_all_occurrences(patterns, texts):
    words, offsets, lengths = flatten_with_offsets(patterns)
    automaton = WordAutomaton(words, offsets[:-1], lengths)
    words, offsets, _ = flatten_with_offsets(texts)
    expected = {
        (offset + start + len(pattern) - 1, state)
        for pattern, state in zip(patterns, automaton.pattern_states, strict=True)
        for text, offset in zip(texts, offsets, strict=False)
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    }
    assert sorted(zip(*automaton.find(words, offsets), strict=True)) == sorted(expected)


@pytest.mark.parametrize(
    "automaton_text_bytes", [10_000, 150], ids=["one automaton", "several"]
)
def test_contamination_matches_brute_force(shuffling, automaton_text_bytes):
    rng = random.Random(0)

    def generate_text(max_words: int) -> str:
        return "".join(
            rng.choice("aAb語") + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(rng.randint(3, max_words))
        )

    def compute_expected(document: str) -> tuple:
        words = re.findall("[ab語]", document.lower())
        hit_positions = set()
        matched_ids = set()
        for item_id, item in items:
            item_words = re.findall("[ab語]", item.lower())
            for window in (
                item_words[i : i + 6] for i in range(max(1, len(item_words) - 5))
            ):
                for start in (
                    i for i in range(len(words)) if words[i : i + len(window)] == window
                ):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(str(item_id))
        return len(words), len(hit_positions), sorted(matched_ids)

    items = [(item_id, generate_text(18)) for item_id in range(14)]
    texts = [generate_text(150) for _ in range(100)]
    docs_df = with_clashing_columns(create_documents_df(shuffling, texts))
    benchmark_df = create_df(shuffling, TABLE_SCHEMAS["benchmark"], items)
    result_df = find_contamination(
        docs_df, benchmark_df, window_words=6, automaton_text_bytes=automaton_text_bytes
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "digest"
    ) == [
        (doc_id, *compute_expected(document), "extra")
        for doc_id, document in enumerate(texts)
    ]


def test_question_and_answer_spans_use_original_text_offsets(spark):
    schema = {"item_id": "string", "question": "string", "answer": "string"}
    benchmark_df = create_df(
        spark, schema, [("q", "où est le port?", "pier 9"), ("r", None, "")]
    )
    text = "Été 😀 — « Où », non: où   EST\nle (port)! At PIER-9."
    (row,) = find_contamination(
        create_documents_df(spark, [text]), benchmark_df, ["question", "answer"]
    ).collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "où   EST\nle (port",
        "PIER-9",
    ]
    assert (row.n_hit, row.item_ids) == (6, ["q"])


def test_find_contamination_handles_edge_cases(spark):
    items = [(10, "x y"), (10, "x y"), (9, "X, Y"), (None, "z"), (1, None), (2, "?!")]
    rows = [
        (1, None),
        (2, ""),
        (3, "x"),
        (4, "y z"),
        (5, "x y"),
        (5, "x y"),
        (None, "w " * 500_000 + "x y"),
    ]
    result_df = find_contamination(
        create_df(spark, TEXT_SCHEMA, rows),
        create_df(spark, TABLE_SCHEMAS["benchmark"], items),
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_words", "n_hit", "item_ids") == [
        (None, 500_002, 2, ["10", "9"]),
        *[(1, 0, 0, []), (2, 0, 0, []), (3, 1, 0, []), (4, 2, 1, [])],
        *[(5, 2, 2, ["10", "9"])] * 2,
    ]


def test_sample_contamination_matches_reference_sql(spark, sample):
    expected = run_sql(BENCHMARK_CONTAMINATION, sample)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_contamination(spark, sample), expected)

"""Test incremental token counts against re-encoding the full edited text. All texts and edits are synthetic."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from delaylake.llm.corpus import RANK_FILE, tokenizer_file
from delaylake.llm.token_counts import (
    TokenCounter,
    _Document,
    apply_edit_log,
    apply_edits,
    count_tokens,
)
from delaylake.storage.scratch import materialize
from tests.llm.support import (
    create_documents_df,
    generate_random_words,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted_rows

EDITS_TYPE = "array<struct<start: int, end: int, replacement: string>>"
EDIT_LOG_SCHEMA = {
    "doc_id": "bigint",
    "edit_no": "int",
    "start": "int",
    "end": "int",
    "replacement": "string",
}
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\xa0",
    "　",
    "\x1c",
    "'",
    "s",
    "ll",
    "the",
    "12",
    ".",
    "é",
    "😀",
]
texts = st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(tokenizer_file(RANK_FILE))


@pytest.fixture(scope="module")
def full_count():
    """Return a reference counter that encodes the full text with ``tokenizers``, using the same vocabulary."""
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(deadline=None, max_examples=300)
@given(
    text=texts,
    edits=st.lists(st.tuples(st.integers(0, 90), st.integers(0, 25), texts)),
    size=st.integers(1, 9),
)
def test_incremental_count_matches_full_count_after_each_edit(
    counter, full_count, text, edits, size
):
    document = _Document.of(text, counter, size)
    assert document.tokens.total == full_count(text)
    for start, num_removed, replacement in edits:
        document.replace(start, start + num_removed, replacement)
        text = text[:start] + replacement + text[start + num_removed :]
        assert ("".join(document.segments), document.tokens.total) == (
            text,
            full_count(text),
        )


def test_edit_to_long_materialized_document_reencodes_only_nearby_text(
    spark, counter, full_count
):
    text = " ".join(generate_random_words(random.Random(0), 60_000))
    counts_df = materialize(count_tokens(create_documents_df(spark, [text]), counter))
    edits = F.array(F.struct(F.lit(200_000), F.lit(200_003), F.lit("new words"))).cast(
        EDITS_TYPE
    )
    edited_row = apply_edits(counts_df, edits, counter).first()
    assert edited_row.text == text[:200_000] + "new words" + text[200_003:]
    assert edited_row.n_tokens == full_count(edited_row.text)
    assert edited_row.n_reencoded < 600


def test_counts_whitespace_run_exceeding_default_regex_limit(counter):
    assert counter.count(" " * 1_100_000 + "x") == 1_100_000


def test_apply_edits_handles_null_empty_and_out_of_range_inputs(
    spark, counter, full_count
):
    cases = [
        (None, None, None),
        (None, [(5, 9, None)], None),
        (None, [(5, None, "new")], "new"),
        ("", [], ""),
        ("one two", [None, (None, 2, "x")], "one two"),
        ("one two", [(-3, 99, None)], ""),
        *[("one two", [(3, 1, "!"), (99, 99, "?"), (0, 1, "O")], "One! two?")] * 2,
    ]
    df = spark.createDataFrame(
        [(n, *case[:2]) for n, case in enumerate(cases)],
        f"n int, text string, own {EDITS_TYPE}",
    )
    edited_df = apply_edits(
        count_tokens(with_clashing_columns(df), counter), "own", counter
    )
    expected = [(n, text, full_count(text)) for n, (*_, text) in enumerate(cases)]
    assert collect_sorted_rows(edited_df, "n", "text", "n_tokens") == expected
    assert apply_edits(count_tokens(df.limit(0), counter), "own", counter).count() == 0


def test_edit_log_is_applied_in_order_across_multiple_passes(
    spark, counter, full_count
):
    counts_df = count_tokens(
        with_clashing_columns(create_documents_df(spark, ["hot", "cold", "untouched"])),
        counter,
    )
    edit_log = [(0, edit_no, 0, 0, f"{edit_no} ") for edit_no in range(12)] + [
        (1, 0, 0, 1, None)
    ] * 2
    edit_log += [(None, 0, 0, 0, "x"), (99, 0, 0, 0, "x")]
    edited_df = apply_edit_log(
        counts_df,
        create_df(spark, EDIT_LOG_SCHEMA, edit_log[::-1]),
        counter,
        edits_per_pass=5,
    )
    expected = ["11 10 9 8 7 6 5 4 3 2 1 0 hot", "ld", "untouched"]
    assert collect_sorted_rows(edited_df, "doc_id", "text", "n_tokens", "edits") == [
        (doc_id, text, full_count(text), "extra")
        for doc_id, text in enumerate(expected)
    ]
    assert (
        collect_sorted_rows(
            apply_edit_log(counts_df, create_df(spark, EDIT_LOG_SCHEMA, []), counter),
            "n_reencoded",
        )
        == [(0,)] * 3
    )

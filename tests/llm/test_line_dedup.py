"""Test fuzzy line deduplication against brute-force all-pairs comparison. All texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from delaylake.llm.line_dedup import MinHash, dedup_lines
from delaylake.llm.linking import TaskLimits
from delaylake.operators import joins
from tests.llm.support import (
    TEXT_SCHEMA,
    mutate_words,
    create_documents_df,
    generate_random_words,
    brute_force_components,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted_rows


def shingles(line: str) -> set[str]:
    return {line[i : i + 5] for i in range(max(1, len(line) - 4))}


@pytest.mark.parametrize("shingle_count", [10, 50, 500])
def test_minhash_reaches_expected_recall_at_threshold_without_false_positives(
    shingle_count,
):
    rng = random.Random(0)
    minhash = MinHash()
    num_pairs = 2_000
    lines = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz語", k=shingle_count + 4))
        for _ in range(num_pairs)
    ]
    truncated = [line[shingle_count // 5 :] for line in lines]
    keys, truncated_keys = (
        minhash.keys(pa.array(texts)).keys.reshape(num_pairs, -1)
        for texts in (lines, truncated)
    )
    assert (keys == truncated_keys).any(axis=1).mean() >= minhash.recall(0.8) - 0.006
    assert len(set(keys.ravel())) == keys.size
    signature_matches = (
        minhash.signatures(pa.array(lines))[1]
        == minhash.signatures(pa.array(truncated))[1]
    )
    assert signature_matches.mean() == pytest.approx(0.8, abs=0.01)

    sketches, truncated_sketches = (
        np.array(minhash.sketches(pa.array(texts))["sketch"].to_pylist())
        for texts in (lines, truncated)
    )
    similar_distances, unrelated_distances = (
        np.bitwise_count((sketches ^ other).view(np.uint64)).sum(axis=1)
        for other in (truncated_sketches, sketches[::-1])
    )
    assert (
        similar_distances.max() <= minhash.sketch_tolerance < unrelated_distances.min()
    )


def test_longer_bands_preserve_recall_and_reduce_false_positives():
    baseline = MinHash()
    longer_bands = MinHash().with_longer_bands(9)
    assert (
        longer_bands.recall(0.8) >= baseline.recall(0.8)
        and longer_bands.recall(0.1) < baseline.recall(0.1) / 100
    )


@pytest.mark.parametrize("split", [False, True], ids=["whole groups", "split groups"])
def test_dedup_lines_keeps_first_line_per_component(shuffling, monkeypatch, split):
    rng = random.Random(1)
    bases = [generate_random_words(rng, length) for length in (2, 5, 12, 20, 20, 60)]
    lines = [
        " ".join(mutate_words(rng, base, rng.randint(0, 4)))
        for base in bases
        for _ in range(70)
    ]
    lines += [" ".join(generate_random_words(rng, 9)) for _ in range(80)]
    rng.shuffle(lines)
    component_ids = brute_force_components(
        {i: shingles(line) for i, line in enumerate(lines) if line}
    )
    line_ranges = [range(start, start + 10) for start in range(0, len(lines), 10)]
    expected = [
        "\n".join(lines[i] for i in line_range if component_ids.get(i, i) == i)
        for line_range in line_ranges
    ]

    if split:
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    docs_df = create_documents_df(
        shuffling,
        ["\n".join(lines[i] for i in line_range) for line_range in line_ranges],
    ).repartition(3)
    result_df = dedup_lines(
        docs_df, limits=TaskLimits(block_bytes=4_000) if split else TaskLimits()
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == list(enumerate(expected))


def test_dedup_lines_handles_edge_cases(spark):
    long_line = " ".join(map(str, range(60_000)))
    cases = [
        (None, "first", "first", 1, []),
        (1, None, None, 0, []),
        (2, "", "", 0, []),
        (3, "Hi\n\n \nHi \r\nhi\nfirst", "Hi\n\n \nhi", 4, [3, 5]),
        (4, "said twice", "said twice", 1, []),
        (4, "said twice", "said twice", 1, []),
        (5, "\tsaid twice", "", 1, [0]),
        (6, long_line, long_line, 1, []),
        (7, f"{long_line[9_000:]}\nend", "end", 2, [0]),
        (8, "again\n" * 300_000, "again\n", 300_000, list(range(1, 300_000))),
    ]
    result_df = dedup_lines(
        with_clashing_columns(
            create_df(spark, TEXT_SCHEMA, [case[:2] for case in cases])
        )
    )
    expected = [(doc_id, *result, "extra") for doc_id, _, *result in cases]
    assert (
        collect_sorted_rows(
            result_df, "doc_id", "text", "n_lines", "removed_lines", "document"
        )
        == expected
    )

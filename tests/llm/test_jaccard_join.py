"""Test the partitioned Jaccard join against brute-force all-pairs comparison. All texts are synthetic."""

from __future__ import annotations

import random
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from delaylake.llm.exact_results import NEAR_DUPLICATE_COMPONENTS
from delaylake.llm.jaccard_join import (
    JoinSettings,
    _PigeonholeSimilarity,
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_documents,
)
from delaylake.llm.linking import TaskLimits
from delaylake.llm.queries import near_duplicate_components
from delaylake.operators import joins
from tests.llm.support import (
    TEXT_SCHEMA,
    mutate_words,
    create_documents_df,
    generate_random_words,
    brute_force_components,
    run_sql,
    with_clashing_columns,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def shingles(text: str | None, width: int = 5) -> set:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        if words
        else set()
    )


def brute_force_clusters(texts, threshold="0.8", width=5):
    sets = {doc_id: shingles(text, width) for doc_id, text in enumerate(texts)}
    return [
        (doc_id, len(sets[doc_id]), component_id)
        for doc_id, component_id in brute_force_components(sets, threshold).items()
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_sets_at_threshold_share_probe_key_regardless_of_costs(threshold):
    rng = random.Random(1)
    method = _PigeonholeSimilarity(
        threshold,
        1,
        np.random.default_rng(1).exponential(size=999).astype(np.float32) ** 8,
    )
    for union_size in [*range(1, 120), 500, 2_000] * 4:
        words = [
            f"{word}{i}"
            for i, word in enumerate(generate_random_words(rng, union_size))
        ]
        diff_size = union_size * round(100 - 100 * threshold) // 100
        offset = rng.choice([0, diff_size, rng.randint(0, diff_size)])
        rows, keys, is_probe = method.keys(
            pa.array(
                [
                    " ".join(words[offset:]),
                    " ".join(words[: union_size - diff_size + offset]),
                ]
            )
        )
        assert set(keys[rows == 0]) & set(keys[rows == 1]) & set(keys[is_probe]), (
            union_size,
            offset,
        )


def test_probe_allocation_avoids_high_frequency_segments():
    rng = random.Random(2)
    passage = generate_random_words(rng, 150)
    texts = pa.array(
        [" ".join(passage + generate_random_words(rng, 110)) for _ in range(60)]
    )
    index_keys = _PigeonholeSimilarity(0.8, 5).segments(texts).listed()
    key_costs = np.bincount((index_keys >> 44).astype(int), minlength=2**20) - 1

    def count_collisions(method) -> int:
        _, keys, is_probe = method.keys(texts)
        return (
            np.isin(index_keys, keys[is_probe]).sum()
            - np.isin(np.unique(keys[is_probe]), index_keys).sum()
        )

    assert (
        count_collisions(
            _PigeonholeSimilarity(0.8, 5, key_costs.clip(0).astype(np.float32))
        )
        == 0
        < count_collisions(_PigeonholeSimilarity(0.8, 5))
    )


@pytest.mark.parametrize(("threshold", "width"), [("0.8", 5), ("0.6", 2)])
def test_components_match_brute_force(spark, threshold, width):
    rng, texts = random.Random(3), []
    for length in (1, 4, 5, 9, 14, 30, 54, 80, 200, 600):
        words = generate_random_words(rng, length)
        for _ in range(12):
            words = mutate_words(rng, words, rng.randint(0, 1 + length // 30))
            texts.append(rng.choice([" ", "\n", " \t"]).join(words).title())
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        create_documents_df(spark, texts), JoinSettings(float(threshold), width)
    )
    assert collect_sorted_rows(result_df) == brute_force_clusters(
        texts, threshold, width
    )


def test_splitting_skewed_groups_across_tasks_preserves_components(
    shuffling, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    rng = random.Random(4)
    first_base = generate_random_words(rng, 90)
    second_base = first_base[:70] + generate_random_words(rng, 20)
    texts = [
        " ".join(mutate_words(rng, base, rng.randint(0, 5)))
        for base in (first_base, second_base)
        for _ in range(200)
    ]
    rng.shuffle(texts)
    settings = JoinSettings(
        sketch_cells=2**10,
        limits=TaskLimits(keys=3_000, fan_out=3, block_bytes=12_000, links=250),
    )
    result_df = find_near_duplicates(
        create_documents_df(shuffling, texts).repartition(3), settings
    )
    assert collect_sorted_rows(result_df) == brute_force_clusters(texts)


def test_similarity_join_returns_distinct_text_pairs_and_counts_all_edges(spark):
    rng = random.Random(5)
    bases = [generate_random_words(rng, length) for length in (3, 60, 70)]
    texts = [
        None,
        None,
        *(
            " ".join(mutate_words(rng, base, rng.randint(0, 2)))
            for base in bases
            for _ in range(25)
        ),
    ]
    sets = [shingles(text) for text in texts]
    edges = {
        (left, right): len(sets[left] & sets[right]) / len(sets[left] | sets[right])
        for left, right in permutations(range(2, len(texts)), 2)
        if 5 * len(sets[left] & sets[right]) >= 4 * len(sets[left] | sets[right])
    }
    pairs_df, members_df = find_similar_documents(
        create_documents_df(spark, texts),
        JoinSettings(limits=TaskLimits(block_bytes=5_000)),
    )
    canonical_ids = [texts.index(text) for text in texts]
    assert collect_sorted_rows(pairs_df) == sorted(
        {
            (canonical_ids[left], canonical_ids[right], similarity)
            for (left, right), similarity in edges.items()
            if canonical_ids[left] < canonical_ids[right]
        }
    )
    assert collect_sorted_rows(members_df) == [
        (doc_id, canonical_id, sum(left == doc_id for left, _ in edges))
        for doc_id, canonical_id in enumerate(canonical_ids)
    ]


EDGE_CASE_TEXTS = [
    (1, None),
    (2, None),
    (3, ""),
    (4, " \n"),
    (5, "One two"),
    (5, "One two"),
    (6, "one  TWO"),
    (None, "one two"),
    (7, "É"),
    (8, "é"),
    (9, " ".join(map(str, range(200_000)))),
    (10, " ".join(map(str, range(20_000, 200_000)))),
    (11, "a b c d e f g h"),
    (12, "a b c d e f g h i"),
]


def test_find_near_duplicates_handles_edge_cases(spark):
    result_df = find_near_duplicates(
        with_clashing_columns(create_df(spark, TEXT_SCHEMA, EDGE_CASE_TEXTS))
    )
    assert result_df.columns == ["doc_id", "n_shingles", "component_id"]
    assert collect_sorted_rows(result_df) == [
        *[
            (None, 1, 5),
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 0, 4),
            (5, 1, 5),
            (5, 1, 5),
            (6, 1, 5),
        ],
        *[
            (7, 1, 7),
            (8, 1, 8),
            (9, 199_996, 9),
            (10, 179_996, 9),
            (11, 4, 11),
            (12, 5, 11),
        ],
    ]


def test_drop_near_duplicates_keeps_one_row_per_component_and_all_columns(spark):
    docs_df = with_clashing_columns(create_df(spark, TEXT_SCHEMA, EDGE_CASE_TEXTS))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "place") == [
        (doc_id, "extra") for doc_id in (1, 2, 3, 4, 5, 7, 8, 9, 11)
    ]


def test_sample_components_match_reference_sql(spark, sample):
    assert_same_rows(
        near_duplicate_components(spark, sample),
        run_sql(NEAR_DUPLICATE_COMPONENTS, sample),
    )

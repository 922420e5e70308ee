"""Test hashing, ranking, bucketing and union-find against plain Python. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from delaylake.llm.batches import compute_histogram, iter_slices
from delaylake.llm.buckets import KeyExchange
from delaylake.llm.line_dedup import MinHash
from delaylake.llm.ranking import with_group_position
from delaylake.llm.union_find import union_find
from delaylake.llm.words import NON_SPACE, Words
from delaylake.storage.scratch import ScratchSpace
from tests.llm.support import create_documents_df
from tests.support import create_df, collect_sorted_rows
from tests.support import settings as spark_settings


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAé\0 \n\t", max_size=40), min_size=2))
def test_word_hashes_match_iff_words_are_equal(texts):
    actual = Words.find(pa.array(texts, pa.string())[1:], NON_SPACE, lower=True)
    expected = [(text or "").encode().lower().split() for text in texts[1:]]
    assert actual.counts.tolist() == [len(words) for words in expected]
    pairs = set(zip(sum(expected, []), actual.hashes().tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_slices_cover_all_rows_and_isolate_oversized_text():
    texts = pa.array(["ab", None, "cd", "x" * 50, "", "", "", "", "e"])
    assert [
        (chunk.start, chunk.stop) for chunk in iter_slices(texts, size=4, rows=3)
    ] == [(0, 3), (3, 4), (4, 7), (7, 9)]


def test_histogram_aggregates_across_partitions(shuffling):
    lengths = [i % 7 * 1_000 for i in range(2_000)]
    docs_df = create_documents_df(
        shuffling, ["x" * length for length in lengths]
    ).repartition(5)
    counts = compute_histogram(
        docs_df,
        lambda batch: np.array([len(text) for text in batch.to_pylist()]),
        6_001,
    )
    assert {bucket: count for bucket, count in enumerate(counts) if count} == Counter(
        lengths
    )


def test_group_positions_are_consecutive_across_partitions(spark):
    rows = [("hot", value) for value in range(500)] + [
        (None, 2),
        (None, 1),
        ("cold", 9),
    ]
    with ScratchSpace() as scratch, spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = with_group_position(
            create_df(spark, {"key": "string", "value": "int"}, rows),
            "key",
            ["value"],
            scratch,
        )
        assert collect_sorted_rows(result_df) == [
            (None, 1, 0),
            (None, 2, 1),
            ("cold", 9, 0),
            *(("hot", n, n) for n in range(500)),
        ]


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_union_find_flattens_chain_and_star_graphs(shuffling, links_per_task):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1_100, leaf) for leaf in range(1_000, 1_100)),
        (7_000, 7_000),
    ]
    with ScratchSpace() as scratch:
        stored_edges = scratch.store(
            create_df(
                shuffling, {"node": "bigint", "parent": "bigint"}, edges + edges[:5]
            )
        )
        assert collect_sorted_rows(
            union_find(stored_edges, scratch, links_per_task)
        ) == [
            *((node, 0) for node in range(1, 200)),
            *((node, 1_000) for node in range(1_001, 1_101)),
        ]


def test_scatter_limits_rows_per_task_sent_to_hot_key_bucket():
    minhash = MinHash()
    line = "the same line under very many different item numbers"
    table = pa.table(
        {"handle": range(1_000), "item": range(1_000), "text": [line] * 1_000}
    )
    packets = KeyExchange(minhash.keys, text_count=1_000, cells=5, fan_out=5).scatter(
        table.to_batches(500)
    )
    sent_counts = Counter()
    for packet in pa.Table.from_batches(packets).to_pylist():
        sent_counts[packet["is_surplus"]] += len(packet["handles"]) // 5
    assert sent_counts == {False: 8 * minhash.bands, True: 992 * minhash.bands}

"""Tests that Python worker memory stays bounded for vector operations, regardless of input batch size."""

from __future__ import annotations

import tracemalloc
from contextlib import contextmanager
from functools import wraps
from inspect import isfunction, isgeneratorfunction
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from delaylake.queries import notices, replays
from tests.support import ts, settings, write_archive

NUM_ROWS = 8_000
FLOAT64_EMBEDDINGS_BYTES = NUM_ROWS * 768 * 8


@pytest.fixture(scope="module")
def archive(tmp_path_factory) -> str:
    """Write an archive of synthetic notices that share a load time, so they land in one Arrow batch."""
    vectors = np.eye(4, 768, dtype=np.float32)
    loaded_at = ts("2025-03-01")
    return write_archive(
        tmp_path_factory.mktemp("batch"),
        port_notices=[
            {"doc_id": f"N{i}", "doc_text": "fog", "loaded_at": loaded_at}
            for i in range(NUM_ROWS)
        ],
        notice_vectors=[(f"N{i}", vectors[i % 4]) for i in range(NUM_ROWS)],
        saved_searches=[(1, "fog", vectors[0])],
        delay_terms=[{"term": "fog", "category": "weather"}],
        ais_positions=[{"raw_payload": "{}", "loaded_at": loaded_at}],
    )


def write_long_notices_archive(archive_dir: Path, count: int, words: int) -> str:
    """Write an archive of synthetic notices in which every word is unique."""
    texts = (
        " ".join(f"n{row_idx}w{word_idx}" for word_idx in range(words))
        for row_idx in range(count)
    )
    loaded_at = ts("2025-03-01")
    return write_archive(
        archive_dir,
        port_notices=[{"doc_text": text, "loaded_at": loaded_at} for text in texts],
        delay_terms=[{"term": "fog", "category": "weather"}],
        ais_positions=[{"raw_payload": "{}", "loaded_at": loaded_at}],
    )


def measure_rows_and_peak_memory(
    spark, query, archive: str, patch_target=F, method_name: str = "arrow_udf"
) -> tuple[int, int]:
    """Return the query's row count and the peak memory, in bytes, of any UDF it passes to ``method_name``."""
    memory_samples = spark.sparkContext.accumulator((), AddingAccumulatorParam(()))
    original = getattr(patch_target, method_name)

    @contextmanager
    def trace_memory():
        tracemalloc.start()
        try:
            yield
        finally:
            memory_samples.add(tracemalloc.get_traced_memory())
            tracemalloc.stop()

    def instrument_udf(func):
        def batch_wrapper(batch):
            with trace_memory():
                return func(batch)

        def iterator_wrapper(batches):
            with trace_memory():
                yield from func(batches)

        return wraps(func)(
            iterator_wrapper if isgeneratorfunction(func) else batch_wrapper
        )

    def call_with_tracing(*args):
        return original(
            *(instrument_udf(arg) if isfunction(arg) else arg for arg in args)
        )

    with settings(spark, {"spark.sql.shuffle.partitions": "1"}), mock.patch.object(
        patch_target, method_name, call_with_tracing
    ):
        return len(query(spark, archive).collect()), max(memory_samples.value)


def test_vector_search_packs_vectors_in_chunks(spark, archive):
    row_count, peak_bytes = measure_rows_and_peak_memory(
        spark, notices.saved_searches_by_vector, archive
    )
    assert row_count == 10
    assert peak_bytes < FLOAT64_EMBEDDINGS_BYTES


def test_topic_clustering_computes_distances_in_chunks(spark, archive):
    row_count, peak_bytes = measure_rows_and_peak_memory(
        spark, notices.notice_topic_clusters, archive
    )
    assert row_count == NUM_ROWS
    assert peak_bytes < FLOAT64_EMBEDDINGS_BYTES


@pytest.mark.parametrize(
    ("query", "count"),
    [(notices.saved_searches_by_text, 10), (notices.search_quality_report, 3)],
)
def test_text_search_embeds_notices_in_chunks(spark, archive, query, count):
    row_count, peak_bytes = measure_rows_and_peak_memory(spark, query, archive)
    assert row_count == count
    assert peak_bytes < FLOAT64_EMBEDDINGS_BYTES


def test_topic_fitting_avoids_float64_copies_of_vector_blocks(spark, archive):
    row_count, peak_bytes = measure_rows_and_peak_memory(
        spark, notices.new_notice_topics, archive, GroupedData, "applyInArrow"
    )
    assert row_count == 0
    assert peak_bytes < 1.25 * FLOAT64_EMBEDDINGS_BYTES


def test_task_graph_embeds_notices_in_chunks(spark, archive):
    row_count, peak_bytes = measure_rows_and_peak_memory(
        spark, replays.task_graph_refresh, archive
    )
    assert row_count == 12
    assert peak_bytes < FLOAT64_EMBEDDINGS_BYTES / 2


def test_notice_stream_embeds_notices_in_chunks(spark, archive):
    row_count, peak_bytes = measure_rows_and_peak_memory(
        spark, replays.stream_enrich_notices, archive
    )
    assert row_count == NUM_ROWS
    assert peak_bytes < FLOAT64_EMBEDDINGS_BYTES / 2


def test_task_graph_counts_words_of_long_notices_in_chunks(spark, tmp_path):
    row_count, peak_bytes = measure_rows_and_peak_memory(
        spark,
        replays.task_graph_refresh,
        write_long_notices_archive(tmp_path, count=2, words=400_000),
    )
    assert row_count == 12
    assert peak_bytes < FLOAT64_EMBEDDINGS_BYTES


def test_notice_stream_counts_words_of_single_long_notice_in_chunks(spark, tmp_path):
    row_count, peak_bytes = measure_rows_and_peak_memory(
        spark,
        replays.stream_enrich_notices,
        write_long_notices_archive(tmp_path, count=1, words=600_000),
    )
    assert row_count == 1
    assert peak_bytes < FLOAT64_EMBEDDINGS_BYTES

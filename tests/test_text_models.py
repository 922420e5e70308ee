"""Tests for jobs that use user-supplied text models. All notices and model responses are synthetic."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from dataclasses import replace
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException
from pyspark.sql import functions as F

import tests
from delaylake.operators.offline_models import (
    TemplateLanguageModel,
    TrigramEmbeddingModel,
)
from delaylake.operators.text_models import (
    INSTRUCTIONS,
    ModelCallPolicy,
    build_model_embedder,
)
from delaylake.plans import text_models
from delaylake.plans.bronze import import_raw_tables
from delaylake.plans.silver import (
    rebuild_all,
    rebuild_embeddings,
    rebuild_enriched_notices,
    search_notices,
)
from delaylake.queries import notices, replays
from delaylake.sources.datasets import Archive
from delaylake.storage.tables import ModelMismatchError
from delaylake.streaming import silver
from tests.support import (
    assert_same_rows,
    ts,
    create_df,
    collect_sorted_rows,
    write_archive,
)

cloudpickle.register_pickle_by_value(tests)

CALL_POLICY = ModelCallPolicy(batch_size=4, attempts=3, first_wait_seconds=0)


class UnreliableModel:
    """Fake model that records inputs, raises on 'poison', fails once on 'flaky' and returns bad output for 'garbled'."""

    version = "unreliable-1"
    max_chars = 30

    def __init__(self, folder: Path) -> None:
        self.folder = folder
        folder.mkdir()

    def sent(self) -> list[str]:
        return [
            text
            for log_path in self.folder.glob("*.json")
            for text in json.loads(log_path.read_text())
        ]

    def complete(self, prompts):
        return [
            self._reply(text)
            for text in self._accept(
                [prompt.removeprefix(INSTRUCTIONS) for prompt in prompts]
            )
        ]

    def embed(self, texts):
        return TrigramEmbeddingModel().embed(self._accept(texts))

    def _accept(self, texts):
        is_first_flaky_call = "flaky" in texts and "flaky" not in self.sent()
        log_path = self.folder / uuid.uuid4().hex
        log_path.write_text(json.dumps(texts))
        log_path.rename(log_path.with_suffix(".json"))
        if "poison" in texts or is_first_flaky_call:
            raise ConnectionError("no answer")
        return texts

    def _reply(self, text: str) -> str:
        if text == "garbled":
            return '{"category": "pirates", "summary": "x", "reason": null}'
        category = "weather" if "fog" in text else None
        response = {
            "category": category,
            "summary": category or "routine",
            "reason": category and "fog",
        }
        return json.dumps(response)


def make_archive(spark, archive_dir, texts, searches=()):
    notice_rows = [
        (f"N{i}", "P", text, None, ts("2025-03-01")) for i, text in enumerate(texts)
    ]
    search_rows = [(i, text, None) for i, text in enumerate(searches)]
    return Archive(
        spark,
        write_archive(
            archive_dir, port_notices=notice_rows, saved_searches=search_rows
        ),
    )


def test_enrichment_retries_then_quarantines_failures_and_caches_responses(
    spark, lake, tmp_path
):
    long_text = "all is quiet here today. " * 5 + "but fog"
    texts = ["fog", "fog", "flaky", "poison", "garbled", long_text, " ", None]
    archive = make_archive(spark, tmp_path / "archive", texts)
    model = UnreliableModel(tmp_path / "calls")
    text_models.enrich_with_model(archive, lake, model, CALL_POLICY)
    first_run_inputs = model.sent()
    text_models.enrich_with_model(archive, lake, model, CALL_POLICY)

    assert collect_sorted_rows(
        lake.silver.notices.read(), "doc_id", "delay_category", "notice_summary"
    ) == [
        ("N0", "weather", "weather"),
        ("N1", "weather", "weather"),
        ("N2", None, "routine"),
        ("N3", None, None),
        ("N4", None, None),
        ("N5", "weather", "weather"),
        ("N6", None, None),
        ("N7", None, None),
    ]
    failures = collect_sorted_rows(
        lake.silver.failed_notices.read().select(
            "doc_id", F.substring_index("error", ":", 1)
        )
    )
    assert failures == [("N3", "ConnectionError"), ("N4", "ValueError")]
    assert {"all is quiet here today. all ", "quiet here today. but fog"} <= set(
        first_run_inputs
    )
    assert first_run_inputs.count("poison") == CALL_POLICY.attempts
    assert len(model.sent()) == len(first_run_inputs) + 2 * CALL_POLICY.attempts


def test_stream_can_enrich_with_language_model_instead_of_cue_terms(
    spark, lake, tmp_path
):
    model = UnreliableModel(tmp_path / "calls")
    stream = silver.notices(
        lake, text_models.build_cached_enricher(lake, model, CALL_POLICY)
    )
    for label, texts in (("first", ["fog"]), ("second", ["fog", "calm"])):
        import_raw_tables(
            make_archive(spark, tmp_path / label, texts), lake, ["port_notices"], label
        )
        silver.process_available(stream)
    assert collect_sorted_rows(lake.silver.notices.read(), "notice_summary") == [
        ("routine",),
        ("weather",),
        ("weather",),
    ]
    assert sorted(model.sent()) == ["calm", "fog"]


def test_offline_language_model_enriches_every_notice(spark, data_root):
    archive = Archive(spark, str(data_root / "sf0.001"))
    enriched_pdf = notices.enrich_with_language_model(spark, archive.path).toPandas()
    assert len(enriched_pdf) == archive.notices().count()
    assert enriched_pdf.error.isna().all()
    assert enriched_pdf.extracted_delay_reason.notna().mean() > 0.3


def test_long_text_embedding_pools_all_chunks(spark):
    model = TrigramEmbeddingModel()
    head, tail = "a" * model.max_chars, "the very end"
    texts_df = create_df(spark, {"text": "string"}, [(head + tail,), (" ",), (None,)])
    vectors = [
        row[0]
        for row in texts_df.select(
            build_model_embedder(model, CALL_POLICY)(F.col("text"))
        ).collect()
    ]
    pooled = np.average(
        model.embed([head, tail]), axis=0, weights=[len(head), len(tail)]
    )
    np.testing.assert_allclose(vectors[0], pooled / np.linalg.norm(pooled), atol=1e-6)
    assert vectors[1:] == [None, None]


def test_restarted_embedding_job_sends_only_uncached_texts(spark, lake, tmp_path):
    texts = ["flaky", *(f"text {i}" for i in range(8))]
    model = UnreliableModel(tmp_path / "calls")
    archive = make_archive(spark, tmp_path / "archive", texts * 2)
    embed = text_models.build_cached_embedder(
        lake, model, replace(CALL_POLICY, texts_per_write=3)
    )
    cache_table = lake.silver.text_vectors
    original_append = lake.silver.text_vectors.append

    def append_then_crash(rows, label) -> None:
        original_append(rows, label)
        raise OSError("crash made up for the test")

    with mock.patch.object(cache_table, "append", append_then_crash), pytest.raises(
        OSError, match="crash"
    ):
        rebuild_embeddings(archive, lake, embed)
    sent_before_crash = Counter(model.sent())
    rebuild_embeddings(archive, lake, embed)
    assert 0 < len(sent_before_crash) < len(texts) == cache_table.read().count()
    assert set(Counter(model.sent()) - sent_before_crash) == set(texts) - set(
        sent_before_crash
    )
    assert model.sent().count("flaky") == 2
    assert lake.silver.embeddings.read().where(
        "embedding_vector IS NOT NULL"
    ).count() == 2 * len(texts)


def test_streams_and_searches_raise_on_model_mismatch(spark, lake, tmp_path):
    archive = make_archive(spark, tmp_path / "archive", ["fog", "calm"])
    model = UnreliableModel(tmp_path / "calls")
    enrich = text_models.build_cached_enricher(lake, model, CALL_POLICY)
    embed = text_models.build_cached_embedder(lake, model)
    rebuild_all(archive, lake, enrich, embed, steps=())
    for mismatched_call in (
        lambda: silver.notices(lake, archive.cue_term_enricher()),
        lambda: silver.embeddings(lake),
        lambda: search_notices(lake, "fog"),
    ):
        with pytest.raises(ModelMismatchError, match=model.version):
            mismatched_call()
    assert search_notices(lake, "foggy", embed=embed).first().doc_id == "N0"

    import_raw_tables(
        make_archive(spark, tmp_path / "later", ["garbled"]), lake, ["port_notices"]
    )
    silver.process_available(silver.notices(lake, enrich))
    assert collect_sorted_rows(lake.silver.failed_notices.read(), "doc_text") == [
        ("garbled",)
    ]


def test_full_run_plus_stream_matches_single_batch_run(spark, data_root):
    class PartiallyFailingModel(TemplateLanguageModel):
        def complete(self, prompts):
            return [
                response if len(response) % 7 else "?"
                for response in super().complete(prompts)
            ]

    archive = Archive(spark, str(data_root / "sf0.001"))
    embedding_model = TrigramEmbeddingModel()
    actual = replays.user_models_end_to_end(
        spark, archive.path, "dense fog", PartiallyFailingModel(), embedding_model
    ).toArrow()
    batch_df = notices.enrich_with_language_model(
        spark, archive.path, PartiallyFailingModel()
    )
    assert_same_rows(actual, batch_df.drop("doc_text", "model_version"))
    assert 0 < actual["error"].null_count < actual.num_rows
    assert set(actual["model_version"].to_pylist()) == {embedding_model.version}

    (query_vector,) = embedding_model.embed(["dense fog"])
    vectors = collect_sorted_rows(
        archive.notices().select(
            build_model_embedder(embedding_model)(F.col("doc_text"))
        )
    )
    expected = sorted(query_vector @ vector for (vector,) in vectors if vector)
    assert sorted(actual["similarity"].drop_null().to_pylist()) == pytest.approx(
        expected, abs=1e-6
    )


def test_wrong_embedding_dimension_fails_job(spark, lake, tmp_path):
    class WrongDimensionModel(TrigramEmbeddingModel):
        def embed(self, texts):
            return np.ones((len(texts), 384))

    with pytest.raises(PythonException, match="768 finite values"):
        text_models.embed_with_model(
            make_archive(spark, tmp_path, ["fog"]), lake, WrongDimensionModel()
        )


def test_searches_filter_vectors_by_model_version(spark, lake, tmp_path):
    archive = make_archive(
        spark,
        tmp_path / "archive",
        ["congested berths", "fog"],
        ["berth congestion", None],
    )
    model = TrigramEmbeddingModel()
    vector_table = lake.silver.model_vectors
    text_models.embed_with_model(archive, lake, model)
    other_model_columns = {
        "model_version": F.lit("other"),
        "item_kind": F.lit("notice"),
        "item_id": F.lit("foreign"),
    }
    vector_table.append(vector_table.read().withColumns(other_model_columns), "foreign")
    hits = collect_sorted_rows(
        text_models.search_model_vectors(lake, model.version),
        "search_id",
        "hit_rank",
        "doc_id",
    )
    assert hits == [(0, 1, "N0"), (0, 2, "N1")]
    recomputed_df = notices.saved_searches_by_model(spark, archive.path)
    assert collect_sorted_rows(recomputed_df, "search_id", "hit_rank", "doc_id") == hits

    rebuild_enriched_notices(archive, lake)
    ad_hoc_hits = text_models.search_with_model(lake, model, "foggy").collect()
    assert [hit.doc_id for hit in ad_hoc_hits] == ["N1", "N0"]

"""Run user-supplied language and embedding models on notices inside Spark tasks.

Models are pickled and sent to the tasks, so they should open connections and load weights lazily.
Texts over a model's length limit are split into chunks and the results merged; nothing is truncated.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from itertools import batched
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.functions.text import chunk_text
from delaylake.functions.vectors import DIMENSIONS
from delaylake.operators.embeddings import Embedder
from delaylake.operators.enrichment import leading_category
from delaylake.operators.frames import compute_task_count
from delaylake.operators.versions import VersionedCallable
from delaylake.schemas import DELAY_CATEGORIES

DELAY_QUESTION = "What is the reason for the port delay?"
INSTRUCTIONS = (
    "Read the harbour notice below and reply with one JSON object that has these keys.\n"
    f"category: one of {', '.join(DELAY_CATEGORIES)}, or null if no delay is reported.\n"
    "summary: one or two sentences in your own words.\n"
    f'reason: the answer to "{DELAY_QUESTION}", or null.\n\n'
)
_ANSWER_FIELDS = ("category", "summary", "reason", "error")


class LanguageModel(Protocol):
    """A model that completes prompts containing up to ``max_chars`` characters of notice text."""

    version: str
    max_chars: int

    def complete(self, prompts: Sequence[str]) -> Sequence[str]: ...


class EmbeddingModel(Protocol):
    """A model that embeds texts of up to ``max_chars`` characters into a matrix with 768 columns."""

    version: str
    max_chars: int

    def embed(self, texts: Sequence[str]) -> np.ndarray: ...


@dataclass(frozen=True)
class ModelCallPolicy:
    """Batching, retry and concurrency settings for model calls. The backoff doubles after each failed attempt.

    Results are committed every ``texts_per_write`` texts, which bounds the work repeated after an
    interrupted job. A lost task reprocesses about ``texts_per_task`` texts. If set, ``concurrent_calls``
    caps the number of tasks.
    """

    batch_size: int = 16
    attempts: int = 3
    first_wait_seconds: float = 1.0
    concurrent_calls: int | None = None
    texts_per_task: int = 500
    texts_per_write: int = 1_000_000

    def tasks(self, spark: SparkSession, num_texts: float) -> int:
        num_tasks = compute_task_count(
            spark, num_texts, self.batch_size, self.texts_per_task
        )
        return min(num_tasks, self.concurrent_calls or num_tasks)

    def wait_before(self, attempt: int) -> None:
        if attempt:
            time.sleep(self.first_wait_seconds * 2 ** (attempt - 1))


def enrich_texts(
    texts: DataFrame, model: LanguageModel, policy: ModelCallPolicy, num_tasks: int
) -> DataFrame:
    """Return the model's category, summary and reason for each distinct ``text_key`` and ``doc_text``.

    A long text gets its most frequent chunk category, with the summaries and first reason of the matching chunks.
    If any chunk has no valid response after all attempts, only ``error`` is populated. Blank texts are dropped.
    """

    @F.pandas_udf(", ".join(f"{name} string" for name in _ANSWER_FIELDS))
    def enrich_chunks(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                _complete_with_retries(model, list(batch), policy),
                columns=_ANSWER_FIELDS,
            )

    answers = (
        texts.select(
            "text_key", F.posexplode(chunk_text(F.col("doc_text"), model.max_chars))
        )
        .repartition(num_tasks, "text_key", "pos")
        .select(
            "text_key", "pos", enrich_chunks.asNondeterministic()("col").alias("answer")
        )
        .groupBy("text_key")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "answer")))["answer"].alias(
                "answers"
            )
        )
        .withColumn(
            "delay_category", leading_category(F.array_compact("answers.category"))
        )
    )
    matching_answers = F.filter(
        "answers", lambda answer: answer["category"].eqNullSafe(F.col("delay_category"))
    )
    enrichment = {
        "delay_category": F.col("delay_category"),
        "notice_summary": F.array_join(
            F.array_distinct(matching_answers["summary"]), " "
        ),
        "extracted_delay_reason": F.get(F.array_compact(matching_answers["reason"]), 0),
    }
    error = F.get(F.array_compact("answers.error"), 0)
    output_columns = (
        F.when(error.isNull(), value).alias(name) for name, value in enrichment.items()
    )
    return answers.select("text_key", *output_columns, error.alias("error"))


def build_model_embedder(
    model: EmbeddingModel, policy: ModelCallPolicy = ModelCallPolicy()
) -> Embedder:
    """Build an embedder that returns the L2-normalized, length-weighted mean of a text's chunk embeddings.

    Null and blank texts yield null. The job fails if a call exhausts its retries, or if the model
    returns anything other than 768 finite values per text.
    """

    @F.pandas_udf("array<float>")
    def embed_and_pool(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            indexed_chunks = [
                (index, chunk)
                for index, chunks in batch.dropna().items()
                for chunk in chunks
            ]
            weighted_sums = np.zeros((len(batch), DIMENSIONS))
            for chunk_batch in batched(indexed_chunks, policy.batch_size):
                row_indices, chunks = zip(*chunk_batch, strict=True)
                weights = np.array([[len(chunk)] for chunk in chunks])
                np.add.at(
                    weighted_sums,
                    list(row_indices),
                    _embed_and_validate(model, chunks, policy) * weights,
                )
            unit_vectors = [
                vector / np.linalg.norm(vector) if vector.any() else None
                for vector in weighted_sums
            ]
            yield pd.Series(unit_vectors, dtype=object)

    return VersionedCallable(
        model.version, lambda text: embed_and_pool(chunk_text(text, model.max_chars))
    )


def _embed_with_retries(
    model: EmbeddingModel, texts: Sequence[str], policy: ModelCallPolicy
) -> np.ndarray:
    for attempt in range(1, policy.attempts):
        # A user-supplied client may raise any exception. Only the final attempt's exception propagates.
        with suppress(Exception):
            return model.embed(texts)
        policy.wait_before(attempt)
    return model.embed(texts)


def _embed_and_validate(
    model: EmbeddingModel, texts: Sequence[str], policy: ModelCallPolicy
) -> np.ndarray:
    vectors = np.asarray(_embed_with_retries(model, texts, policy), dtype=np.float64)
    if vectors.shape != (len(texts), DIMENSIONS) or not np.isfinite(vectors).all():
        raise ValueError(
            f"model {model.version} must give {DIMENSIONS} finite values per text"
        )
    return vectors


def _complete_with_retries(
    model: LanguageModel, texts: list[str], policy: ModelCallPolicy
) -> list[dict]:
    """Return one answer per text. Failed texts are retried individually, so one bad text cannot fail the others."""
    answers: dict[int, dict] = {}
    pending_indices: Sequence[int] = range(len(texts))
    for attempt in range(policy.attempts):
        if pending_indices:
            policy.wait_before(attempt)
        for indices in batched(pending_indices, 1 if attempt else policy.batch_size):
            answers.update(
                zip(
                    indices,
                    _complete_batch(model, [texts[index] for index in indices]),
                    strict=True,
                )
            )
        pending_indices = [
            index for index in pending_indices if answers[index]["error"]
        ]
    return [answers[index] for index in range(len(texts))]


def _complete_batch(model: LanguageModel, texts: list[str]) -> list[dict]:
    try:
        replies = model.complete([INSTRUCTIONS + text for text in texts])
        return [_parse_reply(reply) for reply, _ in zip(replies, texts, strict=True)]
    except Exception as exc:
        # A user-supplied client may raise any exception. Record the error on the affected notices.
        return [_build_error_answer(exc)] * len(texts)


def _parse_reply(reply: str) -> dict:
    try:
        match json.loads(reply):
            case {
                "category": category,
                "summary": str(summary),
                "reason": str() | None as reason,
            }:
                if category is None or category in DELAY_CATEGORIES:
                    return {
                        "category": category,
                        "summary": summary,
                        "reason": reason,
                        "error": None,
                    }
        raise ValueError(f"unexpected reply {reply!r}")
    except ValueError as exc:
        return _build_error_answer(exc)


def _build_error_answer(exc: Exception) -> dict:
    return dict.fromkeys(_ANSWER_FIELDS) | {"error": f"{type(exc).__name__}: {exc}"}

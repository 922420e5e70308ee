"""End-to-end tests for the five-stage corpus pipeline. The injected documents are synthetic."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from delaylake.llm import queries
from delaylake.llm.corpus import PIECE_MODEL_FILE, read_table, tokenizer_file
from delaylake.storage.scratch import materialize
from tests.llm.support import (
    TABLE_SCHEMAS,
    generate_random_words,
    with_clashing_columns,
    write_tables,
)
from tests.support import collect_sorted_rows

JOBS = [
    queries.deduplicated_lines,
    queries.benchmark_contamination,
    queries.sentence_piece_digests,
    queries.quality_sample,
    queries.document_languages,
    queries.quality_verdicts,
    queries.near_duplicate_components,
    queries.toxicity_scores,
]


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [
        " ".join(generate_random_words(rng, 60, "abcde" if i % 2 else "vwxyz"))
        for i in range(20)
    ]
    question = " ".join(generate_random_words(rng, 12, "abcde"))
    injected_texts = {
        20: None,
        21: "12 345",
        22: f"{clean_texts[2]}\n ",
        23: f"{clean_texts[3]}!\nabba cede dead bee",
        24: clean_texts[4].replace(" ", "\n", 30),
        25: f"a dab {question.upper()}",
    }
    texts = dict(enumerate(clean_texts)) | injected_texts
    rows = [
        (doc_id, text, None if doc_id == 7 else "ab"[doc_id % 2], None, -1)
        for doc_id, text in texts.items()
    ]
    folder = write_tables(
        tmp_path, documents=[*rows, rows[0]], benchmark=[(1, question)]
    )

    docs_df, dropped_ids = read_table(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, with_clashing_columns(docs_df), folder))
        assert dict(output_df.dtypes) == TABLE_SCHEMAS["documents"]
        dropped_ids[name] = [
            doc_id
            for (doc_id,) in collect_sorted_rows(
                docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
            )
        ]
        docs_df = output_df
    assert dropped_ids == {
        "language_id": [20, 21],
        "line_dedup": [22],
        "jaccard_join": [0, 24],
        "decontamination": [25],
    }
    changed_rows = [
        (7, clean_texts[7], "b", None, -1),
        (23, "abba cede dead bee", "b", None, 18),
    ]
    assert collect_sorted_rows(docs_df.filter("doc_id IN (7, 23)")) == changed_rows


def test_pipeline_output_decodes_to_distinct_texts(spark, data_root):
    folder = data_root / "sf0.001"
    originals = dict(
        collect_sorted_rows(
            pq.read_table(folder / "documents.parquet"), "doc_id", "text"
        )
    )
    tokenizer = SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL_FILE))
    result = corpus_pipeline.run(spark, str(folder)).collect()
    decoded = {
        row.doc_id: tokenizer.decode(row.token_ids) for row in result if row.lossless
    }
    assert (
        0.8 * len(originals)
        < len(result)
        == len(set(decoded.values()))
        < len(originals)
    )
    assert all(
        set(text.split("\n")) <= set(originals[doc_id].split("\n"))
        for doc_id, text in decoded.items()
    )


@pytest.mark.parametrize("count", [0, 2], ids=["empty tables", "rows of nulls"])
def test_all_jobs_handle_empty_and_all_null_tables(spark, tmp_path, count):
    folder = write_tables(tmp_path, **dict.fromkeys(TABLE_SCHEMAS, [{}] * count))
    with ThreadPoolExecutor(4) as pool:
        row_counts = pool.map(
            lambda job: job(spark, folder).toArrow().num_rows,
            [*JOBS, corpus_pipeline.run],
        )
    assert set(row_counts) == {count}

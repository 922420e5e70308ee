"""Pipeline from raw documents to training token ids: filter, deduplicate, decontaminate and tokenize.

Each stage takes the Spark session, the previous stage's output and the input table directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.llm.batches import with_small_arrow_batches
from delaylake.llm.corpus import PIECE_MODEL_FILE, read_table, tokenizer_file
from delaylake.llm.decontamination import find_contamination
from delaylake.llm.jaccard_join import drop_near_duplicates
from delaylake.llm.language_id import LanguageModel, identify_languages
from delaylake.llm.line_dedup import dedup_lines
from delaylake.llm.sentence_pieces import PieceModel, round_trip
from delaylake.storage.scratch import ScratchSpace, materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or an ambiguous language, and fill null ``lang`` with the prediction.

    The model is trained on the documents that have a language label. If there are none, no
    documents are dropped.
    """
    model = LanguageModel.fit(docs)
    if model.languages:
        identified_df = identify_languages(_select_documents(docs), model).filter(
            ~F.col("ambiguous")
        )
        docs = identified_df.withColumn("lang", F.coalesce("lang", "lang_pred"))
    return docs.select(*DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines and drop documents whose lines were all removed."""
    deduplicated_df = dedup_lines(_select_documents(docs))
    should_keep = (F.size("removed_lines") == 0) | (
        F.size("removed_lines") < F.col("n_lines")
    )
    n_chars = F.when(F.size("removed_lines") == 0, F.col("n_chars")).otherwise(
        F.length("text")
    )
    return (
        deduplicated_df.filter(should_keep)
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(_select_documents(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    contamination_df = find_contamination(
        _select_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return contamination_df.filter(F.col("n_hit") == 0).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether it round-trips losslessly. Null text is treated as empty."""
    return round_trip(
        _select_documents(docs), PieceModel(tokenizer_file(PIECE_MODEL_FILE))
    ).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded_text") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


def _select_documents(docs: DataFrame) -> DataFrame:
    return with_small_arrow_batches(docs.select(*DOCUMENT_COLUMNS))


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing to Parquet on shared storage between stages."""
    *early_stages, last_filter, final_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_df = None
    with ScratchSpace() as scratch:
        for stage in early_stages:
            docs = checkpoint_df = scratch.store(
                stage(spark, docs, sf_dir), replacing=checkpoint_df
            )
        docs = materialize(last_filter(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)

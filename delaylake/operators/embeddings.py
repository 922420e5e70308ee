"""Text embeddings for port notices."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.functions.text import hashed_word_vector
from delaylake.functions.vectors import pack
from delaylake.operators.frames import all_not_null, distinct_except, max_row_per_key
from delaylake.operators.joins import lookup_join, filter_by_batch_keys
from delaylake.operators.versions import VersionedCallable, get_model_version
from delaylake.storage.scratch import materialize

# Maps a text column to a vector column. A pandas UDF wrapping a custom model can be used directly.
# Notices and search queries must use the same embedder.
Embedder = Callable[[Column], Column]

# The latest load holds a notice's current text. The other columns break ties within a load.
PRECEDENCE_COLUMNS = ("loaded_at", "doc_text", "port_code", "issued_at")


@dataclass(frozen=True)
class StoringEmbedder(VersionedCallable):
    """An embedder that caches its vectors. ``vectors_of`` returns them for rows of ``text_key`` and ``doc_text``."""

    vectors_of: Callable[[DataFrame], DataFrame]


def text_key() -> Column:
    """Return the SHA-256 hash of ``doc_text``, used as the cache key for model results."""
    return F.sha2("doc_text", 256)


def embed_notices(
    notices: DataFrame, embed: Embedder = hashed_word_vector
) -> DataFrame:
    """Add ``embedding_vector`` to every notice row, with ``text_key`` and ``model_version`` for lineage."""
    keyed = notices.withColumns(
        {"text_key": text_key(), "model_version": F.lit(get_model_version(embed))}
    )
    if isinstance(embed, StoringEmbedder):
        return lookup_join(
            keyed.drop("embedding_vector"), embed.vectors_of(keyed), "text_key"
        )
    return keyed.withColumn("embedding_vector", embed(F.col("doc_text")))


def deduplicate_notices(notices: DataFrame) -> DataFrame:
    """Deduplicate notices by ``doc_id``, keeping the latest version of each."""
    keyed = notices.where(all_not_null("doc_id")).select("doc_id", *PRECEDENCE_COLUMNS)
    return max_row_per_key(keyed, ["doc_id"], PRECEDENCE_COLUMNS)


def get_notice_upserts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ``incoming`` notice rows to upsert into the ``existing`` current embeddings.

    ``merge_action`` is 'inserted' for a new notice, 'updated' if the text changed and 'kept'
    otherwise. Only 'kept' rows have an ``embedding_vector``, as their existing one is still valid.
    """
    affected = filter_by_batch_keys(existing, incoming, "doc_id")
    previous = affected.select(
        "doc_id", F.struct(*PRECEDENCE_COLUMNS).alias("old"), "embedding_vector"
    )
    is_new = F.col("old").isNull()
    same_text = F.col("doc_text").eqNullSafe(F.col("old.doc_text"))
    action = F.when(is_new, "inserted").when(same_text, "kept").otherwise("updated")
    return (
        deduplicate_notices(incoming)
        .join(previous, "doc_id", "left")
        .where(is_new | (F.struct(*PRECEDENCE_COLUMNS) > F.col("old")))
        .select(
            "doc_id",
            *PRECEDENCE_COLUMNS,
            action.alias("merge_action"),
            F.when(same_text, F.col("embedding_vector")).alias("embedding_vector"),
        )
    )


def select_packed_vectors(
    df: DataFrame, vector: Column, *columns: str | Column
) -> DataFrame:
    """Select ``columns`` and the packed ``vector``, dropping rows with an invalid vector."""
    return df.select(*columns, pack(vector).alias("vector")).where(
        all_not_null("vector")
    )


def get_valid_vectors(exported: DataFrame, key: str) -> DataFrame:
    """Return one packed ``vector`` per key from an external model's export, dropping invalid vectors."""
    return select_packed_vectors(exported, F.col("model_vector"), key).dropDuplicates(
        [key]
    )


def filter_known_notices(exported: DataFrame, notices: DataFrame) -> DataFrame:
    """Keep the exported rows whose ``doc_id`` exists in ``notices``.

    Unknown IDs are computed from the ID columns alone. As long as there are few of them, Spark
    broadcasts them for the anti join, which avoids shuffling the wide vectors.
    """
    unknown_ids = distinct_except(exported.select("doc_id"), notices.select("doc_id"))
    return lookup_join(exported, materialize(unknown_ids), "doc_id", "left_anti")

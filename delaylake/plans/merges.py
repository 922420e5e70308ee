"""Incremental merges of raw batches into stored tables.

Every merge takes a ``label`` that identifies its batch. Merges are idempotent, and an interrupted
merge leaves the previous table state readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.functions.text import hashed_word_vector
from delaylake.operators.embeddings import Embedder, embed_notices, get_notice_upserts
from delaylake.operators.enrichment import Enricher
from delaylake.operators.frames import (
    all_not_null,
    distinct_except,
    prefilter_by_values,
    union_all,
)
from delaylake.operators.joins import lookup_join
from delaylake.operators.versions import get_model_version
from delaylake.operators.voyages import get_voyage_revisions
from delaylake.schemas import POSITION, to_ddl
from delaylake.storage.lake import Lake
from delaylake.storage.scratch import materialized


def merge_schedules(lake: Lake, schedules: DataFrame, label: str) -> None:
    """Upsert typed schedules into the current voyages, quarantining rows with a null ``voyage_id``."""
    voyages_table = lake.silver.voyages
    lake.silver.unkeyed_schedules.append(
        schedules.filter(~all_not_null("voyage_id")), label
    )
    voyages_table.upsert(get_voyage_revisions(voyages_table.read(), schedules), label)


def enrich_new_notices(
    lake: Lake, notices: DataFrame, enrich: Enricher, label: str
) -> None:
    """Enrich and append notices whose ``doc_id`` is not yet in the table.

    The merge is insert-only, so later corrections to existing notices are ignored. Rows with a null
    ``doc_id`` are quarantined. This is a batch alternative to streaming from the raw table.
    """
    enriched_table = lake.silver.notices
    quarantine_table = lake.silver.unkeyed_notices
    enriched_table.require_model(get_model_version(enrich), claim=True)
    null_key_notices = notices.filter(~all_not_null("doc_id")).select(
        *quarantine_table.schema
    )
    quarantine_table.append(null_key_notices.exceptAll(quarantine_table.read()), label)

    existing_ids = enriched_table.read().select("doc_id").distinct()
    new_notices = lookup_join(
        notices.filter(all_not_null("doc_id")), existing_ids, "doc_id", "left_anti"
    )
    enriched_table.append(enrich(new_notices), label)


def merge_embeddings(
    lake: Lake, notices: DataFrame, label: str, embed: Embedder = hashed_word_vector
) -> None:
    """Upsert one current embedding per notice, embedding only new notices and changed texts."""
    table = lake.silver.current_embeddings
    table.revisions.require_model(get_model_version(embed), claim=True)
    is_text_unchanged = F.col("merge_action") == "kept"
    with materialized(get_notice_upserts(table.read(), notices)) as upserts:
        merged = union_all(
            [
                upserts.filter(is_text_unchanged),
                embed_notices(upserts.filter(~is_text_unchanged), embed),
            ]
        )
        table.upsert(merged.withColumn("merge_label", F.lit(label)), label)


def positions_by_day(lake: Lake) -> DataFrame:
    """Read the deduplicated position reports, partitioned by ``position_date``."""
    folder = lake.silver.positions_by_day
    folder.create()
    return lake.spark.read.schema(to_ddl(POSITION | {"position_date": "date"})).parquet(
        folder.path
    )


def merge_positions_by_day(lake: Lake, positions: DataFrame, label: str) -> None:
    """Append new position reports, however late they arrive, quarantining those with a null timestamp.

    Only date partitions present in the batch are read, and only those with new rows get new files.
    Existing files are never modified, so an interrupted merge can be completed by rerunning it.
    """
    position_date = F.col("position_ts").cast("date").alias("position_date")
    with materialized(positions) as batch:
        lake.silver.untimed_positions.append(
            batch.filter(~all_not_null("position_ts")), label
        )
        valid_positions = batch.filter(all_not_null("position_ts")).select(
            *POSITION, position_date
        )

        existing_positions = prefilter_by_values(
            positions_by_day(lake), valid_positions, "position_date"
        )
        # Rebalance to write one file per small partition and split skewed partitions across tasks.
        new_positions = distinct_except(valid_positions, existing_positions).hint(
            "rebalance", "position_date"
        )
        new_positions.write.parquet(
            lake.silver.positions_by_day.path, "append", partitionBy="position_date"
        )

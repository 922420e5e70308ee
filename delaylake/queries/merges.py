"""Incremental merge runs, each split into two batches at a load time cutoff."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.operators.frames import union_all
from delaylake.plans import merges
from delaylake.queries.dates import LAST_DAY, LAST_MONTH
from delaylake.schemas import EMBEDDED_NOTICE, NOTICE_HEADER
from delaylake.sources.datasets import filter_by_load_time, open_dataset
from delaylake.storage.lake import Lake
from delaylake.storage.scratch import materialize

FIRST, SECOND = "first", "second"


def schedules_upsert_current(
    spark: SparkSession, data_dir: str, second_from: datetime = LAST_MONTH
) -> DataFrame:
    """Return the current row for each voyage after upserting planned schedules, arrivals and corrections."""
    lake = Lake.scratch(spark)
    schedules = open_dataset(spark, data_dir).schedules()
    merges.merge_schedules(
        lake, filter_by_load_time(schedules, before=second_from), FIRST
    )
    merges.merge_schedules(
        lake, filter_by_load_time(schedules, start=second_from), SECOND
    )
    return lake.silver.voyages.read()


def enrich_missing_notices(
    spark: SparkSession, data_dir: str, second_from: datetime = LAST_MONTH
) -> DataFrame:
    """Return the enriched notices after backfilling from all notices, flagging the backfilled rows."""
    data = open_dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    notices = data.table("port_notices", spread=True)
    enrich = data.cue_term_enricher()
    merges.enrich_new_notices(
        lake, filter_by_load_time(notices, before=second_from), enrich, FIRST
    )
    merges.enrich_new_notices(lake, notices, enrich, SECOND)
    return union_all(
        lake.silver.notices.read_label(label).withColumn(
            "topped_up", F.lit(label != FIRST)
        )
        for label in lake.silver.notices.labels()
    ).select(*NOTICE_HEADER, "delay_category", "extracted_delay_reason", "topped_up")


def embeddings_upsert(
    spark: SparkSession, data_dir: str, second_from: datetime = LAST_MONTH
) -> DataFrame:
    """Return each notice's current embedding and its merge action in the second batch."""
    lake = Lake.scratch(spark)
    notices = open_dataset(spark, data_dir).notices()
    merges.merge_embeddings(
        lake, filter_by_load_time(notices, before=second_from), FIRST
    )
    merges.merge_embeddings(
        lake, filter_by_load_time(notices, start=second_from), SECOND
    )
    action = F.when(F.col("merge_label") == SECOND, F.col("merge_action")).otherwise(
        "kept"
    )
    return lake.silver.current_embeddings.read().select(
        *EMBEDDED_NOTICE, action.alias("merge_action")
    )


def ais_late_day_backfill(
    spark: SparkSession, data_dir: str, second_from: datetime = LAST_DAY
) -> DataFrame:
    """Return daily distinct report counts before and after merging late-arriving and duplicate reports."""
    lake = Lake.scratch(spark)
    positions = open_dataset(spark, data_dir).positions()

    def count_rows_by_day(count_col: str) -> DataFrame:
        return (
            merges.positions_by_day(lake)
            .groupBy("position_date")
            .agg(F.count("*").alias(count_col))
        )

    merges.merge_positions_by_day(
        lake, filter_by_load_time(positions, before=second_from), FIRST
    )
    counts_before = materialize(count_rows_by_day("rows_before"))
    merges.merge_positions_by_day(
        lake, filter_by_load_time(positions, start=second_from), SECOND
    )
    return (
        counts_before.join(count_rows_by_day("rows_after"), "position_date", "right")
        .fillna(0)
        .withColumn("rewritten", F.col("rows_after") > F.col("rows_before"))
    )

"""Streams that append alerts and scores as notices and voyage plans arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delaylake.concurrency import run_concurrently
from delaylake.functions.text import hashed_word_vector
from delaylake.functions.times import epoch_period, add_hours
from delaylake.ml.delay_classifier import score
from delaylake.operators.embeddings import Embedder, select_packed_vectors
from delaylake.operators.features import Conditions
from delaylake.operators.frames import all_not_null, prefilter_by_values, union_all
from delaylake.operators.joins import (
    count_rows_per_key,
    salted_join,
    filter_by_batch_keys,
)
from delaylake.operators.search import embed_searches
from delaylake.operators.similarity import threshold_selector, build_exact_matcher
from delaylake.operators.versions import get_model_version
from delaylake.schemas import DELAY_NOTICE, DUE_VOYAGE, NOTICE_HEADER, VOYAGE_ALERT
from delaylake.storage.lake import Lake
from delaylake.storage.scratch import ScratchSpace
from delaylake.streaming.batches import DEFAULT_TRIGGER_INTERVAL, MicroBatch, follow

WARNING_HOURS = 72
MIN_ALERT_SIMILARITY = 0.4


def start_voyage_alerts(
    lake: Lake,
    trigger_interval: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
    warning_hours: int = WARNING_HOURS,
) -> StreamingQuery:
    """Emit deduplicated alerts for voyages due at a port within ``warning_hours`` of a delay notice.

    Either side can arrive arbitrarily late, so no watermark could safely evict the state of a
    stream-stream join. Both sides are stored in tables instead, sorted by time bucket (``period``).
    Each batch reads only its own and adjacent buckets, and only the past alerts for the notices it matches.
    """
    alerts = lake.gold.voyage_alerts
    seen_notices = lake.state.delay_notices
    seen_voyages = lake.state.due_voyages

    def union_sources(enriched_notices: DataFrame, schedules: DataFrame) -> DataFrame:
        due_voyages = schedules.withColumnRenamed("destination_port", "port_code")
        combined_df = union_all(
            df.select(*columns).filter(all_not_null(*columns))
            for df, columns in (
                (enriched_notices, DELAY_NOTICE),
                (due_voyages, DUE_VOYAGE),
            )
        )
        return combined_df.withColumn(
            "period",
            epoch_period(F.coalesce("issued_at", "estimated_arrival"), warning_hours),
        )

    def process_batch(batch: MicroBatch) -> None:
        with ScratchSpace() as scratch:
            batch_df = scratch.store(batch.rows.distinct())
            new_notices = batch_df.filter(all_not_null("doc_id")).select(
                *seen_notices.schema
            )
            new_voyages = batch_df.filter(all_not_null("voyage_id")).select(
                *seen_voyages.schema
            )
            old_notices = prefilter_by_values(
                batch.stored(seen_notices),
                _explode_adjacent_period(new_voyages, -1),
                "period",
            )
            old_voyages = prefilter_by_values(
                batch.stored(seen_voyages),
                _explode_adjacent_period(new_notices, 1),
                "period",
            )
            # Join new voyages to all notices and old voyages to new notices, so no pair is compared twice.
            notices = _union_with_pairing_id(
                union_all([old_notices, new_notices]), new_notices
            )
            voyages = _union_with_pairing_id(new_voyages, old_voyages)
            matches = scratch.store(
                _range_join_notices_to_voyages(
                    notices, voyages, warning_hours
                ).distinct()
            )
            existing_alerts = filter_by_batch_keys(
                prefilter_by_values(batch.stored(alerts), matches, "doc_id"),
                matches,
                *VOYAGE_ALERT,
            )
            batch.write(
                alerts, matches.join(existing_alerts, list(VOYAGE_ALERT), "left_anti")
            )
            run_concurrently(
                lake.spark,
                lambda: batch.write(seen_notices, new_notices),
                lambda: batch.write(seen_voyages, new_voyages),
            )

    sources = [lake.silver.notices, lake.silver.schedules]
    return follow(
        sources,
        process_batch,
        lake.state.checkpoint(f"voyage_alerts_{warning_hours}h", *sources),
        trigger_interval,
        union_sources,
    )


def _explode_adjacent_period(df: DataFrame, offset: int) -> DataFrame:
    return df.withColumn(
        "period", F.explode(F.array(F.col("period"), F.col("period") + offset))
    )


def _union_with_pairing_id(*dfs: DataFrame) -> DataFrame:
    return union_all(
        df.withColumn("pairing", F.lit(pairing_id)) for pairing_id, df in enumerate(dfs)
    )


def _range_join_notices_to_voyages(
    notices: DataFrame, voyages: DataFrame, hours: int
) -> DataFrame:
    """Run a range join as an equi-join on the port and a time bucket as wide as the range.

    Within a bucket, only the earliest and latest timestamps of a notice or voyage determine a match,
    so each is aggregated to one row per bucket regardless of how many revisions it has.
    """

    def aggregate_time_bounds(df: DataFrame, time_col: str, suffix: str) -> DataFrame:
        return df.groupBy(*df.drop(time_col).columns).agg(
            F.min(time_col).alias(f"first_{suffix}"),
            F.max(time_col).alias(f"last_{suffix}"),
        )

    notice_bounds = _explode_adjacent_period(
        aggregate_time_bounds(notices, "issued_at", "issued"), 1
    )
    voyage_bounds = aggregate_time_bounds(voyages, "estimated_arrival", "due")
    join_keys = ["port_code", "period", "pairing"]
    return (
        salted_join(
            voyage_bounds,
            notice_bounds,
            join_keys,
            count_rows_per_key(voyage_bounds, notice_bounds, join_keys),
        )
        .filter(F.col("last_due") >= F.col("first_issued"))
        .filter(F.col("first_due") <= add_hours(F.col("last_issued"), hours))
        .select(*VOYAGE_ALERT)
    )


def start_saved_search_alerts(
    lake: Lake,
    searches: DataFrame,
    trigger_interval: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
    min_similarity: float = MIN_ALERT_SIMILARITY,
    embed: Embedder = hashed_word_vector,
) -> StreamingQuery:
    """Emit alerts for newly embedded notices that match the saved ``searches`` by vector similarity."""
    embeddings = lake.silver.embeddings
    embeddings.require_model(get_model_version(embed))
    find_matches = build_exact_matcher(
        embed_searches(searches, embed), threshold_selector(min_similarity)
    )
    return follow(
        [embeddings],
        lambda batch: batch.write(lake.gold.search_alerts, find_matches(batch.rows)),
        lake.state.checkpoint("search_alerts", embeddings),
        trigger_interval,
        lambda df: select_packed_vectors(df, F.col("embedding_vector"), *NOTICE_HEADER),
    )


def start_schedule_scoring(
    lake: Lake,
    model: PipelineModel,
    conditions: Conditions,
    trigger_interval: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Score each new schedule row that has no actual arrival, using static ``conditions`` as features."""
    return follow(
        [lake.silver.schedules],
        lambda batch: batch.write(
            lake.gold.plan_scores, score(model, conditions.attach(batch.rows))
        ),
        lake.state.checkpoint("plan_scores", lake.silver.schedules),
        trigger_interval,
        lambda df: df.filter(F.col("actual_arrival").isNull()),
    )

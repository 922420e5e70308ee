"""Incremental refresh of the analysis table, recomputing only the voyages affected by new rows."""

from __future__ import annotations

import threading
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.concurrency import map_concurrently
from delaylake.functions.text import hashed_word_vector
from delaylake.operators.analysis import delay_analysis
from delaylake.operators.embeddings import Embedder
from delaylake.operators.enrichment import Enricher
from delaylake.operators.frames import all_not_null, union_all
from delaylake.operators.joins import lookup_join, filter_by_batch_keys
from delaylake.storage.lake import Lake
from delaylake.storage.scratch import ScratchSpace
from delaylake.streaming import silver
from delaylake.streaming.batches import (
    TRIGGER_ONCE,
    MicroBatch,
    follow,
    run_until_stopped,
)

DEFAULT_TARGET_LAG = timedelta(minutes=15)


def keep_fresh(
    lake: Lake,
    enrich: Enricher,
    stop: threading.Event,
    target_lag: timedelta = DEFAULT_TARGET_LAG,
    embed: Embedder = hashed_word_vector,
) -> None:
    """Refresh until ``stop`` is set, often enough to keep end-to-end latency within ``target_lag``.

    In the worst case a row just misses a refresh, so its latency is two refreshes plus the pause between them.
    """
    run_until_stopped(
        lambda: refresh(lake, enrich, embed),
        lambda duration: target_lag - 2 * duration,
        stop,
    )


def refresh(lake: Lake, enrich: Enricher, embed: Embedder = hashed_word_vector) -> None:
    """Parse, enrich and embed new rows from the four raw feeds, then update the analysis table."""
    silver.process_available(*silver.build_incremental_transforms(lake, enrich, embed))
    update_analysis(lake)


def update_analysis(lake: Lake) -> None:
    """Apply new rows from the silver tables to the analysis table in one atomic upsert.

    Positions and weather, by far the largest inputs, are merged into per-vessel and per-voyage
    aggregates and never reread. If any of the four source tables was rebuilt, the analysis is rebuilt too.
    Otherwise a refresh never rewrites the table; compaction runs as a separate job.
    """
    inputs = {
        "positions": (lake.silver.positions, ["vessel_mmsi", "vessel_name"]),
        "weather": (
            lake.silver.weather,
            ["voyage_id", "wind_speed_knots", "wave_height_m"],
        ),
        "schedules": (lake.silver.schedules, ["voyage_id"]),
        "notices": (lake.silver.notices, ["port_code"]),
    }
    tables = [table for table, _ in inputs.values()]

    def union_sources(*dfs: DataFrame) -> DataFrame:
        feeds = zip(inputs.items(), dfs, strict=True)
        return union_all(
            df.select(F.lit(feed).alias("feed"), *columns)
            for (feed, (_, columns)), df in feeds
        )

    # Process all new rows in one batch, since readers must never see a partially refreshed table.
    checkpoint = lake.state.checkpoint("analysis", *tables)
    follow(
        tables,
        lambda batch: _apply_batch(lake, batch),
        checkpoint,
        TRIGGER_ONCE,
        union_sources,
        bounded=False,
    ).awaitTermination()


def _apply_batch(lake: Lake, batch: MicroBatch) -> None:
    summary = batch.rows.groupBy(
        "feed", "vessel_mmsi", "vessel_name", "voyage_id", "port_code"
    ).agg(
        F.sum("wind_speed_knots").alias("wind_sum"),
        F.count("wind_speed_knots").alias("wind_count"),
        F.max("wave_height_m").alias("max_wave_height"),
    )
    with ScratchSpace() as scratch:
        changes = scratch.store(summary)
        merge_fns = (_merge_vessel_names, _merge_weather_totals)
        map_concurrently(
            lake.spark, lambda merge_fn: merge_fn(lake, batch, changes), merge_fns
        )

        schedules, notices = lake.silver.schedules.read(), lake.silver.notices.read()
        vessels, weather_totals = (
            lake.state.vessel_names.read(),
            lake.state.weather_totals.read(),
        )
        if not batch.is_first:
            renamed_vessels = lake.state.vessel_names.read_label(batch.label)
            schedules = scratch.store(
                _get_affected_schedules(schedules, changes, renamed_vessels)
            )
            notices = filter_by_batch_keys(
                notices,
                schedules.withColumnRenamed("destination_port", "port_code"),
                "port_code",
            )
            vessels = filter_by_batch_keys(vessels, schedules, "vessel_mmsi")
            weather_totals = filter_by_batch_keys(
                weather_totals, schedules, "voyage_id"
            )
        weather = weather_totals.withColumn(
            "avg_wind_speed", F.try_divide("wind_sum", "wind_count")
        )
        batch.write(
            lake.gold.analysis, delay_analysis(schedules, vessels, weather, notices)
        )


def _merge_vessel_names(lake: Lake, batch: MicroBatch, changes: DataFrame) -> None:
    """Upsert only vessels whose name changes, so routine reports do not trigger voyage recomputation."""
    table = lake.state.vessel_names
    renamed_vessels = (
        changes.filter(all_not_null("vessel_mmsi", "vessel_name"))
        .groupBy("vessel_mmsi")
        .agg(F.max("vessel_name").alias("vessel_name"))
        .join(
            batch.stored(table).withColumnRenamed("vessel_name", "old"),
            "vessel_mmsi",
            "left",
        )
        .filter(F.col("old").isNull() | (F.col("vessel_name") > F.col("old")))
    )
    batch.write(table, renamed_vessels)


def _merge_weather_totals(lake: Lake, batch: MicroBatch, changes: DataFrame) -> None:
    table = lake.state.weather_totals
    batch_totals = changes.filter(
        (F.col("feed") == "weather") & all_not_null("voyage_id")
    ).select(*table.schema)
    merged_totals = (
        batch_totals.unionByName(
            batch.stored(table).join(batch_totals, "voyage_id", "left_semi")
        )
        .groupBy("voyage_id")
        .agg(
            F.sum("wind_sum").alias("wind_sum"),
            F.sum("wind_count").alias("wind_count"),
            F.max("max_wave_height").alias("max_wave_height"),
        )
    )
    batch.write(table, merged_totals)


def _get_affected_schedules(
    schedules: DataFrame, changes: DataFrame, renamed_vessels: DataFrame
) -> DataFrame:
    """Return all schedule rows for voyages with a new schedule row, observation, vessel name or port notice."""
    ports = changes.select(
        F.col("port_code").alias("destination_port"), F.lit(True).alias("has_news")
    ).dropna()
    indirectly_affected_df = (
        lookup_join(schedules, renamed_vessels, "vessel_mmsi")
        .transform(lookup_join, ports.distinct(), "destination_port")
        .filter(F.col("vessel_name").isNotNull() | F.col("has_news"))
    )
    affected_dfs = [
        changes.filter(F.col("feed").isin("schedules", "weather")),
        indirectly_affected_df,
    ]
    # A struct key makes the join null-safe, so rows without a voyage ID are refreshed as one group.
    voyage_key = F.struct("voyage_id").alias("voyage")
    affected_keys = union_all(df.select(voyage_key) for df in affected_dfs).distinct()
    return lookup_join(
        schedules.select("*", voyage_key), affected_keys, "voyage", "left_semi"
    ).drop("voyage")

"""Replay archived data through the streaming jobs.

The archive is ingested into the raw tables in three batches, ordered by load time. After each batch,
the job starts, processes the new rows and stops, so later batches resume from a checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from delaylake.concurrency import map_concurrently
from delaylake.operators.frames import compute_task_count
from delaylake.operators.offline_models import (
    TemplateLanguageModel,
    TrigramEmbeddingModel,
)
from delaylake.operators.payloads import flatten_positions, flatten_weather
from delaylake.operators.text_models import EmbeddingModel, LanguageModel
from delaylake.plans.bronze import import_raw_tables
from delaylake.plans.models import train_outcome_model
from delaylake.plans.silver import (
    SCHEDULES_STEP,
    WEATHER_STEP,
    rebuild_all,
    rebuild_typed_table,
)
from delaylake.plans.text_models import (
    build_cached_enricher,
    score_notices,
    build_cached_embedder,
)
from delaylake.queries.dates import CYCLE_CUTOFFS, LAST_MONTH, SCORING_FROM
from delaylake.session import derive_session
from delaylake.sources.datasets import Archive, LakeDataset
from delaylake.sources.restore import split_by_load_time
from delaylake.storage.lake import Lake
from delaylake.streaming import alerts, analysis, latest, routes, silver, task_chain
from delaylake.streaming.batches import TRIGGER_ONCE

# Minimum and maximum bytes of archived input per state store partition.
_BYTES_PER_STATE_PARTITION = (128 * 2**10, 128 * 2**20)


def stream_ais_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream AIS payloads into the typed positions table with exactly-once appends."""
    archive = Archive(spark, data_dir)
    lake = Lake.scratch(spark)
    _replay_batches(
        archive,
        lake,
        ["ais_positions"],
        lambda: silver.process_available(silver.positions(lake)),
    )
    return lake.silver.positions.read().drop("loaded_at")


def stream_enrich_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally enrich and embed incoming notices, and return the enriched table."""
    archive = Archive(spark, data_dir)
    lake = Lake.scratch(spark)
    streams = (
        silver.notices(lake, archive.cue_term_enricher()),
        silver.embeddings(lake),
    )
    _replay_batches(
        archive, lake, ["port_notices"], lambda: silver.process_available(*streams)
    )
    return lake.silver.notices.read().drop("loaded_at")


def user_models_end_to_end(
    spark: SparkSession,
    data_dir: str,
    query_text: str = "berth congestion at night",
    language_model: LanguageModel = TemplateLanguageModel(),
    embedding_model: EmbeddingModel = TrigramEmbeddingModel(),
    stream_from: datetime = LAST_MONTH,
) -> DataFrame:
    """Enrich and embed all notices with user-supplied models and score their similarity to ``query_text``.

    A batch run backfills notices loaded before ``stream_from``; the rest are streamed into the same tables.
    """
    archive = Archive(spark, data_dir)
    lake = Lake.scratch(spark)
    enrich = build_cached_enricher(lake, language_model)
    embed = build_cached_embedder(lake, embedding_model)
    import_raw_tables(archive.loaded(before=stream_from), lake, ["port_notices"])
    rebuild_all(LakeDataset(lake), lake, enrich, embed, steps=())
    streams = (silver.notices(lake, enrich), silver.embeddings(lake, embed))
    _replay_batches(
        archive.loaded(start=stream_from),
        lake,
        ["port_notices"],
        lambda: silver.process_available(*streams),
    )
    return score_notices(lake, query_text, embed)


def stream_schedule_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain delay aggregates per route, accounting for schedule corrections."""
    archive = Archive(spark, data_dir)
    lake = Lake.scratch(spark)

    def process_batch() -> None:
        silver.process_available(silver.schedules(lake))
        routes.track_route_delays(lake, TRIGGER_ONCE).awaitTermination()

    _replay_batches(archive, lake, ["vessel_schedules"], process_batch)
    return routes.route_delays(lake)


def stream_voyage_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running weather aggregates and the latest condition for each voyage."""
    archive = Archive(spark, data_dir)
    lake = Lake.scratch(spark)
    weather = flatten_weather(_read_stateful_stream(archive, lake, "weather_reports"))

    def process_batch() -> None:
        latest.track_voyage_weather(lake, weather, TRIGGER_ONCE).awaitTermination()

    _replay_batches(archive, lake, ["weather_reports"], process_batch)
    return lake.gold.voyage_weather.read()


def stream_vessel_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each vessel's last known position, handling late-arriving and duplicate reports."""
    archive = Archive(spark, data_dir)
    lake = Lake.scratch(spark)
    positions = flatten_positions(_read_stateful_stream(archive, lake, "ais_positions"))

    def process_batch() -> None:
        latest.track_last_positions(lake, positions, TRIGGER_ONCE).awaitTermination()

    _replay_batches(archive, lake, ["ais_positions"], process_batch)
    return lake.gold.last_positions.read()


def stream_ais_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct reports, vessels and anchored vessels per hour."""
    archive = Archive(spark, data_dir)
    lake = Lake.scratch(spark)
    positions_table = _with_state_partitions(
        archive, lake, "ais_positions"
    ).silver.positions

    def process_batch() -> None:
        silver.process_available(silver.positions(lake))
        latest.track_hourly_traffic(
            lake, positions_table, TRIGGER_ONCE
        ).awaitTermination()

    _replay_batches(archive, lake, ["ais_positions"], process_batch)
    return lake.gold.hourly_traffic.read()


def stream_notice_voyage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts for voyages due at a port soon after a delay notice."""
    archive = Archive(spark, data_dir)
    lake = Lake.scratch(spark)
    enrichment_stream = silver.notices(lake, archive.cue_term_enricher())

    def process_batch() -> None:
        silver.process_available(enrichment_stream, silver.schedules(lake))
        alerts.start_voyage_alerts(lake, TRIGGER_ONCE).awaitTermination()

    _replay_batches(archive, lake, ["port_notices", "vessel_schedules"], process_batch)
    return lake.gold.voyage_alerts.read()


def stream_saved_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts for incoming notices that closely match a saved search."""
    archive = Archive(spark, data_dir)
    lake = Lake.scratch(spark)

    def process_batch() -> None:
        silver.process_available(silver.embeddings(lake))
        alerts.start_saved_search_alerts(
            lake, archive.table("saved_searches"), TRIGGER_ONCE
        ).awaitTermination()

    _replay_batches(archive, lake, ["port_notices"], process_batch)
    return lake.gold.search_alerts.read()


def stream_delay_scoring(
    spark: SparkSession, data_dir: str, scoring_from: datetime = SCORING_FROM
) -> DataFrame:
    """Score voyage plans loaded at or after ``scoring_from`` with a model trained on earlier data."""
    archive = Archive(spark, data_dir)
    lake = Lake.scratch(spark)
    conditions = train_outcome_model(archive.loaded(before=scoring_from), lake)
    model = lake.gold.outcome_model.load()

    def process_batch() -> None:
        silver.process_available(silver.schedules(lake))
        alerts.start_schedule_scoring(
            lake, model, conditions, TRIGGER_ONCE
        ).awaitTermination()

    _replay_batches(
        archive.loaded(start=scoring_from), lake, ["vessel_schedules"], process_batch
    )
    return lake.gold.plan_scores.read()


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the analysis table as positions, weather, schedules and notices arrive."""
    archive = Archive(spark, data_dir)
    lake = Lake.scratch(spark)
    enrich = archive.cue_term_enricher()
    feeds = ["ais_positions", "weather_reports", "vessel_schedules", "port_notices"]
    _replay_batches(archive, lake, feeds, lambda: analysis.refresh(lake, enrich))
    return lake.gold.analysis.read()


def task_graph_refresh(
    spark: SparkSession, data_dir: str, cycle_ends: Sequence[datetime] = CYCLE_CUTOFFS
) -> DataFrame:
    """Run one cycle per load period of positions and notices, then an idle cycle, and return the task log."""
    archive = Archive(spark, data_dir)
    lake = Lake.scratch(spark)
    enrich = archive.cue_term_enricher()
    map_concurrently(
        spark,
        lambda step: rebuild_typed_table(step, archive, lake),
        (SCHEDULES_STEP, WEATHER_STEP),
    )
    for period_index, period in enumerate(pairwise([None, *cycle_ends, None])):
        feeds = ["ais_positions", "port_notices"]
        import_raw_tables(
            archive.loaded(*period), lake, feeds, f"period-{period_index}"
        )
        task_chain.run_cycle(lake, enrich)
    task_chain.run_cycle(lake, enrich)
    return lake.state.task_log.read()


def _with_state_partitions(archive: Archive, lake: Lake, table_name: str) -> Lake:
    """Reopen the lake in a session with state partitions sized for the table, since Spark cannot auto-tune them."""
    num_partitions = compute_task_count(
        lake.spark, archive.size_bytes(table_name), *_BYTES_PER_STATE_PARTITION
    )
    return Lake(
        derive_session(lake.spark, {"spark.sql.shuffle.partitions": num_partitions}),
        lake.root.path,
    )


def _read_stateful_stream(archive: Archive, lake: Lake, table_name: str) -> DataFrame:
    return (
        _with_state_partitions(archive, lake, table_name)
        .bronze.raw[table_name]
        .read_stream()
    )


def _replay_batches(
    archive: Archive,
    lake: Lake,
    table_names: Sequence[str],
    process_batch: Callable[[], None],
) -> None:
    for batch_index, batch in enumerate(split_by_load_time(archive, table_names)):
        import_raw_tables(batch, lake, table_names, f"wave-{batch_index}")
        process_batch()

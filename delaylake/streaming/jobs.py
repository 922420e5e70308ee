"""Registry of named streaming jobs, wired to the lake's tables.

'silver' parses and enriches each new raw row once, and 'merges' merges it into the current voyages,
current embeddings and positions-by-day tables. All other jobs read the output of 'silver'.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from delaylake.operators.embeddings import Embedder
from delaylake.operators.enrichment import Enricher
from delaylake.operators.features import Conditions
from delaylake.operators.payloads import flatten_positions
from delaylake.operators.voyages import with_delay_hours
from delaylake.plans import merges
from delaylake.sources.datasets import LakeDataset
from delaylake.storage.lake import Lake
from delaylake.streaming import alerts, latest, routes, silver
from delaylake.streaming.batches import follow

Streams = list[StreamingQuery]


@dataclass(frozen=True)
class StreamSettings:
    """The trigger interval for a job's streams, and the text models for streams that need one."""

    period: timedelta | None
    enrich: Enricher
    embed: Embedder


def _start_silver(lake: Lake, settings: StreamSettings) -> Streams:
    return [
        transform.start(settings.period)
        for transform in silver.build_incremental_transforms(
            lake, settings.enrich, settings.embed
        )
    ]


def _start_voyage_weather(lake: Lake, settings: StreamSettings) -> Streams:
    return [
        latest.track_voyage_weather(
            lake, lake.silver.weather.read_stream(), settings.period
        )
    ]


def _start_last_positions(lake: Lake, settings: StreamSettings) -> Streams:
    return [
        latest.track_last_positions(
            lake, lake.silver.positions.read_stream(), settings.period
        )
    ]


def _start_hourly_traffic(lake: Lake, settings: StreamSettings) -> Streams:
    return [latest.track_hourly_traffic(lake, lake.silver.positions, settings.period)]


def _start_route_delays(lake: Lake, settings: StreamSettings) -> Streams:
    return [routes.track_route_delays(lake, settings.period)]


def _start_voyage_alerts(lake: Lake, settings: StreamSettings) -> Streams:
    return [alerts.start_voyage_alerts(lake, settings.period)]


def _start_search_alerts(lake: Lake, settings: StreamSettings) -> Streams:
    searches = lake.bronze.lookups["saved_searches"].read()
    return [
        alerts.start_saved_search_alerts(
            lake, searches, settings.period, embed=settings.embed
        )
    ]


def _start_plan_scores(lake: Lake, settings: StreamSettings) -> Streams:
    dataset = LakeDataset(lake)
    model = lake.gold.outcome_model.load()
    conditions = Conditions.of(
        dataset.voyages(), dataset.weather(), dataset.notices()
    ).stored()
    return [alerts.start_schedule_scoring(lake, model, conditions, settings.period)]


def _start_merges(lake: Lake, settings: StreamSettings) -> Streams:
    def start_merge_stream(
        name: str,
        source: str,
        merge_fn: Callable[[Lake, DataFrame, str], None],
        transform,
    ) -> StreamingQuery:
        tables = [lake.bronze.raw[source]]
        checkpoint = lake.state.checkpoint(name)
        return follow(
            tables,
            lambda batch: merge_fn(lake, batch.rows, batch.label),
            checkpoint,
            settings.period,
            transform,
        )

    merge_embeddings = partial(merges.merge_embeddings, embed=settings.embed)
    return [
        start_merge_stream(
            "current_voyages",
            "vessel_schedules",
            merges.merge_schedules,
            with_delay_hours,
        ),
        start_merge_stream(
            "current_embeddings",
            "port_notices",
            merge_embeddings,
            lambda notices: notices,
        ),
        start_merge_stream(
            "positions_by_day",
            "ais_positions",
            merges.merge_positions_by_day,
            flatten_positions,
        ),
    ]


STREAMS: dict[str, Callable[[Lake, StreamSettings], Streams]] = {
    "silver": _start_silver,
    "merges": _start_merges,
    "voyage-weather": _start_voyage_weather,
    "last-positions": _start_last_positions,
    "hourly-traffic": _start_hourly_traffic,
    "route-delays": _start_route_delays,
    "voyage-alerts": _start_voyage_alerts,
    "search-alerts": _start_search_alerts,
    "plan-scores": _start_plan_scores,
}

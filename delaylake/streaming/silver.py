"""Bronze-to-silver streams that parse or enrich each new raw row and append it exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from delaylake.functions.text import hashed_word_vector
from delaylake.operators.embeddings import Embedder, embed_notices
from delaylake.operators.enrichment import Enricher, get_failed_notices
from delaylake.operators.payloads import flatten_positions, flatten_weather
from delaylake.operators.versions import get_model_version
from delaylake.operators.voyages import with_delay_hours
from delaylake.storage.lake import Lake
from delaylake.storage.tables import Table
from delaylake.streaming.batches import (
    DEFAULT_TRIGGER_INTERVAL,
    TRIGGER_ONCE,
    MicroBatch,
    await_all,
    follow,
)


@dataclass(frozen=True)
class IncrementalTransform:
    """Keeps ``target`` in sync with ``source`` by applying ``transform`` to new rows only.

    It can resume after any batch rebuild of the target: it starts from a new checkpoint and skips
    the writes that the rebuild recorded as consumed.
    """

    lake: Lake
    name: str
    source: str
    target: Table
    transform: Callable[[DataFrame], DataFrame]

    def start(
        self,
        trigger_interval: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
        then: Callable[[DataFrame], None] | None = None,
    ) -> StreamingQuery:
        """Start the stream. ``then`` is called with each batch's written rows before its offsets are committed."""

        def append_batch(batch: MicroBatch) -> None:
            if not self.target.holds(batch.label):
                transformed_df = self.transform(batch.rows)
                if (failed_notices := get_failed_notices(transformed_df)) is not None:
                    self.lake.silver.failed_notices.append(failed_notices, batch.label)
                self.target.append(transformed_df, batch.label)
            if then is not None:
                then(self.target.read_label(batch.label))

        source = self.lake.bronze.raw[self.source]
        checkpoint = self.lake.state.checkpoint(self.name, self.target)
        return follow(
            [source],
            append_batch,
            checkpoint,
            trigger_interval,
            skipped=set(self.target.notes().get("consumed", ())),
        )


def positions(lake: Lake) -> IncrementalTransform:
    """Build the transform that parses new position payloads."""
    return IncrementalTransform(
        lake, "positions", "ais_positions", lake.silver.positions, flatten_positions
    )


def weather(lake: Lake) -> IncrementalTransform:
    """Build the transform that parses new weather payloads."""
    return IncrementalTransform(
        lake, "weather", "weather_reports", lake.silver.weather, flatten_weather
    )


def schedules(lake: Lake) -> IncrementalTransform:
    """Build the transform that adds ``delay_hours`` to new schedule rows."""
    return IncrementalTransform(
        lake, "schedules", "vessel_schedules", lake.silver.schedules, with_delay_hours
    )


def notices(lake: Lake, enrich: Enricher) -> IncrementalTransform:
    """Build the transform that enriches new notices. Raise if a different model wrote the target table."""
    lake.silver.notices.require_model(get_model_version(enrich), claim=True)
    return IncrementalTransform(
        lake, "notices", "port_notices", lake.silver.notices, enrich
    )


def embeddings(
    lake: Lake, embed: Embedder = hashed_word_vector
) -> IncrementalTransform:
    """Build the transform that embeds new notices. Raise if a different model wrote the target table."""
    target = lake.silver.embeddings
    target.require_model(get_model_version(embed), claim=True)
    return IncrementalTransform(
        lake, "embeddings", "port_notices", target, lambda df: embed_notices(df, embed)
    )


def build_incremental_transforms(
    lake: Lake, enrich: Enricher, embed: Embedder = hashed_word_vector
) -> list[IncrementalTransform]:
    """Build a transform for each of the five silver tables that have one row per raw row."""
    return [
        positions(lake),
        weather(lake),
        schedules(lake),
        notices(lake, enrich),
        embeddings(lake, embed),
    ]


def process_available(*transforms: IncrementalTransform) -> None:
    """Run the transforms concurrently until all currently available data is processed."""
    await_all([transform.start(TRIGGER_ONCE) for transform in transforms])

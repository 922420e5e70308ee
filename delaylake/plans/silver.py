"""Full rebuilds and data quality checks for the typed and enriched silver tables.

Each rebuilt table records the raw batches it has ``consumed``, so a stream can resume from exactly
that point, and the version of any text ``model`` that produced it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake import schemas
from delaylake.concurrency import run_concurrently
from delaylake.functions.text import hashed_word_vector
from delaylake.operators.embeddings import Embedder, embed_notices
from delaylake.operators.enrichment import Enricher, get_failed_notices
from delaylake.operators.frames import create_report_df, union_all
from delaylake.operators.payloads import flatten_positions, flatten_weather
from delaylake.operators.quality import profile_nulls
from delaylake.operators.search import DEFAULT_TOP_K, semantic_search
from delaylake.operators.versions import get_model_version
from delaylake.operators.voyages import with_delay_hours
from delaylake.sources.datasets import Dataset
from delaylake.storage.lake import Lake
from delaylake.storage.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TypingStep:
    """A transformation from a raw table to a typed table. ``apply`` takes a DataFrame and the strict flag."""

    title: str
    source: str
    apply: Callable[[DataFrame, bool], DataFrame]
    target: Callable[[Lake], Table]


POSITIONS_STEP = TypingStep(
    "AIS flatten",
    "ais_positions",
    flatten_positions,
    lambda lake: lake.silver.positions,
)
SCHEDULES_STEP = TypingStep(
    "Schedules",
    "vessel_schedules",
    lambda df, _strict: with_delay_hours(df),
    lambda lake: lake.silver.schedules,
)
WEATHER_STEP = TypingStep(
    "Weather flatten",
    "weather_reports",
    flatten_weather,
    lambda lake: lake.silver.weather,
)
TYPING_STEPS = (POSITIONS_STEP, SCHEDULES_STEP, WEATHER_STEP)


def rebuild_typed_table(
    step: TypingStep, data: Dataset, lake: Lake, strict: bool = False
) -> int:
    """Overwrite one typed table and return the number of rows written.

    With ``strict``, an invalid cast fails the job and leaves the existing table unchanged.
    """
    target = step.target(lake)
    source_df, batch_labels = data.snapshot(step.source)
    target.replace(step.apply(source_df, strict), notes={"consumed": batch_labels})
    rows_written = target.read().count()
    log.info("%s: wrote %d rows to %s", step.title, rows_written, target.folder.path)
    return rows_written


def rebuild_typed_tables(data: Dataset, lake: Lake, strict: bool = False) -> DataFrame:
    """Run the typing steps in order and report their row counts, stopping at the first failure."""
    report = []
    for step_number, step in enumerate(TYPING_STEPS, start=1):
        source_count = data.table(step.source).count()
        log.info("%s: reading %d rows from %s", step.title, source_count, step.source)
        report.append(
            (
                step_number,
                step.title,
                source_count,
                rebuild_typed_table(step, data, lake, strict),
            )
        )
    return create_report_df(lake.spark, report, schemas.TYPING_REPORT)


def rebuild_enriched_notices(
    data: Dataset, lake: Lake, enrich: Enricher | None = None
) -> DataFrame:
    """Overwrite the enriched notices, using the dataset's cue term enricher by default.

    Notices that fail enrichment still count toward their port and are also written to ``failed_notices``.
    Returns the enricher's output unchanged.
    """
    enrich = enrich or data.cue_term_enricher()
    notices, batch_labels = data.snapshot("port_notices")
    enriched = enrich(notices)
    lake.silver.notices.replace(
        enriched, notes={"consumed": batch_labels, "model": get_model_version(enrich)}
    )
    if (failed_notices := get_failed_notices(enriched)) is not None:
        lake.silver.failed_notices.replace(failed_notices)
    elif lake.silver.failed_notices.labels():
        lake.silver.failed_notices.replace(lake.silver.failed_notices.read().limit(0))
    return enriched


def rebuild_embeddings(
    data: Dataset, lake: Lake, embed: Embedder = hashed_word_vector
) -> None:
    """Overwrite the notice embeddings."""
    notices, batch_labels = data.snapshot("port_notices")
    metadata = {"consumed": batch_labels, "model": get_model_version(embed)}
    lake.silver.embeddings.replace(embed_notices(notices, embed), notes=metadata)


def rebuild_all(
    data: Dataset,
    lake: Lake,
    enrich: Enricher | None = None,
    embed: Embedder = hashed_word_vector,
    steps: Sequence[TypingStep] = TYPING_STEPS,
) -> None:
    """Rebuild the enriched notices, their embeddings and the typed tables in ``steps`` concurrently."""
    run_concurrently(
        lake.spark,
        *(partial(rebuild_typed_table, step, data, lake) for step in steps),
        partial(rebuild_enriched_notices, data, lake, enrich),
        partial(rebuild_embeddings, data, lake, embed),
    )


def read_compatible_embeddings(
    lake: Lake, embed: Embedder = hashed_word_vector
) -> DataFrame:
    """Read the notice embeddings after validating that their model version matches ``embed``."""
    lake.silver.embeddings.require_model(get_model_version(embed))
    # Also filter by version in case another model overwrites the table between the check and the read.
    return lake.silver.embeddings.read().filter(
        F.col("model_version") == get_model_version(embed)
    )


def search_notices(
    lake: Lake,
    query_text: str,
    k: int = DEFAULT_TOP_K,
    embed: Embedder = hashed_word_vector,
) -> DataFrame:
    """Return the ``k`` stored notices most similar to ``query_text``. Raises on a model version mismatch."""
    return semantic_search(
        read_compatible_embeddings(lake, embed),
        lake.silver.notices.read(),
        query_text,
        k,
        embed,
    )


@dataclass(frozen=True)
class QualityReport:
    """Null counts for every typed column, plus a message for each failed check.

    ``faults`` are problems in the typing job: a row count mismatch or a measure with the wrong type.
    ``missing_keys`` are problems in the source data.
    """

    columns: DataFrame
    faults: list[str]
    missing_keys: list[str]

    @property
    def passed(self) -> bool:
        return not self.faults and not self.missing_keys


def check_typed_tables(data: Dataset) -> QualityReport:
    """Check that row counts match the source tables, measures are doubles and keys are non-null."""
    tables = {
        "positions": (data.positions(), POSITIONS_STEP.source, "vessel_mmsi"),
        "schedules": (data.schedules(), SCHEDULES_STEP.source, "voyage_id"),
        "weather": (data.weather(), WEATHER_STEP.source, "voyage_id"),
    }
    null_profile = union_all(
        profile_nulls(df.drop("loaded_at"), [key]).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, (df, _, key) in tables.items()
    )
    column_stats = null_profile.collect()
    row_counts = {stats.table_name: stats.row_count for stats in column_stats}

    faults = []
    expected_types = schemas.POSITION | schemas.OBSERVATION
    for name, (df, source, _) in tables.items():
        if (source_count := data.table(source).count()) != row_counts[name]:
            faults.append(
                f"{name} has {row_counts[name]} rows, but {source} has {source_count}"
            )
        faults += [
            f"{name}.{column} is {dtype}, not double"
            for column, dtype in df.dtypes
            if expected_types.get(column) == "double" and dtype != "double"
        ]
    missing_keys = [
        f"{stats.table_name}.{stats.column_name} is null in {stats.null_count} rows"
        for stats in column_stats
        if not stats.passed
    ]
    for message in (*faults, *missing_keys):
        log.warning("quality check failed: %s", message)
    column_stats_df = create_report_df(
        data.spark, column_stats, dict(null_profile.dtypes)
    )
    return QualityReport(column_stats_df, faults, missing_keys)

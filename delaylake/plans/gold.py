"""Jobs that publish the consumer-facing tables."""

from __future__ import annotations

from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.operators.analysis import delay_analysis, vessel_activity, voyage_weather
from delaylake.operators.embeddings import select_packed_vectors, filter_known_notices
from delaylake.operators.features import delay_features
from delaylake.operators.search import DEFAULT_TOP_K
from delaylake.operators.tracks import sea_area_days
from delaylake.operators.vector_index import (
    SearchWidth,
    build_index,
    calibrate_search_width,
    cluster_by_cell,
    search_index,
)
from delaylake.sources.datasets import Dataset
from delaylake.storage.lake import Lake
from delaylake.storage.scratch import ScratchSpace, materialized


def build_delay_analysis(data: Dataset) -> DataFrame:
    """Build the voyage delay analysis over the whole dataset."""
    return delay_analysis(
        data.schedules(),
        vessel_activity(data.positions()),
        voyage_weather(data.weather()),
        data.enriched_notices(),
    )


def publish_analysis(data: Dataset, lake: Lake) -> None:
    """Atomically replace the analysis table."""
    lake.gold.analysis.replace(build_delay_analysis(data))


def publish_features(data: Dataset, lake: Lake, as_of: datetime | None = None) -> None:
    """Replace the feature table with features computed at ``as_of``, which defaults to now."""
    lake.gold.features.replace(
        delay_features(data.schedules(), data.weather(), data.notices(), as_of)
    )


def publish_sea_area_days(data: Dataset, lake: Lake) -> None:
    """Replace the daily traffic summaries of the sea areas."""
    lake.gold.sea_area_days.replace(sea_area_days(data.positions()))


def get_searchable_vectors(data: Dataset) -> DataFrame:
    """Return the external model's valid vectors for known notices, including duplicates."""
    notice_vectors_df = filter_known_notices(
        data.table("notice_vectors"), data.notices()
    )
    return select_packed_vectors(notice_vectors_df, F.col("model_vector"), "doc_id")


def publish_vector_index(data: Dataset, lake: Lake) -> None:
    """Rebuild the nearest-neighbour index over the searchable vectors, storing its search width as metadata."""
    with materialized(
        get_searchable_vectors(data).dropDuplicates(["doc_id"])
    ) as vectors_df, ScratchSpace() as scratch:
        index_df = scratch.store(build_index(vectors_df))
        lake.silver.vector_index.replace(
            cluster_by_cell(index_df),
            notes=asdict(calibrate_search_width(index_df, DEFAULT_TOP_K)),
        )


def search_vector_index(lake: Lake, queries_df: DataFrame) -> DataFrame:
    """Search the published index for each query's approximate nearest notices.

    ``queries_df`` should be materialized and have a ``search_id`` and a packed ``vector``.
    """
    table = lake.silver.vector_index
    return search_index(
        table.read(),
        queries_df,
        "search_id",
        DEFAULT_TOP_K,
        SearchWidth(**table.notes()),
    )

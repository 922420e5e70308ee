"""Input datasets for batch jobs and reports, backed by a lake or an archive of raw tables."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.functions.times import timestamp_ntz_literal
from delaylake.operators.embeddings import get_valid_vectors
from delaylake.operators.enrichment import Enricher, cue_term_enricher
from delaylake.operators.frames import compute_task_count
from delaylake.operators.payloads import (
    flatten_positions,
    flatten_weather,
    payload_may_contain,
)
from delaylake.operators.voyages import get_current_voyages, with_delay_hours
from delaylake.schemas import ARCHIVE, to_ddl
from delaylake.storage.folders import Folder
from delaylake.storage.lake import Lake
from delaylake.storage.scratch import materialize

# Spark scans 4 to 128 MiB per task, but compressed text benefits from much smaller partitions.
_MIN_SCAN_BYTES = 4 * 2**20
_MAX_SCAN_BYTES = 128 * 2**20
_MIN_BYTES_PER_TASK = 64 * 2**10


class Dataset(ABC):
    """Interface for reading raw, lookup, typed and enriched tables."""

    spark: SparkSession

    @abstractmethod
    def table(self, name: str, spread: bool = False) -> DataFrame:
        """Read a raw or lookup table. ``spread`` is a hint to repartition for expensive per-row work."""

    @abstractmethod
    def snapshot(self, name: str) -> tuple[DataFrame, list[str]]:
        """Return a raw table snapshot for a rebuild, along with the labels of the lake writes it includes."""

    @abstractmethod
    def positions(self, vessel_mmsi: str | None = None) -> DataFrame:
        """Return typed position reports, optionally filtered by vessel."""

    @abstractmethod
    def weather(self, voyage_id: str | None = None) -> DataFrame:
        """Return typed weather observations, optionally filtered by voyage."""

    @abstractmethod
    def schedules(self) -> DataFrame:
        """Return all schedule rows with their delay in hours."""

    @abstractmethod
    def enriched_notices(self, port_code: str | None = None) -> DataFrame:
        """Return notices with their category, summary and extracted reason, optionally filtered by port."""

    def notices(self) -> DataFrame:
        """Return all raw notice rows."""
        return self.table("port_notices")

    def voyages(self) -> DataFrame:
        """Return the current schedule row for each voyage."""
        return get_current_voyages(self.schedules())

    def notice_vectors(self) -> DataFrame:
        """Return the external model's valid vectors, packed and deduplicated by ``doc_id``."""
        return get_valid_vectors(self.table("notice_vectors"), "doc_id")

    def cue_term_enricher(self) -> Enricher:
        """Build a keyword-based enricher from this dataset's ``delay_terms`` table."""
        return cue_term_enricher(self.table("delay_terms"))


class LakeDataset(Dataset):
    """A dataset backed by a lake, with typed and enriched tables read directly from the silver layer."""

    def __init__(self, lake: Lake) -> None:
        self.spark = lake.spark
        self.lake = lake

    def table(self, name: str, spread: bool = False) -> DataFrame:
        return self.lake.bronze.tables[name].read()

    def snapshot(self, name: str) -> tuple[DataFrame, list[str]]:
        table = self.lake.bronze.raw[name]
        labels = table.labels()
        return table.read_label(*labels), labels

    def positions(self, vessel_mmsi: str | None = None) -> DataFrame:
        return _apply_optional_filter(
            self.lake.silver.positions.read(), "vessel_mmsi", vessel_mmsi
        )

    def weather(self, voyage_id: str | None = None) -> DataFrame:
        return _apply_optional_filter(
            self.lake.silver.weather.read(), "voyage_id", voyage_id
        )

    def schedules(self) -> DataFrame:
        return self.lake.silver.schedules.read()

    def enriched_notices(self, port_code: str | None = None) -> DataFrame:
        return _apply_optional_filter(
            self.lake.silver.notices.read(), "port_code", port_code
        )


@dataclass(frozen=True)
class Archive(Dataset):
    """A dataset exported from another data store as a directory with one ``<name>.parquet`` per table.

    Payloads are stored as JSON strings. Type casting and enrichment are applied on read.
    """

    spark: SparkSession
    path: str
    loaded_from: datetime | None = None
    loaded_before: datetime | None = None

    def loaded(
        self, start: datetime | None = None, before: datetime | None = None
    ) -> Archive:
        """Return a view of the archive with raw rows restricted to load times in ``[start, before)``."""
        return replace(self, loaded_from=start, loaded_before=before)

    def has(self, name: str) -> bool:
        return self._location(name).exists()

    def size_bytes(self, name: str) -> int:
        return self._location(name).size_bytes()

    def table(self, name: str, spread: bool = False) -> DataFrame:
        df = self.spark.read.schema(to_ddl(ARCHIVE[name])).parquet(
            self._location(name).path
        )
        if "loaded_at" in ARCHIVE[name]:
            df = filter_by_load_time(df, self.loaded_from, self.loaded_before)
        return self._spread(df, self.size_bytes(name)) if spread else df

    def snapshot(self, name: str) -> tuple[DataFrame, list[str]]:
        return self.table(name, spread=True), []

    def positions(self, vessel_mmsi: str | None = None) -> DataFrame:
        return _apply_optional_filter(
            flatten_positions(self._payloads("ais_positions", vessel_mmsi)),
            "vessel_mmsi",
            vessel_mmsi,
        )

    def weather(self, voyage_id: str | None = None) -> DataFrame:
        return _apply_optional_filter(
            flatten_weather(self._payloads("weather_reports", voyage_id)),
            "voyage_id",
            voyage_id,
        )

    def schedules(self) -> DataFrame:
        return with_delay_hours(self.table("vessel_schedules"))

    def enriched_notices(self, port_code: str | None = None) -> DataFrame:
        """Enrich notices, materializing the all-ports result because most reports read it twice or filter it."""
        if port_code is not None:
            return self.cue_term_enricher()(
                _apply_optional_filter(self.notices(), "port_code", port_code)
            )
        return materialize(
            self.cue_term_enricher()(self.table("port_notices", spread=True))
        )

    def _payloads(self, name: str, key: str | None) -> DataFrame:
        return (
            self.table(name, spread=True)
            if key is None
            else self.table(name).filter(payload_may_contain(key))
        )

    def _spread(self, df: DataFrame, size_bytes: int) -> DataFrame:
        """Repartition a small table whose scan would otherwise leave cores idle."""
        num_partitions = compute_task_count(
            self.spark, size_bytes, _MIN_BYTES_PER_TASK, _MAX_SCAN_BYTES
        )
        # Rows are clustered by load time, so a load-time filter leaves data in only a few scan partitions.
        bytes_per_scan_task = (
            _MAX_SCAN_BYTES
            if self.loaded_from or self.loaded_before
            else _MIN_SCAN_BYTES
        )
        if num_partitions <= math.ceil(size_bytes / bytes_per_scan_task):
            return df
        return df.repartition(
            num_partitions, df.metadataColumn("_metadata")["row_index"]
        )

    def _location(self, name: str) -> Folder:
        return Folder(self.spark, self.path) / f"{name}.parquet"


def _apply_optional_filter(df: DataFrame, column: str, value: str | None) -> DataFrame:
    return df if value is None else df.filter(F.col(column) == value)


def open_dataset(spark: SparkSession, path: str) -> Dataset:
    """Open ``path`` as a lake if one exists there, otherwise as an archive."""
    lake = Lake(spark, path)
    return LakeDataset(lake) if lake.exists() else Archive(spark, path)


def filter_by_load_time(
    df: DataFrame, start: datetime | None = None, before: datetime | None = None
) -> DataFrame:
    """Filter to rows with ``loaded_at`` in ``[start, before)``. Pass None to omit either bound."""
    if start is not None:
        df = df.filter(F.col("loaded_at") >= timestamp_ntz_literal(start))
    if before is not None:
        df = df.filter(F.col("loaded_at") < timestamp_ntz_literal(before))
    return df

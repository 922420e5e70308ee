"""Queries for typed silver tables and data quality reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.operators import media, payloads, quality
from delaylake.operators.frames import union_all
from delaylake.plans import silver
from delaylake.schemas import OBSERVATION, POSITION, Schema
from delaylake.sources.datasets import Dataset, open_dataset
from delaylake.storage.lake import Lake


def silver_ais_flatten(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Rebuild and return the typed positions table."""
    return _rebuild_typed_table(
        silver.POSITIONS_STEP, open_dataset(spark, data_dir), strict
    )


def silver_weather_flatten(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Rebuild and return the typed weather table."""
    return _rebuild_typed_table(
        silver.WEATHER_STEP, open_dataset(spark, data_dir), strict
    )


def silver_schedule_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the schedules table with each row's delay in hours."""
    return _rebuild_typed_table(silver.SCHEDULES_STEP, open_dataset(spark, data_dir))


def silver_run_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three typed tables and return the source and target row counts for each."""
    return silver.rebuild_typed_tables(
        open_dataset(spark, data_dir), Lake.scratch(spark)
    )


def silver_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and pass/fail status of each typed column."""
    return silver.check_typed_tables(open_dataset(spark, data_dir)).columns


def silver_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw values that fail to cast, for reporting to upstream producers."""
    return _report_per_payload_source(
        open_dataset(spark, data_dir), payloads.cast_failures
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in raw payloads, including when each was first and last seen."""
    return _report_per_payload_source(
        open_dataset(spark, data_dir), payloads.payload_profile
    )


def source_link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unmatched rows in each join used by the analysis table."""
    dataset = open_dataset(spark, data_dir)
    return quality.compute_join_coverage(
        dataset.schedules(), dataset.positions(), dataset.weather(), dataset.notices()
    )


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag per feed and day."""
    dataset = open_dataset(spark, data_dir)
    return quality.feed_freshness(
        dataset.positions(), dataset.weather(), dataset.notices()
    )


def media_catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count and size of scanned files in the media catalog by file type."""
    return media.summarize_catalog(open_dataset(spark, data_dir).table("media_files"))


def _rebuild_typed_table(
    step: silver.TypingStep, dataset: Dataset, strict: bool = False
) -> DataFrame:
    lake = Lake.scratch(dataset.spark)
    silver.rebuild_typed_table(step, dataset, lake, strict)
    return step.target(lake).read().drop("loaded_at")


def _report_per_payload_source(
    dataset: Dataset, build_report: Callable[[DataFrame, Schema], DataFrame]
) -> DataFrame:
    sources = (
        ("ais", "ais_positions", POSITION),
        ("weather", "weather_reports", OBSERVATION),
    )
    return union_all(
        build_report(dataset.table(table_name, spread=True), schema).select(
            F.lit(source).alias("source"), "*"
        )
        for source, table_name, schema in sources
    )

"""Vessel reports derived from AIS position data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delaylake.operators import analysis, tracks
from delaylake.plans import gold
from delaylake.sources.datasets import open_dataset
from delaylake.storage.lake import Lake


def vessel_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's name, report count and mean speed."""
    return analysis.vessel_activity(open_dataset(spark, data_dir).positions())


def voyage_track_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance sailed on each voyage."""
    dataset = open_dataset(spark, data_dir)
    return tracks.build_voyage_tracks(dataset.positions(), dataset.voyages())


def anchorage_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals each vessel spent waiting at anchor."""
    return tracks.anchorage_waits(open_dataset(spark, data_dir).positions())


def ais_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than three days in each vessel's position reports."""
    return tracks.find_reporting_gaps(open_dataset(spark, data_dir).positions())


def speed_by_sea_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean speed of vessels under way per one-metre wave height bucket."""
    dataset = open_dataset(spark, data_dir)
    return tracks.speed_by_sea_state(
        dataset.positions(), dataset.weather(), dataset.voyages()
    )


def sea_area_vessels_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and merge them to estimate distinct vessels per sea area and month."""
    lake = Lake.scratch(spark)
    gold.publish_sea_area_days(open_dataset(spark, data_dir), lake)
    return tracks.aggregate_sea_areas_by_month(lake.gold.sea_area_days.read())

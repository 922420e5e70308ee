"""Vessel metrics from position reports: distances, anchorage waits, reporting gaps and speed by sea state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylake.functions.geo import distance_nm, is_valid_coordinate
from delaylake.functions.text import equals_phrase
from delaylake.functions.times import (
    hours_between,
    month_label,
    epoch_period,
    add_hours,
)
from delaylake.operators import timeline
from delaylake.operators.frames import all_not_null
from delaylake.operators.joins import lookup_join
from delaylake.storage.scratch import materialize

# Sentinel value that a transponder sends when the speed is unknown.
UNKNOWN_SPEED_KNOTS = 102.3
HIGHEST_WAVE_BAND_M = 10
SEA_AREA_DEGREES = 10
# HyperLogLog sketches with 2^14 registers: under 1% standard error in at most 16 KiB.
SKETCH_PRECISION = 14


def is_anchored() -> Column:
    """Return whether a position report's navigation status is "at anchor"."""
    return equals_phrase(F.col("nav_status"), "at anchor")


def is_valid_position() -> Column:
    """Return whether a position report has a vessel MMSI, a timestamp and valid coordinates."""
    has_valid_coordinates = is_valid_coordinate(F.col("latitude"), F.col("longitude"))
    return all_not_null("vessel_mmsi", "position_ts") & has_valid_coordinates


def build_voyage_tracks(positions_df: DataFrame, voyages_df: DataFrame) -> DataFrame:
    """Summarize each voyage's position fixes and the distance sailed between them.

    A fix is assigned to the vessel's voyage that ends next, using the actual arrival and falling back
    to the estimated arrival. Fixes after a vessel's last voyage are dropped.
    """
    fixes_df = (
        positions_df.filter(is_valid_position())
        .select("vessel_mmsi", "position_ts", "latitude", "longitude")
        .distinct()
    )
    voyage_ends_df = (
        voyages_df.groupBy(
            "vessel_mmsi",
            F.coalesce("actual_arrival", "estimated_arrival").alias("ends_at"),
        )
        .agg(F.min(F.struct("voyage_id", "delay_hours")).alias("voyage"))
        .select("vessel_mmsi", "ends_at", "voyage.*")
    )
    assigned_df = timeline.as_of_join(
        fixes_df,
        voyage_ends_df,
        ["vessel_mmsi"],
        "position_ts",
        "ends_at",
        forward=True,
    )

    voyage_keys = ["voyage_id", "vessel_mmsi", "delay_hours"]
    fix = F.struct("position_ts", "latitude", "longitude")
    points_df = assigned_df.filter(all_not_null("voyage_id")).select(
        *voyage_keys,
        timeline.RANGE_PARTITION_COLUMN,
        fix.alias("first_fix"),
        fix.alias("last_fix"),
        F.lit(1).alias("fixes"),
        F.lit(0.0).alias("distance_nm"),
    )
    # Merge fixes within each range partition, then merge those segments within each voyage, so that a
    # heavily skewed voyage is never sorted in one task.
    return _merge_track_segments(
        _merge_track_segments(
            points_df, [*voyage_keys, timeline.RANGE_PARTITION_COLUMN]
        ),
        voyage_keys,
    ).select(
        *voyage_keys,
        "fixes",
        F.col("first_fix.position_ts").alias("first_fix_at"),
        F.col("last_fix.position_ts").alias("last_fix_at"),
        "distance_nm",
    )


def _merge_track_segments(segments_df: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each key's track segments into one, adding the distance between consecutive segments."""
    previous_end = F.lag("last_fix").over(
        Window.partitionBy(*keys).orderBy("first_fix")
    )
    gap_nm = F.zeroifnull(distance_nm(F.col("previous_end"), F.col("first_fix")))
    return (
        segments_df.withColumn("previous_end", previous_end)
        .groupBy(*keys)
        .agg(
            F.min("first_fix").alias("first_fix"),
            F.max("last_fix").alias("last_fix"),
            F.sum("fixes").alias("fixes"),
            F.sum(F.col("distance_nm") + gap_nm).alias("distance_nm"),
        )
    )


def anchorage_waits(positions_df: DataFrame, max_gap_hours: int = 12) -> DataFrame:
    """Find each period a vessel spent at anchor. A status change or a gap over ``max_gap_hours`` ends it."""
    statuses_df = (
        positions_df.filter(all_not_null("vessel_mmsi", "position_ts", "nav_status"))
        .groupBy("vessel_mmsi", "position_ts")
        .agg(F.max(is_anchored()).alias("anchored"))
    )
    waits_df = timeline.find_consecutive_runs(
        statuses_df,
        keys=["vessel_mmsi"],
        order=["position_ts"],
        member=F.col("anchored"),
        figures={"instants": timeline.total(F.lit(1))},
        max_gap_hours=max_gap_hours,
    )
    started_at = F.col("first.position_ts")
    ended_at = F.col("last.position_ts")
    return waits_df.select(
        "vessel_mmsi",
        started_at.alias("started_at"),
        ended_at.alias("ended_at"),
        "instants",
        hours_between(started_at, ended_at).alias("wait_hours"),
    )


def find_reporting_gaps(
    positions_df: DataFrame, threshold_hours: int = 72
) -> DataFrame:
    """Find gaps of more than ``threshold_hours`` between a vessel's consecutive reports.

    No such gap fits inside a time bucket of that length, so only the first and last report of each
    bucket matter. Partial aggregation finds those before the shuffle, however many reports a vessel sends.
    """
    buckets_df = (
        positions_df.filter(all_not_null("vessel_mmsi", "position_ts"))
        .groupBy(
            "vessel_mmsi",
            epoch_period(F.col("position_ts"), threshold_hours).alias("period"),
        )
        .agg(
            F.min("position_ts").alias("silent_until"),
            F.max("position_ts").alias("last_report"),
        )
    )
    previous_report = F.lag("last_report").over(
        Window.partitionBy("vessel_mmsi").orderBy("period")
    )
    return (
        buckets_df.select(
            "vessel_mmsi", previous_report.alias("silent_from"), "silent_until"
        )
        .filter(
            F.col("silent_until") > add_hours(F.col("silent_from"), threshold_hours)
        )
        .withColumn(
            "gap_hours", hours_between(F.col("silent_from"), F.col("silent_until"))
        )
    )


def speed_by_sea_state(
    positions_df: DataFrame,
    weather_df: DataFrame,
    voyages_df: DataFrame,
    max_age_hours: int = 24,
) -> DataFrame:
    """Compute mean speed under way by the vessel's last observed wave height; band -1 means unknown."""
    speed = F.col("speed_knots")
    reports_df = materialize(
        positions_df.filter(
            all_not_null("vessel_mmsi", "position_ts")
            & equals_phrase(F.col("nav_status"), "underway")
        )
        .filter((speed >= 0) & (speed < UNKNOWN_SPEED_KNOTS))
        .groupBy("vessel_mmsi", "position_ts")
        .agg(F.count("*").alias("reports"), F.sum(speed).alias("speed_sum"))
    )
    waves_df = (
        weather_df.filter(all_not_null("observed_at") & (F.col("wave_height_m") >= 0))
        .transform(
            lookup_join,
            voyages_df.select("voyage_id", "vessel_mmsi"),
            "voyage_id",
            "inner",
        )
        .groupBy("vessel_mmsi", "observed_at")
        .agg(
            F.max(F.least("wave_height_m", F.lit(HIGHEST_WAVE_BAND_M))).alias(
                "wave_height_m"
            )
        )
    )
    matched_df = timeline.as_of_join(
        reports_df,
        waves_df,
        ["vessel_mmsi"],
        "position_ts",
        "observed_at",
        within_hours=max_age_hours,
    )
    wave_band = F.coalesce(F.floor("wave_height_m").cast("int"), F.lit(-1))
    return matched_df.groupBy(wave_band.alias("wave_band_m")).agg(
        F.sum("reports").alias("reports"),
        F.count_distinct("vessel_mmsi").alias("vessels"),
        (F.sum("speed_sum") / F.sum("reports")).alias("avg_speed_knots"),
    )


def sea_area_days(positions_df: DataFrame) -> DataFrame:
    """Compute the report count and a mergeable sketch of distinct vessels per sea area and day."""

    def snap_to_grid(column_name: str) -> Column:
        return (
            F.floor(F.floor(column_name) / SEA_AREA_DEGREES) * SEA_AREA_DEGREES
        ).cast("int")

    # Hash the ID because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("vessel_mmsi"), SKETCH_PRECISION)
    return (
        positions_df.filter(is_valid_position())
        .groupBy(
            snap_to_grid("latitude").alias("cell_lat"),
            snap_to_grid("longitude").alias("cell_lon"),
            F.col("position_ts").cast("date").alias("position_date"),
        )
        .agg(F.count("*").alias("reports"), sketch.alias("vessel_sketch"))
    )


def aggregate_sea_areas_by_month(daily_df: DataFrame) -> DataFrame:
    """Roll up daily counts and sketches into reports and approximate distinct vessels per sea area and month."""
    month = month_label(F.col("position_date")).alias("position_month")
    return daily_df.groupBy("cell_lat", "cell_lon", month).agg(
        F.sum("reports").alias("reports"),
        F.hll_sketch_estimate(F.hll_union_agg("vessel_sketch")).alias("approx_vessels"),
    )

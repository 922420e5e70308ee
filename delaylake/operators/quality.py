"""Data quality checks: null counts in typed tables, join coverage and feed freshness."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.functions.times import MICROS_PER_SECOND, micros_between
from delaylake.operators.frames import all_not_null, union_all
from delaylake.operators.median import exact_median
from delaylake.storage.scratch import materialize

FRESHNESS_TARGET_SECONDS = 15 * 60


def profile_nulls(df: DataFrame, required_columns: Collection[str]) -> DataFrame:
    """Count nulls in a single pass, returning one row per column. A required column fails if it has any nulls."""

    def build_null_check(name: str) -> Column:
        null_count = F.count_if(F.col(name).isNull())
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            null_count.alias("null_count"),
            F.lit(name in required_columns).alias("required"),
            (F.lit(name not in required_columns) | (null_count == 0)).alias("passed"),
        )

    return df.agg(F.array(*map(build_null_check, df.columns)).alias("checks")).select(
        F.inline("checks")
    )


def compute_join_coverage(
    schedules: DataFrame, positions: DataFrame, weather: DataFrame, notices: DataFrame
) -> DataFrame:
    """Count matched and unmatched rows in both directions for each join in the analysis."""
    joins = (
        ("positions", schedules.select("vessel_mmsi"), positions.select("vessel_mmsi")),
        ("weather", schedules.select("voyage_id"), weather.select("voyage_id")),
        ("notices", schedules.select("destination_port"), notices.select("port_code")),
    )
    return union_all(
        _coverage_from_key_counts({"schedules": left, name: right})
        for name, left, right in joins
    )


def _coverage_from_key_counts(keys_by_side: Mapping[str, DataFrame]) -> DataFrame:
    """Compute a join's coverage in both directions from per-key row counts, without running the join."""
    key_counts = (
        union_all(
            keys.toDF("key").withColumn("side", F.lit(name))
            for name, keys in keys_by_side.items()
        )
        .groupBy("key")
        .agg(*(F.count_if(F.col("side") == name).alias(name) for name in keys_by_side))
    )

    def build_coverage_metrics(source: str, target: str) -> Column:
        def count_rows_where(condition: Column) -> Column:
            return F.zeroifnull(F.sum(F.when(condition, F.col(source))))

        has_key = all_not_null("key")
        is_orphan = has_key & (F.col(target) == 0)
        return F.struct(
            F.lit(f"{source}_to_{target}").alias("link"),
            F.zeroifnull(F.sum(source)).alias("total_rows"),
            count_rows_where(~has_key).alias("null_key_rows"),
            count_rows_where(has_key & ~is_orphan).alias("matched_rows"),
            count_rows_where(is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )

    left, right = keys_by_side
    coverage_metrics = F.array(
        build_coverage_metrics(left, right), build_coverage_metrics(right, left)
    )
    return key_counts.agg(coverage_metrics.alias("links")).select(F.inline("links"))


def feed_freshness(
    positions: DataFrame,
    weather: DataFrame,
    notices: DataFrame,
    target_seconds: int = FRESHNESS_TARGET_SECONDS,
) -> DataFrame:
    """Count records that missed the freshness target and compute the median lag, per feed and load date."""
    feeds = (
        ("ais", positions, "position_ts"),
        ("weather", weather, "observed_at"),
        ("port_notices", notices, "issued_at"),
    )
    group_keys = ["source", "load_date"]
    lags = union_all(
        df.select(
            F.lit(source).alias("source"),
            F.col("loaded_at").cast("date").alias("load_date"),
            micros_between(F.col(event_time_col), F.col("loaded_at")).alias("lag"),
        )
        for source, df, event_time_col in feeds
    )
    histogram = materialize(
        lags.groupBy(*group_keys, "lag").agg(F.count("*").alias("rows"))
    )

    def count_records_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    counts = histogram.groupBy(*group_keys).agg(
        F.sum("rows").alias("records"),
        count_records_where(all_not_null("lag")).alias("timed_records"),
        count_records_where(F.col("lag") > target_seconds * MICROS_PER_SECOND).alias(
            "late_records"
        ),
        count_records_where(F.col("lag") < 0).alias("future_records"),
    )
    medians = exact_median(
        histogram.filter(all_not_null("lag")), group_keys, "lag", "rows"
    )
    return counts.join(medians, group_keys, "left").select(
        *counts.columns,
        (F.col("median") / MICROS_PER_SECOND).alias("median_lag_seconds"),
    )

"""Stateful streaming aggregations per voyage, per vessel and per hour.

Spark's state store persists the aggregates between batches, and partial aggregation reduces a hot
key to one row per task before the shuffle.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delaylake.concurrency import run_concurrently
from delaylake.functions.times import (
    EPOCH,
    epoch_hour,
    add_hours,
    timestamp_ntz_literal,
)
from delaylake.operators.frames import (
    all_not_null,
    max_row_per_key,
    deduplicate_within_batches,
    union_all,
)
from delaylake.operators.joins import lookup_join
from delaylake.operators.tracks import is_anchored, is_valid_position
from delaylake.schemas import POSITION
from delaylake.storage.lake import Lake
from delaylake.storage.scratch import materialized
from delaylake.storage.tables import Table
from delaylake.streaming.batches import (
    DEFAULT_TRIGGER_INTERVAL,
    MicroBatch,
    start_stream,
    start_upsert_stream,
)

MAX_LATENESS_HOURS = 24

# Order reports by timestamp to select the latest. The remaining columns are tie-breakers.
_REPORT_ORDER = (
    "position_ts",
    "latitude",
    "longitude",
    "speed_knots",
    "nav_status",
    "vessel_name",
)


def track_voyage_weather(
    lake: Lake,
    weather: DataFrame,
    trigger_interval: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Maintain each voyage's mean wind speed, max wave height and latest condition. Late data is never dropped."""
    latest_observation = F.max(
        F.when(all_not_null("observed_at"), F.struct("observed_at", "condition"))
    )
    weather_metrics = (
        weather.filter(all_not_null("voyage_id"))
        .groupBy("voyage_id")
        .agg(
            F.count("*").alias("observations"),
            F.avg("wind_speed_knots").alias("avg_wind_speed"),
            F.max("wave_height_m").alias("max_wave_height"),
            latest_observation["observed_at"].alias("last_observed_at"),
            latest_observation["condition"].alias("last_condition"),
        )
    )
    checkpoint = lake.state.checkpoint("voyage_weather", lake.silver.weather)
    return start_upsert_stream(
        weather_metrics, lake.gold.voyage_weather, checkpoint, trigger_interval
    )


def track_last_positions(
    lake: Lake,
    positions: DataFrame,
    trigger_interval: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Maintain each vessel's latest position. Reports timestamped after their load time are dropped as invalid."""
    valid_positions = positions.filter(
        is_valid_position() & (F.col("position_ts") <= F.col("loaded_at"))
    )
    latest_positions = max_row_per_key(
        valid_positions.select(*POSITION), ["vessel_mmsi"], _REPORT_ORDER
    )
    checkpoint = lake.state.checkpoint("last_positions", lake.silver.positions)
    return start_upsert_stream(
        latest_positions, lake.gold.last_positions, checkpoint, trigger_interval
    )


def track_hourly_traffic(
    lake: Lake,
    positions: Table,
    trigger_interval: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Maintain exact distinct counts of reports, vessels and anchored vessels per event-time hour.

    Reports that lack a vessel ID, are future-dated or arrive over a day late go to a quarantine table.
    The watermark evicts each hour's state once in-order loads can no longer change it. If an
    out-of-order load affects an expired hour, that hour is recomputed from the source table.
    """
    loaded_at = F.col("loaded_at")
    is_on_time = F.col("position_ts").between(
        add_hours(loaded_at, -MAX_LATENESS_HOURS), loaded_at
    )
    is_accepted = F.coalesce(all_not_null("vessel_mmsi") & is_on_time, F.lit(False))
    event_hour = epoch_hour(F.col("position_ts"))
    traffic_table = lake.gold.hourly_traffic
    watermark_hours = MAX_LATENESS_HOURS + 1

    def process_batch(batch: MicroBatch) -> None:
        with materialized(batch.rows) as batch_df:
            updates = batch_df.filter(all_not_null("hour_start")).select(
                *traffic_table.schema
            )
            latest_hour_start = (
                union_all([updates, batch.stored(traffic_table)])
                .agg(F.max("hour_start"))
                .first()[0]
            )
            is_expired = (
                F.col("touched")
                <= epoch_hour(timestamp_ntz_literal(latest_hour_start))
                - watermark_hours
            )
            hours_to_recompute = (
                batch_df.filter(is_expired).select("touched").distinct()
            )
            min_hour, max_hour = hours_to_recompute.agg(
                F.min("touched"), F.max("touched")
            ).first()
            if min_hour is not None:
                is_in_range = F.col("position_ts").between(
                    _hour_start(min_hour), _hour_start(max_hour + 1)
                )
                reports = (
                    positions.read()
                    .filter(is_accepted & is_in_range)
                    .withColumn("touched", event_hour)
                )
                recomputed_counts = _aggregate_hourly_counts(
                    _explode_count_keys(
                        lookup_join(reports, hours_to_recompute, "touched", "left_semi")
                    )
                )
                updates = union_all(
                    [
                        updates.join(recomputed_counts, "hour_start", "left_anti"),
                        recomputed_counts,
                    ]
                )
            rejected_reports = batch_df.filter(all_not_null("uncounted")).select(
                "uncounted.*"
            )
            run_concurrently(
                lake.spark,
                lambda: batch.write(traffic_table, updates),
                lambda: batch.write(lake.silver.uncounted_positions, rejected_reports),
            )

    stream_df = positions.read_stream()
    count_keys = deduplicate_within_batches(
        _explode_count_keys(stream_df.filter(is_accepted))
    ).withWatermark("hour", f"{watermark_hours} hours")
    side_outputs = stream_df.select(
        F.when(is_accepted, event_hour).alias("touched"),
        F.when(~is_accepted, F.struct("*")).alias("uncounted"),
    )
    checkpoint = lake.state.checkpoint("hourly_traffic", positions)
    return start_stream(
        union_all([_aggregate_hourly_counts(count_keys), side_outputs]),
        process_batch,
        checkpoint,
        trigger_interval,
        "update",
    )


def _hour_start(hours_since_epoch: int | Column) -> Column:
    return add_hours(timestamp_ntz_literal(EPOCH), hours_since_epoch)


def _explode_count_keys(positions: DataFrame) -> DataFrame:
    """Emit one deduplication key per report and metric, since streams do not support distinct counts."""
    null_timestamp = F.lit(None).cast("timestamp_ntz")

    def build_count_key(metric: str, timestamp: Column) -> Column:
        return F.struct(F.lit(metric).alias("counts_for"), timestamp.alias("instant"))

    count_keys = F.array(
        build_count_key("reports", F.col("position_ts")),
        build_count_key("vessels", null_timestamp),
        F.when(is_anchored(), build_count_key("anchored_vessels", null_timestamp)),
    )
    # Watermarks require a time zone-aware timestamp. Treating wall-clock time as UTC keeps every hour distinct.
    event_hour = F.timestamp_seconds(epoch_hour(F.col("position_ts")) * 3_600)
    return positions.select(
        event_hour.alias("hour"), "vessel_mmsi", F.inline(count_keys)
    ).filter(all_not_null("counts_for"))


def _aggregate_hourly_counts(count_keys: DataFrame) -> DataFrame:
    metrics = ("reports", "vessels", "anchored_vessels")
    return (
        count_keys.dropDuplicates()
        .groupBy("hour")
        .agg(
            *(
                F.count_if(F.col("counts_for") == metric).alias(metric)
                for metric in metrics
            )
        )
        .select(
            _hour_start(F.unix_seconds("hour") / 3_600).alias("hour_start"), *metrics
        )
    )

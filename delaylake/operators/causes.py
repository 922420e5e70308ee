"""Delay cause attribution, rollups, correlations and per-voyage event timelines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylake.functions.times import month_label, add_hours
from delaylake.operators import timeline
from delaylake.operators.analysis import count_notices_by_port, voyage_weather
from delaylake.operators.enrichment import RECENCY_ORDER
from delaylake.operators.frames import all_not_null, max_row_per_key, union_all
from delaylake.operators.joins import lookup_join
from delaylake.operators.voyages import get_current_voyages

LOOKBACK_HOURS = 168
UNEXPLAINED = "unexplained"
DELAY_FACTORS = ("avg_wind_speed", "max_wave_height", "port_queue_depth")


def delay_causes(
    voyages: DataFrame, enriched: DataFrame, lookback_hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Match each delayed voyage to the latest delay notice its destination issued before arrival.

    This is an as-of join: arrivals and notices share one timeline per port, which avoids pairing
    every voyage with every notice at a busy port.
    """
    delayed = voyages.filter(F.col("delay_hours") > 0)
    candidates = enriched.filter(
        all_not_null("port_code", "issued_at", "delay_category")
    ).select(
        F.col("port_code").alias("destination_port"),
        *RECENCY_ORDER,
        "delay_category",
        "extracted_delay_reason",
    )
    notices = max_row_per_key(
        candidates, ["destination_port", "issued_at"], RECENCY_ORDER[1:]
    )
    joined = timeline.as_of_join(
        delayed,
        notices.drop("loaded_at", "doc_text"),
        keys=["destination_port"],
        time="actual_arrival",
        fact_time="issued_at",
        within_hours=lookback_hours,
    )
    return joined.select(
        "voyage_id",
        "destination_port",
        "actual_arrival",
        "delay_hours",
        F.coalesce("delay_category", F.lit(UNEXPLAINED)).alias("cause"),
        "doc_id",
        "extracted_delay_reason",
    )


def with_max_wave_height(voyages: DataFrame, weather: DataFrame) -> DataFrame:
    """Add the maximum wave height observed on each voyage."""
    wave_heights = voyage_weather(weather).select("voyage_id", "max_wave_height")
    return voyages.join(wave_heights, "voyage_id", "left")


def cause_rollup(causes: DataFrame) -> DataFrame:
    """Aggregate delay hours by month and cause, with 'all' marking subtotals and the grand total."""
    per_port = causes.groupBy(
        month_label(F.col("actual_arrival")).alias("arrival_month"),
        "cause",
        "destination_port",
    ).agg(F.count("*").alias("voyages"), F.sum("delay_hours").alias("hours"))
    totals = (
        per_port.cube("arrival_month", "cause")
        .agg(
            F.sum("voyages").alias("late_voyages"),
            F.sum("hours").alias("lost_hours"),
            F.count_distinct("destination_port").alias("ports"),
        )
        .fillna("all", ["arrival_month", "cause"])
    )
    # Each window partition is tiny: one row per cause plus the month's subtotal.
    month_hours = F.max(F.when(F.col("cause") == "all", F.col("lost_hours"))).over(
        Window.partitionBy("arrival_month")
    )
    return totals.withColumn("share_of_hours", F.col("lost_hours") / month_hours)


def delay_correlations(
    voyages: DataFrame, weather: DataFrame, notices: DataFrame
) -> DataFrame:
    """Compute the correlation and regression slope of delay against wind, waves and port notice count."""
    arrived = (
        voyages.filter(all_not_null("delay_hours"))
        .join(voyage_weather(weather), "voyage_id", "left")
        .transform(lookup_join, count_notices_by_port(notices), "destination_port")
        .fillna(0, ["port_queue_depth"])
    )

    def compute_factor_stats(name: str) -> Column:
        factor = F.col(name).cast("double")
        delay = F.when(factor.isNotNull(), F.col("delay_hours"))
        # Comparing min and max is exact, whereas rounding can give a constant a non-zero variance.
        factor_varies = F.min(factor) < F.max(factor)
        delay_varies = F.min(delay) < F.max(delay)
        covariance = F.covar_pop(factor, delay)
        correlation = F.try_divide(
            covariance, F.stddev_pop(factor) * F.stddev_pop(delay)
        )
        slope = F.try_divide(covariance, F.var_pop(factor))
        return F.struct(
            F.lit(name).alias("driver"),
            F.count(factor).alias("voyages"),
            F.when(factor_varies & delay_varies, correlation).alias("correlation"),
            F.when(factor_varies, slope).alias("hours_per_unit"),
        )

    return arrived.agg(
        F.array(*map(compute_factor_stats, DELAY_FACTORS)).alias("fits")
    ).select(F.inline("fits"))


def most_delayed_voyage(voyages: DataFrame) -> str | None:
    """Return the ID of the voyage with the longest delay, or None if no voyage has arrived."""
    arrived = voyages.filter(all_not_null("delay_hours")).select(
        "voyage_id", "delay_hours"
    )
    most_delayed = arrived.orderBy(F.desc("delay_hours"), "voyage_id").first()
    return most_delayed and most_delayed["voyage_id"]


def voyage_timeline(
    voyage_id: str | None,
    schedules: DataFrame,
    read_positions: Callable[[str], DataFrame],
    read_weather: Callable[[str], DataFrame],
    read_notices: Callable[[str], DataFrame],
    lookback_hours: int = LOOKBACK_HOURS,
) -> DataFrame:
    """Return the schedule, weather, position and notice records relevant to one voyage's delay.

    The voyage's current row is collected first. The three readers are then called with its vessel MMSI,
    voyage ID and destination port, and its timestamps become literal filters, so no join is needed.
    """
    voyage_id_literal = F.lit(voyage_id).cast("string")
    voyage_schedules = schedules.filter(F.col("voyage_id") == voyage_id_literal)
    current_row = get_current_voyages(voyage_schedules).first()

    def get_literal(name: str) -> Column:
        value = current_row and current_row[name]
        return F.lit(value if value is None else str(value)).cast(
            schedules.schema[name].dataType
        )

    def in_time_range(time_col: str) -> Column:
        start_time = add_hours(get_literal("estimated_arrival"), -lookback_hours)
        return F.col(time_col).between(start_time, get_literal("actual_arrival"))

    def read_by_key(reader: Callable[[str], DataFrame], key: str) -> DataFrame:
        value = current_row and current_row[key]
        return reader("").limit(0) if value is None else reader(value)

    observations = read_by_key(read_weather, "voyage_id")
    positions = read_by_key(read_positions, "vessel_mmsi").filter(
        in_time_range("position_ts")
    )
    notices = read_by_key(read_notices, "destination_port").filter(
        in_time_range("issued_at")
    )
    sources = [
        (
            "schedule",
            voyage_schedules,
            "loaded_at",
            "destination_port",
            F.col("delay_hours"),
        ),
        ("weather", observations, "observed_at", "condition", F.col("wave_height_m")),
        ("position", positions, "position_ts", "nav_status", F.col("speed_knots")),
        ("notice", notices, "issued_at", "delay_category", F.lit(None)),
    ]
    return union_all(
        df.select(
            voyage_id_literal.alias("voyage_id"),
            F.lit(kind).alias("record_kind"),
            F.col(time_col).alias("event_at"),
            F.col(detail_col).alias("detail"),
            reading.cast("double").alias("reading"),
        )
        for kind, df, time_col, detail_col, reading in sources
    )

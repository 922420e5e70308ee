"""Schedule transformations: delays, the current row of each voyage, its history, and delay chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylake.functions.times import hours_crossed
from delaylake.operators import timeline
from delaylake.operators.frames import all_not_null, max_row_per_key
from delaylake.operators.joins import filter_by_batch_keys

ROUTE_KEYS = ("origin_port", "destination_port")

# The latest load takes precedence. The other columns break ties between rows of the same load.
PRECEDENCE_ORDER = (
    "loaded_at",
    "actual_arrival",
    "estimated_arrival",
    "vessel_mmsi",
    *ROUTE_KEYS,
)


def with_delay_hours(schedules: DataFrame) -> DataFrame:
    """Add ``delay_hours``, the hour boundaries crossed from estimated to actual arrival; negative if early."""
    delay = hours_crossed(F.col("estimated_arrival"), F.col("actual_arrival"))
    return schedules.withColumn("delay_hours", delay)


def get_current_voyages(schedules: DataFrame) -> DataFrame:
    """Deduplicate each voyage's plans, arrivals and corrections to the row with the highest precedence."""
    return max_row_per_key(
        schedules.filter(all_not_null("voyage_id")), ["voyage_id"], PRECEDENCE_ORDER
    )


def get_voyage_revisions(current_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the schedule rows of ``incoming_df`` to upsert into the voyages in ``current_df``.

    ``replaced`` holds the existing row that each one supersedes; it is null for a new voyage.
    """
    affected_df = filter_by_batch_keys(current_df, incoming_df, "voyage_id")
    existing_df = affected_df.select(
        "voyage_id", F.struct(*current_df.columns).alias("replaced")
    )
    existing_precedence = F.struct(
        *(F.col("replaced")[name].alias(name) for name in PRECEDENCE_ORDER)
    )
    return (
        get_current_voyages(incoming_df.select(*current_df.columns))
        .join(existing_df, "voyage_id", "left")
        .filter(
            F.col("replaced").isNull()
            | (F.struct(*PRECEDENCE_ORDER) > existing_precedence)
        )
    )


def compute_route_history(schedules: DataFrame) -> DataFrame:
    """Compute the mean delay and share of late arrivals per route over the given schedule rows."""
    return (
        schedules.filter(all_not_null(*ROUTE_KEYS))
        .groupBy(*ROUTE_KEYS)
        .agg(
            F.count("*").alias("schedule_rows"),
            F.count("delay_hours").alias("arrived_rows"),
            F.avg("delay_hours").alias("route_historical_delay_avg"),
            F.avg((F.col("delay_hours") > 0).cast("int")).alias("late_share"),
        )
    )


def build_eta_history(schedules: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each voyage's estimated and actual arrival, with numbered versions.

    Each voyage is first deduplicated to one row per load, so its window partition is bounded by the
    number of loads, regardless of how many schedule rows it has.
    """
    loads_df = (
        schedules.filter(all_not_null("voyage_id"))
        .groupBy("voyage_id", "loaded_at")
        .agg(F.max(F.struct("actual_arrival", "estimated_arrival")).alias("arrivals"))
    )
    voyage_window = Window.partitionBy("voyage_id").orderBy("loaded_at")
    changes_df = loads_df.withColumn(
        "previous", F.lag("arrivals").over(voyage_window)
    ).filter(~F.col("arrivals").eqNullSafe(F.col("previous")))
    eta_shift = hours_crossed(
        F.col("previous.estimated_arrival"), F.col("arrivals.estimated_arrival")
    )
    return changes_df.select(
        "voyage_id",
        F.row_number().over(voyage_window).alias("version_no"),
        "arrivals.estimated_arrival",
        "arrivals.actual_arrival",
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(voyage_window).alias("valid_to"),
        eta_shift.alias("eta_shift_hours"),
    )


def find_delay_chains(voyages_df: DataFrame) -> DataFrame:
    """Find runs of two or more consecutive late voyages by the same vessel."""
    delay = F.col("delay_hours")
    aggregates = {
        "voyages": timeline.total(F.lit(1)),
        "total_delay_hours": timeline.total(delay),
        "max_delay_hours": timeline.max_aggregate(delay),
    }
    runs_df = timeline.find_consecutive_runs(
        voyages_df.filter(all_not_null("vessel_mmsi", "estimated_arrival")),
        keys=["vessel_mmsi"],
        order=["estimated_arrival", "voyage_id"],
        member=delay > 0,
        figures=aggregates,
    )
    return runs_df.filter(F.col("voyages") >= 2).select(
        F.col("first.voyage_id").alias("first_voyage_id"),
        F.col("last.voyage_id").alias("last_voyage_id"),
        "vessel_mmsi",
        *aggregates,
    )

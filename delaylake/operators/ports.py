"""Port code resolution, congestion metrics and delay statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.functions.geo import distance_nm, to_ecef_nm, is_valid_coordinate
from delaylake.operators import timeline
from delaylake.operators.frames import all_not_null, union_all
from delaylake.operators.joins import lookup_join
from delaylake.operators.tracks import is_anchored, is_valid_position
from delaylake.schemas import DELAY_CATEGORIES

DELAY_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def count_notices_by_category(enriched_notices: DataFrame) -> DataFrame:
    """Count each port's notices, in total and per delay category."""
    category = F.col("delay_category")
    return (
        enriched_notices.filter(all_not_null("port_code"))
        .groupBy("port_code")
        .agg(
            F.count("*").alias("port_queue_depth"),
            *(
                F.count_if(category == name).alias(f"{name}_notices")
                for name in DELAY_CATEGORIES
            ),
            F.count_if(category.isNull()).alias("unclassified_notices"),
        )
    )


def resolve_destinations(schedules: DataFrame, port_directory: DataFrame) -> DataFrame:
    """Resolve each destination to a ``port_code``, recording the match type in ``matched_by``.

    Matching ignores case and surrounding spaces. Codes take precedence over names; a destination
    that matches multiple ports is marked 'ambiguous' and left unresolved.
    """
    port_aliases = union_all(
        port_directory.select(
            _normalize_text(column).alias("spelling"),
            F.col("port_code").alias(f"by_{match_type}"),
        )
        for match_type, column in (("code", "port_code"), ("name", "port_name"))
    )
    code_count = F.count("by_code")
    name_count = F.count("by_name")
    is_code_match = code_count == 1
    is_name_match = (code_count == 0) & (name_count == 1)
    port_lookup = port_aliases.groupBy("spelling").agg(
        F.when(is_code_match, F.min("by_code"))
        .when(is_name_match, F.min("by_name"))
        .alias("port_code"),
        F.when(is_code_match, "code")
        .when(is_name_match, "name")
        .otherwise("ambiguous")
        .alias("matched_by"),
    )
    return (
        schedules.withColumn("spelling", _normalize_text("destination_port"))
        .transform(lookup_join, port_lookup, "spelling")
        .fillna("none", ["matched_by"])
        .drop("spelling")
    )


def count_notices_by_destination(
    schedules: DataFrame, port_directory: DataFrame, notices: DataFrame
) -> DataFrame:
    """Resolve each schedule row's destination and count its notices, joining on the normalized port code."""
    notice_counts = notices.groupBy(_normalize_text("port_code").alias("spelling")).agg(
        F.count("*").alias("depth")
    )
    queue_depth = F.when(all_not_null("port_code"), F.zeroifnull("depth")).alias(
        "port_queue_depth"
    )
    return (
        resolve_destinations(schedules, port_directory)
        .withColumn("spelling", _normalize_text("port_code"))
        .transform(lookup_join, notice_counts, "spelling")
        .select("voyage_id", "destination_port", "port_code", "matched_by", queue_depth)
    )


def _normalize_text(column: str) -> Column:
    return F.nullif(F.upper(F.trim(column)), F.lit(""))


def count_overdue_voyages(voyages: DataFrame) -> DataFrame:
    """Count the other voyages overdue at each voyage's destination as of its estimated arrival.

    A late voyage is overdue from its estimated arrival until its actual arrival. A sweep line over
    those two events per port computes every count without a self-join on the port.
    """
    scheduled_voyages = voyages.filter(
        all_not_null("destination_port", "estimated_arrival")
    )
    is_late = F.coalesce(
        F.col("actual_arrival") > F.col("estimated_arrival"), F.lit(False)
    )
    eta_events = scheduled_voyages.select(
        "destination_port",
        F.col("estimated_arrival").alias("at"),
        (-is_late.cast("int")).alias("step"),
    )
    late_arrival_events = scheduled_voyages.filter(is_late).select(
        "destination_port",
        F.col("actual_arrival").alias("at"),
        F.lit(1).alias("step"),
        F.col("estimated_arrival").alias("due_at"),
    )
    events = (
        union_all([eta_events, late_arrival_events])
        .groupBy("destination_port", "at")
        .agg(F.sum("step").alias("step"), F.min("due_at").alias("due_at"))
    )
    # The overdue count at time t is the number of late voyages arriving after t, minus those not yet due.
    aggregates = {
        "overdue": timeline.total(F.col("step")),
        "oldest": timeline.min_aggregate(F.col("due_at")),
    }
    overdue_counts = timeline.with_running_aggregates(
        events, ["destination_port"], "at", after=aggregates
    ).select("destination_port", F.col("at").alias("estimated_arrival"), *aggregates)
    other_overdue_count = F.col("overdue") - is_late.cast("int")
    return lookup_join(
        scheduled_voyages, overdue_counts, ["destination_port", "estimated_arrival"]
    ).select(
        "voyage_id",
        "destination_port",
        "estimated_arrival",
        other_overdue_count.alias("overdue_voyages"),
        F.when(other_overdue_count > 0, F.col("oldest")).alias("oldest_due_at"),
    )


def anchored_vessels(
    positions: DataFrame, port_directory: DataFrame, radius_nm: float = 10.0
) -> DataFrame:
    """Count anchored vessels per port and day, assigning each report to the nearest port within ``radius_nm``.

    The spatial join uses a 3D grid with cells twice as wide as the radius. Each port is replicated to the
    eight cells that cover its radius, so an equi-join on the cell compares a report with nearby ports only.
    """
    location = F.struct("latitude", "longitude")
    report_keys = ["vessel_mmsi", "position_date", "latitude", "longitude"]
    ecef_coords = to_ecef_nm(F.col("latitude"), F.col("longitude"))

    def to_cell_index(coord_nm: Column) -> Column:
        return F.floor(coord_nm / (2 * radius_nm))

    ports = (
        port_directory.filter(
            is_valid_coordinate(F.col("latitude"), F.col("longitude"))
        )
        .groupBy("latitude", "longitude")
        .agg(F.min("port_code").alias("port_code"))
    )
    for axis, coord in ecef_coords.items():
        cell_indices = F.sequence(
            to_cell_index(coord - radius_nm), to_cell_index(coord + radius_nm)
        )
        ports = ports.withColumn(axis, F.explode(cell_indices))

    reports = (
        positions.filter(is_anchored() & is_valid_position())
        .withColumn("position_date", F.col("position_ts").cast("date"))
        .groupBy(*report_keys)
        .agg(F.count("*").alias("reports"))
        .withColumns(
            {axis: to_cell_index(coord) for axis, coord in ecef_coords.items()}
        )
    )
    nearest_ports = (
        lookup_join(
            reports,
            ports.select(*ecef_coords, "port_code", location.alias("port")),
            ecef_coords,
            "inner",
        )
        .withColumn("distance", distance_nm(location, F.col("port")))
        .filter(F.col("distance") <= radius_nm)
        .groupBy(*report_keys, "reports")
        .agg(F.min(F.struct("distance", "port_code"))["port_code"].alias("port_code"))
    )
    return nearest_ports.groupBy("port_code", "position_date").agg(
        F.count_distinct("vessel_mmsi").alias("anchored_vessels"),
        F.sum("reports").alias("reports"),
    )


def compute_delay_quantiles(voyages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute approximate delay quantiles per destination, with a rank error of ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        "delay_hours", list(DELAY_QUANTILES.values()), accuracy
    )
    return (
        voyages.filter(all_not_null("destination_port", "delay_hours"))
        .groupBy("destination_port")
        .agg(
            F.count("*").alias("voyages"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
        )
    )

"""Voyage delay analysis and its underlying aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.functions.columns import optimization_barrier
from delaylake.functions.risk import voyage_risk, weather_risk
from delaylake.operators.enrichment import get_latest_notices
from delaylake.operators.frames import all_not_null, union_all
from delaylake.operators.joins import lookup_join, count_rows_per_key, salted_join
from delaylake.schemas import ANALYSIS

RISK_TOLERANCE = 1e-9


def vessel_activity(positions: DataFrame) -> DataFrame:
    """Return the name, position report count and mean speed of each vessel."""
    # max() on a string needs a sort-based aggregate. Hash-aggregating by name first means that it
    # sorts a few rows per vessel instead of every position report.
    pre_aggregated = (
        positions.filter(all_not_null("vessel_mmsi"))
        .groupBy("vessel_mmsi", "vessel_name")
        .agg(
            F.count("*").alias("reports"),
            F.sum("speed_knots").alias("speed_sum"),
            F.count("speed_knots").alias("speed_count"),
        )
        # The barrier stops Catalyst from removing the pre-aggregation when only names are selected.
        .withColumn("vessel_name", optimization_barrier(F.col("vessel_name")))
    )
    return pre_aggregated.groupBy("vessel_mmsi").agg(
        F.max("vessel_name").alias("vessel_name"),
        F.sum("reports").alias("position_reports"),
        F.try_divide(F.sum("speed_sum"), F.sum("speed_count")).alias("avg_speed_knots"),
    )


def voyage_weather(weather: DataFrame) -> DataFrame:
    """Compute the mean wind speed, maximum wave height and weather risk score of each voyage."""
    return (
        weather.filter(all_not_null("voyage_id"))
        .groupBy("voyage_id")
        .agg(
            F.count("*").alias("observations"),
            F.avg("wind_speed_knots").alias("avg_wind_speed"),
            F.max("wave_height_m").alias("max_wave_height"),
        )
        .withColumn(
            "weather_risk_score",
            weather_risk(F.col("avg_wind_speed"), F.col("max_wave_height")),
        )
    )


def count_notices_by_port(notices: DataFrame) -> DataFrame:
    """Count notices per port as a rough proxy for congestion."""
    return (
        notices.filter(all_not_null("port_code"))
        .groupBy(F.col("port_code").alias("destination_port"))
        .agg(F.count("*").alias("port_queue_depth"))
    )


def with_risk(
    schedules: DataFrame, weather: DataFrame, notices: DataFrame
) -> DataFrame:
    """Add weather, queue depth and risk score to each schedule row. ``weather`` has one row per voyage."""
    weather_metrics = weather.select("voyage_id", "avg_wind_speed", "max_wave_height")
    risk = voyage_risk(
        F.col("delay_hours"), F.col("max_wave_height"), F.col("port_queue_depth")
    )
    return (
        lookup_join(schedules, weather_metrics, "voyage_id")
        .transform(lookup_join, count_notices_by_port(notices), "destination_port")
        .withColumn("predicted_risk_score", risk)
    )


def with_vessel_name(schedules: DataFrame, vessels: DataFrame) -> DataFrame:
    """Add ``vessel_name`` to each schedule row. ``vessels`` has one row per vessel."""
    return lookup_join(
        schedules, vessels.select("vessel_mmsi", "vessel_name"), "vessel_mmsi"
    )


def delay_analysis(
    schedules: DataFrame, vessels: DataFrame, weather: DataFrame, enriched: DataFrame
) -> DataFrame:
    """Score each schedule row and left join it to every notice for its destination port.

    ``vessels`` and ``weather`` are aggregates with one row per vessel and per voyage. They are joined
    and scored first, so only the last join fans out. That join is salted to spread skewed ports
    over as many tasks as their output size requires.
    """
    reasons = enriched.select(
        F.col("port_code").alias("destination_port"),
        "delay_category",
        "extracted_delay_reason",
    )
    key_counts = count_rows_per_key(schedules, reasons, ["destination_port"])
    scored = with_risk(with_vessel_name(schedules, vessels), weather, enriched)
    voyages = scored.select(
        "destination_port", *(name for name in scored.columns if name in ANALYSIS)
    )
    return salted_join(
        voyages, reasons, ["destination_port"], key_counts, "left"
    ).select(*ANALYSIS)


def count_analysis_rows(schedules: DataFrame, notices: DataFrame) -> int:
    """Compute the row count of :func:`delay_analysis` from per-port counts."""
    key_counts = count_rows_per_key(
        schedules.select(F.col("destination_port").alias("port_code")),
        notices,
        ["port_code"],
    )
    fan_out = F.when(
        all_not_null("port_code"), F.greatest("right_rows", F.lit(1))
    ).otherwise(1)
    return key_counts.agg(F.zeroifnull(F.sum(F.col("left_rows") * fan_out))).first()[0]


def delay_analysis_with_latest_notice(
    schedules: DataFrame, vessels: DataFrame, weather: DataFrame, enriched: DataFrame
) -> DataFrame:
    """Build the analysis with exactly one row per schedule row, joined to its port's latest notice."""
    notice_columns = ("doc_id", "delay_category", "extracted_delay_reason")
    latest_notices = get_latest_notices(enriched, *notice_columns)
    return lookup_join(
        with_risk(with_vessel_name(schedules, vessels), weather, enriched),
        latest_notices.withColumnRenamed("port_code", "destination_port"),
        "destination_port",
    ).select(
        "voyage_id",
        "vessel_name",
        "delay_hours",
        "avg_wind_speed",
        "max_wave_height",
        "port_queue_depth",
        *notice_columns,
        "predicted_risk_score",
    )


def delayed_voyages(analysis: DataFrame) -> DataFrame:
    """Return delayed voyages and their extracted delay reasons, sorted by descending risk."""
    delayed = analysis.filter(F.col("delay_hours") > 0).select(
        "voyage_id",
        "vessel_name",
        "delay_hours",
        "delay_category",
        "extracted_delay_reason",
        "predicted_risk_score",
    )
    # Many scores are clamped to exactly 1. The extra sort keys prevent partition skew.
    return delayed.orderBy(
        F.desc("predicted_risk_score"), "voyage_id", F.xxhash64(*delayed.columns)
    )


def analysis_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return voyages that are new, or whose risk score or analysis row count has changed.

    Both inputs come from :func:`with_risk`. A schedule row produces one analysis row per notice for
    its port, so row counts are derived without running the fan-out join.
    """

    def select_metrics(scored: DataFrame, suffix: str) -> DataFrame:
        return scored.filter(all_not_null("voyage_id")).select(
            "voyage_id",
            F.coalesce("port_queue_depth", F.lit(1)).alias(f"rows_{suffix}"),
            F.col("predicted_risk_score").alias(f"risk_{suffix}"),
        )

    aggregations = {
        "rows_before": F.zeroifnull(F.sum("rows_before")),
        "rows_after": F.zeroifnull(F.sum("rows_after")),
        "risk_before": F.max("risk_before"),
        "risk_after": F.max("risk_after"),
    }
    change_kind = (
        F.when(F.col("rows_before") == 0, "new")
        .when(
            F.abs(F.col("risk_after") - F.col("risk_before")) > RISK_TOLERANCE, "risk"
        )
        .when(F.col("rows_after") != F.col("rows_before"), "rows")
    )
    return (
        union_all([select_metrics(before, "before"), select_metrics(after, "after")])
        .groupBy("voyage_id")
        .agg(*(expression.alias(name) for name, expression in aggregations.items()))
        .select("voyage_id", change_kind.alias("change_kind"), *aggregations)
        .filter(all_not_null("change_kind"))
    )

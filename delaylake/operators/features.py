"""Features and labels for the delay models."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.concurrency import map_concurrently
from delaylake.functions.risk import is_delayed
from delaylake.functions.times import (
    calendar_days_between,
    add_hours,
    utc_now,
    timestamp_ntz_literal,
)
from delaylake.operators import timeline
from delaylake.operators.analysis import count_notices_by_port, voyage_weather
from delaylake.operators.frames import all_not_null, union_all
from delaylake.operators.joins import lookup_join
from delaylake.operators.voyages import ROUTE_KEYS
from delaylake.schemas import CONDITIONS, FEATURES
from delaylake.storage.scratch import materialize


@dataclass(frozen=True)
class Conditions:
    """Lookup tables of delay totals per route, weather per voyage and notice counts per port."""

    routes: DataFrame
    weather: DataFrame
    ports: DataFrame

    @classmethod
    def of(
        cls, schedules: DataFrame, weather: DataFrame, notices: DataFrame
    ) -> Conditions:
        routes = schedules.groupBy(*ROUTE_KEYS).agg(
            F.sum("delay_hours").alias("route_hours"),
            F.count("delay_hours").alias("route_arrivals"),
        )
        return cls(routes, voyage_weather(weather), count_notices_by_port(notices))

    def stored(self) -> Conditions:
        """Materialize the lookup tables for reuse across several sets of voyages."""
        lookups = (self.routes, self.weather, self.ports)
        return Conditions(
            *map_concurrently(self.routes.sparkSession, materialize, lookups)
        )

    def attach(
        self, schedules: DataFrame, leave_own_delay_out: bool = False
    ) -> DataFrame:
        """Add the route average, weather risk and port congestion features, defaulting each to 0."""
        joined = (
            schedules.transform(lookup_join, self.routes, ROUTE_KEYS)
            .transform(lookup_join, self.weather, "voyage_id")
            .transform(lookup_join, self.ports, "destination_port")
        )
        own_delay = (
            F.col("delay_hours") if leave_own_delay_out else F.lit(None).cast("bigint")
        )
        return joined.select(*schedules.columns, *_condition_columns(own_delay))


def delay_features(
    schedules: DataFrame,
    weather: DataFrame,
    notices: DataFrame,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build four features and the label for every schedule row at ``as_of`` (default: now).

    A voyage that has not arrived is labelled 0, and a route's average includes the row itself.
    :func:`build_outcome_features` and :func:`point_in_time_features` avoid both.
    """
    days_to_arrival = calendar_days_between(
        timestamp_ntz_literal(as_of or utc_now()), F.col("estimated_arrival")
    )
    return (
        Conditions.of(schedules, weather, notices)
        .attach(schedules)
        .withColumn("days_to_arrival", days_to_arrival)
        .withColumn("is_delayed", F.zeroifnull(is_delayed(F.col("delay_hours"))))
        .select(*FEATURES)
    )


def build_outcome_features(voyages: DataFrame, conditions: Conditions) -> DataFrame:
    """Build training rows from arrived voyages, excluding each voyage's own delay from its features.

    ``conditions`` must have been built from the same ``voyages``.
    """
    arrived_voyages = voyages.filter(all_not_null("delay_hours"))
    return conditions.attach(arrived_voyages, leave_own_delay_out=True).select(
        "voyage_id", *CONDITIONS, is_delayed(F.col("delay_hours")).alias("is_delayed")
    )


def point_in_time_features(
    voyages: DataFrame,
    weather: DataFrame,
    notices: DataFrame,
    lead_hours: int = 48,
    congestion_hours: int = 168,
) -> DataFrame:
    """Build features as of a cutoff ``lead_hours`` before each voyage's estimated arrival.

    Route averages and notice counts come from running totals at the cutoff, so the cost scales
    with voyages plus events rather than their product. ``actual_arrival`` is kept so that callers
    can tell when a label became known.
    """
    cutoff = F.col("cutoff_at")
    voyage_cutoffs = materialize(
        voyages.filter(all_not_null("estimated_arrival")).withColumn(
            "cutoff_at", add_hours(F.col("estimated_arrival"), -lead_hours)
        )
    )
    weather_before_cutoff = lookup_join(
        weather, voyage_cutoffs.select("voyage_id", "cutoff_at"), "voyage_id", "inner"
    ).filter(F.col("observed_at") < cutoff)
    congestion = _count_recent_notices(voyage_cutoffs, notices, congestion_hours)
    # A voyage that arrived before its own cutoff is in its route's total and must be subtracted.
    own_delay = F.when(F.col("actual_arrival") < cutoff, F.col("delay_hours"))
    return (
        voyage_cutoffs.join(voyage_weather(weather_before_cutoff), "voyage_id", "left")
        .transform(
            lookup_join,
            _route_totals_at_cutoff(voyage_cutoffs),
            [*ROUTE_KEYS, "cutoff_at"],
        )
        .transform(lookup_join, congestion, ["destination_port", "cutoff_at"])
        .select(
            "voyage_id",
            "cutoff_at",
            *_condition_columns(own_delay),
            "delay_hours",
            is_delayed(F.col("delay_hours")).alias("is_delayed"),
            "actual_arrival",
        )
    )


def _condition_columns(own_delay: Column) -> list[Column]:
    """Return the three condition features, excluding a non-null ``own_delay`` from the route average."""
    route_average = F.try_divide(
        F.col("route_hours") - F.zeroifnull(own_delay),
        F.col("route_arrivals") - own_delay.isNotNull().cast("int"),
    )
    return [
        F.zeroifnull(route_average).alias("route_historical_delay_avg"),
        F.zeroifnull("weather_risk_score").alias("weather_risk_score"),
        F.zeroifnull("port_queue_depth").alias("port_congestion_index"),
    ]


def _route_totals_at_cutoff(voyage_cutoffs: DataFrame) -> DataFrame:
    """Return the running sum and count of each route's delays before each of its cutoffs."""
    voyages_with_route = voyage_cutoffs.filter(all_not_null(*ROUTE_KEYS))
    cutoffs = voyages_with_route.select(*ROUTE_KEYS, "cutoff_at")
    arrivals = voyages_with_route.filter(all_not_null("delay_hours")).select(
        *ROUTE_KEYS, F.col("actual_arrival").alias("cutoff_at"), "delay_hours"
    )
    deltas_by_timestamp = (
        union_all([cutoffs, arrivals])
        .groupBy(*ROUTE_KEYS, "cutoff_at")
        .agg(
            F.sum("delay_hours").alias("hours"),
            F.count("delay_hours").alias("arrivals"),
        )
    )
    aggregates = {
        "route_hours": timeline.total(F.col("hours")),
        "route_arrivals": timeline.total(F.col("arrivals")),
    }
    running_totals = timeline.with_running_aggregates(
        deltas_by_timestamp, ROUTE_KEYS, "cutoff_at", before=aggregates
    )
    return running_totals.select(*ROUTE_KEYS, "cutoff_at", *aggregates)


def _count_recent_notices(
    voyage_cutoffs: DataFrame, notices: DataFrame, lookback_hours: int
) -> DataFrame:
    """Count each port's notices in the ``lookback_hours`` before each of its cutoffs.

    Uses a running sum: each notice contributes +1 at its issue time and -1 ``lookback_hours`` later.
    """
    issued_at = F.col("issued_at")
    deltas = F.array(
        F.struct(issued_at.alias("cutoff_at"), F.lit(1).alias("step")),
        F.struct(
            add_hours(issued_at, lookback_hours).alias("cutoff_at"),
            F.lit(-1).alias("step"),
        ),
    )
    notice_deltas = notices.select(
        F.col("port_code").alias("destination_port"), F.inline(deltas)
    )
    deltas_by_timestamp = (
        union_all(
            [voyage_cutoffs.select("destination_port", "cutoff_at"), notice_deltas]
        )
        .filter(all_not_null("destination_port", "cutoff_at"))
        .groupBy("destination_port", "cutoff_at")
        .agg(F.sum("step").alias("step"))
    )
    aggregates = {"port_queue_depth": timeline.total(F.col("step"))}
    running_totals = timeline.with_running_aggregates(
        deltas_by_timestamp, ["destination_port"], "cutoff_at", before=aggregates
    )
    return running_totals.drop("step")

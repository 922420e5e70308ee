"""Heuristic risk scores and the delay label."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class RiskTerm(NamedTuple):
    """A weighted score component, ``metric / scale * weight``. A null metric contributes 0."""

    scale: float
    weight: float

    def of(self, metric: Column) -> Column:
        return F.coalesce(metric.cast("double"), F.lit(0.0)) / self.scale * self.weight


# Voyage risk score terms. Scales are in hours, metres and notice count, respectively.
DELAY_TERM = RiskTerm(scale=48.0, weight=0.5)
WAVE_TERM = RiskTerm(scale=10.0, weight=0.3)
QUEUE_TERM = RiskTerm(scale=20.0, weight=0.2)

# Weather risk score terms. Scales are in knots and metres, respectively.
WIND_TERM = RiskTerm(scale=50.0, weight=0.5)
SEA_TERM = RiskTerm(scale=10.0, weight=0.5)


def voyage_risk(
    delay_hours: Column,
    max_wave_height: Column,
    port_queue_depth: Column,
    *,
    delay: RiskTerm = DELAY_TERM,
    waves: RiskTerm = WAVE_TERM,
    queue: RiskTerm = QUEUE_TERM,
) -> Column:
    """Compute voyage risk in [0, 1]. Only the sum is clamped, so an early arrival offsets the other terms."""
    total = (
        delay.of(delay_hours) + waves.of(max_wave_height) + queue.of(port_queue_depth)
    )
    return F.least(F.greatest(total, F.lit(0.0)), F.lit(1.0))


def weather_risk(
    avg_wind_speed: Column,
    max_wave_height: Column,
    *,
    wind: RiskTerm = WIND_TERM,
    waves: RiskTerm = SEA_TERM,
) -> Column:
    """Compute weather severity, capped at 1. Negative readings can produce a negative score."""
    return F.least(wind.of(avg_wind_speed) + waves.of(max_wave_height), F.lit(1.0))


def is_delayed(delay_hours: Column) -> Column:
    """Return the delay label: 1 if late, 0 if on time or early, null if the outcome is unknown."""
    return (delay_hours > 0).cast("int")

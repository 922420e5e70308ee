"""Per-route delay metrics, updated incrementally as schedule rows arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delaylake.operators.frames import all_not_null
from delaylake.operators.voyages import ROUTE_KEYS, get_voyage_revisions
from delaylake.storage.lake import Lake
from delaylake.storage.scratch import materialized
from delaylake.streaming.batches import DEFAULT_TRIGGER_INTERVAL, MicroBatch, follow

_COUNT_COLUMNS = ("voyages", "arrived_voyages", "late_voyages")


def track_route_delays(
    lake: Lake, trigger_interval: timedelta | None = DEFAULT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Maintain per-route totals over each voyage's current row as silver schedule rows arrive.

    A newer row retracts the voyage's previous contribution, even if its route has changed. Only the
    routes affected by a batch are written.
    """
    voyages_table = lake.state.counted_voyages
    routes_table = lake.gold.route_delays

    def process_batch(batch: MicroBatch) -> None:
        with materialized(
            get_voyage_revisions(batch.stored(voyages_table), batch.rows)
        ) as revisions:
            deltas = _compute_route_deltas(revisions)
            totals = (
                deltas.unionByName(
                    batch.stored(routes_table).join(
                        deltas, list(ROUTE_KEYS), "left_semi"
                    )
                )
                .groupBy(*ROUTE_KEYS)
                .agg(
                    *(
                        F.sum(name).alias(name)
                        for name in (*_COUNT_COLUMNS, "total_delay_hours")
                    )
                )
            )
            # Write routes first: a replay computes the same revisions only until the voyages are written.
            batch.write(routes_table, totals)
            batch.write(voyages_table, revisions)

    checkpoint = lake.state.checkpoint("route_delays", lake.silver.schedules)
    return follow([lake.silver.schedules], process_batch, checkpoint, trigger_interval)


def route_delays(lake: Lake) -> DataFrame:
    """Return the current delay metrics for every route with at least one voyage."""
    mean_delay = F.try_divide("total_delay_hours", "arrived_voyages").alias(
        "avg_delay_hours"
    )
    active_routes = lake.gold.route_delays.read().filter(F.col("voyages") > 0)
    return active_routes.select(*ROUTE_KEYS, *_COUNT_COLUMNS, mean_delay)


def _compute_route_deltas(revisions: DataFrame) -> DataFrame:
    additions = revisions.drop("replaced").withColumn("sign", F.lit(1))
    retractions = revisions.filter(all_not_null("replaced")).select(
        "replaced.*", F.lit(-1).alias("sign")
    )
    sign, delay = F.col("sign"), F.col("delay_hours")
    return (
        additions.unionByName(retractions)
        .filter(all_not_null(*ROUTE_KEYS))
        .groupBy(*ROUTE_KEYS)
        .agg(
            F.sum(sign).alias("voyages"),
            F.sum(F.when(delay.isNotNull(), sign).otherwise(0)).alias(
                "arrived_voyages"
            ),
            F.sum(F.when(delay > 0, sign).otherwise(0)).alias("late_voyages"),
            F.sum(sign * F.zeroifnull(delay)).alias("total_delay_hours"),
        )
    )

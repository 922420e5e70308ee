"""Ordered per-key computations that never put a key's whole history in one task.

A plain window partitioned by vessel or port sorts all rows of a skewed key in a single task.
Here the rows are split into range partitions of about equal size, even when many rows share one
placeholder timestamp. Windows are evaluated within each range partition, and the results are combined
through summary rows, of which a key has at most two per partition regardless of its row count.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from delaylake.functions.times import hours_between, add_hours
from delaylake.operators.frames import all_not_null, union_all
from delaylake.storage.scratch import materialize

RANGE_PARTITION_COLUMN = "timeline_section"


class MergeableAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> MergeableAggregate:
    """Return a mergeable sum. As a running aggregate, it is 0 when there are no rows."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def max_aggregate(value: Column) -> MergeableAggregate:
    """Return a mergeable maximum. For structs that start with a timestamp, it selects the latest."""
    return MergeableAggregate(value, F.max, F.greatest)


def min_aggregate(value: Column) -> MergeableAggregate:
    """Return a mergeable minimum. For structs that start with a timestamp, it selects the earliest."""
    return MergeableAggregate(value, F.min, F.least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    *,
    before: Mapping[str, MergeableAggregate] | None = None,
    after: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add aggregates over the rows of the same key that come strictly before or after each row.

    ``df`` must have one row per key and ``time``, with no nulls in those columns. Use this for
    running totals or to look up the previous or next row.
    """
    agg_specs = [(name, agg, F.asc) for name, agg in (before or {}).items()]
    agg_specs += [(name, agg, F.desc) for name, agg in (after or {}).items()]
    partition_keys = [*keys, RANGE_PARTITION_COLUMN]

    partitioned_df = _with_range_partition_id(df, [*keys, time])
    summaries_df = partitioned_df.groupBy(*partition_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg, _ in agg_specs)
    )
    carryover_df = summaries_df.select(
        *partition_keys,
        *(
            agg.aggregate(F.col(name))
            .over(_passed(keys, direction(RANGE_PARTITION_COLUMN)))
            .alias(f"_{name}")
            for name, agg, direction in agg_specs
        ),
    )
    merged_columns = (
        agg.merge(
            F.col(f"_{name}"),
            agg.aggregate(agg.value).over(_passed(partition_keys, direction(time))),
        ).alias(name)
        for name, agg, direction in agg_specs
    )
    return partitioned_df.join(carryover_df, partition_keys, "left").select(
        *df.columns, *merged_columns
    )


def as_of_join(
    df: DataFrame,
    facts_df: DataFrame,
    keys: Sequence[str],
    time: str,
    fact_time: str,
    *,
    forward: bool = False,
    within_hours: int | None = None,
) -> DataFrame:
    """Join each row to the latest fact with the same key at or before the row's ``time``.

    With ``forward``, match the earliest fact at or after that time. ``facts_df`` must have one row per
    key and ``fact_time``. Rows with no match within ``within_hours`` get nulls. The result also has
    ``RANGE_PARTITION_COLUMN``, which increases with the time and then with the other columns of ``df``.
    A subsequent window or aggregation by key and range partition needs no shuffle.
    """
    nearest_agg, direction = (
        (F.min, F.desc_nulls_first) if forward else (F.max, F.asc_nulls_first)
    )
    payload_columns = [
        name for name in facts_df.columns if name not in (*keys, fact_time)
    ]
    fact_events_df = facts_df.filter(all_not_null(*keys, fact_time)).select(
        *keys,
        F.col(fact_time).alias(time),
        F.struct(fact_time, *payload_columns).alias("_fact"),
    )
    # In scan order, a fact precedes all rows with the same timestamp, even if they span several partitions.
    side_order = F.isnotnull("_fact") if forward else F.isnull("_fact")
    tiebreakers = [name for name in df.columns if name not in (*keys, time)]
    events_df = _with_range_partition_id(
        union_all([df, fact_events_df]), [*keys, time, side_order, *tiebreakers]
    )

    # Carry into each partition the nearest fact from the partitions that precede it in scan order.
    carryover_df = (
        events_df.groupBy(*keys, RANGE_PARTITION_COLUMN)
        .agg(nearest_agg("_fact").alias("_fact"))
        .withColumn(
            "_fact",
            nearest_agg("_fact").over(_passed(keys, direction(RANGE_PARTITION_COLUMN))),
        )
        .filter(all_not_null("_fact"))
    )
    partition_window = Window.partitionBy(*keys, RANGE_PARTITION_COLUMN).orderBy(
        direction(time)
    )
    nearest_fact = F.when(
        all_not_null(time), nearest_agg("_fact").over(partition_window)
    )
    matched_df = (
        union_all([events_df, carryover_df])
        .withColumn("_match", nearest_fact)
        .filter(F.col("_fact").isNull())
    )
    if within_hours is not None:
        gap_hours = F.abs(hours_between(F.col("_match")[fact_time], F.col(time)))
        matched_df = matched_df.withColumn(
            "_match", F.when(gap_hours <= within_hours, F.col("_match"))
        )
    return matched_df.select(*df.columns, "_match.*", RANGE_PARTITION_COLUMN)


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    member: Column,
    figures: Mapping[str, MergeableAggregate],
    max_gap_hours: int | None = None,
) -> DataFrame:
    """Find each key's maximal runs of consecutive rows where ``member`` is true (gaps and islands).

    ``order`` starts with a timestamp and uniquely identifies a row within its key. With ``max_gap_hours``,
    a run also ends when the gap to the next row exceeds that limit. Returns the keys, ``first`` and ``last``
    (structs of the order columns at the run's ends) and the ``figures`` aggregated over the run's rows.
    """
    time_column = order[0]

    def continues_run(window: WindowSpec) -> Column:
        is_continuation = F.col("_member") & F.lag("_member").over(window)
        if max_gap_hours is not None:
            previous_end = F.lag(F.col("last")[time_column]).over(window)
            is_continuation &= F.col("first")[time_column] <= add_hours(
                previous_end, max_gap_hours
            )
        return F.coalesce(is_continuation, F.lit(False))

    def merge_segments(
        segments_df: DataFrame,
        group_column: str,
        starts_run: Column,
        window: WindowSpec,
    ) -> DataFrame:
        numbered_df = segments_df.withColumn(
            "_run", F.count_if(starts_run).over(window)
        )
        return numbered_df.groupBy(*keys, group_column, "_run", "_member").agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("_at_edge").alias("_at_edge"),
            *(agg.aggregate(F.col(name)).alias(name) for name, agg in figures.items()),
        )

    partition_window = Window.partitionBy(*keys, RANGE_PARTITION_COLUMN).orderBy(
        "first"
    )
    row_segments_df = df.select(
        *keys,
        F.struct(*order).alias("first"),
        F.struct(*order).alias("last"),
        F.coalesce(member, F.lit(False)).alias("_member"),
        *(agg.value.alias(name) for name, agg in figures.items()),
    )
    is_boundary = (
        F.lag("_member").over(partition_window).isNull()
        | F.lead("_member").over(partition_window).isNull()
    )
    partitioned_df = _with_range_partition_id(
        row_segments_df, [*keys, "first"]
    ).withColumn("_at_edge", is_boundary)
    segments_df = merge_segments(
        partitioned_df,
        RANGE_PARTITION_COLUMN,
        ~continues_run(partition_window),
        partition_window,
    )

    # Only the first and last segments of a range partition can extend or break a run across partitions.
    # Every other segment is already complete and gets its own window partition.
    segments_df = segments_df.filter(F.col("_member") | F.col("_at_edge")).withColumn(
        "_inner_piece", F.when(~F.col("_at_edge"), F.col("first"))
    )
    merge_window = Window.partitionBy(*keys, "_inner_piece").orderBy("first")
    is_same_partition = F.col(RANGE_PARTITION_COLUMN).eqNullSafe(
        F.lag(RANGE_PARTITION_COLUMN).over(merge_window)
    )
    runs_df = merge_segments(
        segments_df,
        "_inner_piece",
        is_same_partition | ~continues_run(merge_window),
        merge_window,
    )
    return runs_df.filter("_member").select(*keys, "first", "last", *figures)


def _with_range_partition_id(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order`` and add each row's partition ID as ``RANGE_PARTITION_COLUMN``.

    Range boundaries are sampled, so the result is materialized: every reader must see the same partitions.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(
            RANGE_PARTITION_COLUMN, F.spark_partition_id()
        )
    )


def _passed(partition_keys: Sequence[str], order: Column) -> WindowSpec:
    """Return a window over the rows that strictly precede the current row in ``order``."""
    return (
        Window.partitionBy(*partition_keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

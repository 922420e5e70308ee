"""Skew-aware operators match their naive equivalents and distribute hot keys across partitions."""

from __future__ import annotations

import random
import statistics
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from delaylake import schemas
from delaylake.operators import timeline
from delaylake.operators.analysis import vessel_activity
from delaylake.operators.frames import deduplicate_within_batches
from delaylake.operators.joins import lookup_join, count_rows_per_key, salted_join
from delaylake.operators.median import exact_median
from delaylake.operators.tracks import build_voyage_tracks
from tests.support import (
    assert_same_rows,
    ts,
    get_executed_plan,
    create_df,
    collect_sorted_rows,
    settings,
)

EVENT_SCHEMA = {"key": "string", "time": "timestamp_ntz", "value": "bigint"}
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def many_sections(spark):
    with settings(spark, LARGE_TABLE_CONF):
        yield


def generate_events(seed: int, count: int = 400) -> list[tuple]:
    """Generate sorted events, unique by (key, time), with several in most hours and none in others."""
    rng = random.Random(seed)
    offsets = [
        timedelta(minutes=minute)
        for minute in range(0, 2400, 5)
        if minute // 60 % 7 < 4
    ]
    key_times = {
        (rng.choice("aab"), ts("2025-03-09") + rng.choice(offsets))
        for _ in range(count)
    }
    return [
        (key, time, rng.choice([None, 0, 1, 2, 3, 4, 5, 6]))
        for key, time in sorted(key_times)
    ]


def create_skewed_df(spark, num_rows: int):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(num_rows, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id").alias("payload")
    )


def test_running_aggregates_match_brute_force(spark, many_sections):
    rows = generate_events(1)
    result = timeline.with_running_aggregates(
        create_df(spark, EVENT_SCHEMA, rows),
        ["key"],
        "time",
        before={
            "sum": timeline.total(F.col("value")),
            "previous": timeline.max_aggregate(F.col("time")),
        },
        after={"next": timeline.min_aggregate(F.col("time"))},
    )
    expected = [
        (
            key,
            time,
            value,
            sum(v or 0 for k, t, v in rows if k == key and t < time),
            max((t for k, t, _ in rows if k == key and t < time), default=None),
            min((t for k, t, _ in rows if k == key and t > time), default=None),
        )
        for key, time, value in rows
    ]
    assert collect_sorted_rows(result) == expected


@pytest.mark.parametrize(("forward", "within_hours"), [(False, 1), (True, None)])
def test_as_of_join_matches_brute_force(spark, many_sections, forward, within_hours):
    probes = [(key, time) for key, time, _ in generate_events(2)] * 2 + [
        ("a", None),
        (None, ts("2025-03-10")),
    ]
    facts = generate_events(3, count=40)

    def find_nearest_fact(key, time):
        facts_by_gap = {
            (t - time if forward else time - t): (t, v)
            for k, t, v in facts
            if k == key and time
        }
        valid_gaps = [
            gap
            for gap in facts_by_gap
            if timedelta(0) <= gap <= timedelta(hours=within_hours or 999)
        ]
        return facts_by_gap[min(valid_gaps)] if valid_gaps else (None, None)

    result = timeline.as_of_join(
        create_df(spark, {"key": "string", "asked": "timestamp_ntz"}, probes),
        create_df(
            spark, EVENT_SCHEMA, [*facts, ("a", None, 1), (None, ts("2025-03-10"), 1)]
        ),
        ["key"],
        "asked",
        "time",
        forward=forward,
        within_hours=within_hours,
    )
    schema = {"key": "string", "asked": "timestamp_ntz"} | EVENT_SCHEMA
    assert_same_rows(
        result,
        create_df(
            spark, schema, [(*probe, *find_nearest_fact(*probe)) for probe in probes]
        ),
    )


@pytest.mark.parametrize("max_gap_hours", [None, 3])
def test_consecutive_runs_are_merged_across_partitions(
    spark, many_sections, max_gap_hours
):
    rows = generate_events(4)
    expected_runs = []
    for (key, is_member), group in groupby(rows, lambda row: (row[0], bool(row[2]))):
        previous_time = None
        for _, time, value in group if is_member else ():
            if previous_time is None or time - previous_time > timedelta(
                hours=max_gap_hours or 999
            ):
                expected_runs.append([key, time, time, 0])
            expected_runs[-1][2:] = time, expected_runs[-1][3] + value
            previous_time = time

    aggregates = {"sum": timeline.total(F.col("value"))}
    runs_df = timeline.find_consecutive_runs(
        create_df(spark, EVENT_SCHEMA, rows),
        ["key"],
        ["time"],
        F.col("value") > 0,
        aggregates,
        max_gap_hours,
    )
    actual_df = runs_df.select(
        "key", F.col("first.time").alias("start"), "last.time", "sum"
    )
    assert collect_sorted_rows(actual_df) == [tuple(run) for run in expected_runs]


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_distributes_and_matches_rows_with_same_timestamp(
    spark, many_sections, forward
):
    epoch = ts("1970-01-01")
    one_second = timedelta(seconds=1)
    events_df = create_df(spark, EVENT_SCHEMA, [("a", epoch, i) for i in range(900)])
    facts = [("a", epoch + step * one_second, step) for step in (-1, 0, 1)]
    facts = create_df(
        spark, {"key": "string", "seen": "timestamp_ntz", "step": "int"}, facts
    )
    joined_df = timeline.as_of_join(
        events_df, facts, ["key"], "time", "seen", forward=forward
    )
    assert collect_sorted_rows(joined_df, "value", "step") == [
        (i, 0) for i in range(900)
    ]
    assert (
        max(
            count
            for _, count in collect_sorted_rows(
                joined_df.groupBy(timeline.RANGE_PARTITION_COLUMN).count()
            )
        )
        < 90
    )


def test_consecutive_runs_with_same_timestamp_are_merged(spark, many_sections):
    events_df = create_df(
        spark, EVENT_SCHEMA, [("a", ts("1970-01-01"), i) for i in range(900)]
    )
    aggregates = {"rows": timeline.total(F.lit(1))}
    runs_df = timeline.find_consecutive_runs(
        events_df, ["key"], ["time", "value"], F.col("value") % 300 > 0, aggregates
    )
    assert collect_sorted_rows(runs_df.select("first.value", "rows")) == [
        (1, 299),
        (301, 299),
        (601, 299),
    ]


def test_voyage_track_breaks_timestamp_ties_by_latitude(spark, many_sections):
    def summarize_track(latitudes):
        base_position = {
            "vessel_mmsi": "1",
            "position_ts": ts("1970-01-01"),
            "longitude": 0.0,
        }
        positions_df = create_df(
            spark,
            schemas.POSITION,
            [base_position | {"latitude": latitude} for latitude in latitudes],
        )
        return collect_sorted_rows(
            build_voyage_tracks(positions_df, voyage_df), "fixes", "distance_nm"
        )

    voyage_df = spark.sql(
        """SELECT 'V1' AS voyage_id, '1' AS vessel_mmsi, 0 AS delay_hours,
                  TIMESTAMP_NTZ '2025-03-01' AS estimated_arrival, TIMESTAMP_NTZ '2025-03-01' AS actual_arrival"""
    )
    [(_, direct_nm)] = summarize_track([0.0, 60.0])
    assert summarize_track(
        random.Random(6).sample([step / 10 for step in range(601)], 601)
    ) == [(601, pytest.approx(direct_nm))]


def test_timeline_operators_return_no_rows_for_empty_input(spark):
    empty_df = create_df(spark, EVENT_SCHEMA, [])
    aggregates = {"sum": timeline.total(F.col("value"))}
    assert timeline.with_running_aggregates(
        empty_df, ["key"], "time", before=aggregates
    ).isEmpty()
    assert timeline.as_of_join(
        empty_df, empty_df.toDF("key", "seen", "fact"), ["key"], "time", "seen"
    ).isEmpty()
    assert timeline.find_consecutive_runs(
        empty_df, ["key"], ["time"], F.lit(True), aggregates
    ).isEmpty()


def test_bucketed_median_is_exact(spark):
    rng = random.Random(5)
    groups = {
        "one": [7],
        "far apart": [-(10**15), 10**15 + 1],
        "tied": [3, 3, 3, 9],
        "split tie": [3, 3, 9, 9],
        "one band": [10**9 + rng.randrange(1000) for _ in range(200)],
        "spread": [rng.randrange(-500, 500) for _ in range(201)],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    histogram_df = (
        create_df(spark, {"key": "string", "value": "bigint"}, rows)
        .groupBy("key", "value")
        .count()
    )
    medians = dict(
        collect_sorted_rows(exact_median(histogram_df, ["key"], "value", "count"))
    )
    assert medians == {key: statistics.median(values) for key, values in groups.items()}


def test_lookup_join_on_aggregate_splits_skewed_partition(spark):
    skewed_df = create_skewed_df(spark, 60_000)
    counts_df = skewed_df.groupBy("key").count()
    small_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, LARGE_TABLE_CONF | small_thresholds):
        assert "skew=true" not in get_executed_plan(
            skewed_df.join(counts_df, "key", "left")
        )
        assert "skew=true" in get_executed_plan(
            lookup_join(skewed_df, counts_df, "key")
        )


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
@pytest.mark.parametrize("hot_rows", ["different", "equal"])
def test_salted_join_matches_plain_join_and_balances_partitions(
    spark, hot_rows, broadcast_bytes
):
    left = create_skewed_df(spark, 900).unionByName(
        spark.sql("SELECT NULL AS key, 1 AS payload")
    )
    if hot_rows == "equal":
        left = left.withColumn("payload", F.col("key"))
    right = create_skewed_df(spark, 90).withColumnRenamed("payload", "partner")
    key_counts_df = count_rows_per_key(left, right, ["key"])
    assert collect_sorted_rows(key_counts_df)[:3] == [
        (None, 1, 0),
        (0, 300, 30),
        (1, 1, 1),
    ]
    with settings(
        spark,
        LARGE_TABLE_CONF | {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes},
    ):
        joined_df = salted_join(
            left, right, ["key"], key_counts_df, "left", pairs_per_task=(300, 300)
        )
        assert_same_rows(joined_df, left.join(right, "key", "left"))
        partition_sizes = [
            count
            for _, count in collect_sorted_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]
        assert "Sort [xxhash64" in get_executed_plan(joined_df)
    assert max(partition_sizes) < sum(partition_sizes) / 5


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_balances_right_side_skew(spark, how):
    left = create_df(
        spark,
        {"key": "bigint", "name": "string"},
        [(0, "hot"), (1, "plain"), (3, "alone"), (None, "none")],
    )
    right = create_skewed_df(spark, 9_000).withColumn(
        "key", F.when(F.col("key") < 4_000, F.col("key"))
    )
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = salted_join(
            left,
            right,
            ["key"],
            count_rows_per_key(left, right, ["key"]),
            how,
            pairs_per_task=(100, 100),
        )
        assert_same_rows(joined_df, left.join(right, "key", how))
        partition_sizes = [
            count
            for _, count in collect_sorted_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_salted_left_join_adds_no_unmatched_row_for_empty_salt_bucket(spark):
    left = spark.sql("SELECT 0L AS key")
    right = spark.range(12).withColumn("key", F.lit(0).cast("long"))
    joined_df = salted_join(
        left,
        right,
        ["key"],
        count_rows_per_key(left, right, ["key"]),
        "left",
        pairs_per_task=(1, 1),
    )
    assert collect_sorted_rows(joined_df) == [(0, i) for i in range(12)]


def test_vessel_name_aggregation_does_not_sort_raw_positions(spark):
    positions_df = create_df(
        spark,
        schemas.POSITION,
        [{"vessel_mmsi": "1", "vessel_name": name} for name in "ABA"],
    )
    plan = get_executed_plan(
        vessel_activity(positions_df).select("vessel_mmsi", "vessel_name")
    )
    assert plan.rindex("HashAggregate") > plan.rindex("Sort")


def test_duplicates_are_removed_within_each_partition(spark):
    keys_df = create_skewed_df(spark, 900).select(
        "key", F.lit(None).cast("string").alias("unknown")
    )
    deduplicated_df = deduplicate_within_batches(keys_df)
    assert_same_rows(deduplicated_df.distinct(), keys_df.distinct())
    assert deduplicated_df.filter("key = 0").count() == 8

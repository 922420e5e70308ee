"""Tests for incremental stream processing and recovery after crashes and rebuilds. All rows are synthetic."""

from __future__ import annotations

import json
import threading
from datetime import timedelta
from itertools import count
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from delaylake import schemas
from delaylake.operators.enrichment import cue_term_enricher
from delaylake.plans import gold
from delaylake.plans.bronze import import_raw_tables, load_landing
from delaylake.plans.silver import SCHEDULES_STEP, rebuild_typed_table, search_notices
from delaylake.queries.replays import task_graph_refresh
from delaylake.sources.datasets import Archive, LakeDataset
from delaylake.storage import tables
from delaylake.streaming import alerts, analysis, latest, routes, silver, task_chain
from delaylake.streaming.batches import TRIGGER_ONCE, follow, run_until_stopped
from tests.awkward import TERMS
from tests.support import (
    assert_same_rows,
    ts,
    failing_write,
    create_df,
    collect_sorted_rows,
    run_reference_sql,
    write_archive,
    write_files,
)

BASE_TIME = ts("2025-03-09")


def at_hour(hours: float):
    return BASE_TIME + timedelta(hours=hours)


@pytest.fixture
def add(spark):
    """Return a function that appends rows, given as dicts or tuples, to a lake table."""
    label_counter = count()
    return lambda table, *rows: table.append(
        create_df(spark, table.schema, rows), f"rows-{next(label_counter)}"
    )


@pytest.fixture
def enrich(spark):
    return cue_term_enricher(create_df(spark, schemas.LOOKUPS["delay_terms"], TERMS))


def crash_then_resume(table, run_stream) -> None:
    with failing_write(table), pytest.raises(StreamingQueryException):
        run_stream()
    run_stream()


@pytest.mark.parametrize("apart", [0, 1], ids=["same load time", "distinct load times"])
def test_stream_resumes_after_rebuild_without_losing_or_duplicating_rows(
    lake, add, apart
):
    def append_schedule(number: int) -> None:
        add(
            lake.bronze.raw["vessel_schedules"],
            {"voyage_id": f"V{number}", "loaded_at": at_hour(number * apart)},
        )

    append_schedule(1)
    silver.process_available(silver.schedules(lake))
    append_schedule(2)
    rebuild_typed_table(SCHEDULES_STEP, LakeDataset(lake), lake)
    append_schedule(3)
    crash_then_resume(
        lake.silver.schedules, lambda: silver.process_available(silver.schedules(lake))
    )
    labels = lake.silver.schedules.labels()
    silver.process_available(silver.schedules(lake))
    assert collect_sorted_rows(lake.silver.schedules.read(), "voyage_id") == [
        ("V1",),
        ("V2",),
        ("V3",),
    ]
    assert lake.silver.schedules.labels() == labels


def test_backlog_is_processed_in_bounded_batches_in_write_order(
    spark, lake, add, monkeypatch
):
    monkeypatch.setattr(tables, "RECEIPTS_PER_BATCH", 2)
    monkeypatch.setattr(tables, "BYTES_PER_RECEIPT", 8_000)
    table, batches = lake.silver.weather, []
    for voyage_id in "cba":
        add(table, {"voyage_id": voyage_id})
    bulk_rows = [(f"large-{i:02d}",) for i in range(24)]
    table.append(
        create_df(
            spark, table.schema, [{"voyage_id": bulk_id} for (bulk_id,) in bulk_rows]
        ).repartition(24),
        "large",
    )
    checkpoint = lake.state.checkpoint("backlog")
    follow(
        [table],
        lambda batch: batches.append(collect_sorted_rows(batch.rows, "voyage_id")),
        checkpoint,
        TRIGGER_ONCE,
    ).awaitTermination()
    assert (
        batches[0] == [("b",), ("c",)] and batches[1][0] == ("a",) and len(batches) > 3
    )
    assert sorted(sum(batches, [])) == [("a",), ("b",), ("c",), *bulk_rows]


def test_retried_append_reaches_stream_after_commit_marker_failure(spark, lake):
    table = lake.bronze.raw["vessel_schedules"]
    df = create_df(spark, table.schema, [{"voyage_id": "V1"}])
    with mock.patch.object(
        tables, "_leave_receipts", side_effect=OSError
    ), pytest.raises(OSError):
        table.append(df, "one")
    table.append(df, "one")
    silver.process_available(silver.schedules(lake))
    assert collect_sorted_rows(lake.silver.schedules.read(), "voyage_id") == [("V1",)]


class StopAfter(threading.Event):
    """Stop event that runs one action per wait() instead of blocking, and sets itself if none remain."""

    def __init__(self, *actions) -> None:
        super().__init__()
        self.actions, self.pauses = list(actions), []

    def wait(self, timeout=None) -> bool:
        self.pauses.append(timedelta(seconds=timeout))
        (self.actions.pop(0) if self.actions else self.set)()
        return self.is_set()


@pytest.mark.parametrize("loop", [analysis.keep_fresh, task_chain.run_cycles])
def test_refresh_loops_propagate_all_loaded_feeds_to_analysis_and_search(
    lake, enrich, tmp_path, loop
):
    files = {
        "ais/a.json": '{"vessel_mmsi": "1", "vessel_name": "Alba"}',
        "weather/w.json": '{"voyage_id": "V1", "wave_height_m": 4}',
        "schedules/s.csv": "header\nV1,1,O,P,2025-03-01 08:00:00,2025-03-01 14:00:00",
        "port_notices/n.json": '{"doc_id": "N1", "port_code": "P", "doc_text": "Dense fog."}',
    }
    stop_event = StopAfter(
        lambda: load_landing(lake, write_files(tmp_path / "landing", files))
    )
    loop(lake, enrich, stop_event, timedelta(minutes=10))
    analysis_rows = collect_sorted_rows(
        lake.gold.analysis.read(),
        "vessel_name",
        "delay_hours",
        "max_wave_height",
        "delay_category",
    )
    assert analysis_rows == [("Alba", 6, 4.0, "weather")]
    assert collect_sorted_rows(search_notices(lake, "fog"), "doc_id") == [("N1",)]
    assert len(stop_event.pauses) == 2 and all(
        timedelta(0) < pause < timedelta(minutes=10) for pause in stop_event.pauses
    )


def test_stream_with_trigger_interval_keeps_running(lake, add):
    query = silver.schedules(lake).start(timedelta(milliseconds=100))
    try:
        for voyage_id in ("V1", "V2"):
            add(lake.bronze.raw["vessel_schedules"], {"voyage_id": voyage_id})
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert lake.silver.schedules.read().count() == 2


def test_refresh_rewrites_only_affected_voyages_and_recovers_from_crash(lake, add):
    def make_schedule(voyage_id, vessel_mmsi=None, port=None):
        return {
            "voyage_id": voyage_id,
            "vessel_mmsi": vessel_mmsi,
            "destination_port": port,
        }

    unaffected_row = make_schedule("untouched", "same", "quiet")
    null_key_rows = [make_schedule(None, port="noisy"), make_schedule(None)]
    add(
        lake.silver.schedules,
        unaffected_row,
        *null_key_rows,
        make_schedule("renamed", "other"),
        make_schedule("windy"),
    )
    add(
        lake.silver.positions,
        *({"vessel_mmsi": mmsi, "vessel_name": "B"} for mmsi in ("same", "other")),
    )
    add(lake.silver.weather, {"voyage_id": "windy", "wind_speed_knots": 10.0})
    analysis.update_analysis(lake)
    rows_before = collect_sorted_rows(lake.gold.analysis.read())

    add(lake.silver.positions, {"vessel_mmsi": "same", "vessel_name": "A"})
    add(lake.silver.positions, {"vessel_mmsi": "other", "vessel_name": "C"})
    add(lake.silver.weather, {"voyage_id": "windy", "wind_speed_knots": 40.0})
    add(lake.silver.notices, *[{"port_code": "noisy", "delay_category": "strike"}] * 2)
    with failing_write(lake.gold.analysis), pytest.raises(StreamingQueryException):
        analysis.update_analysis(lake)
    assert collect_sorted_rows(lake.gold.analysis.read()) == rows_before

    analysis.update_analysis(lake)
    assert_same_rows(
        lake.gold.analysis.read(), gold.build_delay_analysis(LakeDataset(lake))
    )
    rewritten_df = lake.gold.analysis.read_label(
        lake.gold.analysis.revisions.labels()[-1]
    )
    assert collect_sorted_rows(rewritten_df, "voyage_id") == [(None,)] * 3 + [
        ("renamed",),
        ("windy",),
    ]

    lake.silver.weather.replace(
        lake.silver.weather.read().where("wind_speed_knots > 20")
    )
    analysis.update_analysis(lake)
    assert_same_rows(
        lake.gold.analysis.read(), gold.build_delay_analysis(LakeDataset(lake))
    )


def test_failed_task_is_retried_in_next_cycle(spark, lake, add, enrich, tmp_path):
    payload = json.dumps({"vessel_mmsi": "1", "vessel_name": "Alba"})
    add(
        lake.silver.schedules,
        {"voyage_id": "V1", "vessel_mmsi": "1", "destination_port": "P"},
    )
    add(lake.bronze.raw["port_notices"], {"port_code": "P", "doc_text": "Fog."})
    task_chain.run_cycle(lake, enrich)
    assert (
        collect_sorted_rows(lake.state.task_log.read(), "ran", "target_rows")
        == [(False, 0)] * 3
    )

    archive = Archive(
        spark, write_archive(tmp_path / "archive", ais_positions=[(payload, BASE_TIME)])
    )
    import_raw_tables(archive, lake, ["ais_positions"])
    crash_then_resume(lake.silver.notices, lambda: task_chain.run_cycle(lake, enrich))
    assert collect_sorted_rows(
        lake.gold.analysis.read(), "vessel_name", "delay_category"
    ) == [("Alba", "weather")]
    assert collect_sorted_rows(
        lake.state.task_log.read().where("cycle = 2").drop("cycle")
    ) == [
        ("enrich", True, 1, 1),
        ("flatten", True, 1, 1),
        ("refresh", True, 0, 1),
    ]

    with mock.patch.multiple(tables.Table, read=None, read_label=None):
        task_chain.run_cycle(lake, enrich)
    assert (
        collect_sorted_rows(
            lake.state.task_log.read().where("cycle = 3"), "ran", "target_rows"
        )
        == [(False, 1)] * 3
    )


def test_task_log_counts_each_row_exactly_once(spark, data_root):
    sample_path = data_root / "sf0.001"
    positions_pdf, notices_pdf, schedules_pdf = (
        run_reference_sql(name, sample_path).to_pandas()
        for name in ("typed_positions", "categorised_notices", "typed_schedules")
    )
    expected = []
    processed_counts = {"flatten": 0, "enrich": 0}
    for cycle, cutoff in enumerate(
        ["2025-04-01", "2025-05-01", "2100-01-01", "2100-01-01"], start=1
    ):
        notices_per_port = notices_pdf.port_code[
            notices_pdf.loaded_at < cutoff
        ].value_counts()
        analysis_row_count = (
            schedules_pdf.destination_port.map(notices_per_port).fillna(1).sum()
        )
        expected.append((cycle, "refresh", cycle < 4, 0, analysis_row_count))
        for task, feed_pdf in (("flatten", positions_pdf), ("enrich", notices_pdf)):
            total = (feed_pdf.loaded_at < cutoff).sum()
            expected.append(
                (
                    cycle,
                    task,
                    total > processed_counts[task],
                    total - processed_counts[task],
                    total,
                )
            )
            processed_counts[task] = total
    assert collect_sorted_rows(task_graph_refresh(spark, str(sample_path))) == sorted(
        expected
    )


def test_run_until_stopped_exits_on_event_and_derives_pause_from_step_duration():
    stop_event, durations = threading.Event(), []

    def compute_pause(duration: timedelta) -> timedelta:
        durations.append(duration)
        if len(durations) == 3:
            stop_event.set()
        return -duration

    run_until_stopped(lambda: None, compute_pause, stop_event)
    assert len(durations) == 3


@pytest.mark.parametrize("table", ["route_delays", "counted_voyages"])
def test_corrected_voyage_is_retracted_exactly_once(lake, add, table):
    def append_schedule(port: str, delay_hours: int, load_hour: int) -> None:
        row = {
            "voyage_id": "V1",
            "origin_port": "O",
            "destination_port": port,
            "delay_hours": delay_hours,
        }
        add(lake.silver.schedules, row | {"loaded_at": at_hour(load_hour)})

    def run_stream() -> None:
        routes.track_route_delays(lake, TRIGGER_ONCE).awaitTermination()

    append_schedule("A", 5, load_hour=1)
    run_stream()
    append_schedule("B", -2, load_hour=3)
    crash_then_resume((lake.gold.tables | lake.state.tables)[table], run_stream)
    append_schedule("C", 9, load_hour=2)
    run_stream()
    assert collect_sorted_rows(routes.route_delays(lake)) == [("O", "B", 1, 1, 0, -2.0)]


def test_aggregate_state_survives_crash_between_write_and_checkpoint(
    lake, add, monkeypatch
):
    def run_stream() -> None:
        latest.track_voyage_weather(
            lake, lake.silver.weather.read_stream(), TRIGGER_ONCE
        ).awaitTermination()

    def append_observation(hour: int, wind_speed: float, condition: str) -> None:
        add(
            lake.silver.weather,
            ("V1", at_hour(hour), wind_speed, None, condition, BASE_TIME),
        )

    table = lake.gold.voyage_weather
    original_upsert = table.upsert

    def upsert_then_crash(df, label) -> None:
        original_upsert(df, label)
        raise OSError("crash made up for the test")

    append_observation(2, 10.0, "calm")
    run_stream()
    append_observation(3, 20.0, "rough")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(table, "upsert", upsert_then_crash)
        run_stream()
    append_observation(1, 60.0, "storm")
    run_stream()
    assert collect_sorted_rows(table.read()) == [
        ("V1", 3, 30.0, None, at_hour(3), "rough")
    ]


def test_hourly_counts_accept_reports_one_day_late_then_evict_state(lake, add):
    def process_reports(*reports: tuple) -> int:
        rows = [
            {
                "vessel_mmsi": mmsi,
                "position_ts": at_hour(event_hour),
                "loaded_at": at_hour(load_hour),
            }
            for mmsi, event_hour, load_hour in reports
        ]
        add(lake.silver.positions, *rows)
        query = latest.track_hourly_traffic(lake, lake.silver.positions, TRIGGER_ONCE)
        query.awaitTermination()
        return sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    process_reports(("A", 2.5, 2.5), ("A", 26.5, 26.5), ("future", 9000, 26.5))
    process_reports(("A", 2.5, 26.5), ("B", 2.5, 26.5), ("too late", 2.4, 26.5))
    state_row_count = process_reports(("A", 100, 100))
    expected = [(at_hour(2), 2, 2, 0), (at_hour(26), 1, 1, 0), (at_hour(100), 1, 1, 0)]
    assert collect_sorted_rows(lake.gold.hourly_traffic.read()) == expected
    assert collect_sorted_rows(
        lake.silver.uncounted_positions.read(), "vessel_mmsi"
    ) == [("future",), ("too late",)]
    assert state_row_count == 3

    # When a load arrives days out of order, its new report is counted and its duplicate is ignored.
    assert process_reports(("C", 2.7, 3), ("A", 2.5, 3)) == 3
    assert collect_sorted_rows(lake.gold.hourly_traffic.read()) == [
        (at_hour(2), 3, 3, 0),
        *expected[1:],
    ]


@pytest.mark.parametrize("table", ["voyage_alerts", "due_voyages"])
def test_alert_is_emitted_once_regardless_of_arrival_order(lake, add, table):
    def append_notice(port: str) -> None:
        row = {
            "doc_id": port,
            "port_code": port,
            "issued_at": BASE_TIME,
            "delay_category": "strike",
        }
        add(lake.silver.notices, row)

    def append_schedule(port: str, hour: int) -> None:
        row = {
            "voyage_id": "V",
            "destination_port": port,
            "estimated_arrival": at_hour(hour),
        }
        add(lake.silver.schedules, row)

    def run_stream() -> None:
        alerts.start_voyage_alerts(lake, TRIGGER_ONCE).awaitTermination()

    append_notice("notice first")
    append_schedule("voyage first", 0)
    run_stream()
    append_notice("voyage first")
    append_schedule("notice first", 72)
    crash_then_resume((lake.gold.tables | lake.state.tables)[table], run_stream)
    append_schedule("notice first", 71)
    run_stream()
    assert collect_sorted_rows(lake.gold.voyage_alerts.read(), "doc_id") == [
        ("notice first",),
        ("voyage first",),
    ]

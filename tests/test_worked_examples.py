"""Small test cases with hand-calculated expected results. All rows are synthetic."""

from __future__ import annotations

import json
from datetime import date, timedelta

import pytest

from delaylake.plans.bronze import import_lookups, import_raw_tables
from delaylake.plans.silver import rebuild_all
from delaylake.queries import delays, notices, ports, predictions
from delaylake.sources.datasets import Archive, LakeDataset
from tests.support import ts, get_executed_plan, collect_sorted_rows, write_archive


def at_hour(offset: float | None):
    return None if offset is None else ts("2025-03-10") + timedelta(hours=offset)


def make_schedule_row(
    voyage_id, port="P", due=0, arrived=None, loaded=0, origin="O", vessel="1"
):
    return (
        voyage_id,
        vessel,
        origin,
        port,
        at_hour(due),
        at_hour(arrived),
        at_hour(loaded),
    )


def make_notice_row(port, issued=0, loaded=0, text=None, doc_id=None):
    return doc_id, port, text, at_hour(issued), at_hour(loaded)


def make_payload_row(loaded=0, **fields):
    return json.dumps(fields, default=str), at_hour(loaded)


@pytest.fixture
def answer(spark, tmp_path):
    return lambda query, *args, **tables: query(
        spark, write_archive(tmp_path / "archive", **tables), *args
    )


def test_delayed_voyages_are_sorted_by_descending_risk(answer):
    rows = [
        make_schedule_row(f"V{delay}", arrived=delay) for delay in (12, -3, 48, 0, 24)
    ]
    ranked_rows = answer(delays.delayed_voyages_ranked, vessel_schedules=rows).collect()
    risk_scores = [(row.voyage_id, row.predicted_risk_score) for row in ranked_rows]
    assert risk_scores == [("V48", 0.5), ("V24", 0.25), ("V12", 0.125)]


def test_overdue_queue_counts_voyages_due_but_not_arrived(answer):
    rows = [
        make_schedule_row("A", due=0, arrived=10),
        make_schedule_row("B", due=5, arrived=20),
        make_schedule_row("C", due=5, arrived=None),
        make_schedule_row("D", due=10, arrived=11),
        make_schedule_row("E", "elsewhere", due=6, arrived=30),
    ]
    queue_df = answer(ports.port_overdue_queue, vessel_schedules=rows)
    assert collect_sorted_rows(
        queue_df, "voyage_id", "overdue_voyages", "oldest_due_at"
    ) == [
        ("A", 0, None),
        ("B", 1, at_hour(0)),
        ("C", 2, at_hour(0)),
        ("D", 1, at_hour(5)),
        ("E", 0, None),
    ]


def test_point_in_time_features_use_only_events_before_cutoff(answer):
    features_df = answer(
        predictions.point_in_time_features,
        vessel_schedules=[
            make_schedule_row("known", due=190, arrived=196),
            make_schedule_row("at the cutoff", due=100, arrived=200),
            make_schedule_row("V", due=248, arrived=247),
        ],
        weather_reports=[
            make_payload_row(
                voyage_id="V",
                observed_at=at_hour(199),
                wind_speed_knots=25,
                wave_height_m=5,
            ),
            make_payload_row(
                voyage_id="V",
                observed_at=at_hour(200),
                wind_speed_knots=90,
                wave_height_m=9,
            ),
        ],
        port_notices=[
            make_notice_row("P", issued) for issued in (31, 32, 199, 199, 200)
        ],
    )
    assert collect_sorted_rows(features_df.filter("voyage_id = 'V'")) == [
        ("V", at_hour(200), 6.0, 0.5, 3, -1, 0)
    ]


def test_leave_one_out_route_average_excludes_current_voyage(answer):
    rows = [
        make_schedule_row("A", arrived=10),
        make_schedule_row("B", arrived=-2),
        make_schedule_row("C", arrived=4),
        make_schedule_row("open"),
    ]
    training_df = answer(
        predictions.training_data_leave_one_out,
        vessel_schedules=[*rows, make_schedule_row("alone", origin=None, arrived=1)],
        port_notices=[make_notice_row("P")] * 2,
    )
    assert collect_sorted_rows(training_df) == [
        ("A", 1, 0, 2, 1),
        ("B", 7, 0, 2, 0),
        ("C", 4, 0, 2, 1),
        ("alone", 0, 0, 2, 1),
    ]


def test_gold_refresh_reports_new_voyages_and_risk_or_row_count_changes(answer):
    rows = [
        make_schedule_row("same", "quiet"),
        make_schedule_row("riskier", "P"),
        make_schedule_row("capped", "P", arrived=96),
    ]
    changes_df = answer(
        delays.gold_refresh_changes,
        at_hour(5),
        vessel_schedules=[
            *rows,
            make_schedule_row("new", "quiet", arrived=48, loaded=5),
        ],
        port_notices=[make_notice_row("P", loaded=9)] * 2,
    )
    assert collect_sorted_rows(changes_df) == [
        ("capped", "rows", 1, 2, 1.0, 1.0),
        ("new", "new", 0, 1, None, 0.5),
        ("riskier", "risk", 1, 2, 0.0, pytest.approx(0.02)),
    ]


def test_destinations_resolve_by_code_before_name(answer):
    directory_entries = [
        ("NOOSL", "Oslo"),
        ("OSLO", "Other"),
        ("ESAGP", "Málaga"),
        ("A1", "Twin"),
        ("A2", "twin"),
    ]
    raw_destinations = [" noosl ", "Oslo", "MÁLAGA", "Malaga", "Twin", None]
    resolved_df = answer(
        ports.voyage_port_codes,
        port_directory=[(*entry, None, None) for entry in directory_entries],
        vessel_schedules=[
            make_schedule_row(f"V{i}", port) for i, port in enumerate(raw_destinations)
        ],
        port_notices=[make_notice_row("NOOSL"), make_notice_row("noosl ")],
    )
    assert collect_sorted_rows(
        resolved_df, "voyage_id", "port_code", "matched_by", "port_queue_depth"
    ) == [
        ("V0", "NOOSL", "code", 2),
        ("V1", "OSLO", "code", 0),
        ("V2", "ESAGP", "name", 0),
        ("V3", None, "none", None),
        ("V4", None, "ambiguous", None),
        ("V5", None, "none", None),
    ]


def test_eta_history_creates_version_for_each_change(answer):
    updates = [
        (1, 50, None),
        (2, 50, None),
        (3, 51, None),
        (3, 53.5, None),
        (4, 50, None),
        (5, 50, 60),
    ]
    rows = [
        make_schedule_row("V", due=due, arrived=arrived, loaded=loaded)
        for loaded, due, arrived in updates
    ]
    assert collect_sorted_rows(
        answer(delays.schedule_eta_history, vessel_schedules=rows)
    ) == [
        ("V", 1, at_hour(50), None, at_hour(1), at_hour(3), None),
        ("V", 2, at_hour(53.5), None, at_hour(3), at_hour(4), 3),
        ("V", 3, at_hour(50), None, at_hour(4), at_hour(5), -3),
        ("V", 4, at_hour(50), at_hour(60), at_hour(5), None, 0),
    ]


def test_anchored_vessels_are_assigned_to_nearest_port_within_ten_nautical_miles(
    answer,
):
    def make_position_row(vessel, longitude, status=" At Anchor"):
        return make_payload_row(
            vessel_mmsi=vessel,
            latitude=0,
            longitude=longitude,
            position_ts=at_hour(1),
            nav_status=status,
        )

    # On the equator, a tenth of a degree is six nautical miles.
    anchored_df = answer(
        ports.port_anchored_vessels,
        port_directory=[
            ("DATE", None, 0.0, 179.95),
            ("EAST", None, 0.0, 10.2),
            ("WEST", None, 0.0, 10.0),
        ],
        ais_positions=[
            *[make_position_row("1", -179.95)] * 2,
            make_position_row("2", 10.09),
            make_position_row("3", 9.85),
            make_position_row("4", 9.8),
            make_position_row("5", 10.2, "moored"),
        ],
    )
    assert collect_sorted_rows(anchored_df) == [
        ("DATE", date(2025, 3, 10), 1, 2),
        ("WEST", date(2025, 3, 10), 2, 2),
    ]


def test_search_quality_metrics_ignore_unjudged_hits(answer):
    texts = {
        "unjudged": "fog",
        "wrong": "fog at",
        "right": "fog at dawn",
        "unrelated": "cranes",
    }
    report_df = answer(
        notices.search_quality_report,
        delay_terms=[("fog", "weather")],
        saved_searches=[(1, "FOG", None), (2, "dawn", None)],
        port_notices=[
            make_notice_row("P", text=text, doc_id=doc_id)
            for doc_id, text in texts.items()
        ],
        notice_labels=[
            ("wrong", "strike"),
            ("right", "weather"),
            ("right", "weather"),
            ("unjudged", "unclear"),
        ],
    )
    assert collect_sorted_rows(report_df) == [
        (1, "rare_words", "weather", 3, 2, 1, 0.5, 0.5),
        (1, "text", "weather", 3, 2, 1, 0.5, 0.5),
        (1, "vector", "weather", 0, 0, 0, None, None),
    ]


def test_voyage_lookup_pushes_down_key_filters_and_matches_json_variants(
    spark, lake, tmp_path
):
    escaped_row = (
        f'{{"vessel_mmsi": "4\\u0032", "position_ts": "{at_hour(2)}"}}',
        at_hour(0),
    )
    archive_path = write_archive(
        tmp_path / "archive",
        vessel_schedules=[make_schedule_row("V7", arrived=5, vessel="42")],
        ais_positions=[
            escaped_row,
            *(
                make_payload_row(vessel_mmsi=vessel, position_ts=at_hour(1))
                for vessel in (42, "420", "9")
            ),
        ],
        weather_reports=[
            make_payload_row(voyage_id=voyage_id) for voyage_id in ("V7", "V8")
        ],
        port_notices=[make_notice_row("P"), make_notice_row("Q")],
    )
    import_raw_tables(Archive(spark, archive_path), lake)
    import_lookups(Archive(spark, archive_path), lake, ["delay_terms"])
    rebuild_all(LakeDataset(lake), lake)
    expected_filters_by_path = {
        archive_path: [
            "StringContains(raw_payload,42)",
            "StringContains(raw_payload,V7)",
            "EqualTo(port_code,P)",
        ],
        lake.root.path: [
            "EqualTo(vessel_mmsi,42)",
            "EqualTo(voyage_id,V7)",
            "EqualTo(port_code,P)",
        ],
    }
    for dataset_path, filters in expected_filters_by_path.items():
        timeline_df = delays.voyage_lookup_timeline(spark, dataset_path, "V7")
        record_kinds = [
            kind for (kind,) in collect_sorted_rows(timeline_df, "record_kind")
        ]
        assert record_kinds == ["notice", "position", "position", "schedule", "weather"]
        assert all(expected in get_executed_plan(timeline_df) for expected in filters)

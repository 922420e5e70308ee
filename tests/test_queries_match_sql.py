"""Every query with an exact result returns the same rows as its naive reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from delaylake.cli import QUERIES
from delaylake.session import derive_session
from tests.awkward import write_awkward_archive
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    with_canonical_json,
    write_archive,
)

LOAD_QUERIES = [
    "load_ais_json",
    "load_weather_json",
    "load_schedules_csv",
    "load_port_notices",
    "load_media_catalog",
    "load_rejects",
    "load_file_history",
    "bronze_load_all",
    "bronze_load_restart",
]
RAW_TABLE_QUERIES = [
    "gold_incremental_refresh",
    "stream_ais_flatten",
    "stream_enrich_notices",
    "stream_schedule_delays",
    "stream_voyage_weather",
    "stream_vessel_last_position",
    "stream_ais_hourly_traffic",
    "stream_notice_voyage_alerts",
    "stream_saved_search_alerts",
    "silver_ais_flatten",
    "silver_weather_flatten",
    "silver_schedule_delays",
    "silver_run_all",
    "silver_quality_gate",
    "silver_cast_failures",
    "payload_schema_drift",
    "source_link_coverage",
    "feed_freshness",
    "media_catalog_summary",
    "enrich_notices",
    "embed_notices",
    "saved_searches_by_text",
    "saved_searches_rare_words",
    "saved_searches_by_vector",
    "search_quality_report",
    "port_incident_groups",
    "voyage_delay_analysis",
    "delayed_voyages_ranked",
    "voyage_delay_latest_notice",
    "gold_refresh_changes",
    "voyage_weather_risk",
    "route_delay_history",
    "schedule_eta_history",
    "knock_on_delay_chains",
    "voyage_delay_causes",
    "delay_cause_rollup",
    "delay_factor_correlation",
    "voyage_lookup_timeline",
    "vessel_activity",
    "voyage_track_summary",
    "anchorage_waits",
    "ais_reporting_gaps",
    "speed_by_sea_state",
    "port_queue_by_cause",
    "voyage_port_codes",
    "port_overdue_queue",
    "port_anchored_vessels",
    "port_network_rank",
    "strike_downstream_reach",
    "delay_features",
    "delay_training_data",
    "training_data_leave_one_out",
    "point_in_time_features",
    "upcoming_voyage_watchlist",
    "schedules_upsert_current",
    "enrich_missing_notices",
    "embeddings_upsert",
    "ais_late_day_backfill",
]
QUERIES_WITH_ROWS_ON_EMPTY_INPUT = [
    "bronze_load_all",
    "silver_run_all",
    "silver_quality_gate",
    "source_link_coverage",
    "delay_factor_correlation",
]
CASES = [
    *((name, "sample") for name in LOAD_QUERIES + RAW_TABLE_QUERIES),
    *((name, "awkward") for name in RAW_TABLE_QUERIES),
    *((name, "empty") for name in QUERIES_WITH_ROWS_ON_EMPTY_INPUT),
]

# A streaming query must produce the same final table as the batch job it replaces.
BATCH_EQUIVALENTS = {
    "stream_ais_flatten": "silver_ais_flatten",
    "stream_enrich_notices": "enrich_notices",
    "gold_incremental_refresh": "voyage_delay_analysis",
}


@pytest.fixture(scope="module")
def archives(data_root, tmp_path_factory):
    edge_case_archive = write_awkward_archive(tmp_path_factory.mktemp("awkward"))
    empty_archive = write_archive(tmp_path_factory.mktemp("empty"))
    return {
        "sample": str(data_root / "sf0.01"),
        "awkward": edge_case_archive,
        "empty": empty_archive,
    }


@pytest.fixture(scope="module")
def results(spark, archives, request):
    """Run the selected queries concurrently, since small inputs leave most cores idle.

    The edge-case ("awkward") archive uses shuffle joins to simulate tables too large to broadcast.
    """
    no_broadcast_spark = derive_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    )

    def run_query(name: str, archive: str):
        return QUERIES[name](
            no_broadcast_spark if archive == "awkward" else spark, archives[archive]
        ).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["archive"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "archive"), CASES)
def test_query_matches_reference_sql(results, archives, name, archive):
    actual = results[name, archive].result()
    expected = run_reference_sql(BATCH_EQUIVALENTS.get(name, name), archives[archive])
    if "raw_payload" in expected.column_names:
        actual, expected = (
            with_canonical_json(table, "raw_payload") for table in (actual, expected)
        )
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)

"""Test the pipeline from file ingestion to scoring, through both the library and the CLI."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from delaylake.cli import SUMMARIES, main
from delaylake.plans.merges import positions_by_day
from delaylake.queries.loading import files_to_gold_run, sql_names_stay_current
from delaylake.streaming.jobs import STREAMS
from tests.support import (
    assert_same_rows,
    ts,
    failing_write,
    run_reference_sql,
    write_archive,
    write_files,
)

LOAD_QUERY_BY_TABLE = {
    "ais_positions": "load_ais_json",
    "weather_reports": "load_weather_json",
    "vessel_schedules": "load_schedules_csv",
    "port_notices": "load_port_notices",
}


@pytest.fixture(scope="module")
def sample(data_root):
    return data_root / "sf0.001"


@pytest.fixture(scope="module")
def landing(sample, tmp_path_factory):
    files = pq.read_table(sample / "stage_files.parquet").to_pylist()
    contents_by_path = {row["file_path"]: row["file_text"] for row in files}
    return write_files(tmp_path_factory.mktemp("landing"), contents_by_path)


@pytest.fixture(scope="module")
def enlarged(sample, tmp_path_factory):
    """Build a copy of the sample with its landing records, loaded by the reference SQL, appended to the raw tables."""
    tables = {
        name: pq.read_table(sample / f"{name}.parquet").to_pylist()
        for name in [*LOAD_QUERY_BY_TABLE, "delay_terms"]
    }
    for name, load_query in LOAD_QUERY_BY_TABLE.items():
        loaded_rows = run_reference_sql(load_query, sample).to_pylist()
        tables[name] += [row | {"loaded_at": ts("2025-06-11")} for row in loaded_rows]
    return write_archive(tmp_path_factory.mktemp("enlarged"), **tables)


def test_full_run_analyses_existing_and_newly_loaded_rows(spark, sample, enlarged):
    assert_same_rows(
        files_to_gold_run(spark, str(sample)),
        run_reference_sql("voyage_delay_analysis", enlarged),
    )


def test_sql_tables_reflect_each_load_refresh_and_rebuild(spark, sample, enlarged):
    report_pdf = (
        sql_names_stay_current(spark, str(sample))
        .toPandas()
        .set_index(["table_name", "run_no"])
        .sort_index()
    )
    assert len(report_pdf) == 44
    for run_no, archive in ((1, sample), (4, enlarged)):
        analysis_pdf = run_reference_sql("voyage_delay_analysis", archive).to_pandas()
        expected = [
            len(analysis_pdf),
            (analysis_pdf.delay_hours > 0).sum(),
            analysis_pdf.predicted_risk_score.sum(),
        ]
        assert list(
            report_pdf.loc["gold.voyage_delay_analysis", run_no]
        ) == pytest.approx(expected)
    bronze_sources = {
        "doc_embeddings": "port_notices",
        "port_notices_enriched": "port_notices",
    }
    for name in ("ais_positions", "weather", "vessel_schedules", *bronze_sources):
        counts = report_pdf.row_count[f"silver.{name}"]
        assert list(counts) == list(
            report_pdf.row_count[f"bronze.{bronze_sources.get(name, name)}"]
        )
        assert counts.is_monotonic_increasing and counts[1] < counts[4]


def test_rerun_recovers_from_failed_run(lake, sample, landing, enlarged, capsys):
    run_args = ["run", lake.root.path, landing, "--as-of", "2025-06-11"]
    main(["setup", lake.root.path, "--archive", str(sample)])
    with failing_write(lake.silver.weather), pytest.raises(OSError, match="crash"):
        main(run_args)
    main(run_args)
    assert_same_rows(
        lake.gold.analysis.read(), run_reference_sql("voyage_delay_analysis", enlarged)
    )
    upcoming_df = lake.gold.features.read().where("days_to_arrival >= 0")
    assert lake.gold.scores.read().count() == upcoming_df.count() > 0

    main(["search", lake.root.path, "dense fog", "--hits", "3"])
    assert capsys.readouterr().out.count("|PN-") == 3
    main(["superseded", lake.root.path])
    assert "silver/ais_positions/v00000001" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="vessel_mmsi is null"):
        main(["check", lake.root.path])


def test_streaming_jobs_continue_from_batch_built_lake(
    spark, lake, sample, landing, enlarged, tmp_path
):
    root = lake.root.path
    main(["setup", root, "--archive", str(sample)])
    for command in ("type", "enrich", "embed", "analyse", "watchlist"):
        main([command, root])
    main(["load", root, landing])
    main(["refresh", root])
    for name in STREAMS:
        main(["stream", root, name])
    for name in SUMMARIES:
        main(["publish", root, name])

    for table in (
        lake.silver.vector_index,
        lake.gold.topic_centres,
        lake.gold.sea_area_days,
    ):
        assert not table.read().isEmpty()
    expected_voyages, expected_embeddings, expected_daily_counts = (
        run_reference_sql(name, enlarged)
        for name in (
            "schedules_upsert_current",
            "embeddings_upsert",
            "ais_late_day_backfill",
        )
    )
    assert_same_rows(
        lake.silver.voyages.read(), expected_voyages.drop_columns("loaded_at")
    )
    assert_same_rows(
        lake.silver.current_embeddings.read(),
        expected_embeddings.drop_columns("merge_action"),
    )
    assert positions_by_day(lake).count() == sum(
        expected_daily_counts["rows_after"].to_pylist()
    )
    assert_same_rows(
        lake.gold.voyage_weather.read(),
        run_reference_sql("stream_voyage_weather", enlarged),
    )
    assert_same_rows(
        lake.gold.voyage_alerts.read(),
        run_reference_sql("stream_notice_voyage_alerts", enlarged),
    )
    main(
        [
            "sql",
            root,
            "SELECT * FROM gold.voyage_delay_analysis",
            "--output",
            str(tmp_path / "sql"),
        ]
    )
    assert_same_rows(
        pq.read_table(tmp_path / "sql"),
        run_reference_sql("voyage_delay_analysis", enlarged),
    )
    main(
        [
            "query",
            root,
            "delay_features",
            "2025-06-01",
            "--output",
            str(tmp_path / "query"),
        ]
    )
    assert_same_rows(
        pq.read_table(tmp_path / "query"), run_reference_sql("delay_features", enlarged)
    )


def test_missing_lake_exits_with_error_and_is_not_created(lake):
    with pytest.raises(SystemExit, match="there is no lake"):
        main(["analyse", lake.root.path])
    assert not lake.root.exists()

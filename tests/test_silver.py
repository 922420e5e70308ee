"""Tests for type casting, data quality checks and enrichment. Notices defined here are synthetic."""

from __future__ import annotations

import json
import re
from itertools import combinations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from delaylake import schemas
from delaylake.functions.json_values import parse_strict_json
from delaylake.operators.enrichment import MAX_INLINE_TERMS, cue_term_enricher
from delaylake.operators.payloads import (
    cast_failures,
    flatten,
    flatten_positions,
    payload_profile,
)
from delaylake.plans import silver
from delaylake.plans.bronze import import_raw_tables, seed_keyword_terms
from delaylake.queries.notices import enrich_notices
from delaylake.sources.datasets import Archive, LakeDataset
from tests.awkward import TERMS
from tests.support import (
    ts,
    get_executed_plan,
    create_df,
    collect_sorted_rows,
    write_archive,
)

LOADED_AT = ts("2025-03-10")
REPORT = {
    "vessel_mmsi": 150000001,
    "vessel_name": " Ærø ",
    "latitude": "91",
    "longitude": -4.25,
    "position_ts": "2025-03-09T02:30:00.25Z",
    "SPEED_KNOTS": 3,
    "nav_status": "moored",
}
OBSERVATION = {"voyage_id": "V1", "wind_speed_knots": 41, "wave_height_m": 5.1}


def make_archive(spark, directory, position_report=REPORT, voyage_id="V1"):
    path = write_archive(
        directory,
        ais_positions=[(json.dumps(position_report), LOADED_AT)] * 2,
        weather_reports=[(json.dumps(OBSERVATION), LOADED_AT)],
        vessel_schedules=[{"voyage_id": voyage_id, "loaded_at": LOADED_AT}],
    )
    return Archive(spark, path)


def test_string_and_variant_payloads_are_cast_identically(spark, lake, tmp_path):
    archive = make_archive(spark, tmp_path / "archive")
    import_raw_tables(archive, lake, ["ais_positions"])
    expected_row = (
        "150000001",
        " Ærø ",
        91.0,
        -4.25,
        ts("2025-03-09 02:30:00.25"),
        None,
        "moored",
        LOADED_AT,
    )
    for dataset in (archive, LakeDataset(lake)):
        assert (
            collect_sorted_rows(
                flatten_positions(dataset.table("ais_positions"), strict=True)
            )
            == [expected_row] * 2
        )


@pytest.mark.parametrize("report", [flatten, cast_failures, payload_profile])
def test_simple_and_edge_case_payloads_match_json_parser(spark, report):
    # Synthetic values, most of them intentionally malformed.
    valid_values = ['"V1"', '"2025-03-09 02:30:00"', "12.5", "-3", '"calm"']
    edge_cases = [
        '""',
        '"$1, {é}: \u2028"',
        r'"a\"b"',
        r'"\u00e9"',
        '"a\tb"',
        "null",
        "true",
        '"4.5"',
        "{}",
    ]
    edge_cases += [
        "0",
        "01",
        "1.",
        "+1",
        "1e2",
        "0." + "1" * 20,
        "9" * 15,
        "9" * 16,
        "9" * 400,
    ]
    edge_cases += [
        '"2025-02-30 01:00:00"',
        '"2025-03-09T24:00:00"',
        '"0000-01-01 00:00:00"',
        '"2025-03-09"',
    ]

    def build_payload(field_values: list[str]) -> str:
        return (
            "{"
            + ", ".join(map('"{}":{}'.format, schemas.OBSERVATION, field_values))
            + "}"
        )

    payloads = [
        build_payload([*valid_values[:index], value, *valid_values[index + 1 :]])
        for index in range(5)
        for value in edge_cases
    ]
    payloads += [
        build_payload(valid_values),
        build_payload(valid_values) + "\n",
        build_payload(valid_values) + "}",
        'V1"2025-03-09"1"2"calm',
        "",
        None,
    ]
    raw_df = create_df(
        spark,
        schemas.ARCHIVE["weather_reports"],
        [(payload, LOADED_AT) for payload in payloads],
    )
    parsed_df = raw_df.withColumn(
        "raw_payload", parse_strict_json(F.col("raw_payload"))
    )
    assert collect_sorted_rows(
        report(raw_df, schemas.OBSERVATION)
    ) == collect_sorted_rows(report(parsed_df, schemas.OBSERVATION))


def test_filters_on_typed_fields_do_not_reparse_json(spark, tmp_path):
    positions_df = make_archive(spark, tmp_path).positions()
    filtered_df = positions_df.filter(
        "latitude > 0 AND position_ts IS NOT NULL AND nav_status <> ''"
    )
    assert (
        get_executed_plan(filtered_df).count("parseJson")
        == get_executed_plan(positions_df).count("parseJson")
        > 0
    )


def test_rebuild_typed_tables_is_idempotent(spark, lake, tmp_path):
    archive = make_archive(spark, tmp_path / "archive")
    expected = [
        (1, "AIS flatten", 2, 2),
        (2, "Schedules", 1, 1),
        (3, "Weather flatten", 1, 1),
    ]
    assert [
        collect_sorted_rows(silver.rebuild_typed_tables(archive, lake))
        for _ in range(2)
    ] == [expected] * 2
    assert collect_sorted_rows(lake.silver.weather.read(), *OBSERVATION) == [
        ("V1", 41.0, 5.1)
    ]


def test_strict_casting_fails_on_invalid_value_and_skips_remaining_steps(
    spark, lake, tmp_path
):
    archive = make_archive(spark, tmp_path / "archive", REPORT | {"latitude": "12,5"})
    with pytest.raises(
        PySparkException, match="latitude: '12,5' is not a valid double"
    ):
        silver.rebuild_typed_tables(archive, lake, strict=True)
    assert [step.target(lake).version for step in silver.TYPING_STEPS] == [0, 0, 0]


def test_strict_casting_returns_nulls_for_unusable_payloads(spark):
    payloads = [None, "7", "{bad", '{"latitude":null}']
    raw_df = create_df(
        spark,
        schemas.ARCHIVE["ais_positions"],
        [(payload, LOADED_AT) for payload in payloads],
    )
    assert (
        collect_sorted_rows(flatten_positions(raw_df, strict=True), *schemas.POSITION)
        == [(None,) * 7] * 4
    )


def test_quality_checks_detect_missing_rows_and_null_keys(spark, lake, tmp_path):
    assert silver.check_typed_tables(make_archive(spark, tmp_path / "good")).passed

    import_raw_tables(make_archive(spark, tmp_path / "bad", voyage_id=None), lake)
    for step in (silver.SCHEDULES_STEP, silver.WEATHER_STEP):
        silver.rebuild_typed_table(step, LakeDataset(lake), lake)
    report = silver.check_typed_tables(LakeDataset(lake))
    assert report.faults == ["positions has 0 rows, but ais_positions has 2"]
    assert report.missing_keys == ["schedules.voyage_id is null in 1 rows"]
    assert not report.passed


@pytest.mark.parametrize(
    "max_inline_terms", [MAX_INLINE_TERMS, 0], ids=["inline", "joined"]
)
def test_keyword_enrichment_extracts_category_summary_and_reason(
    spark, max_inline_terms
):
    filler = "Nothing new. " * 4000
    cases = {
        None: (None, None, None),
        " \n": (None, None, None),
        "A pilot at the berth, foggy.": (None, "A pilot at the berth, foggy.", None),
        "A queue. Fog!": ("weather", "A queue. Fog!", "Fog!"),
        "Ice. Hello. Ice and a queue.": (
            "congestion",
            "Ice. Ice and a queue.",
            "Ice and a queue.",
        ),
        "Hello. Wait 3 hours. GRÈVE": ("strike", "Wait 3 hours. GRÈVE", "GRÈVE"),
        "One audit. One audit. Two audit.": (
            "inspection",
            "One audit. Two audit.",
            "One audit.",
        ),
        filler + "A tariff.": ("customs", "Nothing new. A tariff.", "A tariff."),
    }
    enrich = cue_term_enricher(
        create_df(spark, schemas.LOOKUPS["delay_terms"], TERMS), max_inline_terms
    )
    enriched_df = enrich(
        create_df(spark, {"doc_text": "string"}, [(text,) for text in [*cases] * 2])
    )
    assert {
        text: tuple(fields) for text, *fields in collect_sorted_rows(enriched_df)
    } == cases
    assert enriched_df.count() == 2 * len(cases)


def test_summaries_extract_one_or_two_sentences_from_notice(spark, data_root):
    enriched_df = enrich_notices(spark, str(data_root / "sf0.01"))
    for text, summary in collect_sorted_rows(enriched_df, "doc_text", "notice_summary"):
        segments = re.split(
            r"(?<=[.!?])\s+", (text or "").strip(" \t\n\v\f\r"), flags=re.ASCII
        )
        sentences = [segment for segment in segments if segment]
        valid_summaries = {*sentences, *map(" ".join, combinations(sentences, 2))} or {
            None
        }
        assert summary in valid_summaries


def test_seed_keyword_terms_does_not_overwrite_existing_terms(spark, lake):
    def seed_and_classify() -> str:
        seed_keyword_terms(lake)
        enrich = LakeDataset(lake).cue_term_enricher()
        return (
            enrich(create_df(spark, {"doc_text": "string"}, [("A storm, a grève.",)]))
            .first()
            .delay_category
        )

    assert seed_and_classify() == "weather"
    lake.bronze.lookups["delay_terms"].replace(
        create_df(spark, schemas.LOOKUPS["delay_terms"], TERMS)
    )
    assert seed_and_classify() == "strike"


def test_rebuilds_accept_custom_enrichment_and_embedding_functions(
    spark, lake, tmp_path
):
    archive = Archive(
        spark,
        write_archive(
            tmp_path, port_notices=[("N1", "P", "abc", LOADED_AT, LOADED_AT)]
        ),
    )
    custom_columns = dict.fromkeys(schemas.ENRICHMENT, F.upper("doc_text"))
    silver.rebuild_enriched_notices(
        archive, lake, lambda notices_df: notices_df.withColumns(custom_columns)
    )
    silver.rebuild_embeddings(archive, lake, lambda text: F.array(F.length(text)))
    assert collect_sorted_rows(lake.silver.notices.read(), "notice_summary") == [
        ("ABC",)
    ]
    assert collect_sorted_rows(lake.silver.embeddings.read(), "embedding_vector") == [
        ([3.0],)
    ]

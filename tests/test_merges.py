"""Merges are idempotent and order-independent, and update only changed data."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from delaylake import schemas
from delaylake.operators.enrichment import cue_term_enricher
from delaylake.plans import merges
from tests.awkward import TERMS
from tests.support import ts, create_df, collect_sorted_rows

EARLY, LATE = ts("2025-04-01"), ts("2025-05-01")


def notices(spark, loaded_at, rows):
    full_rows = [
        (doc_id, f"P{loaded_at.month}", text, None, loaded_at) for doc_id, text in rows
    ]
    return create_df(spark, schemas.ARCHIVE["port_notices"], full_rows)


def test_older_schedule_batch_does_not_overwrite_newer_row(spark, lake):
    def create_batch(loaded_at, *voyages):
        rows = [
            {"voyage_id": voyage_id, "origin_port": port, "loaded_at": loaded_at}
            for voyage_id, port in voyages
        ]
        return create_df(spark, schemas.TYPED_SCHEDULE, rows)

    newer_df = create_batch(LATE, ("V1", None), (None, "X"))
    merges.merge_schedules(lake, newer_df, "newer")
    merges.merge_schedules(lake, create_batch(EARLY, ("V1", "A"), ("V2", "B")), "older")
    merges.merge_schedules(lake, newer_df, "newer")
    assert collect_sorted_rows(
        lake.silver.voyages.read(), "voyage_id", "origin_port"
    ) == [("V1", None), ("V2", "B")]
    assert collect_sorted_rows(lake.silver.unkeyed_schedules.read(), "origin_port") == [
        ("X",)
    ]


def test_incremental_enrichment_is_idempotent(spark, lake):
    enrich = cue_term_enricher(create_df(spark, schemas.LOOKUPS["delay_terms"], TERMS))
    notices_df = notices(
        spark, EARLY, [("N1", "Fog."), ("N1", "Fog."), (None, "Ice."), (None, "Ice.")]
    )
    for label in ("first", "second"):
        merges.enrich_new_notices(lake, notices_df, enrich, label)
    assert (
        collect_sorted_rows(lake.silver.notices.read(), "doc_id", "delay_category")
        == [("N1", "weather")] * 2
    )
    assert (
        collect_sorted_rows(lake.silver.unkeyed_notices.read(), "doc_text")
        == [("Ice.",)] * 2
    )


def test_embeddings_are_computed_only_for_new_or_changed_text(spark, lake):
    def make_embedder(run_id: int):
        return lambda _: F.array(F.lit(run_id))

    initial_df = notices(
        spark, EARLY, [("same", "a"), ("corrected", "a"), ("null", None)]
    )
    updates_df = notices(
        spark, LATE, [("same", "a"), ("corrected", "A"), ("null", None), ("new", "a")]
    )
    for run_id, batch_df in enumerate([initial_df, updates_df, updates_df], start=1):
        merges.merge_embeddings(lake, batch_df, f"run-{run_id}", make_embedder(run_id))
    assert collect_sorted_rows(
        lake.silver.current_embeddings.read(), "doc_id", "port_code", "embedding_vector"
    ) == [
        ("corrected", "P5", [2.0]),
        ("new", "P5", [2.0]),
        ("null", "P5", [1.0]),
        ("same", "P5", [1.0]),
    ]


def test_backfill_does_not_rewrite_unchanged_partitions(spark, lake):
    def merge_and_list_files(label, *positions):
        rows = [{"vessel_mmsi": mmsi, "position_ts": time} for mmsi, time in positions]
        merges.merge_positions_by_day(
            lake, create_df(spark, lake.silver.positions.schema, rows), label
        )
        return set(Path(lake.silver.positions_by_day.path).glob("*/*.parquet"))

    files_before = merge_and_list_files(
        "first", ("A", EARLY), ("A", EARLY), (None, LATE)
    )
    late_batch = [("B", EARLY), (None, LATE), ("C", None)]
    files_after = merge_and_list_files("second", *late_batch)
    assert files_before < files_after
    assert {path.parent.name for path in files_after - files_before} == {
        "position_date=2025-04-01"
    }
    assert merge_and_list_files("second", *late_batch) == files_after
    assert collect_sorted_rows(merges.positions_by_day(lake), "vessel_mmsi") == [
        (None,),
        ("A",),
        ("B",),
    ]
    assert collect_sorted_rows(lake.silver.untimed_positions.read(), "vessel_mmsi") == [
        ("C",)
    ]

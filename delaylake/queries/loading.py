"""Ingestion runs over an archive's landing files, which are stored in its ``stage_files`` table."""

from __future__ import annotations

import threading
import uuid
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from delaylake import schemas
from delaylake.concurrency import map_concurrently, run_concurrently
from delaylake.functions.json_values import field_text
from delaylake.functions.times import timestamp_ntz_literal
from delaylake.operators.frames import create_report_df, union_all
from delaylake.plans import bronze, silver
from delaylake.plans.full_run import run_all
from delaylake.queries.dates import (
    AS_OF_AFTER_LANDING,
    LANDING_BATCH_CUTOFFS,
    SECOND_LANDING_CUTOFF,
)
from delaylake.sources.datasets import Archive, LakeDataset
from delaylake.sources.landing import SOURCES
from delaylake.sources.restore import restore_files
from delaylake.storage.folders import Folder
from delaylake.storage.lake import Lake
from delaylake.storage.scratch import create_scratch_folder
from delaylake.streaming import analysis

_MONITORED_TABLES = (
    *(
        f"bronze.{name}"
        for name in (
            "ais_positions",
            "weather",
            "vessel_schedules",
            "port_notices",
            "media_files",
        )
    ),
    *(f"silver.{name}" for name in ("ais_positions", "weather", "vessel_schedules")),
    "silver.port_notices_enriched",
    "silver.doc_embeddings",
    "gold.voyage_delay_analysis",
)


def load_ais_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the AIS JSON files and return each position record's full payload and source file path."""
    return _payloads(_load_source(spark, data_dir, "ais"), "vessel_mmsi", "position_ts")


def load_weather_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weather JSON files and return each record's full payload and source file path."""
    return _payloads(
        _load_source(spark, data_dir, "weather"), "voyage_id", "observed_at"
    )


def load_schedules_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the schedule files and return the accepted rows."""
    return _load_source(spark, data_dir, "schedules").select(
        "file_path", *schemas.SCHEDULE
    )


def load_port_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the notice files and return the accepted records."""
    return _load_source(spark, data_dir, "port_notices").select(
        "file_path", *schemas.NOTICE
    )


def load_media_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scanned document catalogs and return the accepted records."""
    return _load_source(spark, data_dir, "media").select(
        "file_path", *schemas.MEDIA_FILE
    )


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all five sources and return the quarantined records with their rejection reasons."""
    rejects = _create_loaded_lake(spark, data_dir, *SOURCES).bronze.rejects.read()
    return rejects.select("source", "file_path", "reason", "bad_text")


def load_file_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded and rejected row counts per non-empty file, to identify sources sending bad data."""
    history = _create_loaded_lake(spark, data_dir, *SOURCES).bronze.load_history.read()
    non_empty_files = history.filter(F.col("rows_loaded") + F.col("rows_rejected") > 0)
    return non_empty_files.select("source", "file_path", "rows_loaded", "rows_rejected")


def bronze_load_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing folder on top of the archived raw tables and return row counts per source."""
    lake = Lake.scratch(spark)
    landing = _restore_archive(Archive(spark, data_dir), lake)
    return bronze.load_and_report(spark, landing.path, lake.root.path)


def bronze_load_restart(
    spark: SparkSession, data_dir: str, second_landing: datetime = SECOND_LANDING_CUTOFF
) -> DataFrame:
    """Return row counts per file after three load runs, demonstrating exactly-once ingestion.

    Files arrive in two batches. The second run is cancelled after writing its records but before
    committing them, then restarted. The third run finds no new files.
    """
    lake = Lake.scratch(spark)
    files = _read_staged_files(spark, data_dir)
    is_first_batch = F.col("landed_at") < timestamp_ntz_literal(second_landing)
    landing = _create_landing_folder(files.filter(is_first_batch))
    bronze.load_landing(lake, landing.path)

    restore_files(files.filter(~is_first_batch), landing)
    stop_event = threading.Event()
    stop_event.set()
    with suppress(bronze.LoadCancelledError):
        bronze.load_landing(lake, landing.path, stop=stop_event)
    bronze.load_landing(lake, landing.path)

    bronze.load_landing(lake, landing.path)

    loaded_df = union_all(
        lake.bronze.raw[source.table]
        .read()
        .select("file_path", F.lit(name).alias("source"), "load_run")
        for name, source in SOURCES.items()
    )
    return loaded_df.groupBy(*loaded_df.columns).agg(F.count("*").alias("rows_loaded"))


def files_to_gold_run(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF_AFTER_LANDING
) -> DataFrame:
    """Run the full pipeline on the archived raw tables and landing folder, and return the analysis table."""
    archive = Archive(spark, data_dir)
    lake = Lake.scratch(spark)
    bronze.import_lookups(archive, lake, ["delay_terms"])
    run_all(lake, _restore_archive(archive, lake).path, as_of)
    return lake.gold.analysis.read()


def sql_names_stay_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics queried by SQL table name after each of four runs, with no reader-side refresh.

    The first run builds and registers the tables. Each later run loads a batch of files; the third
    then rebuilds the downstream tables, while the second and fourth refresh them incrementally.
    """
    archive = Archive(spark, data_dir)
    lake = Lake.scratch(spark)
    landing = create_scratch_folder(spark, "landing")
    enrich = archive.cue_term_enricher()

    def rebuild() -> None:
        silver.rebuild_all(LakeDataset(lake), lake, enrich)
        analysis.update_analysis(lake)

    def refresh() -> None:
        analysis.refresh(lake, enrich)

    bronze.import_raw_tables(archive, lake)
    rebuild()
    lake.name_tables(prefix=f"lake_{uuid.uuid4().hex}_")
    report = [(1, *metrics) for metrics in _query_table_metrics(lake)]

    landing_batch = sum(
        (F.col("landed_at") >= timestamp_ntz_literal(cutoff)).cast("int")
        for cutoff in LANDING_BATCH_CUTOFFS
    )
    for batch_index, update in enumerate([refresh, rebuild, refresh]):
        restore_files(
            archive.table("stage_files").filter(landing_batch == batch_index), landing
        )
        bronze.load_landing(lake, landing.path)
        update()
        report += [
            (batch_index + 2, *metrics) for metrics in _query_table_metrics(lake)
        ]
    return create_report_df(spark, report, schemas.NAMED_TABLE_REPORT)


def _query_table_metrics(lake: Lake) -> list[Row]:
    def compute_metrics(name: str) -> DataFrame:
        df = lake.spark.sql("SELECT * FROM IDENTIFIER(:name)", {"name": prefix + name})
        delayed_count = (
            F.count_if(F.col("delay_hours") > 0)
            if "delay_hours" in df.columns
            else None
        )
        total_risk = (
            F.zeroifnull(F.sum("predicted_risk_score"))
            if "predicted_risk_score" in df.columns
            else None
        )
        return df.agg(
            F.lit(name), F.count("*"), F.lit(delayed_count), F.lit(total_risk)
        )

    prefix = lake.sql_names.prefix
    return map_concurrently(
        lake.spark, lambda name: compute_metrics(name).first(), _MONITORED_TABLES
    )


def _read_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Archive(spark, data_dir).table("stage_files")


def _create_landing_folder(files: DataFrame) -> Folder:
    landing = create_scratch_folder(files.sparkSession, "landing")
    restore_files(files, landing)
    return landing


def _restore_archive(archive: Archive, lake: Lake) -> Folder:
    """Copy the archive's raw tables into the lake and return the restored landing folder."""
    _, landing = run_concurrently(
        lake.spark,
        lambda: bronze.import_raw_tables(archive, lake),
        lambda: _create_landing_folder(archive.table("stage_files")),
    )
    return landing


def _create_loaded_lake(spark: SparkSession, data_dir: str, *sources: str) -> Lake:
    lake = Lake.scratch(spark)
    landing = _create_landing_folder(_read_staged_files(spark, data_dir))
    bronze.load_landing(lake, landing.path, [SOURCES[name] for name in sources])
    return lake


def _load_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (
        _create_loaded_lake(spark, data_dir, name)
        .bronze.raw[SOURCES[name].table]
        .read()
    )


def _payloads(raw_df: DataFrame, *keys: str) -> DataFrame:
    payload = F.col("raw_payload")
    fields = (field_text(payload, key).alias(key) for key in keys)
    return raw_df.select("file_path", F.to_json(payload).alias("raw_payload"), *fields)

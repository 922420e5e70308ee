"""Ingestion into the bronze (raw) layer from the landing folder or an archive."""

from __future__ import annotations

import logging
import threading
from collections.abc import Iterable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.concurrency import map_concurrently
from delaylake.functions.columns import optimization_barrier
from delaylake.functions.json_values import parse_strict_json
from delaylake.functions.times import utc_now, timestamp_ntz_literal
from delaylake.operators.enrichment import DEFAULT_TERMS
from delaylake.operators.frames import create_report_df
from delaylake.operators.joins import lookup_join
from delaylake.sources.datasets import Archive
from delaylake.sources.formats import LOADED
from delaylake.sources.landing import (
    SOURCES,
    ReadLimits,
    Source,
    list_files,
    read_files,
)
from delaylake.storage.folders import Folder
from delaylake.storage.lake import RAW_SCHEMAS, Lake
from delaylake.storage.scratch import cached
from delaylake.storage.tables import Table

log = logging.getLogger(__name__)


class LoadCancelledError(RuntimeError):
    """Raised when a load is cancelled before it completes. Rerun the load to resume it."""


def load_landing(
    lake: Lake,
    landing_path: str,
    sources: Iterable[Source] = SOURCES.values(),
    limits: ReadLimits = ReadLimits(),
    stop: threading.Event | None = None,
) -> int:
    """Incrementally load new files from the landing folder and return the run number.

    Accepted records are appended to their raw table, rejected records and unreadable files to the
    quarantine, and every file to the load history. The folder is listed once, and the new files are
    persisted as a load plan before any is read. Retrying a cancelled or crashed run reuses its
    number and first completes its plan, so each write is retried with the same files.

    If ``stop`` is set, each source stops after its next raw write and :class:`LoadCancelledError` is raised.
    """
    landing_folder = Folder(lake.spark, landing_path)
    stop = stop or threading.Event()
    if not landing_folder.exists():
        raise FileNotFoundError(f"there is no landing folder at {landing_path}")
    run_number = len(lake.state.finished_loads.names()) + 1
    for attempt in count(1):
        plan_label = f"load-{run_number:08d}-{attempt}"
        if is_new_plan := not lake.state.load_plans.holds(plan_label):
            _write_load_plan(lake, landing_folder, sources, limits, plan_label)
        _execute_load_plan(lake, landing_folder, plan_label, run_number, limits, stop)
        if is_new_plan:
            break
    (lake.state.finished_loads / f"{run_number:08d}").create()
    log.info("load run %d is complete", run_number)
    return run_number


def load_and_report(
    spark: SparkSession, landing_path: str, lake_root: str
) -> DataFrame:
    """Create the lake if needed, load all sources, and return file and row counts per source."""
    lake = Lake(spark, lake_root)
    lake.create()

    def count_raw_rows() -> list[int]:
        return map_concurrently(
            spark,
            lambda source: lake.bronze.raw[source.table].read().count(),
            SOURCES.values(),
        )

    counts_before = count_raw_rows()
    is_current_run = F.col("load_run") == load_landing(lake, landing_path)
    row_counts_df = create_report_df(
        spark,
        zip(SOURCES, counts_before, count_raw_rows(), strict=True),
        {"source": "string", "rows_before": "bigint", "rows_after": "bigint"},
    )
    run_totals = (
        F.sum(F.when(is_current_run, F.col(name))).alias(name)
        for name in ("rows_loaded", "rows_rejected")
    )
    load_stats_df = (
        lake.bronze.load_history.read()
        .groupBy("source")
        .agg(F.count("*").alias("files_matched"), *run_totals)
    )
    return (
        row_counts_df.join(load_stats_df, "source", "left")
        .fillna(0)
        .select(
            "source",
            "rows_before",
            "files_matched",
            "rows_loaded",
            "rows_rejected",
            "rows_after",
        )
    )


def import_raw_tables(
    archive: Archive,
    lake: Lake,
    table_names: Iterable[str] = RAW_SCHEMAS,
    label: str = "archive",
) -> None:
    """Append an archive's rows to the raw tables. Idempotent for a given ``label``."""

    def import_table(name: str) -> None:
        table = lake.bronze.raw[name]
        df = archive.table(name, spread=True)
        if "raw_payload" in table.schema:
            df = (
                df.withColumnRenamed("raw_payload", "text")
                .withColumn(
                    "raw_payload",
                    optimization_barrier(parse_strict_json(F.col("text"))),
                )
                .withColumn(
                    "unparsed_payload",
                    F.when(F.col("raw_payload").isNull(), F.col("text")),
                )
            )
        table.append(_with_missing_columns(df, table), label)

    map_concurrently(lake.spark, import_table, table_names)


def import_lookups(archive: Archive, lake: Lake, table_names: Iterable[str]) -> None:
    """Overwrite lookup tables, such as the keyword terms or the port directory, from an archive."""
    for name in table_names:
        lake.bronze.lookups[name].replace(archive.table(name))


def seed_keyword_terms(lake: Lake) -> None:
    """Seed the keyword table with the default terms if it has never been written."""
    table = lake.bronze.lookups["delay_terms"]
    if not table.labels():
        rows = [
            (term, category)
            for category, terms in DEFAULT_TERMS.items()
            for term in terms
        ]
        table.replace(create_report_df(lake.spark, rows, table.schema))


def _write_load_plan(
    lake: Lake,
    landing_folder: Folder,
    sources: Iterable[Source],
    limits: ReadLimits,
    plan_label: str,
) -> None:
    """Persist a plan that assigns each file not yet in the load history to a batch."""
    files_df = list_files(landing_folder, sources)
    if lake.bronze.load_history.labels():
        files_df = files_df.join(
            lake.bronze.load_history.read(), "file_path", "left_anti"
        )
    with cached(files_df) as new_files_df:
        batch_counts_df = new_files_df.groupBy("source").agg(
            (F.floor(F.sum("size") / limits.batch_bytes) + 1).alias("batches")
        )
        batch_id = F.pmod(F.xxhash64("file_path"), F.col("batches"))
        lake.state.load_plans.append(
            lookup_join(new_files_df, batch_counts_df, "source").withColumn(
                "batch", batch_id
            ),
            plan_label,
        )


def _execute_load_plan(
    lake: Lake,
    landing_folder: Folder,
    plan_label: str,
    run_number: int,
    limits: ReadLimits,
    stop: threading.Event,
) -> None:
    """Load the plan's batches that are not yet in the load history, processing sources concurrently."""
    files_df = lake.state.load_plans.read_label(plan_label)
    batches = sorted(
        files_df.groupBy("source", "batch")
        .agg(F.count("*"), F.sum("size"), F.max("size"))
        .collect()
    )

    def load_source(source: Source) -> None:
        for source_name, batch_id, *file_stats in batches:
            label = f"{plan_label}-{source_name}-{batch_id:06d}"
            if source_name == source.name and not lake.bronze.load_history.holds(label):
                batch_files_df = files_df.filter(
                    (F.col("source") == source_name) & (F.col("batch") == batch_id)
                )
                records_df = source.records(
                    read_files(
                        landing_folder, source, batch_files_df, *file_stats, limits
                    )
                )
                _write_batch(lake, source, run_number, records_df, label, stop)

    map_concurrently(lake.spark, load_source, SOURCES.values())


def _write_batch(
    lake: Lake,
    source: Source,
    run_number: int,
    records_df: DataFrame,
    label: str,
    stop: threading.Event,
) -> None:
    """Write a batch's accepted and rejected records. The load history is written last, as it marks the batch complete."""
    lineage = {
        "source": F.lit(source.name),
        "load_run": F.lit(run_number),
        "loaded_at": timestamp_ntz_literal(utc_now()),
    }
    is_accepted = F.col("outcome") == LOADED
    is_rejected = F.col("outcome") != LOADED

    def append_with_lineage(table: Table, df: DataFrame) -> None:
        table.append(_with_missing_columns(df.withColumns(lineage), table), label)

    with cached(records_df):
        append_with_lineage(
            lake.bronze.raw[source.table], records_df.filter(is_accepted)
        )
        if stop.is_set():
            raise LoadCancelledError(f"stopped while loading {source.name}")
        rejected_df = records_df.filter(is_rejected).withColumnRenamed(
            "outcome", "reason"
        )
        history_df = records_df.groupBy("file_path").agg(
            F.count_if(is_accepted).alias("rows_loaded"),
            F.count_if(is_rejected).alias("rows_rejected"),
        )
        append_with_lineage(lake.bronze.rejects, rejected_df.hint("rebalance"))
        append_with_lineage(lake.bronze.load_history, history_df)


def _with_missing_columns(df: DataFrame, table: Table) -> DataFrame:
    existing_columns = df.columns
    return df.withColumns(
        {name: F.lit(None) for name in table.schema if name not in existing_columns}
    )

"""The change-driven task chain: flatten positions, enrich notices, refresh the analysis."""

from __future__ import annotations

import logging
import threading
from collections import defaultdict
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from delaylake.concurrency import run_concurrently
from delaylake.functions.text import hashed_word_vector
from delaylake.operators.analysis import count_analysis_rows
from delaylake.operators.embeddings import Embedder
from delaylake.operators.enrichment import Enricher
from delaylake.operators.frames import create_report_df
from delaylake.storage.lake import Lake
from delaylake.storage.tables import Table
from delaylake.streaming import silver
from delaylake.streaming.analysis import update_analysis
from delaylake.streaming.batches import (
    DEFAULT_TRIGGER_INTERVAL,
    TRIGGER_ONCE,
    run_until_stopped,
)

log = logging.getLogger(__name__)


def run_cycles(
    lake: Lake,
    enrich: Enricher,
    stop: threading.Event,
    period: timedelta = DEFAULT_TRIGGER_INTERVAL,
    embed: Embedder = hashed_word_vector,
) -> None:
    """Run a cycle every ``period``.

    Setting ``stop`` suspends the chain after the current cycle. Calling this again, from any
    process, resumes it from the checkpoints.
    """
    run_until_stopped(
        lambda: run_cycle(lake, enrich, embed), lambda duration: period - duration, stop
    )


def run_cycle(
    lake: Lake, enrich: Enricher, embed: Embedder = hashed_word_vector
) -> None:
    """Run the chain once and record its three tasks in the task log.

    Tasks run only when there are new positions. 'flatten' also casts new schedules and weather to
    typed columns. 'enrich' requires new notices and also embeds them. Downstream tasks run inside the
    first task's micro-batch: if one fails, the batch is not committed, and the next cycle retries the
    chain without appending duplicate positions. An idle cycle does not read any tables.
    """
    write_counts: dict[str, list[int]] = defaultdict(list)

    def after_enrich(written_df: DataFrame) -> None:
        write_counts["enrich"].append(written_df.count())

    def after_flatten(written_df: DataFrame) -> None:
        write_counts["flatten"].append(written_df.count())
        silver.process_available(silver.schedules(lake), silver.weather(lake))
        run_concurrently(
            lake.spark,
            lambda: silver.notices(lake, enrich)
            .start(TRIGGER_ONCE, then=after_enrich)
            .awaitTermination(),
            lambda: silver.process_available(silver.embeddings(lake, embed)),
        )
        update_analysis(lake)
        write_counts["refresh"] = []

    silver.positions(lake).start(TRIGGER_ONCE, then=after_flatten).awaitTermination()
    _log_cycle(lake, dict(write_counts))


def _log_cycle(lake: Lake, write_counts: dict[str, list[int]]) -> None:
    task_log = lake.state.task_log
    analysis = lake.gold.analysis
    cycle = len(task_log.labels()) + 1
    previous_sizes = (lake.state.task_sizes / f"{cycle - 1}.json").read_json() or {}

    def count_analysis() -> int:
        if "refresh" in write_counts:
            return count_analysis_rows(
                lake.silver.schedules.read(), lake.silver.notices.read()
            )
        return analysis.read().count()

    targets = {
        "flatten": (
            lake.silver.positions,
            lambda: lake.silver.positions.read().count(),
        ),
        "enrich": (lake.silver.notices, lambda: lake.silver.notices.read().count()),
        "refresh": (analysis.revisions, count_analysis),
    }
    sizes = {
        task: _size(*target, previous_sizes.get(task), write_counts.get(task, []))
        for task, target in targets.items()
    }
    entries = [
        (
            cycle,
            task,
            task in write_counts,
            sum(write_counts.get(task, [])),
            size["rows"],
        )
        for task, size in sizes.items()
    ]
    for entry in entries:
        log.info("cycle %d, task %s: ran=%s, %d new rows, %d rows in its table", *entry)
    task_log.append(
        create_report_df(lake.spark, entries, task_log.schema), f"cycle-{cycle:08d}"
    )
    (lake.state.task_sizes / f"{cycle}.json").write_json(sizes)


def _size(
    table: Table,
    count_rows: Callable[[], int],
    previous: dict | None,
    appended_counts: list[int],
) -> dict:
    """Return the table's version, write count and row count.

    The row count is the previous cycle's count plus the rows appended in this cycle. A full count
    runs only if there were other writes to the table.
    """
    previous = previous or {"version": 0, "writes": 0, "rows": 0}
    current = {"version": table.version, "writes": len(table.labels())}
    all_writes_tracked = current == {
        "version": previous["version"],
        "writes": previous["writes"] + len(appended_counts),
    }
    return current | {
        "rows": (
            previous["rows"] + sum(appended_counts)
            if all_writes_tracked
            else count_rows()
        )
    }

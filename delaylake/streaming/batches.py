"""Helpers for streams whose micro-batches write to tables exactly once.

On restart, Spark replays the unfinished batch with the same rows and batch ID. Every write has a
label derived from that ID, so writes that were already published are skipped.
"""

from __future__ import annotations

import posixpath
import threading
import time
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delaylake.operators.frames import union_all
from delaylake.storage.tables import KeyedTable, Table

DEFAULT_TRIGGER_INTERVAL = timedelta(minutes=5)

# Pass as the trigger interval to process all available data and then stop.
TRIGGER_ONCE = None


@dataclass(frozen=True)
class MicroBatch:
    """The new rows from a single trigger.

    A stream that starts without a checkpoint reprocesses its entire source. Its first batch therefore
    ignores and overwrites any data that a previous stream left in its target tables.
    """

    rows: DataFrame
    label: str
    is_first: bool

    def stored(self, table: Table | KeyedTable) -> DataFrame:
        """Return the rows this stream has written to ``table`` so far."""
        return table.read().limit(0) if self._replaces(table) else table.read()

    def write(self, table: Table | KeyedTable, df: DataFrame) -> None:
        """Append ``df`` to a table, or upsert it into a keyed table. The first batch overwrites instead."""
        if self._replaces(table):
            table.replace(df, self.label)
        elif isinstance(table, KeyedTable):
            table.upsert(df, self.label)
        else:
            table.append(df, self.label)

    def _replaces(self, table: Table | KeyedTable) -> bool:
        return self.is_first and not table.holds(self.label)


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    checkpoint: str,
    trigger_interval: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with the new rows every ``trigger_interval``, skipping triggers with no data."""
    stream_name = posixpath.basename(checkpoint.rstrip("/"))

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(
            MicroBatch(
                batch_df, f"{stream_name}-{batch_id:08d}", is_first=batch_id == 0
            )
        )

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    if trigger_interval is TRIGGER_ONCE:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{trigger_interval // timedelta(milliseconds=1)} milliseconds"
        )
    return writer.foreachBatch(on_batch).start()


def follow(
    tables: Sequence[Table],
    process_batch: Callable[[MicroBatch], None],
    checkpoint: str,
    trigger_interval: timedelta | None,
    combine: Callable[..., DataFrame] = lambda df: df,
    skipped: Collection[str] = (),
    bounded: bool = True,
) -> StreamingQuery:
    """Stream each table's new rows through ``combine`` to ``process_batch``, excluding ``skipped`` labels.

    The stream reads the tables' receipts (commit markers), so each batch lists and reads only new
    writes. If ``bounded`` is set, a backlog is processed in multiple batches, in write order.
    """

    def on_receipts(batch: MicroBatch) -> None:
        if new_receipts := [
            receipt for receipt in batch.rows.collect() if receipt.label not in skipped
        ]:
            receipts_by_table = (
                [receipt for receipt in new_receipts if receipt.table == index]
                for index in range(len(tables))
            )
            process_batch(
                replace(
                    batch,
                    rows=combine(*map(Table.read_receipts, tables, receipts_by_table)),
                )
            )

    change_feeds = (
        table.receipts(bounded).withColumn("table", F.lit(index))
        for index, table in enumerate(tables)
    )
    return start_stream(
        union_all(change_feeds), on_receipts, checkpoint, trigger_interval
    )


def start_upsert_stream(
    aggregate_df: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger_interval: timedelta | None,
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregation by upserting the keys changed in each batch."""

    def upsert_batch(batch: MicroBatch) -> None:
        if table.holds(batch.label):
            # The state store commits a batch only if its rows are read, so a replay must still read them.
            batch.rows.write.format("noop").mode("append").save()
        else:
            batch.write(table, batch.rows)

    return start_stream(
        aggregate_df, upsert_batch, checkpoint, trigger_interval, output_mode="update"
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while queries := [query for query in queries if not query.awaitTermination(1)]:
            pass
    finally:
        for query in queries:
            query.stop()


def run_until_stopped(
    task: Callable[[], object],
    get_wait_time: Callable[[timedelta], timedelta],
    stop: threading.Event,
) -> None:
    """Run ``task`` repeatedly until ``stop`` is set, waiting between runs based on the last run's duration."""
    while not stop.is_set():
        start_time = time.monotonic()
        task()
        stop.wait(
            get_wait_time(
                timedelta(seconds=time.monotonic() - start_time)
            ).total_seconds()
        )

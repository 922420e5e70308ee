"""List and read the files that upstream systems deliver to the landing folder.

Tasks list and open the files through PyArrow. Spark's built-in file sources skip names that start
with '_' or '.', fail on a colon in a name, and cannot split a JSON array.
"""

from __future__ import annotations

import io
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake import schemas
from delaylake.functions.columns import literal_map
from delaylake.operators.frames import create_report_df, compute_task_count
from delaylake.sources.formats import csv_records, json_records, typed_json_records
from delaylake.sources.framing import (
    WHOLE_FILE,
    FileSplit,
    compute_file_splits,
    read_records,
)
from delaylake.storage.folders import Folder

# Estimated cost of opening a file, in bytes read. The minimum work per task is ten times this.
_OPEN_COST_BYTES = 64 * 2**10
_ROWS_PER_BATCH = 10_000
_BYTES_PER_BATCH = 16 * 2**20

_FILE_ENTRY_SCHEMA = pa.schema({"file_path": pa.string(), "size": pa.int64()})
_SPLIT_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "layout": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_TEXT_SCHEMA = pa.schema(
    dict.fromkeys(("file_path", "text", "read_error"), pa.string())
)


@dataclass(frozen=True)
class Source:
    """A file source: its subfolder, file suffix, target raw table and record parser."""

    name: str
    suffix: str
    table: str
    records: Callable[[DataFrame], DataFrame]


SOURCES = {
    source.name: source
    for source in (
        Source("ais", "json", "ais_positions", json_records),
        Source("weather", "json", "weather_reports", json_records),
        Source(
            "schedules",
            "csv",
            "vessel_schedules",
            partial(csv_records, fields=schemas.SCHEDULE),
        ),
        Source(
            "port_notices",
            "json",
            "port_notices",
            partial(typed_json_records, fields=schemas.NOTICE),
        ),
        Source(
            "media",
            "json",
            "media_files",
            partial(typed_json_records, fields=schemas.MEDIA_FILE),
        ),
    )
}


@dataclass(frozen=True)
class ReadLimits:
    """Size limits for a file split and for a source's write batch. Neither affects the output rows."""

    piece_bytes: int = 32 * 2**20
    batch_bytes: int = 512 * 2**30


def open_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a folder URI to a PyArrow file system and path, for use on executors."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def list_files(landing: Folder, sources: Iterable[Source]) -> DataFrame:
    """Recursively list files matching each source's folder and suffix, as ``source``, ``file_path`` and ``size``."""
    uri = landing.uri
    suffixes = {source.name: f".{source.suffix}" for source in sources}

    def expand_folders(
        batches: Iterator[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        """Replace folder entries, identified by a null size, with their contents."""
        store, root = open_filesystem(uri)
        for batch in batches:
            yield batch.filter(batch["size"].is_valid())
            for folder in (
                batch["file_path"].filter(batch["size"].is_null()).to_pylist()
            ):
                file_infos = store.get_file_info(
                    FileSelector(f"{root}/{folder}", True, recursive)
                )
                entries = (
                    (
                        entry.path[len(root) + 1 :],
                        None if entry.type == FileType.Directory else entry.size or 0,
                    )
                    for entry in file_infos
                )
                yield from (
                    _to_record_batch(chunk, _FILE_ENTRY_SCHEMA)
                    for chunk in batched(entries, _ROWS_PER_BATCH)
                )

    roots_df = create_report_df(
        landing.spark,
        [(name, None) for name in suffixes],
        {"file_path": "string", "size": "bigint"},
    )
    suffix = literal_map(suffixes)[F.col("source")]
    return (
        roots_df.mapInArrow(partial(expand_folders, recursive=False), roots_df.schema)
        .repartition(landing.spark.sparkContext.defaultParallelism, "file_path")
        .mapInArrow(partial(expand_folders, recursive=True), roots_df.schema)
        .withColumn("source", F.substring_index("file_path", "/", 1))
        .filter(F.col("size").isNotNull() & F.col("file_path").endswith(suffix))
    )


def read_files(
    landing: Folder,
    source: Source,
    files: DataFrame,
    file_count: int,
    total_bytes: int,
    max_file_bytes: int,
    limits: ReadLimits,
) -> DataFrame:
    """Read the listed ``files`` and return the ``file_path`` and ``text`` of each record.

    Every file also produces a marker row with null text, so empty files are tracked. An unreadable file
    produces only that row, with ``read_error`` set. A read error in a file that has already been
    split fails the task, since other tasks may have read their splits.
    """
    uri = landing.uri
    is_json = source.suffix == "json"
    split_bytes = limits.piece_bytes

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_file = partial(_open_file, *open_filesystem(uri))
        for batch in batches:
            rows = []
            for path, whole_file in _iter_splits(batch):
                splits = [whole_file]
                if whole_file.end > split_bytes:
                    # On error, fall back to a whole-file read, which either succeeds or reports the error.
                    with suppress(OSError), open_file(path) as stream:
                        splits = compute_file_splits(
                            stream, whole_file.end, is_json, split_bytes
                        )
                rows += [
                    (path, *split) for split in splits or [whole_file._replace(end=0)]
                ]
            yield _to_record_batch(rows, _SPLIT_SCHEMA)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_file = partial(_open_file, *open_filesystem(uri))
        rows = []
        buffered_bytes = 0
        for path, split in (
            entry for batch in batches for entry in _iter_splits(batch)
        ):
            records, read_error = [], None
            try:
                with open_file(path) as stream:
                    records = read_records(stream, split, is_json)
            except OSError as error:
                if split.layout != WHOLE_FILE:
                    raise
                read_error = str(error)
            rows += [
                (path, None, read_error),
                *((path, record.decode(errors="replace"), None) for record in records),
            ]
            buffered_bytes += split.end - split.start
            if buffered_bytes >= _BYTES_PER_BATCH or len(rows) >= _ROWS_PER_BATCH:
                yield _to_record_batch(rows, _TEXT_SCHEMA)
                rows, buffered_bytes = [], 0
        yield _to_record_batch(rows, _TEXT_SCHEMA)

    cost_bytes = total_bytes + file_count * _OPEN_COST_BYTES
    min_task_bytes = 10 * _OPEN_COST_BYTES
    task_count = compute_task_count(
        landing.spark, cost_bytes, min_task_bytes, max(min_task_bytes, 4 * split_bytes)
    )
    splits_df = files.select(
        "file_path",
        F.lit(WHOLE_FILE).alias("layout"),
        F.lit(0).cast("long").alias("start"),
        F.col("size").alias("end"),
    ).repartition(task_count, "file_path")
    if max_file_bytes > split_bytes:
        splits_df = splits_df.mapInArrow(
            split_files, splits_df.schema.toNullable()
        ).repartition(task_count, "file_path", "start")
    return splits_df.mapInArrow(
        read_splits, "file_path string, text string, read_error string"
    )


def _open_file(store: FileSystem, root: str, path: str) -> io.BufferedReader:
    return io.BufferedReader(store.open_input_file(f"{root}/{path}"), _OPEN_COST_BYTES)


def _iter_splits(batch: pa.RecordBatch) -> Iterator[tuple[str, FileSplit]]:
    return ((row.pop("file_path"), FileSplit(**row)) for row in batch.to_pylist())


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [list(column) for column in zip(*rows, strict=True)] or [[]] * len(schema),
        schema,
    )

"""Restore an archive's landing files and split its history into batches for replay."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.operators.frames import union_all
from delaylake.sources.datasets import Archive
from delaylake.sources.landing import open_filesystem
from delaylake.storage.folders import Folder


def restore_files(files: DataFrame, landing: Folder) -> None:
    """Write rows of ``file_path`` and ``file_text`` as files under ``landing``, from the executors.

    Each file is written to a temporary path and renamed when complete, so tasks can safely be retried.
    """
    root_uri = landing.uri

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = open_filesystem(root_uri)
        for batch in batches:
            for path, text in zip(
                *(column.to_pylist() for column in batch.columns), strict=True
            ):
                target_path = _resolve_safe_path(root, path)
                folder = posixpath.dirname(target_path)
                temp_path = f"{folder}/.{uuid.uuid4().hex}"
                file_system.create_dir(folder)
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(text.encode())
                file_system.move(temp_path, target_path)
            yield batch.select(["file_path"])

    written_df = files.select("file_path", "file_text").mapInArrow(
        write_files, "file_path string"
    )
    written_df.write.format("noop").mode("append").save()


def split_by_load_time(
    archive: Archive, tables: Sequence[str], period_count: int = 3
) -> list[Archive]:
    """Split the history of ``tables`` into ``period_count`` equal load-time periods, oldest first."""
    load_times_df = union_all(
        archive.table(name).select("loaded_at") for name in tables
    )
    earliest, latest = load_times_df.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if earliest is None:
        return [archive]
    split_points = [
        earliest + (latest - earliest) * step / period_count
        for step in range(1, period_count)
    ]
    boundaries = [archive.loaded_from, *split_points, archive.loaded_before]
    return [archive.loaded(start, end) for start, end in pairwise(boundaries)]


def _resolve_safe_path(root: str, relative_path: str) -> str:
    target_path = posixpath.normpath(posixpath.join(root, relative_path))
    if not target_path.startswith(root.rstrip("/") + "/"):
        raise ValueError(
            f"file path {relative_path!r} leads outside the landing folder"
        )
    return target_path

"""Intermediate results, kept on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from delaylake.storage.folders import Folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path in the folder that the cluster names in ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Create a folder at a :func:`new_scratch_path`. It is deleted on application exit."""
    return Folder(spark, new_scratch_path(spark, prefix)).create_until_exit()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, so results shared by several steps are computed once.

    Spark then also knows their actual size, and broadcasts them in a join only if they are small. The
    table is deleted on application exit; use a :class:`ScratchSpace` to release tables sooner.
    """
    return _write_and_read_back(
        rows, (create_scratch_folder(rows.sparkSession, "rows") / "table").path
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table on context exit so streaming jobs do not leak files."""
    spark = rows.sparkSession
    with Folder(spark, _get_checkpoint_dir(spark)).temporary("rows") as folder:
        yield _write_and_read_back(rows, folder.path)


class ScratchSpace(ExitStack):
    """Tracks a job's intermediate tables and deletes them all when the context exits."""

    def __init__(self) -> None:
        super().__init__()
        self._tables: dict[int, ExitStack] = {}

    def store(self, rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize ``rows``, then release the ``replacing`` table, if given."""
        cleanup_stack = self.enter_context(ExitStack())
        stored_df = cleanup_stack.enter_context(materialized(rows))
        if replacing is not None:
            self.release(replacing)
        self._tables[id(stored_df)] = cleanup_stack
        return stored_df

    def release(self, *tables: DataFrame) -> None:
        """Delete tables created by :meth:`store` that are no longer needed."""
        for stored_df in tables:
            self._tables.pop(id(stored_df)).close()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors until the context exits. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="delaylake-"))
    return sc.getCheckpointDir()

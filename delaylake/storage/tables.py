"""Parquet tables with atomic, idempotent writes.

A table is stored as ``<table>/<version>/<label>/*.parquet``. Each write has a label, such as a
micro-batch ID, that acts as an idempotency key. An existing label is not written again, which makes
it safe to retry an interrupted job.

Each write also creates a *receipt*, a small commit marker file in a single flat directory. A stream
that reads the receipts never lists a data directory that it has already consumed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from delaylake.functions.columns import optimization_barrier
from delaylake.schemas import Schema, to_ddl
from delaylake.storage.folders import Folder, VersionedFolder

BASE_LABEL = "base"

# Larger writes get one receipt per shard of their files. Together, these limits bound the batch size.
BYTES_PER_RECEIPT = 2**31
RECEIPTS_PER_BATCH = 64

_RECEIPTS, _NOTES = "_receipts", "_notes.json"

# By default the file source skips files that are a week older than the newest one.
_NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


class ModelMismatchError(ValueError):
    """The text model used to append to or search a table differs from the one that wrote it."""


class Table(VersionedFolder):
    """A table with a declared schema that supports full overwrites and appends.

    Rows within each file are sorted by the SQL expressions in ``sort_by``, which enables data
    skipping for filters on them. ``after_write`` is called after each write is published.
    """

    def __init__(
        self,
        folder: Folder,
        schema: Schema,
        sort_by: Sequence[str] = (),
        after_write: Callable[[], None] = lambda: None,
    ) -> None:
        super().__init__(folder)
        self.schema = schema
        self._sort_by = sort_by
        self._after_write = after_write

    def create(self) -> None:
        """Create the table if it does not exist, preserving any existing rows."""
        self.current.create()

    def labels(self) -> list[str]:
        """Return the labels of the writes in the current version."""
        return [name for name in self.current.names() if not name.startswith("_")]

    def holds(self, label: str) -> bool:
        """Return whether the write with this label is fully committed, including its receipts."""
        return (self.current / _RECEIPTS / f"{label}.0").exists()

    def notes(self) -> dict:
        """Return the metadata recorded by the job that created the current version."""
        return (self.current / _NOTES).read_json() or {}

    def require_model(self, version: str, claim: bool = False) -> None:
        """Raise on a text model mismatch. With ``claim``, record ``version`` if the table has no metadata."""
        metadata = self.notes()
        if metadata.get("model", version) != version:
            raise ModelMismatchError(
                f"{self.folder.path} was written by {metadata['model']}, not {version}; rebuild it first"
            )
        if claim and not metadata:
            (self.current / _NOTES).write_json({"model": version})

    def read(self) -> DataFrame:
        """Return a snapshot of the published rows. Later writes do not affect the returned DataFrame."""
        return self._scan(self.spark.read)

    def read_label(self, *labels: str) -> DataFrame:
        """Read the rows written under the given labels."""
        version_dir = self.current
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            *((version_dir / label).path for label in labels)
        )

    def read_stream(self) -> DataFrame:
        """Stream each row of the current version once, in write order and in size-limited batches.

        Intended for Spark's stateful operators. Unlike ``receipts``, it lists all directories on each trigger.
        """
        max_batch_bytes = BYTES_PER_RECEIPT * RECEIPTS_PER_BATCH
        return self._scan(
            self.spark.readStream.options(
                maxBytesPerTrigger=max_batch_bytes, **_NO_FILE_AGE_LIMIT_OPTIONS
            )
        )

    def receipts(self, bounded: bool = True) -> DataFrame:
        """Return the change feed of the current version: a stream of its receipts in write order."""
        receipts_dir = self.current / _RECEIPTS
        receipts_dir.create()
        rate_limit_options = (
            {"maxFilesPerTrigger": RECEIPTS_PER_BATCH} if bounded else {}
        )
        reader = self.spark.readStream.options(
            **rate_limit_options, **_NO_FILE_AGE_LIMIT_OPTIONS
        )
        return reader.json(
            receipts_dir.path, schema="label string, share int, shares int"
        )

    def read_receipts(self, receipts: Sequence[Row]) -> DataFrame:
        """Read the rows referenced by the given receipts."""
        df = self.read_label(
            *(receipt.label for receipt in receipts if receipt.shares == 1)
        )
        for label, num_shards in {
            (receipt.label, receipt.shares)
            for receipt in receipts
            if receipt.shares > 1
        }:
            shard_ids = [
                receipt.share for receipt in receipts if receipt.label == label
            ]
            shard_id = F.pmod(F.xxhash64("_metadata.file_name"), F.lit(num_shards))
            df = df.union(self.read_label(label).filter(shard_id.isin(shard_ids)))
        return df

    def replace(
        self, rows: DataFrame, label: str = BASE_LABEL, notes: Mapping | None = None
    ) -> None:
        """Overwrite the table by publishing ``rows`` as a new version. ``rows`` may be derived from this table."""

        def write_version(staging_dir: Folder) -> None:
            self._write(rows, staging_dir / label)
            _leave_receipts(staging_dir, label)
            if notes:
                (staging_dir / _NOTES).write_json(notes)

        self._publish_version(write_version)
        self._after_write()

    def append(self, rows: DataFrame, label: str) -> None:
        """Append ``rows`` unless a write with this label has already been published."""
        version_dir = self.current
        if not (version_dir / label).exists():
            version_dir.create()
            self._publish(
                lambda staging_dir: self._write(rows, staging_dir), version_dir / label
            )
        self._after_write()
        _leave_receipts(version_dir, label)

    def _scan(self, reader) -> DataFrame:
        version_dir = self.current
        if not version_dir.exists():
            version_dir.create()
        return reader.schema(to_ddl(self.schema)).parquet(
            version_dir.path, recursiveFileLookup=True
        )

    def _write(self, rows: DataFrame, target: Folder) -> None:
        rows = rows.selectExpr(
            *(
                f"CAST(`{name}` AS {data_type}) AS `{name}`"
                for name, data_type in self.schema.items()
            )
        )
        if self._sort_by:
            rows = rows.sortWithinPartitions(*map(F.expr, self._sort_by))
        rows.write.parquet(target.path)


def _leave_receipts(version: Folder, label: str) -> None:
    """Write one receipt per shard. Shard 0 is written last, so its receipt marks the write as committed."""
    num_shards = max(1, math.ceil((version / label).size_bytes() / BYTES_PER_RECEIPT))
    for shard_id in reversed(range(num_shards)):
        receipt = version / _RECEIPTS / f"{label}.{shard_id}"
        if not receipt.exists():
            receipt.write_json(
                {"label": label, "share": shard_id, "shares": num_shards}
            )


class KeyedTable:
    """A merge-on-read table in which an upsert replaces all rows for the incoming keys.

    An upsert writes only the incoming rows, with a higher revision, and reads filter out the
    superseded rows. Write cost therefore scales with the size of the change, not of the table.

    Compaction rewrites the whole table. It is due once there are more than ``max_revisions`` upserts
    totaling at least half the size of the base data, so its cost also scales with the changes. If
    ``compacts_itself`` is set, compaction runs automatically before an upsert when due.
    """

    def __init__(
        self,
        folder: Folder,
        schema: Schema,
        keys: Sequence[str],
        max_revisions: int = 12,
        compacts_itself: bool = True,
        after_write: Callable[[], None] = lambda: None,
    ) -> None:
        self.schema = schema
        self.keys = list(keys)
        self.max_revisions = max_revisions
        self.compacts_itself = compacts_itself
        self.revisions = Table(
            folder, schema | {"revision": "int"}, after_write=after_write
        )

    def holds(self, label: str) -> bool:
        return self.revisions.holds(label)

    def read(self) -> DataFrame:
        """Return the rows of the latest revision for each key."""
        stored_df = self.revisions.read()
        if len(self.revisions.labels()) <= 1:
            return stored_df.drop("revision")
        key = F.struct(*self.keys)
        latest_revisions = (
            stored_df.filter(F.col("revision") > 0)
            .groupBy(key.alias("revised_key"))
            .agg(F.max("revision").alias("newest"))
            # The optimization barrier lets adaptive query execution split a skewed key in the join below.
            .withColumn("revised_key", optimization_barrier(F.col("revised_key")))
        )
        is_superseded = (key == F.col("revised_key")) & (
            F.col("revision") < F.col("newest")
        )
        return stored_df.join(latest_revisions, is_superseded, "left_anti").drop(
            "revision"
        )

    def read_label(self, label: str) -> DataFrame:
        """Read the rows of a single upsert that has not been compacted yet."""
        return self.revisions.read_label(label).drop("revision")

    def replace(self, rows: DataFrame, label: str = BASE_LABEL) -> None:
        """Overwrite the table with ``rows``."""
        self.revisions.replace(rows.withColumn("revision", F.lit(0)), label)

    def upsert(self, rows: DataFrame, label: str) -> None:
        """Insert or replace the keys in ``rows``. Retrying the latest label is a no-op."""
        if self.compacts_itself and label not in self.revisions.labels():
            self.compact_if_due()
        self.revisions.append(
            rows.withColumn("revision", F.lit(len(self.revisions.labels()))), label
        )

    def compact_if_due(self) -> bool:
        """Compact the table if the thresholds are met, and return whether compaction ran."""
        labels = self.revisions.labels()
        version_dir = self.revisions.current
        if len(labels) <= self.max_revisions:
            return False
        # If there is no base write, use the stream's first write as the base.
        base_dir = version_dir / (BASE_LABEL if BASE_LABEL in labels else labels[0])
        if is_due := version_dir.size_bytes() >= 1.5 * base_dir.size_bytes():
            self.revisions.replace(
                self.read().withColumn("revision", F.lit(0)),
                notes=self.revisions.notes(),
            )
        return is_due

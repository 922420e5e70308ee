"""Group texts by shared blocking key, optimised for very many keys that are nearly all unique.

One Spark row per key would take several times the size of the corpus. Instead, keys are shuffled in
packed arrays (packets), one per *cell* (a partition of the key space), and only colliding keys are
expanded into rows. The number of cells is chosen so that each fits in task memory. When there are so
many cells that packets would be nearly empty, a two-stage shuffle first routes them to a region of
cells, where they are repacked.

To avoid skew, the postings of a hot key are never all sent to its cell. Each task sends only its
first few, which is enough to determine the bucket's hub (its representative). The overflow postings
are distributed evenly across partitions and get their hub through a join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from delaylake.llm.arrays import (
    distinct,
    index_in,
    is_run_start,
    index_in_run,
    frequent_values,
)
from delaylake.llm.batches import iter_slices, with_session_config
from delaylake.llm.words import concat_utf8
from delaylake.operators.joins import lookup_join
from delaylake.storage.scratch import ScratchSpace

_POSTINGS_PER_TASK = 8
_RELATED_KEY_THRESHOLD = 3
_CHUNK_BYTES = 2**22
_CHUNK_ROWS = 2**15

# An entry is 64 bits: the cell, the rest of the key, and a probe flag in the lowest bit. Only the
# five low bytes are sent to the cell. A collision in those bytes just adds a false-positive candidate.
_WIRE_BYTES = 5
_WIRE_BITS = 8 * _WIRE_BYTES

# The keys produce by far the largest shuffle files, which would otherwise remain until garbage collection.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_PACKET_SCHEMA = "task int, is_surplus boolean, entries binary, handles binary"
_POSTING_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("key", "hub", "handle", "shared"), pa.int64()),
        "seeks": pa.bool_(),
    }
)


class BlockingKeys(NamedTuple):
    """The 64-bit blocking ``keys`` for a batch of texts, with the source row index of each key.

    Two texts that share a key are a candidate pair if it is a probe key (``seeks``) for at least one.
    """

    rows: np.ndarray
    keys: np.ndarray
    seeks: np.ndarray


@dataclass(frozen=True)
class KeyExchange:
    """Groups approximately ``text_count`` texts by shuffling the blocking keys that ``sign`` generates.

    Uses a single-stage shuffle when ``cells`` is at most ``fan_out``.
    """

    sign: Callable[[pa.Array], BlockingKeys]
    text_count: int
    cells: int
    fan_out: int

    @property
    def handle(self) -> Column:
        """The compact text id shuffled with each key: an ``item`` hash prefix long enough to rarely collide."""
        return F.shiftrightunsigned("item", 64 - 8 * self._handle_bytes)

    def candidate_groups(self, texts: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Return ``hub``, ``handle``, ``seeks`` and the ``shared`` key count. Every candidate pair shares a hub.

        ``texts`` must have an ``item`` hash for each ``text``. A bucket's hub is its minimum handle.
        Buckets with the same hub form one group, so near-duplicates are paired roughly once rather
        than once per key.
        """
        packets = (
            with_session_config(
                texts.select(self.handle.alias("handle"), "item", "text"),
                _SHUFFLE_CLEANUP_CONFIG,
            )
            # Sorting makes duplicates adjacent and keeps the packets deterministic across task retries.
            .sortWithinPartitions("handle", "item").mapInArrow(
                self.scatter, _PACKET_SCHEMA
            )
        )
        dispatch = partial(_dispatch_packets, handle_bytes=self._handle_bytes)
        if self._region_cells > 1:
            repack = partial(
                dispatch,
                work=partial(_partition_by_cell, handle_bytes=self._handle_bytes),
                forward=lambda p: p,
            )
            packets = packets.repartitionById(
                self.cells + self._region_cells, "task"
            ).mapInArrow(repack, _PACKET_SCHEMA)
        build_postings = partial(
            dispatch,
            work=_build_buckets,
            forward=partial(_overflow_postings, handle_bytes=self._handle_bytes),
        )
        partitioned = packets.repartitionById(self.cells, "task")
        postings = scratch.store(
            partitioned.mapInArrow(build_postings, from_arrow_schema(_POSTING_SCHEMA))
        )
        hubs = postings.where(F.col("handle").isNull()).select("key", "hub")
        overflow = lookup_join(
            postings.where(F.col("hub").isNull()).drop("hub"), hubs, "key", "inner"
        )
        members = postings.where(F.col("key").isNull()).unionByName(overflow)
        groups = scratch.store(_aggregate_members(members), replacing=postings)

        # A near-duplicate cluster has several hubs because each text lacks some keys. Merge them into the smallest.
        related = groups.where(
            (F.col("shared") >= _RELATED_KEY_THRESHOLD)
            & (F.col("hub") != F.col("handle"))
        )
        parent_hubs = related.groupBy(F.col("handle").alias("hub")).agg(
            F.min("hub").alias("leader")
        )
        merged = lookup_join(groups, parent_hubs, "hub").withColumn(
            "hub", F.coalesce("leader", "hub")
        )
        return scratch.store(_aggregate_members(merged), replacing=groups)

    def scatter(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the shuffle packets for one partition of texts."""
        hot_entries = np.empty(0, np.uint64)
        task_salt = None
        for chunk in _deduplicate_chunks(batches):
            task_salt = task_salt or chunk["item"][0].as_py()
            entries, handles = self._entries(chunk)
            is_overflow, hot_entries = _find_overflow(entries, handles, hot_entries)
            overflow_partitions = np.full(
                is_overflow.sum(), chunk["item"][0].as_py() % self.cells
            )
            yield _encode_packets(
                overflow_partitions,
                True,
                entries[is_overflow],
                8,
                handles[is_overflow],
                self._handle_bytes,
            )

            entries = entries[~is_overflow]
            handles = handles[~is_overflow]
            if (region_size := self._region_cells) == 1:
                yield from _partition_by_cell(entries, handles, self._handle_bytes)
            else:
                region_partitions = (
                    entries >> _WIRE_BITS
                ) // region_size * region_size + task_salt % region_size
                yield _encode_packets(
                    region_partitions, False, entries, 8, handles, self._handle_bytes
                )

    @property
    def _handle_bytes(self) -> int:
        return min(8, max(5, math.ceil(self.text_count.bit_length() / 8) + 2))

    @property
    def _region_cells(self) -> int:
        return 1 if self.cells <= self.fan_out else math.isqrt(self.cells)

    def _entries(self, chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        entries, handles = [], []
        for row_slice in iter_slices(chunk["text"]):
            row_indices, keys, is_probe = self.sign(chunk["text"][row_slice])
            cell_ids = (keys >> _WIRE_BITS) * self.cells >> (64 - _WIRE_BITS)
            entries.append(
                cell_ids << _WIRE_BITS | keys & (2**_WIRE_BITS - 2) | is_probe
            )
            handles.append(chunk["handle"][row_slice].to_numpy()[row_indices])
        return np.concatenate(entries), np.concatenate(handles)


def _aggregate_members(members: DataFrame) -> DataFrame:
    return members.groupBy("hub", "handle").agg(
        F.bool_or("seeks").alias("seeks"), F.sum("shared").alias("shared")
    )


def _deduplicate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield chunks containing only the first row for each ``item``. Duplicates must be adjacent in the input."""
    previous_item = None
    for batch in batches:
        items = batch["item"].to_numpy()
        is_first = is_run_start(items)
        is_first[0], previous_item = items[0] != previous_item, items[-1]
        for row_slice in iter_slices(batch["text"], _CHUNK_BYTES, _CHUNK_ROWS):
            if is_first[row_slice].any():
                yield batch[row_slice].filter(is_first[row_slice])


def _find_overflow(
    entries: np.ndarray, handles: np.ndarray, hot_entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of entries over the per-task limit, and the updated hot entries that have exhausted it."""
    updated_hot_entries = distinct(
        np.concatenate(
            [hot_entries, frequent_values(entries, more_than=_POSTINGS_PER_TASK)]
        )
    )
    hot_idx = np.flatnonzero(index_in(entries, updated_hot_entries) >= 0)
    hot_idx = hot_idx[np.lexsort((handles[hot_idx], entries[hot_idx]))]
    is_overflow = np.zeros(len(entries), bool)
    is_overflow[hot_idx] = (index_in_run(entries[hot_idx]) >= _POSTINGS_PER_TASK) | (
        index_in(entries[hot_idx], hot_entries) >= 0
    )
    return is_overflow, updated_hot_entries


def _partition_by_cell(
    entries: np.ndarray, handles: np.ndarray, handle_bytes: int
) -> Iterator[pa.RecordBatch]:
    yield _encode_packets(
        entries >> _WIRE_BITS, False, entries, _WIRE_BYTES, handles, handle_bytes
    )


def _encode_packets(
    partition_ids: np.ndarray,
    is_overflow: bool,
    entries: np.ndarray,
    entry_bytes: int,
    handles: np.ndarray,
    handle_bytes: int,
) -> pa.RecordBatch:
    """Build one row per target partition, packing the low bytes of its entries and handles."""
    partition_ids = partition_ids.astype(
        np.min_scalar_type(partition_ids.max(initial=0))
    )
    order = np.argsort(partition_ids, kind="stable")
    starts = np.flatnonzero(is_run_start(partition_ids[order]))

    def pack_ints(values: np.ndarray, width: int) -> pa.Array:
        data = np.ndarray(
            len(values), f"V{width}", values[order], strides=(8,)
        ).tobytes()
        offsets = np.append(starts, len(values)).astype(np.int32) * width
        return pa.Array.from_buffers(
            pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        )

    return pa.record_batch(
        {
            "task": partition_ids[order[starts]].astype(np.int32),
            "is_surplus": np.full(len(starts), is_overflow),
            "entries": pack_ints(entries, entry_bytes),
            "handles": pack_ints(handles, handle_bytes),
        }
    )


def _decode_packets(
    packets: pa.RecordBatch, handle_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode packets into full 64-bit entries and their handles. All packets must use the same encoding."""

    def unpack_ints(data: bytes, width: int) -> np.ndarray:
        return np.ndarray(
            len(data) // width, "<u8", data + bytes(8), strides=(width,)
        ) & (256**width - 1)

    handles = unpack_ints(concat_utf8(packets["handles"])[0], handle_bytes)
    entry_data = concat_utf8(packets["entries"])[0]
    entries = unpack_ints(entry_data, entry_bytes := len(entry_data) // len(handles))
    if entry_bytes == _WIRE_BYTES:
        entries |= packets["task"][0].as_py() << _WIRE_BITS
    return entries, handles.view(np.int64)


def _dispatch_packets(
    batches: Iterator[pa.RecordBatch],
    handle_bytes: int,
    work: Callable[[np.ndarray, np.ndarray], Iterator[pa.RecordBatch]],
    forward: Callable[[pa.RecordBatch], pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stream overflow packets through ``forward``. Decode and buffer the rest, then pass them to ``work``."""
    buffered = []
    for packets in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["entries"], _CHUNK_BYTES)
    ):
        is_overflow = packets["is_surplus"].to_numpy(zero_copy_only=False)
        if is_overflow.any():
            yield forward(packets.filter(is_overflow))
        if not is_overflow.all():
            buffered.append(_decode_packets(packets.filter(~is_overflow), handle_bytes))
    if buffered:
        entries, handles = map(np.concatenate, zip(*buffered, strict=True))
        buffered.clear()
        yield from work(entries, handles)


def _overflow_postings(packets: pa.RecordBatch, handle_bytes: int) -> pa.RecordBatch:
    entries, handles = _decode_packets(packets, handle_bytes)
    return _build_posting_batch(
        key=entries >> 1,
        handle=handles,
        shared=np.ones_like(handles),
        seeks=entries & 1 == 1,
    )


def _build_buckets(
    entries: np.ndarray, handles: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """For one cell, yield the hub of each key that may have overflow postings, then the bucket members."""
    keys = _find_probed_shared_keys(entries)
    bucket_ids = index_in(entries >> 1, keys)
    in_bucket = bucket_ids >= 0
    bucket_ids = bucket_ids[in_bucket]
    handles = handles[in_bucket]
    is_probe = entries[in_bucket] & 1 == 1
    hubs = np.full(len(keys), np.iinfo(np.int64).max)
    np.minimum.at(hubs, bucket_ids, handles)

    may_have_overflow = (
        np.bincount(bucket_ids, minlength=len(keys)) >= _POSTINGS_PER_TASK
    )
    yield _build_posting_batch(key=keys[may_have_overflow], hub=hubs[may_have_overflow])

    has_multiple_texts = (
        np.bincount(bucket_ids[handles != hubs[bucket_ids]], minlength=len(keys)) > 0
    )
    members = pd.DataFrame(
        {
            "bucket": bucket_ids,
            "hub": hubs[bucket_ids],
            "handle": handles,
            "seeks": is_probe,
        }
    )
    members = members[
        (has_multiple_texts | may_have_overflow)[bucket_ids]
    ].drop_duplicates()
    yield _build_posting_batch(
        **members.groupby(["hub", "handle", "seeks"], sort=False)
        .size()
        .reset_index(name="shared")
    )


def _find_probed_shared_keys(entries: np.ndarray) -> np.ndarray:
    """Return repeated keys that have a probe. Probes sort last within a key, so comparing neighbours suffices."""
    sorted_entries = np.sort(entries)
    return distinct(
        sorted_entries[1:][sorted_entries[1:] == sorted_entries[:-1] | 1] >> 1
    )


def _build_posting_batch(**columns: np.ndarray) -> pa.RecordBatch:
    """Build a batch with the posting schema, filling omitted columns with nulls."""
    num_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(num_rows, field.type))
            for field in _POSTING_SCHEMA
        ],
        _POSTING_SCHEMA,
    )

"""Sorted row numbering and deterministic random numbers, without a single-task bottleneck."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.operators.frames import create_report_df
from delaylake.operators.joins import lookup_join
from delaylake.storage.scratch import ScratchSpace

# monotonically_increasing_id stores the row number in this many low bits, and the partition ID above them.
_ROW_BITS = 33


def hash_uniform(*keys: Column | str) -> Column:
    """Return a pseudorandom number in the open interval (0, 1) that depends only on ``keys``."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / 2.0**52


def with_global_position(
    df: DataFrame, order_by: Sequence[Column | str], scratch: ScratchSpace
) -> DataFrame:
    """Add ``position``, the zero-based row number by ``order_by``. Valid only while ``scratch`` is open.

    Rows are range-partitioned and sorted, and only the partition sizes are collected to the driver.
    """
    sorted_df = scratch.store(
        df.orderBy(*order_by).withColumn("position", F.monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_partition", F.shiftright("position", _ROW_BITS))
    partition_sizes = dict(sorted(sorted_df.groupBy("_partition").count().collect()))
    partition_offsets = create_report_df(
        df.sparkSession,
        zip(
            partition_sizes,
            accumulate(partition_sizes.values(), initial=0),
            strict=False,
        ),
        {"_partition": "bigint", "_before": "bigint"},
    )
    return (
        sorted_df.join(F.broadcast(partition_offsets), "_partition")
        .withColumn("position", F.col("_before") + F.col("position") % 2**_ROW_BITS)
        .drop("_partition", "_before")
    )


def with_group_position(
    df: DataFrame, key: str, order_by: Sequence[Column | str], scratch: ScratchSpace
) -> DataFrame:
    """Like :func:`with_global_position`, but restart from 0 for each ``key`` value. A group may span many tasks."""
    # Wrap the key in a struct for a null-safe join, so rows with a null key are numbered as one group.
    numbered_df = with_global_position(df, [key, *order_by], scratch).withColumn(
        "_key", F.struct(key)
    )
    group_offsets = numbered_df.groupBy("_key").agg(F.min("position").alias("_first"))
    return (
        lookup_join(numbered_df, group_offsets, "_key")
        .withColumn("position", F.col("position") - F.col("_first"))
        .drop("_key", "_first")
    )

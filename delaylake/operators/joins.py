"""Equi-joins that handle data skew, such as one vessel, port or word dominating the data.

A side is broadcast only if Spark finds it to be small, or if its rows have been counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.functions.columns import optimization_barrier
from delaylake.operators.frames import all_not_null, compute_task_count, union_all

# Minimum and maximum output rows to target per task in a many-to-many join.
PAIRS_PER_TASK = (50_000, 5_000_000)

# Salt buckets are hash-partitioned, so each task needs several for the load to be balanced.
_SALT_BUCKETS_PER_TASK = 4

# A million rows of a few numeric columns make a hash table of well under 100 MB.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(rows: DataFrame, count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, numeric DataFrame unless it exceeds ``BROADCAST_ROWS``.

    Broadcasting avoids shuffling the other side, such as a table of long texts. ``count`` is an
    upper bound on the number of rows, if one is already known.
    """
    return (
        F.broadcast(rows)
        if (rows.count() if count is None else count) <= BROADCAST_ROWS
        else rows
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed or null, to a ``lookup`` with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle. A lookup aggregated by the join key is already partitioned and skips that shuffle,
    silently disabling skew handling. An optimization barrier on its key forces the shuffle.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return rows.join(
        lookup.withColumn(keys[0], optimization_barrier(F.col(keys[0]))), keys, how
    )


def filter_by_batch_keys(
    existing: DataFrame, batch: DataFrame, *keys: str
) -> DataFrame:
    """Return the ``existing`` rows whose key occurs in ``batch``.

    An outer join from a batch to a large table shuffles the whole table. Semi-joining first lets
    Spark broadcast the keys of a small batch and shuffle only the matching rows.
    """
    return lookup_join(existing, batch.select(*keys).distinct(), keys, "left_semi")


def count_rows_per_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count ``left_rows`` and ``right_rows`` for each key on either side, including null keys."""
    combined = union_all(
        [left.select(*keys, F.lit(True).alias("is_left")), right.select(*keys)]
    )
    return combined.groupBy(*keys).agg(
        F.count("is_left").alias("left_rows"),
        (F.count("*") - F.count("is_left")).alias("right_rows"),
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame,
    how: str = "inner",
    pairs_per_task: tuple[int, int] = PAIRS_PER_TASK,
) -> DataFrame:
    """Run an inner or left many-to-many join, salting hot keys to balance output rows across tasks.

    AQE looks at input sizes and cannot detect join fan-out, so tasks are sized here using the
    ``key_counts`` from :func:`count_rows_per_key`. Each side of a hot key is split into salt buckets
    and replicated to every bucket of the other side. Bucket counts are proportional to the size of
    each side to minimize replication. Other keys are not replicated.
    """
    fanout = F.greatest(F.when(all_not_null(*keys), F.col("right_rows")), F.lit(1))
    pairs_per_key = F.col("left_rows").cast("double") * fanout
    total_pairs = key_counts.agg(F.zeroifnull(F.sum(pairs_per_key))).first()[0]
    num_tasks = compute_task_count(left.sparkSession, total_pairs, *pairs_per_task)
    if num_tasks == 1:
        return left.join(right, list(keys), how)

    required_buckets = F.ceil(
        pairs_per_key / total_pairs * num_tasks * _SALT_BUCKETS_PER_TASK
    )
    left_buckets = F.least(
        F.ceil(F.sqrt(required_buckets * F.col("left_rows") / fanout)), required_buckets
    )
    # Struct fields compare null-safely, so a hot null key is salted too.
    hot_keys = key_counts.filter(required_buckets > 1).select(
        F.struct(*keys).alias("_key"),
        left_buckets.alias("_left_shares"),
        F.least(F.ceil(required_buckets / left_buckets), fanout).alias("_right_shares"),
    )
    salted_keys = [*keys, "_left_share", "_right_share"]
    salted_left = _salt_and_replicate(
        left, keys, hot_keys, "_left", "_right"
    ).repartition(num_tasks, *salted_keys)
    salted_right = _salt_and_replicate(
        right.filter(all_not_null(*keys)), keys, hot_keys, "_right", "_left"
    )
    return (
        salted_left.join(
            salted_right.withColumnRenamed("_is_copied", "_partner"), salted_keys, how
        )
        # A replicated row always has a match, so drop replicas whose salt bucket happens to be empty.
        .filter(~F.col("_is_copied") | all_not_null("_partner")).drop(
            "_left_share", "_right_share", "_is_copied", "_partner"
        )
    )


def _salt_and_replicate(
    rows: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    own_side: str,
    other_side: str,
) -> DataFrame:
    """Assign each row one salt bucket on ``own_side`` and replicate it to every bucket on ``other_side``."""
    own_buckets, other_buckets = (
        F.coalesce(f"{side}_shares", F.lit(1)) for side in (own_side, other_side)
    )
    # Salting by row position also spreads duplicates. Sorting keeps positions stable across task retries.
    return (
        lookup_join(rows.withColumn("_key", F.struct(*keys)), hot_keys, "_key")
        .sortWithinPartitions(F.xxhash64(*rows.columns), *rows.columns)
        .withColumn(
            f"{own_side}_share",
            F.pmod(F.xxhash64(F.monotonically_increasing_id()), own_buckets),
        )
        .select(
            *rows.columns,
            f"{own_side}_share",
            F.explode(F.sequence(F.lit(0), other_buckets - 1)).alias(
                f"{other_side}_share"
            ),
            (other_buckets > 1).alias("_is_copied"),
        )
    )

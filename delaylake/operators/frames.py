"""General-purpose DataFrame helpers."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from delaylake.schemas import Schema, to_ddl


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def all_not_null(*columns: str) -> Column:
    """Test that all columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, with nulls sorting lowest.

    Uses an aggregate rather than a window, so each task reduces a hot key to one row before the
    shuffle. Ties are broken by the remaining columns, which makes the result deterministic.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    max_per_key = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("winner")
    )
    return max_per_key.select(*keys, "winner.*").select(*df.columns)


def distinct_except(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``existing``, using null-safe equality.

    Unlike ``subtract``, which joins first, this deduplicates rows before the shuffle.
    """
    flagged = union_all([df, existing.withColumn("_known", F.lit(True))])
    match_counts = flagged.groupBy(*df.columns).agg(F.count("_known").alias("_known"))
    return match_counts.where(F.col("_known") == 0).drop("_known")


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, which Spark does not do before deduplicating a stream."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema.toNullable())


def compute_task_count(
    spark: SparkSession, work: float, min_per_task: int, max_per_task: int
) -> int:
    """Return a task count of one per core, adjusted to keep the ``work`` per task within the bounds."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.floor(work / min_per_task)
    )
    return max(1, parallelism, math.ceil(work / max_per_task))


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df``, or return None if it exceeds ``max_rows`` so the caller can fall back to a join."""
    head = df.limit(max_rows + 1).toArrow()
    return head if head.num_rows <= max_rows else None


def prefilter_by_values(
    df: DataFrame, values_df: DataFrame, column: str, max_values: int = 5_000
) -> DataFrame:
    """Return a superset of the rows of ``df`` whose ``column`` value appears in ``values_df``.

    Up to ``max_values`` distinct values become an IN filter that lets the scan prune partitions, files
    and pages. Above that, ``df`` is returned unfiltered.
    """
    values = collect_if_small(values_df.select(column).distinct(), max_values)
    return (
        df
        if values is None
        else df.where(F.col(column).isin(values[column].to_pylist()))
    )


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as a job's row counts."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )

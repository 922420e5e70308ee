"""Utilities for applying vectorised Python functions to Spark's Arrow batches in bounded-size slices."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from delaylake.llm.arrays import lengths_to_offsets
from delaylake.schemas import Schema, to_ddl
from delaylake.session import derive_session

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Intermediate arrays are tens of times larger than the input text, and are fastest when they fit in CPU cache.
SLICE_SIZE = 2**18
SLICE_ROWS = 2**12

_STRIPE_CELLS = 2**12


def with_session_config(
    rows: DataFrame, settings: Mapping[str, str | int]
) -> DataFrame:
    """Rebind the DataFrame to an isolated session so that ``settings`` do not affect the caller's other jobs."""
    spark = rows.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return derive_session(spark, settings).table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def with_small_arrow_batches(rows: DataFrame) -> DataFrame:
    """Limit Arrow batches to 4 MB, since each task holds several off-heap copies of a batch."""
    return with_session_config(
        rows, {"spark.sql.execution.arrow.maxBytesPerBatch": 4_000_000}
    )


def iter_slices(
    values: pa.Array, size: int = SLICE_SIZE, rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield consecutive slices of a string or list array, each with at most ``size`` bytes or elements.

    A single value that exceeds the limit gets its own slice.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        max_stop = int(offsets.searchsorted(offsets[start] + size, "right")) - 1
        stop = min(max(max_stop, start + 1), start + rows)
        yield slice(start, stop)
        start = stop


def with_arrow_columns(
    rows: DataFrame,
    compute_fn: Callable[..., Columns],
    input_columns: list[Column | str],
    output_schema: Schema,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply ``compute_fn`` to ``input_columns`` as Arrow arrays and add the columns in ``output_schema``.

    Only the input columns are serialised to Python, and the first one determines the slice boundaries
    (see :func:`iter_slices`). Existing columns with the same name as an output are replaced.
    """
    spark_type = StructType.fromDDL(to_ddl(output_schema))
    fields = list(to_arrow_type(spark_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in iter_slices(columns[0], slice_size):
                results = compute_fn(*(column[row_slice] for column in columns))
                arrays = [
                    _as_arrow(results[field.name], field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so that Catalyst does not re-evaluate it for each filter on its output.
    compute_udf = F.arrow_udf(process_batches, spark_type).asNondeterministic()
    result_column = f"result_{uuid.uuid4().hex}"
    return (
        rows.withColumn(result_column, compute_udf(F.struct(*input_columns)))
        .withColumns({name: F.col(result_column)[name] for name in output_schema})
        .drop(result_column)
    )


def compute_histogram(
    texts: DataFrame, bin_fn: Callable[[pa.Array], np.ndarray], size: int
) -> np.ndarray:
    """Count the occurrences of each bin index in ``[0, size)`` that ``bin_fn`` returns for the ``text`` column.

    Each task emits one vector of partial counts, split into stripes that are summed in parallel. Task
    memory and result size therefore depend only on ``size``.
    """
    num_stripes = -(-size // _STRIPE_CELLS)
    schema = "stripe long, counts binary"

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_stripes * _STRIPE_CELLS, np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                np.add.at(counts, bin_fn(batch["text"][row_slice]), 1)
        yield _pack_stripes(dict(enumerate(counts.reshape(num_stripes, _STRIPE_CELLS))))

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in batches:
            for stripe, counts in _unpack_stripes(batch):
                totals[stripe] += counts
        yield _pack_stripes(totals)

    merged = (
        texts.select("text")
        .mapInArrow(count_partition, schema)
        .repartition("stripe")
        .mapInArrow(merge_counts, schema)
    )
    histogram = np.zeros((num_stripes, _STRIPE_CELLS), np.int64)
    for stripe, counts in _unpack_stripes(merged.toArrow()):
        histogram[stripe] = counts
    return histogram.ravel()[:size]


def _as_arrow(values: np.ndarray | pa.Array | list, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _pack_stripes(stripes: Mapping[int, np.ndarray]) -> pa.RecordBatch:
    """Serialise each non-zero stripe using the narrowest integer type that fits its counts."""
    packed = {
        stripe: counts.astype(np.min_scalar_type(counts.max())).tobytes()
        for stripe, counts in stripes.items()
        if counts.any()
    }
    return pa.record_batch(
        {
            "stripe": pa.array(packed.keys(), pa.int64()),
            "counts": pa.array(packed.values(), pa.binary()),
        }
    )


def _unpack_stripes(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray]]:
    for stripe, counts in zip(
        rows["stripe"].to_pylist(), rows["counts"].to_pylist(), strict=True
    ):
        yield stripe, np.frombuffer(counts, f"u{len(counts) // _STRIPE_CELLS}").astype(
            np.int64
        )

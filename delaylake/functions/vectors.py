"""Embedding vectors: float arrays for consumers, packed binary for intermediate results.

Spark interprets array lambdas and Parquet encodes arrays one element at a time. To avoid that
overhead, arithmetic runs on Arrow batches, always in double precision, and vectors that are shuffled
or stored for a later step are serialized as a single binary value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

DIMENSIONS = 768

# Compare similarities at this precision so that floating-point summation order cannot change a ranking.
SIMILARITY_DECIMALS = 6

# This many rows take 3 MB as doubles, versus 60 MB for a full Arrow batch of Spark's default size.
SLICE_ROWS = 512


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that applies ``func`` to ``SLICE_ROWS`` rows at a time, regardless of batch size."""

    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                yield func(batch.slice(start, SLICE_ROWS))

    return F.arrow_udf(process_slices, return_type)


def round_similarity(similarity: Column) -> Column:
    """Round a similarity to the precision used for ranking and thresholds."""
    return F.round(similarity, SIMILARITY_DECIMALS)


def cosine_similarity_to(vector: Column, query: Sequence[float] | None) -> Column:
    """Compute the cosine similarity to a constant query vector; null if either is null or all zeros."""
    if not any(query or ()):
        return F.lit(None).cast("double")
    normalized_query = np.divide(query, np.linalg.norm(query))

    def compute_similarities(arrays: pa.Array) -> pa.Array:
        matrix = _arrays_to_matrix(arrays, len(normalized_query)).astype(np.float64)
        return pa.array(
            normalize_rows(matrix) @ normalized_query, mask=~_valid_row_mask(matrix)
        )

    return sliced_udf(compute_similarities, "double")(vector)


def pack(vector: Column) -> Column:
    """Serialize an array to binary; null if it has the wrong size, has non-finite values or is all zeros."""

    def pack_slice(arrays: pa.Array) -> pa.Array:
        return to_packed(_arrays_to_matrix(arrays, DIMENSIONS))

    # Mark as nondeterministic so that a filter on the result is not pushed down, which would run the UDF twice.
    return sliced_udf(pack_slice, "binary").asNondeterministic()(vector)


def unpack_normalized_array(packed: Column) -> Column:
    """Deserialize a packed vector to an L2-normalized array of doubles."""

    def unpack_slice(vectors: pa.Array) -> pa.Array:
        return to_arrays(unpack_normalized_matrix(vectors))

    return sliced_udf(unpack_slice, "array<double>")(packed)


def fingerprint(*columns: Column) -> Column:
    """Compute a 128-bit hash for grouping identical vectors without using them as shuffle keys."""
    return F.concat_ws(
        ":", *(F.hex(F.xxhash64(F.lit(seed), *columns)) for seed in (1, 2))
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def unpack_matrix(packed: pa.Array) -> np.ndarray:
    """Return a zero-copy float32 matrix view of packed vectors, which must be non-null."""
    if not len(packed):
        return np.empty((0, DIMENSIONS), "<f4")
    _, offsets_buffer, data_buffer = packed.buffers()
    offset_type = np.int64 if pa.types.is_large_binary(packed.type) else np.int32
    offsets = np.frombuffer(
        offsets_buffer, offset_type, packed.offset + len(packed) + 1
    )
    return np.frombuffer(
        data_buffer[offsets[packed.offset] : offsets[-1]], "<f4"
    ).reshape(len(packed), DIMENSIONS)


def unpack_normalized_matrix(
    packed: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Unpack vectors, which must be non-null, into a matrix with rows L2-normalized in double precision."""
    matrix = np.empty((len(packed), DIMENSIONS), dtype)
    row_offset = 0
    for batch in pa.table({"vector": packed}).to_batches(SLICE_ROWS):
        matrix[row_offset : row_offset + len(batch)] = normalize_rows(
            unpack_matrix(batch["vector"]).astype(np.float64)
        )
        row_offset += len(batch)
    return matrix


def to_packed(matrix: np.ndarray) -> pa.Array:
    """Serialize matrix rows to packed vectors. Non-finite and all-zero rows become null."""
    rows = [row.tobytes() for row in matrix.astype("<f4", copy=False)]
    return pa.array(rows, pa.binary(), mask=~_valid_row_mask(matrix))


def to_arrays(matrix: np.ndarray, nulls: pa.BooleanArray | None = None) -> pa.Array:
    """Convert matrix rows to an Arrow list array."""
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=nulls)


def _arrays_to_matrix(arrays: pa.Array, width: int) -> np.ndarray:
    """Stack arrays into a matrix. Null elements become NaN, and arrays of the wrong size become zero rows."""
    has_expected_size = pc.list_value_length(arrays).fill_null(0).to_numpy() == width
    values = pc.list_flatten(arrays.filter(has_expected_size)).to_numpy(
        zero_copy_only=False
    )
    matrix = np.zeros((len(arrays), width), np.float32)
    matrix[has_expected_size] = values.reshape(-1, width)
    return matrix


def _valid_row_mask(matrix: np.ndarray) -> np.ndarray:
    return np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)

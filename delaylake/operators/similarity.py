"""Pairwise cosine similarity of query and candidate vectors, using tiled matrix multiplication in Spark tasks.

Both inputs are DataFrames with a packed ``vector`` column; their other column names must not overlap.
A task processes at most about ``TILE_ROWS`` rows of each input at a time, and emits only the pairs
chosen by a ``PairSelector``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from delaylake.functions.vectors import (
    SIMILARITY_DECIMALS,
    SLICE_ROWS,
    round_similarity,
    unpack_normalized_matrix,
)
from delaylake.operators.frames import collect_if_small
from delaylake.operators.joins import lookup_join, count_rows_per_key
from delaylake.storage.scratch import materialize

# Two tiles of 768-dimensional vectors and their score matrix take under 60 MB.
TILE_ROWS = 2_048

Pairs = tuple[np.ndarray, np.ndarray]

# Takes the score matrix (queries x candidates) and both tables; returns the row and column indices of pairs to keep.
PairSelector = Callable[[np.ndarray, pa.Table, pa.Table], Pairs]


def top_k_selector(k: int, candidate_id_col: str) -> PairSelector:
    """Build a selector for each query's top ``k`` candidates, breaking ties by ascending ``candidate_id_col``.

    Candidates are deduplicated by ID.
    """

    def select_top_k(scores: np.ndarray, _: pa.Table, candidates: pa.Table) -> Pairs:
        id_ranks = pc.rank(candidates[candidate_id_col], tiebreaker="dense")
        unique_indices = np.unique(id_ranks, return_index=True)[1]
        num_unique = len(unique_indices)
        limit = min(k, len(unique_indices))
        quantized_scores = np.rint(
            scores[:, unique_indices] * 10**SIMILARITY_DECIMALS
        ).astype(np.int64)
        top_k = np.argpartition(
            np.arange(num_unique) - quantized_scores * num_unique, limit - 1, axis=1
        )[:, :limit]
        return np.repeat(np.arange(len(scores)), limit), unique_indices[top_k.ravel()]

    return select_top_k


def threshold_selector(threshold: float) -> PairSelector:
    """Build a selector for all pairs whose similarity is at least ``threshold``."""
    return lambda scores, *_: np.nonzero(meets_threshold(scores, threshold))


def meets_threshold(scores: np.ndarray, threshold: float) -> np.ndarray:
    """Return a mask of the scores that are at least ``threshold`` after rounding to ``SIMILARITY_DECIMALS``."""
    return scores.round(SIMILARITY_DECIMALS) >= threshold


def rank_hits(
    hits: DataFrame, query_id_col: str, candidate_id_col: str, k: int
) -> DataFrame:
    """Return each query's top ``k`` hits with their ``hit_rank``. Spark applies the limit before the shuffle."""
    window = Window.partitionBy(query_id_col).orderBy(
        round_similarity(F.col("similarity")).desc(), candidate_id_col
    )
    return hits.withColumn("hit_rank", F.row_number().over(window)).filter(
        F.col("hit_rank") <= k
    )


def build_exact_matcher(
    queries: DataFrame, selector: PairSelector, tile_rows: int = TILE_ROWS
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that scores a DataFrame of candidates against every query.

    If the queries fit in one tile, they are broadcast and the candidates are scanned without a shuffle.
    Otherwise, both sides are partitioned into tiles.
    """
    query_table = collect_if_small(queries, tile_rows)
    if query_table is None:
        return lambda candidates: _match_in_one_cell(
            queries, candidates, selector, tile_rows
        )
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(query_table)

    def match(candidates: DataFrame) -> DataFrame:
        schema = _pair_schema(queries, candidates)
        return _map_tiles(
            candidates,
            lambda tile: _score_tile(broadcast_queries.value, tile, selector, schema),
            schema,
        )

    return match


def match_all_members(
    queries: DataFrame, candidates: DataFrame, selector: PairSelector
) -> DataFrame:
    """Score a large set of queries against every candidate, broadcasting the candidates if they fit in one tile."""
    candidate_table = collect_if_small(candidates, TILE_ROWS)
    if candidate_table is None:
        return _match_in_one_cell(queries, candidates, selector, TILE_ROWS)
    broadcast_candidates = queries.sparkSession.sparkContext.broadcast(candidate_table)
    schema = _pair_schema(queries, candidates)
    return _map_tiles(
        queries,
        lambda tile: _score_tile(tile, broadcast_candidates.value, selector, schema),
        schema,
    )


def match_within_cells(
    queries: DataFrame,
    candidates: DataFrame,
    selector: PairSelector,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Score each query against the candidates in the same ``cell``.

    Large cells are split into tiles according to their row counts, and the selector runs on each tile.
    Both inputs are read twice, first to count rows, so they should be materialized or cheap to recompute.
    """
    cell_sizes = count_rows_per_key(queries, candidates, ["cell"]).filter(
        F.least("left_rows", "right_rows") > 0
    )
    tile_counts = materialize(
        cell_sizes.select(
            "cell",
            F.ceil(F.col("left_rows") / tile_rows).alias("probe_tiles"),
            F.ceil(F.col("right_rows") / tile_rows).alias("member_tiles"),
        )
    )

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        row_hash = F.xxhash64(*df.drop("vector").columns)
        return (
            lookup_join(df, tile_counts, "cell", "inner")
            .select(
                # Both sides may derive from the same table, so alias the columns to disambiguate the cogroup.
                *(F.col(name).alias(name) for name in df.columns),
                F.pmod(row_hash, F.col(f"{side}_tiles")).alias(f"{side}_tile"),
                F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_tiles") - 1)).alias(
                    f"{other_side}_tile"
                ),
            )
            .groupBy("cell", "probe_tile", "member_tile")
        )

    schema = _pair_schema(queries.drop("cell"), candidates.drop("cell"))
    return (
        group_by_tile(queries, "probe", "member")
        .cogroup(group_by_tile(candidates, "member", "probe"))
        .applyInArrow(
            lambda left, right: _score_tile(left, right, selector, schema), schema
        )
    )


def _match_in_one_cell(
    queries: DataFrame, candidates: DataFrame, selector: PairSelector, tile_rows: int
) -> DataFrame:
    def prepare(df: DataFrame, row_id_col: str) -> DataFrame:
        # The row ID spreads identical rows across tiles. Materializing keeps it stable across reads.
        return materialize(
            df.withColumns(
                {"cell": F.lit(0), row_id_col: F.monotonically_increasing_id()}
            )
        )

    matches = match_within_cells(
        prepare(queries, "probe_no"),
        prepare(candidates, "member_no"),
        selector,
        tile_rows,
    )
    return matches.drop("probe_no", "member_no")


def _map_tiles(
    df: DataFrame, score_fn: Callable[[pa.Table], pa.Table], schema: StructType
) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                yield from score_fn(
                    pa.table(batch.slice(start, SLICE_ROWS))
                ).to_batches()

    return df.mapInArrow(score_batches, schema)


def _pair_schema(queries: DataFrame, candidates: DataFrame) -> StructType:
    fields = [
        field
        for field in (*queries.schema, *candidates.schema)
        if field.name != "vector"
    ]
    return StructType([*fields, StructField("similarity", DoubleType())]).toNullable()


def _score_tile(
    queries: pa.Table, candidates: pa.Table, selector: PairSelector, schema: StructType
) -> pa.Table:
    scores = (
        unpack_normalized_matrix(queries["vector"])
        @ unpack_normalized_matrix(candidates["vector"]).T
    )
    row_indices, column_indices = (
        selector(scores, queries, candidates) if scores.size else np.nonzero(scores)
    )
    pair_columns = [
        (
            queries[name].take(row_indices)
            if name in queries.column_names
            else candidates[name].take(column_indices)
        )
        for name in schema.names[:-1]
    ]
    return pa.table(
        [*pair_columns, pa.array(scores[row_indices, column_indices])],
        names=schema.names,
    )

"""Approximate nearest-neighbour search over a tree of k-means cells (an inverted-file index).

Each vector is assigned to one leaf cell. A beam search descends the tree along the nearest centroids and
scores the query only against the vectors in the leaves it reaches. A larger corpus gets more levels rather
than larger leaves. The required beam width depends on how clustered the vectors are, so it is
calibrated against exact neighbours when the index is built.

The centroids number about a thousandth of a large corpus. A small tree is broadcast and traversed
without shuffling the vectors. A larger tree is joined level by level.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylake.functions.vectors import (
    SIMILARITY_DECIMALS,
    fingerprint,
    sliced_udf,
    to_packed,
    unpack_normalized_matrix,
)
from delaylake.operators.frames import all_not_null, collect_if_small, union_all
from delaylake.operators.joins import lookup_join
from delaylake.operators.kmeans import TILE_VECTORS, fit_centroids
from delaylake.operators.leaf_blocks import MAX_BLOCK_ROWS, search_leaves
from delaylake.operators.similarity import (
    top_k_selector,
    build_exact_matcher,
    match_all_members,
    match_within_cells,
    rank_hits,
)
from delaylake.storage.scratch import ScratchSpace, materialize

MAX_BRANCHES = 512
MAX_LEAF_ROWS = 1_024
MIN_BEAM_WIDTH = 8

# This many centroids take 50 MB as doubles and cover about eight million documents.
MAX_BROADCAST_CENTRES = 8_192


@dataclass(frozen=True)
class SearchWidth:
    """Beam widths for a tree of depth ``levels``: ``inner`` cells per non-leaf level and ``leaves`` on the last."""

    levels: int
    inner: int
    leaves: int


def build_index(
    vectors_df: DataFrame,
    max_branches: int = MAX_BRANCHES,
    tile_vectors: int = TILE_VECTORS,
) -> DataFrame:
    """Build an index from materialized rows with a unique ``doc_id`` and a packed ``vector``.

    Centroids are fitted on all rows. An entry with a ``level`` is the centroid of cell ``child``
    within ``cell``. An entry without one is a document in its leaf ``cell``.
    """
    num_vectors = max_cell_size = max(vectors_df.count(), 1)
    leaf_size = min(MAX_LEAF_ROWS, math.sqrt(num_vectors))
    num_levels = max(1, math.ceil(math.log(num_vectors / leaf_size, max_branches)))

    level_dfs = []
    training_df = assigned_df = vectors_df.withColumns(
        {"cell": F.lit(0).cast("bigint"), "count": F.lit(num_vectors)}
    )
    with ScratchSpace() as scratch:
        for level in range(num_levels):
            num_centroids = F.least(
                F.ceil(F.pow(F.col("count") / leaf_size, 1 / (num_levels - level))),
                F.lit(max_branches),
            )
            fitted_df = fit_centroids(
                training_df.withColumn("centres", num_centroids),
                max_cell_size,
                max_branches,
                tile_vectors,
            )
            child_id = F.col("cell") * max_branches + F.col("centre_no")
            centroids_df = materialize(
                fitted_df.select("cell", child_id.alias("child"), "vector")
            )
            level_dfs.append(centroids_df.withColumn("level", F.lit(level)))

            if (
                nearest_cells := _traverse_broadcast_tree(
                    union_all(level_dfs), SearchWidth(level + 1, 1, 1)
                )
            ) is not None:
                doc_cells_df = assigned_df = vectors_df.withColumn(
                    "cell", F.explode_outer(nearest_cells)
                )
            else:
                doc_cells_df = _find_nearest_children(
                    assigned_df, "doc_id", centroids_df, level, 1
                ).select("doc_id", "cell")
                doc_cells_df = (
                    materialize(doc_cells_df)
                    if level == num_levels - 1
                    else scratch.store(doc_cells_df)
                )
                assigned_df = vectors_df.join(doc_cells_df, "doc_id")
            if level == num_levels - 1:
                return union_all([*level_dfs, assigned_df])
            cell_counts_df = scratch.store(doc_cells_df.groupBy("cell").count())
            max_cell_size = cell_counts_df.agg(F.max("count")).first()[0]
            training_df = lookup_join(assigned_df, cell_counts_df, "cell", "inner")


def cluster_by_cell(index_df: DataFrame) -> DataFrame:
    """Cluster and sort the index for writing, so that a search can skip most row groups."""
    return index_df.hint("rebalance", "cell").sortWithinPartitions("level", "cell")


def calibrate_search_width(
    index_df: DataFrame,
    k: int,
    target_recall: float = 0.97,
    sample_size: int = 256,
    blends: bool = True,
) -> SearchWidth:
    """Find the smallest search width at which sample queries reach ``target_recall`` of their exact top ``k``.

    The queries are sampled documents, with self-matches excluded. With ``blends``, an equal number of
    midpoints between two documents simulate out-of-corpus queries and must reach the same recall.
    """
    tree_df, documents_df = _split_index(index_df)
    num_levels, num_cells = tree_df.agg(
        F.zeroifnull(F.max("level")) + 1, F.count("*")
    ).first()
    if num_cells <= MIN_BEAM_WIDTH:
        return SearchWidth(num_levels, MIN_BEAM_WIDTH, MIN_BEAM_WIDTH)
    queries_df = _sample_calibration_queries(documents_df, sample_size, blends)
    hits_df = build_exact_matcher(queries_df, top_k_selector(k + 1, "doc_id"))(
        documents_df
    ).filter(~F.col("doc_id").eqNullSafe(F.col("own_id")))
    ground_truth_df = rank_hits(hits_df, "trial", "doc_id", k).select(
        "trial", "cell", F.isnull("own_id").alias("is_blend")
    )

    beam_width = num_cells if num_levels == 1 else MIN_BEAM_WIDTH
    with ScratchSpace() as scratch:
        ground_truth_df = scratch.store(ground_truth_df)
        while True:
            leaves_df = _traverse_tree(
                tree_df,
                queries_df,
                "trial",
                SearchWidth(num_levels, beam_width, beam_width),
                scratch,
            )
            ranks_df = ground_truth_df.join(
                leaves_df, ["trial", "cell"], "left"
            ).fillna(beam_width + 1, ["hit_rank"])
            required_widths = (
                ranks_df.groupBy("is_blend")
                .agg(F.ceil(F.percentile("hit_rank", target_recall)))
                .collect()
            )
            if (
                num_leaves := max(
                    MIN_BEAM_WIDTH, *(width for _, width in required_widths)
                )
            ) <= beam_width:
                return SearchWidth(num_levels, beam_width, num_leaves)
            beam_width *= 2


def search_index(
    index_df: DataFrame,
    queries_df: DataFrame,
    id_column: str,
    k: int,
    search_width: SearchWidth,
    max_block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Return the ``k`` most similar documents in each query's nearest leaves. Both inputs should be materialized."""
    tree_df, documents_df = _split_index(index_df)
    with ScratchSpace() as scratch:
        leaves_df = _traverse_tree(
            tree_df, queries_df, id_column, search_width, scratch
        ).select(id_column, "cell")
        centroids_df = tree_df.filter(F.col("level") == search_width.levels - 1)
        hits_df = search_leaves(
            queries_df,
            id_column,
            leaves_df,
            documents_df,
            centroids_df,
            k,
            scratch,
            max_block_rows,
        )
        return materialize(
            rank_hits(hits_df, id_column, "doc_id", k).select(
                id_column, "doc_id", "hit_rank", "similarity"
            )
        )


def find_related_documents(vectors_df: DataFrame, k: int = 5) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each document, excluding itself.

    Documents with identical vectors share one query, and only the ``k + 1`` smallest of their IDs
    are indexed: ties are broken by the smaller ID, so no further duplicate could appear in a result.
    """
    with ScratchSpace() as scratch:
        fingerprinted_df = scratch.store(
            vectors_df.withColumn("copies", fingerprint(F.col("vector")))
        )
        duplicate_rank = F.row_number().over(
            Window.partitionBy("copies").orderBy("doc_id")
        )
        # Only the IDs are shuffled to rank the duplicates. If there are few duplicates, Spark broadcasts them.
        duplicates_df = scratch.store(
            fingerprinted_df.select("doc_id", duplicate_rank.alias("copy_no")).filter(
                F.col("copy_no") > 1
            )
        )
        numbered_df = lookup_join(fingerprinted_df, duplicates_df, "doc_id").fillna(
            1, ["copy_no"]
        )
        candidates_df = scratch.store(numbered_df.filter(F.col("copy_no") <= k + 1))

        index_df = scratch.store(build_index(candidates_df.select("doc_id", "vector")))
        search_width = calibrate_search_width(index_df, k, blends=False)
        hits_df = search_index(
            index_df,
            candidates_df.filter(F.col("copy_no") == 1),
            "copies",
            k + 1,
            search_width,
        ).select("copies", F.col("doc_id").alias("related_doc_id"), "similarity")
        neighbours_df = lookup_join(
            fingerprinted_df.select("doc_id", "copies"), hits_df, "copies", "inner"
        ).filter(F.col("doc_id") != F.col("related_doc_id"))
        ranked_df = rank_hits(neighbours_df, "doc_id", "related_doc_id", k)
        return materialize(
            ranked_df.select("doc_id", "related_doc_id", "hit_rank", "similarity")
        )


def _split_index(index_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the index into centroid rows and document rows."""
    return index_df.filter(all_not_null("level")), index_df.filter(
        ~all_not_null("level")
    ).select("cell", "doc_id", "vector")


def _sample_calibration_queries(
    documents: DataFrame, count: int, blends: bool
) -> DataFrame:
    sample = documents.orderBy(F.xxhash64("doc_id")).limit(count).toArrow()
    vectors = unpack_normalized_matrix(sample["vector"])
    source_ids = sample["doc_id"].to_pylist()
    if blends:
        vectors = np.vstack([vectors, vectors + np.roll(vectors, 1, axis=0)])
        source_ids = source_ids + [None] * len(source_ids)
    queries = pa.table(
        {
            "trial": range(len(source_ids)),
            "own_id": source_ids,
            "vector": to_packed(vectors),
        }
    )
    return documents.sparkSession.createDataFrame(queries).filter(
        all_not_null("vector")
    )


def _traverse_tree(
    tree: DataFrame,
    queries_df: DataFrame,
    id_column: str,
    search_width: SearchWidth,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the leaf cells that each query reaches, with their ``hit_rank``."""
    if (leaves := _traverse_broadcast_tree(tree, search_width)) is not None:
        exploded_df = queries_df.select(
            id_column, F.posexplode(leaves).alias("place", "cell")
        )
        return exploded_df.select(
            id_column, "cell", (F.col("place") + 1).alias("hit_rank")
        )
    frontier_df = vectors_df = queries_df.select(id_column, "vector")

    def search_level(level: int, count: int) -> DataFrame:
        centroids_df = tree.filter(F.col("level") == level).select(
            "cell", "child", "vector"
        )
        return _find_nearest_children(
            frontier_df, id_column, centroids_df, level, count
        )

    for level in range(search_width.levels - 1):
        frontier_df = vectors_df.join(
            scratch.store(search_level(level, search_width.inner).drop("hit_rank")),
            id_column,
        )
    return search_level(search_width.levels - 1, search_width.leaves)


def _traverse_broadcast_tree(
    tree: DataFrame, search_width: SearchWidth
) -> Column | None:
    """Return the last-level cells that ``vector`` reaches, nearest first, or None if the tree is too large to broadcast."""
    local_tree = collect_if_small(
        tree.select("level", "cell", "child", "vector"), MAX_BROADCAST_CENTRES
    )
    if local_tree is None:
        return None
    level_tables = [
        local_tree.filter(local_tree["level"].to_numpy() == level).sort_by("child")
        for level in range(search_width.levels)
    ]
    broadcast_tree = tree.sparkSession.sparkContext.broadcast(
        [
            (
                table["cell"].to_numpy(),
                table["child"].to_numpy(),
                unpack_normalized_matrix(table["vector"]),
            )
            for table in level_tables
        ]
    )
    beam_widths = [search_width.inner] * (search_width.levels - 1) + [
        search_width.leaves
    ]

    def beam_search(vectors: pa.Array) -> pa.Array:
        unit_vectors = unpack_normalized_matrix(vectors)
        query_indices = np.arange(len(unit_vectors))
        cells = np.zeros(len(unit_vectors), np.int64)
        for (parents, children, centroids), beam_width in zip(
            broadcast_tree.value, beam_widths, strict=True
        ):
            scores = np.full((len(unit_vectors), len(children)), -np.inf)
            for cell in np.unique(cells):
                rows = query_indices[cells == cell]
                columns = np.flatnonzero(parents == cell)
                scores[np.ix_(rows, columns)] = (
                    unit_vectors[rows] @ centroids[columns].T
                ).round(SIMILARITY_DECIMALS)
            top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :beam_width]
            is_reached = np.isfinite(np.take_along_axis(scores, top_indices, axis=1))
            query_indices = np.nonzero(is_reached)[0]
            cells = children[top_indices[is_reached]]
        return pa.ListArray.from_arrays(
            np.searchsorted(query_indices, np.arange(len(unit_vectors) + 1)).astype(
                np.int32
            ),
            cells,
        )

    # Mark the UDF nondeterministic, or a filter on its result would be pushed down and evaluate it twice.
    return sliced_udf(beam_search, "array<bigint>").asNondeterministic()("vector")


def _find_nearest_children(
    rows: DataFrame, id_column: str, centres: DataFrame, level: int, count: int
) -> DataFrame:
    """For each ID in ``id_column``, return the ``count`` nearest children of its current cells."""
    if level == 0:
        matches_df = match_all_members(
            rows.select(id_column, "vector"),
            centres.drop("cell"),
            top_k_selector(count, "child"),
        )
    else:
        matches_df = match_within_cells(rows, centres, top_k_selector(count, "child"))
    return rank_hits(matches_df, id_column, "child", count).select(
        id_column, F.col("child").alias("cell"), "hit_rank"
    )

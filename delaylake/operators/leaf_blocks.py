"""Scoring of probes (query vectors) against index leaves without replicating each probe per leaf.

Neighbouring leaves are grouped into *blocks*. A probe is shuffled once to each block it searches, along
with its list of leaves in that block. A task holds one block in memory and streams its probes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from delaylake.functions.vectors import (
    SLICE_ROWS,
    unpack_matrix,
    unpack_normalized_matrix,
)
from delaylake.operators.frames import prefilter_by_values, union_all
from delaylake.operators.joins import lookup_join
from delaylake.operators.similarity import TILE_ROWS, top_k_selector
from delaylake.storage.scratch import ScratchSpace

# The vectors of a full block take 100 MB.
MAX_BLOCK_ROWS = 32_768

# Exceeds the error that float32 and rounding can introduce between two cosine similarities.
_SCORE_TOLERANCE = 2e-4

# Tiles are hash-partitioned, so extra partitions are needed to reduce collisions.
_TASKS_PER_TILE = 3

_TILE_KEYS = ["block", "member_tile", "probe_tile"]


def search_leaves(
    probes: DataFrame,
    probe_id_col: str,
    probe_cells: DataFrame,
    documents: DataFrame,
    centroids: DataFrame,
    k: int,
    scratch: ScratchSpace,
    max_block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Return scored pairs that include each probe's ``k`` most similar ``documents`` in its ``probe_cells``.

    ``centroids`` holds the centroid of each leaf ``child`` within its parent ``cell``. Oversized leaves
    are split into tiles, as are the probes of a hot block.
    """
    leaf_sizes = scratch.store(documents.groupBy(F.col("cell").alias("child")).count())
    num_docs = leaf_sizes.agg(F.zeroifnull(F.sum("count"))).first()[0]
    num_cores = leaf_sizes.sparkSession.sparkContext.defaultParallelism
    block_rows = min(max_block_rows, max(TILE_ROWS, num_docs // (2 * num_cores)))
    blocks = scratch.store(
        _assign_blocks(centroids.join(leaf_sizes, "child"), block_rows)
    )
    probe_blocks = scratch.store(
        lookup_join(probe_cells, blocks, "cell", "inner")
        .groupBy(probe_id_col, "block", "member_tiles")
        .agg(F.collect_list("cell").alias("cells"))
    )
    probe_tiles = F.ceil(F.count("*") / (2 * block_rows)).alias("probe_tiles")
    tile_counts = scratch.store(
        probe_blocks.groupBy("block", "member_tiles").agg(probe_tiles)
    )

    def assign_tiles(
        df: DataFrame, id_col: str, own_side: str, other_side: str
    ) -> DataFrame:
        df = df.drop("member_tiles")
        return lookup_join(df, tile_counts, "block", "inner").select(
            *df.columns,
            F.pmod(F.xxhash64(id_col), F.col(f"{own_side}_tiles")).alias(
                f"{own_side}_tile"
            ),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_tiles") - 1)).alias(
                f"{other_side}_tile"
            ),
        )

    candidates = prefilter_by_values(
        documents, probe_blocks.select(F.explode("cells").alias("cell")), "cell"
    )
    tiled_rows = union_all(
        [
            assign_tiles(
                lookup_join(candidates, blocks, "cell", "inner"),
                "doc_id",
                "member",
                "probe",
            ),
            assign_tiles(
                probes.select(probe_id_col, "vector").join(probe_blocks, probe_id_col),
                probe_id_col,
                "probe",
                "member",
            ),
        ]
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunks in groupby(
            _split_by_tile_and_cell(batches),
            lambda chunk: [chunk[name][0].as_py() for name in _TILE_KEYS],
        ):
            leaves = defaultdict(list)
            for chunk in chunks:
                if (cell := chunk["cell"][0].as_py()) is None:
                    yield _get_top_k_hits(chunk, probe_id_col, leaves, k)
                else:
                    leaves[cell] += (
                        chunk.slice(start, TILE_ROWS)
                        for start in range(0, len(chunk), TILE_ROWS)
                    )

    num_tiles = (
        tile_counts.agg(F.sum(F.col("member_tiles") * F.col("probe_tiles"))).first()[0]
        or 1
    )
    # Probes have a null cell, so they sort after the documents in their tile.
    sorted_rows = tiled_rows.repartition(
        _TASKS_PER_TILE * num_tiles, *_TILE_KEYS
    ).sortWithinPartitions(*_TILE_KEYS, F.asc_nulls_last("cell"))
    return sorted_rows.mapInArrow(
        search_partition,
        tiled_rows.select(probe_id_col, "doc_id")
        .schema.toNullable()
        .add("similarity", DoubleType()),
    )


def _assign_blocks(leaves: DataFrame, block_rows: int) -> DataFrame:
    """Assign each leaf ``cell`` to a ``block``, bisecting siblings along their principal axis until they fit."""

    def bisect_siblings(siblings: pa.Table) -> pa.Table:
        siblings = siblings.sort_by("child")
        cells = siblings["child"].to_numpy()
        counts = siblings["count"].to_numpy()
        centroids = unpack_normalized_matrix(siblings["vector"])
        blocks = np.empty_like(cells)
        tile_counts = np.empty_like(cells)
        pending = [np.arange(len(cells))]
        while pending:
            indices = pending.pop()
            if len(indices) == 1 or counts[indices].sum() <= block_rows:
                blocks[indices], tile_counts[indices] = cells[indices].min(), np.ceil(
                    counts[indices].sum() / block_rows
                )
            else:
                deviations = centroids[indices] - centroids[indices].mean(axis=0)
                projection = np.linalg.eigh(deviations @ deviations.T).eigenvectors[
                    :, -1
                ]
                pending += np.split(
                    indices[np.argsort(projection)],
                    [np.clip((projection < 0).sum(), 1, len(indices) - 1)],
                )
        return pa.table({"cell": cells, "block": blocks, "member_tiles": tile_counts})

    siblings = leaves.select("cell", "child", "count", "vector").groupBy("cell")
    return siblings.applyInArrow(
        bisect_siblings, "cell long, block long, member_tiles long"
    )


def _split_by_tile_and_cell(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split the batches at every tile or cell boundary."""
    for batch in batches:
        keys = np.column_stack(
            [batch[name].fill_null(-1) for name in (*_TILE_KEYS, "cell")]
        )
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        yield from (
            batch.slice(start, end - start)
            for start, end in pairwise([0, *boundaries, len(batch)])
        )


def _get_top_k_hits(
    probes: pa.RecordBatch, probe_id_col: str, leaves: dict[int, list], k: int
) -> pa.RecordBatch:
    """Return each probe's top ``k`` hits from those of its ``cells`` that are present in ``leaves``."""
    vectors = unpack_matrix(probes["vector"])
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64))[:, None]
    probe_indices = pc.list_parent_indices(probes["cells"]).to_numpy()
    cells = pc.list_flatten(probes["cells"]).to_numpy()
    leaf_visits = [
        (members, probe_indices[cells == cell])
        for cell in np.unique(cells)
        for members in leaves.get(cell, ())
    ]

    hits = [
        pa.table(
            {
                "row": probe_indices[:0],
                "doc_id": probes["doc_id"][:0],
                "similarity": np.empty(0),
            }
        )
    ]
    for members, probe_rows in _prune_leaf_visits(leaf_visits, vectors, norms, k):
        unit_vectors = unpack_normalized_matrix(members["vector"])
        for rows in _split_into_slices(probe_rows):
            scores = (vectors[rows] / norms[rows]) @ unit_vectors.T
            row_idx, col_idx = top_k_selector(k, "doc_id")(scores, probes, members)
            hit_columns = {
                "row": rows[row_idx],
                "doc_id": members["doc_id"].take(col_idx),
                "similarity": scores[row_idx, col_idx],
            }
            hits.append(pa.table(hit_columns))
    hits = pa.concat_tables(hits)
    hits = hits.filter(
        _top_k_mask(hits["row"].to_numpy(), hits["similarity"].to_numpy(), k)
    )
    rows, doc_ids, similarities = (column.combine_chunks() for column in hits.columns)
    return pa.record_batch(
        {
            probe_id_col: probes[probe_id_col].take(rows),
            "doc_id": doc_ids,
            "similarity": similarities,
        }
    )


def _prune_leaf_visits(
    leaf_visits: list[tuple], vectors: np.ndarray, norms: np.ndarray, k: int
) -> list[tuple]:
    """Restrict each probe to its ``k`` highest-scoring leaves, which must contain its top ``k`` hits.

    Single precision is enough to find those leaves, and takes half the time.
    """
    if len(leaf_visits) <= k:
        return leaf_visits
    unit_probes_f32 = np.divide(vectors, norms, out=np.empty_like(vectors))
    max_scores = []
    for members, probe_rows in leaf_visits:
        unit_vectors = unpack_normalized_matrix(members["vector"], np.float32)
        max_scores += (
            (unit_probes_f32[rows] @ unit_vectors.T).max(axis=1)
            for rows in _split_into_slices(probe_rows)
        )
    leaves, probe_rows = zip(*leaf_visits, strict=True)
    is_top_k = _top_k_mask(np.concatenate(probe_rows), np.concatenate(max_scores), k)
    masks = np.split(is_top_k, np.cumsum([len(rows) for rows in probe_rows])[:-1])
    return [
        (members, rows[mask])
        for members, rows, mask in zip(leaves, probe_rows, masks, strict=True)
        if mask.any()
    ]


def _top_k_mask(probe_indices: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each probe's top ``k`` scores, plus any within ``_SCORE_TOLERANCE`` of them."""
    order = np.lexsort((-scores, probe_indices))
    counts = np.bincount(probe_indices)
    kth_positions = np.cumsum(counts) - counts + np.minimum(counts, k) - 1
    return scores >= scores[order[kth_positions[probe_indices]]] - _SCORE_TOLERANCE


def _split_into_slices(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(SLICE_ROWS, len(rows), SLICE_ROWS))

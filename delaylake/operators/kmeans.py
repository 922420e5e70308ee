"""Spherical k-means over many groups of vectors at once, without sampling.

Each group is partitioned into tiles, each tile is clustered in a task, and the resulting centroids are
reclustered, weighted by cluster size. See Guha, Meyerson, Mishra, Motwani and O'Callaghan, "Clustering Data
Streams: Theory and Practice" (2003). The vectors are thus read and shuffled only once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.functions.vectors import to_packed, unpack_normalized_matrix

TILE_VECTORS = 8_192

# A tile converges when an iteration reassigns at most this fraction of its vectors or fails to improve the objective.
_CONVERGENCE_THRESHOLD = 0.002
_COSINE_TOLERANCE = 1e-6


def fit_centroids(
    df: DataFrame,
    max_cell_rows: int,
    max_centroids: int,
    tile_vectors: int = TILE_VECTORS,
) -> DataFrame:
    """Fit up to ``centres`` unit-length centroids for each ``cell``, numbered from 0 in ``centre_no``.

    Each row has a ``doc_id``, a packed ``vector``, its ``cell`` and that cell's row ``count``.
    ``max_cell_rows`` and ``max_centroids`` must be upper bounds on ``count`` and ``centres``.
    A cell with few distinct vectors gets those vectors as its centroids.
    """
    tile_vectors = max(tile_vectors, 4 * max_centroids)

    def cluster_tile(tile: pa.Table) -> pa.Table:
        order = pc.sort_indices(tile["draw"]).to_numpy()
        first_row = tile.drop_columns("vector").slice(order[0], 1).to_pylist()[0]
        unit_vectors = unpack_normalized_matrix(tile["vector"], np.float32)[order]
        centroids, weights = _weighted_kmeans(
            unit_vectors, tile["weight"].to_numpy()[order], first_row["centres"]
        )
        tile_columns = {
            name: np.full(len(centroids), first_row[name])
            for name in ("cell", "centres", "tiles", "tile")
        }
        centroid_columns = {
            "centre_no": range(len(centroids)),
            "weight": weights,
            "vector": to_packed(centroids),
        }
        return pa.table(tile_columns | centroid_columns)

    schema = "cell long, centres long, tiles long, tile long, centre_no long, weight double, vector binary"
    points = df.select(
        "cell", "centres", "count", "vector", F.xxhash64("doc_id", "cell").alias("draw")
    )
    points = points.withColumn("weight", F.lit(1.0))
    while True:
        num_tiles = F.ceil(F.col("count") / tile_vectors)
        tiled_points = points.withColumns(
            {"tiles": num_tiles, "tile": F.pmod("draw", num_tiles)}
        )
        points = tiled_points.groupBy("cell", "tile").applyInArrow(cluster_tile, schema)
        if max_cell_rows <= tile_vectors:
            return points.select("cell", "centre_no", "vector")
        max_cell_rows = math.ceil(max_cell_rows / tile_vectors) * max_centroids
        points = points.withColumns(
            {
                "count": F.col("tiles") * F.col("centres"),
                "draw": F.xxhash64("tile", "vector"),
            }
        )


def _weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster unit-length ``points``, returning up to ``k`` unit-length centroids and their total weights."""
    points = points.astype(np.float32, copy=False)
    centroids = _init_kmeans_plus_plus(points, weights, k)
    previous_labels, previous_objective = -1, -np.inf
    while True:
        scores = points @ centroids.T
        labels = scores.argmax(axis=1)
        objective = scores.max(axis=1) @ weights
        sums = (
            (labels == np.arange(len(centroids))[:, None]) * weights.astype(np.float32)
        ) @ points
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
        if (
            np.mean(labels != previous_labels) <= _CONVERGENCE_THRESHOLD
            or objective <= previous_objective
        ):
            cluster_weights = np.bincount(labels, weights, len(centroids))
            return centroids[cluster_weights > 0], cluster_weights[cluster_weights > 0]
        previous_labels = labels
        previous_objective = objective


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Initialize centroids with k-means++, sampling by weighted distance to the nearest chosen centroid."""
    rng = np.random.default_rng(0)
    seed_indices = []
    distances = np.full(len(points), 2.0)
    while (
        len(seed_indices) < k
        and (
            sampling_weights := weights * distances * (distances > _COSINE_TOLERANCE)
        ).any()
    ):
        seed_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        distances = np.minimum(distances, 1 - points @ points[seed_indices[-1]])
    return points[seed_indices]

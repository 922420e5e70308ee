"""Topic discovery by k-means clustering of notice embeddings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.functions.vectors import (
    DIMENSIONS,
    sliced_udf,
    to_arrays,
    unpack_normalized_array,
    unpack_normalized_matrix,
)
from delaylake.operators.frames import create_report_df
from delaylake.operators.kmeans import fit_centroids
from delaylake.schemas import TOPIC_CENTRE
from delaylake.storage.scratch import materialize

NUM_TOPICS = 12
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class TopicClusters:
    """Each notice's cluster assignment and squared distance to its centroid, plus the centroids."""

    members: DataFrame
    centres: DataFrame


def find_topics(
    vectors: DataFrame,
    num_topics: int = NUM_TOPICS,
    max_misassigned_ratio: float = 0.02,
) -> TopicClusters:
    """Cluster notices by running k-means on their L2-normalized vectors.

    ``vectors`` should be materialized and contain ``doc_id`` and a packed ``vector``. Centroids are
    initialized to unit vectors fitted on the full dataset. Each iteration updates them to the exact
    cluster means, until at most ``max_misassigned_ratio`` of the notices are closer to another centroid.
    """
    count = vectors.count()
    single_cell = vectors.withColumns(
        {"cell": F.lit(0), "centres": F.lit(num_topics), "count": F.lit(count)}
    )
    centroids = fit_centroids(single_cell, count, num_topics).select(
        F.col("centre_no").alias("cluster_id"),
        unpack_normalized_array(F.col("vector")).alias("centre"),
    )
    cluster_mean = vector_to_array(Summarizer.mean(F.col("point"))).alias("centre")
    assigned_distance = F.col("distances")[F.col("cluster_id")]
    while True:
        assigned = _with_nearest_centre(vectors, centroids).withColumn(
            "point", array_to_vector(unpack_normalized_array(F.col("vector")))
        )
        centroids = create_report_df(
            vectors.sparkSession,
            assigned.groupBy("cluster_id").agg(cluster_mean).collect(),
            TOPIC_CENTRE,
        )
        members = assigned.withColumn("distances", _squared_distances(centroids))
        if (
            members.filter(
                assigned_distance > F.array_min("distances") + _ROUNDING_TOLERANCE
            ).count()
            <= max_misassigned_ratio * count
        ):
            return TopicClusters(
                materialize(
                    members.select(
                        "doc_id",
                        "cluster_id",
                        assigned_distance.alias("squared_distance"),
                    )
                ),
                centroids,
            )


def assign_topics(vectors: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign new notices to the nearest saved centroid, or null if there are no centroids."""
    return _with_nearest_centre(vectors, centroids).select(
        "doc_id", "cluster_id", "squared_distance"
    )


def _with_nearest_centre(vectors: DataFrame, centroids: DataFrame) -> DataFrame:
    min_distance = F.nullif(F.array_min("distances"), F.lit(np.inf))
    nearest = {
        "cluster_id": (F.array_position("distances", min_distance) - 1).cast("int"),
        "squared_distance": min_distance,
    }
    return vectors.withColumn("distances", _squared_distances(centroids)).withColumns(
        nearest
    )


def _squared_distances(centroids: DataFrame) -> Column:
    """Return the squared distances from ``vector`` to each centroid, indexed by ``cluster_id``.

    ``centroids`` has only one row per topic, so it is safe to collect.
    """
    centroids_by_id = dict(centroids.select("cluster_id", "centre").collect())
    matrix = np.array(list(centroids_by_id.values())).reshape(-1, DIMENSIONS)
    cluster_ids = list(centroids_by_id)
    width = max(centroids_by_id, default=0) + 1

    def squared_distances(vectors: pa.Array) -> pa.Array:
        distances = np.full((len(vectors), width), np.inf)
        distances[:, cluster_ids] = (
            1
            - 2 * unpack_normalized_matrix(vectors) @ matrix.T
            + (matrix**2).sum(axis=1)
        )
        return to_arrays(np.maximum(distances, 0))

    return sliced_udf(squared_distances, "array<double>")("vector")

"""Distributed union-find for graphs too large for a single machine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.operators.joins import lookup_join
from delaylake.storage.scratch import ScratchSpace

LINK_SCHEMA = "node long, parent long"
LINKS_PER_TASK = 1_000_000


def union_find(
    links: DataFrame, scratch: ScratchSpace, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    ``links`` is a materialized edge list of ``node`` and ``parent``. Component roots get no output row.
    In each iteration, every task merges its partition's links into flat trees, and a join then attaches
    each tree to its root's parent. Links are partitioned by child, and a child has at most one parent
    per task, so a giant component does not cause skew.
    """
    n_partitions = max(1, math.ceil(links.count() / links_per_task))
    forest = scratch.store(
        links.repartition(n_partitions).mapInArrow(_union_partition, LINK_SCHEMA)
    )
    while n_partitions > 1 and not _is_flat(forest):
        partitioned_links = _compress_paths(forest).repartition(n_partitions, "node")
        forest = scratch.store(
            partitioned_links.mapInArrow(_union_partition, LINK_SCHEMA).distinct(),
            replacing=forest,
        )
    return forest


def _union_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, pending_links = np.unique(np.hstack(endpoints).ravel(), return_inverse=True)
    pending_links = pending_links.reshape(2, -1)
    parent = np.arange(len(nodes))
    while pending_links.size:
        np.minimum.at(parent, pending_links.max(axis=0), pending_links.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        pending_links = parent[pending_links]
        pending_links = pending_links[:, pending_links[0] != pending_links[1]]
    children = np.flatnonzero(parent != np.arange(len(nodes)))
    yield pa.record_batch({"node": nodes[children], "parent": nodes[parent[children]]})


def _compress_paths(forest: DataFrame) -> DataFrame:
    grandparents = forest.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("grandparent")
    )
    joined = lookup_join(forest, grandparents, "parent")
    return joined.select("node", F.coalesce("grandparent", "parent").alias("parent"))


def _is_flat(forest: DataFrame) -> bool:
    """Return whether every child is a leaf with exactly one parent."""
    children = forest.select("node", F.lit(True).alias("is_child"))
    endpoints = children.union(forest.select("parent", F.lit(False)))
    is_unresolved = F.bool_or("is_child") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unresolved.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )

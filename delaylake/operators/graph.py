"""Iterative graph algorithms on edge tables with the columns ``source`` and ``target``.

Each iteration is a join and an aggregate checkpointed to shared storage, so query plans stay small
and a lost executor costs at most one iteration. Checkpoints are deleted once no longer needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.operators.frames import union_all
from delaylake.operators.joins import lookup_join
from delaylake.storage.scratch import ScratchSpace, materialize

_MAX_LAYERS_IN_PLAN = 16


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the ``rank`` of each ``node`` over a fixed number of iterations; edges need a ``weight``.

    The ranks sum to 1: any rank not propagated along an edge (the teleport probability and the
    rank of dangling nodes) is distributed uniformly over all nodes.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    damped_weight = (damping * F.col("weight") / F.col("outflow")).alias("share")
    zero_inflows = nodes.select("node", F.lit(0.0).alias("inflow"))

    def compute_ranks(inflows: DataFrame) -> DataFrame:
        base_rank = inflows.agg(
            F.try_divide(1 - F.sum("inflow"), F.count("*"))
        ).scalar()
        return inflows.select("node", (F.col("inflow") + base_rank).alias("rank"))

    with ScratchSpace() as scratch:
        transitions = scratch.store(
            lookup_join(edges, out_weights, "source").select(
                "source", "target", damped_weight
            )
        )
        zero_inflows = scratch.store(zero_inflows)
        inflows = scratch.store(zero_inflows)
        for _ in range(iterations):
            source_ranks = compute_ranks(inflows).withColumnRenamed("node", "source")
            contributions = transitions.join(source_ranks, "source").select(
                F.col("target").alias("node"),
                (F.col("share") * F.col("rank")).alias("inflow"),
            )
            next_inflows = (
                contributions.unionByName(zero_inflows)
                .groupBy("node")
                .agg(F.sum("inflow").alias("inflow"))
            )
            inflows = scratch.store(next_inflows, replacing=inflows)
        return materialize(compute_ranks(inflows))


def find_reachable_nodes(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Find every ``node`` reachable from ``start_nodes`` by breadth-first search with no depth limit.

    ``hops`` is the shortest path length and ``origin`` is the smallest start node at that distance.
    """
    with ScratchSpace() as scratch:
        edges = scratch.store(edges.select("source", "target"))
        frontier = scratch.store(
            start_nodes.select(
                "node", F.lit(0).alias("hops"), F.col("node").alias("origin")
            )
        )
        layers = []
        while not frontier.isEmpty():
            if len(layers) > _MAX_LAYERS_IN_PLAN:
                merged = scratch.store(union_all(layers))
                scratch.release(*layers)
                layers = [merged]
            layers.append(frontier)
            neighbours = (
                edges.join(frontier.withColumnRenamed("node", "source"), "source")
                .groupBy(F.col("target").alias("node"))
                .agg((F.min("hops") + 1).alias("hops"), F.min("origin").alias("origin"))
            )
            frontier = scratch.store(
                neighbours.join(union_all(layers).select("node"), "node", "left_anti")
            )
        return materialize(union_all([*layers, frontier]))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node of its ``component``; that node itself is omitted.

    Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Even a long chain converges in a logarithmic number of iterations.
    """
    oriented_edges = edges.select(
        F.greatest("source", "target").alias("node"),
        F.least("source", "target").alias("parent"),
    )
    with ScratchSpace() as scratch:
        parent_edges = scratch.store(
            oriented_edges.filter(F.col("node") != F.col("parent")).distinct()
        )
        while not _is_star_forest(parent_edges):
            parent_edges = scratch.store(
                _small_star(_large_star(parent_edges)), replacing=parent_edges
            )
        return materialize(parent_edges.withColumnRenamed("parent", "component"))


def _is_star_forest(parent_edges: DataFrame) -> bool:
    """Return whether every node has one parent and no parent has a parent of its own."""
    endpoints = union_all(
        [
            parent_edges.select("node", F.lit(1).alias("up")),
            parent_edges.select(F.col("parent").alias("node")),
        ]
    )
    violation_flags = endpoints.groupBy("node").agg(
        ((F.count("up") > 0) & (F.count("*") > 1)).alias("tangled")
    )
    return violation_flags.filter("tangled").isEmpty()


def _get_min_parents(parent_edges: DataFrame) -> DataFrame:
    return parent_edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(parent_edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    grandparents = _get_min_parents(parent_edges).withColumnRenamed("node", "parent")
    joined = lookup_join(parent_edges, grandparents, "parent")
    return joined.select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(parent_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = lookup_join(parent_edges, _get_min_parents(parent_edges), "node")
    return joined.select(
        child.alias("node"), F.col("lowest").alias("parent")
    ).distinct()

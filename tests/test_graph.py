"""Test graph algorithms on topologies that require many iterations."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from delaylake.operators import graph
from tests.support import create_df, collect_sorted_rows

EDGE_SCHEMA = {"source": "bigint", "target": "bigint"}
NODE_SCHEMA = {"node": "bigint"}


def test_connected_components_handles_shuffled_chains_star_and_self_loop(spark):
    nodes = list(range(200))
    random.Random(1).shuffle(nodes)
    chain = nodes[:120]
    pair = nodes[120:122]
    star = nodes[122:]
    edges = [
        *pairwise(chain),
        *pairwise(pair),
        *((star[0], node) for node in star),
        (500, 500),
    ]
    expected = [
        (node, min(component))
        for component in (chain, pair, star)
        for node in component
        if node != min(component)
    ]
    assert collect_sorted_rows(
        graph.connected_components(create_df(spark, EDGE_SCHEMA, edges * 2))
    ) == sorted(expected)


def test_reachability_has_no_depth_limit_and_handles_cycles(spark):
    edges = [*pairwise(range(1, 21)), (20, 2), (0, 2), (99, 1)]
    reachable_df = graph.find_reachable_nodes(
        create_df(spark, NODE_SCHEMA, [(1,), (0,)]),
        create_df(spark, EDGE_SCHEMA, edges),
    )
    assert collect_sorted_rows(reachable_df) == [
        (0, 0, 0),
        (1, 0, 1),
        *((node, node - 1, 0) for node in range(2, 21)),
    ]


def test_page_rank_redistributes_rank_of_dangling_nodes(spark):
    edges_df = create_df(spark, EDGE_SCHEMA, [(0, 1), (0, 2)]).withColumn(
        "weight", F.col("target")
    )
    ranks_df = graph.page_rank(
        create_df(spark, NODE_SCHEMA, [(0,), (1,), (2,)]),
        edges_df,
        iterations=1,
        damping=0.9,
    )
    base_rank = (0.1 + 0.9 * 2 / 3) / 3
    assert dict(collect_sorted_rows(ranks_df)) == pytest.approx(
        {0: base_rank, 1: base_rank + 0.1, 2: base_rank + 0.2}
    )

"""Graph analysis of the port network formed by voyages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.operators import graph
from delaylake.operators.enrichment import get_latest_notices
from delaylake.operators.joins import lookup_join
from delaylake.storage.scratch import materialize


def build_route_edges(voyages: DataFrame, port_directory: DataFrame) -> DataFrame:
    """Build edges between ports in the directory, weighted by voyage count and excluding self-loops."""
    edges = (
        voyages.filter(F.col("origin_port") != F.col("destination_port"))
        .groupBy(
            F.col("origin_port").alias("source"),
            F.col("destination_port").alias("target"),
        )
        .agg(F.count("*").alias("weight"))
    )
    for endpoint in ("source", "target"):
        edges = lookup_join(
            edges,
            port_directory.select(F.col("port_code").alias(endpoint)),
            endpoint,
            "inner",
        )
    return edges


def rank_ports(
    voyages: DataFrame,
    port_directory: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each port's traffic and weighted PageRank to show where a disruption would matter most."""
    edges = materialize(build_route_edges(voyages, port_directory))
    ports = port_directory.select(F.col("port_code").alias("node"))
    ranked_ports = graph.page_rank(ports, edges, iterations, damping)
    for endpoint, direction in (("target", "inbound"), ("source", "outbound")):
        traffic = edges.groupBy(F.col(endpoint).alias("node")).agg(
            F.sum("weight").alias(direction)
        )
        ranked_ports = ranked_ports.join(traffic, "node", "left")
    return ranked_ports.select(
        F.col("node").alias("port_code"),
        F.zeroifnull("inbound").alias("inbound_voyages"),
        F.zeroifnull("outbound").alias("outbound_voyages"),
        F.col("rank").alias("network_rank"),
    )


def find_ports_downstream_of_strikes(
    voyages: DataFrame, port_directory: DataFrame, enriched_notices: DataFrame
) -> DataFrame:
    """Find every port reachable via voyages from a port whose latest notice reports a strike."""
    strike_ports = (
        get_latest_notices(enriched_notices, "delay_category")
        .filter(F.col("delay_category") == "strike")
        .join(port_directory.select("port_code"), "port_code")
        .select(F.col("port_code").alias("node"))
    )
    reachable_ports = graph.find_reachable_nodes(
        strike_ports, build_route_edges(voyages, port_directory)
    )
    return reachable_ports.withColumnsRenamed(
        {"node": "port_code", "origin": "strike_port"}
    )

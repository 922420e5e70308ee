"""Reports on ports and the port network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delaylake.operators import network, ports
from delaylake.sources.datasets import open_dataset


def port_queue_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count notices by port and delay category."""
    return ports.count_notices_by_category(
        open_dataset(spark, data_dir).enriched_notices()
    )


def voyage_port_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each schedule row's destination to a port code, handling names and unnormalized codes."""
    dataset = open_dataset(spark, data_dir)
    return ports.count_notices_by_destination(
        dataset.schedules(), dataset.table("port_directory"), dataset.notices()
    )


def port_overdue_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other voyages overdue at each voyage's destination as of its estimated arrival."""
    return ports.count_overdue_voyages(open_dataset(spark, data_dir).voyages())


def port_anchored_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vessels anchored near each port per day."""
    dataset = open_dataset(spark, data_dir)
    return ports.anchored_vessels(dataset.positions(), dataset.table("port_directory"))


def port_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate arrival delay quantiles per destination."""
    return ports.compute_delay_quantiles(open_dataset(spark, data_dir).voyages())


def port_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each port's centrality in the voyage network."""
    dataset = open_dataset(spark, data_dir)
    return network.rank_ports(dataset.voyages(), dataset.table("port_directory"))


def strike_downstream_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ports downstream of a strike and the hop count to each."""
    dataset = open_dataset(spark, data_dir)
    port_directory = dataset.table("port_directory")
    return network.find_ports_downstream_of_strikes(
        dataset.voyages(), port_directory, dataset.enriched_notices()
    )

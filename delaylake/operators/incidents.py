"""Grouping of a port's notices and their updates into incidents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.functions.times import (
    EPOCH,
    MICROS_PER_HOUR,
    micros_between,
    epoch_period,
    timestamp_ntz_literal,
)
from delaylake.functions.vectors import fingerprint
from delaylake.operators.frames import all_not_null
from delaylake.operators.graph import connected_components
from delaylake.operators.joins import lookup_join
from delaylake.operators.similarity import (
    TILE_ROWS,
    Pairs,
    PairSelector,
    match_within_cells,
    meets_threshold,
)
from delaylake.storage.scratch import materialize

_NODES_PER_CELL = 128


def group_incidents(
    notices: DataFrame,
    vectors: DataFrame,
    min_similarity: float = 0.9,
    max_hours_apart: int = 48,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Assign each current notice to an incident: a connected component of linked notices.

    Two notices of a port are linked if they were issued close together and their vectors are
    similar. Links can only occur within the same or adjacent periods, so only those are compared.
    Identical vectors within a port and period always link, so they are collapsed into one node.
    """
    period = epoch_period(F.col("issued_at"), max_hours_apart)
    is_linkable = all_not_null("port_code", "issued_at", "vector")
    notice_nodes = materialize(
        notices.select("doc_id", "port_code", "issued_at")
        .join(vectors, "doc_id", "left")
        .withColumn(
            "node",
            F.when(
                is_linkable, fingerprint(F.col("port_code"), period, F.col("vector"))
            ),
        )
    )
    issued_micros = micros_between(timestamp_ntz_literal(EPOCH), F.col("issued_at"))
    nodes = materialize(
        notice_nodes.filter(all_not_null("node"))
        .groupBy("node", "port_code", period.alias("period"))
        .agg(
            F.min(issued_micros).alias("first"),
            F.max(issued_micros).alias("last"),
            F.any_value("vector").alias("vector"),
        )
    )
    pair_selector = _spanning_pairs_selector(
        min_similarity, max_hours_apart * MICROS_PER_HOUR
    )
    edges = _match_neighbouring_periods(nodes, pair_selector, tile_rows)

    members = lookup_join(
        notice_nodes.drop("vector"), connected_components(edges), "node"
    ).withColumn("component", F.coalesce("component", "node"))
    incidents = members.groupBy("component").agg(
        F.min("doc_id").alias("first_doc_id"), F.count("*").alias("size")
    )
    return lookup_join(members, incidents, "component").select(
        "doc_id",
        "port_code",
        "issued_at",
        F.coalesce("first_doc_id", "doc_id").alias("incident_id"),
        F.coalesce("size", F.lit(1)).alias("incident_notices"),
    )


def _match_neighbouring_periods(
    nodes: DataFrame, pair_selector: PairSelector, tile_rows: int
) -> DataFrame:
    """Score each node against its port's nodes in the same period and the next.

    A port usually has too few notices per period to justify a separate matrix multiplication,
    so (port, period) groups are hash-bucketed into shared cells.
    """
    num_cells = nodes.count() // _NODES_PER_CELL + 1

    def assign_cells(side: str, *period_offsets: int) -> DataFrame:
        hashes = (
            F.xxhash64("port_code", F.col("period") + offset)
            for offset in period_offsets
        )
        cell_ids = F.array_distinct(
            F.array(*(F.pmod(value, F.lit(num_cells)) for value in hashes))
        )
        return nodes.select(
            F.explode(cell_ids).alias("cell"),
            F.col("node").alias(side),
            *(
                F.col(column).alias(f"{side}_{column}")
                for column in ("port_code", "first", "last")
            ),
            "vector",
        )

    return match_within_cells(
        assign_cells("source", 0, 1),
        assign_cells("target", 0),
        pair_selector,
        tile_rows,
    )


def _spanning_pairs_selector(
    min_similarity: float, max_micros_apart: int
) -> PairSelector:
    """Return a selector that reduces a tile's edges to a spanning forest with the same connectivity."""

    def select_pairs(scores: np.ndarray, sources: pa.Table, targets: pa.Table) -> Pairs:
        later_start = np.maximum.outer(sources["source_first"], targets["target_first"])
        earlier_end = np.minimum.outer(sources["source_last"], targets["target_last"])
        adjacency = (
            meets_threshold(scores, min_similarity)
            & (later_start - earlier_end <= max_micros_apart)
            & _pairwise_equal(sources["source_port_code"], targets["target_port_code"])
            & ~_pairwise_equal(sources["source"], targets["target"])
        )
        return np.nonzero(_reduce_to_stars(adjacency))

    return select_pairs


def _pairwise_equal(
    row_values: pa.ChunkedArray, column_values: pa.ChunkedArray
) -> np.ndarray:
    """Return the boolean pairwise equality matrix of two string arrays."""
    row_codes, column_codes = (
        pc.index_in(values, column_values).fill_null(-1)
        for values in (row_values, column_values)
    )
    return np.equal.outer(row_codes, column_codes)


def _reduce_to_stars(adjacency: np.ndarray) -> np.ndarray:
    """Sparsify an adjacency matrix by connecting each component through one hub row and one hub column."""
    stars = np.zeros_like(adjacency)
    unvisited_rows = adjacency.any(axis=1)
    unvisited_columns = adjacency.any(axis=0)
    while unvisited_rows.any():
        hub_row = unvisited_rows.argmax()
        hub_column = adjacency[hub_row].argmax()
        rows = np.array([hub_row])
        while rows.size:
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & unvisited_columns)
            unvisited_rows[rows] = unvisited_columns[columns] = False
            stars[rows, hub_column] = stars[hub_row, columns] = True
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & unvisited_rows)
    return stars

"""Connected components of a graph given as an edge list.

Each task first contracts its partition's edges into stars. These are then merged with the alternating large-star
and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows only logarithmically with the longest path, and the edge count never increases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from airshed.operators.frames import join_group_aggregates
from airshed.workspace import materialize


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component` to `nodes`: the smallest node ID reachable through `edges` (`node`, `other`)."""
    stars = _contract_edges(edges)
    while not _is_star_forest(stars):
        stars = _contract_edges(_small_star(_large_star(stars)))
    roots = stars.groupBy("node").agg(F.min("other").alias("component"))
    return nodes.join(roots, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def find_component_roots(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in each node's component, for nodes 0 to `num_nodes` - 1. Runs within one task."""
    roots = np.arange(num_nodes)
    while len(edges):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    return roots


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Return edges with the same connectivity, each pointing from a `node` to a smaller `other`."""
    rebalanced_edges = edges.select("node", "other").hint("rebalance", "other")
    return materialize(
        rebalanced_edges.mapInArrow(
            _contract_partition_edges, "node bigint, other bigint"
        )
    )


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.column_stack([batch["node"], batch["other"]]) for batch in batches
    ]
    if not edge_arrays:
        return
    node_ids, node_idx = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    roots = find_component_roots(len(node_ids), node_idx.reshape(-1, 2))
    is_leaf = node_ids != node_ids[roots]
    yield pa.record_batch(
        {"node": node_ids[is_leaf], "other": node_ids[roots[is_leaf]]}
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has two parents, or both a parent and a child."""
    neighbour_bounds = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.max("other").alias("most"))
    )
    return neighbour_bounds.filter("least < node AND least != most").isEmpty()


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(expr("least(node, min(other)) AS least"))
    return join_group_aggregates(edges, min_neighbours, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    edges_with_min = _with_min_neighbour(_symmetrise_edges(edges))
    return (
        edges_with_min.filter("other > node")
        .selectExpr("other AS node", "least AS other")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = _with_min_neighbour(edges)
    return edges_with_min.selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    )

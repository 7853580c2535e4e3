"""Link verification and connected components over candidate buckets, without materialising a row per pair.

1. Deduplicate equal values into a single node, regardless of how many rows contain them.
2. Assign each node the smallest node in its buckets as its pivot, which clusters each bucket around a few pivots.
3. Nodes within half the distance threshold of their pivot form its core. By the triangle inequality they are all
   linked to each other, so a dense cluster costs one comparison per node. The pivot's other nodes are non-core.
4. A pivot's core and non-core nodes form separate cells. Cells that share a bucket are compared in blocks of bounded
   size, and each non-core cell is also compared with itself. Each pair of nodes is compared at most once, so a task
   can count its links locally and emit only a spanning forest of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    xxhash64,
)

from airshed.llm.batches import to_numpy_views
from airshed.llm.rows import release_shuffles
from airshed.operators.components import label_components, find_component_roots
from airshed.operators.frames import join_group_aggregates
from airshed.workspace import materialize

Comparison = Callable[[Sequence[np.ndarray], Sequence[np.ndarray]], np.ndarray]
"""Compares two lists of values pairwise and returns a boolean matrix marking the similar pairs."""

# Target number of array elements per block. Short values count as `_LEAST_NUMBERS`, giving about 2 MB and 512 nodes.
BLOCK_NUMBERS = 1 << 18
_LEAST_NUMBERS = 1 << 9


def build_distinct_nodes(rows: DataFrame, id_column: str, *value: str) -> DataFrame:
    """Materialise one row per distinct value, with a `node` id, its row count `copies` and minimum id `first_id`."""
    values = rows.groupBy(*value).agg(
        count("*").alias("copies"), F.min(id_column).alias("first_id")
    )
    return materialize(values.withColumn("node", monotonically_increasing_id()))


def find_shared_buckets(entries: DataFrame) -> DataFrame:
    """Filter `entries` (`node`, `key`) to multi-node buckets, adding bucket size `holders` and minimum node `least`."""
    buckets = entries.groupBy("key").agg(
        count("*").alias("holders"), F.min("node").alias("least")
    )
    return join_group_aggregates(entries, buckets.filter("holders > 1"), ["key"])


def link_nodes(
    nodes: DataFrame,
    values: DataFrame,
    buckets: DataFrame,
    is_linked: Comparison,
    within_half_distance: Comparison,
) -> DataFrame:
    """Add `n_links`, `component` and `component_id` to the output of `build_distinct_nodes`.

    `buckets` contains rows from `find_shared_buckets`, and `values` holds an array `value` for each `node` in them.
    Every pair that shares a bucket and satisfies `is_linked` is found. `n_links` is the number of other rows linked
    to each of the node's rows, including its own duplicates. `component` is the minimum node, and `component_id` the
    minimum id, in the connected component.
    """
    values = values.select("node", "copies", "value")
    members = _assign_cells(values, buckets, within_half_distance)
    release_shuffles(nodes.sparkSession)
    core_edges = members.filter("cell.core").selectExpr(
        "node", "cell_least AS other", "cell_copies - copies AS links"
    )
    edges = materialize(core_edges.union(_compare_cells(members, values, is_linked)))

    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = label_components(
        nodes.join(link_counts, "node", "left"), edges.filter("node != other")
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    with_component_ids = join_group_aggregates(labelled, component_ids, ["component"])
    return with_component_ids.withColumn(
        "n_links", expr("copies - 1 + coalesce(links, 0)")
    ).drop("links")


def _assign_cells(
    values: DataFrame, buckets: DataFrame, within_half_distance: Comparison
) -> DataFrame:
    """Return each node with its bucket `keys`, its assigned `cell` and its `block` within that cell."""

    @arrow_udf("boolean")
    def is_core(node_values: pa.Array, pivot_values: pa.Array) -> pa.Array:
        pairs = zip(to_numpy_views(node_values), to_numpy_views(pivot_values))
        return pa.array(
            [
                np.array_equal(a, b) or bool(within_half_distance([a], [b]).all())
                for a, b in pairs
            ],
            pa.bool_(),
        )

    pivots = values.selectExpr("node AS pivot", "value AS pivot_value")
    assignments = materialize(
        buckets.groupBy("node")
        .agg(F.min("least").alias("pivot"), collect_list("key").alias("keys"))
        .join(values, "node")
        .join(pivots, "pivot")
        .withColumns(
            {"core": is_core("value", "pivot_value"), "numbers": size("value")}
        )
        .drop("value", "pivot_value")
    )
    cell_stats = assignments.groupBy("pivot", "core").agg(
        F.sum("copies").alias("cell_copies"),
        F.min("node").alias("cell_least"),
        expr(
            f"ceil(sum(greatest(numbers, {_LEAST_NUMBERS})) / {BLOCK_NUMBERS}) AS blocks"
        ),
    )
    block_cols = {
        "cell": struct("pivot", "core", "blocks"),
        "block": pmod(xxhash64("node"), "blocks"),
    }
    return materialize(
        join_group_aggregates(assignments, cell_stats, ["pivot", "core"]).withColumns(
            block_cols
        )
    )


def _generate_block_pairs(members: DataFrame) -> DataFrame:
    """Return the distinct pairs of blocks to compare."""
    cells = members.select("cell", explode("keys").alias("key")).distinct()
    cross_pairs = cells.join(
        cells.withColumnRenamed("cell", "other_cell"), "key"
    ).filter("cell < other_cell")
    self_pairs = members.filter("NOT cell.core AND node != cell_least").select(
        "cell", col("cell").alias("other_cell")
    )
    return (
        self_pairs.unionByName(cross_pairs.drop("key"))
        .distinct()
        .withColumn("block", expr("explode(sequence(0, cell.blocks - 1))"))
        .repartition("cell", "block")
        .withColumn(
            "other_block",
            expr(
                "explode(sequence(if(cell = other_cell, block, 0), other_cell.blocks - 1))"
            ),
        )
    )


def _compare_cells(
    members: DataFrame, values: DataFrame, is_linked: Comparison
) -> DataFrame:
    """Return each linked node's link count (`links`) and minimum reachable node (`other`) within each block pair."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                _links_between(a.values, b.values, is_linked)
                for a, b in zip(batch["nodes"], batch["other_nodes"])
            ]
            yield pa.record_batch(list(np.hstack(edges)), ["node", "other", "links"])

    blocks = (
        members.select("node", "cell", "block")
        .join(values, "node")
        .groupBy("cell", "block")
        .agg(collect_list(struct("node", "copies", "value")).alias("nodes"))
    )
    others = blocks.toDF("other_cell", "other_block", "other_nodes")
    pairs = (
        _generate_block_pairs(members)
        .join(blocks, ["cell", "block"])
        .join(others, ["other_cell", "other_block"])
    )
    return pairs.select("nodes", "other_nodes").mapInArrow(
        compare, "node bigint, other bigint, links bigint"
    )


def _links_between(
    left: pa.StructArray, right: pa.StructArray, is_linked: Comparison
) -> np.ndarray:
    """Compute the `node`, `other` and `links` columns of `_compare_cells` for one pair of blocks."""
    rows, columns = np.nonzero(
        is_linked(
            to_numpy_views(left.field("value")), to_numpy_views(right.field("value"))
        )
    )
    left_nodes = left.field("node").to_numpy()
    right_nodes = right.field("node").to_numpy()
    if left_nodes.min() == right_nodes.min():
        unique_pair_mask = left_nodes[rows] < right_nodes[columns]
        rows = rows[unique_pair_mask]
        columns = columns[unique_pair_mask]
    if not len(rows):
        return np.empty((3, 0), np.int64)
    nodes = np.union1d(left_nodes, right_nodes)
    edges = np.column_stack(
        [nodes.searchsorted(left_nodes)[rows], nodes.searchsorted(right_nodes)[columns]]
    )
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, edges[:, 0], right.field("copies").to_numpy()[columns])
    np.add.at(link_counts, edges[:, 1], left.field("copies").to_numpy()[rows])
    return np.stack(
        [nodes, nodes[find_component_roots(len(nodes), edges)], link_counts]
    )[:, link_counts > 0]

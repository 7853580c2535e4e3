"""Exact spatial proximity searches that avoid all-pairs comparisons in dense areas.

Points are DataFrames with a unique bigint `node` and a valid `latitude` and `longitude`. Distances are great-circle
distances rounded to whole metres.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    explode,
    expr,
    floor,
    inline,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from airshed.functions.sphere import (
    AXES,
    EARTH_RADIUS_M,
    POSITION_COLUMNS,
    cartesian_coordinates,
    chord_m,
    distance_m,
    z_order,
)
from airshed.operators.frames import (
    join_group_aggregates,
    get_shuffle_partitions,
    union_all,
)
from airshed.operators.latest import top_n_per_key
from airshed.workspace import materialize

# Margin added to search radii to include points that tie only after rounding to whole metres.
_SLACK_M = 2
_CELL = [f"cell_{axis}" for axis in AXES]
_CELLS_PER_BUCKET = 4
_SALTS = 64
_SITES_PER_RUN = 16


def nearest_neighbours(
    points: DataFrame, k: int, within_m: int | None = None
) -> DataFrame:
    """Return each point's `k` nearest neighbours as `node`, `position` (1-based rank), `neighbour` and `distance_m`.

    Ties are broken by the lowest node ID. Adjacent points on a space-filling curve give an upper bound on the search
    radius (Yao, Li and Kumar, ICDE 2010). Each point searches only within that radius, on a grid with a similar cell
    size, so the search area adapts to the local point density.
    """
    # Among co-located points, only the first k + 1 can be neighbours, and a single search covers all of them.
    eligible = top_n_per_key(
        points.select("node", *POSITION_COLUMNS), POSITION_COLUMNS, ["node"], k + 1
    )
    max_radius_m = _SLACK_M + (2 * EARTH_RADIUS_M if within_m is None else within_m)
    candidates = _find_candidate_neighbours(
        materialize(_with_search_radius(eligible, k, max_radius_m))
    )
    if within_m is not None:
        candidates = candidates.filter(f"distance_m <= {within_m}")
    closest = (
        top_n_per_key(candidates, POSITION_COLUMNS, ["distance_m", "neighbour"], k + 1)
        .groupBy(*POSITION_COLUMNS)
        .agg(expr("sort_array(collect_list(struct(distance_m, neighbour))) AS closest"))
    )
    neighbours_expr = (
        f"slice(filter(closest, found -> found.neighbour != node), 1, {k})"
    )
    return (
        join_group_aggregates(points, closest, POSITION_COLUMNS)
        .selectExpr("node", f"posexplode({neighbours_expr}) AS (index, found)")
        .selectExpr(
            "node", "index + 1 AS position", "found.neighbour", "found.distance_m"
        )
    )


def _with_search_radius(points: DataFrame, k: int, max_radius_m: int) -> DataFrame:
    """Add a `radius` that contains at least `k` other points, capped at `max_radius_m`, and its grid `level`."""
    curve_window = (
        Window.partitionBy("stretch").orderBy("curve", "node").rowsBetween(-k, k)
    )
    distances = f"sort_array(transform(companions, other -> sqrt({squared_length('{0} - other.{0}')})))"
    return (
        _with_curve_index(points.withColumns(cartesian_coordinates()))
        .withColumn("companions", collect_list(struct(*AXES)).over(curve_window))
        .selectExpr(
            *points.columns,
            *AXES,
            f"least(get({distances}, {k}) + {_SLACK_M}, {max_radius_m}) AS radius",
        )
        .selectExpr("*", "int(ceil(log2(radius))) AS level")
    )


def _find_candidate_neighbours(points: DataFrame) -> DataFrame:
    """Pair each location with every `neighbour` within its first point's radius. Cells are 2 ** `level` metres wide."""
    probes = points.filter("position = 1")
    # There are 24 grid levels from one metre to the size of the Earth; replicate the points only to those in use.
    levels = sorted(level for (level,) in probes.select("level").distinct().collect())
    for axis in AXES:
        first, last = (
            f"floor(({axis} {sign} radius) / pow(2, level))" for sign in "-+"
        )
        probes = probes.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS cell_{axis}"
        )
    indexed_points = points.select(
        struct("node", *POSITION_COLUMNS, *AXES).alias("other"),
        explode(lit(levels).cast("array<int>")).alias("level"),
    ).selectExpr(
        "*", *(f"floor(other.{axis} / pow(2, level)) AS cell_{axis}" for axis in AXES)
    )
    return (
        probes.join(indexed_points.hint("merge"), ["level", *_CELL])
        .filter(f"{squared_length('{0} - other.{0}')} <= radius * radius")
        .withColumn(
            "distance_m",
            distance_m(*POSITION_COLUMNS, "other.latitude", "other.longitude"),
        )
        .selectExpr(*POSITION_COLUMNS, "distance_m", "other.node AS neighbour")
    )


class ProximityIndex:
    """Spatial index that links points within `within_m` metres of each other, grouped by the `by` columns.

    Co-located points are deduplicated into one site. Space is partitioned into cells small enough that all sites in a
    cell are linked, and each cell into compact tiles of at most `tile_sites` sites. Tiles are paired once by bounding
    box, which resolves most pairs. The remaining pairs are joined to their sites, which are compared only near the
    distance threshold. With `count_links=False`, `link_counts` is unavailable and cells known to be linked are skipped.
    """

    def __init__(
        self,
        points: DataFrame,
        within_m: int,
        by: Sequence[str] = (),
        tile_sites: int = 1024,
        count_links: bool = True,
    ):
        self._by = list(by)
        self._count_links = count_links
        # Distances are rounded to whole metres, so extend the threshold by half a metre.
        self._reach = chord_m(within_m + 0.5)
        site_keys = [*by, *POSITION_COLUMNS]
        sites = points.groupBy(*site_keys).agg(
            expr("min(node) AS site"), expr("count(*) AS weight")
        )
        self._members = join_group_aggregates(points, sites, site_keys).select(
            "node", "site"
        )
        self._tiles = materialize(
            self._cut_into_tiles(sites.withColumnRenamed("site", "node"), tile_sites)
        )
        self._pairs = materialize(self._tile_pairs())
        self._compared = (
            materialize(self._compare_sites()) if count_links else self._compare_sites()
        )

    def edges(self) -> DataFrame:
        """Return a sparse edge list (`node`, `other`) with the same connected components as the full link graph."""
        linked_pairs = self._pairs.filter("all_linked"), self._compared.filter(
            "size(found) > 0"
        )
        between_tiles = (
            union_all(
                df.selectExpr("anchor AS node", "far_cell", "far_anchor")
                for df in linked_pairs
            )
            .groupBy("node", "far_cell")
            .agg(expr("max(far_anchor) AS other"))
            .drop("far_cell")
        )
        within_tiles = self._tiles.selectExpr(
            "explode(sites.node) AS node", "anchor AS other"
        )
        within_sites = self._members.selectExpr("node", "site AS other")
        return union_all([between_tiles, within_tiles, within_sites]).filter(
            "node != other"
        )

    def link_counts(self) -> DataFrame:
        """Return each `node` with `links`, the number of other points within the distance threshold."""
        if not self._count_links:
            raise ValueError("This vicinity was made without count_links.")
        fully_linked = self._pairs.filter("all_linked")
        forward = fully_linked.select("anchor", "far_weight")
        reverse = fully_linked.filter("anchor != far_anchor").select(
            "far_anchor", "weight"
        )
        tile_weights = (
            forward.union(reverse)
            .groupBy("anchor")
            .agg(expr("sum(far_weight) AS weight"))
        )
        bulk_weights = tile_weights.join(self._tiles.drop("weight"), "anchor")
        bulk_weights = bulk_weights.selectExpr("explode(sites.node) AS site", "weight")
        all_weights = bulk_weights.union(self._compared.select(inline("found")))
        site_counts = all_weights.groupBy("site").agg(expr("sum(weight) - 1 AS links"))
        return join_group_aggregates(self._members, site_counts, ["site"]).select(
            "node", "links"
        )

    def _cut_into_tiles(self, sites: DataFrame, tile_sites: int) -> DataFrame:
        """Return one row per tile: `sites`, total `weight`, lowest node as `anchor`, and bounding box `low`..`high`."""
        cell_size = self._reach / (math.sqrt(3) + 0.001)
        cell_fields = ", ".join(
            f"floor({axis} / {cell_size!r}D) AS {axis}" for axis in AXES
        )
        indexed_sites = sites.withColumns(cartesian_coordinates()).selectExpr(
            "*", f"struct({cell_fields}) AS cell"
        )
        cell_window = Window.partitionBy(*self._by, "cell", "stretch").orderBy(
            "curve", "node"
        )
        return (
            _with_curve_index(indexed_sites, [*self._by, "cell"])
            .withColumn(
                "tile", floor((row_number().over(cell_window) - 1) / tile_sites)
            )
            .groupBy(*self._by, "cell", "stretch", "tile")
            .agg(
                expr("min(node) AS anchor"),
                expr("sum(weight) AS weight"),
                expr(
                    "sort_array(collect_list(struct(curve, node, weight, x, y, z))) AS sites"
                ),
                *bounding_box(),
            )
        )

    def _tile_pairs(self) -> DataFrame:
        """Return the unique tile pairs whose bounding boxes are within the distance threshold, including self-pairs."""
        boxes = self._tiles.drop("sites")
        bucket_keys = [*self._by, *(f"bucket_{axis}" for axis in AXES)]
        left = boxes.selectExpr("*", f"tile % {_SALTS} AS salt")
        for axis in AXES:
            # The distance threshold spans less than two cells.
            first, last = (
                f"floor((cell.{axis} {sign} 2) / {_CELLS_PER_BUCKET})" for sign in "-+"
            )
            left = left.selectExpr(
                "*", f"explode(sequence({first}, {last})) AS bucket_{axis}"
            )
        right = boxes.selectExpr(
            *self._by,
            *(
                f"{name} AS far_{name}"
                for name in ("cell", "anchor", "weight", "low", "high")
            ),
            *(
                f"floor(cell.{axis} / {_CELLS_PER_BUCKET}) AS bucket_{axis}"
                for axis in AXES
            ),
        )
        # Only dense cells have multiple tiles and salt values, so only the tiles around them are replicated.
        join_keys = [*bucket_keys, "salt"]
        right = right.join(left.select(*join_keys).distinct(), bucket_keys)
        min_distance_sq = squared_length(
            "greatest(0D, low.{0} - far_high.{0}, far_low.{0} - high.{0})"
        )
        max_distance_sq = squared_length(
            "greatest(high.{0} - far_low.{0}, far_high.{0} - low.{0})"
        )
        pair_columns = [
            f"{prefix}{name}"
            for prefix in ("", "far_")
            for name in ("cell", "anchor", "weight")
        ]
        return (
            left.join(right.hint("merge"), join_keys)
            .filter(f"anchor <= far_anchor AND {min_distance_sq} < {self._reach**2!r}D")
            .selectExpr(
                *self._by,
                *pair_columns,
                f"{max_distance_sq} < {self._reach**2!r}D AS all_linked",
            )
        )

    def _compare_sites(self) -> DataFrame:
        """Compare sites in unresolved tile pairs. `found` lists each linked site and the total weight it links to."""
        radius = self._reach
        unresolved_pairs = self._pairs.filter("NOT all_linked")

        @arrow_udf("array<struct<site: bigint, weight: bigint>>")
        def find_linked_sites(left_tiles: pa.Array, right_tiles: pa.Array) -> pa.Array:
            matches = [np.empty((2, 0), np.int64)]
            for left, right in zip(left_tiles, right_tiles):
                sites = pa.concat_arrays([left.values, right.values])
                points = np.column_stack(
                    [sites.field(name) for name in (*AXES, "weight")]
                )
                weights = np.concatenate(
                    sum_weights_within_radius(
                        points[: len(left)], points[len(left) :], radius
                    )
                )
                matches.append(
                    np.stack([sites.field("node"), weights.astype(np.int64)])[
                        :, weights > 0
                    ]
                )
            offsets = np.cumsum([part.shape[1] for part in matches], dtype=np.int32)
            return pa.ListArray.from_arrays(
                offsets,
                pa.StructArray.from_arrays(np.hstack(matches), ["site", "weight"]),
            )

        if not self._count_links:
            cell_pair = expr("sort_array(array(cell, far_cell)) AS cells")
            linked = (
                self._pairs.filter("all_linked").select(*self._by, cell_pair).distinct()
            )
            unresolved_pairs = unresolved_pairs.select("*", cell_pair).join(
                linked, linked.columns, "left_anti"
            )
        sites = self._tiles.select("anchor", "sites").hint("merge")
        return (
            unresolved_pairs.join(sites, "anchor")
            .repartition(get_shuffle_partitions(sites.sparkSession), "far_anchor")
            .join(sites.toDF("far_anchor", "far_sites"), "far_anchor")
            .select(
                "anchor",
                "far_cell",
                "far_anchor",
                find_linked_sites("sites", "far_sites").alias("found"),
            )
        )


def bounding_box() -> list[Column]:
    """Return aggregate expressions for the `low` and `high` corners of the bounding box of Cartesian points."""
    corners = {"low": F.min, "high": F.max}
    return [
        struct(*(agg_fn(axis).alias(axis) for axis in AXES)).alias(name)
        for name, agg_fn in corners.items()
    ]


def sum_weights_within_radius(
    left: np.ndarray, right: np.ndarray, reach: float
) -> tuple[np.ndarray, np.ndarray]:
    """For each site on either side, sum the weights of the other side's sites closer than `reach`. Runs in one task.

    Sites are (x, y, z, weight) rows sorted along a space-filling curve, so short runs have small bounding boxes.
    Individual sites are compared only for pairs of runs that the bounding boxes cannot resolve.
    """

    def split_into_runs(sites: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Use a nearby point as the origin so the squared values stay small enough for micrometre precision.
        padding = (0, -len(sites) % _SITES_PER_RUN)
        points = np.pad(sites[:, :3] - left[0, :3], [padding, (0, 0)], mode="edge")
        return points.reshape(-1, _SITES_PER_RUN, 3), np.pad(
            sites[:, 3], padding
        ).reshape(-1, _SITES_PER_RUN)

    (left_runs, left_weights), (right_runs, right_weights) = split_into_runs(
        left
    ), split_into_runs(right)
    gaps = (
        left_runs.min(axis=1)[:, None] - right_runs.max(axis=1),
        right_runs.min(axis=1) - left_runs.max(axis=1)[:, None],
    )
    all_linked = (np.minimum(*gaps) ** 2).sum(axis=2) < reach**2
    left_idx, right_idx = np.nonzero(
        ~all_linked & ((np.maximum(*gaps).clip(0) ** 2).sum(axis=2) < reach**2)
    )
    within_radius = _closer_than(left_runs[left_idx], right_runs[right_idx], reach)

    left_totals = np.repeat(
        all_linked @ right_weights.sum(axis=1, keepdims=True), _SITES_PER_RUN, axis=1
    )
    right_totals = np.repeat(
        all_linked.T @ left_weights.sum(axis=1, keepdims=True), _SITES_PER_RUN, axis=1
    )
    np.add.at(
        left_totals,
        left_idx,
        np.einsum("pij,pj->pi", within_radius, right_weights[right_idx]),
    )
    np.add.at(
        right_totals,
        right_idx,
        np.einsum("pij,pi->pj", within_radius, left_weights[left_idx]),
    )
    return left_totals.ravel()[: len(left)], right_totals.ravel()[: len(right)]


def _closer_than(here: np.ndarray, there: np.ndarray, reach: float) -> np.ndarray:
    """For each pair of runs, return a boolean mask of the site pairs that are closer than `reach`."""
    dot_products = here @ there.swapaxes(1, 2)
    return (there**2).sum(axis=2)[:, None] - 2 * dot_products < reach**2 - (
        here**2
    ).sum(axis=2)[..., None]


def squared_length(component: str) -> str:
    """Build SQL for a vector's squared length from a `component` SQL template, where `{0}` is the axis."""
    return " + ".join(f"pow({component.format(axis)}, 2)" for axis in AXES)


def _with_curve_index(points: DataFrame, leading_keys: Sequence[str] = ()) -> DataFrame:
    """Add the Z-order index `curve`, range-partition the points evenly, and add the partition ID as `stretch`."""
    partitioned = points.withColumn("curve", z_order()).repartitionByRange(
        *leading_keys, "curve", "node"
    )
    return partitioned.withColumn("stretch", spark_partition_id())

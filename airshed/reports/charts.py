"""Time series downsampling for charts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

_INITIAL_LOOK_AHEAD = 48


def simplify_series(
    readings_df: DataFrame, measure: str = "pm2_5", max_error: float = 5.0
) -> DataFrame:
    """Flag as `kept` the fewest readings whose polyline passes within `max_error` of every other reading.

    A station has one reading per instant, so the series a task holds in memory grows only with the time range.
    """

    @arrow_udf("array<boolean>")
    def compute_keep_mask(seconds: pa.Array, values: pa.Array) -> pa.Array:
        series = (
            (xs.values.to_numpy(), ys.values.to_numpy())
            for xs, ys in zip(seconds, values)
        )
        return pa.array(
            [select_minimal_points(*points, max_error) for points in series],
            pa.list_(pa.bool_()),
        )

    return (
        readings_df.filter(f"{measure} IS NOT NULL")
        .groupBy("station_id")
        .agg(
            expr(
                f"sort_array(collect_list(struct(unix_seconds(instant) AS second, {measure}))) AS points"
            )
        )
        .selectExpr("station_id", "points.second", f"points.{measure}")
        .withColumn("kept", compute_keep_mask("second", measure))
        .selectExpr("station_id", f"inline(arrays_zip(second, {measure}, kept))")
        .selectExpr(
            "station_id", "timestamp_seconds(second) AS instant", measure, "kept"
        )
    )


def select_minimal_points(
    times: np.ndarray, values: np.ndarray, max_error: float
) -> np.ndarray:
    """Return a boolean mask of the points to keep in a non-empty series.

    A shortcut is a segment between two points that passes within `max_error` of all points between them. The kept
    points form the shortest path of shortcuts from the first point to the last (Imai and Iri, 1988), found by
    breadth-first search. Start points that cannot reach the next unvisited point are pruned, which keeps flat
    sections cheap.
    """
    size = len(times)
    time_list = times.tolist()
    value_list = values.tolist()

    def can_reach(start: int, target: int) -> bool:
        """Check whether any line from `start` passes within `max_error` of both `target` and the point before it."""
        ratio = (time_list[target - 1] - time_list[start]) / (
            time_list[target] - time_list[start]
        )
        residual = (
            value_list[target - 1]
            - value_list[start]
            - ratio * (value_list[target] - value_list[start])
        )
        return not abs(residual) > max_error * (1 + ratio)

    predecessors = np.full(size, -1)
    predecessors[0], frontier = 0, [0]
    while predecessors[-1] < 0:
        next_frontier, next_unvisited = [], 0
        for start in frontier:
            next_unvisited = max(next_unvisited, start + 1)
            while predecessors[next_unvisited] >= 0:
                next_unvisited += 1
            if can_reach(start, next_unvisited):
                for targets in _iter_shortcut_targets(times, values, start, max_error):
                    new_targets = targets[predecessors[targets] < 0]
                    predecessors[new_targets] = start
                    next_frontier += new_targets.tolist()
                if predecessors[-1] >= 0:
                    break
        frontier = sorted(next_frontier)

    keep_mask, index = np.zeros(size, bool), size - 1
    while not keep_mask[0]:
        keep_mask[index], index = True, predecessors[index]
    return keep_mask


def _iter_shortcut_targets(
    times: np.ndarray, values: np.ndarray, start: int, max_error: float
) -> Iterator[np.ndarray]:
    """Yield the end indices of all shortcuts from `start`, in growing batches, until no feasible slope remains."""
    offset = start + 1
    batch_size = _INITIAL_LOOK_AHEAD
    min_slope = [-np.inf]
    max_slope = [np.inf]
    while offset < len(times) and min_slope[-1] <= max_slope[-1]:
        dx = times[offset : offset + batch_size] - times[start]
        dy = values[offset : offset + batch_size] - values[start]
        min_slope = np.maximum(
            np.maximum.accumulate((dy - max_error) / dx), min_slope[-1]
        )
        max_slope = np.minimum(
            np.minimum.accumulate((dy + max_error) / dx), max_slope[-1]
        )
        slope = dy / dx
        yield offset + ((min_slope <= slope) & (slope <= max_slope)).nonzero()[0]
        offset = offset + batch_size
        batch_size = 4 * batch_size

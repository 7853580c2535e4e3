"""Change point detection on a station's particulate level relative to its neighbours."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, arrow_udf, expr, inline, size

from airshed.geo.neighbours import compute_neighbour_medians


def detect_level_segments(
    station_days: DataFrame,
    stations: DataFrame,
    min_days: int = 14,
    penalty: float = 4.0,
) -> DataFrame:
    """Split each station's time series into segments with a stable `ratio` of its pm10 to the neighbour median.

    The segmentation minimises the squared deviations of the log ratios from their segment means, plus `penalty` per
    change point. A station has one row per date, so the series held in a task is bounded by the date range.
    """

    @arrow_udf("array<int>")
    def assign_segment_ids(series: pa.Array) -> pa.Array:
        segment_ids = [
            find_optimal_segments(deviations.values.to_numpy(), min_days, penalty)
            for deviations in series
        ]
        return pa.array(segment_ids, pa.list_(pa.int32()))

    return (
        compute_neighbour_medians(station_days, stations)
        .groupBy("station_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(date, ln(pm10) - ln(baseline) AS deviation))) AS days"
            )
        )
        .filter(size("days") >= min_days)
        .withColumn("segment", assign_segment_ids("days.deviation"))
        .select("station_id", inline(arrays_zip("days", "segment")))
        .groupBy("station_id", "segment")
        .agg(
            expr("min(days.date) AS start_date"),
            expr("max(days.date) AS end_date"),
            expr("int(count(*)) AS days"),
            expr("exp(avg(days.deviation)) AS ratio"),
        )
        .drop("segment")
    )


def find_optimal_segments(
    values: np.ndarray, min_length: int, penalty: float
) -> np.ndarray:
    """Return the start index of each value's segment, using optimal partitioning (Jackson et al., 2005)."""
    prefix_sums = np.cumsum([0, *(values - values.mean())])
    # The total sum of squares is the same for every segmentation, so it is omitted from the cost.
    best_cost = np.array([0, *[np.inf] * len(values)])
    last_start = np.zeros(len(prefix_sums), int)
    for end in range(min_length, len(prefix_sums)):
        starts = np.arange(end - min_length + 1)
        costs = (
            best_cost[starts]
            + penalty
            - (prefix_sums[end] - prefix_sums[starts]) ** 2 / (end - starts)
        )
        last_start[end] = costs.argmin()
        best_cost[end] = costs[last_start[end]]
    segment_starts = np.zeros(len(values), np.int32)
    end = len(values)
    while end:
        segment_starts[last_start[end] : end] = last_start[end]
        end = last_start[end]
    return segment_starts

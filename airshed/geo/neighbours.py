"""Nearest-neighbour search for stations, and validation of readings against those neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    last_day,
    sequence,
    trunc,
    when,
)

from airshed.functions.sphere import POSITION_COLUMNS, has_valid_coordinates
from airshed.operators.frames import get_shuffle_partitions
from airshed.operators.proximity import nearest_neighbours
from airshed.schemas import DAY_KEY
from airshed.workspace import materialize

# Stations within this distance are assumed to have the same air quality and weather.
NEIGHBOURHOOD_M = 25_000
# A single task can easily process a month of values for up to this many stations.
_SMALL_NETWORK_THRESHOLD = 1000


def get_geolocated_stations(stations: DataFrame) -> DataFrame:
    """Return the id and position of each station with valid coordinates."""
    return stations.filter(has_valid_coordinates()).select(
        "station_id", *POSITION_COLUMNS
    )


def find_nearest_neighbours(
    stations: DataFrame, k: int = 5, radius_m: int | None = None
) -> DataFrame:
    """Find each geolocated station's `k` nearest neighbours by distance, then id, optionally within `radius_m`."""
    points = get_geolocated_stations(stations).withColumnRenamed("station_id", "node")
    neighbour_pairs = nearest_neighbours(points, k, radius_m)
    return neighbour_pairs.withColumnsRenamed(
        {"node": "station_id", "neighbour": "neighbour_id"}
    )


def compute_neighbour_medians(
    station_days: DataFrame, stations: DataFrame, k: int = 5
) -> DataFrame:
    """Return each positive daily pm10 with its `baseline`, the lower median of the `neighbours` with a positive value.

    `station_days` has one row per station and date. The result is partitioned by station for time series processing.
    """
    # Unlike collect_list, one aggregate per neighbour keeps the aggregation buffer at a fixed size.
    station_expr, *neighbour_exprs = (
        f"max(pm10) FILTER (WHERE position = {position})" for position in range(k + 1)
    )
    return (
        _get_neighbour_daily_values(station_days, stations, k)
        .repartition("station_id")
        .groupBy(*DAY_KEY)
        .agg(
            expr(f"{station_expr} AS pm10"),
            expr(f"array({', '.join(neighbour_exprs)}) AS slots"),
            expr("int(count_if(position > 0)) AS neighbours"),
        )
        .filter("pm10 IS NOT NULL AND neighbours > 0")
        # Sort descending so that nulls come last.
        .selectExpr(
            *DAY_KEY,
            "pm10",
            "get(sort_array(slots, false), int(neighbours DIV 2)) AS baseline",
            "neighbours",
        )
    )


def _get_neighbour_daily_values(
    station_days: DataFrame, stations: DataFrame, k: int
) -> DataFrame:
    """For each station-month, return the positive daily pm10 of the station (`position` 0) and its ranked neighbours.

    The join key is neighbour and month. Hot neighbours are joined by day instead, which avoids skew when one station
    is a neighbour of very many others.
    """
    neighbour_pairs = materialize(
        find_nearest_neighbours(stations, k, NEIGHBOURHOOD_M).drop("distance_m")
    )
    self_pairs = get_geolocated_stations(stations).selectExpr(
        "station_id", "0 AS position", "station_id AS neighbour_id"
    )
    is_hot_key = col("neighbour_id").isin(_find_hot_neighbours(neighbour_pairs))
    month = col("month")
    days_with_month = station_days.withColumn("month", trunc("date", "month"))
    lookup_keys = (
        days_with_month.select("station_id", "month")
        .distinct()
        .join(neighbour_pairs.unionByName(self_pairs), "station_id")
        .withColumn(
            "period",
            explode(
                sequence(month, when(is_hot_key, last_day(month)).otherwise(month))
            ),
        )
    )
    neighbour_values = (
        days_with_month.filter("pm10 > 0")
        .withColumnRenamed("station_id", "neighbour_id")
        .withColumn("period", when(is_hot_key, col("date")).otherwise(month))
    )
    joined = lookup_keys.join(
        neighbour_values.hint("merge"), ["neighbour_id", "period"]
    )
    return joined.select("station_id", "position", "date", "pm10")


def _find_hot_neighbours(neighbour_pairs: DataFrame) -> list[int]:
    """Return skewed neighbour ids, at most one per shuffle partition, as no other can exceed a partition's share."""
    hot_keys = (
        neighbour_pairs.groupBy("neighbour_id")
        .count()
        .filter(f"count > {_SMALL_NETWORK_THRESHOLD}")
        .orderBy(desc("count"))
    )
    return [
        row.neighbour_id
        for row in hot_keys.take(get_shuffle_partitions(neighbour_pairs.sparkSession))
    ]


def find_outlier_days(
    station_days: DataFrame,
    stations: DataFrame,
    k: int = 5,
    factor: float = 2.0,
    min_neighbours: int = 2,
) -> DataFrame:
    """Find days when a station's pm10 is more than `factor` times above or below the median of its `k` neighbours."""
    pm10, baseline = col("pm10"), col("baseline")
    direction = when(pm10 > baseline * factor, "high").when(
        pm10 < baseline / factor, "low"
    )
    with_baseline = compute_neighbour_medians(station_days, stations, k).filter(
        f"neighbours >= {min_neighbours}"
    )
    return with_baseline.withColumn("direction", direction).filter(
        "direction IS NOT NULL"
    )

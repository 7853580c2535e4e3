"""Geospatial queries over the tables in a data directory.

Distances are great-circle distances in whole metres, and are valid across the antimeridian and the poles. Stations
without valid coordinates have no neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.geo import grid, level_shifts, neighbours, regions
from airshed.geo.borrowed_weather import impute_weather_from_neighbours
from airshed.sources.daily import read_station_days
from airshed.sources.tables import read_table, read_tables


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's five nearest neighbours, with no distance limit.

    Neighbours serve as fallbacks when a station fails, and as a cross-check for anomalous readings. Ties in distance
    are broken by the lowest id.
    """
    return neighbours.find_nearest_neighbours(read_table(spark, data_dir, "stations"))


def neighbour_outlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a station is an outlier relative to its neighbours.

    An outlier's pm10 is over twice (`high`) or under half (`low`) the median of its five nearest stations within 25 km,
    at least two of which must have a value. This suggests a faulty sensor or a local emission source.
    """
    station_days = read_station_days(spark, data_dir, ["pm10"])
    return neighbours.find_outlier_days(
        station_days, read_table(spark, data_dir, "stations")
    )


def station_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which each station's pm10 has a stable ratio to that of its neighbours.

    Weather affects all stations in an area alike. A persistent shift in the ratio indicates a change at the station,
    such as a new sensor or a local emission source, and should not be interpreted as a trend.
    """
    station_days = read_station_days(spark, data_dir, ["pm10"])
    return level_shifts.detect_level_segments(
        station_days, read_table(spark, data_dir, "stations")
    )


def weather_from_neighbour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the air readings that lack weather data, imputing it from the nearest station that has it.

    This fills the gaps left by the nearest-time join when a weather feed is down. The source station must be within
    25 km and have a reading within six hours; if there is none, the row is kept with null weather.
    """
    return impute_weather_from_neighbours(
        *read_tables(spark, data_dir, "air_current", "weather_current", "stations")
    )


def pollution_grid_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily pm2_5 onto a quarter-degree grid for mapping.

    Each grid point is a distance-weighted mean of the stations within 25 km. Points with no station in range are
    omitted, so a map only shows values backed by measurements.
    """
    station_days = read_station_days(spark, data_dir, ["pm2_5"])
    return grid.interpolate_to_grid(
        station_days, read_table(spark, data_dir, "stations")
    )


def station_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into contiguous urban regions for regional reporting.

    Stations share a region if they are connected by hops of at most 10 km. Each row includes the region's size and
    `links`, the number of directly connected stations.
    """
    return regions.cluster_urban_regions(read_table(spark, data_dir, "stations"))


def regional_pollution_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect pollution events that span neighbouring stations and consecutive days.

    A single city-wide smog episode produces hundreds of station-days above the pm10 limit. This aggregates them into
    one row with the event's dates, extent and peak.
    """
    station_days = read_station_days(spark, data_dir, ["pm10"])
    return regions.detect_pollution_events(
        station_days, read_table(spark, data_dir, "stations")
    )

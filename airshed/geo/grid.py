"""Spatial interpolation of station values onto a regular grid."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    degrees,
    expr,
    floor,
    least,
    lit,
    radians,
    when,
)

from airshed.functions.sphere import EARTH_RADIUS_M, POSITION_COLUMNS, distance_m
from airshed.geo.neighbours import NEIGHBOURHOOD_M, get_geolocated_stations

# Lower bound on distance, so a station exactly on a grid point does not get an infinite weight.
_MIN_DISTANCE_M = 100


def interpolate_to_grid(
    station_days: DataFrame,
    stations: DataFrame,
    per_degree: int = 4,
    radius_m: int = NEIGHBOURHOOD_M,
) -> DataFrame:
    """Interpolate daily pm2_5 at grid points near stations using inverse squared distance weighting.

    The coordinates of a grid point are (`lat_index`, `lon_index`) divided by `per_degree`.
    """
    weights = (
        _grid_points_around(get_geolocated_stations(stations), per_degree, radius_m)
        .withColumn(
            "distance_m",
            distance_m(
                *POSITION_COLUMNS,
                f"lat_index / {per_degree}",
                f"lon_index / {per_degree}",
            ),
        )
        .filter(f"distance_m <= {radius_m}")
        .withColumn("weight", expr(f"pow(greatest(distance_m, {_MIN_DISTANCE_M}), -2)"))
    )
    return (
        station_days.filter("pm2_5 >= 0")
        .join(weights, "station_id")
        .groupBy("date", "lat_index", "lon_index")
        .agg(
            expr("count(*) AS stations"),
            # Clamping to the observed range only corrects floating-point error.
            expr(
                "greatest(min(pm2_5), least(max(pm2_5), sum(weight * pm2_5) / sum(weight))) AS pm2_5"
            ),
        )
    )


def _grid_points_around(
    stations: DataFrame, per_degree: int, radius_m: int
) -> DataFrame:
    """Pair each station with the grid points in the bounding box of its radius, wrapping at the antimeridian."""
    angular_radius = (radius_m + 1) / EARTH_RADIUS_M
    half_height = math.degrees(angular_radius)
    antimeridian_index = 180 * per_degree
    latitude = col("latitude")
    longitude = col("longitude")
    # The bounding box widens towards the poles, and covers every longitude if the radius includes a pole.
    lon_delta = degrees(
        asin(least(lit(1.0), math.sin(angular_radius) / cos(radians(latitude))))
    )
    half_width = when(F.abs(latitude) + half_height >= 90, 180.0).otherwise(lon_delta)
    bounding_box = {
        "south": floor((latitude - half_height) * per_degree),
        "north": floor((latitude + half_height) * per_degree),
        "west": floor((longitude - half_width) * per_degree),
        "east": floor((longitude + half_width) * per_degree),
    }
    return (
        stations.withColumns(bounding_box)
        .selectExpr("*", "explode(sequence(int(south), int(north))) AS lat_index")
        .filter(f"abs(lat_index) <= {90 * per_degree}")
        .selectExpr(
            "*",
            f"explode(sequence(west, least(east, west + {2 * antimeridian_index - 1}))) AS unwrapped",
        )
        .withColumn(
            "lon_index",
            expr(
                f"int(pmod(unwrapped + {antimeridian_index}, {2 * antimeridian_index}) - {antimeridian_index})"
            ),
        )
        .select(*stations.columns, "lat_index", "lon_index")
    )

"""Coordinates and distances on a spherical Earth.

Spatial searches use Cartesian coordinates, so the antimeridian and the poles need no special handling.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_M = 6_371_000
POSITION_COLUMNS = ("latitude", "longitude")
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Return whether `latitude` and `longitude` are within their valid ranges. False for null and NaN."""
    return expr("coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false)")


def distance_m(
    latitude: str, longitude: str, other_latitude: str, other_longitude: str
) -> Column:
    """Compute the great-circle distance, rounded to whole metres."""
    haversine = (
        f"pow(sin(radians({other_latitude} - {latitude}) / 2), 2) + cos(radians({latitude})) "
        f"* cos(radians({other_latitude})) * pow(sin(radians({other_longitude} - {longitude}) / 2), 2)"
    )
    return expr(
        f"floor({2 * EARTH_RADIUS_M} * asin(sqrt(least(1D, {haversine}))) + 0.5D)"
    )


def cartesian_coordinates() -> dict[str, Column]:
    """Convert `latitude` and `longitude` to `x`, `y`, `z` columns in metres, offset to be non-negative."""
    unit_vector = (
        "cos(radians(latitude)) * cos(radians(longitude))",
        "cos(radians(latitude)) * sin(radians(longitude))",
        "sin(radians(latitude))",
    )
    return {
        axis: expr(f"{EARTH_RADIUS_M} * (1 + {component})")
        for axis, component in zip(AXES, unit_vector)
    }


def chord_m(arc_m: float) -> float:
    """Return the chord length between two points that are `arc_m` apart on the surface."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / (2 * EARTH_RADIUS_M), math.pi / 2))


def z_order() -> Column:
    """Compute the Z-order (Morton) index of `x`, `y`, `z` at 8 m resolution, which preserves spatial locality."""
    # Parsing binary digits as octal spaces them three bits apart, ready to be interleaved.
    spread_bits = [
        f"CAST(conv(bin(floor({axis} / 8)), 8, 10) AS BIGINT)" for axis in AXES
    ]
    return expr(
        " + ".join(
            f"shiftleft({bits}, {shift})" for shift, bits in enumerate(spread_bits)
        )
    )

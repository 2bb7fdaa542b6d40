"""Coordinates and distances on a spherical Earth, in metres.

Points are converted to 3D Cartesian coordinates, so the poles and the antimeridian need no special
handling. Chord length (the Euclidean distance between two points) increases monotonically with
great-circle distance, so searches compare chord lengths and convert only the final result.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin

EARTH_RADIUS_M = 6_371_000.0


def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Check whether the coordinates are in range and are not the (0, 0) placeholder."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def position(latitude: Column | str, longitude: Column | str) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred Cartesian ``x``, ``y`` and ``z``."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    xy_radius = cos(lat_rad) * EARTH_RADIUS_M
    return {
        "x": xy_radius * cos(lon_rad),
        "y": xy_radius * sin(lon_rad),
        "z": sin(lat_rad) * EARTH_RADIUS_M,
    }


def distance_to_chord(distance_m: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return (
        2
        * EARTH_RADIUS_M
        * math.sin(min(distance_m / (2 * EARTH_RADIUS_M), math.pi / 2))
    )


def chord_to_distance(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance."""
    return asin(chord / (2 * EARTH_RADIUS_M)) * (2 * EARTH_RADIUS_M)

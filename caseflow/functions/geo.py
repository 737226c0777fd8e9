"""Geospatial expressions for coordinate validation, distances and map tiles."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
CARTESIAN_AXES = ("x", "y", "z")

# Metres per degree in a local planar projection of the city.
METRES_PER_LATITUDE = 111_195.0
METRES_PER_LONGITUDE = 87_891.0

# The city's bounding box in degrees.
CITY_LATITUDES = (37.5, 38.0)
CITY_LONGITUDES = (-122.7, -122.2)


def has_valid_coordinates() -> Column:
    """Check that coordinates are non-null, in range and not (0, 0), which sources use for unknown locations."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    not_null = latitude.isNotNull() & longitude.isNotNull()
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return not_null & in_range & ((latitude != 0) | (longitude != 0))


def is_in_city(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Check whether the coordinates in the named columns are within the city's bounding box; null if unknown."""
    return F.col(latitude).between(*CITY_LATITUDES) & F.col(longitude).between(
        *CITY_LONGITUDES
    )


def to_cartesian() -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred Cartesian coordinates in metres.

    A grid over these axes has no discontinuity at the antimeridian, and its cells don't shrink towards the poles.
    """
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    axis_distance = F.cos(latitude) * EARTH_RADIUS_M
    return {
        "x": axis_distance * F.cos(longitude),
        "y": axis_distance * F.sin(longitude),
        "z": F.sin(latitude) * EARTH_RADIUS_M,
    }


def chord_length(distance_m: float) -> float:
    """Convert a great-circle distance to a chord length, both in metres."""
    return (
        2
        * EARTH_RADIUS_M
        * math.sin(min(distance_m / (2 * EARTH_RADIUS_M), math.pi / 2))
    )


def great_circle_distance(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance, both in metres."""
    return F.asin(F.least(chord / (2 * EARTH_RADIUS_M), F.lit(1.0))) * (
        2 * EARTH_RADIUS_M
    )


def planar_offset(
    latitude: Column | float, longitude: Column | float
) -> tuple[Column, Column]:
    """Return a row's north and east offsets in metres from the given point, using the planar projection."""
    return (
        (F.col("latitude") - latitude) * METRES_PER_LATITUDE,
        (F.col("longitude") - longitude) * METRES_PER_LONGITUDE,
    )


def is_in_mercator_bounds() -> Column:
    """Check whether a row's coordinates are valid and within the Web Mercator bounds."""
    return (
        has_valid_coordinates()
        & F.col("latitude").between(-85, 85)
        & (F.col("longitude") < 180)
    )


def web_tile(zoom: int) -> tuple[Column, Column]:
    """Return the x and y indices of the Web Mercator tile containing a row's coordinates."""
    tiles_per_axis = 2**zoom
    northing = F.asinh(F.tan(F.radians("latitude"))) / math.pi
    return (
        F.floor(tiles_per_axis * (F.col("longitude") + 180) / 360).cast("int"),
        F.floor(tiles_per_axis * (1 - northing) / 2).cast("int"),
    )

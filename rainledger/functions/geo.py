"""Positions and distances on a spherical Earth."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    degrees,
    floor,
    greatest,
    hypot,
    least,
    lit,
    pmod,
    radians,
    sin,
    sqrt,
)

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Check whether coordinates are in range. This is not enforced for stored stations."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def distance_m(
    latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column
) -> Column:
    """Return the haversine distance between two positions, rounded to whole metres."""
    lat_term = sin(radians(other_latitude - latitude) / 2)
    lon_term = sin(radians(other_longitude - longitude) / 2)
    cos_product = cos(radians(latitude)) * cos(radians(other_latitude))
    haversine = least(lat_term * lat_term + cos_product * lon_term * lon_term, lit(1.0))
    return floor(2 * EARTH_RADIUS_M * asin(sqrt(haversine)) + 0.5)


def distance_matrix_m(positions: np.ndarray, other_positions: np.ndarray) -> np.ndarray:
    """Compute pairwise :func:`distance_m` between two arrays of (latitude, longitude) rows."""
    latitude, longitude = positions.T[:, :, None]
    other_latitude, other_longitude = other_positions.T
    lat_term = np.sin(np.radians(other_latitude - latitude) / 2)
    lon_term = np.sin(np.radians(other_longitude - longitude) / 2)
    cos_product = np.cos(np.radians(latitude)) * np.cos(np.radians(other_latitude))
    haversine = np.minimum(lat_term * lat_term + cos_product * lon_term * lon_term, 1.0)
    return np.floor(2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversine)) + 0.5)


def cartesian_m(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert a position to Cartesian ``x``, ``y`` and ``z`` in metres, offset to be non-negative.

    Grid cells in this space have no discontinuity at the antimeridian and do not shrink at the
    poles. Euclidean distance never exceeds great-circle distance.
    """
    lat = radians(latitude)
    lon = radians(longitude)
    unit_vector = {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}
    return {axis: (value + 1) * EARTH_RADIUS_M for axis, value in unit_vector.items()}


def inverse_square_weight(distance: Column) -> Column:
    """Return a gauge's inverse-square weight for a distance in metres, clamped to at least 1 m."""
    metres = greatest(distance, lit(1)).cast("double")
    return 1 / (metres * metres)


def surface_position(x: Column, y: Column, z: Column) -> tuple[Column, Column]:
    """Convert a :func:`cartesian_m` point, such as a centroid, to latitude and longitude."""
    x, y, z = (coord - EARTH_RADIUS_M for coord in (x, y, z))
    return degrees(atan2(z, hypot(x, y))), degrees(atan2(y, x))


def heading_deg(
    latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column
) -> Column:
    """Return the initial bearing from one position to another, in degrees clockwise from north."""
    lat1, lat2, delta_lon = map(
        radians, (latitude, to_latitude, to_longitude - longitude)
    )
    northward = cos(lat1) * sin(lat2) - sin(lat1) * cos(lat2) * cos(delta_lon)
    return pmod(degrees(atan2(sin(delta_lon) * cos(lat2), northward)), lit(360.0))

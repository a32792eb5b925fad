"""Geospatial helpers. Cartesian coordinates avoid special cases at the poles and antimeridian."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")
_MICROMETRE_DECIMALS = 9


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def to_cartesian(latitude: Column, longitude: Column) -> Column:
    """Convert to an Earth-centred ``x``, ``y``, ``z`` struct in km, rounded to the micrometre."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    unit_vector = (
        cos(lat_rad) * cos(lon_rad),
        cos(lat_rad) * sin(lon_rad),
        sin(lat_rad),
    )
    return struct(
        *(
            F.round(component * EARTH_RADIUS_KM, _MICROMETRE_DECIMALS).alias(axis)
            for axis, component in zip(AXES, unit_vector)
        )
    )


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the haversine distance in kilometres between two coordinates given in degrees."""
    sin_half_dlat, sin_half_dlon = (
        sin(radians(delta) / 2) for delta in (lat2 - lat1, lon2 - lon1)
    )
    haversine = (
        sin_half_dlat**2 + cos(radians(lat1)) * cos(radians(lat2)) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_KM * asin(least(sqrt(haversine), lit(1.0)))


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def squared_distance(point1: Column, point2: Column) -> Column:
    deltas = [point1[axis] - point2[axis] for axis in AXES]
    return sum(delta * delta for delta in deltas)


def grid_cell(point: Column, cell_size_km: float) -> Column:
    """Return the integer ``x``, ``y`` and ``z`` indices of the grid cell containing a point."""
    return struct(*(floor(point[axis] / cell_size_km).alias(axis) for axis in AXES))

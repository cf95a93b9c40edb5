"""Great-circle distance expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from icelane.functions.numeric import sum_columns

EARTH_RADIUS_NM = 3440.065
AXES = ("x", "y", "z")


def unit_vector(latitude: Column, longitude: Column) -> Column:
    """Convert coordinates in degrees to a point on the unit sphere, as struct<x, y, z>."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    point = (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
    return F.struct(*(value.alias(axis) for axis, value in zip(AXES, point)))


def great_circle_nm(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two unit vectors, in nautical miles.

    The formula is numerically stable for both nearby and antipodal points.
    """
    diff_norm = F.sqrt(sum_columns(F.pow(a[axis] - b[axis], 2) for axis in AXES))
    sum_norm = F.sqrt(sum_columns(F.pow(a[axis] + b[axis], 2) for axis in AXES))
    return F.atan2(diff_norm, sum_norm) * (2 * EARTH_RADIUS_NM)

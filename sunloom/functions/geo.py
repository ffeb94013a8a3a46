"""Coordinates and distances on a spherical Earth. Latitudes and longitudes are in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    cos,
    greatest,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

from sunloom.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def to_cartesian(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Convert a position to an (x, y, z) struct in km, avoiding discontinuities at the poles and the date line."""
    latitude = radians(latitude)
    longitude = radians(longitude)
    xy_radius = cos(latitude) * EARTH_RADIUS_KM
    return struct(
        (xy_radius * cos(longitude)).alias("x"),
        (xy_radius * sin(longitude)).alias("y"),
        (sin(latitude) * EARTH_RADIUS_KM).alias("z"),
    )


def chord_km(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the Euclidean distance between two Cartesian positions."""
    a, b = as_column(a), as_column(b)
    return _euclidean_norm([a[axis] - b[axis] for axis in AXES])


def chord_to_box_km(
    position: ColumnOrName, box_min: ColumnOrName, box_max: ColumnOrName
) -> Column:
    """Return the Euclidean distance to an axis-aligned bounding box, or 0 for a position inside it."""
    position, box_min, box_max = (
        as_column(position),
        as_column(box_min),
        as_column(box_max),
    )
    return _euclidean_norm(
        [
            greatest(
                box_min[axis] - position[axis], position[axis] - box_max[axis], lit(0.0)
            )
            for axis in AXES
        ]
    )


def chord_to_arc_km(chord: ColumnOrName) -> Column:
    """Convert a chord length in km to a great-circle distance."""
    diameter = 2 * EARTH_RADIUS_KM
    sin_half_angle = as_column(chord) / diameter
    return asin(when(sin_half_angle > 1, 1.0).otherwise(sin_half_angle)) * diameter


def _euclidean_norm(components: list[Column]) -> Column:
    x, y, z = components
    return sqrt(x * x + y * y + z * z)

"""Geospatial expressions for coordinates, distances and bounding boxes, in WGS84 degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberline.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0088
EARTH_RADIUS_M = 6371008.8

# The WGS84 ellipsoid: its equatorial radius, and the squared ratio of polar to equatorial radius.
WGS84_RADIUS_KM = 6378.137
WGS84_AXIS_RATIO_SQUARED = (1 - 1 / 298.257223563) ** 2

# Maximum distance at which ``geodesic_km`` is accurate to a millimetre.
GEODESIC_RANGE_KM = 300.0

Vector = tuple[Column, Column, Column]


def has_valid_coordinates(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check that both coordinates are in range. NaN is out of range, and nulls propagate."""
    return as_column(latitude).between(-90.0, 90.0) & as_column(longitude).between(
        -180.0, 180.0
    )


def haversine_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Compute the great-circle distance using the mean Earth radius."""
    lat1, lon1, lat2, lon2 = (F.radians(angle) for angle in (lat1, lon1, lat2, lon2))
    lon_term = F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    half_chord = F.sqrt(F.pow(F.sin((lat2 - lat1) / 2), 2) + lon_term)
    return F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord)) * (
        2 * EARTH_RADIUS_KM
    )


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to a chord length, both in kilometres."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def arc_km(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance, both in kilometres."""
    return F.asin(chord / (2 * EARTH_RADIUS_KM)) * (2 * EARTH_RADIUS_KM)


def sphere_xyz(
    radius: float | Column,
    latitude: ColumnOrName = "latitude",
    longitude: ColumnOrName = "longitude",
) -> Vector:
    """Convert to Cartesian coordinates on a sphere, avoiding pole and antimeridian edge cases."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    parallel_radius = F.cos(lat) * radius
    return (
        parallel_radius * F.cos(lon),
        parallel_radius * F.sin(lon),
        F.sin(lat) * radius,
    )


def ellipsoid_xyz(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Vector:
    """Convert to Earth-centred (ECEF) coordinates on the WGS84 ellipsoid, in kilometres."""
    sin_lat = F.sin(F.radians(latitude))
    prime_vertical_radius = WGS84_RADIUS_KM / F.sqrt(
        1 - (1 - WGS84_AXIS_RATIO_SQUARED) * sin_lat * sin_lat
    )
    x, y, z = sphere_xyz(prime_vertical_radius, latitude, longitude)
    return x, y, z * WGS84_AXIS_RATIO_SQUARED


def euclidean_distance(a: Vector, b: Vector) -> Column:
    """Compute the Euclidean distance between two 3D points."""
    dx, dy, dz = (q - p for p, q in zip(a, b))
    return F.sqrt(dx * dx + dy * dy + dz * dz)


def geodesic_km(a: Vector, b: Vector) -> Column:
    """Compute the geodesic distance between two nearby ``ellipsoid_xyz`` points.

    A short geodesic is approximated by a circular arc, using the ellipsoid's radius of curvature
    at the midpoint in the direction of the path. This has a closed form, so no iteration is needed.
    """
    chord = euclidean_distance(a, b)
    x, y, z = (p + q for p, q in zip(a, b))
    xy_term = x * x + y * y
    z_term = z * z / WGS84_AXIS_RATIO_SQUARED
    direction_z = F.coalesce(F.try_divide(b[2] - a[2], chord), F.lit(0.0))
    normal_scale = F.sqrt(
        F.try_divide(xy_term + z_term / WGS84_AXIS_RATIO_SQUARED, xy_term + z_term)
    )
    diameter = (
        2
        * WGS84_RADIUS_KM
        * normal_scale
        / (1 + direction_z * direction_z * (1 / WGS84_AXIS_RATIO_SQUARED - 1))
    )
    return diameter * F.asin(chord / diameter)


def wrap_longitude(longitude: Column) -> Column:
    """Wrap a longitude past the antimeridian back into [-180, 180]."""
    return longitude + F.when(longitude > 180, -360).when(
        longitude < -180, 360
    ).otherwise(0)


def buffer_bounds(
    radius_m: Column,
    latitude: ColumnOrName = "latitude",
    longitude: ColumnOrName = "longitude",
) -> Column:
    """Return a point's chip bounds: the bounding box of its ``radius_m`` buffer.

    The result is ``struct(west, south, east, north)``, with west > east if the box crosses the
    antimeridian. It is null if the buffer reaches a pole.
    """
    lat = as_column(latitude)
    lon = as_column(longitude)
    angular_radius = radius_m / EARTH_RADIUS_M
    half_height = F.degrees(angular_radius)
    half_width = F.degrees(F.asin(F.sin(angular_radius) / F.cos(F.radians(lat))))
    bbox = F.struct(
        wrap_longitude(lon - half_width).alias("west"),
        (lat - half_height).alias("south"),
        wrap_longitude(lon + half_width).alias("east"),
        (lat + half_height).alias("north"),
    )
    return F.when(F.abs(lat) + half_height < 90, bbox)


def grid_cell(cells_per_degree: int | Column) -> list[Column]:
    """Compute the ``cell_y`` and ``cell_x`` grid indices from a row's latitude and longitude."""
    return [
        F.floor(F.col(coordinate) * cells_per_degree).cast("int").alias(name)
        for coordinate, name in (("latitude", "cell_y"), ("longitude", "cell_x"))
    ]

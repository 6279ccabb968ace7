"""Projection, distance and bearing functions for WGS84 coordinates in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.numbers import ColumnLike, as_column, is_finite

# Web Mercator (EPSG:3857) sphere radius and mean Earth radius, in metres.
MERCATOR_RADIUS = 6378137.0
EARTH_RADIUS = 6371008.8
# One knot in metres per second.
KNOT = 1852 / 3600
# Column names for projected coordinates.
AXES = ("x", "y")


def is_valid_lon(lon: ColumnLike = "lon") -> Column:
    """Check that a longitude is non-null and finite. Out-of-range values can be wrapped."""
    return as_column(lon).isNotNull() & is_finite(lon)


def is_valid_lat(lat: ColumnLike = "lat") -> Column:
    """Check that a latitude is non-null and strictly between -90 and 90."""
    return as_column(lat).isNotNull() & (F.abs(lat) < 90)


def is_valid_position(lon: ColumnLike = "lon", lat: ColumnLike = "lat") -> Column:
    """Check that a position can be projected. Never returns null."""
    return is_valid_lon(lon) & is_valid_lat(lat)


def wrap_lon(lon: ColumnLike) -> Column:
    """Wrap a longitude to [-180, 180], leaving in-range values unchanged."""
    lon = as_column(lon)
    remainder = lon % 360
    return F.when(F.abs(lon) <= 180, lon).otherwise(
        remainder - 360 * F.floor((remainder + 180) / 360)
    )


def angle_change(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the shortest signed angle in degrees from one longitude or course to another."""
    delta = as_column(end) - as_column(start)
    return delta - 360 * F.rint(delta / 360)


def mercator_x(lon: ColumnLike) -> Column:
    """Project a longitude in [-180, 180] to Web Mercator x, in metres."""
    return MERCATOR_RADIUS * F.radians(lon)


def mercator_y(lat: ColumnLike) -> Column:
    """Project a latitude to Web Mercator y, in metres."""
    return MERCATOR_RADIUS * F.log(F.tan(math.pi / 4 + F.radians(lat) / 2))


def mercator_lon(x: ColumnLike) -> Column:
    """Convert Web Mercator x to longitude. Inverse of :func:`mercator_x`."""
    return F.degrees(as_column(x) / MERCATOR_RADIUS)


def mercator_lat(y: ColumnLike) -> Column:
    """Convert Web Mercator y to latitude. Inverse of :func:`mercator_y`."""
    return F.degrees(F.atan(F.sinh(as_column(y) / MERCATOR_RADIUS)))


def planar_length(dx: ColumnLike, dy: ColumnLike) -> Column:
    """Return the Euclidean length of a displacement."""
    dx, dy = as_column(dx), as_column(dy)
    return F.sqrt(dx * dx + dy * dy)


def planar_course(dx: ColumnLike, dy: ColumnLike) -> Column:
    """Return the direction of a displacement in degrees clockwise from north, in [0, 360)."""
    return F.pmod(F.degrees(F.atan2(dx, dy)), F.lit(360.0))


def great_circle_m(
    lon1: ColumnLike, lat1: ColumnLike, lon2: ColumnLike, lat2: ColumnLike
) -> Column:
    """Return the great-circle distance in metres, using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(as_column(lat2) - as_column(lat1)) / 2)
    sin_half_dlon = F.sin(F.radians(angle_change(lon1, lon2)) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * sin_half_dlon**2
    )
    # For antipodal points, rounding error can push the haversine just above 1.
    return 2 * EARTH_RADIUS * F.nanvl(F.asin(F.sqrt(haversine)), F.lit(math.pi / 2))


def initial_bearing(
    lon1: ColumnLike, lat1: ColumnLike, lon2: ColumnLike, lat2: ColumnLike
) -> Column:
    """Return the initial great-circle bearing in [0, 360), or null for identical positions."""
    dlon = F.radians(angle_change(lon1, lon2))
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    bearing = planar_course(
        F.sin(dlon) * F.cos(phi2),
        F.cos(phi1) * F.sin(phi2) - F.sin(phi1) * F.cos(phi2) * F.cos(dlon),
    )
    return F.when((dlon != 0) | (as_column(lat1) != as_column(lat2)), bearing)


def unit_vector(lon: ColumnLike, lat: ColumnLike) -> tuple[Column, Column, Column]:
    """Convert a position to a 3D unit vector, avoiding edge cases at the poles and antimeridian."""
    lon, lat = F.radians(lon), F.radians(lat)
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)


def mean_position(lon: ColumnLike, lat: ColumnLike) -> tuple[Column, Column, Column]:
    """Return aggregates for the centroid (lon, lat) and the RMS distance from it in metres."""
    x, y, z = map(F.avg, unit_vector(lon, lat))
    rms_distance_m = EARTH_RADIUS * F.sqrt(sum(map(F.var_pop, unit_vector(lon, lat))))
    return (
        F.degrees(F.atan2(y, x)),
        F.degrees(F.atan2(z, F.hypot(x, y))),
        rms_distance_m,
    )

"""Universal Transverse Mercator on WGS84, using the Krueger series (Karney, J. Geodesy 85, 2011)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.geo import angle_change
from wakeline.functions.numbers import ColumnLike, as_column

# WGS84 ellipsoid parameters and UTM grid constants.
SEMI_MAJOR_AXIS = 6378137.0
FLATTENING = 1 / 298.257223563
SCALE = 0.9996
FALSE_EASTING = 500_000.0
FALSE_NORTHING_SOUTH = 10_000_000.0

# Row j holds the coefficients of n^j to n^6 in the j-th term of the series.
_KRUEGER_COEFFICIENTS = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180, -127 / 288, 7891 / 37800),
    (13 / 48, -3 / 5, 557 / 1440, 281 / 630, -1983433 / 1935360),
    (61 / 240, -103 / 140, 15061 / 26880, 167603 / 181440),
    (49561 / 161280, -179 / 168, 6601661 / 7257600),
    (34729 / 80640, -3418889 / 1995840),
    (212378941 / 319334400,),
)

_N = FLATTENING / (2 - FLATTENING)
_ECCENTRICITY = math.sqrt(FLATTENING * (2 - FLATTENING))
_GRID_RADIUS = (
    SCALE * SEMI_MAJOR_AXIS / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64 + _N**6 / 256)
)
_TERMS = {
    2 * j: sum(coefficient * _N**power for power, coefficient in enumerate(row, j))
    for j, row in enumerate(_KRUEGER_COEFFICIENTS, 1)
}


def utm_zone(lon: ColumnLike) -> Column:
    """Return the UTM zone (1-60) for a longitude in [-180, 180], ignoring regional exceptions."""
    return F.least(F.floor((as_column(lon) + 180) / 6) + 1, F.lit(60)).cast("int")


def meridian_offset(lon: ColumnLike, zone: ColumnLike) -> Column:
    """Return the shortest signed offset from a zone's central meridian, in degrees east."""
    return angle_change(6 * as_column(zone) - 183, lon)


def conformal_angles(offset: ColumnLike, lat: ColumnLike) -> tuple[Column, Column]:
    """Return the Transverse Mercator coordinates (xi, eta) on the conformal sphere, in radians."""
    offset, lat = F.radians(offset), F.radians(lat)
    tangent = F.sinh(
        F.asinh(F.tan(lat)) - _ECCENTRICITY * F.atanh(_ECCENTRICITY * F.sin(lat))
    )
    return F.atan2(tangent, F.cos(offset)), F.atanh(
        F.sin(offset) / F.sqrt(1 + tangent**2)
    )


def easting(xi: Column, eta: Column) -> Column:
    """Compute the UTM easting in metres from :func:`conformal_angles`."""
    series = sum(alpha * F.cos(k * xi) * F.sinh(k * eta) for k, alpha in _TERMS.items())
    return FALSE_EASTING + _GRID_RADIUS * (eta + series)


def northing(xi: Column, eta: Column, is_south: Column) -> Column:
    """Compute the UTM northing in metres from :func:`conformal_angles`, for either hemisphere."""
    series = sum(alpha * F.sin(k * xi) * F.cosh(k * eta) for k, alpha in _TERMS.items())
    return F.when(is_south, FALSE_NORTHING_SOUTH).otherwise(0.0) + _GRID_RADIUS * (
        xi + series
    )

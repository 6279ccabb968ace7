"""Spatial grids that turn proximity searches into equi-joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.geo import EARTH_RADIUS, unit_vector
from wakeline.functions.numbers import ColumnLike, as_column

# Added to cell indices to make them positive, for grids of up to 2048 cells per degree.
CELL_ORIGIN = 400_000
_KEY_BITS = 20


def cell_index(degrees: ColumnLike, cells_per_degree: float | Column) -> Column:
    """Return the grid column index for a longitude, or the row index for a latitude."""
    return F.floor(as_column(degrees) * cells_per_degree).cast("int")


def grid_cell_columns(cells_per_degree: float | Column) -> dict[str, Column]:
    """Build ``cell_x`` and ``cell_y`` expressions from the ``lon`` and ``lat`` columns."""
    return {
        "cell_x": cell_index("lon", cells_per_degree),
        "cell_y": cell_index("lat", cells_per_degree),
    }


def cell_key(cell_x: ColumnLike, cell_y: ColumnLike) -> Column:
    """Pack cell indices into one bigint key that sorts like (``cell_x``, ``cell_y``)."""
    x, y = (as_column(index).cast("bigint") + CELL_ORIGIN for index in (cell_x, cell_y))
    return F.shiftleft(x, _KEY_BITS) + y


def position_to_key(
    lon: ColumnLike, lat: ColumnLike, cells_per_degree: float | Column
) -> Column:
    """Return the :func:`cell_key` of the cell containing a position."""
    return cell_key(
        cell_index(lon, cells_per_degree), cell_index(lat, cells_per_degree)
    )


def key_to_cell(key: ColumnLike) -> tuple[Column, Column]:
    """Unpack a :func:`cell_key` into its cell indices."""
    x = F.shiftright(key, _KEY_BITS)
    y = as_column(key) % (1 << _KEY_BITS)
    return (x - CELL_ORIGIN).cast("int"), (y - CELL_ORIGIN).cast("int")


def keys_to_cells(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack cell keys inside a task. NumPy equivalent of :func:`key_to_cell`."""
    return (keys >> _KEY_BITS) - CELL_ORIGIN, keys % (1 << _KEY_BITS) - CELL_ORIGIN


def get_neighbourhood_keys(key: int) -> list[int]:
    """Return the :func:`cell_key` values of a cell and its eight neighbours."""
    return [key + (dx << _KEY_BITS) + dy for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def cell_centre(
    key: ColumnLike, cells_per_degree: float | Column
) -> tuple[Column, Column]:
    """Return the longitude and latitude of the cell centre for a :func:`cell_key`."""
    cell_x, cell_y = key_to_cell(key)
    return (cell_x + 0.5) / cells_per_degree, (cell_y + 0.5) / cells_per_degree


def position_to_voxel(lon: ColumnLike, lat: ColumnLike, size_m: float) -> Column:
    """Return the hashed key of the voxel containing a position.

    Unlike grid cells, voxels are the same size at every latitude and have no discontinuity at the
    antimeridian.
    """
    indices = (
        F.floor(coord * (EARTH_RADIUS / size_m)) for coord in unit_vector(lon, lat)
    )
    return F.xxhash64(*indices)


def get_voxels_within(
    lon: ColumnLike, lat: ColumnLike, radius_m: Column, size_m: float
) -> Column:
    """Return an array of all candidate :func:`position_to_voxel` keys within ``radius_m``."""
    # A chord is never longer than its arc. The extra centimetre allows for rounding error.
    radius = (radius_m + 0.01) / size_m
    centre = [coord * (EARTH_RADIUS / size_m) for coord in unit_vector(lon, lat)]
    xs, ys, zs = (
        F.sequence(F.floor(coord - radius), F.floor(coord + radius)) for coord in centre
    )
    voxel_keys = F.transform(
        xs,
        lambda x: F.transform(
            ys, lambda y: F.transform(zs, lambda z: F.xxhash64(x, y, z))
        ),
    )
    return F.flatten(F.flatten(voxel_keys))

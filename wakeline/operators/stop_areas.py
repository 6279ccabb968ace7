"""Detect berths and anchorages as connected components of grid cells with stationary vessels."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.grid import (
    CELL_ORIGIN,
    cell_key,
    key_to_cell,
    grid_cell_columns,
)
from wakeline.operators.steps import STILL_SPEED
from wakeline.scaling.ordered import OrderedGroups
from wakeline.scaling.skew import join_lookup
from wakeline.scaling.workspace import materialize

# Side lengths of the nested tiles, in cells. The largest tile covers the whole grid.
TILE_SIDES = (1 << 9, 1 << 13, 1 << 20)
# Adjacency is symmetric, so checking four of the eight neighbours finds every adjacent pair.
_NEIGHBOUR_OFFSETS = ((1, -1), (1, 0), (1, 1), (0, 1))
_CELL_KEYS = ["cell_x", "cell_y"]


def find_stop_areas(
    cleaned: OrderedGroups, cells_per_degree: int = 256, min_rows: int = 10
) -> DataFrame:
    """Return the cells with at least ``min_rows`` stationary rows, labelled by connected area."""
    vessel_cell_counts = materialize(
        cleaned.rows()
        .where(~F.col("is_start") & (F.col("speed") < STILL_SPEED))
        .withColumns(grid_cell_columns(cells_per_degree))
        .groupBy(*_CELL_KEYS, "id")
        .agg(F.count("*").alias("n_still"))
    )
    cell_counts = vessel_cell_counts.groupBy(*_CELL_KEYS).agg(
        F.sum("n_still").alias("n_still")
    )
    cells = connect_cells(cell_counts.where(F.col("n_still") >= min_rows))
    area_stats = (
        join_lookup(
            vessel_cell_counts, cells.select(*_CELL_KEYS, "area"), _CELL_KEYS, "inner"
        )
        .groupBy("area")
        .agg(
            F.count_distinct(*_CELL_KEYS).alias("area_cells"),
            F.count_distinct("id").alias("area_vessels"),
        )
    )
    area_x, area_y = key_to_cell("area")
    return (
        join_lookup(cells, area_stats, ["area"])
        .withColumns({"area_x": area_x, "area_y": area_y})
        .drop("area")
    )


def connect_cells(
    cells: DataFrame, tile_sides: tuple[int, ...] = TILE_SIDES
) -> DataFrame:
    """Add ``area``, the minimum :func:`cell_key` in each cell's 8-connected component.

    Components are labelled within small tiles first, then merged in larger tiles using only the
    boundary cells of the smaller ones. The number of jobs is therefore independent of component
    diameter, and task size is bounded by the tile geometry.
    """
    labelled = materialize(cells.withColumn("area", cell_key(*_CELL_KEYS)))
    pending = labelled
    for side in tile_sides:
        if pending.isEmpty():
            break
        tile_keys = [F.floor((F.col(axis) + CELL_ORIGIN) / side) for axis in _CELL_KEYS]
        area_mapping = pending.groupBy(*tile_keys).applyInPandas(
            _merge_adjacent_areas, "area bigint, merged bigint"
        )
        relabelled = join_lookup(labelled, area_mapping, ["area"]).withColumn(
            "area", F.coalesce("merged", "area")
        )
        labelled = relabelled.drop("merged")
        pending = labelled.where(
            _is_on_tile_boundary("cell_x", side) | _is_on_tile_boundary("cell_y", side)
        )
    return labelled


def _is_on_tile_boundary(axis: str, side: int) -> Column:
    return ((F.col(axis) + CELL_ORIGIN) % side).isin(0, side - 1)


def _merge_adjacent_areas(tile: pd.DataFrame) -> pd.DataFrame:
    """Run union-find on one tile and map each non-root area to its component's lowest label."""
    area_by_cell = dict(zip(zip(tile["cell_x"], tile["cell_y"]), tile["area"]))
    parent: dict[int, int] = {}

    def find_root(area: int) -> int:
        while area in parent:
            parent[area] = parent.get(parent[area], parent[area])
            area = parent[area]
        return area

    for (x, y), area in area_by_cell.items():
        for dx, dy in _NEIGHBOUR_OFFSETS:
            roots = find_root(area), find_root(area_by_cell.get((x + dx, y + dy), area))
            if roots[0] != roots[1]:
                parent[max(roots)] = min(roots)
    return pd.DataFrame(
        [(area, find_root(area)) for area in parent], columns=["area", "merged"]
    )

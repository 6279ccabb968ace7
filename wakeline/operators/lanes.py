"""The shipping lane network: a directed graph of grid cells linked by observed vessel movements."""

from __future__ import annotations

import heapq
import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import great_circle_m, is_valid_position, wrap_lon
from wakeline.functions.grid import cell_centre, cell_key, position_to_key, key_to_cell
from wakeline.scaling.ordered import OrderedGroups
from wakeline.scaling.workspace import materialize

TILE_CELLS = 64

AdjacencyList = Mapping[int, list[tuple[int, float]]]


def link_length_m(origin: str, target: str, cells_per_degree: float | Column) -> Column:
    """Return the great-circle distance in metres between two cell centres, given the cell keys."""
    return great_circle_m(
        *cell_centre(origin, cells_per_degree), *cell_centre(target, cells_per_degree)
    )


def distances_to_port(
    cleaned: OrderedGroups, ports: DataFrame, cells_per_degree: int = 32
) -> DataFrame:
    """Compute the shortest-path distance from each visited cell to a cell containing a port."""
    current_cell = position_to_key("lon", "lat", cells_per_degree)
    prev_cell = F.when(F.col("is_start"), current_cell).otherwise(
        position_to_key("prev_lon", "prev_lat", cells_per_degree)
    )
    transitions = materialize(
        cleaned.rows()
        .select(prev_cell.alias("origin"), current_cell.alias("target"))
        .distinct()
    )
    links = transitions.where(F.col("origin") != F.col("target"))
    links = links.withColumn(
        "length", link_length_m("origin", "target", cells_per_degree)
    )
    port_cell = position_to_key(wrap_lon("lon"), "lat", cells_per_degree)
    distances = shortest_distances(
        links, ports.where(is_valid_position()).select(port_cell.alias("cell"))
    )
    cell_x, cell_y = key_to_cell("cell")
    return (
        transitions.select(F.col("target").alias("cell"))
        .distinct()
        .join(distances, "cell", "left")
        .select(
            cell_x.alias("cell_x"),
            cell_y.alias("cell_y"),
            F.col("distance").alias("port_dist_m"),
        )
    )


def shortest_distances(
    links: DataFrame, destinations: DataFrame, tile_cells: int = TILE_CELLS
) -> DataFrame:
    """Compute the shortest ``distance`` to a destination for every ``cell`` that can reach one.

    Each iteration fully solves the map tiles from the distances known at their boundaries, so the
    iteration count grows with the tiles a path crosses, not its links. Tiles shift by half a tile
    between iterations; otherwise a path weaving along a boundary would advance one link at a time.
    """
    distances = destinations.distinct().select(
        "cell", F.lit(0.0).alias("distance"), F.lit(True).alias("is_new")
    )
    for shift in itertools.cycle((tile_cells // 4, 3 * tile_cells // 4)):
        tile_indices = (
            F.floor((index + shift) / tile_cells) for index in key_to_cell("origin")
        )
        tiled_links = links.withColumn("tile", cell_key(*tile_indices))
        target_distances = distances.withColumnRenamed("cell", "target")
        active_tiles = (
            tiled_links.join(target_distances.where("is_new"), "target")
            .select("tile")
            .distinct()
        )
        candidates = (
            tiled_links.join(active_tiles, "tile", "left_semi")
            .join(target_distances, "target", "left")
            .groupBy("tile")
            .applyInPandas(_solve_tile, "cell bigint, offer double")
        )
        prev_dist = F.min("distance")
        candidate_dist = F.min("offer")
        distances = materialize(
            distances.unionByName(candidates, allowMissingColumns=True)
            .groupBy("cell")
            .agg(
                F.least(prev_dist, candidate_dist).alias("distance"),
                F.coalesce(candidate_dist < prev_dist, prev_dist.isNull()).alias(
                    "is_new"
                ),
            )
        )
        if distances.where("is_new").isEmpty():
            break
    return distances.drop("is_new")


def build_adjacency_list(
    origins: Iterable[int], targets: Iterable[int], lengths: Iterable[float]
) -> AdjacencyList:
    """Build an adjacency list of one tile's links, keyed by origin cell."""
    links = defaultdict(list)
    for origin, target, length in zip(origins, targets, lengths):
        links[origin].append((target, length))
    return links


def dijkstra(
    links: AdjacencyList, sources: Mapping[int, float]
) -> Iterator[tuple[int, float, int]]:
    """Run Dijkstra's algorithm, yielding each reachable cell with its distance and predecessor."""
    queue = sorted((distance, cell, cell) for cell, distance in sources.items())
    visited = set()
    while queue:
        distance, cell, predecessor = heapq.heappop(queue)
        if cell not in visited:
            visited.add(cell)
            yield cell, distance, predecessor
            for target, length in links.get(cell, ()):
                if target not in visited:
                    heapq.heappush(queue, (distance + length, target, cell))


def _solve_tile(links: pd.DataFrame) -> pd.DataFrame:
    sources = links.dropna(subset="distance")
    reversed_links = build_adjacency_list(
        links["target"], links["origin"], links["length"]
    )
    results = dijkstra(
        reversed_links, dict(zip(sources["target"], sources["distance"]))
    )
    return pd.DataFrame(
        [(cell, distance) for cell, distance, _ in results], columns=["cell", "offer"]
    )

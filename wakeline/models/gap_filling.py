"""Reconstruct a vessel's likely path across a reporting gap from the lanes other vessels use.

The path is the lowest-cost chain of links between the two known positions. A link's cost grows with
its length and falls with the number of vessels using it. The vessel's own traversals are excluded.

All gaps, regardless of length, are searched on the same fine grid. Links are partitioned by map
tile, and only the search frontiers move between tiles: each iteration extends partial paths
(chains) to the tile boundary. A path is pruned when a cheaper one reaches its cell, or when it can
no longer beat the best complete path. Each UDF call receives the links of only one tile.
"""

from __future__ import annotations

import itertools
import math
from collections import ChainMap, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.functions.geo import great_circle_m
from wakeline.functions.grid import (
    cell_key,
    keys_to_cells,
    position_to_key,
    key_to_cell,
    get_neighbourhood_keys,
)
from wakeline.functions.numbers import interpolate
from wakeline.operators.lanes import (
    TILE_CELLS,
    AdjacencyList,
    build_adjacency_list,
    link_length_m,
    dijkstra,
)
from wakeline.operators.steps import STILL_SPEED, elapsed_seconds, true_step_m
from wakeline.scaling.ordered import OrderedGroups
from wakeline.scaling.skew import join_lookup
from wakeline.scaling.workspace import materialize, materialize_with_counts
from wakeline.settings import DEFAULT_SETTINGS

CELLS_PER_DEGREE = 64
# Cost of joining the lane network from a neighbouring cell, in metres.
JOINING_COST = 6250.0
# Cost per metre is BASE_COST + DOUBT_COST / sqrt(n_vessels), which penalises rarely used links.
BASE_COST, DOUBT_COST = 0.25, 2.0
# Tiles with more open paths than this are salted across multiple tasks.
CHAINS_PER_TASK = 10_000

_GAP = ["id", "leg_seq"]
_LINK = ["origin", "target"]
# A vessel's contribution to a link: mean end position, pace in seconds per metre, and a count.
_SHARES = ["lon", "lat", "pace", "n_vessels"]
# Sentinels: the vessel ID for totals over all vessels, and the cell key for a complete path.
_EVERYONE, _ARRIVED = "", -1
_SEARCH = ["gap", "own", "goal"]
# ``path`` is a flattened array with one (``lon``, ``lat``, ``pace``) triple per link.
_CHAINS = pa.schema(
    {
        "gap": pa.int64(),
        "own": pa.string(),
        "goal": pa.int64(),
        "max_cost": pa.float64(),
        "cell": pa.int64(),
        "cost": pa.float64(),
        "path": pa.list_(pa.float64()),
    }
)

Shares = Mapping[tuple[int, int], np.ndarray]


def fill_gaps(
    tracks: OrderedGroups, max_speed: float = DEFAULT_SETTINGS.max_speed
) -> DataFrame:
    """Return waypoints across each reporting gap, including the known positions at both ends.

    ``leg_seq`` is the leg after the gap. ``estimated_t`` is interpolated along the path, weighted by
    other vessels' pace. ``method`` is ``lanes``, or ``direct`` if the endpoints are too close for a
    lane or no path connects them within the cost limit derived from ``max_speed``.
    """
    steps_df = materialize(
        tracks.rows()
        .where(F.col("prev_t").isNotNull())
        .select(*_GAP, "is_start", "prev_t", "t", "prev_lon", "prev_lat", "lon", "lat")
        .withColumn("gap", F.monotonically_increasing_id())
    )
    transitions_df = steps_df.withColumns(
        {
            "own": F.col("id").cast("string"),
            "origin": position_to_key("prev_lon", "prev_lat", CELLS_PER_DEGREE),
            "target": position_to_key("lon", "lat", CELLS_PER_DEGREE),
        }
    ).where(F.col("origin") != F.col("target"))
    links = _build_link_shares(transitions_df.where(~F.col("is_start")))
    chains = _find_cheapest_paths(transitions_df.where("is_start"), links, max_speed)

    def unpack_waypoint(start: Column) -> Column:
        return F.struct(*(F.col("path")[start + i].alias(_SHARES[i]) for i in range(3)))

    path = F.transform(
        F.sequence(F.lit(0), F.size("path") - 3, F.lit(3)), unpack_waypoint
    ).alias("path")
    paths_df = chains.where(F.size("path") > 0).select("gap", path)
    return _build_waypoints(steps_df.where("is_start").join(paths_df, "gap", "left"))


def _build_link_shares(transitions_df: DataFrame) -> DataFrame:
    """Aggregate each vessel's contribution to each link, plus a total row per link."""
    pace = 1 / F.avg(F.greatest(true_step_m() / elapsed_seconds(), F.lit(STILL_SPEED)))
    shares_df = transitions_df.groupBy(*_LINK, "own").agg(
        F.avg("lon"), F.avg("lat"), pace, F.lit(1.0)
    )
    shares_df = shares_df.toDF(*_LINK, "own", *_SHARES)
    totals_df = shares_df.groupBy(*_LINK).agg(F.lit(_EVERYONE), *map(F.sum, _SHARES))
    length = link_length_m(*_LINK, CELLS_PER_DEGREE)
    return materialize(shares_df.union(totals_df).withColumn("length", length))


def _find_cheapest_paths(
    gaps_df: DataFrame, links: DataFrame, max_speed: float
) -> DataFrame:
    """Return the lowest-cost ``path`` for each ``gap`` whose goal is reachable within its cost limit."""
    candidates_df = gaps_df.select(
        "gap",
        "own",
        F.col("target").alias("goal"),
        (
            elapsed_seconds() * max_speed * (BASE_COST + DOUBT_COST) + 2 * JOINING_COST
        ).alias("max_cost"),
        F.inline(F.array(*map(_entry_candidate, get_neighbourhood_keys(0)))),
        F.array().cast("array<double>").alias("path"),
    )
    visited_df = candidates_df.limit(0)
    # Shift the grid by half a tile between iterations. Otherwise a path that zigzags along a tile
    # boundary would advance only one link per iteration.
    for shift in itertools.cycle((TILE_CELLS // 4, 3 * TILE_CELLS // 4)):
        chains, (n_open,) = materialize_with_counts(
            _keep_cheapest_paths(visited_df, candidates_df), F.count_if("is_open")
        )
        if not n_open:
            break
        candidates_df = _extend_paths(chains.where("is_open"), n_open, links, shift)
        visited_df = chains.withColumn(
            "path", F.when(F.col("cell") == _ARRIVED, F.col("path"))
        )
    return chains.select("gap", "path")


def _entry_candidate(offset: int) -> Column:
    cost = F.lit(JOINING_COST * bool(offset))
    return F.struct((F.col("origin") + offset).alias("cell"), cost.alias("cost"))


def _keep_cheapest_paths(visited_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Keep the lowest-cost path per gap and cell, flagged ``is_open`` if new and possibly optimal.

    Once a search has no open paths, only its complete path is kept.
    """
    gap_window = Window.partitionBy("gap")
    is_complete = F.col("cell") == _ARRIVED
    lower_bound = F.col("cost") + BASE_COST * link_length_m(
        "cell", "goal", CELLS_PER_DEGREE
    )
    upper_bound = F.least("limit", F.when(is_complete, F.col("cost")))
    return (
        visited_df.select(*candidates_df.columns, F.lit(False).alias("is_new"))
        .union(candidates_df.withColumn("is_new", F.lit(True)))
        .repartition("gap")
        .groupBy(*_SEARCH, "cell")
        .agg(
            F.min("max_cost").alias("limit"),
            F.min(F.struct("cost", "is_new", "path")).alias("c"),
        )
        .select(*_SEARCH, "cell", "limit", "c.*")
        .withColumn("max_cost", F.min(upper_bound).over(gap_window))
        .withColumn(
            "is_open",
            F.col("is_new") & ~is_complete & (lower_bound < F.col("max_cost")),
        )
        .withColumn("goes_on", F.bool_or("is_open").over(gap_window))
        .where(is_complete | F.col("goes_on"))
    )


def _extend_paths(
    chains: DataFrame, n_chains: int, links: DataFrame, shift: int
) -> DataFrame:
    """Extend paths by cogrouping them per tile with link totals and their vessels' contributions."""

    def tile_key(cell_col: str) -> Column:
        return cell_key(
            *(F.floor((index + shift) / TILE_CELLS) for index in key_to_cell(cell_col))
        )

    chains = chains.withColumns({"tile": tile_key("cell"), "task": F.lit(0)})
    if n_chains > CHAINS_PER_TASK:
        task_counts_df = chains.groupBy("tile").agg(
            F.ceil(F.count("*") / CHAINS_PER_TASK).alias("n_tasks")
        )
        chains = join_lookup(chains, task_counts_df, ["tile"])
        chains = chains.withColumn("task", F.pmod(F.xxhash64("gap"), "n_tasks"))
    vessel_key = F.explode(F.array("own", F.lit(_EVERYONE))).alias("own")
    task_keys_df = (
        chains.select("tile", "task", vessel_key)
        .distinct()
        .toDF("to_tile", "to_task", "own")
    )
    tiled_links_df = links.withColumn("to_tile", tile_key("origin"))
    task_links_df = join_lookup(
        tiled_links_df, task_keys_df, ["to_tile", "own"], "inner"
    )
    cogrouped = chains.groupBy("tile", "task").cogroup(
        task_links_df.groupBy("to_tile", "to_task")
    )
    return cogrouped.applyInArrow(
        lambda tile_chains, tile_links: _cross_tile(tile_chains, tile_links, shift),
        from_arrow_schema(_CHAINS),
    )


def _cross_tile(chains: pa.Table, links: pa.Table, shift: int) -> pa.Table:
    """Extend each search across one tile, excluding its own vessel's link contributions."""
    link_keys = list(zip(*links.select(_LINK).to_pydict().values()))
    lengths = dict(zip(link_keys, links["length"].to_pylist()))
    shares = defaultdict(dict)
    share_values = np.column_stack([links[name].to_numpy() for name in _SHARES])
    for vessel, link, share in zip(links["own"].to_pylist(), link_keys, share_values):
        shares[vessel][link] = share
    searches = defaultdict(lambda: defaultdict(list))
    for chain in chains.select(_CHAINS.names).to_pylist():
        searches[chain["own"]][chain["gap"]].append(chain)

    def link_cost(link: tuple[int, int], n_vessels: float) -> float:
        return lengths[link] * (BASE_COST + DOUBT_COST / math.sqrt(n_vessels))

    totals, extended_chains = shares[_EVERYONE], []
    costs = (link_cost(link, share[-1]) for link, share in totals.items())
    graph = build_adjacency_list(
        (origin for origin, _ in totals), (target for _, target in totals), costs
    )
    for vessel, chains_by_gap in searches.items():
        adjusted_totals = {
            link: totals[link] - own_share for link, own_share in shares[vessel].items()
        }
        other_shares, vessel_graph = ChainMap(adjusted_totals, totals), dict(graph)
        for origin, _ in adjusted_totals:
            out_links = (
                (target, other_shares[origin, target][-1])
                for target, _ in graph[origin]
            )
            vessel_graph[origin] = [
                (target, link_cost((origin, target), n)) for target, n in out_links if n
            ]
        for frontier in chains_by_gap.values():
            extended_chains += _extend_paths_in_tile(
                frontier, vessel_graph, other_shares, shift
            )
    return pa.Table.from_pylist(extended_chains, _CHAINS)


def _extend_paths_in_tile(
    chains: list[dict], graph: AdjacencyList, shares: Shares, shift: int
) -> Iterator[dict]:
    """Run Dijkstra for one search, yielding the cheapest paths that exit the tile or reach the goal."""
    search = chains[0]
    sources = {chain["cell"]: chain for chain in chains}
    predecessors = {}
    goal = search["goal"]
    best_cost = search["max_cost"]
    arrival_costs = {
        cell: JOINING_COST * (cell != goal) for cell in get_neighbourhood_keys(goal)
    }

    def get_tile(cell: int) -> list[int]:
        return [(index + shift) // TILE_CELLS for index in keys_to_cells(cell)]

    def reconstruct_path(cell: int) -> list[float]:
        reversed_path = []
        while predecessors[cell] != cell:
            *sums, n_vessels = shares[predecessors[cell], cell].tolist()
            reversed_path += (
                [] if cell == goal else [total / n_vessels for total in sums[::-1]]
            )
            cell = predecessors[cell]
        return sources[cell]["path"] + reversed_path[::-1]

    current_tile = get_tile(search["cell"])
    for cell, cost, previous in dijkstra(
        graph, {c: sources[c]["cost"] for c in sources}
    ):
        if cost >= best_cost:
            break
        predecessors[cell] = previous
        if cost + arrival_costs.get(cell, math.inf) < best_cost:
            best_cost = cost + arrival_costs[cell]
            yield search | {
                "cell": _ARRIVED,
                "cost": best_cost,
                "path": reconstruct_path(cell),
            }
        if cell not in graph and get_tile(cell) != current_tile:
            yield search | {"cell": cell, "cost": cost, "path": reconstruct_path(cell)}


def _build_waypoints(gaps_df: DataFrame) -> DataFrame:
    def build_endpoint(lon: str, lat: str) -> Column:
        return F.array(F.struct(lon, lat, F.lit(None))).cast(
            gaps_df.schema["path"].dataType
        )

    start = build_endpoint("prev_lon", "prev_lat")
    end = build_endpoint("lon", "lat")
    points = F.coalesce(F.concat(start, "path", end), F.concat(start, end))
    # A lowest-cost path never revisits a cell, which bounds the size of each window partition.
    gap_window = Window.partitionBy("id", "leg_seq")
    ordered_window = gap_window.orderBy("point_no")
    step_m = great_circle_m(
        F.lag("lon").over(ordered_window),
        F.lag("lat").over(ordered_window),
        "lon",
        "lat",
    )
    pace = F.coalesce("pace", F.lag("pace").over(ordered_window), F.lit(1.0))
    time_fraction = F.coalesce(
        F.try_divide("usual_s", F.max("usual_s").over(gap_window)), "point_no"
    )
    return (
        gaps_df.select(
            "id",
            "leg_seq",
            "prev_t",
            "t",
            F.when(F.col("path").isNull(), "direct").otherwise("lanes").alias("method"),
            F.posexplode(points).alias("point_no", "point"),
        )
        .select("*", "point.*")
        .withColumns({"step_m": F.coalesce(step_m, F.lit(0.0)), "pace": pace})
        .withColumn(
            "usual_s", F.sum(F.col("step_m") * F.col("pace")).over(ordered_window)
        )
        .withColumn("sailed_m", F.sum("step_m").over(ordered_window))
        .withColumn("estimated_t", interpolate("prev_t", "t", time_fraction))
        .select(
            "id",
            "leg_seq",
            "point_no",
            "estimated_t",
            "lon",
            "lat",
            "sailed_m",
            "method",
        )
    )

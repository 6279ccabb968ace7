"""Point-in-polygon joins against charted zones, and detection of each vessel's zone visits.

``zones`` has the columns ``zone_id``, ``limit_knots`` and ``ring``, an array of vertices in the
unprojected longitude/latitude plane. Containment uses the even-odd rule and includes the boundary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.ais import reported_knots
from wakeline.functions.grid import cell_index
from wakeline.functions.numbers import is_finite
from wakeline.scaling.ordered import OrderedGroups
from wakeline.scaling.skew import Lookup

_COLUMNS_PER_DEGREE = 2
_MAX_ROWS_PER_DEGREE = 256
_MAX_INDEX_CELLS = 100_000
_CELL_KEYS = ["_column", "_row"]


@dataclass(frozen=True)
class ZoneIndex:
    """Spatial index mapping each grid cell to candidate zones and their edges at its latitude.

    Cells are wide in longitude and narrow in latitude, so a position is tested against only a few
    edges even if the zone has hundreds.
    """

    cells: Lookup
    rows_per_degree: float

    @classmethod
    def of(cls, zones: DataFrame) -> ZoneIndex:
        """Build the index. Cell height grows with the zones' total extent to bound the index size."""
        polygons = _build_zone_polygons(zones)
        n_columns = (F.col("east") - F.col("west")) * _COLUMNS_PER_DEGREE + 1
        (total_extent,) = polygons.agg(
            F.sum(n_columns * (F.col("north") - F.col("south")))
        ).first()
        rows_per_degree = min(
            _MAX_ROWS_PER_DEGREE, _MAX_INDEX_CELLS / (total_extent or 1)
        )

        def explode_cell_range(low: str, high: str, per_degree: float) -> Column:
            return F.explode(
                F.sequence(cell_index(low, per_degree), cell_index(high, per_degree))
            )

        def overlaps_row(edge: Column) -> Column:
            endpoint_rows = [
                F.floor(edge[end] * rows_per_degree) for end in ("y1", "y2")
            ]
            return F.col("_row").between(
                F.least(*endpoint_rows), F.greatest(*endpoint_rows)
            )

        vertex_xs = F.concat("_edges.x1", "_edges.x2")
        index_df = (
            polygons.withColumn(
                "_row", explode_cell_range("south", "north", rows_per_degree)
            )
            .withColumn("_edges", F.filter("edges", overlaps_row))
            .withColumns(
                {"_left": F.array_min(vertex_xs), "_right": F.array_max(vertex_xs)}
            )
            .withColumn(
                "_column", explode_cell_range("west", "east", _COLUMNS_PER_DEGREE)
            )
            .select(*_CELL_KEYS, "zone_id", "limit_knots", "_edges", "_left", "_right")
        )
        return cls(Lookup.of(index_df, _CELL_KEYS), rows_per_degree)

    def join(self, positions: DataFrame) -> DataFrame:
        """Return one row per position and containing zone, with ``zone_id`` and ``limit_knots``."""
        lon, lat = F.col("lon"), F.col("lat")
        cell_cols = {
            "_column": cell_index(lon, _COLUMNS_PER_DEGREE),
            "_row": cell_index(lat, self.rows_per_degree),
        }
        return (
            self.cells.join(positions.withColumns(cell_cols), "inner")
            .where(
                lon.between(F.col("_left"), F.col("_right"))
                & _contains_point(F.col("_edges"), lon, lat)
            )
            .select(*positions.columns, "zone_id", "limit_knots")
        )


def _build_zone_polygons(zones: DataFrame) -> DataFrame:
    """Return the ``edges`` and bounding box of each zone with at least three finite vertices."""
    vertices = F.col("corners")

    def build_edge(start: Column, idx: Column) -> Column:
        end = vertices[(idx + 1) % F.size(vertices)]
        return F.struct(
            start["lon"].alias("x1"),
            start["lat"].alias("y1"),
            end["lon"].alias("x2"),
            end["lat"].alias("y2"),
        )

    return (
        zones.withColumn(
            "corners",
            F.filter("ring", lambda v: is_finite(v["lon"]) & is_finite(v["lat"])),
        )
        .where(F.size(vertices) >= 3)
        .select(
            "zone_id",
            "limit_knots",
            F.transform(vertices, build_edge).alias("edges"),
            F.greatest(F.array_min(vertices["lon"]), F.lit(-180.0)).alias("west"),
            F.least(F.array_max(vertices["lon"]), F.lit(180.0)).alias("east"),
            F.greatest(F.array_min(vertices["lat"]), F.lit(-90.0)).alias("south"),
            F.least(F.array_max(vertices["lat"]), F.lit(90.0)).alias("north"),
        )
        .where((F.col("west") <= F.col("east")) & (F.col("south") <= F.col("north")))
    )


def _contains_point(edges: Column, x: Column, y: Column) -> Column:
    """Return whether an eastward ray from (x, y) crosses an odd number of edges or starts on one."""

    def cross_product(edge: Column) -> Column:
        return (edge["x2"] - edge["x1"]) * (y - edge["y1"]) - (
            edge["y2"] - edge["y1"]
        ) * (x - edge["x1"])

    def crosses_ray(edge: Column) -> Column:
        is_upward = edge["y2"] > y
        return ((edge["y1"] > y) != is_upward) & (
            (cross_product(edge) > 0) == is_upward
        )

    def is_on_edge(edge: Column) -> Column:
        in_x = x.between(
            F.least(edge["x1"], edge["x2"]), F.greatest(edge["x1"], edge["x2"])
        )
        in_y = y.between(
            F.least(edge["y1"], edge["y2"]), F.greatest(edge["y1"], edge["y2"])
        )
        return in_x & in_y & (cross_product(edge) == 0)

    return (F.size(F.filter(edges, crosses_ray)) % 2 == 1) | F.exists(edges, is_on_edge)


def find_zone_visits(cleaned: OrderedGroups, zones: DataFrame) -> DataFrame:
    """Summarize each run of a leg's consecutive rows in a zone, counting reported speeds over the limit."""
    same_zone = F.col("prev_zone_id").eqNullSafe(F.col("zone_id"))
    continues_visit = same_zone & F.col("prev_t").eqNullSafe(F.col("_before_in_leg"))
    limit = F.col("limit_knots")
    is_speeding = F.coalesce(reported_knots() > limit, F.when(limit.isNotNull(), False))
    return (
        cleaned.with_columns(_before_in_leg=F.when(~F.col("is_start"), F.col("prev_t")))
        .keep("lon", "lat", "sog", "_before_in_leg")
        .map(ZoneIndex.of(zones).join)
        .reordered("zone_id", "t")
        .with_previous("zone_id", "t")
        .with_running_sums(visit=(~continues_visit).cast("int"))
        .rows()
        .groupBy("zone_id", "id", "visit")
        .agg(
            F.min("t").alias("enter_t"),
            F.max("t").alias("exit_t"),
            F.count("*").alias("n_rows"),
            F.sum(is_speeding.cast("int")).alias("n_over_limit"),
        )
        .drop("visit")
    )

"""Distributed Douglas-Peucker simplification for legs of any length.

A leg that fits in one task is simplified there. A longer one is first split at rows that the
algorithm is guaranteed to keep, until each part fits; the result is the same as without splitting.

The row farthest from a chord always lies on the convex hull of its block, so interior blocks send
only their hulls to the task that finds split points. That task keeps splitting for as long as the
hulls prove each split correct, so a ferry track with thousands of turns takes one Spark job instead
of one per turn. If the hulls exceed the task's row budget, those far from the start of the stretch
are first merged hierarchically.

A *stretch* is the part of a vessel's leg from row ``first`` to row ``last``. Its chord runs from
(``x1``, ``y1``) to (``x2``, ``y2``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.operators.polylines import (
    convex_hull_mask,
    chord_distances,
    douglas_peucker,
)
from wakeline.scaling.ordered import OrderedGroups
from wakeline.scaling.skew import Lookup, max_group_rows
from wakeline.scaling.sorted_pass import assign_group_ids
from wakeline.scaling.workspace import materialize, materialize_with_counts

# A stretch's hulls stay unmerged up to this many rows, and for at least FAN_IN blocks.
HULL_BUDGET = 1_000_000
FAN_IN = 32
_BLOCK = ["id", "first", "block"]


def simplify(
    cleaned: OrderedGroups, tolerance_m: float = 50.0, hull_budget: int = HULL_BUDGET
) -> DataFrame:
    """Return the rows that preserve each leg's shape in ``x`` and ``y`` within ``tolerance_m``."""
    legs = cleaned.keep("leg_seq", "x", "y")
    light_rows = legs.light.repartition("id").sortWithinPartitions("id", *legs.order)
    simplified_light = _simplify_runs(light_rows, ["id", "leg_seq"], tolerance_m)
    if legs.heavy is None:
        return simplified_light
    stretch_keys = ["id", "first"]
    heavy_rows = _split_heavy_legs(legs, tolerance_m, hull_budget)
    heavy_rows = heavy_rows.repartition(*stretch_keys).sortWithinPartitions(
        *stretch_keys, "n"
    )
    simplified_heavy = _simplify_runs(heavy_rows, stretch_keys, tolerance_m).select(
        simplified_light.columns
    )
    # Deduplicate the boundary rows shared by adjacent stretches.
    return simplified_light.unionByName(simplified_heavy.distinct())


def _simplify_runs(
    rows: DataFrame, keys: Sequence[str], tolerance_m: float
) -> DataFrame:
    """Simplify each run of equal keys in sorted partitions, batching short runs together."""

    def simplify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _iter_complete_runs(batches, keys):
            keep_mask = douglas_peucker(
                _complex_positions(table), assign_group_ids(table, keys), tolerance_m
            )
            yield from table.filter(keep_mask).to_batches()

    return rows.mapInArrow(simplify_partition, rows.schema)


def _iter_complete_runs(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    buffered_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered_batches, batch])
        run_ids = assign_group_ids(table, keys)
        last_run_start = int(np.searchsorted(run_ids, run_ids[-1]))
        buffered_batches = table[last_run_start:].to_batches()
        if last_run_start:
            yield table[:last_run_start]
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)


def _complex_positions(rows: pa.Table | pd.DataFrame, suffix: str = "") -> np.ndarray:
    """Return positions as complex numbers, x + iy."""
    return rows[f"x{suffix}"].to_numpy() + 1j * rows[f"y{suffix}"].to_numpy()


def _split_heavy_legs(
    legs: OrderedGroups, tolerance_m: float, hull_budget: int
) -> DataFrame:
    """Split heavy legs into stretches that each fit in one task.

    Each output row has its row number ``n`` and the ``first`` row number of its stretch. Stretches
    that are ``straight`` within the tolerance are reduced to their two endpoints.
    """
    numbered = legs.with_running_sums(n=F.lit(1))
    rows, (n_rows,) = materialize_with_counts(numbered.heavy, F.count("*"))
    block_rows = max(
        max_group_rows(rows.sparkSession), math.ceil(n_rows / legs.n_slices)
    )
    chord_columns = (
        agg_func(axis, "n").alias(f"{axis}{suffix}")
        for suffix, agg_func in ((1, F.min_by), (2, F.max_by))
        for axis in ("x", "y")
    )
    row_bounds = (F.min("n").alias("first"), F.max("n").alias("last"))
    initial_stretches = rows.groupBy("id", "leg_seq").agg(
        *row_bounds, *chord_columns, F.lit(False).alias("straight")
    )

    needs_split = (F.col("last") - F.col("first") > block_rows) & ~F.col("straight")
    stretches_by_round = [materialize(initial_stretches.drop("leg_seq"))]
    while not (pending := stretches_by_round[-1].where(needs_split)).isEmpty():
        stretches_by_round.append(
            materialize(_cut(rows, pending, block_rows, tolerance_m, hull_budget))
        )
    stretches = reduce(DataFrame.unionByName, stretches_by_round).where(~needs_split)

    stretch_starts = stretches.select(
        "id",
        F.col("first").alias("n"),
        F.struct("first", "last", "straight").alias("own"),
    )
    is_endpoint = F.col("n").isin(F.col("first"), F.col("last"))
    return (
        replace(numbered, heavy=rows)
        .map(Lookup.of(stretch_starts, ["id", "n"]).join)
        .with_last_known(earlier=F.col("own"))
        .heavy.select(*legs.light.columns, "n", F.inline(F.array("earlier", "own")))
        .where(is_endpoint | (~F.col("straight") & (F.col("n") < F.col("last"))))
    )


def _cut(
    rows: DataFrame,
    stretches: DataFrame,
    block_rows: int,
    tolerance_m: float,
    hull_budget: int,
) -> DataFrame:
    """Split each stretch into at least two shorter ones, or mark it as straight."""

    def get_block_id(name: str) -> Column:
        return F.floor(F.col(name) / block_rows)

    def split_stretch(outlines: pd.DataFrame) -> pd.DataFrame:
        return _split_by_outlines(outlines.sort_values("n"), tolerance_m)

    # Safe to broadcast: the rows fill at most n_slices blocks and each stretch is longer than one
    # block, so this table has fewer than three rows per slice.
    blocks = stretches.withColumn(
        "block", F.explode(F.sequence(get_block_id("first"), get_block_id("last")))
    )
    stretch_rows = (
        rows.select("id", "n", "x", "y", get_block_id("n").alias("block"))
        .join(F.broadcast(blocks), ["id", "block"])
        .where(F.col("n").between(F.col("first"), F.col("last")))
        .withColumn("sent", F.lit("all"))
    )
    outlines, (n_rows, n_blocks) = materialize_with_counts(
        stretch_rows.groupBy(*_BLOCK).applyInPandas(
            _outline_block, stretch_rows.schema
        ),
        F.count("*"),
        F.max(get_block_id("last") - get_block_id("first")),
    )
    if n_rows > hull_budget and n_blocks > FAN_IN:
        outlines = _merge_far_hulls(outlines, n_blocks, hull_budget)
    return outlines.groupBy("id", "first").applyInPandas(
        split_stretch, stretches.schema
    )


def _outline_block(block: pd.DataFrame) -> pd.DataFrame:
    """Reduce a block to the rows on its convex hull, skipping consecutive duplicates.

    Blocks at either end of a stretch keep all rows. ``sent`` records which case applies.
    """
    block = block.sort_values("n")
    if (
        block["n"].iloc[0] == block["first"].iloc[0]
        or block["n"].iloc[-1] == block["last"].iloc[0]
    ):
        return block
    return block[convex_hull_mask(_complex_positions(block))].assign(sent="hull")


def _merge_far_hulls(outlines: DataFrame, n_blocks: int, hull_budget: int) -> DataFrame:
    """Merge the hulls beyond the row budget into about ``FAN_IN`` hulls per stretch."""
    window = Window.partitionBy("id", "first").orderBy("block")
    is_far = (F.sum("count").over(window) > hull_budget) & (
        F.rank().over(window) > FAN_IN
    )
    hull_sizes = outlines.where(F.col("sent") == "hull").groupBy(*_BLOCK).count()
    # Safe to broadcast: there are no more blocks than slices.
    far_blocks = F.broadcast(
        materialize(hull_sizes.withColumn("far", is_far).where("far"))
    )
    far_hulls = outlines.join(far_blocks, _BLOCK, "left_semi")
    blocks_per_hull = 1
    while n_blocks > blocks_per_hull * FAN_IN:
        blocks_per_hull *= FAN_IN
        adjacent_hulls = far_hulls.groupBy(
            "id", "first", F.floor(F.col("block") / blocks_per_hull)
        )
        far_hulls = adjacent_hulls.applyInPandas(_merge_hulls, far_hulls.schema)
    return outlines.join(far_blocks, _BLOCK, "left_anti").unionByName(far_hulls)


def _merge_hulls(hulls: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent hulls into one, keeping only the earliest row at each hull point."""
    deduped = hulls.sort_values("n").drop_duplicates(["x", "y"])
    merged_hull = deduped[convex_hull_mask(_complex_positions(deduped))]
    return merged_hull.assign(block=hulls["block"].min(), sent="merged")


def _split_by_outlines(outlines: pd.DataFrame, tolerance_m: float) -> pd.DataFrame:
    """Split one stretch repeatedly, as long as its block outlines determine the split point."""
    points = _complex_positions(outlines)
    block_ids = outlines["block"].to_numpy()
    outline_types = outlines["sent"].to_numpy()

    def get_omitted_distance_bound(idx: int, first: int, last: int) -> float:
        """Return an upper bound on the chord distance of rows omitted from the block at ``idx``."""
        if outline_types[idx] == "all":
            return 0.0
        hull = points[
            slice(*np.searchsorted(block_ids, [block_ids[idx], block_ids[idx] + 1]))
        ]
        return chord_distances(hull, points[first], points[last]).max()

    pending, finished = [(0, len(points) - 1)], []
    while pending:
        first, last = pending.pop()
        distances = chord_distances(
            points[first : last + 1], points[first], points[last]
        )
        omitted_bound = max(
            get_omitted_distance_bound(end, first, last) for end in (first, last)
        )
        if outline_types[first] == "merged":
            # A duplicate dropped during the merge could tie with the farthest row and precede it.
            omitted_bound = np.nextafter(omitted_bound, np.inf)
        if omitted_bound > max(distances.max(), tolerance_m):
            finished.append((first, last, False))
        elif distances.max() <= tolerance_m:
            finished.append((first, last, True))
        else:
            farthest = first + int(distances.argmax())
            pending += [(first, farthest), (farthest, last)]

    first, last, is_straight = map(list, zip(*finished))
    start = outlines.iloc[first].reset_index()
    end = outlines.iloc[last].reset_index()
    chord_columns = {"x1": start["x"], "y1": start["y"], "x2": end["x"], "y2": end["y"]}
    return pd.DataFrame(
        {
            "id": start["id"],
            "first": start["n"],
            "last": end["n"],
            **chord_columns,
            "straight": is_straight,
        }
    )

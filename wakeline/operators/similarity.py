"""Top-k similarity join: for each leg, find the most similar legs of other vessels.

A leg's *footprint* is the set of grid cells that it touches, and similarity is the Jaccard index
of two footprints. The result is exact, without shuffling or storing all pairs in a busy lane:

* Legs with similar bounding boxes are partitioned into *blocks* of bounded size. Each task searches
  one block for a bounded number of query legs and emits only the top matches for each.
* Among legs with identical footprints, only the few that can be a top match are indexed.
* Each leg is first matched within its own block. Those matches set its *floor*, the similarity
  threshold for matches from other blocks.
* Another block is searched only if it shares one of the leg's rarest cells, early enough in the
  prefix to still reach that threshold (prefix and position filtering: Xiao et al., WWW 2008).
  Thresholds are high in busy lanes, so the filters are most selective there.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.grid import CELL_ORIGIN, position_to_key, key_to_cell
from wakeline.scaling.ordered import OrderedGroups, with_offsets
from wakeline.scaling.skew import Lookup, join_lookup
from wakeline.scaling.workspace import materialize, materialize_with_counts

# Cells in at most this many of a block's footprints use a posting list. More frequent cells use
# a dense vector with one flag per footprint, which is faster to sum.
SPARSE_CELL_SHAPES = 200
# Footprints per block. A block with more queries than this is salted across several tasks.
SHAPES_PER_SALT = 20_000
# A footprint gains one unit of weight per this many cells, which also bounds the bytes per task.
_CELLS_PER_SHAPE = 128
_ROUNDING_TOLERANCE = 1e-9
_LEG_KEYS = ["id", "leg_seq"]
_OTHER_LEG_KEYS = ["other_id", "other_leg_seq"]


def find_similar_legs(
    cleaned: OrderedGroups,
    n_matches: int = 3,
    min_similarity: float = 0.5,
    min_cells: int = 10,
    cells_per_degree: int = 64,
) -> DataFrame:
    """Return each leg's top matches by ``match_rank``, breaking ties by lowest vessel and leg."""
    cell = position_to_key("lon", "lat", cells_per_degree).alias("cell")
    footprints = materialize(cleaned.rows().select(*_LEG_KEYS, cell).distinct())
    legs, (last_block,) = materialize_with_counts(
        _assign_blocks(footprints, min_cells), F.max("block")
    )
    candidates = materialize(_limit_legs_per_footprint(legs, n_matches))

    min_threshold = F.lit(float(min_similarity))
    matches = _search_blocks(
        legs.withColumn("floor", min_threshold), candidates, n_matches
    )
    if last_block:
        same_block_matches = materialize(matches)
        threshold = F.when(F.count("*") == n_matches, F.min("similarity"))
        queries = legs.join(
            same_block_matches.groupBy(*_LEG_KEYS).agg(threshold.alias("floor")),
            _LEG_KEYS,
            "left",
        )
        queries = materialize(
            queries.withColumn("floor", F.coalesce("floor", min_threshold))
        )
        candidate_blocks = materialize(
            _find_candidate_blocks(queries, candidates, min_threshold)
        )
        cross_block_queries = queries.join(candidate_blocks, _LEG_KEYS).withColumn(
            "block", F.explode("blocks")
        )
        matches = same_block_matches.unionByName(
            _search_blocks(cross_block_queries.drop("blocks"), candidates, n_matches)
        )
    top_matches = _first(
        matches, _LEG_KEYS, [F.desc("similarity"), *_OTHER_LEG_KEYS], n_matches
    )
    return top_matches.select(
        *_LEG_KEYS, F.col("rank").alias("match_rank"), *_OTHER_LEG_KEYS, "similarity"
    )


def _weight() -> Column:
    return 1 + F.floor(F.size("cells") / _CELLS_PER_SHAPE)


def _assign_blocks(footprints: DataFrame, min_cells: int) -> DataFrame:
    """Return each leg with its ``block`` and its ``cells`` sorted by ascending frequency.

    Blocks are ranges of a Z-order curve over the four coordinates of the legs' bounding boxes.
    """

    def interleave_bits(level: Column) -> Column:
        return sum(
            F.getbit(F.col("box")[side], level) * (1 << side) for side in range(4)
        )

    cell_counts = footprints.groupBy("cell").agg(F.count("*").alias("n_legs"))
    cells_by_frequency = F.sort_array(F.collect_list(F.struct("n_legs", "cell")))[
        "cell"
    ]
    bounds = (
        agg_func(axis) + CELL_ORIGIN
        for agg_func in (F.min, F.max)
        for axis in key_to_cell("cell")
    )
    levels = F.sequence(F.lit(CELL_ORIGIN.bit_length()), F.lit(0))
    legs = (
        join_lookup(footprints, cell_counts, ["cell"])
        .groupBy(*_LEG_KEYS)
        .agg(cells_by_frequency.alias("cells"), F.array(*bounds).alias("box"))
        .where(F.size("cells") >= min_cells)
        .select(
            *_LEG_KEYS, "cells", F.transform(levels, interleave_bits).alias("curve")
        )
    )
    legs_with_offsets = with_offsets(legs, ["curve", *_LEG_KEYS], place=_weight())
    return legs_with_offsets.select(
        *_LEG_KEYS, "cells", F.floor(F.col("place") / SHAPES_PER_SALT).alias("block")
    )


def _first(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the top ``n`` rows per key with their ``rank``, pruning rows before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)


def _limit_legs_per_footprint(legs: DataFrame, n: int) -> DataFrame:
    """Keep enough legs per footprint to retain the top ``n`` when any one vessel is excluded."""
    # The hash comes first, so that sorting rarely has to compare the cell arrays.
    hashed = legs.withColumn("hash", F.xxhash64("cells"))
    footprint_keys = ["hash", "cells"]
    top_per_vessel = _first(hashed, [*footprint_keys, "id"], _LEG_KEYS, n)
    return _first(top_per_vessel, footprint_keys, _LEG_KEYS, 2 * n).drop("hash", "rank")


def _get_prefix_cells(legs: DataFrame, threshold: Column) -> DataFrame:
    """Explode each leg's prefix: the cells that can be the first one shared with a match.

    ``left`` is the number of cells remaining, including the current one.
    """
    legs_with_size = legs.withColumn("size", F.size("cells"))
    cells = legs_with_size.select(
        "*", F.posexplode("cells").alias("n_rarer", "cell")
    ).drop("cells")
    cells = cells.withColumn("left", F.col("size") - F.col("n_rarer"))
    return cells.where(F.col("left") / F.col("size") >= threshold)


def _find_candidate_blocks(
    queries: DataFrame, candidates: DataFrame, min_threshold: Column
) -> DataFrame:
    """Find the other ``blocks`` in which each leg may have a match that meets its threshold."""
    size = F.col("size")
    n_remaining = F.col("left")
    threshold = F.col("floor")
    block_bounds = (
        _get_prefix_cells(candidates, min_threshold)
        .groupBy("cell", F.col("block").alias("other_block"))
        .agg(
            F.max(n_remaining / size).alias("other_share"),
            F.max(n_remaining).alias("other_left"),
            F.min(size).alias("other_size"),
        )
    )
    max_overlap = F.least(n_remaining, "other_left")
    upper_bound = F.least(
        max_overlap / F.greatest(size, size + F.col("other_size") - max_overlap),
        "other_share",
    )
    return (
        join_lookup(
            _get_prefix_cells(queries, threshold), block_bounds, ["cell"], "inner"
        )
        .where((F.col("other_block") != F.col("block")) & (upper_bound >= threshold))
        .select(*_LEG_KEYS, "other_block")
        .distinct()
        .groupBy(*_LEG_KEYS)
        .agg(F.collect_list("other_block").alias("blocks"))
    )


def _search_blocks(queries: DataFrame, candidates: DataFrame, n: int) -> DataFrame:
    """Return each query's top ``n`` matches in its ``block`` with similarity at least ``floor``."""
    n_salts = F.ceil(F.sum(_weight()) / SHAPES_PER_SALT).alias("n_salts")
    salt_counts = Lookup.of(queries.groupBy("block").agg(n_salts), ["block"])
    # Spark sizes tasks by bytes by default, but searching costs far more than reading the input.
    n_tasks = 2 * (salt_counts.table.agg(F.sum("n_salts")).first()[0] or 1)

    def salt_and_repartition(legs: DataFrame, salt: Column) -> DataFrame:
        salted = (
            salt_counts.join(legs, "inner").withColumn("salt", salt).drop("n_salts")
        )
        return salted.toDF(*salted.columns).repartition(n_tasks, "block", "salt")

    def search_cogroup(block_queries: pa.Table, block: pa.Table) -> pa.Table:
        return _search_block(block_queries, block, n, sparse_limit)

    sparse_limit = SPARSE_CELL_SHAPES
    salted_queries = salt_and_repartition(
        queries, F.pmod(F.xxhash64(*_LEG_KEYS), "n_salts")
    )
    replicated_candidates = salt_and_repartition(
        candidates, F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1))
    )
    schema = (
        queries.select(*_LEG_KEYS, *_LEG_KEYS, "floor")
        .toDF(*_LEG_KEYS, *_OTHER_LEG_KEYS, "similarity")
        .schema
    )
    cogrouped = salted_queries.groupBy("block", "salt").cogroup(
        replicated_candidates.groupBy("block", "salt")
    )
    return cogrouped.applyInArrow(search_cogroup, schema.toNullable())


def _search_block(
    queries: pa.Table, block: pa.Table, n: int, sparse_limit: int
) -> pa.Table:
    """Search a single block within one task of :func:`_search_blocks`."""
    block = block.sort_by([(name, "ascending") for name in _LEG_KEYS])
    index = _CellIndex(block["cells"], sparse_limit)
    vessel_ids = pc.unique(block["id"])
    query_vessels, block_vessels = (
        pc.index_in(table["id"], vessel_ids).fill_null(-1).to_numpy()
        for table in (queries, block)
    )
    end_offsets = np.cumsum(pc.list_value_length(queries["cells"]).to_numpy())
    footprints = np.split(
        index.numbers_of(pc.list_flatten(queries["cells"])), end_offsets[:-1]
    )
    query_indices = []
    match_indices = []
    similarities = []
    for query_idx, (cells, threshold) in enumerate(
        zip(footprints, queries["floor"].to_pylist())
    ):
        overlap = index.count_shared(cells[cells >= 0])
        candidates = np.flatnonzero(
            overlap >= max(1, math.ceil(threshold * len(cells) - _ROUNDING_TOLERANCE))
        )
        candidates = candidates[block_vessels[candidates] != query_vessels[query_idx]]
        overlap = overlap[candidates]
        similarity = overlap / (index.sizes[candidates] + len(cells) - overlap)
        for _ in range(min(n, np.count_nonzero(similarity >= threshold))):
            best_idx = similarity.argmax()
            query_indices.append(query_idx)
            match_indices.append(candidates[best_idx])
            similarities.append(similarity[best_idx])
            similarity[best_idx] = -np.inf
    query_legs = queries.select(_LEG_KEYS).take(np.array(query_indices, int))
    matched_legs = block.select(_LEG_KEYS).take(np.array(match_indices, int))
    columns = [
        *query_legs.columns,
        *matched_legs.columns,
        np.array(similarities, float),
    ]
    return pa.table(columns, [*_LEG_KEYS, *_OTHER_LEG_KEYS, "similarity"])


class _CellIndex:
    """Inverted index from each cell to the footprints in a block that contain it."""

    def __init__(self, footprints: pa.ChunkedArray, sparse_limit: int) -> None:
        self.sizes = pc.list_value_length(footprints).to_numpy().astype(int)
        cells = pc.list_flatten(footprints)
        self._cells = pc.unique(cells)
        cell_codes = self.numbers_of(cells)
        footprint_ids = np.repeat(np.arange(len(self.sizes)), self.sizes)
        counts = np.bincount(cell_codes)
        self._holders = footprint_ids[np.argsort(cell_codes, kind="stable")]
        self._spans = np.column_stack((np.cumsum(counts) - counts, np.cumsum(counts)))
        self._is_busy = counts > sparse_limit
        self._flag_row, is_dense = (
            np.cumsum(self._is_busy) - 1,
            self._is_busy[cell_codes],
        )
        self._flags = np.zeros(
            (np.count_nonzero(self._is_busy), len(self.sizes)), np.uint8
        )
        self._flags[self._flag_row[cell_codes[is_dense]], footprint_ids[is_dense]] = 1

    def numbers_of(self, cells: pa.ChunkedArray) -> np.ndarray:
        """Return each cell's dictionary code, or -1 if it is not in the index."""
        return pc.index_in(cells, self._cells).fill_null(-1).to_numpy()

    def count_shared(self, cell_codes: np.ndarray) -> np.ndarray:
        """Count how many of the given cells each footprint contains."""
        is_dense = self._is_busy[cell_codes]
        count_dtype = np.min_scalar_type(len(cell_codes))
        overlap = self._flags[self._flag_row[cell_codes[is_dense]]].sum(
            axis=0, dtype=count_dtype
        )
        if spans := self._spans[cell_codes[~is_dense]].tolist():
            footprint_ids = np.concatenate(
                [self._holders[start:end] for start, end in spans]
            )
            np.add.at(overlap, footprint_ids, count_dtype.type(1))
        return overlap

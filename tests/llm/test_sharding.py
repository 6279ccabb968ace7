"""Tests for Hilbert curve geometry, shard balancing and data skipping."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    normalize_rows,
    make_edge_case_documents,
    get_physical_plan,
)
from tests.support import frame, values
from wakeline.llm.sharding import assign_shards, hilbert_index, write_shards


def get_validated_shard_sizes(rows):
    """Return the row count per shard, asserting that each shard's slots are contiguous from 0."""
    slots_by_shard = {}
    for row in rows:
        slots_by_shard.setdefault(row.shard, []).append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return {shard: len(slots) for shard, slots in slots_by_shard.items()}


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, n_axes, bits):
    axes = list("wxyz"[:n_axes])
    points = list(itertools.product(range(1 << bits), repeat=n_axes))
    grid_df = frame(spark, points, ", ".join(f"{axis} int" for axis in axes))
    indexed_df = grid_df.withColumn(
        "index", hilbert_index(list(map(F.col, axes)), bits)
    )
    path = np.array(values(indexed_df, "index", *axes))
    assert path[:, 0].tolist() == list(range(len(points)))
    assert (np.abs(np.diff(path[:, 1:], axis=0)).sum(axis=1) == 1).all()
    # Unlike a zigzag scan, the curve visits every cell of a sub-cube before moving to the next.
    subcubes = path[:, 1:].reshape(1 << n_axes, -1, n_axes) >> (bits - 1)
    assert (subcubes == subcubes[:, :1]).all()


def reference_hilbert_curve(bits):
    """Return 2D cells in Hilbert order: four sub-curves, the outer two reflected diagonally."""
    if not bits:
        return [(0, 0)]
    half = 1 << (bits - 1)
    subcurve = reference_hilbert_curve(bits - 1)
    return [
        *((y, x) for x, y in subcurve),
        *((x, y + half) for x, y in subcurve),
        *((x + half, y + half) for x, y in subcurve),
        *((2 * half - 1 - y, half - 1 - x) for x, y in subcurve),
    ]


def reference_cell_indices(column, bits):
    def get_cell_index(value):
        n_lower = sum(other is None or other < value for other in column)
        return ((2 * n_lower + column.count(value)) << bits) // (2 * len(column))

    return [0 if value is None else get_cell_index(value) for value in column]


def test_shards_match_even_split_of_reference_hilbert_sort(spark):
    rng, n_rows, bits = random.Random(3), 203, 4
    sources = rng.choices([None, "hot", "hot", "hot", *"abcxyz"], k=n_rows)
    sizes = [int(rng.paretovariate(0.5)) for _ in range(n_rows)]
    cells = zip(
        reference_cell_indices(sources, bits), reference_cell_indices(sizes, bits)
    )
    indices = map(reference_hilbert_curve(bits).index, cells)
    shards = [(2 * rank + 1) * 7 // (2 * n_rows) for rank in range(n_rows)]
    expected = [
        (index, doc_id, shards[rank], rank - shards.index(shards[rank]))
        for rank, (index, doc_id) in enumerate(sorted(zip(indices, range(n_rows))))
    ]
    df = frame(
        spark,
        zip(range(n_rows), sources, sizes),
        "doc_id int, source string, size long",
    )
    sharded_df = assign_shards(df, ["source", "size"], 7, bits=bits)
    assert values(sharded_df, "curve_index", "doc_id", "shard", "slot") == expected


def test_skewed_data_is_sharded_evenly_in_curve_order(spark, either_path):
    rng = random.Random(0)
    rows = [(1, "hot", 5.0)] * 20
    for n in range(23):
        rows.append((n, rng.choice([None, "a", "z"]), rng.choice([None, np.nan, n])))
    df = frame(spark, rows, "doc_id int, source string, size double")
    sharded_df = assign_shards(df, ["source", "size"], 6)
    sorted_rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    assert sorted(get_validated_shard_sizes(sorted_rows).values()) == [7] * 5 + [8]
    keys = [(row.curve_index, row.doc_id) for row in sorted_rows]
    assert keys == sorted(keys)
    assert "Python" not in get_physical_plan(sharded_df)


def test_shards_are_balanced_by_weight_column(spark):
    rng = random.Random(1)
    rows = [(n, rng.choice([None, 0, 10, 100])) for n in range(300)]
    sharded_df = assign_shards(
        frame(spark, rows, "doc_id int, size int"), ["size"], 5, weight="size"
    )
    collected = sharded_df.collect()
    shard_weights = np.bincount(
        [row.shard for row in collected], [row.size or 1 for row in collected]
    )
    assert len(get_validated_shard_sizes(collected)) == 5
    assert np.abs(shard_weights - shard_weights.mean()).max() <= 100


def test_filter_on_either_column_can_skip_most_shards(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        (n, f"s{rng.randrange(100):02d}", rng.randrange(10**6)) for n in range(1600)
    ]
    df = frame(spark, rows, "doc_id int, source string, size int").withColumn(
        "key", F.lit("x")
    )
    write_shards(df, f"{tmp_path}/shards", ["source", "size"], 16)
    stored_pdf = spark.read.parquet(f"{tmp_path}/shards").toPandas()
    shards = stored_pdf.groupby("shard")
    assert shards.size().tolist() == [100] * 16
    assert sorted(stored_pdf.doc_id) == list(range(1600))
    for column, value in (("source", "s37"), ("size", 620_000)):
        assert (
            (shards[column].min() <= value) & (value <= shards[column].max())
        ).sum() <= 6


def test_assign_shards_handles_edge_case_rows_and_empty_input(spark):
    sharded_df = assign_shards(make_edge_case_documents(spark), ["lang", "doc_id"], 24)
    assert list(get_validated_shard_sizes(sharded_df.collect()).values()) == [1] * len(
        EDGE_CASE_ROWS
    )
    assert_extra_columns_preserved(sharded_df, "shard", "slot")
    assert assign_shards(documents(spark, []), ["text"], 24).collect() == []


def test_write_shards_handles_null_metadata_and_empty_input(spark, tmp_path):
    write_shards(
        make_edge_case_documents(spark), f"{tmp_path}/odd", ["lang", "doc_id"], 3
    )
    stored_df = spark.read.parquet(f"{tmp_path}/odd")
    assert normalize_rows(
        stored_df.select("doc_id", "text").collect()
    ) == normalize_rows(EDGE_CASE_ROWS)
    assert_extra_columns_preserved(stored_df, "shard")
    write_shards(documents(spark, []), f"{tmp_path}/empty", ["doc_id"], 3)
    assert not list(tmp_path.glob("empty/shard=*"))

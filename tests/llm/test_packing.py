"""Test the genetic bin-packing search against known optima, and document packing end to end."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    HYPOTHESIS_SETTINGS,
    documents,
    normalize_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support import frame
from wakeline.llm.grouping_search import Island, bin_count_lower_bound
from wakeline.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    tokenize_and_split,
    pack,
)
from wakeline.llm.tokenizer import resolve_tokenizer_path


def make_exact_fit_lengths(n_bins, n_parts, capacity=2048):
    """Generate similar lengths that fill ``n_bins`` exactly, an optimum greedy packing misses."""
    mean_length = capacity // n_parts
    parts = np.random.default_rng(n_parts).integers(
        mean_length - 50, mean_length + 50, (n_bins, n_parts - 1)
    )
    return np.sort(np.append(parts, capacity - parts.sum(axis=1)))


def collect_validated_sequences(packed_rows, capacity):
    """Group rows by sequence in offset order, asserting they are contiguous and within capacity."""
    sequences = {}
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length or 0)):
        pieces = sequences.setdefault(row.sequence_id, [])
        assert row.offset == sum(piece.length or 0 for piece in pieces)
        assert row.offset + (row.length or 0) <= capacity
        pieces.append(row)
    return sequences


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 20), min_size=1, max_size=30), st.integers(0, 99))
def test_parents_and_crossover_offspring_are_valid_packings(lengths, seed):
    island = Island(np.array(lengths), 20, [seed])
    parents = island.populate(3)
    for packing in (*parents, island.crossover(parents[0], parents[-1])):
        assert np.bincount(packing, lengths).max() <= 20
        assert np.bincount(packing).min() >= 1
        assert packing.max() + 1 >= bin_count_lower_bound(np.array(lengths), 20)


def test_lower_bound_accounts_for_items_that_cannot_share_a_bin():
    assert bin_count_lower_bound(np.array([60] * 5 + [45] * 4), 100) == 7


def test_evolution_improves_on_initial_population():
    island = Island(make_exact_fit_lengths(200, 4), 2048, [0])
    initial_population = island.populate(4)
    evolved_population = island.evolve(initial_population, 4, 400)
    assert evolved_population[0].max() < min(
        packing.max() for packing in initial_population
    )
    assert evolved_population[0].max() + 1 <= 203


def brute_force_min_bins(lengths, loads, capacity):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = [[*loads, first]]
    candidates += [
        loads[:i] + [load + first] + loads[i + 1 :] for i, load in enumerate(loads)
    ]
    return min(
        brute_force_min_bins(rest, c, capacity)
        for c in candidates
        if max(c) <= capacity
    )


def test_small_pools_usually_reach_brute_force_optimum():
    greedy_gaps, evolved_gaps = [], []
    for lengths in np.random.default_rng(0).integers(18, 50, (150, 9)):
        island = Island(lengths, 100, [0])
        min_bins = brute_force_min_bins(lengths.tolist(), [], 100)
        assert bin_count_lower_bound(lengths, 100) <= min_bins
        population = island.populate(4)
        greedy_gaps.append(population[0].max() + 1 - min_bins)
        evolved_gaps.append(
            island.evolve(population, 4, EvolutionConfig.patience)[0].max()
            + 1
            - min_bins
        )
    assert set(evolved_gaps) <= {0, 1}
    assert sum(evolved_gaps) <= sum(greedy_gaps) / 4


def test_full_pool_of_exact_fit_lengths_packs_within_two_percent_of_optimum(spark):
    pieces_df = frame(
        spark, [(n,) for n in make_exact_fit_lengths(2048, 4).tolist()], "length int"
    )
    assert (
        len(collect_validated_sequences(pack(pieces_df).collect(), 2048)) <= 1.02 * 2048
    )


def test_island_search_outperforms_best_fit_decreasing(spark):
    lengths = make_exact_fit_lengths(100, 4)
    pieces_df = frame(
        spark, [(n, "mine") for n in lengths.tolist()], "length int, offset string"
    )
    packed_rows = pack(pieces_df).collect()
    greedy_bin_count = Island(lengths, 2048, [0]).populate(1)[0].max() + 1
    assert sorted(row.length for row in packed_rows) == lengths.tolist()
    assert len(collect_validated_sequences(packed_rows, 2048)) <= 102 < greedy_bin_count


def test_edge_case_rows_are_split_packed_and_assembled_losslessly(spark):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    capacity = 256
    rows = (
        EDGE_CASE_ROWS
        + [(100 + n, generate_text(n, 4 * n)) for n in range(60)]
        + [(99, "a " * 255)] * 3
    )
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece = ids[start : start + capacity]
            expected.append((doc_id, piece_index, start, len(piece), piece.tobytes()))

    pieces_df = tokenize_and_split(
        make_edge_case_documents(spark, rows), path, 0, capacity
    )
    packed_df = pack(pieces_df, capacity, EvolutionConfig(pool_size=30)).checkpoint()
    assert normalize_rows(row[:5] for row in packed_df.collect()) == normalize_rows(
        expected
    )
    sequences = collect_validated_sequences(packed_df.collect(), capacity)
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: b"".join(row.ids for row in pieces)
        for sequence_id, pieces in sequences.items()
    }


def test_treats_null_lengths_as_zero_and_rejects_oversized_pieces(spark):
    pieces_df = frame(spark, [(None, 1), (4, 1), (6, 1)], "length int, key int")
    assert (
        len(
            collect_validated_sequences(
                pack(pieces_df, 10, EvolutionConfig(n_epochs=1)).collect(), 10
            )
        )
        == 1
    )
    with pytest.raises(SparkRuntimeException, match="0 to 5 tokens"):
        pack(pieces_df, 5)


def test_returns_no_rows_for_empty_input(spark):
    pieces_df = tokenize_and_split(
        documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json"), 0
    )
    assert pack(pieces_df).collect() == []
    assert assemble_sequences(pack(pieces_df)).collect() == []

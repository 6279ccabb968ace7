"""Tests for SimHash fingerprints and near-duplicate groups against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    HYPOTHESIS_SETTINGS,
    EDGE_CASE_TEXTS,
    WORD,
    documents,
    normalize_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support import frame, values
from wakeline.llm import golay
from wakeline.llm.components import connected_components, compute_spanning_edges
from wakeline.llm.simhash import (
    drop_near_duplicates,
    golay_keys,
    link_fingerprints,
    find_near_duplicate_groups,
    simhash,
)

NEAR_DUPLICATES = [
    (20 + n, f"{generate_text(8, 3000)} ending {n}") for n in range(4)
] + [(30, generate_text(9, 3000))]


def reference_simhash(text):
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(number):
    return (number + 2**63) % 2**64 - 2**63


def flipped(number, bits):
    return to_signed_int64(number ^ sum(1 << bit for bit in bits))


def reference_connected_components(edges):
    components = {}
    for edge in edges:
        merged = frozenset().union(*(components.get(node, {node}) for node in edge))
        components |= dict.fromkeys(merged, merged)
    return {component for component in components.values() if len(component) > 1}


def find_pairs_within_hamming_distance(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


@HYPOTHESIS_SETTINGS
@given(EDGE_CASE_TEXTS)
def test_simhash_matches_reference(text):
    assert simhash(text.encode(), 3) == to_signed_int64(reference_simhash(text))


def test_each_word_has_one_or_six_golay_indices():
    n_indices = (golay.INDEX_CHANGES >= 0).sum(axis=1)
    assert dict(zip(*np.unique(n_indices, return_counts=True))) == {
        1: 1 + 23 + 253,
        6: 1771,
    }


@pytest.mark.parametrize("limit", [2, 5])
def test_fingerprints_within_hamming_limit_share_a_key(limit):
    rng = random.Random(limit)
    bit_flips = [rng.sample(range(64), limit) for _ in range(999)]
    bit_flips += combinations(range(64), 2)
    originals = [to_signed_int64(rng.getrandbits(64)) for _ in bit_flips]
    variants = list(map(flipped, originals, bit_flips))
    keys = {}
    for batch in golay_keys(np.array(originals + variants), limit):
        for fingerprint, code, exact_mask in zip(*batch.to_pydict().values()):
            keys.setdefault(fingerprint, set()).add((code, fingerprint & exact_mask))
    assert all(
        keys[original] & keys[variant] for original, variant in zip(originals, variants)
    )
    assert not keys[originals[0]] & keys[originals[1]]


@pytest.mark.parametrize(("limit", "max_bucket"), [(2, 12), (3, 512)])
def test_link_fingerprints_preserves_connectivity_in_dense_cluster(
    spark, limit, max_bucket
):
    rng = random.Random(1)
    cluster = {
        flipped(-12345, rng.sample(range(40, 64), rng.randrange(8))) for _ in range(250)
    }
    fingerprints = [
        *cluster,
        *(to_signed_int64(rng.getrandbits(64)) for _ in range(50)),
    ]
    df = frame(
        spark, [(value,) for value in [*fingerprints * 2, None]], "fingerprint bigint"
    )
    edges = link_fingerprints(df, limit, max_bucket).collect()
    assert reference_connected_components(edges) == reference_connected_components(
        find_pairs_within_hamming_distance(fingerprints, limit)
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(st.integers(-15, 15), st.integers(-15, 15))))
def test_spanning_edges_preserve_components(edges):
    spanning_edges = list(
        zip(*compute_spanning_edges(*np.array(edges, np.int64).reshape(-1, 2).T))
    )
    assert reference_connected_components(
        spanning_edges
    ) == reference_connected_components(edges)
    assert len(spanning_edges) == sum(
        len(component) - 1 for component in reference_connected_components(edges)
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(500, 500 + n) for n in range(60)]
        + [(-2, -1)] * 2
    )
    labelled_nodes = connected_components(
        frame(spark, edges, "node bigint, other bigint")
    ).collect()
    assert reference_connected_components(
        labelled_nodes
    ) == reference_connected_components(edges)
    assert (len(labelled_nodes), len({row.component for row in labelled_nodes})) == (
        163,
        3,
    )


def test_groups_and_drops_near_duplicates_with_edge_case_rows(spark):
    rows = EDGE_CASE_ROWS + NEAR_DUPLICATES
    fingerprints = [to_signed_int64(reference_simhash(text or "")) for _, text in rows]
    groups = {
        f: group
        for group in reference_connected_components(
            find_pairs_within_hamming_distance(fingerprints, 2)
        )
        for f in group
    }
    expected = []
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = (
            row[0]
            for row, f in zip(rows, fingerprints)
            if f in groups.get(fingerprint, {fingerprint})
        )
        expected.append(
            (
                doc_id,
                fingerprint,
                min((n for n in member_ids if n is not None), default=None),
            )
        )
    assert groups
    actual = find_near_duplicate_groups(make_edge_case_documents(spark, rows)).collect()
    assert normalize_rows(actual) == normalize_rows(expected)

    docs = make_edge_case_documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = {(component,) for _, _, component in expected}
    assert normalize_rows(deduplicated_df.select("doc_id").collect()) == normalize_rows(
        expected_ids
    )


def test_empty_input_returns_no_rows(spark):
    assert values(drop_near_duplicates(documents(spark, [])), "doc_id") == []

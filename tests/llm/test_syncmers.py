"""Tests for syncmer anchors against a naive scan, and for detecting edited and moved passages."""

import base64
import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
)
from tests.support import frame, values
from wakeline.llm.syncmers import (
    CHARACTER_PATTERN,
    POSITION_MASK,
    Syncmers,
    as_hex,
    likeness,
    matching_positions,
    with_fingerprints,
)


def spark_hash(symbols):
    state = 42
    for symbol in symbols:
        state = xxhash.xxh64_intdigest(symbol.encode(), state)
    return (state + 2**63) % 2**64 if any(symbols) else 0


def reference_anchors(symbols, k=5, s=2):
    padded = [*[""] * (k - 1), *symbols, *[""] * s] if symbols else []
    first_positions = {}
    for start in range(len(padded) - k + 1):
        smer_hashes = [
            spark_hash(padded[i : i + s]) for i in range(start, start + k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            first_positions.setdefault(tuple(padded[start : start + k]), start)
    return first_positions


def anchor_positions(symbols, k, s):
    return sorted(reference_anchors(symbols, k, s).values())


def reference_similarity(left_text, right_text):
    left_anchors = reference_anchors(left_text.split())
    right_anchors = reference_anchors(right_text.split())
    position_pairs = [
        (left_anchors[kmer], right_anchors[kmer])
        for kmer in left_anchors.keys() & right_anchors
    ]
    offset_counts = Counter(right - left for left, right in position_pairs)
    n_matches = sum(
        left == right > 0 or offset_counts[right - left] > 1
        for left, right in position_pairs
    )
    return (
        n_matches / (len(left_anchors) + len(right_anchors) - n_matches)
        if left_anchors or right_anchors
        else 1.0
    )


def compute_pair_similarities(spark, pairs, metric):
    pairs_df = frame(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    fingerprints_df = pairs_df.withColumns(
        {side: Syncmers().fingerprint(F.col(side)) for side in "ab"}
    )
    return values(
        fingerprints_df.select("n", metric(F.col("a"), F.col("b")).alias("v")),
        "v",
        by="n",
    )


@pytest.mark.parametrize(
    ("scheme", "split"),
    [
        (Syncmers(), str.split),
        (Syncmers(9, 1), str.split),
        (Syncmers(20, 5, CHARACTER_PATTERN), list),
    ],
)
def test_anchors_match_reference_closed_syncmers(spark, scheme, split):
    texts = [generate_text(n, n) for n in (*range(12), 400)] + [
        "la " * 40,
        "a b c " * 20,
    ]
    fingerprints_df = with_fingerprints(
        documents(spark, list(enumerate(texts))), scheme
    )
    anchor_lists = values(fingerprints_df, "anchors", by="doc_id")
    actual = [
        sorted(anchor & POSITION_MASK for anchor in anchors) for anchors in anchor_lists
    ]
    assert actual == [
        anchor_positions(split(text), scheme.k, scheme.s) for text in texts
    ]


def test_matching_positions_locates_moved_passage_in_both_texts(spark):
    passage = generate_text(0, 60)
    pair = (
        f"{generate_text(1, 30)} {passage} {generate_text(2, 50)}",
        f"{generate_text(3, 100)} {passage}",
    )
    forward_matches, reverse_matches = compute_pair_similarities(
        spark, [pair, pair[::-1]], matching_positions
    )
    interior_positions = [
        pos for kmer, pos in reference_anchors(passage.split()).items() if all(kmer)
    ]
    assert forward_matches == [(30 + pos, 100 + pos) for pos in interior_positions]
    assert reverse_matches == [(right, left) for left, right in forward_matches]


def test_similarity_counts_aligned_anchors(spark):
    rng, pairs = random.Random(4), []
    for n_words in [*range(12), 30, 60, 200] * 8:
        words = rng.choices("abcd", k=n_words)
        start, end = sorted(rng.choices(range(n_words + 1), k=2))
        inserted = rng.choices("abcd", k=rng.choice([0, 1, end - start]))
        pairs.append(
            (" ".join(words), " ".join(words[:start] + inserted + words[end:]))
        )
    assert compute_pair_similarities(spark, pairs, likeness) == [
        reference_similarity(*pair) for pair in pairs
    ]


def test_short_text_stays_similar_after_appending_a_word(spark):
    words = "alpha bravo charlie delta echo foxtrot golf hotel india juliett".split()
    pairs = [
        (" ".join(words[:n]), " ".join(words[: n + 1])) for n in range(2, len(words))
    ]
    two_word_score, *longer_text_scores = compute_pair_similarities(
        spark, pairs, likeness
    )
    assert two_word_score > 0.2
    assert min(longer_text_scores) > 0.35


def test_similarity_reflects_fraction_of_shared_text(spark):
    prefix = generate_text(4, 2000)
    suffix = generate_text(5, 1000)
    unrelated = generate_text(6, 1000)
    expected_by_pair = {
        (f"{prefix} {suffix}", f"{prefix}\n{suffix}"): 1.0,
        (f"{prefix} {suffix}", f"{suffix} {prefix}"): pytest.approx(1, abs=0.01),
        (f"{prefix} {suffix}", f"{prefix} {unrelated}"): pytest.approx(0.5, abs=0.03),
        (suffix, unrelated): 0.0,
        ("two words", "two words"): 1.0,
        ("two words", "other words"): 0.0,
        (None, " "): 1.0,
        (None, suffix): 0.0,
    }
    assert compute_pair_similarities(spark, expected_by_pair, likeness) == list(
        expected_by_pair.values()
    )


def test_detects_edits_in_short_texts_and_texts_without_spaces(spark):
    # Synthetic test data: base64-encoded random bytes.
    blob, other_blob = (
        base64.b64encode(random.Random(n).randbytes(2250)).decode() for n in (0, 1)
    )
    edited = blob[:2000] + other_blob[:1000]
    pairs = [
        (blob, edited),
        (f"{generate_text(0, 20)} {blob}", f"{generate_text(0, 20)} {edited}"),
        ("northbound container vessel departed", "northbound container vessel anchors"),
        (blob, other_blob),
        ("northbound container vessel departed", "small fishing boat returning"),
    ]
    blob_score, embedded_blob_score, short_text_score, *unrelated_scores = (
        compute_pair_similarities(spark, pairs, likeness)
    )
    assert [blob_score, embedded_blob_score] == pytest.approx([0.5, 0.5], abs=0.03)
    assert 0.3 < short_text_score < 0.8
    assert unrelated_scores == [0.0, 0.0]


def test_with_fingerprints_handles_edge_case_rows_and_empty_input(spark):
    fingerprints_df = with_fingerprints(make_edge_case_documents(spark))
    rows = fingerprints_df.select("doc_id", as_hex(F.col("anchors"))).collect()
    fingerprints = dict(rows)
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert fingerprints[7] == fingerprints[3] == ""
    assert fingerprints[5] == fingerprints[9] != fingerprints[None]
    assert len(fingerprints[11]) / 16 == pytest.approx(70_000 / 2, rel=0.02)
    assert_extra_columns_preserved(fingerprints_df, "anchors")
    assert not {"Python", "Exchange"} & set(get_physical_plan(fingerprints_df).split())
    assert with_fingerprints(documents(spark, [])).collect() == []

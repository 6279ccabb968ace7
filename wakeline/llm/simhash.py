"""Near-duplicate detection using SimHash fingerprints and Golay code blocking keys.

Each fingerprint is split into three cyclically ordered segments. For two fingerprints within
Hamming distance 2, one segment is equal and the next shares a Golay index; within distance 5, two
adjacent segments each share an index. Using these values as blocking keys gives no false negatives,
and every candidate pair is verified against its exact distance.

Identical fingerprints are deduplicated first. Oversized buckets are split repeatedly by the same
pigeonhole argument until they are small enough, and tasks emit only spanning forest edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm import golay
from wakeline.llm.batches import RaggedArray, chunk_slices, map_texts
from wakeline.llm.columns import unique_column_name
from wakeline.llm.components import connected_components, compute_spanning_edges
from wakeline.scaling.skew import Lookup, join_lookup
from wakeline.scaling.workspace import materialize

Batches = Iterator[pa.RecordBatch]

HASH_SEED = 42
# Bit offset and width of each segment. Segments are zero-padded to the Golay code's 23 bits.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
MAX_DISTANCE = 2 * golay.TOLERANCE + 1
SHINGLES_PER_CHUNK = 0xFFFF
# Fingerprints in a bucket share ``code`` and agree on every bit set in the ``exact`` bitmask.
KEYS_SCHEMA = "fingerprint bigint, code bigint, exact bigint"


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. Repeated shingles count every time.
    A text shorter than ``shingle_words`` words is a single shingle; one with no words hashes to 0.
    """
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def simhash_column(text: str, shingle_words: int = 3) -> Column:
    """Compute :func:`simhash` over a text column. Nulls hash to 0."""

    def hash_batch(texts: pa.StringArray) -> list[list[int]]:
        return [
            [
                simhash(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    return map_texts(text, "fingerprint bigint", hash_batch)["fingerprint"]


def golay_keys(fingerprints: np.ndarray, max_distance: int) -> Batches:
    """Yield blocking keys; any two fingerprints within ``max_distance`` share at least one."""
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in SEGMENTS
    ]
    for segment_id, (offset, width) in enumerate(SEGMENTS):
        row_ids, codes = golay.nearby_indices(
            segments[(segment_id + 1) % len(SEGMENTS)]
        )
        exact_mask = np.int64((1 << width) - 1) << offset
        if max_distance > golay.TOLERANCE:
            pos, indices = golay.nearby_indices(segments[segment_id][row_ids])
            row_ids = row_ids[pos]
            codes = (codes[pos] << golay.INDEX_BITS) | indices
            exact_mask = 0
        yield pa.record_batch(
            {
                "fingerprint": fingerprints[row_ids],
                "code": codes * len(SEGMENTS) + segment_id,
                "exact": np.full(len(row_ids), exact_mask, dtype=np.int64),
            }
        )


def _split_buckets(keys: DataFrame, max_distance: int) -> DataFrame:
    """Divide the unmasked bits into ``max_distance + 1`` parts and emit a key fixing each part."""
    n_parts = max_distance + 1
    all_bits = F.array(*(F.shiftleft(F.lit(1).cast("bigint"), i) for i in range(64)))
    unmasked_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(F.col("exact")) == 0)

    def extend_mask(part: Column) -> Column:
        part_bits = F.filter(unmasked_bits, lambda _, i: i % n_parts == part)
        return F.aggregate(
            part_bits, F.col("exact"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    masks = F.transform(F.lit(list(range(n_parts))), extend_mask)
    return keys.select(
        "fingerprint", "code", F.explode(masks).alias("exact")
    ).distinct()


def _verify_candidates(max_distance: int, batches: Batches) -> Batches:
    """Check pairwise Hamming distances within small buckets and yield spanning edges of matches."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
        for chunk in chunk_slices(sizes**2):
            buckets = RaggedArray.of_lengths(
                batch["members"][chunk].flatten().to_numpy(), sizes[chunk]
            )
            members = buckets.values
            bucket_ends = buckets.bounds[1:][buckets.row_numbers()]
            indices = np.arange(len(members))
            matched_pairs = []
            for offset in range(1, sizes[chunk].max()):
                indices = indices[indices + offset < bucket_ends[indices]]
                pairs = np.stack((members[indices], members[indices + offset]))
                distances = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
                matched_pairs.append(pairs[:, distances <= max_distance])
            src, dst = compute_spanning_edges(*np.concatenate(matched_pairs, axis=1))
            yield pa.record_batch({"node": src, "other": dst})


def link_fingerprints(
    df: DataFrame, max_distance: int = 2, max_bucket: int = 512
) -> DataFrame:
    """Return edges ``(node, other)`` connecting all ``fingerprint`` values within ``max_distance``.

    Buckets with more than ``max_bucket`` fingerprints are split, which affects performance only.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or max_bucket < 2**max_distance:
        raise ValueError(
            f"max_distance must be 0 to {MAX_DISTANCE}, and 2**it at most max_bucket"
        )

    def make_keys(batches: Batches) -> Batches:
        for batch in batches:
            yield from golay_keys(batch["fingerprint"].to_numpy(), max_distance)

    fingerprints = materialize(df.select("fingerprint").dropna().distinct())
    keys = fingerprints.mapInArrow(make_keys, KEYS_SCHEMA)
    small_buckets = []
    bucket = F.xxhash64(
        "code", "exact", F.col("fingerprint").bitwiseAND(F.col("exact"))
    )
    while True:
        keys = keys.withColumn("bucket", bucket)
        bucket_sizes = keys.groupBy("bucket").count()
        oversized = Lookup.of(
            bucket_sizes.where(F.col("count") > max_bucket), ["bucket"]
        )
        if not oversized.n_rows:
            break
        small_buckets.append(oversized.join(keys, "left_anti"))
        keys = materialize(
            _split_buckets(oversized.join(keys, "left_semi"), max_distance)
        )
    return (
        reduce(DataFrame.unionByName, small_buckets, keys)
        .select("bucket", "fingerprint")
        .repartition("bucket")
        .groupBy("bucket")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
        .mapInArrow(
            partial(_verify_candidates, max_distance), "node bigint, other bigint"
        )
    )


def _identity(doc_id: str, text: str) -> Column:
    """Build a row key that sorts by document ID with nulls last, then by content hash."""
    return F.struct(
        F.col(doc_id).isNull().alias("nameless"),
        F.col(doc_id).alias("doc_id"),
        F.xxhash64(text).alias("content"),
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, doc_id: str, text: str
) -> DataFrame:
    """Return each row's ``identity``, ``fingerprint`` and its group's min identity, ``first``."""
    df = docs.select(_identity(doc_id, text), simhash_column(text, shingle_words))
    df = materialize(df.toDF("identity", "fingerprint"))
    components = connected_components(link_fingerprints(df, max_distance))
    df = join_lookup(df, components.toDF("fingerprint", "group"), ["fingerprint"])
    df = df.withColumn("group", F.coalesce("group", "fingerprint"))
    groups = df.groupBy("group").agg(
        F.min("identity").alias("first"), F.count("*").alias("n")
    )
    df = join_lookup(df, groups.where(F.col("n") > 1).drop("n"), ["group"])
    return df.select(
        "identity", "fingerprint", F.coalesce("first", "identity").alias("first")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Documents are linked if their full-text fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest ID in the connected component, and is null only if all of its
    IDs are null. Null and blank texts have fingerprint 0 and are linked like any other text.
    Duplicate rows are preserved, other columns are ignored, and empty input yields empty output.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance, doc_id, text)
    component_id = F.col("first.doc_id").alias("component_id")
    return grouped.select("identity.doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest ID is kept. Ties on both ID and text are broken arbitrarily.
    """
    key = unique_column_name(docs, "_identity")
    key_counts = (
        _assign_duplicate_groups(docs, shingle_words, max_distance, doc_id, text)
        .groupBy(
            F.col("identity").alias(key),
            (F.col("identity") == F.col("first")).alias("stays"),
        )
        .count()
    )
    duplicates = Lookup.of(
        key_counts.where(~F.col("stays") | (F.col("count") > 1)), [key]
    )
    keyed = docs.select(_identity(doc_id, text).alias(key), "*")
    deduped = duplicates.join(keyed, "left_anti")
    tied = duplicates.table.where("stays")
    if not tied.isEmpty():
        deduped = deduped.union(
            join_lookup(keyed, tied, [key], "left_semi").dropDuplicates([key])
        )
    return deduped.drop(key)

"""Deduplication of labelled examples, since duplicates add no evidence about their words."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.batches import WorkerSingleton, RaggedArray, map_texts, sanitize_utf8
from wakeline.llm.kneser_ney import WORD, WORD_MASK, BigramEncoder
from wakeline.scaling.skew import join_lookup
from wakeline.scaling.workspace import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# An odd number with well-mixed bits, for multiplicative hashing.
MULTIPLIER = 0x2545F4914F6CDD1D

_EXACT_DEDUP_KEY = ["label", "digest"]
_MINHASH_BUCKET_KEY = ["label", "min_hash"]


def text_digest(text_col: str) -> Column:
    """Return the SHA-256 digest of the full text, treating null as empty."""
    return F.unhex(F.sha2(F.coalesce(sanitize_utf8(text_col), F.lit("")), 256))


def deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop exact and verified near duplicates within each label; return ``doc_id`` and ``label``.

    Among exact duplicates, the lowest ``doc_id`` is kept. A shared MinHash only makes texts
    candidates: the shortest text in each bucket is kept, and another is dropped if the Jaccard
    similarity of their five-word shingles is at least ``MIN_SIMILARITY``. Comparing against the
    shortest limits each comparison to twice the size of the text being checked.
    """
    texts = examples.withColumn("digest", text_digest("text"))
    distinct = materialize(
        texts.withColumns(
            {"min_hash": _min_hash("text"), "size": F.octet_length("text")}
        )
        .groupBy(*_EXACT_DEDUP_KEY)
        .agg(*(F.min(name).alias(name) for name in ("doc_id", "min_hash", "size")))
    )
    shortest = F.min(F.struct("size", "digest"))["digest"].alias("shortest")
    buckets = (
        distinct.groupBy(*_MINHASH_BUCKET_KEY)
        .agg(shortest, F.count("*").alias("n"))
        .where("n > 1")
    )
    candidates = join_lookup(distinct, buckets, _MINHASH_BUCKET_KEY, "inner").drop(
        "min_hash", "size", "n"
    )
    candidate_texts = materialize(
        join_lookup(texts, candidates, [*_EXACT_DEDUP_KEY, "doc_id"], "inner")
    )

    is_shortest = F.col("digest") == F.col("shortest")
    representatives = (
        candidate_texts.where(is_shortest)
        .groupBy("shortest")
        .agg(F.first("text").alias("other"))
    )
    candidate_pairs = join_lookup(
        candidate_texts.where(~is_shortest), representatives, ["shortest"], "inner"
    )
    detect_duplicates = partial(
        _detect_near_duplicates, WorkerSingleton(_WordHashEncoder)
    )
    duplicates = candidate_pairs.mapInArrow(
        detect_duplicates, "label boolean, digest binary"
    )
    return materialize(
        join_lookup(distinct, duplicates, _EXACT_DEDUP_KEY, "left_anti").select(
            "doc_id", "label"
        )
    )


def _min_hash(text_col: str) -> Column:
    encoder = WorkerSingleton(BigramEncoder)

    def compute_min_hashes(texts: pa.StringArray) -> list[np.ndarray]:
        bigrams = encoder.get().pairs(texts)
        row_ids = bigrams.row_numbers()
        hashes = np.zeros(len(bigrams.values), dtype=np.int64)
        for lag in (0, 2, 3):
            same_text = row_ids[lag:] == row_ids[: -lag or None]
            hashes[lag:] += np.where(same_text, bigrams.values[: -lag or None], 0)
            hashes = (hashes ^ (hashes >> 29)) * MULTIPLIER
        return [np.minimum.reduceat(hashes, bigrams.bounds[:-1])]

    return map_texts(text_col, "hash bigint", compute_min_hashes)["hash"]


class _WordHashEncoder(BigramEncoder):
    def encode_segment(self, segment: str) -> list[int]:
        words = WORD.findall(segment.casefold())
        return [xxhash.xxh32_intdigest(word.encode()) & WORD_MASK for word in words]


def _detect_near_duplicates(
    reader: WorkerSingleton, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = (
            batch[name].cast(pa.string()).fill_null("") for name in ("text", "other")
        )
        left_shingles, right_shingles = (
            _hash_shingles(reader.get().encode(side)) for side in texts
        )
        shared = np.intersect1d(left_shingles, right_shingles, assume_unique=True)
        n_left, n_right, n_shared = (
            np.bincount(keys % len(batch), minlength=len(batch))
            for keys in (left_shingles, right_shingles, shared)
        )
        yield batch.select(_EXACT_DEDUP_KEY).filter(
            n_shared / (n_left + n_right - n_shared) >= MIN_SIMILARITY
        )


def _hash_shingles(words: RaggedArray) -> np.ndarray:
    """Return each text's distinct shingle hashes, encoded so that ``hash % n_texts`` is its row.

    A text with fewer than ``SHINGLE_WORDS`` words is padded to a single shingle.
    """
    pad_lengths = np.maximum(SHINGLE_WORDS - words.lengths(), 0)
    values = np.insert(words.values, np.repeat(words.bounds[1:], pad_lengths), -1)
    row_ids = RaggedArray.of_lengths(
        values, words.lengths() + pad_lengths
    ).row_numbers()
    hashes = np.zeros(len(values) - SHINGLE_WORDS + 1, np.int64)
    for shifted in np.lib.stride_tricks.sliding_window_view(values, len(hashes)):
        hashes = (hashes ^ (hashes >> 29) ^ shifted) * MULTIPLIER
    start_rows = row_ids[: len(hashes)]
    end_rows = row_ids[SHINGLE_WORDS - 1 :]
    keys = np.sort(
        ((hashes >> 1) // len(pad_lengths) * len(pad_lengths) + start_rows)[
            start_rows == end_rows
        ]
    )
    return keys[np.append(True, keys[1:] != keys[:-1])]

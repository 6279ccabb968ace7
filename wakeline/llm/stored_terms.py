"""Join-based lookup of language model terms that do not fit in worker memory."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.batches import (
    WorkerSingleton,
    limit_arrow_batch_size,
    iter_text_chunks,
    sanitize_utf8,
)
from wakeline.llm.columns import unique_column_name
from wakeline.llm.copies import text_digest
from wakeline.llm.kneser_ney import BigramEncoder, term_keys
from wakeline.scaling.skew import Lookup, join_lookup
from wakeline.scaling.workspace import materialize

# Prime, so that a key's bit position depends on both of its words.
KEY_BITMAP_BITS = (1 << 25) - 39


@dataclass(frozen=True)
class StoredTerms:
    """A lookup table of ``key``, ``term0`` and ``term1``, with a bitmap filter on its keys.

    The bitmap drops most non-matching keys before the join. It affects performance only.
    """

    terms: Lookup
    sieve: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> StoredTerms:
        """Materialize a terms table and build its key bitmap."""
        terms = Lookup.of(df, ["key"])
        slot = F.col("key") % KEY_BITMAP_BITS
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), (slot % 64).cast("int")
        )
        bitmap_words = (
            terms.table.groupBy(F.shiftright(slot, 6)).agg(F.bit_or(bit)).toArrow()
        )
        bitmap = np.zeros(KEY_BITMAP_BITS // 64 + 1, np.int64)
        bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
        return cls(terms, bitmap)

    def attach(self, docs: DataFrame, text: str, output: str) -> DataFrame:
        """Add ``output``: an array of the term rows matching each text, or null if none match."""
        limit_arrow_batch_size(docs.sparkSession)
        encoder = WorkerSingleton(BigramEncoder)
        bitmap = self.sieve

        def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, texts in iter_text_chunks(batch["text"]):
                    bigrams = encoder.get().pairs(texts)
                    for keys in term_keys(bigrams.values):
                        slots = keys % KEY_BITMAP_BITS
                        in_bitmap = (bitmap[slots >> 6] >> (slots & 63)) & 1 == 1
                        digests = batch["digest"][rows].take(
                            bigrams.row_numbers()[in_bitmap]
                        )
                        candidates = pa.table(
                            {"digest": digests, "key": keys[in_bitmap]}
                        )
                        distinct = candidates.group_by(
                            candidates.column_names, use_threads=False
                        )
                        yield from distinct.aggregate([]).to_batches()

        digest = unique_column_name(docs, "_digest")
        texts = docs.select(
            text_digest(text).alias("digest"), sanitize_utf8(text).alias("text")
        )
        # Keys may be skewed: a phrase that is rare in the training data can occur in most texts.
        candidates = materialize(
            texts.mapInArrow(extract_keys, "digest binary, key bigint")
        )
        matches = (
            self.terms.join(candidates, "inner")
            .groupBy(F.col("digest").alias(digest))
            .agg(F.collect_set(F.struct(*self.terms.table.columns)).alias(output))
        )
        return join_lookup(
            docs.withColumn(digest, text_digest(text)), matches, [digest]
        ).drop(digest)

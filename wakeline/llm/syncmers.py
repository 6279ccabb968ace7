"""Document fingerprinting with closed syncmers, implemented as Spark SQL expressions.

A k-mer (a window of ``k`` symbols) is a *closed syncmer* if its s-mer with the smallest hash is the
first or the last one (Edgar, 2021). Selection is context-free, so a passage gets the same anchors
in every document that contains it, and any shared passage of ``2k - s - 1`` symbols contains at
least one. About ``2 / (k - s + 1)`` of all positions are anchors.

Each text is padded with sentinels: ``k - 1`` before it, so that every symbol ends a k-mer, and
``s`` after it. An s-mer of only sentinels has the minimum hash, so the first few symbols and the
end of a text are always anchors, and even very short texts can be compared with very long ones.

A fingerprint is a sorted array of 64-bit anchors, each with a hash in the upper 32 bits and the
k-mer's end position in the lower bits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.columns import let

MAX_WORD_LENGTH = 64
_LETTER = r"[^\s぀-鿿]"
# Matches words. Text without spaces is tokenized by character: kana, ideographs, and runs longer
# than MAX_WORD_LENGTH, such as base64 or minified code.
WORD_PATTERN = rf"(?<!{_LETTER}){_LETTER}{{1,{MAX_WORD_LENGTH}}}+(?!{_LETTER})|\S"
CHARACTER_PATTERN = r"(?s)."

POSITION_MASK = (1 << 31) - 1
OTHER_SIDE_FLAG = 1 << 31
HASH_MASK = -1 << 32
MARK, HASH_OF_MARKS = "", -1 << 63


def _high_bits(packed: Column) -> Column:
    return F.shiftright(packed, 32)


def _high_bits_match(values: Column, value: Column, index: Column) -> Column:
    """Check whether the element at ``index`` exists and has the same upper 32 bits as ``value``."""
    return _high_bits(F.get(values, index)).eqNullSafe(_high_bits(value))


@dataclass(frozen=True)
class Syncmers:
    """Anchor selection scheme. ``symbols`` is a regular expression that matches one symbol."""

    k: int = 5
    s: int = 2
    symbols: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 1 <= self.s <= self.k - 3:
            raise ValueError("s must be at least 1 and at most k - 3")

    def fingerprint(self, text: Column) -> Column:
        """Return the anchors of the full text, each at its first 0-based symbol position.

        A k-mer is also selected if its first or last s-mer ties with an interior one for the
        smallest hash. Null and blank texts have no anchors.
        """
        symbols = F.regexp_extract_all(
            F.coalesce(text, F.lit("")), F.lit(self.symbols), 0
        )
        padding = F.array_repeat(F.lit(MARK), self.s - 1)
        return let(F.concat(padding, symbols, padding), self._anchors)

    def _anchors(self, padded: Column) -> Column:
        smer_hashes = F.transform(
            F.sequence(F.lit(0), F.size(padded) - self.s),
            lambda start: F.xxhash64(
                *(padded[start + offset] for offset in range(self.s))
            ),
        )
        prefix, suffix = (
            F.array_repeat(F.lit(HASH_OF_MARKS), n) for n in (self.k - self.s, 1)
        )

        def deduplicate_by_hash(anchors: Column) -> Column:
            return F.filter(
                anchors, lambda anchor, i: ~_high_bits_match(anchors, anchor, i - 1)
            )

        syncmers = let(F.concat(prefix, smer_hashes, suffix), self._closed_syncmers)
        anchors = F.when(
            F.size(padded) > 2 * (self.s - 1), let(syncmers, deduplicate_by_hash)
        )
        return anchors.otherwise(F.array().cast("array<bigint>"))

    def _closed_syncmers(self, hashes: Column) -> Column:
        last = self.k - self.s

        def is_closed(start: Column) -> Column:
            interior_min = F.least(
                *(hashes[start + offset] for offset in range(1, last))
            )
            return F.least(hashes[start], hashes[start + last]) <= interior_min

        def make_anchor(start: Column) -> Column:
            smer_hashes = (
                hashes[start + offset] for offset in (*range(0, last, self.s), last)
            )
            return (
                F.xxhash64(*smer_hashes)
                .bitwiseAND(HASH_MASK)
                .bitwiseOR(start.cast("bigint"))
            )

        starts = F.sequence(F.lit(0), F.size(hashes) - 1 - last)
        return F.sort_array(F.transform(F.filter(starts, is_closed), make_anchor))


def _aligned_matches(fingerprint: Column, other: Column) -> Column:
    """Return the matches for :func:`matching_positions`, packed as ``(shift << 32) | position``."""

    def find_matches(merged: Column) -> Column:
        def pack_match(anchor: Column, i: Column) -> Column:
            shift = merged[i + 1] - anchor - OTHER_SIDE_FLAG
            packed = F.shiftleft(shift, 32).bitwiseOR(anchor.bitwiseAND(POSITION_MASK))
            return F.when(_high_bits_match(merged, anchor, i + 1), packed)

        return F.sort_array(F.array_compact(F.transform(merged, pack_match)))

    def filter_aligned(matches: Column) -> Column:
        def is_aligned(match: Column, i: Column) -> Column:
            shares_shift = _high_bits_match(matches, match, i - 1) | _high_bits_match(
                matches, match, i + 1
            )
            return match.between(1, POSITION_MASK) | shares_shift

        return F.filter(matches, is_aligned)

    flagged = F.transform(other, lambda anchor: anchor.bitwiseOR(OTHER_SIDE_FLAG))
    return let(
        let(F.sort_array(F.concat(fingerprint, flagged)), find_matches), filter_aligned
    )


def matching_positions(fingerprint: Column, other: Column) -> Column:
    """Return matching anchors as a sorted array of ``position`` and ``other_position`` structs.

    A shared anchor matches if it has the same position in both texts, or the same shift as another
    shared anchor. This detects moved passages while ignoring coincidental phrases. A shared first
    symbol is treated as coincidental unless another match supports it.
    """

    def unpack_match(match: Column) -> Column:
        position = match.bitwiseAND(POSITION_MASK)
        return F.struct(
            position.alias("position"),
            (position + _high_bits(match)).alias("other_position"),
        )

    return F.sort_array(F.transform(_aligned_matches(fingerprint, other), unpack_match))


def likeness(fingerprint: Column, other: Column) -> Column:
    """Compute anchor Jaccard similarity, counting only aligned matches. Two blank texts score 1."""
    n_anchors = F.size(fingerprint) + F.size(other)
    return let(
        F.size(_aligned_matches(fingerprint, other)),
        lambda n: F.when(n_anchors == 0, 1.0).otherwise(n / (n_anchors - n)),
    )


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a hex string with 16 digits per anchor."""
    return F.array_join(
        F.transform(fingerprint, lambda anchor: F.lpad(F.hex(anchor), 16, "0")), ""
    )


def with_fingerprints(
    docs: DataFrame,
    scheme: Syncmers = Syncmers(),
    text: str = "text",
    output: str = "anchors",
) -> DataFrame:
    """Add or replace ``output`` with each text's :meth:`Syncmers.fingerprint`, without a shuffle.

    Identical texts get identical fingerprints. Duplicate rows are preserved, and empty input yields
    empty output.
    """
    return docs.withColumn(output, scheme.fingerprint(F.col(text)))

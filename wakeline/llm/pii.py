"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

Each text is scanned twice: once as is, and once after transducers have normalized escapes,
homoglyphs, spacing, spelled-out numbers and "at" or "dot" obfuscation. Matches in the normalized
text are mapped back, so all spans are code point offsets into the original.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.batches import WorkerSingleton, map_texts
from wakeline.llm.columns import unique_column_name, with_struct_fields
from wakeline.llm.transducers import MAIL_HOSTS, Deobfuscator

KINDS = ("email", "ip", "card", "phone")
SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint, plain: boolean>>"
)

DIGIT = re.compile("[0-9]")
SPELLED_WORD = re.compile(r"[^\W\d]{2,}")
# False positives like "Buy it at example.com", "look at the dot com boom", "ten @ 4.50", "oh, oh, oh".
PROSE_PATTERN = re.compile(
    rf"(?:[A-Za-z]+|[0-9.]+) at (?!(?:{MAIL_HOSTS})\.)(?:[A-Za-z0-9.-]+|(?:the|a|this|that) .*)"
    r"|.* @ [0-9.]+|(?i:([^\W\d]+)(?:[ ,-]+\1)+)"
)
# A single word such as "one" or "un" is not part of the adjacent number.
WORD_BEFORE = re.compile(r"(?:\w+ +)?")
WORD_AFTER = re.compile(r"(?:\.? +\w+)?")
# Digit sequences produced by counting up, down or by tens.
COUNTING_SEQUENCES = " ".join(
    "".join(map(str, numbers))
    for numbers in (range(21), range(20, -1, -1), range(10, 101, 10))
)


class Span(NamedTuple):
    """A PII match at code points ``[start, end)``. ``plain`` is true if matched in the raw text."""

    kind: str
    start: int
    end: int
    plain: bool


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(found: str) -> bool:
    digits = [int(digit) for digit in reversed(DIGIT.findall(found))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= len(DIGIT.findall(found)) <= 15


def _is_spelled_phone(found: str) -> bool:
    return _is_phone(found) and "".join(DIGIT.findall(found)) not in COUNTING_SEQUENCES


class Detector(NamedTuple):
    """Finds leftmost non-overlapping regex matches and drops those that fail validation."""

    kind: str
    pattern: re.Pattern[str]
    is_valid: Callable[[str], bool]

    def find(self, text: str) -> list[tuple[int, int]]:
        """Return the start and end offsets of each valid match."""
        if self.kind == "email" and "@" not in text:
            return []
        return [
            match.span()
            for match in self.pattern.finditer(text)
            if self.is_valid(match[0])
        ]


# The optional suffixes let a partial match consume its input, which keeps the scan linear.
EMAIL = Detector(
    "email",
    re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"),
    lambda found: "@" in found,
)
IP = Detector("ip", re.compile(r"[0-9]+(?:(?:\.[0-9]++){3})?"), _is_ip)
CARD = Detector("card", re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card)
PHONE = Detector("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone)
# Standard printed card formats, which can be distinguished from adjacent digits.
CARD_FORMATS = r"\d{13,19}|\d{4}(?:[ .-]\d{4}){3}|\d{4}[ .-]\d{6}[ .-]\d{5}"
FORMATTED_CARD = Detector(
    "card", re.compile(rf"(?a)(?<![\d+])(?:{CARD_FORMATS})(?!\d)"), _is_card
)
# A number without a country code counts as a phone number only if it is spelled out.
SPELLED_PHONE = Detector("phone", CARD.pattern, _is_spelled_phone)


def _masked(text: str, spans: list[tuple[int, int, str]]) -> str:
    """Apply sorted ``(start, end, replacement)`` spans, merging overlapping spans into the first."""
    parts, cursor = [], 0
    for start, end, replacement in spans:
        if start >= cursor:
            parts += text[cursor:start], replacement
        cursor = max(cursor, end)
    return "".join((*parts, text[cursor:]))


def _find_obfuscated_spans(source: str, deobfuscator: Deobfuscator) -> Iterator[Span]:
    """Yield matches in the normalized text, masking each so it cannot affect adjacent matches."""
    normalized = deobfuscator.normalize(source)
    text = normalized.text
    if "@" not in text and not DIGIT.search(text):
        return
    for detector in (EMAIL, IP, FORMATTED_CARD, PHONE, CARD, SPELLED_PHONE):
        replacements = []
        for start, end in detector.find(text):
            span = Span(detector.kind, *normalized.source_span(start, end), plain=False)
            raw_match = source[span.start : span.end]
            if detector is SPELLED_PHONE and len(SPELLED_WORD.findall(raw_match)) < 2:
                continue
            if not PROSE_PATTERN.fullmatch(raw_match):
                replacements.append((start, end, "\n" * (end - start)))
                yield span
        text = _masked(text, replacements)


def find_spans(text: str, deobfuscator: Deobfuscator) -> list[Span]:
    """Return all PII spans in a text, sorted by start offset and then by ``KINDS`` order."""
    spans = []
    if "@" in text or DIGIT.search(text):
        for detector in (EMAIL, IP, CARD, PHONE):
            spans += [
                Span(detector.kind, *bounds, plain=True)
                for bounds in detector.find(text)
            ]
    span_by_position = {
        (span.kind, pos): span for span in spans for pos in range(span.start, span.end)
    }

    def is_duplicate(span: Span) -> bool:
        overlapping = {
            span_by_position.get((span.kind, pos))
            for pos in range(span.start, span.end)
        }
        return any(
            WORD_BEFORE.fullmatch(text[span.start : existing.start])
            and WORD_AFTER.fullmatch(text[existing.end : span.end])
            for existing in overlapping - {None}
        )

    spans += {
        span
        for span in _find_obfuscated_spans(text, deobfuscator)
        if not is_duplicate(span)
    }
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def find_spans_batch(
    texts: pa.StringArray, deobfuscator: Deobfuscator
) -> list[list[Span]]:
    """Apply :func:`find_spans` to each text, using Arrow to prefilter lines that may contain PII."""
    split_texts = pc.split_pattern(texts, "\n")
    lines = split_texts.flatten()
    text_indices = split_texts.value_parent_indices().to_numpy()
    starts = np.append(0, np.cumsum(pc.utf8_length(lines).to_numpy() + 1))
    line_offsets = starts[:-1] - starts[split_texts.offsets.to_numpy()[text_indices]]
    candidates = pc.indices_nonzero(pc.match_substring_regex(lines, deobfuscator.clue))
    spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
    for line_index in candidates.to_pylist():
        offset = int(line_offsets[line_index])
        for kind, start, end, plain in find_spans(
            lines[line_index].as_py(), deobfuscator
        ):
            spans_by_text[text_indices[line_index]].append(
                Span(kind, start + offset, end + offset, plain)
            )
    return spans_by_text


def with_pii_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add or replace ``spans``, the :class:`Span` matches in each full text, without a shuffle.

    Spans may overlap. Null and empty texts have no spans, duplicate rows are scanned independently,
    and empty input produces empty output. Runtime is linear in text length.
    """
    deobfuscator = WorkerSingleton(Deobfuscator)
    spans = map_texts(
        text, SPANS_SCHEMA, lambda texts: [find_spans_batch(texts, deobfuscator.get())]
    )
    return with_struct_fields(docs, spans)


def mask_pii(
    docs: DataFrame, text: str = "text", length: str | None = None
) -> DataFrame:
    """Replace the spans found by :func:`with_pii_spans` with ``<EMAIL>``, ``<IP>`` and so on.

    Overlapping spans are merged into one placeholder of the first span's kind. If the ``length``
    column exists, it is updated with the character count of each modified text. Null and empty
    texts, duplicate rows and other columns of any name are preserved, and empty input produces
    empty output.
    """
    deobfuscator = WorkerSingleton(Deobfuscator)

    def mask_text(text: pa.StringScalar, spans: list[Span]) -> str | None:
        replacements = [
            (span.start, span.end, f"<{span.kind.upper()}>") for span in spans
        ]
        return _masked(text.as_py(), replacements) if replacements else None

    def mask_batch(texts: pa.StringArray) -> list[list[str | None]]:
        return [
            list(map(mask_text, texts, find_spans_batch(texts, deobfuscator.get())))
        ]

    masked = map_texts(text, "text string", mask_batch)
    temp_col = unique_column_name(docs, "_masked")
    new_values = {text: F.col(temp_col)}
    if length in docs.columns:
        new_values[length] = F.char_length(temp_col)
    updates = {
        name: F.coalesce(value, F.col(name)) for name, value in new_values.items()
    }
    return docs.withColumn(temp_col, masked["text"]).withColumns(updates).drop(temp_col)

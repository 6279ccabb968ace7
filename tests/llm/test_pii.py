"""Test detection and masking of plain and obfuscated PII. All addresses and numbers are synthetic."""

import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    HYPOTHESIS_SETTINGS,
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    normalize_rows,
    make_edge_case_documents,
)
from wakeline.llm.pii import find_spans, find_spans_batch, mask_pii, with_pii_spans
from wakeline.llm.transducers import Deobfuscator

CARD_NUMBER = "4111111111111111"
PII_FRAGMENTS = [
    *"@.+- ()a\n0",
    "1.2.3.4",
    "255",
    "256",
    "007",
    "x@y.z",
    CARD_NUMBER,
    "+1 202 555 0100",
    "é",
]
OBFUSCATIONS = [
    " at ",
    " dot ",
    "[at]",
    "one ",
    "double ",
    "plus ",
    "​",
    "５",
    "о",
    "ſix",
    "İ",
]
OBFUSCATIONS += [
    "&#64;",
    "&commat;",
    "%40",
    "_at_",
    "_dot_",
    "a b ",
    "  ",
    "O",
    "forty ",
    " point ",
]
ADVERSARIAL_FRAGMENTS = ["a", "1", "1.", "1 ", "a@", "+1", "one ", " at a", "a.", "[ "]
ADVERSARIAL_FRAGMENTS += [" ", "a ", "O", "-at-a", "a point ", "&#", "twenty "]
PII_LIKE_TEXTS = st.lists(
    st.sampled_from(PII_FRAGMENTS * 2 + OBFUSCATIONS), max_size=25
).map("".join)
SPOKEN_TOKENS = [
    "one",
    "SIX",
    "fünf",
    "triple ten",
    "two hundred",
    "t w o",
    "ann",
    "com",
]
SPOKEN_SEPARATORS = [
    *" .-",
    ", ",
    " . ",
    " dot ",
    "_dot_",
    "(punto)",
    " at ",
    "{AT}",
    " dash ",
    " plus ",
]
SPOKEN_TEXTS = st.lists(
    st.tuples(
        st.sampled_from(SPOKEN_TOKENS),
        st.sampled_from(SPOKEN_SEPARATORS),
        st.integers(1, 4),
    ),
    max_size=4,
).map(lambda runs: "".join((token + separator) * n for token, separator, n in runs))


@pytest.fixture(scope="module")
def deobfuscator():
    return Deobfuscator()


def reference_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value):
        luhn_terms = (
            d * 2 if i % 2 else d for i, d in enumerate(extract_digits(value)[::-1])
        )
        return (
            12 <= len(extract_digits(value)) <= 19
            and sum(d // 10 + d % 10 for d in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return {
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    }


@HYPOTHESIS_SETTINGS
@given(text=PII_LIKE_TEXTS | EDGE_CASE_TEXTS)
def test_plain_spans_match_reference_patterns(deobfuscator, text):
    spans = find_spans(text, deobfuscator)
    assert {span[:3] for span in spans if span.plain} == reference_spans(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)
    assert len({span[:3] for span in spans}) == len(spans)


@HYPOTHESIS_SETTINGS
@given(
    texts=st.lists(
        PII_LIKE_TEXTS | SPOKEN_TEXTS | EDGE_CASE_TEXTS, min_size=1, max_size=6
    )
)
def test_batch_line_prefilter_does_not_miss_spans(deobfuscator, texts):
    expected = [find_spans(text, deobfuscator) for text in texts]
    assert find_spans_batch(pa.array(texts, pa.string()), deobfuscator) == expected


@pytest.mark.parametrize(
    ("kind", "written"),
    [
        ("email", "ann [at] example (dot) com"),
        ("email", "ann dot lee at example dot co dot uk"),
        ("email", "ann.lee at example.com"),
        ("email", "john at gmail.com"),
        ("email", "john@ example.com"),
        ("email", "john @gmail.com"),
        ("email", "ᴊᴏʜɴ@ᴇxᴀᴍᴘʟᴇ.ᴄᴏᴍ"),
        ("email", "j\u0336o\u0336h\u0336n\u0336@e\u0336xample.com"),
        ("email", "josé@exämple.com"),
        ("card", "4111.1111.1111.1111"),
        ("email", "ANN AT EXAMPLE DOT ORG"),
        ("email", "ann underscore lee @ example[.]com"),
        ("email", "аnn＠ехаmple．соm"),
        ("email", "a​nn­@⁠example.com"),
        ("ip", "one nine two dot zero dot two dot one four"),
        ("email", "ann_at_example_dot_com"),
        ("email", "ann -at- example -dot- com"),
        ("email", "ann  at  example  dot  com"),
        ("email", "ann @ example . com"),
        ("email", "a n n @ e x a m p l e . c o m"),
        ("email", "&#97;nn&commat;example&#x2E;com"),
        ("email", "ann%40example.com"),
        ("email", "anne point roy arobase example point org"),
        ("email", "ana arroba example punto com"),
        ("email", "anna at example punkt com"),
        ("ip", "192 point 0 point 2 point 14"),
        ("ip", "1 9 2 . 0 . 2 . 1 4"),
        ("ip", "one hundred and ninety-two dot zero dot two dot fourteen"),
        ("card", "4l11 1I11 1111 111l"),
        ("phone", "+1 2O2 555 O1OO"),
        (
            "phone",
            "plus forty four, twenty, seventy-nine forty-six, oh nine fifty eight",
        ),
        ("phone", "one eight hundred five five five oh one ninety-nine"),
        ("ip", "192[.]0[.]2[.]14"),
        ("ip", "١٩٢.٠.٢.١٤"),
        ("card", "four one one one " + "one " * 11 + "one"),
        ("card", "𝟒𝟏𝟏𝟏–１１１１–①①①①–1111"),
        ("phone", "plus one two zero two, triple five, oh one double oh"),
        ("phone", "+1 202 five five five 0100"),
        ("phone", "null drei null eins zwei drei vier fünf sechs sieben"),
    ],
)
def test_detects_obfuscated_pii_at_original_offsets(deobfuscator, kind, written):
    prefix = "🚢 Take one [dot] two​ and write to me at "
    spans = find_spans(f"{prefix}{written}; thanks", deobfuscator)
    assert spans == [(kind, len(prefix), len(prefix) + len(written), False)]
    batch_spans = find_spans_batch(pa.array(["", f"🚢\n{written}\n"]), deobfuscator)
    assert batch_spans == [[], [(kind, 2, 2 + len(written), False)]]


CHAR_VARIANTS = {"a": "aаａᴀäⓐ", "e": "eеｅᴇé"}
CHAR_VARIANTS |= {"@": ["@", "&#64;", " [at] ", "%40"], ".": [".", "(dot)", "．"]}


@HYPOTHESIS_SETTINGS
@given(rng=st.randoms(), n_addresses=st.integers(1, 4))
def test_randomly_obfuscated_spans_map_to_original_offsets(
    deobfuscator, rng, n_addresses
):
    text, expected_spans = "", []
    for _ in range(n_addresses):
        text += rng.choice(["🚢; ", "twenty-one  &#97;; ", "a\u200b [dot] b; "])
        chars = (
            rng.choice(CHAR_VARIANTS.get(char, char)) for char in "jean.lea@example.net"
        )
        obfuscated_email = rng.choice(["", "\u200b"]).join(chars)
        expected_spans.append(("email", len(text), len(text) + len(obfuscated_email)))
        text += f"{obfuscated_email}; "
    spans = [span[:3] for span in find_spans(text, deobfuscator)]
    maximal_spans = [
        s
        for s in spans
        if not any(o[1] <= s[1] and s[2] <= o[2] for o in set(spans) - {s})
    ]
    assert maximal_spans == expected_spans


@pytest.mark.parametrize(
    "text",
    [
        "It is on sale at example.com now.",
        "Follow @example.com for ten @ 4.50 each.",
        "We looked at the dot com boom at nine.",
        "One, two, three, and a dash of salt at 10.30.",
        "Oh, oh, oh, oh, oh, oh, oh, oh, oh, oh, oh, oh!",
        "He stopped at some point in time, and at one point he left.",
        "See stay-at-home.com for the a b c d e f g of it.",
        "Ten, nine, eight, seven, six, five, four, three, two, one, go!",
        "It rose by ten, twenty, thirty, forty, fifty percent.",
        "Totals   4111   1111   1111   1111",
        "Order 123456789 ships in version 1.2.3.",
        "Обычный русский текст без адресов.",
    ],
)
def test_ordinary_prose_has_no_false_positives(deobfuscator, text):
    assert find_spans(text, deobfuscator) == []


@pytest.mark.parametrize("unit", ADVERSARIAL_FRAGMENTS)
def test_adversarial_input_is_scanned_in_linear_time(deobfuscator, unit):
    text = f"@ {unit * 60_000} ann@example.com"
    assert find_spans(text, deobfuscator)[-1] == (
        "email",
        len(text) - 15,
        len(text),
        True,
    )


def test_masking_replaces_only_pii(spark):
    expected_by_input = {
        "Mail ann [at] example [dot] com.": "Mail <EMAIL>.",
        f"From 192.0.2.14 {CARD_NUMBER} twice": "From <IP> <CARD> twice",
        f"Call +1 (202) 555-0100 {CARD_NUMBER} 192.0.2.1": "Call <PHONE> <CARD> <IP>",
        "Appelle +1 (202) 555-0100 un jour": "Appelle <PHONE> un jour",
    }
    docs = make_edge_case_documents(
        spark, EDGE_CASE_ROWS + list(enumerate(expected_by_input, 100))
    )
    masked_df = mask_pii(docs)
    expected = EDGE_CASE_ROWS + list(enumerate(expected_by_input.values(), 100))
    assert normalize_rows(
        masked_df.select("doc_id", "text").collect()
    ) == normalize_rows(expected)
    assert masked_df.columns == docs.columns


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = f"{EDGE_CASE_ROWS[8][1]} ann@example.com"
    spans_df = with_pii_spans(
        make_edge_case_documents(spark, [*EDGE_CASE_ROWS, (1, long_text)])
    )
    spans = [span for row in spans_df.select("spans").collect() for span in row.spans]
    assert spans == [("email", len(long_text) - 15, len(long_text), True)]
    assert_extra_columns_preserved(spans_df, "spans")
    assert with_pii_spans(documents(spark, [])).collect() == []

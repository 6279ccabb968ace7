"""Deobfuscate identifiers while tracking character offsets into the original text."""

from __future__ import annotations

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

# Cyrillic and Greek letters, dashes and dots, mapped to the ASCII characters they resemble.
HOMOGLYPHS = {
    "аеіјкорсѕухһԁԛԝАВЕІЈКМНОРСЅТУХ": "aeijkopcsyxhdqwABEIJKMHOPCSTYX",
    "αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "aikvopuABEZHIKMNOPTYX",
    "‐‑‒–−": "-----",
    "。｡·": "...",
}
# Soft hyphen, combining and direction marks, zero-width characters, word joiner, byte-order mark.
INVISIBLE_CHARS = "\u00ad\u0300-\u036f\u200b-\u200f\u202a-\u202e\u2060\ufeff"

# The digits 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
TEEN_NAMES = (
    "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen"
)
TENS_NAMES = "twenty thirty forty fifty sixty seventy eighty ninety"
NUMBERS = {
    "oh": 0,
    **{name: digit for row in DIGIT_NAMES for digit, name in enumerate(row.split())},
    **{name: number for number, name in enumerate(TEEN_NAMES.split(), 10)},
    **{name: 10 * tens for tens, name in enumerate(TENS_NAMES.split(), 2)},
}
REPEATS = {"": 1, "double": 2, "triple": 3}
# Letters used as digit look-alikes within a number.
DIGIT_LETTERS = str.maketrans("OolI", "0011")

# Symbols used in identifiers, and their spelled-out names in the same languages.
SYMBOL_NAMES = {
    "@": "at|arobase|arroba",
    ".": "dot|punkt|point|punto",
    "-": "dash|hyphen",
    "_": "underscore",
    "+": "plus",
}
SYMBOLS_BY_NAME = {
    name: symbol for symbol, names in SYMBOL_NAMES.items() for name in names.split("|")
}
# Common top-level domains that are not English words.
TOP_LEVEL_DOMAINS = "com|org|net|edu|gov|info|eu|uk|de|fr|es|ch|ca"
# Major email providers, whose domains almost always indicate a personal address.
MAIL_HOSTS = "gmail|googlemail|hotmail|outlook|yahoo|icloud|aol|gmx|protonmail|yandex"

ESCAPE = r"&#[0-9]{2,6};|&#x[0-9a-f]{2,5};|&(?:commat|period|plus|hyphen|lowbar);|%40|%2[bde]"
NUMBER_NAME = "|".join(NUMBERS)
UNITS, TEENS, TENS = (
    "|".join(names)
    for names in (DIGIT_NAMES[0].split()[1:], TEEN_NAMES.split(), TENS_NAMES.split())
)
# Matches one spelled-out number, plus the trailing separator if another number follows.
SPELLED_NUMBER = (
    r"(?u:\b)(?:(?P<repeat>double|triple)[ -])?"
    rf"(?:(?P<tens>{TENS})[ -](?=(?:{UNITS})(?u:\b)))?(?P<name>{NUMBER_NAME})"
    rf"(?: hundred(?: and)?(?= (?:{TEENS}|{TENS})(?u:\b))|(?P<hundred> hundred))?(?u:\b)"
    rf"(?:(?:,? |-)(?=(?:(?:double|triple)[ -])?(?:{NUMBER_NAME})(?u:\b)))?"
)
DOMAIN = r"(?:[a-z0-9-]++\.)+[a-z]{2,}+(?u:\b)"


class Edit(NamedTuple):
    """An output span that replaces an input span of a different length."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    """A rewrite rule that replaces matches of ``pattern`` from left to right."""

    pattern: re.Pattern[str]
    rewrite: Callable[[re.Match[str]], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and the edits that shifted its character offsets."""
        edits: list[Edit] = []

        def rewrite_and_record(match: re.Match[str]) -> str:
            replacement = self.rewrite(match)
            if len(replacement) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(rewrite_and_record, text), edits


def _get_source_span(edits: list[Edit], offset: int) -> tuple[int, int]:
    """Return the input span that produced the output character at ``offset``."""
    n_preceding = bisect_right(edits, offset, key=lambda edit: edit.start)
    edit = edits[n_preceding - 1] if n_preceding else Edit(0, 0, 0, 0)
    if offset < edit.end:
        return edit.source_start, edit.source_end
    offset += edit.source_end - edit.end
    return offset, offset + 1


@dataclass(frozen=True)
class Normalized:
    """The output text of a transducer chain, with the edits made at each step."""

    text: str
    history: list[list[Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map ``text[start:end]`` back to its span in the original text."""
        for edits in reversed(self.history):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def _build_ascii_folding_table() -> dict[int, str]:
    """Map homoglyphs, digits in any script, and fullwidth, bold, circled or small forms to ASCII."""
    folding_table = {}
    for codepoint in range(0x80, 0x20000):
        folded = str(
            unicodedata.digit(
                chr(codepoint), unicodedata.normalize("NFKC", chr(codepoint))
            )
        )
        name = unicodedata.name(chr(codepoint), "")
        folded = name.partition("LATIN LETTER SMALL CAPITAL ")[2].lower() or folded
        if len(folded) == 1 and folded.isascii():
            folding_table[codepoint] = folded
    for homoglyphs, folded in HOMOGLYPHS.items():
        folding_table.update(zip(map(ord, homoglyphs), folded, strict=True))
    return folding_table


def _replace_symbol_name(match: re.Match[str]) -> str:
    return SYMBOLS_BY_NAME.get(match["sign"].lower(), match["sign"])


def _replace_spelled_number(match: re.Match[str]) -> str:
    groups = {name: word.lower() for name, word in match.groupdict("").items()}
    number = NUMBERS.get(groups["tens"], 0) + NUMBERS[groups["name"]]
    return str(number) * REPEATS[groups["repeat"]] + ("00" if groups["hundred"] else "")


def _strip_accents(match: re.Match[str]) -> str:
    return "".join(unicodedata.normalize("NFD", char)[0] for char in match[0])


def _join_spaced_chars(match: re.Match[str]) -> str:
    """Join space-separated characters if they look like an email or IPv4 address."""
    spaced = match[0]
    return (
        spaced.replace(" ", "") if "@" in spaced or spaced.count(".") == 3 else spaced
    )


class Deobfuscator:
    """A transducer chain that turns ``jоhn [at] example dot com`` into ``john@example.com``.

    No rule matches across a line break. ``clue`` is an RE2 prefilter pattern that matches every
    line whose normalized form contains an ``@`` or a sequence of numbers.
    """

    def __init__(self) -> None:
        folding_table = _build_ascii_folding_table()
        # A single range for all non-BMP characters keeps the character class a fast table lookup.
        confusables = (
            "".join(
                chr(codepoint) for codepoint in folding_table if codepoint <= 0xFFFF
            )
            + "\U00010000-\U0001ffff"
        )
        at_or_dot = f"{SYMBOL_NAMES['@']}|{SYMBOL_NAMES['.']}"
        rules = (
            (f"(?ai){ESCAPE}", lambda match: html.unescape(unquote(match[0]))),
            (f"[{INVISIBLE_CHARS}]", lambda _: ""),
            (
                f"[{confusables}][{confusables}]*",
                lambda match: match[0].translate(folding_table),
            ),
            (r"(?a)(?<!\S)\w(?: [\w.@-](?u:(?!\w))){6,}+", _join_spaced_chars),
            # Preserve repeated spaces between numbers so that values in a table are not merged.
            (r"(?<![\d ]) {2,}+|(?<=\d) {2,}+(?!\d)", lambda _: " "),
            (
                rf"(?ai) ?[\[({{<] ?(?P<sign>{at_or_dot}|@|\.) ?[\])}}>] ?",
                _replace_symbol_name,
            ),
            (rf"(?ai) ([-_*])(?P<sign>{at_or_dot})\1 ", _replace_symbol_name),
            # "stay-at-home.com" is not an email address, so "at" needs a "dot" with the same delimiter.
            (
                r"(?ai)([-_])(?P<sign>at(?=\1[a-z0-9]++\1dot\1)|dot)\1(?=[a-z0-9])",
                _replace_symbol_name,
            ),
            (
                r"\b(?=[OolI]*+[0-9])[0-9OolI]++(?![\w@])",
                lambda match: match[0].translate(DIGIT_LETTERS),
            ),
            (f"(?ai){SPELLED_NUMBER}", _replace_spelled_number),
            # "point" and a standalone period are too common to replace without checking the context.
            (
                rf"(?ai) (?<=\w )(?P<sign>point|\.) (?=(?:{TOP_LEVEL_DOMAINS})\b|\w++ arobase )",
                _replace_symbol_name,
            ),
            (r"(?ai) (?<=\d )(?P<sign>point|\.) (?=\d)", _replace_symbol_name),
            (
                rf"(?ai) (?<=\w )(?!at |point |plus )(?P<sign>{'|'.join(SYMBOLS_BY_NAME)}|@) (?=\w)",
                _replace_symbol_name,
            ),
            (r"(?ai)\b(?P<sign>plus) (?=\d)", _replace_symbol_name),
            # In "write to me at ann.lee at example.com", only the second "at" is an obfuscated "@".
            (
                rf"(?ai) (?<=\w )(?P<sign>at) (?={DOMAIN})(?![\w.%+-]++(?:@| at {DOMAIN}))",
                _replace_symbol_name,
            ),
            # "follow @example.com" is a handle, so a space before "@" requires a known email provider.
            (
                rf"(?ai)(?<=\w)(?:@ (?={DOMAIN})| @(?=(?:{MAIL_HOSTS})\.))",
                lambda _: "@",
            ),
            (r"(?<![\w.%+-])[\w.%+-]++@[\w.-]++", _strip_accents),
        )
        self._chain = [
            Transducer(re.compile(pattern), rewrite) for pattern, rewrite in rules
        ]

        separator = "|".join(
            ("[^a-z]", "double", "triple", "hundred", "and", *SYMBOLS_BY_NAME)
        )
        keywords = (
            f"{SYMBOL_NAMES['@']}|(?:{NUMBER_NAME})(?:{separator})+(?:{NUMBER_NAME})"
        )
        spelled_pattern = f"(?:^|[^a-z])(?:{keywords})(?:[^a-z]|$)"
        self.clue = rf"[0-9@{INVISIBLE_CHARS}{confusables}]| \. |(?i:{ESCAPE}|{spelled_pattern})"

    def normalize(self, text: str) -> Normalized:
        """Apply each transducer in order. Runtime is linear in the text length."""
        history = []
        for transducer in self._chain:
            text, edits = transducer.apply(text)
            history.append(edits)
        return Normalized(text, history)

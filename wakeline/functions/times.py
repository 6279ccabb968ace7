"""Timestamp parsing and bucketing, independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from wakeline.functions.free_times import MONTHS, parse_free_form
from wakeline.functions.numbers import ColumnLike, as_column, is_finite

MICROS_PER_SECOND = 1_000_000
NANOS_PER_SECOND = 1_000_000_000
DAY_SECONDS = 86_400

_YEAR = r"(?!0000)\d{4}"
_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_SECOND = rf"{_MINUTE}:[0-5]\d"
_DATE = rf"{_YEAR}-\d\d-\d\d"
_ISO = rf"\A{_DATE}[T ]{_SECOND}(?:\.\d{{1,6}})?"
_SLASH_DATETIME = rf"\A(\d\d)/(\d\d)/({_YEAR}) ({_MINUTE}(?::[0-5]\d)?)\z"
_NAMED_MONTH = rf"(?i)\A\d\d (?:{'|'.join(MONTHS)}) {_YEAR} {_SECOND}\z"
_INTEGER = r"\A[+-]?\d++\z"
_DECIMAL_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,3})?\z"
_QUOTED_LITERAL = re.compile("'[^']*'")
_PATTERN_PART = re.compile(r"(?:'[^']*')+|([A-Za-z])\1*|.", re.DOTALL)
# Pattern letters that Spark supports for parsing. The others are for formatting only.
_PATTERN_LETTERS = "GyDMLdahKkHmsSVzOXxZ"

# Named time formats. Any other format is treated as a Spark datetime pattern.
EPOCH = "epoch"
DECIMAL_EPOCH = "decimal_epoch"
DEFAULT = "default"
FREE = "free"
FREE_DAY_FIRST = "free_day_first"
NAMED_FORMATS = (EPOCH, DECIMAL_EPOCH, DEFAULT, FREE, FREE_DAY_FIRST)

# Exact types for epoch seconds: 64-bit integers, fractional seconds of any date, and both.
WHOLE_SECONDS = LongType()
DATE_SECONDS = DecimalType(18, 6)
ANY_SECONDS = DecimalType(25, 6)


@dataclass(frozen=True)
class TimeParsingConfig:
    """Options for parsing time strings. Each value is parsed independently of other rows.

    Attributes:
        forms: Formats to try in order; the first full match is used. ``epoch`` accepts 64-bit
            integer seconds, ``decimal_epoch`` also allows a fraction or an exponent, and
            ``default`` uses :func:`parse_timestamp`. ``free`` and ``free_day_first`` use
            :func:`parse_free_form`, and anything else is a pattern for :func:`parse_with_pattern`.
            If empty, the data source's defaults apply.
        absolute: Take the absolute epoch value of dates before 1970. Numeric epoch inputs keep
            their sign.

    Raises:
        ValueError: A format is neither a named format nor made of supported Spark pattern letters.
    """

    forms: tuple[str, ...] = ()
    absolute: bool = False

    def __post_init__(self) -> None:
        for pattern in self.patterns:
            if unsupported := re.search(
                f"(?![{_PATTERN_LETTERS}])[A-Za-z'#{{}}]",
                _strip_quoted_literals(pattern),
            ):
                raise ValueError(
                    f"cannot read times by {unsupported[0]!r} in {pattern!r}; give a Spark pattern "
                    f"such as yyyy-MM-dd'T'HH:mm, or one of {', '.join(NAMED_FORMATS)}"
                )

    @classmethod
    def of(
        cls,
        time_format: str | None = None,
        further: Sequence[str] = (),
        absolute: bool = False,
    ) -> TimeParsingConfig:
        """Build a config from either one ``time_format`` or a list of ``further`` formats.

        ``time_format`` falls back to ``epoch``. ``further`` formats are tried after ``epoch`` and
        before ``default``; list those names explicitly to change the order. This lets a digits-only
        pattern, such as ``yyyyMMddHHmmss``, take precedence over ``epoch``.
        """
        further = [further] if isinstance(further, str) else list(further)
        if time_format is not None and further:
            raise ValueError("give one time format or a list of them, not both")
        if further:
            first, last = (
                [] if name in further else [name] for name in (EPOCH, DEFAULT)
            )
            return cls(tuple(dict.fromkeys([*first, *further, *last])), absolute)
        return cls(() if time_format is None else (time_format, EPOCH), absolute)

    def or_else(self, *default_formats: str) -> TimeParsingConfig:
        """Return a copy that uses ``default_formats`` if no formats are configured."""
        return replace(self, forms=self.forms or default_formats)

    @property
    def patterns(self) -> list[str]:
        """The configured Spark datetime patterns, excluding named formats."""
        return [fmt for fmt in self.forms if fmt not in NAMED_FORMATS]

    @property
    def kind(self) -> DataType:
        """The narrowest data type that holds the results of all configured formats."""
        named_formats = set(self.forms) & set(NAMED_FORMATS)
        if named_formats - {EPOCH} or any(
            "S" in _strip_quoted_literals(pattern) for pattern in self.patterns
        ):
            return (
                ANY_SECONDS if {EPOCH, DECIMAL_EPOCH} & named_formats else DATE_SECONDS
            )
        return WHOLE_SECONDS

    def by_form(self, text: Column) -> dict[str, Column]:
        """Map each format to its parsed epoch seconds, which are null where parsing fails."""
        return {
            fmt: self._read(F.trim(text), fmt).try_cast(self.kind) for fmt in self.forms
        }

    def seconds(self, text: Column) -> Column:
        """Parse a string to epoch seconds with the first matching format, or return null."""
        return F.coalesce(*self.by_form(text).values())

    def seconds_of_instant(self, timestamp: Column) -> Column:
        """Convert a timestamp to fractional epoch seconds."""
        return self._mirrored(F.unix_micros(timestamp)) * F.lit(
            Decimal(1) / MICROS_PER_SECOND
        )

    def _read(self, text: Column, fmt: str) -> Column:
        if fmt == EPOCH:
            return F.when(text.rlike(_INTEGER), text.try_cast(WHOLE_SECONDS))
        if fmt == DECIMAL_EPOCH:
            return F.when(
                text.rlike(_DECIMAL_NUMBER),
                _null_if_int64_overflow(text.try_cast(ANY_SECONDS)),
            )
        if fmt in (FREE, FREE_DAY_FIRST):
            timestamp = parse_free_form(text, day_first=fmt == FREE_DAY_FIRST)
        else:
            timestamp = (
                parse_timestamp(text)
                if fmt == DEFAULT
                else parse_with_pattern(text, fmt)
            )
        if self.kind == WHOLE_SECONDS:
            return self._mirrored(F.unix_seconds(timestamp))
        return self.seconds_of_instant(timestamp)

    def _mirrored(self, time: Column) -> Column:
        return F.abs(time) if self.absolute else time


DEFAULT_TIME_PARSING = TimeParsingConfig()


def _null_if_int64_overflow(number: Column) -> Column:
    return F.when(number.between(-(1 << 63), (1 << 63) - 1), number)


def _parse_iso_as_utc(iso_text: Column) -> Column:
    return F.concat(iso_text, F.lit("Z")).try_cast("timestamp")


def parse_timestamp(text: ColumnLike) -> Column:
    """Parse a timestamp in any known provider format, returning null if none matches.

    * ``2024-03-01``, or with ``T`` or a space and ``12:30:00``, a fraction and ``Z`` or ``+02:00``
    * ``03/01/2024 12:30``, with optional seconds; month-first, falling back to day-first if invalid
    * ``01 Mar 2024 12:30:00``, with a case-insensitive month name

    Timestamps without an offset are treated as UTC. Invalid dates and times return null.
    """
    text = F.trim(text)

    def parse_slash_format(date_template: str) -> Column:
        return _parse_iso_as_utc(
            F.rpad(
                F.regexp_replace(text, _SLASH_DATETIME, f"{date_template} $4"),
                19,
                ":00",
            )
        )

    month = F.array_position(F.lit(list(MONTHS)), F.lower(text.substr(4, 3))).cast(
        "string"
    )
    named_month_iso = F.concat(
        F.concat_ws("-", text.substr(8, 4), month, text.substr(1, 2)),
        text.substr(12, 9),
    )
    return (
        F.when(text.rlike(rf"{_ISO}\z"), _parse_iso_as_utc(text))
        .when(text.rlike(rf"{_ISO}(?:Z|[+-]{_MINUTE})\z"), text.try_cast("timestamp"))
        .when(
            text.rlike(_SLASH_DATETIME),
            F.coalesce(parse_slash_format("$3-$1-$2"), parse_slash_format("$3-$2-$1")),
        )
        .when(text.rlike(_NAMED_MONTH), _parse_iso_as_utc(named_month_iso))
        .when(
            text.rlike(rf"\A{_DATE}\z"),
            _parse_iso_as_utc(F.concat(text, F.lit(" 00:00:00"))),
        )
    )


def parse_with_pattern(text: Column, pattern: str) -> Column:
    """Parse a timestamp with a Spark datetime pattern, defaulting to UTC. Returns null on failure.

    A single ``d``, ``M``, ``H``, ``m`` or ``s`` matches one or two digits; ``yyyy`` matches four.
    """
    text = text_with_zone = F.trim(text)
    matches_pattern = text.rlike(
        rf"(?iu)\A{_PATTERN_PART.sub(_pattern_part_to_regex, pattern)}\z"
    )
    if not re.search("[VzOXxZ]", _strip_quoted_literals(pattern)):
        text_with_zone = F.concat(text, F.lit("|Z"))
        pattern = f"{pattern}|X"
    return F.when(matches_pattern, F.try_to_timestamp(text_with_zone, F.lit(pattern)))


def _strip_quoted_literals(pattern: str) -> str:
    return _QUOTED_LITERAL.sub("", pattern)


def _pattern_part_to_regex(found: re.Match) -> str:
    """Convert one datetime pattern token to a regex for prefiltering values.

    Spark's parser accepts any number of digits for a single letter. It also throws an exception
    internally for each non-matching value, which would make trying several patterns very slow.
    """
    token, letter = found.group(0, 1)
    if token in ("[", "]"):
        return "(?:" if token == "[" else ")?"
    if letter is None:
        literal = (token[1:-1].replace("''", "'") or "'") if len(token) > 1 else token
        return "".join(rf"\x{{{ord(character):x}}}" for character in literal)
    if letter in "dMHhKkms" and len(token) <= 2:
        return rf"\d{{{len(token)},2}}"
    return _YEAR if token == "yyyy" else ".{0,64}"


def epoch_seconds(
    time: Column, data_type: DataType, config: TimeParsingConfig = DEFAULT_TIME_PARSING
) -> Column:
    """Convert a numeric, timestamp, date or string column to epoch seconds.

    Numbers pass through, except that NaN, infinities and decimals outside the int64 range become
    null. Other inputs use decimals for fractional seconds, because a double of this magnitude
    cannot represent microseconds exactly and the intervals between reports must be exact.
    """
    if isinstance(data_type, (FloatType, DoubleType)):
        return F.when(is_finite(time), time)
    if (
        isinstance(data_type, DecimalType)
        and data_type.precision - data_type.scale > 18
    ):
        return _null_if_int64_overflow(time)
    if isinstance(data_type, NumericType):
        return time
    if isinstance(data_type, StringType):
        return config.or_else(DEFAULT).seconds(time)
    if isinstance(data_type, (TimestampNTZType, DateType)):
        time = parse_timestamp(time.cast("string"))
    elif not isinstance(data_type, TimestampType):
        raise TypeError(
            f"cannot read times from a column of type {data_type.simpleString()}"
        )
    return config.seconds_of_instant(time).try_cast(DATE_SECONDS)


@dataclass(frozen=True)
class EpochCodec:
    """Lossless codec between epoch seconds of any numeric type and (seconds, nanoseconds) pairs.

    No single 64-bit type can represent both fractional seconds and 19-digit integer values.
    """

    kind: DataType

    @property
    def is_whole(self) -> bool:
        """Whether seconds are encoded as integers rather than doubles that include the fraction."""
        return isinstance(self.kind, IntegralType | DecimalType)

    def split(self, time: Column) -> tuple[Column, Column]:
        """Split an epoch time into seconds and nanoseconds."""
        nanos = (
            time % 1 * NANOS_PER_SECOND
            if isinstance(self.kind, DecimalType)
            else F.lit(0)
        )
        return time.cast("bigint" if self.is_whole else "double"), nanos.cast("int")

    def join(self, seconds: Column, nanos: Column) -> Column:
        """Combine seconds and nanoseconds into an epoch time. Inverse of :meth:`split`."""
        if isinstance(self.kind, DecimalType):
            seconds = seconds + nanos * F.lit(Decimal(1) / NANOS_PER_SECOND)
        return seconds.cast(self.kind)


def seconds_between(start: ColumnLike, end: ColumnLike = "t") -> Column:
    """Return ``end - start`` as a double, using exact subtraction unless it overflows."""
    approx_diff = as_column(end).cast("double") - as_column(start).cast("double")
    return F.coalesce(F.try_subtract(end, start).cast("double"), approx_diff)


def epoch_micros(seconds: Column, data_type: DataType) -> Column:
    """Convert :func:`epoch_seconds` output to microseconds, which a double represents exactly."""
    exact_seconds = (
        seconds if isinstance(data_type, DecimalType) else seconds.cast("double")
    )
    return (exact_seconds * MICROS_PER_SECOND).cast("double")


def epoch_to_utc_date(seconds: ColumnLike) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(
        F.floor(as_column(seconds) / DAY_SECONDS).try_cast("int")
    )


def timestamp_to_utc_date(timestamp: ColumnLike) -> Column:
    """Convert a timestamp to a UTC date."""
    return epoch_to_utc_date(F.unix_seconds(timestamp))


def delay_seconds(
    received_at: ColumnLike = "received_at", event_time: ColumnLike = "t"
) -> Column:
    """Return the signed delay from a report's position fix to its receipt, in fractional seconds."""
    return (
        F.unix_micros(received_at)
        - as_column(event_time).cast("double") * MICROS_PER_SECOND
    ) / MICROS_PER_SECOND

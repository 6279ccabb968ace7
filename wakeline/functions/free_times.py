"""Reading a time without being told its format, with built-in expressions alone.

A *layout* is one arrangement of a date, a clock time and a zone. The first that fits all of a text
names its fields, and the calendar then decides whether they make a real time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.numbers import ColumnLike

# English names, which may be cut short after their third letter.
MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()
DAY_NAMES = "monday tuesday wednesday thursday friday saturday sunday".split()
MONTHS = tuple(name[:3] for name in MONTH_NAMES)


def _build_name_pattern(names: list[str]) -> str:
    def endings(name: str) -> str:
        return "|".join(name[3:end] for end in range(len(name), 2, -1))

    return "|".join(f"{name[:3]}(?>{endings(name)})" for name in names)


_FIELDS = "year month day hour minute second fraction half sign zone zoneMinute".split()

_WEEKDAY = rf"(?:(?=[a-z])(?:{_build_name_pattern(DAY_NAMES)})\.?,? +)?"
_YEAR = r"(?<year>(?!0000)\d{4})"
_MONTH = r"(?<month>1[0-2]|0?[1-9])"
_MONTH_NAME = rf"(?=[a-z])(?<month>{_build_name_pattern(MONTH_NAMES)})"
_DAY = r"(?<day>\d\d?)(?:st|nd|rd|th)?"
_SEPARATOR = r"[-/., ]"
# An hour alone needs "am" or "pm", and without colons every field has two digits.
_TIME_OF_DAY = (
    r"(?=\d\d?(?::| ?[ap])|(?:\d\d){2,3}(?!\d))(?<hour>\d\d?+)"
    r"(?:(?<colon>:?)(?<minute>[0-5]\d)(?:\k<colon>(?<second>[0-5]\d)(?:[.,](?<fraction>\d+))?)?)?"
    r"(?: ?(?<half>[ap])\.?m\.?)?"
)
_ZONE = r"(?: ?(?:z|utc|gmt))?(?: ?(?<sign>[+-])(?<zone>1[0-7]|0?\d)(?::?(?<zoneMinute>[0-5]\d))?)?"

_MONTH_FIRST = rf"{_MONTH}(?<mark>[-/.]){_DAY}\k<mark>{_YEAR}"
_DAY_FIRST = rf"{_DAY}(?<mark>[-/.]){_MONTH}\k<mark>{_YEAR}"
_UNAMBIGUOUS_DATES = (
    rf"{_YEAR}(?<mark>[-/.]){_MONTH}\k<mark>{_DAY}",
    rf"{_YEAR}(?<month>\d\d)(?<day>\d\d)",
    rf"{_YEAR}{_SEPARATOR}{_MONTH_NAME}{_SEPARATOR}{_DAY}",
    rf"{_DAY}(?: of |{_SEPARATOR}{{0,2}}){_MONTH_NAME}{_SEPARATOR}{{0,3}}{_YEAR}",
    rf"{_MONTH_NAME}{_SEPARATOR}{{1,2}}{_DAY}{_SEPARATOR}{{1,2}}{_YEAR}",
)
# Only a date of eight digits may run straight into its clock time.
_TIME_SUFFIX = rf"(?:(?:[t_]|,? +(?:at )?|(?<=\d{{8}})){_TIME_OF_DAY}{_ZONE})?"
_YEAR_LAST = rf"{_MONTH_NAME} +{_DAY} {_TIME_OF_DAY}{_ZONE} {_YEAR}"


def parse_free_form(text: ColumnLike, day_first: bool = False) -> Column:
    """Read a time in any everyday spelling that gives day, month and a year of four digits.

    * Dates: ``2024/3/1``, ``20240301``, ``3.1.2024``, ``01-Mar-2024``, ``Friday, March 1st, 2024``
    * Clock times: none, ``9:30``, ``093000``, ``9 pm``, ``09:30:00,123456789``
    * Zones: none for UTC, ``Z``, ``UTC``, ``GMT``, and offsets east of it: ``+01``, ``GMT-0330``
    * The year after all else, as in ``Fri Mar  1 09:30:00 UTC 2024``

    Of two numbers before the year, the first is the month, or the day if ``day_first``, unless that
    gives a month above 12. Fractions are cut to microseconds, and weekdays are ignored. Impossible
    times give null, as does what would need a guess: a two-digit year, or a zone such as ``CST``.
    """
    text = F.lower(F.trim(text))
    either_way = (_DAY_FIRST, _MONTH_FIRST) if day_first else (_MONTH_FIRST, _DAY_FIRST)
    dated = (date + _TIME_SUFFIX for date in (*either_way, *_UNAMBIGUOUS_DATES))
    layouts = [rf"\A{_WEEKDAY}{layout}\z" for layout in (*dated, _YEAR_LAST)]
    listed = ",".join(f"${{{name}}}" for name in _FIELDS)
    fits = (
        F.when(text.rlike(shape), F.regexp_replace(text, shape, listed))
        for shape in layouts
    )
    # As the argument of a lambda, the layouts are tried once and not again for every field.
    return F.transform(F.array(F.split(F.coalesce(*fits), ",")), _fields_to_timestamp)[
        0
    ]


def _fields_to_timestamp(fields: Column) -> Column:
    """The timestamp of the ``_FIELDS``, of which those that a text leaves out are empty."""
    year, month, day, hour, minute, second, fraction, half, sign, zone, zone_minute = (
        fields[place] for place in range(len(_FIELDS))
    )

    def number(digits: Column, kind: str = "int") -> Column:
        return F.concat(F.lit("0"), digits).try_cast(kind)

    by_name = F.array_position(F.lit(list(MONTHS)), month.substr(1, 3)).cast("int")
    of_half = number(hour) % 12 + F.when(half == "p", 12).otherwise(0)
    offset = F.concat(
        sign, F.lpad(zone, 2, "0"), F.lit(":"), F.lpad(zone_minute, 2, "0")
    )
    return F.try_make_timestamp(
        number(year),
        F.coalesce(number(month), by_name),
        number(day),
        F.when(half == "", number(hour)).when(number(hour) <= 12, of_half),
        number(minute),
        number(F.concat(second, F.lit("."), F.rpad(fraction, 6, "0")), "decimal(8, 6)"),
        F.when(sign != "", offset).otherwise("Z"),
    )

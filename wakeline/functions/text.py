"""String helpers for CSV parsing, numeric type inference and WKT formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.numbers import ColumnLike, as_column, is_finite

# Placeholders that data providers use for missing values.
MISSING_TOKENS = ("", "NA", "NaN", "null", "n/a")
# Ordered narrowest to widest. A column's inferred type is the widest among its values.
TYPES = ("bigint", "double", "string")

_INTEGER = r"\A[+-]?\d++\z"
_DECIMAL_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf',( *+"{_QUOTED_TEXT}(?:"[^,]*+|\z)|[^,]*+)'


def split_csv_line(line: ColumnLike) -> Column:
    """Split a CSV line into raw fields. An unclosed quote consumes the rest of the line.

    ``from_csv`` requires one schema for all rows and does not expose a line's actual field count.
    """
    line = as_column(line)
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def field_value(field: Column) -> Column:
    """Unquote and trim a raw field from :func:`split_csv_line`."""
    field = F.trim(field)
    unquoted = F.replace(
        F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), F.trim(unquoted)).otherwise(field)


def type_rank(text: Column) -> Column:
    """Return the ``TYPES`` index of the narrowest type for a value, or null if it is missing."""
    is_bigint = text.rlike(_INTEGER) & text.try_cast("bigint").isNotNull()
    return (
        F.when(text.isNull() | text.isin(*MISSING_TOKENS), None)
        .when(is_bigint, TYPES.index("bigint"))
        .when(text.rlike(_DECIMAL_NUMBER), TYPES.index("double"))
        .otherwise(TYPES.index("string"))
    )


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or not finite."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_NUMBER) & is_finite(number), number)


def points_to_wkt(points: Column) -> Column:
    """Format an array of ``lon``/``lat`` structs as a WKT LINESTRING, or POINT for one element."""

    def format_coord(value: Column) -> Column:
        # Casting to decimal avoids scientific notation, negative zero and locale dependence.
        return value.cast("decimal(8, 5)").cast("string")

    pairs = F.transform(
        points,
        lambda p: F.concat_ws(" ", format_coord(p["lon"]), format_coord(p["lat"])),
    )
    prefix = F.when(F.size(points) == 1, "POINT (").otherwise("LINESTRING (")
    return F.concat(prefix, F.array_join(pairs, ", "), F.lit(")"))

"""Numeric column helpers. Spark sorts NaN above every number, so it is kept out of comparisons."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: ColumnLike) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < math.inf


def nan_to_null(value: ColumnLike) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(value), as_column(value))


def interpolate(start: ColumnLike, end: ColumnLike, fraction: Column) -> Column:
    """Linearly interpolate from ``start`` to ``end`` by ``fraction``."""
    start = as_column(start)
    return start + (as_column(end) - start) * fraction


def floor_to_multiple(value: ColumnLike, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    return as_column(value) - F.pmod(value, F.lit(step))

"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of a struct as columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "_result")
    df = df.select("*", struct_col.alias(temp_col))
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def restore_columns(df: DataFrame, struct_name: str, **results: Column) -> DataFrame:
    """Unpack the caller's original columns from the struct ``struct_name`` and append ``results``."""
    temp_col = unique_column_name(df.select(f"{struct_name}.*"), "_results")
    results_struct = F.struct(*(column.alias(name) for name, column in results.items()))
    unpacked = df.select(f"{struct_name}.*", results_struct.alias(temp_col))
    return with_struct_fields(unpacked, F.col(temp_col)).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    If it were referenced directly inside a lambda, Spark would re-evaluate it for every element.
    """
    return F.transform(F.array(value), body)[0]


def count_at_most(sorted_constants: Sequence[Column], value: Column) -> Column:
    """Count the ascending constants that are ``<= value`` by binary search. Null gives 0."""
    if not sorted_constants:
        return F.lit(0)
    constants = F.array(*sorted_constants)
    strides = F.lit(
        [1 << bit for bit in reversed(range(len(sorted_constants).bit_length()))]
    )

    def advance(count: Column, stride: Column) -> Column:
        can_advance = F.get(constants, count + stride - 1) <= value
        return F.when(can_advance, count + stride).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)

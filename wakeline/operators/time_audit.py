"""Audit a list of timestamp formats against a feed before using them for cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.times import DEFAULT, TimeParsingConfig

MISSING, UNREADABLE = "missing", "unreadable"


def explain_times(
    df: DataFrame,
    time_col: str,
    config: TimeParsingConfig,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Return how each value of ``time_col`` is parsed, alongside ``keep_cols``.

    ``time_form`` is the first matching format, or ``missing`` or ``unreadable`` if none matches.
    ``t`` is the parsed value, the same one that cleaning uses. ``is_ambiguous`` is true when a
    later format parses the value to a different instant, so the result depends on format order.
    """
    value = F.col(f"`{time_col}`")
    parsed_by_format = config.or_else(DEFAULT).by_form(value)
    names = [f"_form{idx}" for idx in range(len(parsed_by_format))]
    # Spark inlines projections into later expressions, but not generators, so each format is parsed once.
    parsed_cols = F.inline(
        F.array(
            F.struct(*(t.alias(n) for t, n in zip(parsed_by_format.values(), names)))
        )
    )
    matched_formats = (
        F.when(F.col(name).isNotNull(), fmt)
        for name, fmt in zip(names, parsed_by_format)
    )
    failure_reason = F.when(F.trim(value) != "", UNREADABLE).otherwise(MISSING)
    first_parsed = F.coalesce(*names)
    return df.select("*", parsed_cols).select(
        *keep_cols,
        F.coalesce(*matched_formats, failure_reason).alias("time_form"),
        first_parsed.alias("t"),
        (
            ~F.least(first_parsed, *names).eqNullSafe(F.greatest(first_parsed, *names))
        ).alias("is_ambiguous"),
    )


def audit_times(
    df: DataFrame,
    time_col: str,
    config: TimeParsingConfig,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate :func:`explain_times` by ``time_form``: value count, ambiguous count and time range.

    ``min_t`` and ``max_t`` are rounded down to seconds. A range extending far beyond the feed's
    period indicates a format that swaps day and month. Only the small aggregates are shuffled.
    """
    return (
        explain_times(df, time_col, config, group_cols)
        .groupBy(*group_cols, "time_form")
        .agg(
            F.count("*").alias("n_values"),
            F.count_if("is_ambiguous").alias("n_ambiguous"),
            F.floor(F.min("t")).cast("bigint").alias("min_t"),
            F.floor(F.max("t")).cast("bigint").alias("max_t"),
        )
    )

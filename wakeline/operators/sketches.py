"""Approximate aggregations using sketches whose size is independent of the data volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import is_valid_position, wrap_lon
from wakeline.functions.grid import grid_cell_columns
from wakeline.functions.times import epoch_to_utc_date
from wakeline.operators.normalize import has_id_and_time

PERMILLES = (250, 500, 750, 950, 990, 999)
# 2^14 registers give a standard error of 0.8% in at most 16 kB.
VESSEL_SKETCH_BITS = 14


def approximate_quantiles(
    df: DataFrame,
    measures: Sequence[str],
    permilles: Sequence[int] = PERMILLES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Return an ``estimate`` per ``measure`` and ``permille``, with rank error <= ``1 / accuracy``."""
    fractions = [permille / 1000 for permille in permilles]
    sketches = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("n"),
            F.percentile_approx(F.col(name).cast("double"), fractions, accuracy).alias(
                "estimates"
            ),
        )
        for name in measures
    ]
    return (
        df.agg(F.array(*sketches).alias("sketches"))
        .select(F.inline("sketches"))
        .select("measure", "n", F.posexplode("estimates").alias("place", "estimate"))
        .select(
            "measure",
            F.lit(list(permilles))[F.col("place")].alias("permille"),
            "n",
            "estimate",
        )
    )


def sketch_cell_days(reports: DataFrame, cells_per_degree: int = 8) -> DataFrame:
    """Count reports and build a HyperLogLog sketch of vessel IDs per grid cell and UTC day."""
    return (
        reports.where(has_id_and_time() & is_valid_position())
        .withColumn("lon", wrap_lon("lon"))
        .withColumns(
            {**grid_cell_columns(cells_per_degree), "day": epoch_to_utc_date("t")}
        )
        .groupBy("cell_x", "cell_y", "day")
        .agg(
            F.count("*").alias("n_reports"),
            F.hll_sketch_agg("id", VESSEL_SKETCH_BITS).alias("vessels"),
        )
    )


def merge_into_weeks(daily_sketches: DataFrame) -> DataFrame:
    """Roll up the output of :func:`sketch_cell_days` into weeks that start on Monday."""
    week_start = F.date_sub("day", F.weekday("day")).alias("week_start")
    return daily_sketches.groupBy("cell_x", "cell_y", week_start).agg(
        F.sum("n_reports").alias("n_reports"),
        F.hll_sketch_estimate(F.hll_union_agg("vessels")).alias("approx_vessels"),
    )


def find_busiest_vessels(reports: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find vessels with over ``1 / inverse_support`` of all reports, using a frequent-items sketch.

    The count error is less than a quarter of that threshold. Filtering at three quarters of it
    therefore gives no false negatives, and no false positives below half the threshold.
    """
    # The sketch's error is at most 3.5 * total reports / number of counters.
    top_vessels = F.call_function(
        "approx_top_k",
        F.col("id"),
        F.lit(2 * inverse_support),
        F.lit(16 * inverse_support),
    )
    return (
        reports.where(F.col("id").isNotNull())
        .agg(top_vessels.alias("top"), F.count("*").alias("total_reports"))
        .select(F.inline("top").alias("id", "approx_reports"), "total_reports")
        .where(
            4 * inverse_support * F.col("approx_reports") > 3 * F.col("total_reports")
        )
    )

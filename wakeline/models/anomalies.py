"""Anomaly scoring for legs, relative to other vessels of the same ship type.

Each step is scored on three *aspects*: ``waters`` (its grid cell), and its ``speed`` and
``course`` conditional on that cell. An observation's surprisal measures how rare it is among other
vessels of the same type. Vessels are weighted equally, so frequent reporters such as ferries do not
dominate the baseline, and each vessel is excluded from its own estimate (leave-one-out).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import planar_course
from wakeline.functions.grid import position_to_key
from wakeline.models.training import log_bucket
from wakeline.operators.steps import STILL_SPEED, true_step_m
from wakeline.operators.vessels import with_ship_type
from wakeline.scaling.ordered import OrderedGroups
from wakeline.scaling.skew import join_lookup
from wakeline.scaling.workspace import materialize

ASPECTS = ("waters", "speed", "course")
COURSE_SECTORS = 8
# Prior probability of an observation when there are no other vessels to compare with.
UNINFORMED_PRIOR = 1 / 8
# Pseudo-count of average steps added to each leg, which shrinks short legs' scores towards zero.
SCORE_SMOOTHING = 5

_CONTEXT_KEYS = ["ship_type", "aspect", "cell"]


def score_legs(
    tracks: OrderedGroups, details_df: DataFrame, cells_per_degree: int = 16
) -> DataFrame:
    """Return one row per leg with per-aspect scores, the highest as ``score`` and its ``reason``.

    Each score is a smoothed z-score: the number of standard deviations by which the leg's mean
    surprisal exceeds the mean for its ship type. Normal legs score near zero.
    """
    observations_df = materialize(
        with_ship_type(_count_observations(tracks, cells_per_degree), details_df)
    )
    surprisal_df = materialize(
        observations_df.join(
            _compute_surprisal(observations_df), ["id", *_CONTEXT_KEYS, "value"]
        )
    )

    n, surprisal = F.col("n"), F.col("surprise")
    mean = F.sum(n * surprisal) / F.sum(n)
    variance = F.sum(n * surprisal**2) / F.sum(n) - mean**2
    baseline_df = surprisal_df.groupBy("ship_type", "aspect").agg(
        mean.alias("usual"), F.sqrt(F.greatest(variance, F.lit(0.01))).alias("spread")
    )

    def score_aspect(aspect: str) -> Column:
        n_steps = F.when(F.col("aspect") == aspect, n).otherwise(0)
        z_score = (surprisal - F.col("usual")) / F.col("spread")
        return (F.sum(n_steps * z_score) / (F.sum(n_steps) + SCORE_SMOOTHING)).alias(
            f"{aspect}_score"
        )

    top_aspect = F.greatest(
        *(
            F.struct(
                F.col(f"{aspect}_score").alias("score"), F.lit(aspect).alias("reason")
            )
            for aspect in ASPECTS
        )
    )
    return (
        join_lookup(surprisal_df, baseline_df, ["ship_type", "aspect"])
        .groupBy("id", "leg_seq", "ship_type")
        .agg(
            F.sum(F.when(F.col("aspect") == "waters", n)).alias("n_rows"),
            *map(score_aspect, ASPECTS),
        )
        .withColumns({"score": top_aspect["score"], "reason": top_aspect["reason"]})
    )


def _count_observations(tracks: OrderedGroups, cells_per_degree: int) -> DataFrame:
    """Count observations as ``n``, grouped by leg, ``aspect``, ``cell`` and ``value``."""
    cell = position_to_key("lon", "lat", cells_per_degree)
    speed = F.col("speed")
    sector = F.round(planar_course("dx", "dy") / 360 * COURSE_SECTORS) % COURSE_SECTORS
    aspect_exprs = {
        "waters": (F.lit(0), cell),
        "speed": (cell, F.when(speed.isNotNull(), log_bucket(speed))),
        "course": (cell, F.when(speed >= STILL_SPEED, sector)),
    }
    observations = [
        F.struct(
            F.lit(aspect).alias("aspect"),
            cell_expr.cast("bigint").alias("cell"),
            value_expr.cast("bigint").alias("value"),
        )
        for aspect, (cell_expr, value_expr) in aspect_exprs.items()
    ]
    return (
        tracks.rows()
        .withColumn("speed", F.when(~F.col("is_start"), true_step_m() / F.col("dt")))
        .select("id", "leg_seq", F.inline(F.array(*observations)))
        .dropna(subset="value")
        .groupBy("id", "leg_seq", "aspect", "cell", "value")
        .agg(F.count("*").alias("n"))
    )


def _compute_surprisal(observations_df: DataFrame) -> DataFrame:
    """Compute the leave-one-out negative log probability of each vessel's observations."""
    value_counts_df = observations_df.groupBy("id", *_CONTEXT_KEYS, "value").agg(
        F.sum("n").alias("n")
    )
    context_counts_df = value_counts_df.groupBy("id", *_CONTEXT_KEYS).agg(
        F.sum("n").alias("n_there")
    )
    weights_df = materialize(
        value_counts_df.join(context_counts_df, ["id", *_CONTEXT_KEYS]).select(
            "id", *_CONTEXT_KEYS, "value", (F.col("n") / F.col("n_there")).alias("vote")
        )
    )
    value_totals_df = weights_df.groupBy(*_CONTEXT_KEYS, "value").agg(
        F.sum("vote").alias("votes")
    )
    context_totals_df = weights_df.groupBy(*_CONTEXT_KEYS).agg(
        F.sum("vote").alias("voters")
    )
    # Leave-one-out: replace the vessel's own weight with the uninformed prior.
    probability = (F.col("votes") - F.col("vote") + UNINFORMED_PRIOR) / F.col("voters")
    joined_df = join_lookup(
        join_lookup(weights_df, context_totals_df, _CONTEXT_KEYS),
        value_totals_df,
        [*_CONTEXT_KEYS, "value"],
    )
    return joined_df.select(
        "id", *_CONTEXT_KEYS, "value", (-F.log(probability)).alias("surprise")
    )

"""Find pairs of vessels that were close to each other at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import great_circle_m
from wakeline.functions.grid import position_to_voxel, get_voxels_within
from wakeline.functions.times import epoch_to_utc_date
from wakeline.scaling.skew import Lookup
from wakeline.scaling.workspace import materialize

# Buckets with more row pairs than this are salted to spread the join across multiple tasks.
PAIRS_PER_SALT = 250_000
_BUCKET_KEYS = ["_cube", "_slot"]


def find_contacts(
    positions: DataFrame, max_dist_m: float = 500, max_time_diff_s: int = 60
) -> DataFrame:
    """Find row pairs from different vessels that are close in space and time, earlier row first.

    Rows are joined on spatiotemporal buckets a few times larger than the thresholds. Skewed
    buckets are salted, and the rows that probe them are replicated for every salt value.
    """
    voxel_m = 4.0 * max_dist_m
    slot_s = 2 * max_time_diff_s
    positions = materialize(positions.select("id", "t", "lon", "lat"))
    t, other_t = F.col("t"), F.col("other_t")
    voxels = get_voxels_within("lon", "lat", F.lit(max_dist_m), voxel_m)
    time_slots = F.sequence(
        F.floor(t / slot_s), F.floor((t + max_time_diff_s) / slot_s)
    )
    probes = positions.withColumn("_cube", F.explode(voxels)).withColumn(
        "_slot", F.explode(time_slots)
    )
    candidates = positions.select(
        position_to_voxel("lon", "lat", voxel_m).alias("_cube"),
        F.floor(t / slot_s).alias("_slot"),
        *(F.col(name).alias(f"other_{name}") for name in positions.columns),
    )
    is_ordered = (t < other_t) | ((t == other_t) & (F.col("id") < F.col("other_id")))
    return (
        _join_buckets(probes, candidates)
        .where(
            (F.col("id") != F.col("other_id"))
            & is_ordered
            & (other_t - t <= max_time_diff_s)
        )
        .withColumn("dist_m", great_circle_m("lon", "lat", "other_lon", "other_lat"))
        .where(F.col("dist_m") <= max_dist_m)
        .select("id", "t", "other_id", "other_t", "dist_m")
    )


def _join_buckets(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    required_salts = F.least(
        F.ceil(F.count("*") ** 2 / PAIRS_PER_SALT), F.count("*")
    ).alias("_salts")
    skewed_buckets = Lookup.of(
        candidates.groupBy(*_BUCKET_KEYS)
        .agg(required_salts)
        .where(F.col("_salts") > 1),
        _BUCKET_KEYS,
    )
    if not skewed_buckets.n_rows:
        return probes.join(candidates, _BUCKET_KEYS)
    n_salts = F.coalesce("_salts", F.lit(1))
    join_keys = [*_BUCKET_KEYS, "_salt"]
    probes = skewed_buckets.join(probes).withColumn(
        "_salt", F.explode(F.sequence(F.lit(1), n_salts))
    )
    salt = 1 + F.pmod(F.xxhash64("other_id", "other_t"), n_salts)
    candidates = skewed_buckets.join(candidates).withColumn("_salt", salt)
    # Repartition explicitly, or AQE would coalesce salted partitions by input size, not join cost.
    n_partitions = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return probes.repartition(n_partitions, *join_keys).join(
        candidates.repartition(n_partitions, *join_keys), join_keys
    )


def find_encounters(
    positions: DataFrame, max_dist_m: float = 500, max_time_diff_s: int = 60
) -> DataFrame:
    """Aggregate the results of :func:`find_contacts` per vessel pair and UTC day."""
    t = F.col("t")
    return (
        find_contacts(positions, max_dist_m, max_time_diff_s)
        .groupBy(
            F.least("id", "other_id").alias("id_a"),
            F.greatest("id", "other_id").alias("id_b"),
            epoch_to_utc_date(t).alias("contact_day"),
        )
        .agg(
            F.count("*").alias("n_contacts"),
            F.min(t).alias("first_t"),
            F.max(t).alias("last_t"),
            F.min("dist_m").alias("min_dist_m"),
        )
    )

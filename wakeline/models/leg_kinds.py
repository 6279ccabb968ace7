"""Cluster legs by movement pattern, such as stationary, steady transit or meandering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import planar_length
from wakeline.models.training import (
    SEED,
    assemble_features,
    repartition_deterministically,
)
from wakeline.operators.steps import STILL_SPEED, confine_steps_to_legs
from wakeline.scaling.ordered import OrderedGroups


def cluster_legs(
    tracks: OrderedGroups, n_clusters: int = 5, min_rows: int = 20
) -> DataFrame:
    """Return three movement features and a k-means ``cluster_no`` per leg of at least ``min_rows``.

    Features are standardised for clustering.
    """
    displacement = planar_length(
        *(F.max_by(axis, "t") - F.min_by(axis, "t") for axis in "xy")
    )
    features = {
        "mean_speed": F.sum("dist_m") / F.sum("dt"),
        "still_share": F.avg((F.col("speed") < STILL_SPEED).cast("int")),
        "straightness": F.coalesce(
            F.try_divide(displacement, F.sum("dist_m")), F.lit(0.0)
        ),
    }
    legs_df = (
        confine_steps_to_legs(tracks)
        .rows()
        .groupBy("id", "leg_seq")
        .agg(
            F.count("*").alias("n_rows"),
            *(value.alias(name) for name, value in features.items()),
        )
        .where(F.col("n_rows") >= max(min_rows, 2))
        .drop("n_rows")
    )
    examples_df = repartition_deterministically(legs_df, "id", "leg_seq")
    if examples_df is None:
        return legs_df.withColumn("cluster_no", F.lit(0))
    features_df = assemble_features(examples_df, features)
    scaler = StandardScaler(withMean=True, inputCol="features", outputCol="scaled").fit(
        features_df
    )
    scaled_df = scaler.transform(features_df)
    k_means = KMeans(
        k=n_clusters, featuresCol="scaled", seed=SEED, maxIter=50, tol=0.005
    )
    clustered_df = k_means.fit(scaled_df).transform(scaled_df)
    return clustered_df.select(
        *legs_df.columns, F.col("prediction").alias("cluster_no")
    )

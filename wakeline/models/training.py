"""Reproducible model training, with a holdout set of vessels for evaluation."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.numbers import ColumnLike
from wakeline.scaling.skew import MAX_SLICES, join_lookup
from wakeline.scaling.workspace import materialize

SEED = 17
HOLD_OUT_EVERY = 5
EXAMPLES_PER_TASK = 20_000
_FOREST_PARAMS = {
    "numTrees": 24,
    "maxDepth": 8,
    "seed": SEED,
    "labelCol": "_target",
    "weightCol": "_weight",
}


def is_test_vessel() -> Column:
    """Return whether a vessel is in the test set. Splitting by vessel prevents data leakage."""
    return F.col("id") % HOLD_OUT_EVERY == 0


def log_bucket(value: ColumnLike, buckets_per_doubling: int = 2) -> Column:
    """Bucket a non-negative value on a logarithmic scale, returning -1 for null.

    Rows with identical buckets are aggregated before training, so a model can learn from every
    row while the training set size stays bounded.
    """
    return F.coalesce(
        F.round(F.log1p(value) / F.log(F.lit(2)) * buckets_per_doubling), F.lit(-1.0)
    )


def assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector column required by Spark ML estimators."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def repartition_deterministically(df: DataFrame, *key_cols: str) -> DataFrame | None:
    """Repartition and sort by a unique key, identically on any cluster; return None if empty.

    Estimators sample by row position within a partition, so the layout affects reproducibility.
    """
    df = materialize(df)
    n_partitions = min(math.ceil(df.count() / EXAMPLES_PER_TASK), MAX_SLICES)
    if not n_partitions:
        return None
    return materialize(
        df.repartition(n_partitions, *key_cols).sortWithinPartitions(*key_cols)
    )


def classify(
    df: DataFrame, features: Sequence[str], label_col: str, prediction_col: str
) -> DataFrame:
    """Train a random forest classifier where ``is_test`` is false and predict for all rows.

    Class weights are balanced. If there are no labelled training rows, the prediction is null.
    """
    label_type = df.schema[label_col].dataType
    train_df = df.where(~F.col("is_test") & F.col(label_col).isNotNull())
    examples = repartition_deterministically(
        train_df.groupBy(*features, label_col).count(), *features, label_col
    )
    if examples is None:
        return df.withColumn(prediction_col, F.lit(None).cast(label_type))

    class_counts = examples.groupBy(label_col).agg(F.sum("count").alias("_total"))
    # Integer weights sum exactly in any order, so rounding errors cannot affect tree splits.
    weight = F.ceil(F.col("count") / F.col("_total") * 1e6)
    weighted = join_lookup(examples, class_counts, [label_col]).withColumn(
        "_weight", weight
    )
    indexer = StringIndexer(
        inputCol=label_col, outputCol="_target", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(class_counts)
    forest = RandomForestClassifier(
        **_FOREST_PARAMS, rawPredictionCol="", probabilityCol=""
    )
    model = forest.fit(assemble_features(indexer_model.transform(weighted), features))
    predicted_label = F.lit(list(indexer_model.labels))[
        F.col("prediction").cast("int")
    ].cast(label_type)
    predictions = model.transform(assemble_features(df, features))
    return predictions.select(*df.columns, predicted_label.alias(prediction_col))


def regress(
    df: DataFrame, features: Sequence[str], target: Column, prediction_col: str
) -> DataFrame:
    """Train a random forest regressor where ``is_test`` is false and predict for all rows.

    If there are no training rows, the prediction is zero.
    """
    # Multiples of 1/64 sum exactly in any order, so rounding errors cannot affect tree splits.
    mean_target = F.round(F.avg(target) * 64) / 64
    grouped = df.where(~F.col("is_test")).groupBy(*features)
    aggregated = grouped.agg(
        mean_target.alias("_target"), F.count("*").alias("_weight")
    )
    examples = repartition_deterministically(aggregated, *features)
    if examples is None:
        return df.withColumn(prediction_col, F.lit(0.0))
    forest = RandomForestRegressor(
        **_FOREST_PARAMS, featureSubsetStrategy="0.6", predictionCol=prediction_col
    )
    model = forest.fit(assemble_features(examples, features))
    return model.transform(assemble_features(df, features)).drop("features")

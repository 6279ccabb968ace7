"""The shared directory where jobs store checkpoints and intermediate tables."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
_MAX_SIZE_ESTIMATE_BYTES = 1 << 256


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory set in ``spark.checkpoint.dir`` or on the SparkContext.

    Only a local session may leave it unset, in which case a temporary directory is created and
    removed when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wakeline-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return _reset_inflated_size_estimate(rows.checkpoint())


def _reset_inflated_size_estimate(df: DataFrame) -> DataFrame:
    """Return the same data, discarding the plan's size estimate if it is unrealistically large.

    A checkpoint inherits its plan's estimate, and a join multiplies those of its inputs. In a loop
    the number of digits doubles each iteration, until that multiplication dominates the runtime.
    """
    if (
        df._jdf.queryExecution().analyzed().stats().sizeInBytes()
        < _MAX_SIZE_ESTIMATE_BYTES
    ):
        return df
    spark = df.sparkSession
    rebuilt_jdf = spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema())
    return DataFrame(rebuilt_jdf, spark)


def materialize_with_counts(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list[int]]:
    """Run :func:`materialize` and compute integer aggregates in the same pass. Nulls become 0.

    The aggregates are collected by the write tasks, which Spark counts once even if retried.
    """
    observation_name = f"counts-{uuid.uuid4().hex}"
    observed_df = rows.observe(observation_name, *aggregates)
    materialized_df = materialize(observed_df)
    observed_counts = get_observed_counts(observed_df, observation_name)
    return materialized_df, observed_counts or [
        count or 0 for count in materialized_df.agg(*aggregates).first()
    ]


def get_observed_counts(df: DataFrame, observation_name: str) -> list[int] | None:
    """Return the ``observe`` metrics from an action on ``df``, or None if the plan omitted them."""
    # An Observation would block on a listener event, which a busy session may drop.
    metrics = df._jdf.queryExecution().observedMetrics().get(observation_name)
    if metrics.isEmpty():
        return None
    return [metrics.get().get(index) or 0 for index in range(metrics.get().length())]

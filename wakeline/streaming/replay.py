"""Replay an archive through a streaming job to rebuild its tables or test a change."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame

from wakeline.scaling.skew import get_task_count
from wakeline.scaling.workspace import new_folder
from wakeline.session import session_settings
from wakeline.sources.versions import (
    list_files_by_task,
    is_on_local_disk,
    ensure_folder,
    move_files,
)
from wakeline.streaming.job import StreamingJob

MIN_MICRO_BATCHES = 3
MAX_MICRO_BATCH_ROWS_CONF = "spark.wakeline.maxWaveRows"
# Restarting a job takes seconds regardless of input size, so a micro-batch must amortize that cost.
MICRO_BATCH_ROWS_PER_CORE = 500_000
# On local disk, Spark's default checkpoint file manager spawns several shell commands per rename.
_LOCAL_CHECKPOINT_CONFIG = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}


def replay(
    archive_df: DataFrame,
    order_by: Column,
    publish: Callable[[DataFrame], None],
    job: StreamingJob,
) -> DataFrame:
    """Replay the archive through ``job`` in bounded micro-batches and return its final results.

    ``MAX_MICRO_BATCH_ROWS_CONF`` sets the approximate row limit per batch, which defaults to
    ``MICRO_BATCH_ROWS_PER_CORE`` per core. Beyond that, a larger archive adds batches, not state.

    ``publish`` writes a batch to the job's source. Batches follow ``order_by``, and rows with
    equal values stay in the same batch. The job stops after each batch and resumes from its
    checkpoint for the next, so it never reads a partially published batch.
    """

    def read_and_publish(paths: Sequence[str]) -> None:
        publish(job.spark.read.schema(archive_df.schema).parquet(*paths))

    return _replay_files(archive_df, order_by, read_and_publish, job)


def replay_table(
    archive_df: DataFrame,
    order_by: Column | None,
    job_factory: Callable[[DataFrame, str], StreamingJob],
) -> DataFrame:
    """Like :func:`replay`, but build the job from a stream of the archive's rows and a new folder.

    The stream reads the staged batch files directly, so each row is written only once.
    If the job accepts rows in any order, pass ``None`` for ``order_by`` to avoid a shuffle.
    """
    spark = archive_df.sparkSession
    folder = new_folder(spark, "replay")
    input_folder = ensure_folder(spark, f"{folder}/inbox")
    job = job_factory(
        spark.readStream.schema(archive_df.schema).parquet(input_folder),
        f"{folder}/job",
    )
    return _replay_files(
        archive_df, order_by, partial(move_files, spark, folder=input_folder), job
    )


def _replay_files(
    archive_df: DataFrame,
    order_by: Column | None,
    publish: Callable[[Sequence[str]], None],
    job: StreamingJob,
) -> DataFrame:
    spark, n_rows = job.spark, archive_df.count()
    default_max_rows = MICRO_BATCH_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    n_batches = max(
        MIN_MICRO_BATCHES,
        math.ceil(
            n_rows
            / int(spark.conf.get(MAX_MICRO_BATCH_ROWS_CONF, str(default_max_rows)))
        ),
    )
    n_tasks = get_task_count(spark, n_rows // n_batches)
    if order_by is None:
        batches = _write_batches_in_input_order(
            archive_df, math.ceil(n_rows / (n_batches * n_tasks)), n_tasks
        )
    else:
        batches = _write_batches_by_range(archive_df, order_by, n_batches, n_tasks)

    # A streaming query's shuffle partition count is fixed at first start and cannot adapt to data.
    settings = {"spark.sql.shuffle.partitions": str(n_tasks)}
    if is_on_local_disk(spark, job.folder):
        settings |= _LOCAL_CHECKPOINT_CONFIG
    with session_settings(spark, settings):
        for batch_index, batch_paths in enumerate(batches):
            if batch_index:
                job.catch_up(more_follows=True)
            publish(batch_paths)
        job.finish()
    return job.read()


def _write_batches_by_range(
    archive_df: DataFrame, order_by: Column, n_batches: int, n_tasks: int
) -> list[list[str]]:
    """Write the archive range-partitioned by ``order_by`` and return each batch's file paths.

    Each batch covers up to ``n_tasks`` partitions.
    """
    spark = archive_df.sparkSession
    folder = new_folder(spark, "waves")
    partitioned_df = archive_df.repartitionByRange(n_batches * n_tasks, order_by)
    partitioned_df.write.options(**_get_plain_encoding_options(archive_df)).parquet(
        folder
    )
    partition_files = list_files_by_task(spark, folder)
    batches: list[list[str]] = [[] for _ in range(n_batches)]
    for partition_index, paths in enumerate(partition_files):
        # Spark creates fewer partitions than requested when many rows share a sort key.
        batches[
            partition_index
            * min(n_batches, len(partition_files))
            // len(partition_files)
        ].extend(paths)
    return batches


def _write_batches_in_input_order(
    archive_df: DataFrame, max_rows_per_file: int, n_tasks: int
) -> list[list[str]]:
    """Write the archive without shuffling and return its file paths in batches of ``n_tasks``."""
    spark = archive_df.sparkSession
    folder = new_folder(spark, "waves")
    archive_df.write.options(
        maxRecordsPerFile=max_rows_per_file, **_get_plain_encoding_options(archive_df)
    ).parquet(folder)
    paths = [
        path for task_paths in list_files_by_task(spark, folder) for path in task_paths
    ]
    return [paths[start : start + n_tasks] for start in range(0, len(paths), n_tasks)]


def _get_plain_encoding_options(df: DataFrame) -> dict[str, str]:
    """Return Parquet options that disable dictionary encoding for 64-bit numbers and timestamps.

    These values rarely repeat, so a dictionary costs more than it saves in a file read only once.
    """
    plain_columns = (
        name for name, dtype in df.dtypes if dtype in ("bigint", "double", "timestamp")
    )
    return {f"parquet.enable.dictionary#{name}": "false" for name in plain_columns}

"""Spark session configuration, checkpointing and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_AUTO_PARTITIONS_SETTING = "spark.tillhouse.sizedPartitions"
TASK_BYTES_SETTING = "spark.tillhouse.inputBytesPerTask"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_AUTO_INITIAL_PARTITIONS_SETTING = "spark.tillhouse.sizedInitialPartitions"
_TASK_LIMIT_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

# This much Parquet is about two million sales lines, or 1 GB of full rows in memory.
INPUT_BYTES_PER_PARTITION = 64 * 1024 * 1024

# About 250,000 sales lines, which expand to eight times this size in a shuffle.
DEFAULT_TASK_BYTES = 8 * 1024 * 1024

# Performance settings for unattended jobs. They do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Stages and batches generate identical code. These two settings avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def session_builder(app_name: str = "tillhouse") -> SparkSession.Builder:
    """Return a builder with recommended settings. The caller sets master, memory and partitions."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the shuffle partition count to the input to avoid spills, unless the user has set it.

    A later call with a larger input raises the count again. Adaptive query execution (AQE)
    coalesces the partitions of small shuffles.
    """
    if can_tune_shuffle_partitions(spark):
        previous = int(spark.conf.get(_AUTO_PARTITIONS_SETTING, "0"))
        required = input_bytes // INPUT_BYTES_PER_PARTITION
        for setting in (_AUTO_PARTITIONS_SETTING, PARTITIONS_SETTING):
            spark.conf.set(
                setting, max(previous, required, spark.sparkContext.defaultParallelism)
            )


def can_tune_shuffle_partitions(spark: SparkSession) -> bool:
    """Return whether the partition count is unset or was set by :func:`tune_shuffle_partitions`."""
    auto_partitions = spark.conf.get(_AUTO_PARTITIONS_SETTING, None)
    return spark.conf.get(PARTITIONS_SETTING, None) in (None, auto_partitions)


def tune_task_size(spark: SparkSession, input_bytes: int) -> None:
    """Scale the task count with the size of a sales table to keep task size bounded.

    Sales lines are twenty times larger in memory than in Parquet, so Spark's default byte limits
    would give a task millions of rows. Shuffles therefore start with one partition per
    ``spark.tillhouse.inputBytesPerTask``, and scans and coalesced partitions target twice that
    size. User-configured values for these three Spark settings are preserved.
    """
    task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    for setting in _TASK_LIMIT_SETTINGS:
        if input_bytes > task_bytes and spark.conf.get(setting, None) is None:
            spark.conf.set(setting, 2 * task_bytes)
    previous = spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
    if previous in (None, spark.conf.get(_AUTO_INITIAL_PARTITIONS_SETTING, None)):
        min_partitions = int(spark.conf.get(PARTITIONS_SETTING))
        num_partitions = max(
            min_partitions, int(previous or 0), input_bytes // task_bytes
        )
        if previous or num_partitions > min_partitions:
            for setting in (
                _AUTO_INITIAL_PARTITIONS_SETTING,
                _INITIAL_PARTITIONS_SETTING,
            ):
                spark.conf.set(setting, num_partitions)


def initial_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count before AQE coalesces small partitions."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
        or spark.conf.get(PARTITIONS_SETTING)
    )


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply the given settings, skipping any that are already configured."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    return overriding(spark, {name: settings[name] for name in unset_keys})


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def unique_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/tillhouse-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet. Use this instead of :func:`checkpoint` in iterative jobs.

    A checkpoint inherits its plan's size estimate, and iterative joins multiply those estimates
    until computing them takes longer than the job itself. A Parquet table reports its actual size.
    """
    path = unique_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently so straggler tasks do not leave cores idle."""
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def checkpoint_all(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently."""
    return run_in_parallel(
        dfs[0].sparkSession, *[partial(checkpoint, df) for df in dfs]
    )
